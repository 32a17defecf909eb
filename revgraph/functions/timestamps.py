"""Strict ISO 8601 instants, in and out, independent of the session time zone.

Accepted text is exactly ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z`` or a
``+hh:mm`` / ``-hh:mm`` offset, naming a real calendar date and time.
Fractions, trailing text, a space for ``T`` or an impossible day give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape of an instant.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-5][0-9])\z"
UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def epoch_millis(text: Column) -> Column:
    """Milliseconds since 1970-01-01T00:00:00Z of the instant, NULL for other text (never an error).

    The offset, up to 99:59, is subtracted here: time zones in Spark end at 18:00.
    """
    local = F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")), F.lit(UTC_FORMAT))
    number = lambda start, length: F.coalesce(F.substring(text, start, length).try_cast("long"), F.lit(0))
    minutes = number(21, 2) * 60 + number(24, 2)
    offset = F.when(F.substring(text, 20, 1) == "-", -minutes).otherwise(minutes)
    return F.when(text.rlike(INSTANT_PATTERN), F.unix_millis(local) - offset * 60_000)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_epoch_seconds(seconds: Column, suffix: str | Column = "Z") -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` + suffix for whole epoch seconds, by integer arithmetic.

    The date comes from ``date_from_unix_date`` and the time of day from the
    remainder, so no session or machine time zone takes part.
    """
    days = F.floor(seconds / 86400)
    secs = seconds - days * 86400
    text = F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit("T"),
        _two(F.floor(secs / 3600)),
        F.lit(":"),
        _two(F.floor(secs / 60) % 60),
        F.lit(":"),
        _two(secs % 60),
    )
    return F.concat(text, suffix if isinstance(suffix, Column) else F.lit(suffix))


def iso_utc_from_millis(ms: Column) -> Column:
    """UTC text of epoch milliseconds, milliseconds dropped toward earlier time."""
    return format_epoch_seconds(F.floor(ms / 1000))
