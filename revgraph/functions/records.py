"""Column expressions that take a raw revision record apart.

A record is one blank-line-separated block of a dump.  Its lines are split
at ``\\n`` and each line at single spaces; positions count from 0:

* line 0, the header ``REVISION page_id rev_id title timestamp user user_id``:
  token 2 is the revision id, token 3 the title, and the timestamp is token
  4 (or token 5 when a title written with a space pushed it along);
* line 3, normally ``MAIN`` followed by the linked titles.

All expressions are built-in Spark SQL functions, so they run inside
whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header token positions that may hold the revision timestamp, in the order tried.
TIMESTAMP_TOKENS = (4, 5)

# A timestamp token: a date, optionally followed by 'T' and a time of day.
DATE_TOKEN_PATTERN = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z"

# A revision id: a base-10 integer with an optional sign.
REV_ID_PATTERN = r"^[+-]?[0-9]+\z"

# Quarantine reasons, in the order the checks run.
REASON_CARRIAGE_RETURN = "carriage_return"
REASON_SHORT_RECORD = "short_record"
REASON_SHORT_HEADER = "short_header"
REASON_BAD_REV_ID = "bad_rev_id"


def strip_leading_newlines(record: Column) -> Column:
    """Drop the newlines a doubled blank line leaves in front of a block."""
    return F.ltrim(record, F.lit("\n"))


def record_lines(record: Column) -> Column:
    return F.split(record, "\n")


def header_tokens(lines: Column) -> Column:
    return F.split(F.get(lines, 0), " ")


def link_line(lines: Column) -> Column:
    return F.get(lines, 3)


def parse_rev_id(token: Column) -> Column:
    """The token as a bigint, or NULL unless it is a 64-bit base-10 integer."""
    return F.when(token.rlike(REV_ID_PATTERN), token.try_cast("bigint"))


def pick_timestamp(header: Column, positions=TIMESTAMP_TOKENS) -> Column:
    """The first header token at ``positions`` that looks like a date, else NULL."""
    expr = None
    for pos in positions:
        token = F.get(header, pos)
        cond = token.rlike(DATE_TOKEN_PATTERN)
        expr = F.when(cond, token) if expr is None else expr.when(cond, token)
    return expr


def date_of(ts_raw: Column) -> Column:
    """The calendar date written in the first ten characters, NULL if impossible."""
    return F.substring(ts_raw, 1, 10).try_cast("date")


def links_of(line: Column) -> Column:
    """Tokens after the tag, with the empty ones a doubled or trailing space leaves dropped."""
    tokens = F.split(line, " ")
    return F.array_remove(F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), "")


def token_count(line: Column) -> Column:
    """Pieces of the line after trailing spaces are trimmed, tag and empty pieces included."""
    return F.size(F.split(F.rtrim(line), " "))


def distinct_sorted(links: Column) -> Column:
    """A link list made distinct and sorted in binary order (no lambda, so it is code-generated)."""
    return F.sort_array(F.array_distinct(links))


def reason_from_parts(has_cr: Column, n_lines: Column, header: Column) -> Column:
    """The first failed check, from a record's parts, or NULL if it parses."""
    return (
        F.when(has_cr, F.lit(REASON_CARRIAGE_RETURN))
        .when(n_lines < 4, F.lit(REASON_SHORT_RECORD))
        .when(F.size(header) < 4, F.lit(REASON_SHORT_HEADER))
        .when(parse_rev_id(F.get(header, 2)).isNull(), F.lit(REASON_BAD_REV_ID))
    )


def malformed_reason(record: Column) -> Column:
    """The first check the (newline-stripped) record fails, or NULL if it parses."""
    lines = record_lines(record)
    return reason_from_parts(record.contains("\r"), F.size(lines), header_tokens(lines))
