"""From raw dump records to typed revisions, and one revision per article.

Plan shape, chosen for skewed histories (one article may own a large share
of all records):

1. ``parse_records`` is row-local: every record is cut down to a few typed
   columns before anything shuffles.
2. Repeated reads of one block share ``(dump_file, byte_offset)``; they are
   removed with one shuffle on that uniform key (``distinct_records``).
3. Picking a revision per title is an aggregation (``max``/``min`` of an
   ordered struct), so Spark combines each partition's rows for a hot title
   before the exchange instead of sending them all to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgraph.functions import records as R

def parse_records(
    raw: DataFrame, keep_record: bool = False, page_id: bool = False, editor: bool = False
) -> DataFrame:
    """Parse ``raw(dump_file, byte_offset, record)`` into typed columns.

    ``reason`` is NULL for a record that parses and names the first failed
    check otherwise (see ``revgraph.functions.records``).  Fields of a
    malformed record are NULL.  Links keep their repeats and order here.
    ``page_id`` adds the page's number, NULL where it is not a 64-bit integer;
    ``editor`` adds the user's name, NULL where the header has fewer than 6 tokens.

    The work is staged in projections that each compute a value once (the
    line split, the header split, the link line); Catalyst keeps such
    projections apart instead of inlining a costly expression into every
    column that uses it.
    """
    keep = ["record"] if keep_record else []
    stage = raw.select(
        "dump_file", "byte_offset", *keep, R.strip_leading_newlines(F.col("record")).alias("_rec")
    )
    stage = stage.select(
        "dump_file",
        "byte_offset",
        *keep,
        F.col("_rec").contains("\r").alias("_cr"),
        R.record_lines(F.col("_rec")).alias("_lines"),
    )
    stage = stage.select(
        "dump_file",
        "byte_offset",
        *keep,
        "_cr",
        F.size("_lines").alias("_n_lines"),
        R.header_tokens(F.col("_lines")).alias("_header"),
        R.link_line(F.col("_lines")).alias("_line3"),
    )
    stage = stage.select(
        "dump_file",
        "byte_offset",
        *keep,
        R.reason_from_parts(F.col("_cr"), F.col("_n_lines"), F.col("_header")).alias("reason"),
        "_header",
        "_line3",
    )
    ok = F.col("reason").isNull()
    header = F.col("_header")
    ts_raw = R.pick_timestamp(header)
    return stage.select(
        "dump_file",
        "byte_offset",
        "reason",
        F.when(ok, F.get(header, 3)).alias("title"),
        F.when(ok, R.parse_rev_id(F.get(header, 2))).alias("rev_id"),
        F.when(ok, ts_raw).alias("ts_raw"),
        F.when(ok, R.date_of(ts_raw)).alias("rev_date"),
        F.when(ok, R.links_of(F.col("_line3"))).alias("links"),
        F.when(ok, R.token_count(F.col("_line3"))).alias("n_tokens"),
        *([F.when(ok, R.parse_rev_id(F.get(header, 1))).alias("page_id")] if page_id else []),
        *([F.when(ok & (F.size(header) >= 6), F.get(header, F.size(header) - 2)).alias("editor")] if editor else []),
        *keep,
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per ``(dump_file, byte_offset)``; repeated reads are identical.

    Every other column is a function of the record, so removing duplicate
    rows over all columns removes repeated reads.  Grouping on all columns
    plans as a hash aggregate with no buffer, combined on each partition
    before an exchange on all columns, so select what is needed first.
    """
    return df.distinct()


def valid_revisions(raw: DataFrame, *columns: str | Column) -> DataFrame:
    """One typed row per distinct record that parses.

    Columns: dump_file, byte_offset, title, rev_id, ts_raw, rev_date, links
    (repeats kept), n_tokens; or the first two and the ``columns`` named,
    ``page_id`` among the choices, and then only these are shuffled.
    """
    parsed = parse_records(raw, page_id=any(isinstance(c, str) and c == "page_id" for c in columns))
    if columns:
        parsed = parsed.select("dump_file", "byte_offset", "reason", *columns)
    return distinct_records(parsed).where(F.col("reason").isNull()).drop("reason")


def parse_revisions(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Distinct typed revisions of ``raw``; what happens to a malformed record is chosen.

    ``on_error="drop"`` leaves malformed records out (quarantine them with
    ``malformed_records``); ``"fail"`` stops the job with the first reason
    found, as a strict loader would.
    """
    if on_error == "drop":
        return valid_revisions(raw)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    parsed = distinct_records(parse_records(raw))
    # The check sits in a filter, so column pruning cannot drop it.
    message = F.concat(F.lit("malformed revision record: "), F.col("reason"))
    checked = parsed.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).isNull())
    )
    return checked.drop("reason")


def malformed_records(raw: DataFrame) -> DataFrame:
    """One row per distinct record that does not parse, with the first reason."""
    parsed = distinct_records(parse_records(raw, keep_record=True))
    return parsed.where(F.col("reason").isNotNull()).select(
        "dump_file", "byte_offset", "reason", "record"
    )


def without_valid_text(parsed: DataFrame) -> DataFrame:
    """Keep the record text of malformed records only."""
    return parsed.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))


def stage_records(raw: DataFrame, path: str, *columns: str) -> DataFrame:
    """Parse and de-duplicate ``raw`` once, write it to ``path`` and return it read back.

    Jobs that need both the valid revisions and the quarantine read them
    from this one table instead of scanning and parsing the dump twice.  The
    record text is kept only for malformed records, and let go before the
    shuffle.  With ``columns``, only these parsed fields are staged.
    """
    parsed = without_valid_text(parse_records(raw, keep_record=True, editor="editor" in columns))
    if columns:
        parsed = parsed.select("dump_file", "byte_offset", "reason", "record", *columns)
    distinct_records(parsed).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def staged_revisions(staged: DataFrame) -> DataFrame:
    """The valid revisions of a table written by ``stage_records``."""
    return staged.where(F.col("reason").isNull()).drop("reason", "record")


def staged_quarantine(staged: DataFrame) -> DataFrame:
    """The malformed records of a table written by ``stage_records``, with their reasons."""
    return staged.where(F.col("reason").isNotNull()).select(
        "dump_file", "byte_offset", "reason", "record"
    )


def with_link_set(revisions: DataFrame) -> DataFrame:
    """Add ``link_set``: the revision's links made distinct and sorted binary."""
    return revisions.withColumn("link_set", R.distinct_sorted(F.col("links")))


def filter_dates(
    revisions: DataFrame,
    since: dt.date | str | None = None,
    until: dt.date | str | None = None,
) -> DataFrame:
    """Keep revisions dated on or after ``since`` and on or before ``until``.

    Both bounds are inclusive dates; a revision without a date passes
    neither bound.  Filter before picking a revision: the pick then sees
    only the history inside the range.
    """
    out = revisions
    if since is not None:
        out = out.where(F.col("rev_date") >= F.lit(since).cast("date"))
    if until is not None:
        out = out.where(F.col("rev_date") <= F.lit(until).cast("date"))
    return out


def _pick_key(*payload: str) -> Column:
    # Order of preference: revision id, then the sorted distinct link list
    # (element-wise binary, a prefix is smaller), then the timestamp text
    # (NULL smallest).  Payload fields ride along and never decide.
    return F.struct("rev_id", "link_set", "ts_raw", *payload)


def pick_revisions(
    revisions: DataFrame,
    pick: str = "latest",
    payload: tuple[str, ...] = (),
    count_revisions: bool = False,
) -> DataFrame:
    """One row per title: its latest (largest ``rev_id``) or earliest revision.

    Returns ``title, rev_id, ts_raw, links`` (distinct, sorted binary) plus
    the ``payload`` columns, and ``n_revisions`` (rows per title) when
    ``count_revisions`` is set.
    """
    if pick not in ("latest", "earliest"):
        raise ValueError(f"pick must be 'latest' or 'earliest', not {pick!r}")
    chooser = F.max if pick == "latest" else F.min
    aggs = [chooser(_pick_key(*payload)).alias("chosen")]
    if count_revisions:
        aggs.append(F.count(F.lit(1)).alias("n_revisions"))
    picked = with_link_set(revisions).groupBy("title").agg(*aggs)
    cols = [
        F.col("title"),
        F.col("chosen.rev_id").alias("rev_id"),
        F.col("chosen.ts_raw").alias("ts_raw"),
        F.col("chosen.link_set").alias("links"),
    ] + [F.col(f"chosen.{p}").alias(p) for p in payload]
    if count_revisions:
        cols.append(F.col("n_revisions"))
    return picked.select(*cols)


def latest_revisions(revisions: DataFrame, **kw) -> DataFrame:
    return pick_revisions(revisions, "latest", **kw)


def earliest_revisions(revisions: DataFrame, **kw) -> DataFrame:
    return pick_revisions(revisions, "earliest", **kw)


def first_and_last(revisions: DataFrame) -> DataFrame:
    """Each title's earliest and latest revision, picked in one aggregation."""
    return (
        with_link_set(revisions)
        .groupBy("title")
        .agg(F.min(_pick_key()).alias("first"), F.max(_pick_key()).alias("last"))
    )


def link_growth(revisions: DataFrame) -> DataFrame:
    """Links gained, lost and kept between each title's first and latest revision."""
    fl = first_and_last(revisions)
    first_links = F.col("first.link_set")
    last_links = F.col("last.link_set")
    return fl.select(
        "title",
        F.col("first.rev_id").alias("first_rev_id"),
        F.col("last.rev_id").alias("last_rev_id"),
        F.size(first_links).alias("n_first"),
        F.size(last_links).alias("n_last"),
        F.sort_array(F.array_except(last_links, first_links)).alias("gained"),
        F.sort_array(F.array_except(first_links, last_links)).alias("lost"),
    )


def conflicting_revisions(revisions: DataFrame) -> DataFrame:
    """(title, rev_id) pairs recorded more than once with different link lists."""
    return (
        with_link_set(revisions)
        .groupBy("title", "rev_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("link_set").alias("n_variants"),
        )
        .where(F.col("n_variants") > 1)
    )


def dump_file_summary(raw: DataFrame) -> DataFrame:
    """Per dump file: rows read, distinct records, repeats, malformed and valid ones, bytes."""
    per_block = (
        raw.select(
            "dump_file",
            "byte_offset",
            R.malformed_reason(R.strip_leading_newlines(F.col("record"))).isNotNull().alias("bad"),
            (F.octet_length("record") + 2).alias("n_bytes"),
        )
        .groupBy("dump_file", "byte_offset")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("bad").alias("bad"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )
    return (
        per_block.groupBy("dump_file")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_records"),
            F.sum(F.col("bad").cast("long")).alias("n_malformed"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .select(
            "dump_file",
            "n_rows",
            "n_records",
            (F.col("n_rows") - F.col("n_records")).alias("n_repeated"),
            "n_malformed",
            (F.col("n_records") - F.col("n_malformed")).alias("n_valid"),
            "n_bytes",
        )
    )


def renamed_pages(revisions: DataFrame) -> DataFrame:
    """The titles of every page whose revisions stand under several, from ``revisions(page_id, title, rev_id)``.

    ``is_current`` marks the title of the page's largest ``rev_id``; of several
    titles with that id the binary-largest one.
    """
    titles = revisions.where(F.col("page_id").isNotNull()).groupBy("page_id", "title").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.min("rev_id").alias("first_rev_id"), F.max("rev_id").alias("last_rev_id")
    )
    pages = titles.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_titles"), F.max(F.struct("last_rev_id", "title")).alias("last")
    )
    return titles.join(pages.where("n_titles > 1"), "page_id").select(
        *titles.columns, (F.col("title") == F.col("last.title")).alias("is_current")
    )
