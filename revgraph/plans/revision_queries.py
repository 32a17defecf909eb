"""Revision tables built from the raw dump table ``rev_records``.

Each function takes ``(spark, base)``, where ``base`` is the folder holding
``rev_records.parquet``, and returns a DataFrame.  Jobs that write outputs
put them in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.functions import timestamps as TS
from revgraph.operators import counts, history as HI, revisions as RV
from revgraph.operators.graph import top_by
from revgraph.session import run_folder
from revgraph.sources.sinks import write_pairs, write_table
from revgraph.sources.tables import load_table

AS_OF_DAY = "2004-12-31"


def raw_records(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "rev_records")


def revisions(spark: SparkSession, base: str) -> DataFrame:
    """Valid, distinct revisions of the dump table."""
    return RV.valid_revisions(raw_records(spark, base))


def latest_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Current-article table: each title's latest revision, with its distinct links."""
    return RV.latest_revisions(revisions(spark, base), count_revisions=True)


def earliest_revisions(spark: SparkSession, base: str) -> DataFrame:
    """First-version table: each title's earliest revision, with its distinct links."""
    return RV.earliest_revisions(revisions(spark, base))


def revisions_as_of(spark: SparkSession, base: str, day: str = AS_OF_DAY) -> DataFrame:
    """Each title's latest revision among those dated on or before ``day``."""
    dated = RV.filter_dates(revisions(spark, base), until=day)
    return RV.latest_revisions(dated, payload=("rev_date",)).select(
        "title", "rev_id", "rev_date", "links"
    )


def malformed_records(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot be parsed, each with the first reason it fails."""
    return RV.malformed_records(raw_records(spark, base))


def conflicting_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Revision ids recorded more than once for a title with different link lists."""
    return RV.conflicting_revisions(revisions(spark, base))


def dump_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Ingestion report per dump file."""
    return RV.dump_file_summary(raw_records(spark, base))


def link_growth(spark: SparkSession, base: str) -> DataFrame:
    """Links gained and lost between each article's first and latest revision."""
    return RV.link_growth(revisions(spark, base))


def record_instants(spark: SparkSession, base: str) -> DataFrame:
    """Every valid revision's header timestamp on the UTC timeline, with a validity flag."""
    revs = RV.valid_revisions(raw_records(spark, base), "title", "rev_id", "ts_raw")
    epoch = TS.epoch_millis(F.col("ts_raw"))
    return revs.select(
        "dump_file",
        "byte_offset",
        "title",
        "rev_id",
        "ts_raw",
        epoch.alias("epoch_ms"),
        epoch.isNotNull().alias("ts_valid"),
    )


def most_edited_articles(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` articles with the most revisions, and their share of all revisions."""
    per_title = counts.revision_counts(RV.valid_revisions(raw_records(spark, base), "title"))
    total = per_title.select(F.sum("n_revisions")).scalar()
    top = top_by(per_title, "n_revisions", "title", k)
    return top.select("pos", "title", "n_revisions", (F.col("n_revisions") / total).alias("share"))


def revision_ingest(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Load raw records into a typed revisions table and quarantine the malformed ones.

    Parses the dump once into ``out/staged``, then writes ``out/revisions``
    and ``out/quarantine`` (with a reason per record) from it in overwrite
    mode, so a re-run after a stop leaves each record once; returns the
    revisions table read back.
    """
    staged = RV.stage_records(raw, f"{out}/staged")
    write_table(RV.staged_quarantine(staged), f"{out}/quarantine")
    good = RV.staged_revisions(staged).select(
        "dump_file", "byte_offset", "title", "rev_id", "ts_raw", "rev_date", "links", "n_tokens"
    )
    return write_table(good, f"{out}/revisions")


def revision_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    return revision_ingest(spark, raw_records(spark, base), run_folder(spark, "revision-ingest"))


def revision_count_job(spark: SparkSession, base: str) -> DataFrame:
    return revision_count(raw_records(spark, base), run_folder(spark, "revision-count"))


def revision_count(raw: DataFrame, out: str) -> DataFrame:
    """Revisions per article over the whole history, returned as the table ``out/table``.

    Also writes ``(title,n)`` lines to ``out/pairs`` and malformed records to
    ``out/quarantine``; ``out/staged`` is the parsed dump, no longer needed
    once the job is done.
    """
    staged = RV.stage_records(raw, f"{out}/staged", "title")
    RV.staged_quarantine(staged).write.mode("overwrite").parquet(f"{out}/quarantine")
    result = counts.revision_counts(RV.staged_revisions(staged))
    result = write_table(result, f"{out}/table")
    write_pairs(result, "title", "n_revisions", f"{out}/pairs")
    return result


def outlink_count_job(spark: SparkSession, base: str) -> DataFrame:
    return outlink_count(raw_records(spark, base), run_folder(spark, "outlink-count"))


def outlink_count(raw: DataFrame, out: str) -> DataFrame:
    """Link-line tokens and links per article over all revisions, returned as the table ``out/table``.

    Also writes ``(title,n_links)`` lines to ``out/pairs``.
    """
    revs = RV.valid_revisions(raw, "title", "n_tokens", F.size("links").alias("n_links"))
    result = write_table(counts.outlink_totals(revs), f"{out}/table")
    write_pairs(result, "title", "n_links", f"{out}/pairs")
    return result


def link_history(raw: DataFrame, out: str) -> DataFrame:
    """The periods in which each article linked to each title, as the table ``out/periods``.

    Malformed records go to ``out/quarantine``; ``out/staged`` is the parsed
    dump, no longer needed once the job is done.
    """
    staged = RV.stage_records(raw, f"{out}/staged", "title", "rev_id", "links")
    write_table(RV.staged_quarantine(staged), f"{out}/quarantine")
    return write_table(HI.link_periods(RV.staged_revisions(staged)), f"{out}/periods")


def link_history_job(spark: SparkSession, base: str) -> DataFrame:
    return link_history(raw_records(spark, base), run_folder(spark, "link-history"))


def undone_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Revisions that restore an article's earlier links: traces of vandalism and edit wars."""
    return HI.undone_revisions(RV.valid_revisions(raw_records(spark, base), "title", "rev_id", "links"))


def renamed_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages whose revisions stand under several titles, by a move or a badly written header."""
    return RV.renamed_pages(RV.valid_revisions(raw_records(spark, base), "page_id", "title", "rev_id"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, over the tables registered as views under their
# names) stating what the queries above return.  The tests compare each query
# with its statement.

# Shared CTEs: distinct records, the first failed check, and parsed revisions.
REVISIONS_CTE_SQL = r"""
records AS (
  SELECT dump_file, byte_offset, any_value(record) AS record
  FROM rev_records GROUP BY dump_file, byte_offset
),
split AS (
  SELECT dump_file, byte_offset, record, rec,
         string_split(rec, chr(10)) AS lines,
         string_split(string_split(rec, chr(10))[1], ' ') AS h
  FROM (SELECT *, regexp_replace(record, '^\n+', '') AS rec FROM records)
),
checked AS (
  SELECT *, CASE
      WHEN contains(rec, chr(13)) THEN 'carriage_return'
      WHEN len(lines) < 4 THEN 'short_record'
      WHEN len(h) < 4 THEN 'short_header'
      WHEN NOT regexp_full_match(h[3], '[+-]?[0-9]+') OR TRY_CAST(h[3] AS BIGINT) IS NULL
        THEN 'bad_rev_id'
    END AS reason
  FROM split
),
parsed AS (
  SELECT dump_file, byte_offset, h[4] AS title, TRY_CAST(h[3] AS BIGINT) AS rev_id,
         CASE WHEN regexp_full_match(h[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?') THEN h[5]
              WHEN regexp_full_match(h[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?') THEN h[6]
         END AS ts_raw,
         list_filter(string_split(lines[4], ' ')[2:], lambda x: x <> '') AS links,
         CAST(len(string_split(rtrim(lines[4], ' '), ' ')) AS INTEGER) AS n_tokens
  FROM checked WHERE reason IS NULL
),
revisions AS (
  SELECT *, TRY_CAST(substr(ts_raw, 1, 10) AS DATE) AS rev_date,
         list_sort(list_distinct(links)) AS link_set
  FROM parsed
)"""

# Latest revision per title with its revision count.
LATEST_CTE_SQL = r"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY title
                ORDER BY rev_id DESC, link_set DESC, ts_raw DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY title) AS n_revisions
    FROM revisions)
  WHERE rn = 1
)"""

# Earliest revision per title.
EARLIEST_CTE_SQL = r"""
earliest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY title
                ORDER BY rev_id ASC, link_set ASC, ts_raw ASC NULLS FIRST) AS rn
    FROM revisions)
  WHERE rn = 1
)"""

LATEST_REVISIONS_SQL = (
    "WITH" + REVISIONS_CTE_SQL + "," + LATEST_CTE_SQL
    + "\nSELECT title, rev_id, ts_raw, link_set AS links, n_revisions FROM latest"
)

EARLIEST_REVISIONS_SQL = (
    "WITH" + REVISIONS_CTE_SQL + "," + EARLIEST_CTE_SQL
    + "\nSELECT title, rev_id, ts_raw, link_set AS links FROM earliest"
)

REVISIONS_AS_OF_SQL = (
    "WITH" + REVISIONS_CTE_SQL + r""",
dated AS (SELECT * FROM revisions WHERE rev_date <= DATE '2004-12-31'),
picked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY title
                ORDER BY rev_id DESC, link_set DESC, ts_raw DESC NULLS LAST) AS rn
    FROM dated)
  WHERE rn = 1
)
SELECT title, rev_id, rev_date, link_set AS links FROM picked"""
)

MALFORMED_RECORDS_SQL = (
    "WITH" + REVISIONS_CTE_SQL
    + "\nSELECT dump_file, byte_offset, reason, record FROM checked WHERE reason IS NOT NULL"
)

REVISION_INGEST_SQL = (
    "WITH" + REVISIONS_CTE_SQL
    + "\nSELECT dump_file, byte_offset, title, rev_id, ts_raw, rev_date, links, n_tokens"
    + " FROM revisions"
)

CONFLICTING_REVISIONS_SQL = (
    "WITH" + REVISIONS_CTE_SQL + r"""
SELECT title, rev_id, count(*) AS n_records, count(DISTINCT link_set) AS n_variants
FROM revisions GROUP BY title, rev_id HAVING count(DISTINCT link_set) > 1"""
)

DUMP_FILE_SUMMARY_SQL = (
    "WITH" + REVISIONS_CTE_SQL + r""",
raw_counts AS (SELECT dump_file, count(*) AS n_rows FROM rev_records GROUP BY dump_file)
SELECT c.dump_file, r.n_rows, count(*) AS n_records, r.n_rows - count(*) AS n_repeated,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_malformed,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       CAST(sum(octet_length(encode(record)) + 2) AS BIGINT) AS n_bytes
FROM checked c JOIN raw_counts r USING (dump_file)
GROUP BY c.dump_file, r.n_rows"""
)

LINK_GROWTH_SQL = (
    "WITH" + REVISIONS_CTE_SQL + "," + LATEST_CTE_SQL + "," + EARLIEST_CTE_SQL + r"""
SELECT l.title, e.rev_id AS first_rev_id, l.rev_id AS last_rev_id,
       CAST(len(e.link_set) AS INTEGER) AS n_first, CAST(len(l.link_set) AS INTEGER) AS n_last,
       list_sort(list_filter(l.link_set, lambda x: NOT list_contains(e.link_set, x))) AS gained,
       list_sort(list_filter(e.link_set, lambda x: NOT list_contains(l.link_set, x))) AS lost
FROM latest l JOIN earliest e USING (title)"""
)

INSTANT_CTE_SQL = r"""
instants AS (
  SELECT *, CASE WHEN ok THEN local_ms - offset_ms END AS epoch_ms
  FROM (
    SELECT *,
      coalesce(regexp_full_match(ts_raw,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
        AND local_ms IS NOT NULL
        AND (substr(ts_raw, 20) = 'Z' OR off_m < 60), false) AS ok
    FROM (
      SELECT *,
        epoch_ms(TRY_STRPTIME(substr(ts_raw, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS local_ms,
        TRY_CAST(substr(ts_raw, 24, 2) AS BIGINT) AS off_m,
        CASE WHEN substr(ts_raw, 20) = 'Z' THEN 0
             ELSE (CASE WHEN substr(ts_raw, 20, 1) = '-' THEN -1 ELSE 1 END)
                  * (TRY_CAST(substr(ts_raw, 21, 2) AS BIGINT) * 3600000
                     + TRY_CAST(substr(ts_raw, 24, 2) AS BIGINT) * 60000)
        END AS offset_ms
      FROM instant_input))
)"""

RECORD_INSTANTS_SQL = (
    "WITH" + REVISIONS_CTE_SQL + ",\ninstant_input AS (SELECT * FROM revisions)," + INSTANT_CTE_SQL
    + "\nSELECT dump_file, byte_offset, title, rev_id, ts_raw, epoch_ms, ok AS ts_valid FROM instants"
)

REVISION_COUNT_SQL = (
    "WITH" + REVISIONS_CTE_SQL
    + "\nSELECT title, count(*) AS n_revisions FROM revisions GROUP BY title"
)

OUTLINK_COUNT_SQL = (
    "WITH" + REVISIONS_CTE_SQL + r"""
SELECT title, CAST(sum(n_tokens) AS BIGINT) AS n_tokens, CAST(sum(len(links)) AS BIGINT) AS n_links
FROM revisions GROUP BY title"""
)

MOST_EDITED_SQL = (
    "WITH" + REVISIONS_CTE_SQL + r""",
counts AS (SELECT title, count(*) AS n_revisions FROM revisions GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY n_revisions DESC, title ASC) AS INTEGER) AS pos,
       title, n_revisions, n_revisions / (SELECT sum(n_revisions) FROM counts) AS share
FROM counts ORDER BY n_revisions DESC, title ASC LIMIT 100"""
)

LINK_HISTORY_SQL = (
    "WITH" + REVISIONS_CTE_SQL + r""",
chosen AS (
  SELECT title, rev_id, link_set, row_number() OVER (PARTITION BY title ORDER BY rev_id) AS number,
         lead(rev_id) OVER (PARTITION BY title ORDER BY rev_id) AS next_rev_id
  FROM (SELECT title, rev_id, max(link_set) AS link_set FROM revisions GROUP BY title, rev_id)
),
listed AS (
  SELECT *, number - row_number() OVER (PARTITION BY title, link ORDER BY number) AS run
  FROM (SELECT title, rev_id, next_rev_id, number, unnest(link_set) AS link FROM chosen)
)
SELECT title, link, min(rev_id) AS from_rev_id, arg_max(next_rev_id, number) AS to_rev_id, count(*) AS n_revisions
FROM (SELECT * REPLACE (coalesce(next_rev_id, -9223372036854775808) AS next_rev_id) FROM listed)
GROUP BY title, link, run"""
)
LINK_HISTORY_SQL = (
    "SELECT * REPLACE (nullif(to_rev_id, -9223372036854775808) AS to_rev_id) FROM (" + LINK_HISTORY_SQL + ")"
)

UNDONE_REVISIONS_SQL = (
    "WITH" + REVISIONS_CTE_SQL + r""",
chosen AS (
  SELECT title, rev_id, link_set, row_number() OVER (PARTITION BY title ORDER BY rev_id) AS number
  FROM (SELECT title, rev_id, max(link_set) AS link_set FROM revisions GROUP BY title, rev_id)
)
SELECT title, rev_id, lag(rev_id) OVER same AS restored_rev_id, number - lag(number) OVER same - 1 AS n_undone
FROM chosen
WINDOW same AS (PARTITION BY title, link_set ORDER BY number)
QUALIFY n_undone > 0"""
)

RENAMED_PAGES_SQL = (
    "WITH" + REVISIONS_CTE_SQL + r""",
titles AS (
  SELECT TRY_CAST(h[2] AS BIGINT) AS page_id, p.title, count(*) AS n_revisions,
         min(p.rev_id) AS first_rev_id, max(p.rev_id) AS last_rev_id
  FROM parsed p JOIN checked c USING (dump_file, byte_offset)
  WHERE regexp_full_match(h[2], '[+-]?[0-9]+') AND TRY_CAST(h[2] AS BIGINT) IS NOT NULL
  GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY last_rev_id DESC, title DESC) = 1 AS is_current
FROM titles QUALIFY count(*) OVER (PARTITION BY page_id) > 1"""
)
