"""Saved rank state in text form (``rank_snapshots``): reading, writing, checking, resuming.

Functions take ``(spark, base)`` with ``base`` the folder holding
``rank_snapshots.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.operators import audit as AU
from revgraph.operators.resume import resume_runs
from revgraph.session import run_folder, shuffle_partitions
from revgraph.sources import state as ST
from revgraph.sources.sinks import write_table
from revgraph.sources.tables import load_table

RESUME_TARGET = 10
# Of one run and step.
ROWS_PER_FILE = 1_000_000


def snapshot_lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "rank_snapshots")


def typed_state(lines: DataFrame, out: str) -> DataFrame:
    """Typed state rows per snapshot and title, saved in ``out/state``; lines that do not parse go to ``out/quarantine``."""
    ST.invalid_state_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return write_table(ST.read_state_lines(lines), f"{out}/state")


def read_state(spark: SparkSession, base: str) -> DataFrame:
    return typed_state(snapshot_lines(spark, base), run_folder(spark, "read-state"))


def write_state_text(spark: SparkSession, base: str) -> DataFrame:
    return state_text(snapshot_lines(spark, base), run_folder(spark, "write-state-text"))


def state_text(lines: DataFrame, out: str) -> DataFrame:
    """State rows written back in the saved text form, in ``out/text`` with one folder per run and iteration.

    Returns the same lines as the table ``out/lines``.
    """
    table = write_table(ST.state_lines(ST.read_state_lines(lines)), f"{out}/lines")
    ST.write_state_lines(table, f"{out}/text")
    return table


def snapshot_rank_mass(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: vertices, target-only rows, dangling rows, total rank and unlisted link targets."""
    rows = ST.read_state_lines(snapshot_lines(spark, base))
    keys = ["run_id", "iteration"]
    mass = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("links").isNull(), 1)).alias("targets"),
        F.count(F.when(F.size("links") == 0, 1)).alias("dangling"),
        F.sum("rank").alias("total_rank"),
    )
    items = rows.select(*keys, F.explode("links").alias("title")).distinct()
    unlisted = (
        items.join(rows.select(*keys, "title"), keys + ["title"], "left_anti")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("unlisted"))
    )
    return mass.join(unlisted, keys, "left").select(
        *keys,
        F.col("vertices").cast("long").alias("vertices"),
        F.col("targets").cast("long").alias("targets"),
        F.col("dangling").cast("long").alias("dangling"),
        "total_rank",
        F.coalesce("unlisted", F.lit(0)).cast("long").alias("unlisted"),
    )


def latest_snapshots(lines: DataFrame) -> DataFrame:
    """The lines of each run's largest saved iteration."""
    last = lines.groupBy("run_id").agg(F.max("iteration").alias("iteration"))
    return lines.join(last, ["run_id", "iteration"], "left_semi")


def rank_resume(lines: DataFrame, out: str, target: int = RESUME_TARGET) -> DataFrame:
    """Restart every run from its last snapshot and step on to ``target``.

    Writes a Parquet snapshot per run and further step under ``out/state``
    (folders ``run_id=<r>/iteration=<i>``, replaced on a re-run) and returns
    the final ``run_id, title, rank``.
    """
    last = latest_snapshots(lines)
    state = ST.read_state_lines(last)
    sizes = last.groupBy("run_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("files"))
    sizes = write_table(sizes, f"{out}/sizes")
    n = shuffle_partitions(lines.sparkSession)

    def snapshot(df: DataFrame) -> None:
        # A run's rows meet before writing; else every task writes a file for every run.
        file = F.pmod(F.xxhash64("title"), F.col("files"))
        (
            df.join(sizes, "run_id")
            .repartition(n, "run_id", file)
            .drop("files")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "iteration")
            .parquet(f"{out}/state")
        )

    return resume_runs(state, target, snapshot=snapshot)


def rank_resume_job(spark: SparkSession, base: str) -> DataFrame:
    """Load each run's last saved state and continue to step 10, as an unbroken run would."""
    out = run_folder(spark, "rank-resume")
    return write_table(rank_resume(snapshot_lines(spark, base), out), f"{out}/final")


def step_lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "rank_steps")


def rank_audit(lines: DataFrame, out: str) -> DataFrame:
    """Wrong, missing and unexpected titles of every saved step, as the table ``out/faults``.

    Each snapshot is held against one step made from the snapshot before it.
    The parsed state goes to ``out/state`` and lines that do not parse to
    ``out/quarantine``.
    """
    return write_table(AU.step_faults(typed_state(lines, out)), f"{out}/faults")


def rank_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return rank_audit(step_lines(spark, base), run_folder(spark, "rank-audit"))


def rank_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Each title's change of rank from one saved snapshot of a run to the next one saved."""
    return AU.snapshot_changes(ST.read_state_lines(step_lines(spark, base)))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB); the tests compare each query with its statement.

# Valid state lines with their parts, the binary-largest line per snapshot and title.
STATE_ROWS_CTE_SQL = r"""
split_lines AS (
  SELECT run_id, iteration, line, strpos(line, chr(9)) AS tab,
         split_part(line, chr(9), 1) AS title,
         substr(line, strpos(line, chr(9)) + 1) AS after
  FROM rank_snapshots
),
parts AS (
  SELECT *, split_part(after, ' ', 1) AS rank_text,
         substr(after, length(split_part(after, ' ', 1)) + 1) AS tail
  FROM split_lines
),
valid_lines AS (
  SELECT * FROM parts
  WHERE tab > 0 AND title <> ''
    AND regexp_full_match(rank_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND (tail = '' OR tail = ' ' OR regexp_full_match(tail, ' \[.*\]', 's'))
),
state_rows AS (
  SELECT run_id, iteration, title, CAST(rank_text AS DOUBLE) AS rank,
         CASE WHEN starts_with(tail, ' [') THEN
           list_filter(string_split(substr(tail, 3, length(tail) - 3), ','), lambda x: x <> '')
         END AS links
  FROM valid_lines
  QUALIFY row_number() OVER (PARTITION BY run_id, iteration, title ORDER BY line DESC) = 1
)"""

# The same over the runs that were saved after several steps.
STEP_ROWS_CTE_SQL = STATE_ROWS_CTE_SQL.replace("FROM rank_snapshots", "FROM rank_steps")

RANK_AUDIT_SQL = "WITH" + STEP_ROWS_CTE_SQL + r""",
checked AS (
  SELECT DISTINCT s.run_id, s.iteration FROM state_rows s
  WHERE EXISTS (SELECT 1 FROM state_rows p WHERE p.run_id = s.run_id AND p.iteration = s.iteration - 1)
),
items AS (
  SELECT run_id, iteration, unnest(links) AS title, rank / len(links) AS share FROM state_rows WHERE len(links) > 0
),
stepped AS (
  SELECT run_id, iteration + 1 AS iteration, title, 0.15 + 0.85 * sum(share) AS expected
  FROM (SELECT run_id, iteration, title, share FROM items
        UNION ALL SELECT run_id, iteration, title, 0 FROM state_rows)
  GROUP BY ALL
)
SELECT run_id, iteration, title, e.expected, s.rank AS saved
FROM (SELECT * FROM stepped SEMI JOIN checked USING (run_id, iteration)) e
FULL JOIN (SELECT * FROM state_rows SEMI JOIN checked USING (run_id, iteration)) s USING (run_id, iteration, title)
WHERE e.expected IS NULL OR s.rank IS NULL OR abs(s.rank - e.expected) > 0.0001 * abs(e.expected)"""

RANK_SNAPSHOT_DIFF_SQL = "WITH" + STEP_ROWS_CTE_SQL + r""",
pairs AS (
  SELECT run_id, iteration AS iteration_from,
         lead(iteration) OVER (PARTITION BY run_id ORDER BY iteration) AS iteration_to
  FROM (SELECT DISTINCT run_id, iteration FROM state_rows)
),
earlier AS (SELECT p.*, s.title, s.rank FROM pairs p JOIN state_rows s
            ON s.run_id = p.run_id AND s.iteration = p.iteration_from WHERE iteration_to IS NOT NULL),
later AS (SELECT p.*, s.title, s.rank FROM pairs p JOIN state_rows s
          ON s.run_id = p.run_id AND s.iteration = p.iteration_to)
SELECT run_id, iteration_from, iteration_to, title, e.rank AS rank_from, l.rank AS rank_to, l.rank - e.rank AS delta,
       CASE WHEN e.rank IS NULL THEN 'appeared' WHEN l.rank IS NULL THEN 'vanished' ELSE 'kept' END AS change
FROM earlier e FULL JOIN later l USING (run_id, iteration_from, iteration_to, title)"""

READ_STATE_SQL = "WITH" + STATE_ROWS_CTE_SQL + "\nSELECT run_id, iteration, title, rank, links FROM state_rows"

WRITE_STATE_TEXT_SQL = "WITH" + STATE_ROWS_CTE_SQL + r"""
SELECT run_id, iteration, title,
       title || chr(9) || CAST(rank AS VARCHAR)
       || CASE WHEN links IS NULL THEN ' ' ELSE ' [' || array_to_string(list_sort(links), ',') || ']' END
         AS line
FROM state_rows"""

SNAPSHOT_RANK_MASS_SQL = "WITH" + STATE_ROWS_CTE_SQL + r""",
items AS (SELECT DISTINCT run_id, iteration, unnest(links) AS title FROM state_rows),
unlisted AS (
  SELECT run_id, iteration, count(*) AS unlisted FROM items
  WHERE NOT EXISTS (SELECT 1 FROM state_rows s WHERE s.run_id = items.run_id
                    AND s.iteration = items.iteration AND s.title = items.title)
  GROUP BY ALL
)
SELECT m.run_id, m.iteration, m.vertices, m.targets, m.dangling, m.total_rank,
       coalesce(u.unlisted, 0) AS unlisted
FROM (SELECT run_id, iteration, count(*) AS vertices,
             count(*) FILTER (WHERE links IS NULL) AS targets,
             count(*) FILTER (WHERE len(links) = 0) AS dangling,
             sum(rank) AS total_rank
      FROM state_rows GROUP BY ALL) m
LEFT JOIN unlisted u USING (run_id, iteration)"""


def resume_steps_sql(target: int = RESUME_TARGET) -> str:
    """Each run's last snapshot stepped on to ``target``, one CTE per step."""
    parts = [
        "last AS (SELECT run_id, max(iteration) AS iteration FROM rank_snapshots GROUP BY run_id)",
        "start AS (SELECT s.* FROM state_rows s JOIN last USING (run_id, iteration))",
        f"run_left AS (SELECT run_id, greatest({target} - iteration, 0) AS steps_left FROM last)",
        "edges AS (SELECT run_id, title AS src, unnest(links) AS dst,"
        " CAST(len(links) AS DOUBLE) AS d FROM start WHERE len(links) > 0)",
        "ranks0 AS (SELECT run_id, title, rank FROM start)",
    ]
    for k in range(1, target + 1):
        parts.append(
            f"ranks{k} AS (SELECT v.run_id, v.title,"
            f" CASE WHEN rl.steps_left >= {k} THEN 0.15 + 0.85 * coalesce(s.total, 0)"
            f" ELSE p.rank END AS rank"
            f" FROM (SELECT run_id, title FROM ranks{k - 1} UNION SELECT e.run_id, e.dst"
            f" FROM edges e JOIN run_left r USING (run_id) WHERE r.steps_left >= {k}) v"
            f" JOIN run_left rl USING (run_id)"
            f" LEFT JOIN ranks{k - 1} p USING (run_id, title)"
            f" LEFT JOIN (SELECT e.run_id, e.dst AS title, sum(r.rank / e.d) AS total"
            f" FROM edges e JOIN ranks{k - 1} r ON r.run_id = e.run_id AND r.title = e.src"
            f" GROUP BY ALL) s USING (run_id, title))"
        )
    return ",\n".join(parts)


RANK_RESUME_SQL = (
    "WITH" + STATE_ROWS_CTE_SQL + ",\n" + resume_steps_sql()
    + f"\nSELECT run_id, title, rank FROM ranks{RESUME_TARGET}"
)
