"""Continue ranking from saved state, for many runs at once.

Each run's state is ``(run_id, title, rank, links)`` saved after some step.
All runs advance together, keyed by ``(run_id, title)``: a run with ``r``
steps left takes part in steps ``1..r`` and keeps its ranks afterwards, so
one pass of ``max(r)`` steps serves every run without a loop per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.operators.pagerank import (
    CHUNK_LINKS,
    DAMPING,
    _cut,
    _teleport,
    chunk_count,
    weighted_edges,
)
from revgraph.session import checkpoint_root, shuffle_partitions


def resume_runs(
    state: DataFrame,
    target: int,
    damping: float = DAMPING,
    snapshot: Callable[[DataFrame], None] | None = None,
    chunk: int = CHUNK_LINKS,
) -> DataFrame:
    """Step every run of ``state(run_id, iteration, title, rank, links)`` up to ``target`` steps.

    A step gives every title in the state or in any list of the run
    ``0.15 + 0.85 * sum(rank(u) / |links(u)|)`` over rows ``u`` listing it;
    rows keep their links and new titles get NULL links.  A run already at
    or past ``target`` is returned unchanged.  ``snapshot(df)`` receives
    ``run_id, iteration, title, rank, links`` of the runs stepped, after
    every step.  A source's links are joined in pieces of at most
    ``chunk``, so one huge list does not land on a single task.  Returns
    ``run_id, title, rank``.
    """
    spark = state.sparkSession
    checkpoint_root(spark)
    n = shuffle_partitions(spark)
    keyed = state.select(
        "run_id",
        "title",
        "rank",
        "links",
        "iteration",
        F.greatest(F.lit(target) - F.col("iteration"), F.lit(0)).alias("left"),
    )
    # Parsed once; edges, ranks and the links of snapshots read the saved copy.
    keyed = _cut(keyed.repartition(n, "run_id", "title"))
    lists = keyed.select("run_id", "title", "links")
    # Cached rather than checkpointed, which would forget the partitioning.
    edges = weighted_edges(keyed, keys=("run_id",), chunk=chunk)
    edges = edges.repartition(n, "run_id", "src", "piece").sortWithinPartitions("run_id", "src", "piece").persist()
    ranks = keyed.select(
        "run_id", "title", "rank", "iteration", "left",
        chunk_count(F.size("links"), chunk).alias("pieces"),
    )
    steps = keyed.agg(F.max("left")).first()[0] or 0
    base = _teleport(damping)
    for k in range(1, steps + 1):
        active = ranks.where(F.col("left") >= k).select(
            "run_id",
            F.col("title").alias("src"),
            "rank",
            "iteration",
            "left",
            F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
        )
        shares = edges.join(active, ["run_id", "src", "piece"]).select(
            "run_id",
            F.explode("dsts").alias("title"),
            (F.col("rank") / F.col("d")).alias("share"),
            F.lit(None).cast("double").alias("old"),
            "iteration",
            "left",
            F.lit(None).cast("int").alias("pieces"),
        )
        keep = ranks.select(
            "run_id", "title", F.lit(0.0).alias("share"), F.col("rank").alias("old"),
            "iteration", "left", "pieces",
        )
        summed = (
            shares.unionByName(keep)
            .groupBy("run_id", "title")
            .agg(
                F.sum("share").alias("total"),
                F.max("old").alias("old"),
                F.max("iteration").alias("iteration"),
                F.max("left").alias("left"),
                F.max("pieces").alias("pieces"),
            )
        )
        ranks = summed.select(
            "run_id",
            "title",
            F.when(F.col("left") >= k, F.lit(base) + F.lit(damping) * F.col("total"))
            .otherwise(F.col("old"))
            .alias("rank"),
            "iteration",
            "left",
            F.coalesce(F.col("pieces"), F.lit(1)).alias("pieces"),
        )
        ranks = _cut(ranks)
        if snapshot is not None:
            stepped = ranks.where(F.col("left") >= k).join(lists, ["run_id", "title"], "left")
            snapshot(
                stepped.select(
                    "run_id",
                    (F.col("iteration") + k).cast("int").alias("iteration"),
                    "title",
                    "rank",
                    "links",
                )
            )
    edges.unpersist()
    return ranks.select("run_id", "title", "rank")
