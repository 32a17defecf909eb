"""Checking saved rank states against each other: replayed steps and differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgraph.operators.pagerank import DAMPING, _teleport

SNAPSHOT = ["run_id", "iteration"]


def replayed_steps(state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``run_id, iteration, title, expected, saved``: each saved step next to the same step made anew.

    ``state(run_id, iteration, title, rank, links)`` holds any number of
    snapshots; every one whose run also has the snapshot before it is checked.
    A step gives each title of the earlier snapshot, listed ones too, ``1 -
    damping`` and its shares; a title that is listed twice gets two.
    ``expected`` is NULL for a title that the step doesn't give, ``saved`` for
    one that the snapshot lacks.

    All snapshots take their step together, in one aggregation by title.
    """
    after = (F.col("iteration") + 1).alias("iteration")
    nothing = F.lit(None).cast("double")
    kept = state.select("run_id", after, "title", F.lit(0.0).alias("share"), nothing.alias("saved"))
    shares = state.where(F.size("links") > 0).select(
        "run_id", after, F.explode("links").alias("title"), (F.col("rank") / F.size("links")).alias("share"), nothing.alias("saved")
    )
    saved = state.select(*SNAPSHOT, "title", nothing.alias("share"), F.col("rank").alias("saved"))
    both = (
        kept.unionByName(shares).unionByName(saved)
        .groupBy(*SNAPSHOT, "title")
        .agg(F.sum("share").alias("total"), F.max("saved").alias("saved"))
    )
    snapshots = state.select(*SNAPSHOT).distinct()
    checked = snapshots.join(snapshots.select("run_id", after), SNAPSHOT, "left_semi")
    expected = F.lit(_teleport(damping)) + F.lit(damping) * F.col("total")
    return both.join(checked, SNAPSHOT, "left_semi").select(*SNAPSHOT, "title", expected.alias("expected"), "saved")


def step_faults(state: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """The titles of ``replayed_steps`` whose saved rank is missing, unexpected or off by more than ``tolerance`` of it."""
    off = F.abs(F.col("saved") - F.col("expected")) > tolerance * F.abs("expected")
    return replayed_steps(state).where(F.col("expected").isNull() | F.col("saved").isNull() | off)


def snapshot_changes(state: DataFrame) -> DataFrame:
    """What changed for each title from one saved snapshot of a run to the next one saved.

    Iterations may be missing between the two.  ``change`` is ``appeared`` or
    ``vanished`` for a title that only one of them has, else ``kept``; ``delta``
    is the change of its rank.
    """
    in_order = Window.partitionBy("run_id").orderBy("iteration")
    pairs = state.select(*SNAPSHOT).distinct().select(
        "run_id", F.col("iteration").alias("iteration_from"), F.lead("iteration").over(in_order).alias("iteration_to")
    ).where("iteration_to is not null")
    nothing = F.lit(None).cast("double")

    def side(name: str, other: str) -> DataFrame:
        rows = state.select("run_id", F.col("iteration").alias(f"iteration_{name}"), "title", F.col("rank").alias(f"rank_{name}"))
        return rows.join(pairs, ["run_id", f"iteration_{name}"]).withColumn(f"rank_{other}", nothing)

    both = side("from", "to").unionByName(side("to", "from"))
    ranks = both.groupBy("run_id", "iteration_from", "iteration_to", "title").agg(
        F.max("rank_from").alias("rank_from"), F.max("rank_to").alias("rank_to")
    )
    change = F.when(F.col("rank_from").isNull(), "appeared").when(F.col("rank_to").isNull(), "vanished").otherwise("kept")
    return ranks.select("*", (F.col("rank_to") - F.col("rank_from")).alias("delta"), change.alias("change"))
