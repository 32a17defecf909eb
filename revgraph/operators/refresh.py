"""Settled ranks, and bringing them up to date after some articles changed their links.

Settled ranks are those that a further step would leave as they are.  A
title's *residual* is what the next step would add to its rank.  Ranks are
settled by passing residuals on: a residual is added to its title's rank, and
the title's links pass ``damping`` of it on.  If no residual is above ``0.15 *
error``, no rank is off by more than ``error`` of itself.

When links change, only the titles they led to get a residual.  So ranks saved
with their residuals are refreshed by passing on what the edits changed: links
are read where they lie, and only rows of touched titles move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.operators.pagerank import DAMPING, _cut, _teleport
from revgraph.session import shuffle_partitions

STEPS_PER_CUT = 8


def _vertices(adjacency: DataFrame) -> DataFrame:
    return adjacency.select("title").unionByName(adjacency.select(F.explode("links").alias("title"))).distinct()


def pass_on(adjacency: DataFrame, residuals: DataFrame, error: float, damping: float = DAMPING) -> DataFrame:
    """``title, change, residual`` after ``residuals(title, residual)`` have gone along the links of ``adjacency``."""
    least = _teleport(damping) * error
    n = shuffle_partitions(adjacency.sparkSession)
    lists = adjacency.where(F.size("links") > 0).select("title", "links").repartition(n, "title")
    lists = lists.sortWithinPartitions("title").persist()
    rows = residuals.groupBy("title").agg(F.sum("residual").alias("residual"))
    rows = _cut(rows.select("title", F.lit(0.0).alias("change"), "residual"))
    large = F.abs("residual") > least
    moving = F.when(large, F.col("residual")).otherwise(0.0)
    # A title stands before those that it links to.
    own = F.array("title")
    receivers = F.when(large & F.col("links").isNotNull(), F.concat(own, "links")).otherwise(own)
    given = [
        F.posexplode(receivers).alias("at", "title"),
        (F.col("change") + moving).alias("kept"),
        (F.col("residual") - moving).alias("left"),
        (damping * F.col("residual") / F.size("links")).alias("share"),
    ]
    first = F.col("at") == 0
    change, residual = F.when(first, F.col("kept")).otherwise(0.0), F.when(first, F.col("left")).otherwise(F.col("share"))
    while not rows.where(large).isEmpty():
        for _ in range(STEPS_PER_CUT):
            # One row gives both what stays and what goes on, so a step reads the one before once.
            rows = rows.join(lists, "title", "left").select(*given)
            rows = rows.groupBy("title").agg(F.sum(change).alias("change"), F.sum(residual).alias("residual"))
        rows = _cut(rows)
    lists.unpersist()
    return rows


def settled_ranks(adjacency: DataFrame, error: float = 1e-4, damping: float = DAMPING) -> DataFrame:
    """``title, rank, residual`` of every article and linked title of ``adjacency(title, links)``."""
    start = _vertices(adjacency).select("title", F.lit(_teleport(damping)).alias("residual"))
    return pass_on(adjacency, start, error, damping).select("title", F.col("change").alias("rank"), "residual")


def refreshed_ranks(
    ranks: DataFrame, before: DataFrame, after: DataFrame, error: float = 1e-4, damping: float = DAMPING
) -> DataFrame:
    """``ranks`` of the graph ``before`` brought up to date for the graph ``after``: ``title, rank, residual``.

    Both graphs are ``title, links``, with distinct and sorted links.
    """
    both = before.withColumnRenamed("links", "old").join(after.withColumnRenamed("links", "new"), "title", "full")
    changed = _cut(both.where(~F.col("old").eqNullSafe(F.col("new"))))

    def shares(links: str, sign: int) -> DataFrame:
        rows = changed.where(F.size(links) > 0).join(ranks, "title")
        share = sign * damping * F.col("rank") / F.size(links)
        return rows.select(F.explode(links).alias("title"), share.alias("residual"))

    vertices = _vertices(after)
    new = vertices.join(ranks, "title", "left_anti").select("title", F.lit(_teleport(damping)).alias("residual"))
    kept = ranks.where("residual <> 0").select("title", "residual")
    residuals = kept.unionByName(new).unionByName(shares("old", -1)).unionByName(shares("new", 1))
    changes = pass_on(after, residuals, error, damping)
    moved = ranks.select("title", "rank", F.lit(0.0).alias("residual")).unionByName(
        changes.select("title", F.col("change").alias("rank"), "residual")
    )
    # Titles that nothing links to any more, and that have no article, are gone.
    return moved.join(vertices, "title", "left_semi").groupBy("title").agg(
        F.sum("rank").alias("rank"), F.sum("residual").alias("residual")
    )
