"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from revgraph.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable over ``links(a, b)``, for every linked id.

    Links have no direction.  Each pass first ties every larger neighbour of
    an id to the id's smallest neighbour, then does the same among smaller
    neighbours; trees flatten in a logarithmic number of passes and no id's
    neighbours are ever gathered in one place.  Passes end when the links no
    longer change.  Rows with a NULL end, and links of an id with itself, say
    nothing and are left out; an empty table gives an empty result.
    """
    stars = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    stars, before = _observed(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars, now = _observed(small.unionByName(low.withColumnRenamed("m", "v")).distinct())
        if now == before:
            break
        before = now
    roots = stars.select(F.col("v").alias("id")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("id"))
    )


def component_ids(links: DataFrame, classes: DataFrame) -> DataFrame:
    """``item, component_id`` for every row of ``classes(item, id)``.

    ``links(a, b)`` join items; ``component_id`` is the smallest ``id`` among
    the items reachable from an item, itself included.
    """
    linked = connected_components(links).withColumnRenamed("id", "item").join(classes, "item")
    lowest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = linked.join(lowest, "component").select("item", "component_id")
    return classes.join(linked, "item", "left").select("item", F.coalesce("component_id", "id").alias("component_id"))


def _observed(stars: DataFrame) -> tuple[DataFrame, tuple[int, int, int]]:
    """Save the links; their number and two checksums are taken while they are written."""
    seen = Observation()
    table = saved(
        stars.observe(
            seen,
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("u", "v")).alias("x"),
            F.bit_xor(F.xxhash64("v", "u")).alias("y"),
        ),
        "components",
    )
    got = seen.get
    return table, (got["n"], got["x"], got["y"])
