"""Mixing sources to target shares by systematic sampling.

A source's target divided by its size is the number of copies expected of
each of its documents.  With the documents in a fixed order, the expected
copies are summed up from a random start, and a document is taken once for
every whole number its part of the sum crosses.  The order goes by size, so
what a source gives in the end stays within about one long document of its
target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgraph.llm.storage import saved

SALTS = 64


def word_count(text: Column) -> Column:
    """How many runs without white space a text has; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], limit: float) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, source_size)``, one row per source.

    Sources in order of their names, NULL last, take the weights in turn and
    share the sum of all sizes by weight.  No target is above ``limit`` times
    the source's size; what that cuts off is shared among the others.
    """
    places = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.array(*(F.lit(float(w)) for w in weights))
    rows = sizes.withColumn("weight", given[(F.row_number().over(places) - 1) % len(weights)])
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(limit)))
    # Sources that reach their limit first come first; each is held against
    # the level that is left once all before it are at theirs.
    whole = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    total = F.sum("source_size").over(whole)
    level = (total - earlier("most")) / (F.sum("weight").over(whole) - earlier("weight"))
    rows = rows.withColumn("full", level * F.col("weight") > F.col("most"))
    rest = total - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(whole)
    free = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    share = F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / free)
    return rows.select("source", "source_size", share.alias("target"))


def mixed_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    limit: float = 3.0,
    seed: int = 0,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with a column ``mix`` that says how often to take each row.

    Only the columns named in ``carry`` move and come back, or all of them.
    ``mix`` holds ``size`` (words), ``source_size``, ``target`` (words the
    source should give) and ``copies``, from 0 up to ``limit`` rounded up.
    The same table and ``seed`` give the same copies again; repeated rows may
    swap theirs.  A NULL source is a source of its own, a NULL or empty text
    has size 0 and is sampled like others.  An empty table stays empty, and a
    column that is already named ``mix`` is replaced.
    """
    # Sizes within about one percent share a class; classes and salts spread a
    # hot source, or one whose texts are all equally long, over many groups.
    place = ("name", "class", "salt")
    size = word_count(F.col("text"))
    kept = [c for c in (docs.columns if carry is None else carry) if c != "mix"]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        "doc_id",
        size.alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"),
    )
    rows = rows.withColumn("class", F.floor(F.log2(F.col("size") + 1.0) * 64).cast("int"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)).cast("int"))

    groups = rows.groupBy(*place).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    groups = saved(groups, "mixture-groups")
    source = F.when(F.col("name") != "", F.substring("name", 2, F.length("name"))).alias("source")
    sizes = groups.groupBy("name").agg(F.sum("words").alias("source_size")).select(source, "source_size")
    targets = source_targets(sizes, weights, limit).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), "source_size", "target"
    )
    # Rows ahead of a group are those of the source's lower classes and of the class's lower salts.
    sum_ahead = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    classes = groups.groupBy("name", "class").agg(F.sum("n").alias("n"))
    classes = classes.select("name", "class", sum_ahead(Window.partitionBy("name").orderBy("class")).alias("lower"))
    groups = groups.withColumn("ahead", sum_ahead(Window.partitionBy("name", "class").orderBy("salt")))
    groups = groups.join(classes, ["name", "class"]).withColumn("ahead", F.col("ahead") + F.col("lower"))
    groups = groups.drop("lower").join(targets, "name")

    placed = rows.join(groups.drop("n", "words"), list(place))
    number = F.col("ahead") + F.row_number().over(Window.partitionBy(*place).orderBy("size", "doc_id"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    placed = placed.withColumn("number", number).withColumn("share", share).withColumn("start", start)
    crossed = F.floor(F.col("number") * F.col("share") + F.col("start")) - F.floor(
        (F.col("number") - 1) * F.col("share") + F.col("start")
    )
    copies = F.least(crossed, F.ceil("share")).cast("long").alias("copies")
    return placed.select("row.*", F.struct("size", "source_size", "target", copies).alias("mix"))
