"""The link graph of chosen revisions, and its profiles.

``adjacency`` is one row per article: ``title`` and ``links`` (distinct).
Vertices are the articles plus every title linked to; a linked title with no
row of its own is *target-only*, an article with no links is *dangling*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_edges(adjacency: DataFrame) -> DataFrame:
    """One row per link: ``src, dst, out_degree`` (the source's distinct link count)."""
    return adjacency.select(
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        F.size("links").alias("out_degree"),
    )


def vertex_table(adjacency: DataFrame) -> DataFrame:
    """One row per vertex with its degrees and article facts.

    Columns: title, is_article, in_degree (edges ending here, a self-link
    included), out_degree (NULL for a target-only title), self_link,
    n_revisions (when ``adjacency`` carries it, else NULL).  Built as a union
    of article rows and incoming-edge rows aggregated by title, so a heavily
    linked title is summed partially on every partition before the shuffle.
    """
    has_counts = "n_revisions" in adjacency.columns
    articles = adjacency.select(
        "title",
        F.lit(True).alias("is_article"),
        F.lit(0).cast("long").alias("incoming"),
        F.size("links").alias("out_degree"),
        F.array_contains("links", F.col("title")).alias("self_link"),
        (F.col("n_revisions") if has_counts else F.lit(None).cast("long")).alias("n_revisions"),
    )
    incoming = adjacency.select(
        F.explode("links").alias("title"),
        F.lit(False).alias("is_article"),
        F.lit(1).cast("long").alias("incoming"),
        F.lit(None).cast("int").alias("out_degree"),
        F.lit(None).cast("boolean").alias("self_link"),
        F.lit(None).cast("long").alias("n_revisions"),
    )
    return (
        articles.unionByName(incoming)
        .groupBy("title")
        .agg(
            F.max("is_article").alias("is_article"),
            F.sum("incoming").alias("in_degree"),
            F.max("out_degree").alias("out_degree"),
            F.max("self_link").alias("self_link"),
            F.max("n_revisions").alias("n_revisions"),
        )
    )


def in_degree_counts(adjacency: DataFrame) -> DataFrame:
    return vertex_table(adjacency).select(
        "title", "in_degree", F.col("out_degree").cast("long").alias("out_degree"), "is_article"
    )


def target_only_titles(adjacency: DataFrame) -> DataFrame:
    """Linked titles without a row of their own, with the number of articles linking to them."""
    return (
        vertex_table(adjacency)
        .where(~F.col("is_article"))
        .select("title", F.col("in_degree").alias("n_sources"))
    )


def articles_without_inlinks(adjacency: DataFrame) -> DataFrame:
    return (
        vertex_table(adjacency)
        .where(F.col("is_article") & (F.col("in_degree") == 0))
        .select("title", "out_degree")
    )


def dangling_articles(adjacency: DataFrame) -> DataFrame:
    cols = ["title", "rev_id"] + (["n_revisions"] if "n_revisions" in adjacency.columns else [])
    return adjacency.where(F.size("links") == 0).select(*cols)


def self_linking_articles(adjacency: DataFrame) -> DataFrame:
    return adjacency.where(F.array_contains("links", F.col("title"))).select(
        "title", F.size("links").alias("out_degree")
    )


def graph_summary(adjacency: DataFrame) -> DataFrame:
    """One row: revisions, articles, edges, vertices, dangling, self_links, no_inlinks.

    ``revisions`` is the sum of ``n_revisions`` over articles.  Everything
    comes from one global aggregation over the vertex table.
    """
    v = vertex_table(adjacency)
    art = F.col("is_article")
    return v.agg(
        F.sum("n_revisions").cast("long").alias("revisions"),
        F.count(F.when(art, 1)).cast("long").alias("articles"),
        F.sum("out_degree").cast("long").alias("edges"),
        F.count(F.lit(1)).cast("long").alias("vertices"),
        F.count(F.when(art & (F.col("out_degree") == 0), 1)).cast("long").alias("dangling"),
        F.count(F.when(F.col("self_link"), 1)).cast("long").alias("self_links"),
        F.count(F.when(art & (F.col("in_degree") == 0), 1)).cast("long").alias("no_inlinks"),
    ).select(
        F.coalesce("revisions", F.lit(0)).alias("revisions"),
        "articles",
        F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
        "vertices",
        "dangling",
        "self_links",
        "no_inlinks",
    )


def top_by(df: DataFrame, value: str, key: str, k: int = 100) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending, with ``pos`` 1..k.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most k rows per partition, so no full sort or single-task
    gather of the input happens.
    """
    from pyspark.sql import Window

    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("pos"), *df.columns)
