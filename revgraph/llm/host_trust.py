"""Allowing or blocking URLs by rules and by trust that spreads over links between hosts.

Rules decide the URLs they fit.  For all others the links between hosts
decide: hosts whose pages the rules allow pass trust on to hosts they link to,
hosts whose pages the rules block pass distrust back to hosts that link to
them, both as personalised PageRank from these seeds.  Everything is built
from DataFrame expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from revgraph.llm.storage import saved

#: ``(action, host, path)``
Rule = tuple[str, str, str]

_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>\\]+)"""


def _lowered(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(_lowered(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's, as ``rule, action``; else NULL."""
    found = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(len(name + start)).alias("size"), F.lit(name + start).alias("rule"), F.lit(action).alias("action")),
        )
        for action, name, start in rules
    ]
    none = F.lit(None).cast("struct<size: int, rule: string, action: string>")
    return F.array_max(F.array(none, *found))


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst``: each pair of different hosts once, where a page of one links to the other."""
    found = pages.select(url_host(F.col("url")).alias("src"), F.regexp_extract_all("html", F.lit(_LINK), 1).alias("to"))
    found = found.where("size(to) > 0").select("src", F.explode(F.array_distinct("to")).alias("dst"))
    return found.select("src", _lowered(F.col("dst")).alias("dst")).where("src <> '' and src <> dst").distinct()


def spread_scores(seeds: DataFrame, links: DataFrame, damping: float, steps: int, tolerance: float) -> DataFrame:
    """``host, score`` with ``score = seed + damping * sum(score(src) / out-links(src))``.

    ``seeds(host, seed)``, ``links(src, dst)``; at most ``steps`` steps, fewer
    when no score moves by ``tolerance``.  Hosts without a score have 0.
    """
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    links = saved(links.join(degrees, "src"), "host-links")
    scores = seeds.select("host", F.col("seed").alias("score"))
    for _ in range(steps):
        passed = links.join(scores.withColumnRenamed("host", "src"), "src").select(
            F.col("dst").alias("host"), (F.col("score") * damping / F.col("out")).alias("part"), F.lit(0.0).alias("old")
        )
        rows = passed.unionByName(seeds.select("host", F.col("seed").alias("part"), F.lit(0.0).alias("old")))
        rows = rows.unionByName(scores.select("host", F.lit(0.0).alias("part"), F.col("score").alias("old")))
        change = Observation()
        new = rows.groupBy("host").agg(F.sum("part").alias("score"), F.sum("old").alias("old"))
        new = new.observe(change, F.max(F.abs(F.col("score") - F.col("old"))).alias("most"))
        scores = saved(new, "host-scores").select("host", "score")
        if (change.get["most"] or 0.0) < tolerance:
            break
    return scores


def judged_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    damping: float = 0.85,
    steps: int = 1_000,
    tolerance: float = 1e-4,
    block_at: float = 0.5,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages(page_id, url, html)``.

    A host's seeds are the shares of its pages that rules allow and block.
    Where no rule fits, the verdict is ``block`` if the host's distrust is
    above its trust by ``block_at``, as on a host with that share of blocked
    pages; else ``allow``.  A URL that is NULL or has no ``://`` has an empty
    host and path, which nothing links to or from, and is allowed.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda action: F.avg(F.when(F.col("fit.action") == action, 1.0).otherwise(0.0))
    seeds = urls.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    seeds = saved(seeds, "host-seeds")
    links = saved(host_links(pages), "host-pairs")
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    trust = spread_scores(seeds.select("host", F.col("allowed").alias("seed")), links, damping, steps, tolerance)
    distrust = spread_scores(seeds.select("host", F.col("blocked").alias("seed")), back, damping, steps, tolerance)
    scores = (
        trust.select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust"))
        .unionByName(distrust.select("host", F.lit(0.0).alias("trust"), F.col("score").alias("distrust")))
        .groupBy("host")
        .agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    judged = urls.join(scores, "host", "left").select(
        "page_id", "host", "path", "fit", zero("trust"), zero("distrust")
    )
    own = F.when(F.col("distrust") - F.col("trust") >= block_at, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.action", own).alias("verdict"), "trust", "distrust",
    )
