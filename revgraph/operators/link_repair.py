"""Links that miss their article only by the first letter's case or by Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revgraph.functions.records import distinct_sorted


@F.pandas_udf(StringType())
def _composed(titles: pd.Series) -> pd.Series:
    return titles.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def title_form(title: Column) -> Column:
    """The title in Unicode's composed form (NFC), a first letter a-z turned into A-Z."""
    composed = _composed(title)
    first = F.substring(composed, 1, 1)
    return F.when(first.rlike("^[a-z]"), F.concat(F.upper(first), F.substring(composed, 2, 2**31 - 1))).otherwise(composed)


def repair_targets(adjacency: DataFrame) -> DataFrame:
    """``link, target, n_targets``: each linked title without an article, and the articles of the same form.

    Every title is looked at once, however many articles link to it.
    """
    articles = adjacency.select("title")
    links = adjacency.select(F.explode("links").alias("title")).distinct()
    broken = links.join(articles, "title", "left_anti").select(F.col("title").alias("link"), title_form(F.col("title")).alias("form"))
    forms = articles.groupBy(title_form(F.col("title")).alias("form")).agg(F.collect_list("title").alias("targets"))
    return broken.join(forms, "form").select(
        "link", F.explode("targets").alias("target"), F.size("targets").cast("long").alias("n_targets")
    )


def broken_links(adjacency: DataFrame, targets: DataFrame) -> DataFrame:
    """``title, link, target, n_targets``: the links of every article that ``targets`` can repair."""
    return adjacency.select("title", F.explode("links").alias("link")).join(targets, "link").select(
        "title", "link", "target", "n_targets"
    )


def repaired_links(adjacency: DataFrame, targets: DataFrame) -> DataFrame:
    """``title, links``: every article's distinct links, with those that have a single target replaced by it."""
    sure = targets.where("n_targets = 1").select("link", "target")
    links = adjacency.select("title", F.explode_outer("links").alias("link")).join(sure, "link", "left")
    # An article without links has one row with a NULL link, which no list takes up.
    return links.groupBy("title").agg(distinct_sorted(F.collect_set(F.coalesce("target", "link"))).alias("links"))
