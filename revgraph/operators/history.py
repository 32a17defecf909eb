"""When each link of each article was there: unbroken runs in the revision history.

Every revision is held against the one before it.  An article that holds a
large share of all revisions is cut into blocks, which many tasks share, and
only the links that come or go move on, not every link of every revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgraph.operators.revisions import with_link_set
from revgraph.operators.running import running_sums
from revgraph.session import run_folder
from revgraph.sources.sinks import write_table

BLOCK_REVISIONS = 50_000


def numbered_revisions(revisions: DataFrame, digest: bool = False, nearby: dict[str, Column] | None = None) -> DataFrame:
    """``title, rev_id, link_set, number``: each title's revisions numbered from 1 in order of ``rev_id``.

    Of several records with one id, the one with the largest link list counts.
    With ``digest``, ``link_set`` is the SHA-256 of the set: enough to tell
    whether sets are equal, and smaller to move.  ``nearby`` is that of ``running_sums``.
    """
    chosen = with_link_set(revisions).groupBy("title", "rev_id").agg(F.max("link_set").alias("link_set"))
    if digest:
        chosen = chosen.withColumn("link_set", F.unhex(F.sha2(F.to_json("link_set"), 256)))
    return running_sums(chosen, ["title"], [F.col("rev_id")], {"number": F.lit(1)}, nearby)


def successive_revisions(revisions: DataFrame, block: int = BLOCK_REVISIONS) -> DataFrame:
    """``title, block, cut, number, rev_id, link_set, earlier, last``: each revision with the link set before it.

    Revisions are numbered as by ``numbered_revisions``.  Link sets move once:
    ids alone tell where a title's history of more than ``block`` revisions is
    cut, and the revision before a cut goes to both sides.  ``cut`` marks titles
    with several blocks.  Rows are dealt out by ``title`` and ``block``.
    """
    ids = revisions.select("title", "rev_id")
    long = ids.groupBy("title").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    numbers = running_sums(
        ids.join(long, "title", "left_semi").distinct(), ["title"], [F.col("rev_id")], {"number": F.lit(1)}
    )
    place = F.col("number") % block
    ids_at = lambda at: F.sort_array(F.collect_list(F.when(place == at, F.col("rev_id"))))
    cuts = numbers.where((place <= 1) & (F.col("number") > 1)).groupBy("title").agg(
        ids_at(1).alias("firsts"), ids_at(0).alias("lasts")
    )
    # Two ids for each ``block`` revisions.
    rows = with_link_set(revisions.join(F.broadcast(cuts), "title", "left"))
    own = F.coalesce(F.size(F.filter("firsts", lambda first: first <= F.col("rev_id"))), F.lit(0))
    n_cuts = F.coalesce(F.size("firsts"), F.lit(0))
    rows = rows.select(
        "title", "rev_id", "link_set", F.greatest(own, F.lit(0)).alias("own"), F.greatest(n_cuts, F.lit(0)).alias("n_cuts"), "lasts"
    )
    both = F.array_contains("lasts", F.col("rev_id")) & (F.col("own") < F.col("n_cuts"))
    blocks = F.when(both, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))
    cut = (F.col("n_cuts") > 0).alias("cut")
    rows = rows.select("title", "rev_id", "link_set", "own", "n_cuts", cut, F.explode(blocks).alias("block"))
    chosen = rows.repartition("title", "block").groupBy("title", "block", "cut", "rev_id").agg(
        F.max("link_set").alias("link_set"), F.max("own").alias("own"), F.max("n_cuts").alias("n_cuts")
    )
    in_order = Window.partitionBy("title", "block", "cut").orderBy("rev_id")
    # After a cut the first row is the revision before it.
    ahead = F.col("block").cast("long") * block - F.when(F.col("block") > 0, 1).otherwise(0)
    found = chosen.select(
        "title", "rev_id", "link_set", "own", "block", "cut",
        (F.row_number().over(in_order) + ahead).alias("number"),
        F.lag("link_set").over(in_order).alias("earlier"),
        (F.lead("rev_id").over(in_order).isNull() & (F.col("block") == F.col("n_cuts"))).alias("last"),
    )
    return found.where("own = block").select("title", "block", "cut", "number", "rev_id", "link_set", "earlier", "last")


def link_periods(revisions: DataFrame, block: int = BLOCK_REVISIONS) -> DataFrame:
    """One row per title, link and longest run of successive revisions that list the link.

    ``from_rev_id`` is the run's first revision, ``to_rev_id`` the first one
    without the link (NULL while the link is there), ``n_revisions`` the number
    of revisions in the run.
    """
    none = F.array().cast("array<string>")
    links, earlier = F.coalesce("link_set", none), F.coalesce("earlier", none)
    event = lambda found, starts, number, rev_id: F.struct(
        found.alias("links"), F.lit(starts).alias("starts"), number.alias("number"), rev_id.alias("rev_id")
    )
    number, rev_id = F.col("number"), F.col("rev_id")
    events = successive_revisions(revisions, block).select("title", "block", "cut", F.inline(F.array(
        event(F.array_except(links, earlier), True, number, rev_id),
        event(F.array_except(earlier, links), False, number, rev_id),
        # The place after a title's last revision closes what is still open there.
        event(F.when(F.col("last"), links), False, number + 1, F.lit(None).cast("long")),
    )))
    changes = events.select("title", "block", "cut", "number", "rev_id", "starts", F.explode("links").alias("link"))

    def closed(some: DataFrame, *place: str) -> DataFrame:
        in_order = Window.partitionBy(*place).orderBy("number")
        return some.select(
            "title", "link", "starts",
            F.col("rev_id").alias("from_rev_id"),
            F.lead("rev_id").over(in_order).alias("to_rev_id"),
            (F.lead("number").over(in_order) - F.col("number")).alias("n_revisions"),
        )

    # A title with one block has all its changes in one place already; only
    # those of longer histories have to meet again.
    periods = closed(changes.where("not cut"), "title", "block", "link").unionByName(
        closed(changes.where("cut"), "title", "link")
    )
    return periods.where("starts").drop("starts")


def undone_revisions(revisions: DataFrame) -> DataFrame:
    """``title, rev_id, restored_rev_id, n_undone``: revisions that bring back an earlier set of links.

    ``restored_rev_id`` is the latest earlier revision with the same set and
    ``n_undone`` the number of revisions between the two.  Only the first and
    the last revision of a run with one set are held against other runs, so an
    article that is often edited without a change of links moves few rows.
    """
    # A revision out of reach counts as one with other links.  If its links are
    # the same, the run's parts meet below, with no revision between them.
    other = b""
    beside = {"earlier": F.lag("link_set", 1, other), "later": F.lead("link_set", 1, other)}
    runs = numbered_revisions(revisions, digest=True, nearby=beside).selectExpr(
        "title", "link_set", "number", "rev_id", "link_set <> earlier as starts", "link_set <> later as ends"
    )
    in_order = Window.partitionBy("title", "link_set").orderBy("number")
    found = runs.where("title is not null and (starts or ends)").select(
        "title", "rev_id", "starts",
        F.lag("rev_id").over(in_order).alias("restored_rev_id"),
        (F.col("number") - F.lag("number").over(in_order) - 1).alias("n_undone"),
    )
    return found.where("starts and n_undone > 0").drop("starts")


def revision_editors(revisions: DataFrame) -> DataFrame:
    """``title, rev_id, user_name``: the editor of each revision.

    Of several records with one id, that which counts for the links names the
    editor.  Only where such records name different editors are their links
    compared, so the links of all others stay where they are.
    """
    folder = run_folder(revisions.sparkSession, "editors")
    name = F.struct("editor")
    named = revisions.groupBy("title", "rev_id").agg(F.min(name).alias("first"), F.max(name).alias("last"))
    named = write_table(
        named.select("title", "rev_id", F.col("first.editor").alias("user_name"), (F.col("first") != F.col("last")).alias("disputed")),
        f"{folder}/named",
    )
    # Written, so that Spark knows how few they are before it plans the join.
    disputed = write_table(named.where("disputed").select("title", "rev_id"), f"{folder}/disputed")
    records = with_link_set(revisions.join(disputed, ["title", "rev_id"], "left_semi"))
    chosen = records.groupBy("title", "rev_id").agg(F.max(F.struct("link_set", "ts_raw", "editor")).alias("chosen"))
    return named.where("not disputed").drop("disputed").unionByName(
        chosen.select("title", "rev_id", F.col("chosen.editor").alias("user_name"))
    )


def link_credit(periods: DataFrame, revisions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Who added the links that are there today, and how much rank these pass on.

    ``periods`` are those of ``link_periods``, ``revisions`` has an ``editor``
    and ``ranks`` is ``title, rank``.  One row per ``user_name`` (NULL is one,
    too) and ``link``: ``n_articles`` whose link the user added, ``rank_passed``
    over these links and its ``share`` of what the link receives from all.
    """
    today = periods.where("to_rev_id is null").select("title", "link", F.col("from_rev_id").alias("rev_id"))
    editors = revision_editors(revisions)
    shares = today.groupBy("title").agg(F.count(F.lit(1)).alias("n")).join(ranks, "title").select(
        "title", (F.col("rank") / F.col("n")).alias("passed")
    )
    credited = today.join(editors, ["title", "rev_id"]).join(shares, "title")
    per_editor = credited.groupBy("user_name", "link").agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("passed").alias("rank_passed")
    )
    totals = credited.groupBy("link").agg(F.sum("passed").alias("total"))
    return per_editor.join(totals, "link").select(
        "user_name", "link", "n_articles", "rank_passed", (F.col("rank_passed") / F.col("total")).alias("share")
    )
