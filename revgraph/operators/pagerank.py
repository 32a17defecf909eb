"""Iterative PageRank in the un-normalised form the ranking jobs use.

::

    rank_0(v)   = 1.0                                         for every row of the start state
    rank_k+1(v) = 0.15 + 0.85 * sum(rank_k(u) / |links(u)|)    for every vertex, over u -> v

* Ranks are not normalised by the vertex count.
* A linked title without a row (target-only) joins at step 1, keeps its
  place and passes nothing on; the rank of an article without links is
  lost, not redistributed.  A vertex nobody links to falls to 0.15.
* Self-links count like any other link.

Execution plan per step: link lists are split into chunks of at most
``chunk`` links (an article with a huge link list is spread over several tasks
instead of one) and kept partitioned and sorted by ``(src, chunk)``; the list of
all vertices is kept partitioned and sorted by title.  Each step sends a rank row
once per chunk of its source to the lists, so it sorts and compares one row per
list and not one per link.  It sums shares by destination with partial
aggregation before the exchange, which absorbs heavily linked titles, and joins
the sums to the vertices.  So a step uses the
ranks before it once, and moves rank rows and sums, never edges.  Lineage is
cut through reliable checkpoints or written snapshots in the shared checkpoint
folder, so the plan does not grow with the step count and a lost executor
costs a bounded number of steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from revgraph.session import checkpoint_root, shuffle_partitions

DAMPING = 0.85


CHUNK_LINKS = 50_000


def initial_state(adjacency: DataFrame) -> DataFrame:
    """Every article at rank 1.0, with its links: ``title, rank, links``."""
    return adjacency.select("title", F.lit(1.0).alias("rank"), "links")


def chunk_count(n_links, chunk: int = CHUNK_LINKS):
    """How many pieces a source's links are split into: ``ceil(n_links / chunk)``, at least 1."""
    return F.greatest(F.ceil(F.coalesce(n_links, F.lit(0)) / F.lit(chunk)), F.lit(1)).cast("int")


def weighted_edges(state: DataFrame, keys: tuple[str, ...] = (), chunk: int = CHUNK_LINKS) -> DataFrame:
    """``<keys>, src, piece, dsts, d``: the links of rows that have some, in lists of at most ``chunk``.

    ``d`` is the length of the whole list and ``piece`` numbers its parts.
    """
    pieces = state.where(F.size("links") > 0).select(
        *keys,
        F.col("title").alias("src"),
        F.explode(F.sequence(F.lit(0), chunk_count(F.size("links"), chunk) - 1)).alias("piece"),
        "links",
    )
    return pieces.select(
        *keys,
        "src",
        "piece",
        F.slice("links", F.col("piece") * chunk + 1, F.lit(chunk)).alias("dsts"),
        F.size("links").cast("double").alias("d"),
    )


def _teleport(damping: float) -> float:
    # 1 - 0.85 is 0.15000000000000002 in binary floating point; the rank
    # formula means the decimal 0.15.
    return float(f"{1.0 - damping:.12g}")


def rank_pieces(ranks: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One copy of each rank row per chunk of its links, keyed ``<keys>, src, piece``."""
    return ranks.select(
        *keys,
        F.col("title").alias("src"),
        "rank",
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
    )


def contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``title, share``: each source's rank divided evenly over its links, per link target."""
    return edges.join(rank_pieces(ranks), ["src", "piece"]).select(
        F.explode("dsts").alias("title"), (F.col("rank") / F.col("d")).alias("share")
    )


def vertex_table(state: DataFrame, chunk: int = CHUNK_LINKS) -> DataFrame:
    """``title, pieces``: every article and every linked title once, with the chunks its links take."""
    articles = state.select("title", chunk_count(F.size("links"), chunk).alias("pieces"))
    targets = state.select(F.explode("links").alias("title"), F.lit(1).alias("pieces"))
    return articles.unionByName(targets).groupBy("title").agg(F.max("pieces").alias("pieces"))


def incoming_rank(shares: DataFrame, vertices: DataFrame) -> DataFrame:
    """``title, total, pieces``: the sum of shares each vertex receives, 0 when nothing links to it."""
    totals = shares.groupBy("title").agg(F.sum("share").alias("total"))
    return vertices.join(totals, "title", "left").select(
        "title", F.coalesce("total", F.lit(0.0)).alias("total"), "pieces"
    )


def pagerank_step(
    ranks: DataFrame, edges: DataFrame, vertices: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """One update of ``ranks(title, rank, pieces)`` over ``edges(src, piece, dsts, d)``.

    Every row of ``vertices(title, pieces)`` gets a rank, at least ``1 - damping``.
    """
    return incoming_rank(contributions(edges, ranks), vertices).select(
        "title",
        (F.lit(_teleport(damping)) + F.lit(damping) * F.col("total")).alias("rank"),
        "pieces",
    )


def final_ranks(state: DataFrame) -> DataFrame:
    """The result rows of a state: ``title, rank`` without links."""
    return state.select("title", "rank")


def attach_links(ranks: DataFrame, state: DataFrame) -> DataFrame:
    """Ranks with each row's link list; NULL for titles without a row in ``state``."""
    return ranks.join(state.select("title", "links"), "title", "left")


CUT_EVERY = 5


def _cut(df: DataFrame) -> DataFrame:
    """Save ``df`` to the shared checkpoint folder and continue from the saved copy.

    The rows are cached first so that computing them and writing the
    checkpoint happen in one pass; the checkpoint keeps the hash
    partitioning, so the next join needs no shuffle of the saved side.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def run_pagerank(
    state: DataFrame,
    iterations: int,
    damping: float = DAMPING,
    snapshot: Callable[[int, DataFrame], DataFrame] | None = None,
    tolerance: float | None = None,
    cut_every: int = CUT_EVERY,
    chunk: int = CHUNK_LINKS,
) -> tuple[DataFrame, int]:
    """Run up to ``iterations`` steps from ``state(title, rank, links)``.

    ``snapshot(i, state_i)`` is called with the state after step ``i``
    (``0`` is the start); it must write it and return it read back, and then
    serves as the lineage cut; the links attached to it stay partitioned.  With ``tolerance``, stop after the first
    step whose largest rank change over titles present before and after is
    below it.  Otherwise lineage is cut every ``cut_every`` steps: the steps
    in between run as one job, and a lost executor costs at most that many steps.  A source's links are
    joined in pieces of at most ``chunk``.  Returns
    ``(ranks(title, rank), steps run)``.
    """
    if iterations < 0:
        raise ValueError(f"iterations must be >= 0, got {iterations}")
    spark = state.sparkSession
    n = shuffle_partitions(spark)
    # The start state is computed once; edges, ranks and the links attached
    # to snapshots all read the saved copy instead of re-deriving it.
    if snapshot is not None:
        state = snapshot(0, state.select("title", "rank", "links"))
    else:
        state = _cut(state.select("title", "rank", "links").repartition(n, "title"))
    # Cached rather than checkpointed: a checkpoint would forget the
    # partitioning.  What is lost is made again from the saved state.
    edges = weighted_edges(state, chunk=chunk).repartition(n, "src", "piece")
    edges = edges.sortWithinPartitions("src", "piece").persist()
    vertices = vertex_table(state, chunk).repartition(n, "title").sortWithinPartitions("title").persist()
    kept = [edges, vertices]
    ranks = _with_pieces(state, chunk)
    if snapshot is not None:
        state = state.select("title", "links").repartition(n, "title").sortWithinPartitions("title").persist()
        kept.append(state)
    steps = 0
    for i in range(1, iterations + 1):
        nxt = pagerank_step(ranks, edges, vertices, damping)
        steps = i
        if tolerance is not None:
            # The largest change is observed while the step is computed and
            # saved, so checking it costs no job of its own.
            before = ranks.select("title", F.col("rank").alias("before"))
            observed = Observation()
            nxt = _cut(
                nxt.join(before, "title", "left")
                .withColumn("change", F.abs(F.col("rank") - F.col("before")))
                .observe(observed, F.max("change").alias("change"))
            )
            change = observed.get["change"]
            ranks = nxt.select("title", "rank", "pieces")
            if change is None or change < tolerance:
                break
            continue
        if snapshot is not None and i < iterations:
            # Written with the links, read back without them.
            nxt = snapshot(i, attach_links(nxt, state)).select("title", "rank", "pieces")
        elif i == iterations or i % max(cut_every, 1) == 0:
            nxt = _cut(nxt)
        ranks = nxt
    for table in kept:
        table.unpersist()
    return final_ranks(ranks), steps


def _with_pieces(state: DataFrame, chunk: int) -> DataFrame:
    return state.select("title", "rank", chunk_count(F.size("links"), chunk).alias("pieces"))


def pagerank(
    adjacency: DataFrame,
    iterations: int,
    damping: float = DAMPING,
    snapshot: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` steps, starting every article of ``adjacency`` at 1.0."""
    ranks, _ = run_pagerank(initial_state(adjacency), iterations, damping, snapshot)
    return ranks


def pagerank_to_tolerance(
    adjacency: DataFrame,
    tolerance: float = 1e-6,
    max_iterations: int = 100,
    damping: float = DAMPING,
) -> DataFrame:
    """Step until the largest rank change is below ``tolerance``; adds ``steps``."""
    ranks, steps = run_pagerank(
        initial_state(adjacency), max_iterations, damping, tolerance=tolerance
    )
    return ranks.withColumn("steps", F.lit(steps).cast("int"))
