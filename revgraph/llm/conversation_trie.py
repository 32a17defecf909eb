"""The prefix trie of conversations, with sums over subtrees.

A node stands for the first turns that some conversations share.  It is named
by the smallest id among them and its depth.  Such a conversation owns a chain
of nodes down to its last turn, and the way from any node up to the root is the
way along the conversation that owns it.

Sums over subtrees are made by centroid decomposition.  The centroid of a
component is its deepest node with more than half of the component's weight
below it; all nodes above half lie on its way to the component's top.  The total
below the centroid belongs to each of these.  Then the centroid is taken out,
and what hung below it and what is left above go on as components of at most
half the weight.  So even a conversation of a million turns takes some twenty
steps, and all components take a step together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.operators.running import running_sums
from revgraph.llm.storage import saved

BLOCK_IDS = 1000


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, key, size``: every turn's number from 1, a digest of its role and text, and the text's length."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)).alias("key"),
        F.char_length(text).cast("long").alias("size"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("key")]
    return running_sums(turns, ["conv_id"], order, {"depth": F.lit(1)}).drop("turn")


def trie_paths(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Every conversation's way down the trie, with the facts of each node: one row per conversation and depth.

    ``owner`` and ``depth`` name the node.  ``n_convs`` conversations start
    with its turns, ``size`` is its last text's length, ``weight`` counts these
    conversations' turns from here on, and ``is_leaf`` says that none goes
    further.  The conversation itself has ``n_turns`` in all.
    """
    lengths = turns.select("conv_id", F.lit(1).alias("n")).unionByName(conv_ids.select("conv_id", F.lit(0).alias("n")))
    lengths = saved(lengths.groupBy("conv_id").agg(F.sum("n").alias("n_turns")), "conversation-lengths")
    # A prefix is known by its depth and two sums of hashes of its turns and their places.
    halves = (F.xxhash64("depth", F.substring("key", start, 16)).cast("decimal(20, 0)") for start in (1, 17))
    way = running_sums(turns, ["conv_id"], [F.col("depth")], dict(zip(("first", "second"), halves)))
    nothing = F.lit(0).cast("decimal(30, 0)")
    root = lengths.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), "n_turns",
        nothing.alias("first"), nothing.alias("second"),
    )
    way = way.join(lengths, "conv_id").select(root.columns).unionByName(root)
    node = ["depth", "first", "second"]
    nodes = way.groupBy(*node).agg(
        F.min("conv_id").alias("owner"),
        F.count("conv_id").alias("n_convs"),
        F.max("size").alias("size"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"),
        (F.max("n_turns") == F.col("depth")).alias("is_leaf"),
    )
    return way.drop("size").join(nodes, node).drop("first", "second")


def subtree_sums(paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """``owner, depth`` and the sums of ``values`` over the subtree of every node of ``paths``.

    ``paths`` has ``conv_id, depth, owner, weight`` for every conversation that
    owns a node, from the root down.
    """
    is_owner = F.col("conv_id") == F.col("owner")
    root = paths.where(is_owner & (F.col("depth") == 0)).select("owner", "weight").first()
    if root is None:
        return paths.select("owner", "depth", *values)
    top = ["top_owner", "top_depth"]
    rows = paths.select(
        "conv_id", "depth", "owner", "weight", *values,
        F.lit(root["owner"]).alias("top_owner"), F.lit(0).cast("long").alias("top_depth"),
        F.lit(root["weight"]).alias("whole"),
    )
    steps = []
    while True:
        heavy = 2 * F.col("weight") > F.col("whole")
        centroids = rows.where(heavy & is_owner).groupBy(*top).agg(F.min(F.struct("weight", "depth", "owner")).alias("c"))
        placed = rows.join(centroids, top)
        at_centroid = (F.col("depth") == F.col("c.depth")) & (F.col("owner") == F.col("c.owner"))
        # Conversations that pass the centroid, with the node they go on to.
        passing = (
            placed.where(F.col("depth").between(F.col("c.depth"), F.col("c.depth") + 1))
            .groupBy(*top, "conv_id")
            .agg(
                F.max(at_centroid).alias("passes"),
                F.max(F.when(F.col("depth") > F.col("c.depth"), F.struct("owner", "weight"))).alias("child"),
            )
            .where("passes")
        )
        step = placed.join(passing, [*top, "conv_id"], "left").select(
            *rows.columns, "c", "child",
            heavy.alias("above"),
            (F.col("passes").isNotNull() & (F.col("depth") >= F.col("c.depth"))).alias("below"),
        )
        step = saved(step, "trie-step")
        steps.append(step.where(is_owner & (F.col("above") | F.col("below"))))
        split = lambda inside, outside: F.when(F.col("below"), inside).otherwise(outside)
        left = F.col("weight") - F.when(F.col("above"), F.col("c.weight")).otherwise(0)
        rows = step.where(~at_centroid).select(
            "conv_id", "depth", "owner", split(F.col("weight"), left).alias("weight"), *values,
            split(F.col("child.owner"), F.col("top_owner")).alias("top_owner"),
            split(F.col("c.depth") + 1, F.col("top_depth")).alias("top_depth"),
            split(F.col("child.weight"), F.col("whole") - F.col("c.weight")).alias("whole"),
        )
        if rows.isEmpty():
            break
    found = reduce(DataFrame.unionByName, steps)
    centroid = [F.col("c.owner").alias("c_owner"), F.col("c.depth").alias("c_depth")]
    totals = found.where("below").groupBy(*centroid).agg(*(F.sum(v).alias(v) for v in values))
    ways = found.where("above").select("owner", "depth", *centroid)
    return ways.join(totals, ["c_owner", "c_depth"]).groupBy("owner", "depth").agg(*(F.sum(v).alias(v) for v in values))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of every node's blocks of ids, which come one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for owner, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "ids"))):
            if (owner, depth) == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (owner, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = {"owner": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], names=list(types))


def end_digests(paths: DataFrame) -> DataFrame:
    """``owner, depth, ends_sha256``: a hash of the ids of the conversations that end at a node, if any does.

    The ids are joined with commas in ascending order.  One task hashes a
    node's ids, as text blocks that other tasks prepare.
    """
    ends = paths.where(F.col("depth") == F.col("n_turns")).select("owner", "depth", "conv_id")
    node = ["owner", "depth"]
    numbered = running_sums(ends, node, [F.col("conv_id")], {"number": F.lit(1)})
    block = F.floor((F.col("number") - 1) / BLOCK_IDS).alias("block")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = numbered.groupBy(*node, block).agg(ids)
    ordered = blocks.repartition(*node).sortWithinPartitions(*node, "block").select(*node, "ids")
    return ordered.mapInArrow(_id_digests, "owner long, depth long, ends_sha256 string")


def conversation_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of ``conversations(conv_id, turn, role, text)``.

    Turns go by ``turn``, NULL first, and those of one number by a digest of
    role and text.  A NULL role or text counts as empty, repeated rows are turns
    of their own, and rows without a ``conv_id`` are left out.  ``conv_ids``
    may name conversations without any turn, which only the root counts.  No
    conversation at all gives no node.

    Returns for each node ``conv_id`` (the smallest that starts with its turns)
    and ``depth``, which name it, ``parent_conv_id`` (NULL for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` at or below it, ``saved_chars``
    (the characters that conversations below share with another one before
    them), and ``ends_sha256`` (see ``end_digests``).
    """
    turns = saved(numbered_turns(conversations), "numbered-turns")
    ids = turns.select("conv_id") if conv_ids is None else conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long"))
    paths = saved(trie_paths(turns, ids), "trie-paths")
    is_owner = F.col("conv_id") == F.col("owner")
    values = {
        "n_leaves": F.col("is_leaf").cast("long"),
        "saved_chars": (F.col("n_convs") - 1) * F.col("size"),
    }
    # Who owns a node owns all below on its way, so its last one too.
    owners = paths.where(is_owner & (F.col("depth") == F.col("n_turns"))).select("conv_id")
    sums = subtree_sums(paths.join(owners, "conv_id", "left_semi").withColumns(values), list(values))

    joins = paths.where(~is_owner).groupBy("conv_id").agg(F.max(F.struct("depth", "owner")).alias("above"))
    parent = F.when(F.col("above.depth") == F.col("depth") - 1, F.col("above.owner")).when(F.col("depth") > 0, F.col("conv_id"))
    nodes = paths.where(is_owner).join(joins, "conv_id", "left").select("owner", "depth", "n_convs", parent.alias("parent_conv_id"))
    children = (
        nodes.where("depth > 0")
        .groupBy(F.col("parent_conv_id").alias("owner"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("depth").alias("n_children"))
    )
    node = ["owner", "depth"]
    return (
        nodes.join(sums, node)
        .join(children, node, "left")
        .join(end_digests(paths), node, "left")
        .select(
            F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), *values,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
