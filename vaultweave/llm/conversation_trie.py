"""The trie of conversation prefixes: which first turns conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. What a node's subtree adds up to is found by centroid
decomposition of the edges between nodes and their parents. Each step removes from every component the node that
leaves no part with more than half the weight, adds what was below it to the nodes on the path from there to the
component's top, and goes on with the parts. Every total is thus added to few nodes, however deep or
wide the trie is.

Weights are numbers of turns: those at or after a node, summed over the conversations that share it. One
aggregation gives them for all nodes. Spark splits large components, all of them at once; a component of at most
``TASK_NODES`` nodes is finished within a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.session import new_run_folder

TASK_NODES = 4096
_NODE = "struct<a:bigint,b:bigint>"
_WORD = r"[^\x20\x09-\x0D]+"


def _steps(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and depth, depth 0 included: the node reached there, and the nodes before and after.

    A node's key combines hashes of its turns and their places; the root's is zero.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = turns.select("conv", "role", "text", F.regexp_count("text", F.lit(_WORD)).alias("words"), F.row_number().over(order).alias("depth"))
    hashes = [F.xxhash64(F.lit(k), "depth", "role", "text").alias(k) for k in ("a", "b")]
    start = ids.select("conv", F.lit(0).alias("words"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    own = Window.partitionBy("conv")
    upto = own.orderBy("depth")
    reached = placed.select("conv", "words", "depth", *hashes).unionByName(start).select(
        "*", F.struct(F.bit_xor("a").over(upto).alias("a"), F.bit_xor("b").over(upto).alias("b")).alias("node"), F.max("depth").over(own).alias("last")
    )
    return reached.select(
        "conv", "depth", "words", "node", F.lag("node").over(upto).alias("up"), F.lead("node").over(upto).alias("next"), (F.col("last") - F.col("depth")).alias("left")
    )


def _nodes(steps: DataFrame) -> DataFrame:
    """The trie's nodes with their smallest conversation, members, children, weight and own contribution."""
    nodes = steps.groupBy("node").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("up").alias("up"),
        F.min("words").alias("words"), F.sum(F.col("left") + 1).alias("size"),
    )
    children = nodes.where("depth > 0").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    n = F.coalesce("n_children", F.lit(0).cast("long"))
    return nodes.join(children, "node", "left").select(
        "node", "up", "conv", "depth", "size", "n_convs", n.alias("n_children"), (n == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )


def add_up(up: list, size: list[int], own: list[tuple[int, int]]) -> list[list[int]]:
    """Sums of ``own`` over the subtree of every node of one component.

    ``up`` holds each node's parent as a place in the lists, None for the top; ``size`` the weight of its subtree.
    """
    below: list[list[int]] = [[] for _ in up]
    for k, parent in enumerate(up):
        if parent is not None:
            below[parent].append(k)
    size, sums, gone = list(size), [[0, 0] for _ in up], [False] * len(up)
    tops = [up.index(None)]
    while tops:
        top = tops.pop()
        path, heavy = [], top
        while heavy is not None:
            path.append(heavy)
            heavy = next((k for k in below[heavy] if not gone[k] and 2 * size[k] > size[top]), None)
        centroid = path[-1]
        part = [centroid]
        for k in part:
            part += [c for c in below[k] if not gone[c]]
        leaves, saved = sum(own[k][0] for k in part), sum(own[k][1] for k in part)
        weight = size[centroid]
        for k in path:
            sums[k][0] += leaves
            sums[k][1] += saved
            size[k] -= weight
        gone[centroid] = True
        tops += [k for k in below[centroid] if not gone[k]]
        if centroid != top:
            tops.append(top)
    return sums


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums within components, whose rows come one component after the other."""
    names = ("a", "b", "up_a", "up_b", "size", "leaves", "saved")
    rows = (r for b in batches for r in zip(*[b.column(n).to_pylist() for n in ("top_a", "top_b", *names)], strict=True))
    found: list[tuple] = []
    for _, part in groupby(rows, key=lambda r: r[:2]):
        part = list(part)
        places = {r[2:4]: k for k, r in enumerate(part)}
        sums = add_up([None if r[2:4] == r[:2] else places[r[4:6]] for r in part], [r[6] for r in part], [r[7:9] for r in part])
        found += [(*r[2:4], *s) for r, s in zip(part, sums, strict=True)]
        if len(found) >= TASK_NODES:
            yield _sum_batch(found)
            found = []
    if found:
        yield _sum_batch(found)


def _sum_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["a", "b", "leaves", "saved"])


def _split(level: DataFrame, steps: DataFrame, written) -> tuple[DataFrame, DataFrame]:
    """Remove each component's centroid: what that adds to which node, and the components that are left."""
    tops = level.groupBy("top").agg(F.max("size").alias("total"), F.min("depth").alias("from"))
    heavy = level.join(tops, "top").where("2 * size > total")
    centroid = F.min(F.struct("size", "node", "conv", "depth", "from"))
    # The heavy nodes lie on one path; the lightest of them is the last.
    chosen = written(heavy.groupBy("top").agg(centroid.alias("c")).select("top", "c.*"), "centroids")
    at = chosen.select("top", F.col("node").alias("centroid"), F.col("depth").alias("at"))
    # A node is below the centroid if the node's conversation passes through it.
    passing = level.select("top", "conv").distinct().join(at, "top").join(steps.select("conv", F.col("depth").alias("at"), "node", "next"), ["conv", "at"])
    passing = passing.where("node = centroid").select("top", "conv", "at", "next")
    placed = written(level.join(passing, ["top", "conv"], "left").withColumn("below", F.coalesce(F.col("depth") >= F.col("at"), F.lit(False))), "placed")
    totals = placed.where("below").groupBy("top").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    ends = chosen.join(totals, "top").select("conv", "from", F.col("depth").alias("at"), "size", "leaves", "saved")
    path = steps.select("conv", "depth", "node").join(ends, "conv").where("depth between from and at")
    added = written(path.select("node", F.col("size").alias("less"), "leaves", "saved"), "added")
    rest = placed.where("not below or depth > at").join(added.select("node", "less"), "node", "left")
    return added.drop("less"), rest.select(
        "node", "up", "conv", "depth", (F.col("size") - F.coalesce("less", F.lit(0))).alias("size"), "leaves", "saved",
        F.when(F.col("below"), F.col("next")).otherwise(F.col("top")).alias("top"),
    )


def _subtree_sums(nodes: DataFrame, steps: DataFrame, folder: str, task_nodes: int) -> DataFrame:
    """Leaves and saved words of every node's subtree: node, n_leaves, saved_tokens."""
    spark = nodes.sparkSession
    zero = F.lit(0).cast("long")
    level = nodes.select("node", "up", "conv", "depth", "size", "leaves", "saved", F.struct(zero.alias("a"), zero.alias("b")).alias("top"))
    sums, turn = [], 0
    while True:

        def written(df: DataFrame, name: str, turn: int = turn) -> DataFrame:
            df.write.parquet(f"{folder}/{turn}/{name}")
            return spark.read.parquet(f"{folder}/{turn}/{name}")

        level = written(level, "level")
        large = written(level.groupBy("top").count().where(F.col("count") > task_nodes).select("top"), "large")
        both = lambda name: [F.col(f"{name}.a").alias(f"{name}_a"), F.col(f"{name}.b").alias(f"{name}_b")]
        small = level.join(large, "top", "left_anti").select("node.*", *both("up"), *both("top"), "size", "leaves", "saved")
        done = small.repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b").mapInArrow(_finish, "a long, b long, leaves long, saved long")
        sums.append(done.select(F.struct("a", "b").alias("node"), "leaves", "saved"))
        if large.isEmpty():
            break
        added, level = _split(level.join(large, "top", "left_semi"), steps, written)
        sums.append(added)
        turn += 1
    return reduce(DataFrame.unionAll, sums).groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows of one node as one row: its ids, joined by commas."""
    for batch in batches:
        a, b, conv = (batch.column(n).to_numpy() for n in ("a", "b", "conv"))
        if not len(a):
            continue
        first = np.append(0, np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1)
        names = conv.astype(str)
        ids = [",".join(names[x:y]) for x, y in zip(first, [*first[1:], len(a)], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(conv[first]), pa.array(ids, pa.string())], names=["a", "b", "conv", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose parts come in order."""
    rows = (r for b in batches for r in zip(*[b.column(n).to_pylist() for n in ("a", "b", "ids")], strict=True))
    for (a, b), parts in groupby(rows, key=lambda r: r[:2]):
        digest = hashlib.sha256(next(parts)[2].encode())
        for part in parts:
            digest.update(b"," + part[2].encode())
        yield pa.RecordBatch.from_pydict({"a": [a], "b": [b], "ends_sha256": [digest.hexdigest()]})


def _ends(steps: DataFrame) -> DataFrame:
    """Digest of the conversations that end at a node. A node may have any number of them, so ids are joined in tasks first."""
    ids = steps.where("left = 0").select("node.a", "node.b", "conv").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
    joined = ids.mapInArrow(_join_ids, "a long, b long, conv long, ids string")
    digests = joined.repartition("a", "b").sortWithinPartitions("a", "b", "conv").mapInArrow(_digest, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text), the textless root included.

    Columns: conv_id (the smallest member) and depth, which together name the node; parent_conv_id; n_convs, the members;
    n_children; n_leaves, the childless nodes in its subtree; saved_tokens, the words of last turns that the subtree's
    nodes spare by being shared; ends_sha256, a digest of the members that end here, in order and joined by commas.

    Turns are ordered by ``turn``, null first, then by role and text, so repeated turns are kept. A null role or
    text is empty. Rows without a conversation are left out. ``ids`` may name further conversations (conv_id) that have no
    turns. Other columns are ignored; no conversation at all gives no rows.
    """
    folder, spark = new_run_folder(turns.sparkSession, "trie"), turns.sparkSession
    empty = F.lit("")
    turns = turns.select(F.col("conv_id").cast("long").alias("conv"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = turns.where("conv is not null")
    known = turns.select("conv")
    if ids is not None:
        known = known.unionAll(ids.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    _steps(turns, known.distinct()).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    _nodes(steps).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    sums = _subtree_sums(nodes, steps, folder, task_nodes)
    parents = nodes.select(F.col("node").alias("up"), F.col("conv").alias("parent_conv_id"))
    whole = nodes.join(sums, "node").join(_ends(steps), "node", "left").join(parents, "up", "left")
    return whole.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
