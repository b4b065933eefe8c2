"""Finds documents whose word shingles are nearly the same: Jaccard similarity of 0.8 or more.

Every set of shingles is a point: its shingles are hashed into groups and counted. For two sets the sum of
the smaller counts bounds their overlap, so most pairs are ruled out by their points alone.

* Equal sets are one class from the start.
* Blocks bring similar sets together. Hash space is cut into about as many parts as two similar sets may
  differ in shingles; they then agree on some part entirely, and the content of a part is a block.
* In each block every set is compared with the smallest one. This joins up groups of any size with
  as many comparisons as there are members.
* Where a block still holds sets that no links connect, an R-tree over their points finds the pairs across that
  may be similar. So no link between different groups is lost, and no group is compared pair by pair.
* Pairs that pass the bound are decided by their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.words import blocks, mix, shingles
from vaultweave.session import new_run_folder

PERCENT = 80
GROUPS = 256
# Parts of hash space looked at per set. Two sets at the limit agree on one with a chance of a third or more,
# so a chance below one in 10**8 remains to miss them; sets of up to 120 shingles have all parts looked at.
PARTS = 48
CHUNK = 4096
_ALL = 1 << 64


def _enough(shared, left, right):
    """Whether an overlap makes sets of these sizes similar: 100 * shared >= PERCENT * union."""
    return 100 * shared >= PERCENT * (left + right - shared)


def block_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of the blocks that a sorted set of shingle hashes belongs to."""
    n, keys = len(hashes), []
    level = n.bit_length() - 1
    # A pair is looked for at the level of its larger set.
    for size in (level, level + 1) if n * 100 >= PERCENT << (level + 1) else (level,):
        parts = max(2, int((1 << size) / 2.5))
        used = min(parts, PARTS)
        bounds = np.array([_ALL * k // parts for k in range(1, used + 1)], dtype=object)
        bounds = np.array([min(b, _ALL - 1) for b in bounds], dtype=np.uint64)
        for turn in range(-(-PARTS // parts)):
            own = np.sort(mix(hashes + np.uint64(turn))) if turn else hashes
            ends = np.searchsorted(own, bounds, side="right")
            # The zero is unsigned: with a signed one, numpy would turn the sums into rounded floats.
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(own[: ends[-1]] + np.uint64(size)), dtype=np.uint64)])
            starts = np.concatenate([[0], ends[:-1]])
            salt = np.arange(used, dtype=np.uint64) + np.uint64(turn * PARTS)
            keys.append(mix(sums[ends] - sums[starts] + mix(salt))[ends > starts])
    return np.concatenate(keys)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, points, keys = [], [], [], []
        for block in blocks(batch.column("text")):
            hashes, ranges = shingles(block)
            for a, b in zip(ranges[:-1], ranges[1:], strict=True):
                own = np.unique(hashes[a:b])
                sizes.append(len(own))
                prints.append(np.array([mix(own).sum(), mix(own ^ np.uint64(_ALL - 1)).sum()], dtype=np.uint64).tobytes() if len(own) else None)
                points.append(np.bincount((own % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32).tobytes())
                keys.append(block_keys(own).view(np.int64) if len(own) > 3 else np.empty(0, dtype=np.int64))
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32))
        values = pa.array(np.concatenate([np.empty(0, dtype=np.int64), *keys]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(points, pa.binary()), pa.ListArray.from_arrays(offsets, values)],
            names=["id", "n", "print", "point", "blocks"],
        )


class PointTree:
    """An R-tree, packed in order of size, over count vectors; a node keeps the largest counts below it."""

    FAN = 16

    def __init__(self, points: np.ndarray):
        self.order = np.lexsort([points.argmax(axis=1), points.sum(axis=1)])
        self.levels = [points[self.order]]
        self.sizes = [self.levels[0].sum(axis=1)]
        while len(self.levels[-1]) > self.FAN:
            cuts = np.arange(0, len(self.levels[-1]), self.FAN)
            self.levels.append(np.maximum.reduceat(self.levels[-1], cuts))
            self.sizes.append(np.minimum.reduceat(self.sizes[-1], cuts))

    def search(self, point: np.ndarray) -> np.ndarray:
        """Numbers of the points that may be similar to this one."""
        size, nodes = point.sum(), np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            shared = np.minimum(self.levels[depth][nodes], point).sum(axis=1)
            nodes = nodes[_enough(shared, size, self.sizes[depth][nodes])]
            if depth:
                nodes = (nodes[:, None] * self.FAN + np.arange(self.FAN)).reshape(-1)
                nodes = nodes[nodes < len(self.levels[depth - 1])]
        return self.order[nodes]


def _across(table: pa.Table) -> pa.Table:
    """Pairs of possibly similar sets from different components; rows marked ``asks`` are searched for."""
    points = np.array([np.frombuffer(p, dtype=np.int32) for p in table["point"].to_pylist()]).astype(np.int64)
    ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
    asks = table["asks"].to_numpy().astype(bool)
    here = np.flatnonzero(~asks)
    pairs: list[np.ndarray] = [np.empty((0, 2), dtype=np.int64)]
    if len(here):
        tree = PointTree(points[here])
        for k in np.flatnonzero(asks):
            found = here[tree.search(points[k])]
            found = found[groups[found] != groups[k]]
            pairs.append(np.stack([np.maximum(ids[found], ids[k]), np.minimum(ids[found], ids[k])], axis=1))
    joined = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": joined[:, 0], "b": joined[:, 1]})


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("left", "right"):
            sets: list[np.ndarray] = []
            for block in blocks(batch.column(name)):
                hashes, ranges = shingles(block)
                sets += [np.unique(hashes[a:b]) for a, b in zip(ranges[:-1], ranges[1:], strict=True)]
            sides.append(sets)
        similar = [_enough(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)) for x, y in zip(*sides, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each linked id can reach: id, component. ``links`` has columns a > b.

    Alternates two steps until nothing changes: every id passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones. The number of rounds grows with the logarithm of the longest chain.
    Each round is written below ``folder``.
    """
    spark, state = links.sparkSession, None
    links = links.distinct()
    for turn in range(1000):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        passed = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        passed.unionAll(least.select("a", F.col("m").alias("b"))).distinct().write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles, component_id (the smallest key that links lead to, itself included).

    Letters A-Z match in either case. A text of fewer than five words is one shingle; a null or
    empty one has none and is linked with nothing. Keys must be whole numbers and not null; rows that share
    a key should share the text. Other columns are ignored. Steps are written to a folder of their own below
    the shared one.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-copies")
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = written(texts.mapInArrow(_sketch, "id long, n long, print binary, point binary, blocks array<long>"), "sketches")
    classes = sketches.where("n > 0").groupBy("n", "print").agg(F.min("id").alias("class"))
    members = sketches.select("id", "n", "print").join(classes, ["n", "print"], "left").select("id", "n", F.coalesce("class", "id").alias("class"))
    chosen = sketches.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    entries = chosen.select("id", F.explode("blocks").alias("block"))
    shared = entries.groupBy("block").agg(F.min("id").alias("least"), F.count("*").alias("size")).where("size > 1")
    met = written(entries.join(shared, "block"), "blocks")
    points = chosen.select("id", "point")
    known = written(texts.join(met.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")

    def decided(pairs: DataFrame, name: str) -> DataFrame:
        left = known.select(F.col("id").alias("a"), F.col("text").alias("left"))
        right = known.select(F.col("id").alias("b"), F.col("text").alias("right"))
        return written(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_decide, "a long, b long"), name)

    links = decided(met.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct(), "links")
    first = components(links, f"{folder}/first")

    # Blocks whose members are not all connected yet.
    labelled = met.join(first, "id", "left").select("block", "id", "size", F.coalesce("component", "id").alias("component"))
    split = labelled.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = labelled.join(split.select("block", "low"), "block").join(points, "id")
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    row = ["block", "id", "component", "point"]
    indexed = apart.select(*row, F.pmod(F.xxhash64("id"), chunks).cast("int").alias("chunk"), F.lit(0).alias("asks"))
    asking = apart.where("component != low").select(*row, F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"), F.lit(1).alias("asks"))
    across = indexed.unionAll(asking).groupBy("block", "chunk").applyInArrow(_across, "a long, b long").distinct()
    more = decided(across, "more")
    last = components(links.unionAll(more), f"{folder}/last")
    final = members.join(last.withColumnRenamed("id", "class"), "class", "left")
    return final.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and component of near copies for every document."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
