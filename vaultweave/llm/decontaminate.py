"""Finds benchmark items inside documents, however long the documents are.

Both sides become sets of five-word shingles. Items are partitioned by size. Per partition each
item keeps as many of its smallest (min-wise) shingle hashes as its size class needs so that a
document holding 80 % of the item must hold one of them. Those few hashes find the candidates; the
share of the item's shingles found in the document then decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.words import blocks, shingles

MIN_CONTAINMENT = 0.8
# Items held in a task's memory at once; a longer list is searched in several passes.
ITEMS_PER_PASS = 50_000
_SCHEMA = "doc_id long, item_id long, n_item_shingles long, n_found long, containment double"


class ItemIndex:
    """Shingle sets of some items, found by their smallest hashes."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], share: float):
        self.ids, self.sets, self.share = ids, sets, share
        partitions: dict[int, list[int]] = defaultdict(list)
        for k, s in enumerate(sets):
            partitions[len(s).bit_length()].append(k)
        keys: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        for members in partitions.values():
            largest = max(len(sets[k]) for k in members)
            # Of this many shingles at least one is in any text that holds the wanted share.
            signature = largest - int(np.ceil(share * largest - 1e-9)) + 1
            for k in members:
                keys.append(sets[k][:signature])
                owners.append(np.full(len(keys[-1]), k))
        joined = np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)
        order = np.argsort(joined, kind="stable")
        self.keys = joined[order]
        self.owners = np.concatenate(owners)[order] if keys else np.empty(0, dtype=np.int64)
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def search(self, hashes: np.ndarray, ranges: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, shingles found) for each item that a text holds to the wanted share."""
        likely = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        left = np.searchsorted(self.keys, hashes[likely], side="left")
        right = np.searchsorted(self.keys, hashes[likely], side="right")
        hit = right > left
        likely, left, right = likely[hit], left[hit], right[hit]
        texts = np.searchsorted(ranges, likely, side="right") - 1
        candidates: dict[int, set[int]] = defaultdict(set)
        for text, lo, hi in zip(texts.tolist(), left.tolist(), right.tolist(), strict=True):
            candidates[text].update(self.owners[lo:hi].tolist())
        for text, items in candidates.items():
            own = np.unique(hashes[ranges[text] : ranges[text + 1]])
            for k in sorted(items):
                found = int(np.isin(self.sets[k], own, assume_unique=True).sum())
                if found >= self.share * len(self.sets[k]) - 1e-9:
                    yield text, k, found


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for block in blocks(texts):
        hashes, ranges = shingles(block)
        out += [np.unique(hashes[a:b]) for a, b in zip(ranges[:-1], ranges[1:], strict=True)]
    return out


def find_items(docs: DataFrame, items: DataFrame, share: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and benchmark item where the document holds ``share`` of the item's shingles.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Null and
    empty texts match nothing. An item of fewer than five words matches only a document that
    consists of just these words. Items are read to the driver in passes of ``ITEMS_PER_PASS``, each
    searched for in all documents; the documents are never shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    items = items.select(items["item_id"].cast("long").alias("item_id"), items["text"].alias("text")).where("text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS)
    result = spark.createDataFrame([], _SCHEMA)
    for k in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        table = part.toArrow().combine_chunks()
        texts = pa.chunked_array(table["text"]).combine_chunks()
        pairs = [(i, s) for i, s in zip(table["item_id"].to_pylist(), _shingle_sets(texts), strict=True) if len(s)]
        index = spark.sparkContext.broadcast(ItemIndex([i for i, _ in pairs], [s for _, s in pairs], share))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in batches:
                ids, rows = batch.column("doc_id"), []
                for block in blocks(batch.column("text")):
                    hashes, ranges = shingles(block)
                    for text, item, found in known.search(hashes, ranges):
                        size = len(known.sets[item])
                        rows.append((ids[block.first + text].as_py(), known.ids[item], size, found, found / size))
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                    names=["doc_id", "item_id", "n_item_shingles", "n_found", "containment"],
                )

        found = docs.mapInArrow(search, _SCHEMA)
        result = found if passes == 1 else result.unionAll(found)
    return result


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
