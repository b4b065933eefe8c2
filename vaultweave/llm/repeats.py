"""Removes passages that occur more than once in a corpus, byte for byte.

The corpus is parsed prefix-free: a rolling hash picks triggers, and a phrase is a stretch of text
around one trigger that overlaps the next phrase by all but one byte of ``LENGTH``. The trigger of a
``LENGTH``-byte string is the smallest rolling hash in it, so equal strings lie in phrases with equal triggers,
wherever they stand. Two sorted orders then take the place of one suffix array over the corpus:

* Phrases in order of (trigger, phrase): a phrase next to its equal is repeated as a whole. This settles
  almost everything, however often a text is copied.
* The suffixes of those dictionary phrases that share a trigger with a different phrase, in order of their
  first ``LENGTH`` bytes: a suffix next to its equal begins a repeated string.

Spark sorts both. Only equality matters, so strings are ordered by 64-bit hashes, the triggers by another one.
Texts are shuffled once, by key, and read twice from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultweave.llm.words import Block, blocks, mix, prefix_sums

LENGTH = 200
TRIGGER = 100
# Strings of a long text that are hashed at once.
PART = 1 << 22


def _byte_spans(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _parts(block: Block) -> Iterator[tuple[int, Block]]:
    """The block, or a long text in parts that share no string but hold all; with the first byte of each."""
    if len(block) > 1 or len(block.data) < PART + LENGTH:
        yield 0, block
        return
    for first in range(0, len(block.data) - LENGTH + 1, PART):
        data = block.data[first : first + PART + LENGTH - 1]
        yield first, Block(block.first, data, np.array([0, len(data)]))


def phrases(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte in the text, number of strings, phrase hash and trigger hash of every phrase.

    Strings are the ``LENGTH``-byte ones; a phrase with n strings has ``LENGTH + n - 1`` bytes. Of equal phrases in a
    row, as in a run of one character, the first stays as it is and the others become one with all their strings.
    """
    data, offsets = block.data, block.offsets
    sizes = np.diff(offsets)
    if not (sizes >= LENGTH).any():
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums, down = prefix_sums(data)
    at = np.arange(len(data) - TRIGGER + 1)
    rolling = _byte_spans(sums, down, at, at + TRIGGER)
    # The smallest hash among the triggers of each string, and of equals the first.
    lowest = (rolling & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, span = LENGTH - TRIGGER + 1, 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < width:
        lowest = np.minimum(lowest[: len(lowest) - (width - span)], lowest[width - span :])
    trigger = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(block)), sizes)[: len(trigger)]
    last = (offsets[1:] - LENGTH)[owner]
    inside = np.arange(len(trigger)) <= last
    begins = np.ones(len(trigger), dtype=bool)
    begins[1:] = (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(trigger))
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    ends = np.minimum(ends, last[starts] + 1)
    whole = _byte_spans(sums, down, starts, ends - 1 + LENGTH)
    text, strings = owner[starts], ends - starts
    again = np.zeros(len(starts) + 1, dtype=bool)
    again[1:-1] = (whole[1:] == whole[:-1]) & (strings[1:] == strings[:-1]) & (text[1:] == text[:-1])
    heads = np.flatnonzero(~(again[:-1] & np.roll(again, 1)[:-1]))
    strings = np.add.reduceat(strings, heads) if len(heads) else strings
    starts, text = starts[heads], text[heads]
    return text, starts - offsets[text], strings, whole[heads], rolling[trigger[starts]]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, block in (part for b in blocks(batch.column("text")) for part in _parts(b)):
            text, start, strings, phrase, trigger = phrases(block)
            keys = batch.column("key").take(pa.array(block.first + text))
            columns = [keys, (first + start).astype(np.int32), strings.astype(np.int32), phrase.view(np.int64), trigger.view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["key", "start", "strings", "phrase", "trigger"]
            )


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of the first ``LENGTH`` bytes of every suffix that begins in a listed phrase."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            found = batch.column("found").slice(block.first, len(block))
            spans, counts = found.flatten(), found.value_lengths().fill_null(0).to_numpy()
            wanted = spans.field("open").to_numpy(zero_copy_only=False).astype(bool)
            if not wanted.any():
                continue
            text = np.repeat(np.arange(len(block)), counts)[wanted]
            start = spans.field("start").to_numpy()[wanted].astype(np.int64)
            strings = spans.field("strings").to_numpy()[wanted].astype(np.int64)
            within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            place = np.repeat(start, strings) + within
            text = np.repeat(text, strings)
            at = block.offsets[text] + place
            for first, part in _parts(block):
                here = np.flatnonzero((at >= first) & (at <= first + len(part.data) - LENGTH))
                if not len(here):
                    continue
                sums, down = prefix_sums(part.data)
                hashes = _byte_spans(sums, down, at[here] - first, at[here] - first + LENGTH)
                keys = batch.column("key").take(pa.array(block.first + text[here]))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(place[here].astype(np.int32)), pa.array(hashes.view(np.int64))], names=["key", "start", "string"]
                )


def _runs(marks: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """First byte and end of every run that these repeated strings, as (start, number of strings), cover."""
    starts, strings = np.array(sorted(marks), dtype=np.int64).T
    ends = np.maximum.accumulate(starts + strings - 1 + LENGTH)
    breaks = np.flatnonzero(starts[1:] > ends[:-1])
    yield from zip(starts[np.append(0, breaks + 1)].tolist(), ends[np.append(breaks, len(ends) - 1)].tolist(), strict=True)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        removed, spans, kept, sizes = [], [], [], []
        for text, whole, parts in zip(texts, batch.column("found").to_pylist(), batch.column("strings").to_pylist(), strict=True):
            text = text.as_py() or b""
            sizes.append(len(text))
            marks = [(m["start"], m["strings"]) for m in whole or () if m["repeated"]] + [(p, 1) for p in parts or ()]
            runs = list(_runs(marks)) if marks else []
            removed.append(sum(end - start for start, end in runs))
            spans.append(len(runs))
            bounds = [0, *(place for run in runs for place in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
        numbers = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *numbers, pa.array(kept, pa.binary())], names=["row", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", as_text: bool = False, out: str = "repeats") -> DataFrame:
    """``docs`` without every byte that a repeated ``LENGTH``-byte string covers.

    The column ``out`` takes the place of the text. It is a struct: n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the remaining bytes; with ``as_text`` a string without the parts of characters that
    a cut has left). Strings repeat within a text, too, but never
    reach across texts, and all are judged on the input. Null texts are empty. Rows with equal keys must have
    equal texts; then each is the other's copy. A row without a key is compared with all others but keeps its text.
    """
    columns = [docs[c] for c in docs.columns if c.lower() not in (out.lower(), text.lower())]
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.struct(*columns).alias("row"))
    kind = rows.schema["key"].dataType.simpleString()
    parsed = rows.select("key", "text").mapInArrow(_parse, f"key {kind}, start int, strings int, phrase long, trigger long")
    group = Window.partitionBy("trigger")
    # The first of a kind has its own strings only; those merged from a row of equal phrases follow.
    order = group.orderBy("phrase", "strings")
    before, after = F.lag("phrase").over(order), F.lead("phrase").over(order)
    same = lambda other: F.coalesce(F.col("phrase") == F.col(other), F.lit(False))
    ranked = parsed.select(
        "*", before.alias("before"), after.alias("after"), F.min("phrase").over(group).alias("low"), F.max("phrase").over(group).alias("high")
    )
    judged = ranked.select(
        "key",
        "start",
        "strings",
        (same("before") | same("after")).alias("repeated"),
        # One phrase of each kind, where the trigger has several kinds.
        ((F.col("low") != F.col("high")) & ~same("before")).alias("open"),
    ).where("repeated or open")
    found = judged.groupBy("key").agg(F.collect_list(F.struct("start", "strings", "repeated", "open")).alias("found"))
    # Both uses of ``joined`` need all its columns, so Spark shuffles the texts once and reads them twice.
    joined = rows.join(found, "key", "left")
    suffixes = joined.mapInArrow(_suffixes, f"key {kind}, start int, string long")
    counted = suffixes.select("key", "start", F.count("*").over(Window.partitionBy("string")).alias("n")).where("n > 1")
    strings = counted.groupBy("key").agg(F.collect_list("start").alias("strings"))
    row_type = rows.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cut(batches):
            if as_text:
                kept = [b.decode(errors="ignore") for b in batch.column("kept").to_pylist()]
                batch = batch.set_column(4, "kept", pa.array(kept, pa.string()))
            yield batch

    schema = f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"
    cut_rows = joined.join(strings, "key", "left").mapInArrow(cut, schema)
    return cut_rows.select("row.*", F.struct("n_bytes", "n_removed", "n_spans", "kept").alias(out))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    out = remove_repeats(docs)
    names = [f"repeats.{n}" for n in ("n_bytes", "n_removed", "n_spans")]
    return out.select("doc_id", *names, F.sha2("repeats.kept", 256).alias("kept_sha256"))
