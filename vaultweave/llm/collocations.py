"""Mines collocations: phrases of two to four words that stand together more often than their parts suggest.

Texts are parsed prefix-free. A word whose hash ends in zeros is a trigger and begins a chunk; a chunk also
carries the up to three words after its end that a phrase may still need. Equal passages therefore fall into equal
chunks wherever they stand, and the corpus becomes a dictionary of distinct chunks with frequencies. Phrases
are counted inside the dictionary, weighted by those frequencies. A phrase belongs to the chunk that its first word
belongs to, so the overlaps count once.

Counting goes in two passes: single words and pairs first, then longer phrases, where a position is
skipped if one of its pairs is rare. Frequent pairs reach the tasks as a bit table of fixed size. A full table skips
less, and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultweave.llm.words import Block, blocks, span_hashes
from vaultweave.session import new_run_folder

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
TRIGGER_BITS = 4
# Slots of the table of frequent pairs: at most 2**21 rows of 64 bits reach the driver.
SLOT_BITS = 27
BLOCK_WORDS = 300_000

_SPACE, _BREAK = ord(" "), ord("\n")
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CHUNKS = "lang string, chunk string, own int, times long"
_COUNTS = "lang string, phrase string, words int, times long"


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's words, each followed by one byte: a blank, or a line feed where the piece ends.

    Returns these bytes, the start and end of every word in them, and the number of the text it is from.
    """
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = ~_ENDS_WORD[block.data]
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    # A text that begins within a run of word bytes begins a word.
    edges = block.offsets[1:-1]
    edges = np.unique(edges[(edges > 0) & (edges < len(block.data))])
    starts = np.union1d(starts, edges[inside[edges + 1]])
    ends = np.union1d(np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1, edges[inside[edges]])
    sizes = ends - starts
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.full(begins[-1], _SPACE, dtype=np.uint8)
    into = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)
    data[into] = _LOWER[block.data[into + np.repeat(starts - begins[:-1], sizes)]]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    pieces = np.concatenate([[0], np.cumsum(_ENDS_PIECE[block.data])])[starts]
    if len(starts):
        parted = np.append((pieces[1:] != pieces[:-1]) | (text[1:] != text[:-1]), True)
        data[begins[1:][parted] - 1] = _BREAK
    return data, begins[:-1], begins[1:] - 1, text


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of the texts: language, words, how many of them are the chunk's own, times found."""
    for batch in batches:
        for block in blocks(batch.column("text"), max_bytes=1 << 21, max_texts=1 << 20):
            data, starts, ends, text = _words(block)
            if not len(starts):
                continue
            trigger = span_hashes(data, starts, ends) & np.uint64((1 << TRIGGER_BITS) - 1) == 0
            trigger[0] = True
            trigger[1:] |= text[1:] != text[:-1]
            first = np.flatnonzero(trigger)
            last = np.append(first[1:], len(starts)) - 1
            own = last - first + 1
            for _ in range(MAX_WORDS - 1):
                last += data[ends[last]] == _SPACE
            raw = data.tobytes()
            chunks = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
            lang = batch.column("lang").take(pa.array(block.first + text[first]))
            found = pa.table({"lang": lang, "chunk": pa.array(chunks, pa.binary()).cast(pa.string()), "own": pa.array(own.astype(np.int32))})
            found = found.group_by(["lang", "chunk", "own"], use_threads=False).aggregate([([], "count_all")])
            yield from found.rename_columns(["lang", "chunk", "own", "times"]).to_batches(max_chunksize=100_000)


def chunk_table(docs: DataFrame) -> DataFrame:
    """The distinct chunks of a table of lang and text, with their frequencies."""
    return docs.mapInArrow(_parse, _CHUNKS).groupBy("lang", "chunk", "own").agg(F.sum("times").alias("times"))


def _slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (span_hashes(data, starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count(chunks: pa.Table, sizes: range, frequent: np.ndarray | None) -> Iterator[pa.Table]:
    """Weighted counts of the phrases of these sizes in some chunks."""
    langs = chunks["lang"].combine_chunks().dictionary_encode()
    texts = pc.binary_join_element_wise(chunks["chunk"].cast(pa.binary()), b"", b"\n").combine_chunks().cast(pa.large_binary())
    block = next(blocks(texts, max_bytes=1 << 62, max_texts=len(texts)))
    data = block.data
    ends = np.flatnonzero((data == _SPACE) | (data == _BREAK))
    starts = np.concatenate([[0], ends[:-1] + 1])
    owner = np.searchsorted(block.offsets, starts, side="right") - 1
    place = np.arange(len(starts)) - np.searchsorted(starts, block.offsets[:-1])[owner]
    mine = place < chunks["own"].to_numpy()[owner]
    joined = data[ends] == _SPACE
    weights = chunks["times"].to_numpy()[owner]
    # Numbers for words: equal exactly where the words are equal.
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    plain = np.where(data == _BREAK, np.uint8(_SPACE), data)
    word = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(plain)])
    word = word.dictionary_encode().indices.to_numpy().astype(np.int64)
    known = None
    if frequent is not None:
        pair = np.flatnonzero(joined[:-1])
        slots = _slots(data, starts[pair], ends[pair + 1])
        known = np.zeros(len(starts), dtype=bool)
        known[pair] = frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
    at = np.arange(len(starts))
    alike = langs.indices.to_numpy().astype(np.int64)[owner]
    raw = data.tobytes()
    for size in range(1, sizes.stop):
        if size > 1:
            going = joined[at + size - 2] if known is None else known[at + size - 2]
            at, alike = at[going], alike[going]
        if not len(at):
            return
        # A phrase is the phrase without its last word, and that word.
        _, one, alike = np.unique(alike << 32 | word[at + size - 1], return_index=True, return_inverse=True)
        if size not in sizes:
            continue
        own = mine[at]
        times = np.zeros(len(one), dtype=np.int64)
        np.add.at(times, alike[own], weights[at[own]])
        one, times = at[one[times > 0]], times[times > 0]
        phrases = [raw[a:b] for a, b in zip(starts[one].tolist(), ends[one + size - 1].tolist(), strict=True)]
        lang = langs.dictionary.take(pa.array(langs.indices.to_numpy()[owner[one]]))
        yield pa.table(
            {"lang": lang, "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "words": pa.array(np.full(len(one), size, dtype=np.int32)), "times": times}
        )


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The chunks in tables of about ``BLOCK_WORDS`` words."""
    held, words = [], 0
    for batch in batches:
        held.append(batch)
        words += pc.sum(batch.column("own")).as_py() or 0
        if words >= BLOCK_WORDS:
            yield pa.Table.from_batches(held)
            held, words = [], 0
    if words:
        yield pa.Table.from_batches(held)


def phrase_counts(chunks: DataFrame, sizes: range, least: int, frequent=None) -> DataFrame:
    """Phrases of these sizes that occur ``least`` times in a language; ``frequent`` is a broadcast table of pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_blocks(batches):
            for counts in _count(table, sizes, None if frequent is None else frequent.value):
                yield from counts.to_batches(max_chunksize=100_000)

    found = chunks.mapInArrow(run, _COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
    return found.where(F.col("times") >= least)


def _pair_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("phrase")):
            yield pa.RecordBatch.from_arrays([pa.array(_slots(block.data, block.offsets[:-1], block.offsets[1:]))], names=["slot"])


def _frequent_pairs(short: DataFrame) -> np.ndarray:
    """Bit table of the pairs' hashes."""
    slots = short.where("words = 2").select("phrase").mapInArrow(_pair_slots, "slot long")
    bits = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
    table = np.zeros(1 << (SLOT_BITS - 6), dtype="<i8")
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return table.view(np.uint8)


def _scored(counts: DataFrame) -> DataFrame:
    """Each phrase with the cut that explains it best: a, l, r, score."""
    parts = F.split("phrase", " ")
    cuts = counts.where("words > 1").select("lang", "phrase", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), parts.alias("p"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("p", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("p", F.col("k") + 1, MAX_WORDS), " ").alias("rest"),
    )
    known = counts.select("lang", "phrase", "times")
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("times").alias(name)), ["lang", part])
    score = F.expr("(cast(2000000 as decimal(18, 0)) * a) div (cast(l as decimal(20, 0)) + r)")
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def _whole(counts: DataFrame, scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` without phrases that mostly occur as a part of one longer phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> array_join(slice(split(phrase, ' '), i, s), ' '))))"
    )
    longer = counts.where("words > 2").select("lang", "times", F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    part = F.coalesce(F.lit(100).cast("decimal(10, 0)") * F.col("longer") >= F.lit(percent).cast("decimal(10, 0)") * F.col("a"), F.lit(False))
    return scored.join(longer, ["lang", "phrase"], "left").where(~part).drop("longer")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = MIN_COUNT, top: int = TOP, percent: int = 80
) -> DataFrame:
    """The best ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Letters A-Z count as small ones. Punctuation and line ends part a text into pieces, blanks and tabs part
    a piece into words; phrases do not cross pieces. ``a`` is how often the phrase occurs, ``l`` and ``r`` how
    often the two parts of its weakest cut do, ``n`` how many words the language has, and the score
    2,000,000 * a / (l + r), rounded down. Phrases that occur fewer than ``least`` times are left out, and so are
    those of which ``percent`` of the occurrences or more may lie in one longer phrase. Equal scores
    are ordered by ``a``, then by phrase. A null text is empty, a null language is ``und``. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "collocations")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].alias("text"))
    chunks = written(chunk_table(texts), "chunks")
    short = written(phrase_counts(chunks, range(1, 3), least), "short")
    frequent = spark.sparkContext.broadcast(_frequent_pairs(short))
    counts = short.unionAll(written(phrase_counts(chunks, range(3, MAX_WORDS + 1), least, frequent), "long"))
    total = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _whole(counts, _scored(counts), percent).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
