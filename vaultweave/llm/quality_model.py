"""A quality classifier in the manner of supervised subword embeddings.

A text is the average of learned vectors of its hashed words, word pairs and character trigrams;
a softmax layer on the average gives the label's probability. One more vector stands for words that
repeat an earlier five-word stretch of the same text. Training is mini-batch gradient descent in numpy on
a bounded sample. For scoring, the output layer is folded into the vectors: every feature has one
number and a text's score is their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.sampling import held_out, per_label
from vaultweave.llm.words import Block, blocks, mix, span_hashes, word_spans

SLOTS = 1 << 14
DIMENSIONS = 16
SAMPLE_TEXTS = 6_000
EPOCHS = 40
BATCH = 64
RATE = 0.5
THRESHOLD = 0.7
_REPEAT = 0
_STRETCH = 5


class Model(NamedTuple):
    """One weight per feature slot, and the bias."""

    weights: np.ndarray
    bias: float


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts, each with the number of its text."""
    starts, ends, bounds = word_spans(block)
    words = span_hashes(block.data, starts, ends)
    owner = np.repeat(np.arange(len(block)), np.diff(bounds))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    same = owner[:-1] == owner[1:]
    data = block.data.astype(np.uint64)
    grams = mix((data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]) if len(data) > 2 else data[:0]
    byte_owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = byte_owner[:-2] == byte_owner[2:] if len(data) > 2 else np.zeros(0, dtype=bool)
    reach = len(words) - _STRETCH + 1
    repeats = np.zeros(0, dtype=np.int64)
    if reach > 0:
        total = np.zeros(reach, dtype=np.uint64)
        for k in range(_STRETCH):
            total = total * np.uint64(0x100000001B3) + words[k : k + reach]
        total = mix(total + owner[:reach].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        whole = np.flatnonzero(owner[:reach] == owner[_STRETCH - 1 :])
        order = whole[np.argsort(total[whole], kind="stable")]
        repeats = owner[order[1:][total[order[1:]] == total[order[:-1]]]]
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    slots = [words >> shift, pairs[same] >> shift, grams[inside] >> shift]
    # A repeated stretch weighs as much as all other features of its first word.
    weight = 8
    return (
        np.concatenate([np.concatenate(slots).astype(np.int64), np.full(len(repeats) * weight, _REPEAT)]),
        np.concatenate([owner, owner[:-1][same], byte_owner[:-2][inside], np.repeat(repeats, weight)]),
    )


def _fit(shares: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Model:
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 1 / DIMENSIONS, (SLOTS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    # Both labels count alike, however many rows they have.
    balance = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(len(labels))
        for i in range(0, len(order), BATCH):
            rows = order[i : i + BATCH]
            x = np.zeros((len(rows), SLOTS), dtype=np.float32)
            for k, row in enumerate(rows):
                x[k, shares[row][0]] = shares[row][1]
            hidden = x @ vectors
            logits = hidden @ output + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= (balance[labels[rows]] / np.sqrt(len(rows)))[:, None].astype(np.float32)
            back = error @ output.T
            output -= rate * (hidden.T @ error)
            bias -= rate * error.sum(axis=0)
            used = np.flatnonzero(x.any(axis=0))
            vectors[used] -= rate * 10 * (x[:, used].T @ back)
    gap = output[:, 1] - output[:, 0]
    return Model((vectors @ gap).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> Model:
    """Learn a 0/1 label from about ``SAMPLE_TEXTS`` rows, as many of either label as there are.

    ``docs`` has key and text, ``labels`` key and label. The sample is drawn from the distinct labels, so it is small
    enough to broadcast and no text is shuffled. Executors reduce each whole text to its feature shares; the
    driver gets at most 100 KB for each. Rows with a null label are ignored, null texts count as empty.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label")).where("key is not null and label in (0, 1)")
    _, chosen = per_label(known.distinct(), "key", "label", SAMPLE_TEXTS)
    texts = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "key")

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, parts = [], []
            for b in blocks(batch.column("text"), max_texts=64):
                found, owner = features(b)
                counts = np.bincount(owner * SLOTS + found, minlength=len(b) * SLOTS).reshape(len(b), SLOTS)
                for row in counts:
                    used = np.flatnonzero(row)
                    slots.append(used.astype(np.uint16).tobytes())
                    parts.append((row[used] / max(1, row.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(slots, pa.binary()), pa.array(parts, pa.binary())],
                names=["label", "slots", "shares"],
            )

    shares = sample.select("text", "label").mapInArrow(share, "label int, slots binary, shares binary")
    table = shares.limit(2 * SAMPLE_TEXTS).toArrow()
    found = sorted(zip(*(table[c].to_pylist() for c in ("label", "slots", "shares")), strict=True))
    if not found:
        return Model(np.zeros(SLOTS), 0.0)
    return _fit(
        [(np.frombuffer(s, np.uint16), np.frombuffer(p, np.float32)) for _, s, p in found], np.array([y for y, _, _ in found])
    )


def predict(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Probability of label 1 for every row: key, score, predicted (1 from ``THRESHOLD`` on).

    An empty or null text has no features and gets the score of the bias alone.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = known.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for b in blocks(batch.column("text")):
                found, owner = features(b)
                total = np.bincount(owner, weights=weights[found], minlength=len(b))
                mean = total / np.maximum(np.bincount(owner, minlength=len(b)), 1)
                scores[b.first : b.first + len(b)] = 1 / (1 + np.exp(-np.clip(mean + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                names=["key", "score", "predicted"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double, predicted int").withColumnRenamed("key", key)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    model = train(docs, labels.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
