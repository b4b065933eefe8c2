"""Language identification with string kernels.

Two texts are compared by the byte n-grams (lengths 1 to 4, "blended spectrum") that both contain,
counted once each. A sample of labelled texts serves as Nystroem landmarks; one-versus-rest ridge
regression on the kernel values against them gives one function per language. The kernel is linear
in n-gram presence, so the learned weights fold into one matrix (n-gram slot x language) and a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from vaultweave.llm.sampling import held_out, per_label
from vaultweave.llm.words import Block, blocks

SLOTS = 1 << 14
LENGTHS = (1, 2, 3, 4)
SAMPLE_TEXTS = 4_000
LANDMARKS = 300
RIDGE = 1e-3
UNKNOWN = "und"

# Lower-case ASCII letters and all non-ASCII bytes stay; everything else counts as a space.
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """Language names and the folded weight matrix (``SLOTS`` x languages)."""

    languages: list[str]
    weights: np.ndarray


def presence(block: Block) -> np.ndarray:
    """Boolean matrix: which n-gram slots occur in which text."""
    codes = _FOLD[block.data]
    owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    found = np.zeros((len(block), SLOTS), dtype=bool)
    flat = found.reshape(-1)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        gram = gram[:size] * np.uint32(0x01000193) ^ codes[n - 1 :]
        if n in LENGTHS:
            mixed = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS.bit_length() + 1)
            whole = owner[:size] == owner[n - 1 :]
            flat[(owner[:size] * SLOTS + mixed)[whole]] = True
    return found


def _text_blocks(texts: pa.Array) -> Iterator[Block]:
    return blocks(texts, max_texts=256)


def _unit_rows(found: np.ndarray) -> np.ndarray:
    rows = found.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def train(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> Model:
    """Learn from rows with a text and a label, taking about ``SAMPLE_TEXTS`` of them.

    The sample is spread evenly over the labels. Texts are turned into bit sets on the executors;
    the driver gets 2 KB for each. Without any labelled row the model knows no language.
    """
    rows = labelled.select(
        labelled[text].alias("text"), labelled[label].cast("string").alias("label"), labelled[key].alias("key")
    ).where("text is not null and label is not null")
    languages, sample = per_label(rows, "key", "label", SAMPLE_TEXTS)
    if not languages:
        return Model([], np.zeros((SLOTS, 0), dtype=np.float32))
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for b in _text_blocks(batch.column("text")) for row in np.packbits(presence(b), axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], names=["label", "bits"])

    table = sample.select("text", "label").mapInArrow(bits, "label string, bits binary").limit(2 * SAMPLE_TEXTS).toArrow()
    rows_found = sorted(zip(table["label"].to_pylist(), table["bits"].to_pylist(), strict=True))
    packed = np.array([np.frombuffer(b, dtype=np.uint8) for _, b in rows_found])
    labels = np.searchsorted(languages, [name for name, _ in rows_found])
    picked = np.random.default_rng(0).permutation(len(packed))[:LANDMARKS]
    landmarks = _unit_rows(np.unpackbits(packed[picked], axis=1))
    kernel = np.concatenate(
        [_unit_rows(np.unpackbits(packed[i : i + 256], axis=1)) @ landmarks.T for i in range(0, len(packed), 256)]
    ).astype(np.float64)
    wanted = (labels[:, None] == np.arange(len(languages))).astype(np.float64)
    among = landmarks.astype(np.float64) @ landmarks.T.astype(np.float64)
    left = kernel.T @ kernel + RIDGE * len(kernel) * among + 1e-6 * np.eye(len(among))
    return Model(languages, (landmarks.T @ np.linalg.solve(left, kernel.T @ wanted)).astype(np.float32))


def predict(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Language and score for every row: key, lang_pred, score.

    A text that is null or has no letter is ``und`` with score 0, as is every text when the model
    knows no language. Repeated rows are scored alike.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = known.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.full(len(texts), len(languages))
            sure = np.zeros(len(texts))
            for b in _text_blocks(texts) if languages else ():
                fitted = 8 * (_unit_rows(presence(b)) @ weights).astype(np.float64)
                odds = np.exp(fitted - fitted.max(axis=1, keepdims=True))
                rows = slice(b.first, b.first + len(b))
                best[rows], sure[rows] = odds.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
            best, sure = np.where(lettered, best, len(languages)), np.where(lettered, sure, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names[best], pa.string()), pa.array(sure)], names=["key", "lang_pred", "score"]
            )

    kind = schema.schema["key"].dataType.simpleString()
    return schema.mapInArrow(score, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
