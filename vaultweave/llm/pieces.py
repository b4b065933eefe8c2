"""SentencePiece encoding and decoding of whole texts, for models with byte fallback.

An Aho-Corasick automaton over all pieces reads a stretch of text once. At every position the pieces
that end there are its output links, and the best way to reach the position is kept, as in Viterbi
decoding. For unigram models "best" is the highest sum of scores. For BPE models it is the one last piece
that byte pair merging would leave there: merging never undoes a piece, so a segmentation is its
result exactly if merging each two neighbours alone gives them back. Ids equal the library's.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# What a worker remembers: at most about 40 MB of words and 30 MB of pairs of pieces.
CACHED_WORDS, LONGEST_CACHED = 200_000, 40
CACHED_PAIRS = 300_000
# Rows encoded and ids decoded at once, to bound the memory of a batch.
ROWS_PER_RUN, IDS_PER_RUN = 1000, 1_000_000
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNIGRAM, _BPE = 1, 2


class PieceCodec:
    """Encoder and decoder for one serialized model."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not trainer.byte_fallback:
            raise ValueError("only models with byte fallback that keep the text as it is can give it back")
        if trainer.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.merges = trainer.model_type == _BPE
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.surfaces = [p.piece for p in proto.pieces]
        self.scores = [p.score for p in proto.pieces]
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER_DEFINED)}
        self.bytes = [0] * 256
        self.raw = [b""] * len(proto.pieces)
        for k, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = k
                self.raw[k] = bytes([int(p.piece[1:-1], 16)])
            elif p.type in (_NORMAL, _USER_DEFINED):
                self.raw[k] = p.piece.replace(SPACE, " ").encode()
        self.lengths = np.array([len(r) for r in self.raw])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.table = np.frombuffer(b"".join(self.raw), dtype=np.uint8)
        self.automaton = ahocorasick.Automaton()
        for piece, k in self.ids.items():
            self.automaton.add_word(piece, (k, len(piece)))
        self.automaton.make_automaton()
        self.letters = {p for p in self.ids if len(p) == 1}
        if not self.letters.issuperset("".join(self.ids)):
            raise ValueError("every character of a piece must be a piece itself")
        # Where no piece can reach across, stretches are independent and their ids can be remembered.
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.stretches = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else r"(?s).+")
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def _merged(self, text: str) -> list[str]:
        """Byte pair merging by the book: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[k], i) for i in range(len(parts) - 1) if (k := self.ids.get(parts[i] + parts[i + 1])) is not None]
            if not found:
                break
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        a, b = self.surfaces[left], self.surfaces[right]
        return self._merged(a + b) == [a, b]

    def _by_merging(self, text: str) -> list[int]:
        """Ids under BPE. Pieces that end at a place come longest first; the first that fits is the one."""
        last, came, pairs = [-1] + [None] * len(text), [0] * (len(text) + 1), self.pairs
        for end, (piece, length) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if before >= 0:
                    pair = before << 32 | piece
                    apart = pairs.get(pair)
                    if apart is None:
                        if len(pairs) >= CACHED_PAIRS:
                            pairs.clear()
                        apart = pairs[pair] = self._stay_apart(before, piece)
                    if not apart:
                        continue
                last[end], came[end] = piece, end - length
        return self._path(last, came)

    def _by_score(self, text: str) -> list[int]:
        """Ids under a unigram model: the best sum of scores."""
        last, came, total = [-1] * (len(text) + 1), [0] * (len(text) + 1), [0.0] + [float("-inf")] * len(text)
        for end, (piece, length) in self.automaton.iter(text):
            score = total[end + 1 - length] + self.scores[piece]
            if score > total[end + 1]:
                last[end + 1], came[end + 1], total[end + 1] = piece, end + 1 - length, score
        return self._path(last, came)

    @staticmethod
    def _path(last: list, came: list[int]) -> list[int]:
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at = came[at]
        ids.reverse()
        return ids

    def _segment(self, text: str) -> bytes:
        """Ids of a stretch of text; characters that no piece has become their bytes."""
        walk = self._by_merging if self.merges else self._by_score
        if self.letters.issuperset(text):
            return array("i", walk(text)).tobytes()
        ids: list[int] = []
        for known, part in groupby(text, self.letters.__contains__):
            part = "".join(part)
            ids += walk(part) if known else [self.bytes[b] for b in part.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers in machine order."""
        if not text:
            return b""
        parts, known = self.stretches.findall(self.prefix + text.replace(" ", SPACE)), self.known
        if len(known) >= CACHED_WORDS:
            known.clear()
        for k, word in enumerate(parts):
            ids = known.get(word)
            if ids is None:
                ids = self._segment(word)
                if len(word) <= LONGEST_CACHED and len(known) < CACHED_WORDS:
                    known[word] = ids
            parts[k] = ids
        return b"".join(parts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes behind some texts' ids, and where each text begins in them.

        Text ``i`` has the ids from ``offsets[i]`` to ``offsets[i + 1]``. The character U+2581 comes back as the
        space that it stands for.
        """
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.table[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], lengths)]
        bounds = ends[offsets]
        if self.prefix:
            first = bounds[:-1][bounds[1:] > bounds[:-1]]
            first = first[data[first] == ord(" ")]
            data, bounds = np.delete(data, first), bounds - np.searchsorted(first, bounds)
        return data, bounds


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec for a serialized model; a worker process builds it once and keeps what it has learned."""
    return PieceCodec(model)


def _shared(spark: SparkSession, model: str):
    with open(model, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encoded(known: PieceCodec, texts: pa.Array) -> pa.ListArray:
    found = [known.encode(t.as_py() or "") for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def _decoded(known: PieceCodec, ids: pa.ListArray) -> Iterator[bytes]:
    """The bytes behind each row's ids, decoded in runs of rows."""
    sizes = ids.value_lengths().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    values, first = ids.flatten().to_numpy(zero_copy_only=False), 0
    while first < len(ids):
        last = min(len(ids), max(first + 1, int(np.searchsorted(offsets, offsets[first] + IDS_PER_RUN, side="right")) - 1))
        data, bounds = known.decode(values[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        raw = data.tobytes()
        yield from (raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
        first = last


def encode(docs: DataFrame, model: str, text: str = "text", ids: str = "ids", exact: str | None = None) -> DataFrame:
    """``docs`` with an array of piece ids for every row; null and empty texts have none.

    ``model`` is a model file. With ``exact``, a column of that name tells whether the ids give the text back;
    this needs no second pass. Input columns with the names of new ones are replaced.
    """
    data, new = _shared(docs.sparkSession, model), [ids] + [exact] * (exact is not None)
    docs = docs.select(*[docs[c] for c in docs.columns if c.lower() not in [n.lower() for n in new]])
    schema = docs.withColumn(ids, F.lit(None).cast("array<int>"))
    schema = (schema.withColumn(exact, F.lit(None).cast("boolean")) if exact else schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(data.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_RUN):
                batch = whole.slice(at, ROWS_PER_RUN)
                texts = batch.column(text)
                found = _encoded(known, texts)
                batch = batch.append_column(ids, found)
                if exact:
                    same = [(t.as_py() or "").encode() == back for t, back in zip(texts, _decoded(known, found), strict=True)]
                    batch = batch.append_column(exact, pa.array(same, pa.bool_()))
                yield batch

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text behind each row's ids; null ids give an empty text."""
    data = _shared(encoded.sparkSession, model)
    encoded = encoded.select(*[encoded[c] for c in encoded.columns if c.lower() != text.lower()])
    schema = encoded.withColumn(text, F.lit(None).cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(data.value)
        for batch in batches:
            back = [t.decode(errors="replace") for t in _decoded(known, batch.column(ids))]
            yield batch.append_column(text, pa.array(back, pa.string()))

    return encoded.mapInArrow(run, schema)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, default_model(), exact="exact")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "exact")
