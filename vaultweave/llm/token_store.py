"""Token ids of a corpus in binary shards, with constant-time access by document key.

Layout of a store, one folder:

* ``<shard>.ids``: the ids of the shard's documents one after the other, raw little-endian unsigned
  integers (two bytes each where the vocabulary allows, else four), ready for ``numpy.memmap``.
* ``<shard>.idx``: numpy arrays: keys in order, token offsets, and a minimal perfect hash from key to
  entry, with a 32-bit fingerprint per entry that tells absent keys apart.

* ``store.json``: the id type and the shards in key order, each with its first token and its least and greatest key.

Documents are in ascending key order within and across shards. A task writes its shard under a name
of its own and reports it when done; the store consists of the shards that ``store.json`` lists, so retried or
duplicated tasks leave nothing in it. It is written last: a folder without it holds no store.
"""

from __future__ import annotations

import io
import json
import os
import uuid
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.words import LOWER, WORD_BYTE, Block, blocks, mix
from vaultweave.session import new_run_folder

END_ID = 2
CACHED_WORDS = 600_000
_CHUNK = 256
_BLOCK_BYTES = 8 << 20
_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": _SPLIT}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
# Bytes of different kinds belong to different parts of a word for ``_SPLIT``: letters, digits, signs. An apostrophe
# may go with the letters after it, and a character beyond ASCII may be anything: they have no kind.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[0x21:0x7F] = [0 if c == 0x27 else 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(0x21, 0x7F)]


class KeyHash:
    """A minimal perfect hash over distinct 64-bit keys: n keys map to 0..n-1, one each.

    Each level hashes the keys left into a bit array; a key alone in its place stays there, the
    others go on to the next level. A key's number is the count of set bits before its place.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        total = 0
        for bits in levels:
            self.ranks.append(total + np.cumsum(bits) - bits)
            total += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyHash:
        """Index these distinct keys."""
        levels: list[np.ndarray] = []
        while len(keys):
            places = cls._places(keys, len(levels), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key that was not indexed gets any number, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        for level, bits in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            places = self._places(keys[left], level, len(bits))
            hit = bits[places]
            found[left[hit]] = self.ranks[level][places[hit]]
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(mix(keys.astype(np.uint64)) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard's index: where each key's ids are."""

    def __init__(self, keys: np.ndarray, offsets: np.ndarray, levels: list[np.ndarray], entries: np.ndarray, prints: np.ndarray):
        self.keys, self.offsets, self.entries, self.prints = keys, offsets, entries, prints
        self.hash = KeyHash(levels)

    @classmethod
    def build(cls, keys: np.ndarray, offsets: np.ndarray) -> Shard:
        """``offsets`` has one more entry than ``keys``. Of equal keys the first is indexed."""
        distinct, first = np.unique(keys, return_index=True)
        hashed = KeyHash.build(distinct)
        entries, prints = np.zeros(len(distinct), dtype=np.int64), np.zeros(len(distinct), dtype=np.uint32)
        places = hashed.find(distinct)
        entries[places], prints[places] = first, _fingerprints(distinct)
        return cls(keys, offsets, hashed.levels, entries, prints)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First token and number of tokens for each key; -1 and 0 for keys that are not here."""
        if not len(self.entries):
            return np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        places = self.hash.find(keys)
        here = (places >= 0) & (self.prints[places] == _fingerprints(keys))
        entry = self.entries[places]
        return np.where(here, self.offsets[entry], -1), np.where(here, self.offsets[entry + 1] - self.offsets[entry], 0)

    def dump(self) -> bytes:
        """The index as bytes."""
        out = io.BytesIO()
        levels = {f"level{k}": np.packbits(bits) for k, bits in enumerate(self.hash.levels)}
        sizes = np.array([len(bits) for bits in self.hash.levels], dtype=np.int64)
        np.savez(out, keys=self.keys, offsets=self.offsets, entries=self.entries, prints=self.prints, sizes=sizes, **levels)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Shard:
        """Read what ``dump`` wrote."""
        with np.load(io.BytesIO(data)) as f:
            levels = [np.unpackbits(f[f"level{k}"], count=n).astype(bool) for k, n in enumerate(f["sizes"].tolist())]
            return cls(f["keys"], f["offsets"], levels, f["entries"], f["prints"])


def _keeps_signs_apart(definition: dict) -> bool:
    """Whether a tokenizer is known to ignore case and to split words into runs of letters, single digits and runs of signs."""
    as_written = not any(t["normalized"] for t in definition.get("added_tokens", []))
    return as_written and definition.get("normalizer") == _NORMALIZER and definition.get("pre_tokenizer") == _PRE_TOKENIZER


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    Right for tokenizers that drop white space and never join what it separates, so that a text's ids
    are those of its words in a row. Where the tokenizer also ignores case and keeps signs apart, "Word," and
    "word" share what was remembered of "word".
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.type = "H" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "I"
        self.signs_apart = _keeps_signs_apart(json.loads(definition))
        # The tokenizer looks for these before anything else, so texts that may hold one are only cut at white space.
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words met lately, and those met before them; words still in use move on to the first.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[pa.Buffer, np.ndarray]]:
        """Raw ids of some texts at a time, each text's followed by ``end_id``, and how many each text has."""
        end = array(self.type, [end_id]).tobytes()
        for block in blocks(texts, _BLOCK_BYTES):
            words, bounds = self._words(block)
            found = words.dictionary_encode()
            ids = pa.array([*self._ids(found.dictionary.to_pylist()), end], pa.large_binary())
            places = np.insert(found.indices.to_numpy(), bounds[1:], len(ids) - 1)
            _, offsets, raw = ids.take(pa.array(places)).buffers()
            ends = np.frombuffer(offsets, dtype=np.int64)[bounds + np.arange(len(bounds))]
            yield raw, np.diff(ends) // len(end)

    def _words(self, block: Block) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, or smaller parts that the tokenizer keeps apart, and each text's range of them."""
        data, inside = block.data, WORD_BYTE[block.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = block.offsets[block.offsets < len(data)]
        begins[edges] = inside[edges]
        lower = LOWER[data]
        text = lower.tobytes()
        if self.signs_apart and not any(token in text for token in self.added):
            kinds = _KINDS[data]
            begins[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
            # A letter before a character beyond ASCII may form one letter with it, of another lower case.
            data = np.where(np.append(data[1:] < 128, True), lower, data)
        starts = np.flatnonzero(begins[inside])
        offsets = np.append(starts, np.count_nonzero(inside))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
        return words, np.searchsorted(np.flatnonzero(begins), block.offsets)

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Raw ids of distinct words."""
        ids = list(map(self.known.get, words))
        new = [k for k, found in enumerate(ids) if found is None]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.older, self.known = self.known, {w: found for w, found in zip(words, ids, strict=True) if found is not None}
        fresh = []
        for k in new:
            ids[k] = self.older.get(words[k])
            if ids[k] is None:
                fresh.append(k)
        for i in range(0, len(fresh), 4096):
            part = fresh[i : i + 4096]
            found = self.tokenizer.encode_batch_fast([words[k].decode() for k in part], add_special_tokens=False)
            for k, encoded in zip(part, found, strict=True):
                ids[k] = array(self.type, encoded.ids).tobytes()
        self.known.update((words[k], ids[k]) for k in new)
        return ids


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer; a worker process builds it once and keeps what it has learned."""
    return WordEncoder(definition)


class TokenStore(NamedTuple):
    """A written store: its folder, id type, and per shard (name, first token, least key, greatest key)."""

    folder: str
    dtype: str
    shards: list[tuple[str, int, int, int]]

    def find(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None without such a key.

        Reads the index of the one shard that may hold the key, which stays in memory for later calls, and the ids.
        """
        at = bisect_left(self.shards, key, key=lambda s: s[3])
        if at == len(self.shards) or key < self.shards[at][2]:
            return None
        name = self.shards[at][0]
        starts, sizes = read_index(self.folder, name).find(np.array([key]))
        if starts[0] < 0:
            return None
        width = np.dtype(self.dtype).itemsize
        files, root = fs.FileSystem.from_uri(self.folder)
        with files.open_input_file(f"{root}/{name}.ids") as f:
            f.seek(int(starts[0]) * width)
            return np.frombuffer(f.read(int(sizes[0]) * width), dtype=self.dtype)


@lru_cache(maxsize=8)
def read_index(folder: str, name: str) -> Shard:
    """The index of a shard; shards never change."""
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_stream(f"{root}/{name}.idx") as f:
        return Shard.load(f.read())


def open_store(folder: str) -> TokenStore:
    """The store that ``write_store`` left in a folder."""
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_stream(f"{root}/store.json") as f:
        known = json.loads(f.read())
    return TokenStore(folder, known["dtype"], [tuple(s) for s in known["shards"]])


def write_store(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> TokenStore:
    """Encode all texts and write them in key order, each followed by ``end_id``.

    ``tokenizer`` is a file of the tokenizers library whose model drops white space. Null texts are
    empty. Rows without a key are left out, as nothing could find them; of rows with equal keys all are
    written and the first is indexed.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = WordEncoder(definition.value).type

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        words = word_encoder(definition.value)
        keys, sizes = [], [np.zeros(1, dtype=np.int64)]
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column("key").to_numpy())
                for ids, counts in words.encode(batch.column("text"), end_id):
                    out.write(ids)
                    sizes.append(counts)
        offsets = np.cumsum(np.concatenate(sizes))
        shard = Shard.build(np.concatenate(keys) if keys else np.empty(0, dtype=np.int64), offsets)
        with files.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(shard.dump())
        if len(shard.keys):
            row = {"part": part, "name": name, "tokens": int(offsets[-1]), "least": int(shard.keys[0]), "greatest": int(shard.keys[-1])}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text], F.lit("")).alias("text")).where("key is not null")
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    written = sorted(ordered.mapInArrow(write, "part long, name string, tokens long, least long, greatest long").collect())
    shards, first = [], 0
    for row in written:
        shards.append((row["name"], first, row["least"], row["greatest"]))
        first += row["tokens"]
    store = TokenStore(folder, f"<u{array(kind).itemsize}", shards)
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    with files.open_output_stream(f"{root}/store.json") as out:
        out.write(json.dumps({"dtype": store.dtype, "shards": shards}).encode())
    return store


def read_store(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Every document of a store, found by its key: key, start, n_tokens, ids_crc32.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is over the ids as little-endian
    unsigned 32-bit integers.
    """
    schema = "key long, start long, n_tokens long, ids_crc32 long"
    names = spark.createDataFrame([s[:2] for s in store.shards], "name string, first long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(store.folder)
        for batch in batches:
            for name, first in zip(batch.column("name").to_pylist(), batch.column("first").to_pylist(), strict=True):
                with files.open_input_stream(f"{root}/{name}.idx") as f:
                    shard = Shard.load(f.read())
                with files.open_input_file(f"{root}/{name}.ids") as f:
                    for i in range(0, len(shard.keys), _CHUNK):
                        keys = shard.keys[i : i + _CHUNK]
                        starts, sizes = shard.find(keys)
                        sums = []
                        width = np.dtype(store.dtype).itemsize
                        for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
                            f.seek(start * width)
                            sums.append(zlib.crc32(np.frombuffer(f.read(size * width), dtype=store.dtype).astype("<u4")))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys), pa.array(first + starts), pa.array(sizes), pa.array(sums, pa.int64())],
                            names=["key", "start", "n_tokens", "ids_crc32"],
                        )

    return names.repartition(max(1, len(store.shards))).mapInArrow(read, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a new token store and report what the store holds for each."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_folder(spark, "tokens")
    write_store(docs, folder, tokenizer)
    return read_store(spark, open_store(folder)).withColumnRenamed("key", "doc_id")
