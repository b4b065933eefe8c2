"""Hashes of words and word shingles for whole Arrow batches of texts.

A word is a run of bytes other than ASCII white space, in UTF-8. Hashes come from prefix sums of a
polynomial modulo 2**64, so a batch costs a few array operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 4096
SHINGLE = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_WEIGHTS = np.array(
    [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64
)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Block(NamedTuple):
    """Some consecutive texts: ``data`` holds their bytes, text ``i`` spans ``offsets[i:i + 2]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_texts: int = BLOCK_TEXTS) -> Iterator[Block]:
    """The texts in blocks of at most these sizes; a longer text gets a block of its own. Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.binary() if texts.type == pa.string() else pa.large_binary()).cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_texts, len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the range of its words (as offsets)."""
    inside = WORD_BYTE[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets)


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of all prefixes of the bytes' polynomial, and the factors that move a difference to its start.

    ``(sums[end] - sums[start]) * factors[start]`` depends only on the bytes from start to end.
    """
    up, down = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte span."""
    sums, down = prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(block: Block, lower: bool = True, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size``-word shingle in text order, and each text's range of them.

    A text with fewer words, but at least one, has one shingle: its whole word sequence.
    """
    starts, ends, bounds = word_spans(block)
    data = LOWER[block.data] if lower else block.data
    words = span_hashes(data, starts, ends)
    counts = np.diff(bounds)
    owned = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ranges = np.concatenate([[0], np.cumsum(owned)])
    # The k-th shingle of a text starts at its k-th word.
    heads = np.arange(ranges[-1]) + np.repeat(bounds[:-1] - ranges[:-1], owned)
    ends_of_text = np.repeat(bounds[1:], owned)
    total = np.zeros(len(heads), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        part = padded[heads + k] * _WEIGHTS[k % len(_WEIGHTS)]
        total = total * np.uint64(3) + np.where(heads + k < ends_of_text, part, np.uint64(k + 1))
    return mix(total), ranges
