"""Finds license notices in documents.

Only letters and digits count, so comment marks, quotes and line breaks inside a notice do not hide it.

A document is cut into overlapping windows of word shingles, sized for the notice to be found. One hash
per shingle deals the shingles of a window, and of a notice, into bands; the smallest hash in
each band is the signature. A window that has any band in common with a notice is a candidate. Short notices
get so many bands that the shingles of a window rarely share one. Long ones need few: a window that holds 80 % of
a notice agrees with it in each band with a chance of over a third. The shingles of both then decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vaultweave.llm.license_texts import HEADERS, TEXTS
from vaultweave.llm.words import SHINGLE, Block, blocks, shingles, word_spans

MIN_CONTAINMENT = 0.8
# Bands for notices of fewer than ``LONG`` shingles, and for longer ones.
BANDS, LONG_BANDS, LONG = 4096, 64, 64

# Every ASCII byte but letters and digits counts as a space.
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], dtype=np.uint8)

# Short notices as projects write them, by SPDX-like name.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "All rights reserved.",
}


def _band(hashes: np.ndarray, notice: np.ndarray) -> np.ndarray:
    """The bands of some hashes, as many as the size of the notice asks for."""
    return hashes % np.uint64(LONG_BANDS if len(notice) >= LONG else BANDS)


def _signature(notice: np.ndarray) -> np.ndarray:
    """The smallest hash of every band that has one; ``notice`` must be sorted."""
    return notice[np.unique(_band(notice, notice), return_index=True)[1]]


def _plain(block: Block) -> Block:
    return Block(block.first, _PLAIN[block.data], block.offsets)


class NoticeIndex:
    """Signatures of notices, grouped by shingle width."""

    def __init__(self, notices: dict[str, str], share: float = MIN_CONTAINMENT):
        self.share = share
        self.names = sorted(notices)
        self.sets: list[np.ndarray] = []
        found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, name in enumerate(self.names):
            block = _plain(next(iter(blocks(pa.array([notices[name]])))))
            width = min(SHINGLE, max(1, len(word_spans(block)[0])))
            self.sets.append(np.unique(shingles(block, size=width)[0]))
            found[width] += [(h, k) for h in _signature(self.sets[-1]).tolist()]
        self.tables = {}
        for width, pairs in found.items():
            keys = np.array([h for h, _ in sorted(pairs)], dtype=np.uint64)
            owners = np.array([k for _, k in sorted(pairs)], dtype=np.int64)
            likely = np.zeros(1 << 16, dtype=bool)
            likely[keys >> np.uint64(48)] = True
            self.tables[width] = keys, owners, likely

    def search(self, block: Block) -> Iterator[tuple[int, int, int]]:
        """(text, notice, shingles found) for every notice that some window of a text holds."""
        block, best = _plain(block), defaultdict(dict)
        for width, (keys, owners, likely) in self.tables.items():
            hashes, ranges = shingles(block, size=width)
            places = np.flatnonzero(likely[hashes >> np.uint64(48)])
            left = np.searchsorted(keys, hashes[places], side="left")
            right = np.searchsorted(keys, hashes[places], side="right")
            texts = np.searchsorted(ranges, places, side="right") - 1
            tried: set[tuple[int, int]] = set()
            for at, text, lo, hi in zip(*(x[right > left].tolist() for x in (places, texts, left, right)), strict=True):
                for k in owners[lo:hi].tolist():
                    notice = self.sets[k]
                    # Windows start every ``len(notice)`` shingles and are twice as long, so one holds the whole notice.
                    half = (at - ranges[text]) // len(notice)
                    for start in {max(0, half - 1), half}:
                        begin = int(ranges[text] + start * len(notice))
                        if (begin, k) in tried:
                            continue
                        window = hashes[begin : min(begin + 2 * len(notice), ranges[text + 1])]
                        if window[_band(window, notice) == _band(hashes[at], notice)].min() != hashes[at]:
                            continue
                        tried.add((begin, k))
                        shared = notice[np.isin(notice, window)]
                        if len(shared) >= self.share * len(notice) - 1e-9 and len(shared) > len(best[text].get(k, ())):
                            best[text][k] = shared
        for t, seen in sorted(best.items()):
            for k, shared in sorted(seen.items()):
                if not any(self._explains(other, seen[other], k, shared) for other in seen if other != k):
                    yield t, k, len(shared)

    def _explains(self, other: int, other_shared: np.ndarray, k: int, shared: np.ndarray) -> bool:
        """Whether all that was found of notice ``k`` belongs to another that fits better, or as well and is longer."""
        fit = len(other_shared) * len(self.sets[k]) - len(shared) * len(self.sets[other])
        better = fit > 0 or (fit == 0 and len(self.sets[other]) > len(self.sets[k]))
        return better and bool(np.isin(shared, other_shared).all())


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per document and notice found: doc_id, license, n_found, containment.

    Without ``notices``, it looks for short notices, file headers (``...-header``) and whole license texts (``...-text``).

    Of notices that differ in a word or two, such as versions of one license, the best fit is
    reported. Letters A-Z match in either case. Null and empty texts hold no notice; repeated rows give
    repeated results. A notice of fewer than five words is compared as one sequence.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(NOTICES | HEADERS | TEXTS if notices is None else notices))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for block in blocks(batch.column("text")):
                rows += [
                    (ids[block.first + t].as_py(), known.names[k], n, n / len(known.sets[k])) for t, k, n in known.search(block)
                ]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "license", "n_found", "containment"],
            )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return rows.mapInArrow(search, "doc_id long, license string, n_found long, containment double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice found in every document."""
    return find_notices(spark.read.parquet(f"{root}/documents.parquet"))
