"""Bounded training samples and the rows held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a row belongs to the quarter of keys kept out of training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def per_label(rows: DataFrame, key: str, label: str, most: int) -> tuple[list, DataFrame]:
    """The distinct labels in order, and about ``most`` rows spread evenly over them.

    A row is taken or left by a hash of its key: one pass, nothing sorted or shuffled, and the same
    rows whatever their order. Labels with few rows give all they have.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return [], rows
    scale = 1_000_000
    shares = [x for k, n in counts.items() for x in (F.lit(k), F.lit(min(scale, scale * most // (len(counts) * n) + 1)))]
    chance = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(scale))
    return sorted(counts), rows.where(chance < F.create_map(*shares)[F.col(label)])
