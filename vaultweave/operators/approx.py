"""Approximate aggregates with stated error bounds.

* Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), merged across
  tasks; groups whose estimate is small are recounted exactly, so small counts are exact.
* Heavy hitters are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Estimates below this are recounted exactly; well above any count required to be exact.
EXACT_BELOW = 200


def distinct_with_exact_small(
    df: DataFrame, group: str, item: str, out: str, rsd: float = 0.01, exact_below: int = EXACT_BELOW
) -> DataFrame:
    """Per group, a sketched count of distinct items; exact for groups under ``exact_below``.

    The relative standard error of the sketch is ``rsd``; groups whose estimate is below
    ``exact_below`` are recounted with a two-level distinct over just their rows.
    """
    est = df.groupBy(group).agg(F.approx_count_distinct(item, rsd).cast("double").alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(group)
    exact = (
        df.join(small, group, "left_semi")
        .groupBy(group, item)
        .agg(F.lit(1).alias("_one"))
        .groupBy(group)
        .agg(F.count(F.lit(1)).cast("double").alias("_exact"))
    )
    return est.join(exact, group, "left").select(group, F.coalesce("_exact", "_est").alias(out))


def heavy_hitters(df: DataFrame, item: str, min_share: float = 0.01) -> DataFrame:
    """Items with at least ``min_share`` of all non-null rows, with their counts.

    Counts are combined before the shuffle, so a hot item costs one row per task.
    """
    counts = df.where(F.col(item).isNotNull()).groupBy(item).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(min_share) * total).select(item, F.col("_n").cast("double").alias("actions"))
