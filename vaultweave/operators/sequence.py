"""Previous and next values along each key's timeline, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key in one task, so a
user holding a third of all rows becomes a third of the job in one task. Here each key's
timeline is cut into time buckets and the window runs per (key, bucket). The value that
crosses a bucket boundary comes from a small per-(key, bucket) summary: the last carrier
value of each bucket is carried forward over the key's buckets (a window over one row per
bucket), then injected as a leading pseudo-row into the bucket that needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of a timeline bucket. Smaller buckets spread a hot key over more tasks;
# the summary has one row per non-empty (key, bucket).
BUCKET_SECONDS = 900


def _bucket(time: str, seconds: int) -> Column:
    """Bucket number of a wall-clock time; independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, F.col(time)) / F.lit(seconds)).cast("long")


def carry_last(
    df: DataFrame,
    key: str,
    time: str,
    ties: list[Column],
    value: Column,
    out: str,
    carrier: Column | None = None,
    reverse: bool = False,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the ``value`` of the latest carrier row strictly before each row.

    Rows of one ``key`` are ordered by ``time`` then ``ties`` (ascending; with ``reverse``
    the order is flipped, so ``out`` is the next carrier's value instead). ``carrier``
    marks rows whose value may be carried (all rows by default). ``time`` must be non-null.
    Output rows equal input rows, one for one, with ``out`` NULL when nothing precedes.
    """
    carrier = F.lit(True) if carrier is None else carrier
    tie_names = [f"_tie{i}" for i in range(len(ties))]
    rows = df.withColumns(
        {
            "_b": _bucket(time, bucket_seconds),
            "_carry": F.when(carrier, value),
            "_flag": F.lit(1),
            **{n: t for n, t in zip(tie_names, ties)},
        }
    )
    order_struct = F.struct(F.col(time), *[F.col(n) for n in tie_names])
    pick = F.min_by if reverse else F.max_by
    summary = rows.groupBy(key, "_b").agg(
        pick(F.col("_carry"), F.when(F.col("_carry").isNotNull(), order_struct)).alias("_edge")
    )
    bucket_order = F.col("_b").desc() if reverse else F.col("_b").asc()
    before = Window.partitionBy(key).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    pseudo = (
        summary.withColumn("_carry", F.last("_edge", ignorenulls=True).over(before))
        .where(F.col("_carry").isNotNull())
        .select(key, "_b", "_carry", F.lit(0).alias("_flag"))
    )
    both = rows.unionByName(pseudo, allowMissingColumns=True)

    def o(c):
        return F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first()

    w = (
        Window.partitionBy(key, "_b")
        .orderBy(F.col("_flag").asc(), o(time), *[o(n) for n in tie_names])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        both.withColumn(out, F.last("_carry", ignorenulls=True).over(w))
        .where(F.col("_flag") == 1)
        .drop("_b", "_carry", "_flag", *tie_names)
    )
