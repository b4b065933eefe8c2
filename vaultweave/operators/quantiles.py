"""Exact nearest-rank quantiles per group, by distributed selection.

``percentile_disc`` would buffer every value of a group in one task, and a group here can be
a quarter of the stage. Instead the values are range-partitioned on (group, value) and sorted
within partitions; each row's position inside its partition is then known. A small summary of
rows per (partition, group) gives every partition's starting rank within the group, which
locates the partition and position holding each wanted rank. Only those rows are read back.
The sorted values are checkpointed once so both passes read the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.session import shared_folder


def nearest_rank(p: float, n) -> F.Column:
    """The 1-based nearest rank of quantile ``p`` among ``n`` values, in exact decimal."""
    return F.ceil(F.lit(p).cast("decimal(12,10)") * n.cast("decimal(20,0)")).cast("long")


def exact_quantiles(
    df: DataFrame, group: str, value: str, probs: dict[str, float], partitions: int | None = None
) -> DataFrame:
    """Per ``group``: ``rows`` and, for each name in ``probs``, the nearest-rank quantile.

    The quantile for p is the smallest value v with at least a fraction p of the group's
    values at most v. ``value`` must be non-null.
    """
    spark = df.sparkSession
    shared_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = df.select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    ranged = (
        data.repartitionByRange(n, "_g", "_v")
        .sortWithinPartitions("_g", "_v")
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    blocks = ranged.groupBy("_pid", "_g").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    totals = blocks.groupBy("_g").agg(F.sum("_cnt").alias("rows"))
    targets = totals.select(
        "_g", "rows", F.explode(F.array(*[F.struct(F.lit(k).alias("_q"), nearest_rank(p, F.col("rows")).alias("_r")) for k, p in probs.items()])).alias("_t")
    ).select("_g", "rows", "_t._q", "_t._r")
    located = targets.join(blocks, "_g").where(
        (F.col("_r") > F.col("_offset")) & (F.col("_r") <= F.col("_offset") + F.col("_cnt"))
    ).select("_g", "rows", "_q", (F.col("_first") + F.col("_r") - F.col("_offset") - 1).alias("_mid"))
    picked = F.broadcast(located).join(ranged.select("_mid", "_v"), "_mid")
    out = picked.groupBy("_g", "rows").agg(
        *[F.max(F.when(F.col("_q") == k, F.col("_v"))).alias(k) for k in probs]
    )
    return out.withColumnRenamed("_g", group)
