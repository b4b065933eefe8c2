"""Where vault rows come from: the stage events behind them and the sources of the hub rows beside them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.model import HUBS

AUDIT_COLUMNS = ("load_dts", "rec_src")


def unexplained_rows(stored: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows that no candidate gives exactly: row_hk, hash_diff, finding and stage_id.

    ``finding`` is ``altered`` where candidates have the row's key, the lowest of whose ids is ``stage_id``, and
    ``no_source`` where none has. Load time and record source are not compared.
    """
    values = [c for c in stored.columns if c not in AUDIT_COLUMNS]
    given = candidates.select(*[F.col(c).alias(f"_{c}") for c in values]).distinct()
    odd = stored.join(given, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values]), "left_anti")
    sources = candidates.groupBy(*keys).agg(F.min("id").alias("stage_id"))
    return odd.join(sources, keys, "left").select(
        F.col(keys[0]).alias("row_hk"),
        (F.col("hash_diff") if "hash_diff" in keys else F.lit(None).cast("string")).alias("hash_diff"),
        F.when(F.col("stage_id").isNull(), "no_source").otherwise("altered").alias("finding"),
        "stage_id",
    )


def rows_by_source(name: str, rows: DataFrame, hubs: dict[str, DataFrame]) -> list[DataFrame]:
    """Rows of a table counted by the record source of each hub row that they refer to.

    Hub rows refer to none and are counted as a whole. Rows are counted per key before they meet the hub.
    """
    none = F.lit(None).cast("string")
    if name in HUBS:
        counted = rows.agg(F.count("*").alias("rows_added")).where("rows_added > 0")
        return [counted.select(F.lit(name).alias("table_name"), none.alias("hub_column"), none.alias("rec_src"), "rows_added")]
    parts = []
    for hub in hubs.values():
        key = hub.columns[0]
        if key in rows.columns:
            per_key = rows.groupBy(key).agg(F.count("*").alias("n")).join(hub.select(key, "rec_src"), key, "left")
            counted = per_key.groupBy("rec_src").agg(F.sum("n").alias("rows_added"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(key).alias("hub_column"), "rec_src", "rows_added"))
    return parts
