"""Erasure of users from a vault store, its stage and its outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators.erasure import rows_left
from vaultweave.session import new_run_folder
from vaultweave.sources.tables import VaultStore, schema, union_all

TABLES = ("stg_events", "outbox_events", "hub_user", "t_link_user_login", "t_link_user_action", "sat_user_profile")


def erase_users(store: VaultStore, users: list[int]) -> DataFrame:
    """Rewrite every table without the rows of these users; report rows before and rows removed per table.

    All tables change in one step, which also tells later loads to leave out these users' events, should a
    topic deliver them again. If a load commits meanwhile, the tables are written again with its rows. The stored
    snapshot and replaced files are not touched: delete them once no reader needs them.
    """
    while True:
        seen, new = store.version(), {}
        for name, rows in rows_left({t: store.traced(t, seen) for t in TABLES}, users).items():
            new[name] = store.new_folder(name, 0)
            columns = [f.name for f in schema(name).fields]
            rows.select(*columns, "load_id", "stage_id").write.parquet(f"{store.root}/{new[name]}")
        old = {f for t in TABLES for f in seen.folders.get(t, [])}
        changes = {
            "folders": seen.folders | {t: [f] for t, f in new.items()}, "upto": {f: b for f, b in seen.upto.items() if f not in old},
            "rewritten": sorted({*seen.rewritten, *TABLES}), "erased": sorted({*seen.erased, *users}), "entry": None,
        }
        if store.advance(seen, **changes):
            break
    parts = []
    for name in TABLES:
        rows = store.table(name, seen).select(F.lit(1).alias("n")).unionAll(store.folder_rows(name, [new[name]]).select(F.lit(-1)))
        removed = F.coalesce(F.sum("n"), F.lit(0)).alias("rows_removed")
        parts.append(rows.agg(F.count_if(F.col("n") > 0).alias("rows_before"), removed).select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def user_erasure(spark: SparkSession, root: str, users: tuple[int, ...] = (42, 1000)) -> DataFrame:
    """Erase some users from the stored tables; rows before and rows removed per table."""
    return erase_users(VaultStore(spark, new_run_folder(spark, "user_erasure"), base=root), list(users))
