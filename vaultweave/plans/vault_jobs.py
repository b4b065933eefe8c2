"""Vault loading jobs over a folder of stored tables.

The stored tables are read-only; every job that writes gets a fresh run folder under the
cluster's shared folder, holding a :class:`VaultStore` layered over the stored tables. The
returned DataFrames read back what the job wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.model import (
    ACTION_LINK,
    CONTENT_HUB,
    HUBS,
    LOGIN_LINK,
    PLATFORM_HUB,
    USER_HUB,
    VAULT_TABLES,
)
from vaultweave.functions.hashing import hash_key
from vaultweave.operators import loaders
from vaultweave.operators.lineage import rows_by_source, unexplained_rows
from vaultweave.operators.rejects import known_platform_keys, load_rejects as reject_rows, loader_rejects
from vaultweave.operators.stage import parse_events, pending
from vaultweave.plans.vault import (
    JOB_LOAD_TS,
    JOB_REC_SRC,
    catch_up,
    full_load,
    load_vault,
    repair,
    replay_load,
    table_sizes,
)
from vaultweave.session import new_run_folder
from vaultweave.sources.compaction import compact, file_count
from vaultweave.sources.tables import VaultStore, empty, read_table, union_all

def _store(spark: SparkSession, root: str, job: str) -> VaultStore:
    return VaultStore(spark, new_run_folder(spark, job), base=root)


def _pending_events(spark: SparkSession, root: str) -> DataFrame:
    return parse_events(pending(read_table(spark, root, "stg_events")))


def persist_mark(spark: SparkSession, root: str, last_batch: int) -> VaultStore:
    """Record that stage batches up to ``last_batch`` are processed, in a new store's log."""
    store = _store(spark, root, "mark_processed")
    load_id = store.start(last_batch, JOB_LOAD_TS, JOB_REC_SRC)
    store.commit(store.version(), load_id, last_batch, JOB_LOAD_TS, JOB_REC_SRC)
    return store


def _single_table(spark: SparkSession, root: str, table: str, rows_of) -> DataFrame:
    """Append one loader's new rows and quarantine its rejects; return the rows added."""
    store = _store(spark, root, f"load_{table}")
    events = _pending_events(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(table, rows_of(events, store), 1)
        store.write("rejects", loader_rejects(events, table, store.table("hub_platform")), 1)
    finally:
        events.unpersist()
    return store.added(table, 1)


def load_hub_user(spark: SparkSession, root: str) -> DataFrame:
    """New user hub rows from pending stage rows of any type."""
    return _single_table(
        spark, root, "hub_user",
        lambda ev, s: loaders.hub_rows(ev, USER_HUB, s.table("hub_user"), JOB_LOAD_TS, JOB_REC_SRC),
    )


def load_hub_platform(spark: SparkSession, root: str) -> DataFrame:
    """New platform hub rows from pending stage rows of any type."""
    return _single_table(
        spark, root, "hub_platform",
        lambda ev, s: loaders.hub_rows(ev, PLATFORM_HUB, s.table("hub_platform"), JOB_LOAD_TS, JOB_REC_SRC),
    )


def load_hub_content(spark: SparkSession, root: str) -> DataFrame:
    """New content hub rows from pending stage rows of any type."""
    return _single_table(
        spark, root, "hub_content",
        lambda ev, s: loaders.hub_rows(ev, CONTENT_HUB, s.table("hub_content"), JOB_LOAD_TS, JOB_REC_SRC),
    )


def load_link_user_login(spark: SparkSession, root: str) -> DataFrame:
    """New login link rows, one per login event not yet stored."""
    return _single_table(
        spark, root, "t_link_user_login",
        lambda ev, s: loaders.link_rows(ev, LOGIN_LINK, s.table("t_link_user_login"), JOB_LOAD_TS, JOB_REC_SRC),
    )


def load_link_user_action(spark: SparkSession, root: str) -> DataFrame:
    """New action link rows, one per action event not yet stored."""
    return _single_table(
        spark, root, "t_link_user_action",
        lambda ev, s: loaders.link_rows(ev, ACTION_LINK, s.table("t_link_user_action"), JOB_LOAD_TS, JOB_REC_SRC),
    )


def load_sat_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """New profile satellite rows: first sightings of (user, state)."""
    return _single_table(
        spark, root, "sat_user_profile",
        lambda ev, s: loaders.profile_rows(ev, s.table("sat_user_profile")),
    )


def load_sat_platform(spark: SparkSession, root: str) -> DataFrame:
    """New platform satellite rows, for platforms in the hub or new in this batch."""
    return _single_table(
        spark, root, "sat_platform",
        lambda ev, s: loaders.platform_state_rows(ev, s.table("sat_platform"), s.table("hub_platform")),
    )


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every pending stage row a loader must refuse, once per reason; written to a quarantine."""
    store = _store(spark, root, "load_rejects")
    events = _pending_events(spark, root)
    store.write("rejects", reject_rows(events, store.table("hub_platform")), 1)
    return store.added("rejects", 1)


def vault_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending stage row into the vault, mark them, and report rows added."""
    store = _store(spark, root, "vault_load")
    return load_vault(store, load_ts=JOB_LOAD_TS).rows_added()


def vault_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole vault from all stage rows into empty tables and report table sizes."""
    folder = new_run_folder(spark, "vault_full_load")
    result = full_load(spark, read_table(spark, root, "stg_events"), folder, JOB_LOAD_TS)
    return table_sizes(result.store)


def vault_replay(spark: SparkSession, root: str) -> DataFrame:
    """Load the pending rows, then load the very same rows again; the replay adds nothing."""
    store = _store(spark, root, "vault_replay")
    rows = pending(store.stage())
    first = load_vault(store, rows, JOB_LOAD_TS)
    again = replay_load(store, rows, "2026-03-20 01:00:00")
    a = first.rows_added().where(F.col("table_name") != "rejects").withColumnRenamed("rows_added", "first_added")
    b = again.rows_added().where(F.col("table_name") != "rejects").withColumnRenamed("rows_added", "replay_added")
    return a.join(b, "table_name").select("table_name", "first_added", "replay_added")


def vault_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Load pending batches one at a time until nothing is pending; report rows added and rounds."""
    store = _store(spark, root, "vault_catch_up")
    result = catch_up(store, JOB_LOAD_TS)
    rounds = store.spark.range(1).select(
        F.lit("rounds").alias("table_name"), F.lit(result.batches).cast("long").alias("rows_added")
    )
    return result.rows_added().unionByName(rounds)


def vault_repair(spark: SparkSession, root: str) -> DataFrame:
    """Find and append the vault rows that processed stage rows should have produced but never did."""
    return repair(_store(spark, root, "vault_repair"), JOB_LOAD_TS)


def vault_compaction(spark: SparkSession, root: str, loads: int = 4) -> DataFrame:
    """Load the pending rows in several loads, merge the files they leave, and report rows and files per table."""
    store = _store(spark, root, "vault_compaction")
    stage = store.stage()
    batches = sorted(r[0] for r in pending(stage).select("batch_id").distinct().collect())
    for k in range(loads if batches else 0):
        last = batches[(k + 1) * len(batches) // loads - 1] if len(batches) >= loads else batches[-1]
        load_vault(store, stage.where(F.col("batch_id") <= last), JOB_LOAD_TS)
    before = {t: file_count(store, t) for t in VAULT_TABLES}
    compact(store)
    counts = [
        store.table(t).agg(F.count("*").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count",
            F.lit(before[t]).cast("long").alias("files_before"), F.lit(file_count(store, t)).cast("long").alias("files_after"),
        )
        for t in VAULT_TABLES
    ]
    return union_all(counts)


def _candidates(events: DataFrame, stored: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str]]]:
    """Accepted candidate rows per table, with the key columns that identify them."""
    known = known_platform_keys(events, stored["hub_platform"])
    return {
        "hub_user": (loaders.hub_candidates(events, USER_HUB), ["user_hk"]),
        "hub_platform": (loaders.hub_candidates(events, PLATFORM_HUB), ["platform_hk"]),
        "hub_content": (loaders.hub_candidates(events, CONTENT_HUB), ["content_hk"]),
        "t_link_user_login": (loaders.link_candidates(events, LOGIN_LINK), ["login_hk"]),
        "t_link_user_action": (loaders.link_candidates(events, ACTION_LINK), ["action_hk"]),
        "sat_user_profile": (loaders.profile_candidates(events), ["user_hk", "hash_diff"]),
        "sat_platform": (loaders.platform_state_candidates(events, known), ["platform_hk", "hash_diff"]),
    }


KEY_OVERLAP_TABLES = (
    "hub_user", "hub_platform", "hub_content", "t_link_user_login", "t_link_user_action", "sat_user_profile"
)


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per vault table: pending candidate rows, distinct keys, keys already stored and new keys."""
    events = _pending_events(spark, root)
    stored = {t: read_table(spark, root, t) for t in VAULT_TABLES}
    cands = _candidates(events, stored)
    parts = []
    for table in KEY_OVERLAP_TABLES:
        rows, keys = cands[table]
        per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        # Only stored keys that match a candidate matter: reduce the stored table to them
        # before deduplicating it.
        present = stored[table].select(*keys).join(per_key, keys, "left_semi").distinct().withColumn("_stored", F.lit(True))
        flagged = per_key.join(present, keys, "left")
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("candidate_rows"),
                F.count(F.lit(1)).alias("candidate_keys"),
                F.count(F.col("_stored")).alias("stored_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                "candidate_rows",
                "candidate_keys",
                "stored_keys",
                (F.col("candidate_keys") - F.col("stored_keys")).alias("new_keys"),
            )
        )
    return union_all(parts)


def stage_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per pending event type: rows, rejected rows, rows that add a vault row, and repeats absorbed."""
    events = _pending_events(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    stored = {t: read_table(spark, root, t) for t in VAULT_TABLES}
    rejected = reject_rows(events, stored["hub_platform"]).select("id").distinct().withColumn("_rej", F.lit(1))
    sources = loaders.new_row_sources(events, stored).distinct().withColumn("_new", F.lit(1))
    flagged = events.select("id", "event_type").join(rejected, "id", "left").join(sources, "id", "left")
    out = flagged.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count("_rej").alias("rejected"),
        F.count("_new").alias("new_rows"),
    )
    return out.withColumn("absorbed", F.col("pending") - F.col("rejected") - F.col("new_rows"))


def returning_profile_states(spark: SparkSession, root: str) -> DataFrame:
    """Pending profile updates returning a user to a state the satellite already holds."""
    events = _pending_events(spark, root)
    stored = read_table(spark, root, "sat_user_profile")
    cand = loaders.profile_candidates(events)
    per_pair = cand.groupBy("user_hk", "hash_diff").agg(
        F.count(F.lit(1)).alias("events"), F.min("valid_from").alias("first_event_time")
    )
    held = stored.groupBy("user_hk", "hash_diff").agg(F.min("valid_from").alias("stored_valid_from"))
    return per_pair.join(held, ["user_hk", "hash_diff"]).select(
        "user_hk", "hash_diff", "events", "first_event_time", "stored_valid_from"
    )


def hub_load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per stored hub row whose key occurs in the stage: seconds from its first event to its load.

    The first event time per key is a map-side-combined minimum over the stage's accepted hub
    candidates, so a hot key costs one row per task; only then is it joined to its hub.
    """
    events = parse_events(read_table(spark, root, "stg_events"))
    parts = []
    for spec in (USER_HUB, PLATFORM_HUB, CONTENT_HUB):
        first = (
            events.where(F.col(f"has_{spec.field}") & F.col("event_time").isNotNull())
            .select(hash_key(f"f_{spec.field}").alias("hk"), "event_time")
            .groupBy("hk")
            .agg(F.min("event_time").alias("first_event_time"))
        )
        hub = read_table(spark, root, spec.table).select(F.col(spec.hk).alias("hk"), "load_dts")
        parts.append(
            hub.join(first, "hk").select(
                F.lit(spec.table).alias("hub_table"),
                "hk",
                "first_event_time",
                "load_dts",
                F.timestamp_diff("SECOND", F.col("first_event_time"), F.col("load_dts")).alias("lag_seconds"),
            )
        )
    return union_all(parts)


def vault_load_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Load the pending rows and count those added by the record source of the hub rows they refer to."""
    store = _store(spark, root, "vault_load_by_source")
    before = {h: read_table(spark, root, h) for h in HUBS}
    load_ids = load_vault(store, load_ts=JOB_LOAD_TS).load_ids
    return union_all([part for t in VAULT_TABLES for part in rows_by_source(t, store.added(t, load_ids), before)])


def audit_vault(stage: DataFrame, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Every vault row that the stage does not explain, written to ``folder``, which must be new.

    ``stage`` is every stage row, processed or not. See :func:`~vaultweave.operators.lineage.unexplained_rows`.
    """
    spark, parts = stage.sparkSession, []
    events = parse_events(stage).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, (rows, keys) in _candidates(events, {"hub_platform": empty(spark, "hub_platform")}).items():
            rows = rows.withColumns(loaders.open_validity()) if name.startswith("sat_") else rows
            parts.append(unexplained_rows(tables[name], rows, keys).select(F.lit(name).alias("table_name"), "*"))
        union_all(parts).write.parquet(folder)
    finally:
        events.unpersist()
    return spark.read.parquet(folder)


def vault_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored vault rows that were altered or that no stage event explains."""
    tables = {t: read_table(spark, root, t) for t in VAULT_TABLES}
    return audit_vault(read_table(spark, root, "stg_events"), tables, f"{new_run_folder(spark, 'vault_audit')}/findings")
