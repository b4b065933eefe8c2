"""Jobs over the stage table: bookkeeping, audits and type-2 history.

Each job takes a session and the folder holding the stored tables, and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators import audit, history, stage
from vaultweave.sources.tables import read_table

# Lateness that counts as late, and the moment a profile snapshot is taken at, when a job
# is run without its own.
LATE_AFTER_SECONDS = 3600
PROFILE_SNAPSHOT_AT = "2026-03-09 00:00:00"


def _stage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stg_events")


def stage_pending(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows still waiting for a vault load, unchanged."""
    return stage.pending(_stage(spark, root)).select(
        "id", "event_type", "payload", "event_dts", "load_dts", "batch_id"
    )


def has_pending(spark: SparkSession, root: str) -> DataFrame:
    """Whether any stage row waits, and in how many batches."""
    return stage.has_pending(_stage(spark, root))


def stage_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, pending rows, load-time bounds and distinct types per ingest batch."""
    return stage.batch_counts(_stage(spark, root))


def pending_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Pending rows per exact event type, flagging the types the loaders route."""
    return stage.pending_by_type(_stage(spark, root))


def key_presence(spark: SparkSession, root: str) -> DataFrame:
    """Pending rows carrying each hub key field, by event type."""
    return stage.key_presence(_stage(spark, root))


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every known event field of each stage payload as text, with presence flags."""
    return stage.payload_fields(_stage(spark, root))


def hash_keys(spark: SparkSession, root: str) -> DataFrame:
    """Event, user, platform and content hash keys of each stage row."""
    return audit.hash_keys(_stage(spark, root))


def profile_hash_diff(spark: SparkSession, root: str) -> DataFrame:
    """Hash diff of each profile update's attributes."""
    return audit.profile_hash_diff(_stage(spark, root))


def user_id_cast(spark: SparkSession, root: str) -> DataFrame:
    """Each staged user_id text checked against the hub's 32-bit id type."""
    return audit.user_id_cast(_stage(spark, root))


def event_time_cast(spark: SparkSession, root: str) -> DataFrame:
    """Each event's ISO timestamp as wall-clock time, checked against event_dts."""
    return audit.event_time_cast(_stage(spark, root))


def conflicting_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids staged with more than one distinct body."""
    return audit.conflicting_event_ids(_stage(spark, root))


def redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Events staged more than once with identical bodies."""
    return audit.redelivered_events(_stage(spark, root))


def late_events(spark: SparkSession, root: str, lateness_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Stage rows that arrived more than the given lateness after their event time."""
    return audit.late_events(_stage(spark, root), lateness_seconds)


def ingest_delay(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 99th percentile and maximum staging delay per event type."""
    return audit.ingest_delay(_stage(spark, root))


def approx_ingest_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile of staging delay per event type."""
    return audit.approx_ingest_delay_quantiles(_stage(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct users per event date over all staged events; exact for small days."""
    from vaultweave.functions.json import json_object_map
    from vaultweave.operators.approx import distinct_with_exact_small

    m = json_object_map("payload")
    rows = _stage(spark, root).where(F.col("event_dts").isNotNull()).select(
        F.to_date("event_dts").alias("event_date"), m.getItem("user_id").alias("user_text")
    ).where(F.col("user_text").isNotNull())
    return distinct_with_exact_small(rows, "event_date", "user_text", "users")


def stage_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Users making up at least one percent of the pending stage."""
    return audit.stage_hot_keys(_stage(spark, root))


def hash_diff_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Profile hash diffs shared by different attribute pairs."""
    return audit.hash_diff_collisions(_stage(spark, root))


def mark_processed(spark: SparkSession, root: str, last_batch: int | None = None) -> DataFrame:
    """Every stage row's processed flag after retiring the batches up to ``last_batch``.

    Without ``last_batch`` the greatest pending batch is retired, as a load of everything
    pending would. The new mark is written to a load log next to a vault store.
    """
    from vaultweave.plans.vault_jobs import persist_mark

    st = _stage(spark, root)
    if last_batch is None:
        last_batch = stage.pending(st).agg(F.max("batch_id")).first()[0]
    if last_batch is None:
        return st.select("id", "is_processed")
    store = persist_mark(spark, root, last_batch)
    return stage.mark_processed(store.table("stg_events"), last_batch)


def sat_user_profile_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full type-2 profile history of every user from all stage events."""
    return history.profile_history(stage.parse_events(_stage(spark, root))).select(
        "user_hk", "subscription_level", "city", "valid_from", "valid_to", "is_active"
    )


def sat_platform_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full type-2 version history of every platform from all stage events."""
    return history.platform_history(stage.parse_events(_stage(spark, root))).select(
        "platform_hk", "current_version", "is_stable", "valid_from", "valid_to", "is_active"
    )


def profile_as_of(spark: SparkSession, root: str, moment: str = PROFILE_SNAPSHOT_AT) -> DataFrame:
    """Each user's profile state at a given wall-clock moment."""
    h = history.profile_history(stage.parse_events(_stage(spark, root)))
    return history.as_of(h, moment).select("user_hk", "subscription_level", "city", "valid_from", "valid_to")


def subscription_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts of subscription level changes in the type-2 profile history."""
    h = history.profile_history(stage.parse_events(_stage(spark, root)))
    return history.level_transitions(h)


def sat_user_profile_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """What merging pending profile updates into the stored profile satellite changes, row by row."""
    events = stage.parse_events(stage.pending(_stage(spark, root)))
    stored = read_table(spark, root, "sat_user_profile")
    return history.profile_changes(stored, events)


def platform_version_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Platform releases that moved to a lower version than the state before them."""
    h = history.platform_history(stage.parse_events(_stage(spark, root)))
    return history.version_regressions(h)
