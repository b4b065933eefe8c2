"""Stage audits: how the loaders will see each staged row, and what repeats or arrives late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.casts import int32_id, iso_zone_offset
from vaultweave.functions.hashing import hash_diff, hash_key
from vaultweave.functions.json import canonical_json, json_object_map
from vaultweave.model import PROFILE_UPDATE
from vaultweave.operators.quantiles import exact_quantiles
from vaultweave.operators.stage import parse_events, pending


def hash_keys(stage: DataFrame) -> DataFrame:
    """Each clean stage row's event, user, platform and content hash keys."""
    ev = parse_events(stage).where("ok")
    return ev.select(
        "id",
        hash_key("f_event_id").alias("event_hk"),
        hash_key("f_user_id").alias("user_hk"),
        hash_key("f_platform").alias("platform_hk"),
        hash_key("f_content_id").alias("content_hk"),
    )


def profile_hash_diff(stage: DataFrame) -> DataFrame:
    """Each profile update's attributes and hash diff, exactly as the satellite computes it."""
    ev = parse_events(stage).where(F.col("ok") & (F.col("event_type") == PROFILE_UPDATE))
    return ev.select(
        "id",
        F.col("f_subscription_level").alias("subscription_level"),
        F.col("f_city").alias("city"),
        hash_diff("f_subscription_level", "f_city").alias("hash_diff"),
    )


def user_id_cast(stage: DataFrame) -> DataFrame:
    """Each staged user_id text, the 32-bit id it loads as, and whether it is valid."""
    ev = parse_events(stage).where("has_user_id")
    uid = int32_id("f_user_id")
    return ev.select("id", F.col("f_user_id").alias("user_id_text"), uid.alias("user_id"), uid.isNotNull().alias("valid"))


def event_time_cast(stage: DataFrame) -> DataFrame:
    """Each event's timestamp text read as wall-clock time, its offset, and agreement with event_dts."""
    ev = parse_events(stage).where("ok")
    return ev.select(
        "id",
        F.col("f_timestamp").alias("ts_text"),
        "event_time",
        iso_zone_offset("f_timestamp").alias("zone_offset"),
        F.col("event_time").eqNullSafe(F.col("event_dts")).alias("agrees"),
    )


def body_fingerprint(payload: str, m: F.Column) -> F.Column:
    """MD5 that is equal for payloads that parse to equal objects.

    An object that repeats a key is compared by its top-level entries, in order of key.
    """
    entries = F.concat(F.lit("repeats "), F.to_json(F.array_sort(F.map_entries(m))))
    return F.md5(F.coalesce(canonical_json(payload), entries))


def _bodies(stage: DataFrame) -> DataFrame:
    m = json_object_map("payload")
    rows = stage.select("id", "event_type", "load_dts", "is_processed", "payload", m.alias("_m"))
    return rows.where(F.col("_m").isNotNull() & F.col("_m").getItem("event_id").isNotNull()).select(
        "id",
        "event_type",
        "load_dts",
        "is_processed",
        F.col("_m").getItem("event_id").alias("event_id"),
        body_fingerprint("payload", F.col("_m")).alias("_body"),
    )


def conflicting_event_ids(stage: DataFrame) -> DataFrame:
    """Event ids staged with two or more distinct bodies, and which stage row the vault keeps.

    Two-level aggregation: copies of one body collapse map-side first, so an event id
    redelivered millions of times costs one row per task.
    """
    per_body = _bodies(stage).groupBy("event_id", "_body").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("id", "event_type")).alias("_first")
    )
    return (
        per_body.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("bodies"),
            F.sum("_n").alias("copies"),
            F.min("_first").alias("_kept"),
        )
        .where(F.col("bodies") >= 2)
        .select("event_id", "bodies", "copies", F.col("_kept.id").alias("kept_id"), F.col("_kept.event_type").alias("kept_type"))
    )


def redelivered_events(stage: DataFrame) -> DataFrame:
    """Event ids with some body staged at least twice: copies, id and load-time spread, pending copies."""
    per_body = _bodies(stage).groupBy("event_id", "_body").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("id").alias("_lo"),
        F.max("id").alias("_hi"),
        F.min("load_dts").alias("_first"),
        F.max("load_dts").alias("_last"),
        F.count(F.when(~F.col("is_processed"), 1)).alias("_pending"),
    )
    spread = F.floor(F.timestamp_diff("MICROSECOND", F.min("_first"), F.max("_last")) / F.lit(1_000_000))
    return (
        per_body.groupBy("event_id")
        .agg(
            F.sum("_n").alias("copies"),
            F.min("_lo").alias("first_id"),
            F.max("_hi").alias("last_id"),
            spread.cast("long").alias("spread_seconds"),
            F.sum("_pending").alias("pending_copies"),
            F.max("_n").alias("_most"),
        )
        .where(F.col("_most") >= 2)
        .drop("_most")
    )


def late_events(stage: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Stage rows loaded more than ``lateness_seconds`` after their event time."""
    delay = F.timestamp_diff("MICROSECOND", F.col("event_dts"), F.col("load_dts"))
    return stage.where(F.col("event_dts").isNotNull() & (delay > F.lit(lateness_seconds * 1_000_000))).select(
        "id",
        "event_type",
        "event_dts",
        "load_dts",
        "is_processed",
        F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def _delays(stage: DataFrame) -> DataFrame:
    return stage.where(F.col("event_type").isNotNull() & F.col("event_dts").isNotNull()).select(
        "event_type", F.timestamp_diff("MICROSECOND", F.col("event_dts"), F.col("load_dts")).alias("delay_us")
    )


def ingest_delay(stage: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 99th percentile, and the maximum, of staging delay per type."""
    d = _delays(stage)
    q = exact_quantiles(d, "event_type", "delay_us", {"p50_us": 0.5, "p99_us": 0.99})
    mx = d.groupBy("event_type").agg(F.max("delay_us").alias("max_us"))
    return q.join(mx, "event_type").select(
        "event_type", F.col("rows").cast("long").alias("rows"), "p50_us", "p99_us", "max_us"
    )


def approx_ingest_delay_quantiles(stage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of staging delay in seconds per type, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so its rank
    error is at most ``1 / accuracy`` of the type's rows.
    """
    d = _delays(stage).withColumn("delay", F.col("delay_us") / F.lit(1_000_000.0))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "event_type", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def stage_hot_keys(stage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users whose pending rows are at least ``min_share`` of all pending rows with a user.

    The total is a scalar subquery; the per-user counts aggregate map-side, so the hot
    user itself costs one row per task.
    """
    m = json_object_map("payload")
    users = pending(stage).select(m.getItem("user_id").alias("user_id_text")).where(F.col("user_id_text").isNotNull())
    total = users.agg(F.count(F.lit(1))).scalar()
    counts = users.groupBy("user_id_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / total).where(F.col("share") >= F.lit(min_share))


def hash_diff_collisions(stage: DataFrame) -> DataFrame:
    """Profile hash diffs produced by two or more distinct (level, city) pairs."""
    ev = parse_events(stage).where(F.col("ok") & (F.col("event_type") == PROFILE_UPDATE)).select(
        hash_diff("f_subscription_level", "f_city").alias("hash_diff"),
        F.col("f_subscription_level").alias("lvl"),
        F.col("f_city").alias("city"),
        F.col("f_user_id").alias("uid"),
    )
    pairs = ev.groupBy("hash_diff", "lvl", "city").agg(F.lit(1).alias("_one"))
    shared = pairs.groupBy("hash_diff").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") >= 2)
    users = ev.join(shared.select("hash_diff"), "hash_diff", "left_semi").groupBy("hash_diff").agg(
        F.count_distinct("uid").alias("users")
    )
    return shared.join(users, "hash_diff", "left").select(
        "hash_diff", "pairs", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )
