"""The stage table: parsing payloads once, the pending set, and stage bookkeeping.

``parse_events`` turns each stage row into typed columns the loaders share, so a load
parses every payload exactly once and fans the result out to all tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.casts import iso_wall_clock
from vaultweave.functions.json import field_text, has_key, is_clean_object, json_object_map
from vaultweave.model import ROUTED_TYPES

# Event fields every loader or report may read, in payload order.
KNOWN_FIELDS = (
    "event_id",
    "event_type",
    "timestamp",
    "user_id",
    "platform",
    "content_id",
    "action_type",
    "action_value",
    "subscription_level",
    "city",
    "version",
    "is_stable",
)
# Fields whose mere presence routes a row to a hub loader.
HUB_KEY_FIELDS = ("user_id", "platform", "content_id")


def parse_events(stage: DataFrame, payload: str = "payload", keep_map: bool = False) -> DataFrame:
    """Add ``ok``, ``f_<field>`` text, ``has_<hub key>`` flags and ``event_time`` to stage rows.

    ``ok`` is true when the payload is one JSON object with no repeated top-level key. For
    other rows every field is NULL and every flag false, so no loader picks them up.
    """
    m = json_object_map(payload)
    parsed = stage.withColumn("_m", m).withColumn("ok", is_clean_object(F.col("_m")))
    ok = F.col("ok")
    cols: dict[str, Column] = {}
    for name in KNOWN_FIELDS:
        cols[f"f_{name}"] = F.when(ok, field_text(F.col("_m"), name))
    for name in HUB_KEY_FIELDS:
        cols[f"has_{name}"] = ok & has_key(F.col("_m"), name)
    parsed = parsed.withColumns(cols).withColumn("event_time", iso_wall_clock("f_timestamp"))
    return parsed if keep_map else parsed.drop("_m")


def processed_flag(stage: DataFrame, mark: int | None = None) -> Column:
    """A row's processed state, with batches up to ``mark`` counted as processed."""
    flag = F.col("is_processed")
    if mark is not None:
        flag = flag | (F.col("batch_id") <= F.lit(mark))
    return flag


def pending(stage: DataFrame, mark: int | None = None) -> DataFrame:
    """Stage rows still waiting for a vault load, all event types included."""
    return stage.where(~processed_flag(stage, mark))


def has_pending(stage: DataFrame, mark: int | None = None) -> DataFrame:
    """One row: whether anything is pending, and how many distinct batches hold it.

    The batch count is a distinct over a column of small cardinality, aggregated map-side.
    """
    p = pending(stage, mark).select("batch_id").distinct()
    return p.agg(
        (F.count(F.lit(1)) > 0).alias("has_pending"),
        F.count(F.lit(1)).alias("pending_batches"),
    )


def mark_processed(stage: DataFrame, last_batch: int, mark: int | None = None) -> DataFrame:
    """Each stage row's id and processed flag after retiring every batch up to ``last_batch``."""
    flag = processed_flag(stage, mark) | (F.col("batch_id") <= F.lit(last_batch))
    return stage.select("id", flag.alias("is_processed"))


def batch_counts(stage: DataFrame, mark: int | None = None) -> DataFrame:
    """Rows, pending rows, load-time bounds and distinct event types per ingest batch."""
    done = processed_flag(stage, mark)
    return stage.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(~done, 1)).alias("pending_count"),
        F.min("load_dts").alias("first_load"),
        F.max("load_dts").alias("last_load"),
        F.count_distinct("event_type").alias("type_count"),
    )


def pending_by_type(stage: DataFrame, mark: int | None = None) -> DataFrame:
    """Pending rows per exact event_type text, and whether the loaders route that type."""
    return (
        pending(stage, mark)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("routed", F.coalesce(F.col("event_type").isin(*ROUTED_TYPES), F.lit(False)))
    )


def key_presence(stage: DataFrame, mark: int | None = None) -> DataFrame:
    """Pending rows carrying each hub key field, by event type, with JSON-null values counted.

    Rows with a repeated key count once, with the value of the key's first occurrence.
    """
    m = json_object_map("payload")
    rows = pending(stage, mark).select("event_type", m.alias("_m")).where(F.col("_m").isNotNull())
    per_key = [
        F.struct(
            F.lit(k).alias("key_name"),
            F.map_contains_key("_m", F.lit(k)).alias("present"),
            F.col("_m").getItem(k).isNull().alias("is_null"),
        )
        for k in ("user_id", "platform", "content_id")
    ]
    exploded = rows.select("event_type", F.explode(F.array(*per_key)).alias("k")).where("k.present")
    return exploded.groupBy(F.col("k.key_name").alias("key_name"), "event_type").agg(
        F.count(F.lit(1)).alias("with_key"),
        F.count(F.when(F.col("k.is_null"), 1)).alias("null_value"),
    )


def payload_fields(stage: DataFrame) -> DataFrame:
    """Every known field of each payload as text, with presence flags and the other keys."""
    parsed = parse_events(stage, keep_map=True)
    known = F.array(*[F.lit(k) for k in KNOWN_FIELDS])
    extra = F.array_sort(F.array_except(F.map_keys("_m"), known))
    return parsed.select(
        "id",
        "ok",
        "f_event_id",
        "f_user_id",
        "has_user_id",
        "f_platform",
        "f_content_id",
        "f_action_type",
        "f_action_value",
        "f_subscription_level",
        "f_city",
        "f_version",
        "f_is_stable",
        F.when(F.col("ok"), extra).alias("extra_keys"),
    ).toDF(
        "id",
        "ok",
        "event_id",
        "user_id",
        "has_user_id",
        "platform",
        "content_id",
        "action_type",
        "action_value",
        "subscription_level",
        "city",
        "version",
        "is_stable",
        "extra_keys",
    )
