"""Publishing typed outbox rows as keyless JSON event messages.

Each row becomes one UTF-8 JSON object in its type's shape: the envelope (``event_id``,
``event_type``, ``timestamp``) and the fields of that type. Null fields are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.model import ACTION, LOGIN, PLATFORM_UPDATE, PROFILE_UPDATE

# Fields each event type carries after the envelope; other types carry user_id only.
TYPE_FIELDS = {
    LOGIN: ("user_id", "platform"),
    ACTION: ("user_id", "content_id", "action_type", "action_value"),
    PROFILE_UPDATE: ("user_id", "subscription_level", "city"),
    PLATFORM_UPDATE: ("platform", "version", "is_stable"),
}
OTHER_FIELDS = ("user_id",)
ALL_FIELDS = ("user_id", "platform", "content_id", "action_type", "action_value",
              "subscription_level", "city", "version", "is_stable")


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, then ``.ffffff`` unless the microseconds are 0, then ``+00:00``."""
    text = ts.cast("timestamp_ntz").cast("string")
    whole = F.replace(F.substring(text, 1, 19), F.lit(" "), F.lit("T"))
    frac = F.when(F.length(text) > 19, F.concat(F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))).otherwise("")
    return F.concat(whole, frac, F.lit("+00:00"))


def event_value(row_type: Column) -> Column:
    """The JSON text of one outbox row in its type's shape."""
    field_cols = {
        "user_id": F.col("user_id"),
        "platform": F.col("platform"),
        "content_id": F.col("content_id"),
        "action_type": F.col("action_type"),
        "action_value": F.col("action_value").cast("string"),
        "subscription_level": F.col("subscription_level"),
        "city": F.col("city"),
        "version": F.col("version"),
        "is_stable": F.col("is_stable"),
    }

    def wanted(name: str) -> Column:
        typed = [t for t, fs in TYPE_FIELDS.items() if name in fs]
        cond = row_type.isin(*typed) if typed else F.lit(False)
        if name in OTHER_FIELDS:
            cond = cond | ~F.coalesce(row_type.isin(*TYPE_FIELDS), F.lit(False))
        return F.when(cond, field_cols[name])

    envelope = [
        F.col("event_id").alias("event_id"),
        F.col("event_type").alias("event_type"),
        iso_utc(F.col("event_ts")).alias("timestamp"),
    ]
    return F.to_json(F.struct(*envelope, *[wanted(n).alias(n) for n in ALL_FIELDS]))


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """One keyless message per outbox row, repeats included: ``event_id, key, value``."""
    return outbox.select(
        "event_id",
        F.lit(None).cast("binary").alias("key"),
        F.encode(event_value(F.col("event_type")), "UTF-8").alias("value"),
    )


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write messages to a Kafka topic (needs the Spark Kafka connector)."""
    messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def publish_to_files(messages: DataFrame, path: str) -> None:
    """Write messages as topic frames to Parquet, for environments without a broker."""
    messages.select("key", "value").write.mode("overwrite").parquet(path)
