"""Hub, link and satellite loaders.

Each loader takes parsed pending stage rows (see ``parse_events``) and the stored table, and
returns only the rows to append, each with the ``stage_id`` it came from. Keys already stored are never touched. Within a batch the
row with the lowest stage id wins, so splitting the stage into consecutive batches gives the
same tables as loading it at once.

Plans are skew-safe: deduplication is a ``groupBy`` with ``min(struct(id, ...))``, which Spark
aggregates map-side before the shuffle, so a hot user or a redelivered event collapses to one
row per task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.casts import int32_id
from vaultweave.functions.hashing import hash_diff, hash_key
from vaultweave.model import (
    ACTION_LINK,
    END_OF_TIME,
    LOGIN_LINK,
    MAX_CITY,
    MAX_LEVEL,
    MAX_VERSION,
    PLATFORM_UPDATE,
    PROFILE_UPDATE,
    HubSpec,
    LinkSpec,
)
from vaultweave.operators.joins import insert_if_absent
from vaultweave.operators.rejects import bad_id, bad_name, known_platform_keys


def _type_is(t: str) -> Column:
    return F.coalesce(F.col("event_type") == t, F.lit(False))


def _not_longer(col: str, limit: int) -> Column:
    return F.coalesce(F.length(col) <= limit, F.lit(True))


def audit(load_ts, rec_src: str) -> dict[str, Column]:
    """Load time and record source stamped on hub and link rows."""
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp_ntz")
    return {"load_dts": ts, "rec_src": F.lit(rec_src)}


def first_per_key(rows: DataFrame, keys: list[str], order: tuple[str, ...] = ("id",)) -> DataFrame:
    """The row with the lowest ``order`` values for each key, via a map-side-combinable min."""
    others = [c for c in rows.columns if c not in keys and c not in order]
    best = F.min(F.struct(*order, *others)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *others)])


# Hubs -------------------------------------------------------------------------------------


def hub_candidates(events: DataFrame, spec: HubSpec) -> DataFrame:
    """Accepted hub candidates: rows of any type carrying the key, minus rejects."""
    has = F.col(f"has_{spec.field}")
    bad = bad_id(spec.field) if spec.kind == "id" else bad_name(spec.field)
    text = F.col(f"f_{spec.field}")
    value = int32_id(text) if spec.kind == "id" else text
    return events.where(has & ~bad).select(
        "id", hash_key(text).alias(spec.hk), value.alias(spec.value_column)
    )


def hub_rows(
    events: DataFrame, spec: HubSpec, stored: DataFrame, load_ts, rec_src: str
) -> DataFrame:
    """New hub rows: one per key seen in the batch and not yet stored."""
    cand = hub_candidates(events, spec)
    new = insert_if_absent(first_per_key(cand, [spec.hk]), stored, [spec.hk])
    return new.withColumns(audit(load_ts, rec_src)).select(
        spec.hk, spec.value_column, "load_dts", "rec_src", F.col("id").alias("stage_id")
    )


# Links ------------------------------------------------------------------------------------


def link_candidates(events: DataFrame, spec: LinkSpec) -> DataFrame:
    """Accepted link candidates: events of the link's type with an event id and no bad user id."""
    user_bad = F.col("has_user_id") & F.col("f_user_id").isNotNull() & int32_id("f_user_id").isNull()
    rows = events.where(
        F.col("ok") & _type_is(spec.event_type) & F.col("f_event_id").isNotNull() & ~user_bad
    )
    cols = [F.col("id"), hash_key("f_event_id").alias(spec.hk)]
    cols += [hash_key(f"f_{src}").alias(hk) for hk, src in spec.hub_keys]
    cols += [F.col(f"f_{src}").alias(name) for name, src in spec.attributes]
    cols += [F.col("event_time").alias("event_dts")]
    return rows.select(*cols)


def link_rows(
    events: DataFrame, spec: LinkSpec, stored: DataFrame, load_ts, rec_src: str
) -> DataFrame:
    """New link rows: per event id not yet stored, the candidate with the lowest stage id."""
    first = first_per_key(link_candidates(events, spec), [spec.hk])
    new = insert_if_absent(first, stored, [spec.hk])
    out = [spec.hk] + [hk for hk, _ in spec.hub_keys] + [n for n, _ in spec.attributes]
    return new.withColumns(audit(load_ts, rec_src)).select(
        *out, "event_dts", "load_dts", "rec_src", F.col("id").alias("stage_id")
    )


# Satellites -------------------------------------------------------------------------------


def open_validity() -> dict[str, Column]:
    """The validity that every new satellite row has."""
    return {
        "valid_to": F.lit(END_OF_TIME).cast("timestamp_ntz"),
        "is_active": F.lit(True),
    }


def profile_candidates(events: DataFrame) -> DataFrame:
    """Accepted profile observations with their parent key and hash diff."""
    rows = events.where(
        F.col("ok")
        & _type_is(PROFILE_UPDATE)
        & int32_id("f_user_id").isNotNull()
        & _not_longer("f_subscription_level", MAX_LEVEL)
        & _not_longer("f_city", MAX_CITY)
    )
    return rows.select(
        "id",
        hash_key("f_user_id").alias("user_hk"),
        hash_diff("f_subscription_level", "f_city").alias("hash_diff"),
        F.col("f_subscription_level").alias("subscription_level"),
        F.col("f_city").alias("city"),
        F.col("event_time").alias("valid_from"),
    )


def profile_rows(events: DataFrame, stored: DataFrame) -> DataFrame:
    """First sighting of each (user, state); a return to a stored state adds nothing."""
    first = first_per_key(profile_candidates(events), ["user_hk", "hash_diff"])
    new = insert_if_absent(first, stored, ["user_hk", "hash_diff"])
    return new.withColumns(open_validity()).select(
        "user_hk", "hash_diff", "subscription_level", "city", "valid_from", "valid_to", "is_active", F.col("id").alias("stage_id")
    )


def stable_flag(text: Column | str) -> Column:
    """JSON boolean text to a boolean; anything else is NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def platform_state_candidates(events: DataFrame, known_platforms: DataFrame) -> DataFrame:
    """Accepted platform observations whose platform is in the hub or new in this batch."""
    rows = events.where(
        F.col("ok")
        & _type_is(PLATFORM_UPDATE)
        & F.col("f_platform").isNotNull()
        & _not_longer("f_version", MAX_VERSION)
        & F.col("f_timestamp").isNotNull()
    ).select(
        "id",
        hash_key("f_platform").alias("platform_hk"),
        hash_diff("f_version", "f_is_stable").alias("hash_diff"),
        F.col("f_version").alias("current_version"),
        stable_flag("f_is_stable").alias("is_stable"),
        F.col("event_time").alias("valid_from"),
    )
    return rows.join(known_platforms, "platform_hk", "left_semi")


def platform_state_rows(
    events: DataFrame, stored: DataFrame, hub: DataFrame
) -> DataFrame:
    """First sighting of each (platform, version, stability) state, for platforms in the hub.

    ``hub`` is the platform hub; platforms that this batch adds to it count as known too.
    """
    known = known_platform_keys(events, hub)
    first = first_per_key(platform_state_candidates(events, known), ["platform_hk", "hash_diff"])
    new = insert_if_absent(first, stored, ["platform_hk", "hash_diff"])
    return new.withColumns(open_validity()).select(
        "platform_hk", "hash_diff", "current_version", "is_stable", "valid_from", "valid_to", "is_active", F.col("id").alias("stage_id")
    )


def new_row_sources(events: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Stage ids chosen as the source of a row the link and satellite loaders add.

    ``stored`` maps table names to the stored tables (``hub_platform`` included).
    """
    parts = []
    for spec in (LOGIN_LINK, ACTION_LINK):
        first = first_per_key(link_candidates(events, spec), [spec.hk])
        parts.append(insert_if_absent(first, stored[spec.table], [spec.hk]).select("id"))
    prof = first_per_key(profile_candidates(events), ["user_hk", "hash_diff"])
    parts.append(insert_if_absent(prof, stored["sat_user_profile"], ["user_hk", "hash_diff"]).select("id"))
    known = known_platform_keys(events, stored["hub_platform"])
    plat = first_per_key(platform_state_candidates(events, known), ["platform_hk", "hash_diff"])
    parts.append(insert_if_absent(plat, stored["sat_platform"], ["platform_hk", "hash_diff"]).select("id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "first_per_key",
    "hub_rows",
    "link_rows",
    "new_row_sources",
    "platform_state_rows",
    "profile_rows",
]
