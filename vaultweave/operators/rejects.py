"""Why a loader refuses a pending stage row.

Each check is a boolean column over rows from :func:`vaultweave.operators.stage.parse_events`.
A row is listed once per reason that applies; a payload that is not a clean JSON object gets
``bad_payload`` and no other reason. ``orphan_platform`` needs the set of known platform keys
and is added by :func:`load_rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.casts import int32_id
from vaultweave.functions.hashing import hash_key
from vaultweave.model import (
    ACTION,
    LOGIN,
    MAX_CITY,
    MAX_LEVEL,
    MAX_NAME,
    MAX_VERSION,
    PLATFORM_UPDATE,
    PROFILE_UPDATE,
)


def _type_is(*types: str) -> Column:
    return F.coalesce(F.col("event_type").isin(*types), F.lit(False))


def _longer(col: str, limit: int) -> Column:
    return F.coalesce(F.length(col) > limit, F.lit(False))


def bad_id(field: str) -> Column:
    """The key is present but its text is NULL or not a valid 32-bit id."""
    return F.col(f"has_{field}") & int32_id(f"f_{field}").isNull()


def bad_name(field: str) -> Column:
    """The key is present but its text is NULL or longer than a name may be."""
    return F.col(f"has_{field}") & (F.col(f"f_{field}").isNull() | _longer(f"f_{field}", MAX_NAME))


def row_checks() -> dict[str, Column]:
    """Every reason that can be decided from the row alone, keyed by reason code."""
    ok = F.col("ok")
    return {
        "bad_payload": ~ok,
        "bad_user_id": ok & bad_id("user_id"),
        "bad_content_id": ok & bad_id("content_id"),
        "bad_platform": ok & bad_name("platform"),
        "no_event_id": ok & _type_is(LOGIN, ACTION) & F.col("f_event_id").isNull(),
        "no_user": ok & _type_is(PROFILE_UPDATE) & F.col("f_user_id").isNull(),
        "long_level": ok & _type_is(PROFILE_UPDATE) & _longer("f_subscription_level", MAX_LEVEL),
        "long_city": ok & _type_is(PROFILE_UPDATE) & _longer("f_city", MAX_CITY),
        "long_version": ok & _type_is(PLATFORM_UPDATE) & _longer("f_version", MAX_VERSION),
        "no_time": ok & _type_is(PLATFORM_UPDATE) & F.col("f_timestamp").isNull(),
    }


def known_platform_keys(events: DataFrame, stored_hub: DataFrame) -> DataFrame:
    """Platform keys a satellite row may point at: stored hub rows plus this batch's new ones."""
    batch = events.where(F.col("has_platform") & ~bad_name("platform")).select(
        hash_key("f_platform").alias("platform_hk")
    )
    return stored_hub.select("platform_hk").unionByName(batch).distinct()


def orphan_platform_updates(events: DataFrame, known: DataFrame) -> DataFrame:
    """Platform updates whose platform key is in no hub; a NULL key is always an orphan."""
    updates = events.where(F.col("ok") & _type_is(PLATFORM_UPDATE)).withColumn(
        "platform_hk", hash_key("f_platform")
    )
    return updates.join(known, "platform_hk", "left_anti")


def load_rejects(events: DataFrame, stored_platform_hub: DataFrame) -> DataFrame:
    """One row per (stage id, reason) for every pending row some loader must refuse."""
    checks = row_checks()
    reasons = F.array_compact(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks.items()])
    )
    by_row = events.select("id", F.explode(reasons).alias("reason"))
    orphans = orphan_platform_updates(events, known_platform_keys(events, stored_platform_hub))
    return by_row.unionByName(orphans.select("id", F.lit("orphan_platform").alias("reason")))


def loader_rejects(events: DataFrame, table: str, stored_platform_hub: DataFrame) -> DataFrame:
    """The (stage id, reason) rows one loader refuses, exactly as that loader decides.

    Hubs refuse rows whose key is present but unusable; links refuse rows of their type
    without an event id or with a non-null user id that is not valid; the profile satellite
    refuses updates without a valid user or with over-long attributes; the platform satellite
    refuses updates without a platform or time, with an over-long version, or whose platform
    is in no hub.
    """
    ok = F.col("ok")
    user_bad_if_set = F.col("has_user_id") & F.col("f_user_id").isNotNull() & int32_id("f_user_id").isNull()
    if table in ("hub_user", "hub_content", "hub_platform"):
        field = {"hub_user": "user_id", "hub_content": "content_id", "hub_platform": "platform"}[table]
        bad = bad_name(field) if field == "platform" else bad_id(field)
        checks = {f"bad_{field}": ok & bad}
    elif table in ("t_link_user_login", "t_link_user_action"):
        etype = LOGIN if table == "t_link_user_login" else ACTION
        typed = ok & _type_is(etype)
        checks = {"no_event_id": typed & F.col("f_event_id").isNull(), "bad_user_id": typed & user_bad_if_set}
    elif table == "sat_user_profile":
        typed = ok & _type_is(PROFILE_UPDATE)
        checks = {
            "no_user": typed & F.col("f_user_id").isNull(),
            "bad_user_id": typed & F.col("f_user_id").isNotNull() & int32_id("f_user_id").isNull(),
            "long_level": typed & _longer("f_subscription_level", MAX_LEVEL),
            "long_city": typed & _longer("f_city", MAX_CITY),
        }
    elif table == "sat_platform":
        typed = ok & _type_is(PLATFORM_UPDATE)
        checks = {
            "bad_platform": typed & F.col("f_platform").isNull(),
            "long_version": typed & _longer("f_version", MAX_VERSION),
            "no_time": typed & F.col("f_timestamp").isNull(),
        }
    else:
        raise ValueError(f"no loader for {table!r}")
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c in checks.items()]))
    rows = events.select("id", F.explode(reasons).alias("reason"))
    if table == "sat_platform":
        orphans = orphan_platform_updates(
            events.where(F.col("f_platform").isNotNull()), known_platform_keys(events, stored_platform_hub)
        )
        rows = rows.unionByName(orphans.select("id", F.lit("orphan_platform").alias("reason")))
    return rows
