"""A star schema from the vault: dimensions with history, and facts with the values valid at event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.operators.sequence import carry_last

USER_STATE = ["subscription_level", "city"]
PLATFORM_STATE = ["current_version", "is_stable"]


def _states(sat: DataFrame, parent: str, attrs: list[str]) -> DataFrame:
    """Satellite rows that can be valid at some time, with what orders those that start together.

    The smallest hash_diff comes last, so it is the one that stays valid.
    """
    falling = F.translate("hash_diff", "0123456789abcdef", "fedcba9876543210")
    usable = sat.where(sat[parent].isNotNull() & sat["valid_from"].isNotNull())
    return usable.select(parent, F.col("valid_from").alias("_t"), falling.alias("_tie"), F.struct("valid_from", *attrs).alias("_state"))


def with_state(events: DataFrame, sat: DataFrame, parent: str, attrs: list[str]) -> DataFrame:
    """``events`` with the attributes of their parent's latest state at ``event_dts``, null where there is none.

    Events and states share one timeline per parent, cut into buckets, so a parent with many events is no single task.
    """
    placed = events[parent].isNotNull() & events["event_dts"].isNotNull()
    rows = events.where(placed).withColumns({"_t": F.col("event_dts"), "_kind": F.lit(1)})
    timeline = rows.unionByName(_states(sat, parent, attrs).withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    carried = carry_last(timeline, parent, "_t", [F.col("_kind"), F.col("_tie")], F.col("_state"), "_valid", F.col("_kind") == 0)
    matched = carried.where("_kind = 1").select(*events.columns, *[F.col("_valid")[a].alias(a) for a in attrs])
    return matched.unionByName(events.where(~placed), allowMissingColumns=True)


def dimension(hub: DataFrame, sat: DataFrame, parent: str, attrs: list[str]) -> DataFrame:
    """One row per hub row and state, valid from ``valid_from`` until before ``valid_to``, null while it lasts.

    A hub row without states has one row without attributes.
    """
    following = carry_last(_states(sat, parent, attrs), parent, "_t", [F.col("_tie")], F.col("_t"), "valid_to", reverse=True)
    return hub.drop("load_dts", "rec_src").join(following.select(parent, "_state.*", "valid_to"), parent, "left")


def facts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored login and action with the values of its user, platform and content at that time."""
    login, action = tables["t_link_user_login"], tables["t_link_user_action"]
    none = lambda name: F.lit(None).cast("string").alias(name)
    rows = login.select(
        F.lit("login").alias("fact"), F.col("login_hk").alias("event_hk"), "user_hk", "platform_hk", none("content_hk"), "event_dts",
        none("action_type"), none("action_value"),
    ).unionAll(
        action.select(F.lit("action"), "action_hk", "user_hk", none("platform_hk"), "content_hk", "event_dts", "action_type", "action_value")
    )
    rows = with_state(rows, tables["sat_user_profile"], "user_hk", USER_STATE)
    rows = with_state(rows, tables["sat_platform"], "platform_hk", ["current_version"])
    for hub, key, value in (("hub_user", "user_hk", "user_id"), ("hub_platform", "platform_hk", "platform_name"), ("hub_content", "content_hk", "content_id")):
        rows = rows.join(tables[hub].select(key, value), key, "left")
    return rows.select(
        "fact", "event_hk", "event_dts", "user_id", *USER_STATE, "platform_name", "current_version", "content_id", "action_type", "action_value"
    )
