"""Type-2 history of satellite attributes, built from every stage observation.

Observations of a parent are ordered by event time, then stage id. An observation is kept
when it is the parent's first or its attributes differ from the previous observation's
(NULL equal to NULL). Each kept row is valid from its event time until the next kept row's,
the last one until the end of time. A late event can therefore split an interval, or turn
a later repeat into a change. Repeated deliveries of one event id count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.hashing import hash_key
from vaultweave.model import END_OF_TIME, PLATFORM_UPDATE, PROFILE_UPDATE
from vaultweave.operators.loaders import first_per_key, stable_flag
from vaultweave.operators.sequence import BUCKET_SECONDS, carry_last


def dedupe_event_ids(obs: DataFrame) -> DataFrame:
    """Keep the lowest stage id per event id; rows without an event id are all kept."""
    with_id = obs.where(F.col("_event_id").isNotNull())
    without = obs.where(F.col("_event_id").isNull())
    return first_per_key(with_id, ["_event_id"]).select(*obs.columns).unionByName(without)


def change_history(
    obs: DataFrame, parent: str, attrs: list[str], bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Intervals of unchanged attributes per parent from observations.

    ``obs`` has ``parent``, ``event_time`` (non-null), ``id`` and the ``attrs`` columns.
    Returns ``parent``, the attrs, ``valid_from``, ``valid_to`` and ``is_active``.
    """
    state = F.struct(*[F.col(a) for a in attrs])
    with_prev = carry_last(obs, parent, "event_time", [F.col("id")], state, "_prev", bucket_seconds=bucket_seconds)
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
    kept = with_prev.where(F.col("_prev").isNull() | differs).drop("_prev")
    with_next = carry_last(
        kept,
        parent,
        "event_time",
        [F.col("id")],
        F.col("event_time"),
        "_next",
        reverse=True,
        bucket_seconds=bucket_seconds,
    )
    end = F.lit(END_OF_TIME).cast("timestamp_ntz")
    return with_next.select(
        parent,
        *attrs,
        F.col("event_time").alias("valid_from"),
        F.coalesce(F.col("_next"), end).alias("valid_to"),
        F.col("_next").isNull().alias("is_active"),
    )


def profile_observations(events: DataFrame) -> DataFrame:
    """Profile updates from parsed stage rows, one per event id, with a parent and a time."""
    rows = events.where(F.col("ok") & (F.col("event_type") == PROFILE_UPDATE)).select(
        "id",
        F.col("f_event_id").alias("_event_id"),
        hash_key("f_user_id").alias("user_hk"),
        F.col("f_subscription_level").alias("subscription_level"),
        F.col("f_city").alias("city"),
        "event_time",
    )
    return dedupe_event_ids(rows).where(F.col("user_hk").isNotNull() & F.col("event_time").isNotNull())


def platform_observations(events: DataFrame) -> DataFrame:
    """Platform updates from parsed stage rows, one per event id, with a parent and a time."""
    rows = events.where(F.col("ok") & (F.col("event_type") == PLATFORM_UPDATE)).select(
        "id",
        F.col("f_event_id").alias("_event_id"),
        hash_key("f_platform").alias("platform_hk"),
        F.col("f_version").alias("current_version"),
        stable_flag("f_is_stable").alias("is_stable"),
        "event_time",
    )
    return dedupe_event_ids(rows).where(F.col("platform_hk").isNotNull() & F.col("event_time").isNotNull())


def profile_history(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Full type-2 history of every user's profile."""
    return change_history(profile_observations(events), "user_hk", ["subscription_level", "city"], bucket_seconds)


def platform_history(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Full type-2 history of every platform's version and stability."""
    return change_history(
        platform_observations(events), "platform_hk", ["current_version", "is_stable"], bucket_seconds
    )


def as_of(history: DataFrame, moment) -> DataFrame:
    """Rows of a history valid at ``moment``: valid_from <= moment < valid_to."""
    t = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (t < F.col("valid_to")))


def level_transitions(history: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Monthly counts of subscription level changes between consecutive history rows."""
    h = history.select("user_hk", "subscription_level", F.col("valid_from").alias("event_time"), F.lit(0).alias("id"))
    prev = carry_last(
        h, "user_hk", "event_time", [], F.struct("subscription_level"), "_prev", bucket_seconds=bucket_seconds
    )
    changed = prev.where(
        F.col("_prev").isNotNull() & ~F.col("subscription_level").eqNullSafe(F.col("_prev.subscription_level"))
    )
    return changed.groupBy(
        F.trunc(F.to_date("event_time"), "month").alias("month"),
        F.col("_prev.subscription_level").alias("from_level"),
        F.col("subscription_level").alias("to_level"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def profile_changes(stored: DataFrame, events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """What pending profile updates change in a stored profile history, as rows with a ``change``.

    ``stored`` has satellite rows (``user_hk``, attributes, ``valid_from``, ``valid_to``);
    ``events`` are parsed pending stage rows. Only users with pending updates are rebuilt:
    their stored rows count as observations at their ``valid_from``, ahead of stage rows
    at the same time. A row is ``kept`` (as stored), ``closed`` (stored with another ``valid_to``), ``inserted``
    (new, possibly splitting a stored interval) or ``removed`` (stored, but a late update now shows the same state
    earlier). A stored row is named by user, attributes and ``valid_from``. Taking out closed and removed rows
    and adding closed and inserted ones turns the stored history into the rebuilt one.
    """
    attrs = ["subscription_level", "city"]
    pending_obs = profile_observations(events).drop("_event_id")
    affected = pending_obs.select("user_hk").distinct()
    old = stored.where(F.col("valid_from").isNotNull()).join(affected, "user_hk", "left_semi")
    stored_obs = old.select(F.lit(-1).cast("long").alias("id"), "user_hk", *attrs, F.col("valid_from").alias("event_time"))
    merged = change_history(stored_obs.unionByName(pending_obs), "user_hk", attrs, bucket_seconds)
    columns = ["user_hk", *attrs, "valid_from", "valid_to", "is_active"]
    new, before = merged.select(F.struct(*columns).alias("new")), old.select(F.struct(*columns).alias("old"))
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns[:4]]
    joined = new.join(before, reduce(lambda x, y: x & y, same), "full_outer")
    change = (
        F.when(F.col("new").isNull(), "removed")
        .when(F.col("old").isNull(), "inserted")
        .when(F.col("old.valid_to").eqNullSafe(F.col("new.valid_to")), "kept")
        .otherwise("closed")
    )
    return joined.select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")


def merge_profile_history(stored: DataFrame, events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The rebuilt history of users with pending profile updates: :func:`profile_changes` without removed rows."""
    return profile_changes(stored, events, bucket_seconds).where("change != 'removed'")


def version_parts(text) -> F.Column:
    """A dotted version as an array of integers, for numeric comparison (``5.10`` > ``5.9``).

    A leading ``v`` is ignored; a part that is not a number makes the whole value NULL.
    """
    t = F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^[vV]", "")
    parts = F.split(t, r"\.")
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)*$"), F.transform(parts, lambda p: p.cast("int")))


def version_regressions(history: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Platform history rows whose version is numerically lower than the previous state's."""
    h = history.select(
        "platform_hk", "current_version", "is_stable", F.col("valid_from").alias("event_time"), F.lit(0).alias("id")
    )
    prev = carry_last(
        h, "platform_hk", "event_time", [], F.struct("current_version"), "_prev", bucket_seconds=bucket_seconds
    )
    now, before = version_parts("current_version"), version_parts(F.col("_prev.current_version"))
    return prev.where(now.isNotNull() & before.isNotNull() & (now < before)).select(
        "platform_hk",
        F.col("_prev.current_version").alias("from_version"),
        F.col("current_version").alias("to_version"),
        "is_stable",
        F.col("event_time").alias("valid_from"),
    )
