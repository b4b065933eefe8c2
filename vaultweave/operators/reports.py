"""Reports over the stored vault tables.

All of them aggregate before they join: a hot user or item collapses map-side first, and
joins to hubs then run on one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.operators.sequence import BUCKET_SECONDS, carry_last


def latest_state(sat: DataFrame, parent: str, attrs: list[str]) -> DataFrame:
    """Per parent, the row with the greatest valid_from (NULL lowest), ties to the smallest hash_diff."""
    rank = F.struct(
        F.col("valid_from").isNull().alias("_null"),
        (-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("valid_from"))).alias("_neg"),
        F.col("hash_diff"),
        *[F.col(a) for a in attrs],
        F.col("valid_from"),
    )
    best = sat.groupBy(parent).agg(F.min(rank).alias("_b"))
    return best.select(parent, *[F.col(f"_b.{a}").alias(a) for a in attrs], F.col("_b.valid_from").alias("valid_from"))


def current_user_profile(sat_user_profile: DataFrame, hub_user: DataFrame) -> DataFrame:
    """Latest stored profile state per user, with the user's id from the hub."""
    latest = latest_state(sat_user_profile, "user_hk", ["subscription_level", "city"])
    ids = hub_user.select("user_hk", "user_id")
    return latest.join(ids, "user_hk", "left").select(
        "user_hk", "user_id", "subscription_level", "city", "valid_from"
    )


def platform_current_version(hub_platform: DataFrame, sat_platform: DataFrame) -> DataFrame:
    """Every hub platform with its latest stored version and stability, NULL when it has none."""
    latest = latest_state(sat_platform, "platform_hk", ["current_version", "is_stable"])
    return hub_platform.select("platform_hk", "platform_name").join(latest, "platform_hk", "left").select(
        "platform_hk", "platform_name", "current_version", "is_stable", "valid_from"
    )


def sat_platform_orphans(sat_platform: DataFrame, hub_platform: DataFrame) -> DataFrame:
    """Stored platform satellite rows whose parent is missing from the platform hub."""
    return (
        sat_platform.where(F.col("platform_hk").isNotNull())
        .join(hub_platform.select("platform_hk"), "platform_hk", "left_anti")
        .select("platform_hk", "hash_diff", "current_version", "is_stable", "valid_from")
    )


def missing_keys(link: DataFrame, column: str, hub: DataFrame, hub_key: str) -> DataFrame:
    """Link rows whose non-null ``column`` has no hub row.

    Distinct link keys are anti-joined to the hub first (a hot key collapses map-side), and
    only the few missing keys are joined back to the link rows.
    """
    used = link.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = used.join(hub.select(F.col(hub_key).alias("_k")), "_k", "left_anti")
    return link.join(missing, link[column] == missing["_k"], "left_semi")


def link_orphans(
    login: DataFrame, action: DataFrame, hub_user: DataFrame, hub_platform: DataFrame, hub_content: DataFrame
) -> DataFrame:
    """Per link row and hub column, a non-null hub key that its hub lacks."""
    checks = [
        ("t_link_user_login", login, "login_hk", "user_hk", hub_user),
        ("t_link_user_login", login, "login_hk", "platform_hk", hub_platform),
        ("t_link_user_action", action, "action_hk", "user_hk", hub_user),
        ("t_link_user_action", action, "action_hk", "content_hk", hub_content),
    ]
    out = None
    for table, link, hk, col, hub in checks:
        part = missing_keys(link, col, hub, col).select(
            F.lit(table).alias("link_table"),
            F.col(hk).alias("link_hk"),
            F.lit(col).alias("hub_column"),
            F.col(col).alias("missing_hk"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def users_without_profile(hub_user: DataFrame, sat_user_profile: DataFrame) -> DataFrame:
    """Hub users with no profile satellite row."""
    with_profile = sat_user_profile.select("user_hk").distinct()
    return hub_user.join(with_profile, "user_hk", "left_anti").select("user_hk", "user_id", "load_dts", "rec_src")


def user_id_spellings(hub_user: DataFrame) -> DataFrame:
    """User ids stored under more than one hash key, such as 7 and 007."""
    return (
        hub_user.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.array_sort(F.collect_list("user_hk")).alias("user_hks"),
            F.min("load_dts").alias("first_load"),
        )
        .where(F.col("spellings") >= 2)
    )


def daily_logins_by_platform(login: DataFrame, hub_platform: DataFrame) -> DataFrame:
    """Logins and distinct users per day and platform, with the platform's hub name."""
    daily = (
        login.where(F.col("event_dts").isNotNull())
        .groupBy(F.to_date("event_dts").alias("login_date"), "platform_hk")
        .agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("user_hk").alias("users"))
    )
    names = hub_platform.select("platform_hk", "platform_name")
    return daily.join(names, "platform_hk", "left").select(
        "login_date", "platform_hk", "platform_name", "logins", "users"
    )


def top_content(action: DataFrame, hub_content: DataFrame, k: int = 10) -> DataFrame:
    """The k most acted-on content items per action type, ties by content key.

    Counting is one aggregate on (type, item). The ``row_number() <= k`` filter lets Spark
    keep a partial top-k per task before the per-type exchange, so no task sees all items
    of a type.
    """
    counts = (
        action.where(F.col("action_type").isNotNull() & F.col("content_hk").isNotNull())
        .groupBy("action_type", "content_hk")
        .agg(F.count(F.lit(1)).alias("actions"))
    )
    w = Window.partitionBy("action_type").orderBy(F.col("actions").desc(), F.col("content_hk").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    ids = hub_content.select("content_hk", "content_id")
    return top.join(ids, "content_hk", "left").select(
        "action_type", F.col("rank").cast("int").alias("rank"), "content_hk", "content_id", "actions"
    )


def user_activity_summary(login: DataFrame, action: DataFrame, hub_user: DataFrame) -> DataFrame:
    """Per user: logins, actions, distinct content and the span of activity over both links."""
    logins = login.where(F.col("user_hk").isNotNull()).select(
        "user_hk", F.lit(1).alias("_login"), F.lit(None).cast("string").alias("content_hk"), "event_dts"
    )
    actions = action.where(F.col("user_hk").isNotNull()).select(
        "user_hk", F.lit(0).alias("_login"), "content_hk", "event_dts"
    )
    per_item = logins.unionByName(actions).groupBy("user_hk", "content_hk").agg(
        F.sum("_login").alias("logins"),
        F.count(F.lit(1)).alias("rows"),
        F.min("event_dts").alias("first_event"),
        F.max("event_dts").alias("last_event"),
    )
    per_user = per_item.groupBy("user_hk").agg(
        F.sum("logins").alias("logins"),
        (F.sum("rows") - F.sum("logins")).alias("actions"),
        F.count("content_hk").alias("distinct_content"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    return per_user.join(hub_user.select("user_hk", "user_id"), "user_hk", "left").select(
        "user_hk", "user_id", "logins", "actions", "distinct_content", "first_event", "last_event"
    )


def login_profile_pit(
    login: DataFrame, sat_user_profile: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Each stored login with the user's profile state as known at the login's event time.

    An as-of join written as one timeline per user: satellite rows carry their state forward
    to the logins that follow them (a state starting exactly at a login's time applies), and
    among states with equal valid_from the smallest hash_diff wins.
    """
    logins = login.select(
        "login_hk", "user_hk", "platform_hk", "event_dts", F.col("event_dts").alias("_t"),
        F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_hd"),
        F.lit(None).cast("string").alias("subscription_level"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
    )
    states = sat_user_profile.where(F.col("user_hk").isNotNull() & F.col("valid_from").isNotNull()).select(
        F.lit(None).cast("string").alias("login_hk"), "user_hk", F.lit(None).cast("string").alias("platform_hk"),
        F.lit(None).cast("timestamp_ntz").alias("event_dts"), F.col("valid_from").alias("_t"),
        F.lit(0).alias("_kind"), F.col("hash_diff").alias("_hd"), "subscription_level", "city", "valid_from",
    )
    timeline = logins.where(F.col("user_hk").isNotNull() & F.col("_t").isNotNull()).unionByName(states)
    # Order within equal times: states before logins; among states, larger hash_diff first so
    # the smallest one is the last state seen. Hex digits mapped f..0 sort hashes descending.
    hd_desc = F.translate(F.col("_hd"), "0123456789abcdef", "fedcba9876543210")
    carried = carry_last(
        timeline,
        "user_hk",
        "_t",
        [F.col("_kind"), hd_desc],
        F.struct("subscription_level", "city", "valid_from"),
        "_p",
        carrier=F.col("_kind") == 0,
        bucket_seconds=bucket_seconds,
    )
    matched = carried.where(F.col("_kind") == 1).select(
        "login_hk", "user_hk", "platform_hk", "event_dts",
        F.col("_p.subscription_level").alias("subscription_level"),
        F.col("_p.city").alias("city"),
        F.col("_p.valid_from").alias("profile_from"),
    )
    unmatched = login.where(F.col("user_hk").isNull() | F.col("event_dts").isNull()).select(
        "login_hk", "user_hk", "platform_hk", "event_dts",
        F.lit(None).cast("string").alias("subscription_level"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("timestamp_ntz").alias("profile_from"),
    )
    return matched.unionByName(unmatched)


SESSION_GAP = 30 * 60 * 1_000_000


def user_sessions(login: DataFrame, action: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each user's activity in sessions, which end where nothing follows for more than ``gap`` microseconds.

    Time is cut into slots as long as the gap. Events of one slot always share a session, so a user's events
    collapse to one row per slot before the shuffle, and only these rows are put in order. A user with a large
    share of all events thus costs no more than others who are active as long.
    """
    none = F.lit(None).cast("string")
    events = login.select("user_hk", "event_dts", F.lit(1).alias("login"), none.alias("content_hk")).unionAll(
        action.select("user_hk", "event_dts", F.lit(0), "content_hk")
    ).where("user_hk is not null and event_dts is not null")
    time = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_dts"))
    events = events.withColumn("slot", time - F.pmod(time, F.lit(gap)))
    slots = events.groupBy("user_hk", "slot").agg(
        F.min("event_dts").alias("first"), F.max("event_dts").alias("last"), F.sum("login").alias("logins"), F.sum(1 - F.col("login")).alias("actions")
    )
    order = Window.partitionBy("user_hk").orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(order), F.col("first"))
    begun = slots.withColumn("start", F.when(pause.isNull() | (pause > gap), F.col("first")))
    placed = begun.withColumn("session_start", F.last("start", ignorenulls=True).over(order))
    items = events.where("content_hk is not null").select("user_hk", "slot", "content_hk").distinct()
    items = items.join(placed.select("user_hk", "slot", "session_start"), ["user_hk", "slot"]).select("user_hk", "session_start", "content_hk").distinct()
    items = items.groupBy("user_hk", "session_start").agg(F.count("*").alias("items"))
    sessions = placed.groupBy("user_hk", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("logins").alias("logins"), F.sum("actions").alias("actions")
    )
    return sessions.join(items, ["user_hk", "session_start"], "left").fillna(0, ["items"])


def weekly_retention(login: DataFrame, action: DataFrame) -> DataFrame:
    """How many of the users first active in one week were active again in each later week.

    Weeks begin on Monday by the event's own date. A user's activity shrinks to a set of weeks before the shuffle.
    """
    events = login.select("user_hk", "event_dts").unionAll(action.select("user_hk", "event_dts"))
    active = events.where("user_hk is not null and event_dts is not null").select("user_hk", F.trunc(F.to_date("event_dts"), "week").alias("week"))
    weeks = active.groupBy("user_hk").agg(F.collect_set("week").alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = visits.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("active_users"))
    # All users of a cohort are active in its own week.
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", cohort).withColumn("share", F.col("active_users") / F.col("cohort_users"))
