"""A hand-made fifteen-event stage loaded batch by batch, and its type-2 history.

Events are made up for the test: redelivery, a reused event id, a return to an old state,
a late event, an unknown type, string and integer ids, an offset that must be dropped.
"""

import datetime as dt
import json

import pytest

from vaultweave.model import VAULT_TABLES
from vaultweave.operators.history import profile_history
from vaultweave.operators.stage import parse_events
from vaultweave.plans.vault import load_vault, replay_load
from vaultweave.sources.tables import VaultStore

DAY = "2024-01-01"
# (id, batch, event_id, type, time, offset, fields)
EVENTS = [
    (1, 1, "e1", "LOGIN", "10:00", "+00:00", {"user_id": 1, "platform": "iOS"}),
    (2, 1, "e1", "LOGIN", "10:00", "+00:00", {"user_id": 1, "platform": "iOS"}),
    (3, 1, "e2", "ACTION", "10:01", "+00:00", {"user_id": 1, "content_id": 1000, "action_type": "click", "action_value": "0.25"}),
    (4, 1, "e3", "PROFILE_UPDATE", "10:02", "+00:00", {"user_id": 1, "subscription_level": "free", "city": "Moscow"}),
    (5, 1, "e4", "PROFILE_UPDATE", "10:03", "+00:00", {"user_id": 1, "subscription_level": "premium", "city": "Moscow"}),
    (6, 1, "e5", "PLATFORM_UPDATE", "10:04", "+00:00", {"platform": "Web", "version": "14.0", "is_stable": True}),
    (7, 1, "e6", "LOGIN", "10:05", "+03:00", {"user_id": 2}),
    (8, 2, "e7", "PROFILE_UPDATE", "10:06", "+00:00", {"user_id": 1, "subscription_level": "free", "city": "Moscow"}),
    (9, 2, "e8", "PROFILE_UPDATE", "10:07", "+00:00", {"user_id": 2, "subscription_level": "basic"}),
    (10, 2, "e2", "ACTION", "10:01", "+00:00", {"user_id": 1, "content_id": 2000, "action_type": "like", "action_value": "0.75"}),
    (11, 2, "e9", "PLATFORM_UPDATE", "10:08", "+00:00", {"platform": "Web", "version": "14.0", "is_stable": False}),
    (12, 2, "e10", "LOGOUT", "10:09", "+00:00", {"user_id": 3}),
    (13, 2, "e11", "LOGIN", "10:10", "+00:00", {"user_id": "2", "platform": "Android"}),
    (14, 2, "e12", "PROFILE_UPDATE", "10:12", "+00:00", {"user_id": 1, "subscription_level": "free", "city": "Moscow"}),
    (15, 3, "e13", "PROFILE_UPDATE", "10:11", "+00:00", {"user_id": 1, "subscription_level": "basic", "city": "Tokyo"}),
]
# Rows per table after each batch: hub_user, hub_platform, hub_content, login, action, profile, platform.
AFTER = {
    1: (2, 2, 1, 2, 1, 2, 1),
    2: (3, 3, 2, 3, 1, 3, 2),
    3: (3, 3, 2, 3, 1, 4, 2),
}


def stage_rows(spark, batches):
    rows = []
    for i, b, eid, etype, hhmm, off, fields in EVENTS:
        if b not in batches:
            continue
        payload = {"event_id": eid, "event_type": etype, "timestamp": f"{DAY}T{hhmm}:00{off}", **fields}
        t = dt.datetime.fromisoformat(f"{DAY}T{hhmm}:00")
        rows.append((i, etype, json.dumps(payload), t, t, False, b))
    ddl = "id BIGINT, event_type STRING, payload STRING, event_dts TIMESTAMP_NTZ, load_dts TIMESTAMP_NTZ, is_processed BOOLEAN, batch_id BIGINT"
    return spark.createDataFrame(rows, ddl)


def sizes(store):
    return tuple(store.table(t).count() for t in VAULT_TABLES)


@pytest.fixture()
def store(spark, tmp_path):
    return VaultStore(spark, str(tmp_path / "vault"))


def test_batches_one_by_one(spark, store):
    for b in (1, 2, 3):
        load_vault(store, stage_rows(spark, {b}))
        assert sizes(store) == AFTER[b], b


def test_replay_of_batch_two_adds_nothing(spark, store):
    load_vault(store, stage_rows(spark, {1}))
    load_vault(store, stage_rows(spark, {2}))
    replay_load(store, stage_rows(spark, {2}), "2024-01-02 00:00:00")
    assert sizes(store) == AFTER[2]


def test_one_load_equals_three(spark, store, tmp_path):
    load_vault(store, stage_rows(spark, {1, 2, 3}))
    assert sizes(store) == AFTER[3]


def test_details(spark, store):
    load_vault(store, stage_rows(spark, {1, 2, 3}))
    action = store.table("t_link_user_action").collect()
    assert [(r["action_type"], r["action_value"]) for r in action] == [("click", "0.25")]
    login = {r["event_dts"].minute: r for r in store.table("t_link_user_login").collect()}
    assert login[5]["platform_hk"] is None and login[5]["event_dts"].hour == 10
    hub = {r["user_id"] for r in store.table("hub_user").collect()}
    assert hub == {1, 2, 3}
    profile = {(r["subscription_level"], r["city"], r["valid_from"].minute) for r in store.table("sat_user_profile").collect()}
    assert profile == {("basic", None, 7), ("basic", "Tokyo", 11), ("free", "Moscow", 2), ("premium", "Moscow", 3)}


def test_known_hashes(spark, store):
    load_vault(store, stage_rows(spark, {1}))
    platforms = {r["platform_name"]: r["platform_hk"] for r in store.table("hub_platform").collect()}
    assert platforms["iOS"] == "1bdf605991920db11cbdf8508204c4eb"
    diffs = {(r["subscription_level"], r["city"]): r["hash_diff"] for r in store.table("sat_user_profile").collect()}
    assert diffs[("premium", "Moscow")] == "79325b3eb7cca5cdca541daaab424e25"


def test_type2_history_with_late_event(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        h = profile_history(parse_events(stage_rows(spark, {1, 2, 3}))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    end = dt.datetime(9999, 12, 31)
    got = {(r["subscription_level"], r["city"], r["valid_from"].minute, r["valid_to"], r["is_active"]) for r in h}

    def at(m):
        return dt.datetime(2024, 1, 1, 10, m)

    assert got == {
        ("free", "Moscow", 2, at(3), False),
        ("premium", "Moscow", 3, at(6), False),
        ("free", "Moscow", 6, at(11), False),
        ("basic", "Tokyo", 11, at(12), False),
        ("free", "Moscow", 12, end, True),
        ("basic", None, 7, end, True),
    }


def test_fail_mode_stops_before_marking(spark, store):
    from vaultweave.plans.vault import RejectedRows

    bad = stage_rows(spark, {1}).limit(1).selectExpr(
        "100 AS id", "'LOGIN' AS event_type", "'{bad' AS payload", "event_dts", "load_dts", "is_processed", "batch_id"
    )
    with pytest.raises(RejectedRows):
        load_vault(store, stage_rows(spark, {1}).unionByName(bad), on_error="fail")
    assert store.unfinished() is not None


def test_created_tables_are_empty_and_typed(spark, store):
    store.create()
    for t in VAULT_TABLES:
        assert store.table(t).count() == 0


def test_rows_staged_during_a_load_stay_pending(spark, store):
    # The first attempt writes the hubs only and stops; batch 3 is staged before the rerun.
    load_vault(store, stage_rows(spark, {1, 2}), only={"hub_user", "hub_platform", "hub_content"}, mark=False)
    assert store.unfinished() is not None
    resumed = load_vault(store, stage_rows(spark, {1, 2, 3}))
    assert resumed.mark == 2 and store.unfinished() is None
    assert sizes(store) == AFTER[2]
    third = load_vault(store, stage_rows(spark, {1, 2, 3}))
    assert third.mark == 3 and sizes(store) == AFTER[3]
