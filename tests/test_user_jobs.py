"""Repair of missed rows, erasure of users and activity sessions, each against plain Python."""

import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests import brute
from vaultweave.plans import vault
from vaultweave.plans.erasure import TABLES, erase_users, user_erasure
from vaultweave.operators.reports import user_sessions
from vaultweave.plans import report_jobs
from vaultweave.sources.tables import VaultStore


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _missing(root):
    """(table, key, hash_diff) of every row that the processed stage rows should have left."""
    events = [brute.event(r) for r in brute.rows(root, "stg_events") if r["is_processed"]]
    stored = {t: brute.rows(root, t) for t in vault.VAULT_TABLES}
    found = []
    for table, field, kind in (("hub_user", "user_id", "id"), ("hub_platform", "platform", "name"), ("hub_content", "content_id", "id")):
        found += [(table, k, None) for k in brute.hub(events, stored[table], field, kind)]
    for table, hk, kind, hubs in (
        ("t_link_user_login", "login_hk", "LOGIN", ("user_id", "platform")),
        ("t_link_user_action", "action_hk", "ACTION", ("user_id", "content_id")),
    ):
        found += [(table, k, None) for k in brute.link(events, {r[hk] for r in stored[table]}, kind, hubs, ())]
    keys = {(r["user_hk"], r["hash_diff"]) for r in stored["sat_user_profile"]}
    found += [("sat_user_profile", *k) for k in brute.profile_sat(events, keys)]
    keys = {(r["platform_hk"], r["hash_diff"]) for r in stored["sat_platform"]}
    return found + [("sat_platform", *k) for k in brute.platform_sat(events, keys, stored["hub_platform"])]


def test_repair_appends_what_is_missing_once(spark, root, tmp_path):
    store = VaultStore(spark, f"{tmp_path}/vault", base=root)
    first = vault.repair(store).collect()
    assert collections.Counter(tuple(r)[:3] for r in first) == collections.Counter(_missing(root))
    lowest = {}
    for r in brute.rows(root, "stg_events"):
        e = brute.event(r)
        if r["is_processed"] and "user_id" in e["has"]:
            k = brute.md5(e["f"].get("user_id"))
            lowest[k] = min(r["id"], lowest.get(k, r["id"]))
    assert all(r.stage_id == lowest[r.row_hk] for r in first if r.table_name == "hub_user")
    assert vault.repair(store).count() == 0
    assert store.committed_mark() is None


def _names(text, users):
    return isinstance(text, str) and re.fullmatch("[+-]?[0-9]+", text) is not None and int(text) in users


def test_erasure_removes_every_spelling(spark, root):
    users = {42, 1000}
    got = {r.table_name: (r.rows_before, r.rows_removed) for r in user_erasure(spark, root).collect()}
    tables = {t: brute.rows(root, t) for t in TABLES}
    keys, gone = {brute.md5(str(n)) for n in users}, 0
    for r in tables["stg_events"]:
        _, pairs = brute.parse(r["payload"])
        texts = [brute.text(v) for k, v in pairs or () if k == "user_id" and _names(brute.text(v), users)]
        keys |= {brute.md5(t) for t in texts}
        gone += bool(texts)
    want = {"stg_events": gone}
    for t in ("outbox_events", "hub_user"):
        want[t] = sum(r["user_id"] in users for r in tables[t])
    keys |= {r["user_hk"] for r in tables["hub_user"] if r["user_id"] in users}
    for t in TABLES[3:]:
        want[t] = sum(r["user_hk"] in keys for r in tables[t])
    assert got == {t: (len(tables[t]), n) for t, n in want.items()}


def test_erased_users_stay_away(spark, root, tmp_path):
    store = VaultStore(spark, f"{tmp_path}/vault", base=root)
    old_stage = store.stage()
    erase_users(store, [42])
    assert all(r.rows_removed == 0 for r in erase_users(store, [42]).collect())
    vault.load_vault(store)
    # A topic delivers the same events again.
    vault.replay_load(store, old_stage)
    assert store.table("hub_user").where("user_id = 42").isEmpty()
    assert store.table("t_link_user_login").where(F.col("user_hk").isin(brute.md5("42"), brute.md5("0042"))).isEmpty()


def _sessions(login, action):
    by_user = collections.defaultdict(list)
    for kind, rows in enumerate((login, action)):
        for r in rows:
            if r["user_hk"] is not None and r["event_dts"] is not None:
                by_user[r["user_hk"]].append((r["event_dts"], kind, r.get("content_hk")))
    out = set()
    for user, events in by_user.items():
        session = []
        for e in [*sorted(events, key=lambda e: e[0]), None]:
            if session and (e is None or e[0] - session[-1][0] > dt.timedelta(minutes=30)):
                actions = sum(x[1] for x in session)
                items = len({x[2] for x in session if x[2] is not None})
                out.add((user, session[0][0], session[-1][0], len(session) - actions, actions, items))
                session = []
            session.append(e)
    return out


def test_sessions_of_stored_links(spark, root):
    got = [(r.user_hk, r.session_start, r.session_end, r.logins, r["actions"], r["items"]) for r in report_jobs.user_sessions(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _sessions(brute.rows(root, "t_link_user_login"), brute.rows(root, "t_link_user_action"))


def test_sessions_at_the_exact_pause(spark):
    start = dt.datetime(1969, 12, 31, 23, 50)
    minutes = [0, 30, 60, 60, 90.0001, 121, 151, 500]
    times = [start + dt.timedelta(minutes=m) for m in minutes]
    login = [{"user_hk": "u", "event_dts": t} for t in times[::2]] + [{"user_hk": None, "event_dts": start}, {"user_hk": "v", "event_dts": None}]
    action = [{"user_hk": "u", "event_dts": t, "content_hk": c} for t, c in zip(times[1::2], ["a", "a", None, "b"], strict=True)]
    frames = [
        spark.createDataFrame([(r["user_hk"], r["event_dts"], r.get("content_hk")) for r in rows], "user_hk string, event_dts timestamp_ntz, content_hk string")
        for rows in (login, action)
    ]
    got = {(r.user_hk, r.session_start, r.session_end, r.logins, r["actions"], r["items"]) for r in user_sessions(*frames).collect()}
    assert got == _sessions(login, action)
