"""Stage audits against the plain-Python rules."""

import collections
import datetime as dt
import json

import pytest

from tests import brute
from vaultweave.plans import stage_jobs, vault_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def stage(root):
    return brute.rows(root, "stg_events")


@pytest.fixture(scope="module")
def events(stage):
    return [brute.event(r) for r in stage]


def test_hash_keys(spark, root, events):
    want = {
        e["id"]: tuple(brute.md5(e["f"].get(k)) for k in ("event_id", "user_id", "platform", "content_id"))
        for e in events if e["ok"]
    }
    got = {r[0]: tuple(r[1:]) for r in stage_jobs.hash_keys(spark, root).collect()}
    assert got == want


def test_user_id_cast(spark, root, events):
    want = {}
    for e in events:
        if "user_id" in e["has"]:
            t = e["f"].get("user_id")
            v = brute.int32(t)
            want[e["id"]] = (t, v, v is not None)
    got = {r[0]: tuple(r[1:]) for r in stage_jobs.user_id_cast(spark, root).collect()}
    assert got == want


def test_event_time_cast(spark, root, events):
    want = {}
    for e in events:
        if e["ok"]:
            t = e["f"].get("timestamp")
            w = brute.wall(t)
            m = brute.ISO.match(t) if t else None
            off = m.group(4) if m and m.group(4) else None
            want[e["id"]] = (t, w, off, w == e["event_dts"])
    got = {r[0]: tuple(r[1:]) for r in stage_jobs.event_time_cast(spark, root).collect()}
    assert got == want


def test_payload_fields(spark, root, events):
    known = set(brute_known())
    got = {r["id"]: r for r in stage_jobs.payload_fields(spark, root).collect()}
    assert len(got) == len(events)
    for e in events:
        g = got[e["id"]]
        assert g["ok"] == e["ok"]
        if e["ok"]:
            for k in ("event_id", "user_id", "platform", "content_id", "city", "version", "is_stable"):
                assert g[k] == e["f"].get(k)
            assert g["has_user_id"] == ("user_id" in e["has"])
            assert g["extra_keys"] == sorted(e["has"] - known)


def brute_known():
    return ("event_id", "event_type", "timestamp", "user_id", "platform", "content_id", "action_type",
            "action_value", "subscription_level", "city", "version", "is_stable")


def bodies(stage):
    out = collections.defaultdict(list)
    for r in stage:
        try:
            obj = json.loads(r["payload"])
        except ValueError:
            continue
        if isinstance(obj, dict) and obj.get("event_id") is not None:
            out[str(obj["event_id"])].append((json.dumps(obj, sort_keys=True), r))
    return out


def test_conflicting_event_ids(spark, root, stage):
    want = {}
    for eid, rows in bodies(stage).items():
        distinct = {b for b, _ in rows}
        if len(distinct) >= 2:
            first = min(rows, key=lambda x: x[1]["id"])[1]
            want[eid] = (len(distinct), len(rows), first["id"], first["event_type"])
    got = {r[0]: tuple(r[1:]) for r in stage_jobs.conflicting_event_ids(spark, root).collect()}
    assert got == want


def test_redelivered_events(spark, root, stage):
    want = {}
    for eid, rows in bodies(stage).items():
        if max(collections.Counter(b for b, _ in rows).values()) >= 2:
            ids = [r["id"] for _, r in rows]
            loads = [r["load_dts"] for _, r in rows]
            spread = (max(loads) - min(loads)) // dt.timedelta(seconds=1)
            want[eid] = (len(rows), min(ids), max(ids), spread, sum(not r["is_processed"] for _, r in rows))
    got = {r[0]: tuple(r[1:]) for r in stage_jobs.redelivered_events(spark, root).collect()}
    assert got == want


def test_key_presence(spark, root, stage):
    want = collections.Counter()
    nulls = collections.Counter()
    for r in stage:
        if r["is_processed"]:
            continue
        ok, pairs = brute.parse(r["payload"])
        if pairs is None:
            continue
        first = {}
        for k, v in pairs:
            first.setdefault(k, v)
        for k in ("user_id", "platform", "content_id"):
            if k in first:
                want[(k, r["event_type"])] += 1
                nulls[(k, r["event_type"])] += first[k] is None
    got = {(r[0], r[1]): (r[2], r[3]) for r in stage_jobs.key_presence(spark, root).collect()}
    assert got == {k: (v, nulls[k]) for k, v in want.items()}


def test_stage_hot_keys(spark, root, stage):
    c = collections.Counter()
    for r in stage:
        if r["is_processed"]:
            continue
        ok, pairs = brute.parse(r["payload"])
        if pairs is None:
            continue
        t = brute.text(dict(pairs[::-1]).get("user_id"))
        if t is not None:
            c[t] += 1
    n = sum(c.values())
    want = {u: k for u, k in c.items() if k / n >= 0.01}
    got = {r[0]: r[1] for r in stage_jobs.stage_hot_keys(spark, root).collect()}
    assert got == want


def test_hash_diff_collisions(spark, root, events):
    pairs, users = collections.defaultdict(set), collections.defaultdict(set)
    for e in events:
        if e["ok"] and e["event_type"] == "PROFILE_UPDATE":
            lvl, city = e["f"].get("subscription_level"), e["f"].get("city")
            h = brute.md5((lvl or "") + (city or ""))
            pairs[h].add((lvl, city))
            if e["f"].get("user_id") is not None:
                users[h].add(e["f"]["user_id"])
    want = {h: (len(p), len(users[h])) for h, p in pairs.items() if len(p) >= 2}
    got = {r[0]: (r[1], r[2]) for r in stage_jobs.hash_diff_collisions(spark, root).collect()}
    assert got == want


def test_returning_profile_states(spark, root, events):
    stored = {}
    for r in brute.rows(root, "sat_user_profile"):
        stored.setdefault((r["user_hk"], r["hash_diff"]), r["valid_from"])
    agg = {}
    for e in brute.pending(brute.rows(root, "stg_events")):
        f = e["f"]
        if not e["ok"] or e["event_type"] != "PROFILE_UPDATE" or brute.int32(f.get("user_id")) is None:
            continue
        lvl, city = f.get("subscription_level"), f.get("city")
        if (lvl and len(lvl) > 20) or (city and len(city) > 50):
            continue
        k = (brute.md5(f["user_id"]), brute.md5((lvl or "") + (city or "")))
        if k in stored:
            n, t = agg.get(k, (0, None))
            w = brute.wall(f.get("timestamp"))
            agg[k] = (n + 1, w if t is None or (w is not None and w < t) else t)
    want = {k: (n, t, stored[k]) for k, (n, t) in agg.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in vault_jobs.returning_profile_states(spark, root).collect()}
    assert got == want


def test_mark_processed(spark, root, stage):
    last = max(r["batch_id"] for r in stage if not r["is_processed"])
    got = {r[0]: r[1] for r in stage_jobs.mark_processed(spark, root).collect()}
    assert got == {r["id"]: r["is_processed"] or r["batch_id"] <= last for r in stage}
    again = {r[0]: r[1] for r in stage_jobs.mark_processed(spark, root, last).collect()}
    assert again == got


def test_hub_load_latency(spark, root, events):
    firsts = {}
    for e in events:
        if e["event_dts"] is None and not e["ok"]:
            continue
        t = brute.wall(e["f"].get("timestamp")) if e["ok"] else None
        if t is None:
            continue
        for field, table in (("user_id", "hub_user"), ("platform", "hub_platform"), ("content_id", "hub_content")):
            if field in e["has"]:
                k = (table, brute.md5(e["f"].get(field)))
                firsts[k] = min(firsts.get(k, t), t)
    want = set()
    for table, hk in (("hub_user", "user_hk"), ("hub_platform", "platform_hk"), ("hub_content", "content_hk")):
        for r in brute.rows(root, table):
            t = firsts.get((table, r[hk]))
            if t is not None:
                want.add((table, r[hk], t, r["load_dts"], int((r["load_dts"] - t).total_seconds() // 1) if r["load_dts"] >= t else -int((t - r["load_dts"]).total_seconds() // 1)))
    got = {tuple(r) for r in vault_jobs.hub_load_latency(spark, root).collect()}
    assert {g[:4] for g in got} == {w[:4] for w in want}
    for g in got:
        assert abs(g[4] - (g[3] - g[2]).total_seconds()) < 1
