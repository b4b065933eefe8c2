"""Running login counts, the full load's batch-split law, and the history merge."""

import collections

import pytest
from pyspark.sql import functions as F

from tests import brute
from vaultweave.operators.history import merge_profile_history, profile_changes, profile_history
from vaultweave.operators.stage import parse_events, pending
from vaultweave.plans import stage_jobs, vault_jobs
from vaultweave.plans.vault import full_load, table_sizes
from vaultweave.session import new_run_folder
from vaultweave.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_full_load_equals_consecutive_ranges(spark, root):
    st = read_table(spark, root, "stg_events")
    one = dict(tuple(r) for r in vault_jobs.vault_full_load(spark, root).collect())
    folder = new_run_folder(spark, "ranges")
    ids = sorted(r[0] for r in st.select("id").collect())
    cut = ids[len(ids) // 2]
    first = full_load(spark, st.where(F.col("id") < cut), folder)
    second = st.where(F.col("id") >= cut).withColumn("is_processed", F.lit(False))
    from vaultweave.plans.vault import load_vault

    load_vault(first.store, second)
    two = dict(tuple(r) for r in table_sizes(first.store).collect())
    assert two == one


def test_merge_rebuilds_affected_users(spark, root):
    stored = read_table(spark, root, "sat_user_profile")
    events = parse_events(pending(read_table(spark, root, "stg_events")))
    merged = merge_profile_history(stored, events).collect()
    by_user = collections.defaultdict(list)
    for r in merged:
        by_user[r["user_hk"]].append(r)
    for seq in by_user.values():
        seq.sort(key=lambda r: (r["valid_from"], r["change"]))
        assert sum(r["is_active"] for r in seq) == 1
        for a, b in zip(seq, seq[1:]):
            assert a["valid_to"] == b["valid_from"]
    assert {r["change"] for r in merged} <= {"kept", "closed", "inserted"}


def test_history_job_equals_operator(spark, root):
    a = {tuple(r) for r in stage_jobs.sat_user_profile_scd2(spark, root).collect()}
    b = {tuple(r) for r in profile_history(parse_events(read_table(spark, root, "stg_events"))).collect()}
    assert a == b


def test_merge_equals_brute_force(spark, root):
    stored = brute.rows(root, "sat_user_profile")
    pend = brute.pending(brute.rows(root, "stg_events"))
    seen, obs = set(), []
    for e in sorted(pend, key=lambda e: e["id"]):
        if not e["ok"] or e["event_type"] != "PROFILE_UPDATE":
            continue
        eid = e["f"].get("event_id")
        if eid is not None:
            if eid in seen:
                continue
            seen.add(eid)
        u, t = brute.md5(e["f"].get("user_id")), brute.wall(e["f"].get("timestamp"))
        if u is not None and t is not None:
            obs.append((u, t, e["id"], (e["f"].get("subscription_level"), e["f"].get("city"))))
    affected = {o[0] for o in obs}
    obs += [(r["user_hk"], r["valid_from"], -1, (r["subscription_level"], r["city"]))
            for r in stored if r["user_hk"] in affected and r["valid_from"] is not None]
    by = collections.defaultdict(list)
    for o in obs:
        by[o[0]].append(o)
    want = set()
    for u, seq in by.items():
        seq.sort(key=lambda o: (o[1], o[2]))
        kept, prev = [], object()
        for _, t, _, a in seq:
            if a != prev:
                kept.append((t, a))
            prev = a
        for j, (t, a) in enumerate(kept):
            nxt = kept[j + 1][0] if j + 1 < len(kept) else brute.END
            want.add((u, *a, t, nxt, nxt == brute.END))
    merged = merge_profile_history(read_table(spark, root, "sat_user_profile"),
                                   parse_events(pending(read_table(spark, root, "stg_events"))))
    got = {tuple(r)[:6] for r in merged.collect()}
    assert got == want


def test_changes_turn_the_stored_history_into_the_rebuilt_one(spark):
    t = lambda m: f"2026-03-02 10:{m:02d}:00"
    end, ddl = "9999-12-31 00:00:00", "user_hk string, subscription_level string, city string, valid_from string, valid_to string, is_active boolean"
    user, other = brute.md5("7"), brute.md5("8")
    rows = [
        # The late update at minute 3 shows the state of minute 5 earlier; two states share minute 20.
        (user, "free", "Oslo", t(1), end, True), (user, "pro", None, t(5), end, True), (user, "free", "Rome", t(20), end, True),
        (user, "free", "Bern", t(20), end, True), (other, "free", "Oslo", t(1), end, True),
    ]
    stored = spark.createDataFrame(rows, ddl).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("valid_from", "valid_to")})
    payload = '{"event_id":"e","event_type":"PROFILE_UPDATE","timestamp":"2026-03-02T10:03:00","user_id":7,"subscription_level":"pro","city":null}'
    events = parse_events(spark.createDataFrame([(1, "PROFILE_UPDATE", payload)], "id long, event_type string, payload string"))
    changes = [tuple(r) for r in profile_changes(stored, events).collect()]
    key = lambda r: (r[0], r[1], r[2], r[3])
    assert len(changes) == len({key(r) for r in changes}) == 5
    assert {(r[2], r[3].minute, r[-1]) for r in changes if r[-1] in ("removed", "inserted")} == {(None, 5, "removed"), (None, 3, "inserted")}
    before = {key(r): r for r in map(tuple, stored.collect())}
    for r in changes:
        if r[-1] in ("closed", "removed"):
            del before[key(r)]
        if r[-1] in ("closed", "inserted"):
            before[key(r)] = r[:-1]
    rebuilt = {tuple(r)[:-1] for r in merge_profile_history(stored, events).collect()}
    assert {r for r in before.values() if r[0] == user} == rebuilt
