"""Laws of the vault loads on the stored tables: replay, catch-up, resume, streaming."""

import pytest

from vaultweave.plans import vault_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def one_load(spark, root):
    return dict(tuple(r) for r in vault_jobs.vault_load(spark, root).collect())


def test_load_adds_what_each_loader_adds(spark, root, one_load):
    for table, job in [
        ("hub_user", vault_jobs.load_hub_user),
        ("t_link_user_login", vault_jobs.load_link_user_login),
        ("sat_platform", vault_jobs.load_sat_platform),
    ]:
        assert one_load[table] == job(spark, root).count()
    assert one_load["rejects"] == vault_jobs.load_rejects(spark, root).select("id").distinct().count()


def test_replay_adds_nothing(spark, root, one_load):
    rows = {r["table_name"]: r for r in vault_jobs.vault_replay(spark, root).collect()}
    for table, r in rows.items():
        assert r["replay_added"] == 0 and r["first_added"] == one_load[table]


def test_catch_up_equals_one_load(spark, root, one_load):
    got = dict(tuple(r) for r in vault_jobs.vault_catch_up(spark, root).collect())
    rounds = got.pop("rounds")
    assert got == one_load
    pending = vault_jobs.read_table(spark, root, "stg_events").where("NOT is_processed").select("batch_id").distinct().count()
    assert rounds == pending


def test_key_overlap_law(spark, root, one_load):
    for r in vault_jobs.key_overlap(spark, root).collect():
        assert r["new_keys"] == one_load[r["table_name"]]
        assert r["candidate_keys"] == r["stored_keys"] + r["new_keys"]


def test_reconciliation_law(spark, root, one_load):
    rows = vault_jobs.stage_reconciliation(spark, root).collect()
    links_and_sats = ["t_link_user_login", "t_link_user_action", "sat_user_profile", "sat_platform"]
    assert sum(r["new_rows"] for r in rows) == sum(one_load[t] for t in links_and_sats)


def test_reconciliation_against_plain_rules(spark, root):
    from tests import brute

    events = brute.pending(brute.rows(root, "stg_events"))
    rejected = {i for i, _ in brute.rejects(events, brute.rows(root, "hub_platform"))}
    sources = set()
    for etype, table, hk in (("LOGIN", "t_link_user_login", "login_hk"), ("ACTION", "t_link_user_action", "action_hk")):
        stored = {r[hk] for r in brute.rows(root, table)}
        chosen = {}
        for e in sorted(events, key=lambda e: e["id"]):
            if e["ok"] and e["event_type"] == etype and e["f"].get("event_id") is not None and not brute.user_bad_for_link(e):
                k = brute.md5(e["f"]["event_id"])
                if k not in stored and k not in chosen:
                    chosen[k] = e["id"]
        sources |= set(chosen.values())
    stored = {(r["user_hk"], r["hash_diff"]) for r in brute.rows(root, "sat_user_profile")}
    for e in sorted(events, key=lambda e: e["id"]):
        f = e["f"]
        if e["ok"] and e["event_type"] == "PROFILE_UPDATE" and brute.int32(f.get("user_id")) is not None:
            lvl, city = f.get("subscription_level"), f.get("city")
            if (lvl is None or len(lvl) <= 20) and (city is None or len(city) <= 50):
                k = (brute.md5(f["user_id"]), brute.md5((lvl or "") + (city or "")))
                if k not in stored:
                    stored.add(k)
                    sources.add(e["id"])
    known = brute.known_platforms(events, brute.rows(root, "hub_platform"))
    stored = {(r["platform_hk"], r["hash_diff"]) for r in brute.rows(root, "sat_platform")}
    for e in sorted(events, key=lambda e: e["id"]):
        f = e["f"]
        if not e["ok"] or e["event_type"] != "PLATFORM_UPDATE":
            continue
        p, ver = f.get("platform"), f.get("version")
        if p is None or (ver is not None and len(ver) > 20) or f.get("timestamp") is None or brute.md5(p) not in known:
            continue
        k = (brute.md5(p), brute.md5((ver or "") + (f.get("is_stable") or "")))
        if k not in stored:
            stored.add(k)
            sources.add(e["id"])
    want = {}
    for e in events:
        c = want.setdefault(e["event_type"], [0, 0, 0])
        c[0] += 1
        c[1] += e["id"] in rejected
        c[2] += e["id"] in sources
    got = {r["event_type"]: [r["pending"], r["rejected"], r["new_rows"]] for r in vault_jobs.stage_reconciliation(spark, root).collect()}
    assert got == want
