"""Loaders against the plain-Python rules, on the small and the odd tables."""

import pytest

from tests import brute
from vaultweave.plans import vault_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def events(root):
    return brute.pending(brute.rows(root, "stg_events"))


@pytest.mark.parametrize(
    "job,table,field,kind",
    [
        ("load_hub_user", "hub_user", "user_id", "id"),
        ("load_hub_content", "hub_content", "content_id", "id"),
        ("load_hub_platform", "hub_platform", "platform", "name"),
    ],
)
def test_hubs(spark, root, events, job, table, field, kind):
    got = getattr(vault_jobs, job)(spark, root).collect()
    want = brute.hub(events, brute.rows(root, table), field, kind)
    assert {tuple(r)[:2] for r in got} == set(want.items())
    assert all(r["rec_src"] == "vault_loader" for r in got)


def test_login_link(spark, root, events):
    stored = {r["login_hk"] for r in brute.rows(root, "t_link_user_login")}
    want = brute.link(events, stored, "LOGIN", ["user_id", "platform"], [])
    got = vault_jobs.load_link_user_login(spark, root).collect()
    assert {r["login_hk"]: (r["user_hk"], r["platform_hk"], r["event_dts"]) for r in got} == want


def test_action_link(spark, root, events):
    stored = {r["action_hk"] for r in brute.rows(root, "t_link_user_action")}
    want = brute.link(events, stored, "ACTION", ["user_id", "content_id"], ["action_type", "action_value"])
    got = vault_jobs.load_link_user_action(spark, root).collect()
    assert {
        r["action_hk"]: (r["user_hk"], r["content_hk"], r["action_type"], r["action_value"], r["event_dts"])
        for r in got
    } == want


def test_profile_satellite(spark, root, events):
    stored = {(r["user_hk"], r["hash_diff"]) for r in brute.rows(root, "sat_user_profile")}
    want = brute.profile_sat(events, stored)
    got = vault_jobs.load_sat_user_profile(spark, root).collect()
    assert {(r["user_hk"], r["hash_diff"]): (r["subscription_level"], r["city"], r["valid_from"]) for r in got} == want
    assert all(r["is_active"] and r["valid_to"] == brute.END for r in got)


def test_platform_satellite(spark, root, events):
    stored = {(r["platform_hk"], r["hash_diff"]) for r in brute.rows(root, "sat_platform")}
    want = brute.platform_sat(events, stored, brute.rows(root, "hub_platform"))
    got = vault_jobs.load_sat_platform(spark, root).collect()
    assert {
        (r["platform_hk"], r["hash_diff"]): (r["current_version"], r["is_stable"], r["valid_from"]) for r in got
    } == want


def test_rejects(spark, root, events):
    want = brute.rejects(events, brute.rows(root, "hub_platform"))
    got = {tuple(r) for r in vault_jobs.load_rejects(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("table", ["hub_user", "hub_platform", "t_link_user_login", "sat_user_profile", "sat_platform"])
def test_single_loader_rejects(spark, root, events, table):
    from vaultweave.operators.rejects import loader_rejects
    from vaultweave.operators.stage import parse_events, pending
    from vaultweave.sources.tables import read_table

    ev = parse_events(pending(read_table(spark, root, "stg_events")))
    mine = {tuple(r) for r in loader_rejects(ev, table, read_table(spark, root, "hub_platform")).collect()}
    every = brute.rejects(events, brute.rows(root, "hub_platform"))
    assert mine <= every
    if table == "t_link_user_login":
        null_user = {e["id"] for e in events if e["ok"] and e["event_type"] == "LOGIN"
                     and "user_id" in e["has"] and e["f"].get("user_id") is None}
        assert not {i for i, _ in mine} & null_user
