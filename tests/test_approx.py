"""Approximate aggregates against exact counts, within their stated bounds."""

import collections

import pytest

from tests import brute
from vaultweave.plans import report_jobs, stage_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def within(est, exact, rel=0.05, exact_below=100):
    return est == exact if exact < exact_below else abs(est - exact) <= rel * exact


def test_daily_active_users(spark, root):
    exact = collections.defaultdict(set)
    for r in brute.rows(root, "stg_events"):
        if r["event_dts"] is None:
            continue
        ok, pairs = brute.parse(r["payload"])
        if pairs is None:
            continue
        uid = brute.text(dict(pairs).get("user_id"))
        if uid is not None:
            exact[r["event_dts"].date()].add(uid)
    got = {r["event_date"]: r["users"] for r in stage_jobs.approx_daily_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(within(got[d], len(u)) for d, u in exact.items())


def test_distinct_content(spark, root):
    exact = collections.defaultdict(set)
    for r in brute.rows(root, "t_link_user_action"):
        if r["action_type"] is not None and r["content_hk"] is not None:
            exact[r["action_type"]].add(r["content_hk"])
    got = {r["action_type"]: r["items"] for r in report_jobs.approx_distinct_content(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(within(got[t], len(s)) for t, s in exact.items())


def test_heavy_hitters(spark, root):
    counts = collections.Counter(r["content_hk"] for r in brute.rows(root, "t_link_user_action") if r["content_hk"])
    n = sum(counts.values())
    got = {r["content_hk"]: r["actions"] for r in report_jobs.approx_top_content(spark, root).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * n


def test_delay_quantiles_within_rank_error(spark, root):
    delays = collections.defaultdict(list)
    for r in brute.rows(root, "stg_events"):
        if r["event_type"] is not None and r["event_dts"] is not None:
            delays[r["event_type"]].append((r["load_dts"] - r["event_dts"]).total_seconds())
    for r in stage_jobs.approx_ingest_delay_quantiles(spark, root).collect():
        d = delays[r["event_type"]]
        assert r["rows"] == len(d)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = brute.nearest_rank(d, max(q - 0.01, 1e-9))
            hi = brute.nearest_rank(d, min(q + 0.01, 1.0))
            assert lo - 1e-6 <= v <= hi + 1e-6
