"""Type-2 history against the plain-Python rules, plus its interval laws."""

import datetime as dt

import pytest

from tests import brute
from vaultweave.plans import stage_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def events(root):
    return [brute.event(r) for r in brute.rows(root, "stg_events")]


def test_profile_history(spark, root, events):
    want = brute.history(events, "PROFILE_UPDATE", "user_id", ["subscription_level", "city"])
    got = [tuple(r) for r in stage_jobs.sat_user_profile_scd2(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_platform_history(spark, root, events):
    def convert(a):
        return (a[0], {"true": True, "false": False}.get(a[1]))

    want = brute.history(events, "PLATFORM_UPDATE", "platform", ["version", "is_stable"], convert)
    got = [tuple(r) for r in stage_jobs.sat_platform_scd2(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_intervals_tile_each_parent(spark, root):
    rows = stage_jobs.sat_user_profile_scd2(spark, root).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_hk"], []).append(r)
    for seq in by_user.values():
        seq.sort(key=lambda r: r["valid_from"])
        assert sum(r["is_active"] for r in seq) == 1
        for a, b in zip(seq, seq[1:]):
            assert a["valid_to"] == b["valid_from"]
        assert seq[-1]["valid_to"] == dt.datetime(9999, 12, 31)


def test_as_of_after_everything_is_the_active_rows(spark, root):
    active = {(r["user_hk"], r["valid_from"]) for r in stage_jobs.sat_user_profile_scd2(spark, root).collect() if r["is_active"]}
    late = stage_jobs.profile_as_of(spark, root, "9999-01-01 00:00:00").collect()
    assert {(r["user_hk"], r["valid_from"]) for r in late} == active


def test_transitions_count_level_changes(spark, root):
    rows = stage_jobs.sat_user_profile_scd2(spark, root).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_hk"], []).append(r)
    want = {}
    for seq in by_user.values():
        seq.sort(key=lambda r: r["valid_from"])
        for a, b in zip(seq, seq[1:]):
            if a["subscription_level"] != b["subscription_level"]:
                k = (b["valid_from"].date().replace(day=1), a["subscription_level"], b["subscription_level"])
                want[k] = want.get(k, 0) + 1
    got = {(r["month"], r["from_level"], r["to_level"]): r["transitions"] for r in stage_jobs.subscription_transitions(spark, root).collect()}
    assert got == want


def test_small_buckets_change_nothing(spark, root, events):
    from vaultweave.operators.history import profile_history
    from vaultweave.operators.stage import parse_events
    from vaultweave.sources.tables import read_table

    ev = parse_events(read_table(spark, root, "stg_events"))
    a = {tuple(r) for r in profile_history(ev, bucket_seconds=60).collect()}
    b = {tuple(r) for r in profile_history(ev, bucket_seconds=86400 * 30).collect()}
    assert a == b


def test_version_regressions(spark, root, events):
    def convert(a):
        return (a[0], {"true": True, "false": False}.get(a[1]))

    def parts(v):
        v = v[1:] if v and v[0] in "vV" else v
        try:
            return [int(p) for p in v.split(".")] if v else None
        except ValueError:
            return None

    h = brute.history(events, "PLATFORM_UPDATE", "platform", ["version", "is_stable"], convert)
    by = {}
    for row in h:
        by.setdefault(row[0], []).append(row)
    want = set()
    for p, seq in by.items():
        seq.sort(key=lambda r: r[3])
        for a, b in zip(seq, seq[1:]):
            pa, pb = parts(a[1]), parts(b[1])
            if pa is not None and pb is not None and pb < pa:
                want.add((p, a[1], b[1], b[2], b[3]))
    got = {tuple(r) for r in stage_jobs.platform_version_regressions(spark, root).collect()}
    assert got == want
