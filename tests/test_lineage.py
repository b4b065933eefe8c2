"""Origins of vault rows, and the dimensions for reporting."""

import collections

import pytest
from pyspark.sql import functions as F

from tests import brute
from vaultweave.model import VAULT_TABLES
from vaultweave.operators import star
from vaultweave.plans import vault, vault_jobs
from vaultweave.sources.tables import VaultStore, read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_loaded_vaults_are_explained_and_changes_are_found(spark, root, tmp_path):
    stage = read_table(spark, root, "stg_events").withColumn("is_processed", F.lit(False))
    store = VaultStore(spark, f"{tmp_path}/vault")
    middle = stage.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    vault.load_vault(store, stage.where(F.col("batch_id") <= middle))
    vault.load_vault(store, stage.where(F.col("batch_id") > middle))
    tables = {t: store.table(t) for t in VAULT_TABLES}
    assert vault_jobs.audit_vault(stage, tables, f"{tmp_path}/sound").count() == 0

    user, login, state = (tables[t].orderBy(*tables[t].columns[:2]).first() for t in ("hub_user", "t_link_user_login", "sat_user_profile"))
    changed = tables | {
        "hub_user": tables["hub_user"].withColumn("user_id", F.when(F.col("user_hk") == user.user_hk, F.lit(-5)).otherwise(F.col("user_id"))),
        "t_link_user_login": tables["t_link_user_login"].withColumn(
            "login_hk", F.when(F.col("login_hk") == login.login_hk, F.lit("unknown")).otherwise(F.col("login_hk"))
        ),
        "sat_user_profile": tables["sat_user_profile"].withColumn(
            "is_active", (F.col("user_hk") != state.user_hk) | (F.col("hash_diff") != state.hash_diff)
        ),
    }
    got = {tuple(r)[:4]: r.stage_id for r in vault_jobs.audit_vault(stage, changed, f"{tmp_path}/changed").collect()}
    events = [brute.event(r) for r in brute.rows(root, "stg_events")]
    assert got[("hub_user", user.user_hk, None, "altered")] == min(
        e["id"] for e in events if "user_id" in e["has"] and brute.md5(e["f"].get("user_id")) == user.user_hk
    )
    assert got[("t_link_user_login", "unknown", None, "no_source")] is None
    assert got[("sat_user_profile", state.user_hk, state.hash_diff, "altered")] is not None
    assert len(got) == 3


def test_added_rows_by_source_sum_to_the_load(spark, root):
    added = {r.table_name: r.rows_added for r in vault_jobs.vault_load(spark, root).collect()}
    got = {(r.table_name, r.hub_column, r.rec_src): r.rows_added for r in vault_jobs.vault_load_by_source(spark, root).collect()}
    sums = collections.Counter()
    for (table, column, _), n in got.items():
        sums[table, column] += n
    assert all(n == added[table] for (table, _), n in sums.items())
    assert {t for t, _ in sums} == {t for t in VAULT_TABLES if added[t]}
    events = brute.pending(brute.rows(root, "stg_events"))
    keys = {(r["user_hk"], r["hash_diff"]) for r in brute.rows(root, "sat_user_profile")}
    sources = {r["user_hk"]: r["rec_src"] for r in brute.rows(root, "hub_user")}
    want = collections.Counter(sources.get(user) for user, _ in brute.profile_sat(events, keys))
    assert {k[2]: n for k, n in got.items() if k[:2] == ("sat_user_profile", "user_hk")} == want


def test_dimension_rows_follow_each_other(spark, root):
    hub, sat = read_table(spark, root, "hub_user"), read_table(spark, root, "sat_user_profile")
    got = collections.defaultdict(list)
    for r in star.dimension(hub, sat, "user_hk", star.USER_STATE).collect():
        got[r.user_hk].append((r.valid_from, r.valid_to))
    states = collections.defaultdict(list)
    for r in brute.rows(root, "sat_user_profile"):
        if r["valid_from"] is not None:
            states[r["user_hk"]].append(r["valid_from"])
    for r in brute.rows(root, "hub_user"):
        starts = sorted(states[r["user_hk"]])
        want = list(zip(starts, [*starts[1:], None], strict=False)) or [(None, None)]
        assert collections.Counter(got[r["user_hk"]]) == collections.Counter(want)
