"""The vault tables survive a round trip through an embedded database, split read included."""

from vaultweave.plans import export_jobs
from vaultweave.sources.jdbc import key_ranges


def test_round_trip(spark, data_dir):
    rows = export_jobs.vault_to_jdbc(spark, f"{data_dir}/odd").collect()
    assert len(rows) == 7
    for r in rows:
        assert r["same"] and r["rows_written"] == r["rows_read"] > 0, r


def test_ranges_cover_every_key():
    ranges = key_ranges("user_hk")
    assert len(ranges) == 17 and "IS NULL" in ranges[-1]
