"""Loads that stop midway, and stores filled by both batch loads and streams."""

import pytest

from vaultweave.plans import vault
from vaultweave.sources.tables import VAULT_TABLES, VaultStore


def _sizes(store):
    return {name: store.table(name).count() for name in VAULT_TABLES}


def _store(spark, tmp_path, sf001, name):
    return VaultStore(spark, f"{tmp_path}/{name}", base=sf001)


def test_catch_up_stopped_after_the_hubs_loses_nothing(spark, tmp_path, sf001, monkeypatch):
    whole = _store(spark, tmp_path, sf001, "whole")
    vault.load_vault(whole)
    stopped = _store(spark, tmp_path, sf001, "stopped")
    write_all, calls = vault.write_all, []

    def stop_after_first(*args):
        if calls:
            raise RuntimeError("stopped")
        calls.append(write_all(*args))

    monkeypatch.setattr(vault, "write_all", stop_after_first)
    with pytest.raises(RuntimeError):
        vault.catch_up(stopped)
    monkeypatch.undo()
    vault.load_vault(stopped)
    vault.load_vault(stopped)
    assert _sizes(stopped) == _sizes(whole)
