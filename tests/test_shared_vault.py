"""Several loaders filling one vault: every key once, whatever stops and in whatever order loaders run."""

import pytest

from vaultweave.model import VAULT_TABLES
from vaultweave.plans import vault
from vaultweave.sources.compaction import compact, file_count
from vaultweave.sources.tables import VaultStore, key_columns

LINKS = ("hub_user", "t_link_user_login", "sat_user_profile", "sat_platform")


def contents(store, tables=VAULT_TABLES):
    """Sorted keys of each table, repeats included."""
    return {t: sorted(tuple(r) for r in store.table(t).select(*key_columns(t)).collect()) for t in tables}


@pytest.fixture(scope="module")
def whole(spark, sf001, tmp_path_factory):
    store = VaultStore(spark, str(tmp_path_factory.mktemp("whole")), base=sf001)
    vault.load_vault(store)
    return contents(store)


@pytest.fixture
def store(spark, tmp_path, sf001):
    return VaultStore(spark, f"{tmp_path}/vault", base=sf001)


def _stop_after(monkeypatch, writes):
    """Let the next table writes succeed, then fail."""
    real, left = VaultStore.write, [writes]

    def write(self, *args, **kwargs):
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("stopped")
        real(self, *args, **kwargs)

    monkeypatch.setattr(VaultStore, "write", write)


def test_stopped_replay_leaves_the_pending_rows_to_the_next_load(store, whole, monkeypatch):
    _stop_after(monkeypatch, 2)
    with pytest.raises(RuntimeError):
        vault.replay_load(store, store.stage().limit(50))
    monkeypatch.undo()
    vault.load_vault(store)
    assert contents(store) == whole and store.unfinished() is None


def test_load_that_commits_while_another_runs(spark, store, sf001, whole, monkeypatch):
    other = VaultStore(spark, store.root, base=sf001)
    real = VaultStore.commit

    def commit(self, *args, **kwargs):
        monkeypatch.undo()
        vault.replay_load(other, other.stage().where("not is_processed"))
        return real(self, *args, **kwargs)

    monkeypatch.setattr(VaultStore, "commit", commit)
    vault.load_vault(store)
    assert contents(store) == whole


def test_catch_up_interrupted_by_another_load(spark, store, sf001, whole, monkeypatch):
    real, calls = VaultStore.advance, []

    def advance(self, seen, **changes):
        calls.append(1)
        if len(calls) == 20:
            vault.replay_load(VaultStore(spark, store.root, base=sf001), store.stage().where("not is_processed").limit(40))
        return real(self, seen, **changes)

    batches = store.stage().where("not is_processed").select("batch_id").distinct().count()
    monkeypatch.setattr(VaultStore, "advance", advance)
    result = vault.catch_up(store)
    assert result.batches == batches and contents(store) == whole
    marks = [e["mark"] for e in store.log() if e["mark"] is not None]
    assert marks == sorted(set(marks)) and len(marks) == batches


def test_compaction_keeps_rows_and_later_loads(spark, store, sf001, whole, monkeypatch):
    stage = store.stage()
    marks = [r[0] for r in stage.where("not is_processed").select("batch_id").distinct().orderBy("batch_id").collect()]
    for last in marks[30], marks[60]:
        vault.load_vault(store, stage.where(f"batch_id <= {last}"))
    rows = {t: sorted(map(str, store.table(t).collect())) for t in LINKS}
    before = {t: file_count(store, t) for t in VAULT_TABLES}
    # A stop before the last step leaves everything as it was.
    monkeypatch.setattr(VaultStore, "advance", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compact(store)
    monkeypatch.undo()
    assert {t: file_count(store, t) for t in VAULT_TABLES} == before
    assert set(compact(store)) == set(VAULT_TABLES)
    assert {t: sorted(map(str, store.table(t).collect())) for t in LINKS} == rows
    assert all(file_count(store, t) == 1 for t in VAULT_TABLES) and compact(store) == []
    vault.load_vault(store)
    assert contents(store) == whole
