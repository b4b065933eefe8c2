"""Vault loads.

A load fixes its pending set and the store's version once, writes hubs, then links, satellites and the
quarantine, and then commits: all tables and the mark on the stage change in one step. Loaders compare
with what was committed when the load began, and the commit with what came since (see
:class:`~vaultweave.sources.tables.VaultStore`). So batch loads, replays and streams can fill one vault side by side,
stop anywhere and run again, and every key is loaded once.

The parsed pending set is persisted once and fanned out to all seven loaders, so each
payload is parsed once per load.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.model import ACTION_LINK, CONTENT_HUB, LOGIN_LINK, PLATFORM_HUB, USER_HUB, VAULT_TABLES
from vaultweave.operators import loaders
from vaultweave.operators.erasure import without_users
from vaultweave.operators.rejects import load_rejects
from vaultweave.operators.stage import parse_events, pending
from vaultweave.sources.tables import VaultStore, Version, key_columns, union_all

# Load time and record source stamped by the packaged jobs, so that reruns of a job over the
# same tables produce identical rows. Other loads stamp the time at which they start.
JOB_LOAD_TS = "2026-03-20 00:00:00"
JOB_REC_SRC = "vault_loader"

REPORT_TABLES = VAULT_TABLES + ("rejects",)


@dataclass
class LoadResult:
    """The loads one run wrote: their ids, and the last stage batch each covered."""

    load_ids: list[int]
    mark: int | None
    store: VaultStore
    batches: int = 0

    def rows_added(self) -> DataFrame:
        """Rows each table gained in these loads; distinct stage rows for the quarantine."""
        parts = []
        for name in REPORT_TABLES:
            added = self.store.added(name, self.load_ids)
            n = F.count_distinct("id") if name == "rejects" else F.count(F.lit(1))
            parts.append(added.agg(n.alias("rows_added")).select(F.lit(name).alias("table_name"), "rows_added"))
        return union_all(parts)


def now_text() -> str:
    """The present time in UTC, as a load stamps it."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def write_tables(store: VaultStore, events: DataFrame, load_id: int, load_ts, rec_src, seen: Version, only=None, by_batch=False) -> None:
    """Write each table's new rows, hubs first, then links, satellites and the quarantine.

    Every loader compares with the rows committed as of ``seen``. With ``by_batch`` the events' ``id`` is a
    struct of batch_id and id, so the earliest batch wins, and rows keep their batch.
    """

    def stored(name):
        return store.table(name, seen)

    def written(tables):
        write_all(store, {n: make() for n, make in tables.items() if only is None or n in only}, load_id, by_batch)

    def refused():
        rows = load_rejects(events, stored("hub_platform"))
        return rows.select(F.col("id.id").alias("id"), "reason", F.col("id").alias("stage_id")) if by_batch else rows

    hubs = (USER_HUB, PLATFORM_HUB, CONTENT_HUB)
    written({h.table: partial(loaders.hub_rows, events, h, stored(h.table), load_ts, rec_src) for h in hubs})
    rest = {k.table: partial(loaders.link_rows, events, k, stored(k.table), load_ts, rec_src) for k in (LOGIN_LINK, ACTION_LINK)}
    rest["sat_user_profile"] = lambda: loaders.profile_rows(events, stored("sat_user_profile"))
    # The loader adds the batch's own valid platforms to the stored hub, so they count as parents too.
    rest["sat_platform"] = lambda: loaders.platform_state_rows(events, stored("sat_platform"), stored("hub_platform"))
    written(rest | {"rejects": refused})


def write_all(store: VaultStore, tables: dict[str, DataFrame], load_id: int, by_batch: bool = False) -> None:
    """Write independent tables as concurrent Spark jobs, and wait for all of them.

    Each write is one job; submitting them together lets the scheduler fill the cluster
    with several small writes instead of running them one after another.
    """
    if not tables:
        return
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(store.write, name, rows, load_id, by_batch) for name, rows in tables.items()]
        for f in futures:
            f.result()


class RejectedRows(RuntimeError):
    """A load run with ``on_error="fail"`` met stage rows that a loader refuses."""


def run_load(
    store: VaultStore, rows: DataFrame, load_id: int, last: int | None, load_ts: str, rec_src: str, only=None, mark: bool = True,
    on_error: str = "quarantine", source: str | None = None, stream: tuple[str, int] | None = None,
) -> LoadResult:
    """Write a started load's rows to all tables and commit it."""
    seen = store.version()
    events = without_users(parse_events(rows), seen.erased).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_tables(store, events, load_id, load_ts, rec_src, seen, only)
    finally:
        events.unpersist()
    finished = only is None or set(only) >= set(REPORT_TABLES)
    if on_error == "fail" and not store.added("rejects", load_id).isEmpty():
        raise RejectedRows(f"load {load_id} refused stage rows; load_rejects lists them")
    if mark and finished:
        store.commit(seen, load_id, last, load_ts, rec_src, source, stream)
    return LoadResult([load_id], last, store)


def load_vault(
    store: VaultStore,
    stage: DataFrame | None = None,
    load_ts: str | None = None,
    rec_src: str = JOB_REC_SRC,
    only: set[str] | None = None,
    mark: bool = True,
    on_error: str = "quarantine",
) -> LoadResult:
    """Load the pending stage rows into the vault and mark them processed.

    With ``on_error="fail"`` a load that refuses any row stops before the commit and stays open;
    the default quarantines and goes on.

    ``stage`` defaults to the store's stage, ``load_ts`` to the present time. The pending set is fixed at the
    start: pending rows up to the greatest pending batch, so rows staged meanwhile stay pending. A started
    load that did not commit is resumed instead, with its own settings. ``only`` limits the
    tables written and ``mark=False`` skips the commit; both leave the load to be resumed.
    """
    resume = store.unfinished()
    st = stage if stage is not None else store.stage()
    done = store.committed_mark()
    if stage is not None and done is not None:
        # Batches that committed loads covered are processed, whatever the given flags say.
        st = st.withColumn("is_processed", F.col("is_processed") | (F.col("batch_id") <= done))
    if resume is not None:
        load_id, last = resume["load_id"], resume["mark"]
        load_ts, rec_src = resume["load_ts"], resume["rec_src"]
    else:
        last, load_ts = pending(st).agg(F.max("batch_id")).first()[0], load_ts or now_text()
        load_id = store.start(last, load_ts, rec_src)
    rows = pending(st).where(F.col("batch_id") <= last) if last is not None else pending(st).limit(0)
    return run_load(store, rows, load_id, last, load_ts, rec_src, only, mark, on_error)


def replay_load(store: VaultStore, rows: DataFrame, load_ts: str | None = None, rec_src: str = JOB_REC_SRC, source: str = "replay") -> LoadResult:
    """Load the given stage rows again as if still pending, under a new load id.

    Rows already loaded add nothing; the stage mark is unchanged. A replay that stops has changed nothing and is not
    resumed by others: run it again.
    """
    load_ts = load_ts or now_text()
    return run_load(store, rows, store.start(None, load_ts, rec_src, source), None, load_ts, rec_src, source=source)


def repair(store: VaultStore, load_ts: str | None = None, rec_src: str = JOB_REC_SRC) -> DataFrame:
    """Append what processed stage rows should have left in the vault but did not; one row per appended row.

    Rows staged while a load was marking its batches, for one, were marked without being loaded. The processed rows
    go through the loaders again: all that is stored already drops out, so a second run finds nothing. Pending rows
    are left to the next load.
    """
    result = replay_load(store, store.stage().where("is_processed"), load_ts, rec_src, "repair")
    parts = []
    for name in VAULT_TABLES:
        key, *state = key_columns(name)
        state = F.col(state[0]) if state else F.lit(None).cast("string")
        rows = store.added(name, result.load_ids, traced=True)
        parts.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("row_hk"), state.alias("hash_diff"), "stage_id"))
    return union_all(parts)


def catch_up(store: VaultStore, load_ts: str | None = None, rec_src: str = JOB_REC_SRC) -> LoadResult:
    """Drain a backlog in rounds: the smallest pending batch is loaded and marked, until nothing is pending.

    The rows of all rounds are worked out in one pass over the backlog, where a key belongs to the earliest batch
    that has it. Each round then commits its batch's rows in all tables together with its mark, so a stop
    between rounds leaves whole batches loaded and the rest pending. If another load commits in between, the
    remaining rounds are worked out again. Rows are written once, however many batches there are.
    """
    load_ts, ids, rounds = load_ts or now_text(), [], 0
    if store.unfinished():
        ids += load_vault(store).load_ids
    while True:
        seen = store.version()
        waiting = pending(store.stage())
        batches = sorted(r[0] for r in waiting.where("batch_id is not null").select("batch_id").distinct().collect())
        if not batches:
            return LoadResult(ids, seen.mark, store, rounds)
        # Not announced as started: it leaves nothing to resume.
        load_id = store.start(None, load_ts, rec_src, "catch-up")
        seen = store.version()
        rows = waiting.where(F.col("batch_id") <= batches[-1])
        events = without_users(parse_events(rows), seen.erased).withColumn("id", F.struct("batch_id", "id")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_tables(store, events, load_id, load_ts, rec_src, seen, by_batch=True)
        finally:
            events.unpersist()
        rounds += store.commit_rounds(seen, load_id, batches, load_ts, rec_src)
        ids.append(load_id)


def full_load(
    spark: SparkSession, stage: DataFrame, root: str, load_ts: str | None = None, rec_src: str = JOB_REC_SRC
) -> LoadResult:
    """Build the whole vault from every stage row into empty tables, in one load."""
    store = VaultStore(spark, root, base=None)
    store.create()
    everything = stage.withColumn("is_processed", F.lit(False))
    return load_vault(store, everything, load_ts, rec_src)


def table_sizes(store: VaultStore) -> DataFrame:
    """Rows per vault table, and distinct quarantined stage rows."""
    parts = []
    for name in REPORT_TABLES:
        t = store.table(name)
        n = F.count_distinct("id") if name == "rejects" else F.count(F.lit(1))
        parts.append(t.agg(n.alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return union_all(parts)
