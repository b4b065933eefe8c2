"""Stored tables and the vault store.

A folder of tables holds each table as ``<name>.parquet`` (a file or folder) or ``<name>/``.
:class:`VaultStore` layers loads over such a folder, which it never writes. Every table write goes to a
folder of its own, and nobody sees it until the load commits. A commit creates the next numbered
version file, which lists the folders that make up each table, so all tables change in one step.
Creating a file that exists fails: a loader that meets another's commit compares its rows with what came in
between and tries again. So loads may run side by side, stop anywhere and be repeated.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.model import SCHEMAS, VAULT_TABLES, columns, schema
from vaultweave.session import path_exists, read_text, write_once


def empty(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a named table's schema."""
    return spark.createDataFrame([], schema(name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a named table's columns, in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema(name).fields])


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where a named table lives under ``root``, or None when it is absent."""
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def read_table(spark: SparkSession, root: str, name: str, required: bool = True) -> DataFrame:
    """Read a named table from a folder of tables.

    Known tables are read with their declared schema, so no file footers are sampled for
    inference and types match across snapshots and appended loads.
    """
    path = table_path(spark, root, name)
    if path is None:
        if required or name not in SCHEMAS:
            raise FileNotFoundError(f"no table {name!r} under {root}")
        return empty(spark, name)
    if name in SCHEMAS:
        return spark.read.schema(schema(name)).parquet(path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Version:
    """What a store holds at one moment."""

    number: int = 0
    next_load: int = 1
    # The last stage batch that finished loads cover.
    mark: int | None = None
    # Loads of stage rows that have started but not committed, with their settings.
    open: list[dict] = field(default_factory=list)
    # The last micro-batch committed, by stream.
    streams: dict[str, int] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    # For folders that hold several stage batches' rows: the last batch that counts so far.
    upto: dict[str, int] = field(default_factory=dict)
    # Tables whose stored snapshot has been rewritten into the folders above.
    rewritten: list[str] = field(default_factory=list)
    # Users whose data was erased: later loads leave out their events.
    erased: list[int] = field(default_factory=list)
    # The change that made this version.
    entry: dict | None = None


def key_columns(name: str) -> list[str]:
    """Columns that name a row of a vault table or of the quarantine."""
    return columns(name)[: 1 if name in VAULT_TABLES and not name.startswith("sat_") else 2]


class VaultStore:
    """Vault tables as a stored snapshot plus the loads committed to it.

    ``base`` is a folder of stored tables, or None for an empty vault; it is never written.
    ``root`` receives everything this store writes: the folders of table rows, the quarantine
    of rejected stage rows, and the version files.
    """

    LOG = "_versions"

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self._snapshots: dict[str, DataFrame] = {}
        self._known = 0
        # Folders this store object wrote and has not committed, by load and table.
        self._written: dict[int, dict[str, str]] = {}

    # Versions ------------------------------------------------------------------------------

    def _latest(self) -> int:
        """Number of the latest version. Numbers have no gaps, so few files are looked for and none listed."""
        step, exists = 1, lambda n: path_exists(self.spark, f"{self.root}/{self.LOG}/{n:012d}.json")
        while exists(self._known + step):
            self._known += step
            step *= 2
        while step > 1:
            step //= 2
            self._known += step * exists(self._known + step)
        return self._known

    def _read_version(self, number: int) -> Version:
        return Version(**json.loads(read_text(self.spark, f"{self.root}/{self.LOG}/{number:012d}.json")))

    def version(self) -> Version:
        """The latest version. Only its own file is read, however many loads there were."""
        latest = self._latest()
        return self._read_version(latest) if latest else Version()

    def advance(self, seen: Version, **changes) -> bool:
        """Make the version after ``seen``; False if someone else has made it."""
        new = replace(seen, number=seen.number + 1, **changes)
        return write_once(self.spark, f"{self.root}/{self.LOG}/{new.number:012d}.json", json.dumps(asdict(new)))

    def log(self) -> list[dict]:
        """The change that each version made, oldest first; for audits, as it reads every version."""
        return [e for n in range(1, self._latest() + 1) if (e := self._read_version(n).entry)]

    # Reading -------------------------------------------------------------------------------

    def folder_rows(self, name: str, folders: list[str], upto: dict[str, int] | None = None) -> DataFrame | None:
        """Rows of some folders, with the load that added them and the lowest stage row that asked for them."""
        if not folders:
            return None
        partly = {f: upto[f] for f in folders if f in (upto or {})}
        reader = self.spark.read.schema(SCHEMAS[name] + ", load_id BIGINT, stage_id BIGINT, batch BIGINT")
        whole = [f"{self.root}/{f}" for f in folders if f not in partly]
        parts = [reader.parquet(*whole)] if whole else []
        parts += [reader.parquet(f"{self.root}/{f}").where(F.col("batch") <= last) for f, last in partly.items()]
        return union_all(parts).drop("batch")

    def snapshot(self, name: str) -> DataFrame:
        """The stored rows of a table as given at ``base``; the plan is built once per store."""
        if name not in self._snapshots:
            if self.base is None:
                df = empty(self.spark, name)
            else:
                df = conform(read_table(self.spark, self.base, name, required=False), name)
            self._snapshots[name] = df
        return self._snapshots[name]

    def table(self, name: str, at: Version | None = None) -> DataFrame:
        """Every committed row of a table, as of a version or the latest one."""
        at = at or self.version()
        parts = [] if name in at.rewritten else [self.snapshot(name)]
        added = self.folder_rows(name, at.folders.get(name, []), at.upto)
        if added is not None:
            parts.append(conform(added, name))
        return reduce(DataFrame.unionByName, parts) if parts else empty(self.spark, name)

    def traced(self, name: str, at: Version) -> DataFrame:
        """Every row of a table with its load_id and stage_id, which are null in the stored snapshot."""
        none = F.lit(None).cast("long")
        parts = [] if name in at.rewritten else [self.snapshot(name).withColumns({"load_id": none, "stage_id": none})]
        added = self.folder_rows(name, at.folders.get(name, []), at.upto)
        return union_all(parts + ([added] if added is not None else []))

    def added(self, name: str, load_ids: int | list[int] | None = None, traced: bool = False) -> DataFrame:
        """Rows that one load, several, or all added to a table.

        Rows that this store object has written for a load but not committed are included. With ``traced``
        they keep their load_id and stage_id.
        """
        ids = [load_ids] if isinstance(load_ids, int) else load_ids
        own = [w[name] for k, w in self._written.items() if name in w and (ids is None or k in ids)]
        at = self.version()
        rows = self.folder_rows(name, at.folders.get(name, []) + own, at.upto)
        if rows is None:
            return self.traced(name, Version(rewritten=[])).limit(0) if traced else empty(self.spark, name)
        rows = rows.where(F.col("load_id") > 0) if ids is None else rows.where(F.col("load_id").isin([ids] if isinstance(ids, int) else list(ids)))
        return rows if traced else conform(rows, name)

    # Writing -------------------------------------------------------------------------------

    def new_folder(self, name: str, load_id: int) -> str:
        """A fresh folder for rows of a table, relative to the root."""
        return f"{name}/{load_id}-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, rows: DataFrame, load_id: int, by_batch: bool = False) -> None:
        """Write one load's rows of a table, in place of what this store object wrote for it before.

        Nobody else sees them before :meth:`commit`. With ``by_batch``, rows keep the stage batch they came
        from, so that :meth:`commit_rounds` can publish one batch after the other.
        """
        folder, extra = self.new_folder(name, load_id), {"load_id": F.lit(load_id).cast("long")}
        if by_batch:
            extra |= {"stage_id": F.col("stage_id.id"), "batch": F.col("stage_id.batch_id")}
        elif "stage_id" in rows.columns:
            extra["stage_id"] = F.col("stage_id")
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema(name).fields], *[c.alias(n) for n, c in extra.items()]).write.parquet(
            f"{self.root}/{folder}"
        )
        self._written.setdefault(load_id, {})[name] = folder

    def start(self, mark: int | None, load_ts: str, rec_src: str, source: str | None = None) -> int:
        """Announce a load and get its id. One without a ``source`` is resumed by the next load if it stops."""
        while True:
            seen = self.version()
            entry = {"load_id": seen.next_load, "state": "started", "mark": mark, "load_ts": load_ts, "rec_src": rec_src, "source": source}
            waiting = [*seen.open, entry] if source is None else seen.open
            if self.advance(seen, next_load=seen.next_load + 1, open=waiting, entry=entry):
                return entry["load_id"]

    def commit(
        self, seen: Version, load_id: int, mark: int | None, load_ts: str, rec_src: str, source: str | None = None,
        stream: tuple[str, int] | None = None,
    ) -> bool:
        """Publish a load's tables and its mark in one step.

        ``seen`` is the version that the rows were compared with. Rows whose keys other loads have committed since
        are taken out first. False if the same load or micro-batch was committed by another run, which leaves nothing
        to do. ``stream`` names the stream and number of a micro-batch.
        """
        written = self._written.get(load_id, {})
        while True:
            now = self.version()
            again = source is None and load_id > 0 and load_id not in [e["load_id"] for e in now.open]
            if again or (stream and now.streams.get(stream[0], -1) >= stream[1]):
                self._written.pop(load_id, None)
                return False
            for name in list(written):
                new = [f for f in now.folders.get(name, []) if f not in seen.folders.get(name, []) or now.upto.get(f) != seen.upto.get(f)]
                others = self.folder_rows(name, new, now.upto)
                if others is not None:
                    keys = key_columns(name)
                    own = self.folder_rows(name, [written[name]])
                    self.write(name, own.join(others.select(*keys), keys, "left_anti"), load_id)
            folders = now.folders | {n: [*now.folders.get(n, []), f] for n, f in written.items()}
            marks = [m for m in (now.mark, mark) if m is not None]
            entry = {"load_id": load_id, "state": "committed", "mark": mark, "load_ts": load_ts, "rec_src": rec_src, "source": source}
            done = {
                "folders": folders, "mark": max(marks, default=None), "open": [e for e in now.open if e["load_id"] != load_id],
                "streams": now.streams | (dict([stream]) if stream else {}), "entry": entry,
            }
            if self.advance(now, **done):
                self._written.pop(load_id, None)
                return True
            seen = now

    def commit_rounds(self, seen: Version, load_id: int, batches: list[int], load_ts: str, rec_src: str) -> int:
        """Publish what :meth:`write` wrote by batch, one stage batch after the other, and mark each.

        Stops early, after whole batches, where another load commits in between: the rest must be compared anew.
        Returns how many batches were done.
        """
        written = self._written.pop(load_id, {})
        folders = {n: [*seen.folders.get(n, []), f] for n, f in written.items()}
        for done, batch in enumerate(batches):
            entry = {"load_id": load_id, "state": "committed", "mark": batch, "load_ts": load_ts, "rec_src": rec_src, "source": None}
            changes = {"folders": seen.folders | folders, "upto": seen.upto | dict.fromkeys(written.values(), batch), "mark": batch, "entry": entry}
            if not self.advance(seen, **changes):
                return done
            seen = replace(seen, number=seen.number + 1, **changes)
        return len(batches)

    def create(self, tables=VAULT_TABLES) -> None:
        """Create the vault tables empty and typed, so that other readers find files with their schemas."""
        missing = [t for t in tables if not self.version().folders.get(t)]
        if missing:
            for name in missing:
                self.write(name, empty(self.spark, name), 0)
            self.commit(self.version(), 0, None, "", "")

    def committed_mark(self) -> int | None:
        """The last stage batch covered by a finished load, or None."""
        return self.version().mark

    def unfinished(self) -> dict | None:
        """The oldest load of stage rows that started but did not commit, to be resumed with the same settings.

        Streamed loads are left to their streams, which repeat the micro-batch.
        """
        return min(self.version().open, key=lambda e: e["load_id"], default=None)

    # Stage ---------------------------------------------------------------------------------

    def stage(self) -> DataFrame:
        """Stage rows with the processed flag as finished loads have left it."""
        at = self.version()
        st = self.table("stg_events", at)
        if at.mark is not None:
            st = st.withColumn("is_processed", F.col("is_processed") | (F.col("batch_id") <= at.mark))
        return st


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


__all__ = ["VAULT_TABLES", "VaultStore", "columns", "conform", "empty", "read_table", "union_all"]
