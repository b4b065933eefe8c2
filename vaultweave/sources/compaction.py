"""Merges the small files that many loads leave in a vault.

Rows are rewritten into new folders, and one version of the store then names these in place of the old ones for all
tables at once. Readers see either the old files or the new ones, with the same rows. A stop before that changes
nothing. Replaced files stay where they are for readers that still use them.
"""

from __future__ import annotations

from vaultweave.model import VAULT_TABLES
from vaultweave.session import data_files
from vaultweave.sources.tables import VaultStore, Version, table_path, union_all

FILE_BYTES = 128 << 20


def table_parts(store: VaultStore, name: str, at: Version) -> dict[str | None, tuple[int, int]]:
    """Number and bytes of the data files of each folder of a table; None stands for the stored snapshot."""
    parts = {f: data_files(store.spark, f"{store.root}/{f}") for f in at.folders.get(name, [])}
    path = store.base and name not in at.rewritten and table_path(store.spark, store.base, name)
    return parts | ({None: data_files(store.spark, path)} if path else {})


def file_count(store: VaultStore, name: str) -> int:
    """How many data files a table has."""
    return sum(n for n, _ in table_parts(store, name, store.version()).values())


def compact(store: VaultStore, tables: tuple[str, ...] = VAULT_TABLES, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite each table's small files into files of about ``file_bytes``; returns the tables changed.

    Parts whose files have half that size or more stay as they are, so a large table is not written again for a few
    small loads. Loads that commit meanwhile are kept. Rows keep the load that added them.
    """
    seen, merged = store.version(), {}
    for name in tables:
        small = {f: p for f, p in table_parts(store, name, seen).items() if p[1] < p[0] * file_bytes / 2}
        files = max(1, -(-sum(size for _, size in small.values()) // file_bytes))
        if sum(n for n, _ in small.values()) <= files:
            continue
        folders = [f for f in small if f is not None]
        parts = [store.folder_rows(name, folders, seen.upto)] if folders else []
        if None in small:
            parts.append(store.traced(name, Version()))
        target = store.new_folder(name, 0)
        union_all(parts).repartition(files).write.parquet(f"{store.root}/{target}")
        merged[name] = (small, target)
    while merged:
        now = store.version()
        # Another compaction may have replaced the same files.
        merged = {
            name: (small, target) for name, (small, target) in merged.items()
            if all(f in now.folders.get(name, []) if f else name not in now.rewritten for f in small)
        }
        gone = {f for small, _ in merged.values() for f in small}
        # A folder whose rows are still being published has rows that the merged one lacks.
        if any(now.upto.get(f) != seen.upto.get(f) for f in gone):
            return compact(store, tables, file_bytes)
        folders = {name: [*(f for f in now.folders.get(name, []) if f not in gone), target] for name, (_, target) in merged.items()}
        changes = {
            "folders": now.folders | folders, "upto": {f: b for f, b in now.upto.items() if f not in gone},
            "rewritten": sorted({*now.rewritten, *(name for name, (small, _) in merged.items() if None in small)}), "entry": None,
        }
        if merged and store.advance(now, **changes):
            break
    return sorted(merged)
