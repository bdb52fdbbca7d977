"""Compaction, which limits the number of folders created by many small batches."""

from collections.abc import Iterable

from pyspark.sql.functions import col, expr

from fleetlens.store.layers import get_layers
from fleetlens.store.model import EdgeType
from fleetlens.store.revisions import has_revisions, get_latest_revisions
from fleetlens.store.tables import Store, Table

MAX_SMALL_WRITES = 16


def compact_tables(
    store: Store, tables: Iterable[Table], max_writes: int = MAX_SMALL_WRITES
) -> None:
    """Compact each partition's small writes into one if there are more than ``max_writes``.

    Includes the tables' layers and pending edges. Rows are unchanged, but superseded revisions are
    dropped. If no partition exceeds ``max_writes`` writes, no Spark job or file system call is made.
    """
    for table in (
        physical for table in tables for physical in _get_physical_tables(table)
    ):
        partitions = store.folders(table)
        candidates = {
            name: _find_compaction_candidates(store, paths, max_writes)
            for name, paths in partitions.items()
        }
        if not (
            folders := [folder for paths in candidates.values() for folder in paths]
        ):
            continue
        df = store.scan(table, folders)
        if has_revisions(table):
            # Keep tombstones for as long as an older write may still contain the deleted row.
            fully_compacted = [
                name
                for name, paths in candidates.items()
                if len(paths) == len(partitions[name])
            ]
            is_fully_compacted = (
                col(table.partitioning.column).cast("string").isin(fully_compacted)
            )
            df = get_latest_revisions(df, table.key).filter(
                expr("withdrawn IS NOT TRUE") | ~is_fully_compacted
            )
        store.write(table, df, replacing=folders)


def _get_physical_tables(table: Table) -> list[Table]:
    pending_tables = (
        [table.pending] if isinstance(table, EdgeType) and table.pending else []
    )
    return get_layers(table) + pending_tables


def _find_compaction_candidates(
    store: Store, folders: list[str], max_writes: int
) -> list[str]:
    """Return the folders of a partition that should be compacted.

    Writes more than twice the size of all smaller ones combined are skipped. A row is thus rewritten
    only when its write grows by half, and a few late rows never trigger a rewrite of the whole day.
    """
    folders_by_write: dict[str, list[str]] = {}
    for folder in folders:
        folders_by_write.setdefault(folder.split("/")[1], []).append(folder)
    if len(folders_by_write) <= max_writes:
        return []
    sorted_writes = sorted(
        (sum(map(store.folder.size, paths)), paths)
        for paths in folders_by_write.values()
    )
    while sorted_writes and sorted_writes[-1][0] > 2 * sum(
        size for size, _ in sorted_writes[:-1]
    ):
        sorted_writes.pop()
    return (
        [folder for _, paths in sorted_writes for folder in paths]
        if len(sorted_writes) > max_writes
        else []
    )
