"""Merge-on-read storage for large node tables, so that small updates never trigger a rewrite.

Each batch of readings updates a few samples spread across all folders of recent days. These updates
go to a small ``corrections`` table and are applied at read time. Rows expected to change again are
held in an ``open`` table. The base, open and corrections tables are a node type's *layers*.
"""

from collections.abc import Collection, Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from fleetlens.operators.audit import union_all
from fleetlens.operators.joins import prefilter_for_batch, anti_join_keys
from fleetlens.operators.merge import IS_UPDATE, compute_upserts
from fleetlens.session import staged
from fleetlens.store.model import NodeType
from fleetlens.store.revisions import append_revision, get_current_rows
from fleetlens.store.tables import Store, Table, WriteResult, partition_of


def is_layered(table: Table) -> bool:
    """Return whether the table stores its updates in a separate corrections table."""
    return isinstance(table, NodeType) and table.corrections is not None


def get_layers(table: Table) -> list[Table]:
    """Return the physical tables backing ``table``, or just the table if it is not layered."""
    extra_layers = (table.open, table.corrections) if is_layered(table) else ()
    return [table, *filter(None, extra_layers)]


def get_table_folders(
    store: Store, table: Table, partitions: Collection[str] | None = None
) -> list[str]:
    """List the folders of all the table's layers, optionally limited to ``partitions``."""
    return [
        folder
        for layer in get_layers(table)
        for folder in store.listed(layer, partitions)
    ]


def filter_layer_folders(layer: Table, folders: Iterable[str]) -> list[str]:
    """Return the ``folders`` that belong to ``layer``."""
    return [folder for folder in folders if folder.startswith(f"{layer.name}/")]


def read_merged_layers(
    store: Store, table: Table, folders: Collection[str]
) -> DataFrame:
    """Merge ``folders`` from any layers into the current rows, including the partition column.

    Partitions without corrections are scanned directly. In the rest, any shuffle is limited to
    rows that may have a correction.
    """
    if not is_layered(table):
        return store.scan(table, folders)

    def scan_base_and_open(selected_folders: list[str]) -> DataFrame:
        base_df = store.scan(table, filter_layer_folders(table, selected_folders))
        open_folders = (
            filter_layer_folders(table.open, selected_folders) if table.open else []
        )
        return (
            base_df.unionByName(store.scan(table.open, open_folders))
            if open_folders
            else base_df
        )

    affected_partitions = set(
        map(partition_of, filter_layer_folders(table.corrections, folders))
    )
    unaffected_df = scan_base_and_open(
        [
            folder
            for folder in folders
            if partition_of(folder) not in affected_partitions
        ]
    )
    if not affected_partitions:
        return unaffected_df
    corrections_df = store.scan(
        table.corrections, filter_layer_folders(table.corrections, folders)
    )
    affected_df = scan_base_and_open(
        [folder for folder in folders if partition_of(folder) in affected_partitions]
    )
    unchanged_df = anti_join_keys(affected_df, corrections_df, *table.key)
    return union_all(
        [unaffected_df, unchanged_df, get_current_rows(corrections_df, table.key)]
    )


def merge(
    store: Store,
    node: NodeType,
    batches: Sequence[DataFrame],
    keep: Collection[str] = (),
    within: Collection[str] | None = None,
    rank: Sequence[str] = (),
    regroup: bool = True,
) -> WriteResult:
    """Upsert like ``Store.upsert``, but write only one row per inserted or updated key.

    With ``rank``, a stored row is updated only if the incoming row is greater in those columns.
    The returned folders contain exactly the inserted rows.
    """
    if not get_table_folders(store, node, within) and len(batches) == 1:
        return store.write(node, *batches, regroup=regroup)
    with ExitStack() as stack:
        columns = [column for column in node.columns if column not in node.derived]
        batches = (b.select(*(c for c in b.columns if c in columns)) for b in batches)
        batches = [stack.enter_context(staged(batch)) for batch in batches]
        keys_df = union_all(batch.select(*node.key) for batch in batches)
        existing_df = read_merged_layers(
            store, node, get_table_folders(store, node, node.partitions_of(keys_df))
        )
        existing_df = prefilter_for_batch(
            existing_df.select(*columns), keys_df, *node.key
        )
        changes_df = stack.enter_context(
            staged(compute_upserts(existing_df, batches, node.key, keep, rank))
        )
        is_update = col(IS_UPDATE)
        update_count, insert_count = changes_df.agg(
            count_if(is_update), count_if(~is_update)
        ).first()
        if update_count:
            append_revision(store, node.corrections, changes_df.filter(is_update))
        return (
            store.write(node, changes_df.filter(~is_update))
            if insert_count
            else WriteResult(inserts=False)
        )


def compact_corrections(store: Store, node: NodeType) -> None:
    """Rewrite partitions with their corrections applied, so they can be scanned directly again."""
    if affected_partitions := list(store.folders(node.corrections)):
        base_folders = store.listed(node, affected_partitions)
        correction_folders = store.listed(node.corrections)
        merged_df = read_merged_layers(store, node, base_folders + correction_folders)
        store.write(node, merged_df, replacing=base_folders)
        store.overwrite(node.corrections, merged_df.limit(0))
