"""Diff a graph against an earlier snapshot or against another graph."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from fleetlens.operators.joins import prefilter_for_batch
from fleetlens.operators.merge import IS_UPDATE, compute_upserts
from fleetlens.store import layers
from fleetlens.store.model import TAG, EdgeType, NodeType
from fleetlens.store.tables import Store, Table, partition_of

# The key in a store's progress that lists the last published folders of each table.
PUBLISHED = "published"


def get_changes_since(
    store: Store, table: Table, old_folders: Collection[str]
) -> DataFrame:
    """Return rows inserted or updated since a snapshot, with ``change`` set to new or changed.

    ``old_folders`` are the folders of the table's layers in that snapshot.
    """
    old_df, new_df = read_changed_parts(store, table, old_folders)
    upserts_df = compute_upserts(
        prefilter_for_batch(old_df, new_df, *table.key), [new_df], table.key
    )
    change_type = when(col(IS_UPDATE), "changed").otherwise("new")
    return upserts_df.select(*table.columns, change_type.alias("change"))


def read_changed_parts(
    store: Store, table: Table, old_folders: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the old and current versions of the part of the table that may have changed.

    Folders are immutable, so usually only added or removed folders are read. Corrections are read
    together with the base rows of their partition, since neither can be interpreted alone.
    """
    current_folders, old_folders = set(layers.get_table_folders(store, table)), set(
        old_folders
    )
    changed, shared = current_folders ^ old_folders, set()
    if layers.is_layered(table):
        changed_partitions = set(map(partition_of, changed))
        corrected_partitions = set(
            map(partition_of, layers.filter_layer_folders(table.corrections, changed))
        )
        unchanged = [
            folder
            for folder in current_folders & old_folders
            if partition_of(folder) in changed_partitions
        ]
        shared = {
            folder
            for folder in unchanged
            if partition_of(folder) in corrected_partitions
        }
        shared.update(layers.filter_layer_folders(table.corrections, unchanged))
    snapshots = (
        folders & changed | shared for folders in (old_folders, current_folders)
    )
    return tuple(
        layers.read_merged_layers(store, table, folders).select(*table.columns)
        for folders in snapshots
    )


def build_identity_columns(table: NodeType | EdgeType) -> list[Column]:
    """Build the identifiers of any node or edge: ``element``, ``node_key``, ``to_key``, ``tag_value``.

    Key columns are joined with underscores; an edge has both a source and a target key. Tag names
    and values are free text, so the name is the key and the value gets its own column. Columns
    that do not apply are empty strings.
    """
    endpoints = (
        (table.source, table.target) if isinstance(table, EdgeType) else (table, None)
    )

    def build_key(node: NodeType | None) -> Column:
        if node is None:
            return lit("")
        return col("chave") if node is TAG else concat_ws("_", *node.key)

    return [
        lit(table.name).alias("element"),
        build_key(endpoints[0]).alias("node_key"),
        build_key(endpoints[1]).alias("to_key"),
        (col("valor") if TAG in endpoints else lit("")).alias("tag_value"),
    ]


def diff_rows(
    table: NodeType | EdgeType,
    stored_df: DataFrame,
    expected_df: DataFrame,
    properties: Sequence[str],
) -> DataFrame:
    """Return a ``finding`` per missing, stale or changed row, with its ``differing`` properties."""

    def pack_properties(df: DataFrame, name: str) -> DataFrame:
        return df.select(*table.key, struct(lit(True), *properties).alias(name))

    old, new = col("stored"), col("expected")
    changed_names = (
        when(~old[name].eqNullSafe(new[name]), name) for name in sorted(properties)
    )
    finding = (
        when(old.isNull(), "missing").when(new.isNull(), "stale").otherwise("changed")
    )
    differing = when(finding == "changed", concat_ws(",", *changed_names)).otherwise("")
    return (
        pack_properties(stored_df, "stored")
        .join(pack_properties(expected_df, "expected"), list(table.key), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *build_identity_columns(table),
            finding.alias("finding"),
            differing.alias("differing")
        )
    )


def find_unused_folders(store: Store) -> list[str]:
    """Return the folders that neither a table nor the publish checkpoint references."""
    published = [
        path for paths in store.progress.get(PUBLISHED, {}).values() for path in paths
    ]
    unused = []
    for name, table in store.tables().items():
        referenced = {
            *store.listed(table),
            *layers.filter_layer_folders(table, published),
        }
        ancestors = {
            path.rsplit("/", levels)[0]
            for path in referenced
            for levels in range(1, path.count("/"))
        }
        parents = [name]
        while parents:
            children = [
                child for parent in parents for child in store.folder.leaves(parent, 1)
            ]
            unused += [
                child
                for child in children
                if child not in referenced and child not in ancestors
            ]
            parents = [child for child in children if child in ancestors]
    return [store.folder.path(path) for path in sorted(unused)]
