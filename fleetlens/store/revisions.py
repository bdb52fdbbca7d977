"""Append-only tables in which the latest revision of each key is the current row.

A batch changes a few rows in each of many day partitions, so rewriting their folders would be
expensive. Instead, it appends only the changed rows and a tombstone (``withdrawn``) per delete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from fleetlens.columns import conform_to_schema
from fleetlens.operators.joins import filter_to_scope
from fleetlens.operators.merge import IS_REMOVED, diff_snapshots
from fleetlens.store.tables import Store, Table, WriteResult

# Metadata columns that a revisioned table has in addition to its data columns.
REVISION_COLUMNS = dict(revision="bigint", withdrawn="boolean")


def has_revisions(table: Table) -> bool:
    """Return whether the table has the revision metadata columns."""
    return REVISION_COLUMNS.keys() <= table.columns.keys()


def append_revision(store: Store, table: Table, rows: DataFrame) -> WriteResult:
    """Append ``rows``, one per key, as the latest revision without reading the table."""
    counter_key = f"{table.name}_revision"
    revision = store.progress.get(counter_key, 0) + 1
    store.note(**{counter_key: revision})
    return store.write(table, rows.withColumn("revision", lit(revision)))


def append_revisions(
    store: Store, table: Table, current_df: DataFrame, new_df: DataFrame
) -> WriteResult:
    """Replace the rows in ``current_df`` with ``new_df`` by appending their diff as a revision."""
    changes_df = diff_snapshots(
        current_df, conform_to_schema(new_df, dict(current_df.dtypes)), table.key
    )
    return append_revision(
        store, table, changes_df.withColumnRenamed(IS_REMOVED, "withdrawn")
    )


def get_latest_revisions(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest revision of each key, including tombstones."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(desc("revision"))
    )
    return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def get_current_rows(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, dropping deleted keys and revision metadata."""
    return (
        get_latest_revisions(rows, key_cols)
        .filter("withdrawn IS NOT TRUE")
        .drop(*REVISION_COLUMNS)
    )


def read_current_rows(store: Store, table: Table) -> DataFrame:
    """Read the current state of a revisioned table."""
    return get_current_rows(store.read(table), table.key)


def lookup_current_rows(store: Store, table: Table, scope_df: DataFrame) -> DataFrame:
    """Return the current rows that match ``scope_df``, filtering out other rows at scan time.

    ``scope_df`` must be a fixed set of rows whose columns are determined by the table's key.
    """
    return get_current_rows(
        filter_to_scope(store.read_near(table, scope_df), scope_df), table.key
    )
