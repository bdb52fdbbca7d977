"""Stored per-block statistics of a source's ids, which a sync uses to find blocks with new rows.

Most id gaps in a log are never filled, and a long log has far too many to query the source for all
of them. Only gaps in blocks whose statistics have changed need to be queried.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from fleetlens.operators.merge import IS_REMOVED, diff_snapshots
from fleetlens.session import staged
from fleetlens.store.revisions import append_revision, read_current_rows
from fleetlens.store.tables import Store, Table
from fleetlens.store.unseen import BLOCK_BITS


@contextmanager
def changed_blocks(
    store: Store, table: Table, census: DataFrame
) -> Iterator[DataFrame]:
    """Yield the ``block`` ids whose statistics in ``census`` are new or differ from ``table``.

    Statistics are materialized on entry, so later rows are detected on the next run. They are saved
    only on a successful exit, so no block is marked as processed before its rows are stored.
    """
    stats_df = census.withColumn("block", shiftright("block_start", BLOCK_BITS))
    diff_df = diff_snapshots(
        read_current_rows(store, table), stats_df.drop("block_start"), table.key
    )
    with staged(diff_df.withColumnRenamed(IS_REMOVED, "withdrawn")) as changes_df:
        yield changes_df.filter("NOT withdrawn").select("block")
        append_revision(store, table, changes_df)
