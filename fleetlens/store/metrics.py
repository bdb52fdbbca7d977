"""The metric store: the graph's host metrics, partitioned by day and sorted by kind and host."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from fleetlens.functions.clock import HOUR, format_utc_date
from fleetlens.functions.kinds import KIND_KEYWORDS
from fleetlens.operators.joins import anti_join_keys
from fleetlens.session import run_in_parallel
from fleetlens.store import layers, model
from fleetlens.store.changes import read_changed_parts
from fleetlens.store.tables import HOME, Store, Table

METRIC_EDGES = (model.HOST_MEASURED, model.ITEM_MEASURED)

# Items that are no longer collected on a host. Their samples are retained.
RETIRED_ITEMS = Table(
    "retired_items", dict(hostid="bigint", itemid="bigint"), ("hostid", "itemid")
)


def read_metrics(store: Store, since: int | None = None) -> DataFrame:
    """Read corrected host metrics with their ``day``, starting on the day of ``since`` if given."""
    days = list_day_partitions(store, model.HOST_METRIC, since)
    folders = layers.get_table_folders(store, model.HOST_METRIC, days)
    return layers.read_merged_layers(store, model.HOST_METRIC, folders)


def read_reportable_metrics(store: Store, since: int | None = None) -> DataFrame:
    """Read host metrics for reporting, excluding retired items."""
    metrics_df = read_metrics(store, since)
    if not store.folders(RETIRED_ITEMS):
        return metrics_df
    return anti_join_keys(metrics_df, store.read(RETIRED_ITEMS), *RETIRED_ITEMS.key)


def list_day_partitions(
    store: Store, table: Table, since: int | None = None, until: int | None = None
) -> list[str]:
    """List the table's partitions from the day of ``since`` to the day of ``until``, inclusive."""

    def sort_key(day: str) -> tuple[bool, str]:
        # Dates sort lexicographically, except those after year 9999, which start with a plus sign.
        return day.startswith("+"), day

    return [
        day
        for day in store.folders(table)
        if (since is None or sort_key(day) >= sort_key(format_utc_date(since)))
        and (until is None or sort_key(day) <= sort_key(format_utc_date(until)))
    ]


def merge_metrics(
    store: Store,
    metrics: DataFrame,
    within: Collection[str] | None = None,
    rank: Sequence[str] = (),
    regroup: bool = True,
) -> None:
    """Upsert host metrics, each with an edge from its host and one from its item.

    New metrics are appended with both edges, which are projections of the metric key. Each update
    appends one correction row; with ``rank``, only if the incoming row is greater in those columns.
    """
    options = dict(within=within, rank=rank, regroup=regroup)
    result = layers.merge(store, model.HOST_METRIC, [metrics], **options)
    if result.folders:
        inserted_df = store.scan(model.HOST_METRIC, result.folders)
        append_edges = partial(store.write, rows=inserted_df, regroup=False)
        run_in_parallel(
            store.spark, [partial(append_edges, edge) for edge in METRIC_EDGES]
        )


def summarize_metric_changes(
    store: Store, previous_folders: Collection[str]
) -> DataFrame:
    """Count metrics ``added`` and ``removed`` per kind since the ``previous_folders`` snapshot.

    Also report the ``stored`` count and its oldest and newest clock. Zero counts are included.
    """
    key_cols = model.HOST_METRIC.key
    before_df, after_df = read_changed_parts(store, model.HOST_METRIC, previous_folders)
    kinds_df = store.spark.range(1).select(
        explode(lit(list(KIND_KEYWORDS))).alias("tipo")
    )
    # One full outer join finds both inserts and deletes, and Spark cannot broadcast either side.
    changes_df = (
        before_df.selectExpr(*key_cols, "struct(tipo) AS was")
        .join(
            after_df.selectExpr(*key_cols, "struct(tipo) AS now"),
            list(key_cols),
            "full",
        )
        .filter("was IS NULL OR now IS NULL")
        .selectExpr(
            "coalesce(was, now).tipo", "clock", "if(was IS NULL, 'added', 'removed')"
        )
    )
    combined_df = (
        read_metrics(store)
        .selectExpr("tipo", "clock", "'stored' AS part")
        .union(changes_df)
    )
    categories = ("added", "removed", "stored")
    stored_clock = when(col("part") == "stored", col("clock"))
    return (
        combined_df.unionByName(kinds_df, allowMissingColumns=True)
        .groupBy("tipo")
        .agg(
            *(count_if(col("part") == name).alias(name) for name in categories),
            F.min(stored_clock).alias("oldest_clock"),
            F.max(stored_clock).alias("newest_clock"),
        )
    )


def expire_samples(store: Store, before: int) -> None:
    """Delete samples older than ``before`` and their edges, including pending edges.

    Fully expired day partitions are dropped without being read. In the partition containing
    ``before``, only folders with expired rows are rewritten.
    """
    nodes = (model.HOST_METRIC, model.SAMPLE, model.WINDOW_SAMPLE)
    tables_with_clock = [layer for node in nodes for layer in layers.get_layers(node)]
    tables_with_clock += [*METRIC_EDGES, model.ITEM_SAMPLE, model.ITEM_SAMPLE.pending]
    tables_to_expire = [
        table
        for table in tables_with_clock
        if list_day_partitions(store, table, until=before)
    ]
    run_in_parallel(
        store.spark,
        [partial(_expire_by_clock, store, table, before) for table in tables_to_expire],
    )

    # Edges to downsampled nodes have no clock column, so they expire with their target nodes.
    node = model.WINDOW_SAMPLE
    cutoff_partitions = [format_utc_date(before)]
    for edge_table in (model.ITEM_WINDOW_SAMPLE, model.ITEM_WINDOW_SAMPLE.pending):
        if days := list_day_partitions(store, edge_table, until=before):
            retained_nodes_df = layers.read_merged_layers(
                store, node, layers.get_table_folders(store, node, cutoff_partitions)
            )
            retained_edges_df = store.read(edge_table, cutoff_partitions).join(
                retained_nodes_df, list(node.key), "left_semi"
            )
            store.write(
                edge_table, retained_edges_df, replacing=store.listed(edge_table, days)
            )


def _expire_by_clock(store: Store, table: Table, before: int) -> None:
    """Delete rows older than ``before``, writing the rest of the cutoff hour to separate folders.

    A retention job that runs every few minutes then rewrites only those folders on each run, and
    the rest of the day once an hour.
    """
    cutoff_day = format_utc_date(before)
    next_hour = before - before % HOUR + HOUR
    expired_days = [
        day
        for day in list_day_partitions(store, table, until=before)
        if day != cutoff_day
    ]
    clock_ranges_df = (
        store.with_home(table, [cutoff_day])
        .groupBy(HOME)
        .agg(F.min("clock"), F.max("clock"))
    )
    affected_folders = {
        folder: max_clock
        for folder, min_clock, max_clock in clock_ranges_df.collect()
        if min_clock < before
    }
    if not expired_days and not affected_folders:
        return
    df = store.scan(table, affected_folders)
    replaced_folders = [*store.listed(table, expired_days), *affected_folders]
    store.write(
        table,
        df.filter(col("clock").between(before, next_hour - 1)),
        replacing=replaced_folders,
    )
    if any(max_clock >= next_hour for max_clock in affected_folders.values()):
        store.write(table, df.filter(col("clock") >= next_hour), regroup=False)
