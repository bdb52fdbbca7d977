"""Store maintenance jobs: source landing, setup, auditing and export."""

import pkgutil

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.clock import DEFAULT_NOW
from fleetlens.operators import audit, diagnostics, loads, samples
from fleetlens.operators.joins import left_join_skewed
from fleetlens.plans import metrics, sync
from fleetlens.plans.common import merge_loads
from fleetlens.session import create_work_dir
from fleetlens.sinks import csv_files, graph_database
from fleetlens.sources import LandedSource, SourceLike, open_source
from fleetlens.store import layers, model
from fleetlens.store.changes import find_unused_folders
from fleetlens.store.gathering import MAX_SMALL_WRITES, compact_tables
from fleetlens.store.graph import Graph
from fleetlens.store.revisions import has_revisions, get_current_rows
from fleetlens.store.tables import Store
from fleetlens.streaming.alerts import ALERT_TABLES
from fleetlens.streaming.events import EVENT_TABLES
from fleetlens.streaming.samples import SAMPLE_TABLES

ALL_TABLES = (*model.NODE_TYPES, *model.EDGE_TYPES)


def land_source_snapshot(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Validate and copy all tables to ``output``, which downstream jobs can use as their source."""
    counts = LandedSource(Store(spark, output)).land(open_source(spark, source))
    schema = "table_name string, rows_read bigint, rows_landed bigint, rows_quarantined bigint"
    return spark.createDataFrame(counts, schema)


def setup_store_and_audit_keys(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Create any missing graph tables and return the duplicate keys in the source."""
    graph = Graph(spark, store)
    graph.create_all()
    graph.commit()
    return loads.find_duplicate_source_keys(open_source(spark, source))


def audit_source_references(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the source's foreign key violations, with a row count for each missing id.

    The sync only links existing nodes, so these edges are silently omitted from the graph.
    """
    return diagnostics.find_foreign_key_violations(open_source(spark, source))


def build_graph(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Populate the tables of all batch jobs with full history, and return their row counts."""
    graph = Graph(spark, store)
    source = open_source(spark, source)
    sync.run_cycle(graph, source, now, with_samples=True, with_templates=True)
    metrics.collect(graph, source, now)
    metrics.upsert_hourly_trends(graph, source)
    streaming_tables = (model.WINDOW_SAMPLE, model.ITEM_WINDOW_SAMPLE)
    return graph.counts(table for table in ALL_TABLES if table not in streaming_tables)


def store_query(spark: SparkSession, store: str, sql: str) -> DataFrame:
    """Run Spark SQL over a store, with its nodes, edges, reports and alerts as views."""
    graph = Graph.existing(spark, store)
    # Prefer the model's table definitions, which include the partition column needed for pruning.
    for name, table in (
        graph.tables() | {table.name: table for table in ALL_TABLES}
    ).items():
        if name.lower() in sql.lower():
            df = graph.current(table) if table.partitioning else graph.read(table)
            df = get_current_rows(df, table.key) if has_revisions(table) else df
            df.createOrReplaceTempView(name)
    return spark.sql(sql)


def store_counts(spark: SparkSession, store: str) -> DataFrame:
    """Return a store's row counts per node label and edge type."""
    return Graph.existing(spark, store).counts(ALL_TABLES)


def store_key_violations(spark: SparkSession, store: str) -> DataFrame:
    """Return the duplicate keys in a store's node tables."""
    return Graph.existing(spark, store).key_violations()


def store_dangling_edges(spark: SparkSession, store: str) -> DataFrame:
    """Count the stored edges with a missing endpoint, per edge type."""
    return Graph.existing(spark, store).dangling_edges()


def store_pending_edges(spark: SparkSession, store: str) -> DataFrame:
    """Count the pending ``edges`` of stored events and samples per missing trigger or item."""
    return Graph.existing(spark, store).pending_edges()


def store_event_gaps(spark: SparkSession, store: str) -> DataFrame:
    """Return the unseen event id ranges below the high-water mark that the sync still polls for."""
    return sync.get_unseen_event_ids(Graph.existing(spark, store)).gaps()


def store_unused_folders(spark: SparkSession, store: str) -> DataFrame:
    """List a store's superseded and expired directories, which can be deleted while no job runs."""
    folders = find_unused_folders(Store.existing(spark, store))
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def gather_small_writes(
    spark: SparkSession, store: str, max_writes: int = MAX_SMALL_WRITES
) -> DataFrame:
    """Merge corrections into their daily partitions and compact accumulated small writes.

    The sync and streaming jobs compact as they run, but leave merging corrections to this job.
    """
    graph = Graph.existing(spark, store)
    for node_type in filter(layers.is_layered, model.NODE_TYPES):
        layers.compact_corrections(graph, node_type)
    streaming_tables = (*ALERT_TABLES, *EVENT_TABLES, *SAMPLE_TABLES)
    compact_tables(
        graph, (*ALL_TABLES, sync.UNSEEN_EVENTS, *streaming_tables), max_writes
    )
    graph.commit()
    return graph.counts(ALL_TABLES)


def metric_key_violations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the (host, item, clock) metric keys that have more than one source reading."""
    source = open_source(spark, source)
    items_df = samples.prepare_items_for_join(source, samples.classify_items(source))
    duplicates_df = audit.find_duplicate_keys(
        samples.get_readings(source), ["itemid", "clock"]
    ).join(items_df, "itemid")
    return audit.format_violations(
        model.HOST_METRIC.name, duplicates_df, model.HOST_METRIC.key
    )


def export_graph_files(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Export hosts, tags and their edges as bulk-loader CSV, and return the data read back."""
    source = open_source(spark, source)
    output = output or create_work_dir(spark)
    graph = merge_loads(
        spark, None, loads.sync_hosts(source, now) + loads.sync_tags(source)
    )
    csv_files.export_csv(graph, output, [model.HOST_TAG])

    hosts_df = csv_files.read_nodes(spark, output, model.HOST).withColumnRenamed(
        "node_id", "start_id"
    )
    tags_df = csv_files.read_nodes(spark, output, model.TAG).withColumnRenamed(
        "node_id", "end_id"
    )
    edges_df = csv_files.read_edges(spark, output, model.HOST_TAG).join(
        tags_df, "end_id"
    )
    host_tags_df = left_join_skewed(hosts_df, edges_df, ["start_id"])
    return host_tags_df.select("hostid", "host", "name", "chave", "valor")


def export_store(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Export all nodes and edges of a store as bulk-loader CSV, and return their row counts."""
    graph = Graph.existing(spark, store)
    csv_files.export_csv(graph, output)
    return graph.counts(ALL_TABLES)


def publish_store(
    spark: SparkSession,
    store: str,
    connect: str,
    batch_size: int = 5000,
    writers: int = 4,
) -> DataFrame:
    """Upsert a store into a graph database, using a ``module:function`` session factory."""
    graph = Graph.existing(spark, store)
    published_counts = graph_database.publish(
        graph, pkgutil.resolve_name(connect), batch_size, writers
    )
    return spark.createDataFrame(
        list(published_counts.items()), "element string, total bigint"
    )
