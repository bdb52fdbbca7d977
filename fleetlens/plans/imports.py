"""Jobs for the one-off bulk inventory import: in full, by stage, or combined with a sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode_outer,
    lit,
    map_keys,
    zeroifnull,
)

from fleetlens.functions.clock import DEFAULT_NOW
from fleetlens.operators import loads
from fleetlens.operators.joins import left_join_skewed
from fleetlens.plans.common import merge_loads
from fleetlens.sources import Source, SourceLike, open_source
from fleetlens.store import model
from fleetlens.store.graph import Graph, GraphBatch

IMPORTED_NODES = (model.HOST, model.GROUP, model.INTERFACE)


def _build_membership_load(source: Source) -> GraphBatch:
    endpoint_nodes = loads.import_groups(source) + loads.import_hosts(source)
    return endpoint_nodes + loads.import_memberships(source)


def _import_inventory(
    spark: SparkSession, source: SourceLike, store: str | None
) -> Graph:
    source = open_source(spark, source)
    batch = (
        _build_membership_load(source)
        + loads.import_interfaces(source)
        + loads.import_tags(source)
    )
    return merge_loads(spark, store, batch)


def _count_edges(graph: Graph) -> DataFrame:
    return graph.counts(model.EDGE_TYPES).filter(col("total") > 0)


def bulk_import(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Import groups, hosts, memberships, interfaces and tags, and count the nodes and edges."""
    graph = _import_inventory(spark, source, store)
    nodes = graph.counts(IMPORTED_NODES).withColumn("kind", lit("node"))
    edges = _count_edges(graph).withColumn("kind", lit("edge"))
    return nodes.unionByName(edges).select("element", "kind", "total")


def node_counts(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Import the inventory and count nodes per label, including labels with no nodes."""
    counts = _import_inventory(spark, source, store).counts(IMPORTED_NODES)
    return counts.withColumnRenamed("element", "label")


def edge_counts(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Import the inventory and return the count ``c`` per edge type ``t``, in descending order."""
    return (
        _count_edges(_import_inventory(spark, source, store))
        .toDF("t", "c")
        .orderBy(desc("c"), "t")
    )


def import_groups(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Import the regular host groups (``flags = 0``)."""
    return merge_loads(
        spark, store, loads.import_groups(open_source(spark, source))
    ).read(model.GROUP)


def import_hosts(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Import the real hosts, including those without an address."""
    graph = merge_loads(spark, store, loads.import_hosts(open_source(spark, source)))
    return graph.read(model.HOST).select("hostid", "host", "name", "status")


def import_memberships(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Import regular groups, real hosts and the membership edges between them."""
    graph = merge_loads(
        spark, store, _build_membership_load(open_source(spark, source))
    )
    members = graph.read(model.HOST_GROUP).join(
        graph.read(model.HOST).select("hostid", "host"), "hostid"
    )
    return left_join_skewed(graph.read(model.GROUP), members, ["groupid"])


def import_interfaces(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Import real hosts and their interfaces, preserving null values."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.import_hosts(source) + loads.import_interfaces(source)
    )
    return graph.with_edges(model.HOST_INTERFACE)


def import_host_tag_map(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Import real hosts with their tags as a map, keeping one value per tag name."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.import_hosts(source) + loads.import_tags(source)
    )
    return graph.read(model.HOST).select(
        "hostid", "host", "name", "status", explode_outer("tags").alias("tag", "value")
    )


def _read_hosts_with_tag_count(graph: Graph) -> DataFrame:
    tag_count = zeroifnull(array_size(map_keys("tags"))).cast("bigint")
    return graph.read(model.HOST).withColumn("tag_count", tag_count).drop("tags")


def sync_over_imported_hosts(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Import hosts and tags, then sync hosts, merging all properties into one node per host."""
    source = open_source(spark, source)
    import_batch = loads.import_hosts(source) + loads.import_tags(source)
    return _read_hosts_with_tag_count(
        merge_loads(spark, store, import_batch, loads.sync_hosts(source, now))
    )


def import_over_synced_hosts(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync hosts, then import hosts and tags, inserting missing hosts and preserving addresses."""
    source = open_source(spark, source)
    import_batch = loads.import_hosts(source) + loads.import_tags(source)
    return _read_hosts_with_tag_count(
        merge_loads(spark, store, loads.sync_hosts(source, now), import_batch)
    )


def import_over_synced_interfaces(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync interfaces, then import them. Imported values, even nulls, overwrite synced values."""
    source = open_source(spark, source)
    sync_batch = loads.sync_hosts(source, now) + loads.sync_interfaces(source)
    import_batch = loads.import_hosts(source) + loads.import_interfaces(source)
    return merge_loads(spark, store, sync_batch, import_batch).with_edges(
        model.HOST_INTERFACE
    )


def import_over_synced_memberships(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync group memberships, then import them, inserting only the missing edges."""
    source = open_source(spark, source)
    sync_batch = loads.sync_hosts(source, now) + loads.sync_groups(source)
    return merge_loads(spark, store, sync_batch, _build_membership_load(source)).read(
        model.HOST_GROUP
    )
