"""Build node and edge batches from source tables for ``Graph.merge``.

A node is stored even if its parent is missing; only the edge is skipped. Tags are the exception,
since they exist only through a host. The sync and the bulk import upsert into the same tables with
the same keys, and each preserves the properties that only the other sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetlens.functions.clock import MINUTE, format_utc_timestamp
from fleetlens.operators import audit, events, inventory, samples
from fleetlens.operators.joins import with_join_hint
from fleetlens.sources import Source
from fleetlens.store import model
from fleetlens.store.graph import EdgeBatch, GraphBatch, NodeBatch

LATEST_SAMPLE_LOOKBACK = 10 * MINUTE


def _build_nodes_with_first_cycle(
    node_type: model.NodeType, rows: DataFrame, cycle: int | None
) -> NodeBatch:
    nodes = rows.withColumn("first_cycle", lit(cycle).cast("int"))
    return NodeBatch(node_type, nodes, keep=("first_cycle",))


def sync_hosts(source: Source, now: int) -> GraphBatch:
    """Build monitored host nodes with their highest main interface's address and the sync time."""
    hosts = inventory.get_host_addresses(source, highest_only=True)
    return [NodeBatch(model.HOST, hosts.withColumn("sync", format_utc_timestamp(now)))]


def sync_tags(source: Source) -> GraphBatch:
    """Build edges from active hosts to shared tag nodes, which are created as needed."""
    tag_pairs = inventory.to_tag_pairs(inventory.get_active_host_tags(source))
    return [EdgeBatch(model.HOST_TAG, tag_pairs, make_target=True)]


def sync_groups(source: Source) -> GraphBatch:
    """Build nodes and membership edges for all groups."""
    return [
        NodeBatch(model.GROUP, source.groups),
        EdgeBatch(model.HOST_GROUP, inventory.get_group_memberships(source)),
    ]


def sync_interfaces(source: Source) -> GraphBatch:
    """Build nodes and host edges for all interfaces."""
    interfaces = inventory.interfaces(source)
    return [
        NodeBatch(model.INTERFACE, interfaces),
        EdgeBatch(model.HOST_INTERFACE, interfaces),
    ]


def sync_templates(source: Source) -> GraphBatch:
    """Build nodes for referenced templates and edges from the hosts that use them directly."""
    used_templates = inventory.get_template_names(source).join(
        source.links.select("templateid").distinct(), "templateid", "left_semi"
    )
    links = source.links.filter(col("templateid").isNotNull())
    return [
        NodeBatch(model.TEMPLATE, used_templates),
        EdgeBatch(model.HOST_TEMPLATE, links),
    ]


def build_item_load(source: Source) -> GraphBatch:
    """Build nodes for enabled items, without edges."""
    return [NodeBatch(model.ITEM, inventory.enabled_items(source))]


def sync_items(source: Source, snapshot: int | None = None) -> GraphBatch:
    """Build nodes and host edges for enabled items, storing any ``snapshot`` as ``last_snapshot``."""
    items = inventory.enabled_items(source)
    if snapshot is not None:
        items = items.withColumn("last_snapshot", lit(snapshot))
    return [NodeBatch(model.ITEM, items), EdgeBatch(model.HOST_ITEM, items)]


def build_trigger_load(source: Source) -> GraphBatch:
    """Build nodes, without edges, for enabled triggers that use an item of any source host."""
    host_ids = with_join_hint(source.hosts.select("hostid"))
    item_ids = with_join_hint(
        source.items.join(host_ids, "hostid", "left_semi").select("itemid")
    )
    trigger_ids = (
        source.functions.join(item_ids, "itemid", "left_semi")
        .select("triggerid")
        .distinct()
    )
    triggers = inventory.get_enabled_triggers(source).join(
        with_join_hint(trigger_ids), "triggerid", "left_semi"
    )
    return [NodeBatch(model.TRIGGER, triggers)]


def sync_triggers(source: Source) -> GraphBatch:
    """Build nodes for enabled triggers and edges from every host they monitor."""
    host_triggers = inventory.map_triggers_to_hosts(source, source.hosts)
    return [*build_trigger_load(source), EdgeBatch(model.HOST_TRIGGER, host_triggers)]


def sync_events(rows: DataFrame, cycle: int | None = None) -> GraphBatch:
    """Build event nodes and trigger edges from deduplicated trigger events."""
    nodes = rows.withColumns(
        {"objectid": col("triggerid"), "timestamp": format_utc_timestamp("clock")}
    )
    return [
        _build_nodes_with_first_cycle(model.EVENT, nodes, cycle),
        EdgeBatch(model.TRIGGER_EVENT, rows),
    ]


def sync_problems(source: Source, cycle: int | None = None) -> GraphBatch:
    """Build event upserts for the source's problems. The ``ativo`` flag is set but never cleared."""
    return sync_events(
        events.read_trigger_problems(source).withColumn("ativo", lit(True)), cycle
    )


def sync_samples(source: Source, now: int, cycle: int | None = None) -> GraphBatch:
    """Build nodes and item edges for each item's latest float and latest unsigned sample."""
    return build_sample_load(get_latest_samples(source, now), cycle)


def get_latest_samples(source: Source, now: int) -> DataFrame:
    """Return each item's latest float and latest unsigned sample in the lookback window."""
    recent_readings = samples.after(
        samples.get_readings(source), now - LATEST_SAMPLE_LOOKBACK
    )
    return samples.deduplicate_readings(
        samples.get_latest_per_item(recent_readings, "unsigned")
    )


def build_sample_load(rows: DataFrame, cycle: int | None = None) -> GraphBatch:
    """Build sample nodes and their item edges."""
    nodes = samples.to_sample_nodes(rows)
    return [
        _build_nodes_with_first_cycle(model.SAMPLE, nodes, cycle),
        EdgeBatch(model.ITEM_SAMPLE, nodes),
    ]


def build_metric_owner_load(source: Source, now: int) -> GraphBatch:
    """Build insert-only batches for the host and item nodes that metric edges start from."""
    batches = sync_hosts(source, now) + build_item_load(source)
    return [
        NodeBatch(batch.table, batch.rows, keep=tuple(batch.table.columns))
        for batch in batches
    ]


def import_groups(source: Source) -> GraphBatch:
    """Build nodes for plain groups."""
    return [NodeBatch(model.GROUP, inventory.get_plain_groups(source))]


def import_hosts(source: Source) -> GraphBatch:
    """Build nodes for real hosts, including those without an address."""
    return [NodeBatch(model.HOST, inventory.get_real_hosts(source))]


def import_memberships(source: Source) -> GraphBatch:
    """Build group membership edges for real hosts."""
    return [
        EdgeBatch(
            model.HOST_GROUP,
            inventory.filter_to_real_hosts(
                source, inventory.get_group_memberships(source)
            ),
        )
    ]


def import_interfaces(source: Source) -> GraphBatch:
    """Build interface nodes and edges for real hosts, preserving nulls."""
    interfaces = inventory.filter_to_real_hosts(source, source.interfaces)
    return [
        NodeBatch(model.INTERFACE, interfaces),
        EdgeBatch(model.HOST_INTERFACE, interfaces),
    ]


def import_tags(source: Source) -> GraphBatch:
    """Build a tag map per real host, so a tag such as ``name`` cannot overwrite a host property."""
    return [
        NodeBatch(
            model.HOST,
            inventory.filter_to_real_hosts(source, inventory.build_tag_maps(source)),
        )
    ]


def find_duplicate_source_keys(source: Source) -> DataFrame:
    """Return the node keys that would be duplicated if source rows were inserted without merging."""
    event_dfs = (
        events.read_raw_trigger_events(source),
        events.read_trigger_problems(source),
    )
    history_dfs = (source.history_float, source.history_uint)
    keys_by_node_type = {
        model.HOST: inventory.get_host_addresses(source).select("hostid"),
        model.GROUP: source.groups.select("groupid"),
        model.INTERFACE: source.interfaces.select("interfaceid"),
        model.ITEM: source.items.select("itemid"),
        model.TRIGGER: inventory.map_triggers_to_hosts(source, source.hosts).select(
            "triggerid"
        ),
        model.EVENT: audit.union_all(df.select("eventid") for df in event_dfs),
        model.SAMPLE: audit.union_all(
            df.select("itemid", "clock") for df in history_dfs
        ),
    }
    return audit.union_all(
        audit.find_unique_key_violations(node.name, keys, keys.columns)
        for node, keys in keys_by_node_type.items()
    )
