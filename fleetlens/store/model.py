"""The property graph schema: one table per node label and per edge type."""

from dataclasses import dataclass, field, replace

from pyspark.sql.functions import expr

from fleetlens.columns import Columns
from fleetlens.functions.clock import to_utc_date, format_utc_timestamp
from fleetlens.store.revisions import REVISION_COLUMNS
from fleetlens.store.tables import Partitioning, Table


@dataclass(frozen=True, eq=False)
class NodeType(Table):
    """A node table. ``label`` is the node label in a graph database.

    The largest tables store updates in a ``corrections`` table and rows that are still changing
    in an ``open`` table; see ``layers``.
    """

    label: str = field(kw_only=True)
    corrections: Table | None = field(default=None, kw_only=True)
    open: Table | None = field(default=None, kw_only=True)


@dataclass(frozen=True, eq=False)
class EdgeType(Table):
    """An edge table. Each row is a unique pair of source and target keys.

    ``label`` is the relationship type in a graph database. ``shared`` means multiple sources may
    link to the same target. Edges that the source system delivers only once are held in the
    ``pending`` table if their target node is stored before their source node.
    """

    label: str = field(kw_only=True)
    source: NodeType = field(kw_only=True)
    target: NodeType = field(kw_only=True)
    shared: bool = field(kw_only=True)
    pending: Table | None = field(default=None, kw_only=True)


def partition_by_day(clock_col: str) -> Partitioning:
    """Return a partitioning by the UTC date of ``clock_col``."""
    return Partitioning("day", "date", lambda: to_utc_date(clock_col))


# A problem record can change its event's date, so events are partitioned by ID range. IDs increase
# over time, so new events fall into few partitions; the modulus caps the partition count.
EVENT_BLOCK_PARTITIONING = Partitioning(
    "block", "int", lambda: expr("CAST(pmod(shiftright(eventid, 24), 4096) AS INT)")
)

DERIVED_TIMESTAMP = dict(timestamp=lambda: format_utc_timestamp("clock"))


def _node(
    name: str,
    key_cols: Columns,
    properties: Columns,
    label: str = "",
    corrections: bool = False,
    with_open: bool = False,
    **layout,
) -> NodeType:
    columns, layers = {**key_cols, **properties}, {}
    if corrections:
        correction_cols = columns | REVISION_COLUMNS
        layers["corrections"] = Table(
            f"{name}_corrections", correction_cols, tuple(key_cols), **layout
        )
    if with_open:
        layers["open"] = Table(
            f"{name}_open", columns, tuple(key_cols), **layout, bucket_by="itemid"
        )
    return NodeType(
        name, columns, tuple(key_cols), label=label or name, **layers, **layout
    )


def _edge(
    name: str, source: NodeType, target: NodeType, shared: bool = False, label: str = ""
) -> EdgeType:
    columns = {
        column: node.columns[column] for node in (source, target) for column in node.key
    }
    edge_kwargs = dict(source=source, target=target, shared=shared, label=label or name)
    return EdgeType(name, columns, tuple(columns), target.partitioning, **edge_kwargs)


def _with_pending_table(edge: EdgeType) -> EdgeType:
    layout = edge.columns, edge.key, edge.partitioning, edge.source.key
    return replace(edge, pending=Table(f"{edge.name}_pending", *layout))


HOST = _node(
    "Host",
    dict(hostid="bigint"),
    dict(
        host="string",
        name="string",
        status="int",
        status_txt="string",
        ip="string",
        dns="string",
        porta="string",
        sync="string",
        tags="map<string,string>",
    ),
    bucket_by="hostid",
)
TAG = _node("Tag", dict(chave="string", valor="string"), {})
GROUP = _node("Grupo", dict(groupid="bigint"), dict(name="string"))
INTERFACE = _node(
    "Interface",
    dict(interfaceid="bigint"),
    dict(ip="string", dns="string", port="string", type="int", main="int"),
)
TEMPLATE = _node("Template", dict(templateid="bigint"), dict(nome="string"))
# Origin of a discovered item. These columns are null for all other items.
ITEM_ORIGIN_COLUMNS = dict(
    owner_hostid="bigint",
    owner_host="string",
    prototype_itemid="bigint",
    prototype_name="string",
    rule_itemid="bigint",
    rule_name="string",
)
ITEM = _node(
    "Item",
    dict(itemid="bigint"),
    dict(
        name="string",
        key_="string",
        value_type="int",
        units="string",
        last_snapshot="int",
        **ITEM_ORIGIN_COLUMNS,
    ),
    bucket_by="itemid",
)
TRIGGER = _node(
    "Trigger",
    dict(triggerid="bigint"),
    dict(description="string", priority="int", value="int"),
    bucket_by="triggerid",
)
EVENT = _node(
    "Evento",
    dict(eventid="bigint"),
    dict(
        objectid="bigint",
        clock="bigint",
        severity="int",
        value="int",
        timestamp="string",
        name="string",
        ativo="boolean",
        first_cycle="int",
    ),
    partitioning=EVENT_BLOCK_PARTITIONING,
    order=("eventid",),
    bucket_by="eventid",
)
# A sample's `id` is `<itemid>_<clock>`. The merge key uses the two numbers, which compare faster.
SAMPLE = _node(
    "Metrica",
    dict(itemid="bigint", clock="bigint"),
    dict(
        id="string",
        value="double",
        tipo="string",
        timestamp="string",
        first_cycle="int",
    ),
    partitioning=partition_by_day("clock"),
)
# The latest sample per item and window. Unlike a synced sample, it can be superseded by a newer
# one, so the two are stored in separate tables.
WINDOW_SAMPLE = _node(
    "MetricaJanela",
    dict(itemid="bigint", window_start="bigint"),
    dict(clock="bigint", value="double", tipo="string", timestamp="string"),
    label="Metrica",
    partitioning=partition_by_day("window_start"),
    order=("itemid", "window_start"),
    derived=DERIVED_TIMESTAMP,
    corrections=True,
    with_open=True,
)
HOST_METRIC = _node(
    "MetricaHost",
    dict(hostid="bigint", itemid="bigint", clock="bigint"),
    dict(
        tipo="string",
        valor="double",
        units="string",
        timestamp="string",
        host="string",
        item_name="string",
        unsigned="boolean",
    ),
    label="Metrica",
    partitioning=partition_by_day("clock"),
    order=("tipo", "hostid", "itemid", "clock"),
    derived=DERIVED_TIMESTAMP,
    corrections=True,
)
TREND = _node(
    "Tendencia",
    dict(itemid="bigint", clock="bigint"),
    dict(num="bigint", value_min="double", value_avg="double", value_max="double"),
    partitioning=partition_by_day("clock"),
    order=("itemid", "clock"),
    corrections=True,
)

HOST_TAG = _edge("TEM_TAG", HOST, TAG, shared=True)
HOST_GROUP = _edge("PERTENCE_A", HOST, GROUP, shared=True)
HOST_INTERFACE = _edge("TEM", HOST, INTERFACE)
HOST_TEMPLATE = _edge("USA", HOST, TEMPLATE, shared=True)
HOST_ITEM = _edge("TEM_ITEM", HOST, ITEM)
HOST_TRIGGER = _edge("TEM_TRIGGER", HOST, TRIGGER, shared=True)
TRIGGER_EVENT = _with_pending_table(_edge("GEROU", TRIGGER, EVENT))
ITEM_SAMPLE = _with_pending_table(_edge("TEM_VALOR", ITEM, SAMPLE))
ITEM_WINDOW_SAMPLE = _with_pending_table(
    _edge("TEM_VALOR_JANELA", ITEM, WINDOW_SAMPLE, label="TEM_VALOR")
)
HOST_MEASURED = _edge("TEVE_METRICA", HOST, HOST_METRIC)
ITEM_MEASURED = _edge("REGISTROU", ITEM, HOST_METRIC)
ITEM_TREND = _edge("TEM_TREND", ITEM, TREND)

NODE_TYPES = (
    HOST,
    TAG,
    GROUP,
    INTERFACE,
    TEMPLATE,
    ITEM,
    TRIGGER,
    EVENT,
    SAMPLE,
    WINDOW_SAMPLE,
    HOST_METRIC,
    TREND,
)
EDGE_TYPES = (
    HOST_TAG,
    HOST_GROUP,
    HOST_INTERFACE,
    HOST_TEMPLATE,
    HOST_ITEM,
    HOST_TRIGGER,
    TRIGGER_EVENT,
    ITEM_SAMPLE,
    ITEM_WINDOW_SAMPLE,
    HOST_MEASURED,
    ITEM_MEASURED,
    ITEM_TREND,
)
