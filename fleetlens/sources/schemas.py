"""The declared schemas of the monitoring tables, and the codes used in them."""

from collections.abc import Mapping

from fleetlens.columns import Columns

SOURCE_COLUMNS: Mapping[str, Columns] = {
    "fleet_hosts": dict(
        hostid="bigint", host="string", name="string", status="int", flags="int"
    ),
    "host_interfaces": dict(
        interfaceid="bigint",
        hostid="bigint",
        ip="string",
        dns="string",
        port="string",
        type="int",
        main="int",
    ),
    "host_tags": dict(hostid="bigint", tag="string", value="string"),
    "host_groups": dict(groupid="bigint", name="string", flags="int"),
    "host_links": dict(hostid="bigint", groupid="bigint", templateid="bigint"),
    "host_items": dict(
        itemid="bigint",
        hostid="bigint",
        name="string",
        key_="string",
        value_type="int",
        units="string",
        status="int",
        flags="int",
    ),
    "alert_triggers": dict(
        triggerid="bigint",
        description="string",
        priority="int",
        value="int",
        status="int",
        flags="int",
    ),
    "trigger_functions": dict(triggerid="bigint", itemid="bigint"),
    "alert_events": dict(
        eventid="bigint",
        source="int",
        object="int",
        objectid="bigint",
        clock="bigint",
        value="int",
        severity="int",
    ),
    "alert_problems": dict(
        eventid="bigint",
        source="int",
        objectid="bigint",
        clock="bigint",
        severity="int",
        name="string",
    ),
    "history_float": dict(itemid="bigint", clock="bigint", value="double"),
    "history_uint": dict(itemid="bigint", clock="bigint", value="decimal(20,0)"),
}

# The required tables, plus an optional one that is only used to trace discovered items.
TABLE_COLUMNS: Mapping[str, Columns] = {
    **SOURCE_COLUMNS,
    "item_discovery": dict(itemid="bigint", parent_itemid="bigint"),
}

# `flags` of hosts, groups, items and triggers.
FLAG_PLAIN = 0
FLAG_DISCOVERY_RULE = 1
FLAG_PROTOTYPE = 2
FLAG_DISCOVERED = 4

# `status` of hosts.
ACTIVE = 0
INACTIVE = 1

# `status` of items and triggers.
ENABLED = 0

# `value_type` of the items that have samples: float and unsigned.
NUMERIC_VALUE_TYPES = (0, 3)

# `source` and `object` of the events and problems that a trigger raised.
EVENT_SOURCE_TRIGGER = 0

# `value` of events and triggers.
RECOVERY = 0
PROBLEM = 1

MAX_SEVERITY = 5
