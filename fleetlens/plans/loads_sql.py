"""DuckDB SQL for the expected results of the ``loads`` jobs on an empty store."""

from fleetlens.plans.shared_sql import LATEST_READINGS, NOW, VIEWS, utc_timestamp_sql

LOAD_HOSTS = f"""
WITH {VIEWS}
SELECT hostid, host, name, status, status_txt, ip, dns, porta, '2026-03-08T20:00:00' AS sync
FROM address
QUALIFY interfaceid = max(interfaceid) OVER (PARTITION BY hostid)
"""

LOAD_TAGS = f"WITH {VIEWS} SELECT * FROM tag_edge"

LOAD_GROUPS = f"""
WITH {VIEWS} SELECT groupid, name, hostid FROM host_groups LEFT JOIN group_edge USING (groupid)
"""

LOAD_INTERFACES = f"""
WITH {VIEWS}
SELECT interfaceid, coalesce(ip, '') AS ip, coalesce(dns, '') AS dns, coalesce(port, '') AS port,
       type, main, h.hostid
FROM host_interfaces i LEFT JOIN monitored h ON h.hostid = i.hostid
"""

LOAD_TEMPLATES = f"""
WITH {VIEWS},
template AS (
    SELECT hostid AS templateid, host AS nome FROM fleet_hosts
    WHERE hostid IN (SELECT templateid FROM host_links)
),
used_by AS (SELECT DISTINCT templateid, hostid FROM host_links JOIN monitored USING (hostid))
SELECT * FROM template LEFT JOIN used_by USING (templateid)
"""

LOAD_ITEMS = f"""
WITH {VIEWS}
SELECT itemid, i.name, key_, value_type, coalesce(units, '') AS units, h.hostid
FROM enabled_item i LEFT JOIN monitored h ON h.hostid = i.hostid
"""

DISCOVERED_ITEM_ENRICHMENT = f"""
WITH {VIEWS},
maker AS (
    SELECT d.itemid, p.flags, min(p.itemid) AS parent, arg_min(p.name, p.itemid) AS name
    FROM item_discovery d JOIN host_items p ON p.itemid = d.parent_itemid GROUP BY ALL
)
SELECT d.itemid, d.hostid, h.host, d.name, p.parent AS prototype_itemid, p.name AS prototype_name,
       r.parent AS rule_itemid, r.name AS rule_name
FROM host_items d
LEFT JOIN maker p ON p.itemid = d.itemid AND p.flags = 2
LEFT JOIN maker r ON r.itemid = p.parent AND r.flags = 1
LEFT JOIN fleet_hosts h ON h.hostid = d.hostid
WHERE d.flags = 4
"""

LOAD_TRIGGERS = f"""
WITH {VIEWS}
SELECT triggerid, description, priority, value, hostid
FROM enabled_trigger LEFT JOIN watch USING (triggerid)
WHERE triggerid IN (SELECT triggerid FROM reach)
"""

_LINKED_TRIGGER = (
    "if(triggerid IN (SELECT triggerid FROM reach), triggerid, NULL) AS triggerid"
)

LOAD_EVENTS = f"""
WITH {VIEWS}
SELECT eventid, clock, severity, value, {utc_timestamp_sql("clock")} AS timestamp, {_LINKED_TRIGGER}
FROM trigger_event WHERE clock > {NOW} - 604800
"""

LOAD_PROBLEMS = f"""
WITH {VIEWS}
SELECT eventid, clock, severity, {utc_timestamp_sql("clock")} AS timestamp, name, true AS ativo,
       {_LINKED_TRIGGER}
FROM problem
"""

LOAD_EVENTS_AND_PROBLEMS = f"""
WITH e AS ({LOAD_EVENTS}), p AS ({LOAD_PROBLEMS}),
edge AS (
    FROM (SELECT eventid, triggerid FROM e UNION SELECT eventid, triggerid FROM p)
    WHERE triggerid IS NOT NULL
),
node AS (
    SELECT eventid, coalesce(p.clock, e.clock) AS clock,
           coalesce(p.severity, e.severity) AS severity, value,
           coalesce(p.timestamp, e.timestamp) AS timestamp, name, ativo
    FROM e FULL JOIN p USING (eventid)
)
SELECT * FROM node LEFT JOIN edge USING (eventid)
"""

LOAD_LATEST_SAMPLES = f"""
WITH {VIEWS}
SELECT itemid || '_' || clock AS id, itemid, clock, value, tipo, {utc_timestamp_sql("clock")} AS timestamp,
       itemid IN (SELECT itemid FROM enabled_item) AS linked
FROM ({LATEST_READINGS})
QUALIFY tipo = max(tipo) OVER (PARTITION BY itemid, clock)
"""

LATEST_ITEM_VALUES = f"""
SELECT id, s.itemid, clock, value, tipo, timestamp, if(linked, name, NULL) AS name,
       if(linked, coalesce(units, ''), NULL) AS units
FROM ({LOAD_LATEST_SAMPLES}) s LEFT JOIN host_items USING (itemid)
"""

TRAVERSE_FIRING_TRIGGERS = f"""
WITH {VIEWS}
SELECT hostid, host, triggerid, description, priority
FROM watch JOIN monitored h USING (hostid) JOIN enabled_trigger USING (triggerid)
WHERE h.status = 0 AND value = 1
"""

TRAVERSE_MAIN_INTERFACES = f"""
WITH {VIEWS}
SELECT hostid, host, interfaceid, coalesce(ip, '') AS ip, coalesce(port, '') AS port
FROM monitored JOIN host_interfaces USING (hostid) WHERE status = 0 AND main = 1
"""
