"""DuckDB SQL for the expected results of ``upkeep``."""

from fleetlens.plans import loads_sql, metrics_sql, sync_sql
from fleetlens.plans.shared_sql import VIEWS
from fleetlens.sources.schemas import SOURCE_COLUMNS

_VALID_READING_FILTERS = {
    "history_float": "isfinite(value)",
    "history_uint": "value IS NOT NULL",
}

LAND_SOURCE_SNAPSHOT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_read,
           count(*) FILTER ({_VALID_READING_FILTERS.get(table, "true")}) AS rows_landed,
           rows_read - rows_landed AS rows_quarantined
    FROM {table}
    """ for table in SOURCE_COLUMNS)

SETUP_STORE_AND_AUDIT_KEYS = f"""
WITH {VIEWS},
offered(label, node_key) AS (
    SELECT 'Host', hostid::VARCHAR FROM address
    UNION ALL SELECT 'Grupo', groupid::VARCHAR FROM host_groups
    UNION ALL SELECT 'Interface', interfaceid::VARCHAR FROM host_interfaces
    UNION ALL SELECT 'Item', itemid::VARCHAR FROM host_items
    UNION ALL SELECT 'Trigger', triggerid::VARCHAR FROM reach
    UNION ALL SELECT 'Evento', eventid::VARCHAR FROM alert_events WHERE source = 0 AND object = 0
    UNION ALL SELECT 'Evento', eventid::VARCHAR FROM problem
    UNION ALL SELECT 'Metrica', itemid || '_' || clock FROM raw_history
)
SELECT label, node_key, count(*) AS copies FROM offered GROUP BY ALL HAVING copies > 1
"""

AUDIT_SOURCE_REFERENCES = """
WITH mention(table_name, column_name, missing_id, kind) AS (
    SELECT 'host_interfaces', 'hostid', hostid, 'host' FROM host_interfaces
    UNION ALL SELECT 'host_tags', 'hostid', hostid, 'host' FROM host_tags
    UNION ALL SELECT 'host_links', 'hostid', hostid, 'host' FROM host_links
    UNION ALL SELECT 'host_links', 'templateid', templateid, 'host' FROM host_links
    UNION ALL SELECT 'host_links', 'groupid', groupid, 'group' FROM host_links
    UNION ALL SELECT 'host_items', 'hostid', hostid, 'host' FROM host_items
    UNION ALL SELECT 'trigger_functions', 'itemid', itemid, 'item' FROM trigger_functions
    UNION ALL SELECT 'trigger_functions', 'triggerid', triggerid, 'trigger' FROM trigger_functions
    UNION ALL SELECT 'history_float', 'itemid', itemid, 'item' FROM history_float
    UNION ALL SELECT 'history_uint', 'itemid', itemid, 'item' FROM history_uint
    UNION ALL SELECT 'item_discovery', 'itemid', itemid, 'item' FROM item_discovery
    UNION ALL SELECT 'item_discovery', 'parent_itemid', parent_itemid, 'item' FROM item_discovery
    UNION ALL SELECT 'alert_events', 'objectid', objectid, 'trigger' FROM alert_events
    WHERE source = 0 AND object = 0
    UNION ALL SELECT 'alert_problems', 'objectid', objectid, 'trigger' FROM alert_problems
    WHERE source = 0
),
present(missing_id, kind) AS (
    SELECT hostid, 'host' FROM fleet_hosts
    UNION ALL SELECT groupid, 'group' FROM host_groups
    UNION ALL SELECT itemid, 'item' FROM host_items
    UNION ALL SELECT triggerid, 'trigger' FROM alert_triggers
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM mention ANTI JOIN present USING (missing_id, kind) WHERE missing_id IS NOT NULL GROUP BY ALL
"""

BUILD_GRAPH = f"""
WITH template_rows AS ({loads_sql.LOAD_TEMPLATES}),
trend_rows AS ({metrics_sql.HOURLY_TRENDS}),
metric_rows AS (WITH {VIEWS} FROM metric)
SELECT * FROM ({sync_sql.SYNC_CYCLE})
UNION ALL SELECT 'Template', count(DISTINCT templateid) FROM template_rows
UNION ALL SELECT 'USA', count(hostid) FROM template_rows
UNION ALL SELECT 'Tendencia', count(*) FROM trend_rows
UNION ALL SELECT 'TEM_TREND', count(*) FILTER (linked) FROM trend_rows
UNION ALL SELECT unnest(['MetricaHost', 'TEVE_METRICA', 'REGISTROU']), count(*) FROM metric_rows
"""

METRIC_KEY_VIOLATIONS = f"""
WITH {VIEWS}
SELECT 'MetricaHost' AS label, concat_ws('_', hostid, itemid, clock) AS node_key, count(*) AS copies
FROM reading JOIN metric_item USING (itemid) GROUP BY ALL HAVING copies > 1
"""

EXPORT_GRAPH_FILES = f"""
WITH {VIEWS}
SELECT hostid, host, name, chave, valor FROM monitored LEFT JOIN tag_edge USING (hostid)
"""
