"""DuckDB reference queries for ``extracts``."""

from fleetlens.plans.shared_sql import LATEST_READINGS, NOW, VIEWS
from fleetlens.sources.schemas import SOURCE_COLUMNS

SOURCE_SCAN = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS column_type,
           count(*) AS row_count, count(*) - count("{column}") AS null_count
    FROM {table}
    """
    for table, columns in SOURCE_COLUMNS.items()
    for column, data_type in columns.items()
)

HOST_STATUS_COUNTS = """
SELECT count(*) FILTER (status = 0) AS ativos, count(*) FILTER (status = 1) AS inativos
FROM fleet_hosts WHERE flags = 0
"""

REAL_HOSTS = f"WITH {VIEWS} SELECT * FROM real_host"

MONITORED_HOSTS = f"WITH {VIEWS} SELECT * FROM address"

INTERFACES = """
SELECT interfaceid, hostid, coalesce(ip, '') AS ip, coalesce(dns, '') AS dns,
       coalesce(port, '') AS port, type, main
FROM host_interfaces
"""

REAL_HOST_INTERFACES = (
    f"WITH {VIEWS} FROM host_interfaces SEMI JOIN real_host USING (hostid)"
)

ACTIVE_HOST_TAGS = f"""
WITH {VIEWS}
SELECT hostid, host, tag, value FROM host_tags JOIN real_host USING (hostid) WHERE status = 0
"""

ADDRESSABLE_HOST_TAGS = f"""
WITH {VIEWS}
SELECT hostid, host, tag, value FROM host_tags JOIN real_host USING (hostid)
WHERE status = 0 OR hostid IN (SELECT hostid FROM host_interfaces WHERE ip <> '')
"""

REAL_HOST_TAGS = f"WITH {VIEWS} FROM host_tags SEMI JOIN real_host USING (hostid)"

PLAIN_GROUPS = "SELECT groupid, name FROM host_groups WHERE flags = 0"

GROUP_MEMBERS = """
SELECT groupid, name, coalesce(string_agg(hostid::VARCHAR, ',' ORDER BY hostid), '') AS host_ids,
       count(hostid) AS members
FROM host_groups LEFT JOIN (SELECT DISTINCT groupid, hostid FROM host_links) USING (groupid)
GROUP BY groupid, name
"""

GROUP_MEMBER_PAGES = """
SELECT groupid, hostid >> 16 AS page, string_agg(hostid::VARCHAR, ',' ORDER BY hostid) AS host_ids,
       count(*) AS members
FROM host_groups JOIN (SELECT DISTINCT groupid, hostid FROM host_links) USING (groupid)
GROUP BY groupid, page
"""

REAL_HOST_GROUPS = f"""
WITH {VIEWS}
SELECT hostid, groupid FROM host_links JOIN real_host USING (hostid) WHERE groupid IS NOT NULL
"""

HOST_TEMPLATES = """
SELECT l.hostid, templateid, host AS template_nome
FROM host_links l JOIN fleet_hosts t ON t.hostid = templateid
"""

ENABLED_ITEMS = f"""
WITH {VIEWS}
SELECT itemid, hostid, name, key_, value_type, coalesce(units, '') AS units, status
FROM enabled_item
"""

ITEM_SEARCH = (
    "SELECT itemid, name, key_ FROM host_items WHERE status = 0 AND name ILIKE '%cpu%'"
)

TRIGGER_HOSTS = f"""
WITH {VIEWS}
SELECT triggerid, description, priority, value, status, hostid
FROM enabled_trigger JOIN reach USING (triggerid)
"""

RECENT_EVENTS = f"""
WITH {VIEWS}
SELECT * FROM trigger_event WHERE clock > {NOW} - 604800
ORDER BY clock DESC, eventid DESC LIMIT 2000
"""

ACTIVE_PROBLEMS = f"WITH {VIEWS} SELECT * FROM problem"

RECENT_SAMPLE_COUNT = (
    f"SELECT count(*) AS total FROM history_uint WHERE clock > {NOW} - 86400"
)

LATEST_SAMPLES = f"WITH {VIEWS} {LATEST_READINGS}"

LATEST_FLOAT_SAMPLES = f"SELECT * FROM ({LATEST_SAMPLES}) WHERE tipo = 'float'"

LATEST_UINT_SAMPLES = f"SELECT * FROM ({LATEST_SAMPLES}) WHERE tipo = 'uint'"

_RECENT_SAMPLES = f"""
WITH {VIEWS}
SELECT hostid, host, itemid, i.name, key_, coalesce(units, '') AS units, value_type, value, clock
FROM resolved JOIN enabled_item i USING (itemid) JOIN monitored USING (hostid)
WHERE clock > {NOW} - 86400
"""

CPU_SAMPLES = f"{_RECENT_SAMPLES} AND regexp_matches(lower(i.name), 'cpu|processor')"

MEMORY_SAMPLES = (
    f"{_RECENT_SAMPLES} AND regexp_matches(lower(i.name), 'memory|ram|available')"
)

DISK_SAMPLES = f"{_RECENT_SAMPLES} AND regexp_matches(lower(i.name), 'disk|fs')"
