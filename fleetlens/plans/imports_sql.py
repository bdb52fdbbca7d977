"""DuckDB SQL for the expected results of the ``imports`` jobs on an empty store."""

from fleetlens.plans import loads_sql
from fleetlens.plans.shared_sql import VIEWS

IMPORT_GROUPS = "SELECT groupid, name FROM host_groups WHERE flags = 0"

IMPORT_HOSTS = f"WITH {VIEWS} SELECT hostid, host, name, status FROM real_host"

IMPORT_MEMBERSHIPS = f"""
WITH {VIEWS},
member AS (SELECT DISTINCT groupid, hostid, host FROM host_links JOIN real_host USING (hostid))
SELECT groupid, name, hostid, host FROM host_groups LEFT JOIN member USING (groupid) WHERE flags = 0
"""

IMPORT_INTERFACES = f"""
WITH {VIEWS}
SELECT interfaceid, ip, dns, port, type, main, hostid
FROM host_interfaces JOIN real_host USING (hostid)
"""

IMPORT_HOST_TAG_MAP = f"""
WITH {VIEWS},
tag_value AS (
    SELECT hostid, tag, max(value) AS value FROM host_tags WHERE value IS NOT NULL GROUP BY ALL
)
SELECT hostid, host, name, status, tag, value FROM real_host LEFT JOIN tag_value USING (hostid)
"""

NODE_COUNTS = f"""
SELECT 'Host' AS label, count(*) AS total FROM ({IMPORT_HOSTS})
UNION ALL SELECT 'Grupo', count(*) FROM ({IMPORT_GROUPS})
UNION ALL SELECT 'Interface', count(*) FROM ({IMPORT_INTERFACES})
"""

EDGE_COUNTS = f"""
FROM (
    SELECT 'PERTENCE_A' AS t, count(hostid) AS c FROM ({IMPORT_MEMBERSHIPS})
    UNION ALL SELECT 'TEM', count(*) FROM ({IMPORT_INTERFACES})
)
WHERE c > 0
"""

BULK_IMPORT = f"""
SELECT label AS element, 'node' AS kind, total FROM ({NODE_COUNTS})
UNION ALL SELECT t, 'edge', c FROM ({EDGE_COUNTS})
"""

SYNC_OVER_IMPORTED_HOSTS = f"""
SELECT i.*, status_txt, ip, dns, porta, sync,
       (SELECT count(DISTINCT tag) FROM host_tags t
        WHERE t.hostid = i.hostid AND value IS NOT NULL) AS tag_count
FROM ({IMPORT_HOSTS}) i LEFT JOIN ({loads_sql.LOAD_HOSTS}) s ON s.hostid = i.hostid
"""

# The import and the sync write the same values to shared properties, so order does not matter.
IMPORT_OVER_SYNCED_HOSTS = SYNC_OVER_IMPORTED_HOSTS

IMPORT_OVER_SYNCED_INTERFACES = f"""
WITH imported AS ({IMPORT_INTERFACES})
SELECT * FROM imported
UNION ALL SELECT * FROM ({loads_sql.LOAD_INTERFACES}) ANTI JOIN imported USING (interfaceid)
"""

IMPORT_OVER_SYNCED_MEMBERSHIPS = f"""
WITH {VIEWS}
SELECT DISTINCT hostid, groupid
FROM host_links JOIN real_host USING (hostid) JOIN host_groups USING (groupid)
"""
