"""DuckDB SQL for the expected results of one ``sync`` cycle on an empty store."""

from fleetlens.plans import loads_sql
from fleetlens.plans.shared_sql import NOW, VIEWS

SYNC_CYCLE = f"""
WITH tag_rows AS ({loads_sql.LOAD_TAGS}),
group_rows AS ({loads_sql.LOAD_GROUPS}),
interface_rows AS ({loads_sql.LOAD_INTERFACES}),
item_rows AS ({loads_sql.LOAD_ITEMS}),
trigger_rows AS ({loads_sql.LOAD_TRIGGERS}),
event_rows AS ({loads_sql.LOAD_EVENTS_AND_PROBLEMS}),
sample_rows AS ({loads_sql.LOAD_LATEST_SAMPLES})
SELECT 'Host' AS element, count(*) AS total FROM ({loads_sql.LOAD_HOSTS})
UNION ALL SELECT 'Tag', count(DISTINCT (chave, valor)) FROM tag_rows
UNION ALL SELECT 'Grupo', count(DISTINCT groupid) FROM group_rows
UNION ALL SELECT 'Interface', count(*) FROM interface_rows
UNION ALL SELECT 'Item', count(*) FROM item_rows
UNION ALL SELECT 'Trigger', count(DISTINCT triggerid) FROM trigger_rows
UNION ALL SELECT 'Evento', count(DISTINCT eventid) FROM event_rows
UNION ALL SELECT 'Metrica', count(*) FROM sample_rows
UNION ALL SELECT 'TEM_TAG', count(*) FROM tag_rows
UNION ALL SELECT 'PERTENCE_A', count(hostid) FROM group_rows
UNION ALL SELECT 'TEM', count(hostid) FROM interface_rows
UNION ALL SELECT 'TEM_ITEM', count(hostid) FROM item_rows
UNION ALL SELECT 'TEM_TRIGGER', count(hostid) FROM trigger_rows
UNION ALL SELECT 'GEROU', count(triggerid) FROM event_rows
UNION ALL SELECT 'TEM_VALOR', count(*) FILTER (linked) FROM sample_rows
"""

SYNC_EVENT_GAPS = f"""
SELECT lag(eventid) OVER (ORDER BY eventid) + 1 AS low, eventid - 1 AS high
FROM alert_events WHERE clock > {NOW} - 604800 QUALIFY low <= high
"""

SYNC_PENDING_EDGES = f"""
WITH {VIEWS},
raised AS (
    SELECT eventid, triggerid FROM trigger_event WHERE clock > {NOW} - 604800
    UNION SELECT eventid, triggerid FROM problem
)
SELECT 'GEROU' AS element, triggerid AS missing_id, count(*) AS edges
FROM raised ANTI JOIN reach USING (triggerid) GROUP BY ALL
UNION ALL
SELECT 'TEM_VALOR', itemid, count(*) FROM ({loads_sql.LOAD_LATEST_SAMPLES})
WHERE NOT linked GROUP BY ALL
"""
