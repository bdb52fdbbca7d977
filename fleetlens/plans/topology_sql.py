"""DuckDB SQL for the expected results of ``topology``."""

from fleetlens.plans.shared_sql import VIEWS

_NEIGHBOURS = """
neighbour AS (
    SELECT DISTINCT a.hostid, b.hostid AS other FROM watch a JOIN watch b USING (triggerid)
)
"""

TEMPLATE_INHERITANCE = f"""
WITH RECURSIVE {VIEWS},
link AS (
    SELECT DISTINCT hostid, templateid FROM host_links
    WHERE templateid IN (SELECT hostid FROM fleet_hosts)
),
walk(hostid, templateid, depth) USING KEY (hostid, templateid) AS (
    SELECT hostid, hostid, 0 FROM real_host
    UNION ALL
    SELECT DISTINCT w.hostid, l.templateid, w.depth + 1
    FROM walk w JOIN link l ON l.hostid = w.templateid
    ANTI JOIN recurring.walk seen ON seen.hostid = w.hostid AND seen.templateid = l.templateid
)
SELECT w.hostid, templateid, host AS nome, depth
FROM walk w JOIN fleet_hosts t ON t.hostid = templateid WHERE depth > 0
"""

LINKED_HOST_CLUSTERS = f"""
WITH RECURSIVE {VIEWS}, {_NEIGHBOURS},
labelled(hostid, cluster_id) USING KEY (hostid) AS (
    SELECT hostid, hostid FROM monitored
    UNION ALL
    SELECT other, min(l.cluster_id)
    FROM labelled l JOIN neighbour USING (hostid)
    JOIN recurring.labelled seen ON seen.hostid = other AND seen.cluster_id > l.cluster_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
"""

PROBLEM_BLAST_RADIUS = f"""
WITH RECURSIVE {VIEWS}, {_NEIGHBOURS},
reached(hostid, hops, origin_hostid) USING KEY (hostid) AS (
    SELECT DISTINCT hostid, 0, hostid FROM watch JOIN problem USING (triggerid) WHERE severity = 5
    UNION ALL
    SELECT other, min(r.hops) + 1, min(r.origin_hostid)
    FROM reached r JOIN neighbour USING (hostid)
    ANTI JOIN recurring.reached seen ON seen.hostid = other
    GROUP BY other
)
SELECT * FROM reached
"""
