"""DuckDB SQL for the expected results of the ``metrics`` jobs on an empty store."""

from fleetlens.plans.shared_sql import NOW, UTC_DAY, VIEWS, utc_timestamp_sql

COLLECT_HOST_METRICS = f"""
WITH {VIEWS}
SELECT hostid, itemid, clock, tipo, valor, units, {utc_timestamp_sql("clock")} AS timestamp, host, item_name
FROM metric WHERE clock > {NOW} - 86400
"""

LOAD_HOST_METRICS = (
    f"WITH {VIEWS} SELECT tipo, count(*) AS samples FROM metric GROUP BY tipo"
)

MERGE_HOST_METRIC_RUNS = f"""
WITH {VIEWS}, run(due) AS (VALUES ({NOW} - 216000), ({NOW} - 43200), ({NOW}))
SELECT hostid, {UTC_DAY} AS day, tipo, count(*) AS samples, min(clock) AS first_clock,
       max(clock) AS last_clock, avg(valor) AS mean_value
FROM metric SEMI JOIN run ON clock > due - 86400 AND clock <= due
GROUP BY ALL
"""

METRIC_RETENTION = f"""
WITH {VIEWS}
SELECT {UTC_DAY} AS day, tipo, count(*) FILTER (clock >= {NOW} - 2592000) AS kept,
       count(*) FILTER (clock < {NOW} - 2592000) AS removed
FROM metric GROUP BY ALL
"""

HOURLY_TRENDS = f"""
WITH {VIEWS}
SELECT itemid, floor(clock / 3600)::BIGINT * 3600 AS clock, count(*) AS num,
       min(value) AS value_min, avg(value) AS value_avg, max(value) AS value_max,
       itemid IN (SELECT itemid FROM enabled_item) AS linked
FROM resolved GROUP BY 1, 2
"""

DIAGNOSE_MISSING_METRICS = f"""
WITH {VIEWS},
received AS (SELECT itemid, count(*) AS n FROM raw_history WHERE clock > {NOW} - 86400 GROUP BY 1),
owned AS (
    SELECT hostid,
           CASE WHEN regexp_matches(lower(name), 'disk|fs') THEN 'disco'
                WHEN regexp_matches(lower(name), 'memory|ram|available') THEN 'memoria'
                WHEN regexp_matches(lower(name), 'cpu|processor') THEN 'cpu' END AS tipo,
           count(*) AS all_items, count(*) FILTER (flags = 0 AND status = 0) AS enabled,
           sum(n) FILTER (flags = 0 AND status = 0) AS n
    FROM host_items LEFT JOIN received USING (itemid) GROUP BY ALL
),
collected AS (
    SELECT hostid, tipo, count(*) AS kept FROM metric WHERE clock > {NOW} - 86400 GROUP BY ALL
)
SELECT hostid, tipo, host, coalesce(all_items, 0) AS item_count,
       coalesce(enabled, 0) AS enabled_items, coalesce(n, 0)::BIGINT AS source_rows,
       coalesce(kept, 0) AS samples,
       CASE WHEN hostid NOT IN (SELECT hostid FROM monitored) THEN 'no_address'
            WHEN item_count = 0 THEN 'no_item'
            WHEN enabled_items = 0 THEN 'no_enabled_item'
            WHEN samples = 0 THEN 'no_usable_data' ELSE 'ok' END AS finding
FROM (SELECT hostid, host, unnest(['cpu', 'memoria', 'disco']) AS tipo FROM real_host)
LEFT JOIN owned USING (hostid, tipo) LEFT JOIN collected USING (hostid, tipo)
"""
