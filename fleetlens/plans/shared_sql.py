"""Shared DuckDB SQL fragments used to define the expected result of each query.

The SQL reads the source tables as views of the same name. It favors readability, hard-codes the
default parameters, and shares no code with the Spark plans that it validates.
"""

NOW = 1773000000

# Common table expressions for use in a WITH clause. DuckDB skips any that a query does not use.
VIEWS = """
real_host AS (SELECT * FROM fleet_hosts WHERE flags = 0 AND status IN (0, 1)),
main_interface AS (SELECT * FROM host_interfaces WHERE main = 1 AND ip <> ''),
monitored AS (SELECT * FROM real_host WHERE hostid IN (SELECT hostid FROM main_interface)),
address AS (
    SELECT interfaceid, hostid, host, name, status, ip,
           coalesce(dns, '') AS dns, coalesce(port, '') AS porta,
           if(status = 0, 'ativo', 'inativo') AS status_txt
    FROM real_host JOIN main_interface USING (hostid)
),
tag_edge AS (
    SELECT DISTINCT hostid, tag AS chave, coalesce(value, '') AS valor
    FROM host_tags JOIN monitored USING (hostid) WHERE status = 0
),
group_edge AS (
    SELECT DISTINCT hostid, groupid
    FROM host_links JOIN monitored USING (hostid) JOIN host_groups USING (groupid)
),
enabled_item AS (SELECT * FROM host_items WHERE flags = 0 AND status = 0),
enabled_trigger AS (SELECT * FROM alert_triggers WHERE flags = 0 AND status = 0),
reach AS (
    SELECT DISTINCT triggerid, hostid
    FROM enabled_trigger
    JOIN trigger_functions USING (triggerid)
    JOIN host_items USING (itemid)
    JOIN fleet_hosts USING (hostid)
),
watch AS (SELECT * FROM reach WHERE hostid IN (SELECT hostid FROM monitored)),
trigger_event AS (
    SELECT DISTINCT eventid, objectid AS triggerid, clock, value, severity
    FROM alert_events WHERE source = 0 AND object = 0
),
problem AS (
    SELECT eventid, objectid AS triggerid, clock, severity, name
    FROM alert_problems WHERE source = 0
),
raw_history AS (
    SELECT itemid, clock FROM history_float UNION ALL SELECT itemid, clock FROM history_uint
),
reading AS (
    SELECT itemid, clock, value, 'float' AS origin FROM history_float WHERE isfinite(value)
    UNION ALL
    SELECT itemid, clock, value::VARCHAR::DOUBLE, 'uint' FROM history_uint WHERE value IS NOT NULL
),
resolved AS (
    SELECT * FROM reading
    QUALIFY row_number() OVER (PARTITION BY itemid, clock ORDER BY origin DESC, value DESC) = 1
),
metric_item AS (
    SELECT itemid, hostid, host, i.name AS item_name, coalesce(units, '') AS units,
           CASE WHEN regexp_matches(lower(i.name), 'disk|fs') THEN 'disco'
                WHEN regexp_matches(lower(i.name), 'memory|ram|available') THEN 'memoria'
                WHEN regexp_matches(lower(i.name), 'cpu|processor') THEN 'cpu' END AS tipo,
           regexp_matches(lower(i.name), 'available|free') AS measures_free
    FROM enabled_item i JOIN monitored USING (hostid)
    WHERE tipo IS NOT NULL
),
metric AS (SELECT i.*, clock, value AS valor FROM resolved JOIN metric_item i USING (itemid))
"""


def round_half_up_sql(expression: str, scale: int = 2) -> str:
    """Return SQL that casts to a 12-place decimal, then rounds half away from zero."""
    return f"round(({expression})::VARCHAR::DECIMAL(38, 12), {scale})::VARCHAR::DOUBLE"


def utc_timestamp_sql(clock: str) -> str:
    """Return SQL that formats epoch seconds as a UTC timestamp string."""
    return f"strftime(make_timestamp({clock}::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S')"


UTC_DAY = "make_timestamp(clock * 1000000)::DATE"
STORED_VALUE = f"if(origin = 'float', {round_half_up_sql('value', 4)}, value)"
MEAN_THRESHOLD = "CASE tipo WHEN 'cpu' THEN 70 WHEN 'memoria' THEN 80 ELSE 85 END"

LATEST_READINGS = f"""
SELECT itemid, clock, {STORED_VALUE} AS value, origin AS tipo
FROM reading WHERE clock > {NOW} - 600
QUALIFY row_number() OVER (PARTITION BY itemid, origin ORDER BY clock DESC, reading.value DESC) = 1
"""
