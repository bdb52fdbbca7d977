"""DuckDB reference SQL for the results of the ``events`` streams after all files have arrived."""

from fleetlens.plans.shared_sql import NOW, VIEWS, utc_timestamp_sql

STREAM_EVENTS = f"""
WITH {VIEWS}
SELECT eventid, triggerid, clock, severity, value, {utc_timestamp_sql("clock")} AS timestamp,
       triggerid IN (SELECT triggerid FROM reach) AS linked
FROM trigger_event WHERE clock > {NOW} - 604800
"""

STREAM_TRIGGER_STATE = f"""
WITH {VIEWS}
SELECT triggerid, last(eventid ORDER BY clock, eventid) AS last_eventid, max(clock) AS last_clock,
       last(value ORDER BY clock, eventid) AS last_value,
       count(*) FILTER (value = 1) AS problem_events,
       max(clock) FILTER (value = 1) AS last_problem_clock
FROM trigger_event GROUP BY triggerid
"""

STREAM_ALERT_FEED = f"""
WITH {VIEWS}
SELECT eventid, hostid, host, triggerid, description, clock, severity
FROM trigger_event e
JOIN watch USING (triggerid) JOIN monitored h USING (hostid) JOIN enabled_trigger USING (triggerid)
WHERE e.value = 1 AND clock > {NOW} - 604800 AND h.status = 0
"""
