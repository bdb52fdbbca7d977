"""DuckDB reference queries for ``alerts``."""

from fleetlens.plans.shared_sql import NOW, VIEWS

_TRIGGER_WINDOW = "(PARTITION BY triggerid ORDER BY clock, eventid)"

HOST_STATUS_BOARD = f"""
WITH {VIEWS},
host_problem AS (SELECT * FROM watch JOIN problem USING (triggerid)),
worst AS (
    SELECT DISTINCT ON (hostid) * FROM host_problem
    ORDER BY hostid, severity DESC, clock DESC, eventid DESC
)
SELECT h.hostid, host,
       (SELECT count(*) FROM watch w WHERE w.hostid = h.hostid) AS trigger_count,
       (SELECT count(*) FROM host_problem p WHERE p.hostid = h.hostid) AS problem_count,
       eventid AS worst_eventid, severity AS worst_severity, worst.name AS worst_name,
       (SELECT {NOW} - min(clock) FROM host_problem p WHERE p.hostid = h.hostid) AS oldest_age_s
FROM monitored h LEFT JOIN worst ON worst.hostid = h.hostid
"""

GROUP_PROBLEM_ROLLUP = f"""
WITH {VIEWS},
host_problem AS (SELECT hostid, eventid, severity FROM watch JOIN problem USING (triggerid))
SELECT groupid, name, count(DISTINCT hostid) AS hosts,
       count(DISTINCT hostid) FILTER (eventid IS NOT NULL) AS hosts_with_problems,
       count(DISTINCT eventid) AS problems, max(severity) AS worst_severity
FROM host_groups LEFT JOIN group_edge USING (groupid) LEFT JOIN host_problem USING (hostid)
GROUP BY groupid, name
"""

INCIDENT_DURATIONS = f"""
WITH {VIEWS},
marked AS (
    SELECT *, value = 1 AND lag(value, 1, 0) OVER {_TRIGGER_WINDOW} = 0 AS opens
    FROM trigger_event WHERE value IN (0, 1)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER {_TRIGGER_WINDOW} AS incident FROM marked)
SELECT min(eventid) FILTER (opens) AS eventid, triggerid, min(clock) AS start_clock,
       min(clock) FILTER (value = 0) AS end_clock, end_clock - start_clock AS duration_s,
       min(severity) FILTER (opens) AS severity, count(*) FILTER (value = 1) AS problem_events
FROM numbered WHERE incident > 0 GROUP BY triggerid, incident
"""

HOST_AVAILABILITY = f"""
WITH {VIEWS},
spell AS (
    SELECT triggerid, value, greatest(clock, {NOW} - 604800) AS begins,
           least(lead(clock, 1, {NOW}) OVER {_TRIGGER_WINDOW}, {NOW}) AS ends
    FROM trigger_event
),
firing AS (
    SELECT hostid, begins, ends,
           max(ends) OVER (PARTITION BY hostid ORDER BY begins, ends
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM spell JOIN watch USING (triggerid) WHERE value = 1 AND begins < ends
)
SELECT hostid, sum(greatest(ends - greatest(begins, covered), 0))::BIGINT AS problem_seconds,
       100 * (604800 - problem_seconds) / 604800 AS availability_percent
FROM monitored LEFT JOIN firing USING (hostid) GROUP BY hostid
"""

FLAPPING_TRIGGERS = f"""
WITH {VIEWS},
change AS (SELECT * FROM trigger_event QUALIFY value <> lag(value) OVER {_TRIGGER_WINDOW}),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY triggerid ORDER BY clock RANGE 3599 PRECEDING) AS hourly
    FROM change
)
SELECT triggerid, count(*) AS changes, max(hourly) AS peak_changes,
       first(clock ORDER BY hourly DESC, clock) AS peak_clock
FROM counted GROUP BY triggerid HAVING peak_changes >= 10
"""

ALERT_STORMS = f"""
WITH {VIEWS},
paused AS (
    SELECT *, clock - lag(clock) OVER (PARTITION BY hostid ORDER BY clock) > 300 AS opens
    FROM trigger_event JOIN watch USING (triggerid) WHERE value = 1
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hostid ORDER BY clock) AS burst FROM paused
)
SELECT hostid, min(clock) AS start_clock, max(clock) AS end_clock, count(*) AS event_count,
       count(DISTINCT triggerid) AS trigger_count, max(severity) AS worst_severity
FROM numbered GROUP BY hostid, burst HAVING trigger_count >= 3
"""

ALERT_ROOT_CAUSES = f"""
WITH {VIEWS},
suspect AS (
    SELECT hostid, start_clock, end_clock, triggerid, min(clock) AS first_clock,
           max(severity) AS severity
    FROM ({ALERT_STORMS}) JOIN watch USING (hostid) JOIN trigger_event USING (triggerid)
    WHERE value = 1 AND clock BETWEEN start_clock AND end_clock GROUP BY ALL
),
shifted AS (
    SELECT triggerid, first_clock,
           abs(arg_max(value, clock) - avg(value)) / nullif(stddev_samp(value), 0) AS shift
    FROM (SELECT DISTINCT triggerid, first_clock FROM suspect)
    JOIN (SELECT DISTINCT * FROM trigger_functions) USING (triggerid)
    JOIN resolved USING (itemid) WHERE clock <= first_clock GROUP BY triggerid, first_clock, itemid
),
signs AS (
    SELECT *, first_clock - start_clock AS delay_s,
           (SELECT coalesce(max(shift), 0) FROM shifted m
            WHERE m.triggerid = s.triggerid AND m.first_clock = s.first_clock) AS metric_shift,
           (SELECT count(*) FROM watch w WHERE w.triggerid = s.triggerid) AS hosts_watched,
           EXISTS (FROM problem p
                   WHERE p.triggerid = s.triggerid AND p.clock <= end_clock) AS still_listed
    FROM suspect s
),
scored AS (
    SELECT hostid, start_clock, triggerid,
           round(0.40 * (1 - delay_s / (end_clock - start_clock + 1))
                 + 0.25 * metric_shift / (metric_shift + 2)
                 + 0.15 * (1 - 1 / hosts_watched)
                 + 0.10 * greatest(least(severity / 5, 1), 0)
                 + 0.10 * still_listed::INT, 9) AS score,
           delay_s, metric_shift, hosts_watched, severity, still_listed
    FROM signs
)
SELECT *, (row_number() OVER storm)::INT AS place
FROM scored WINDOW storm AS (PARTITION BY hostid, start_clock ORDER BY score DESC, triggerid)
"""

EVENT_METRIC_CONTEXT = f"""
WITH {VIEWS},
asked AS (
    SELECT DISTINCT eventid, itemid, triggerid, clock AS event_clock
    FROM trigger_event JOIN trigger_functions USING (triggerid) WHERE value = 1
)
SELECT a.*, if(clock > event_clock - 3600, clock, NULL) AS sample_clock,
       if(clock > event_clock - 3600, value, NULL) AS sample_value
FROM asked a ASOF LEFT JOIN resolved s ON a.itemid = s.itemid AND event_clock >= clock
"""

RECOVERED_PROBLEMS = f"""
WITH {VIEWS}
SELECT p.eventid, p.triggerid, p.clock, r.eventid AS recovery_eventid, r.clock AS recovery_clock
FROM problem p JOIN trigger_event r
  ON r.triggerid = p.triggerid AND r.value = 0 AND (r.clock, r.eventid) > (p.clock, p.eventid)
QUALIFY row_number() OVER (PARTITION BY p.eventid ORDER BY r.clock, r.eventid) = 1
"""

LATE_EVENT_AUDIT = f"""
WITH {VIEWS}
SELECT *, cursor_clock - clock AS late_seconds
FROM (
    SELECT eventid, triggerid, clock,
           max(clock) OVER (ORDER BY eventid
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_clock
    FROM trigger_event
)
WHERE late_seconds >= 600
"""
