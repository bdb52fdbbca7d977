"""DuckDB reference SQL for the results of the ``samples`` streams after all files have arrived."""

from fleetlens.plans import metrics_sql
from fleetlens.plans.shared_sql import STORED_VALUE, VIEWS

STREAM_HOST_METRICS = (
    f"WITH {VIEWS} SELECT hostid, itemid, clock, tipo, valor FROM metric"
)

STREAM_LATEST_SAMPLES = f"""
WITH {VIEWS}
SELECT itemid, floor(clock / 900)::BIGINT * 900 AS window_start, clock, {STORED_VALUE} AS value,
       origin AS tipo, itemid IN (SELECT itemid FROM enabled_item) AS linked
FROM resolved QUALIFY clock = max(clock) OVER (PARTITION BY itemid, floor(clock / 900))
"""

STREAM_HOURLY_TRENDS = f"SELECT * EXCLUDE (linked) FROM ({metrics_sql.HOURLY_TRENDS})"
