"""Arithmetic on ``clock`` timestamps (epoch seconds), independent of the session time zone."""

import calendar
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A column name, a SQL expression, or a literal in epoch seconds.
Clock = str | int

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# 2026-03-08T20:00:00 UTC. A fixed default for `now` keeps queries reproducible. The CLI passes the
# current time instead.
DEFAULT_NOW = 1773000000

UNIT_SECONDS = {"minutes": MINUTE, "hours": HOUR, "days": DAY, "weeks": WEEK}
UNIT_MONTHS = {"months": 1, "years": 12}


def floor_to(clock: Clock, interval: int) -> Column:
    """Round ``clock`` down to a multiple of ``interval``."""
    return expr(f"({clock}) - pmod({clock}, {interval})")


def ceil_to(clock: Clock, interval: int) -> Column:
    """Round ``clock`` up to a multiple of ``interval``."""
    return expr(f"({clock}) + pmod(-({clock}), {interval})")


def to_utc_date(clock: Clock) -> Column:
    """Convert ``clock`` to a UTC date."""
    return expr(f"date_from_unix_date(CAST(floor(({clock}) / {DAY}) AS INT))")


def format_utc_timestamp(clock: Clock) -> Column:
    """``clock`` as UTC text like ``2026-03-08T20:00:00``.

    ``date_format`` would go through the session's zone and shift the hour that daylight saving
    skips, so the text is made from a zoneless timestamp.
    """
    timestamp_sql = (
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 SECOND * ({clock})"
    )
    return expr(f"replace(CAST({timestamp_sql} AS STRING), ' ', 'T')")


def format_utc_date(clock: int) -> str:
    """Format a scalar epoch timestamp as a UTC date, such as ``2026-03-08``."""
    return datetime.fromtimestamp(clock, UTC).date().isoformat()


def lookback_seconds(now: int, amount: int, unit: str) -> int:
    """Convert a lookback window ending at ``now`` to seconds, using calendar months and years."""
    if unit in UNIT_SECONDS:
        return amount * UNIT_SECONDS[unit]
    if unit not in UNIT_MONTHS:
        raise ValueError(
            f"unknown unit {unit!r}; use one of {[*UNIT_SECONDS, *UNIT_MONTHS]}"
        )
    end = datetime.fromtimestamp(now, UTC)
    year, month = divmod(end.year * 12 + end.month - 1 - amount * UNIT_MONTHS[unit], 12)
    day = min(end.day, calendar.monthrange(year, month + 1)[1])
    return now - int(end.replace(year=year, month=month + 1, day=day).timestamp())
