"""Transform raw history into samples, and samples into the host metrics used by reports.

A *reading* is a history row with a valid value: ``itemid``, ``clock``, ``value`` and an ``unsigned``
flag. Readings can be duplicated or conflict. A *sample* is the deduplicated reading for an item and
clock, so an item has at most one sample per second, however often it reports. Windows and joins
by item rely on that bound.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    struct,
    when,
)

from fleetlens.functions.clock import HOUR, floor_to, to_utc_date, format_utc_timestamp
from fleetlens.functions.kinds import KIND_KEYWORDS, Keywords, metric_kind
from fleetlens.functions.numbers import is_finite
from fleetlens.operators import inventory
from fleetlens.operators.joins import fits_broadcast, prefilter_by_keys
from fleetlens.sources import Source
from fleetlens.sources.schemas import NUMERIC_VALUE_TYPES

FLOAT_DECIMAL_PLACES = 4


def after(rows: DataFrame, clock: int) -> DataFrame:
    """Filter to rows newer than ``clock``, pruning earlier ``day`` partitions of stored tables."""
    if "day" in rows.columns:
        rows = rows.filter(col("day") >= to_utc_date(clock))
    return rows.filter(f"clock > {clock}")


def get_float_readings(source: Source) -> DataFrame:
    """Return the float history rows with finite values."""
    finite_rows = source.history_float.filter(is_finite(col("value")))
    return finite_rows.selectExpr("itemid", "clock", "value", "false AS unsigned")


def get_unsigned_readings(source: Source) -> DataFrame:
    """Return the unsigned history rows with non-null values, cast to the nearest double."""
    return source.history_uint.filter("value IS NOT NULL").selectExpr(
        "itemid", "clock", "CAST(value AS DOUBLE) AS value", "true AS unsigned"
    )


def get_readings(source: Source) -> DataFrame:
    """Return the union of valid rows from both history tables."""
    return get_float_readings(source).unionByName(get_unsigned_readings(source))


def deduplicate_readings(rows: DataFrame) -> DataFrame:
    """Keep one sample per item and clock, preferring unsigned readings, then the highest value.

    The rule is order-independent and idempotent, so samples can be deduplicated again with later
    readings. Two scalar ``max`` calls keep this a hash aggregate, which partially aggregates a
    high-volume item before the shuffle.
    """
    return rows.groupBy("itemid", "clock").agg(*_build_dedup_aggregates())


def deduplicate_readings_by_day(rows: DataFrame) -> DataFrame:
    """Like ``deduplicate_readings``, but also cluster the samples by day in the same shuffle."""
    return (
        group_with_range_partitioning(rows, "clock")
        .agg(*_build_dedup_aggregates())
        .drop("day")
    )


def get_changed_samples(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate readings and drop samples identical to an ``existing`` one, in a single shuffle.

    ``is_new`` flags samples whose item and clock are not in ``existing``.
    """
    existing_exprs = "value AS was", "unsigned AS was_unsigned", "true AS was_known"
    existing = existing.selectExpr("itemid", "clock", *existing_exprs)
    return (
        rows.unionByName(existing, allowMissingColumns=True)
        .groupBy("itemid", "clock")
        .agg(
            *_build_dedup_aggregates(),
            *(F.max(column).alias(column) for column in ("was", "was_unsigned")),
            F.max("was_known").isNull().alias("is_new"),
        )
        .filter(
            "NOT (value <=> was AND unsigned <=> was_unsigned) AND value IS NOT NULL"
        )
        .drop("was", "was_unsigned")
    )


def _build_dedup_aggregates() -> list[Column]:
    max_unsigned_expr = "max(if(unsigned, value, NULL))"
    return [
        expr(f"coalesce({max_unsigned_expr}, max(value)) AS value"),
        expr(f"{max_unsigned_expr} IS NOT NULL AS unsigned"),
    ]


def get_latest_per_item(rows: DataFrame, *within: Column | str) -> DataFrame:
    """Return the latest sample per item and any ``within`` columns, directly from readings."""
    latest = F.max(struct("clock", "unsigned", "value")).alias("best")
    return rows.groupBy("itemid", *within).agg(latest).select("itemid", "best.*")


def group_with_range_partitioning(rows: DataFrame, time_col: str) -> GroupedData:
    """Group by item and ``time_col`` in a single shuffle that also clusters rows by ``day``.

    The results can be written to a day-partitioned table without another shuffle. Range partitioning
    costs an extra scan, but balances partitions by splitting a high-volume item across time ranges.
    """
    keys = ["day", "itemid", time_col]
    return (
        rows.withColumn("day", to_utc_date(time_col))
        .repartitionByRange(*keys)
        .groupBy(keys)
    )


def to_stored_columns(is_unsigned: Column, value: Column) -> tuple[Column, Column]:
    """Return a sample's stored ``value`` and ``tipo`` columns, rounding floats to four decimals."""
    return (
        when(is_unsigned, value)
        .otherwise(F.round(value, FLOAT_DECIMAL_PLACES))
        .alias("value"),
        when(is_unsigned, "uint").otherwise("float").alias("tipo"),
    )


def to_sample_nodes(samples: DataFrame) -> DataFrame:
    """Convert samples to graph nodes, adding an ``id`` and rounding floats to four decimals."""
    return samples.select(
        concat_ws("_", "itemid", "clock").alias("id"),
        "itemid",
        "clock",
        *to_stored_columns(col("unsigned"), col("value")),
        format_utc_timestamp("clock").alias("timestamp"),
    )


def classify_items(
    source: Source,
    kinds: Sequence[str] | None = None,
    percent_only: bool = False,
    keywords: Keywords = KIND_KEYWORDS,
) -> DataFrame:
    """Return enabled items whose name matches one of ``kinds``, with that kind as ``tipo``."""
    items = (
        inventory.enabled_items(source)
        .withColumn("tipo", metric_kind("name", keywords))
        .withColumnRenamed("name", "item_name")
        .filter(col("tipo").isin(*(kinds or keywords)))
    )
    return items.filter("units = '%'") if percent_only else items


def join_monitored_hosts(source: Source, items: DataFrame) -> DataFrame:
    """Inner join ``items`` to monitored hosts, adding the ``host`` name."""
    return items.join(
        inventory.get_monitored_hosts(source).selectExpr("hostid", "host"), "hostid"
    )


def prepare_items_for_join(source: Source, items: DataFrame) -> DataFrame:
    """Join ``items`` to monitored hosts and, if small enough, broadcast them for the sample join."""
    host_items = join_monitored_hosts(source, items)
    # Spark estimates a join's size as the product of its inputs, so even a tiny result looks huge.
    return (
        broadcast(host_items)
        if fits_broadcast(source.items, source.hosts)
        else host_items
    )


def as_host_metrics(samples: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join samples to ``items``, renaming ``value`` to ``valor``."""
    return samples.withColumnRenamed("value", "valor").join(items, "itemid")


def get_host_metrics(
    source: Source,
    kinds: Sequence[str] | None = None,
    percent_only: bool = False,
    host: str | None = None,
    value_threshold: float | None = None,
    keywords: Keywords = KIND_KEYWORDS,
) -> DataFrame:
    """Return CPU, memory and disk samples of monitored hosts, optionally filtered by ``host`` name.

    A ``clock`` filter on the result is pushed down to the history scans, but a value filter cannot
    be. Pass ``value_threshold`` when only greater values matter, so that others may be dropped early.
    """
    items = classify_items(source, kinds, percent_only, keywords)
    if host is not None:
        items = items.join(
            source.hosts.filter(col("host") == host), "hostid", "left_semi"
        )
    readings = prefilter_by_keys(get_readings(source), items, "itemid")
    if value_threshold is not None:
        # Keep low unsigned readings, since deduplication prefers them over higher floats.
        readings = readings.filter(col("unsigned") | (col("value") > value_threshold))
    return as_host_metrics(
        deduplicate_readings(readings), prepare_items_for_join(source, items)
    )


def compute_hourly_trends(samples: DataFrame) -> DataFrame:
    """Compute count, min, mean and max per item and hour; ``clock`` is the start of the hour."""
    return _aggregate_hourly(
        samples.groupBy("itemid", floor_to("clock", HOUR).alias("hour"))
    )


def compute_hourly_trends_by_day(samples: DataFrame) -> DataFrame:
    """Like ``compute_hourly_trends``, but also cluster the trends by day in the same shuffle."""
    hourly_groups = group_with_range_partitioning(
        samples.withColumn("hour", floor_to("clock", HOUR)), "hour"
    )
    return _aggregate_hourly(hourly_groups).drop("day")


def compute_trends_from_readings(rows: DataFrame) -> DataFrame:
    """Deduplicate readings and compute their hourly trends in a single shuffle.

    As with ``group_with_range_partitioning``, this costs an extra scan, splits a high-volume item by
    hour and leaves the trends clustered by day.
    """
    keys = ["day", "itemid", "hour"]
    keyed_readings = rows.withColumns(
        {"day": to_utc_date("clock"), "hour": floor_to("clock", HOUR)}
    )
    deduplicated = (
        keyed_readings.repartitionByRange(*keys)
        .groupBy(*keys, "clock")
        .agg(*_build_dedup_aggregates())
    )
    return _aggregate_hourly(deduplicated.groupBy(keys)).drop("day")


def _aggregate_hourly(hourly_groups: GroupedData) -> DataFrame:
    trends = hourly_groups.agg(
        count("*").alias("num"),
        F.min("value").alias("value_min"),
        avg("value").alias("value_avg"),
        F.max("value").alias("value_max"),
    )
    return trends.withColumnRenamed("hour", "clock")


def find_silent_items(source: Source, now: int, lookback: int) -> DataFrame:
    """Return enabled numeric items of active hosts with no valid reading in the lookback window."""
    last_seen = (
        get_readings(source).groupBy("itemid").agg(F.max("clock").alias("last_clock"))
    )
    return (
        inventory.enabled_items(source)
        .filter(col("value_type").isin(*NUMERIC_VALUE_TYPES))
        .join(inventory.get_active_hosts(source).select("hostid", "host"), "hostid")
        .join(last_seen, "itemid", "left")
        .filter(col("last_clock").isNull() | (col("last_clock") <= now - lookback))
        .select(
            "itemid",
            "hostid",
            "host",
            col("name").alias("item_name"),
            "last_clock",
            (now - col("last_clock")).alias("silent_seconds"),
        )
    )
