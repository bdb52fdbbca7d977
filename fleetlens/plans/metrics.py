"""Ingestion, rollup and retention jobs for the metric store."""

import logging
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit, xxhash64

from fleetlens.functions.clock import DAY, DEFAULT_NOW, HOUR, to_utc_date
from fleetlens.functions.ranges import build_range_pushdown_filter
from fleetlens.operators import diagnostics, loads, reports, samples
from fleetlens.operators.joins import prefilter_by_keys, with_join_hint, with_found_flag
from fleetlens.session import run_in_parallel, staged
from fleetlens.sources import Source, SourceLike, open_source
from fleetlens.store import model
from fleetlens.store.graph import Graph
from fleetlens.store.metrics import (
    RETIRED_ITEMS,
    expire_samples,
    merge_metrics,
    read_metrics,
    list_day_partitions,
)
from fleetlens.store.tables import Table

logger = logging.getLogger(__name__)

RETENTION_DAYS = 30

# Metadata snapshot of the items with full history stored as of the last ``collect_incremental``.
COLLECTED_ITEMS = Table(
    "collected_items",
    dict(
        itemid="bigint",
        hostid="bigint",
        host="string",
        item_name="string",
        tipo="string",
        units="string",
    ),
)


def merge_period(
    graph: Graph, source: Source, since: int | None = None, until: int | None = None
) -> None:
    """Upsert the CPU, memory and disk samples for a period (the full history by default).

    Stored samples outside the period are unaffected, so periods may overlap or be rerun.
    Unchanged samples are filtered out while rows still have only four numeric columns, so only new
    and changed samples are joined to item metadata, and only changed ones are compared in full.
    """

    def filter_to_period(df: DataFrame) -> DataFrame:
        df = df if since is None else samples.after(df, since)
        return df if until is None else df.filter(col("clock") <= until)

    days = list_day_partitions(graph, model.HOST_METRIC, since, until)
    monitored_items = samples.join_monitored_hosts(
        source, samples.classify_items(source)
    )
    with ExitStack() as stack:
        items = stack.enter_context(
            staged(monitored_items.select(*COLLECTED_ITEMS.columns))
        )
        readings = prefilter_by_keys(
            filter_to_period(samples.get_readings(source)), items, "itemid"
        )
        to_host_metrics = partial(samples.as_host_metrics, items=with_join_hint(items))
        if days:
            stored = filter_to_period(graph.current(model.HOST_METRIC, days))
            stale_items = stack.enter_context(
                staged(_find_items_with_changed_metadata(stored, items))
            )
            stored = with_found_flag(stored, stale_items, "is_current")
            baseline = stored.withColumn("value", expr("if(is_current, valor, NULL)"))
            changes = stack.enter_context(
                staged(samples.get_changed_samples(readings, baseline))
            )
            inserts, updates = changes.filter("is_new"), changes.filter("NOT is_new")
            if not updates.isEmpty():
                merge_metrics(graph, to_host_metrics(updates), days)
        else:
            inserts = samples.deduplicate_readings(readings)
        # For periods up to a day, each task writes at most two partitions without repartitioning.
        is_short_period = (
            since is not None and until is not None and until - since <= DAY
        )
        merge_metrics(
            graph, to_host_metrics(inserts), within=(), regroup=not is_short_period
        )


def _find_items_with_changed_metadata(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Return each ``itemid`` with differing host, name, kind or units across both inputs."""
    metadata_versions = stored.select(*items.columns).union(items).distinct()
    return (
        metadata_versions.groupBy("itemid").count().filter("count > 1").select("itemid")
    )


def collect(
    graph: Graph,
    source: Source,
    now: int,
    since: int | None = None,
    until: int | None = None,
) -> None:
    """Upsert a period's samples and any new hosts and items they belong to, then commit."""
    upsert_metrics = partial(merge_period, graph, source, since, until)
    run_in_parallel(
        graph.spark,
        [
            upsert_metrics,
            lambda: graph.merge(loads.build_metric_owner_load(source, now)),
        ],
    )
    graph.commit()


def collect_incremental(graph: Graph, source: Source, now: int) -> None:
    """Collect the full history like ``collect``, merging only changes since the previous run.

    A single scan computes a checksum of each day's readings, shuffling only aggregates. Only days
    whose checksum changed, regardless of age, and items that are new or have changed metadata are
    merged. Items that were disabled or moved, or no longer have a kind or host, are marked as
    retired and excluded from reports.
    """
    readings = samples.get_readings(source)
    prev_checksums = graph.progress.get("collected_days")
    prev_items = graph.read(COLLECTED_ITEMS)
    monitored_items = samples.prepare_items_for_join(
        source, samples.classify_items(source)
    )
    # Snapshot checksums and items before merging, so the next run detects data arriving mid-run.
    days, *_ = run_in_parallel(
        graph.spark,
        [
            partial(_compute_daily_checksums, readings),
            partial(graph.overwrite, COLLECTED_ITEMS, monitored_items),
            lambda: graph.merge(loads.build_metric_owner_load(source, now)),
        ],
    )
    items = graph.read(COLLECTED_ITEMS)
    checksums = {day.name: day.checksum for day in days}

    def merge_readings(
        df: DataFrame, target_items: DataFrame, partitions: Collection[str]
    ) -> None:
        deduplicated = samples.deduplicate_readings(
            prefilter_by_keys(df, target_items, "itemid")
        )
        existing_partitions = graph.folders(model.HOST_METRIC).keys() & partitions
        merge_metrics(
            graph,
            samples.as_host_metrics(deduplicated, target_items),
            existing_partitions,
        )

    if prev_checksums is None:
        merge_readings(readings, items, checksums)
    else:
        if changed_days := {
            day.name: day.clocks
            for day in days
            if prev_checksums.get(day.name) != day.checksum
        }:
            candidates = readings.filter(
                build_range_pushdown_filter("clock", changed_days.values())
            )
            merge_readings(
                candidates.filter(
                    to_utc_date("clock").cast("string").isin(*changed_days)
                ),
                items,
                changed_days,
            )
        if not (changed_items := items.exceptAll(prev_items)).isEmpty():
            merge_readings(readings, changed_items, checksums)
        _update_retired_items(graph, prev_items, items)
    graph.commit(collected_days=checksums)


def _compute_daily_checksums(readings: DataFrame) -> list[Row]:
    """Return one row per day with its date (``name``), ``checksum`` and min/max ``clocks``."""
    days = readings.groupBy(to_utc_date("clock").alias("name")).agg(
        F.sum(xxhash64(*readings.columns).cast("decimal(20,0)"))
        .cast("string")
        .alias("checksum"),
        array(F.min("clock"), F.max("clock")).alias("clocks"),
    )
    return (
        days.dropna(subset="name")
        .withColumn("name", col("name").cast("string"))
        .collect()
    )


def _update_retired_items(
    graph: Graph, prev_items: DataFrame, items: DataFrame
) -> None:
    historical_keys = prev_items.select(*RETIRED_ITEMS.key).union(
        graph.read(RETIRED_ITEMS)
    )
    retired = historical_keys.join(items, list(RETIRED_ITEMS.key), "left_anti")
    if graph.folders(RETIRED_ITEMS) or not retired.isEmpty():
        graph.overwrite(RETIRED_ITEMS, retired)


def _count_samples_by_kind(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("tipo").agg(count("*").alias("samples"))


def collect_host_metrics(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
    days: int = 1,
) -> DataFrame:
    """Collect the last ``days`` of samples into the metric store and return the stored rows.

    Logs the sample count per kind and a three-row preview.
    """
    graph = Graph(spark, store)
    since = now - days * DAY
    collect(graph, open_source(spark, source), now, since)
    stored = samples.after(read_metrics(graph, since), since).drop("unsigned", "day")
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "samples per kind: %s", dict(_count_samples_by_kind(stored).collect())
        )
        for row in reports.preview_metrics(stored).collect():
            logger.info("stored: %s", row.asDict())
    return stored


def diagnose_missing_metrics(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW, days: int = 1
) -> DataFrame:
    """Diagnose, per host and kind, why metrics from the last ``days`` are missing from reports.

    ``finding`` is the first that applies of no_address, no_item, no_enabled_item and
    no_usable_data, or ok if none does.
    """
    return diagnostics.diagnose_metric_coverage(
        open_source(spark, source), now - days * DAY
    )


def load_host_metrics(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Load the full history into the metric store and count the samples per kind."""
    graph = Graph(spark, store)
    collect(graph, open_source(spark, source), now)
    return _count_samples_by_kind(read_metrics(graph))


def merge_host_metric_runs(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
    hours_ago: Sequence[int] = (60, 12, 0),
    days: int = 1,
) -> DataFrame:
    """Backfill the runs scheduled ``hours_ago``, then summarize the store by host, day and kind."""
    graph = Graph(spark, store)
    source = open_source(spark, source)
    for hours in hours_ago:
        scheduled_at = now - hours * HOUR
        collect(graph, source, now, since=scheduled_at - days * DAY, until=scheduled_at)
    return (
        read_metrics(graph)
        .groupBy("hostid", "day", "tipo")
        .agg(
            count("*").alias("samples"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            avg("valor").alias("mean_value"),
        )
    )


def apply_retention(graph: Graph, now: int, days: int = RETENTION_DAYS) -> DataFrame:
    """Delete samples older than ``days`` and count kept and removed metrics per day and kind."""
    before = read_metrics(graph)
    expire_samples(graph, now - days * DAY)
    graph.commit()
    after = read_metrics(graph)
    retained_count = count_if("remains")
    return (
        before.select("day", "tipo", lit(False).alias("remains"))
        .unionByName(after.select("day", "tipo", lit(True).alias("remains")))
        .groupBy("day", "tipo")
        .agg(
            retained_count.alias("kept"),
            (count_if(~col("remains")) - retained_count).alias("removed"),
        )
    )


def trim_store(
    spark: SparkSession, store: str, now: int = DEFAULT_NOW, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete stored samples older than ``days`` and their edges, and return retention counts."""
    return apply_retention(Graph.existing(spark, store), now, days)


def metric_retention(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Load the full history into the metric store, then retain only the last ``days``."""
    graph = Graph(spark, store)
    collect(graph, open_source(spark, source), now)
    return apply_retention(graph, now, days)


def upsert_hourly_trends(
    graph: Graph, source: Source, since: int | None = None
) -> None:
    """Upsert a trend node per item and hour, starting at the hour of ``since``, then commit."""

    def filter_to_period(df: DataFrame) -> DataFrame:
        return df if since is None else samples.after(df, since - since % HOUR - 1)

    trends = samples.compute_trends_from_readings(
        filter_to_period(samples.get_readings(source))
    )
    upsert_items = partial(graph.merge, loads.build_item_load(source))
    days = list_day_partitions(graph, model.TREND, since)
    upsert_trends = partial(
        graph.upsert, model.TREND, trends, within=days, regroup=False
    )
    run_in_parallel(graph.spark, [upsert_items, upsert_trends])
    linked_trends = graph.having(filter_to_period(graph.scan(model.TREND)), model.ITEM)
    graph.upsert(model.ITEM_TREND, linked_trends, within=days, regroup=False)
    graph.commit()


def hourly_trends(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    since: int | None = None,
) -> DataFrame:
    """Aggregate history into hourly trend nodes and link them to their items."""
    graph = Graph(spark, store)
    upsert_hourly_trends(graph, open_source(spark, source), since)
    return graph.with_linked(model.ITEM_TREND)
