"""Downsampled readings: one per item and window, with each item's latest window stored separately.

The latest, *open* window changes with nearly every batch and takes one row per item. Once a later
window starts, it is appended to the closed windows. A late reading adds or corrects a closed window.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, struct, when

from fleetlens.functions.clock import floor_to, format_utc_timestamp
from fleetlens.operators import samples
from fleetlens.operators.joins import (
    filter_to_scope,
    prefilter_for_batch,
    anti_join_keys,
)
from fleetlens.session import run_in_parallel, staged
from fleetlens.store.graph import Graph
from fleetlens.store.model import ITEM_WINDOW_SAMPLE, WINDOW_SAMPLE
from fleetlens.store.revisions import append_revision

WINDOW_KEY = list(WINDOW_SAMPLE.key)
OPEN = WINDOW_SAMPLE.open
CLOSED = replace(WINDOW_SAMPLE, open=None)

# Flags indicating which layer, if any, a window was previously stored in.
PREVIOUS_STATE_COLUMNS = ("was_open", "was_closed")


def upsert_downsampled(graph: Graph, readings: DataFrame, window_seconds: int) -> None:
    """Upsert ``readings`` into windows of ``window_seconds`` and add edges for new windows.

    ``readings`` must yield the same rows on every evaluation. On-time readings write one row per
    item, plus a second when its window closes. Replaying the same readings writes nothing.
    """
    with (
        staged(_resolve_window_samples(graph, readings, window_seconds)) as windows,
        staged(_get_latest_windows(windows)) as latest_windows,
    ):
        unclosed_df = windows.filter("NOT was_closed")
        corrected_df = windows.filter("was_closed")
        newly_closed_df = anti_join_keys(unclosed_df, latest_windows, *WINDOW_KEY)
        open_df = filter_to_scope(unclosed_df, latest_windows).withColumn(
            "timestamp", format_utc_timestamp("clock")
        )
        writes = [
            partial(graph.write, CLOSED, newly_closed_df, regroup=False),
            partial(
                graph.replace,
                OPEN,
                windows.filter("was_open").select(WINDOW_KEY),
                open_df,
            ),
            partial(
                graph.link_new,
                ITEM_WINDOW_SAMPLE,
                unclosed_df.filter("NOT was_open").select(WINDOW_KEY),
            ),
        ]
        if not corrected_df.isEmpty():
            writes.append(
                partial(append_revision, graph, CLOSED.corrections, corrected_df)
            )
        run_in_parallel(graph.spark, writes)


def _get_latest_windows(windows: DataFrame) -> DataFrame:
    unclosed_df = windows.filter("NOT was_closed")
    return unclosed_df.groupBy("itemid").agg(
        F.max("window_start").alias("window_start")
    )


def _resolve_window_samples(
    graph: Graph, readings: DataFrame, window_seconds: int
) -> DataFrame:
    """Return the latest sample for each new or changed window, and for the items' open windows.

    Readings and stored samples are combined in a single shuffle, leaving the result grouped by day.
    """
    df = readings.filter("clock IS NOT NULL").withColumn(
        "window_start", floor_to("clock", window_seconds)
    )
    df = df.withColumns(dict.fromkeys(PREVIOUS_STATE_COLUMNS, lit(False)))
    stored_by_layer = {}
    if graph.folders(OPEN):
        stored_by_layer["was_open"] = prefilter_for_batch(
            graph.read(OPEN), df.select("itemid").distinct(), "itemid"
        )
    if graph.folders(CLOSED):
        stored_by_layer["was_closed"] = prefilter_for_batch(
            graph.read_near(CLOSED, df), df, *WINDOW_KEY
        )
    for layer, stored_df in stored_by_layer.items():
        flags = {flag: lit(flag == layer) for flag in PREVIOUS_STATE_COLUMNS}
        stored_df = stored_df.withColumns(flags | {"unsigned": col("tipo") == "uint"})
        df = df.union(stored_df.select(df.columns))

    sample = struct("clock", "unsigned", "value")
    is_stored = expr("was_open OR was_closed")
    # Rounding preserves order, so stored samples compare the same way as their raw readings.
    value, _ = samples.to_stored_columns(col("new.unsigned"), col("new.value"))
    new_sample = when(isnotnull("new"), struct("new.clock", "new.unsigned", value))
    _, value_type = samples.to_stored_columns(col("best.unsigned"), col("best.value"))
    return (
        samples.group_with_range_partitioning(df, "window_start")
        .agg(
            F.max(when(~is_stored, sample)).alias("new"),
            F.max(when(is_stored, sample)).alias("old"),
            *(F.max(flag).alias(flag) for flag in PREVIOUS_STATE_COLUMNS),
        )
        .withColumn("best", greatest("old", new_sample))
        .filter("was_open OR old IS NULL OR best > old")
        .select(
            *WINDOW_KEY, "best.clock", "best.value", value_type, *PREVIOUS_STATE_COLUMNS
        )
    )
