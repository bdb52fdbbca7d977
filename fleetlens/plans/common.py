"""Read and write helpers shared by queries and jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.operators import reports, samples
from fleetlens.sources import SourceLike, open_source
from fleetlens.store.graph import Graph, GraphBatch
from fleetlens.store.metrics import read_reportable_metrics

# Number of days of events to backfill on the initial sync.
BACKFILL_DAYS = 7

MetricSource = SourceLike | Graph


def merge_loads(spark: SparkSession, store: str | None, *batches: GraphBatch) -> Graph:
    """Merge and commit each batch in order, then return the graph at ``store``."""
    graph = Graph(spark, store)
    for batch in batches:
        graph.merge(batch)
        graph.commit()
    return graph


def read_metrics(
    spark: SparkSession,
    source: MetricSource,
    kinds: Sequence[str] | None = None,
    since: int | None = None,
    host: str | None = None,
    percent_only: bool = False,
    above: float | None = None,
) -> DataFrame:
    """Read host metrics for a report from a graph store, or derive them from raw tables."""
    if isinstance(source, Graph):
        metrics = read_reportable_metrics(source, since)
        if kinds:
            metrics = reports.filter_by_kind(metrics, *kinds)
        if host is not None:
            metrics = metrics.filter(col("host") == host)
        if percent_only:
            metrics = metrics.filter("units = '%'")
    else:
        metrics = samples.get_host_metrics(
            open_source(spark, source), kinds, percent_only, host, above
        )
    return metrics if since is None else samples.after(metrics, since)
