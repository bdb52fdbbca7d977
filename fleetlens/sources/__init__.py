"""Data sources for the monitoring tables: Parquet exports, a database or a landed snapshot."""

from pyspark.sql import SparkSession

from fleetlens.sources.base import CheckedSource, FrameSource, SchemaError, Source
from fleetlens.sources.database import DatabaseSource
from fleetlens.sources.landed import LandedSource
from fleetlens.sources.parquet import ParquetSource
from fleetlens.store.tables import Store

__all__ = [
    "CheckedSource",
    "DatabaseSource",
    "FrameSource",
    "LandedSource",
    "ParquetSource",
    "SchemaError",
    "Source",
    "SourceLike",
    "open_source",
]

SourceLike = Source | str


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Open a JDBC URL, landed snapshot or Parquet export folder. A ``Source`` is returned as is.

    Each table's schema is validated on first read; snapshots were already validated on landing.
    """
    if isinstance(source, Source):
        return source
    if str(source).startswith("jdbc:"):
        return CheckedSource(DatabaseSource(spark, source))
    if Store.exists(spark, source):
        return LandedSource(Store(spark, source))
    return CheckedSource(ParquetSource(spark, source))
