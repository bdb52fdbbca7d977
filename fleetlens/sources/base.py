"""The common interface for all sources of monitoring tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetlens.columns import Columns
from fleetlens.functions.ranges import Range, build_range_pushdown_filter
from fleetlens.session import run_in_parallel
from fleetlens.sources.census import build_block_stats_sql
from fleetlens.sources.schemas import SOURCE_COLUMNS, TABLE_COLUMNS


class SchemaError(ValueError):
    """A declared column is missing from a source table or has the wrong type."""


class IncrementalBatch(NamedTuple):
    """Potentially new ``rows`` (``None`` if there are none) and a JSON bookmark to resume from."""

    rows: DataFrame | None
    bookmark: Any = None


# Returns the id ranges to read. Lazy, since they are costly to compute and not always needed.
RangeProvider = Callable[[], Sequence[Range]]


def get_id_column(name: str) -> str:
    """Return the table's first column, which is the id that the database indexes."""
    return next(iter(TABLE_COLUMNS[name]))


def _table(name: str) -> cached_property:
    return cached_property(lambda source: source.table(name))


class Source(ABC):
    """Exposes each monitoring table as a lazy DataFrame with its declared schema."""

    hosts = _table("fleet_hosts")
    interfaces = _table("host_interfaces")
    tags = _table("host_tags")
    groups = _table("host_groups")
    links = _table("host_links")
    items = _table("host_items")
    triggers = _table("alert_triggers")
    functions = _table("trigger_functions")
    events = _table("alert_events")
    problems = _table("alert_problems")
    history_float = _table("history_float")
    history_uint = _table("history_uint")
    discovery = _table("item_discovery")

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most ``max_files`` files per micro-batch."""
        raise NotImplementedError("only a folder of Parquet exports can be streamed")

    def arrivals(
        self, name: str, get_ranges: RangeProvider, bookmark: Any = None
    ) -> IncrementalBatch:
        """Return at least the rows in the requested id ranges that arrived since ``bookmark``.

        Other rows may be included, but each source skips as many of them as it can.
        """
        if not (ranges := get_ranges()):
            return IncrementalBatch(None)
        return IncrementalBatch(
            self.table(name).filter(
                build_range_pushdown_filter(get_id_column(name), ranges)
            )
        )

    def census(self, name: str, block_size: int) -> DataFrame:
        """Compute statistics for each block of ids, reading only the table's id column."""
        statement = build_block_stats_sql("{rows}", get_id_column(name), block_size)
        return self.spark.sql(statement, rows=self.table(name))

    def version(self, name: str) -> str | None:
        """Return a token that changes whenever the table does, if metadata alone provides one."""
        return None

    def found_columns(self, name: str) -> Columns:
        """Return the table's actual column names and types."""
        return dict(self.table(name).dtypes)

    def validate(self, names: Iterable[str] = SOURCE_COLUMNS) -> None:
        """Raise a ``SchemaError`` that lists every missing or mistyped column of these tables."""
        errors = run_in_parallel(
            self.spark, [partial(self._faults, name) for name in names]
        )
        if any(errors):
            raise SchemaError(
                "; ".join(error for table_errors in errors for error in table_errors)
            )

    def _faults(self, name: str) -> list[str]:
        actual_types = self.found_columns(name)
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
            for column, dtype in TABLE_COLUMNS[name].items()
            if actual_types.get(column) != dtype
        ]


class CheckedSource(Source):
    """Validates each table of ``base`` when it is first read, so no column is silently null."""

    def __init__(self, base: Source):
        super().__init__(base.spark)
        self._base = base

    def table(self, name: str) -> DataFrame:
        self._base.validate([name])
        return self._base.table(name)

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        if self._base.table(name).inputFiles():
            self._base.validate([name])
        return self._base.stream(name, max_files)

    def arrivals(
        self, name: str, get_ranges: RangeProvider, bookmark: Any = None
    ) -> IncrementalBatch:
        self._base.validate([name])
        return self._base.arrivals(name, get_ranges, bookmark)

    def census(self, name: str, block_size: int) -> DataFrame:
        self._base.validate([name])
        return self._base.census(name, block_size)

    def version(self, name: str) -> str | None:
        return self._base.version(name)

    def found_columns(self, name: str) -> Columns:
        return self._base.found_columns(name)


class FrameSource(Source):
    """Serves tables from DataFrames, such as catalog tables or streams, falling back to ``base``."""

    def __init__(
        self, spark: SparkSession, base: Source | None = None, **tables: DataFrame
    ):
        super().__init__(spark)
        self._base = base
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if name in self._tables or self._base is None:
            return self._tables[name]
        return self._base.table(name)

    def arrivals(
        self, name: str, get_ranges: RangeProvider, bookmark: Any = None
    ) -> IncrementalBatch:
        if name in self._tables or self._base is None:
            return super().arrivals(name, get_ranges)
        return self._base.arrivals(name, get_ranges, bookmark)

    def census(self, name: str, block_size: int) -> DataFrame:
        if name in self._tables or self._base is None:
            return super().census(name, block_size)
        return self._base.census(name, block_size)

    def version(self, name: str) -> str | None:
        if name in self._tables or self._base is None:
            return None
        return self._base.version(name)
