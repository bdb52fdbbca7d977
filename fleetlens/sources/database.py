"""Read monitoring tables directly from the relational database over JDBC."""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetlens.columns import Columns
from fleetlens.functions.ranges import (
    HIGHEST,
    LOWEST,
    MAX_RANGES,
    Range,
    build_range_sql,
)
from fleetlens.sources import shares
from fleetlens.sources.base import (
    IncrementalBatch,
    Source,
    RangeProvider,
    get_id_column,
)
from fleetlens.sources.census import BLOCK_STATS_COLUMNS, build_block_stats_sql
from fleetlens.sources.schemas import TABLE_COLUMNS

# Maps each source table to its database tables. Links span two tables, one per link type.
DATABASE_TABLES: Mapping[str, tuple[str, ...]] = {
    "fleet_hosts": ("hosts",),
    "host_interfaces": ("interface",),
    "host_tags": ("host_tag",),
    "host_groups": ("hstgrp",),
    "host_links": ("hosts_groups", "hosts_templates"),
    "host_items": ("items",),
    "alert_triggers": ("triggers",),
    "trigger_functions": ("functions",),
    "alert_events": ("events",),
    "alert_problems": ("problem",),
    "history_float": ("history",),
    "history_uint": ("history_uint",),
    "item_discovery": ("item_discovery",),
}

# Database types that widen to a declared type without loss.
NARROWER_TYPES: Mapping[str, tuple[str, ...]] = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "decimal(20,0)": ("tinyint", "smallint", "int", "bigint"),
    "double": ("float",),
}

# These tables can be heavily skewed toward one item, so reads are partitioned by item and clock.
HIGH_VOLUME_TABLES = ("history_float", "history_uint")

# Number of random keys sampled to estimate the quantiles used as partition boundaries.
KEY_SAMPLE_SIZE = 20_000


class DatabaseSource(Source):
    """A monitoring database source. Issues only SELECT statements, with predicate pushdown.

    Each table is read with at most ``connections`` parallel range scans on its id column. History
    is instead partitioned into disjoint item and clock ranges to spread out hot items. This needs
    a single-pass key sample, which the database takes on the first read and then once a day.
    ``options`` are passed to Spark's JDBC reader, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        tables: Mapping[str, tuple[str, ...]] = DATABASE_TABLES,
    ):
        super().__init__(spark)
        self._options = {
            "url": url,
            "readOnly": "true",
            "fetchsize": "10000",
            **(options or {}),
        }
        self._connections = connections
        self._tables = tables
        self._shares: dict[str, tuple[float, list[str]]] = {}

    def table(self, name: str) -> DataFrame:
        if name in HIGH_VOLUME_TABLES and self._connections > 1:
            return self._united(
                name, lambda table: self._select(table, self._shares_of(table))
            )
        return self._united(name, lambda table: self._scan(table, get_id_column(name)))

    def arrivals(
        self, name: str, get_ranges: RangeProvider, bookmark: Any = None
    ) -> IncrementalBatch:
        """Read the requested id ranges with index lookups, batching many ranges per query."""
        column, ranges = get_id_column(name), get_ranges()
        if not ranges:
            return IncrementalBatch(None)
        return IncrementalBatch(
            self._united(name, lambda table: self._pick(table, column, ranges))
        )

    def census(self, name: str, block_size: int) -> DataFrame:
        """Push the block statistics query down to the database, which returns one row per block."""
        stats_dfs = []
        for table in self._tables[name]:
            (column,) = self._spelled(table, get_id_column(name))
            bounds = self._bounds(table, column)
            full_range = [(LOWEST, HIGHEST)]
            for split in shares.split_ranges(
                full_range, *bounds, self._connections
            ) or [None]:
                stats_dfs.append(
                    self._load(
                        query=build_block_stats_sql(table, column, block_size, split)
                    )
                )
        return (
            reduce(DataFrame.union, stats_dfs)
            .coalesce(self._connections)
            .groupBy(col("block_start").cast("long").alias("block_start"))
            .agg(
                *(
                    F.sum(col(stat).cast("long")).alias(stat)
                    for stat in BLOCK_STATS_COLUMNS
                )
            )
        )

    def found_columns(self, name: str) -> Columns:
        declared_types = TABLE_COLUMNS[name]
        actual_types = {
            column.lower(): dtype
            for table in self._tables[name]
            for column, dtype in self._load(dbtable=table).dtypes
        }
        return actual_types | {
            column: dtype
            for column, dtype in declared_types.items()
            if actual_types.get(column) in NARROWER_TYPES.get(dtype, ())
        }

    def _united(self, name: str, read_table: Callable[[str], DataFrame]) -> DataFrame:
        df, *other_dfs = map(read_table, self._tables[name])
        for other_df in other_dfs:
            df = df.unionByName(other_df, allowMissingColumns=True)
        columns = TABLE_COLUMNS[name].items()
        return df.select(
            *(col(column).cast(dtype).alias(column) for column, dtype in columns)
        )

    def _scan(self, table: str, id_column: str) -> DataFrame:
        """Read the full table, partitioned into equal-width id ranges."""
        (column,) = self._spelled(table, id_column)
        min_id, max_id = self._bounds(table, column)
        if min_id == max_id:
            return self._load(dbtable=table)
        # The first and last ranges are open-ended, so concurrent inserts are not lost.
        return self._load(
            dbtable=table,
            partitionColumn=column,
            lowerBound=str(min_id),
            upperBound=str(max_id),
            numPartitions=str(self._connections),
        )

    def _pick(self, table: str, id_column: str, ranges: Sequence[Range]) -> DataFrame:
        """Read the rows currently in the id ranges, splitting large ranges across connections."""
        (column,) = self._spelled(table, id_column)
        splits = shares.split_ranges(
            ranges, *self._bounds(table, column), self._connections
        )
        num_queries = max(
            min(self._connections, len(splits)), 1 + len(splits) // MAX_RANGES
        )
        predicates = [
            build_range_sql(column, splits[i::num_queries]) for i in range(num_queries)
        ]
        return self._select(table, predicates).coalesce(self._connections)

    def _shares_of(self, table: str) -> list[str]:
        now = time.monotonic()
        if table not in self._shares or now > self._shares[table][0] + shares.SPLIT_TTL:
            item_col, clock_col = self._spelled(table, "itemid", "clock")
            sample_clause = f"ORDER BY RANDOM() FETCH FIRST {KEY_SAMPLE_SIZE} ROWS ONLY"
            keys = self._load(
                query=f"SELECT {item_col}, {clock_col} FROM {table} {sample_clause}"
            ).collect()
            keys = [
                (int(key[0]), int(key[1])) for key in keys if None not in tuple(key)
            ]
            self._shares[table] = now, shares.build_history_predicates(
                keys, self._connections, item_col, clock_col
            )
        return self._shares[table][1]

    def _spelled(self, table: str, *columns: str) -> list[str]:
        """Return the columns as quoted identifiers, matching their case in the database."""
        db_columns = {
            column.lower(): column for column in self._load(dbtable=table).columns
        }
        return [f'"{db_columns[column]}"' for column in columns]

    def _bounds(self, table: str, column: str) -> tuple[int | None, int | None]:
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        return tuple(self._load(query=bounds_query).first())

    def _select(self, table: str, predicates: list[str]) -> DataFrame:
        """Read the table with one partition, and therefore one query, per predicate."""
        reader = self.spark.read.options(**self._options)
        return reader.jdbc(self._options["url"], table, predicates=predicates)

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()
