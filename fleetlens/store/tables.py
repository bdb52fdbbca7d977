"""Keyed Parquet tables with single-writer merges and atomic commits.

Plain Parquet has no MERGE, and overwriting a folder in place loses data if the job fails. Every
write is therefore staged in new folders under ``<table>/write=<id>/``, and a small pointer file
lists the active folders. Nothing is modified or deleted in place: a job that fails before it
commits has no effect, and readers keep the snapshot they opened.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fleetlens.columns import Columns, conform_to_schema, to_ddl
from fleetlens.files import HadoopDirectory
from fleetlens.operators.audit import union_all
from fleetlens.operators.joins import (
    fits_broadcast,
    filter_to_scope,
    prefilter_for_batch,
    with_join_hint,
)
from fleetlens.operators.merge import IS_REMOVED, compute_upserts, diff_snapshots
from fleetlens.session import staged, create_work_dir

# Folder of pointer files. Each commit writes the next version, and the highest version is current.
POINTER_FILE = "_pointer"

# Number of bucket folders written per partition of a bucketed table. Updating a row rewrites its
# folder, so increase this as tables grow. The value may change between writes.
BUCKETS_SETTING = "spark.fleetlens.store.buckets"
DEFAULT_BUCKETS = 4

# Metadata column holding the folder a row is stored in.
HOME = "_home"

Folders = Mapping[str, list[str]]


@dataclass(frozen=True)
class Partitioning:
    """A partition column whose ``value`` is derived from the key, so rows never change partition."""

    column: str
    kind: str
    value: Callable[[], Column]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and layout.

    Files are sorted by ``order`` to enable data skipping. Tables that receive updates set a
    ``bucket_by`` column. ``derived`` columns are computed from the others at write time, so they
    are never shuffled.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    order: tuple[str, ...] = ()
    bucket_by: str | None = None
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    def levels(self) -> Columns:
        """Return the partition and bucket columns that form the subfolders of a write."""
        partition_cols = (
            {self.partitioning.column: self.partitioning.kind}
            if self.partitioning
            else {}
        )
        return partition_cols | ({"bucket": "int"} if self.bucket_by else {})

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values for the keys in ``rows``."""
        partitions_df = rows.select(self.partitioning.value().alias("name")).distinct()
        return {
            row.name
            for row in partitions_df.select(col("name").cast("string")).collect()
        }


@dataclass(frozen=True)
class WriteResult:
    """The ``folders`` a write added and those it ``replaced``. ``inserts`` is false if no key is new."""

    folders: Collection[str] = ()
    replaced: Collection[str] = ()
    inserts: bool = True


class Store:
    """A collection of tables under ``root``, or in a temporary folder if no ``root`` is given.

    Writes are visible to this instance immediately and published to other readers atomically on
    ``commit``. Only one job may write to a store at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(spark, root or create_work_dir(spark))
        self.refresh()

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether ``root`` contains a store with at least one commit."""
        return bool(HadoopDirectory(spark, root).names(POINTER_FILE))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open a store, raising if it is missing so a mistyped path is not treated as empty."""
        if not cls.exists(spark, root):
            raise FileNotFoundError(f"there is no store at {root}")
        return cls(spark, root)

    def refresh(self) -> None:
        """Reload the latest pointer file, discarding uncommitted writes."""
        pointer_files = [
            name for name in self.folder.names(POINTER_FILE) if name.endswith(".json")
        ]
        self._state = {"number": 0, "tables": {}, "progress": {}}
        if pointer_files:
            self._state = json.loads(
                self.folder.read_text(f"{POINTER_FILE}/{pointer_files[-1]}")
            )

    def commit(self, **progress: Any) -> None:
        """Publish all writes since the last commit, together with ``progress``."""
        self.note(**progress)
        state = self._state | {"number": self._state["number"] + 1}
        self.folder.create_text(
            f"{POINTER_FILE}/{state['number']:010d}.json", json.dumps(state)
        )
        self._state = state

    def note(self, **progress: Any) -> None:
        """Record progress metadata to publish with the next commit."""
        self._state["progress"].update(progress)

    @property
    def progress(self) -> Mapping[str, Any]:
        """Progress metadata that jobs record with their commits, such as cursors."""
        return self._state["progress"]

    def tables(self) -> dict[str, Table]:
        """Return the schema and key of every table in the store."""
        entries = self._state["tables"].copy()
        return {
            name: Table(name, e["columns"], tuple(e["key"]))
            for name, e in entries.items()
        }

    def folders(self, table: Table) -> Folders:
        """Return the table's active folders by partition. Unpartitioned tables use the key ''."""
        return self._state["tables"].get(table.name, {}).get("folders", {})

    def listed(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the table's active folders, optionally limited to ``partitions``."""
        return [
            path
            for partition, paths in self.folders(table).items()
            if partitions is None or partition in partitions
            for path in paths
        ]

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._record(table, self.folders(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions``."""
        return self._open(table, self.listed(table, partitions)).selectExpr(
            *table.columns
        )

    def partitions_near(self, table: Table, rows: DataFrame) -> set[str]:
        """Return the existing partitions that may contain the keys in ``rows``."""
        partitions = set(self.folders(table))
        return (
            partitions & table.partitions_of(rows)
            if len(partitions) > 1
            else partitions
        )

    def read_near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the partitions that may contain the keys in ``rows``."""
        return self.read(table, self.partitions_near(table, rows))

    def scan(self, table: Table, folders: Iterable[str] | None = None) -> DataFrame:
        """Read ``folders`` (all by default), including the partition column for pruning."""
        folders = self.listed(table) if folders is None else folders
        return self._open(table, folders).drop("write", "bucket")

    def write(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Iterable[str] = (),
        regroup: bool = True,
    ) -> WriteResult:
        """Write ``rows``, superseding the folders in ``replacing``. Missing columns become null.

        Rows are first rebalanced by output folder so that each task does not write a small file to
        every folder. Pass ``regroup=False`` to skip this shuffle if they are already grouped.
        """
        write_dir = (
            f"{table.name}/write={self._state['number'] + 1:08d}-{uuid4().hex[:12]}"
        )
        rows = conform_to_schema(rows, table.columns).drop(*table.derived)
        partition_cols = list(table.levels())
        if table.partitioning:
            rows = rows.withColumn(
                table.partitioning.column, table.partitioning.value()
            )
        if table.bucket_by:
            num_buckets = int(
                self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
            rows = rows.withColumn(
                "bucket", expr(f"pmod(hash({table.bucket_by}), {num_buckets})")
            )
        if partition_cols and regroup:
            # Unlike a repartition, a rebalance splits a large output partition across many tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if table.order:
            rows = rows.sortWithinPartitions(*partition_cols, *table.order)
        if table.derived:
            rows = rows.withColumns(
                {name: build_expr() for name, build_expr in table.derived.items()}
            )
            rows = rows.select(*table.columns, *partition_cols)
        rows.write.partitionBy(*partition_cols).parquet(self.folder.path(write_dir))

        added = self.folder.leaves(write_dir, len(partition_cols))
        replaced = set(replacing)
        folders: dict[str, list[str]] = {}
        for path in (
            path for path in self.listed(table) + added if path not in replaced
        ):
            folders.setdefault(
                partition_of(path) if table.partitioning else "", []
            ).append(path)
        self._record(table, folders)
        return WriteResult(added, replaced)

    def overwrite(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite the entire table with ``rows``."""
        return self.write(table, rows, replacing=self.listed(table))

    def upsert(
        self,
        table: Table,
        *batches: DataFrame,
        keep: Collection[str] = (),
        within: Collection[str] | None = None,
        regroup: bool = True,
    ) -> WriteResult:
        """Upsert ``batches`` by key, as described in ``compute_upserts``. No rows are deleted.

        New keys are appended, and a folder is rewritten only if one of its rows changes. Unrelated
        keys are filtered out at scan time. Pass the batches' partitions as ``within`` to avoid an
        extra pass over the data.
        """
        partitions = self.folders(table) if within is None else within
        if not partitions and len(batches) == 1:
            return self.write(table, *batches, regroup=regroup)
        batches = [
            b.selectExpr(*(c for c in b.columns if c in table.columns)) for b in batches
        ]
        if not partitions:
            inserts_df = compute_upserts(
                self.read(table, partitions), batches, table.key
            )
            return self.write(table, inserts_df, regroup=regroup)
        with ExitStack() as stack:
            existing_df = (
                self.with_home(table, partitions) if len(partitions) == 1 else None
            )
            if existing_df is None or not fits_broadcast(existing_df):
                batches = [stack.enter_context(staged(batch)) for batch in batches]
                keys_df = union_all(batch.select(*table.key) for batch in batches)
                existing_df = self.with_home(
                    table, within or self.partitions_near(table, keys_df)
                )
                existing_df = prefilter_for_batch(existing_df, keys_df, *table.key)
            changes_df = compute_upserts(existing_df, batches, table.key, keep)
            return self._apply(table, changes_df.withColumn(IS_REMOVED, lit(False)))

    def replace(
        self, table: Table, scope_df: DataFrame, rows: DataFrame
    ) -> WriteResult:
        """Replace the stored rows that match ``scope_df`` on its columns with ``rows``.

        Only folders with updates or deletes are rewritten. ``scope_df`` must be a fixed set of rows.
        """
        if not self.folders(table):
            return self.write(table, rows)
        existing_df = filter_to_scope(
            self.with_home(table, self.partitions_near(table, scope_df)), scope_df
        )
        return self._apply(
            table,
            diff_snapshots(
                existing_df, conform_to_schema(rows, table.columns), table.key
            ),
        )

    def with_home(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read ``partitions``, adding each row's folder path as the ``HOME`` column."""
        path_segments = ", ".join(
            f"'/{column}=', {column}" for column in ("write", *table.levels())
        )
        df = self._open(table, self.listed(table, partitions))
        return df.selectExpr(
            *table.columns, f"concat('{table.name}', {path_segments}) AS {HOME}"
        )

    def _apply(self, table: Table, changes_df: DataFrame) -> WriteResult:
        with staged(changes_df) as changes_df:
            affected_folders = {
                row[HOME] for row in changes_df.select(HOME).distinct().collect()
            }
            if not affected_folders:
                return WriteResult(inserts=False)
            folders_to_rewrite = affected_folders - {None}
            superseded_keys_df = with_join_hint(
                changes_df.filter(col(HOME).isNotNull()).select(*table.key)
            )
            unchanged_df = self.scan(table, folders_to_rewrite).join(
                superseded_keys_df, list(table.key), "left_anti"
            )
            upserts_df = changes_df.filter(~col(IS_REMOVED)).select(*table.columns)
            result = self.write(
                table,
                upserts_df.union(unchanged_df.select(*table.columns)),
                folders_to_rewrite,
            )
            return WriteResult(
                result.folders, folders_to_rewrite, inserts=None in affected_folders
            )

    def _open(self, table: Table, folders: Iterable[str]) -> DataFrame:
        columns = {**table.columns, "write": "string", **table.levels()}
        paths = [self.folder.path(folder) for folder in folders]
        if not paths:
            return conform_to_schema(self.spark.sql("SELECT 1 WHERE false"), columns)
        reader = self.spark.read.schema(to_ddl(columns))
        return reader.option("basePath", self.folder.path(table.name)).parquet(*paths)

    def _record(self, table: Table, folders: Folders) -> None:
        entry = {
            "columns": dict(table.columns),
            "key": list(table.key),
            "folders": folders,
        }
        self._state["tables"][table.name] = entry


def partition_of(folder: str) -> str:
    """Extract the partition value from a partitioned table's folder path."""
    return folder.split("/")[2].partition("=")[2]
