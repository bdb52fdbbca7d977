"""Monitoring tables exported as Parquet."""

from functools import cached_property, lru_cache
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_micros, when, xxhash64

from fleetlens.columns import Columns, to_ddl
from fleetlens.files import HadoopDirectory
from fleetlens.sources.base import IncrementalBatch, Source, RangeProvider
from fleetlens.sources.schemas import TABLE_COLUMNS


class ParquetSource(Source):
    """Reads each table from ``<folder>/<table>.parquet``, a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
            self._path(name)
        )

    def version(self, name: str) -> str | None:
        """Return a hash of the names, modification times and sizes of the table's files."""
        files = self._files.listing(f"{name}.parquet")
        return sha256(repr(files).encode()).hexdigest() if files else None

    def found_columns(self, name: str) -> Columns:
        if stamp := self._files.stamp(f"{name}.parquet"):
            return _read_file_schema(self.spark, self._path(name), stamp)
        return dict(self.spark.read.parquet(self._path(name)).dtypes)

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(TABLE_COLUMNS[name]))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # The streaming reader rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(self._path(f"{{{name}}}"))

    def arrivals(
        self, name: str, get_ranges: RangeProvider, bookmark: Any = None
    ) -> IncrementalBatch:
        """Read only the files newer than the bookmark, provided the older files are unchanged.

        The bookmark is the latest modification time and a checksum of all paths, sizes and times.
        If a file was deleted or added with an older time, the id ranges are read from all files.
        """
        watermark, saved_checksum = bookmark or (None, None)
        files_df = self.spark.read.format("binaryFile").load(self._path(name))
        mtime = unix_micros("modificationTime")
        file_hash = xxhash64("path", "length", mtime)
        max_mtime, checksum, old_files_checksum = (
            files_df.coalesce(self.spark.sparkContext.defaultParallelism)
            .agg(
                F.max(mtime),
                bit_xor(file_hash),
                bit_xor(when(mtime <= watermark, file_hash)),
            )
            .first()
        )
        # Open the table after listing the files, so it includes every file the new bookmark covers.
        if saved_checksum is None:
            df = self.table(name)
        elif old_files_checksum != saved_checksum:
            df = super().arrivals(name, get_ranges).rows
        elif max_mtime > watermark:
            is_new_file = (
                f"_metadata.file_modification_time > timestamp_micros({watermark})"
            )
            df = self.table(name).filter(is_new_file)
        else:
            df = None
        return IncrementalBatch(df, [max_mtime, checksum])

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def _files(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.folder)


@lru_cache
def _read_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> Columns:
    """Read a file's schema, cached by ``stamp`` to avoid a Spark job while the file is unchanged."""
    return dict(spark.read.parquet(path).dtypes)
