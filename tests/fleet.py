"""Helpers for building small monitoring tables in tests."""

import os
from collections import defaultdict
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetlens.columns import Columns
from fleetlens.functions.clock import DEFAULT_NOW
from fleetlens.sources.schemas import TABLE_COLUMNS

NOW = DEFAULT_NOW

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "decimal(20,0)": pa.decimal128(20, 0),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def _to_arrow_table(columns: Columns, rows) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows, **columns: str) -> DataFrame:
    """Create a DataFrame from tuples, with ``columns`` mapping column names to types."""
    return spark.createDataFrame(_to_arrow_table(columns, rows))


def corrupt_file(path: Path) -> None:
    """Overwrite a file with zeros, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class FakeClock:
    """A clock that advances only when ``sleep`` is called."""

    def __init__(self, now):
        self.now = now

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


class FleetBuilder:
    """Buffers source rows; each ``write`` flushes the buffer to new Parquet files."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows = defaultdict(list)
        self._interface_ids = count(1)
        self._file_numbers = count()

    def add(self, table: str, *rows: tuple) -> None:
        self.rows[table].extend(rows)

    def host(self, hostid, host=None, status=0, flags=0, ip="10.0.0.1", name="a host"):
        self.add("fleet_hosts", (hostid, host or f"host-{hostid}", name, status, flags))
        if ip is not False:
            self.interface(hostid, ip)

    def interface(self, hostid, ip, main=1, dns=None, port=None):
        self.add(
            "host_interfaces",
            (next(self._interface_ids), hostid, ip, dns, port, 1, main),
        )

    def item(
        self, itemid, hostid, name="CPU load", units="%", status=0, flags=0, key="probe"
    ):
        self.add("host_items", (itemid, hostid, name, key, 0, units, status, flags))

    def trigger(self, triggerid, *itemids, status=0, value=0):
        self.add(
            "alert_triggers", (triggerid, f"rule {triggerid}", 3, value, status, 0)
        )
        self.add("trigger_functions", *((triggerid, itemid) for itemid in itemids))

    def event(self, eventid, triggerid, clock, value=1, severity=2):
        self.add("alert_events", (eventid, 0, 0, triggerid, clock, value, severity))

    def problem(self, eventid, triggerid, clock, severity=4, name="trouble"):
        self.add("alert_problems", (eventid, 0, triggerid, clock, severity, name))

    def floats(self, itemid, values, last=NOW, step=60):
        """Add a float time series that ends at timestamp ``last``."""
        self.add("history_float", *self._series(itemid, values, last, step))

    def unsigned(self, itemid, values, last=NOW, step=60):
        decimals = [None if value is None else Decimal(value) for value in values]
        self.add("history_uint", *self._series(itemid, decimals, last, step))

    def measured(self, hostid, values, name="CPU load", **timing):
        """Add a host, one item with the same id, and the item's time series."""
        self.host(hostid)
        self.item(hostid, hostid, name)
        self.floats(hostid, values, **timing)

    def write(self) -> str:
        file_number = next(self._file_numbers)
        for table, columns in TABLE_COLUMNS.items():
            if self.rows[table] or file_number == 0:
                table_dir = self.folder / f"{table}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                # Spark ignores dot-prefixed files, so streams never see a partially written file.
                temp_path = table_dir / f".{file_number}"
                pq.write_table(
                    _to_arrow_table(columns, self.rows.pop(table)), temp_path
                )
                temp_path.rename(table_dir / f"{file_number}.parquet")
        return str(self.folder)

    @staticmethod
    def _series(itemid, values, last, step):
        first = last - step * (len(values) - 1)
        return [
            (itemid, first + step * index, value) for index, value in enumerate(values)
        ]
