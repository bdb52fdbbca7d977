"""A validated snapshot of the monitoring tables, so downstream jobs need not query the database."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from fleetlens.functions.numbers import is_finite
from fleetlens.session import run_in_parallel, staged
from fleetlens.sources.base import Source
from fleetlens.sources.schemas import SOURCE_COLUMNS
from fleetlens.store.model import partition_by_day
from fleetlens.store.tables import Store, Table

# Row validation rules for the tables that have them. Rows that fail are quarantined.
VALID_ROW_FILTERS = {
    "history_float": lambda: isnotnull("value") & is_finite(col("value")),
    "history_uint": lambda: isnotnull("value"),
}


def _make_landing_table(name: str) -> Table:
    partitioning = partition_by_day("clock") if name in VALID_ROW_FILTERS else None
    return Table(name, SOURCE_COLUMNS[name], partitioning=partitioning)


def _quarantine(name: str) -> Table:
    return Table(f"{name}_quarantine", SOURCE_COLUMNS[name])


class LandedSource(Source):
    """A snapshot in a store. It is replaced atomically, so readers never see a partial load."""

    def __init__(self, store: Store):
        super().__init__(store.spark)
        self._store = store

    def table(self, name: str) -> DataFrame:
        if name not in self._store.tables():
            raise FileNotFoundError(
                f"{name} was never landed in {self._store.folder.root}"
            )
        return self._store.read(_make_landing_table(name))

    def version(self, name: str) -> str | None:
        """Return a version token made of the table's folder names, which change on every load."""
        return " ".join(self._store.listed(_make_landing_table(name))) or None

    def quarantined(self, name: str) -> DataFrame:
        """Return the rows of a table that failed validation."""
        return self._store.read(_quarantine(name))

    def land(self, source: Source) -> list[tuple[str, int, int, int]]:
        """Replace the snapshot with ``source``, quarantining null, NaN and infinite samples.

        Returns each table's name and its read, landed and quarantined row counts. Each source
        table is read only once, so the counts reconcile even with concurrent inserts.
        """
        source.validate()
        copy_tasks = [
            partial(self._copy, name, source.table(name)) for name in SOURCE_COLUMNS
        ]
        counts = run_in_parallel(self.spark, copy_tasks)
        self._store.commit()
        return counts

    def _copy(self, name: str, rows: DataFrame) -> tuple[str, int, int, int]:
        if name not in VALID_ROW_FILTERS:
            self._store.overwrite(_make_landing_table(name), rows)
            row_count = self.table(name).count()
            return name, row_count, row_count, 0
        with staged(rows) as staged_df:
            self._store.overwrite(
                _make_landing_table(name), staged_df.filter(VALID_ROW_FILTERS[name]())
            )
            self._store.overwrite(
                _quarantine(name), staged_df.filter(~VALID_ROW_FILTERS[name]())
            )
            return (
                name,
                staged_df.count(),
                self.table(name).count(),
                self.quarantined(name).count(),
            )
