"""Test helper for counting the rows that jobs write to a store."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq


class WriteTracker:
    """Track new Parquet files written to a store."""

    def __init__(self, store: str):
        self._store, self._known = Path(store), set()

    def take(self) -> dict[str, int]:
        """Return row counts per table for files added since the last call."""
        files = set(self._store.glob("*/write=*/**/*.parquet"))
        row_counts = Counter()
        for file in files - self._known:
            row_counts[file.relative_to(self._store).parts[0]] += pq.read_metadata(
                file
            ).num_rows
        self._known = files
        return dict(+row_counts)
