"""Integer range predicates that can be pushed down to Parquet and databases."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Both bounds are inclusive.
Range = tuple[int, int]

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Beyond this many ranges, planning and evaluating the filter costs more time than it saves.
MAX_RANGES = 64


def coalesce_ranges(ranges: Iterable[Range], limit: int = MAX_RANGES) -> list[Range]:
    """Merge into at most ``limit`` disjoint ranges, covering as few extra values as possible."""
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: limit - 1])] if merged else []
    stops = [*starts[1:], len(merged)]
    return [
        (merged[start][0], merged[stop - 1][1]) for start, stop in zip(starts, stops)
    ]


def build_range_sql(column: str, ranges: Iterable[Range]) -> str:
    """Build a standard SQL predicate that matches values in any of the ranges."""
    return (
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
        or "1=0"
    )


def build_range_pushdown_filter(column: str, ranges: Iterable[Range]) -> Column:
    """Build a pushdown filter for the ranges. Above ``MAX_RANGES``, it may also match some gaps."""
    return expr(build_range_sql(column, coalesce_ranges(ranges)))
