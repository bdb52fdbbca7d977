"""Partition JDBC reads across database connections using disjoint key ranges.

History is split at the quantiles of a sample of items and clocks, so partitions are roughly equal
regardless of the id distribution. The ranges cover all keys, including those added later, so a
stale or unrepresentative sample can cause skew but never affects correctness.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import cycle, pairwise
from math import inf

from fleetlens.functions.clock import DAY
from fleetlens.functions.ranges import Range

# An item is a hot key if its row count exceeds this fraction of the average partition size.
HOT_KEY_THRESHOLD = 1 / 8

# How long splits are reused, and how many clock ranges each connection gets within that period.
SPLIT_TTL = DAY
FUTURE_SPLIT_ROUNDS = 4


def build_history_predicates(
    keys: Sequence[tuple[int, int]], connections: int, item_col: str, clock_col: str
) -> list[str]:
    """Build at most one SQL predicate per connection, on ``item_col`` and ``clock_col``.

    Each partition covers one range of regular items and a few clock ranges of each hot item.
    """
    counts = Counter(itemid for itemid, _ in keys)
    threshold = HOT_KEY_THRESHOLD * len(keys) / connections
    hot_items = sorted(itemid for itemid in counts if counts[itemid] > threshold)
    regular_items = sorted(itemid for itemid, _ in keys if itemid not in hot_items)
    partitions = [[f"{item_col} IS NULL"], *([] for _ in range(connections - 1))]

    boundaries = _quantiles(regular_items, connections)[1:]
    for partition, (start, stop) in zip(partitions, pairwise([-inf, *boundaries, inf])):
        excluded = [itemid for itemid in hot_items if start <= itemid < stop]
        ranges = zip([start, *(itemid + 1 for itemid in excluded)], [*excluded, stop])
        partition += [
            _build_range_predicate(item_col, low, high)
            for low, high in ranges
            if low < high
        ]
    for itemid in hot_items:
        partitions[0].append(f"{item_col} = {itemid} AND {clock_col} IS NULL")
        boundaries = _compute_clock_boundaries(
            sorted(clock for item, clock in keys if item == itemid), connections
        )
        for partition, (start, stop) in zip(
            cycle(partitions), pairwise([-inf, *boundaries, inf])
        ):
            partition.append(
                f"{item_col} = {itemid} AND {_build_range_predicate(clock_col, start, stop)}"
            )
    return [
        " OR ".join(f"({predicate})" for predicate in partition)
        for partition in partitions
        if partition
    ]


def split_ranges(
    ranges: Sequence[Range], min_id: int | None, max_id: int | None, connections: int
) -> list[Range]:
    """Clip ranges to the id bounds and split oversized ones across connections; empty if no bounds."""
    if min_id is None:
        return []
    spans = [
        range(max(low, int(min_id)), min(high, int(max_id)) + 1) for low, high in ranges
    ]
    stride = 1 + sum(span.stop - span.start for span in spans if span) // connections
    return [
        (low, min(low + stride, span.stop) - 1)
        for span in spans
        for low in span[::stride]
    ]


def _compute_clock_boundaries(clocks: list[int], connections: int) -> list[int]:
    """Compute boundaries that balance an item's rows over any lookback when assigned round-robin.

    The older half is split into one range per connection, then the older half of the rest, and so
    on. Future time is split into equal intervals.
    """
    future_splits = FUTURE_SPLIT_ROUNDS * connections
    boundaries = [
        clocks[-1] + SPLIT_TTL * i // future_splits for i in range(1, future_splits)
    ]
    while len(clocks) >= 2 * connections:
        older_half, clocks = clocks[: len(clocks) // 2], clocks[len(clocks) // 2 :]
        boundaries += _quantiles(older_half, connections)
    return sorted({*boundaries, *_quantiles(clocks, connections)})[1:]


def _quantiles(values: list[int], num_buckets: int) -> list[int]:
    """Split sorted ``values`` into equal-sized buckets and return the first value of each."""
    return (
        [values[len(values) * i // num_buckets] for i in range(num_buckets)]
        if values
        else []
    )


def _build_range_predicate(column: str, start: float, stop: float) -> str:
    predicates = [f"{column} >= {start}"] * (start > -inf) + [f"{column} < {stop}"] * (
        stop < inf
    )
    return " AND ".join(predicates) or f"{column} IS NOT NULL"
