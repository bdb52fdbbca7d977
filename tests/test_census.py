"""Only changed id blocks are fetched from an event log, however many gaps its ids have."""

from collections import defaultdict
from uuid import uuid4

import pytest

from fleetlens.functions.clock import DAY, HOUR
from fleetlens.functions.ranges import HIGHEST, LOWEST
from fleetlens.plans import sync
from fleetlens.sources import DatabaseSource, FrameSource, ParquetSource
from fleetlens.sources.schemas import TABLE_COLUMNS
from fleetlens.store import model
from fleetlens.store.census import changed_blocks
from fleetlens.store.graph import Graph
from fleetlens.store.tables import Store
from fleetlens.store.unseen import BLOCK_IDS, MAX_LISTED_IDS, UnseenIds
from tests.compare import collect_sorted_rows
from tests.fleet import NOW, make_df
from tests.writes import WriteTracker


def compute_block_stats(spark, ids):
    events_df = make_df(spark, [(n,) for n in ids], eventid="bigint")
    return FrameSource(spark, alert_events=events_df).census("alert_events", BLOCK_IDS)


class DerbyEventSource(FrameSource):
    """Event source backed by Spark's embedded Derby. Records the row count of the last fetch."""

    def __init__(self, spark, inventory):
        super().__init__(spark, inventory)
        spark._jvm.System.setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        self._url = f"jdbc:derby:memory:test{uuid4().hex}"
        self.sent = None
        self._database = DatabaseSource(spark, self._url, connections=3)

    def insert(self, ids, clock=NOW - HOUR):
        rows = [(n, 0, 0, 7, clock, 1, 2) for n in ids]
        events_df = make_df(self.spark, rows, **TABLE_COLUMNS["alert_events"]).coalesce(
            1
        )
        events_df.write.jdbc(f"{self._url};create=true", "events", mode="append")

    def census(self, name, block_size):
        return self._database.census(name, block_size)

    def arrivals(self, name, get_id_ranges, bookmark=None):
        batch = self._database.arrivals(name, get_id_ranges, bookmark)
        self.sent = None if batch.rows is None else batch.rows.count()
        return batch


@pytest.mark.parametrize(
    "ids", [[], [LOWEST, -BLOCK_IDS - 1, -1, 0, 5, 5, BLOCK_IDS, HIGHEST]]
)
def test_block_stats_match_python_reference(spark, ids):
    offsets = defaultdict(list)
    for n in ids:
        offsets[n - n % BLOCK_IDS].append(n % BLOCK_IDS)
    expected = [
        (start, len(xs), sum(xs), sum(n * n for n in xs))
        for start, xs in offsets.items()
    ]
    assert collect_sorted_rows(compute_block_stats(spark, [*ids, None])) == expected


def test_blocks_are_reported_as_changed_until_processed(spark, store):
    def process_changed_blocks(ids) -> list[int]:
        with changed_blocks(
            target, sync.EVENT_CENSUS, compute_block_stats(spark, ids)
        ) as blocks_df:
            return [block for (block,) in collect_sorted_rows(blocks_df)]

    target = Store(spark, store)
    high_id = 9 * BLOCK_IDS
    with pytest.raises(ConnectionError):
        with changed_blocks(
            target, sync.EVENT_CENSUS, compute_block_stats(spark, [1, 4, high_id])
        ):
            raise ConnectionError
    assert process_changed_blocks([1, 4, high_id]) == [0, 9]
    assert process_changed_blocks([high_id, 4, 1]) == []
    assert process_changed_blocks([2, 3]) == [0]
    assert process_changed_blocks([2, 3, high_id]) == [9]


def test_unseen_ranges_in_blocks_are_exact_or_a_superset_when_limited(spark, store):
    def expand_ranges(ranges) -> set[int]:
        return {n for low, high in ranges for n in range(low, high + 1)}

    seen = range(-BLOCK_IDS, 3 * BLOCK_IDS, 3)
    blocks = (-1, 1, 7, HIGHEST // BLOCK_IDS)
    unseen = UnseenIds(Store(spark, store), sync.UNSEEN_EVENTS, "id")
    unseen.strike_off(make_df(spark, [(n,) for n in seen], id="bigint"))
    blocks_df = make_df(spark, [(n,) for n in blocks], block="bigint")
    expected = expand_ranges(
        (n * BLOCK_IDS, (n + 1) * BLOCK_IDS - 1) for n in blocks
    ) - set(seen)
    assert expand_ranges(unseen.listed_in(blocks_df)) == expected
    coalesced = unseen.listed_in(blocks_df, limit=4)
    assert len(coalesced) <= 4 and expected <= expand_ranges(coalesced)


def test_each_event_is_fetched_once_from_database_with_many_id_gaps(
    spark, fleet, store
):
    def run_cycle(days: int) -> int | None:
        sync.run_cycle(graph, source, NOW + days * DAY, with_samples=False)
        return source.sent

    graph = Graph(spark, store)
    writes = WriteTracker(store)
    source = DerbyEventSource(spark, ParquetSource(spark, fleet.write()))
    end = 3 * MAX_LISTED_IDS
    source.insert(range(0, end, 2))
    source.insert(range(-3000, 0), clock=NOW - 20 * DAY)
    run_cycle(0)
    writes.take()
    assert run_cycle(1) is None and writes.take() == {}

    new_ids = [7, 30_001, end + 5]
    source.insert(new_ids)
    assert run_cycle(400) == len(new_ids)
    assert writes.take()[sync.EVENT_CENSUS.name] == len(new_ids)
    expected = sorted([(n, 1) for n in range(0, end, 2)] + [(n, 3) for n in new_ids])
    assert (
        collect_sorted_rows(graph.read(model.EVENT), "eventid", "first_cycle")
        == expected
    )
