"""Sync never loses late-arriving events or edges, and an idle cycle reads no events."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.functions.clock import DAY, HOUR
from fleetlens.functions.ranges import HIGHEST, LOWEST, coalesce_ranges
from fleetlens.plans import loads, metrics, sync, upkeep
from fleetlens.sources import FrameSource, ParquetSource
from fleetlens.store import model
from fleetlens.store.graph import Graph
from fleetlens.store.tables import Store
from fleetlens.store.unseen import BLOCK_IDS, UnseenIds
from tests.compare import collect_sorted_rows
from tests.fleet import NOW, make_df, corrupt_file
from tests.plans import get_plan_text
from tests.writes import WriteTracker


def find_gaps(seen: set[int]) -> list[tuple[int, int]]:
    bounds = [LOWEST - 1, *sorted(seen), HIGHEST + 1]
    return [
        (low + 1, high - 1) for low, high in zip(bounds, bounds[1:]) if high - low > 1
    ]


@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 6))), st.integers(1, 9))
def test_coalesce_ranges_merges_only_across_smallest_gaps(spans, limit):
    input_ids = {n for low, length in spans for n in range(low, low + length + 1)}
    coalesced = coalesce_ranges(((low, low + length) for low, length in spans), limit)
    covered_ids = [n for low, high in coalesced for n in range(low, high + 1)]
    gap_sizes = sorted(
        (high - low + 1 for low, high in find_gaps(input_ids)[1:-1]), reverse=True
    )
    assert len(coalesced) <= limit and input_ids <= set(covered_ids)
    assert len(covered_ids) == len(input_ids) + sum(gap_sizes[limit - 1 :])


def test_unseen_ids_are_the_complement_of_seen_ids(spark, store):
    rng, seen = random.Random(6), set()
    random_ids = rng.choices(range(-BLOCK_IDS - 5, 3 * BLOCK_IDS), k=3000)
    unseen = UnseenIds(Store(spark, store), sync.UNSEEN_EVENTS, "id")
    assert unseen.listed() == [(LOWEST, HIGHEST)]
    for ids in (random_ids, [LOWEST, HIGHEST, 2**40, *range(2 * BLOCK_IDS + 1)]):
        ids_df = make_df(spark, [(n,) for n in ids], id="bigint")
        new_ids_df = unseen.among(ids_df)
        unseen.strike_off(ids_df)
        assert collect_sorted_rows(new_ids_df) == sorted(
            (n,) for n in ids if n not in seen
        )
        seen.update(ids)
        assert unseen.listed() == find_gaps(seen)
    coalesced = unseen.listed(limit=4)
    assert len(coalesced) <= 6
    assert all(
        any(a <= low and high <= b for a, b in coalesced)
        for low, high in find_gaps(seen)
    )


def test_late_ids_load_after_any_delay_and_files_are_read_once(spark, fleet, store):
    def run_cycle(days: int) -> list[tuple]:
        source = ParquetSource(spark, fleet.write())
        sync.run_cycle(graph, source, NOW + days * DAY, with_samples=False)
        for file in (fleet.folder / "alert_events.parquet").iterdir():
            corrupt_file(file)
        return collect_sorted_rows(graph.read(model.EVENT), "eventid", "first_cycle")

    graph = Graph(spark, store)
    writes = WriteTracker(store)
    for eventid in (1, 3, 5):
        fleet.event(eventid, 7, NOW - HOUR)
    initial_rows = run_cycle(0)
    writes.take()
    assert run_cycle(40) == initial_rows and writes.take() == {}

    fleet.event(2, 7, NOW - 6 * DAY)
    fleet.event(3, 7, NOW - HOUR)
    fleet.event(4, 7, NOW - 7 * DAY)
    assert run_cycle(400) == [(1, 1), (2, 3), (3, 1), (5, 1)]
    assert writes.take() == {
        "Evento": 1,
        "GEROU_pending": 1,
        sync.UNSEEN_EVENTS.name: 1,
    }
    assert collect_sorted_rows(upkeep.store_event_gaps(spark, store)) == [(4, 4)]


def test_file_with_old_mtime_is_found_via_unseen_id_ranges(spark, fleet):
    def read_new_events(source, bookmark):
        return source.arrivals("alert_events", lambda: [(2, 2), (4, HIGHEST)], bookmark)

    fleet.event(1, 7, NOW)
    fleet.event(3, 7, NOW)
    source = ParquetSource(spark, fleet.write())
    _, bookmark = read_new_events(source, None)
    assert read_new_events(source, bookmark) == (None, bookmark)
    fleet.event(2, 7, NOW)
    os.utime(Path(fleet.write(), "alert_events.parquet", "1.parquet"), (NOW, NOW))
    for event_source in (
        source,
        FrameSource(spark, alert_events=source.table("alert_events")),
    ):
        df, _ = read_new_events(event_source, bookmark)
        assert collect_sorted_rows(df, "eventid") == [(2,)]
        assert (
            "And(GreaterThanOrEqual(eventid,2),LessThanOrEqual(eventid,2))"
            in get_plan_text(df)
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edges_stay_pending_until_parent_is_loaded(
    spark, fleet, store, settings, broadcast_limit
):
    fleet.measured(1, [])
    fleet.floats(2, [1.0])
    fleet.floats(3, [1.0])
    for eventid, triggerid in ((1, 7), (2, 8), (2**30, 7)):
        fleet.event(eventid, triggerid, NOW - 5 * DAY)
    fleet.problem(9, 7, NOW - 20 * DAY)
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        sync.sync_cycle(spark, fleet.write(), store)
        fleet.trigger(7, 1)
        fleet.item(2, 1)
        loads.load_triggers(spark, fleet.write(), store, NOW + DAY)
        sync.sync_cycle(spark, fleet.write(), store, NOW + 2 * DAY)

    graph = Graph(spark, store)
    assert collect_sorted_rows(graph.read(model.TRIGGER_EVENT)) == [
        (7, 1),
        (7, 9),
        (7, 2**30),
    ]
    assert collect_sorted_rows(graph.read(model.ITEM_SAMPLE)) == [(2, NOW)]
    expected_pending = [("GEROU", 8, 1), ("TEM_VALOR", 3, 1)]
    assert (
        collect_sorted_rows(upkeep.store_pending_edges(spark, store))
        == expected_pending
    )
    metrics.trim_store(spark, store, NOW + 31 * DAY)
    assert (
        collect_sorted_rows(upkeep.store_pending_edges(spark, store))
        == expected_pending[:1]
    )
