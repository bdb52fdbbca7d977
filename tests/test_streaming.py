"""Test that streaming results match the reference SQL across batching, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens.catalog import JOBS
from fleetlens.functions.clock import DAY
from fleetlens.plans import loads, metrics
from fleetlens.store.tables import Store
from fleetlens.streaming import events, events_sql
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleet import NOW, FleetBuilder
from tests.oddities import add_edge_cases
from tests.statements import STATEMENTS, run_selected

STREAMS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = ("alert_events", "history_float", "history_uint")


def write_overlapping_batches(fleet: FleetBuilder, num_batches: int):
    """Write edge-case rows in shuffled, overlapping batches, yielding the source path after each."""
    add_edge_cases(fleet)
    rows_by_table = {table: fleet.rows.pop(table) for table in STREAMED_TABLES}
    for rows in rows_by_table.values():
        random.Random(1).shuffle(rows)
    for batch_index in range(num_batches):
        for table, rows in rows_by_table.items():
            fleet.add(table, *rows[batch_index::num_batches], *rows[:50])
        yield fleet.write()


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    """Return each stream's result and source path after three runs, one per input batch."""
    temp_dir = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        for source_dir in write_overlapping_batches(
            FleetBuilder(temp_dir / name / "source"), 3
        ):
            result_df = JOBS[name](spark, source_dir, str(temp_dir / name / "store"))
        return result_df, source_dir

    return run_selected(request, run_stream)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_after_out_of_order_batches_and_restarts(
    restarted, name
):
    result_df, source_dir = restarted[name].result()
    assert assert_matches_sql(result_df, STATEMENTS[name], source_dir) > 0


@pytest.mark.parametrize("committed", [False, True])
def test_batch_replay_after_failure_is_idempotent(
    spark, fleet, store, monkeypatch, committed
):
    *_, source_dir = write_overlapping_batches(fleet, 2)
    original_commit = Store.commit

    def fail_on_commit(self):
        if committed:
            original_commit(self)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Store, "commit", fail_on_commit)
        events.stream_trigger_state(spark, source_dir, store, max_files=1)
    states_df = events.stream_trigger_state(spark, source_dir, store, max_files=1)
    assert_matches_sql(states_df, events_sql.STREAM_TRIGGER_STATE, source_dir)


@pytest.fixture(scope="module")
def trimmed(request, spark, tmp_path_factory):
    """Apply retention, ingest more 31-day-old rows, and return each stream's result and source path."""
    temp_dir = tmp_path_factory.mktemp("trimmed")

    def run_stream(name):
        fleet = FleetBuilder(temp_dir / name)
        store = str(temp_dir / name / "store")
        old_timestamp = NOW - 31 * DAY
        fleet.measured(1, [90.0] * 20, last=old_timestamp)
        fleet.measured(2, [90.0], "Disk /", last=old_timestamp)
        JOBS[name](spark, fleet.write(), store)
        metrics.trim_store(spark, store, days=1)
        fleet.floats(1, [95.0] * 20, last=old_timestamp + 1)
        fleet.floats(2, [50.0, 99.0], last=old_timestamp + 60)
        return JOBS[name](spark, fleet.write(), store), str(fleet.folder)

    return run_selected(request, run_stream)


def test_alert_feed_matches_reference_sql_when_routes_exceed_broadcast_limit(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(events, "MAX_BROADCAST_BYTES", 0)
    feed_df = events.stream_alert_feed(spark, odd_tables)
    assert_matches_sql(feed_df, events_sql.STREAM_ALERT_FEED, odd_tables)


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.mark.parametrize(("sliding", "alerted"), [(False, [1, 2, 3]), (True, [1, 2])])
def test_running_alert_feed_uses_fixed_reference_time_unless_sliding(
    spark, fleet, store, sliding, alerted
):
    current_time = int(time.time())
    fleet.measured(1, [])
    fleet.trigger(7, 1)
    fleet.event(1, 7, current_time - 6 * DAY)
    with ThreadPoolExecutor(1) as pool:
        options = dict(now=0, interval=1, sliding=sliding)
        feed_future = pool.submit(
            events.stream_alert_feed, spark, fleet.write(), store, **options
        )
        wait_until(lambda: spark.streams.active or feed_future.done())
        for query in spark.streams.active:
            try:
                wait_until(lambda: query.lastProgress)
                for eventid, age_days in ((1, 6), (2, 0), (3, 8)):
                    fleet.event(eventid, 7, current_time - age_days * DAY)
                fleet.write()
                wait_until(
                    lambda: sum(batch.numInputRows for batch in query.recentProgress)
                    > 1
                )
            finally:
                query.stop()
    assert collect_sorted_rows(feed_future.result(), "eventid") == [
        (eventid,) for eventid in alerted
    ]
