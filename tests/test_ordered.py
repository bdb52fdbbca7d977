"""Running aggregates stay exact when one group is split across many partitions."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from fleetlens.catalog import JOBS
from fleetlens.operators import ordered
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleet import NOW, make_df
from tests.statements import STATEMENTS

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    ("fold", "of_values"),
    [
        (ordered.SUM, sum),
        (ordered.MIN, lambda values: min(values, default=None)),
        (ordered.MAX, lambda values: max(values, default=None)),
    ],
    ids=["sum", "min", "max"],
)
def test_running_aggregates_match_python_reference(spark, settings, fold, of_values):
    rng = random.Random(2)
    skewed_keys = [5] * 20 + [*range(10)]
    rows = sorted(
        (rng.choice(skewed_keys), position, rng.choice([None, rng.randint(-9, 99)]))
        for position in range(400)
    )
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        group = list(group)
        prefixes = accumulate(
            ([] if row[2] is None else [row[2]] for row in group), initial=[]
        )
        expected += [(*row, of_values(values)) for row, values in zip(group, prefixes)]
    df = make_df(spark, rows, key="int", place="int", value="bigint")
    with settings(MANY_PARTITIONS_SETTINGS):
        result_df = ordered.with_preceding_aggregate(
            df, "before", fold, col("value"), ["key"], ["place"]
        )
        assert collect_sorted_rows(result_df) == expected


def test_only_rows_in_overlap_are_replicated_to_next_time_block(spark):
    df = make_df(spark, [(-1,), (0,), (89,), (90,)], clock="bigint")
    assert collect_sorted_rows(ordered.assign_time_blocks(df, 100, 10)) == [
        (-1, -100, True),
        (-1, 0, False),
        (0, 0, True),
        (89, 0, True),
        (90, 0, True),
        (90, 100, False),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "incident_durations",
        "flapping_triggers",
        "recovered_problems",
        "late_event_audit",
    ],
)
def test_jobs_handle_events_skewed_to_one_trigger_and_timestamp(
    spark, settings, fleet, name
):
    rng = random.Random(4)
    for eventid in range(1200):
        triggerid = rng.choice([1, 1, 1, 2])
        clock = NOW - rng.choice([0, rng.randrange(100) * 900])
        fleet.event(eventid, triggerid, clock, value=int(rng.random() < 0.8))
        if eventid % 20 == 0:
            fleet.problem(eventid, triggerid, clock)
    source_dir = fleet.write()
    with settings(MANY_PARTITIONS_SETTINGS):
        assert (
            assert_matches_sql(
                JOBS[name](spark, source_dir), STATEMENTS[name], source_dir
            )
            > 0
        )
