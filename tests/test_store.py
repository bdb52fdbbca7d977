"""Test upserts and commits on stored tables."""

import random
from pathlib import Path

import pytest

from fleetlens.store.changes import PUBLISHED, get_changes_since, find_unused_folders
from fleetlens.store.model import partition_by_day
from fleetlens.store.tables import BUCKETS_SETTING, Store, Table
from tests.compare import collect_sorted_rows
from tests.fleet import make_df

UNPARTITIONED_TABLE = Table("things", dict(id="bigint", a="string", b="int"), ("id",))
DAILY_TABLE = Table(
    "daily",
    UNPARTITIONED_TABLE.columns,
    UNPARTITIONED_TABLE.key,
    partition_by_day("id"),
)
BUCKETED_TABLE = Table(
    "bucketed",
    UNPARTITIONED_TABLE.columns,
    UNPARTITIONED_TABLE.key,
    partition_by_day("id"),
    bucket_by="id",
)
DAY = 86400


def things(spark, *rows):
    return make_df(spark, rows, **UNPARTITIONED_TABLE.columns)


@pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, DAILY_TABLE, BUCKETED_TABLE],
    ids=lambda table: table.name,
)
def test_upsert_matches_dict_update_semantics(spark, store, table):
    rng = random.Random(3)
    target = Store(spark, store)
    expected = {}
    choices = {"a": [None, "", "x"], "b": [None, 0, 1]}
    for _ in range(4):
        batches = []
        for columns in rng.sample([["a"], ["b"], ["a", "b"], []], 2):
            keys = rng.sample(range(-DAY, 3 * DAY, DAY // 3), 5)
            rows = [
                (key, *(rng.choice(choices[name]) for name in columns)) for key in keys
            ]
            for key, *values in rows:
                expected.setdefault(key, dict(a=None, b=None)).update(
                    zip(columns, values)
                )
            batches.append(
                make_df(spark, rows, **{c: table.columns[c] for c in ["id", *columns]})
            )
        target.upsert(table, *batches)
        target.commit()
    stored_rows = collect_sorted_rows(Store(spark, store).read(table))
    assert stored_rows == sorted(
        (key, row["a"], row["b"]) for key, row in expected.items()
    )


def test_upsert_sets_keep_columns_only_on_insert(spark, store):
    target = Store(spark, store)
    target.upsert(UNPARTITIONED_TABLE, things(spark, (1, "old", 1)))
    target.upsert(
        UNPARTITIONED_TABLE, things(spark, (1, "new", 2), (2, "new", 2)), keep=["b"]
    )
    assert collect_sorted_rows(target.read(UNPARTITIONED_TABLE)) == [
        (1, "new", 1),
        (2, "new", 2),
    ]


def test_upsert_merges_map_entries_by_key(spark, store):
    table = Table("tagged", dict(id="bigint", tags="map<string,string>"), ("id",))
    target = Store(spark, store)
    for tags in ({"env": "dev", "rack": "7"}, {"env": "prod"}):
        target.upsert(table, make_df(spark, [(1, tags)], **table.columns))
    assert target.read(table).first().tags == {"env": "prod", "rack": "7"}


def test_only_partitions_with_changed_rows_are_rewritten(spark, store):
    target = Store(spark, store)
    target.upsert(
        DAILY_TABLE, things(spark, (0, "x", 1), (DAY, "x", 1), (2 * DAY, "x", 1))
    )
    before = target.folders(DAILY_TABLE)
    target.upsert(
        DAILY_TABLE,
        things(spark, (0, "x", 1), (DAY + 1, "new", 1), (2 * DAY, "changed", 1)),
    )
    after = target.folders(DAILY_TABLE)
    assert after["1970-01-01"] == before["1970-01-01"]
    assert after["1970-01-02"][:-1] == before["1970-01-02"]
    assert set(after["1970-01-03"]).isdisjoint(before["1970-01-03"])


def test_row_update_rewrites_one_bucket_after_bucket_count_changes(
    spark, store, settings
):
    target = Store(spark, store)
    rows = [(key, "x", 1) for key in range(40)]
    with settings({BUCKETS_SETTING: "8"}):
        assert len(target.write(BUCKETED_TABLE, things(spark, *rows)).folders) == 8
    write_result = target.upsert(
        BUCKETED_TABLE, things(spark, (0, "changed", 1), (1, "x", 1))
    )
    assert len(write_result.replaced) == 1 and not write_result.inserts
    assert collect_sorted_rows(target.read(BUCKETED_TABLE)) == [
        (0, "changed", 1),
        *rows[1:],
    ]


def test_replace_writes_only_changes(spark, store):
    target = Store(spark, store)
    scope_df = make_df(spark, [("x",)], a="string")
    target.write(
        UNPARTITIONED_TABLE,
        things(spark, (1, "x", None), (2, "x", 1), (3, "x", 1), (4, "y", 1)),
    )
    rows = [(1, "x", None), (3, "x", 2), (5, "x", 1)]
    target.replace(UNPARTITIONED_TABLE, scope_df, things(spark, *rows))
    assert collect_sorted_rows(target.read(UNPARTITIONED_TABLE)) == sorted(
        [*rows, (4, "y", 1)]
    )
    assert not target.replace(
        UNPARTITIONED_TABLE, scope_df, things(spark, *rows)
    ).folders


def test_replace_can_empty_a_partition(spark, store):
    target = Store(spark, store)
    target.write(DAILY_TABLE, things(spark, (0, "x", 1), (DAY, "x", 1)))
    target.replace(DAILY_TABLE, make_df(spark, [(0,)], id="bigint"), things(spark))
    assert list(target.folders(DAILY_TABLE)) == ["1970-01-02"]


def test_uncommitted_writes_are_invisible_to_other_readers(spark, store):
    target = Store(spark, store)
    target.overwrite(UNPARTITIONED_TABLE, things(spark, (1, "first", 1)))
    target.commit(step=1)
    target.overwrite(UNPARTITIONED_TABLE, things(spark, (1, "second", 2)))
    reader = Store(spark, store)
    assert (collect_sorted_rows(reader.read(UNPARTITIONED_TABLE)), reader.progress) == (
        [(1, "first", 1)],
        {"step": 1},
    )


def test_read_snapshot_is_isolated_from_later_commits(spark, store):
    target, snapshots = Store(spark, store), []
    for version in range(3):
        target.upsert(UNPARTITIONED_TABLE, things(spark, (1, "x", version)))
        target.commit()
        snapshots.append(Store(spark, store).read(UNPARTITIONED_TABLE))
    assert [collect_sorted_rows(df, "b") for df in snapshots] == [
        [(0,)],
        [(1,)],
        [(2,)],
    ]


def test_conflicting_commit_fails_and_preserves_first_commit(spark, store):
    first_writer = Store(spark, store)
    second_writer = Store(spark, store)
    first_writer.commit(step=1)
    with pytest.raises(FileExistsError):
        second_writer.commit(step=2)
    assert Store(spark, store).progress == {"step": 1}


def test_unused_folders_exclude_those_needed_for_unpublished_changes(spark, store):
    target = Store(spark, store)
    published_folders = target.write(
        BUCKETED_TABLE, things(spark, (1, "x", 1), (DAY, "x", 1))
    ).folders
    (superseded_folder,) = target.upsert(
        BUCKETED_TABLE, things(spark, (1, "y", 1))
    ).folders
    target.upsert(BUCKETED_TABLE, things(spark, (1, "z", 1), (2, "x", 1)))
    target.commit(**{PUBLISHED: {BUCKETED_TABLE.name: published_folders}})
    assert find_unused_folders(target) == [
        str(Path(store, superseded_folder).parents[1])
    ]
    changes_df = get_changes_since(target, BUCKETED_TABLE, published_folders)
    assert collect_sorted_rows(changes_df) == [
        (1, "z", 1, "changed"),
        (2, "x", 1, "new"),
    ]


def test_opening_missing_store_raises_file_not_found(spark, store):
    with pytest.raises(FileNotFoundError):
        Store.existing(spark, store)
