"""Test the shared working directory and the helpers that run Spark actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fleetlens import session


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=spark_context
    )
    assert session.get_shared_dir(configured_spark) == "hdfs:///work"


def test_staged_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with session.staged(spark.range(3)) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3
    shared_dir = urlparse(session.get_shared_dir(spark)).path
    assert files and all(
        file.is_relative_to(shared_dir) and not file.exists() for file in files
    )


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
