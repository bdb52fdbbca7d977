"""Spark session setup, the shared working directory, and helpers for running multiple actions."""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetlens.files import HadoopDirectory

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run dozens of small plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred store directories on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, **overrides: str) -> SparkSession:
    """Build a Spark session tuned for these jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetlens").config(
        map=DEFAULT_SPARK_CONF | overrides
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = HadoopDirectory(spark, Path(tempfile.gettempdir()).as_uri())
    sc.setCheckpointDir(temp_dir.path(temp_dir.make_temporary("fleetlens")))
    return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory for the application's lifetime."""
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    return shared_dir.path(shared_dir.make_temporary("fleetlens"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    written table also gives downstream joins accurate size statistics and allows column pruning.
    """
    return _materialize_to_parquet(create_work_dir(rows.sparkSession), rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize ``rows`` so that all actions in a ``with`` block see the same data.

    Caching cannot guarantee this: partitions on a lost executor are recomputed from a source that
    may have changed.
    """
    shared_dir = HadoopDirectory(rows.sparkSession, get_shared_dir(rows.sparkSession))
    dir_name = shared_dir.make_temporary("fleetlens")
    try:
        yield _materialize_to_parquet(shared_dir.path(dir_name), rows)
    finally:
        shared_dir.remove(dir_name)


def _materialize_to_parquet(path: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, delete each action's shuffle files as soon as it finishes.

    A job that materializes successive steps then only needs shuffle space for its largest step.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return changed_settings(spark, {conf_key: "true"})


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation."""
    sc = spark.sparkContext
    archive_name = f"{__package__}-modules.zip"
    if any(path.endswith(archive_name) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, module in _modules(__package__, resources.files(__package__)):
            archive.writestr(path, module.read_bytes())
    work_dir = HadoopDirectory(spark, create_work_dir(spark))
    work_dir.create(archive_name, buffer.getvalue())
    sc.addPyFile(f"{work_dir.uri()}/{archive_name}")


def _modules(path: str, package: Traversable) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _modules(f"{path}/{entry.name}", entry)
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle.

    Waits for all of them, then raises the first failure if there was one.
    """
    with ThreadPoolExecutor(thread_name_prefix="fleetlens") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
