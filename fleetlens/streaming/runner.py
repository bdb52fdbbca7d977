"""Run streaming queries into a store, with checkpoints so that they resume after a restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetlens.sources import FrameSource, Source, SourceLike, open_source
from fleetlens.store.gathering import compact_tables
from fleetlens.store.tables import Store, Table


def with_streaming_tables(
    spark: SparkSession, source: SourceLike, max_files: int | None, *names: str
) -> Source:
    """Return a source that reads the named tables as streams and the rest as static DataFrames."""
    file_source = open_source(spark, source)
    return FrameSource(
        spark,
        file_source,
        **{name: file_source.stream(name, max_files) for name in names},
    )


def run(
    writer: DataStreamWriter, store: Store, name: str, interval: int | None
) -> None:
    """Poll for files every ``interval`` seconds or, if unset, process the available files and stop.

    The checkpoint is kept inside the store so that both are moved or deleted together.
    """
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    checkpoint_path = store.folder.path(f"_streams/{name}")
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_batches(
    rows: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    store: Store,
    name: str,
    interval: int | None,
    tables: Sequence[Table],
) -> None:
    """Call ``merge_batch`` on each micro-batch of ``rows`` and commit its writes atomically.

    Stopping between that commit and Spark's own replays the batch, so ``merge_batch`` must be
    idempotent. A store has a single writer, so the stream itself compacts small files in ``tables``.
    """

    def merge_and_commit(batch_df: DataFrame, _: int) -> None:
        merge_batch(batch_df)
        compact_tables(store, tables)
        store.commit()

    run(rows.writeStream.foreachBatch(merge_and_commit), store, name, interval)
