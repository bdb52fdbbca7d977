"""Write a corpus as compressed token id files and read it back.

A corpus is a sequence of *chunks* in the ``pfor`` format, each a few megabytes. They are stored in
a Parquet binary column, so Spark can commit and read them on any supported file system, and partial
output from a lost executor is never visible. The ``manifest`` records the start offset of each
task's *part*.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fleetlens.files import HadoopDirectory
from fleetlens.llm import pfor
from fleetlens.llm.batches import get_bytes_and_offsets, iter_slices
from fleetlens.llm.corpus import sanitized_text
from fleetlens.llm.tokenizing import (
    ID,
    SLICE_BYTES,
    encode_documents,
    split_token_ids,
    broadcast_tokenizer,
)
from fleetlens.operators.ordered import SUM, with_preceding_aggregate
from fleetlens.session import ship_package

CHUNKS_DIR = "chunks"
MANIFEST = "manifest"

# Chunks are large and already compressed. Keep row groups small, as readers load a whole one.
CHUNK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 0.97,
    text_bytes_per_chunk: int = SLICE_BYTES,
) -> None:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    ``percentile`` is the fraction of a block's ids that must fit its bit width. Texts are
    range-partitioned by id in a single shuffle, then each task encodes and writes its own part.
    Documents are never split across chunks, so a very long one gets its own chunk.

    A null or empty text is stored as just ``end_id``. Null ids sort first, rows with duplicate ids
    are all stored in text hash order, and other columns are ignored. Empty input produces an empty
    manifest. Raises ``FileExistsError`` if ``output_dir`` contains a complete or partial corpus.
    """
    if not 0 < percentile <= 1:
        raise ValueError("percentile must be above 0 and at most 1")
    spark = docs.sparkSession
    target = HadoopDirectory(spark, output_dir)
    if target.names(CHUNKS_DIR):
        raise FileExistsError(target.path(CHUNKS_DIR))
    ship_package(spark)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in (
            b[rows]
            for b in batches
            for rows in iter_slices(b["text"], text_bytes_per_chunk)
        ):
            data, offsets = get_bytes_and_offsets(
                encode_documents(tokenizer_bc.value, batch["text"], end_id)
            )
            ids = data.view(ID)
            lengths = (offsets[1:] - offsets[:-1]) // ID.itemsize
            chunk = pfor.encode(batch["doc_id"].to_pylist(), lengths, ids, percentile)
            row = {
                "part": partition_id,
                "offset": offset,
                "tokens": len(ids),
                "chunk": chunk,
            }
            yield pa.RecordBatch.from_pylist([row])
            offset += len(ids)

    chunks_df = (
        docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        .withColumn("tie", xxhash64("text"))
        .orderBy("doc_id", "tie")
        .mapInArrow(
            encode_partition, "part long, offset long, tokens long, chunk binary"
        )
    )
    chunks_df.write.options(**CHUNK_WRITE_OPTIONS).parquet(target.path(CHUNKS_DIR))
    written_df = spark.read.parquet(target.path(CHUNKS_DIR))
    part_totals_df = written_df.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    manifest_df = with_preceding_aggregate(
        part_totals_df, "start", SUM, col("tokens"), [], ["part"]
    )
    manifest_df.write.parquet(target.path(MANIFEST))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``token_ids``."""
    ship_package(spark)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, chunk in (row for batch in batches for row in zip(*batch.columns)):
            token_file = pfor.TokenFile(chunk.as_buffer())
            starts = token_file.offsets[:-1]
            ends = token_file.offsets[1:]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(token_file.doc_ids, pa.int64()),
                    "start": start.as_py() + starts,
                    "token_ids": split_token_ids(token_file.ids(), ends - starts),
                }
            )

    source = HadoopDirectory(spark, input_dir)
    chunks_df, manifest_df = (
        spark.read.parquet(source.path(name)) for name in (CHUNKS_DIR, MANIFEST)
    )
    # The manifest has one row per write task, so it is small enough to broadcast.
    joined_df = chunks_df.join(broadcast(manifest_df.select("part", "start")), "part")
    joined_df = joined_df.selectExpr("start + offset AS start", "chunk")
    return joined_df.mapInArrow(
        decode_partition, "doc_id long, start long, token_ids binary"
    )
