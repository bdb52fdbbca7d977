"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is split into full-length chunks and one shorter remainder. The packing plan depends
only on the histogram of chunk lengths, which has at most ``capacity`` entries regardless of corpus
size. Each chunk is then assigned to a sequence by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from fleetlens.llm.tokenizing import ID, token_count
from fleetlens.session import materialize

SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
ROW_NUMBER_BITS = 33


def pack_documents(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Pack the ``token_ids`` of all documents into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``doc_tokens``, the chunk's ``start`` in the document,
    its ``length`` and ``token_ids``, and its ``offset`` in sequence ``sequence_id``. Sequences are
    numbered from 0 and have no gaps. Null or empty ``token_ids`` produce no chunks. Duplicate rows
    and null ids are packed normally, and other columns are dropped. Chunks of equal length are
    interchangeable, so their placement may vary with the partitioning and order of the input.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    chunks = materialize(_salt_by_length(_split_documents(docs, capacity), capacity))
    chunk_counts = materialize(chunks.groupBy("length", "lane").count())
    histogram = dict(chunk_counts.groupBy("length").sum("count").collect())
    # Safe to broadcast: the number of slots is bounded by capacity alone; see plan_sequences.
    slots = broadcast(
        _build_slot_table(docs.sparkSession, plan_sequences(histogram, capacity))
    )
    return (
        _rank_within_length(chunks, chunk_counts, capacity)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "start",
            "length",
            "token_ids",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Build each sequence's ``token_ids``, ``doc_ids`` and ``lengths`` from ``pack_documents`` rows.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    padding = lit(pad_id.to_bytes(ID.itemsize, "little"))
    padded_length = when(bit_count("filled") == 1, col("filled")).otherwise(capacity)
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").cast("int").alias("filled"))
        .select(
            "sequence_id",
            rpad(token_ids, padded_length * ID.itemsize, padding).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _split_documents(docs: DataFrame, capacity: int) -> DataFrame:
    starts = sequence(lit(0).cast("long"), token_count() - 1, lit(capacity))
    token_ids = substring(
        "token_ids", col("start") * ID.itemsize + 1, capacity * ID.itemsize
    )
    return docs.select(
        "doc_id",
        "token_ids",
        token_count().alias("doc_tokens"),
        explode(when(token_count() > 0, starts)).alias("start"),
    ).withColumns({"token_ids": token_ids, "length": token_count(token_ids)})


def _salt_by_length(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add a salt column, ``lane``, so that chunks of a skewed length can be ranked in parallel.

    Full chunks hold most of the tokens and never share a sequence, so they are not shuffled. They
    use their partition id as the salt, and are sorted first and numbered within that partition.
    """
    num_salts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_short = col("length") < capacity
    partition_id = spark_partition_id().cast("long")
    salt = pmod(xxhash64("doc_id", "token_ids"), lit(num_salts))
    return chunks.sortWithinPartitions(is_short).withColumns(
        {
            "lane": when(is_short, salt).otherwise(partition_id),
            "row_in_task": monotonically_increasing_id()
            - shiftleft(partition_id, ROW_NUMBER_BITS),
        }
    )


def _rank_within_length(
    chunks: DataFrame, chunk_counts: DataFrame, capacity: int
) -> DataFrame:
    """Add each chunk's zero-based ``rank`` among all chunks of the same length."""
    salted_key = ["length", "lane"]
    is_short = col("length") < capacity
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    rank_offsets = chunk_counts.select(
        *salted_key, (running_count - col("count")).alias("earlier")
    )
    local_rank = row_number().over(
        Window.partitionBy(*salted_key).orderBy("doc_id", "start", "token_ids")
    )
    short_chunks = (
        chunks.filter(is_short)
        .join(rank_offsets, salted_key)
        .withColumn("place", local_rank - 1)
    )
    # The broadcast side has only one row per partition.
    full_chunks = chunks.join(broadcast(rank_offsets.filter(~is_short)), salted_key)
    numbered_chunks = short_chunks.unionByName(
        full_chunks.withColumn("place", col("row_in_task"))
    )
    return numbered_chunks.withColumn("rank", col("earlier") + col("place"))


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield patterns of chunk lengths that cover ``histogram``, each with its sequence count.

    Each pattern starts with the longest remaining chunk, is filled as tightly as possible, and is
    repeated while enough chunks remain. This leaves one of its lengths with fewer than ``capacity``
    chunks and less than half its previous count, so there are at most about
    ``capacity * log2(capacity)`` patterns.
    """
    remaining = +Counter(histogram)
    while remaining:
        max_length = max(remaining)
        available = {**remaining, max_length: remaining[max_length] - 1}
        pattern = find_best_fit(available, capacity - max_length) + Counter(
            [max_length]
        )
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        remaining -= Counter(
            {length: count * num_sequences for length, count in pattern.items()}
        )
        yield pattern, num_sequences


def find_best_fit(available: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of ``available`` lengths with the largest sum not exceeding ``max_sum``.

    Solves bounded subset sum with a bitset, where bit n is set if the sum n is reachable. Lengths
    are added in descending order until an exact fit exists, which saves short chunks for later
    gaps. Backtracking through the bitsets then recovers the count of each length.
    """
    mask = (2 << max_sum) - 1
    reachable = 1
    history = []
    for length in sorted(
        (length for length in available if length <= max_sum), reverse=True
    ):
        if reachable >> max_sum:
            break
        history.append((length, reachable))
        for _ in range(min(available[length], max_sum // length)):
            reachable |= (reachable << length) & mask
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> total) & 1:
            total -= length
            selected[length] += 1
    return selected


def _build_slot_table(
    spark: SparkSession, plan: Iterator[tuple[Counter, int]]
) -> DataFrame:
    """Build a lookup table of the rank range, first sequence and offset per pattern and length."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank_range = next_rank[length], next_rank[length] + count * num_sequences
            slots.append(
                dict(
                    zip(
                        SLOT_COLUMNS,
                        (length, *rank_range, count, first_sequence, offset),
                    )
                )
            )
            next_rank[length] += count * num_sequences
            offset += length * count
        first_sequence += num_sequences
    schema = pa.schema([(name, pa.int64()) for name in SLOT_COLUMNS])
    return spark.createDataFrame(pa.Table.from_pylist(slots, schema))
