"""Near-duplicate detection using SimHash and a range join on per-segment bit counts.

Each fingerprint is split into equal-width segments whose popcounts form its coordinates on a grid.
Flipping a bit changes one coordinate by at most one, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints.

1. Deduplicate fingerprints, with partial aggregation before the shuffle.
2. Probe all cells within half the maximum distance of each point, so nearby points share a cell.
3. Compute the exact Hamming distance between fingerprints that probe the same cell.
4. For oversized cells, retry on a grid with twice as many segments instead. The finest grid uses
   one-bit segments, which bounds the number of points that can probe a cell.

No matching pair is missed, and the number of comparisons per fingerprint is bounded regardless of
corpus size or near-duplicate density.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    shiftleft,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fleetlens.llm.batches import with_arrow_columns
from fleetlens.llm.corpus import temp_column_name, sanitized_text
from fleetlens.operators.components import find_connected_components
from fleetlens.operators.joins import prefilter_by_keys, prepare_for_skew_join
from fleetlens.session import eager_shuffle_cleanup, materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Segment width in bits for each grid, from coarsest to finest.
SEGMENT_WIDTHS = (4, 2, 1)
CELL_POINTS = 256

# Number of shingles processed per chunk, which bounds memory usage for long texts.
SHINGLES_AT_ONCE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    ``shingle_words`` words is treated as a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, SHINGLES_AT_ONCE):
        chunk = np.fromiter(hashes, "<u8", min(SHINGLES_AT_ONCE, n_shingles - start))
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, each full text's SimHash as a long (0 if null, empty or blank)."""
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def hash_batch(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.binary()).to_pylist()
        return {
            "fingerprint": [compute_simhash(text, shingle_words) for text in encoded]
        }

    return with_arrow_columns(docs, {"fingerprint": "long"}, hash_batch)


def compute_simhash_components(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. ``component_id`` is the
    lowest ID in the row's connected component, and is null only if all IDs in the component are.
    Texts with no words have fingerprint 0, which is matched like any other. Other columns are
    ignored, and empty input returns no rows. Texts are read once and never shuffled.
    """
    return _select_component_columns(
        _compute_representatives(docs, max_distance, shingle_words)
    )


def update_simhash_components(
    existing_df: DataFrame,
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Incrementally update components with new ``docs``, without rereading existing texts.

    ``existing_df`` is a previous result computed with the same parameters. The output contains both
    existing and new rows and matches ``compute_simhash_components`` on the combined corpus: a new
    document may merge components or lower a component's ID. Existing rows with the same
    ``component_id`` stay together; those with a null one are relinked. Either input may be empty.

    Only existing fingerprints that share a probe cell with a new one on the finest grid are
    included in the range join.
    """
    existing_rows = existing_df.select(
        _row_key(col("fingerprint")).alias("row"), "fingerprint"
    )
    assigned_df = existing_df.select("fingerprint", "component_id").dropna().distinct()
    component_roots = assigned_df.groupBy("component_id").agg(
        F.min("fingerprint").alias("hub")
    )
    existing_links = assigned_df.join(
        prepare_for_skew_join(component_roots), "component_id"
    ).select("hub", "fingerprint")
    unassigned_df = existing_df.filter(isnull("component_id")).select("fingerprint")
    with eager_shuffle_cleanup(docs.sparkSession):
        new_rows = _materialize_fingerprints(docs, shingle_words)
        new_points = new_rows.select("fingerprint").union(unassigned_df).distinct()
        existing_points = assigned_df.select("fingerprint")
        probes = (
            _explode_probe_cells(points, 1, _probe_radius(max_distance))
            for points in (existing_points, new_points)
        )
        candidates = materialize(
            prefilter_by_keys(*probes, "cell").select("fingerprint").distinct()
        )
        links = find_hamming_pairs(new_points.union(candidates), max_distance).union(
            existing_links
        )
        return _select_component_columns(
            _assign_representatives(existing_rows.union(new_rows), links)
        )


def drop_simhash_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the lowest ID and all columns."""
    key_col = temp_column_name()
    assignments = _compute_representatives(docs, max_distance, shingle_words)
    representatives = assignments.filter(col("row") == col("leader")).select(
        col("row").alias(key_col)
    )
    distinct_docs = docs.withColumn(key_col, _row_key(sanitized_text())).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(representatives.distinct(), key_col, "left_semi").drop(
        key_col
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return distinct (``low``, ``high``) ``fingerprint`` pairs within ``max_distance`` bits.

    Cells probed by more than ``cell_points`` points are treated as oversized; this does not affect
    the result. Each point probes about 30 cells for a distance of 2, and about 500 for 3 or 4.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    points = fingerprints.select("fingerprint").dropna().distinct()
    links = []
    for width in SEGMENT_WIDTHS:
        candidates = _filter_shared_cells(
            _explode_probe_cells(points, width, _probe_radius(max_distance))
        )
        is_oversized = (col("visitors") > cell_points) & lit(width > 1)
        links.append(_verified(candidates.filter(~is_oversized), max_distance))
        if candidates.filter(is_oversized).isEmpty():
            break
        points = candidates.filter(is_oversized).select("fingerprint").distinct()
    return reduce(DataFrame.union, links).distinct()


def grid_cell(fingerprint: Column, width: int) -> Column:
    """Compute a fingerprint's grid cell by replacing each ``width``-bit segment with its popcount."""
    counts = (
        shiftleft(
            bit_count(_extract_bit_segment(fingerprint, lit(shift), width)).cast(
                "long"
            ),
            shift,
        )
        for shift in range(0, BITS, width)
    )
    return reduce(lambda cell, count: cell.bitwiseOR(count), counts)


def _extract_bit_segment(value: Column, shift: Column, width: int) -> Column:
    return call_function("shiftrightunsigned", value, shift).bitwiseAND(
        (1 << width) - 1
    )


def _probe_radius(max_distance: int) -> int:
    """Return the probe radius needed for two points within ``max_distance`` to share a cell."""
    return (max_distance + 1) // 2


def _explode_probe_cells(points: DataFrame, width: int, radius: int) -> DataFrame:
    """Explode each fingerprint into one row per ``cell`` within Manhattan distance ``radius``."""
    steps = [
        (0, 0),
        *((shift, step) for shift in range(0, BITS, width) for step in (-1, 1)),
    ]
    steps_sql = ", ".join(
        f"named_struct('shift', {shift}, 'step', {step})" for shift, step in steps
    )
    # Repartition explicitly: AQE would size partitions by the small input, not the exploded output.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = points.repartition(num_partitions, xxhash64("fingerprint"))
    probes = probes.withColumn("cell", grid_cell(col("fingerprint"), width))
    for hop in range(radius):
        probes = (
            probes.select("*", expr(f"inline(array({steps_sql}))"))
            .withColumn("bits", _extract_bit_segment(col("cell"), col("shift"), width))
            .filter(f"bits + step BETWEEN 0 AND {width}")
            .selectExpr(
                "fingerprint", "cell ^ shiftleft(bits ^ (bits + step), shift) AS cell"
            )
        )
        if hop:
            probes = probes.distinct()
    return probes


def _filter_shared_cells(probes: DataFrame) -> DataFrame:
    """Keep probes of cells with multiple fingerprints. Most cells have one and are pruned early."""
    counts = probes.groupBy("cell").agg(F.count("*").alias("visitors"))
    shared_cells = materialize(counts.filter("visitors > 1"))
    return materialize(
        prefilter_by_keys(probes, shared_cells, "cell").join(shared_cells, "cell")
    )


def _verified(meetings: DataFrame, max_distance: int) -> DataFrame:
    low_df, high_df = (
        meetings.selectExpr("cell", f"fingerprint AS {alias}")
        for alias in ("low", "high")
    )
    matches = low_df.join(high_df, "cell").filter(
        f"low < high AND bit_count(low ^ high) <= {max_distance}"
    )
    return matches.select("low", "high")


def _row_key(content: Column) -> Column:
    """Build a key that identifies rows and sorts them by ID (nulls last), then by content hash."""
    is_null_id = isnull("doc_id").alias("unnamed")
    return struct(is_null_id, "doc_id", xxhash64(content).alias("content_hash"))


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize each document's ``row`` key and ``fingerprint``."""
    hashed_df = with_simhash(docs.select("doc_id", "text"), shingle_words)
    return materialize(
        hashed_df.select(_row_key(sanitized_text()).alias("row"), "fingerprint")
    )


def _compute_representatives(
    docs: DataFrame, max_distance: int, shingle_words: int
) -> DataFrame:
    with eager_shuffle_cleanup(docs.sparkSession):
        rows = _materialize_fingerprints(docs, shingle_words)
        return _assign_representatives(rows, find_hamming_pairs(rows, max_distance))


def _assign_representatives(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``row`` and ``fingerprint`` with its component's minimum row key as ``leader``."""
    points = materialize(
        rows.groupBy("fingerprint")
        .agg(F.min("row").alias("row"))
        .join(
            find_connected_components(links).toDF("fingerprint", "root"),
            "fingerprint",
            "left",
        )
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = points.groupBy("root").agg(F.min("row").alias("leader"))
    assignments = points.join(prepare_for_skew_join(representatives), "root").select(
        "fingerprint", "leader"
    )
    return rows.join(assignments, "fingerprint")


def _select_component_columns(assignments: DataFrame) -> DataFrame:
    return assignments.select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )
