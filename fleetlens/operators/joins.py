"""Join strategies that account for input size and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The driver builds a broadcast hash table at about 64 bytes per key, so this many keys take 8 MB.
MAX_BROADCAST_KEYS = 1 << 17

# Spark estimates table size from compressed files; the data may grow by this factor in memory.
EXPANSION = 16

# Bloom filter sizing: keys per 64-bit word, and the maximum number of words.
KEYS_PER_WORD = 6
MAX_FILTER_WORDS = 1 << 21

# Each broadcast row has several words of overhead, so pack multiple filter words into one row.
WORDS_PER_ROW = 16


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the tables' total estimated in-memory size fits the broadcast threshold."""
    threshold = (
        tables[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plans = (table._jdf.queryExecution().optimizedPlan() for table in tables)
    return (
        EXPANSION * sum(int(str(plan.stats().sizeInBytes())) for plan in plans)
        <= threshold
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the right side of a join if it is small enough uncompressed.

    Otherwise hint a sort-merge join, which shuffles both sides. Without a hint, Spark relies on
    file size and can collect millions of highly compressed keys on the driver.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def prefilter_by_keys(
    rows: DataFrame, lookup_keys: DataFrame, *key: Column | str, keys: int | None = None
) -> DataFrame:
    """Prefilter ``rows`` to those whose ``key`` is in ``lookup_keys``, allowing false positives.

    Rows are dropped in the scan stage without a shuffle, and an exact join must follow. Small key
    sets are broadcast as hashes, and larger ones as a Bloom filter of bounded size. Pass the key
    count as ``keys`` to avoid computing it.
    """
    return rows.join(*_build_key_filter(lookup_keys, key, keys), "left_semi")


def prefilter_for_batch(stored: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Prefilter ``stored`` so that joining it to ``batch`` shuffles roughly a batch-sized input.

    In addition to ``prefilter_by_keys``, a range filter on each bigint key enables Parquet data
    skipping. A table small enough to broadcast is returned unchanged. ``batch`` is evaluated more
    than once, so it must be deterministic.
    """
    if fits_broadcast(stored):
        return stored
    dtypes = dict(stored.dtypes)
    batch_keys = batch.select(
        *(col(column).cast(dtypes[column]).alias(column) for column in key)
    )
    range_cols = [column for column in key if dtypes[column] == "bigint"]
    key_count, *bounds = batch_keys.agg(
        count("*"), *(array(F.min(c), F.max(c)) for c in range_cols)
    ).first()
    for column, (lower, upper) in zip(range_cols, bounds):
        stored = stored.filter(col(column).between(lower, upper))
    return prefilter_by_keys(stored, batch_keys, *key, keys=key_count)


def filter_to_scope(stored: DataFrame, scope: DataFrame) -> DataFrame:
    """Semi-join ``stored`` on all columns of ``scope``, which must be deterministic."""
    return prefilter_for_batch(stored, scope, *scope.columns).join(
        with_join_hint(scope), scope.columns, "left_semi"
    )


def anti_join_keys(rows: DataFrame, excluded_keys: DataFrame, *key: str) -> DataFrame:
    """Anti-join ``rows`` against ``excluded_keys``, shuffling at most the rows that may match."""
    excluded_keys = excluded_keys.select(*key)
    if fits_broadcast(excluded_keys):
        return rows.join(broadcast(excluded_keys), list(key), "left_anti")
    key_filter = _build_key_filter(excluded_keys, key, excluded_keys.count())
    false_positives = rows.join(*key_filter, "left_semi").join(
        excluded_keys.hint("merge"), list(key), "left_anti"
    )
    return rows.join(*key_filter, "left_anti").unionByName(false_positives)


def with_found_flag(
    rows: DataFrame, missing_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false where a row's key is null or in ``missing_keys``.

    ``missing_keys`` must be deterministic and distinct. At most the rows that may match a missing
    key are shuffled.
    """
    key = missing_keys.columns
    has_key = expr(" AND ".join(f"{column} IS NOT NULL" for column in key))

    def join_and_flag(df: DataFrame) -> DataFrame:
        joined = df.join(
            with_join_hint(missing_keys.withColumn(flag_col, lit(False))), key, "left"
        )
        return joined.select(*rows.columns, coalesce(flag_col, has_key).alias(flag_col))

    if fits_broadcast(missing_keys):
        return join_and_flag(rows)
    key_filter = _build_key_filter(missing_keys, key, missing_keys.count())
    unmatched = rows.join(*key_filter, "left_anti").withColumn(flag_col, has_key)
    return unmatched.unionByName(join_and_flag(rows.join(*key_filter, "left_semi")))


def _build_key_filter(
    lookup_keys: DataFrame, key: Sequence[Column | str], keys: int | None
) -> tuple[DataFrame, Column]:
    """Build a size-bounded broadcast filter and its join condition, with no false negatives."""
    key_hash = xxhash64(*key)
    hashes = lookup_keys.select(key_hash.alias("wanted_hash"))
    if keys is None and not fits_broadcast(hashes):
        hashes = hashes.distinct()
        keys = hashes.count()
    if keys is None or keys <= MAX_BROADCAST_KEYS:
        return broadcast(hashes), key_hash == col("wanted_hash")
    num_rows = min(MAX_FILTER_WORDS - 1, keys // KEYS_PER_WORD) // WORDS_PER_ROW + 1
    row, word, mask = _get_bloom_position(col("wanted_hash"), num_rows)
    positions = hashes.select(
        row.alias("filter_row"), word.alias("word"), mask.alias("bits")
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {n}, bits, 0))" for n in range(WORDS_PER_ROW)
    )
    bloom_filter = positions.groupBy("filter_row").agg(
        expr(f"array({words_sql}) AS filter_bits")
    )
    row, word, mask = _get_bloom_position(key_hash, num_rows)
    all_bits_set = mask.bitwiseAND(get("filter_bits", word)) == mask
    return broadcast(bloom_filter), (row == col("filter_row")) & all_bits_set


def _get_bloom_position(key_hash: Column, rows: int) -> tuple[Column, Column, Column]:
    """Return a hash's row index, word index and three-bit mask in a blocked Bloom filter."""
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    a, b, c = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    word = (shiftrightunsigned(key_hash, 18) % WORDS_PER_ROW).cast("int")
    return shiftrightunsigned(key_hash, 32) % rows, word, a.bitwiseOR(b).bitwiseOR(c)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to its potentially skewed input.

    An aggregate is already partitioned by its key, and Spark splits skewed partitions only when
    both sides are shuffled for the join. Discarding that partitioning enables the optimization.
    """
    return aggregated.hint("rebalance")


def left_join_skewed(
    parents: DataFrame, children: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join ``parents`` to ``children`` that are heavily skewed on the join key.

    Spark can neither broadcast the left side of a left join nor split its right side. It can do
    both for an inner join, so unmatched parents are unioned in separately.
    """
    key = list(key)
    unmatched_parents = parents.join(children.select(*key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )
