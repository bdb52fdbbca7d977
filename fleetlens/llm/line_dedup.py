"""Near-duplicate line removal using an exact set-similarity join.

Implements the join from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), using only built-in Spark functions:

1. Count word frequencies over the corpus and convert each line to a token set, rarest token first.
2. Deduplicate identical sets with map-side aggregation, keeping the first occurrence.
3. Generate candidates. Similar sets must share a token in their short *prefixes*, so a semi-join on
   those tokens keeps lines that pass the length, positional and bitmap filters with another line.
   Skewed tokens are subpartitioned by the second token that the lines must share.
4. Group candidates into blocks and verify the Jaccard index with a second semi-join. Only those
   with no earlier match in their own block are compared with the rest of their neighbourhood.

Semi-joins stop at the first match and never emit pairs, so near-duplicate clusters stay cheap.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    ltrim,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlens.llm.corpus import (
    refresh_char_counts,
    temp_column_name,
    join_result_columns,
)
from fleetlens.llm.neighbourhoods import (
    TILE_KEY,
    in_blocks,
    in_tiles,
    assign_neighbourhoods,
)
from fleetlens.operators.joins import prefilter_by_keys, anti_join_keys
from fleetlens.session import changed_settings, eager_shuffle_cleanup, materialize

# Sort key for lines. The hash distinguishes documents that have the same id.
PLACE = ("doc_id", "text_hash", "line_no")

# A token is a long with the word's frequency level in the top byte and its hash in the rest.
HASH_BITS = 56
LEVELS_PER_DOUBLING = 3
MAX_LEVEL = 127

# A set's bitmap has up to four 64-bit parts, each selective for about TOKENS_PER_PART tokens.
BITMAP = ("bits0", "bits1", "bits2", "bits3")
TOKENS_PER_PART = 64
BITS = (*(1 << bit for bit in range(63)), -1 << 63)

BLOCK_TOKENS = 1 << 20

# In a skewed bucket, each set is first compared within a salted group of about this many lines.
HAND_LINES = 16

# Words are counted in 2**SLOT_BITS slots, which all fit in Spark's first-level aggregate hash map.
SLOT_BITS = 18
COUNTING = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(SLOT_BITS)}

# Intermediate tables hold hashes, which do not benefit from dictionary encoding.
WRITING_HASHES = {"parquet.enable.dictionary": "false"}


def drop_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    ignore_case: bool = False,
    count_as: str | None = "n_removed_lines",
    rarity_slots: int = 1 << SLOT_BITS,
    block_lines: int = 4096,
) -> DataFrame:
    """Remove lines whose word-level Jaccard index with an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by line number. The
    earlier line may be in the same document and may itself be removed. Words are split on spaces,
    tabs and carriage returns, and are compared by their 64-bit hashes.

    All rows are kept, with ``text`` and ``n_chars`` updated. If ``count_as`` is set, that column
    holds the number of removed lines. Blank lines are kept, null texts stay null, and a text may
    end up empty. Rows with the same id and text are treated as one document and get the same
    result; other ties on id are broken by a hash of the text.

    Words are counted in ``rarity_slots`` hash slots (ideally a power of two), which bounds the data
    collected to the driver. ``block_lines`` sets the size of a comparison block. Neither affects
    the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    filters = _JaccardFilters(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    text = col("text").cast("string")
    doc_key = {"doc_id": col("doc_id"), "text_hash": xxhash64(text)}
    texts = docs.select(
        *(expr.alias(name) for name, expr in doc_key.items()),
        _normalize_whitespace(lower(text) if ignore_case else text).alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession), changed_settings(
        docs.sparkSession, WRITING_HASHES
    ):
        token_sets = _materialize_ordered_sets(texts, rarity_slots, filters)
        candidates = materialize(_find_candidates(token_sets, filters, block_lines))
        duplicates = _verified(texts, token_sets, candidates, filters, block_lines)
        retained_lines = materialize(_get_retained_lines(token_sets, duplicates))

    temp_col = temp_column_name()
    rebuilt = join_result_columns(
        docs,
        doc_key,
        retained_lines,
        lambda result: {temp_col: _rebuild_text(text, result["kept"])},
    )
    count_column = {count_as: col(temp_col)["removed"]} if count_as else {}
    return refresh_char_counts(
        rebuilt.withColumns({"text": col(temp_col)["text"], **count_column}).drop(
            temp_col
        )
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
    return lines.select(*PLACE, "line").filter(ltrim("line") != "")


def _rebuild_text(text: Column, kept: Column) -> Column:
    """Rebuild ``text`` from its blank and ``kept`` lines, in a struct with the ``removed`` count."""

    def build_result(lines: Column) -> Column:
        blank_indices = transform(
            lines, lambda line, i: when(ltrim(line, lit(" \t\r")) == "", i)
        )
        indices = sort_array(
            concat(coalesce(kept, array()), array_compact(blank_indices))
        )
        return struct(
            array_join(transform(indices, lambda i: lines[i]), "\n").alias("text"),
            zeroifnull(array_size(lines) - array_size(indices))
            .cast("long")
            .alias("removed"),
        )

    # Bind the split to a lambda variable so it is evaluated once, not once per selected line.
    return transform(array(split(text, "\n")), build_result)[0]


@dataclass(frozen=True)
class _JaccardFilters:
    """Necessary conditions for sets ``x`` and ``y`` to reach a Jaccard index of ``shared / of``."""

    shared: int
    of: int

    def prefix_length(self) -> Column:
        """Return the prefix length that guarantees similar sets share a prefix token."""
        return F.expr(f"size * {self.of - self.shared} DIV {self.of} + 1")

    def may_share_one(self) -> Column:
        """Check whether a set is small enough to reach the threshold with one common token."""
        return col("size") * self.shared <= self.of

    def size_classes(self) -> Column:
        """Return the size classes a set can match in; pairs are joined in the larger set's class."""
        max_size = F.expr(f"size * {self.of} DIV {self.shared}")
        return sequence(_size_class(col("size")), _size_class(max_size))

    def reaches_class(self) -> Column:
        """Check whether a set with ``rest`` tokens left is in ``size_class`` or can match one in it.

        Including the class in the join key skips most pairs that the length and positional filters
        would reject.
        """
        size = col("size")
        min_size = F.expr("shiftleft(1L, size_class)")
        can_match = (
            col("rest") * (self.of + self.shared) >= (size + min_size) * self.shared
        )
        return (size >= min_size) | can_match

    def enough(self, overlap: Column) -> Column:
        """Check whether ``overlap`` common tokens are enough to reach the threshold."""
        return overlap * (self.of + self.shared) >= _pair_size_sum() * self.shared

    def length(self) -> Column:
        """Build the length filter: the overlap cannot exceed the size of the smaller set."""
        return self.enough(least("x.size", "y.size"))

    def positional(self) -> Column:
        """Build the positional filter: bound the overlap by the tokens left from the first match.

        This bound never exceeds either set's size, so it implies the length filter.
        """
        return self.enough(least("x.rest", "y.rest"))

    def bitmap(self) -> Column:
        """Build the bitmap filter: each differing bit implies a token found in only one set.

        See Sandes et al., "Bitmap filter" (2020). Parts that a set is too small to need are null.
        """
        differences = [col(f"x.{part}").bitwiseXOR(col(f"y.{part}")) for part in BITMAP]
        distance_bound = _pair_size_sum() * (self.of - self.shared)
        condition = lit(True)
        for num_parts in (1, 2, 4):
            within_bound = (
                _count_set_bits(differences[:num_parts]) * (self.of + self.shared)
                <= distance_bound
            )
            condition &= when(differences[num_parts - 1].isNull(), True).otherwise(
                within_bound
            )
        return condition


def _size_class(size: Column) -> Column:
    """Return ``floor(log2(size))``."""
    return F.length(F.bin(size)) - 1


def _pair_size_sum() -> Column:
    return col("x.size") + col("y.size")


def _bitmap_part(part: int) -> Column:
    """Build one 64-bit part of a set's XOR bitmap, indexed by each token's low six bits.

    A token is included if its next two bits contain the bitmask ``part``. Part 0 therefore covers
    all tokens and later parts refine it, which makes sets of different sizes comparable.
    """
    suffixes = range(64 * len(BITMAP))
    masks = [
        BITS[suffix % 64] if (suffix // 64) & part == part else 0 for suffix in suffixes
    ]

    def toggle_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(_array_literal(masks)[token.bitwiseAND(len(masks) - 1)])

    coarser_parts = (1 << part.bit_length()) // 2
    parity = aggregate("tokens", lit(0).cast("long"), toggle_bit)
    return when(F.size("tokens") > coarser_parts * TOKENS_PER_PART, parity)


def _count_set_bits(parts: list[Column]) -> Column:
    """Count the set bits after converting overlapping bitmap parts to disjoint ones."""
    if len(parts) == 1:
        return bit_count(parts[0])
    coarse = parts[: len(parts) // 2]
    fine = parts[len(parts) // 2 :]
    return _count_set_bits(
        [a.bitwiseXOR(b) for a, b in zip(coarse, fine)]
    ) + _count_set_bits(fine)


def _normalize_whitespace(text: Column) -> Column:
    return replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))


def _array_literal(values: list[int]) -> Column:
    """Build an array literal from one string, which reaches the JVM much faster than each value."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _word_hashes() -> Column:
    """Return the distinct word hashes of the ``line`` column."""
    hashes = transform(
        split(coalesce("line", lit("")), " "), lambda word: xxhash64(word)
    )
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _frequency_level(count: int) -> int:
    return min(MAX_LEVEL, int(LEVELS_PER_DOUBLING * math.log2(count)))


def _materialize_ordered_sets(
    texts: DataFrame, num_slots: int, filters: _JaccardFilters
) -> DataFrame:
    """Materialize the distinct token sets, scanning the texts once for counting and sorting."""
    # Cached partitions lost with an executor are recomputed deterministically.
    lines = _explode_lines(texts).select(*PLACE, _word_hashes().alias("words"))
    lines.persist(StorageLevel.DISK_ONLY)
    try:
        return materialize(
            _build_distinct_sets(
                lines, _compute_frequency_levels(lines, num_slots), filters
            )
        )
    finally:
        lines.unpersist(blocking=True)


def _compute_frequency_levels(lines: DataFrame, num_slots: int) -> list[int]:
    """Return the log-scaled frequency of each hash slot, counting each word once per line."""
    words = lines.select(explode("words").alias("word"))
    with changed_settings(lines.sparkSession, COUNTING):
        counts = words.groupBy(col("word").bitwiseAND(num_slots - 1)).count().toArrow()
    levels = [0] * num_slots
    for slot, count in zip(counts[0].to_pylist(), counts[1].to_pylist()):
        levels[slot] = _frequency_level(count)
    return levels


def _build_distinct_sets(
    lines: DataFrame, levels: list[int], filters: _JaccardFilters
) -> DataFrame:
    """Return each distinct set's ``member`` hash, ``size``, bitmap, first location and ``prefix``.

    The prefix includes one extra token so that it also covers similar sets' second common token.
    """

    def encode_token(word: Column) -> Column:
        level = _array_literal(levels)[word.bitwiseAND(len(levels) - 1)]
        token = shiftleft(level, HASH_BITS).bitwiseOR(
            shiftrightunsigned(word, 64 - HASH_BITS)
        )
        # Spark sorts arrays with non-nullable elements as primitive longs.
        return zeroifnull(token)

    tokenized = lines.select(
        *PLACE, sort_array(transform("words", encode_token)).alias("tokens")
    )
    token_sets = tokenized.withColumn("size", F.size("tokens").cast("long")).select(
        xxhash64("tokens").alias("member"),
        "size",
        _bitmap_part(0).alias(BITMAP[0]),
        struct(
            *PLACE,
            F.slice("tokens", 1, filters.prefix_length() + 1).alias("prefix"),
            *(_bitmap_part(part).alias(BITMAP[part]) for part in range(1, len(BITMAP))),
        ).alias("line"),
    )
    dedup_key = ["member", "size", BITMAP[0]]
    return (
        token_sets.groupBy(*dedup_key)
        .agg(F.min("line").alias("line"))
        .select(*dedup_key, "line.*")
    )


def _find_candidates(
    token_sets: DataFrame, filters: _JaccardFilters, block_lines: int
) -> DataFrame:
    """Return each ``member`` and the buckets where it passes all filters with another set.

    A ``bucket`` combines a prefix token and a size class. Pairs that also share the previous token
    are skipped, as they were compared in that token's bucket. Buckets with more than
    ``block_lines`` sets are split to avoid hot keys.
    """
    entries = (
        token_sets.withColumn("size_class", explode(filters.size_classes()))
        .select("*", posexplode("prefix").alias("position", "token"))
        .withColumn("rest", col("size") - col("position"))
        .filter((col("position") < filters.prefix_length()) & filters.reaches_class())
        .select(
            col("token").bitwiseXOR(col("size_class")).alias("bucket"),
            "member",
            "size",
            *BITMAP,
            "rest",
            get("prefix", col("position") - 1).alias("previous"),
            F.slice("prefix", col("position") + 2, F.size("prefix")).alias("later"),
        )
    )
    frequent_entries = entries.filter(
        col("bucket") >= _frequency_level(block_lines) << HASH_BITS
    )
    skewed_buckets = materialize(
        frequent_entries.groupBy("bucket").count().filter(col("count") > block_lines)
    )
    unskewed_entries = entries.drop("later").join(skewed_buckets, "bucket", "left_anti")
    previous_differs = coalesce(col("x.previous") != col("y.previous"), lit(True))
    # Both sides have the same plan, so Spark shuffles the entries once and reuses the exchange.
    candidates = _filter_candidates(
        unskewed_entries, unskewed_entries, ["bucket"], filters, previous_differs
    )
    if skewed_buckets.isEmpty():
        return candidates
    return candidates.union(
        _find_skewed_candidates(
            frequent_entries.join(skewed_buckets, "bucket"), filters, block_lines
        )
    )


def _find_skewed_candidates(
    entries: DataFrame, filters: _JaccardFilters, block_lines: int
) -> DataFrame:
    """Find candidates in skewed buckets by splitting them into groups of bounded size.

    A first pass over small salted groups resolves large near-duplicate clusters, whose members find
    a match in any group. The remaining sets are compared only with those that share a ``second``
    token, block by block if there are many.
    """
    salt = pmod("member", ceil(col("count") / HAND_LINES))
    salted = entries.drop("later").withColumn("hand", salt)
    matched = materialize(
        _filter_candidates(salted, salted, ["bucket", "hand"], filters)
    )

    def explode_second_tokens(df: DataFrame) -> DataFrame:
        second_tokens = when(
            filters.may_share_one(), array_append("later", lit(0).cast("long"))
        )
        exploded = posexplode(second_tokens.otherwise(col("later"))).alias(
            "skipped", "second"
        )
        return df.select("*", exploded).selectExpr(
            "bucket", "second", "member", "size", *BITMAP, "rest - skipped AS rest"
        )

    join_key = ["bucket", "second"]
    probes = materialize(
        explode_second_tokens(anti_join_keys(entries, matched, "bucket", "member"))
    )
    target_entries = prefilter_by_keys(entries, probes, "bucket")
    targets = materialize(
        prefilter_by_keys(explode_second_tokens(target_entries), probes, *join_key)
    )
    block_counts = targets.groupBy(join_key).agg(
        ceil(F.count("*") / block_lines).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1"))
    num_blocks = coalesce("blocks", lit(1))
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    assigned_block = pmod("member", num_blocks)
    probes = probes.join(large_groups, join_key, "left").withColumn("block", all_blocks)
    targets = targets.join(large_groups, join_key, "left").withColumn(
        "block", assigned_block
    )
    return matched.union(
        _filter_candidates(probes, targets, [*join_key, "block"], filters).distinct()
    )


def _filter_candidates(
    probes: DataFrame,
    targets: DataFrame,
    key: list[str],
    filters: _JaccardFilters,
    *extra_conditions: Column,
) -> DataFrame:
    """Return the ``member`` and ``bucket`` of each probe that passes the filters with any target."""
    join_conditions = [
        *(col(f"x.{name}") == col(f"y.{name}") for name in key),
        filters.bitmap(),
        filters.positional(),
        col("x.member") != col("y.member"),
        *extra_conditions,
    ]
    matched = probes.alias("x").join(targets.alias("y"), join_conditions, "left_semi")
    return matched.select("member", "bucket")


def _verified(
    texts: DataFrame,
    token_sets: DataFrame,
    candidates: DataFrame,
    filters: _JaccardFilters,
    block_lines: int,
) -> DataFrame:
    """Return the ``place`` of each candidate verified to be similar to an earlier line.

    In a near-duplicate cluster, only about one line per block has no match in its own block and
    needs to be compared across blocks.
    """
    location = struct(*PLACE).alias("place")
    members = (
        assign_neighbourhoods(candidates)
        .select("anchor", "member")
        .distinct()
        .join(
            prefilter_by_keys(token_sets, candidates, "member").select(
                "member", "size", *BITMAP, location
            ),
            "member",
        )
    )
    load = greatest(lit(1 / block_lines), col("size") / BLOCK_TOKENS)
    assignments = in_blocks(materialize(members), load)
    # Prefilter twice: most documents have no candidates, and the rest have few candidate lines.
    lines = _explode_lines(
        prefilter_by_keys(texts, assignments.select("place.*"), "doc_id")
    ).select(location, "line")
    blocks = materialize(
        assignments.join(
            prefilter_by_keys(lines, assignments, "place"), "place"
        ).distinct()
    )
    duplicates = _find_duplicate_lines(blocks, blocks, ["anchor", "block"], filters)
    if (multi_block_rows := blocks.filter("blocks > 1")).isEmpty():
        return duplicates
    duplicates = materialize(duplicates.distinct())
    flagged = multi_block_rows.join(
        duplicates.withColumn("settled", lit(True)), "place", "left"
    )
    tiles = in_tiles(materialize(flagged.fillna({"settled": False})), load)
    is_tile_pair = col("x.block") + col("y.block") == col("x.low_block") + col(
        "y.high_block"
    )
    return duplicates.union(
        _find_duplicate_lines(
            tiles.filter("NOT settled"), tiles, [*TILE_KEY], filters, is_tile_pair
        )
    )


def _find_duplicate_lines(
    probes: DataFrame,
    targets: DataFrame,
    key: list[str],
    filters: _JaccardFilters,
    *extra_conditions: Column,
) -> DataFrame:
    """Return the ``place`` of each probe whose ``line`` is similar to an earlier target's."""
    x, y = (df.withColumn("words", _word_hashes()) for df in (probes, targets))
    join_conditions = [
        *(col(f"x.{name}") == col(f"y.{name}") for name in key),
        filters.length(),
        filters.bitmap(),
        *extra_conditions,
        col("y.place") < col("x.place"),
        filters.enough(F.size(array_intersect("x.words", "y.words")).cast("long")),
    ]
    return x.alias("x").join(y.alias("y"), join_conditions, "left_semi").select("place")


def _get_retained_lines(token_sets: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the line numbers to keep per document: first occurrences not in ``duplicates``."""
    duplicate_lines = duplicates.select("place.*").withColumnRenamed(
        "line_no", "repeated"
    )
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    return (
        token_sets.select(*PLACE)
        .unionByName(duplicate_lines, allowMissingColumns=True)
        .repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash")
        .agg(
            array_except(collect_list("line_no"), collect_list("repeated")).alias(
                "kept"
            )
        )
    )
