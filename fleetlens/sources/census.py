"""Compact per-block statistics of a table's ids, used for change detection.

Ids are grouped into fixed-size blocks. A block's statistics are its row count, the sum of its id
offsets, and the sum of the squared offsets. Insert-only and delete-only changes are always
detected. A mix of inserts and deletes goes undetected only if at least three rows are replaced by
the same number of rows with the same two sums.
"""

from fleetlens.functions.ranges import Range, build_range_sql

BLOCK_STATS_COLUMNS = ("ids", "places", "squares")


def build_block_stats_sql(
    table: str, column: str, block_size: int, within: Range | None = None
) -> str:
    """Build standard SQL for ``BLOCK_STATS_COLUMNS`` per ``block_start``, covered by the id index.

    Statistics are additive across disjoint ranges, so a range may end in the middle of a block.
    """
    offset = f"MOD(MOD({column}, {block_size}) + {block_size}, {block_size})"
    predicate = build_range_sql(column, [within]) if within else f"{column} IS NOT NULL"
    return f"""
        SELECT block_start, COUNT(*) AS ids, SUM(place) AS places, SUM(place * place) AS squares
        FROM (
            SELECT {column} - {offset} AS block_start, {offset} AS place
            FROM {table} WHERE {predicate}
        ) placed
        GROUP BY block_start"""
