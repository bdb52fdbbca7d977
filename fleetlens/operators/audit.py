"""Row counts and data-quality checks for any set of tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows_by_table(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return each table's name and row count in input order, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    # Tag rows with their table index and aggregate once, to avoid one shuffle per table.
    tagged_dfs = [
        spark.range(len(tables), numPartitions=1).selectExpr("id", "0 AS counted")
    ]
    for index, df in enumerate(tables.values()):
        tagged_dfs.append(df.selectExpr(f"{index}L AS id", "1 AS counted"))
    counts_df = (
        union_all(tagged_dfs).groupBy("id").agg(F.sum("counted").alias(count_col))
    )
    table_name = lit(list(tables))[col("id").cast("int")]
    return counts_df.orderBy("id").select(table_name.alias(name_col), count_col)


def find_duplicate_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their count in ``copies``. Keys containing a null are ignored."""
    counts_df = (
        rows.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("copies"))
    )
    return counts_df.filter("copies > 1")


def format_violations(
    label: str, duplicates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Format duplicate keys as strings so that violations from different tables share a schema."""
    node_key = concat_ws("_", *key_cols).alias("node_key")
    return duplicates_df.select(lit(label).alias("label"), node_key, "copies")


def find_unique_key_violations(
    label: str, rows: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a table's unique key violations."""
    return format_violations(label, find_duplicate_keys(rows, key_cols), key_cols)


def profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """Return each column's data type, row count and null count, computed in a single scan."""
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(dtype).alias("column_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
        )
        for column, dtype in rows.dtypes
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))
