"""Read the corpus tables and join results back to documents."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    struct,
)


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``labels`` table: doc_id, quality and toxic, for a subset of the documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: vec_id, embedding and label."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``conversations`` table: conv_id, turn, role and text."""
    return spark.read.parquet(f"{corpus_dir}/conversations.parquet")


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def fold(num_folds: int) -> Column:
    """Assign each document a fold from 0 to ``num_folds - 1``, based only on its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def join_result_columns(
    docs: DataFrame,
    join_keys: Mapping[str, Column],
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and set derived columns, avoiding column name collisions.

    ``join_keys`` maps key columns of ``results`` to expressions on ``docs``; the join is null-safe.
    ``build_columns`` receives the matching row as a struct, which is null if there is no match.
    """
    result_col = temp_column_name()
    key_col = temp_column_name()
    doc_key = struct(*(value.alias(name) for name, value in join_keys.items()))
    keyed_results = results.select(
        struct(*join_keys).alias(key_col), struct("*").alias(result_col)
    )
    joined = docs.withColumn(key_col, doc_key).join(keyed_results, key_col, "left")
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current ``text``, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
