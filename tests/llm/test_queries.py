"""Tests that corpus jobs match their reference SQL and run from the CLI."""

import duckdb
import pytest

from fleetlens.llm import queries, queries_sql
from fleetlens.llm.__main__ import main
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("name", ["similar_documents", "deduplicated_lines"])
def test_job_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        result = connection.sql(getattr(queries_sql, name.upper()))
        expected_columns = result.columns
        expected_rows = sorted(result.fetchall())
    actual_df = getattr(queries, name)(spark, corpus)
    assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
        expected_columns,
        expected_rows,
    )


def test_cli_writes_result_to_parquet(spark, corpus, corpus_rows, tmp_path):
    output_path = str(tmp_path / "prints")
    main(["document-fingerprints", corpus, output_path])
    output_df = spark.read.parquet(output_path)
    assert (output_df.columns, output_df.count()) == (
        ["doc_id", "fingerprint"],
        len(corpus_rows),
    )
