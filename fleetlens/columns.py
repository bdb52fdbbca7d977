"""Schemas as plain mappings, so they can be declared without a Spark session."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast the schema's columns from ``rows``, filling missing columns with null."""
    exprs = dict.fromkeys(columns, "NULL") | {c: f"`{c}`" for c in rows.columns}
    casts = (f"CAST({exprs[c]} AS {dtype}) AS `{c}`" for c, dtype in columns.items())
    return rows.selectExpr(*casts)
