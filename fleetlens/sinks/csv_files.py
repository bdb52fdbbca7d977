"""Lossless CSV export of the graph for a graph database's bulk loader."""

from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, from_json, lit, sha2, struct, to_json

from fleetlens.columns import to_ddl
from fleetlens.session import run_in_parallel
from fleetlens.store.graph import Graph
from fleetlens.store.model import EDGE_TYPES, EdgeType, NodeType

# RFC 4180: escape quotes by doubling them, and preserve whitespace and line breaks in values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps Spark types to bulk loader header types. Any other type is exported as a JSON string.
HEADER_TYPES = {
    "bigint": "long",
    "int": "int",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
}

# Multiline CSV files are not splittable, so keep each file small.
ROWS_PER_FILE = 2_000_000


def export_csv(
    graph: Graph, folder: str, edges: Iterable[EdgeType] = EDGE_TYPES
) -> None:
    """Export each edge type and endpoint node type to a new subfolder of ``folder``."""
    dfs = {}
    for edge in edges:
        dfs[edge.name] = _build_edge_rows(graph, edge)
        for node in (edge.source, edge.target):
            dfs[node.name] = _build_node_rows(graph, node)

    def write_table(name: str) -> None:
        writer = dfs[name].write.options(maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS)
        writer.csv(f"{folder}/{name}")

    run_in_parallel(graph.spark, [partial(write_table, name) for name in dfs])


def read_nodes(spark: SparkSession, folder: str, node: NodeType) -> DataFrame:
    """Read exported nodes with their declared schema, plus the ``node_id`` that edges reference."""
    csv_types = {
        c: dtype if dtype in HEADER_TYPES else "string"
        for c, dtype in node.columns.items()
    }
    df = _read(
        spark,
        f"{folder}/{node.name}",
        f"node_id string, {to_ddl(csv_types)}, label string",
    )
    return df.select(
        "node_id",
        *(
            col(c) if dtype in HEADER_TYPES else from_json(c, dtype).alias(c)
            for c, dtype in node.columns.items()
        ),
    )


def read_edges(spark: SparkSession, folder: str, edge: EdgeType) -> DataFrame:
    """Read exported edges as pairs of node ids, ``start_id`` and ``end_id``."""
    schema = "start_id string, end_id string, type string"
    return _read(spark, f"{folder}/{edge.name}", schema).drop("type")


def _build_node_id(node: NodeType) -> Column:
    """Build a string id from the key, hashing multi-string keys to avoid delimiter collisions."""
    if sum(node.columns[column] == "string" for column in node.key) > 1:
        return sha2(to_json(struct(*node.key)), 256)
    return concat_ws("_", *node.key)


def _build_node_rows(graph: Graph, node: NodeType) -> DataFrame:
    properties = (
        (
            col(column).alias(f"{column}:{HEADER_TYPES[dtype]}")
            if dtype in HEADER_TYPES
            else to_json(column).alias(f"{column}:string")
        )
        for column, dtype in node.columns.items()
    )
    return graph.read(node).select(
        _build_node_id(node).alias(f":ID({node.name})"),
        *properties,
        lit(node.label).alias(":LABEL"),
    )


def _build_edge_rows(graph: Graph, edge: EdgeType) -> DataFrame:
    return graph.read(edge).select(
        _build_node_id(edge.source).alias(f":START_ID({edge.source.name})"),
        _build_node_id(edge.target).alias(f":END_ID({edge.target.name})"),
        lit(edge.label).alias(":TYPE"),
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
    # nullValue is set to a sentinel, which must not occur in the data.
    options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
        **CSV_OPTIONS,
    }
    return spark.read.schema(schema).options(**options).csv(path)
