"""Publish the stored graph to an external Cypher-compatible database.

The caller supplies ``connect``, a picklable function that opens a session with the database's own
client. A session is a context manager whose ``run(statement, **parameters)`` returns once the
statement is committed.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    struct,
    to_json,
    transform_keys,
    xxhash64,
)

from fleetlens.session import run_in_parallel
from fleetlens.store.changes import PUBLISHED, get_changes_since
from fleetlens.store.graph import Graph
from fleetlens.store.layers import get_table_folders
from fleetlens.store.model import EDGE_TYPES, NODE_TYPES, SAMPLE, EdgeType, NodeType

SessionFactory = Callable[[], AbstractContextManager]

# Concurrent transactions can deadlock on a high-degree node, so failed batches are retried.
MAX_ATTEMPTS = 4


def _get_key_properties(node: NodeType) -> dict[str, str]:
    """Map each key property of a node to the Cypher expression that derives it from a row."""
    if node is SAMPLE:
        # Item and clock alone would also match a host metric, which has the same label.
        return {"id": "toString(row.fields.itemid) + '_' + toString(row.fields.clock)"}
    return {column: f"row.fields.{column}" for column in node.key}


def _build_node_pattern(variable: str, node: NodeType) -> str:
    key = ", ".join(
        f"{name}: {value}" for name, value in _get_key_properties(node).items()
    )
    return f"({variable}:{node.label} {{{key}}})"


def build_constraint_statement(node: NodeType) -> str:
    """Build a uniqueness constraint on the node key, which also indexes it for MERGE lookups."""
    key = ", ".join(f"n.{name}" for name in _get_key_properties(node))
    return f"CREATE CONSTRAINT IF NOT EXISTS FOR (n:{node.label}) REQUIRE ({key}) IS UNIQUE"


def build_merge_statement(table: NodeType | EdgeType) -> str:
    """Build the Cypher statement that upserts a batch of ``$rows`` from the table."""
    if isinstance(table, NodeType):
        node = _build_node_pattern("n", table)
        return f"UNWIND $rows AS row MERGE {node} SET n += row.fields, n += row.tags"
    match_clauses = f"MATCH {_build_node_pattern('a', table.source)} MATCH {_build_node_pattern('b', table.target)}"
    return f"UNWIND $rows AS row {match_clauses} MERGE (a)-[:{table.label}]->(b)"


def publish(
    graph: Graph, connect: SessionFactory, batch_size: int = 5000, writers: int = 4
) -> dict[str, int]:
    """Upsert all stored nodes, then all edges, and return the number of rows sent per table.

    Executors send the rows over at most ``writers`` sessions per table. Every write is an
    idempotent MERGE, so task retries and reruns after a failure are safe.
    """
    return _publish(graph, {}, connect, batch_size, writers)


def publish_changes(
    graph: Graph, connect: SessionFactory, batch_size: int = 5000, writers: int = 4
) -> dict[str, int]:
    """Like ``publish``, but only for rows added or changed since this last succeeded on the store.

    The checkpoint is committed only after all rows are sent, so after a failure the next call
    resends the same changes.
    """
    sent_counts = _publish(
        graph, graph.progress.get(PUBLISHED, {}), connect, batch_size, writers
    )
    if sent_counts:
        checkpoint = {
            table.name: get_table_folders(graph, table)
            for table in (*NODE_TYPES, *EDGE_TYPES)
        }
        graph.commit(**{PUBLISHED: checkpoint})
    return sent_counts


def _publish(
    graph: Graph,
    checkpoint: Mapping[str, list[str]],
    connect: SessionFactory,
    batch_size: int,
    writers: int,
) -> dict[str, int]:
    nodes, edges = (
        [
            table
            for table in tables
            if get_table_folders(graph, table) != checkpoint.get(table.name, [])
        ]
        for tables in (NODE_TYPES, EDGE_TYPES)
    )
    if unpublished_nodes := [node for node in nodes if not checkpoint.get(node.name)]:
        with connect() as session:
            for node in unpublished_nodes:
                session.run(build_constraint_statement(node))

    def publish_table(table: NodeType | EdgeType) -> int:
        changes_df = get_changes_since(graph, table, checkpoint.get(table.name, []))
        # Serialize in all tasks, then route each shared node's edges to one writer to reduce lock contention.
        lock_table = (
            table.target if isinstance(table, EdgeType) and table.shared else table
        )
        rows = changes_df.select(
            _row_to_json(table), xxhash64(*lock_table.key).alias("lock")
        )
        return _write_batches(
            rows.repartition(writers, "lock"),
            connect,
            build_merge_statement(table),
            batch_size,
        )

    sent_counts = {}
    for tables in (nodes, edges):
        counts = run_in_parallel(
            graph.spark, [partial(publish_table, table) for table in tables]
        )
        sent_counts |= {table.name: count for table, count in zip(tables, counts)}
    return sent_counts


def _row_to_json(table: NodeType | EdgeType) -> Column:
    """Serialize ``change``, ``fields`` and, separately, ``tags``, as a property cannot be a map."""
    tags = create_map().cast("map<string,string>")
    if "tags" in table.columns:
        prefixed_tags = transform_keys(
            "tags", lambda name, _: concat(lit("tag_"), name)
        )
        tags = coalesce(prefixed_tags, tags)
    fields = struct(*(column for column in table.columns if column != "tags"))
    row = struct("change", fields.alias("fields"), tags.alias("tags"))
    return to_json(row, {"ignoreNullFields": "false"})


def _write_batches(
    rows: DataFrame, connect: SessionFactory, statement: str, batch_size: int
) -> int:
    def run_with_retry(session, batch: list[dict]) -> None:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                session.run(statement, rows=batch)
                return
            except Exception:
                if attempt == MAX_ATTEMPTS:
                    raise
                time.sleep(0.05 * 2**attempt)

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with connect() as session:
            for record_batch in record_batches:
                json_rows = record_batch.column(0).to_pylist()
                for start in range(0, len(json_rows), batch_size):
                    # Parsing one JSON array is several times faster than parsing row by row.
                    run_with_retry(
                        session,
                        json.loads(
                            f"[{','.join(json_rows[start : start + batch_size])}]"
                        ),
                    )
                yield pa.record_batch(
                    [pa.array([len(json_rows)], pa.int64())], ["sent"]
                )

    return (
        rows.mapInArrow(send_partition, "sent bigint").agg(F.sum("sent")).first()[0]
        or 0
    )
