"""Merge nodes and edges into the stored graph and query it."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, struct

from fleetlens.operators import audit
from fleetlens.operators.joins import (
    filter_to_scope,
    prefilter_for_batch,
    with_join_hint,
    left_join_skewed,
    with_found_flag,
)
from fleetlens.session import run_in_parallel, materialize, staged
from fleetlens.store import layers
from fleetlens.store.model import EDGE_TYPES, NODE_TYPES, EdgeType, NodeType
from fleetlens.store.tables import Store, Table, WriteResult


@dataclass(frozen=True)
class NodeBatch:
    """Node rows to upsert, one per key. Properties in ``keep`` are set only on insert."""

    table: NodeType
    rows: DataFrame
    keep: tuple[str, ...] = ()


@dataclass(frozen=True)
class EdgeBatch:
    """Source and target key pairs to insert as edges.

    With ``make_target``, a missing target node is created if its source node exists.
    """

    table: EdgeType
    rows: DataFrame
    make_target: bool = False


GraphBatch = list[NodeBatch | EdgeBatch]


class Graph(Store):
    """A store for the fleet graph's node and edge tables."""

    def create_all(self) -> None:
        """Create any missing node and edge tables as empty tables."""
        for table in (*NODE_TYPES, *EDGE_TYPES):
            self.create(table)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or selected partitions, with its delta layers applied."""
        return self.current(table, partitions).selectExpr(*table.columns)

    def current(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the partition column to allow partition pruning."""
        return layers.read_merged_layers(
            self, table, layers.get_table_folders(self, table, partitions)
        )

    def upsert(self, table: Table, *batches: DataFrame, **options) -> WriteResult:
        """Upsert by key. The largest node tables use delta layers to avoid rewriting folders."""
        if layers.is_layered(table):
            return layers.merge(self, table, batches, **options)
        return super().upsert(table, *batches, **options)

    def merge(self, graph_batch: GraphBatch) -> None:
        """Upsert all nodes in ``graph_batch``, then add its edges. The merge is idempotent.

        Each table's batches are applied in order and written once; tables are written in parallel.
        Inserting a node also promotes its pending edges, regardless of their age.
        """
        node_batches, edge_batches = (
            _group_by_table(graph_batch, batch_type)
            for batch_type in (NodeBatch, EdgeBatch)
        )
        run_in_parallel(
            self.spark,
            [partial(self._upsert_nodes, *entry) for entry in node_batches.items()],
        )
        run_in_parallel(
            self.spark,
            [partial(self._add_edges, *entry) for entry in edge_batches.items()],
        )

    def having(self, rows: DataFrame, node: NodeType) -> DataFrame:
        """Filter ``rows`` to those whose key exists in the ``node`` table."""
        node_keys = self.read_near(node, rows).select(*node.key)
        return rows.join(with_join_hint(node_keys), list(node.key), "left_semi")

    def link_new(self, edge: EdgeType, targets: DataFrame) -> None:
        """Append edges for newly inserted ``targets``, which must include the source key."""
        if not self.folders(edge.source):
            if edge.pending:
                self.write(edge.pending, targets)
            return
        source_keys = self.read(edge.source).select(*edge.source.key)
        with staged(_find_missing_keys(targets, source_keys)) as missing_keys:
            pairs = with_found_flag(targets.select(*edge.key), missing_keys, "linked")
            routes = [(edge, pairs.filter("linked"))]
            routes += (
                [(edge.pending, pairs.filter("NOT linked"))] if edge.pending else []
            )
            run_in_parallel(
                self.spark, [partial(self.write, *route) for route in routes]
            )

    def with_edges(self, edge: EdgeType) -> DataFrame:
        """Left join targets to their edges. The source key is null for targets with no edge."""
        targets = self.read(edge.target)
        edges = self.read(edge)
        join_keys = list(edge.target.key)
        if edge.shared:
            return left_join_skewed(targets, edges, join_keys)
        return targets.join(with_join_hint(edges), join_keys, "left")

    def with_linked(self, edge: EdgeType) -> DataFrame:
        """Return the targets of a non-shared edge type, flagged ``linked`` if they have an edge.

        If the target key contains the source key, as with an item's trends, the flag depends only
        on the source. The large target table is then joined to the few source keys without edges.
        """
        targets = self.read(edge.target)
        edges = self.read(edge)
        join_keys = list(edge.target.key)
        if set(edge.source.key) <= set(join_keys):
            unlinked_keys = _find_missing_keys(
                targets, edges.select(*edge.source.key).distinct()
            )
            return with_found_flag(targets, materialize(unlinked_keys), "linked")
        # Force a sort-merge join: sorted keys compress so well that Spark would
        # underestimate the table size and broadcast millions of rows.
        linked_keys = (
            edges.select(*join_keys).hint("merge").withColumn("linked", lit(True))
        )
        return targets.join(linked_keys, join_keys, "left").fillna({"linked": False})

    def traverse(
        self,
        edge: EdgeType,
        source: Mapping[str, Any] | None = None,
        target: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Traverse one hop, returning ``source`` and ``target`` structs for each matching edge.

        The ``source`` and ``target`` arguments are column equality filters on the endpoints.
        """
        edges = self.read(edge)
        endpoints = {"source": (edge.source, source), "target": (edge.target, target)}
        for role, (node, filters) in endpoints.items():
            nodes = self.read(node)
            for column, value in (filters or {}).items():
                nodes = nodes.filter(col(column) == value)
            endpoint_df = nodes.select(*node.key, struct(*node.columns).alias(role))
            edges = edges.join(endpoint_df, list(node.key))
        return edges.select("source", "target")

    def counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return the row count (``total``) per table (``element``), including empty tables."""
        return audit.count_rows_by_table(
            {t.name: self.read(t) for t in tables}, "element", "total"
        )

    def key_violations(self) -> DataFrame:
        """Find duplicate keys in the node tables. Merges never produce duplicates."""
        return audit.union_all(
            audit.find_unique_key_violations(node.name, self.read(node), node.key)
            for node in NODE_TYPES
        )

    def dangling_edges(self) -> DataFrame:
        """Count edges with a missing endpoint per edge type. Merges never produce these."""
        dangling = {}
        for edge in EDGE_TYPES:
            rows = self.read(edge)
            for flag_column, node in (
                ("has_source", edge.source),
                ("has_target", edge.target),
            ):
                endpoint_keys = (
                    self.read(node)
                    .select(*node.key, lit(True).alias(flag_column))
                    .distinct()
                )
                rows = rows.join(endpoint_keys, list(node.key), "left")
            dangling[edge.name] = rows.filter(
                isnull("has_source") | isnull("has_target")
            )
        return audit.count_rows_by_table(dangling, "element", "total")

    def pending_edges(self) -> DataFrame:
        """Count pending edges per edge type and missing source key (``missing_id``)."""
        return audit.union_all(
            self.read(edge.pending)
            .groupBy(
                lit(edge.name).alias("element"),
                col(*edge.source.key).alias("missing_id"),
            )
            .agg(count("*").alias("edges"))
            for edge in EDGE_TYPES
            if edge.pending
        )

    def _upsert_nodes(self, node: NodeType, batches: list[NodeBatch]) -> None:
        insert_only_columns = {column for batch in batches for column in batch.keep}
        write_result = self.upsert(
            node, *(batch.rows for batch in batches), keep=insert_only_columns
        )
        pending_edge_types = (
            edge for edge in EDGE_TYPES if edge.source is node and edge.pending
        )
        for edge in pending_edge_types if write_result.inserts else ():
            if self.folders(edge.pending):
                self._release(
                    edge, self.scan(node, write_result.folders).select(*node.key)
                )

    def _release(self, edge: EdgeType, source_keys: DataFrame) -> None:
        """Move edges matching ``source_keys`` from the pending table to the edge table."""
        with staged(
            filter_to_scope(self.read(edge.pending), source_keys)
        ) as resolved_edges:
            if not resolved_edges.isEmpty():
                self.upsert(edge, resolved_edges)
                self.replace(edge.pending, resolved_edges, resolved_edges.limit(0))

    def _add_edges(self, edge: EdgeType, batches: list[EdgeBatch]) -> None:
        pairs = audit.union_all(
            batch.rows.select(*edge.key) for batch in batches
        ).distinct()
        if edge.pending:
            self._add_or_hold_edges(edge, pairs)
            return
        pairs = self.having(pairs, edge.source)
        if any(batch.make_target for batch in batches):
            self.upsert(edge.target, pairs.select(*edge.target.key).distinct())
        self.upsert(edge, self.having(pairs, edge.target))

    def _add_or_hold_edges(self, edge: EdgeType, pairs: DataFrame) -> None:
        with staged(pairs) as pairs:
            join_keys = edge.target.key
            target_keys = prefilter_for_batch(
                self.read_near(edge.target, pairs).select(*join_keys), pairs, *join_keys
            )
            routes = self._routed(
                edge,
                pairs.join(with_join_hint(target_keys), list(join_keys), "left_semi"),
            )
            run_in_parallel(
                self.spark, [partial(self.upsert, *route) for route in routes]
            )

    def _routed(
        self, edge: EdgeType, pairs: DataFrame
    ) -> list[tuple[Table, DataFrame]]:
        """Route pairs to the edge table if their source exists, else to its pending table, if any."""
        join_keys = list(edge.source.key)
        source_keys = with_join_hint(self.read(edge.source).select(join_keys))
        joins = [(edge, "left_semi")] if self.folders(edge.source) else []
        joins += [(edge.pending, "left_anti")] if edge.pending else []
        return [
            (table, pairs.join(source_keys, join_keys, join_type))
            for table, join_type in joins
        ]


def _find_missing_keys(rows: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the distinct keys in ``rows`` that are absent from ``existing_keys``."""
    return (
        rows.select(existing_keys.columns)
        .distinct()
        .join(with_join_hint(existing_keys), existing_keys.columns, "left_anti")
    )


def _group_by_table(graph_batch: GraphBatch, batch_type: type) -> dict[Table, list]:
    batches_by_table: dict[Table, list] = {}
    for batch in graph_batch:
        if isinstance(batch, batch_type):
            batches_by_table.setdefault(batch.table, []).append(batch)
    return batches_by_table
