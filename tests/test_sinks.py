"""Test exporting the graph to CSV and publishing it to a graph database."""

import json
import time
from contextlib import nullcontext
from types import SimpleNamespace
from uuid import uuid4

import pytest

from fleetlens.operators import loads
from fleetlens.plans.common import merge_loads
from fleetlens.sinks import csv_files, graph_database
from fleetlens.sources import ParquetSource
from fleetlens.store import model
from tests.fleet import NOW


@pytest.fixture(scope="module")
def graph(spark, odd_tables):
    source = ParquetSource(spark, odd_tables)
    host_loads = (
        loads.import_hosts(source)
        + loads.import_tags(source)
        + loads.sync_hosts(source, NOW)
    )
    return merge_loads(spark, None, host_loads + loads.sync_tags(source))


def test_csv_round_trip_preserves_strings_nulls_and_maps(spark, graph, tmp_path):
    csv_files.export_csv(graph, str(tmp_path), [model.HOST_TAG, model.HOST_GROUP])
    for node in (model.HOST, model.TAG, model.GROUP):
        exported_df = csv_files.read_nodes(spark, str(tmp_path), node).drop("node_id")
        assert (
            exported_df.sort(*node.key).collect()
            == graph.read(node).sort(*node.key).collect()
        )
    headers = {
        file.read_text().partition("\n")[0] for file in tmp_path.glob("TEM_TAG/*.csv")
    }
    assert headers == {":START_ID(Host),:END_ID(Tag),:TYPE"}


def test_csv_export_does_not_overwrite_existing_output(graph, tmp_path):
    (tmp_path / "Host").mkdir()
    with pytest.raises(Exception, match="already exists"):
        csv_files.export_csv(graph, str(tmp_path), [model.HOST_TAG])


def test_statements_merge_by_key():
    assert graph_database.build_merge_statement(model.HOST_TAG) == (
        "UNWIND $rows AS row MATCH (a:Host {hostid: row.fields.hostid}) "
        "MATCH (b:Tag {chave: row.fields.chave, valor: row.fields.valor}) MERGE (a)-[:TEM_TAG]->(b)"
    )
    assert graph_database.build_constraint_statement(model.HOST_METRIC) == (
        "CREATE CONSTRAINT IF NOT EXISTS FOR (n:Metrica) "
        "REQUIRE (n.hostid, n.itemid, n.clock) IS UNIQUE"
    )


def test_publish_retries_failed_transactions_and_sends_all_nodes_before_edges(
    graph, tmp_path
):
    def connect():
        """Return a fake session that fails its first batch and logs all other calls to files."""
        failures = [TimeoutError()]

        def run(statement, rows=()):
            if rows and failures:
                raise failures.pop()
            (tmp_path / f"{time.time_ns()}-{uuid4()}").write_text(
                json.dumps([statement, rows])
            )

        return nullcontext(SimpleNamespace(run=run))

    published_counts = graph_database.publish(graph, connect, batch_size=7)

    calls = [json.loads(file.read_text()) for file in sorted(tmp_path.iterdir())]
    phases = [
        ("UNWIND" in statement) + ("MATCH" in statement) for statement, _ in calls
    ]
    assert phases == sorted(phases) and set(phases) == {0, 1, 2}
    assert max(len(rows) for _, rows in calls) == 7
    for table in (model.HOST, model.TAG, model.HOST_TAG):
        statement = graph_database.build_merge_statement(table)
        received_rows = [
            row["fields"] for query, rows in calls if query == statement for row in rows
        ]
        stored_rows = [row.asDict() for row in graph.read(table).drop("tags").collect()]
        assert sorted(received_rows, key=repr) == sorted(stored_rows, key=repr)
        assert published_counts[table.name] == len(stored_rows)
    assert any(
        row["tags"].get("tag_name") == "other" for _, rows in calls for row in rows
    )
