"""Tests for the command-line interface."""

import csv
import shlex

import pytest

from fleetlens.catalog import JOBS
from fleetlens.cli import build_parser, main
from fleetlens.functions.clock import DAY
from tests.fleet import NOW


def run(command: str) -> None:
    main(shlex.split(command))


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name.replace("_", "-"), "--help"])
        assert "--save" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    sync_args = parse(
        "sync-cycle --source a --store b --no-with-samples --backfill-days 3".split()
    )
    assert (sync_args.with_samples, sync_args.backfill_days) == (False, 3)
    merge_args = parse(
        "merge-host-metric-runs --source a --store b --hours-ago 24 0".split()
    )
    assert merge_args.hours_ago == [24, 0]


def test_collect_then_report_from_the_store(spark, fleet, store, tmp_path, caplog):
    fleet.measured(1, [10.0, 20.0, 60.0], step=20 * DAY)
    run(
        f"collect-host-metrics --source {fleet.write()} --store {store} --now {NOW} --days 99"
    )
    assert "samples per kind: {'cpu': 3}" in caplog.text
    assert caplog.text.count("stored: ") == 3

    output_dir = tmp_path / "report"
    report_command = (
        f"cpu-by-host --from-store {store} --now {NOW} --lookback '1 month'"
    )
    run(f"{report_command} --save {output_dir} --format csv")
    (file,) = output_dir.glob("*.csv")
    (row,) = csv.DictReader(file.read_text().splitlines())
    assert (row["host"], row["cpu_media_percent"]) == ("host-1", "40.0")


def test_graph_can_be_queried_with_sql(spark, fleet, store, capsys):
    for hostid, stage in enumerate(["live", "test"]):
        fleet.host(hostid)
        fleet.add("host_tags", (hostid, "stage", stage))
    run(f"load-tags --source {fleet.write()} --store {store}")
    query = "SELECT host FROM Host JOIN TEM_TAG USING (hostid) WHERE valor = 'live'"
    run(f'store-query --store {store} --sql "{query}"')
    stdout = capsys.readouterr().out
    assert "host-0" in stdout and "host-1" not in stdout


def test_stream_processes_available_data_and_prints_result(spark, fleet, store, capsys):
    fleet.event(4711, 7, NOW)
    run(f"stream-trigger-state --source {fleet.write()} --store {store}")
    assert "|4711" in capsys.readouterr().out


def test_invalid_input_exits_with_error_message(spark, store, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(f"trim-store --store {store}")
    assert "there is no store at" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        run("cpu-by-host --source anywhere --lookback '2 moons'")
    assert "unknown unit" in capsys.readouterr().err
