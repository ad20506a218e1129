"""End-to-end CLI tests, from initial setup to reports."""

import uuid

import pytest
from pyspark.sql import DataFrameReader

from skyledger.cli.commands import COMMANDS
from skyledger.cli.main import main
from skyledger.plans.tables import FACT
from skyledger.schemas import WEATHER_DATA
from skyledger.sources.extracts import HEADER
from skyledger.warehouse.target import Target
from tests.support import (
    make_response_body,
    assert_same_result,
    utc_timestamp,
    frame,
    raw_row,
    run_spec,
)


@pytest.fixture
def name() -> str:
    return f"t{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, tmp_path, capsys, name):
    """Return a function that runs a CLI command against this test's target and returns its stdout."""

    def run_command(command: str) -> str:
        main([*command.split(), "--root", str(tmp_path), "--target", name])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_command_help_prints_usage(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: skyledger {command}" in capsys.readouterr().out


def test_target_lifecycle(spark, run, name, tmp_path, awkward_dir):
    data_option = f"--data {awkward_dir}"
    assert "LoadReport(loaded=" in run(
        f"setup {data_option} --start 2015-01-01 --end 2025-04-06 --size-gb 2"
    )
    assert "loaded=0, quarantined=0" in run(
        f"daily {data_option} --run-date 2025-04-09"
    )
    for command in (
        f"catch-up {data_option}",
        "clean",
        "compact",
        "merge",
        f"migrate {data_option}",
        f"star {data_option}",
        "history",
    ):
        run(command)
    facts = Target(spark, str(tmp_path), name).read(FACT).select(*FACT.columns)
    assert_same_result(facts, run_spec("facts_from_answers", awkward_dir))
    assert "cloudcover DOUBLE" in run(f"show --table {FACT.name}")
    with pytest.raises(SystemExit, match="1"):
        run(f"test {data_option}")
    assert f"{FACT.name}: {FACT.description}" in run("describe")
    assert f"/{name}/weather_data/v" in run("superseded")
    with pytest.raises(SystemExit, match="no table or view locations"):
        run("report --name area_rollup")
    run(f"mount {data_option} --tables locations")
    assert "Coast" in run("report --name area_rollup")


def test_loads_single_location_from_csv_and_json(run, tmp_path):
    (tmp_path / "extract.csv").write_text(
        f"{HEADER}\n2012-05-01 00:00:00+02:00,1.5,,,,,,,0.2\n"
    )
    (tmp_path / "answer.json").write_text(make_response_body())
    assert "loaded=1, quarantined=0, skipped=1" in run(
        f"load-csv --files {tmp_path}/extract.csv --location-id 1"
    )
    assert "loaded=2" in run(
        f"load-json --files {tmp_path}/answer.json --location-id 1 --timezone Europe/Oslo"
    )
    run("seed")
    assert "Clear sky" in run("show --table dim_weather_codes")


def test_explore_writes_report_to_new_directory(spark, tmp_path, awkward_dir):
    command = f"explore --data {awkward_dir} --start 2016-01-01 --end 2025-03-31 --out {tmp_path}/out --name".split()
    main([*command, "dashboard_refresh"])
    assert_same_result(
        spark.read.parquet(f"{tmp_path}/out"),
        run_spec("dashboard_figures", awkward_dir),
    )
    with pytest.raises(SystemExit, match="takes no end or start"):
        main([*command, "wind_rose"])


def test_load_database_is_idempotent(spark, run, monkeypatch):
    # The JDBC URL is a placeholder; the rows come from the stubbed reader.
    source_df = frame(spark, WEATHER_DATA, [raw_row(utc_timestamp("2020-01-01"))])
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *_, **__: source_df)
    command = "load-database --url jdbc:example:x --table hours --location-id 1 --start 2020-01-01 --end 2020-01-01"
    assert "loaded=1," in run(command) and "loaded=0," in run(command)
