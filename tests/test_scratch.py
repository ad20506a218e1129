"""Test that jobs clean up their own intermediate results and delete nothing else."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from skyledger.cli.main import main
from skyledger.operators.reuse import materialise, materialised, releasing_intermediates
from skyledger.schemas import WEATHER_DATA
from skyledger.streaming.landing import drain, read_stream
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_result,
    utc_timestamp,
    raw_row,
    sorted_rows,
    run_spec,
)


def test_scope_deletes_own_intermediates_and_keeps_result(spark, scratch_labels):
    earlier_df = materialise(spark.range(2), "earlier")
    with releasing_intermediates():
        outer_df = materialise(earlier_df, "outer")
        with releasing_intermediates():
            result_df = materialise(materialise(outer_df, "inner"), "result", keep=True)
        assert scratch_labels() == ["earlier", "outer", "result"]
    materialise(result_df, "later")
    assert scratch_labels() == ["earlier", "later", "result"] and sorted_rows(
        result_df
    ) == [(0,), (1,)]


def test_failed_scope_keeps_only_intermediates_from_other_threads(
    spark, scratch_labels
):
    with pytest.raises(SimulatedCrash), ThreadPoolExecutor(
        1
    ) as pool, releasing_intermediates():
        pool.submit(materialise, materialise(spark.range(1), "own"), "other").result()
        raise SimulatedCrash
    assert scratch_labels() == ["other"]


def test_materialised_context_deletes_only_its_own_data(spark, scratch_labels):
    with materialised(spark.range(1), "brief") as temp_df:
        derived_df = materialise(temp_df, "derived")
    assert scratch_labels() == ["derived"] and sorted_rows(derived_df) == [(0,)]


def test_cli_command_cleans_up_intermediates(
    spark, scratch_labels, awkward_dir, tmp_path, capsys
):
    command = f"explore --data {awkward_dir} --name nearest_locations".split()
    main(command)
    main([*command, "--out", f"{tmp_path}/out"])
    assert "location_id" in capsys.readouterr().out and scratch_labels() == []
    assert_same_result(
        spark.read.parquet(f"{tmp_path}/out"),
        run_spec("nearest_locations", awkward_dir),
    )


def test_micro_batch_cleans_up_intermediates(
    spark, scratch_labels, target, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("landing")
    pq.write_table(
        make_arrow_table(WEATHER_DATA, [raw_row(utc_timestamp("2020-01-01"))]),
        landing_dir / "rows.parquet",
    )
    stream_df = read_stream(spark, str(landing_dir), WEATHER_DATA)
    drain(
        stream_df,
        target,
        WEATHER_DATA,
        lambda batch_df: target.append(WEATHER_DATA, materialise(batch_df, "batch")),
    )
    assert target.read(WEATHER_DATA).count() == 1 and scratch_labels() == []
