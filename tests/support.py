"""Test helpers for building small synthetic inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUT_TABLES, MEASURES, Table
from skyledger.specs import get_spec_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}
NAN = math.nan


def utc_timestamp(iso_string: str, hours: float = 0) -> dt.datetime:
    """Return ``iso_string`` plus ``hours`` as a naive UTC datetime, matching ``sorted_rows`` timestamps."""
    return dt.datetime.fromisoformat(iso_string) + dt.timedelta(hours=hours)


def raw_row(
    date: dt.datetime | None,
    temperature: float | None = 1.0,
    location_id: int = 1,
    **columns,
) -> dict:
    defaults = {"ingested_at": utc_timestamp("2025-01-01")}
    return (
        defaults
        | {"location_id": location_id, "date": date, "temperature_2m": temperature}
        | columns
    )


def location_row(
    location_id: int, latitude: float = 60.0, longitude: float = 25.0, **columns
) -> dict:
    return {
        "location_id": location_id,
        "latitude": latitude,
        "longitude": longitude,
        "timezone": "UTC",
    } | columns


def make_response_body(
    times: Iterable[str | None] = ("2025-04-07T00:00", "2025-04-07T01:00"), **overrides
) -> str:
    """Build a JSON response body with each measure defaulting to 1.5. Pass ``...`` to omit an array."""
    times = list(times)
    hourly = {"time": times} | dict.fromkeys(MEASURES, [1.5] * len(times)) | overrides
    return json.dumps(
        {
            "latitude": 60.0,
            "hourly": {
                name: values for name, values in hourly.items() if values is not ...
            },
        }
    )


def make_envelope(body: object, code: object = 200) -> str:
    return json.dumps({"code": code, "body": body})


def response_row(
    response_id: int, day: str = "2025-04-07", temperature: float = 1.5, **columns
) -> dict:
    """Build a valid daily response row for the first three hours of ``day``, unless ``content`` is overridden."""
    body = make_response_body(
        (f"{day}T0{hour}:00" for hour in range(3)), temperature_2m=[temperature] * 3
    )
    return {
        "response_id": response_id,
        "location_id": 1,
        "search_day": utc_timestamp(day).date(),
        "timezone": "UTC",
        "fetched_at": utc_timestamp(day, hours=48),
        "content": make_envelope(body),
    } | columns


def series_row(
    series_id: int, start: str, temperatures: list[float], step_s: int = 3600, **columns
) -> dict:
    """Build a valid range response row that uses ``temperatures`` as the values of every variable."""
    start_s = int(utc_timestamp(start).replace(tzinfo=dt.timezone.utc).timestamp())
    variables = list(columns.get("variables", MEASURES))
    return (
        {
            "series_id": series_id,
            "location_id": 1,
            "fetched_at": utc_timestamp("2025-04-08"),
            "start_s": start_s,
            "end_s": start_s + len(temperatures) * step_s,
            "step_s": step_s,
            "series_values": [temperatures] * len(variables),
        }
        | columns
        | {"variables": variables}
    )


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the table's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_inputs(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables not given in ``rows`` are empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def run_spec(name: str, data_dir: str) -> pa.Table:
    """Run the SQL spec ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(get_spec_sql(name)).to_arrow_table()


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with naive UTC timestamps and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = to_arrow(result)
    return in_order(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two row lists are equal, comparing floats to within 1e-9 absolute or 1e-12 relative."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns, types and rows, ignoring row order."""
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"found\n{actual.schema}\nexpected\n{expected.schema}"
    assert_same_rows(sorted_rows(actual), sorted_rows(expected))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``SimulatedCrash`` on call number ``call``, and assert that the block fails."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, crash_on_nth_call)
        yield


def list_data_files(rows: DataFrame) -> set[str]:
    """Return the data files backing a stored table. Rewritten files get new names."""
    return set(rows.inputFiles())


@contextmanager
def without_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution so a plan's tasks and row counts can be inspected."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def count_operator_output_rows(executed_df: DataFrame, operator_name: str) -> int:
    """Sum the output rows of matching plan operators. The plan must have run under ``without_adaptive_execution``."""

    def sum_output_rows(node) -> int:
        row_count = (
            node.metrics().apply("numOutputRows").value()
            if operator_name in node.nodeName()
            else 0
        )
        return row_count + sum(
            sum_output_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_output_rows(executed_df._jdf.queryExecution().executedPlan())
