"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from skyledger.operators import dedupe, joins, reuse, skew
from skyledger.session import build_session
from skyledger.warehouse import layout
from skyledger.warehouse.layout import PartitionLayout
from skyledger.warehouse.target import Target
from tests.awkward import make_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def open_target(spark, tmp_path):
    """Return a factory that opens this test's targets, using a new database per call to simulate a new session."""

    def _open_target(name: str = "dev") -> Target:
        return Target(
            spark,
            str(tmp_path / "targets"),
            name,
            PartitionLayout("month"),
            f"test_{uuid.uuid4().hex}",
        )

    return _open_target


@pytest.fixture
def target(open_target) -> Target:
    return open_target()


@pytest.fixture
def scratch_labels(spark, monkeypatch, tmp_path_factory):
    """Set up an isolated scratch directory and yield a function that lists the labels of its entries."""
    # The real config cannot be changed on a running session, so substitute a test-only key.
    conf_key = "skyledger.test.scratch"
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(reuse, "CHECKPOINT_SETTING", conf_key)
    spark.conf.set(conf_key, str(scratch_dir))
    yield lambda: sorted(
        path.name.rpartition("_")[0] for path in scratch_dir.glob("skyledger/*")
    )
    spark.conf.unset(conf_key)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that every lookup table is treated as too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_large(monkeypatch, no_broadcast):
    """Force the large-table plans for partitioning, file splitting, deduplication and skew, with no broadcasts."""
    monkeypatch.setattr(layout, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(layout, "FILE_BYTES", 1)
    monkeypatch.setattr(layout, "MAX_SHARES", 2)
    monkeypatch.setattr(dedupe, "LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "CROWDED_ABOVE", 3)
    monkeypatch.setattr(joins, "HOT_ABOVE", 3)
