"""Checkpointing and caching helpers that avoid recomputing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/skyledger/{label}_{uuid.uuid4().hex}"


def materialise(rows: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating lineage without using executor storage.

    Inside ``releasing_intermediates``, the files are deleted when the block exits unless ``keep`` is true.
    """
    folder = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(folder, compression="zstd")
    if not keep and (stack := _cleanup_stack.get()):
        stack.callback(_delete_folder, rows.sparkSession, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, even after an error, delete the directories that ``materialise`` wrote in this block and thread.

    Results must therefore be saved or displayed inside the block. Nested blocks delete only their own directories.
    """
    with ExitStack() as stack, _cleanup_scope(stack):
        yield


@contextmanager
def materialised(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialise ``rows`` for the duration of a ``with`` block and delete the files on exit."""
    with ExitStack() as stack:
        with _cleanup_scope(stack):
            materialised_df = materialise(rows, label)
        yield materialised_df


@contextmanager
def _cleanup_scope(releases: ExitStack) -> Iterator[None]:
    token = _cleanup_stack.set(releases)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expression`` exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It cannot
    inline through a generator, so the value is exploded from a one-element array.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))
