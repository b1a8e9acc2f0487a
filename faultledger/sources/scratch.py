"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from faultledger.session import is_single_machine
from faultledger.sources.files import locate

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Directories allocated within the innermost ``scratch_scope``. Cleanup only ever deletes these.
_scoped_folders: ContextVar[list[str]] = ContextVar("own_folders")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path nobody has used yet, inside the shared folder that ``spark.checkpoint.dir`` names.

    All paths of one application lie under ``faultledger-<application id>``, so that the cluster's retention
    can clear them together with Spark's own checkpoints.
    """
    app_id = spark.sparkContext.applicationId
    path = f"{_get_scratch_root(spark).rstrip('/')}/faultledger-{app_id}/{prefix}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage, so losing an executor does not recompute upstream stages. It also gives Spark
    accurate size statistics, so a downstream join broadcasts the table only if it is actually small.
    """
    path = new_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Consume any results inside the block."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            fs, hadoop_path = locate(spark, folder)
            fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(
        prefix="faultledger-", ignore_cleanup_errors=True
    )
