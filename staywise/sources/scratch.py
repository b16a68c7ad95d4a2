"""Materialize intermediate tables in shared storage and collect small results with a size check."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywise.sources import files

# Maps each shared folder used so far to this process's scratch subfolder.
_app_folders: dict[str, str] = {}
_app_folders_lock = Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


class ResultTooLargeError(ValueError):
    """Raised when a result that must be small, such as a vocabulary, exceeds its size limit."""


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = f"file:{tempfile.gettempdir()}/staywise-{uuid.uuid4().hex}"
        files.make_temporary_folder(spark, temp_folder)
        sc.setCheckpointDir(temp_folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    with _app_folders_lock:
        shared_root = shared_folder(spark)
        if shared_root not in _app_folders:
            app_folder = f"{shared_root}/staywise-scratch-{uuid.uuid4().hex}"
            files.make_temporary_folder(spark, app_folder)
            _app_folders[shared_root] = app_folder
        return f"{_step_folder.get() or _app_folders[shared_root]}/{name}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope intermediate tables to a new folder that is deleted when the block exits, as streaming jobs require."""
    folder = scratch_path(spark, "step")
    cleanup = files.make_temporary_folder(spark, folder)
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        cleanup()


def materialize(df: DataFrame, name: str, max_rows_per_file: int = 0) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back so that it is computed only once.

    This truncates the lineage, survives executor loss and allows column pruning in downstream steps.
    For very wide rows, set ``max_rows_per_file`` to keep read batches small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))


def materialize_with_metrics(
    df: DataFrame, name: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregate metrics observed over all rows during the write."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"measure_{i}") for i, metric in enumerate(metrics)]
    return materialize(df.observe(observation, *aliased_metrics), name), list(
        observation.get.values()
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike :func:`materialize`, this preserves partitioning and row order."""
    spark = df.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def collect_bounded(df: DataFrame, max_rows: int, context: str) -> list[Row]:
    """Collect all rows to the driver. Above ``max_rows``, raise ``ResultTooLargeError`` instead of truncating."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ResultTooLargeError(f"{context}: more than {max_rows} rows")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted values, embedded in the plan so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
