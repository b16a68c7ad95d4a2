"""Raw file I/O for Spark tasks: byte-range reads and direct writes on any file system that Arrow supports."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, least

from staywise.llm.frames import index_range
from staywise.sources.task_files import resolve


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``size`` of non-empty files in a directory or matching a glob, without reading them."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("path", col("length").alias("size"))


def split_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split files into ``path, size, start, end`` byte ranges, skipping duplicates, empty files and nulls."""
    distinct_files = files.select("path", col("size").cast("long")).dropna().distinct()
    ranges = distinct_files.select(
        "*", explode(index_range(ceil(col("size") / range_bytes))).alias("number")
    )
    start = col("number") * range_bytes
    return ranges.select(
        "path",
        "size",
        start.alias("start"),
        least(start + range_bytes, "size").alias("end"),
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = resolve(path)
    return file_system.open_input_file(location)


def create_file(path: str) -> pa.NativeFile:
    """Create a file and its parent directories, and return an uncompressed output stream."""
    file_system, location = resolve(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(
        location, compression=None, buffer_size=1 << 20
    )
