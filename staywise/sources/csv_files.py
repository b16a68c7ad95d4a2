"""Read CSV exports and delivery folders from a file system."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    element_at,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from staywise import schema
from staywise.functions.text import HEADER_SEPARATOR_PATTERN
from staywise.sources import files
from staywise.sources.csv_text import normalize_nulls, split_fields
from staywise.sources.scratch import materialize_with_metrics

_log = logging.getLogger(__name__)
_CORRUPT_RECORD = "_misshapen_record"


class CsvExport(NamedTuple):
    """An export's valid records, plus the ``file`` and ``overlong_record`` of each quarantined record.

    Records with more fields than the header are quarantined because their values may be in the wrong columns.
    """

    records: DataFrame
    set_aside: DataFrame


def find_latest_file(spark: SparkSession, pattern: str) -> str:
    """Return the most recently modified file matching a glob pattern, breaking ties by smallest path."""
    matches = files.glob(spark, pattern)
    if not matches:
        raise FileNotFoundError(f"no file matches {pattern}")
    return min(matches, key=lambda match: (-match.modified_millis, match.path)).path


def read_outcome_csv(spark: SparkSession, pattern: str) -> CsvExport:
    """Read outcomes from one or more exports with the same header. Missing columns are not added."""
    if not files.glob(spark, pattern):
        raise FileNotFoundError(f"no file matches {pattern}")
    return _read_export(
        spark,
        pattern,
        "outcome_row",
        schema.OUTCOME_HEADERS,
        schema.REQUIRED_OUTCOME_HEADERS,
        str,
    )


def read_intake_csv(spark: SparkSession, pattern: str) -> CsvExport:
    """Read intakes from the latest matching file, normalizing its header names."""
    valid_df, quarantined_df = _read_export(
        spark,
        files.escape_glob(find_latest_file(spark, pattern)),
        "intake_row",
        {name: name for name in schema.INTAKE_COLUMNS},
        schema.REQUIRED_INTAKE_COLUMNS,
        lambda header: re.sub(HEADER_SEPARATOR_PATTERN, "_", header.lower()).strip("_"),
    )
    return CsvExport(
        schema.with_optional_columns(valid_df, schema.OPTIONAL_INTAKE_COLUMNS),
        quarantined_df,
    )


def read_delivery_folders(spark: SparkSession, root: str) -> DataFrame:
    """Build the ``data_files`` table from the files directly inside each subfolder of ``root``."""
    if not files.exists(spark, root):
        raise FileNotFoundError(f"delivery folder not found at {root}")
    path = col("path")
    return spark.read.load(
        f"{files.escape_glob(root)}/*/*", format="binaryFile"
    ).select(
        monotonically_increasing_id().alias("file_id"),
        element_at(split(path, "/"), -2).alias("folder"),
        substring_index(path, "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").cast("string").alias("file_text"),
    )


def _read_export(
    spark: SparkSession,
    pattern: str,
    row_id_col: str,
    column_map: Mapping[str, str],
    required: Sequence[str],
    normalize_header: Callable[[str], str],
) -> CsvExport:
    """Parse the export once, reading every field as a string. Row IDs increase within each file."""
    header = [name or "" for name in spark.read.csv(pattern, escape='"').first() or ()]
    # Spark can only validate this header against every file if its column names are distinct.
    is_distinct = len({name.lower() for name in header if name}) == len(header)
    fields = [
        StructField(name if is_distinct else f"_c{i}", StringType())
        for i, name in enumerate(header)
    ]
    options = {
        "multiLine": _has_quoted_line_breaks(spark, pattern),
        "enforceSchema": not is_distinct,
    }
    # Disable column pruning: the parser only detects extra fields when it reads all columns.
    options |= {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD,
        "columnPruning": False,
        "header": True,
        "escape": '"',
    }
    raw_df = spark.read.options(**options).csv(
        pattern, StructType(fields).add(_CORRUPT_RECORD, StringType())
    )
    normalized_header = [normalize_header(name) for name in header]
    name_by_index = {
        normalized_header.index(name): name
        for name in column_map
        if name in normalized_header
    }
    renamed_df = raw_df.select(
        "*", "_metadata.file_path", "_metadata.file_modification_time"
    ).toDF(
        *[name_by_index.get(i, f"_unused{i}") for i in range(len(header))],
        _CORRUPT_RECORD,
        "file",
        "received_at",
    )
    has_extra_fields = array_size(split_fields(col(_CORRUPT_RECORD))) > len(header)
    parsed_df = schema.require_columns(renamed_df, required, pattern).select(
        monotonically_increasing_id().alias(row_id_col),
        *[
            normalize_nulls(source).alias(name)
            for source, name in column_map.items()
            if source in normalized_header
        ],
        col("received_at").cast("timestamp_ntz"),
        "file",
        when(has_extra_fields, col(_CORRUPT_RECORD)).alias("overlong_record"),
    )
    materialized_df, (overlong_count,) = materialize_with_metrics(
        parsed_df, "export", count("overlong_record")
    )
    if overlong_count:
        _log.warning(
            "%s: %d records have more fields than the header and are set aside",
            pattern,
            overlong_count,
        )
    return CsvExport(
        materialized_df.filter(isnull("overlong_record")).drop(
            "file", "overlong_record"
        ),
        materialized_df.select("file", "overlong_record").dropna(),
    )


def _has_quoted_line_breaks(spark: SparkSession, pattern: str) -> bool:
    """Return whether any line has an unclosed quote. Files with such lines cannot be split across tasks."""
    return (
        not spark.read.text(pattern)
        .filter(regexp_count("value", lit('"')) % 2 == 1)
        .isEmpty()
    )
