"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrame

from staywise.sources import tables

TABLES = {
    table.name: table
    for table in (tables.OUTCOMES, tables.INTAKES, tables.ARRIVALS, tables.DATA_FILES)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(
    path: Path, name: str, rows: Iterable[dict], without: Sequence[str] = ()
) -> None:
    """Write rows of one input table as a Parquet file; values that a row leaves out are null."""
    fields = [field.split() for field in TABLES[name].ddl.split(",")]
    schema = pa.schema(
        {column: _ARROW_TYPES[kind] for column, kind in fields if column not in without}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def collect_rows(frame: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def to_pandas(frame: DataFrame) -> pd.DataFrame:
    return frame.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Equal rows in any order. Floats may differ in their last digits; other columns must identify a row."""
    found, wanted = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(found) == len(wanted)
    for row, wanted_row in zip(found, wanted):
        assert _values_match(row, wanted_row), f"{row} != {wanted_row}"


def to_pandas_with_schema_check(frame: DataFrame, fields: str) -> pd.DataFrame:
    """The rows of a frame that has exactly these columns and types."""
    assert ", ".join(map(" ".join, frame.dtypes)) == fields
    return to_pandas(frame)


def get_query_plan(frame: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as printed:
        frame.explain(mode)
    return printed.getvalue()


def track_task_function_sizes(monkeypatch) -> list[int]:
    """A list that gets the pickled size of every Python function that is sent to tasks from now on."""
    sizes, dumps = [], CloudPickleSerializer.dumps

    def measured(serializer, function):
        sizes.append(len(pickled := dumps(serializer, function)))
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", measured)
    return sizes


def _row_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float | list)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
