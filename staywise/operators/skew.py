"""Hot key detection and range partitioning for skewed data.

Sampling only affects how work is distributed. An unrepresentative sample can slow a job but never changes results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    expr,
    get,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from staywise.session import shuffle_partitions

# A key or group with more rows than this is split across multiple tasks.
TASK_ROWS = 100_000
SLICE = "_slice"

_HOT_KEY_SAMPLE_ROWS = 100
_MAX_HOT_KEYS = 10_000
_SAMPLE_ROWS_PER_SLICE = 10
_SLICES_PER_TASK = 6
_MAX_SLICES = 20_000


class HotKeys(NamedTuple):
    """A predicate matching rows with hot keys, and the estimated number of matching rows."""

    condition: Column
    rows: int


@dataclass(frozen=True)
class RangeSlices:
    """Contiguous ranges of the sort key ``position``, numbered 0 to ``last``. Rows with a null key go to slice 0.

    The arrays have one entry per slice after the first: ``cuts`` holds its lower bound, ``anchors`` the last
    sampled anchor row at or before that bound, and ``last_sharing`` the last slice with the same anchor.
    The arrays are constant, so slice assignment is deterministic across scans and task retries.
    """

    position: Column
    last: int
    cuts: Column
    anchors: Column
    last_sharing: Column

    def number(self, df: DataFrame) -> DataFrame:
        """Add a ``SLICE`` column with each row's slice ID."""
        return self._search(df).drop("_position")

    def overlap(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``SLICE`` that contains it when slices are extended back to their anchors."""
        is_shared = col("_position") >= get(self.anchors, SLICE)
        slice_ids = sequence(
            SLICE, when(is_shared, get(self.last_sharing, SLICE)).otherwise(col(SLICE))
        )
        sliced_df = self._search(df).withColumn(SLICE, slice_ids).drop("_position")
        # The array is never empty. With ``explode``, Spark would add a non-empty check that repeats the whole search.
        return sliced_df.withColumn(SLICE, explode_outer(SLICE))

    def _search(self, df: DataFrame) -> DataFrame:
        """Binary search the slice boundaries, using one projection per step to stay within Spark codegen."""
        position = col("_position")
        current_slice = col(SLICE)
        df = df.withColumns({"_position": self.position, SLICE: lit(0)})
        for bit in reversed(range(self.last.bit_length())):
            candidate_slice = current_slice + (1 << bit)
            should_advance = position >= try_element_at(self.cuts, candidate_slice)
            df = df.withColumn(
                SLICE, when(should_advance, candidate_slice).otherwise(current_slice)
            )
        return df


def find_hot_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], task_rows: int = TASK_ROWS
) -> HotKeys | None:
    """Find keys estimated to have more than ``task_rows`` rows across ``dfs``, or return None if there are none.

    Keys are counted in a small sample and identified by a 64-bit hash to keep the predicate compact. Only
    the 10,000 most frequent are included; any other key accounts for less than 0.01% of the rows.
    """
    key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / task_rows)
    hot_key_counts = (
        _sample(dfs, keys, fraction)
        .groupBy(expr(key_hash_sql))
        .count()
        .where(col("count") > task_rows * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return None
    hashes, counts = zip(*hot_key_counts)
    condition = expr(
        f"{key_hash_sql} IN ({', '.join(f'{value}L' for value in hashes)})"
    )
    return HotKeys(condition, int(sum(counts) / fraction))


def compute_range_slices(
    dfs: Sequence[DataFrame],
    order_by: Sequence[str],
    estimated_rows: int,
    task_rows: int = TASK_ROWS,
    *,
    among: Column | None = None,
    is_anchor: Column | None = None,
) -> RangeSlices:
    """Compute sort key ranges that evenly partition the roughly ``estimated_rows`` rows matching ``among``.

    Boundaries are estimated from a sample of ten rows per slice, and there are at most 20,000 slices.
    """
    spark = dfs[0].sparkSession
    num_slices = min(
        max(
            _SLICES_PER_TASK * shuffle_partitions(spark),
            math.ceil(estimated_rows / task_rows),
        ),
        _MAX_SLICES,
    )
    sample_size = num_slices * _SAMPLE_ROWS_PER_SLICE
    among = lit(True) if among is None else among
    sample_df = _sample(dfs, order_by, min(1.0, sample_size / estimated_rows))
    sample_table = (
        sample_df.where(among)
        .orderBy(*order_by)
        .limit(2 * sample_size)
        .select(struct(*order_by), lit(True) if is_anchor is None else is_anchor)
        .toArrow()
    )
    key_type = sample_df.schema.toNullable()
    sampled_keys = sample_table[0].cast(to_arrow_type(key_type)).combine_chunks()
    # Index 0 is an all-null sentinel key. It sorts first, so it can serve as the anchor for any slice.
    sort_keys = pa.concat_arrays([pa.array([{}], sampled_keys.type), sampled_keys])
    indices = np.arange(len(sort_keys))
    boundary_idx = indices[:: max(1, len(sort_keys) // num_slices)]
    anchor_idx = np.maximum.accumulate(indices * np.append(True, sample_table[1]))[
        boundary_idx
    ]
    return RangeSlices(
        position=when(among, struct(*order_by).cast(key_type)),
        last=len(boundary_idx),
        cuts=_constant_array(spark, sort_keys.take(boundary_idx), key_type),
        anchors=_constant_array(spark, sort_keys.take(anchor_idx), key_type),
        last_sharing=_constant_array(
            spark, pa.array(anchor_idx.searchsorted(anchor_idx, "right")), IntegerType()
        ),
    )


def _constant_array(
    spark: SparkSession, values: pa.Array, element_type: DataType
) -> Column:
    """Return a constant array as a scalar subquery. A large literal would slow down every query planning phase."""
    single_row = pa.table(
        {"values": pa.ListArray.from_arrays([0, len(values)], values)}
    )
    return spark.createDataFrame(
        single_row, StructType().add("values", ArrayType(element_type))
    ).scalar()


def _sample(
    dfs: Sequence[DataFrame], columns: Sequence[str], fraction: float
) -> DataFrame:
    """Sample each DataFrame before the union so Spark can skip most expressions for unsampled rows."""
    return reduce(
        DataFrame.union,
        [df.select(*columns).sample(fraction=fraction, seed=0) for df in dfs],
    )
