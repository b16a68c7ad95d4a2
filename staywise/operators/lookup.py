"""Join a large table with a derived lookup table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from staywise.operators.skew import TASK_ROWS, find_hot_keys
from staywise.session import shuffle_partitions
from staywise.sources.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20

_FIELD_OVERHEAD_BYTES = 16
_SALT = "_salt"
_STREAM_SALT_BUCKETS = 16


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one narrow row per key, and its estimated size in bytes."""

    table: DataFrame
    keys: tuple[str, ...]
    size: int
    broadcast_bytes: int | None = None

    @classmethod
    def build(
        cls, df: DataFrame, keys: Sequence[str], broadcast_bytes: int | None = None
    ) -> LookupTable:
        """Materialize and measure ``df`` in one pass. ``broadcast_bytes`` overrides the broadcast threshold."""
        table, (size,) = materialize_with_metrics(df, "lookup", size_in_memory(df))
        return cls(table, tuple(keys), size, broadcast_bytes)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= (
            MAX_BROADCAST_BYTES
            if self.broadcast_bytes is None
            else self.broadcast_bytes
        )

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small; otherwise skew is left to adaptive query execution."""
        return broadcast(self.table) if self.is_small else self.table

    def join(
        self, fact_df: DataFrame, how: str = "left", task_rows: int = TASK_ROWS
    ) -> DataFrame:
        """Add the lookup columns to ``fact_df`` with a left or inner join.

        A small table is broadcast to avoid shuffling the fact table. A large one uses a shuffle join:
        hot keys are salted across all shuffle partitions, and only their lookup rows are replicated.
        A stream cannot be sampled in advance, so every key is salted into a fixed number of buckets.
        """
        join_keys = list(self.keys)
        if self.is_small:
            return fact_df.join(self.hinted, join_keys, how)
        if fact_df.isStreaming:
            salt_buckets = lit(_STREAM_SALT_BUCKETS)
        elif hot_keys := find_hot_keys([fact_df], join_keys, task_rows):
            salt_buckets = when(
                hot_keys.condition, shuffle_partitions(fact_df.sparkSession)
            ).otherwise(1)
        else:
            return fact_df.join(self.table, join_keys, how)
        salted_df = fact_df.withColumn(
            _SALT, pmod(F.hash(*fact_df.columns), salt_buckets)
        )
        replicated_df = self.table.withColumn(
            _SALT, explode(sequence(lit(0), salt_buckets - 1))
        )
        return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def size_in_memory(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of ``df`` in bytes."""
    return coalesce(
        F.sum(
            sum(_estimate_bytes(col(field.name), field.dataType) for field in df.schema)
        ),
        lit(0),
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    overhead = lit(_FIELD_OVERHEAD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return overhead + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            overhead,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                overhead,
                lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
            ),
            overhead,
        )
    return overhead


def with_group_total(
    counts: DataFrame, by: Sequence[str], weight_col: str, total_col: str
) -> DataFrame:
    """Add the sum of ``weight_col`` per group of non-null keys, without shuffling a whole group to one task."""
    return LookupTable.build(
        counts.groupBy(*by).agg(F.sum(weight_col).alias(total_col)), by
    ).join(counts)
