"""Rank a vocabulary by frequency and select a subset of frequent words that is small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from staywise.sources.scratch import local_table, materialize

_ENTRY_BYTES = 8
_LEVELS_PER_DOUBLING = 4


def select_frequent_words(counts: DataFrame, max_bytes: int) -> DataFrame:
    """Select the most frequent words that together fit in ``max_bytes`` from a materialized ``word, count`` table.

    The cutoff comes from a histogram of at most 256 log-scale count buckets, which avoids sorting the table. Words
    with equal counts are kept or dropped together.
    """
    bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    histogram = (
        counts.groupBy(bucket).agg(F.sum(octet_length("word") + _ENTRY_BYTES)).collect()
    )
    for bucket_id, bucket_bytes in sorted(histogram, reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return counts.filter(bucket > bucket_id)
    return counts


def rank_words(counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` to a ``word, count`` table, ordered by descending count and then by word.

    Each sorted partition numbers its own rows; only per-partition summaries are collected to the driver.
    """
    sorted_counts = counts.orderBy(desc("count"), "word")
    id_cols = {"part": spark_partition_id(), "row": monotonically_increasing_id()}
    indexed = materialize(sorted_counts.withColumns(id_cols), "ranked-words")
    offsets = []
    rank = 0
    for partition_id, min_row_id, n_rows in sorted(
        indexed.groupBy("part").agg(F.min("row"), count("*")).collect()
    ):
        offsets.append((partition_id, rank - min_row_id))
        rank += n_rows
    with_offsets = indexed.join(
        broadcast(local_table(counts.sparkSession, offsets, "part int, shift long")),
        "part",
    )
    return with_offsets.select(
        "word", "count", (col("row") + col("shift")).alias("rank")
    )
