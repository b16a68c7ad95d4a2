"""Compute document lengths in flat token files, which have no index and end each document with a separator token.

Files are split into blocks that tasks scan independently, so one huge file is as fast as many small ones. A prefix
scan over one summary row per block then gives each block the number of preceding documents and the start offset of
the document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    floor,
    lit,
    posexplode,
    size,
    when,
)

from staywise.llm.batches import to_list_array
from staywise.llm.storage import split_byte_ranges, open_file
from staywise.session import shuffle_partitions
from staywise.sources.scratch import materialize


def document_lengths(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document in ``files`` (``path, size``), reading tokens as integers of a NumPy ``dtype``.

    The columns are ``path``, the document's zero-based ``position`` in the file, its ``token_offset``, its
    ``n_tokens`` excluding the separator, and whether it is ``terminated``. Consecutive separators delimit an empty
    document, and tokens after the last separator form an unterminated one. Trailing bytes that do not form a whole
    token are dropped. Duplicate files are read once, null and empty files are skipped, and other columns are ignored.
    """
    token_bytes = np.dtype(dtype).itemsize
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"the separator {separator} is no value of type {dtype}")

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                with open_file(block["path"]) as file:
                    content = file.read_at(
                        block["end"] - block["start"], block["start"]
                    )
                tokens = np.frombuffer(content, dtype, len(content) // token_bytes)
                offsets = (
                    np.flatnonzero(tokens == separator) + block["start"] // token_bytes
                )
                yield batch.slice(index, 1).append_column(
                    "separators", to_list_array([0, len(offsets)], offsets)
                )

    ranges = split_byte_ranges(files, block_tokens * token_bytes).repartition(
        shuffle_partitions(files.sparkSession)
    )
    scanned = ranges.mapInArrow(
        find_separators,
        "path string, size long, start long, end long, separators array<long>",
    )
    blocks = materialize(scanned, "separators")

    summaries = blocks.select(
        "path",
        "start",
        size("separators").alias("found"),
        array_max("separators").alias("last"),
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = summaries.select(
        "path",
        "start",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias(
            "separator_before"
        ),
    )

    # Treat the end of the file as an implicit separator for its last document.
    file_end = floor(col("size") / token_bytes)
    ends = when(
        col("end") == col("size"), array_append("separators", file_end)
    ).otherwise(col("separators"))
    bounds = arrays_zip(
        array_prepend(ends, col("separator_before")).alias("after"), ends.alias("until")
    )
    exploded = blocks.join(prefix_stats, ["path", "start"]).select(
        "*", posexplode(bounds).alias("number", "bound")
    )
    documents = exploded.select(
        "path",
        (col("documents_before") + col("number")).alias("position"),
        (col("bound.after") + 1).alias("token_offset"),
        (col("bound.until") - col("bound.after") - 1).alias("n_tokens"),
        (col("bound.until") < file_end).alias("terminated"),
    )
    return documents.filter(col("terminated") | (col("n_tokens") > 0))
