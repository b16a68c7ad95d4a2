"""Exact top-k search by integer inner product, pruned with MaxScore (Turtle and Flood, 1995).

Documents are hash-partitioned into shards and queries into blocks, both of bounded size, so neither side is broadcast.
A task indexes one shard and searches it for one block of queries; the top hits of all shards are then merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    pmod,
    row_number,
    size,
    transform,
    when,
)

from staywise.llm.frames import index_range
from staywise.sources.scratch import materialize_with_metrics

_NO_THRESHOLD = np.iinfo(np.int64).min
# A shard is searched in segments that grow by this factor, so a cheap first segment sets the pruning threshold.
_SEGMENT_GROWTH = 16


def quantize(vector: Column, scale: int) -> Column:
    """Convert a dense vector to a map from index to ``floor(scale * x)``; null if any value is null or not finite."""
    values = vector.cast("array<double>")
    is_valid = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    weights = transform(values, lambda x: floor(x * scale))
    return when(is_valid, map_from_arrays(index_range(size(values)), weights))


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` documents per query, or all if there are fewer, as ``query_id, rank, id, score``.

    Both inputs have an integer ``id`` and a ``vector`` that maps integer terms to signed integer weights; other
    columns are ignored. Ties go to the smaller id. A document with none of the query's terms, such as an empty one,
    scores 0 and is still ranked. Rows with a null id, vector or weight are dropped, duplicate rows count once, and
    different queries with the same id share one ranking. If either input is empty, so is the result. Scores that
    might not fit in 64 bits raise ``OverflowError``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    documents, n_shards = _hash_partition(documents, "shard", shard_rows)
    queries, n_blocks = _hash_partition(queries, "block", block_rows)
    documents = documents.withColumn("block", explode(index_range(lit(n_blocks))))
    queries = queries.withColumn("shard", explode(index_range(lit(n_shards))))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own_id)

    cogrouped = queries.groupBy("block", "shard").cogroup(
        documents.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(search, "query_id long, id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _hash_partition(
    df: DataFrame, bucket_column: str, rows_per_bucket: int
) -> tuple[DataFrame, int]:
    """Hash the valid rows into buckets of about ``rows_per_bucket`` rows and return them with the bucket count."""
    vectors = df.select(
        col("id").cast("long"),
        map_keys("vector").cast("array<long>").alias("terms"),
        map_values("vector").cast("array<long>").alias("weights"),
    )
    distinct_vectors, (count,) = materialize_with_metrics(
        vectors.distinct(), "vectors", F.count("*")
    )
    valid_vectors = distinct_vectors.dropna().filter(
        forall("weights", lambda weight: weight.isNotNull())
    )
    n_buckets = max(1, math.ceil(count / rows_per_bucket))
    return (
        valid_vectors.withColumn(
            bucket_column, pmod(F.hash("id", "weights"), lit(n_buckets))
        ),
        n_buckets,
    )


class Postings(NamedTuple):
    """A term's posting list: row indices and weights. Terms in at least half of the rows are stored densely."""

    rows: np.ndarray | slice
    weights: np.ndarray

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of ``rows``, or 0 where it is absent."""
        if isinstance(self.rows, slice):
            return self.weights[rows]
        positions = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        return self.weights[positions] * (self.rows[positions] == rows)


class Segment:
    """An inverted index over a slice of a shard, with upper and lower bounds on each term's weights."""

    def __init__(self, documents: pa.Table) -> None:
        self.ids = documents["id"].to_numpy()
        term_lists = documents["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = np.repeat(np.arange(len(self.ids)), term_lists.value_lengths())[order]
        weights = documents["weights"].combine_chunks().flatten().to_numpy()[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.highest = np.maximum.reduceat(weights, starts).clip(min=0)
        self.lowest = np.minimum.reduceat(weights, starts).clip(max=0)
        self.postings = list(
            map(
                self._postings,
                np.split(rows, starts[1:]),
                np.split(weights, starts[1:]),
            )
        )

    def _postings(self, rows: np.ndarray, weights: np.ndarray) -> Postings:
        if 2 * len(rows) < len(self.ids):
            return Postings(rows, weights)
        dense = np.zeros(len(self.ids), np.int64)
        dense[rows] = weights
        return Postings(slice(None), dense)

    def above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the documents that score above ``threshold`` for a query."""
        term_indices = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, side="right") > term_indices
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        max_weights = self.highest[term_indices]
        min_weights = self.lowest[term_indices]
        if (
            np.abs(weights.astype(float))
            @ np.maximum(max_weights, -min_weights.astype(float))
            >= 2.0**63
        ):
            raise OverflowError(
                "inner products do not fit 64 bits; use smaller weights"
            )
        upper_bounds = np.maximum(weights * max_weights, weights * min_weights)
        order = np.argsort(upper_bounds)
        term_indices = term_indices[order].tolist()
        weights = weights[order].tolist()
        cumulative_bounds = np.cumsum(upper_bounds[order])
        # The terms with the smallest upper bounds are non-essential while their sum does not exceed the threshold.
        n_non_essential = int(
            np.searchsorted(cumulative_bounds, threshold, side="right")
        )

        rows = np.arange(len(self.ids))
        scores = np.zeros(len(self.ids), np.int64)
        for term_index, weight in zip(
            term_indices[n_non_essential:], weights[n_non_essential:]
        ):
            postings = self.postings[term_index]
            scores[postings.rows] += weight * postings.weights
        for i in reversed(range(n_non_essential)):
            is_competitive = scores + cumulative_bounds[i] > threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            if not len(rows):
                break
            scores += weights[i] * self.postings[term_indices[i]].probe(rows)
        exceeds_threshold = scores > threshold
        return self.ids[rows[exceeds_threshold]], scores[exceeds_threshold]


def _build_segments(shard: pa.Table, k: int) -> Iterator[Segment]:
    """Split a shard into segments in id order, so that later documents lose ties and must exceed the threshold."""
    shard = shard.sort_by("id")
    start, segment_rows = 0, k * _SEGMENT_GROWTH
    while start < shard.num_rows:
        yield Segment(shard.slice(start, segment_rows))
        start = start + segment_rows
        segment_rows = segment_rows * _SEGMENT_GROWTH


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    segments = list(_build_segments(shard, k))
    hits = [np.empty((3, 0), np.int64)]
    for query_id, terms, weights in zip(
        block["id"].to_pylist(), block["terms"], block["weights"]
    ):
        terms = terms.values.to_numpy()
        weights = weights.values.to_numpy()
        ids = scores = np.empty(0, np.int64)
        for segment in segments:
            new_ids, new_scores = segment.above(
                terms, weights, scores[-1] if len(ids) == k else _NO_THRESHOLD
            )
            eligible = new_ids != query_id if exclude_own_id else slice(None)
            ids = np.append(ids, new_ids[eligible])
            scores = np.append(scores, new_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["query_id", "id", "score"]
    )
