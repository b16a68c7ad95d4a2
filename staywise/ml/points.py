"""Weighted points: the distinct feature vectors of each segment, weighted by row count.

Vectors built from a few categories contain many duplicates, so PCA, k-means and silhouette scoring run on
deduplicated vectors. Results are identical to using all rows, but cost scales with the distinct count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, count, lit, zip_with

from staywise.functions.text import collection_literal
from staywise.ml.arrays import matrix_to_column, column_to_matrix

# Approximate number of array elements aggregated per pass; larger outputs need additional passes.
CELLS_PER_PASS = 10_000_000

# Takes a segment, a batch of its vectors, their weights and the output indices; yields (index, array) pairs.
PartialSums = Callable[
    [str, np.ndarray, np.ndarray, range], Iterable[tuple[int, np.ndarray]]
]


class SegmentSize(NamedTuple):
    """The number of distinct points in a segment and the number of rows they represent."""

    points: int
    rows: int


@dataclass(frozen=True)
class FeatureSpace:
    """The space used for a segment's distances: its full feature vectors or its leading principal axes."""

    segment: str
    dimensions: int | None = None
    origin: np.ndarray | None = field(default=None, compare=False, repr=False)
    axes: np.ndarray | None = field(default=None, compare=False, repr=False)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project full feature vectors into this space."""
        return vectors if self.axes is None else (vectors - self.origin) @ self.axes.T

    def coordinate(self, axis: int) -> Column:
        """Return an expression that projects ``features`` onto the given axis."""
        loadings = collection_literal(self.axes[axis].tolist(), "array<double>")
        terms = zip_with(
            "features", loadings, lambda feature, loading: feature * loading
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term) - float(
            self.origin @ self.axes[axis]
        )


@dataclass(frozen=True)
class Points:
    """A cheap-to-scan DataFrame (``segment``, unique ``point_id``, ``weight``, ``features``) with segment sizes."""

    frame: DataFrame
    sizes: Mapping[str, SegmentSize]

    @classmethod
    def of(cls, frame: DataFrame) -> Points:
        """Wrap ``frame`` and collect its point and row counts per segment. Assumes few segments."""
        segment_counts = (
            frame.groupBy("segment").agg(count("*"), F.sum("weight")).collect()
        )
        return cls(
            frame,
            {
                segment: SegmentSize(points, rows)
                for segment, points, rows in sorted(segment_counts)
            },
        )

    def add_up(
        self, partial_sums: PartialSums, shapes: Sequence[tuple[int, ...]]
    ) -> list[np.ndarray]:
        """Aggregate the partial sums over all points, returning one array per entry in ``shapes``."""
        pass_ids = np.cumsum([math.prod(shape) for shape in shapes]) // CELLS_PER_PASS
        totals = [np.zeros(shape) for shape in shapes]
        for start, end in pairwise(
            [*np.unique(pass_ids, return_index=True)[1].tolist(), len(shapes)]
        ):
            sums = self._sums(partial_sums, range(start, end)).toArrow()
            for index, cells in zip(sums["place"].to_pylist(), sums["cells"]):
                totals[index] = cells.values.to_numpy().reshape(shapes[index])
        return totals

    def _sums(self, partial_sums: PartialSums, indices: range) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for segment, mask, vectors in split_segments(
                    batch["segment"], batch["features"]
                ):
                    for index, values in partial_sums(
                        segment, vectors, batch["weight"].to_numpy()[mask], indices
                    ):
                        sums[index] = sums.get(index, 0.0) + values.ravel()
            if sums:
                yield pa.record_batch(
                    {"place": list(sums), "cells": list(sums.values())}
                )

        df = self.frame.select("segment", "weight", "features")
        total = vector_to_array(Summarizer.sum(array_to_vector("cells")))
        return (
            df.mapInArrow(sum_partition, "place bigint, cells array<double>")
            .groupBy("place")
            .agg(total.alias("cells"))
        )


def split_segments(
    segments: pa.Array, features: pa.Array
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each segment in a batch with its row mask and feature matrix; vector width varies by segment."""
    for segment in segments.unique():
        mask = pc.equal(segments, segment)
        yield segment.as_py(), mask.to_numpy(zero_copy_only=False), column_to_matrix(
            features.filter(mask)
        )


def map_vectors(func: Callable[[str, np.ndarray], np.ndarray], width: int) -> Column:
    """Apply ``func(segment, vectors)`` to batches of ``features``, returning an array of ``width`` values per row."""

    def map_batch(segments: pa.Array, features: pa.Array) -> pa.Array:
        result = np.zeros((len(segments), width))
        for segment, mask, vectors in split_segments(segments, features):
            result[mask] = func(segment, vectors)
        return matrix_to_column(result)

    return arrow_udf(map_batch, "array<double>")("segment", "features")
