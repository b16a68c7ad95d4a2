"""Weighted PCA for all segments in a single pass.

Spark aggregates the second moments, and only that width-by-width matrix is decomposed. Spark ML's ``PCA``
does the same for one segment at a time, but does not support weights or centre the data before projecting.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql.functions import expr, inline_outer

from staywise import limits
from staywise.ml.points import Points, FeatureSpace

# Components at or below this explained variance ratio are treated as having zero variance.
MIN_VARIANCE_RATIO = 1e-10

_MIN_TOTAL_VARIANCE = 1e-14
_THRESHOLD_TOLERANCE = 1e-12
_LOADING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Components:
    """A segment's mean, unit-length principal axes and sample variances, in descending order of variance.

    The sign of each axis is chosen so that its largest loading is positive.
    """

    segment: str
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @property
    def ratios(self) -> np.ndarray:
        """The explained variance ratio of each component with non-zero variance."""
        ratios = self.variances / self.variances.sum()
        return ratios[ratios > MIN_VARIANCE_RATIO]

    def count_for(self, threshold: float) -> int:
        """Return the minimum number of components that explain at least ``threshold`` of the variance."""
        num_below_threshold = int(
            (self.ratios.cumsum() <= threshold - _THRESHOLD_TOLERANCE).sum()
        )
        return min(num_below_threshold + 1, len(self.ratios))

    def explained(self, dimensions: int) -> float:
        """Return the cumulative explained variance ratio of the first ``dimensions`` components."""
        return min(float(self.ratios[:dimensions].cumsum()[-1]), 1.0)

    def space(self, dimensions: int) -> FeatureSpace:
        """Return the feature space of the leading components; zero-variance components project to 0."""
        has_variance = np.arange(dimensions) < len(self.ratios)
        return FeatureSpace(
            self.segment,
            dimensions,
            self.mean,
            self.axes[:dimensions] * has_variance[:, None],
        )


def rank_loadings(axis: np.ndarray, n: int) -> list[int]:
    """Return the indices of the ``n`` largest absolute loadings, breaking near-ties by lowest index."""
    remaining, ranked = np.abs(axis), []
    for _ in range(min(n, len(axis))):
        ranked.append(int(np.argmax(remaining >= remaining.max() - _LOADING_TOLERANCE)))
        remaining[ranked[-1]] = -1.0
    return ranked


def fit_components(points: Points, widths: Mapping[str, int]) -> dict[str, Components]:
    """Fit principal components per segment, skipping segments whose points are all identical."""
    components = {}
    for segment, moments in _second_moments(points, widths).items():
        row_count = moments[0, 0]
        mean = moments[0, 1:] / row_count
        covariance = moments[1:, 1:] / row_count - np.outer(mean, mean)
        if covariance.trace() > _MIN_TOTAL_VARIANCE:
            variances, eigenvectors = np.linalg.eigh(
                covariance * row_count / (row_count - 1)
            )
            axes = np.array(
                [
                    axis * np.sign(axis[rank_loadings(axis, 1)])
                    for axis in eigenvectors.T[::-1]
                ]
            )
            components[segment] = Components(
                segment, mean, axes, np.maximum(variances[::-1], 0.0)
            )
    return components


def _second_moments(points: Points, widths: Mapping[str, int]) -> dict[str, np.ndarray]:
    """Compute the weighted sum of outer products per segment, multiplying only non-zero entries.

    A 1 is prepended to each vector, so the first row of a matrix holds the row count and the feature sums.
    """
    limits.MAX_PCA_WIDTH.check(
        points.frame.sparkSession, max(widths.values(), default=0)
    )
    entries_expr = (
        "transform(concat(array(1D), features), (value, place) -> struct(place, value))"
    )
    cells = (
        points.frame.selectExpr(
            "segment",
            "weight",
            f"filter({entries_expr}, entry -> entry.value != 0) AS entries",
        )
        .select("*", inline_outer("entries").alias("row", "row_value"))
        .select("*", inline_outer("entries").alias("column", "column_value"))
        .groupBy("segment", "row", "column")
        .agg(expr("sum(weight * row_value * column_value) AS total"))
        .toArrow()
    )
    moments = {
        segment: np.zeros((width + 1, width + 1)) for segment, width in widths.items()
    }
    for segment, matrix in moments.items():
        segment_cells = cells.filter(pc.field("segment") == segment)
        matrix[segment_cells["row"].to_numpy(), segment_cells["column"].to_numpy()] = (
            segment_cells["total"].to_numpy()
        )
    return moments
