"""Encode rows for clustering, with a separate scale and vocabulary for each segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, when

from staywise import limits
from staywise.functions.numbers import level_index, one_hot
from staywise.ml.imputation import fit_robust_scales
from staywise.operators.reshape import melt
from staywise.session import computed_once, parallel_map


class SegmentEncoding(NamedTuple):
    """A segment's median and spread per numeric column, and levels per categorical column."""

    scales: Mapping[str, tuple[float, float]]
    levels: Mapping[str, Sequence[str]]

    def column_names(self) -> list[str]:
        """Return the feature names in vector order."""
        return [
            *self.scales,
            *(
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def vector(self) -> Column:
        """Concatenate scaled numeric and one-hot categorical features; unseen categories encode as all zeros."""
        scaled = [
            (coalesce(name, lit(median)) - median) / spread
            for name, (median, spread) in self.scales.items()
        ]
        indicators = [
            one_hot(level_index(name, levels), len(levels))
            for name, levels in self.levels.items()
        ]
        return concat(array(*scaled), *indicators)


class SegmentEncoder(Estimator):
    """Fits robust scaling parameters and category levels (sorted by code point) per value of ``segment``.

    ``weight`` optionally names a column of frequency weights.
    """

    def __init__(
        self,
        segment: str,
        numbers: Sequence[str],
        categories: Sequence[str],
        weight: str | None = None,
    ) -> None:
        super().__init__()
        self.segment = segment
        self.numbers = tuple(numbers)
        self.categories = tuple(categories)
        self.weight = weight

    def _fit(self, dataset: DataFrame) -> SegmentEncoderModel:
        steps = [
            lambda: fit_robust_scales(dataset, self.segment, self.numbers, self.weight),
            lambda: melt(dataset, [self.segment], self.categories).dropna().distinct(),
        ]
        scales, levels = parallel_map(
            dataset.sparkSession, lambda step: limits.MAX_LEVELS.collect(step()), steps
        )
        encodings = {
            segment: SegmentEncoding(
                dict.fromkeys(self.numbers, (0.0, 1.0)),
                {name: [] for name in self.categories},
            )
            for segment in sorted({row[0] for row in (*scales, *levels)})
        }
        for segment, name, median, spread in scales:
            encodings[segment].scales[name] = (median, spread)
        for segment, name, level in sorted(levels):
            encodings[segment].levels[name].append(level)
        return SegmentEncoderModel(self.segment, encodings)


class SegmentEncoderModel(Model):
    """Adds a ``features`` column whose length depends on the segment; it is null for unseen segments."""

    def __init__(self, segment: str, encodings: Mapping[str, SegmentEncoding]) -> None:
        super().__init__()
        self.segment = segment
        self.encodings = dict(encodings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", self._features)

    @computed_once
    def _features(self) -> Column:
        features = lit(None).cast("array<double>")
        for name, encoding in self.encodings.items():
            features = when(col(self.segment) == name, encoding.vector()).otherwise(
                features
            )
        feature_names = {
            name: encoding.column_names() for name, encoding in self.encodings.items()
        }
        return features.alias("features", metadata={"column_names": feature_names})
