"""Classifier preprocessing as a single estimator that encodes feature columns into a numeric vector."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    size,
)

from staywise import limits
from staywise.functions.numbers import level_index, one_hot, lookup_value
from staywise.ml.persistence import PersistentStage
from staywise.ml.target_encoding import TargetEncoder, TargetEncoderModel
from staywise.operators.quantiles import Histogram
from staywise.operators.reshape import melt
from staywise.schema import forbid_leaking_inputs, require_columns
from staywise.session import computed_once, run_concurrently
from staywise.sources.scratch import local_table

# A column with a standard deviation below this is treated as constant: centred but not scaled.
MIN_DEVIATION = 1e-12
# Number of equal-frequency bins per numeric feature; trees split only at bin boundaries.
QUANTILE_BINS = 128


class Scaling(NamedTuple):
    """Scaling parameters for a numeric feature: impute nulls with ``fill``, then apply ``(value - mean) / scale``.

    ``cuts`` holds the feature's distinct quantiles, which trees use as candidate split points.
    """

    fill: float = 0.0
    mean: float = 0.0
    scale: float = 1.0
    cuts: Sequence[float] = ()

    def apply(self, col_name: str) -> Column:
        """Return an expression that imputes and standardises the named column."""
        return expr(
            f"(coalesce(`{col_name}`, {self.fill!r}D) - {self.mean!r}D) / {self.scale!r}D"
        )


class MatrixEncoder(Estimator, PersistentStage):
    """Learns a target encoding, medians and standard scaling for numeric features, and categorical levels.

    Fit on training rows only and refit for every fold to avoid leakage: the target encoding uses the labels.
    """

    def __init__(
        self, numbers: Sequence[str], target: TargetEncoder, categories: Sequence[str]
    ) -> None:
        super().__init__()
        forbid_leaking_inputs([*numbers, *categories])
        self.numbers = tuple(numbers)
        self.target = target
        self.categories = tuple(categories)

    @property
    def smoothing(self) -> Param:
        """The target encoder's smoothing parameter, exposed for hyperparameter tuning."""
        return self.target.smoothing

    def copy(self, extra: dict | None = None) -> MatrixEncoder:
        """Return a copy, also applying the ``extra`` params to the target encoder."""
        copied = super().copy(extra)
        copied.target = self.target.copy(extra)
        return copied

    def _store(self, spark: SparkSession, path: str) -> dict:
        self.target.save(f"{path}/target")
        return {"numbers": self.numbers, "categories": self.categories}

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, state: dict) -> MatrixEncoder:
        return cls(target=TargetEncoder.load(f"{path}/target"), **state)

    def _fit(self, dataset: DataFrame) -> MatrixEncoderModel:
        require_columns(
            dataset,
            [*self.numbers, self.target.key, *self.categories, self.target.label],
            "training rows",
        )

        def fit_numeric_features() -> tuple[TargetEncoderModel, dict[str, Scaling]]:
            target_model = self.target.fit(dataset)
            return target_model, fit_scalings(
                target_model.transform(dataset),
                [*self.numbers, *self.target.rate_columns],
            )

        spark = dataset.sparkSession
        (target_model, scalings), levels = run_concurrently(
            spark, fit_numeric_features, lambda: fit_levels(dataset, self.categories)
        )
        return MatrixEncoderModel(target_model, scalings, levels)


class MatrixEncoderModel(Model, PersistentStage):
    """Adds ``features``, an array of finite numbers, and ``unseen_features``.

    The array holds the scaled numeric features followed by the one-hot encoded categorical features. A value
    not seen during fitting is encoded as all zeros and counted in ``unseen_features``. The ``numbers`` and
    ``levels`` arrays hold the same row in compact form; only the form used downstream is computed.
    """

    def __init__(
        self,
        target: TargetEncoderModel,
        scalings: Mapping[str, Scaling],
        levels: Mapping[str, Sequence[str]],
    ) -> None:
        super().__init__()
        self.target = target
        self.scalings = dict(scalings)
        self.levels = dict(levels)

    def column_names(self) -> list[str]:
        """Return the name of each element of ``features``."""
        return [
            *self.scalings,
            *(
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def describe(self) -> DataFrame:
        """Return the fitted state: one row per matrix column with its source feature, fill value, mean and scale."""
        column_stats = [
            (name, fill, mean, scale)
            for name, (fill, mean, scale, _) in self.scalings.items()
        ]
        column_stats += [
            (name, None, None, None)
            for name, levels in self.levels.items()
            for _ in levels
        ]
        return local_table(
            self.target.counts.table.sparkSession,
            [
                (index, name, *stats)
                for index, (name, stats) in enumerate(
                    zip(self.column_names(), column_stats)
                )
            ],
            "column_no int, column_name string, source_feature string, "
            "fill_value double, mean_value double, scale_value double",
        )

    def _store(self, spark: SparkSession, path: str) -> dict:
        self.target.save(f"{path}/target")
        return {"scalings": self.scalings, "levels": self.levels}

    @classmethod
    def _restore(
        cls, spark: SparkSession, path: str, state: dict
    ) -> MatrixEncoderModel:
        scalings = {
            name: Scaling(*values) for name, values in state["scalings"].items()
        }
        return cls(TargetEncoderModel.load(f"{path}/target"), scalings, state["levels"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        compact_cols, expanded_cols = self._added_columns
        return (
            self.target.transform(dataset)
            .select(*dataset.columns, *compact_cols)
            .select("*", *expanded_cols)
        )

    @computed_once
    def _added_columns(self) -> tuple[list[Column], list[Column]]:
        scaled_cols = [scaling.apply(name) for name, scaling in self.scalings.items()]
        level_indices = [
            level_index(name, values) for name, values in self.levels.items()
        ]
        one_hot_cols = [
            one_hot(get("levels", index), len(values))
            for index, values in enumerate(self.levels.values())
        ]
        features = concat("numbers", *one_hot_cols).alias(
            "features", metadata={"column_names": self.column_names()}
        )
        unseen_count = (len(level_indices) - size(array_remove("levels", 0))).alias(
            "unseen_features"
        )
        compact_cols = [
            array(*scaled_cols).alias("numbers"),
            array(*level_indices).cast("array<int>").alias("levels"),
        ]
        return compact_cols, [features, unseen_count]


def fit_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Compute each column's exact median, and its mean and population standard deviation after median imputation.

    The input is scanned once to build a histogram. Moments are computed about the median, which avoids
    catastrophic cancellation and makes the standard deviation of a constant column exactly 0.
    """
    histogram = Histogram.of(melt(df, [], columns, "double"), ["column_name"], "value")
    quantiles = dict(
        histogram.quantiles(
            [bin_index / QUANTILE_BINS for bin_index in range(QUANTILE_BINS)]
        ).collect()
    )
    medians = {name: values[QUANTILE_BINS // 2] for name, values in quantiles.items()}
    centred_value = coalesce(
        col("value") - lookup_value("column_name", medians, "double"), lit(0.0)
    )
    moments_df = histogram.table.groupBy("column_name").agg(
        *[
            F.sum(col("weight") * centred_value**power) / F.sum("weight")
            for power in (1, 2)
        ]
    )
    scalings = dict.fromkeys(columns, Scaling())
    for name, mean_offset, mean_square in moments_df.collect():
        median = medians.get(name, 0.0)
        stddev = math.sqrt(max(mean_square - mean_offset * mean_offset, 0.0))
        scale = stddev if stddev >= MIN_DEVIATION else 1.0
        scalings[name] = Scaling(
            median, median + mean_offset, scale, sorted(set(quantiles.get(name, ())))
        )
    return scalings


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the distinct non-null values of each column, sorted by code point."""
    level_rows = limits.MAX_LEVELS.collect(melt(df, [], columns).dropna().distinct())
    return {
        name: sorted(row.value for row in level_rows if row.column_name == name)
        for name in columns
    }
