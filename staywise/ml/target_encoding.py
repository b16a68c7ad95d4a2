"""Multi-class target encoding: encode a high-cardinality categorical column as one probability per class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from staywise.ml.persistence import PersistentStage
from staywise.operators.frequencies import crosstab
from staywise.operators.lookup import LookupTable, size_in_memory
from staywise.schema import forbid_leaking_inputs
from staywise.session import computed_once
from staywise.sources import files
from staywise.sources.scratch import materialize, materialize_with_metrics

# Pseudo-count that shrinks each category's rates towards the class priors.
SMOOTHING = 50.0


class NotFittedError(RuntimeError):
    """Raised when an encoder is applied before it is fitted."""


class TargetEncoder(Estimator, PersistentStage):
    """Learns ``(class count + smoothing * prior) / (row count + smoothing)`` per value of ``key``.

    All classes are counted in one pass. The fitted table is not collected, as it grows with key cardinality.
    """

    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "typical rows that are added to those of every value",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        key: str,
        label: str,
        classes: Sequence[str],
        prefix: str,
        smoothing: float = SMOOTHING,
    ) -> None:
        super().__init__()
        forbid_leaking_inputs([key])
        self.key = key
        self.label = label
        self.classes = tuple(classes)
        self.prefix = prefix
        self._set(smoothing=smoothing)
        self.count_columns = tuple(f"{name.lower()}_rows" for name in classes)
        self.rate_columns = tuple(f"{prefix}{name.lower()}" for name in classes)

    def count(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count rows per category and class, with the total as ``row_count``. Supports streaming DataFrames."""
        return crosstab(
            df, [self.key, *by], self.label, dict(zip(self.classes, self.count_columns))
        )

    def from_counts(self, counts: DataFrame) -> TargetEncoderModel:
        """Build a model from the output of :meth:`count`."""
        totals = [F.sum(name) for name in self.count_columns]
        table, (size, *class_rows) = materialize_with_metrics(
            counts, "target-counts", size_in_memory(counts), *totals
        )
        return TargetEncoderModel(
            self.copy(),
            LookupTable(table, (self.key,), size),
            [rows or 0 for rows in class_rows],
        )

    def out_of_fold(self, df: DataFrame, fold_col: str) -> DataFrame:
        """Encode training rows with out-of-fold counts and priors to prevent target leakage.

        Rows are counted per category and fold in one pass; each fold's counts are then subtracted from the totals.
        """
        sum_cols = [*self.count_columns, "row_count"]
        counts = materialize(self.count(df, [fold_col]), "fold-counts")

        fold_totals = counts.groupBy(fold_col).agg(
            *[F.sum(name).alias(name) for name in sum_cols]
        )
        grand_totals = counts.agg(
            struct(*[F.sum(name).alias(name) for name in sum_cols])
        ).scalar()
        oof_totals = {name: grand_totals[name] - col(name) for name in sum_cols}
        fold_priors = array(
            *[
                try_divide(oof_totals[name], oof_totals["row_count"])
                for name in self.count_columns
            ]
        )
        priors = LookupTable.build(
            fold_totals.select(fold_col, fold_priors.alias("_priors")), [fold_col]
        )

        key_window = Window.partitionBy(self.key)
        oof_counts = counts.withColumns(
            {name: F.sum(name).over(key_window) - col(name) for name in sum_cols}
        )
        rates = self.rates(
            [get("_priors", index) for index in range(len(self.classes))]
        )
        rates_df = (
            priors.join(oof_counts)
            .withColumns(rates)
            .select(self.key, fold_col, *rates)
        )
        return (
            LookupTable.build(rates_df, [self.key, fold_col])
            .join(df)
            .select(*df.columns, *rates)
        )

    def rates(self, priors: Sequence[Column]) -> dict[str, Column]:
        """Return the smoothed rate expressions for a counts table, keyed by output column name."""
        smoothing = self.getOrDefault(self.smoothing)
        return {
            rate_col: try_divide(
                col(count_col) + prior * smoothing, col("row_count") + smoothing
            )
            for rate_col, count_col, prior in zip(
                self.rate_columns, self.count_columns, priors
            )
        }

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Always raise :class:`NotFittedError`; use the model returned by :meth:`fit` instead."""
        raise NotFittedError(
            f"the encoding of {self.key} must be fitted before it is applied"
        )

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        return self.from_counts(self.count(dataset))

    def _store(self, spark: SparkSession, path: str) -> dict:
        return {
            "key": self.key,
            "label": self.label,
            "classes": self.classes,
            "prefix": self.prefix,
        }

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, state: dict) -> TargetEncoder:
        return cls(**state)


class TargetEncoderModel(Model, PersistentStage):
    """Adds the rate columns and ``is_seen``; unseen categories fall back to the class priors."""

    def __init__(
        self, encoder: TargetEncoder, counts: LookupTable, class_rows: Sequence[int]
    ) -> None:
        super().__init__()
        self.encoder = encoder
        self.counts = counts
        self.class_rows = tuple(class_rows)

    def table(self) -> DataFrame:
        """Return the counts and rates of every category seen during fitting."""
        return self.counts.table.withColumns(self.encoder.rates(self._prior_columns()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.counts.join(dataset).select(*dataset.columns, *self._added_columns)

    def _store(self, spark: SparkSession, path: str) -> dict:
        self.encoder.save(f"{path}/encoder")
        self.counts.table.write.parquet(f"{path}/counts")
        return {}

    @classmethod
    def _restore(
        cls, spark: SparkSession, path: str, state: dict
    ) -> TargetEncoderModel:
        counts = spark.read.parquet(files.escape_glob(f"{path}/counts"))
        return TargetEncoder.load(f"{path}/encoder").from_counts(counts)

    @computed_once
    def _added_columns(self) -> list[Column]:
        priors = self._prior_columns()
        rates = self.encoder.rates(priors)
        encoded = [
            coalesce(rate, prior).alias(name)
            for (name, rate), prior in zip(rates.items(), priors)
        ]
        return [isnotnull("row_count").alias("is_seen"), *encoded]

    def _prior_columns(self) -> list[Column]:
        total = sum(self.class_rows)
        return [
            lit(rows / total) if total else lit(None).cast("double")
            for rows in self.class_rows
        ]
