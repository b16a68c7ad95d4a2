"""Imputation and robust scaling based on exact quantiles.

Spark ML's ``Imputer`` and ``RobustScaler`` use approximate quantiles, do not support string columns, and zero out
a column whose interquartile range is 0. This module avoids those limitations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from staywise.functions.numbers import flag
from staywise.operators.frequencies import summarise_counts, value_counts
from staywise.operators.lookup import LookupTable
from staywise.operators.quantiles import QUARTILES, Histogram, exact_quantiles
from staywise.operators.reshape import melt

MEDIAN = {"median": 0.5}


class NullImputer(Estimator):
    """Learns the exact median of each numeric column and the mode of each string column."""

    def __init__(self, numbers: Sequence[str] = (), texts: Sequence[str] = ()) -> None:
        super().__init__()
        self.numbers = tuple(numbers)
        self.texts = tuple(texts)

    def _fit(self, dataset: DataFrame) -> NullImputerModel:
        fill_values = {}
        if self.numbers:
            melted_df = melt(dataset, [], self.numbers, "double")
            fill_values.update(
                exact_quantiles(melted_df, ["column_name"], "value", MEDIAN).collect()
            )
        if self.texts:
            modes_df = summarise_counts(
                value_counts(dataset, self.texts), ["column_name"]
            )
            fill_values.update(
                modes_df.select("column_name", "top_value").dropna().collect()
            )
        return NullImputerModel(fill_values)


class NullImputerModel(Model):
    """Imputes nulls and counts them in ``filled_cells``. Columns that were all null during fitting are not imputed."""

    def __init__(self, fill_values: Mapping[str, float | str]) -> None:
        super().__init__()
        self.fills = dict(fill_values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_cols = {
            name: coalesce(name, lit(value)) for name, value in self.fills.items()
        }
        null_count = sum((flag(isnull(name)) for name in self.fills), lit(0))
        return dataset.withColumns({**imputed_cols, "filled_cells": null_count})


def fit_robust_scales(
    df: DataFrame, group_col: str, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute the ``median`` and interquartile range (``spread``) per group and ``column_name``.

    Quartiles are computed after imputing nulls with the median. A spread of 0 is replaced with 1, which
    preserves near-constant flags. The input is scanned once; later steps use its histogram.
    """
    keys = [group_col, "column_name"]
    histogram = Histogram.of(
        melt(
            df,
            [group_col, weight_col] if weight_col else [group_col],
            columns,
            "double",
        ),
        keys,
        "value",
        weight_col,
    )
    if histogram.has_nulls:
        null_counts_df = histogram.table.filter(isnull("value")).drop("value")
        imputed_df = null_counts_df.join(
            histogram.named_quantiles({"value": 0.5}), keys
        )
        histogram = Histogram.of(
            histogram.table.unionByName(imputed_df), keys, "value", "weight"
        )
    iqr = col("q3") - col("q1")
    return histogram.named_quantiles(QUARTILES).select(
        *keys,
        col("q2").alias("median"),
        when(iqr > 0, iqr).otherwise(1.0).alias("spread"),
    )


def robust_scale(
    df: DataFrame, group_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add ``(value - median) / spread`` within each group; ``output_cols`` maps input to output columns."""
    pivoted_scales = (
        fit_robust_scales(df, group_col, list(output_cols))
        .groupBy(group_col)
        .pivot("column_name", list(output_cols))
    )
    lookup = LookupTable.build(
        pivoted_scales.agg(
            F.max("median").alias("median"), F.max("spread").alias("spread")
        ),
        [group_col],
    )
    scaled_cols = [
        (
            (coalesce(name, f"{name}_median") - col(f"{name}_median"))
            / col(f"{name}_spread")
        ).alias(output_col)
        for name, output_col in output_cols.items()
    ]
    return lookup.join(df).select(*df.columns, *scaled_cols)
