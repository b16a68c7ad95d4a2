"""Metrics for group balance and for how well categorical features separate groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    row_number,
    sort_array,
    try_divide,
    when,
)

from staywise.operators.frequencies import value_counts

# A grouping is imbalanced if the ratio of its smallest to its largest group size is below this threshold.
MIN_BALANCE = 0.05


def is_balanced(min_size_col: str, max_size_col: str) -> Column:
    """Check whether the smallest group is at least 5% of the size of the largest."""
    return try_divide(min_size_col, max_size_col) >= MIN_BALANCE


def group_balance(
    group_stats: DataFrame, by: Sequence[str], size_col: str, mean_col: str
) -> DataFrame:
    """Compute balance statistics for each grouping, given one row per group with its size and a metric's mean.

    Returns ``group_count``, the ascending sizes as ``size_summary`` (``9|40|312``), the minimum and maximum
    sizes and their shares, and ``mean_spread``, the range of the means. The summary lists every group,
    so use this only for low-cardinality groupings such as clusters or categories.
    """
    return group_stats.groupBy(*by).agg(
        count("*").cast("int").alias("group_count"),
        array_join(sort_array(collect_list(size_col)).cast("array<string>"), "|").alias(
            "size_summary"
        ),
        F.min(size_col).alias("min_size"),
        F.max(size_col).alias("max_size"),
        (F.min(size_col) / F.sum(size_col)).alias("min_ratio"),
        (F.max(size_col) / F.sum(size_col)).alias("max_ratio"),
        (F.max(mean_col) - F.min(mean_col)).alias("mean_spread"),
    )


def feature_separation(
    df: DataFrame,
    scope_col: str,
    group_col: str,
    binary_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Rank features within each scope by the ratio of between-group to total variance (eta squared).

    Categorical features are scored as if one-hot encoded: ``separation_score`` is the sum and ``avg_encoded_eta2``
    the mean over their ``encoded_columns``. A binary feature counts as one column. Ranking uses the score
    rounded to four decimals; ties are broken by input order, with binary features first.

    The variance of a 0/1 column can be derived from counts, so no feature vector is built. After one
    aggregation pass, each window partition holds at most ``groups * levels`` rows.
    """
    features = [*binary_cols, *categorical_cols]
    feature_keys = [scope_col, "column_name"]

    def count_rows(*keys: str) -> Column:
        return F.sum("row_count").over(Window.partitionBy(*feature_keys, *keys))

    counts = value_counts(df, features, [scope_col, group_col]).withColumns(
        {
            "all_rows": count_rows(),
            "group_rows": count_rows(group_col),
            "level_rows": count_rows("value"),
        }
    )
    all_rows = col("all_rows")
    group_rows = col("group_rows")
    level_rows = col("level_rows")
    mean = level_rows / all_rows
    sum_squares_with_level = F.sum(
        group_rows * (col("row_count") / group_rows - mean) ** 2
    )
    sum_squares_without_level = (all_rows - F.sum(group_rows)) * mean**2
    eta2 = try_divide(
        sum_squares_with_level + sum_squares_without_level,
        mean * (all_rows - level_rows),
    )
    level_scores = counts.groupBy(*feature_keys, "value", "all_rows", "level_rows").agg(
        least(coalesce(eta2, lit(0.0)), lit(1.0)).alias("eta2")
    )

    # The two levels of a binary feature are complementary and have the same eta squared, so count it once.
    num_encoded_cols = (
        when(col("feature").isin(*binary_cols), 1).otherwise(count("*")).cast("int")
    )
    order_by = [
        F.round("separation_score", 4).desc(),
        array_position(lit(features), col("feature")),
    ]
    return (
        level_scores.withColumnRenamed("column_name", "feature")
        .groupBy(scope_col, "feature")
        .agg(
            num_encoded_cols.alias("encoded_columns"),
            (avg("eta2") * num_encoded_cols).alias("separation_score"),
            avg("eta2").alias("avg_encoded_eta2"),
        )
        .withColumn(
            "rank_no",
            row_number().over(Window.partitionBy(scope_col).orderBy(*order_by)),
        )
    )
