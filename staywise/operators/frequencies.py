"""Category frequencies. Counts are partially aggregated before the shuffle, so skewed values add no cost."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from staywise.functions.numbers import percent
from staywise.operators.lookup import LookupTable, with_group_total
from staywise.operators.ranking import top_per_group
from staywise.operators.reshape import melt
from staywise.schema import OTHER, UNKNOWN
from staywise.sources.scratch import materialize


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` per group, ``column_name`` and ``value`` in one pass; null counts as a distinct value."""
    return (
        melt(df, by, columns)
        .groupBy(*by, "column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def summarise_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate a table of ``value`` and ``row_count`` to one row per group.

    Returns ``total_rows``, ``non_null``, ``distinct_values``, and the most frequent non-null value and its
    count as ``top_value`` and ``top_count``. Ties are broken by the smallest value.
    """
    non_null_count = when(isnotnull("value"), col("row_count"))
    sort_key = when(isnotnull("value"), struct(negative("row_count"), "value"))
    return counts.groupBy(*by).agg(
        F.sum("row_count").alias("total_rows"),
        coalesce(F.sum(non_null_count), lit(0)).alias("non_null"),
        count("value").alias("distinct_values"),
        min_by("value", sort_key).alias("top_value"),
        coalesce(F.max(non_null_count), lit(0)).alias("top_count"),
    )


def top_values(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return each column's most frequent value per group as ``top_X`` and its percentage as ``top_X_pct``.

    Nulls are counted as ``Unknown``; ties are broken by the smallest value.
    """
    agg_exprs = []
    for name in columns:
        filter_sql = f"FILTER (WHERE column_name = '{name}')"
        agg_exprs.append(
            expr(
                f"min_by(value, struct(-row_count, value)) {filter_sql} AS `top_{name}`"
            )
        )
        agg_exprs.append(
            expr(
                f"max(row_count) {filter_sql} * 100D / sum(row_count) {filter_sql} AS `top_{name}_pct`"
            )
        )
    return (
        value_counts(df.fillna(UNKNOWN, list(columns)), columns, by)
        .groupBy(*by)
        .agg(*agg_exprs)
    )


def crosstab(
    df: DataFrame, by: Sequence[str], column: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Count each group's rows by the value of ``column``; ``output_cols`` maps values to output column names.

    Every output column is present, with 0 where no rows match. Unmapped values are ignored, and
    ``row_count`` is the sum of the output columns. Supports streaming DataFrames.
    """
    value = col(column)
    counts = [
        count_if(value == label).alias(name) for label, name in output_cols.items()
    ]
    return (
        df.filter(value.isin(*output_cols))
        .groupBy(*by)
        .agg(*counts, count("*").alias("row_count"))
    )


def target_purity(df: DataFrame, column: str, target_col: str) -> DataFrame:
    """Measure how strongly each value of ``column`` determines ``target_col``, to detect target leakage.

    Returns ``row_count``, ``dominant_value``, ``dominant_pct`` and ``is_pure`` per value, using only
    rows where both columns are non-null.
    """
    grouped = df.dropna(subset=[column, target_col]).groupBy(
        column, col(target_col).alias("value")
    )
    return summarise_counts(
        grouped.agg(count("*").alias("row_count")), [column]
    ).select(
        column,
        col("total_rows").alias("row_count"),
        col("top_value").alias("dominant_value"),
        percent("top_count", "total_rows").alias("dominant_pct"),
        (col("distinct_values") == 1).alias("is_pure"),
    )


def rare_value_buckets(
    df: DataFrame, group_col: str, column: str, min_share: float
) -> DataFrame:
    """Return ``row_count``, ``share`` and ``bucket`` for every value of ``column`` within each non-null group.

    The bucket is the value itself if it makes up at least ``min_share`` of the group or is ``Unknown``, and
    ``Other`` otherwise.
    """
    filled_df = df.filter(isnotnull(group_col)).fillna(UNKNOWN, [column])
    counts = materialize(
        filled_df.groupBy(group_col, column).agg(count("*").alias("row_count")),
        "counts",
    )
    value = col(column)
    share = col("row_count") / col("group_rows")
    bucket = when((share >= min_share) | (value == UNKNOWN), value).otherwise(OTHER)
    return with_group_total(counts, [group_col], "row_count", "group_rows").select(
        group_col, column, "row_count", share.alias("share"), bucket.alias("bucket")
    )


def pool_rare_values(
    df: DataFrame, group_col: str, column: str, min_share: float
) -> DataFrame:
    """Replace ``column`` with its bucket from :func:`rare_value_buckets`; rows with a null group are not pooled.

    At most ``1 / min_share`` values per group can meet the threshold, so only the most frequent are compared
    with the group total, and only those that qualify are joined back.
    """
    filled_df = df.fillna(UNKNOWN, [column])
    value = col(column)
    # The subtotal row (null value) holds the group total, so it always ranks among the group's top rows.
    counts = (
        filled_df.filter(isnotnull(group_col))
        .groupingSets([[group_col, column], [group_col]], group_col, column)
        .count()
    )
    frequent_df = (
        top_per_group(
            counts, [group_col], [desc("count"), column], math.ceil(1 / min_share) + 1
        )
        .withColumn(
            "_kept",
            col("count") / F.max("count").over(Window.partitionBy(group_col))
            >= min_share,
        )
        .filter(col("_kept") & isnotnull(value))
        .select(group_col, column, "_kept")
    )
    bucket = when(
        col("_kept") | isnull(group_col) | (value == UNKNOWN), value
    ).otherwise(OTHER)
    return (
        LookupTable.build(frequent_df, [group_col, column])
        .join(filled_df)
        .withColumn(column, bucket)
        .select(*df.columns)
    )


def category_shares(
    counts: DataFrame, scope: Sequence[str], group_col: str
) -> DataFrame:
    """Convert ``row_count`` per scope, group and ``category`` into stacked bar chart data with ``share_pct``.

    Each non-empty group gets every category in its scope, with missing counts filled with 0. Assumes few
    groups per scope, since they are the bars of one chart; categories may have high cardinality.
    """
    totals = (
        counts.groupBy(*scope, group_col)
        .agg(F.sum("row_count").alias("group_rows"))
        .filter("group_rows > 0")
    )
    grid_df = counts.select(*scope, "category").distinct().join(totals, list(scope))
    return (
        grid_df.join(counts, [*scope, group_col, "category"], "left")
        .fillna(0, ["row_count"])
        .select(
            *scope,
            group_col,
            "category",
            "row_count",
            percent("row_count", "group_rows").alias("share_pct"),
        )
    )
