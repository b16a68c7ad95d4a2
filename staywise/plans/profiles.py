"""Profile groups of stays by animal traits, length of stay and outcome.

A group is keyed by species plus additional columns, such as intake type, breed or cluster. Each
function scans the stays several times, so pass a DataFrame that is cheap to re-read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, isnotnull, lit

from staywise.functions.numbers import percent
from staywise.functions.text import format_value_with_percent
from staywise.functions.times import LONG_STAY_FLAGS, STAY_BINS
from staywise.operators.frequencies import category_shares, top_values, value_counts
from staywise.operators.quantiles import box_statistics, exact_quantiles
from staywise.operators.ranking import rank_by_rank_sum
from staywise.operators.reshape import melt
from staywise.operators.separation import feature_separation, group_balance, is_balanced
from staywise.plans.features import (
    CLUSTER_CATEGORIES,
    CLUSTER_FLAG,
    CLUSTER_INPUTS,
    DAYS,
)
from staywise.schema import CLASSES
from staywise.sources.scratch import materialize

STAY_QUANTILES = {"median_days": 0.5, "p75_days": 0.75, "p90_days": 0.9}
INTAKE_TRAITS = (
    "intake_type",
    "intake_condition",
    "neuter_status",
    "intake_age_group",
    "primary_breed",
)
ALL_TRAITS = (*INTAKE_TRAITS, "sex", "primary_color", "duration_category")
# Box plots use a log scale, so add this offset to keep zero-length stays plottable.
BOX_OFFSET_DAYS = 0.1
LONG_STAY_CANDIDATES = 2

_CLASS_PERCENTS = {f"{label.lower()}_pct": label for label in CLASSES}
_LONG_STAY_PERCENTS = {f"{name}_pct": days for name, days in LONG_STAY_FLAGS.items()}


def trait_profile(stays: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's size, modes of all eight traits, length-of-stay quantiles and long-stay rates."""
    metrics = [
        "has_name_pct",
        "is_mixed_breed_pct",
        "mean_days",
        *STAY_QUANTILES,
        *_LONG_STAY_PERCENTS,
    ]
    return _build_profile(stays, ["species"], group_col, ALL_TRAITS, metrics)


def outcome_profile(stays: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's size, intake trait modes, length-of-stay quantiles and outcome class percentages.

    The denominator includes stays whose outcome is null or not in ``CLASSES``, so the class percentages
    may sum to less than 100.
    """
    metrics = [
        "has_name_pct",
        "mean_days",
        *STAY_QUANTILES,
        "long_stay_30_pct",
        "long_stay_60_pct",
        *_CLASS_PERCENTS,
    ]
    profile = _build_profile(
        stays, ["species"], group_col, (*INTAKE_TRAITS, "outcome_type"), metrics
    )
    outcome_cols = [*_top_columns(["outcome_type"]), *_CLASS_PERCENTS]
    return profile.select(
        *[name for name in profile.columns if name not in outcome_cols], *outcome_cols
    )


def compare_grouping_profiles(
    stays: DataFrame, grouping_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Summarize several groupings of the same stays, with the range of mean length of stay in each grouping."""
    metrics = [
        "has_name_pct",
        "mean_days",
        "median_days",
        "long_stay_30_pct",
        "long_stay_60_pct",
    ]
    grouping_window = Window.partitionBy(*grouping_cols)
    spread = F.max("mean_days").over(grouping_window) - F.min("mean_days").over(
        grouping_window
    )
    return _build_profile(
        stays, grouping_cols, group_col, INTAKE_TRAITS, metrics
    ).withColumn("mean_spread_days", spread)


def readable_profile(profile: DataFrame) -> DataFrame:
    """Format a profile for display, combining each mode with its percentage, e.g. ``Stray (61.3%)``."""
    top_cols = [
        name
        for name in profile.columns
        if name.startswith("top_") and not name.endswith("_pct")
    ]
    formatted_cols = {
        name: format_value_with_percent(name, f"{name}_pct") for name in top_cols
    }
    return profile.withColumns(formatted_cols).drop(
        *[f"{name}_pct" for name in top_cols]
    )


def stay_distributions(stays: DataFrame, group_col: str) -> DataFrame:
    """Compute stacked bar data per group: shares of all six stay bins and every outcome observed for the species."""
    dimensions = stays.withColumnsRenamed(
        {"duration_category": "duration", "outcome_type": "outcome"}
    )
    observed = materialize(
        value_counts(dimensions, ["duration", "outcome"], ["species", group_col]),
        "distribution",
    )
    zero_count_bins = observed.filter("column_name = 'duration'").withColumns(
        {"value": explode(lit(list(STAY_BINS))), "row_count": lit(0)}
    )
    counts = (
        observed.unionByName(zero_count_bins)
        .filter(isnotnull("value"))
        .groupBy(
            "species",
            group_col,
            col("column_name").alias("dimension"),
            col("value").alias("category"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )
    return category_shares(counts, ["species", "dimension"], group_col).select(
        "species",
        group_col,
        "dimension",
        "category",
        col("row_count").alias("stays"),
        "share_pct",
    )


def stay_boxes(stays: DataFrame, group_col: str) -> DataFrame:
    """Compute length-of-stay quartiles and whiskers per group, offset for plotting on a log scale."""
    shifted = stays.withColumn("plotted_days", col(DAYS) + BOX_OFFSET_DAYS)
    return box_statistics(
        shifted, ["species", group_col], "plotted_days"
    ).withColumnRenamed("row_count", "stays")


def long_stay_metrics(stays: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's size, median length of stay and percentage of stays over 30 days."""
    return _build_profile(
        stays, ["species"], group_col, (), ["median_days", "long_stay_30_pct"]
    ).drop("ratio_pct")


def rank_long_stay_risk(profiles: DataFrame, group_col: str) -> DataFrame:
    """Rank groups within each species by the rank sum of 30-day long-stay rate and median length of stay."""
    return rank_by_rank_sum(
        profiles, ["species"], ["long_stay_30_pct", "median_days"], group_col
    )


def input_separation(stays: DataFrame, group_col: str) -> DataFrame:
    """Rank the six clustering features by how much they differ between the groups of each species."""
    return feature_separation(
        stays, "species", group_col, [CLUSTER_FLAG], CLUSTER_CATEGORIES
    )


def input_balance(stays: DataFrame) -> DataFrame:
    """Measure group size balance and the spread of mean length of stay per species and clustering feature."""
    group_stats = (
        melt(stays, ["species", DAYS], CLUSTER_INPUTS)
        .groupBy("species", col("column_name").alias("feature"), "value")
        .agg(count("*").alias("stays"), avg(DAYS).alias("mean_days"))
    )
    return (
        group_balance(group_stats, ["species", "feature"], "stays", "mean_days")
        .withColumns(
            {
                "is_imbalanced": ~is_balanced("min_size", "max_size"),
                "mean_spread_days": col("mean_spread"),
            }
        )
        .drop("mean_spread")
    )


def _build_profile(
    stays: DataFrame,
    partition_cols: Sequence[str],
    group_col: str,
    traits: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Compute each group's stay count, percentage of its partition, trait modes and requested ``metrics``."""
    keys = [*partition_cols, group_col]
    agg_exprs = [
        _metric_aggregate(name).alias(name)
        for name in metrics
        if name not in STAY_QUANTILES
    ]
    profile = (
        stays.groupBy(*keys)
        .agg(count("*").alias("stays"), *agg_exprs)
        .join(exact_quantiles(stays, keys, DAYS, STAY_QUANTILES), keys)
    )
    if traits:
        profile = profile.join(top_values(stays, keys, traits), keys)
    ratio = percent("stays", F.sum("stays").over(Window.partitionBy(*partition_cols)))
    return profile.select(
        *keys, "stays", ratio.alias("ratio_pct"), *_top_columns(traits), *metrics
    )


def _metric_aggregate(metric: str) -> Column:
    """Build the aggregate expression for a metric: mean length of stay or percentage of stays meeting a condition."""
    if metric == "mean_days":
        return avg(DAYS)
    if metric in _CLASS_PERCENTS:
        condition = col("outcome_type") == _CLASS_PERCENTS[metric]
    elif metric in _LONG_STAY_PERCENTS:
        condition = col(DAYS) > _LONG_STAY_PERCENTS[metric]
    else:
        condition = col(metric.removesuffix("_pct")) == 1
    return percent(count_if(condition), count("*"))


def _top_columns(traits: Sequence[str]) -> list[str]:
    return [f"top_{trait}{suffix}" for trait in traits for suffix in ("", "_pct")]
