"""Queries for the experiments that compare dimensionality reduction options for clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.plans import experiments
from staywise.plans.clustering import StayPatterns
from staywise.sources.tables import read_history


def dual_silhouette_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate clustering's silhouette score in its training space and the full feature space."""
    return experiments.dual_silhouettes(_evaluate_comparison_grid(spark, data_dir))


def comparison_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best overall, best unreduced, best reduced and recommended clustering for each species."""
    return experiments.recommend_fits(
        experiments.comparison_table(_evaluate_comparison_grid(spark, data_dir))
    )


def comparison_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and the five most imbalanced clusterings for each species."""
    return experiments.shortlist_fits(
        experiments.comparison_table(_evaluate_comparison_grid(spark, data_dir))
    )


def focus_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile two candidate dog clusterings to compare how well they separate lengths of stay."""
    return experiments.focus_profiles(_load_stay_patterns(spark, data_dir))


def focus_fit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate dog clustering with both silhouette scores and the spread of mean stay length."""
    reductions = [reduction for reduction, _ in experiments.FOCUS_FITS]
    return experiments.focus_comparison(
        experiments.evaluate_grid(_load_stay_patterns(spark, data_dir), reductions)
    )


def threshold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each variance threshold is a viable alternative to the unreduced baseline."""
    return experiments.evaluate_thresholds(_evaluate_threshold_sweep(spark, data_dir))


def threshold_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much scoring in the reduced space overstates cluster quality at each variance threshold."""
    return experiments.threshold_gaps(_evaluate_threshold_sweep(spark, data_dir))


def _load_stay_patterns(spark: SparkSession, data_dir: str) -> StayPatterns:
    return StayPatterns.from_records(*read_history(spark, data_dir))


def _evaluate_comparison_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.evaluate_grid(
        _load_stay_patterns(spark, data_dir), experiments.COMPARED_REDUCTIONS
    )


def _evaluate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.evaluate_grid(
        _load_stay_patterns(spark, data_dir), experiments.SWEPT_REDUCTIONS
    )
