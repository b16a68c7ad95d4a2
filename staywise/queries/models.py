"""Queries for individual outcome classifiers: predictions, evaluation metrics and feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.plans import classification
from staywise.plans.classification import (
    INTERPRETABLE_TREE,
    TUNED_MODELS,
    Holdout,
    HoldoutResult,
    materialize_examples,
)
from staywise.plans.features import labelled_animals, labelled_breeds
from staywise.plans.stays import merged_outcomes
from staywise.sources.tables import read_model_history


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for the majority-class baseline, which trained models must outperform."""
    return classification.score_majority_baseline(
        labelled_animals(merged_outcomes(*read_model_history(spark, data_dir)))
    )


def breed_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts and per-class metrics for the breed-only baseline."""
    return classification.evaluate_breed_baseline(
        labelled_breeds(merged_outcomes(*read_model_history(spark, data_dir)))
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for every labelled animal with the tuned logistic regression."""
    return _build_holdout(spark, data_dir).predictions(TUNED_MODELS["logistic"])


def outcome_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed logistic regression coefficients showing each feature's association with each outcome.

    There is no reference class, and the intercepts sum to 0.
    """
    return classification.outcome_coefficients(
        materialize_examples(*read_model_history(spark, data_dir))
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for every labelled animal with the tuned random forest."""
    return _build_holdout(spark, data_dir).predictions(TUNED_MODELS["forest"])


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the leaf and outcome probabilities for every labelled animal with an interpretable decision tree."""
    return _build_holdout(spark, data_dir).predictions(INTERPRETABLE_TREE)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features of the tuned random forest."""
    return _evaluate_tuned_forest(spark, data_dir).top_importances("forest")


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned random forest's confusion matrix on the holdout set."""
    return _evaluate_tuned_forest(spark, data_dir).confusion_matrix("forest")


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class holdout precision, recall and F1 for the three models, to show rare-class performance."""
    return _build_holdout(spark, data_dir).evaluate(TUNED_MODELS).class_report()


def _build_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout(materialize_examples(*read_model_history(spark, data_dir)))


def _evaluate_tuned_forest(spark: SparkSession, data_dir: str) -> HoldoutResult:
    return _build_holdout(spark, data_dir).evaluate({"forest": TUNED_MODELS["forest"]})
