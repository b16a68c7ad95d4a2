"""Streaming feature extraction and scoring for admissions, deduplicated so each admission is processed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.ml.classifiers import ClassifierModel
from staywise.plans.classification import (
    TUNED_MODELS,
    fit_final_model,
    materialize_examples,
)
from staywise.plans.features import arrival_features
from staywise.sources.outputs import Outputs
from staywise.sources.tables import ARRIVALS, read_model_history
from staywise.streaming.runner import append_to_table


def stream_arrival_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the fourteen model features of each new admission to ``arrival_features``."""
    output_path = Outputs(spark, output_dir).path("arrival_features")
    return append_to_table(
        arrival_features(ARRIVALS.stream(spark, data_dir, files_per_batch)), output_path
    )


def stream_score_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the predicted outcome of each new admission to ``arrival_scores``.

    The first run fits the logistic model on the full history and saves it; later runs reuse the saved model.
    """
    output_path = Outputs(spark, output_dir).path("arrival_scores")
    features = arrival_features(ARRIVALS.stream(spark, data_dir, files_per_batch))
    if not ClassifierModel.is_saved(spark, f"{output_path}/model"):
        examples = materialize_examples(*read_model_history(spark, data_dir))
        fit_final_model(examples, TUNED_MODELS["logistic"]).save(f"{output_path}/model")
    return append_to_table(
        ClassifierModel.load(f"{output_path}/model").predict(features, ["arrival_id"]),
        output_path,
    )
