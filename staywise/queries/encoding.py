"""Queries for classifier inputs: features, breed encodings, feature matrices and data splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.functions.animals import primary_breed
from staywise.operators import splits
from staywise.plans import features
from staywise.plans.classification import (
    ROW_ID,
    build_breed_encoder,
    build_matrix_encoder,
    materialize_examples,
)
from staywise.plans.stays import merge_animals, merged_outcomes
from staywise.schema import CLASSES
from staywise.sources.scratch import materialize
from staywise.sources.tables import ARRIVALS, read_model_history


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 features for every animal in the classification table, labelled or not."""
    return features.AnimalFeatures([ROW_ID]).transform(
        merge_animals(*read_model_history(spark, data_dir))
    )


def breed_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each primary breed as five smoothed class probabilities."""
    encoder = build_breed_encoder()
    return (
        encoder.fit(_load_labelled_breeds(spark, data_dir))
        .table()
        .drop(*encoder.count_columns)
    )


def arrival_breed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the breed of each new arrival, falling back to the class priors for unseen breeds."""
    breeds = ARRIVALS.read(spark, data_dir).select(
        "arrival_id", primary_breed("breed").alias("primary_breed")
    )
    return (
        build_breed_encoder()
        .fit(_load_labelled_breeds(spark, data_dir))
        .transform(features.deduplicate_arrivals(breeds))
    )


def out_of_fold_breed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled animal's out-of-fold breed encoding, fitted on the other four folds only."""
    animals = materialize(_load_labelled_breeds(spark, data_dir), "breeds")
    with_folds = splits.stratified_folds(animals, ROW_ID, "label", CLASSES).drop(
        "class_rows"
    )
    return build_breed_encoder().out_of_fold(with_folds, "fold")


def model_matrix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the fitted preprocessing: the name, fill value, mean and scale of each feature matrix column."""
    return (
        build_matrix_encoder()
        .fit(materialize_examples(*read_model_history(spark, data_dir)))
        .describe()
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled animal as a feature vector, with feature names in the ``features`` metadata."""
    examples = materialize_examples(*read_model_history(spark, data_dir))
    return (
        build_matrix_encoder()
        .fit(examples)
        .transform(examples)
        .select(ROW_ID, "label", "features")
    )


def arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each new arrival as a feature vector using the preprocessing fitted on historical data."""
    arrivals = features.arrival_features(ARRIVALS.read(spark, data_dir))
    encoder = build_matrix_encoder().fit(
        materialize_examples(*read_model_history(spark, data_dir))
    )
    return encoder.transform(arrivals).select(
        "arrival_id", "features", "unseen_features"
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled animals 80/20 with exact stratification by class."""
    return splits.stratified_holdout(
        _materialize_labels(spark, data_dir), ROW_ID, "label", CLASSES
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled animals to five shuffled, stratified folds of equal size."""
    return splits.stratified_folds(
        _materialize_labels(spark, data_dir), ROW_ID, "label", CLASSES
    )


def approx_stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class roughly 80/20 by hashing the animal ID, so assignments remain stable as the data grows."""
    return splits.hash_split(
        _load_labelled_animals(spark, data_dir).select("animal_id", ROW_ID, "label"),
        "animal_id",
    )


def _load_labelled_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labelled_animals(
        merged_outcomes(*read_model_history(spark, data_dir))
    )


def _load_labelled_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labelled_breeds(
        merged_outcomes(*read_model_history(spark, data_dir))
    )


def _materialize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_labelled_animals(spark, data_dir).select(ROW_ID, "label"), "labels"
    )
