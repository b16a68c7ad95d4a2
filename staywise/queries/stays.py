"""Length-of-stay queries for groupings that need no model: intake type, age group and breed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staywise.ml.imputation import robust_scale
from staywise.operators.frequencies import rare_value_buckets
from staywise.operators.quantiles import approximate_quantiles
from staywise.plans import features, profiles
from staywise.plans.features import CLUSTER_INPUTS, DAYS
from staywise.sources.scratch import materialize
from staywise.sources.tables import read_history


def stay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering and profiling features for every stay, across all species."""
    return features.pool_rare_breeds(
        features.unpooled_stays(*read_history(spark, data_dir))
    )


def rare_breed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-species breed mapping used for clustering, with rare breeds pooled as ``Other``."""
    stays = features.unpooled_stays(
        *read_history(spark, data_dir), ["species", "primary_breed"]
    )
    buckets = rare_value_buckets(
        stays, "species", "primary_breed", features.MIN_BREED_SHARE
    )
    return buckets.toDF(
        "species", "breed_before", "stays", "species_share", "breed_after"
    )


def robust_scaled_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the name flag and age of cat and dog stays by the per-species median and interquartile range."""
    output_cols = {"has_name": "has_name_scaled", "intake_age_days": "age_scaled"}
    stays = materialize(
        _load_unpooled_stays(spark, data_dir, "outcome_row", *output_cols), "stays"
    )
    return robust_scale(stays, "species", output_cols).drop(*output_cols)


def segment_stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cats and dogs by intake type: typical traits, length-of-stay quantiles and long-stay rates."""
    stays = _load_pooled_stays(
        spark, data_dir, *profiles.ALL_TRAITS, "has_name", "is_mixed_breed", DAYS
    )
    return profiles.trait_profile(
        stays.withColumn("segment", col("intake_type")), "segment"
    )


def age_group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cat and dog length of stay and outcomes by age group, highlighting how seniors differ."""
    stays = _load_pooled_stays(spark, data_dir, *CLUSTER_INPUTS, "outcome_type", DAYS)
    return profiles.outcome_profile(stays, "intake_age_group")


def segment_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of length-of-stay bins and outcomes for each cat and dog age group."""
    stays = _load_unpooled_stays(
        spark, data_dir, "intake_age_group", "duration_category", "outcome_type"
    )
    return profiles.stay_distributions(stays, "intake_age_group")


def breed_stay_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length-of-stay box plot statistics for each common cat and dog breed."""
    return profiles.stay_boxes(
        _load_pooled_stays(spark, data_dir, DAYS), "primary_breed"
    )


def long_stay_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each species' common breeds by long-stay risk and flag the top two as intervention candidates."""
    metrics = profiles.long_stay_metrics(
        _load_pooled_stays(spark, data_dir, DAYS), "primary_breed"
    )
    ranked = profiles.rank_long_stay_risk(metrics, "primary_breed")
    return ranked.withColumn(
        "is_candidate", col("rank_no") <= profiles.LONG_STAY_CANDIDATES
    )


def stay_bin_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six clustering features by how well they separate short and long stays."""
    stays = _load_pooled_stays(spark, data_dir, *CLUSTER_INPUTS, "duration_category")
    return profiles.input_separation(stays, "duration_category")


def grouping_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure group size balance and spread in mean stay when splitting a species by each clustering feature."""
    return profiles.input_balance(
        _load_pooled_stays(spark, data_dir, *CLUSTER_INPUTS, DAYS)
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper stay quantiles per species and intake condition in a single pass."""
    stays = _load_unpooled_stays(spark, data_dir, "intake_condition", DAYS)
    quantiles = approximate_quantiles(
        stays, ["species", "intake_condition"], DAYS, profiles.STAY_QUANTILES
    )
    return quantiles.withColumnRenamed("row_count", "stays")


def _load_unpooled_stays(spark: SparkSession, data_dir: str, *needed: str) -> DataFrame:
    outcomes, intakes = read_history(spark, data_dir)
    return features.unpooled_stays(
        features.filter_cats_and_dogs(outcomes), intakes, ["species", *needed]
    )


def _load_pooled_stays(spark: SparkSession, data_dir: str, *needed: str) -> DataFrame:
    return features.cat_and_dog_stays(*read_history(spark, data_dir), needed)
