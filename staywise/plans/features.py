"""Build animal features for classification and stay features for clustering and profiling."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, struct

from staywise import schema
from staywise.functions import animals
from staywise.functions.text import normalize_category
from staywise.functions.times import LONG_STAY_FLAGS, calendar_features, long_stay_flags
from staywise.ml.persistence import PersistentStage
from staywise.operators.copies import deduplicate_by_key
from staywise.operators.frequencies import pool_rare_values
from staywise.plans.stays import INTAKE_DETAILS, enrich_outcomes, record_time
from staywise.sources.scratch import materialize

RAW_INPUTS = (
    "animal_name",
    "intake_datetime",
    "animal_type",
    "sex_upon_intake",
    "age_upon_intake",
    "breed",
    "color",
)
NUMERIC_FEATURES = (
    "has_name",
    "age_days",
    "intake_year",
    "intake_month",
    "intake_dayofweek",
    "intake_hour",
    "intake_is_weekend",
    "is_mixed_breed",
)
CATEGORICAL_FEATURES = (
    "animal_type",
    "intake_season",
    "sex",
    "neuter_status",
    "primary_breed",
    "primary_color",
)
ANIMAL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# The only inputs allowed for clustering. Length of stay and outcome are used only to profile the fitted clusters.
CLUSTER_FLAG = "has_name"
CLUSTER_CATEGORIES = (
    "primary_breed",
    "intake_type",
    "intake_condition",
    "neuter_status",
    "intake_age_group",
)
CLUSTER_INPUTS = (CLUSTER_FLAG, *CLUSTER_CATEGORIES)
# Breeds below this fraction of a species' stays are pooled into ``Other``.
MIN_BREED_SHARE = 0.01

DAYS = "length_of_stay_days"
STAY_FEATURES = (
    "outcome_row",
    "species",
    "outcome_type",
    *CLUSTER_INPUTS,
    "intake_age_days",
    "sex",
    "primary_color",
    "is_mixed_breed",
    DAYS,
    "duration_category",
    *LONG_STAY_FLAGS,
)
# Maps each intake-derived stay feature to its source column.
_INTAKE_SOURCES = {
    "primary_breed": "breed",
    "is_mixed_breed": "breed",
    "primary_color": "color",
    "intake_type": "intake_type",
    "intake_condition": "intake_condition",
    "sex": "sex_upon_intake",
    "neuter_status": "sex_upon_intake",
    "intake_age_days": "age_upon_intake",
    "intake_age_group": "age_upon_intake",
}


def engineer_features(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Derive the fourteen features from the seven raw inputs of each row.

    Columns in ``carry`` pass through as the leading columns. All others are treated as model inputs,
    so an ID, label or subtype column among them raises an error to prevent target leakage.
    """
    schema.forbid_leaking_inputs(name for name in raw_df.columns if name not in carry)
    schema.require_columns(raw_df, RAW_INPUTS, "raw model inputs")
    features_df = raw_df.withColumns(_animal_features()).select(
        *carry, *ANIMAL_FEATURES
    )
    schema.require_exact_columns(
        features_df.drop(*carry), ANIMAL_FEATURES, "engineered features"
    )
    return features_df


class AnimalFeatures(Transformer, PersistentStage):
    """Transformer that applies :func:`engineer_features` as the first stage of a ``pyspark.ml.Pipeline``.

    Columns in ``carry`` pass through if present; all other input columns are dropped.
    """

    def __init__(self, carry: Sequence[str] = ()) -> None:
        super().__init__()
        self.carry = tuple(carry)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [name for name in self.carry if name in dataset.columns]
        schema.require_columns(dataset, RAW_INPUTS, "raw model inputs")
        return engineer_features(
            dataset.select(*passthrough_cols, *RAW_INPUTS), passthrough_cols
        )

    def _store(self, spark: SparkSession, path: str) -> dict:
        return {"carry": self.carry}

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, state: dict) -> AnimalFeatures:
        return cls(**state)


def labelled_animals(merged: DataFrame) -> DataFrame:
    """Filter to animals whose ``outcome_type`` exactly matches a target class and rename that column to ``label``."""
    return merged.filter(col("outcome_type").isin(*schema.CLASSES)).withColumnRenamed(
        "outcome_type", "label"
    )


def labelled_breeds(merged: DataFrame) -> DataFrame:
    """Return ``outcome_row``, ``label`` and ``primary_breed`` for each labelled animal."""
    breed = animals.primary_breed("breed").alias("primary_breed")
    return labelled_animals(merged).select("outcome_row", "label", breed)


def training_examples(merged: DataFrame) -> DataFrame:
    """Return ``outcome_row``, ``label`` and the fourteen features for each labelled animal."""
    return AnimalFeatures(["outcome_row", "label"]).transform(labelled_animals(merged))


def arrival_features(arrivals: DataFrame) -> DataFrame:
    """Return ``arrival_id`` and the fourteen features, deduplicated to one row per arrival."""
    timestamped = arrivals.withColumn("intake_datetime", record_time())
    return deduplicate_arrivals(AnimalFeatures(["arrival_id"]).transform(timestamped))


def deduplicate_arrivals(df: DataFrame) -> DataFrame:
    """Deduplicate by ``arrival_id``. Redelivered rows are exact duplicates."""
    return deduplicate_by_key(df, "arrival_id")


def with_cluster_inputs(df: DataFrame, intake_prefix: str = "") -> DataFrame:
    """Add ``species``, ``intake_age_days`` and the six clustering inputs, without pooling rare breeds."""
    features_df = df.withColumns(_cluster_inputs(intake_prefix))
    return features_df.withColumn(
        "intake_age_group", animals.age_group("intake_age_days")
    )


def build_stay_features(enriched: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Compute ``STAY_FEATURES`` for each matched row of the stay table, without pooling rare breeds.

    Breed and color come from the intake record, falling back to the outcome record when null.
    Columns in ``carry`` pass through as the leading columns.
    """
    appearance_cols = {
        name: coalesce(f"intake_{name}", name) for name in ("breed", "color")
    }
    matched = enriched.filter(isnotnull("intake_row")).withColumns(appearance_cols)
    return (
        with_cluster_inputs(matched, "intake_")
        .withColumns(_profile_features())
        .select(*carry, *STAY_FEATURES)
    )


def unpooled_stays(
    outcomes: DataFrame, intakes: DataFrame, columns: Collection[str] = STAY_FEATURES
) -> DataFrame:
    """Return ``columns`` from :func:`build_stay_features`, reading and shuffling only their source columns."""
    intake_cols = sorted(
        {source for name, source in _INTAKE_SOURCES.items() if name in columns}
    )
    enriched = enrich_outcomes(outcomes, intakes, intake_cols)
    features_df = build_stay_features(
        schema.with_optional_columns(
            enriched, (f"intake_{name}" for name in INTAKE_DETAILS)
        )
    )
    return features_df.select(*[name for name in STAY_FEATURES if name in columns])


def pool_rare_breeds(stays: DataFrame) -> DataFrame:
    """Replace breeds that account for less than 1% of their species' stays with ``Other``.

    The stays are materialized first, so the result is cheap to reuse.
    """
    return pool_rare_values(
        materialize(stays, "stays"), "species", "primary_breed", MIN_BREED_SHARE
    )


def stays_with_records(enriched: DataFrame) -> DataFrame:
    """Return cat and dog stay features, with rare breeds pooled and the source row in a ``record`` struct.

    Expects a materialized stay table. Features are derived per row, so the wide rows are not shuffled or stored again.
    """
    features_df = build_stay_features(
        filter_cats_and_dogs(enriched).withColumn("record", struct("*")), ["record"]
    )
    return pool_rare_values(features_df, "species", "primary_breed", MIN_BREED_SHARE)


def filter_cats_and_dogs(outcomes: DataFrame) -> DataFrame:
    """Filter outcomes to the clustered species. Apply before matching to allow predicate pushdown."""
    return outcomes.filter(col("animal_type").isin(*schema.CLUSTERED_SPECIES))


def cat_and_dog_stays(
    outcomes: DataFrame, intakes: DataFrame, columns: Collection[str] = STAY_FEATURES
) -> DataFrame:
    """Return ``species``, the pooled ``primary_breed`` and the requested ``columns`` for all cat and dog stays."""
    return pool_rare_breeds(
        unpooled_stays(
            filter_cats_and_dogs(outcomes),
            intakes,
            {"species", "primary_breed", *columns},
        )
    )


# Building these expressions takes hundreds of JVM calls, so each set is cached per process.
@cache
def _animal_features() -> dict[str, Column]:
    return {
        "has_name": animals.has_name("animal_name"),
        "age_days": animals.age_days("age_upon_intake"),
        **calendar_features("intake_datetime"),
        "is_mixed_breed": animals.is_mixed_breed("breed"),
        "animal_type": normalize_category("animal_type"),
        "sex": animals.sex("sex_upon_intake"),
        "neuter_status": animals.neuter_status("sex_upon_intake"),
        "primary_breed": animals.primary_breed("breed"),
        "primary_color": animals.primary_color("color"),
    }


@cache
def _cluster_inputs(intake_prefix: str) -> dict[str, Column]:
    return {
        "species": col("animal_type"),
        "has_name": animals.has_name("animal_name"),
        "primary_breed": animals.primary_breed("breed"),
        "intake_type": normalize_category(f"{intake_prefix}intake_type"),
        "intake_condition": normalize_category(f"{intake_prefix}intake_condition"),
        "neuter_status": animals.neuter_status(
            f"{intake_prefix}sex_upon_intake", merge_spayed=True
        ),
        "intake_age_days": animals.age_days(f"{intake_prefix}age_upon_intake"),
    }


@cache
def _profile_features() -> dict[str, Column]:
    return {
        "sex": animals.sex("intake_sex_upon_intake"),
        "primary_color": animals.primary_color("color"),
        "is_mixed_breed": animals.is_mixed_breed("breed"),
        "duration_category": col("length_of_stay_bin"),
        **long_stay_flags(DAYS),
    }
