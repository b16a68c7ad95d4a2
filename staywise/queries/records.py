"""Queries on the raw records: input file validation, field parsing and matching outcomes to intakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from staywise.functions import animals
from staywise.functions.times import calendar_features, parse_timestamp
from staywise.ml.imputation import NullImputer
from staywise.plans import deliveries, stays
from staywise.sources.tables import DATA_FILES, INTAKES, OUTCOMES, read_history


def newest_intake_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest intake file in each delivery folder and flag folders with missing inputs."""
    return deliveries.folder_inventory(DATA_FILES.read(spark, data_dir))


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header and any missing required columns for each delivered outcome and intake file."""
    return deliveries.header_report(DATA_FILES.read(spark, data_dir))


def intake_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each intake's timestamp leniently and derive its calendar features."""
    parsed = INTAKES.read(spark, data_dir).select(
        "intake_row", parse_timestamp("datetime").alias("intake_datetime")
    )
    return parsed.withColumns(calendar_features("intake_datetime"))


def intake_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the age in days and the age group for each intake."""
    ages = INTAKES.read(spark, data_dir).select(
        "intake_row", animals.age_days("age_upon_intake").alias("age_days")
    )
    return ages.withColumn("age_group", animals.age_group("age_days"))


def intake_sex_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each intake's sex and neuter status, including a variant that treats spayed as neutered."""
    return INTAKES.read(spark, data_dir).select(
        "intake_row",
        animals.sex("sex_upon_intake").alias("sex"),
        animals.neuter_status("sex_upon_intake").alias("neuter_status"),
        animals.neuter_status("sex_upon_intake", merge_spayed=True).alias(
            "merged_neuter_status"
        ),
    )


def breed_color_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the primary breed, mixed-breed flag and primary color for each outcome."""
    return OUTCOMES.read(spark, data_dir).select(
        "outcome_row",
        animals.primary_breed("breed").alias("primary_breed"),
        animals.is_mixed_breed("breed").alias("is_mixed_breed"),
        animals.primary_color("color").alias("primary_color"),
    )


def imputed_intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing intake ages with the median and missing categorical values with the mode."""
    categorical_cols = [
        "intake_type",
        "intake_condition",
        "sex_upon_intake",
        "animal_type",
    ]
    age = animals.age_days("age_upon_intake").alias("age_days")
    intakes = INTAKES.read(spark, data_dir).select("intake_row", age, *categorical_cols)
    return NullImputer(["age_days"], categorical_cols).fit(intakes).transform(intakes)


def latest_intake_per_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification table: each animal's latest outcome with the preceding intake's sex, age and time."""
    return stays.merge_animals(*read_history(spark, data_dir))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcomes kept or dropped by the per-animal merge and matched or unmatched by the per-stay join."""
    outcomes, intakes = read_history(spark, data_dir)
    per_stay = stays.stay_coverage(
        stays.enrich_outcomes(outcomes, intakes, details=())
    ).select(struct("*"))
    per_animal = stays.merge_coverage(
        outcomes, stays.merged_outcomes(outcomes, intakes)
    )
    return per_animal.withColumn("stays", per_stay.scalar()).select(
        *per_animal.columns, "stays.*"
    )
