"""Data quality queries: missing values, cardinality, distributions and target leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.operators import inspection
from staywise.operators.reshape import union_with_tag
from staywise.plans import classification, quality
from staywise.plans.features import labelled_animals, labelled_breeds
from staywise.plans.stays import MERGED_COLUMNS, merged_outcomes
from staywise.queries.records import latest_intake_per_animal
from staywise.schema import INTAKE_COLUMNS, OUTCOME_COLUMNS
from staywise.sources.scratch import materialize
from staywise.sources.tables import INTAKES, OUTCOMES, read_history


def table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schemas and row counts of the raw outcomes and the classification table."""
    datasets = {
        "outcomes": OUTCOMES.read(spark, data_dir).select(*OUTCOME_COLUMNS),
        "merged": latest_intake_per_animal(spark, data_dir),
    }
    schema_reports = {
        name: inspection.column_types(df).withColumn(
            "total_rows", inspection.shape(df)[["total_rows"]].scalar()
        )
        for name, df in datasets.items()
    }
    return union_with_tag("dataset", schema_reports)


def merged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of the classification table by row number."""
    return inspection.preview(latest_intake_per_animal(spark, data_dir), "outcome_row")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns containing nulls in the raw outcomes and the classification table."""
    null_reports = {
        "outcomes": inspection.missing_values(
            OUTCOMES.read(spark, data_dir), OUTCOME_COLUMNS
        ),
        "merged": inspection.missing_values(
            latest_intake_per_animal(spark, data_dir), MERGED_COLUMNS
        ),
    }
    return union_with_tag("dataset", null_reports)


def outcome_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each string column in the outcomes."""
    return inspection.text_summary(OUTCOMES.read(spark, data_dir), OUTCOME_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality in a single pass, to see which can be enumerated or encoded."""
    estimates = {
        "intakes": inspection.approximate_cardinality(
            INTAKES.read(spark, data_dir), INTAKE_COLUMNS
        ),
        "outcomes": inspection.approximate_cardinality(
            OUTCOMES.read(spark, data_dir), OUTCOME_COLUMNS
        ),
    }
    return union_with_tag("table_name", estimates)


def numeric_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles of the numeric features and intake time for the classification table."""
    return quality.numeric_features(
        materialize(latest_intake_per_animal(spark, data_dir), "merged")
    )


def intake_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw sex and age value in the classification table."""
    return quality.intake_texts(latest_intake_per_animal(spark, data_dir))


def cardinality_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the cleaning rules reduce breed and color cardinality, before and after the merge."""
    outcomes, intakes = read_history(spark, data_dir)
    datasets = {"outcomes": outcomes, "merged": merged_outcomes(outcomes, intakes)}
    return union_with_tag(
        "dataset", {name: quality.cleanup_effect(df) for name, df in datasets.items()}
    )


def subtype_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each outcome subtype's class purity, showing the target leakage that rules it out as a feature."""
    return quality.subtype_purity(OUTCOMES.read(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, share and balanced class weight of the five outcome classes among labelled animals."""
    return classification.class_distribution(
        labelled_animals(merged_outcomes(*read_history(spark, data_dir)))
    )


def breed_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled animals by primary breed and outcome class."""
    return classification.build_breed_encoder().count(
        labelled_breeds(merged_outcomes(*read_history(spark, data_dir)))
    )
