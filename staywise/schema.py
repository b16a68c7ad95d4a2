"""Column names, categorical values and schema validation for the shelter data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SEED = 42
UNKNOWN = "Unknown"
OTHER = "Other"

# Outcome classes. This order defines the layout of probability vectors and breaks ties between classes.
CLASSES = ("Adoption", "Died", "Euthanasia", "Return_to_owner", "Transfer")
CLUSTERED_SPECIES = ("Cat", "Dog")

# Maps the headers of a delivered outcome file to table columns.
OUTCOME_HEADERS = {
    "AnimalID": "animal_id",
    "Name": "animal_name",
    "DateTime": "datetime",
    "OutcomeType": "outcome_type",
    "OutcomeSubtype": "outcome_subtype",
    "AnimalType": "animal_type",
    "SexuponOutcome": "sex_upon_outcome",
    "AgeuponOutcome": "age_upon_outcome",
    "Breed": "breed",
    "Color": "color",
}
REQUIRED_OUTCOME_HEADERS = ("AnimalID", "DateTime", "OutcomeType", "AnimalType")
OUTCOME_COLUMNS = tuple(OUTCOME_HEADERS.values())
REQUIRED_OUTCOME_COLUMNS = tuple(
    OUTCOME_HEADERS[header] for header in REQUIRED_OUTCOME_HEADERS
)
# Optional for the stay table, but required by the classifiers.
MODEL_OUTCOME_COLUMNS = ("animal_name", "breed", "color")

INTAKE_COLUMNS = (
    "animal_id",
    "datetime",
    "intake_type",
    "intake_condition",
    "sex_upon_intake",
    "age_upon_intake",
    "animal_type",
    "breed",
    "color",
    "found_location",
)
OPTIONAL_INTAKE_COLUMNS = ("animal_type", "found_location")
REQUIRED_INTAKE_COLUMNS = tuple(
    name for name in INTAKE_COLUMNS if name not in OPTIONAL_INTAKE_COLUMNS
)

ARRIVAL_COLUMNS = (
    "animal_name",
    "datetime",
    "animal_type",
    "sex_upon_intake",
    "age_upon_intake",
    "breed",
    "color",
    "intake_type",
    "intake_condition",
)

# Never use these as model inputs: identifiers, the label, and the subtype, which leaks the label.
FORBIDDEN_MODEL_INPUTS = (
    "id",
    "animal_id",
    "outcome_row",
    "intake_row",
    "arrival_id",
    "label",
    "outcome_type",
    "outcome_subtype",
)


class SchemaError(ValueError):
    """Raised when a DataFrame is missing required columns or contains disallowed ones."""


def require_columns(df: DataFrame, required: Iterable[str], context: str) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` listing all missing required columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{context}: missing required columns: {', '.join(missing)}")
    return df


def require_exact_columns(
    df: DataFrame, expected: Sequence[str], context: str
) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` unless it has exactly the expected columns in order."""
    if df.columns != list(expected):
        raise SchemaError(
            f"{context}: expected columns {list(expected)}, found {df.columns}"
        )
    return df


def forbid_leaking_inputs(input_cols: Iterable[str]) -> None:
    """Raise ``SchemaError`` if the model inputs include an identifier, the label or the outcome subtype."""
    leaking_cols = [
        name for name in input_cols if name.lower() in FORBIDDEN_MODEL_INPUTS
    ]
    if leaking_cols:
        raise SchemaError(f"not allowed as model inputs: {', '.join(leaking_cols)}")


def with_optional_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing ``columns`` as null string columns."""
    present = set(df.columns)
    missing = {
        name: lit(None).cast("string") for name in columns if name not in present
    }
    return df.withColumns(missing) if missing else df
