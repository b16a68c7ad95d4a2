"""Match outcomes with the intakes that began their stays."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull

from staywise.functions.numbers import percent
from staywise.functions.text import is_not_blank, pack_texts, trim_to_null, unpack_texts
from staywise.functions.times import parse_timestamp, stay_lengths
from staywise.operators.asof import asof_join
from staywise.operators.ranking import first_per_group
from staywise.schema import CLUSTERED_SPECIES, INTAKE_COLUMNS, OUTCOME_COLUMNS

# Intake columns copied to the stay, in addition to the timestamp.
INTAKE_DETAILS = tuple(
    name for name in INTAKE_COLUMNS if name not in ("animal_id", "datetime")
)

_OUTCOME_DETAILS = tuple(
    name for name in OUTCOME_COLUMNS if name not in ("animal_id", "datetime")
)
_MERGED_FROM_OUTCOME = (
    "animal_name",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "breed",
    "color",
)
_MERGED_FROM_INTAKE = ("sex_upon_intake", "age_upon_intake")
MERGED_COLUMNS = (
    "animal_id",
    "outcome_row",
    "intake_row",
    *_MERGED_FROM_OUTCOME,
    *_MERGED_FROM_INTAKE,
    "intake_datetime",
)


@cache
def record_time() -> Column:
    """Return the event time of an intake, outcome or arrival, or null if it cannot be parsed."""
    return parse_timestamp("datetime")


@cache
def trimmed_id() -> Column:
    """Return the trimmed animal ID used as the join key, or null if it is blank."""
    return trim_to_null("animal_id")


def match_intakes(
    outcomes: DataFrame,
    intakes: DataFrame,
    details: Sequence[str] = INTAKE_DETAILS,
    *,
    within: Sequence[str] = (),
    outcome_id: str = "outcome_row",
    intake_id: str = "intake_row",
) -> DataFrame:
    """As-of join each outcome to the animal's latest intake at or before it and add the length of stay.

    The join keys are the trimmed animal ID and any ``within`` columns. Blank IDs and unparseable
    timestamps never match. Timestamp ties are broken by the highest ``intake_id``. The added columns are
    ``intake_id``, ``intake_datetime``, ``intake_X`` for each column in ``details``, and the length of stay
    in days, in hours and as a bin. All are null for unmatched outcomes.
    """
    join_key = trimmed_id().alias("_animal")
    event_time = record_time()
    detail_cols = [col(name).alias(f"intake_{name}") for name in details]
    matched = asof_join(
        outcomes.select("*", join_key, event_time.alias("_left_at")),
        intakes.select(
            *within,
            join_key,
            intake_id,
            event_time.alias("intake_datetime"),
            *detail_cols,
        ),
        [*within, "_animal"],
        left_time="_left_at",
        right_time="intake_datetime",
        left_id=outcome_id,
        right_id=intake_id,
    )
    return matched.withColumns(stay_lengths("intake_datetime", "_left_at")).drop(
        "_animal", "_left_at"
    )


def enrich_outcomes(
    outcomes: DataFrame,
    intakes: DataFrame,
    details: Sequence[str] = INTAKE_DETAILS,
    *,
    packed: bool = False,
) -> DataFrame:
    """Build the stay table: every outcome, matched or not, with the columns added by :func:`match_intakes`.

    ``packed`` returns the same result but packs each record's string columns into one value for the shuffle.
    This reduces shuffle size when all columns are used, but prevents column pruning.
    """
    records = outcomes.select("outcome_row", *OUTCOME_COLUMNS)
    if not packed:
        return match_intakes(records, intakes, details)
    matched = match_intakes(
        records.withColumn("texts", pack_texts(_OUTCOME_DETAILS)).drop(
            *_OUTCOME_DETAILS
        ),
        intakes.withColumn("texts", pack_texts(details)),
        ["texts"],
    )
    intake_cols = unpack_texts("intake_texts", [f"intake_{name}" for name in details])
    stay_length_cols = matched.columns[matched.columns.index("intake_texts") + 1 :]
    unpacked = matched.withColumns(
        unpack_texts("texts", _OUTCOME_DETAILS) | intake_cols
    )
    return unpacked.select(
        *records.columns,
        "intake_row",
        "intake_datetime",
        *intake_cols,
        *stay_length_cols,
    )


def merge_animals(outcomes: DataFrame, intakes: DataFrame) -> DataFrame:
    """Build the classification table: one row per animal, from its latest outcome and the preceding intake.

    Sex, age and timestamp come from the intake to avoid target leakage. IDs are compared without
    trimming, and animals with no intake at or before an outcome are dropped.
    """
    has_id = is_not_blank("animal_id")
    event_time = record_time()
    matched = asof_join(
        outcomes.filter(has_id).select(
            "animal_id",
            "outcome_row",
            *_MERGED_FROM_OUTCOME,
            event_time.alias("_left_at"),
        ),
        intakes.filter(has_id).select(
            "animal_id",
            "intake_row",
            *_MERGED_FROM_INTAKE,
            event_time.alias("intake_datetime"),
        ),
        ["animal_id"],
        left_time="_left_at",
        right_time="intake_datetime",
        left_id="outcome_row",
        right_id="intake_row",
    )
    return _latest_outcome_per_animal(matched.filter(isnotnull("intake_row"))).select(
        *MERGED_COLUMNS
    )


def merged_outcomes(outcomes: DataFrame, intakes: DataFrame) -> DataFrame:
    """Return the rows of :func:`merge_animals` without intake columns, for label, breed and color analyses.

    An animal is kept if its first intake is at or before its latest outcome, so both tables can be reduced to
    one row per animal before the shuffle.
    """
    event_time = record_time()
    first_intakes = intakes.groupBy("animal_id").agg(
        F.min(event_time).alias("_first_came_at")
    )
    return (
        _latest_outcome_per_animal(
            outcomes.filter(is_not_blank("animal_id")).withColumn(
                "_left_at", event_time
            )
        )
        .join(first_intakes, "animal_id")
        .filter("_first_came_at <= _left_at")
        .select("animal_id", "outcome_row", *_MERGED_FROM_OUTCOME)
    )


def merge_coverage(outcomes: DataFrame, merged: DataFrame) -> DataFrame:
    """Return a one-row summary of how many outcome rows the classification table keeps and drops."""
    counts = outcomes.agg(count("*").alias("outcome_rows"))
    return (
        counts.withColumn("merged_rows", merged.agg(count("*")).scalar())
        .withColumn("dropped_rows", col("outcome_rows") - col("merged_rows"))
        .withColumn("dropped_pct", percent("dropped_rows", "outcome_rows"))
    )


def stay_coverage(enriched: DataFrame) -> DataFrame:
    """Return one row with counts of matched stays, unmatched outcomes and stays eligible for clustering."""
    is_matched = isnotnull("intake_row")
    return enriched.agg(
        count_if(is_matched).alias("matched_stays"),
        count_if(~is_matched).alias("unmatched_outcomes"),
        count_if(is_matched & col("animal_type").isin(*CLUSTERED_SPECIES)).alias(
            "cat_dog_stays"
        ),
    )


def _latest_outcome_per_animal(outcomes: DataFrame) -> DataFrame:
    return first_per_group(
        outcomes, ["animal_id"], [desc("_left_at"), desc("outcome_row")]
    )
