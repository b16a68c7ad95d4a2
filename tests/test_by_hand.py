"""Test queries end to end against hand-calculated results for six synthetic animal records."""

from datetime import date, timedelta

import pytest

from staywise.queries import inspection, models, records, stays
from tests.support import assert_same_rows, write_table

OUTCOME_FIELDS = (
    "animal_type",
    "animal_name",
    "breed",
    "outcome_type",
    "outcome_subtype",
)
# Age at intake, length of stay in days, then OUTCOME_FIELDS. All arrived on 2024-01-01; the last has no intake record.
ANIMALS = [
    ("1 day", 1, "Dog", "Bo", "Pug Mix", "Adoption", "Foster"),
    ("2 days", 2, "Dog", "Al", "Pug", "Adoption", "Foster"),
    ("3 days", 3, "Dog", None, "Pug/Corgi", "Transfer", "Partner"),
    ("10 days", 40, "Dog", None, "Corgi", "Died", "Partner"),
    (None, 70, "Cat", "Mi", "Manx", "Transfer", None),
    (None, 5, "Cat", None, None, None, "Foster"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("six")
    intake_date = date(2024, 1, 1)
    intakes = []
    outcomes = []
    for row_id, (age, stay_days, *fields) in enumerate(ANIMALS):
        common_fields = {
            "animal_id": f"X{row_id}",
            "color": "Tan",
            **dict(zip(OUTCOME_FIELDS, fields)),
        }
        intakes.append(
            {
                **common_fields,
                "intake_row": row_id,
                "datetime": str(intake_date),
                "age_upon_intake": age,
            }
        )
        outcomes.append(
            {
                **common_fields,
                "outcome_row": row_id,
                "datetime": str(intake_date + timedelta(stay_days)),
            }
        )
    write_table(path / "intakes.parquet", "intakes", intakes[:-1])
    write_table(path / "outcomes.parquet", "outcomes", outcomes)
    return str(path)


def test_subtype_leakage(spark, folder):
    expected = [
        ("Foster", 2, "Adoption", 100.0, True, 1, 2),
        ("Partner", 2, "Died", 50.0, False, 1, 2),
    ]
    assert_same_rows(inspection.subtype_leakage(spark, folder), expected)


def test_missing_value_report(spark, folder):
    raw_missing = {
        "animal_name": 3,
        "outcome_type": 1,
        "outcome_subtype": 1,
        "breed": 1,
    }
    raw_missing |= {"sex_upon_outcome": 6, "age_upon_outcome": 6}
    merged_missing = {
        "animal_name": 2,
        "outcome_subtype": 1,
        "sex_upon_intake": 5,
        "age_upon_intake": 1,
    }
    expected = [
        ("outcomes", column, 6, n_missing, 100 * n_missing / 6)
        for column, n_missing in raw_missing.items()
    ]
    expected += [
        ("merged", column, 5, n_missing, 20.0 * n_missing)
        for column, n_missing in merged_missing.items()
    ]
    assert_same_rows(inspection.missing_value_report(spark, folder), expected)


def test_numeric_feature_summary(spark, folder):
    summary_df = inspection.numeric_feature_summary(spark, folder)
    assert_same_rows(
        summary_df.filter("feature IN ('age_days', 'has_name', 'intake_datetime')"),
        [
            ("age_days", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0),
            ("has_name", 5, 0.6, 0.3**0.5, 0.0, 0.0, 1.0, 1.0, 1.0),
            ("intake_datetime", 5, 19_723 * 86_400.0, 0.0, *[19_723 * 86_400.0] * 5),
        ],
    )


def test_class_balance(spark, folder):
    assert_same_rows(
        inspection.class_balance(spark, folder),
        [
            ("Adoption", 0, 2, 40.0, 5 / 6),
            ("Died", 1, 1, 20.0, 5 / 3),
            ("Euthanasia", 2, 0, 0.0, None),
            ("Return_to_owner", 3, 0, 0.0, None),
            ("Transfer", 4, 2, 40.0, 5 / 6),
        ],
    )


def test_breed_outcome_crosstab(spark, folder):
    expected = [
        ("Pug", 2, 0, 0, 0, 1, 3),
        ("Corgi", 0, 1, 0, 0, 0, 1),
        ("Manx", 0, 0, 0, 0, 1, 1),
    ]
    assert_same_rows(inspection.breed_outcome_crosstab(spark, folder), expected)


def test_breed_baseline_report(spark, folder):
    """The baseline predicts Adoption for Pugs and Transfer for the Manx; for the Corgi, those two class priors tie."""
    assert_same_rows(
        models.breed_baseline_report(spark, folder),
        [
            ("Adoption", 2, [2, 0, 0, 0, 0], 0.5, 1.0, 2 / 3, 0.6),
            ("Died", 1, [1, 0, 0, 0, 0], 0.0, 0.0, 0.0, 0.6),
            ("Euthanasia", 0, [0] * 5, 0.0, 0.0, 0.0, 0.6),
            ("Return_to_owner", 0, [0] * 5, 0.0, 0.0, 0.0, 0.6),
            ("Transfer", 2, [1, 0, 0, 0, 1], 1.0, 0.5, 2 / 3, 0.6),
            ("macro avg", 5, None, 0.3, 0.3, 4 / 15, 0.6),
            ("weighted avg", 5, None, 0.6, 0.6, 8 / 15, 0.6),
        ],
    )


def test_match_coverage(spark, folder):
    assert_same_rows(
        records.match_coverage(spark, folder), [(6, 5, 1, 100 / 6, 5, 1, 5)]
    )


def test_grouping_balance(spark, folder):
    assert_same_rows(
        stays.grouping_balance(spark, folder).filter(
            "feature IN ('has_name', 'primary_breed')"
        ),
        [
            ("Dog", "has_name", 2, "2|2", 2, 2, 0.5, 0.5, False, 21.5 - 1.5),
            ("Dog", "primary_breed", 2, "1|3", 1, 3, 0.25, 0.75, False, 40.0 - 2.0),
            *(
                ("Cat", feature, 1, "1", 1, 1, 1.0, 1.0, False, 0.0)
                for feature in ("has_name", "primary_breed")
            ),
        ],
    )


def test_age_group_outcomes(spark, folder):
    group_columns = [
        "species",
        "intake_age_group",
        "stays",
        "top_primary_breed",
        "top_primary_breed_pct",
    ]
    metric_columns = [
        "mean_days",
        "median_days",
        "p90_days",
        "long_stay_30_pct",
        "long_stay_60_pct",
        "adoption_pct",
    ]
    assert_same_rows(
        stays.age_group_outcomes(spark, folder).select(*group_columns, *metric_columns),
        [
            ("Dog", "baby", 4, "Pug", 75.0, 11.5, 2.5, 3 + 0.7 * 37, 25.0, 0.0, 50.0),
            ("Cat", "Unknown", 1, "Manx", 100.0, 70.0, 70.0, 70.0, 100.0, 100.0, 0.0),
        ],
    )


def test_long_stay_breeds(spark, folder):
    assert_same_rows(
        stays.long_stay_breeds(spark, folder),
        [
            ("Dog", "Corgi", 1, 40.0, 100.0, 2, 1, True),
            ("Dog", "Pug", 3, 2.0, 0.0, 4, 2, True),
            ("Cat", "Manx", 1, 70.0, 100.0, 2, 1, True),
        ],
    )
