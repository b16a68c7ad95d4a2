"""Edge cases for empty and very small input datasets."""

from datetime import datetime

import pytest
from staywise.jobs.clustering import final_profile_job
from staywise.queries.clusters import kmeans_assignments
from staywise.queries.inspection import class_balance, table_layouts
from staywise.queries.models import holdout_class_report
from staywise.queries.records import match_coverage
from tests.support import assert_same_rows, write_table

ANIMALS = [("Cat", None, "Died"), ("Dog", None, "Died"), ("Dog", "Bo", "Transfer")]


def write_input_dir(animals, path):
    common_fields = {"datetime": "2024-01-01", "received_at": datetime(2024, 1, 1)}
    rows = [
        {
            "outcome_row": row_id,
            "intake_row": row_id,
            "animal_id": f"X{row_id}",
            **common_fields,
        }
        | dict(zip(("animal_type", "animal_name", "outcome_type"), animal))
        for row_id, animal in enumerate(animals)
    ]
    for name in ("outcomes", "intakes"):
        write_table(path / f"{name}.parquet", name, rows)
    return str(path)


@pytest.fixture
def empty(tmp_path):
    return write_input_dir([], tmp_path)


@pytest.fixture
def three_animals(tmp_path):
    return write_input_dir(ANIMALS, tmp_path)


def test_table_layouts_reports_row_counts_for_both_tables(spark, three_animals):
    counts_df = (
        table_layouts(spark, three_animals).groupBy("dataset", "total_rows").count()
    )
    assert_same_rows(counts_df, [("outcomes", 3, 10), ("merged", 3, 12)])


def test_species_with_one_distinct_feature_vector_has_one_cluster_and_no_profile(
    spark, three_animals
):
    assignments_df = kmeans_assignments(spark, three_animals).select(
        "species", "k", "cluster_id", "squared_distance"
    )
    assert_same_rows(
        assignments_df, [("Cat", 1, 0, 0.0), ("Dog", 2, 0, 0.0), ("Dog", 2, 1, 0.0)]
    )
    assert_same_rows(
        final_profile_job(spark, three_animals).select("species", "stays"),
        [("Dog", 1)] * 2,
    )
