"""Check the physical plan properties that drive cost at scale: shuffles, predicate pushdown and column pruning."""

import re

import pytest

from staywise.plans.deliveries import INTAKE_FILES
from staywise.queries import inspection, records, stays
from staywise.sources.tables import DATA_FILES
from tests.support import get_query_plan


def test_merge_uses_single_shuffle_and_prunes_columns(spark, data_dir):
    plan = get_query_plan(records.latest_intake_per_animal(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan and "found_location" not in plan


def test_species_filter_is_pushed_down(spark, data_dir):
    plan = get_query_plan(stays.approx_stay_quantiles(spark, data_dir))
    assert "PushedFilters: [In(animal_type, [Cat,Dog])]" in plan
    assert "found_location" not in plan


def test_file_selection_does_not_read_file_text(spark, data_dir):
    assert "file_text" not in get_query_plan(
        records.newest_intake_file(spark, data_dir)
    )


def test_file_validation_does_not_shuffle_file_text(spark, data_dir):
    plan = get_query_plan(
        INTAKE_FILES.rejections(DATA_FILES.read(spark, data_dir)), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        "file_text" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    ("query", "intake_columns"),
    [
        (inspection.class_balance, {"animal_id", "datetime"}),
        (
            stays.approx_stay_quantiles,
            {"intake_row", "animal_id", "datetime", "intake_condition"},
        ),
    ],
)
def test_intake_scan_prunes_unused_columns(spark, data_dir, query, intake_columns):
    plan = get_query_plan(query(spark, data_dir), "formatted")
    [read_schema] = re.findall(
        r"intakes\.parquet\]\n(?:.*\n)?ReadSchema: struct<(.*)>", plan
    )
    assert set(re.findall(r"(\w+):", read_schema)) == intake_columns
