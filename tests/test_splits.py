"""Splits match their per-class target counts exactly and are independent of partitioning and row order."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from staywise.functions.numbers import uniform_draw
from staywise.operators import splits
from staywise.schema import SEED
from staywise.sources.scratch import local_table
from tests.support import assert_same_rows, get_query_plan

CLASS_SIZES = {"a": 2003, "b": 333, "c": 3, "d": 1, "e": 0}
CLASSES = list(CLASS_SIZES)


@pytest.fixture
def labelled(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)] + [
        None,
        "foreign",
    ]
    return local_table(spark, enumerate(labels), "id bigint, label string")


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ([5, 5], [1, 1]),
        ([2, 2, 2], [1, 1, 0]),
        ([1, 7, 3], [0, 2, 1]),
        ([0, 0], [0, 0]),
        ([10**12, 10**12 + 1], [2 * 10**11, 2 * 10**11 + 1]),
    ],
)
def test_allocation_uses_largest_remainder_method(counts, quotas):
    assert (
        list(splits.allocate_test_counts(dict(zip("abc", counts))).values()) == quotas
    )


def test_holdout_matches_target_counts_without_shuffle(labelled):
    split_df = splits.stratified_holdout(labelled, "id", "label", CLASSES)
    rows = split_df.collect()
    test_rows = [row for row in rows if row.split == splits.TEST]
    assert len(rows) == sum(CLASS_SIZES.values())
    assert Counter(row.label for row in test_rows) == Counter(
        splits.allocate_test_counts(CLASS_SIZES)
    )
    assert np.mean([row.id for row in test_rows if row.label == "a"]) == pytest.approx(
        1001, abs=100
    )
    assert "Exchange" not in get_query_plan(split_df)


def test_folds_are_balanced_per_class_and_overall(labelled):
    rows = splits.stratified_folds(labelled, "id", "label", CLASSES).collect()
    for labels in [*CLASSES, CLASSES]:
        fold_sizes = np.bincount(
            [row.fold for row in rows if row.label in labels], minlength=5
        )
        assert len(fold_sizes) == 5 and np.ptp(fold_sizes) <= 1
    assert all(row.class_rows == CLASS_SIZES[row.label] for row in rows)


@pytest.mark.parametrize("split", [splits.stratified_holdout, splits.stratified_folds])
def test_split_is_independent_of_partitioning_and_row_order(labelled, split):
    repartitioned_df = labelled.repartition(7).sortWithinPartitions(desc("id"))
    assert_same_rows(
        split(repartitioned_df, "id", "label", CLASSES),
        split(labelled, "id", "label", CLASSES),
    )


def test_hash_split_assignments_are_stable_as_data_grows(spark):
    before, after = (
        dict(splits.hash_split(spark.range(num_rows), "id").collect())
        for num_rows in (1000, 10_000)
    )
    assert before.items() <= after.items()
    assert Counter(after.values())[splits.TEST] == pytest.approx(2000, abs=150)


def test_uniform_sample_selects_lowest_draws_per_group(labelled):
    draws = labelled.select(uniform_draw("id", "sample", SEED), "id", "label").collect()
    expected = [
        row[1:]
        for label in CLASSES
        for row in sorted(row for row in draws if row.label == label)[:50]
    ]
    assert_same_rows(
        splits.uniform_sample(labelled, "id", "label", CLASS_SIZES, 50), expected
    )
