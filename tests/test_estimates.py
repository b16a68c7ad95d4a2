"""Approximate queries and randomized splits stay within their documented error bounds on the dirty sample data."""

import math

import pandas as pd
import pytest

from staywise.queries import encoding, inspection, stays
from tests.support import to_pandas


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    features = to_pandas(stays.stay_features(spark, data_dir)).query(
        "species in ['Cat', 'Dog']"
    )
    groups = features.groupby(["species", "intake_condition"]).length_of_stay_days
    estimates = stays.approx_stay_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for species, condition, row_count, *quantiles in estimates:
        days = sorted(groups.get_group((species, condition)))
        assert row_count == len(days)
        for p, estimate in zip((0.5, 0.75, 0.9), quantiles):
            assert (
                days[math.floor((p - 0.005) * (row_count - 1))]
                <= estimate
                <= days[math.ceil((p + 0.005) * (row_count - 1))]
            )


def test_approx_cardinality_is_within_five_percent(spark, data_dir, records):
    estimates = inspection.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 20
    for table, column, row_count, null_count, estimate in estimates:
        values = [record.get(column) for record in records[table]]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_stratified_splits_cover_all_labelled_animals_proportionally(spark, data_dir):
    class_sizes = (
        to_pandas(inspection.class_balance(spark, data_dir))
        .set_index("label")
        .row_count
    )
    folds = to_pandas(encoding.stratified_folds(spark, data_dir))
    assert (
        pd.crosstab(folds.label, folds.fold).sub(class_sizes / 5, axis=0).abs() < 1
    ).all(axis=None)
    tolerances = {
        encoding.stratified_holdout: 2,
        encoding.approx_stratified_holdout: 2 + 2 * class_sizes**0.5,
    }
    for split_fn, tolerance in tolerances.items():
        assignments = to_pandas(split_fn(spark, data_dir))
        assert assignments.label.value_counts().to_dict() == class_sizes.to_dict()
        assert (
            (
                pd.crosstab(assignments.label, assignments.split).test - class_sizes / 5
            ).abs()
            <= tolerance
        ).all()
