"""End-to-end tests for the classification jobs on the dirty sample dataset."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from staywise.plans.classification import materialize_examples
from staywise.plans.stays import merge_animals
from staywise.queries import models
from staywise.queries.encoding import model_matrix
from staywise.queries.models import forest_predictions, majority_baseline
from staywise.schema import CLASSES
from staywise.sources.tables import read_history
from tests.support import to_pandas, to_pandas_with_schema_check

PREDICTIONS_SCHEMA = "outcome_row bigint, label string, split string, prediction string, probabilities array<double>"
SPLIT_COUNT_FIELDS = "train_rows bigint, test_rows bigint"
MODEL_SELECTION_FIELDS = "cv_macro_f1 double, is_best boolean, test_accuracy double, test_macro_f1 double, test_weighted_f1 double"


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return materialize_examples(*read_history(spark, data_dir))


def test_logistic_regression_coefficients_minimize_regularized_loss(spark, data_dir):
    fields = "label string, column_no int, column_name string, source_feature string, coefficient double"
    coefficients = to_pandas_with_schema_check(
        models.outcome_drivers(spark, data_dir), f"{fields}, intercept double"
    )
    weights = coefficients.pivot(
        index="column_no", columns="label", values="coefficient"
    ).to_numpy()
    intercepts = coefficients.groupby("label").intercept.max().to_numpy()
    matrix = to_pandas(model_matrix(spark, data_dir))
    exp_logits = np.exp(np.stack(matrix.features) @ weights + intercepts)
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - (
        matrix.label.to_numpy()[:, None] == CLASSES
    )
    assert np.abs(np.stack(matrix.features).T @ residuals + weights).max() < 0.01
    assert np.abs(
        residuals.sum(axis=0)
    ).max() < 0.01 and intercepts.sum() == pytest.approx(0, abs=1e-9)


def test_tree_probabilities_match_weighted_class_proportions_per_leaf(spark, data_dir):
    predictions = to_pandas_with_schema_check(
        models.tree_predictions(spark, data_dir),
        f"{PREDICTIONS_SCHEMA}, leaf_id bigint",
    )
    train_rows = predictions.query("split == 'train'")
    weights = pd.crosstab(train_rows.leaf_id, train_rows.label, normalize="columns")
    expected = weights.div(weights.sum(axis=1), axis=0).loc[train_rows.leaf_id]
    assert np.stack(train_rows.probabilities) == pytest.approx(expected.to_numpy())
    assert train_rows.leaf_id.value_counts().min() >= 10
