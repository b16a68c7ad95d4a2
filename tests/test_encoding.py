"""Tests for fitted transforms and metrics, using inputs small enough to verify by hand."""

import pytest
from staywise.ml.imputation import NullImputer, robust_scale
from staywise.ml.matrix import (
    MatrixEncoder,
    MatrixEncoderModel,
    fit_levels,
    fit_scalings,
)
from staywise.ml.target_encoding import NotFittedError, TargetEncoder
from staywise.plans.features import RAW_INPUTS, engineer_features
from staywise.queries.encoding import model_matrix_columns, out_of_fold_breed_encoding
from staywise.schema import CLASSES, SchemaError
from staywise.sources.scratch import ResultTooLargeError, local_table
from tests.support import assert_same_rows, to_pandas, collect_rows, write_table


def make_target_encoder():
    return TargetEncoder("key", "label", ["yes", "no", "never"], prefix="te_")


def test_target_encoding_is_smoothed_and_falls_back_to_priors(spark):
    train_df = local_table(
        spark,
        [("a", "yes"), ("a", "yes"), ("a", "no"), ("b", "no")],
        "key string, label string",
    )
    encoded_df = (
        make_target_encoder()
        .fit(train_df)
        .transform(local_table(spark, zip(["a", "b", "A", None]), "key string"))
    )
    unseen = (False, 0.5, 0.5, 0.0)
    expected = [
        ("a", True, 27 / 53, 26 / 53, 0.0),
        ("b", True, 25 / 51, 26 / 51, 0.0),
        ("A", *unseen),
        (None, *unseen),
    ]
    assert_same_rows(encoded_df, expected)


def test_target_encoder_raises_when_not_fitted(spark):
    with pytest.raises(NotFittedError):
        make_target_encoder().transform(local_table(spark, [], "key string"))


def test_out_of_fold_encoding_uses_only_other_folds(spark, data_dir):
    encoded = to_pandas(out_of_fold_breed_encoding(spark, data_dir))
    assert set(encoded.fold) == set(range(5))
    for fold, holdout_rows in encoded.groupby("fold"):
        train_rows = encoded[encoded.fold != fold]
        breed_counts = holdout_rows.primary_breed.map(
            train_rows.primary_breed.value_counts()
        ).fillna(0)
        for label in CLASSES:
            is_class = train_rows.label == label
            class_counts = holdout_rows.primary_breed.map(
                train_rows.primary_breed[is_class].value_counts()
            ).fillna(0)
            expected = (class_counts + 50 * is_class.mean()) / (breed_counts + 50)
            assert holdout_rows[f"breed_te_{label.lower()}"].tolist() == pytest.approx(
                expected.tolist()
            )


def test_out_of_fold_encoding_is_null_without_other_folds(spark):
    single_fold_df = local_table(
        spark, [("a", "yes", 0)], "key string, label string, fold int"
    )
    assert collect_rows(make_target_encoder().out_of_fold(single_fold_df, "fold")) == [
        ("a", "yes", 0, None, None, None)
    ]


def test_imputes_nulls_with_exact_median_or_smallest_mode(spark):
    rows = [
        (1.0, "b", None),
        (2.0, "a", None),
        (3.0, "b", None),
        (10.0, "a", None),
        (None, None, None),
    ]
    df = local_table(spark, rows, "x double, t string, void string")
    assert collect_rows(NullImputer(["x"], ["t", "void"]).fit(df).transform(df))[
        -1
    ] == (2.5, "a", None, 2)


def test_robust_scaling_preserves_near_constant_flag(spark):
    rows = [(i, "a", float(i > 0), None) for i in range(10)]
    rows += [(10, "b", 4.0, 1.0), (11, "b", 8.0, None)]
    scaled_df = robust_scale(
        local_table(spark, rows, "id int, g string, x double, y double"),
        "g",
        {"x": "sx", "y": "sy"},
    )
    expected = [
        (0, -1.0, None),
        *((i, 0.0, None) for i in range(1, 10)),
        (10, -1.0, 0.0),
        (11, 1.0, 0.0),
    ]
    assert_same_rows(scaled_df.select("id", "sx", "sy"), expected)


def test_standard_scaling_uses_population_stddev(spark):
    rows = [(float(i > 0), 0.1, None) for i in range(10)]
    df = local_table(spark, rows, "flag double, constant double, void double")
    assert [scaling[:3] for scaling in fit_scalings(df, df.columns).values()] == [
        pytest.approx((1.0, 0.9, 0.3)),
        (0.1, 0.1, 1.0),
        (0.0, 0.0, 1.0),
    ]


def test_reloaded_encoder_handles_nulls_and_unseen_levels(spark, tmp_path):
    fields = "x double, key string, kind string, label string"
    train_df = local_table(
        spark, [(1.0, "a", "dog", "yes"), (3.0, "a", "Dog", "no")], fields
    )
    MatrixEncoder(["x"], make_target_encoder(), ["kind"]).fit(train_df).save(
        f"{tmp_path}/encoder [1]"
    )
    test_df = local_table(
        spark, [(None, "z", "fox", None), (4.0, "a", "dog", None)], fields
    )
    encoded_df = (
        MatrixEncoderModel.load(f"{tmp_path}/encoder [1]")
        .transform(test_df)
        .select("unseen_features", "features")
    )
    assert_same_rows(encoded_df, [(1, [0.0] * 6), (0, [2.0, 0.0, 0.0, 0.0, 0.0, 1.0])])
    assert encoded_df.schema["features"].metadata["column_names"][-2:] == [
        "kind_Dog",
        "kind_dog",
    ]


def test_one_hot_encodes_all_levels_of_high_cardinality_feature(spark, tmp_path):
    common_values = {"datetime": "2024-01-01", "outcome_type": "Died"}
    rows = [
        {
            "outcome_row": n,
            "intake_row": n,
            "animal_id": f"X{n}",
            "color": f"C{n}",
            **common_values,
        }
        for n in range(10_050)
    ]
    for name in ("outcomes", "intakes"):
        write_table(tmp_path / f"{name}.parquet", name, rows)
    assert (
        model_matrix_columns(spark, str(tmp_path))
        .where("source_feature = 'primary_color'")
        .count()
        == 10_050
    )


def test_max_levels_limit_is_configurable(spark):
    session = spark.newSession()
    session.conf.set("spark.staywise.maxLevels", 4)
    with pytest.raises(ResultTooLargeError, match="spark.staywise.maxLevels"):
        fit_levels(session.range(5), ["id"])


@pytest.mark.parametrize(
    "leak", ["animal_id", "outcome_row", "outcome_type", "outcome_subtype"]
)
def test_rejects_target_leakage_columns_as_inputs(spark, leak):
    with pytest.raises(SchemaError, match=leak):
        engineer_features(
            local_table(
                spark, [], ", ".join(f"{name} string" for name in (*RAW_INPUTS, leak))
            )
        )
    with pytest.raises(SchemaError, match=leak):
        MatrixEncoder(["x"], make_target_encoder(), [leak])


def test_schema_error_lists_missing_raw_inputs(spark):
    with pytest.raises(SchemaError, match="breed, color"):
        engineer_features(
            local_table(
                spark, [], ", ".join(f"{name} string" for name in RAW_INPUTS[:-2])
            )
        )
