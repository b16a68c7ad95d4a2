"""Shelter outcome classification: preprocessing, model training, evaluation and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    size,
    stddev_pop,
    substring_index,
    try_divide,
)

from staywise.functions.numbers import arg_max_label, percent
from staywise.ml import metrics
from staywise.ml.classifiers import (
    Classifier,
    ClassifierModel,
    ClassifierPipeline,
    Majority,
)
from staywise.ml.decision_tree import DecisionTree
from staywise.ml.forest import Forest, ForestModel
from staywise.ml.logistic import Logistic, LogisticModel
from staywise.ml.matrix import MatrixEncoder
from staywise.ml.target_encoding import TargetEncoder
from staywise.ml.training import TrainingSet
from staywise.ml.validation import cross_validate
from staywise.operators.frequencies import crosstab
from staywise.operators.ranking import first_per_group
from staywise.operators.reshape import union_with_tag
from staywise.operators.splits import (
    TEST,
    TRAIN,
    class_counts,
    allocate_test_counts,
    stratified_holdout,
)
from staywise.plans.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    training_examples,
)
from staywise.plans.stays import merge_animals
from staywise.schema import CLASSES
from staywise.session import computed_once, parallel_map
from staywise.sources.scratch import local_table, materialize

ROW_ID = "outcome_row"
TOP_IMPORTANCES = 15

UNTUNED_MODELS = {
    "majority": Majority(),
    "logistic": Logistic(balanced=True),
    "forest": Forest(),
}
TUNED_MODELS = {
    "majority": Majority(),
    "logistic": Logistic(c=1.0),
    "forest": Forest(trees=200, max_depth=20, inputs=0.3, min_split_rows=4),
}
INTERPRETABLE_TREE = DecisionTree(max_depth=12, min_leaf_rows=10)

# Grid search candidates, keyed by model and then by the setting name used in reports.
SEARCH_GRID = {
    "logistic": {
        f"C={c},weights={weights}": Logistic(c=c, balanced=weights == "balanced")
        for c, weights in product((0.01, 0.1, 1, 10), ("none", "balanced"))
    },
    "forest": {
        f"trees={trees},depth={depth or 'none'},leaf={leaf},inputs={inputs}": Forest(
            trees=trees, max_depth=depth, min_leaf_rows=leaf, inputs=inputs
        )
        for trees, depth, leaf, inputs in product(
            (100, 200), (10, 20, None), (1, 2, 4), ("sqrt", 0.3)
        )
    },
}
SMOOTHING_GRID = (0, 10, 50, 250)
# Interpreting coefficients requires a tighter convergence tolerance than prediction does.
_COEFFICIENT_TOLERANCE = 1e-9


def build_breed_encoder(label: str = "label") -> TargetEncoder:
    """Build the target encoder that maps ``primary_breed`` to the five ``breed_te`` columns."""
    return TargetEncoder("primary_breed", label, CLASSES, prefix="breed_te_")


def build_matrix_encoder() -> MatrixEncoder:
    """Build the encoder shared by all classifiers: target encoding for breed, one-hot for other categoricals."""
    encoder = build_breed_encoder()
    return MatrixEncoder(
        NUMERIC_FEATURES,
        encoder,
        [name for name in CATEGORICAL_FEATURES if name != encoder.key],
    )


def materialize_examples(outcomes: DataFrame, intakes: DataFrame) -> DataFrame:
    """Materialize the label and features of every labelled animal."""
    return materialize(training_examples(merge_animals(outcomes, intakes)), "examples")


def fit_final_model(examples: DataFrame, classifier: Classifier) -> ClassifierModel:
    """Fit the preprocessing and classifier on all labelled rows, for scoring new animals."""
    return ClassifierModel.train(
        classifier, TrainingSet(examples, build_matrix_encoder(), ROW_ID)
    )


def outcome_coefficients(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on all examples and return a signed coefficient per class and encoded feature.

    The result is empty if the data contains only one class.
    """
    model = fit_final_model(
        examples, replace(TUNED_MODELS["logistic"], tolerance=_COEFFICIENT_TOLERANCE)
    )
    fitted_margins = (
        model.classifier.margins if isinstance(model.classifier, LogisticModel) else []
    )
    margins = {
        label: margin for label, margin in zip(CLASSES, fitted_margins) if margin
    }
    mean_intercept = sum(margin.intercept / len(margins) for margin in margins.values())
    rows = [
        (label, column_no, coefficient, margin.intercept - mean_intercept)
        for label, margin in margins.items()
        for column_no, coefficient in enumerate(margin.coefficients())
    ]
    schema = "label string, column_no int, coefficient double, intercept double"
    coefficients = local_table(examples.sparkSession, rows, schema).join(
        model.encoder.describe(), "column_no"
    )
    return coefficients.select(
        "label",
        "column_no",
        "column_name",
        "source_feature",
        "coefficient",
        "intercept",
    )


def class_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return the row count, percentage and balanced class weight for all five classes, including absent ones."""
    counts = crosstab(labelled_df, [], "label", {name: name for name in CLASSES})
    num_present_classes = size(array_remove("counts", 0))
    return (
        counts.select(
            array(*CLASSES).alias("counts"), col("row_count").alias("all_rows")
        )
        .select("*", posexplode("counts").alias("class_no", "row_count"))
        .select(
            get(lit(list(CLASSES)), "class_no").alias("label"),
            "class_no",
            "row_count",
            percent("row_count", "all_rows").alias("share_pct"),
            try_divide("all_rows", num_present_classes * col("row_count")).alias(
                "balanced_weight"
            ),
        )
    )


def score_majority_baseline(labelled_df: DataFrame) -> DataFrame:
    """Compute holdout scores for the majority-class baseline using only the class counts."""
    counts = class_counts(labelled_df, "label", CLASSES)
    test_counts = allocate_test_counts(counts)
    train_counts = {name: counts[name] - test_counts[name] for name in CLASSES}
    majority_class = (
        max(train_counts, key=train_counts.get) if any(train_counts.values()) else None
    )
    rows = [(name, majority_class, count) for name, count in test_counts.items()]
    confusion = local_table(
        labelled_df.sparkSession,
        rows,
        "label string, prediction string, row_count bigint",
    )
    return metrics.overall_scores(confusion, CLASSES).select(
        lit(majority_class).cast("string").alias("prediction"),
        lit(sum(train_counts.values())).cast("bigint").alias("train_rows"),
        lit(sum(test_counts.values())).cast("bigint").alias("test_rows"),
        *metrics.SCORES,
    )


def evaluate_breed_baseline(examples: DataFrame) -> DataFrame:
    """Return the classification report and accuracy of a baseline that predicts each breed's most likely class.

    All animals of a breed get the same prediction, so confusion counts are derived from the breed encoding table.
    """
    encoder = build_breed_encoder()
    prediction = arg_max_label(array(*encoder.rate_columns), CLASSES, tolerance=1e-12)
    class_count_cols = [
        col(column).alias(name) for name, column in zip(CLASSES, encoder.count_columns)
    ]
    counts = encoder.fit(examples).table().withColumn("prediction", prediction)
    counts = counts.unpivot("prediction", class_count_cols, "label", "rows")
    confusion = materialize(
        counts.groupBy("label", "prediction").agg(F.sum("rows").alias("row_count")),
        "confusion",
    )
    accuracy = metrics.overall_scores(confusion, CLASSES).select("accuracy").scalar()
    return metrics.class_report(confusion, CLASSES).withColumn("accuracy", accuracy)


class Holdout:
    """A stratified 80/20 split of materialized examples, with preprocessing fitted on the training set only."""

    def __init__(self, examples: DataFrame) -> None:
        self.rows = stratified_holdout(examples, ROW_ID, "label", CLASSES).drop(
            "class_test_rows"
        )
        self.train, self.test = (
            self.rows.filter(col("split") == split) for split in (TRAIN, TEST)
        )

    @computed_once
    def training(self) -> TrainingSet:
        """The encoded training set."""
        return TrainingSet(self.train, build_matrix_encoder(), ROW_ID)

    def predictions(self, classifier: Classifier) -> DataFrame:
        """Fit on the training set and return predictions for both the training and test sets."""
        return ClassifierModel.train(classifier, self.training).predict(
            self.rows, [ROW_ID, "label", "split"]
        )

    def evaluate(self, classifiers: Mapping[str, Classifier]) -> HoldoutResult:
        """Fit the classifiers on the training set in parallel."""
        train_model = partial(ClassifierModel.train, training=self.training)
        models = parallel_map(self.rows.sparkSession, train_model, classifiers.values())
        return HoldoutResult(self, dict(zip(classifiers, models)))

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add the split sizes as ``train_rows`` and ``test_rows``."""
        return df.withColumns(
            {
                "train_rows": self.train.agg(F.count("*")).scalar(),
                "test_rows": self.test.agg(F.count("*")).scalar(),
            }
        )


class HoldoutResult:
    """Fitted models keyed by name, and their evaluation metrics on the test set."""

    def __init__(self, holdout: Holdout, models: Mapping[str, ClassifierModel]) -> None:
        self.holdout, self.models = holdout, dict(models)
        self.spark = holdout.rows.sparkSession

    @computed_once
    def confusion(self) -> DataFrame:
        """Materialized confusion counts, with at least one row per model even if the test set is empty."""
        predictions = {
            name: model.predict(self.holdout.test, [ROW_ID, "label"])
            for name, model in self.models.items()
        }
        counts = metrics.confusion_counts(
            union_with_tag("model", predictions), ["model"]
        )
        placeholder_rows = [(name, CLASSES[0], CLASSES[0], 0) for name in self.models]
        padded_counts = counts.union(
            local_table(self.spark, placeholder_rows, counts.schema.toDDL())
        )
        totals = padded_counts.groupBy("model", "label", "prediction").agg(
            F.sum("row_count").alias("row_count")
        )
        return materialize(totals, "confusion")

    def scores(self) -> DataFrame:
        """Return accuracy, macro F1 and weighted F1 for each model, with the training and test set sizes."""
        scores = metrics.overall_scores(self.confusion, CLASSES, ["model"])
        return self.holdout.with_sizes(scores).select(
            "model", "train_rows", "test_rows", *metrics.SCORES
        )

    def class_report(self) -> DataFrame:
        """Return per-class precision, recall and F1 for each model, with macro and weighted averages."""
        return metrics.class_report(self.confusion, CLASSES, ["model"]).drop(
            "predicted_as"
        )

    def confusion_matrix(self, model_name: str) -> DataFrame:
        """Return the given model's confusion matrix on the test set."""
        return metrics.confusion_matrix(
            self.confusion.filter(col("model") == model_name), CLASSES
        )

    def top_importances(self, model_name: str, n: int = TOP_IMPORTANCES) -> DataFrame:
        """Return a forest's top ``n`` feature importances. All are zero if it was trained on a single class."""
        forest = self.models[model_name].classifier
        names = self.models[model_name].encoder.column_names()
        if isinstance(forest, ForestModel):
            importances = forest.importances(names)
        else:
            importances = local_table(
                self.spark,
                [(name, 0.0) for name in names],
                "feature string, importance double",
            )
        order_by = [desc("importance"), col("feature")]
        rank = row_number().over(Window.orderBy(*order_by))
        return (
            importances.orderBy(*order_by)
            .limit(n)
            .select(rank.alias("rank_no"), "feature", "importance")
        )


def run_grid_search(
    holdout: Holdout, grid: Mapping[str, Mapping[str, Classifier]] = SEARCH_GRID
) -> tuple[DataFrame, HoldoutResult]:
    """Tune each model by cross-validated macro F1 on the training set, then evaluate it on the test set.

    Returns a table with one row per model and setting, including the majority baseline, and the refitted best models.
    """
    spark = holdout.rows.sparkSession
    candidates = {
        f"{model} {name}": config
        for model, configs in grid.items()
        for name, config in configs.items()
    }
    cv_results = cross_validate(
        holdout.train, build_matrix_encoder(), candidates, ROW_ID
    ).select(
        substring_index("model", " ", 1).alias("model"),
        substring_index("model", " ", -1).alias("setting"),
        col("macro_f1_mean").alias("cv_macro_f1"),
    )
    baseline = local_table(
        spark,
        [("majority", "none", None)],
        "model string, setting string, cv_macro_f1 double",
    )
    cv_results = materialize(cv_results.union(baseline), "search")
    best = first_per_group(
        cv_results, ["model"], [desc("cv_macro_f1"), "setting"]
    ).select("model", "setting")
    best_settings = dict(best.collect())
    result = holdout.evaluate(
        {
            "majority": Majority(),
            **{model: grid[model][best_settings[model]] for model in grid},
        }
    )
    score_cols = [col(name).alias(f"test_{name}") for name in metrics.SCORES]
    scores_df = best.join(result.scores(), "model").select(
        "model", "setting", lit(True).alias("is_best"), *score_cols
    )
    summary_df = holdout.with_sizes(cv_results).select(
        "model", "setting", "train_rows", "test_rows", "cv_macro_f1"
    )
    return (
        summary_df.join(scores_df, ["model", "setting"], "left").fillna(
            False, ["is_best"]
        ),
        result,
    )


def tune_smoothing(
    holdout: Holdout, model_path: str, smoothings: Sequence[int] = SMOOTHING_GRID
) -> DataFrame:
    """Tune the breed encoder's smoothing, returning one row per value with its cross-validated macro F1.

    The best model (lowest smoothing on a tie) is refitted on the full training set, saved to ``model_path``,
    then reloaded and evaluated on the test set. ``adoption_spread`` shows the effect of smoothing: it is the
    standard deviation of the encoded adoption rate in the training set.
    """
    spark = holdout.rows.sparkSession
    pipeline = ClassifierPipeline(
        build_matrix_encoder(), TUNED_MODELS["logistic"], ROW_ID
    )
    param_maps = dict(
        zip(
            smoothings,
            ParamGridBuilder().addGrid(pipeline.smoothing, smoothings).build(),
        )
    )

    def evaluate_smoothing(smoothing: int) -> tuple[int, float | None, float | None]:
        candidate = pipeline.copy(param_maps[smoothing])
        encoded_df = candidate.encoder.target.fit(holdout.train).transform(
            holdout.train
        )
        scores = cross_validate(
            holdout.train, candidate.encoder, {"logistic": candidate.classifier}, ROW_ID
        )
        return (
            smoothing,
            encoded_df.agg(stddev_pop("breed_te_adoption")).first()[0],
            scores.first().macro_f1_mean,
        )

    # Evaluate candidates sequentially: the folds of each already run in parallel and saturate the cluster.
    cv_results = [evaluate_smoothing(smoothing) for smoothing in smoothings]
    best_smoothing, _, _ = min(cv_results, key=lambda row: (-(row[2] or 0.0), row[0]))
    pipeline.fit(holdout.train, param_maps[best_smoothing]).save(model_path)
    test_scores = (
        HoldoutResult(holdout, {"winner": ClassifierModel.load(model_path)})
        .scores()
        .first()
    )
    rows = [
        (
            smoothing,
            test_scores.train_rows,
            test_scores.test_rows,
            *stats,
            smoothing == best_smoothing,
        )
        + tuple(
            test_scores[name] if smoothing == best_smoothing else None
            for name in metrics.SCORES
        )
        for smoothing, *stats in cv_results
    ]
    fields = "train_rows bigint, test_rows bigint, adoption_spread double, cv_macro_f1 double, is_best boolean"
    test_fields = ", ".join(f"test_{name} double" for name in metrics.SCORES)
    return local_table(spark, rows, f"smoothing int, {fields}, {test_fields}")
