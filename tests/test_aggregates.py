"""Test quantiles, category counts, rankings and table summaries on small edge-case inputs."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from staywise.functions.animals import primary_color
from staywise.operators import frequencies, quantiles, ranking
from staywise.sources.scratch import local_table
from tests.support import assert_same_rows, collect_rows

PROBABILITIES = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
random = Random(5)
VALUES_BY_GROUP = {
    "spread": [random.expovariate(0.1) for _ in range(700)],
    "mostly one value": [3.0] * 400 + [random.uniform(-5, 5) for _ in range(201)],
    "four": [1.0, 2.0, 3.0, 10.0],
    "single": [7.5],
}


@pytest.fixture
def measurements(spark):
    rows = [
        (group, value)
        for group, values in VALUES_BY_GROUP.items()
        for value in [*values, None]
    ]
    return local_table(spark, [*rows, ("only nulls", None)], "g string, x double")


@pytest.mark.parametrize("task_rows", [100_000, 10])
def test_exact_quantiles_interpolate_linearly(measurements, task_rows):
    expected = [
        (group, *np.quantile(values, list(PROBABILITIES.values())))
        for group, values in VALUES_BY_GROUP.items()
    ]
    assert_same_rows(
        quantiles.exact_quantiles(measurements, ["g"], "x", PROBABILITIES, task_rows),
        expected,
    )


def test_exact_quantiles_across_partition_boundaries(spark):
    values = VALUES_BY_GROUP["mostly one value"]
    probabilities = np.linspace(0, 1, 1201)
    histogram = quantiles.Histogram.of(
        local_table(spark, zip(values), "x double"), [], "x"
    )
    assert histogram.quantiles(
        probabilities, task_rows=10
    ).first().quantiles == pytest.approx(np.quantile(values, probabilities))


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    df = spark.range(100_000).select(
        lit("all").alias("g"), (col("id") * 7919 % 100_000).alias("x")
    )
    row = quantiles.approximate_quantiles(
        df, ["g"], "x", {"median": 0.5, "p90": 0.9}
    ).first()
    assert row.row_count == 100_000
    assert (row.median, row.p90) == pytest.approx((50_000, 90_000), abs=51)


def test_whiskers_exclude_outliers_and_are_clamped_to_quartiles(measurements):
    box_stats_df = quantiles.box_statistics(
        measurements.filter("g IN ('four', 'single', 'only nulls')"), ["g"], "x"
    )
    assert_same_rows(
        box_stats_df,
        [
            ("four", 4, 1.0, 1.75, 2.5, 4.75, 4.75),
            ("single", 1, 7.5, 7.5, 7.5, 7.5, 7.5),
        ],
    )


def test_rare_values_are_pooled_within_their_group(spark):
    rows = [("a", "common")] * 196 + [("a", "one percent")] * 2
    rows += [("a", "rare"), ("a", None), ("b", "rare"), (None, "odd")]
    rows += [("even", f"value{number}") for number in range(100)]
    pooled_df = frequencies.pool_rare_values(
        local_table(spark, rows, "g string, v string"), "g", "v", 0.01
    )
    replacements = {("a", "rare"): ("a", "Other"), ("a", None): ("a", "Unknown")}
    assert_same_rows(pooled_df, [replacements.get(row, row) for row in rows])


def test_top_values_break_ties_by_code_point_and_count_nulls_as_unknown(spark):
    rows = [(1, "b", None), (1, "B", None), (1, "é", "x"), (1, "c", "y")]
    df = local_table(spark, rows, "g int, u string, v string")
    assert collect_rows(frequencies.top_values(df, ["g"], ["u", "v"])) == [
        (1, "B", 25.0, "Unknown", 50.0)
    ]


def test_crosstab_has_zeros_for_absent_classes(spark):
    df = local_table(
        spark,
        [("k", "a"), ("k", "a"), ("k", None), ("j", "z")],
        "key string, label string",
    )
    assert collect_rows(
        frequencies.crosstab(df, ["key"], "label", {"a": "a", "b": "b"})
    ) == [("k", 2, 0, 2)]


def test_rank_sums_use_dense_ranks_of_reduced_precision_scores(spark):
    rows = [
        (0, "a", 3.001, 1.0),
        (0, "b", 3.002, 1.0),
        (0, "c", 1.0, 9.0),
        (0, "d", 2.0, 5.0),
    ]
    scores_df = local_table(spark, rows, "g int, id string, x double, y double")
    ranked_df = ranking.rank_by_rank_sum(scores_df, ["g"], ["x", "y"], "id")
    assert_same_rows(
        ranked_df.select("id", "rank_score", "rank_no"),
        [("a", 4, 1), ("b", 4, 2), ("d", 4, 3), ("c", 4, 4)],
    )
