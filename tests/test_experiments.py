"""Tests for the clustering model selection rules, using hand-written grid search results."""

from staywise.plans import experiments
from staywise.sources.scratch import local_table
from tests.support import assert_same_rows


def make_comparison_df(spark, fits):
    rows = [
        ("Dog", "baseline" if fit[0] == "none" else "pca", *fit, 100, 2, 0.5, "")
        for fit in fits
    ]
    return local_table(
        spark,
        rows,
        "species string, method string, pca_setting string, k int, silhouette double, min_cluster_size bigint, "
        "max_cluster_size bigint, n_components int, explained_variance_ratio_sum double, cluster_size_summary string",
    )


def make_sweep_df(spark, fits):
    rows = [
        (
            "Dog",
            "baseline" if fit[0] == "none" else "pca_variance",
            *fit,
            100,
            9,
            1.5 * fit[1],
            fit[2] - fit[3],
        )
        for fit in fits
    ]
    return local_table(
        spark,
        rows,
        "species string, method string, pca_threshold string, k int, silhouette_pca_space double, "
        "silhouette_full_space double, min_cluster_size bigint, max_cluster_size bigint, n_components int, "
        "mean_spread_days double, silhouette_gap double",
    )


# (pca_setting, k, silhouette, min_cluster_size); max_cluster_size is fixed at 100.
COMPARISON_FITS = [
    ("none", 2, 0.25, 50),
    ("n_components=2", 4, 0.75, 4),
    ("n_components=10", 3, 0.5, 5),
    ("threshold=0.95", 3, 0.5, 5),
    ("threshold=0.80", 4, 0.5, 50),
    ("n_components=3", 2, 0.1, 1),
]
# (pca_threshold, k, silhouette_pca_space, silhouette_full_space, min_cluster_size)
SWEEP_FITS = [
    ("none", 2, 0.2, 0.2, 50),
    ("none", 3, 0.2000001, 0.2000001, 1),
    ("0.95", 2, 0.30, 0.25, 50),
    ("0.95", 3, 0.35, 0.30, 1),
    ("0.80", 2, 0.25, 0.15, 1),
    ("0.70", 2, 0.50, 0.10, 50),
    ("0.70", 3, 0.40, 0.30, 50),
]


def test_recommends_best_balanced_fit(spark):
    result_df = experiments.recommend_fits(make_comparison_df(spark, COMPARISON_FITS))
    assert_same_rows(
        result_df.select("choice", "pca_setting", "is_balanced", "gain_over_baseline"),
        [
            ("best_overall", "n_components=2", False, 0.5),
            ("best_pca", "n_components=2", False, 0.5),
            ("best_baseline", "none", True, 0.0),
            ("recommended", "threshold=0.95", True, 0.25),
        ],
    )


def test_recommends_best_overall_when_no_fit_is_balanced(spark):
    result_df = experiments.recommend_fits(
        make_comparison_df(spark, [("none", 2, 0.5, 1), ("n_components=2", 2, 0.25, 1)])
    )
    assert result_df.filter("choice = 'recommended'").first().pca_setting == "none"


def test_shortlists_break_ties_by_k_then_grid_order(spark):
    rows = (
        experiments.shortlist_fits(make_comparison_df(spark, COMPARISON_FITS))
        .orderBy("list_name", "rank_no")
        .collect()
    )
    imbalanced = ["n_components=3", "n_components=2"]
    top = [
        "n_components=2",
        "threshold=0.95",
        "n_components=10",
        "threshold=0.80",
        "none",
        "n_components=3",
    ]
    assert [row.pca_setting for row in rows] == imbalanced + top
    assert {row.imbalanced_total for row in rows} == {2}


def test_evaluate_thresholds_returns_recommendation_per_threshold(spark):
    result_df = experiments.evaluate_thresholds(make_sweep_df(spark, SWEEP_FITS))
    assert_same_rows(
        result_df.select(
            "pca_threshold",
            "best_full_k",
            "balanced_k",
            "baseline_k",
            "mean_spread_days",
            "recommendation",
        ),
        [
            ("0.95", 3, 2, 2, 3.0, "candidate"),
            ("0.80", 2, 2, 2, 3.0, "keep_baseline"),
            ("0.70", 3, 3, 2, 4.5, "not_recommended"),
        ],
    )


def test_threshold_gaps_exclude_baseline(spark):
    assert_same_rows(
        experiments.threshold_gaps(make_sweep_df(spark, SWEEP_FITS)).drop("species"),
        [
            ("0.95", 2, 0.05, 0.05, 0.275, 0.325),
            ("0.80", 1, 0.1, 0.1, 0.15, 0.25),
            ("0.70", 2, 0.25, 0.4, 0.2, 0.45),
        ],
    )
