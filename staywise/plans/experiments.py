"""Compare the production clustering with other dimensionality reductions, without changing its labels.

Reducing dimensions inflates silhouette scores, so every clustering is also scored in the full feature space.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    min_by,
    negative,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from staywise.functions.numbers import level_index, lookup_value
from staywise.ml.kmeans import FitSpec, cluster_labels
from staywise.ml.points import FeatureSpace
from staywise.operators.ranking import top_per_group
from staywise.operators.reshape import union_with_tag
from staywise.operators.separation import group_balance, is_balanced
from staywise.plans import profiles
from staywise.plans.clustering import (
    CLUSTER_COUNTS,
    SILHOUETTE_FIELDS,
    VARIANCE_THRESHOLDS,
    StayPatterns,
)
from staywise.sources.scratch import local_table, materialize


class Reduction(NamedTuple):
    """A dimensionality reduction setting: none, a PCA variance threshold or a fixed number of components."""

    threshold: str | None = None
    components: int | None = None

    @property
    def method(self) -> str:
        """The reduction method name used in reports."""
        if self.threshold:
            return "pca_variance"
        return "pca_fixed" if self.components else "baseline"

    @property
    def setting(self) -> str:
        """The reduction parameter, formatted for reports."""
        if self.threshold:
            return f"threshold={self.threshold}"
        return f"n_components={self.components}" if self.components else "none"

    def space(self, patterns: StayPatterns, species: str) -> FeatureSpace | None:
        """Return the species' feature space, or ``None`` if ``components`` exceeds its encoded dimensions."""
        if self.threshold:
            return patterns.reduced_space(species, self.threshold)
        if not self.components:
            return FeatureSpace(species)
        has_enough_features = self.components <= len(patterns.column_names[species])
        return (
            patterns.components[species].space(self.components)
            if has_enough_features
            else None
        )


BASELINE = Reduction()
PLANE = Reduction(components=2)
# Ties between equally good clusterings go to the reduction listed first.
COMPARED_REDUCTIONS = (
    BASELINE,
    *(Reduction(threshold=threshold) for threshold in ("0.80", "0.85", "0.90", "0.95")),
    *(Reduction(components=count) for count in (2, 3, 5, 8, 10, 15, 20)),
)
SWEPT_REDUCTIONS = (
    BASELINE,
    *(Reduction(threshold=threshold) for threshold in VARIANCE_THRESHOLDS),
)
# The species and (reduction, k) pairs of the two candidate clusterings profiled side by side.
FOCUS_SPECIES = "Dog"
FOCUS_FITS = ((PLANE, 4), (BASELINE, 6))
# A reduced-space silhouette score is considered inflated if it exceeds the full-space score by at least this much.
INFLATION_GAP_THRESHOLD = 0.15
TOP_SETTINGS, LOPSIDED_SETTINGS = 10, 5

_FIT_KEY_COLUMNS = ("species", "method", "pca_setting", "k")
_SILHOUETTE_COLUMNS = (
    "silhouette_pca_space",
    "silhouette_full_space",
    "silhouette_gap",
)
_SIZE_COLUMNS = ("cluster_size_summary", "min_cluster_size", "max_cluster_size")


def build_fit_grid(
    patterns: StayPatterns, reductions: Sequence[Reduction]
) -> list[tuple[Reduction, FitSpec]]:
    """Build the parameter grid over species, reduction and k. Reductions with the same space share their fits."""
    return [
        (reduction, FitSpec(space, k))
        for species in patterns.components
        for reduction in reductions
        if (space := reduction.space(patterns, species))
        for k in CLUSTER_COUNTS
    ]


def evaluate_grid(patterns: StayPatterns, reductions: Sequence[Reduction]) -> DataFrame:
    """Compute and materialize each fit's inertia, silhouette scores, cluster sizes and spread of mean stay lengths."""
    fit_grid = build_fit_grid(patterns, reductions)
    clusterings = patterns.cluster(spec for _, spec in fit_grid)
    scores = patterns.score(clusterings)
    fit_indices = {spec: index for index, spec in enumerate(clusterings)}
    rows = []
    for reduction, spec in fit_grid:
        if spec in clusterings:
            species = spec.space.segment
            n_components = spec.space.dimensions
            n_features = len(patterns.column_names[species])
            fit_key = (
                species,
                reduction.method,
                reduction.setting,
                reduction.threshold or "none",
                spec.k,
            )
            pca_stats = (
                n_features,
                n_components or n_features,
                (
                    patterns.components[species].explained(n_components)
                    if n_components
                    else 1.0
                ),
            )
            rows.append(
                (
                    fit_indices[spec],
                    *fit_key,
                    *pca_stats,
                    clusterings[spec].inertia,
                    *scores[spec],
                )
            )
    fit_metrics = local_table(
        patterns.spark,
        rows,
        "fit_no int, species string, method string, pca_setting string, pca_threshold string, k int, "
        "encoded_dimensions int, n_components int, explained_variance_ratio_sum double, "
        f"inertia double, {SILHOUETTE_FIELDS}",
    )

    cluster_stats = (
        patterns.points.frame.withColumn(
            "labels", cluster_labels(list(clusterings.values()))
        )
        .select(
            "weight",
            "total_days",
            posexplode_outer("labels").alias("fit_no", "cluster_id"),
        )
        .filter("cluster_id >= 0")
        .groupBy("fit_no", "cluster_id")
        .agg(
            F.sum("weight").alias("stays"),
            (F.sum("total_days") / F.sum("weight")).alias("mean_days"),
        )
    )
    balance = group_balance(
        cluster_stats, ["fit_no"], "stays", "mean_days"
    ).withColumnsRenamed(
        {
            "size_summary": "cluster_size_summary",
            "min_size": "min_cluster_size",
            "max_size": "max_cluster_size",
            "min_ratio": "min_cluster_ratio",
            "max_ratio": "max_cluster_ratio",
            "mean_spread": "mean_spread_days",
        }
    )
    return materialize(
        fit_metrics.join(balance, "fit_no").drop("fit_no", "group_count"), "grid"
    )


def comparison_table(grid: DataFrame) -> DataFrame:
    """Return each fit's inertia, silhouette score in the fitted space and cluster sizes."""
    silhouette = col("silhouette_pca_space").alias("silhouette")
    return grid.select(
        *_FIT_KEY_COLUMNS,
        "n_components",
        "explained_variance_ratio_sum",
        "inertia",
        silhouette,
        *_SIZE_COLUMNS,
    )


def dual_silhouettes(grid: DataFrame) -> DataFrame:
    """Return each fit's silhouette scores in the fitted and full feature spaces."""
    return grid.select(
        *_FIT_KEY_COLUMNS, "explained_variance_ratio_sum", *_SILHOUETTE_COLUMNS
    )


def threshold_table(grid: DataFrame) -> DataFrame:
    """Return both silhouette scores and the cluster balance metrics for each fit in a threshold sweep."""
    return grid.select(
        "species",
        "pca_threshold",
        "k",
        "method",
        "encoded_dimensions",
        "n_components",
        "explained_variance_ratio_sum",
        "inertia",
        *_SILHOUETTE_COLUMNS,
        *_SIZE_COLUMNS,
        "min_cluster_ratio",
        "max_cluster_ratio",
    )


def recommend_fits(comparison: DataFrame) -> DataFrame:
    """Return each species' best overall, baseline and PCA fits, plus a ``recommended`` fit, balanced if possible."""
    fit_summary = struct(
        "method",
        "pca_setting",
        "k",
        "n_components",
        "silhouette",
        "cluster_size_summary",
        "is_balanced",
    )
    sort_key = struct(
        isnull("silhouette"), negative("silhouette"), "k", _reduction_sort_order()
    )

    def select_best(condition: Column) -> Column:
        return min_by(fit_summary, when(condition, sort_key))

    is_baseline = col("method") == BASELINE.method
    choices = {
        "best_overall": select_best(lit(True)),
        "best_baseline": select_best(is_baseline),
        "best_pca": select_best(~is_baseline),
        "recommended": coalesce(
            select_best(col("is_balanced")), select_best(lit(True))
        ),
    }
    gain = col("fit.silhouette") - col("unreduced")
    return (
        comparison.withColumn("is_balanced", _is_balanced())
        .groupBy("species")
        .agg(
            *[fit.alias(name) for name, fit in choices.items()],
            select_best(is_baseline)["silhouette"].alias("unreduced"),
        )
        .unpivot(["species", "unreduced"], list(choices), "choice", "fit")
        .select("species", "choice", "fit.*", gain.alias("gain_over_baseline"))
    )


def shortlist_fits(comparison: DataFrame) -> DataFrame:
    """Return each species' top ten fits by silhouette score and the five imbalanced fits with the smallest clusters."""
    imbalanced_count = count_if(~_is_balanced()).over(Window.partitionBy("species"))
    with_counts = comparison.withColumn(
        "imbalanced_total", imbalanced_count.cast("int")
    )

    def build_shortlist(
        name: str, fits: DataFrame, order_by: Column, n: int
    ) -> DataFrame:
        return top_per_group(
            fits, ["species"], [order_by, "k", _reduction_sort_order()], n
        ).withColumn("list_name", lit(name))

    top = build_shortlist("top", with_counts, desc("silhouette"), TOP_SETTINGS)
    imbalanced = build_shortlist(
        "imbalanced",
        with_counts.filter(~_is_balanced()),
        col("min_cluster_size"),
        LOPSIDED_SETTINGS,
    )
    return top.union(imbalanced).select(
        "species",
        "list_name",
        "rank_no",
        *_FIT_KEY_COLUMNS[1:],
        "n_components",
        "explained_variance_ratio_sum",
        "silhouette",
        "cluster_size_summary",
        "imbalanced_total",
    )


def evaluate_thresholds(sweep: DataFrame) -> DataFrame:
    """Compare each variance threshold's best fits with the unreduced baseline by full-space silhouette score."""
    pca_score_col, full_score_col = _SILHOUETTE_COLUMNS[:2]
    fit_summary = struct(
        "k",
        col(pca_score_col).alias("own"),
        col(full_score_col).alias("full"),
        "mean_spread_days",
    )

    def select_best(score_col: str, condition: Column | None = None) -> Column:
        sort_key = struct(isnull(score_col), -F.round(score_col, 6), "k")
        return min_by(
            fit_summary, sort_key if condition is None else when(condition, sort_key)
        )

    is_baseline = col("method") == BASELINE.method
    baselines = (
        sweep.filter(is_baseline)
        .groupBy("species")
        .agg(select_best(full_score_col).alias("baseline"))
    )
    thresholds = (
        sweep.filter(~is_baseline)
        .groupBy("species", "pca_threshold", "n_components")
        .agg(
            select_best(pca_score_col).alias("by_own"),
            select_best(full_score_col).alias("by_full"),
            coalesce(
                select_best(full_score_col, _is_balanced()), select_best(full_score_col)
            ).alias("balanced"),
        )
    )
    baseline_score = col("baseline.full")
    full_score = col("by_own.full")
    is_inflated = (col("by_own.own") - full_score >= INFLATION_GAP_THRESHOLD) & (
        full_score < baseline_score
    )
    beats_baseline = col("balanced.full") > baseline_score
    recommendation = (
        when(is_inflated, "not_recommended")
        .when(beats_baseline, "candidate")
        .otherwise("keep_baseline")
    )
    return thresholds.join(baselines, "species").select(
        "species",
        "pca_threshold",
        "n_components",
        col("by_own.k").alias("best_pca_k"),
        col("by_own.own").alias("best_pca_silhouette"),
        full_score.alias("its_full_silhouette"),
        col("by_full.k").alias("best_full_k"),
        col("by_full.full").alias("best_full_silhouette"),
        col("balanced.k").alias("balanced_k"),
        col("balanced.full").alias("balanced_silhouette"),
        col("baseline.k").alias("baseline_k"),
        baseline_score.alias("baseline_silhouette"),
        "balanced.mean_spread_days",
        beats_baseline.alias("beats_baseline"),
        recommendation.alias("recommendation"),
    )


def threshold_gaps(sweep: DataFrame) -> DataFrame:
    """Aggregate the gap between PCA-space and full-space silhouette scores over all k, per species and threshold."""
    return (
        sweep.filter(col("method") != BASELINE.method)
        .groupBy("species", "pca_threshold")
        .agg(
            F.count("*").cast("int").alias("fits"),
            avg("silhouette_gap").alias("mean_gap"),
            F.max("silhouette_gap").alias("max_gap"),
            avg("silhouette_full_space").alias("mean_full"),
            avg("silhouette_pca_space").alias("mean_pca"),
        )
    )


def focus_profiles(patterns: StayPatterns) -> DataFrame:
    """Profile the two candidate dog clusterings to compare how well they separate stay lengths."""
    species = [FOCUS_SPECIES] if FOCUS_SPECIES in patterns.components else []
    reductions = {
        FitSpec(reduction.space(patterns, name), k): reduction
        for name in species
        for reduction, k in FOCUS_FITS
    }
    clusterings = patterns.cluster(reductions)
    fit_metadata = local_table(
        patterns.spark,
        [
            (
                index,
                FOCUS_SPECIES,
                reductions[spec].method,
                reductions[spec].setting,
                spec.k,
            )
            for index, spec in enumerate(clusterings)
        ],
        "fit_no int, species string, method string, pca_setting string, k int",
    )
    labelled = patterns.annotate_stays(
        {"labels": cluster_labels(list(clusterings.values()))}, species
    )
    assignments = labelled.select(
        "*", posexplode("labels").alias("fit_no", "cluster_id")
    )
    cluster_profiles = profiles.compare_grouping_profiles(
        assignments, ["fit_no"], "cluster_id"
    )
    return cluster_profiles.join(fit_metadata, "fit_no").select(
        "method",
        "cluster_id",
        "species",
        "pca_setting",
        "k",
        *cluster_profiles.columns[2:],
    )


def explained_variance_2d(patterns: StayPatterns) -> DataFrame:
    """Return the cumulative explained variance ratio of the first two components for each species."""
    rows = [
        (
            species,
            PLANE.setting,
            len(components.mean),
            components.explained(PLANE.components),
        )
        for species, components in patterns.components.items()
    ]
    fields = "species string, pca_setting string, encoded_dimensions int, explained_variance_ratio_sum double"
    return local_table(patterns.spark, rows, fields)


def focus_comparison(grid: DataFrame) -> DataFrame:
    """Return the silhouette scores and spread of per-cluster mean stay lengths for the two ``FOCUS_FITS``."""
    focus_k = lookup_value(
        "pca_setting", {reduction.setting: k for reduction, k in FOCUS_FITS}, "int"
    )
    focus_fits = grid.filter((col("species") == FOCUS_SPECIES) & (col("k") == focus_k))
    return focus_fits.select(
        *_FIT_KEY_COLUMNS,
        "explained_variance_ratio_sum",
        *_SILHOUETTE_COLUMNS,
        "mean_spread_days",
    )


def validation_records(
    patterns: StayPatterns, grid: DataFrame, cluster_profiles: DataFrame
) -> DataFrame:
    """Union all silhouette inflation diagnostics. Columns that do not apply to a ``record_type`` are null."""
    profiles_2d = cluster_profiles.filter(col("method") == PLANE.method)
    records = {
        "evr_n2": explained_variance_2d(patterns),
        "silhouette_dual": dual_silhouettes(grid),
        "cluster_profile": cluster_profiles.drop("mean_spread_days"),
        "cluster_size": profiles_2d.select(
            *_FIT_KEY_COLUMNS, "cluster_id", "stays", "ratio_pct"
        ),
        "pc_loading": patterns.top_loadings()
        .filter(col("species") == FOCUS_SPECIES)
        .drop("rank_no"),
    }
    combined = union_with_tag("record_type", records)
    key_cols = ["record_type", *_FIT_KEY_COLUMNS, "cluster_id", "component", "feature"]
    return combined.select(
        *key_cols, *[name for name in combined.columns if name not in key_cols]
    )


def _is_balanced() -> Column:
    return is_balanced("min_cluster_size", "max_cluster_size")


def _reduction_sort_order() -> Column:
    return level_index(
        "pca_setting", [reduction.setting for reduction in COMPARED_REDUCTIONS]
    )
