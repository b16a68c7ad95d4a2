"""Jobs that cluster stays, evaluate the clusters and profile their long-stay risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from staywise.jobs.inspection import report_outcomes
from staywise.plans import experiments, profiles
from staywise.plans.clustering import (
    ProductionClusters,
    StayPatterns,
    long_stay_clusters,
)
from staywise.plans.features import (
    DAYS,
    filter_cats_and_dogs,
    build_stay_features,
    pool_rare_breeds,
)
from staywise.plans.stays import enrich_outcomes, stay_coverage
from staywise.session import parallel_map, run_concurrently
from staywise.sources.outputs import Outputs, Section
from staywise.sources.scratch import materialize
from staywise.sources.tables import read_history

_CLUSTER_KEYS = ("species", "cluster_id")
_FIT_KEYS = ("species", "method", "pca_setting", "k")
_THRESHOLD_KEYS = ("species", "pca_threshold")


def long_stay_clustering_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match stays, cluster cats and dogs, run the three experiments and write all tables and reports.

    Returns each clustered stay with its length of stay and cluster assignment.
    """
    tables, _ = _cluster_and_report(
        *read_history(spark, data_dir), Outputs(spark, output_dir)
    )
    return tables["clustered_stays"].select(
        "outcome_row", "species", DAYS, "n_components", "k", "cluster_id"
    )


def clustering_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full clustering pipeline and export its seven main tables as CSV files that round-trip losslessly.

    Returns the clustered stays, including raw columns and features, read back from the exported files.
    """
    history = read_history(spark, data_dir)
    writer = Outputs(spark, output_dir)
    tables, clusters = _cluster_and_report(*history, writer)
    tables["clustered_stays"] = clusters.label_records(tables["enriched_stays"])
    exported_dfs = parallel_map(
        spark, lambda name: writer.write_csv(f"export/{name}", tables[name]), tables
    )
    return dict(zip(tables, exported_dfs))["clustered_stays"]


def final_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each production cluster's profile of animal traits, length of stay and outcomes, plus chart data."""
    clusters = ProductionClusters(
        _load_stay_patterns(spark, data_dir, "outcome_type", "duration_category")
    )
    return _report_final_profile(Outputs(spark, output_dir), clusters, clusters.stays)


def pca_comparison_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare clustering in the full feature space against eleven PCA settings, for two to six clusters."""
    grid_df = experiments.evaluate_grid(
        _load_stay_patterns(spark, data_dir), experiments.COMPARED_REDUCTIONS
    )
    return _report_comparison(Outputs(spark, output_dir), grid_df)


def silhouette_validation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether high silhouette scores in PCA space hold in the full feature space, and write the results."""
    patterns = _load_stay_patterns(spark, data_dir)
    grid_df = experiments.evaluate_grid(patterns, experiments.COMPARED_REDUCTIONS)
    return _report_validation(Outputs(spark, output_dir), patterns, grid_df)


def threshold_comparison_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sweep explained variance thresholds from 95% to 70% and compare each against the baseline without PCA."""
    return _report_thresholds(
        Outputs(spark, output_dir), _load_stay_patterns(spark, data_dir)
    )


def _load_stay_patterns(
    spark: SparkSession, data_dir: str, *profile_cols: str
) -> StayPatterns:
    return StayPatterns.from_records(*read_history(spark, data_dir), *profile_cols)


def _cluster_and_report(
    outcomes: DataFrame, intakes: DataFrame, writer: Outputs
) -> tuple[dict[str, DataFrame], ProductionClusters]:
    """Write all clustering tables and reports. Returns the main tables, keyed by name, and the fitted clusters."""
    spark = writer.spark

    def fit_clusters() -> tuple[DataFrame, ProductionClusters]:
        enriched_df = writer.write(
            "enriched_stays", enrich_outcomes(outcomes, intakes, packed=True)
        )
        patterns = StayPatterns(
            pool_rare_breeds(build_stay_features(filter_cats_and_dogs(enriched_df)))
        )
        # Score all fits in one call so the production model and the experiments share passes over the data.
        reductions = (*experiments.COMPARED_REDUCTIONS, *experiments.SWEPT_REDUCTIONS)
        patterns.score(
            fit for _, fit in experiments.build_fit_grid(patterns, reductions)
        )
        return enriched_df, ProductionClusters(patterns)

    (enriched_df, clusters), _ = run_concurrently(
        spark, fit_clusters, lambda: report_outcomes(writer, outcomes)
    )
    stays, grid_df = run_concurrently(
        spark,
        lambda: writer.write(
            "clustered_stays", clusters.stays, partition_by=["species"]
        ),
        lambda: experiments.evaluate_grid(
            clusters.patterns, experiments.COMPARED_REDUCTIONS
        ),
    )
    report_fns = {
        "profiles": lambda: _report_final_profile(writer, clusters, stays),
        "pca_comparison": lambda: _report_comparison(writer, grid_df),
        "silhouette_validation": lambda: _report_validation(
            writer, clusters.patterns, grid_df
        ),
        "threshold_comparison": lambda: _report_thresholds(writer, clusters.patterns),
    }
    *report_dfs, _ = run_concurrently(
        spark,
        *report_fns.values(),
        lambda: _report_clusters(writer, enriched_df, clusters, stays),
    )
    tables = {
        "enriched_stays": enriched_df,
        "clustered_stays": stays,
        "settings": clusters.settings(),
    }
    return tables | dict(zip(report_fns, report_dfs)), clusters


def _report_clusters(
    writer: Outputs,
    enriched_df: DataFrame,
    clusters: ProductionClusters,
    stays: DataFrame,
) -> None:
    coverage_df = stay_coverage(enriched_df).withColumn(
        "clustered_stays", stays.agg(count("*")).scalar()
    )
    n_excluded = (
        col("matched_stays") + col("unmatched_outcomes") - col("clustered_stays")
    )
    sections = {
        "coverage": Section(
            "Outcomes clustered and excluded",
            lambda: coverage_df.withColumn("excluded_rows", n_excluded),
        ),
        "k_selection": Section(
            "Numbers of clusters tried", clusters.selection, ["species", "k"]
        ),
        "feature_separation": Section(
            "Inputs that differ most between clusters",
            lambda: profiles.input_separation(stays, "cluster_id"),
            ["species", "rank_no"],
        ),
        "profiles": Section(
            "Typical animals and stays",
            lambda: profiles.trait_profile(stays, "cluster_id"),
            _CLUSTER_KEYS,
            display=profiles.readable_profile,
        ),
    }
    intro = "Clusters use only a name flag and five traits at intake; stay lengths describe them afterwards."
    writer.publish("clusters", "Long-stay risk clusters", intro, sections)


def _report_final_profile(
    writer: Outputs, clusters: ProductionClusters, stays: DataFrame
) -> DataFrame:
    profile_df = materialize(profiles.outcome_profile(stays, "cluster_id"), "profile")
    sections = {
        "settings": Section(
            "Settings of the clustering", clusters.settings, ["species"]
        ),
        "profiles": Section(
            "Clusters",
            lambda: profile_df,
            _CLUSTER_KEYS,
            display=profiles.readable_profile,
        ),
        "candidates": Section(
            "Long-stay candidates",
            lambda: long_stay_clusters(profile_df),
            ["species", "rank_no"],
        ),
        "stay_boxes": Section(
            "Chart: stay boxes",
            lambda: profiles.stay_boxes(stays, "cluster_id"),
            _CLUSTER_KEYS,
        ),
        "distributions": Section(
            "Chart: shares of stay bins and outcomes",
            lambda: profiles.stay_distributions(stays, "cluster_id"),
            ["dimension", *_CLUSTER_KEYS, "category"],
        ),
        "scatter": Section(
            "Chart: centres and points",
            clusters.scatter_points,
            ["kind", *_CLUSTER_KEYS],
            _scatter_ranges,
        ),
    }
    intro = "Candidates rank highest by share of stays over 30 days and median stay. They show association only."
    return writer.publish("final_profile", "Final cluster profile", intro, sections)[
        "profiles"
    ]


def _scatter_ranges(scatter: DataFrame) -> DataFrame:
    """Aggregate to per-cluster counts and coordinate bounds, since the number of points grows with the data."""
    bounds = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in ("pc1", "pc2")
        for agg_fn in (F.min, F.max)
    ]
    return scatter.groupBy("kind", *_CLUSTER_KEYS).agg(
        count("*").alias("points"), F.sum("stays").alias("stays"), *bounds
    )


def _report_comparison(writer: Outputs, grid_df: DataFrame) -> DataFrame:
    fits_df = experiments.comparison_table(grid_df)
    sections = {
        "recommendations": Section(
            "Best settings",
            lambda: experiments.recommend_fits(fits_df),
            ["species", "choice"],
        ),
        "shortlists": Section(
            "Most lopsided and best fits",
            lambda: experiments.shortlist_fits(fits_df),
            ["species", "list_name", "rank_no"],
        ),
        "fits": Section("All fits", lambda: fits_df, _FIT_KEYS),
    }
    intro = "Fewer dimensions flatter a silhouette. A fit is lopsided if one cluster is under 5% of another."
    return writer.publish(
        "pca_comparison", "Reduced against full encoding", intro, sections
    )["fits"]


def _report_validation(
    writer: Outputs, patterns: StayPatterns, grid_df: DataFrame
) -> DataFrame:
    focus_df = materialize(experiments.focus_profiles(patterns), "focus")
    sections = {
        "rivals": Section(
            "The two rival dog clusterings",
            lambda: experiments.focus_comparison(grid_df),
            _FIT_KEYS,
        ),
        "records": Section(
            "All evidence",
            lambda: experiments.validation_records(patterns, grid_df, focus_df),
            ["record_type", *_FIT_KEYS],
        ),
    }
    intro = "A large gap means that clusters look better in the reduced space than in the full one."
    return writer.publish(
        "silhouette_validation",
        "Do reduced-space silhouettes hold up?",
        intro,
        sections,
    )["records"]


def _report_thresholds(writer: Outputs, patterns: StayPatterns) -> DataFrame:
    sweep_df = experiments.evaluate_grid(patterns, experiments.SWEPT_REDUCTIONS)
    summary_df = experiments.evaluate_thresholds(sweep_df)
    sections = {
        "summary": Section(
            "Verdict per threshold", lambda: summary_df, _THRESHOLD_KEYS
        ),
        "improvements": Section(
            "Better than no reduction",
            lambda: summary_df.filter("beats_baseline"),
            _THRESHOLD_KEYS,
        ),
        "gaps": Section(
            "How much each threshold flatters",
            lambda: experiments.threshold_gaps(sweep_df),
            _THRESHOLD_KEYS,
        ),
        "fits": Section(
            "All fits",
            lambda: experiments.threshold_table(sweep_df),
            [*_THRESHOLD_KEYS, "k"],
        ),
    }
    intro = "A threshold is a candidate if its best balanced fit beats no reduction in the full space."
    return writer.publish(
        "threshold_comparison", "Variance thresholds", intro, sections
    )["fits"]
