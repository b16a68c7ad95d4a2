"""Queries for each stage of clustering cat and dog stays: encoding, PCA, k-means and cluster profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.plans import profiles
from staywise.plans.clustering import (
    CLUSTER_COUNTS,
    ProductionClusters,
    StayPatterns,
    long_stay_clusters,
)
from staywise.sources.tables import ARRIVALS, read_history

_AGE_GROUP = "intake_age_group"


def cluster_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cat and dog stay as a vector for clustering, with feature names in the ``features`` metadata."""
    patterns = _load_stay_patterns(spark, data_dir)
    return patterns.encode(patterns.stays).select("outcome_row", "species", "features")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each principal component per species."""
    return _load_stay_patterns(spark, data_dir).explained_variance()


def pca_component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the components needed per species to reach explained variance thresholds from 70% to 95%."""
    return _load_stay_patterns(spark, data_dir).component_counts()


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten encoded features with the strongest loadings on each of the first two components."""
    return _load_stay_patterns(spark, data_dir).top_loadings()


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each cat and dog stay onto the first two principal components of its species."""
    patterns = _load_stay_patterns(spark, data_dir)
    projected = patterns.annotate_stays(
        patterns.plane_coordinates(), patterns.components
    )
    return projected.select("outcome_row", "species", "pc1", "pc2")


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stays to six clusters per species in the full feature space, using the best of 20 initializations."""
    assignments = _load_stay_patterns(spark, data_dir).full_space_assignments(
        max(CLUSTER_COUNTS)
    )
    return assignments.select(
        "outcome_row", "species", "k", "cluster_id", "squared_distance"
    )


def grouping_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact age group silhouette scores over all stays, in the 2D PCA and full feature spaces."""
    patterns = _load_stay_patterns(spark, data_dir)
    return patterns.grouping_silhouettes(_AGE_GROUP, patterns.points).drop(
        "sample_rows"
    )


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age group silhouette scores from a sample of 3,000 stays per species."""
    patterns = _load_stay_patterns(spark, data_dir)
    return patterns.grouping_silhouettes(_AGE_GROUP, patterns.sample).drop(
        "group_count"
    )


def kmeans_k_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k from 2 to 6 per species in the production feature space and select k by silhouette score."""
    return _fit_production_clusters(spark, data_dir).selection()


def clustering_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production clustering settings, with cluster quality re-evaluated in the full feature space."""
    return _fit_production_clusters(spark, data_dir).settings()


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the most frequent traits and the length of stay of each production cluster."""
    clusters = _fit_production_clusters(
        spark, data_dir, *profiles.ALL_TRAITS, "is_mixed_breed"
    )
    return profiles.trait_profile(clusters.stays, "cluster_id")


def cluster_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format cluster profiles for reporting, combining each mode with its percentage, e.g. ``Stray (61.3%)``."""
    return profiles.readable_profile(cluster_profile(spark, data_dir))


def cluster_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of length-of-stay bins and outcomes in each production cluster."""
    clusters = _fit_production_clusters(
        spark, data_dir, "duration_category", "outcome_type"
    )
    return profiles.stay_distributions(clusters.stays, "cluster_id")


def cluster_stay_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay box plot statistics for each production cluster."""
    return profiles.stay_boxes(
        _fit_production_clusters(spark, data_dir).stays, "cluster_id"
    )


def cluster_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted points and centroids for a 2D scatter plot of the production clusters."""
    return _fit_production_clusters(spark, data_dir).scatter_points()


def cluster_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six clustering features by how much they differ between the production clusters."""
    return profiles.input_separation(
        _fit_production_clusters(spark, data_dir).stays, "cluster_id"
    )


def long_stay_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two production clusters per species that are most associated with long stays."""
    clusters = _fit_production_clusters(spark, data_dir, "outcome_type")
    return long_stay_clusters(profiles.outcome_profile(clusters.stays, "cluster_id"))


def assign_arrival_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each newly admitted cat and dog to a production cluster and add that cluster's long-stay risk."""
    arrivals = ARRIVALS.read(spark, data_dir)
    return _fit_production_clusters(spark, data_dir).place_arrivals(arrivals)


def _load_stay_patterns(
    spark: SparkSession, data_dir: str, *profiled: str
) -> StayPatterns:
    return StayPatterns.from_records(*read_history(spark, data_dir), *profiled)


def _fit_production_clusters(
    spark: SparkSession, data_dir: str, *profiled: str
) -> ProductionClusters:
    return ProductionClusters(_load_stay_patterns(spark, data_dir, *profiled))
