"""Cluster cat and dog stays on intake features to identify groups at risk of long stays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from threading import Lock

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, array_position, col, lit, when

from staywise.functions.numbers import lookup_value
from staywise.ml.kmeans import (
    Clustering,
    FitSpec,
    cluster_labels,
    fit_clusterings,
    nearest_cluster,
)
from staywise.ml.pca import Components, fit_components, rank_loadings
from staywise.ml.points import Points, SegmentSize, FeatureSpace
from staywise.ml.segment_encoding import SegmentEncoder
from staywise.ml.silhouette import SilhouetteSpec, mean_silhouettes
from staywise.operators.lookup import LookupTable
from staywise.operators.splits import uniform_sample
from staywise.plans import features, profiles
from staywise.plans.features import (
    CLUSTER_CATEGORIES,
    CLUSTER_FLAG,
    CLUSTER_INPUTS,
    DAYS,
)
from staywise.schema import OTHER, UNKNOWN
from staywise.session import computed_once, shuffle_partitions, run_concurrently
from staywise.sources.scratch import local_table, materialize

CLUSTER_COUNTS = (2, 3, 4, 5, 6)
# PCA explained variance thresholds, formatted as in reports. Production uses the first.
VARIANCE_THRESHOLDS = ("0.95", "0.90", "0.85", "0.80", "0.75", "0.70")
PRODUCTION_THRESHOLD = VARIANCE_THRESHOLDS[0]
SILHOUETTE_SAMPLE_ROWS = 3_000
TOP_LOADINGS = 10

SILHOUETTE_FIELDS = (
    "silhouette_pca_space double, silhouette_full_space double, silhouette_gap double"
)
_PATTERN_COLUMNS = ("species", *CLUSTER_INPUTS)
_POINTS_PER_TASK = 2_000

Silhouettes = tuple[float | None, float | None, float | None]


class StayPatterns:
    """Cat and dog stays aggregated into patterns (distinct combinations of clustering inputs), encoded per species.

    The stays are scanned once to count patterns and again to draw the silhouette sample. Models are
    fitted on the patterns, and results are joined back to the stays with a lookup. Fits and scores are
    cached so that all tables built from one instance use the same clusterings.
    """

    def __init__(self, stays: DataFrame) -> None:
        self.spark, self.stays = stays.sparkSession, stays
        patterns = materialize(_count_patterns(stays), "patterns")
        self.encoder, unencoded_points = run_concurrently(
            self.spark,
            lambda: SegmentEncoder(
                "species", [CLUSTER_FLAG], CLUSTER_CATEGORIES, "weight"
            ).fit(patterns),
            lambda: Points.of(patterns.withColumnRenamed("species", "segment")),
        )
        # ``weight`` is the pattern's stay count, and ``point_id`` is its minimum ``outcome_row``.
        self.points = replace(unencoded_points, frame=self.encode(patterns))
        self.column_names = {
            name: encoding.column_names()
            for name, encoding in self.encoder.encodings.items()
        }
        self._lock = Lock()
        self._clusterings: dict[FitSpec, Clustering | None] = {}
        self._silhouettes: dict[FitSpec, Silhouettes] = {}

    @classmethod
    def from_records(
        cls, outcomes: DataFrame, intakes: DataFrame, *extra_cols: str
    ) -> StayPatterns:
        """Build patterns from all cat and dog stays in the raw tables.

        Each stay retains its row number, clustering inputs, length of stay and any ``extra_cols`` for profiling.
        """
        return cls(
            features.cat_and_dog_stays(
                outcomes, intakes, {"outcome_row", *CLUSTER_INPUTS, DAYS, *extra_cols}
            )
        )

    @computed_once
    def sample(self) -> Points:
        """Patterns from a uniform sample of each species' stays, used for silhouette scoring."""
        row_counts = {species: size.rows for species, size in self.points.sizes.items()}
        sampled_stays = uniform_sample(
            self.stays, "outcome_row", "species", row_counts, SILHOUETTE_SAMPLE_ROWS
        )
        max_sizes = {
            species: SegmentSize(
                *(min(count, SILHOUETTE_SAMPLE_ROWS) for count in size)
            )
            for species, size in self.points.sizes.items()
        }
        return Points(self.encode(_count_patterns(sampled_stays)), max_sizes)

    @computed_once
    def components(self) -> dict[str, Components]:
        """The principal components of each species that has at least two distinct patterns."""
        return fit_components(
            self.points,
            {species: len(names) for species, names in self.column_names.items()},
        )

    @computed_once
    def _stored_points(self) -> Points:
        """Feature vectors, materialized for reuse across k-means iterations. Partition count scales with data size."""
        num_points = sum(size.points for size in self.points.sizes.values())
        num_partitions = min(
            1 + num_points // _POINTS_PER_TASK, shuffle_partitions(self.spark)
        )
        vectors = self.points.frame.repartition(num_partitions, "point_id").select(
            "segment", "point_id", "weight", "features"
        )
        return replace(self.points, frame=materialize(vectors, "points"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and ``segment`` to a DataFrame with ``species`` and the six clustering inputs."""
        return self.encoder.transform(df).withColumn("segment", col("species"))

    def reduced_space(self, species: str, threshold: str) -> FeatureSpace:
        """Return the species' smallest PCA space that meets the explained variance threshold."""
        components = self.components[species]
        return components.space(components.count_for(float(threshold)))

    def cluster(self, specs: Iterable[FitSpec]) -> dict[FitSpec, Clustering]:
        """Fit and cache a clustering for each spec, omitting specs with too few distinct points."""
        specs = list(specs)
        with self._lock:
            uncached = [spec for spec in specs if spec not in self._clusterings]
            self._clusterings |= dict.fromkeys(uncached) | fit_clusterings(
                self._stored_points, uncached
            )
            return {
                spec: self._clusterings[spec]
                for spec in specs
                if self._clusterings[spec]
            }

    def score(self, specs: Iterable[FitSpec]) -> dict[FitSpec, Silhouettes]:
        """Return each clustering's sampled silhouette scores in the fitted and full spaces, and their difference."""
        clusterings = self.cluster(specs)
        with self._lock:
            if uncached := [
                spec for spec in clusterings if spec not in self._silhouettes
            ]:
                labels = cluster_labels([clusterings[spec] for spec in uncached])
                silhouette_specs = [
                    SilhouetteSpec(spec.space, index, spec.k)
                    for index, spec in enumerate(uncached)
                ]
                self._silhouettes.update(
                    zip(
                        uncached,
                        _score_in_both_spaces(self.sample, labels, silhouette_specs),
                    )
                )
            return {spec: self._silhouettes[spec] for spec in clusterings}

    def annotate_stays(
        self,
        columns: Mapping[str, Column],
        species: Iterable[str],
        stays: DataFrame | None = None,
    ) -> DataFrame:
        """Compute ``columns`` once per pattern and join them to the stays of the given species.

        Pass ``stays`` to annotate the same stays with different columns alongside the clustering inputs.
        """
        stays = self.stays if stays is None else stays
        patterns = self.points.frame.filter(
            col("species").isin(list(species))
        ).withColumns(dict(columns))
        annotated = LookupTable.build(
            patterns.select(*_PATTERN_COLUMNS, *columns), _PATTERN_COLUMNS
        ).join(stays, "inner")
        return annotated.select(*stays.columns, *columns)

    def plane_coordinates(
        self, n_components: Mapping[str, int] | None = None
    ) -> dict[str, Column]:
        """Return ``pc1`` and ``pc2`` for encoded rows. ``pc2`` is 0 for species whose ``n_components`` is 1."""
        coordinates = {"pc1": lit(0.0), "pc2": lit(0.0)}
        for species, components in self.components.items():
            matches_species = col("species") == species
            space_2d = components.space(2)
            for axis, name in enumerate(
                list(coordinates)[: n_components[species] if n_components else 2]
            ):
                coordinates[name] = when(
                    matches_species, space_2d.coordinate(axis)
                ).otherwise(coordinates[name])
        return coordinates

    def explained_variance(self) -> DataFrame:
        """Return the explained variance, ratio and cumulative ratio of each component with nonzero variance."""
        rows = [
            (
                species,
                index + 1,
                components.variances[index],
                ratio,
                components.explained(index + 1),
            )
            for species, components in self.components.items()
            for index, ratio in enumerate(components.ratios)
        ]
        fields = (
            "explained_variance double, variance_ratio double, cumulative_ratio double"
        )
        return local_table(
            self.spark, rows, f"species string, component_no int, {fields}"
        )

    def component_counts(self) -> DataFrame:
        """Return the number of components required per species and variance threshold."""
        rows = []
        for species, components in self.components.items():
            for threshold in VARIANCE_THRESHOLDS:
                count = components.count_for(float(threshold))
                num_stays = self.points.sizes[species].rows
                rows.append(
                    (
                        species,
                        threshold,
                        count,
                        components.explained(count),
                        len(components.mean),
                        num_stays,
                    )
                )
        fields = (
            "explained_variance_ratio_sum double, encoded_dimensions int, stays bigint"
        )
        return local_table(
            self.spark,
            rows,
            f"species string, pca_threshold string, n_components int, {fields}",
        )

    def top_loadings(self) -> DataFrame:
        """Return the top ten encoded features by absolute loading for each of the first two components."""
        rows = [
            (
                species,
                f"PC{component_no}",
                rank,
                self.column_names[species][index],
                axis[index],
                abs(axis[index]),
            )
            for species, components in self.components.items()
            for component_no, axis in enumerate(
                components.axes[: min(2, len(components.ratios))], 1
            )
            for rank, index in enumerate(rank_loadings(axis, TOP_LOADINGS), 1)
        ]
        fields = "feature string, loading double, abs_loading double"
        return local_table(
            self.spark, rows, f"species string, component string, rank_no int, {fields}"
        )

    def grouping_silhouettes(self, category: str, points: Points) -> DataFrame:
        """Return silhouette scores for ``points`` grouped by a categorical input, in the 2D PCA and full spaces."""
        levels = {
            species: self.encoder.encodings[species].levels[category]
            for species in self.components
        }
        label_index = (
            array_position(
                lookup_value("species", levels, "array<string>"), col(category)
            )
            - 1
        )
        specs = [
            SilhouetteSpec(self.components[species].space(2), 0, len(values))
            for species, values in levels.items()
        ]
        rows = [
            (
                species,
                self.points.sizes[species].rows,
                points.sizes[species].rows,
                len(levels[species]),
                *scores,
            )
            for species, scores in zip(
                levels,
                _score_in_both_spaces(points, array(label_index.cast("int")), specs),
            )
        ]
        fields = "species string, stays bigint, sample_rows bigint, group_count int"
        return local_table(self.spark, rows, f"{fields}, {SILHOUETTE_FIELDS}")

    def full_space_assignments(self, k: int) -> DataFrame:
        """Cluster the unreduced vectors and return each stay with ``k``, ``cluster_id`` and ``squared_distance``.

        A species with fewer than ``k`` patterns gets one cluster per pattern.
        """
        k_by_species = {
            species: min(k, size.points) for species, size in self.points.sizes.items()
        }
        clusterings = self.cluster(
            FitSpec(FeatureSpace(species), count)
            for species, count in k_by_species.items()
        )
        columns = {
            "k": lookup_value("species", k_by_species, "int"),
            **nearest_cluster(clusterings.values()),
        }
        return self.annotate_stays(columns, k_by_species)


class ProductionClusters:
    """The clustering used in reports: PCA at 95% explained variance, with k selected by silhouette score."""

    def __init__(self, patterns: StayPatterns) -> None:
        self.patterns = patterns
        spaces = [
            patterns.reduced_space(species, PRODUCTION_THRESHOLD)
            for species in patterns.components
        ]
        self._tried = patterns.cluster(
            FitSpec(space, k) for space in spaces for k in CLUSTER_COUNTS
        )
        self._scores = patterns.score(self._tried)

        def selection_key(spec: FitSpec) -> tuple[float, int]:
            silhouette = self._scores[spec][0]
            return -np.inf if silhouette is None else silhouette, -spec.k

        self.chosen = {
            space.segment: max(
                (spec for spec in self._tried if spec.space == space), key=selection_key
            )
            for space in spaces
        }

    @computed_once
    def stays(self) -> DataFrame:
        """Every clustered stay with all its features, ``n_components``, ``k`` and ``cluster_id``."""
        columns = {
            "n_components": lookup_value("species", self._dimensions(), "int"),
            "k": lookup_value(
                "species",
                {species: spec.k for species, spec in self.chosen.items()},
                "int",
            ),
            "cluster_id": self._cluster_id(),
        }
        return self.patterns.annotate_stays(columns, self.chosen)

    def label_records(self, enriched: DataFrame) -> DataFrame:
        """Return the clustered rows of the stay table used for fitting, with features and ``cluster_id`` appended."""
        stays = features.stays_with_records(enriched)
        labelled = self.patterns.annotate_stays(
            {"cluster_id": self._cluster_id()}, self.chosen, stays
        )
        return labelled.select(
            "record.*", *labelled.drop("record", *enriched.columns).columns
        )

    def selection(self) -> DataFrame:
        """Return the inertia and silhouette score of each candidate k, flagging the selected one."""
        rows = []
        for spec, clustering in self._tried.items():
            species = spec.space.segment
            metrics = (
                self.patterns.points.sizes[species].rows,
                clustering.inertia,
                self._scores[spec][0],
            )
            rows.append(
                (
                    species,
                    spec.k,
                    spec.space.dimensions,
                    *metrics,
                    spec == self.chosen[species],
                )
            )
        fields = "stays bigint, inertia double, silhouette double, is_selected boolean"
        return local_table(
            self.patterns.spark,
            rows,
            f"species string, k int, n_components int, {fields}",
        )

    def settings(self) -> DataFrame:
        """Return each species' PCA settings, selected k, and silhouette scores in the reduced and full spaces."""
        rows = [
            (species, spec.k, *self._scores[spec])
            for species, spec in self.chosen.items()
        ]
        pca_settings = self.patterns.component_counts().filter(
            col("pca_threshold") == PRODUCTION_THRESHOLD
        )
        return pca_settings.select(
            "species",
            "pca_threshold",
            "stays",
            "encoded_dimensions",
            "n_components",
            "explained_variance_ratio_sum",
        ).join(
            local_table(
                self.patterns.spark, rows, f"species string, k int, {SILHOUETTE_FIELDS}"
            ),
            "species",
        )

    def scatter_points(self) -> DataFrame:
        """Project the patterns, weighted by stay count, and the cluster centroids onto the first two components."""
        columns = {
            "kind": lit("point"),
            "first_outcome_row": col("point_id"),
            "species": col("species"),
            "cluster_id": self._cluster_id(),
            **self.patterns.plane_coordinates(self._dimensions()),
            "stays": col("weight"),
        }
        patterns = self.patterns.points.frame.filter(
            col("species").isin(list(self.chosen))
        )
        points = patterns.withColumns(columns).select(*columns)
        centroids = points.groupBy("species", "cluster_id").agg(
            lit("centre").alias("kind"),
            F.min("first_outcome_row").alias("first_outcome_row"),
            *[
                (F.sum(col(axis) * col("stays")) / F.sum("stays")).alias(axis)
                for axis in ("pc1", "pc2")
            ],
            F.sum("stays").alias("stays"),
        )
        return points.unionByName(centroids)

    def place_arrivals(self, arrivals: DataFrame) -> DataFrame:
        """Assign each new cat or dog to its nearest cluster and add that cluster's length-of-stay metrics."""
        breed_levels = {
            species: self.patterns.encoder.encodings[species].levels["primary_breed"]
            for species in self.chosen
        }
        breed = col("primary_breed")
        keep_breed = (breed == UNKNOWN) | array_contains(
            lookup_value("species", breed_levels, "array<string>"), breed
        )
        inputs = (
            features.with_cluster_inputs(
                arrivals.filter(col("animal_type").isin(list(self.chosen)))
            )
            .withColumn("primary_breed", when(keep_breed, breed).otherwise(OTHER))
            .select("arrival_id", *_PATTERN_COLUMNS)
        )
        assignments = self.patterns.encode(
            features.deduplicate_arrivals(inputs)
        ).withColumn("cluster_id", self._cluster_id())
        risk_lookup = LookupTable.build(
            profiles.long_stay_metrics(self.stays, "cluster_id"),
            ["species", "cluster_id"],
        )
        return risk_lookup.join(assignments).select(
            "arrival_id",
            "species",
            "primary_breed",
            "cluster_id",
            "median_days",
            "long_stay_30_pct",
        )

    def _cluster_id(self) -> Column:
        return nearest_cluster(self._tried[spec] for spec in self.chosen.values())[
            "cluster_id"
        ]

    def _dimensions(self) -> dict[str, int]:
        return {species: spec.space.dimensions for species, spec in self.chosen.items()}


def long_stay_clusters(outcome_profile: DataFrame) -> DataFrame:
    """Return the two clusters with the highest long-stay risk for each species."""
    ranked = profiles.rank_long_stay_risk(outcome_profile, "cluster_id")
    return ranked.filter(col("rank_no") <= profiles.LONG_STAY_CANDIDATES).select(
        "species",
        "rank_no",
        "cluster_id",
        "rank_score",
        "stays",
        "median_days",
        "long_stay_30_pct",
        "long_stay_60_pct",
        "top_intake_type",
        "top_intake_age_group",
    )


def _count_patterns(stays: DataFrame) -> DataFrame:
    return stays.groupBy(*_PATTERN_COLUMNS).agg(
        F.count("*").alias("weight"),
        F.min("outcome_row").alias("point_id"),
        F.sum(DAYS).alias("total_days"),
    )


def _score_in_both_spaces(
    points: Points, labels: Column, specs: list[SilhouetteSpec]
) -> list[Silhouettes]:
    """Return each spec's silhouette scores in its own and the full space as ``(reduced, full, reduced - full)``."""
    full_space_specs = [
        spec._replace(space=FeatureSpace(spec.space.segment)) for spec in specs
    ]
    filtered = points.frame.filter(
        col("segment").isin({spec.space.segment for spec in specs})
    )
    scores = mean_silhouettes(
        replace(points, frame=filtered.withColumn("labels", labels)),
        specs + full_space_specs,
    )
    return [
        (reduced, full, None if reduced is None else reduced - full)
        for reduced, full in zip(scores, scores[len(specs) :])
    ]
