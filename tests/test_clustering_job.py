"""Run the clustering job once and verify each output table by recomputing it from the labelled stays."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, reverse

from staywise.jobs import clustering as jobs
from staywise.jobs.clustering import final_profile_job, long_stay_clustering_job
from staywise.ml.kmeans import fit_clusterings
from staywise.plans.clustering import ProductionClusters, StayPatterns
from staywise.plans.features import CLUSTER_CATEGORIES, with_cluster_inputs
from staywise.plans.profiles import INTAKE_TRAITS
from staywise.plans.stays import enrich_outcomes
from staywise.queries import clusters, experiments
from staywise.sources.outputs import CSV_READ_OPTIONS
from staywise.sources.tables import ARRIVALS, read_history
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_pandas,
    get_query_plan,
    to_pandas_with_schema_check,
)

parametrize_species = pytest.mark.parametrize("species", ["Cat", "Dog"])
FIT_KEY_FIELDS = "species string, method string, pca_setting string, k int"
PCA_FIELDS = "n_components int, explained_variance_ratio_sum double"
SILHOUETTE_FIELDS = (
    "silhouette_pca_space double, silhouette_full_space double, silhouette_gap double"
)
CLUSTER_SIZE_FIELDS = (
    "cluster_size_summary string, min_cluster_size bigint, max_cluster_size bigint"
)


@pytest.fixture(scope="module")
def output(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("clustering")
    long_stay_clustering_job(spark, data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def patterns(spark, data_dir):
    """Return a second, independent fit on repartitioned input."""
    return StayPatterns.from_records(
        *(df.repartition(5) for df in read_history(spark, data_dir))
    )


@pytest.fixture(scope="module")
def known_fits():
    return {}


@pytest.fixture
def shared_fits(output, known_fits, monkeypatch):
    """Cache fitted models across standalone queries, independently of the full job they are compared with."""

    def fit_with_cache(points, specs):
        uncached_specs = [spec for spec in specs if spec not in known_fits]
        known_fits.update(fit_clusterings(points, uncached_specs))
        return {spec: known_fits[spec] for spec in specs if spec in known_fits}

    monkeypatch.setattr("staywise.plans.clustering.fit_clusterings", fit_with_cache)


def table(output, name, species):
    return (
        pd.read_parquet(output / name)
        .query("species == @species")
        .reset_index(drop=True)
    )


def encode(rows, train_rows):
    q1, median, q3 = train_rows.has_name.quantile([0.25, 0.5, 0.75])
    indicators = [
        rows[name] == level
        for name in CLUSTER_CATEGORIES
        for level in sorted(set(train_rows[name]))
    ]
    return np.column_stack([(rows.has_name - median) / (q3 - q1 or 1), *indicators])


@parametrize_species
def test_labels_are_valid_kmeans_solution_in_pca_space(output, species):
    stays = table(output, "clustered_stays", species)
    settings = table(output, "final_profile/settings", species).iloc[0]
    vectors = encode(stays, stays)
    labels = stays.cluster_id.to_numpy()
    variances = brute_force.principal_axes(vectors)[0]
    assert set(stays.n_components) == {
        (variances.cumsum() < 0.95 * variances.sum()).sum() + 1
    }
    projected = brute_force.project(vectors, settings.n_components)
    brute_force.assert_good_kmeans(projected, labels, settings.k)
    assert settings.silhouette_pca_space == pytest.approx(
        brute_force.silhouette(projected, labels)
    )
    assert settings.silhouette_full_space == pytest.approx(
        brute_force.silhouette(vectors, labels)
    )

    k_selection = table(output, "clusters/k_selection", species)
    [selected] = k_selection[k_selection.is_selected].itertuples()
    assert sorted(k_selection.k) == [2, 3, 4, 5, 6]
    assert (selected.k, selected.silhouette) == (
        settings.k,
        k_selection.silhouette.max(),
    )
    assert selected.inertia == pytest.approx(brute_force.inertia(projected, labels))


@parametrize_species
def test_profiles_match_labelled_stays(output, species):
    stays = table(output, "clustered_stays", species)
    profiles = table(output, "final_profile/profiles", species).set_index("cluster_id")
    feature_profiles = table(output, "clusters/profiles", species).set_index(
        "cluster_id"
    )
    box_stats = table(output, "final_profile/stay_boxes", species).set_index(
        "cluster_id"
    )
    for cluster_id, members in stays.groupby("cluster_id"):
        profile = profiles.loc[cluster_id]
        stay_days = members.length_of_stay_days
        assert (profile.stays, profile.ratio_pct) == pytest.approx(
            (len(members), 100 * len(members) / len(stays))
        )
        assert (profile.mean_days, profile.p90_days) == pytest.approx(
            (stay_days.mean(), stay_days.quantile(0.9))
        )
        assert profile.adoption_pct == pytest.approx(
            100 * (members.outcome_type == "Adoption").mean()
        )
        assert profile.top_outcome_type == min(
            members.outcome_type.fillna("Unknown").mode()
        )
        assert feature_profiles.top_primary_color[cluster_id] == min(
            members.primary_color.mode()
        )
        assert box_stats.q2[cluster_id] == pytest.approx(stay_days.median() + 0.1)

    scores = profiles[["long_stay_30_pct", "median_days"]].round(2)
    ranked = scores.assign(
        total=scores.rank(method="dense", ascending=False).sum(axis=1)
    ).sort_values(
        ["total", *scores.columns, "cluster_id"], ascending=[True, False, False, True]
    )
    candidates = table(output, "final_profile/candidates", species).sort_values(
        "rank_no"
    )
    assert candidates.cluster_id.tolist() == ranked.index[:2].tolist()


@parametrize_species
def test_scatter_points_cover_all_stays(output, species):
    stays = table(output, "clustered_stays", species)
    scatter = table(output, "final_profile/scatter", species)
    projected = pd.DataFrame(
        brute_force.project(encode(stays, stays), 2), index=stays.outcome_row
    )
    points = scatter[scatter.kind == "point"]
    centroids = scatter[scatter.kind == "centre"].sort_values("cluster_id")
    assert points.stays.sum() == centroids.stays.sum() == len(stays)
    assert points[["pc1", "pc2"]].to_numpy() == pytest.approx(
        projected.loc[points.first_outcome_row].to_numpy()
    )
    assert centroids[["pc1", "pc2"]].to_numpy() == pytest.approx(
        brute_force.centres(projected.to_numpy(), stays.cluster_id)
    )


@parametrize_species
def test_experiments_cover_parameter_grids_and_are_consistent(output, species):
    stays = table(output, "clustered_stays", species)
    pca_fits = table(output, "pca_comparison/fits", species)
    threshold_fits = table(output, "threshold_comparison/fits", species)
    assert (len(pca_fits), len(threshold_fits)) == (60, 35)
    for fit in pca_fits.itertuples():
        sizes = [int(size) for size in fit.cluster_size_summary.split("|")]
        assert (sizes, len(sizes), sum(sizes)) == (sorted(sizes), fit.k, len(stays))
    assert not threshold_fits.query("method == 'baseline'").silhouette_gap.any()
    production_inertias = (
        table(output, "clusters/k_selection", species).sort_values("k").inertia.tolist()
    )
    assert (
        pca_fits.query("pca_setting == 'threshold=0.95'")
        .sort_values("k")
        .inertia.tolist()
        == production_inertias
    )

    record_type_counts = (
        table(output, "silhouette_validation/records", species)
        .record_type.value_counts()
        .to_dict()
    )
    dog_only_counts = (
        {"cluster_profile": 10, "cluster_size": 4, "pc_loading": 20}
        if species == "Dog"
        else {}
    )
    assert record_type_counts == {"evr_n2": 1, "silhouette_dual": 60, **dog_only_counts}


def test_reports_are_written_and_cover_all_outcomes(output, records):
    [coverage] = pd.read_parquet(output / "clusters/coverage").itertuples()
    assert coverage.clustered_stays + coverage.excluded_rows == len(records["outcomes"])
    assert len(pd.read_parquet(output / "enriched_stays")) == len(records["outcomes"])
    assert len(list(output.glob("*.md"))) == 6
    assert "Stray (" in (output / "final_profile.md").read_text()


def test_refit_reproduces_labels_and_assigns_arrivals_to_nearest_centroid(
    spark, data_dir, output, patterns
):
    production = ProductionClusters(patterns)
    arrivals_df = ARRIVALS.read(spark, data_dir)
    first_run = pd.read_parquet(output / "clustered_stays")
    labels = dict(production.stays.select("outcome_row", "cluster_id").collect())
    assert labels == dict(zip(first_run.outcome_row, first_run.cluster_id))

    assignments = to_pandas(production.place_arrivals(arrivals_df)).set_index(
        "arrival_id", verify_integrity=True
    )
    arrival_features = to_pandas(with_cluster_inputs(arrivals_df).distinct()).query(
        "species in ['Cat', 'Dog']"
    )
    assert set(assignments.index) == set(arrival_features.arrival_id)
    for species, arrivals in arrival_features.groupby("species"):
        stays = table(output, "clustered_stays", species)
        in_vocabulary = arrivals.primary_breed.isin({*stays.primary_breed, "Unknown"})
        arrivals = arrivals.assign(
            primary_breed=arrivals.primary_breed.where(in_vocabulary, "Other")
        )
        axes = brute_force.principal_axes(encode(stays, stays))[1][
            : stays.n_components[0]
        ]
        centroids = brute_force.centres(encode(stays, stays) @ axes.T, stays.cluster_id)
        nearest = brute_force.pairwise_distances(
            centroids, encode(arrivals, stays) @ axes.T
        ).argmin(axis=0)
        medians = stays.groupby("cluster_id").length_of_stay_days.median()
        assert assignments.cluster_id[arrivals.arrival_id].tolist() == nearest.tolist()
        assert assignments.median_days[arrivals.arrival_id].tolist() == pytest.approx(
            medians[nearest].tolist()
        )


def test_age_group_silhouettes_are_exact_for_all_points_and_full_sample(
    output, patterns
):
    for points in (patterns.points, patterns.sample):
        for row in patterns.grouping_silhouettes("intake_age_group", points).collect():
            stays = table(output, "clustered_stays", row.species)
            vectors, groups = encode(stays, stays), stays.intake_age_group.to_numpy()
            expected = [
                brute_force.silhouette(space, groups)
                for space in (brute_force.project(vectors, 2), vectors)
            ]
            assert [
                row.silhouette_pca_space,
                row.silhouette_full_space,
            ] == pytest.approx(expected, abs=1e-8)
            assert row.stays == row.sample_rows == len(stays)


def test_full_space_assignments_include_squared_distance_to_centroid(patterns):
    for _, stays in to_pandas(patterns.full_space_assignments(6)).groupby("species"):
        vectors = encode(stays, stays)
        labels = stays.cluster_id.to_numpy()
        brute_force.assert_good_kmeans(vectors, labels, 6)
        expected = np.square(
            vectors - brute_force.centres(vectors, labels)[labels]
        ).sum(axis=1)
        assert stays.squared_distance.to_numpy() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "written"),
    [
        (clusters.kmeans_k_selection, "clusters/k_selection"),
        (clusters.cluster_profile, "clusters/profiles"),
        (clusters.cluster_feature_separation, "clusters/feature_separation"),
        (clusters.clustering_settings, "final_profile/settings"),
        (clusters.cluster_distributions, "final_profile/distributions"),
        (clusters.cluster_stay_boxes, "final_profile/stay_boxes"),
        (clusters.cluster_scatter_points, "final_profile/scatter"),
        (clusters.long_stay_candidates, "final_profile/candidates"),
        (final_profile_job, "final_profile/profiles"),
        (experiments.comparison_recommendation, "pca_comparison/recommendations"),
        (experiments.focus_fit_comparison, "silhouette_validation/rivals"),
        (experiments.threshold_summary, "threshold_comparison/summary"),
    ],
)
def test_standalone_query_matches_full_job_output(
    spark, data_dir, output, shared_fits, query, written
):
    assert_same_rows(query(spark, data_dir), spark.read.parquet(str(output / written)))


@parametrize_species
def test_distributions_and_separation_scores_match_labelled_stays(output, species):
    stays = table(output, "clustered_stays", species)
    distributions = table(output, "final_profile/distributions", species)
    outcome_pcts = distributions.query("dimension == 'outcome'").pivot(
        index="cluster_id", columns="category", values="share_pct"
    )
    expected = 100 * pd.crosstab(
        stays.cluster_id, stays.outcome_type, normalize="index"
    )
    assert outcome_pcts.to_numpy() == pytest.approx(expected.to_numpy())

    separation = (
        table(output, "clusters/feature_separation", species)
        .set_index("feature")
        .separation_score
    )
    for name in CLUSTER_CATEGORIES:
        one_hot = pd.get_dummies(stays[name], dtype=float)
        eta2 = one_hot.groupby(stays.cluster_id).transform("mean").var() / one_hot.var()
        assert separation[name] == pytest.approx(eta2.sum())


def test_pca_tables_match_svd(spark, data_dir, output, patterns):
    explained_variance = to_pandas(patterns.explained_variance())
    loadings = to_pandas(patterns.top_loadings())
    projected = to_pandas(clusters.pca_coordinates(spark, data_dir)).set_index(
        "outcome_row"
    )
    for species, components in explained_variance.groupby("species"):
        stays = table(output, "clustered_stays", species)
        vectors = encode(stays, stays)
        variances, axes = brute_force.principal_axes(vectors)
        assert components.explained_variance.tolist() == pytest.approx(
            variances[variances > 1e-10 * variances.sum()]
        )
        pc1_loadings = loadings.query("species == @species and component == 'PC1'")
        assert pc1_loadings.loading.tolist() == pytest.approx(
            sorted(axes[0], key=abs, reverse=True)[:10]
        )
        coordinates = projected.loc[stays.outcome_row, ["pc1", "pc2"]]
        assert coordinates.to_numpy() == pytest.approx(brute_force.project(vectors, 2))


def test_each_candidate_clustering_covers_all_dog_stays(spark, data_dir, output):
    stay_days = table(output, "clustered_stays", "Dog").length_of_stay_days
    for _, profiles in to_pandas(
        experiments.focus_cluster_profiles(spark, data_dir)
    ).groupby("method"):
        assert (len(profiles), profiles.stays.sum()) == (
            profiles.k.max(),
            len(stay_days),
        )
        assert np.average(profiles.mean_days, weights=profiles.stays) == pytest.approx(
            stay_days.mean()
        )
        assert profiles.mean_spread_days.to_numpy() == pytest.approx(
            np.ptp(profiles.mean_days)
        )


@pytest.mark.parametrize(
    ("query", "written", "fields"),
    [
        (
            jobs.pca_comparison_job,
            "pca_comparison/fits",
            f"{FIT_KEY_FIELDS}, {PCA_FIELDS}, inertia double, silhouette double, {CLUSTER_SIZE_FIELDS}",
        ),
        (
            jobs.threshold_comparison_job,
            "threshold_comparison/fits",
            f"species string, pca_threshold string, k int, method string, encoded_dimensions int, {PCA_FIELDS}, "
            f"inertia double, {SILHOUETTE_FIELDS}, {CLUSTER_SIZE_FIELDS}, min_cluster_ratio double, max_cluster_ratio double",
        ),
        (
            jobs.silhouette_validation_job,
            "silhouette_validation/records",
            f"record_type string, {FIT_KEY_FIELDS}, cluster_id int, component string, feature string, encoded_dimensions int, "
            f"explained_variance_ratio_sum double, {SILHOUETTE_FIELDS}, stays bigint, ratio_pct double, "
            + "".join(
                f"top_{name} string, top_{name}_pct double, " for name in INTAKE_TRAITS
            )
            + "has_name_pct double, mean_days double, median_days double, long_stay_30_pct double, "
            "long_stay_60_pct double, loading double, abs_loading double",
        ),
        (
            experiments.comparison_shortlists,
            "pca_comparison/shortlists",
            f"species string, list_name string, rank_no int, method string, pca_setting string, k int, {PCA_FIELDS}, "
            "silhouette double, cluster_size_summary string, imbalanced_total int",
        ),
        (
            experiments.threshold_gap_summary,
            "threshold_comparison/gaps",
            "species string, pca_threshold string, fits int, mean_gap double, max_gap double, mean_full double, "
            "mean_pca double",
        ),
    ],
    ids=["comparison", "thresholds", "validation", "shortlists", "gaps"],
)
def test_standalone_experiment_matches_full_job_output(
    spark, data_dir, output, shared_fits, query, written, fields
):
    standalone_df = query(spark, data_dir)
    assert len(to_pandas_with_schema_check(standalone_df, fields))
    assert_same_rows(standalone_df, spark.read.parquet(str(output / written)))


def test_validation_report_lists_all_records(output):
    evidence_section = (
        (output / "silhouette_validation.md")
        .read_text()
        .partition("## All evidence")[2]
    )
    assert (
        sum(line.startswith("| ") for line in evidence_section.splitlines()) == 2 + 156
    )


def test_silhouette_gap_is_zero_without_pca(spark, data_dir, shared_fits):
    fields = (
        f"{FIT_KEY_FIELDS}, explained_variance_ratio_sum double, {SILHOUETTE_FIELDS}"
    )
    grid = to_pandas_with_schema_check(
        experiments.dual_silhouette_grid(spark, data_dir), fields
    )
    assert (
        len(grid) == 120 and not grid.query("method == 'baseline'").silhouette_gap.any()
    )
    assert grid.silhouette_gap.tolist() == pytest.approx(
        list(grid.silhouette_pca_space - grid.silhouette_full_space)
    )


def test_component_counts_and_loadings_are_consistent_with_explained_variance(
    spark, data_dir
):
    variance_fields = (
        "explained_variance double, variance_ratio double, cumulative_ratio double"
    )
    explained_variance = to_pandas_with_schema_check(
        clusters.pca_explained_variance(spark, data_dir),
        f"species string, component_no int, {variance_fields}",
    )
    fields = f"species string, pca_threshold string, {PCA_FIELDS}, encoded_dimensions int, stays bigint"
    for row in to_pandas_with_schema_check(
        clusters.pca_component_counts(spark, data_dir), fields
    ).itertuples():
        meeting_threshold = explained_variance.query(
            f"species == '{row.species}' and cumulative_ratio >= {row.pca_threshold}"
        )
        assert row.n_components == meeting_threshold.component_no.min()
    fields = "species string, component string, rank_no int, feature string, loading double, abs_loading double"
    loadings = to_pandas_with_schema_check(
        clusters.pca_top_loadings(spark, data_dir), fields
    ).sort_values("rank_no")
    assert len(loadings) == 40
    for _, component in loadings.groupby(["species", "component"]):
        assert (
            component.abs_loading.is_monotonic_decreasing
            and 0.5 < np.square(component.loading).sum() <= 1
        )


def test_profile_text_and_arrival_assignments_match_cluster_statistics(
    spark, data_dir, output, shared_fits
):
    key_columns = ["species", "cluster_id"]
    profiles = pd.read_parquet(output / "clusters/profiles").set_index(key_columns)
    formatted_profiles = to_pandas(
        clusters.cluster_profile_text(spark, data_dir)
    ).set_index(key_columns)
    assert (
        formatted_profiles.columns.tolist()
        == profiles.columns[~profiles.columns.str.fullmatch("top_.*_pct")].tolist()
    )
    for key, (value, percent) in formatted_profiles.top_sex.str.extract(
        r"(.*) \((.*)%\)"
    ).iterrows():
        assert (value, float(percent)) == (
            profiles.top_sex[key],
            pytest.approx(profiles.top_sex_pct[key], abs=0.051),
        )

    fields = "arrival_id bigint, species string, primary_breed string, cluster_id int, median_days double"
    assignments = to_pandas_with_schema_check(
        clusters.assign_arrival_clusters(spark, data_dir),
        f"{fields}, long_stay_30_pct double",
    )
    assert assignments.arrival_id.is_unique
    assert (
        assignments.median_days.tolist()
        == profiles.median_days[
            pd.MultiIndex.from_frame(assignments[key_columns])
        ].tolist()
    )


def test_sampled_silhouette_approximates_exact_score(spark, samples):
    sample_dir = str(samples / "sf0.01")
    common_fields = "species string, stays bigint"
    exact = to_pandas_with_schema_check(
        clusters.grouping_silhouette(spark, sample_dir),
        f"{common_fields}, group_count int, {SILHOUETTE_FIELDS}",
    )
    sampled = to_pandas_with_schema_check(
        clusters.sampled_silhouette(spark, sample_dir),
        f"{common_fields}, sample_rows bigint, {SILHOUETTE_FIELDS}",
    )
    errors = (sampled.set_index("species") - exact.set_index("species")).abs()
    assert (sampled.stays > 3000).all() and set(sampled.sample_rows) == {3000}
    assert (
        0 < errors.silhouette_full_space.max() < 0.03
        and errors.silhouette_pca_space.max() < 0.08
    )


def test_exported_tables_round_trip(spark, data_dir, output, shared_fits, tmp_path):
    result_df = jobs.clustering_export_job(spark, data_dir, tmp_path)
    enriched_df, stays_df = (
        spark.read.parquet(str(output / name))
        for name in ("enriched_stays", "clustered_stays")
    )
    labelled_df = stays_df.drop("n_components", "k")
    assert len(result_df.columns) == 40
    assert_same_rows(result_df.select(labelled_df.columns), labelled_df)
    assert_same_rows(
        result_df.select(result_df.columns[:24]),
        enriched_df.join(stays_df, "outcome_row", "left_semi"),
    )
    parquet_paths = {
        "enriched_stays": "enriched_stays",
        "pca_comparison": "pca_comparison/fits",
        "silhouette_validation": "silhouette_validation/records",
        "threshold_comparison": "threshold_comparison/fits",
        "settings": "final_profile/settings",
        "profiles": "final_profile/profiles",
    }
    for name, path in parquet_paths.items():
        expected_df = spark.read.parquet(str(output / path))
        assert_same_rows(
            spark.read.options(**CSV_READ_OPTIONS).csv(
                f"{tmp_path}/export/{name}", expected_df.schema
            ),
            expected_df,
        )


def test_packing_strings_for_shuffle_is_lossless(spark, data_dir):
    # Synthetic malformed strings, including the control characters used for packing.
    malformed_values = lit(
        [None, "", "\x1f", "\x1b", "\x1bs", "\x1be\x1f\x1f", " é😀\n"]
    )
    replacements = {
        name: malformed_values[
            pmod(F.hash("datetime", lit(name)), F.size(malformed_values))
        ]
        for name in ("breed", "color")
    }
    outcomes_df, intakes_df = (
        df.withColumns(replacements) for df in read_history(spark, data_dir)
    )
    outcomes_df = outcomes_df.withColumn("animal_name", reverse("color"))
    packed_df = enrich_outcomes(outcomes_df, intakes_df, packed=True)
    baseline_df = enrich_outcomes(outcomes_df, intakes_df)
    assert packed_df.dtypes == baseline_df.dtypes
    assert_same_rows(packed_df, baseline_df)


def test_label_records_avoids_shuffle_and_row_id_join(spark, output, patterns):
    enriched_df, stays_df = (
        spark.read.parquet(str(output / name))
        for name in ("enriched_stays", "clustered_stays")
    )
    labelled_df = ProductionClusters(patterns).label_records(enriched_df)
    plan = get_query_plan(labelled_df)
    assert " Exchange" not in plan and "Join [outcome_row" not in plan
    expected_df = enriched_df.join(
        stays_df.drop("outcome_type", "length_of_stay_days", "n_components", "k"),
        "outcome_row",
    )
    assert sorted(labelled_df.columns) == sorted(expected_df.columns)
    assert_same_rows(labelled_df, expected_df.select(labelled_df.columns))
