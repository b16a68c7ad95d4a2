"""Test weighted PCA, k-means and silhouette scores against reference implementations on rows repeated by weight."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, randn

from staywise.ml import points as points_module
from staywise.ml.kmeans import FitSpec, cluster_labels, fit_clusterings, refine_centres
from staywise.ml.pca import Components, fit_components, rank_loadings
from staywise.ml.points import Points, FeatureSpace
from staywise.ml.silhouette import SilhouetteSpec, mean_silhouettes
from staywise.sources.scratch import local_table, materialize
from tests import brute_force
from tests.support import to_pandas

random = np.random.default_rng(11)
BLOBS = (
    random.normal(size=(150, 4)) + 4 * random.normal(size=(3, 4))[np.arange(150) % 3]
)
# Segment -> (vectors, weights, labels). The last blob point is a singleton cluster; cluster 3 is empty.
SEGMENTS = {
    "blobs": (
        BLOBS,
        np.array([200, *random.integers(1, 4, 148), 1]),
        np.array([*np.arange(149) % 3, 4]),
    ),
    "pair": (np.array([[0.0, 1.0], [1.0, 0.0]]), np.array([3, 1]), np.array([0, 0])),
    "single": (np.array([[1.0, 0.0, 1.0]]), np.array([5]), np.array([0])),
}


def repeat_by_weight(segment, values):
    return np.repeat(values, SEGMENTS[segment][1], axis=0)


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        (name, *point) for name, columns in SEGMENTS.items() for point in zip(*columns)
    ]
    indexed_rows = [
        (point_id, name, vector, weight, [label])
        for point_id, (name, vector, weight, label) in enumerate(rows)
    ]
    fields = "point_id bigint, segment string, features array<double>, weight bigint, labels array<int>"
    return Points.of(local_table(spark, indexed_rows, fields).coalesce(3))


@pytest.fixture(scope="module")
def components(points):
    return fit_components(
        points, {name: columns[0].shape[1] for name, columns in SEGMENTS.items()}
    )


def test_pca_components_match_svd(components):
    variances, axes = brute_force.principal_axes(repeat_by_weight("blobs", BLOBS))
    assert components["blobs"].variances == pytest.approx(variances)
    assert components["blobs"].axes == pytest.approx(axes)


def test_pca_drops_zero_variance_components(components):
    assert set(components) == {"blobs", "pair"}
    assert components["pair"].ratios == pytest.approx([1.0])
    assert not components["pair"].space(2).project(SEGMENTS["pair"][0])[:, 1].any()


def test_thresholds_and_loading_ranks_tolerate_floating_point_error():
    components = Components("s", np.zeros(3), np.eye(3), np.array([0.6, 0.3, 0.1]))
    assert [
        components.count_for(threshold) for threshold in (0.6, 0.85, 0.9, 0.95, 1.0)
    ] == [1, 2, 2, 3, 3]
    assert rank_loadings(np.array([0.1, -0.7, 0.7 + 1e-12]), 10) == [1, 2, 0]


@pytest.mark.parametrize("cells_per_pass", [points_module.CELLS_PER_PASS, 700])
def test_kmeans_converges_on_all_points(
    points, components, monkeypatch, cells_per_pass
):
    monkeypatch.setattr(points_module, "CELLS_PER_PASS", cells_per_pass)
    specs = [
        FitSpec(FeatureSpace("blobs"), 5),
        FitSpec(components["blobs"].space(2), 3),
    ]
    models = fit_clusterings(points, [*specs, FitSpec(FeatureSpace("pair"), 3)])
    assert list(models) == specs
    labelled_df = points.frame.where("segment = 'blobs'").withColumn(
        "labels", cluster_labels(list(models.values()))
    )
    for spec, labels in zip(
        specs,
        repeat_by_weight(
            "blobs", np.stack(to_pandas(labelled_df).sort_values("point_id").labels)
        ).T,
    ):
        vectors = spec.space.project(repeat_by_weight("blobs", BLOBS))
        brute_force.assert_good_kmeans(vectors, labels, spec.k)
        assert models[spec].inertia == pytest.approx(
            brute_force.inertia(vectors, labels)
        )
        assert models[spec].sizes.tolist() == np.bincount(labels).tolist()


def test_kmeans_reinitializes_empty_clusters(points):
    spec = FitSpec(FeatureSpace("blobs"), 3)
    degenerate_centroids = np.array([[BLOBS[0], BLOBS[0], BLOBS[0] + 1000]])
    assert refine_centres(points, {spec: degenerate_centroids})[spec].sizes.all()


def test_kmeans_converges_on_large_dataset(spark):
    id_col = col("id")
    features = array(*(randn(axis) + 6 * (id_col % (axis + 2)) for axis in range(2)))
    columns = {
        "point_id": id_col,
        "segment": lit("many"),
        "weight": lit(1),
        "features": features,
    }
    df = materialize(spark.range(60_000, numPartitions=4).withColumns(columns), "many")
    [model] = fit_clusterings(
        Points.of(df), [FitSpec(FeatureSpace("many"), 6)]
    ).values()
    rows = to_pandas(df.withColumn("label", cluster_labels([model])[0]))
    brute_force.assert_good_kmeans(np.stack(rows.features), rows.label.to_numpy(), 6)
    assert (
        model.sizes.tolist()
        == np.bincount(rows.label).tolist()
        == sorted(model.sizes, reverse=True)
    )


@pytest.mark.parametrize("tile_points", [1000, 7])
def test_silhouettes_are_exact_for_any_tile_size(points, components, tile_points):
    vectors = repeat_by_weight("blobs", BLOBS)
    labels = repeat_by_weight("blobs", SEGMENTS["blobs"][2])
    pca_space = components["blobs"].space(2)
    specs = [
        SilhouetteSpec(FeatureSpace("blobs"), 0, 5),
        SilhouetteSpec(pca_space, 0, 5),
        SilhouetteSpec(FeatureSpace("pair"), 0, 1),
    ]
    assert mean_silhouettes(points, specs, tile_points) == [
        pytest.approx(brute_force.silhouette(vectors, labels), abs=1e-8),
        pytest.approx(
            brute_force.silhouette(brute_force.project(vectors, 2), labels), abs=1e-8
        ),
        None,
    ]
