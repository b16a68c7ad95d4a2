"""Batched k-means: many fits, each with multiple restarts, sharing the same passes over the data.

The experiments need thousands of runs, and Spark ML's ``KMeans`` launches dozens of jobs per run. Here a single pass
samples the next initial centre for every run, or performs one Lloyd iteration for every unconverged run. Every pass
scans all points, regardless of dataset size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, sequence, transform, xxhash64

from staywise.functions.numbers import uniform_draw
from staywise.ml.arrays import matrix_to_column, squared_distances, column_to_matrix
from staywise.ml.points import Points, FeatureSpace, map_vectors, split_segments
from staywise.schema import SEED

NUM_STARTS = 20
MAX_ITERATIONS = 300

# A restart stops once its relative inertia improvement falls below this; the best one runs until its centres converge.
_CONVERGENCE_TOLERANCE = 1e-4
# Each initial centre after the first is the best of this many sampled candidates.
_NUM_CANDIDATES = 3
# Coordinates and squared distances within this tolerance are treated as equal.
_TIE_TOLERANCE = 1e-9


class FitSpec(NamedTuple):
    """Specification of one k-means fit: ``k`` clusters in a feature space."""

    space: FeatureSpace
    k: int


@dataclass(frozen=True)
class Clustering:
    """The result of a fit. Clusters are numbered in descending order of size."""

    space: FeatureSpace
    centres: np.ndarray
    sizes: np.ndarray
    inertia: float


def fit_clusterings(
    points: Points,
    specs: Iterable[FitSpec],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> dict[FitSpec, Clustering]:
    """Fit each spec and return its lowest-inertia restart, omitting specs with fewer than ``k`` distinct points.

    Each result is independent of the other specs in the batch.
    """
    return refine_centres(
        points, _init_centres(points, list(specs), num_starts, seed), seed
    )


def refine_centres(
    points: Points, centres: Mapping[FitSpec, np.ndarray], seed: int = SEED
) -> dict[FitSpec, Clustering]:
    """Run Lloyd's algorithm on (restart, cluster, dimension) centres, reseeding empty clusters at distant points."""
    states = [
        _FitState(spec.space, initial_centres)
        for spec, initial_centres in centres.items()
    ]
    for iteration in range(MAX_ITERATIONS):
        if not (active_states := [state for state in states if len(state.moving)]):
            break
        for state, sums in zip(
            active_states,
            _cluster_sums(points, [state.open_centres() for state in active_states]),
        ):
            state.step(sums)
        if states_to_reseed := [
            state for state in active_states if not state.sizes.all()
        ]:
            runs = [(state.space, state.centres) for state in states_to_reseed]
            for state, (_, candidates) in zip(
                states_to_reseed,
                _sample_candidates(points, runs, f"refill {iteration}", seed),
            ):
                state.refill(candidates[:, 0])
    return {spec: state.result() for spec, state in zip(centres, states)}


def cluster_labels(clusterings: Sequence[Clustering]) -> Column:
    """Return the cluster nearest to a row's ``features`` in each clustering, or -1 if the ``segment`` differs."""

    def predict_labels(segment: str, vectors: np.ndarray) -> np.ndarray:
        labels = np.full((len(vectors), len(clusterings)), -1)
        project = _make_projector(vectors)
        for index, clustering in enumerate(clusterings):
            if clustering.space.segment == segment:
                labels[:, index] = _nearest_centre_index(
                    squared_distances(clustering.centres, project(clustering.space))
                )
        return labels

    return map_vectors(predict_labels, len(clusterings)).cast("array<int>")


def nearest_cluster(clusterings: Iterable[Clustering]) -> dict[str, Column]:
    """Return the ``cluster_id`` and ``squared_distance`` columns, given one clustering per ``segment``."""
    clustering_by_segment = {
        clustering.space.segment: clustering for clustering in clusterings
    }

    def assign_clusters(segment: str, vectors: np.ndarray) -> np.ndarray:
        clustering = clustering_by_segment[segment]
        coordinates = clustering.space.project(vectors)
        labels = _nearest_centre_index(
            squared_distances(clustering.centres, coordinates)
        )
        return np.column_stack(
            [labels, np.square(coordinates - clustering.centres[labels]).sum(axis=1)]
        )

    assignment = map_vectors(assign_clusters, 2)
    return {"cluster_id": assignment[0].cast("int"), "squared_distance": assignment[1]}


class _FitState:
    """Iteration state for all restarts of one fit."""

    def __init__(self, space: FeatureSpace, centres: np.ndarray) -> None:
        self.space = space
        self.centres = centres.astype(float)
        self.sizes = np.zeros(centres.shape[:2])
        self.inertia = np.full(len(centres), np.inf)
        self.moving = np.arange(len(centres))

    def open_centres(self) -> tuple[FeatureSpace, np.ndarray]:
        return self.space, self.centres[self.moving]

    def step(self, sums: np.ndarray) -> None:
        active, (sizes, costs, coordinate_sums) = self.moving, np.split(
            sums, [1, 2], axis=2
        )
        means = np.where(
            sizes > 0, coordinate_sums / np.maximum(sizes, 1), self.centres[active]
        )
        inertia = costs.sum(axis=(1, 2))
        has_moved = (
            np.abs(means - self.centres[active]).max(axis=(1, 2)) > _TIE_TOLERANCE
        )
        has_improved = inertia < (1 - _CONVERGENCE_TOLERANCE) * self.inertia[active]
        self.centres[active], self.sizes[active], self.inertia[active] = (
            means,
            sizes[..., 0],
            inertia,
        )
        is_best = active == _stable_argmin(self.inertia)
        self.moving = active[
            has_moved & (has_improved | is_best) | ~sizes.all(axis=(1, 2))
        ]

    def refill(self, candidates: np.ndarray) -> None:
        restart_indices = np.flatnonzero(
            ~self.sizes.all(axis=1) & ~np.isnan(candidates).any(axis=1)
        )
        self.centres[restart_indices, self.sizes[restart_indices].argmin(axis=1)] = (
            candidates[restart_indices]
        )

    def result(self) -> Clustering:
        best_index = _stable_argmin(self.inertia)
        order = np.argsort(-self.sizes[best_index], kind="stable")
        sizes = self.sizes[best_index, order].astype(int)
        return Clustering(
            self.space,
            self.centres[best_index, order],
            sizes,
            float(self.inertia[best_index]),
        )


def _cluster_sums(
    points: Points, runs: Sequence[tuple[FeatureSpace, np.ndarray]]
) -> list[np.ndarray]:
    """Sum the weighted row counts, squared distances and coordinates per run, restart and cluster."""

    def compute_partial_sums(
        segment: str, vectors: np.ndarray, weights: np.ndarray, run_indices: range
    ) -> Iterator[tuple]:
        project = _make_projector(vectors)
        for run_index in run_indices:
            space, centres = runs[run_index]
            if space.segment == segment:
                distances = squared_distances(centres, project(space))
                member_weights = _nearest_centre_mask(distances) * weights.astype(float)
                yield run_index, np.dstack(
                    [
                        member_weights.sum(axis=2),
                        np.vecdot(member_weights, distances),
                        member_weights @ project(space),
                    ]
                )

    return points.add_up(
        compute_partial_sums,
        [(*centres.shape[:2], centres.shape[2] + 2) for _, centres in runs],
    )


def _init_centres(
    points: Points, specs: Sequence[FitSpec], num_starts: int, seed: int
) -> dict[FitSpec, np.ndarray]:
    """Seed with greedy k-means++ (Arthur and Vassilvitskii, 2007). Fits in one space share their first centres.

    Each pass picks every restart's best candidate set (its centres so far plus one) and samples the next candidates.
    """
    max_k_by_space = {
        spec.space: spec.k for spec in sorted(specs, key=lambda spec: spec.k)
    }
    candidate_sets = dict.fromkeys(max_k_by_space, np.empty((num_starts, 1, 0, 0)))
    selected = {}
    num_centres = 0
    while candidate_sets:
        runs = list(candidate_sets.items())
        candidate_sets = {}
        for (space, centres), (costs, candidates) in zip(
            runs, _sample_candidates(points, runs, f"centre {num_centres}", seed)
        ):
            best_indices = np.arange(num_starts), _stable_argmin(costs)
            selected[space] = centres[best_indices].reshape(
                num_starts, num_centres, candidates.shape[-1]
            )
            next_candidates = candidates[best_indices][
                :, : _NUM_CANDIDATES if num_centres else 1, None
            ]
            if (
                num_centres < max_k_by_space[space]
                and not np.isnan(next_candidates).any()
            ):
                candidate_sets[space] = np.concatenate(
                    [
                        selected[space][:, None].repeat(next_candidates.shape[1], 1),
                        next_candidates,
                    ],
                    axis=2,
                )
        num_centres += 1
    return {
        spec: selected[spec.space][:, : spec.k]
        for spec in specs
        if selected[spec.space].shape[1] >= spec.k
    }


def _sample_candidates(
    points: Points,
    runs: Sequence[tuple[FeatureSpace, np.ndarray]],
    salt: str,
    seed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per run, each centre set's inertia and points sampled in proportion to their contribution to it.

    Uses weighted reservoir sampling: a point's priority is its contribution divided by an exponential variate hashed
    from its id, and the highest priority is selected. Sampling is therefore a Spark aggregation that does not depend
    on partitioning. Samples are NaN if every point coincides with a centre.
    """
    set_counts = [int(np.prod(centres.shape[:-2])) for _, centres in runs]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, rows, vectors in split_segments(
                batch["segment"], batch["features"]
            ):
                base_priorities = -1 / np.log(
                    column_to_matrix(batch["luck"])[rows].T
                ).reshape(-1, _NUM_CANDIDATES, len(vectors))
                for run_index, (space, centres) in enumerate(runs):
                    if space.segment == segment:
                        partial_candidates = _select_partial_candidates(
                            space.project(vectors),
                            batch["weight"].to_numpy()[rows],
                            centres,
                            base_priorities,
                        )
                        draw_ids = _NUM_CANDIDATES * sum(
                            set_counts[:run_index]
                        ) + np.arange(_NUM_CANDIDATES * set_counts[run_index])
                        yield pa.record_batch({"draw": draw_ids, **partial_candidates})

    draw_numbers = sequence(lit(1), lit(_NUM_CANDIDATES * max(set_counts)))
    uniform_draws = transform(
        draw_numbers,
        lambda draw_number: uniform_draw(xxhash64("point_id", draw_number), salt, seed),
    )
    candidates = (
        points.frame.select(
            "segment", "weight", "features", uniform_draws.alias("luck")
        )
        .mapInArrow(
            sample_partition,
            "draw bigint, cost double, pace double, spot array<double>",
        )
        .groupBy("draw")
        .agg(F.sum("cost").alias("cost"), max_by("spot", "pace").alias("spot"))
        .toArrow()
        .sort_by("draw")
    )
    for run_index, (_, centres) in enumerate(runs):
        run_candidates = candidates.slice(
            _NUM_CANDIDATES * sum(set_counts[:run_index]),
            _NUM_CANDIDATES * set_counts[run_index],
        )
        costs = (
            run_candidates["cost"]
            .to_numpy()
            .reshape(*centres.shape[:-2], _NUM_CANDIDATES, 1)
        )
        yield costs[..., 0, 0], np.where(
            costs > 0,
            column_to_matrix(run_candidates["spot"]).reshape(*costs.shape[:-1], -1),
            np.nan,
        )


def _select_partial_candidates(
    coordinates: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    base_priorities: np.ndarray,
) -> dict:
    """Return a batch's partial inertia, maximum priority and highest-priority point per centre set and draw."""
    min_distances = (
        squared_distances(centres, coordinates).min(axis=-2)
        if centres.size
        else np.ones((len(centres), 1))
    )
    point_costs = (min_distances * (min_distances > _TIE_TOLERANCE) * weights).reshape(
        -1, 1, len(coordinates)
    )
    priorities = (base_priorities[: len(point_costs)] * point_costs).reshape(
        -1, len(coordinates)
    )
    candidates = matrix_to_column(coordinates[priorities.argmax(axis=1)])
    return {
        "cost": point_costs.sum(axis=2).repeat(_NUM_CANDIDATES),
        "pace": priorities.max(axis=1),
        "spot": candidates,
    }


def _stable_argmin(costs: np.ndarray) -> np.ndarray:
    """Return the argmin along the last axis, using a tolerance so that summation order does not affect ties."""
    return np.argmax(
        costs
        <= costs.min(axis=-1, keepdims=True) * (1 + _TIE_TOLERANCE) + _TIE_TOLERANCE,
        axis=-1,
    )


def _make_projector(vectors: np.ndarray) -> Callable[[FeatureSpace], np.ndarray]:
    """Return a function that projects ``vectors`` into a space, cached across consecutive fits in the same space."""
    return lru_cache(maxsize=1)(lambda space: space.project(vectors))


def _nearest_centre_mask(distances: np.ndarray) -> np.ndarray:
    """Return a mask of each point's nearest centre from (centre, point) distances; ties go to the lowest index."""
    is_nearest = distances <= distances.min(axis=-2, keepdims=True) + _TIE_TOLERANCE
    is_assigned = np.zeros_like(is_nearest[..., 0, :])
    for centre_mask in np.moveaxis(is_nearest, -2, 0):
        centre_mask &= ~is_assigned
        is_assigned |= centre_mask
    return is_nearest


def _nearest_centre_index(distances: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return _nearest_centre_mask(distances).argmax(axis=0)
