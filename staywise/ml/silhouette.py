"""Exact Euclidean silhouette scores of weighted points, for many clusterings and feature spaces in one job.

Spark ML's ``ClusteringEvaluator`` uses squared distances, which gives a different score. Euclidean distances
must be computed pairwise, so the distance matrix is split into square tiles of bounded size. A task computes
one tile and emits only each point's total distance to each cluster; pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from staywise.functions.numbers import lookup_value
from staywise.ml.arrays import matrix_to_column, squared_distances, column_to_matrix
from staywise.ml.points import Points, FeatureSpace
from staywise.session import shuffle_partitions

TILE_POINTS = 1_500

# Squared distances up to this value are floating-point error and are treated as 0.
_ROUNDING_TOLERANCE = 1e-13
_TILE_SCHEMA = """
    segment string, block bigint, sums array<double>, sizes array<double>, labels array<int>, weights array<bigint>
"""


class SilhouetteSpec(NamedTuple):
    """A clustering to score in ``space``: element ``labelling`` of ``labels``, with cluster IDs below ``groups``."""

    space: FeatureSpace
    labelling: int
    groups: int


def mean_silhouettes(
    points: Points, specs: Sequence[SilhouetteSpec], tile_points: int = TILE_POINTS
) -> list[float | None]:
    """Return the mean silhouette over all rows for each spec, or ``None`` if fewer than two clusters have rows.

    A row's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the other rows in its
    cluster and ``b`` is the smallest mean distance to another cluster. Rows in singleton clusters score 0.
    """
    unique_specs = list(dict.fromkeys(specs))
    if not unique_specs:
        return []
    end_offsets = np.cumsum([spec.groups for spec in unique_specs])
    spec_columns = [
        np.arange(end - spec.groups, end)
        for spec, end in zip(unique_specs, end_offsets)
    ]

    def get_spec_indices(segment: str) -> list[int]:
        return [
            index
            for index, spec in enumerate(unique_specs)
            if spec.space.segment == segment
        ]

    def sum_tile_distances(key: tuple, tile: pa.Table) -> pa.Table:
        segment, row_block, column_block = (part.as_py() for part in key)
        tile = tile.sort_by("point_id")
        vectors = column_to_matrix(tile["features"])
        labels = column_to_matrix(tile["labels"])
        weights = tile["weight"].to_numpy()
        is_row, is_column = (
            tile["block"].to_numpy() == block for block in (row_block, column_block)
        )
        membership = np.zeros((is_column.sum(), end_offsets[-1]))
        columns_by_space = {}
        for index in get_spec_indices(segment):
            cluster_columns = spec_columns[index][
                labels[is_column, unique_specs[index].labelling]
            ]
            membership[np.arange(len(cluster_columns)), cluster_columns] = weights[
                is_column
            ]
            columns_by_space.setdefault(unique_specs[index].space, []).extend(
                spec_columns[index]
            )
        sums = np.zeros((is_row.sum(), end_offsets[-1]))
        for space, columns in columns_by_space.items():
            sq_distances = squared_distances(
                space.project(vectors[is_row]), space.project(vectors[is_column])
            )
            sums[:, columns] = (
                np.sqrt(sq_distances * (sq_distances > _ROUNDING_TOLERANCE))
                @ membership[:, columns]
            )
        outputs = {
            "sums": sums,
            "sizes": membership.sum(axis=0),
            "labels": labels[is_row],
            "weights": weights[is_row],
        }
        arrays = {
            name: matrix_to_column(values.reshape(1, values.size))
            for name, values in outputs.items()
        }
        return pa.table({"segment": [segment], "block": [row_block], **arrays})

    def score_block(
        key: tuple[pa.Scalar, ...], tiles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sizes = 0.0
        for batch in tiles:
            sums = sums + column_to_matrix(batch["sums"]).sum(axis=0)
            sizes = sizes + column_to_matrix(batch["sizes"]).sum(axis=0)
            labels = column_to_matrix(batch["labels"])[0]
            weights = column_to_matrix(batch["weights"])[0]
        for index in get_spec_indices(key[0].as_py()) if len(weights) else ():
            if np.count_nonzero(sizes[spec_columns[index]]) > 1:
                cluster_ids = labels.reshape(len(weights), -1)[
                    :, unique_specs[index].labelling
                ]
                scores = _silhouettes(
                    sums.reshape(len(weights), -1)[:, spec_columns[index]],
                    sizes[spec_columns[index]],
                    cluster_ids,
                )
                yield pa.record_batch(
                    {
                        "place": [index],
                        "total": [scores @ weights],
                        "rows": [weights.sum()],
                    }
                )

    block_counts = {
        segment: math.ceil(size.points / tile_points)
        for segment, size in points.sizes.items()
    }
    num_blocks = lookup_value("segment", block_counts, "bigint")
    block = col("block")
    other_block = col("other")
    row_tile = struct(block.alias("row_block"), other_block.alias("column_block"))
    column_tile = struct(other_block.alias("row_block"), block.alias("column_block"))
    target_tiles = array_distinct(array(row_tile, column_tile))
    tile_keys = ["segment", "row_block", "column_block"]
    means = dict(
        points.frame.withColumn("block", pmod(xxhash64("point_id"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "segment",
            "point_id",
            "weight",
            "features",
            "labels",
            "block",
            inline(target_tiles),
        )
        .repartition(shuffle_partitions(points.frame.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(sum_tile_distances, _TILE_SCHEMA)
        .groupBy("segment", "block")
        .applyInArrow(score_block, "place bigint, total double, rows bigint")
        .groupBy("place")
        .agg(F.sum("total") / F.sum("rows"))
        .collect()
    )
    return [means.get(unique_specs.index(spec)) for spec in specs]


def _silhouettes(
    distance_sums: np.ndarray, sizes: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Compute each point's silhouette from its total distance to each cluster and the cluster sizes."""
    is_member = cluster_ids[:, None] == np.arange(len(sizes))
    intra_dist = distance_sums[is_member] / np.maximum(sizes[cluster_ids] - 1, 1)
    inter_dist = np.where(
        is_member | (sizes == 0), np.inf, distance_sums / np.maximum(sizes, 1)
    ).min(axis=1)
    return (
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300)
        * (sizes[cluster_ids] > 1)
    )
