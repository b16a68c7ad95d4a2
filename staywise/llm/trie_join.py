"""An exact Hamming-distance self-join of 64-bit keys, implemented by traversing pairs of nodes in a binary trie.

Keys within distance ``d`` match on at least one of ``d + 1`` blocks. Each block gets its own trie, with keys rotated
so that the block is their prefix, and only pairs in the same subtree below that prefix are visited. Subtrees are
hash-partitioned into tiles of bounded size. An oversized tile is split into chunks, and each pair of chunks becomes
a separate tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from staywise.llm.frames import lookup, index_range

KEY_BITS = 64
TILE_KEYS = 100_000

_PAIRS_AT_ONCE = 1 << 15


def find_spanning_edges(
    keys: DataFrame, max_distance: int, tile_keys: int = TILE_KEYS
) -> DataFrame:
    """Return edges ``a, b`` that form the same connected components as all key pairs within ``max_distance`` bits.

    ``keys`` must be materialized and have a distinct ``key`` column. Each tile finds all of its matching pairs but
    emits at most one edge per key.
    """
    if not 0 <= max_distance < KEY_BITS:
        raise ValueError(f"max_distance must be between 0 and {KEY_BITS - 1}")
    block_bits = KEY_BITS // (max_distance + 1)
    n_buckets = max(1, math.ceil(2 * keys.count() / tile_keys))
    prefixes = [
        shiftrightunsigned(shiftleft("key", block * block_bits), KEY_BITS - block_bits)
        for block in range(max_distance + 1)
    ]
    bucket_ids = array(*(pmod(xxhash64(prefix), lit(n_buckets)) for prefix in prefixes))
    bucketed = keys.select("key", posexplode(bucket_ids).alias("block", "cell"))
    n_chunks = ceil(count("*") / tile_keys).alias("chunks")
    chunk_counts = lookup(
        bucketed.groupBy("block", "cell").agg(n_chunks), "block", "cell"
    )

    chunk = pmod(F.hash("key"), "chunks")
    other_chunk = col("other")
    replicated = chunk_counts.join(bucketed, "inner").withColumn(
        "other", explode(index_range(col("chunks")))
    )
    tiled = replicated.filter((chunk != other_chunk) | (col("chunks") == 1)).select(
        "key",
        "block",
        "cell",
        least(chunk, other_chunk).alias("first"),
        greatest(chunk, other_chunk).alias("second"),
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        values = tile["key"].to_numpy()
        rotation = tile["block"][0].as_py() * block_bits
        unsigned = values.view(np.uint64)
        rotated = (unsigned << rotation) | (unsigned >> (KEY_BITS - rotation))
        order = np.argsort(rotated)
        values, roots = values[order], np.arange(len(values))
        for left, right in find_close_pairs(rotated[order], max_distance, block_bits):
            _union_sets(roots, left, right)
        is_non_root = values != values[roots]
        return pa.table({"a": values[is_non_root], "b": values[roots[is_non_root]]})

    return tiled.groupBy("block", "cell", "first", "second").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def find_close_pairs(
    keys: np.ndarray, max_distance: int, prefix_bits: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all keys that share their first ``prefix_bits`` and are within ``max_distance``.

    ``keys`` must be distinct, unsigned and sorted, so that each trie node is a contiguous range. Each stack row holds
    two nodes, the depth to which they have been compared, and their Hamming distance up to that depth.
    """
    starts = np.unique(keys >> (KEY_BITS - prefix_bits), return_index=True)[1]
    ends = np.append(starts, len(keys))[1:]
    stack = [
        np.column_stack(
            [
                starts,
                ends,
                starts,
                ends,
                np.full_like(starts, prefix_bits),
                np.zeros_like(starts),
            ]
        )
    ]
    while stack:
        pairs = stack.pop()
        if len(pairs) > _PAIRS_AT_ONCE:
            stack.extend(np.array_split(pairs, 2))
            continue
        a_start, a_end, b_start, b_end, depth, distance = pairs.T
        a_depth = _common_prefix_bits(keys[a_start], keys[a_end - 1])
        b_depth = _common_prefix_bits(keys[b_start], keys[b_end - 1])
        branch_depth = np.minimum(a_depth, b_depth)
        diff_bits = (keys[a_start] ^ keys[b_start]) << depth.astype(np.uint64)
        distance += np.bitwise_count(
            diff_bits >> (KEY_BITS - (branch_depth - depth)).astype(np.uint64)
        )
        depth[:] = branch_depth

        within_distance = distance <= max_distance
        is_match = within_distance & (branch_depth == KEY_BITS) & (a_start != b_start)
        yield a_start[is_match], b_start[is_match]
        b_branches_first = b_depth < a_depth
        pairs[b_branches_first] = pairs[b_branches_first][:, [2, 3, 0, 1, 4, 5]]
        if (should_expand := within_distance & (branch_depth < KEY_BITS)).any():
            stack.append(_expand_node_pairs(keys, pairs[should_expand]))


def _expand_node_pairs(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Split the first node of each pair into its children. A node paired with itself gives three pairs, not four."""
    start, _, other_start, _, depth, _ = pairs.T
    suffix_bits = (KEY_BITS - 1 - depth).astype(np.uint64)
    split = np.searchsorted(keys, ((keys[start] >> suffix_bits) | 1) << suffix_bits)
    zero_pairs, one_pairs = pairs.copy(), pairs.copy()
    zero_pairs[:, 1] = one_pairs[:, 0] = split
    is_self_pair = start == other_start
    cross_pairs = zero_pairs[is_self_pair]
    cross_pairs[:, 2] = zero_pairs[is_self_pair, 3] = one_pairs[is_self_pair, 2] = (
        split[is_self_pair]
    )
    return np.concatenate([zero_pairs, one_pairs, cross_pairs])


def _common_prefix_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    suffix_mask = left ^ right
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_mask |= suffix_mask >> shift
    return KEY_BITS - np.bitwise_count(suffix_mask).astype(np.int64)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so that every element points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
