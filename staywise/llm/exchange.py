"""Exchange clustering (Kneser and Ney, 1993): find token classes that maximize a class bigram model's likelihood.

The distributed algorithm follows Uszkoreit and Brants (2008). A materialized table has one row per vocabulary shard,
holding the neighbour counts of each token. In each pass, tasks find the best class for a subset of the tokens against
the same snapshot of the class counts, which are then recomputed. Tasks return only the class assignments (one byte
per token for up to 256 classes) and the class counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staywise.sources.scratch import materialize

# Successor and predecessor counts for the tokens of a shard. Token ``t`` has local index ``t // n_shards`` in shard
# ``t % n_shards``. Both binary columns hold packed counts keyed by ``local_index * vocab_size + neighbour``.
CONTEXTS_SCHEMA = "shard long, after binary, before binary"

_MIN_GAIN = 1e-6
_MIN_SHARDS = 1024
_UNITS_PER_SHARD = 1024
_SHARDS_PER_FILE = 32
_PENDING_BYTES = 1 << 20


def count_partial_contexts(
    left: np.ndarray, right: np.ndarray, vocab_size: int
) -> pa.RecordBatch:
    """Count the bigrams in a block of text and return them as ``CONTEXTS_SCHEMA`` rows."""
    n_shards = _num_shards(vocab_size)
    stride = _UNITS_PER_SHARD * vocab_size
    sides = []
    for tokens, neighbours in ((left, right), (right, left)):
        local_indices, shard_ids = np.divmod(tokens.astype(np.int64), n_shards)
        keys, counts = np.unique(
            shard_ids * stride + local_indices * vocab_size + neighbours,
            return_counts=True,
        )
        boundaries = np.searchsorted(keys, np.arange(1, n_shards) * stride)
        sides.append(
            zip(np.split(keys % stride, boundaries), np.split(counts, boundaries))
        )
    non_empty = (
        (shard, *pair)
        for shard, pair in enumerate(zip(*sides))
        if any(len(keys) for keys, _ in pair)
    )
    return _to_context_batch(
        [
            (shard, _pack_counts(*after), _pack_counts(*before))
            for shard, after, before in non_empty
        ]
    )


def exchange_classes(
    partial_counts: DataFrame, vocab_size: int, n_classes: int, n_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster tokens from ``CONTEXTS_SCHEMA`` rows and return the class assignments and class bigram counts.

    The first tokens, which should be the most frequent, start in singleton classes and the rest in the last class.
    If a pass's moves do not improve the likelihood, they are discarded and later passes move fewer tokens at once.
    """
    merged = (
        partial_counts.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_merge_shard_partials, CONTEXTS_SCHEMA)
    )
    contexts = materialize(merged, "contexts", _SHARDS_PER_FILE)
    classes = np.full(vocab_size, n_classes - 1, np.min_scalar_type(n_classes - 1))
    classes[:n_classes] = np.arange(min(vocab_size, n_classes))
    bigrams = _count_class_bigrams(contexts, classes, n_classes)
    n_subsets = 2
    for pass_index in range(n_passes):
        new_classes = _reassign_classes(
            contexts, classes, bigrams, pass_index % n_subsets, n_subsets
        )
        if np.array_equal(new_classes, classes):
            continue
        new_bigrams = _count_class_bigrams(contexts, new_classes, n_classes)
        if log_likelihood(new_bigrams) > log_likelihood(bigrams):
            classes, bigrams = new_classes, new_bigrams
        else:
            n_subsets *= 2
    return classes, bigrams


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return (
        _xlogx(bigrams).sum()
        - _xlogx(bigrams.sum(axis=0)).sum()
        - _xlogx(bigrams.sum(axis=1)).sum()
    )


def move_gains(
    bigrams: np.ndarray,
    current_classes: np.ndarray | int,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray | int,
) -> np.ndarray:
    """Return the log likelihood gain from moving a token to each class, with all other tokens held fixed.

    Accepts a single token or one row per token. ``after`` and ``before`` count, by class, the other tokens that
    follow and precede the token, and ``self_loops`` counts how often it follows itself.
    """
    shape = after.shape
    bigrams = bigrams.astype(float)
    after = np.atleast_2d(after)
    before = np.atleast_2d(before)
    self_loops = np.reshape(self_loops, (-1, 1))
    is_current = np.reshape(current_classes, (-1, 1)) == np.arange(len(bigrams))

    def xlogx_delta(
        counts: np.ndarray, token_counts: np.ndarray, is_included: np.ndarray
    ) -> np.ndarray:
        other_counts = counts - is_included * token_counts
        return _xlogx(other_counts + token_counts) - _xlogx(other_counts)

    gains = xlogx_delta(np.diagonal(bigrams), after + before + self_loops, is_current)
    for matrix, side, opposite_side in (
        (bigrams.T, after, before),
        (bigrams, before, after),
    ):
        gains -= xlogx_delta(
            matrix.sum(axis=0), side.sum(axis=1, keepdims=True) + self_loops, is_current
        )
        # Most tokens have neighbours in only a few classes, and the counts of the other classes do not change.
        rows, neighbour_classes = np.nonzero(side)
        counts, is_own_class = (
            matrix[neighbour_classes],
            is_current[rows, neighbour_classes],
        )
        counts[is_own_class] -= opposite_side[rows[is_own_class]]
        deltas = xlogx_delta(
            counts, side[rows, neighbour_classes][:, None], is_current[rows]
        )
        deltas[np.arange(len(neighbour_classes)), neighbour_classes] = 0
        group_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        gains[rows[group_starts]] += np.add.reduceat(deltas, group_starts)
    return (gains - gains[is_current][:, None]).reshape(shape)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _num_shards(vocab_size: int) -> int:
    """Return the shard count: a power of two, like the subset count, so a pass reads only its subset's shards."""
    return max(_MIN_SHARDS, 1 << ((vocab_size - 1) // _UNITS_PER_SHARD).bit_length())


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts, delta-encoding the keys and byte-shuffling both to compress well."""
    if not len(keys):
        return b""
    values = np.array([keys, counts], "<i8")
    values[0, 1:] -= keys[:-1]
    widths = [
        (max_value.bit_length() + 7) // 8 for max_value in values.max(axis=1).tolist()
    ]
    byte_planes = [
        row.view(np.uint8).reshape(-1, 8).T[:width].tobytes()
        for row, width in zip(values, widths)
    ]
    return bytes(widths) + zstandard.compress(b"".join(byte_planes), 1)


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    if not packed:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    byte_offsets = [*range(packed[0]), *range(8, 8 + packed[1])]
    byte_planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        len(byte_offsets), -1
    )
    values = np.zeros((byte_planes.shape[1], 16), np.uint8)
    for offset, plane in zip(byte_offsets, byte_planes):
        values[:, offset] = plane
    key_deltas, counts = values.view("<i8").T
    return key_deltas.cumsum(), counts


def _sum_packed(parts: Sequence[bytes]) -> bytes:
    keys, counts = map(np.concatenate, zip(*map(_unpack_counts, parts)))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return _pack_counts(
        keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)
    )


def _to_context_batch(rows: Sequence[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    schema = pa.schema(
        {"shard": pa.int64(), "after": pa.binary(), "before": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _merge_shard_partials(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each shard's consecutive partial rows into one, buffering only its totals and a few pending rows."""
    for shard, partial_rows in groupby(_iter_rows(batches), itemgetter(0)):
        buffer, pending_bytes = [], 0
        for _, *sides in partial_rows:
            if pending_bytes > _PENDING_BYTES:
                buffer = [list(map(_sum_packed, zip(*buffer)))]
                pending_bytes = 0
            buffer.append(sides)
            pending_bytes += sum(map(len, sides))
        yield _to_context_batch([(shard, *map(_sum_packed, zip(*buffer)))])


def _neighbour_class_counts(
    shard: int, packed: bytes, classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one side's neighbour counts by class, and the self-loop count, for each token in a shard."""
    vocab_size, (keys, counts) = len(classes), _unpack_counts(packed)
    n_shards = _num_shards(vocab_size)
    local_indices = keys // vocab_size
    neighbours = keys - local_indices * vocab_size
    shard_size = len(range(shard, vocab_size, n_shards))
    by_class = np.bincount(
        local_indices * n_classes + classes[neighbours], counts, shard_size * n_classes
    )
    is_loop = neighbours == local_indices * n_shards + shard
    return by_class.reshape(shard_size, n_classes), np.bincount(
        local_indices[is_loop], counts[is_loop], shard_size
    )


def _count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    n_shards = _num_shards(len(classes))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros((n_classes, n_classes))
        for shard, after in _iter_rows(batches):
            np.add.at(
                bigrams,
                classes[shard::n_shards],
                _neighbour_class_counts(shard, after, classes, n_classes)[0],
            )
        cells = np.flatnonzero(bigrams)
        yield pa.record_batch(
            {"cell": cells, "count": bigrams.ravel()[cells].astype(np.int64)}
        )

    partial_counts = contexts.select("shard", "after").mapInArrow(
        count_partition, "cell long, count long"
    )
    cells, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
        .columns
    )
    return np.bincount(cells, counts, n_classes**2).reshape(n_classes, n_classes)


def _reassign_classes(
    contexts: DataFrame,
    classes: np.ndarray,
    bigrams: np.ndarray,
    subset: int,
    n_subsets: int,
) -> np.ndarray:
    """Return the assignments after moving each token with ``id % n_subsets == subset`` to its best class."""
    n_classes = len(bigrams)
    n_shards = _num_shards(len(classes))

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, *sides in _iter_rows(batches):
            (after, self_loops), (before, _) = (
                _neighbour_class_counts(shard, side, classes, n_classes)
                for side in sides
            )
            current_classes = classes[shard::n_shards]
            loops_by_class = np.eye(n_classes)[current_classes] * self_loops[:, None]
            gains = move_gains(
                bigrams,
                current_classes,
                after - loops_by_class,
                before - loops_by_class,
                self_loops,
            )
            should_move = (gains.max(axis=1) > _MIN_GAIN) & (
                np.arange(shard, len(classes), n_shards) % n_subsets == subset
            )
            shard_classes = np.where(
                should_move, gains.argmax(axis=1), current_classes
            ).astype(classes.dtype)
            yield pa.record_batch(
                {"shard": [shard], "classes": [shard_classes.tobytes()]}
            )

    modulus = min(n_subsets, n_shards)
    new_classes = classes.copy()
    updates = contexts.filter(col("shard") % modulus == subset % modulus).mapInArrow(
        reassign_partition, "shard long, classes binary"
    )
    for shard, shard_classes in updates.collect():
        new_classes[shard::n_shards] = np.frombuffer(shard_classes, classes.dtype)
    return new_classes
