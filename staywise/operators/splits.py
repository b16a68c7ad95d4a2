"""Reproducible splits and samples.

Random values are derived from a hash of the row ID and the seed, so results are independent of row order,
partitioning and task retries.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    floor,
    get,
    lit,
    row_number,
    struct,
    when,
)

from staywise.functions.numbers import uniform_draw, lookup_value
from staywise.operators.ranking import top_per_group
from staywise.schema import SEED
from staywise.session import shuffle_partitions

TRAIN, TEST = "train", "test"
TEST_SHARE = Fraction(1, 5)
FOLDS = 5

_MAX_BUCKETS = 65_536


def class_counts(
    frame: DataFrame, label: str, classes: Sequence[str]
) -> dict[str, int]:
    """Count the rows in each of ``classes``, in the given order, returning 0 for absent classes."""
    counts = dict(
        frame.filter(col(label).isin(*classes)).groupBy(label).count().collect()
    )
    return {name: counts.get(name, 0) for name in classes}


def allocate_test_counts(
    counts: Mapping[str, int], test_share: Fraction = TEST_SHARE
) -> dict[str, int]:
    """Allocate test rows to classes using the largest remainder method, breaking ties by class order."""
    total_rows = sum(counts.values())
    test_size = math.ceil(total_rows * test_share)
    quotas = {
        name: divmod(count * test_size, total_rows or 1)
        for name, count in counts.items()
    }
    unallocated = test_size - sum(base_count for base_count, _ in quotas.values())
    rounded_up_classes = sorted(quotas, key=lambda name: -quotas[name][1])[:unallocated]
    return {
        name: base_count + (name in rounded_up_classes)
        for name, (base_count, _) in quotas.items()
    }


class StratifiedSplitter:
    """Randomly split each class into subsets of exact sizes without a full sort or shuffle.

    ``draw`` is uniformly distributed, so equal-width ranges form balanced buckets, up to 65,536 per class.
    One pass counts the rows per bucket. Only buckets containing a split boundary are sorted to find the
    boundary rows, and each row is then assigned to a split by comparing its draw with theirs.
    """

    def __init__(
        self,
        frame: DataFrame,
        row_id: str,
        label: str,
        classes: Sequence[str],
        draw: Column,
    ) -> None:
        self.rows = frame.filter(col(label).isin(*classes))
        self._label = label
        self._order = struct(draw.alias("draw"), col(row_id).alias("id"))
        num_buckets = min(16 * shuffle_partitions(frame.sparkSession), _MAX_BUCKETS)
        self._drawn = self.rows.select(
            label, floor(draw * num_buckets).alias("bucket"), self._order.alias("order")
        )
        bucket_sizes = {name: [0] * num_buckets for name in classes}
        for name, bucket, row_count in (
            self._drawn.groupBy(label, "bucket").count().collect()
        ):
            bucket_sizes[name][bucket] = row_count
        self._starts = {
            name: list(accumulate(sizes, initial=0))
            for name, sizes in bucket_sizes.items()
        }
        self.counts = {name: offsets[-1] for name, offsets in self._starts.items()}

    def cut(self, split_sizes: Mapping[str, Sequence[int]]) -> Column:
        """Return each row's 0-based split index, dividing each class into consecutive splits of the given sizes."""
        bounds = self._rows_at(
            {name: accumulate(sizes) for name, sizes in split_sizes.items()}
        )
        class_bounds = lookup_value(
            self._label,
            bounds,
            f"array<{self._drawn.schema['order'].dataType.simpleString()}>",
        )
        bound_checks = [
            self._order >= get(class_bounds, i)
            for i in range(max(map(len, bounds.values())))
        ]
        return sum((when(check, 1).otherwise(0) for check in bound_checks), lit(0))

    def _rows_at(self, positions: Mapping[str, Iterable[int]]) -> dict[str, list[dict]]:
        """Return the sort key (draw, ID) at each 0-based position within a class, skipping out-of-range positions."""
        locations = {name: [] for name in positions}
        for name, offsets in self._starts.items():
            for position in positions[name]:
                bucket = bisect_right(offsets, position) - 1
                locations[name].append((bucket, position - offsets[bucket] + 1))
        buckets = {
            name: [bucket for bucket, _ in locs] for name, locs in locations.items()
        }
        ranked_df = (
            self._drawn.filter(
                array_contains(
                    lookup_value(self._label, buckets, "array<bigint>"), col("bucket")
                )
            )
            .withColumn(
                "rank",
                row_number().over(
                    Window.partitionBy(self._label, "bucket").orderBy("order")
                ),
            )
            .filter(
                array_contains(
                    lookup_value(self._label, locations, "array<array<bigint>>"),
                    array("bucket", "rank"),
                )
            )
        )
        keys = {
            (name, (bucket, rank)): sort_key.asDict()
            for name, bucket, sort_key, rank in ranked_df.collect()
        }
        return {
            name: [keys[name, loc] for loc in locs if (name, loc) in keys]
            for name, locs in locations.items()
        }


def stratified_holdout(
    frame: DataFrame,
    row_id: str,
    label: str,
    classes: Sequence[str],
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Filter to ``classes`` and add ``split`` and ``class_test_rows``. Each class gets its exact test allocation."""
    splitter = StratifiedSplitter(
        frame, row_id, label, classes, uniform_draw(row_id, "holdout", seed)
    )
    test_counts = allocate_test_counts(splitter.counts, test_share)
    is_test = splitter.cut({name: [count] for name, count in test_counts.items()}) == 0
    return splitter.rows.withColumns(
        {
            "class_test_rows": lookup_value(label, test_counts, "bigint"),
            "split": when(is_test, TEST).otherwise(TRAIN),
        }
    )


def stratified_folds(
    frame: DataFrame,
    row_id: str,
    label: str,
    classes: Sequence[str],
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold`` and ``class_rows``; fold sizes differ by at most one, within each class and overall.

    Fold sizes match a round-robin assignment that continues from one class to the next.
    """
    splitter = StratifiedSplitter(
        frame, row_id, label, classes, uniform_draw(row_id, "folds", seed)
    )
    class_offsets = accumulate(splitter.counts.values(), initial=0)
    fold_sizes = {
        name: [
            len(range((fold - offset) % folds, row_count, folds))
            for fold in range(folds)
        ]
        for (name, row_count), offset in zip(splitter.counts.items(), class_offsets)
    }
    class_rows = lookup_value(label, splitter.counts, "bigint")
    return splitter.rows.withColumns(
        {"class_rows": class_rows, "fold": splitter.cut(fold_sizes)}
    )


def hash_split(
    frame: DataFrame, key: str, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column by hashing ``key``. No shuffle is needed, and assignments are stable as data grows."""
    is_test = uniform_draw(key, "stable holdout", seed) < float(test_share)
    return frame.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def uniform_sample(
    frame: DataFrame,
    row_id: str,
    group_col: str,
    group_counts: Mapping[str, int],
    size: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` rows without replacement from each group in ``group_counts``, keeping smaller groups in full.

    The rows with the lowest random values are selected. Values above the expected cutoff by more than
    ten standard deviations are filtered out during the scan, so only about ``size`` rows per group are shuffled.
    """
    oversample_size = size + 10 * math.sqrt(size) + 100
    thresholds = {
        name: oversample_size / max(row_count, 1)
        for name, row_count in group_counts.items()
    }
    draw = uniform_draw(row_id, "sample", seed)
    candidates = frame.filter(draw < lookup_value(group_col, thresholds, "double"))
    return top_per_group(candidates, [group_col], [draw, row_id], size, "_place").drop(
        "_place"
    )
