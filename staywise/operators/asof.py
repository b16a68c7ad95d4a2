"""Backward as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from staywise.operators.skew import (
    SLICE,
    TASK_ROWS,
    HotKeys,
    compute_range_slices,
    find_hot_keys,
)

_TIME = "_time"
_IS_LEFT = "_is_left"
_ID = "_id"
_MATCH = "_match"
# Right rows sort before left rows on equal timestamps, making the join inclusive. Null timestamps sort first.
_TIMELINE_ORDER = (_TIME, _IS_LEFT, _ID)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Join each left row to the latest right row with the same join key at or before its timestamp.

    Each left row is returned exactly once, followed by the right columns other than ``on``, which are
    null if unmatched. Timestamp ties are broken by the highest ``right_id``. Null join keys and
    timestamps never match.

    Both sides are unioned into one timeline per key and the right rows are forward-filled, which costs
    one shuffle and one sort and generates no candidate pairs. Hot keys with more than about ``task_rows``
    rows are split into range slices that run as separate tasks, even if all their timestamps are equal.
    """
    payload_cols = [name for name in right.columns if name not in on]
    conflicting_cols = sorted(set(payload_cols) & set(left.columns))
    if conflicting_cols:
        raise ValueError(
            f"both sides of the as-of join have columns named {', '.join(conflicting_cols)}"
        )

    can_match = isnotnull(right_time)
    for key in on:
        can_match &= isnotnull(key)
    right_events = right.select(
        *on,
        col(right_time).alias(_TIME),
        lit(False).alias(_IS_LEFT),
        col(right_id).alias(_ID),
        when(can_match, struct(*payload_cols)).alias(_MATCH),
    )
    left_events = left.withColumnsRenamed({left_time: _TIME, left_id: _ID}).withColumn(
        _IS_LEFT, lit(True)
    )

    partition_cols = list(on)
    if hot_keys := find_hot_keys([left, right], on, task_rows):
        left_events, right_events = _split_hot_keys(
            left_events, right_events, on, hot_keys, task_rows
        )
        partition_cols.append(SLICE)
    # Drop unmatchable rows before the shuffle. A filter would be pushed down and evaluate keys and timestamps twice.
    drop_unmatchable = explode(when(isnotnull(_MATCH), array(lit(False))))
    right_events = right_events.withColumn(_IS_LEFT, drop_unmatchable)

    fill_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*_TIMELINE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left_events.unionByName(right_events, allowMissingColumns=True)
        .withColumn(_MATCH, last(_MATCH, ignorenulls=True).over(fill_window))
        .filter(col(_IS_LEFT))
        .withColumnsRenamed({_TIME: left_time, _ID: left_id})
        .select(*left.columns, f"{_MATCH}.*")
    )


def _split_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    task_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SLICE`` column to both sides to split hot keys; it is 0 for all other keys.

    A match may precede its slice, but never the last *sampled* right row. The few right rows from that
    row onwards are therefore replicated into the slice, making it self-contained without another pass.
    """
    slices = compute_range_slices(
        [left, right],
        [*on, *_TIMELINE_ORDER],
        hot_keys.rows,
        task_rows,
        among=hot_keys.condition,
        is_anchor=~col(_IS_LEFT),
    )
    return slices.number(left), slices.overlap(right)
