"""Numeric column helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    get,
    lit,
    shiftrightunsigned,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from staywise.functions.text import ColumnOrName, to_column, collection_literal


def flag(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` on a 0-100 scale, or null if ``total`` is 0."""
    return try_divide(to_column(part) * 100.0, total)


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def bin_label(
    value: ColumnOrName, upper_edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the value's bin, preserving nulls. Bins are right-closed and the last is unbounded."""
    if len(labels) != len(upper_edges) + 1:
        raise ValueError("bins need one more label than edges")
    value_col = to_column(value)
    label_expr = when(value_col > upper_edges[-1], labels[-1])
    for edge, label in zip(upper_edges, labels):
        label_expr = label_expr.when(value_col <= edge, label)
    return label_expr


def lookup_value(
    key: ColumnOrName, mapping: Mapping[str, object], data_type: str
) -> Column:
    """Look up ``key`` in a small literal map, returning null for missing keys."""
    return try_element_at(collection_literal(mapping, f"map<string, {data_type}>"), key)


def level_index(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the 1-based index of the value in ``levels``, or 0 if it is null or not found."""
    return coalesce(
        array_position(collection_literal(levels), to_column(value)), lit(0)
    ).cast("int")


def one_hot(index: Column, width: int) -> Column:
    """One-hot encode a :func:`level_index` as an array of length ``width``. Index 0 produces all zeros.

    The result is a slice of a single constant array, so the generated code does not grow with the width.
    """
    zeros = [0.0] * width
    return F.slice(
        collection_literal([*zeros, 1.0, *zeros], "array<double>"),
        width + 2 - index,
        width,
    )


def arg_max_label(
    scores: ColumnOrName, labels: Sequence[str], tolerance: float = 0.0
) -> Column:
    """Return the highest-scoring label. Ties within ``tolerance`` of the maximum resolve to the first label."""
    max_score = array_max(scores)
    if tolerance:
        position = array_position(
            transform(scores, lambda score: score >= max_score - tolerance), True
        )
    else:
        position = array_position(scores, max_score)
    return get(collection_literal(labels), position.cast("int") - 1)


def uniform_draw(key: ColumnOrName, salt: str, seed: int) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the key, salt and seed.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Different salts give independent draws.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / float(1 << 53)
