"""Banded bit-parallel Levenshtein distance (Myers, 1999; Hyyrö, 2003) as a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    encode,
    getbit,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    zip_with,
)

from staywise.llm.frames import let, index_range

# The band of 2 * limit + 1 diagonals, plus its carry bit, must fit in a signed 64-bit integer.
MAX_LIMIT = 30

_CHARACTER_BYTES = 4


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) so that it can be sliced without a scan."""
    return encode(make_valid_utf8(text), "UTF-32")


def fixed_width_length(encoded: Column) -> Column:
    """Return the number of characters in a text encoded by :func:`to_fixed_width`."""
    return (length(encoded) / _CHARACTER_BYTES).cast("int")


def fixed_width_substring(
    encoded: Column, start: Column | int, count: Column | int
) -> Column:
    """Return up to ``count`` characters of a text encoded by :func:`to_fixed_width`, from the zero-based ``start``."""
    return substring(encoded, start * _CHARACTER_BYTES + 1, count * _CHARACTER_BYTES)


def bounded_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute the edit distance of two non-null texts in code points, exact up to ``limit``.

    Larger distances yield an unspecified value above ``limit``. The common prefix and suffix are found by binary
    search and stripped, so only the remainder is scanned.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the edit distance limit must be between 0 and {MAX_LIMIT}")

    def strip_suffix(a: Column, b: Column) -> Column:
        m = fixed_width_length(a)
        n = fixed_width_length(b)
        suffix_length = _binary_search_max(
            least(m, n),
            lambda count: fixed_width_substring(a, m - count, count)
            == fixed_width_substring(b, n - count, count),
        )
        return let(
            suffix_length,
            lambda count: _let_both(
                fixed_width_substring(a, 0, m - count),
                fixed_width_substring(b, 0, n - count),
                strip_prefix,
            ),
        )

    def strip_prefix(a: Column, b: Column) -> Column:
        m = fixed_width_length(a)
        n = fixed_width_length(b)
        prefix_length = _binary_search_max(
            least(m, n),
            lambda count: fixed_width_substring(a, 0, count)
            == fixed_width_substring(b, 0, count),
        )
        return let(
            prefix_length,
            lambda count: _let_both(
                fixed_width_substring(a, count, m),
                fixed_width_substring(b, count, n),
                compute_distance,
            ),
        )

    def compute_distance(a: Column, b: Column) -> Column:
        return let(
            fixed_width_length(a) - fixed_width_length(b),
            lambda length_diff: _banded_distance(a, b, length_diff, limit),
        )

    return _let_both(to_fixed_width(left), to_fixed_width(right), strip_suffix)


def _banded_distance(a: Column, b: Column, length_diff: Column, limit: int) -> Column:
    """Compute the banded distance by aggregating over the characters of ``b``, with one bit per diagonal.

    ``up`` and ``down`` are the positive and negative vertical delta vectors (VP and VN) along ``a``. The distance is
    tracked on the diagonal that ends in the last cell of the DP matrix. It never decreases along that diagonal, so
    the remaining steps are no-ops once it exceeds the limit.
    """
    band_mask = (1 << 2 * limit + 1) - 1

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(
            vp.cast("long").alias("up"),
            vn.cast("long").alias("down"),
            distance.alias("distance"),
        )

    def bitwise_nor(x: Column, y: Column) -> Column:
        return x.bitwiseOR(y).bitwiseXOR(band_mask)

    def step(state: Column, pos: Column) -> Column:
        vp, vn = state["up"], state["down"]
        match_mask = sum(
            when(
                (pos + shift >= 0)
                & (
                    fixed_width_substring(a, pos + shift, 1)
                    == fixed_width_substring(b, pos, 1)
                ),
                1 << limit + shift,
            ).otherwise(0)
            for shift in range(-limit, limit + 1)
        )

        def compute_diagonal_zeros(eq: Column) -> Column:
            return (
                (eq.bitwiseAND(vp) + vp)
                .bitwiseXOR(vp)
                .bitwiseOR(eq)
                .bitwiseOR(vn)
                .bitwiseAND(band_mask)
            )

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            hn = d0.bitwiseAND(vp)
            d0_shifted = shiftright(d0, 1)
            distance = state["distance"] + 1 - getbit(d0, length_diff + limit)
            return make_state(
                hn.bitwiseOR(bitwise_nor(d0_shifted, hp)),
                d0_shifted.bitwiseAND(hp),
                distance,
            )

        return when(state["distance"] > limit, state).otherwise(
            let(let(match_mask, compute_diagonal_zeros), update_state)
        )

    padding_mask = (1 << limit) - 1
    initial_state = make_state(
        lit(band_mask ^ padding_mask), lit(padding_mask), F.abs(length_diff)
    )
    return aggregate(index_range(fixed_width_length(b)), initial_state, step)[
        "distance"
    ]


def _binary_search_max(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Find the largest count up to ``upper_bound`` satisfying ``predicate``, which must hold for all smaller counts."""

    def try_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(
            (candidate <= upper_bound) & predicate(candidate), candidate
        ).otherwise(acc)

    return aggregate(sequence(length(F.bin(upper_bound)) - 1, lit(0)), lit(0), try_bit)


def _let_both(
    first: Column, second: Column, body: Callable[[Column, Column], Column]
) -> Column:
    return zip_with(array(first), array(second), body)[0]
