"""Exact quantiles for groups of any size, and box plot statistics derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    percentile_approx,
    size,
    sort_array,
    struct,
    when,
)

from staywise.operators.lookup import LookupTable
from staywise.operators.skew import SLICE, TASK_ROWS, compute_range_slices
from staywise.sources.scratch import materialize_with_metrics

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

_WHISKER_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Histogram:
    """Materialized value counts per group, including nulls, with columns ``by``, ``value`` and ``weight``."""

    table: DataFrame
    by: tuple[str, ...]
    rows: int
    has_nulls: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        value_col: str,
        weight_col: str | None = None,
    ) -> Histogram:
        """Build the histogram in a single scan, pre-aggregating equal values before the shuffle."""
        total = F.sum(weight_col) if weight_col else count("*")
        counts = df.groupBy(*by, col(value_col).cast("double").alias("value")).agg(
            total.alias("weight")
        )
        table, (row_count, non_null_count) = materialize_with_metrics(
            counts, "histogram", count("*"), count("value")
        )
        return cls(table, tuple(by), row_count, non_null_count < row_count)

    def quantiles(
        self, probabilities: Sequence[float], task_rows: int = TASK_ROWS
    ) -> DataFrame:
        """Return the ``by`` columns and a ``quantiles`` array for each group with a non-null value.

        The quantile at ``p`` is the value at position ``p * (n - 1)`` of the sorted values, interpolated
        linearly. Spark's ``percentile`` holds a group's distinct values in one task, so it is used only
        if the whole histogram fits in one task; otherwise positions are computed using range slices.
        """
        by = self.by
        non_null_df = self.table.filter(isnotnull("value"))
        probs_sql = f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})"
        if self.rows <= task_rows:
            quantiles = non_null_df.groupBy(*by).agg(
                expr(f"percentile(value, {probs_sql}, weight) AS quantiles")
            )
            return quantiles.filter(isnotnull("quantiles"))

        slices = compute_range_slices(
            [non_null_df], [*by, "value"], self.rows, task_rows
        )
        # Each value spans positions first..last. Interpolation needs those less than one position from the target.
        position = col("position")
        neighbours = (
            _with_positions(slices.number(non_null_df), by)
            .select("*", expr(f"posexplode({probs_sql}) AS (slot, p)"))
            .withColumn("position", col("p") * (col("total") - 1))
            .filter((position > col("first") - 1) & (position < col("last") + 1))
        )
        interpolated = F.min("value") + (F.max("value") - F.min("value")) * (
            position - floor(position)
        )
        return (
            neighbours.groupBy(*by, "slot", "position")
            .agg(interpolated.alias("quantile"))
            .groupBy(*by)
            .agg(
                sort_array(collect_list(struct("slot", "quantile")))["quantile"].alias(
                    "quantiles"
                )
            )
            .filter(size("quantiles") > 0)
        )

    def named_quantiles(
        self, probabilities: Mapping[str, float], task_rows: int = TASK_ROWS
    ) -> DataFrame:
        """Like :meth:`quantiles`, but return one named column per quantile."""
        quantile_cols = [
            get("quantiles", i).alias(name) for i, name in enumerate(probabilities)
        ]
        return self.quantiles(list(probabilities.values()), task_rows).select(
            *self.by, *quantile_cols
        )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``value_col`` per group, ignoring nulls."""
    return Histogram.of(df, by, value_col).named_quantiles(probabilities, task_rows)


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute ``row_count`` and approximate quantiles per group, in one pass with bounded memory.

    Each estimate is a value whose rank is off by at most ``rank_error`` times the group size.
    """
    percentiles = percentile_approx(
        value_col, list(probabilities.values()), int(1 / rank_error)
    )
    quantile_cols = [
        get(percentiles, i).alias(name) for i, name in enumerate(probabilities)
    ]
    return df.groupBy(*by).agg(count(value_col).alias("row_count"), *quantile_cols)


def box_statistics(
    df: DataFrame, by: Sequence[str], value_col: str, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute ``row_count``, quartiles and whiskers for each group with non-null keys.

    Each whisker ends at the most extreme value within 1.5 IQR of the box, and never ends inside the box.
    """
    histogram = Histogram.of(df.filter(isnotnull(value_col)), by, value_col)
    quartile_lookup = LookupTable.build(
        histogram.named_quantiles(QUARTILES, task_rows), by
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = (q3 - q1) * WHISKER_IQR_MULTIPLIER + _WHISKER_TOLERANCE
    inlier_value = when(
        value.between(q1 - max_whisker_length, q3 + max_whisker_length), value
    )
    return (
        quartile_lookup.join(histogram.table, "inner")
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("weight").alias("row_count"),
            least(F.min(inlier_value), q1).alias("whisker_low"),
            greatest(F.max(inlier_value), q3).alias("whisker_high"),
        )
        .select(*by, "row_count", "whisker_low", *QUARTILES, "whisker_high")
    )


def _with_positions(sliced_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the ``first`` and ``last`` sorted position of each value and its group's ``total`` weight.

    Each range slice starts with an offset row holding the cumulative weight of all preceding slices,
    so a running sum within the slice gives positions within the whole group.
    """
    group_window = Window.partitionBy(*by).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*by, SLICE)
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "weight": F.sum("weight").over(preceding_window),
                "total": F.sum("weight").over(full_window),
            }
        )
    )
    running_window = (
        Window.partitionBy(*by, SLICE)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {
                "last": F.sum("weight").over(running_window) - 1,
                "total": F.max("total").over(running_window),
            }
        )
        .filter(isnotnull("value"))
        .withColumn("first", col("last") - col("weight") + 1)
    )
