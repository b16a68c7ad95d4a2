"""Ranking and top-N selection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank

from staywise.functions.text import ColumnOrName


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so skewed groups are not a bottleneck.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. ``order_by`` must be a total order for a deterministic result."""
    return top_per_group(df, by, order_by, 1, "_place").drop("_place")


def rank_by_rank_sum(
    df: DataFrame,
    by: Sequence[str],
    score_cols: Sequence[str],
    tie_breaker: str,
    decimals: int = 2,
) -> DataFrame:
    """Rank the rows of a summary table by several scores on different scales, highest first.

    Each score is rounded to ``decimals`` places and given a descending dense rank within the group.
    ``rank_score`` is the sum of these ranks. ``rank_no`` is the row number ordered by ``rank_score``,
    then by each score, then by ``tie_breaker``.
    """
    window = Window.partitionBy(*by)
    sort_keys = [F.round(score_col, decimals).desc() for score_col in score_cols]
    ranks = [dense_rank().over(window.orderBy(sort_key)) for sort_key in sort_keys]
    return df.withColumn("rank_score", sum(ranks[1:], ranks[0])).withColumn(
        "rank_no",
        F.row_number().over(window.orderBy("rank_score", *sort_keys, tie_breaker)),
    )
