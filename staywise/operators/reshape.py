"""Helpers for unpivoting and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def melt(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], value_type: str = "string"
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``by``, ``column_name`` and ``value``, keeping nulls."""
    value_cols = [
        expr(f"CAST(`{name}` AS {value_type}) AS `{name}`") for name in columns
    ]
    return df.unpivot(list(by), value_cols, "column_name", "value")


def union_with_tag(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending ``tag_col`` with the source name. Missing columns are null."""
    tagged_dfs = [df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
