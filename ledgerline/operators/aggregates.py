"""Grouped aggregation helpers.

Spark splits every aggregate here into a map-side partial step and a final
step, so a hot group is reduced in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, group_cols: Sequence[str], agg_exprs: Sequence[Column | str]) -> DataFrame:
    """Any aggregate expressions (Columns or SQL text) per group."""
    exprs = [F.expr(e) if isinstance(e, str) else e for e in agg_exprs]
    return df.groupBy(*group_cols).agg(*exprs)


def count_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows per group as ``record_count``; a null is its own group value."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("record_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column in one pass, one output row per column.

    An empty string and a floating NaN are values, not nulls.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("null_count"))
             for i, c in enumerate(df.columns)]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
