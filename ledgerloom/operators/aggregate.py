"""Grouped sums, value frequencies and shares, ranked top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_sum(df: DataFrame, keys: Sequence[str], value: Column, name: str, dtype: str = "decimal(24,2)") -> DataFrame:
    """Sum of ``value`` per group of non-null ``keys``; 0 when no value in a group counts."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0)).cast(dtype).alias(name))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(value, count) per distinct non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("value").asc())
    )


def value_share(df: DataFrame, column: str) -> DataFrame:
    """(value, percentage) of non-null rows; the one-row total joins every count (a broadcast of one row)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("value", (F.col("n") * 100.0 / F.col("total")).alias("percentage"))
        .orderBy(F.col("percentage").desc(), F.col("value").asc())
    )


def ranked_top(df: DataFrame, id_col: str, total_col: str, n: int) -> DataFrame:
    """The ``n`` largest totals with rank 1..n, ties to the smaller id.

    ``orderBy().limit(n)`` plans as a top-k (each task keeps n rows), so only n rows per task
    are shuffled; the rank window then runs over at most n rows.
    """
    top = df.orderBy(F.col(total_col).desc(), F.col(id_col).asc()).limit(n)
    w = Window.orderBy(F.col(total_col).desc(), F.col(id_col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
