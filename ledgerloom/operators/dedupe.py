"""Deduplication: whole-row repeats, first or latest row per key, surplus counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_rank"


def top_row_per_key(df: DataFrame, keys: Sequence[str | Column], ordering: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``ordering``.

    ``row_number() == 1`` is planned as a window group limit, so each map task keeps only its
    best row per key before the shuffle instead of moving every version. ``ordering`` must be a
    total order within a key for the result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def distinct_keyed_rows(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Whole rows once, shuffled by ``key`` alone: a grouping by or join on ``key`` after it moves no row again.

    Rows without a key join with nothing and are left out, so they don't pile up in one task.
    """
    keyed = df.where(F.col(key).isNotNull())
    return (keyed.repartition(partitions, key) if partitions else keyed.repartition(key)).distinct()


def surplus_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row: ``surplus`` (rows beyond the first per value) and ``groups`` (values seen twice or more).

    Null keys count as equal to each other, as a grouping does.
    """
    cols = list(keys) if keys else df.columns
    counts = df.groupBy(*cols).count()
    return counts.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("surplus"),
        F.count_if(F.col("count") > 1).cast("bigint").alias("groups"),
    )
