"""Small row operators: status filter, counts, ordered head and tail, defaults.

"First" and "last" always follow an explicit order: a distributed table has no file order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parse import run_time


def filter_status(df: DataFrame, status: str = "Completed", column: str = "order_status") -> DataFrame:
    """Rows whose status equals ``status`` exactly (statuses are standardized at staging)."""
    return df.where(F.col(column) == status)


def row_count(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row: the total, or filtered, ``COUNT(*)``."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias("row_count"))
    return df.agg(F.count_if(where).alias("row_count"))


def sort_rows(df: DataFrame, keys: Sequence[str | Column], nulls_last: bool = True) -> DataFrame:
    """Sort by several keys; names sort ascending with nulls placed explicitly, Columns as given."""
    cols = [
        (F.col(k).asc_nulls_last() if nulls_last else F.col(k).asc_nulls_first()) if isinstance(k, str) else k
        for k in keys
    ]
    return df.orderBy(*cols)


def head(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a top-k, so each task keeps only n rows."""
    return df.orderBy(*order).limit(n)


def tail(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ascending ``order`` (by column names), returned in that order."""
    top = df.orderBy(*[F.col(c).desc_nulls_first() for c in order]).limit(n)
    return top.orderBy(*[F.col(c).asc_nulls_first() for c in order])


def fill_unknown(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls column by column with a default (for example 'Unknown' or -1)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def stamp_defaults(df: DataFrame, defaults: dict[str, object], run_ts: datetime | None = None,
                   ts_columns: Sequence[str] = ()) -> DataFrame:
    """Add literal columns (flags, zero counts) and run-time stamps, as table defaults would."""
    out = df.withColumns({c: F.lit(v) for c, v in defaults.items()})
    if run_ts is not None:
        out = out.withColumns({c: run_time(run_ts) for c in ts_columns})
    return out
