"""Compare a job's result with its reference SQL result: same columns, same rows as a multiset.

Values are normalised before comparing (decimals and floats rounded, timestamps and dates as
text, lists as tuples) so two engines that agree on meaning agree here.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), places)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def duckdb_result(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with every Parquet table of ``source_dir`` registered as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(source_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(source_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df: DataFrame, sql: str, source_dir: str, places: int = 6) -> list[str]:
    """Differences between ``df`` and the SQL result (empty when they agree)."""
    cols, rows = duckdb_result(sql, source_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    mine = Counter(tuple(_norm(v, places) for v in r) for r in df.collect())
    ref = Counter(tuple(_norm(v, places) for v in r) for r in rows)
    if mine != ref:
        extra, missing = mine - ref, ref - mine
        problems.append(
            f"rows differ: {sum(mine.values())} vs {sum(ref.values())}; only in job {sum(extra.values())} "
            f"e.g. {list(extra)[:3]}; only in SQL {sum(missing.values())} e.g. {list(missing)[:3]}"
        )
    return problems
