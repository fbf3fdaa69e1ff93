"""Exact and approximate quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every value of a group in one buffer. ``exact_quantiles``
instead narrows the search: approximate quantiles just below, at and above each wanted rank cut
the values into ranges, one aggregate counts each range, and only the range that holds the rank is
searched again, until the rank falls on a bound. A round leaves about 4 / accuracy of the values,
so a few rounds do for any number of them. The driver only ever receives bounds and counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_V = "__qv"
_B = "__qb"


def _bucket_of(v: Column, bounds: list) -> Column:
    """Bucket 2i holds values strictly between bounds[i-1] and bounds[i]; 2i+1 holds bounds[i] itself.

    Values above the last bound go to bucket 2 * len(bounds).
    """

    def search(lo: int, hi: int) -> Column:
        # Index of the first bound >= v among bounds[lo:hi], or hi when there is none.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(v <= F.lit(bounds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    idx = search(0, len(bounds))
    at_bound = F.element_at(F.array(*[F.lit(b) for b in bounds]), F.least(idx, F.lit(len(bounds) - 1)) + 1)
    return F.when((idx < len(bounds)) & (v == at_bound), idx * 2 + 1).otherwise(idx * 2)


def _kth_smallest(values: DataFrame, ranks: Sequence[int], size: int, accuracy: int) -> dict[int, object]:
    """Values at 0-based ``ranks`` of the single column ``_V`` (``size`` values, none null)."""
    out: dict[int, object] = {}
    # Each pending search: (filter on the value, rank offset inside it, candidate count, ranks wanted).
    pending = [(F.lit(True), 0, size, sorted(set(ranks)))]
    while pending:
        cond, base, size, wanted = pending.pop()
        subset = values.where(cond)
        near = {(k - base + 0.5) / size + d / accuracy for k in wanted for d in (-2, 0, 2)}
        probs = sorted(min(1.0, max(0.0, p)) for p in near)
        bounds = sorted(set(subset.agg(F.percentile_approx(_V, probs, accuracy)).first()[0]))
        counts = {r[0]: r[1] for r in subset.groupBy(_bucket_of(F.col(_V), bounds).alias(_B)).count().collect()}
        start = base
        for b in range(2 * len(bounds) + 1):
            n = counts.get(b, 0)
            ks = [k for k in wanted if start <= k < start + n]
            if ks and b % 2 == 1:
                # Every value in this bucket equals one bound.
                for k in ks:
                    out[k] = bounds[b // 2]
            elif ks:
                i = b // 2
                lo = F.lit(True) if i == 0 else (F.col(_V) > F.lit(bounds[i - 1]))
                hi = F.lit(True) if i == len(bounds) else (F.col(_V) < F.lit(bounds[i]))
                pending.append((cond & lo & hi, start, n, ks))
            start += n
    return out


def exact_quantiles(
    df: DataFrame, value: Column, probs: Sequence[float], accuracy: int = 10_000
) -> tuple[int, dict[float, float | None]]:
    """(count of non-null values, quantile per p) interpolating linearly at position p * (n - 1)."""
    values = df.select(value.alias(_V)).where(F.col(_V).isNotNull()).persist()
    try:
        n = values.count()
        if n == 0:
            return 0, {p: None for p in probs}
        ranks = set()
        for p in probs:
            pos = p * (n - 1)
            ranks.update({math.floor(pos), min(math.ceil(pos), n - 1)})
        kth = _kth_smallest(values, sorted(ranks), n, accuracy)
        result: dict[float, float | None] = {}
        for p in probs:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), min(math.ceil(pos), n - 1)
            a, b = float(kth[lo]), float(kth[hi])
            result[p] = a + (b - a) * (pos - lo)
        return n, result
    finally:
        values.unpersist()


def approx_quantiles(df: DataFrame, value: Column, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Quantile estimates with rank error about 1/accuracy of n, plus the exact non-null count.

    One aggregate with a bounded-size sketch per partition, merged on one row: the work and
    memory are independent of the number of values.
    """
    agg = df.agg(F.percentile_approx(value, list(probs), accuracy).alias("q"), F.count(value).alias("count"))
    return agg.select(
        F.posexplode(F.col("q")).alias("i", "estimate"), "count"
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "estimate",
        F.col("count").cast("bigint").alias("count"),
    )
