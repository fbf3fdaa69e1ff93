"""Slowly changing dimensions as set operations: type 1, type 2, type 3 and insert-only.

Each operator takes every staged version of the members and derives the dimension rows
with windows partitioned by the natural key, so the work shuffles once by key and no member's
history has to fit anywhere but in its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import top_row_per_key


def _same(a, b):
    return a.eqNullSafe(b)


def scd2_versions(staged: DataFrame, key: str, attrs: Sequence[str], ts: str) -> DataFrame:
    """Version history with half-open validity ``[effective_from, effective_to)``.

    Exact repeats count once. Versions with equal ``ts`` keep the greatest attribute tuple
    (text by code point, nulls lowest). A version equal to the one before it in every
    attribute (null equals null) is no change and is dropped. Columns: key, attrs,
    effective_from, effective_to (null for the last version), is_current.
    """
    # One shuffle by key serves every window below; exact repeats collapse in the first one.
    rows = staged.select(key, *attrs, ts).repartition(key)
    rows = top_row_per_key(rows, [key, ts], [F.col(a).desc_nulls_last() for a in attrs])
    w = Window.partitionBy(key).orderBy(F.col(ts).asc())
    same_as_prev = F.lit(True)
    for a in attrs:
        same_as_prev = same_as_prev & _same(F.col(a), F.lag(a).over(w))
    first = F.lag(F.col(ts)).over(w).isNull()
    kept = rows.withColumn("__keep", first | ~same_as_prev).where("__keep").drop("__keep")
    return (
        kept.withColumn("effective_to", F.lead(F.col(ts)).over(w))
        .withColumnRenamed(ts, "effective_from")
        .withColumn("is_current", F.col("effective_to").isNull())
        .select(key, *attrs, "effective_from", "effective_to", "is_current")
    )


def scd1_latest(staged: DataFrame, key: str, attrs: Sequence[str], ts: str) -> DataFrame:
    """Type 1: one row per key with the attributes of its latest version, nulls included.

    Ties on ``ts`` go to the greatest attribute tuple, nulls lowest.
    """
    rows = staged.select(key, *attrs, ts)
    ordering = [F.col(ts).desc()] + [F.col(a).desc_nulls_last() for a in attrs]
    return top_row_per_key(rows, [key], ordering).select(key, *attrs)


def first_version(staged: DataFrame, key: str, attrs: Sequence[str], ts: str) -> DataFrame:
    """Insert-only: one row per key with its earliest version; ties to the smallest tuple, nulls lowest."""
    rows = staged.select(key, *attrs, ts)
    ordering = [F.col(ts).asc()] + [F.col(a).asc_nulls_first() for a in attrs]
    return top_row_per_key(rows, [key], ordering).select(key, *attrs)


def scd3_current_previous(versions: DataFrame, key: str, attr: str, ts: str = "effective_from") -> DataFrame:
    """Type 3: the current and previous value of one attribute in two columns.

    ``versions`` is a type 2 history. Only versions that change ``attr`` relative to the one
    before count; the first version sets it. Columns: key, current_<attr>, previous_<attr>,
    <attr>_changed_at.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).asc())
    changes = versions.withColumn(
        "__chg", F.lag(F.col(ts)).over(w).isNull() | ~_same(F.col(attr), F.lag(attr).over(w))
    ).where("__chg")
    changes = changes.withColumn("__prev", F.lag(attr).over(w))
    last = top_row_per_key(changes, [key], [F.col(ts).desc()])
    return last.select(
        key,
        F.col(attr).alias(f"current_{attr}"),
        F.col("__prev").alias(f"previous_{attr}"),
        F.col(ts).alias(f"{attr}_changed_at"),
    )


def detect_changes(batch: DataFrame, current: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Label each batch member 'new', 'changed' or 'unchanged' against the current members.

    Attributes compare null-safely; ``changed_columns`` lists the differing ones in ``attrs``
    order. Comparing column by column (not by hash) cannot mistake moved values for equal ones.
    """
    b = batch.select(key, *[F.col(a).alias(f"b_{a}") for a in attrs])
    c = current.select(F.col(key).alias("__ck"), *[F.col(a).alias(f"c_{a}") for a in attrs])
    j = b.join(c, b[key] == c["__ck"], "left")
    diffs = F.filter(
        F.array(*[F.when(~_same(F.col(f"b_{a}"), F.col(f"c_{a}")), F.lit(a)) for a in attrs]),
        lambda x: x.isNotNull(),
    )
    found = F.col("__ck").isNotNull()
    changed = F.when(found, diffs).otherwise(F.array().cast("array<string>"))
    return j.select(
        key,
        F.when(~found, "new").when(F.size(changed) > 0, "changed").otherwise("unchanged").alias("change"),
        changed.alias("changed_columns"),
    )
