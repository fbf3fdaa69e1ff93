"""Joins of a large table with the members its rows refer to, where a few members may have a large part of the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keys import ROWS_PER_TASK, partitions_for

_PART = "__part"
#: Values whose uses are followed; no more than this many can have more rows each than a task should get, up to 250 million rows.
_FOLLOWED = 1_000


@dataclass(frozen=True)
class Spread:
    """How rows are dealt over tasks: the partitions they need, and by column the values with too many rows for one task."""

    partitions: int
    frequent: dict[str, list]


def spread_of(rows: DataFrame, *columns: str, most: int = ROWS_PER_TASK) -> Spread:
    """Count ``rows`` and find the frequent values of ``columns`` in one pass, by sketches of a fixed size.

    A value that the sketch overlooks is joined as any other: the result never depends on it.
    """
    uses = [F.expr(f"approx_top_k(`{c}`, {_FOLLOWED}, {10 * _FOLLOWED})").alias(c) for c in columns]
    found = rows.agg(F.count(F.lit(1)).alias("__rows"), *uses).first()
    frequent = {c: [u["item"] for u in found[c] or [] if u["item"] is not None and u["count"] > most] for c in columns}
    return Spread(partitions_for(rows.sparkSession, found["__rows"]), frequent)


def join_members(rows: DataFrame, members: DataFrame, key: str, spread: Spread | None = None) -> DataFrame:
    """Inner join on ``key``. Rows of its frequent values are dealt over all partitions, each of which gets those members."""
    if spread is None:
        return rows.join(members, key)
    frequent = spread.frequent.get(key)
    if not frequent:
        return rows.join(members.repartition(spread.partitions, key), key)
    often, n = F.col(key).isin(frequent), F.lit(spread.partitions)
    dealt = rows.withColumn(_PART, F.when(often, F.pmod(F.xxhash64(*rows.columns), n).cast("int")).otherwise(0))
    every = F.when(often, F.sequence(F.lit(0), n - 1)).otherwise(F.array(F.lit(0)))
    copies = members.withColumn(_PART, F.explode(every)).repartition(spread.partitions, key, _PART)
    return dealt.join(copies, [key, _PART]).drop(_PART)
