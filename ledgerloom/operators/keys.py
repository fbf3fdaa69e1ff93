"""Dense surrogate keys: 1, 2, 3, ... in a given order, without gaps, computed in parallel.

A global ``row_number()`` would pull every row into one task and ``monotonically_increasing_id``
leaves gaps that depend on partitioning. Instead the rows are range-partitioned and sorted by all
order columns and stored with their place (partition and position). A key is the position plus the
number of rows in the partitions before, so only one count per partition reaches the driver. A
value that many rows share in the leading column spreads over tasks by the columns after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import work_dir

_PLACE = "__place"
#: Order rows that one task sorts or compares at a time: some hundred megabytes of memory.
ROWS_PER_TASK = 250_000
#: ``monotonically_increasing_id`` holds the partition above this many bits and the position below.
_POSITION_BITS = 33


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a shuffle of ``rows``: the session's number, or more where a task would get too many rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def assign_dense_keys(
    df: DataFrame, key_name: str, order: Sequence[str], start: int = 1, partitions: int | None = None,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``key_name`` numbering rows ``start, start+1, ...`` in ``order`` (ascending, nulls first).

    ``order`` must identify rows uniquely, or ``choose`` picks one of those that are equal in it: it gets the rows
    when equal ones are already together, so a window by these columns moves no row again. The sorted rows are written once to the shared
    checkpoint folder: a task that is repeated after a failure reads the same places again.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c).asc_nulls_first() for c in order]
    placed = df.repartitionByRange(partitions, *ordering)
    placed = (choose(placed) if choose else placed).sortWithinPartitions(*ordering)
    placed = placed.withColumn(_PLACE, F.monotonically_increasing_id())
    path = work_dir(spark, "keys")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)

    partition = F.shiftright(_PLACE, _POSITION_BITS).cast("int")
    counts = dict(placed.groupBy(partition).count().collect())
    before, offsets = start, []
    for i in range(max(counts, default=0) + 1):
        offsets.append(before)
        before += counts.get(i, 0)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), partition + 1)
    position = F.col(_PLACE).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return placed.withColumn(key_name, offset + position).drop(_PLACE)


def keep_or_assign_keys(
    rows: DataFrame, existing: DataFrame | None, natural: Sequence[str], key_name: str,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Surrogate keys that never change: rows already in ``existing`` keep their key, new rows
    are numbered above the stored maximum in ``order`` (default: ``natural``).

    ``natural`` identifies a member (or a member version) in both frames.
    """
    order = list(order or natural)
    if existing is None:
        return assign_dense_keys(rows, key_name, order)
    known = existing.select(*natural, key_name)
    start = (existing.agg(F.max(key_name)).collect()[0][0] or 0) + 1
    matched = rows.join(known, list(natural), "left")
    old = matched.where(F.col(key_name).isNotNull())
    new = assign_dense_keys(matched.where(F.col(key_name).isNull()).drop(key_name), key_name, order, start=start)
    return old.unionByName(new)
