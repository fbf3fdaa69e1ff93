"""Quarantine: split staged orders into valid and rejected rows, one reason per rejected row.

Rules run in a fixed order and the first failure is the reason. Reference checks join the
orders to the distinct ids of each source, so a customer with several versions never repeats an
order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_amount, parse_date, parse_whole_number
from ledgerloom.functions.parse import run_time
from ledgerloom.operators.keys import partitions_for
from ledgerloom.plans import DEFAULT_RUN_TS
from ledgerloom.plans.staging import stage_orders
from ledgerloom.session import work_dir
from ledgerloom.sources.snapshots import store
from ledgerloom.sources.tables import read_source

REJECTED_COLUMNS = [
    "order_id", "customer_id", "product_id", "store_id", "order_date", "quantity", "amount",
    "order_status", "updated_at", "batch_date",
]

# Rejection reasons in the order the checks run.
REASONS = (
    "Invalid order date",
    "Invalid quantity",
    "Customer not found",
    "Product not found",
    "Store not found",
    "Invalid amount",
)


def _known(df: DataFrame, ids: DataFrame, id_col: str, flag: str, partitions: int | None) -> DataFrame:
    """Add boolean ``flag``: the row's ``id_col`` is non-null and present in ``ids``.

    The lookup is reduced to its distinct ids first (a customer with several versions must not
    repeat an order); adaptive execution broadcasts that id set when its measured size allows
    and shuffles it otherwise, over as many ``partitions`` as the rows need.
    """
    present = ids.select(F.col(id_col).alias(f"__{flag}")).where(F.col(f"__{flag}").isNotNull())
    present = (present.repartition(partitions, f"__{flag}") if partitions else present).distinct()
    joined = df.join(present, F.col(id_col) == F.col(f"__{flag}"), "left")
    return joined.withColumn(flag, F.col(f"__{flag}").isNotNull()).drop(f"__{flag}")


def unknown_ids(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The distinct ids in ``rows`` that ``members`` lack, found and kept in memory.

    In sound data they are few. As their size is known, a join sends them to the rows, which then stay where they are.
    """
    ids = rows.select(key).where(F.col(key).isNotNull()).distinct()
    found = ids.join(members.select(key), key, "left_anti").persist()
    found.count()
    return found


def _not_unknown(df: DataFrame, unknown: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``id_col`` is non-null and not among the ``unknown`` ids."""
    joined = df.join(unknown.select(F.col(id_col).alias(f"__{flag}")), F.col(id_col) == F.col(f"__{flag}"), "left")
    return joined.withColumn(flag, F.col(id_col).isNotNull() & F.col(f"__{flag}").isNull()).drop(f"__{flag}")


def rejection_reason() -> Column:
    """The first failing rule for a row carrying parsed values and the three ``*_known`` flags; null when all pass."""
    qty, amt = F.col("quantity_parsed"), F.col("amount_parsed")
    return (
        F.when(F.col("order_date_parsed").isNull(), REASONS[0])
        .when(qty.isNull() | (qty <= 0), REASONS[1])
        .when(~F.col("customer_known"), REASONS[2])
        .when(~F.col("product_known"), REASONS[3])
        .when(~F.col("store_known"), REASONS[4])
        .when(amt.isNull() | (amt < 0), REASONS[5])
    )


def parsed_orders(staged: DataFrame, dedupe: bool = True, partitions: int | None = None) -> DataFrame:
    """Distinct staged rows with their parsed date, quantity and amount.

    Rows are hash-partitioned by order_id once: the whole-row dedupe groups within those
    partitions and the fact load's per-order choice reuses them, so neither shuffles again.
    There are as many ``partitions`` as the number of rows asks for, so a task's memory does not grow with the table.
    """
    rows = staged.drop("processed_at")
    if dedupe:
        rows = rows.repartition(partitions or partitions_for(staged.sparkSession, staged.count()), "order_id").distinct()
    return rows.withColumns({
        "order_date_parsed": parse_date(F.col("order_date")),
        "quantity_parsed": parse_whole_number(F.col("quantity")),
        "amount_parsed": parse_amount(F.col("amount")),
    })


def classify_orders(
    staged: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, dedupe: bool = True,
    partitions: int | None = None, unknown: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Distinct staged rows with parsed values and ``rejection_reason`` (null for valid rows).

    Streams pass ``dedupe=False`` and remove repeats with watermarked state instead. Loads pass the ``unknown_ids`` of
    customers, products and stores, which spares the rows a shuffle for each look-up.
    """
    if dedupe and partitions is None:
        partitions = partitions_for(staged.sparkSession, staged.count())
    rows = parsed_orders(staged, dedupe, partitions)
    if unknown:
        for name, ids in zip(("customer", "product", "store"), unknown, strict=True):
            rows = _not_unknown(rows, ids, f"{name}_id", f"{name}_known")
    else:
        rows = _known(rows, customers, "customer_id", "customer_known", partitions)
        rows = _known(rows, products, "product_id", "product_known", partitions)
        rows = _known(rows, stores, "store_id", "store_known", None)
    return rows.withColumn("rejection_reason", rejection_reason()).drop(
        "customer_known", "product_known", "store_known"
    )


def well_formed_orders(staged: DataFrame) -> DataFrame:
    """Staged rows whose own values pass every rule, with parsed values; repeats stay and references are not looked up.

    An inner join with the members then leaves the valid rows, without a second look-up of each reference.
    """
    known = {f"{member}_known": F.lit(True) for member in ("customer", "product", "store")}
    return parsed_orders(staged, dedupe=False).withColumns(known).where(rejection_reason().isNull()).drop(*known)


def split_valid_rejected(classified: DataFrame, run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """(valid rows with parsed values, rejected rows with reason and ``rejected_at``)."""
    valid = classified.where(F.col("rejection_reason").isNull()).drop("rejection_reason")
    rejected = classified.where(F.col("rejection_reason").isNotNull()).select(
        *REJECTED_COLUMNS, "rejection_reason", run_time(run_ts).alias("rejected_at")
    )
    return valid, rejected


def quarantine_orders_job(spark: SparkSession, source_dir: str, root: str | None = None,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the rejected rows of the whole order extract to ``rejected_orders`` and return the table as stored."""
    staged = stage_orders(read_source(spark, source_dir, "src_orders"), run_ts)
    classified = classify_orders(
        staged,
        read_source(spark, source_dir, "src_customers"),
        read_source(spark, source_dir, "src_products"),
        read_source(spark, source_dir, "src_stores"),
    )
    return store(split_valid_rejected(classified, run_ts)[1], root or work_dir(spark, "warehouse"), "rejected_orders")
