"""Sales fact load: one row per valid order, keyed by the current dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import top_row_per_key
from ledgerloom.operators.keys import assign_dense_keys
from ledgerloom.operators.lookup import Spread, join_members
from ledgerloom.plans.dimensions import date_key

FACT_COLUMNS = [
    "sales_key", "order_id", "customer_key", "product_key", "store_key", "date_key", "quantity", "amount",
    "order_status",
]


def choose_order_rows(valid: DataFrame) -> DataFrame:
    """The row that represents each order: latest ``updated_at``, then ``batch_date``, then largest amount.

    Remaining columns break any further tie so the choice never depends on partitioning.
    """
    ordering = [
        F.col("updated_at").desc(), F.col("batch_date").desc(), F.col("amount_parsed").desc_nulls_last(),
        F.col("order_status").desc_nulls_last(), F.col("order_type").desc_nulls_last(),
        F.col("amount").desc_nulls_last(), F.col("quantity").desc_nulls_last(), F.col("order_date").desc_nulls_last(),
    ]
    return top_row_per_key(valid, ["order_id"], ordering)


def with_member_keys(
    orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame, spread: Spread | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Order rows with surrogate keys of the current members in place of natural ids; rows of unknown members drop out.

    ``carried`` names columns of the customers and products that the rows get in the same joins.

    Dimensions are small next to the orders; adaptive execution broadcasts them when their
    measured size allows and falls back to a shuffle join otherwise, dealt by ``spread`` if given.
    """
    customers, products = ([c for c in carried if c in m.columns and c not in orders.columns] for m in (dim_customer, dim_product))
    current = dim_customer.where("is_current").select("customer_id", "customer_key", *customers)
    rows = join_members(orders, current, "customer_id", spread)
    rows = rows if "customer_id" in carried else rows.drop("customer_id")
    rows = join_members(rows, dim_product.select("product_id", "product_key", *products), "product_id", spread)
    # A company has few stores: they go to the orders.
    rows = rows.drop("product_id").join(F.broadcast(dim_store.select("store_id", "store_key")), "store_id")
    return rows.drop("store_id")


def sale_columns(keyed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The columns of a sale. The calendar key is computed from the parsed date itself: the calendar holds every
    parsed order date, so a join would only confirm it.
    """
    return keyed.select(
        "order_id", "customer_key", "product_key", "store_key",
        date_key(F.col("order_date_parsed")).alias("date_key"),
        F.col("quantity_parsed").alias("quantity"),
        F.col("amount_parsed").alias("amount"),
        "order_status", *extra,
    )


#: What the look-up of members and a sale need of an order's chosen row.
CHOSEN_COLUMNS = [
    "order_id", "customer_id", "product_id", "store_id", "order_date_parsed", "quantity_parsed", "amount_parsed", "order_status",
]


def resolve_keys(orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Sales of chosen order rows, keyed by the current members."""
    return sale_columns(with_member_keys(orders, dim_customer, dim_product, dim_store))


def load_fact(
    valid: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    loaded: DataFrame | None = None,
    start_key: int = 1,
    with_sales_key: bool = True,
    spread: Spread | None = None,
    carried: Sequence[str] = (),
    checked: bool = False,
) -> DataFrame:
    """Fact rows for valid orders not already in ``loaded``; new sales keys start at ``start_key``.

    Members are joined before an order's row is chosen, so one shuffle by order serves both the choice and the
    numbering. Reports that never read ``sales_key`` pass ``with_sales_key=False`` and skip numbering; they
    name the customer and product columns they need in ``carried``, which spares them a second join of all sales.

    With ``checked``, all members of the rows are known to exist and the rows lie together by order. Then an order's row is
    chosen first, and only the columns of a sale are shuffled to the members and for the numbering.
    """
    if loaded is not None:
        valid = valid.join(loaded.select("order_id"), "order_id", "left_anti")
    partitions = spread.partitions if spread else None
    if checked:
        chosen = choose_order_rows(valid).select(CHOSEN_COLUMNS)
        sales = sale_columns(with_member_keys(chosen, dim_customer, dim_product, dim_store, spread, carried), tuple(carried))
        keyed = assign_dense_keys(sales, "sales_key", ["order_id"], start=start_key, partitions=partitions) if with_sales_key else sales
        return keyed.select(*FACT_COLUMNS[not with_sales_key :], *carried)
    rows = with_member_keys(valid, dim_customer, dim_product, dim_store, spread, carried)
    if not with_sales_key:
        rows = rows.repartition(partitions, "order_id") if partitions else rows
        return sale_columns(choose_order_rows(rows), tuple(carried)).select(*FACT_COLUMNS[1:], *carried)
    keyed = assign_dense_keys(
        rows, "sales_key", ["order_id"], start=start_key, partitions=partitions, choose=lambda r: sale_columns(choose_order_rows(r), tuple(carried))
    )
    return keyed.select(*FACT_COLUMNS, *carried)
