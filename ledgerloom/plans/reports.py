"""Sales reports over the star schema.

Each report is join -> partial aggregate -> exchange on the group key -> final aggregate ->
sort. Dimensions join on surrogate keys; adaptive execution broadcasts them when small.
Money sums stay decimal end to end.
"""

from __future__ import annotations

import os

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.aggregate import ranked_top
from ledgerloom.operators.dedupe import distinct_keyed_rows
from ledgerloom.operators.rows import filter_status
from ledgerloom.plans import DEFAULT_RUN_TS
from ledgerloom.plans.star import star_from
from ledgerloom.session import work_dir
from ledgerloom.sources.layers import save_table
from ledgerloom.sources.tables import read_source

MONEY = "decimal(24,2)"


def _sum_money(c: Column, name: str, dtype: str = MONEY) -> Column:
    return F.sum(c).cast(dtype).alias(name)


def sales_per(fact: DataFrame, *keys: str) -> DataFrame:
    """``amount``, ``quantity`` and ``orders`` summed for each combination of ``keys``.

    Reports sum before they join members, so a customer or product with a large part of the sales is one row by then.
    """
    return fact.groupBy(*keys).agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("orders"))


def sales_with(fact: DataFrame, members: DataFrame, key: str, *names: str, per: tuple[str, ...] = ()) -> DataFrame:
    """Sales summed with the columns ``names`` of their members, and for each value of ``per``.

    Where the load has carried the columns along, sales are summed by them at once and no member is joined.
    """
    if set(names) <= set(fact.columns):
        return sales_per(fact, *per, *names)
    return sales_per(fact, *per, key).join(members.select(key, *names), key)


def with_attribute(fact: DataFrame, members: DataFrame, key: str, name: str) -> DataFrame:
    """Sales with the column ``name`` of their members, joined unless the load has carried it along."""
    return fact if name in fact.columns else fact.join(members.select(key, name), key)


def sales_by_region_category(fact: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Total sales and quantity per (store region, product category), largest sales first."""
    return (
        sales_with(fact, dim_product, "product_key", "category", per=("store_key",))
        .join(dim_store.select("store_key", "region"), "store_key")
        .groupBy("region", "category")
        .agg(_sum_money(F.col("amount"), "total_sales"), F.sum("quantity").cast("bigint").alias("total_quantity"))
        .orderBy(F.col("total_sales").desc(), F.col("region").asc_nulls_last(), F.col("category").asc_nulls_last())
    )


def customer_sales(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Total sales per (customer name, city) of the customer version each sale is keyed to."""
    return (
        sales_with(fact, dim_customer, "customer_key", "customer_name", "city")
        .groupBy("customer_name", "city")
        .agg(_sum_money(F.col("amount"), "total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("customer_name").asc_nulls_last(), F.col("city").asc_nulls_last())
    )


def sales_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return (
        sales_with(fact, dim_product, "product_key", "category")
        .groupBy("category")
        .agg(_sum_money(F.col("amount"), "total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("category").asc_nulls_last())
    )


def sales_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (
        sales_per(fact, "date_key")
        .join(dim_date.select("date_key", "year", "month"), "date_key")
        .groupBy("year", "month")
        .agg(_sum_money(F.col("amount"), "total_sales"), F.sum("orders").alias("order_count"))
        .orderBy("year", "month")
    )


def month_of_key(dk: Column) -> Column:
    """First day of the month of a yyyymmdd calendar key."""
    return F.make_date((dk / 10000).cast("int"), ((dk / 100).cast("int") % 100), F.lit(1))


def line_values(order_lines: DataFrame) -> DataFrame:
    """``order_id`` and ``line_value``, the value of an order's counted lines; orders without one are left out.

    Exact repeat lines count once; lines without a positive quantity or a unit price add nothing.
    """
    return (
        distinct_keyed_rows(order_lines.where((F.col("quantity") > 0) & F.col("unit_price").isNotNull()), "order_id")
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("line_value"))
    )


def completed_line_sales(fact: DataFrame, dim_customer: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Completed orders with month, customer region (country) and the value of their counted lines.

    ``order_lines`` are the lines or their ``line_values``; orders without a counted line are left out. Lines are shuffled
    once, by order: repeats, sums and the join share that partitioning.
    """
    orders = (
        with_attribute(filter_status(fact), dim_customer, "customer_key", "country")
        .select("order_id", F.col("country").alias("region"), month_of_key(F.col("date_key")).alias("sales_month"))
    )
    lines = order_lines if "line_value" in order_lines.columns else line_values(order_lines)
    return lines.join(orders, "order_id")


def monthly_sales_summary(fact: DataFrame, dim_customer: DataFrame, order_lines: DataFrame) -> DataFrame:
    return (
        completed_line_sales(fact, dim_customer, order_lines)
        .groupBy("sales_month", "region")
        .agg(F.count(F.lit(1)).alias("total_orders"), _sum_money(F.col("line_value"), "total_sales", "decimal(22,2)"))
    )


def monthly_sales_by_region(fact: DataFrame, dim_customer: DataFrame, order_lines: DataFrame) -> DataFrame:
    return (
        completed_line_sales(fact, dim_customer, order_lines)
        .groupBy("sales_month", "region")
        .agg(_sum_money(F.col("line_value"), "total_sales", "decimal(22,2)"))
        .orderBy(F.col("sales_month").asc(), F.col("region").asc_nulls_last())
    )


def monthly_sales_list_price(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Completed sales valued at catalog price; a group whose prices are all null sums to null."""
    priced = with_attribute(filter_status(fact), dim_product, "product_key", "price")
    return (
        with_attribute(priced, dim_customer, "customer_key", "country")
        .groupBy(month_of_key(F.col("date_key")).alias("sales_month"), F.col("country").alias("region"))
        .agg(_sum_money(F.col("quantity") * F.col("price"), "total_sales"))
    )


def customer_totals(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return (
        sales_with(fact, dim_customer, "customer_key", "customer_name")
        .groupBy("customer_name")
        .agg(_sum_money(F.col("amount"), "total_amount"), F.sum("orders").alias("order_count"))
        .orderBy(F.col("total_amount").desc(), F.col("customer_name").asc_nulls_last())
    )


def sales_detail(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame, dim_date: DataFrame,
    current_only: bool = True,
) -> DataFrame:
    """The star view: each sale with customer, product, store and date attributes.

    Stores and dates are few at any number of sales and go to them, so the wide rows are not shuffled for their sake.
    """
    cust = dim_customer.where("is_current") if current_only else dim_customer
    return (
        fact.join(dim_product.select("product_key", "product_id", "product_name", "category", "price"), "product_key")
        .join(cust.select("customer_key", "customer_id", "customer_name", "email", "city", "country"), "customer_key")
        .join(F.broadcast(dim_store.select("store_key", "store_id", "store_name", "region", F.col("city").alias("store_city"))), "store_key")
        .join(F.broadcast(dim_date.select("date_key", "full_date", "year", "month")), "date_key")
        .select(
            "sales_key", "order_id", "order_status", "quantity", "amount", "full_date", "year", "month",
            "customer_id", "customer_name", "email", "city", "country", "product_id", "product_name", "category",
            "price", "store_id", "store_name", "region", "store_city",
        )
    )


def top_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """The store with the highest total sales; ties to the smaller store_id."""
    return (
        fact.join(dim_store.select("store_key", "store_id", "store_name"), "store_key")
        .groupBy("store_id", "store_name")
        .agg(_sum_money(F.col("amount"), "total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("store_id").asc())
        .limit(1)
    )


def top_recent_customers(
    fact: DataFrame, dim_customer: DataFrame, as_of: date = date(2026, 1, 1), months: int = 6, n: int = 5
) -> DataFrame:
    """Customers with the largest loaded sales in the ``months`` before ``as_of``."""
    d = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    recent = fact.where((d >= F.add_months(F.lit(as_of), -months)) & (d < F.lit(as_of)))
    totals = (
        sales_with(recent, dim_customer, "customer_key", "customer_id")
        .groupBy("customer_id")
        .agg(_sum_money(F.col("amount"), "total_sales"))
    )
    return ranked_top(totals, "customer_id", "total_sales", n).select("customer_id", "total_sales", "rank")


def cost_periods(product_costs: DataFrame) -> DataFrame:
    """Each cost of a product with the time it holds: from ``valid_from`` until the day before the next one starts.

    Repeated rows count once; of several costs from one day on, the highest holds. A null cost is an unknown one.
    """
    starts = product_costs.groupBy("product_id", "valid_from").agg(F.max("unit_cost").alias("unit_cost"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return starts.withColumn("valid_until", following)


def profit_by_region(fact: DataFrame, dim_store: DataFrame, dim_product: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Sales and profit per store region: the amount less the purchase cost on the day of the sale.

    Sales without a known cost on that day count in ``total_sales`` and ``sales_count`` only; ``sales_without_cost``
    says how many they are. A region without any known cost has no profit (null).
    """
    costs = cost_periods(product_costs).join(dim_product.select("product_id", "product_key"), "product_id")
    sales = sales_per(fact.join(dim_store.select("store_key", "region"), "store_key"), "region", "product_key", "date_key").select(
        "region", F.col("product_key").alias("sold_key"), "amount", "quantity", "orders",
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("sold_on"),
    )
    holds = (F.col("sold_key") == costs["product_key"]) & (F.col("valid_from") <= F.col("sold_on"))
    holds &= F.col("valid_until").isNull() | (F.col("sold_on") < F.col("valid_until"))
    return (
        sales.join(costs, holds, "left")
        .groupBy("region")
        .agg(
            _sum_money(F.col("amount"), "total_sales"),
            _sum_money(F.when(F.col("unit_cost").isNotNull(), F.col("amount") - F.col("quantity") * F.col("unit_cost")), "total_profit"),
            F.sum("orders").alias("sales_count"),
            F.sum(F.when(F.col("unit_cost").isNull(), F.col("orders")).otherwise(0)).alias("sales_without_cost"),
        )
        .orderBy(F.col("total_profit").desc_nulls_last(), F.col("region").asc_nulls_last())
    )


def customer_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month and how many are lost.

    Only completed sales count. One row per cohort and month from it on in which anyone buys: ``active_customers`` buy
    in that month, ``lost_customers`` neither then nor later. Each customer is reduced to months before months meet.
    """
    bought = (
        with_attribute(filter_status(fact), dim_customer, "customer_key", "customer_id")
        .select("customer_id", month_of_key(F.col("date_key")).alias("month")).distinct()
    )
    own = Window.partitionBy("customer_id")
    bought = bought.select("month", F.min("month").over(own).alias("cohort_month"), F.max("month").over(own).alias("last_month"))
    # At most one row for each cohort, month and last month, whatever the number of customers.
    counts = bought.groupBy("cohort_month", "month", "last_month").agg(F.count(F.lit(1)).alias("n"))
    active = counts.groupBy("cohort_month", "month").agg(F.sum("n").alias("active_customers"))
    ends = counts.where("month = last_month").groupBy("cohort_month", "last_month").agg(F.sum("n").alias("n"))
    months = counts.select("month").distinct()
    return (
        ends.join(months, F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(F.sum("n").alias("cohort_size"), F.coalesce(F.sum(F.when(F.col("last_month") < F.col("month"), F.col("n"))), F.lit(0)).alias("lost_customers"))
        .join(active, ["cohort_month", "month"], "left")
        .select(
            "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
            F.coalesce("active_customers", F.lit(0)).alias("active_customers"), "lost_customers",
        )
    )


def sales_as_of(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each sale with the customer version valid at the start of its order date.

    An equi-join on customer_id narrowed by the validity interval: a customer has few
    versions, so the join emits at most a handful of candidates per sale before the filter.
    """
    sales = with_attribute(fact, dim_customer, "customer_key", "customer_id").select(
        "order_id", "customer_id", F.col("customer_key").alias("current_key"),
        F.to_timestamp_ntz(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")).alias("event_ts"),
    )
    v = dim_customer.select(
        F.col("customer_id").alias("v_customer_id"), F.col("customer_key").alias("as_of_key"), "city",
        "effective_from", "effective_to",
    )
    cond = (
        (sales["customer_id"] == v["v_customer_id"])
        & (v["effective_from"] <= sales["event_ts"])
        & (v["effective_to"].isNull() | (sales["event_ts"] < v["effective_to"]))
    )
    return sales.join(v, cond, "left").select("order_id", "customer_id", "as_of_key", "city", "current_key")


# Jobs of (spark, source_dir).


def sales_by_region_category_job(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    s = star_from(spark, source_dir, run_ts, carried=["category"])
    return sales_by_region_category(s.fact, s.dim_store, s.dim_product)


def customer_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir, carried=["customer_name", "city"])
    return customer_sales(s.fact, s.dim_customer)


def sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir, carried=["category"])
    return sales_by_category(s.fact, s.dim_product)


def sales_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir)
    return sales_by_month(s.fact, s.dim_date)


def monthly_sales_summary_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Compute the summary and save it as the ``monthly_sales_summary`` table; return the saved table."""
    s = star_from(spark, source_dir, carried=["country"])
    summary = monthly_sales_summary(s.fact, s.dim_customer, read_source(spark, source_dir, "order_lines"))
    path = os.path.join(target or work_dir(spark, "reports"), "monthly_sales_summary")
    return save_table(summary, path)


def monthly_sales_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir, carried=["country"])
    return monthly_sales_by_region(s.fact, s.dim_customer, read_source(spark, source_dir, "order_lines"))


def monthly_sales_list_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir, carried=["price", "country"])
    return monthly_sales_list_price(s.fact, s.dim_product, s.dim_customer)


def customer_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir, carried=["customer_name"])
    return customer_totals(s.fact, s.dim_customer)


def sales_detail_job(spark: SparkSession, source_dir: str, view_name: str = "vw_sales_detail") -> DataFrame:
    """The star view, also registered as a temporary view named ``view_name``."""
    s = star_from(spark, source_dir, with_sales_key=True)
    view = sales_detail(s.fact, s.dim_customer, s.dim_product, s.dim_store, s.dim_date)
    view.createOrReplaceTempView(view_name)
    return view


def top_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir)
    return top_store(s.fact, s.dim_store)


def top_recent_customers_job(spark: SparkSession, source_dir: str, as_of: date = date(2026, 1, 1)) -> DataFrame:
    s = star_from(spark, source_dir, carried=["customer_id"])
    return top_recent_customers(s.fact, s.dim_customer, as_of)


def profit_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir)
    return profit_by_region(s.fact, s.dim_store, s.dim_product, read_source(spark, source_dir, "product_costs"))


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir, carried=["customer_id"])
    return customer_retention(s.fact, s.dim_customer)


def sales_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from(spark, source_dir, carried=["customer_id"])
    return sales_as_of(s.fact, s.dim_customer)
