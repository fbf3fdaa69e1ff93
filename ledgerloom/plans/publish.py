"""Sales reports built from the stored warehouse tables, saved under their own names and reconciled with the fact."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import DEFAULT_RUN_TS, reports
from ledgerloom.plans.star import read_sources
from ledgerloom.plans.warehouse import run_warehouse
from ledgerloom.session import work_dir
from ledgerloom.sources.layers import read_table
from ledgerloom.sources.snapshots import store
from ledgerloom.sources.tables import read_source

#: Reports over all sales, whose totals must equal the fact's; the others cover a part of the sales.
COMPLETE = ("sales_by_region_category", "customer_sales", "sales_by_category", "sales_by_month", "profit_by_region")


def months_before(fact: DataFrame, as_of: date, months: int) -> DataFrame:
    """The stored fact's partitions from ``months`` before ``as_of`` on; no other folder is read."""
    first = as_of.year * 12 + as_of.month - 1 - months
    return fact.where(F.col("order_month").between(first // 12 * 100 + first % 12 + 1, as_of.year * 100 + as_of.month))


def stored_reports(
    spark: SparkSession, root: str, order_lines: DataFrame, product_costs: DataFrame, as_of: date = date(2026, 1, 1)
) -> dict[str, DataFrame]:
    """Every sales report by name, over the tables that the last load published under ``root``."""
    fact, customers, products, stores, dates = (
        read_table(spark, root, t) for t in ("fct_sales", "dim_customer", "dim_product", "dim_store", "dim_date")
    )
    return {
        "sales_by_region_category": reports.sales_by_region_category(fact, stores, products),
        "customer_sales": reports.customer_sales(fact, customers),
        "sales_by_category": reports.sales_by_category(fact, products),
        "sales_by_month": reports.sales_by_month(fact, dates),
        "profit_by_region": reports.profit_by_region(fact, stores, products, product_costs),
        "monthly_sales_summary": reports.monthly_sales_summary(fact, customers, order_lines),
        "top_store": reports.top_store(fact, stores),
        "top_recent_customers": reports.top_recent_customers(months_before(fact, as_of, 6), customers, as_of),
    }


def publish_reports(
    spark: SparkSession, root: str, order_lines: DataFrame, product_costs: DataFrame, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Save each report as a table and return (report_name, record_count, total_sales, reconciled).

    ``reconciled`` tells whether a report over all sales adds up to the stored fact; it is null for the others.
    """
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(reports.MONEY)
    sold = read_table(spark, root, "fct_sales").agg(money("amount")).first()[0]
    out = []
    for name, report in stored_reports(spark, root, order_lines, product_costs, as_of).items():
        totals = store(report, root, name).agg(F.count(F.lit(1)).alias("record_count"), money("total_sales").alias("total_sales"))
        equal = F.col("total_sales") == F.lit(sold) if name in COMPLETE else F.lit(None).cast("boolean")
        out.append(totals.select(F.lit(name).alias("report_name"), "record_count", "total_sales", equal.alias("reconciled")))
    return reduce(DataFrame.unionByName, out)


def publish_reports_job(spark: SparkSession, source_dir: str, root: str | None = None,
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load the warehouse once, then publish every report from its tables."""
    root = root or work_dir(spark, "warehouse")
    run_warehouse(spark, read_sources(spark, source_dir), root, run_ts)
    return publish_reports(spark, root, *(read_source(spark, source_dir, t) for t in ("order_lines", "product_costs")))
