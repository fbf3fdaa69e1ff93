"""Costs, cohorts, retries and reports over stored tables, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans.publish import months_before, publish_reports
from ledgerloom.plans.reports import customer_retention, profit_by_region
from ledgerloom.plans.star import Sources
from ledgerloom.plans.warehouse import run_warehouse
from ledgerloom.sources.layers import read_table
from ledgerloom.sources.tables import SCHEMAS
from tests import rows

RUN = dt.datetime(2026, 3, 1, 2)
D = dt.date


def fact(spark, sales):
    """(customer_key, product_key, store_key, date_key, quantity, amount, status) as fact rows."""
    columns = "order_id bigint, customer_key bigint, product_key bigint, store_key bigint, date_key int, quantity int, amount decimal(14,2), order_status string"
    return spark.createDataFrame([(i, *s[:5], Decimal(s[5]), s[6]) for i, s in enumerate(sales)], columns)


def test_profit_uses_the_cost_on_the_day_of_the_sale(spark):
    cost = lambda p, c, day: (p, None if c is None else Decimal(c), day)
    costs = [
        cost(1, 4, D(2024, 2, 1)), cost(1, 6, D(2024, 3, 1)), cost(1, 6, D(2024, 3, 1)), cost(1, 5, D(2024, 3, 1)),
        cost(1, None, D(2024, 5, 1)), cost(1, 9, D(2024, 6, 1)), cost(3, 1, D(2020, 1, 1)),
    ]
    sales = [
        (1, 10, 100, 20240131, 1, 10, "Completed"),   # before the first cost
        (1, 10, 100, 20240229, 2, 10, "Completed"),   # the last day at 4: 10 - 8
        (1, 10, 100, 20240301, 2, 10, "Completed"),   # the first day at 6, the higher of two: 10 - 12
        (1, 10, 100, 20240515, 1, 10, "Completed"),   # the cost is unknown
        (1, 10, 101, 20250101, 1, 10, "Completed"),   # the last cost holds on: 10 - 9
        (1, 11, 102, 20250101, 1, 10, "Completed"),   # no cost at all
    ]
    products = spark.createDataFrame([(10, 1), (11, 2)], "product_key bigint, product_id bigint")
    stores = spark.createDataFrame([(100, "North"), (101, "South"), (102, None)], "store_key bigint, region string")
    got = profit_by_region(fact(spark, sales), stores, products, spark.createDataFrame(costs, SCHEMAS["product_costs"]))
    assert [tuple(r) for r in got.collect()] == [("South", 10, 1, 1, 0), ("North", 40, 0, 4, 2), (None, 10, None, 1, 1)]


def test_cohorts_over_a_month_without_sales(spark):
    sales = [(k, 1, 1, d, 1, 1, s) for k, d, s in [
        (1, 20240105, "Completed"), (1, 20240125, "Completed"), (9, 20240401, "Completed"),   # keys 1 and 9 are one customer
        (2, 20240110, "Completed"), (3, 20240215, "Completed"), (3, 20240402, "Completed"),
        (2, 20240310, "Pending"), (4, 20240310, "Cancelled"), (4, 20240101, None),
    ]]
    customers = spark.createDataFrame([(1, 11), (9, 11), (2, 12), (3, 13), (4, 14)], "customer_key bigint, customer_id bigint")
    got = sorted(map(tuple, customer_retention(fact(spark, sales), customers).collect()))
    january, february = D(2024, 1, 1), D(2024, 2, 1)
    assert got == [
        (january, 0, 2, 2, 0), (january, 1, 2, 0, 1), (january, 3, 2, 1, 1), (february, 0, 1, 1, 0), (february, 2, 1, 1, 0),
    ]
    assert customer_retention(fact(spark, sales).limit(0), customers).count() == 0


def test_reports_come_from_the_stored_tables(spark, scratch):
    run_warehouse(spark, rows.sources(spark), scratch, RUN)
    costs = spark.createDataFrame([(10, Decimal(1), D(2020, 1, 1))], SCHEMAS["product_costs"])
    publish = lambda: sorted(map(tuple, publish_reports(spark, scratch, rows.order_lines(spark), costs, D(2024, 9, 1)).collect()))
    first = publish()
    assert [r[3] for r in first].count(True) == 5 and len(first) == 8 and publish() == first
    recent = months_before(read_table(spark, scratch, "fct_sales"), D(2024, 9, 1), 6)
    assert sorted(r.order_id for r in recent.collect()) == [1000, 1001, 1002]
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert recent.select(F.input_file_name()).distinct().count() == 3


def test_a_report_without_sales_is_reconciled_at_zero(spark, scratch):
    src = rows.sources(spark)
    run_warehouse(spark, Sources(src.orders.limit(0), src.customers, src.products, src.stores), scratch, RUN)
    none = publish_reports(spark, scratch, rows.order_lines(spark), spark.createDataFrame([], SCHEMAS["product_costs"]))
    assert {(r.record_count, r.total_sales) for r in none.collect()} == {(0, 0)}
