"""Joins with members that have a large part of the rows, and sales summed before their members join."""

from pyspark.sql import functions as F

from ledgerloom.operators.lookup import Spread, join_members, spread_of
from ledgerloom.plans import reports
from ledgerloom.plans.star import build_star
from tests import rows


def test_rows_of_a_frequent_member_are_dealt_over_all_partitions(spark):
    uses = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 11 > 0, F.col("id")).alias("member"))
    members = spark.range(0, 20_000, 7).select(F.col("id").alias("member"), (F.col("id") * 2).alias("twice"))
    spread = spread_of(uses, "member", most=5_000)
    assert spread.frequent == {"member": [7]} and spread.partitions >= 8
    want = uses.join(members, "member")
    joined = join_members(uses, members.hint("merge"), "member", Spread(16, spread.frequent))
    assert joined.count() == want.count() and not joined.exceptAll(want.select(joined.columns)).count()
    parts = joined.where("member = 7").groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 4 and max(r["count"] for r in parts) < 5_000
    assert spread_of(uses.limit(0), "member").frequent == {"member": []}


def test_the_fact_looks_each_reference_up_once(spark):
    plan = build_star(rows.sources(spark), with_sales_key=False).fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 3 and "Join LeftOuter" not in plan


def test_reports_take_carried_columns_instead_of_joining_all_sales_again(spark):
    carried = ["customer_id", "country", "price"]
    plain, star = build_star(rows.sources(spark), with_sales_key=False), build_star(rows.sources(spark), with_sales_key=False, carried=carried)
    for report, members in ((reports.monthly_sales_list_price, ("dim_product", "dim_customer")), (reports.sales_as_of, ("dim_customer",))):
        got, want = (report(s.fact, *(getattr(s, m) for m in members)) for s in (star, plain))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    priced = reports.monthly_sales_list_price(star.fact, star.dim_product, star.dim_customer)
    assert priced._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 3


def test_wide_sales_are_not_shuffled_for_stores_and_dates(spark):
    s = build_star(rows.sources(spark))
    plan = reports.sales_detail(s.fact, s.dim_customer, s.dim_product, s.dim_store, s.dim_date)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(store_key" not in plan and "hashpartitioning(date_key" not in plan
