"""Plan shape (pruning, pushdown, no Python on the hot path) and error bounds of the estimates."""

import os
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import distinct_keyed_rows
from ledgerloom.plans import extracts, feed, reports
from ledgerloom.plans.star import build_star
from tests import rows

#: Reports and the members' columns that the fact load carries along for them.
CARRIED = [
    ("sales_by_category", ["category"]),
    ("sales_by_region_category", ["category"]),
    ("top_recent_customers", ["customer_id"]),
    ("customer_sales", ["customer_name", "city"]),
    ("customer_totals", ["customer_name"]),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    for job in (reports.sales_by_region_category_job, reports.monthly_sales_summary_job, feed.explore_source_job,
                extracts.profile_report_job, extracts.check_foreign_keys_job):
        plan = _plan(job(spark, src))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    plan = _plan(feed.sales_by_city_job(spark, src))
    assert "ReadSchema: struct<Amount:string,City:string>" in plan
    plan = _plan(extracts.scan_prefix_job(spark, src))
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert "EqualTo(bucket,retail-landing-zone-7f3a)" in pushed and "StringStarts" in pushed


def test_order_lines_are_shuffled_once(spark):
    src, lines = rows.sources(spark), rows.order_lines(spark)
    star = build_star(src)
    unique = distinct_keyed_rows(lines, "order_id").groupBy("order_id").count()
    assert _plan(unique).count("Exchange hashpartitioning") + _plan(unique).count("REPARTITION_BY_COL") == 2  # one exchange, named twice
    got = {(str(r[0]), r[1]): (r[2], float(r[3])) for r in reports.monthly_sales_summary(star.fact, star.dim_customer, lines).collect()}
    assert got == {("2024-03-01", "Norland"): (1, 60.5), ("2024-06-01", "Tirelia"): (1, 120.5),
                   ("2024-08-01", "Tirelia"): (1, 1.5), ("2024-02-01", "Tirelia"): (1, 40.0)}


def _exact_rank_bounds(values, p, tolerance):
    n = len(values)
    lo, hi = p * n - tolerance * n, p * n + tolerance * n
    return {v for i, v in enumerate(values) if lo - 1 <= i <= hi}


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    got = {r["p"]: r for r in extracts.approx_quantiles_job(spark, src).collect()}
    lines = spark.read.parquet(f"{src}/order_lines.parquet")
    vals = sorted(float(r[0]) for r in lines.select((F.col("quantity") * F.col("unit_price")).alias("v"))
                  .where("v IS NOT NULL").collect())
    for p, r in got.items():
        assert r["count"] == len(vals)
        assert float(r["estimate"]) in _exact_rank_bounds(vals, p, 0.01)


def test_approximate_distinct_counts_are_within_five_percent(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    orders = spark.read.parquet(f"{src}/src_orders.parquet")
    exact = {c: orders.select(c).where(F.col(c).isNotNull()).distinct().count() for c in orders.columns}
    for r in extracts.approx_profile_report_job(spark, src).collect():
        assert r["approx_unique"] == pytest.approx(exact[r["column_name"]], rel=0.05)
    monthly = {r["sales_month"]: r for r in feed.approx_monthly_customers_job(spark, src).collect()}
    sales = spark.read.parquet(f"{src}/sales_feed.parquet").withColumn("d", feed.order_date())
    ex = sales.where("d IS NOT NULL AND CustomerId IS NOT NULL").groupBy(F.trunc("d", "month").alias("m")).agg(
        F.count_distinct("CustomerId").alias("n"), F.count(F.lit(1)).alias("lines")).collect()
    assert len(ex) == len(monthly)
    for r in ex:
        assert monthly[r["m"]]["lines"] == r["lines"]
        assert monthly[r["m"]]["approx_customers"] == pytest.approx(r["n"], rel=0.05)


@pytest.mark.parametrize("report, carried", CARRIED)
def test_reports_sum_by_carried_columns_without_joining_members(spark, report, carried):
    src = rows.sources(spark)
    plain, wide = build_star(src, with_sales_key=False), build_star(src, with_sales_key=False, carried=carried)
    stores = [plain.dim_store] if "region" in report else []
    members = plain.dim_product if carried == ["category"] else plain.dim_customer
    make = getattr(reports, report)
    if report == "top_recent_customers":
        make = partial(make, as_of=date(2024, 6, 1))
    expected = make(plain.fact, *stores, members).collect()
    assert expected and make(wide.fact, *stores, None).collect() == expected
