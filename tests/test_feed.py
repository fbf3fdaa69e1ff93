"""Flat sales file jobs: required columns, contracts, file round trips and sampling."""

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import feed
from ledgerloom.sources.files import read_csv, read_json, write_csv, write_json_lines
from ledgerloom.sources.tables import SCHEMAS

# Made-up lines with quotes, commas, padding, non-ASCII letters, empty text and nulls.
LINES = [
    (1, 10, "2025-01-03", "100.00", "Brimholt", "Card", "Store", 1),
    (1, 10, "2025-01-03", "100.00", "Brimholt", "Card", "Store", 2),
    (2, None, "03/01/2025", " -5.00", "brimholt ", 'say "hi", ok', "Online", 4),
    (3, 11, "", "abc", "Søndermark, Øst", "", None, 5),
    (None, 12, None, None, None, None, "Phone", 6),
    (4, 12, "2025/01/04", "0", "  ", "UPI\nline", "Store", 9),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMAS["sales_feed"])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[-1])


def test_csv_and_json_round_trips_keep_values(spark, lines, scratch):
    write_csv(lines, f"{scratch}/csv")
    assert _rows(read_csv(spark, f"{scratch}/csv", SCHEMAS["sales_feed"])) == _rows(lines)
    write_json_lines(lines, f"{scratch}/json")
    assert _rows(read_json(spark, f"{scratch}/json", SCHEMAS["sales_feed"])) == _rows(lines)


def test_etl_keeps_each_orders_first_line_before_filtering(spark, lines):
    out = {r["line_no"]: r for r in feed.sales_etl(lines).collect()}
    assert set(out) == {1}
    assert float(out[1]["TaxAmount"]) == 18.0


def test_etl_names_every_missing_column(spark, lines):
    with pytest.raises(ValueError, match="CustomerId, Amount"):
        feed.sales_etl(lines.drop("CustomerId", "Amount"))


def test_clean_sales_drops_repeated_lines_only(spark, lines):
    assert [r["line_no"] for r in feed.clean_sales(lines).collect()] == [1]


def test_contract_routes_first_failure(spark, lines):
    got = {r["line_no"]: r["reason"] for r in feed.enforce_contract(lines).collect()}
    assert got == {1: None, 2: "Duplicate OrderId", 4: "Missing CustomerId", 5: "Invalid amount",
                   6: "Missing OrderId", 9: None}
    with pytest.raises(ValueError, match="OrderDate"):
        feed.enforce_contract(lines.drop("OrderDate"))


def test_standardize_names_fails_on_collisions(spark, lines):
    assert feed.standardize_column_names(lines).columns[:3] == ["order_id", "customer_id", "order_date"]
    with pytest.raises(ValueError, match="OrderId, Order Id"):
        feed.standardize_column_names(lines.withColumn("Order Id", F.lit(1)))


def test_sample_is_exact_reproducible_and_partition_independent(spark, data_root):
    src = spark.read.parquet(f"{data_root}/sf0.001/sales_feed.parquet")
    n = src.count()
    a = {r["line_no"] for r in feed.sample_rows(src, 50, seed=7).collect()}
    b = {r["line_no"] for r in feed.sample_rows(src.repartition(7), 50, seed=7).collect()}
    c = {r["line_no"] for r in feed.sample_rows(src, 50, seed=8).collect()}
    assert len(a) == 50 and a == b and a != c
    assert feed.sample_rows(src, n + 10, seed=1).count() == n


def test_invalid_rows_count_each_problem(spark, lines):
    got = sorted((r["line_no"], r["problem"], r["problem_count"]) for r in feed.invalid_sales_rows(lines).collect())
    assert got == [(4, "non_positive_amount", 2), (5, "missing_date", 2), (6, "missing_date", 2),
                   (9, "non_positive_amount", 2)]


def test_jobs_see_the_columns_that_the_file_has(spark, lines, scratch):
    lines.drop("Amount").withColumn("Coupon", F.lit("x")).write.parquet(f"{scratch}/changed/sales_feed.parquet")
    for job in (feed.sales_etl_job, feed.enforce_contract_job):
        with pytest.raises(ValueError, match="Amount"):
            job(spark, f"{scratch}/changed")
    drift = {(r["kind"], r["column_name"]) for r in feed.schema_drift_job(spark, f"{scratch}/changed").collect()}
    assert ("missing", "Amount") in drift
    assert "Coupon" in {name for _, name in drift}


def test_etl_keeps_columns_that_the_file_adds(spark, lines, scratch):
    lines.withColumn("Coupon", F.lit("x")).write.parquet(f"{scratch}/wider/sales_feed.parquet")
    out = feed.sales_etl_job(spark, f"{scratch}/wider", f"{scratch}/etl").collect()
    assert [(r["line_no"], r["Coupon"], str(r["Amount"])) for r in out] == [(1, "x", "100.00")]


def test_colliding_column_names_stop_the_job(spark, lines, scratch):
    lines.withColumn("order_id", F.lit(1)).write.parquet(f"{scratch}/clash/sales_feed.parquet")
    with pytest.raises(ValueError, match="OrderId, order_id"):
        feed.standardize_column_names_job(spark, f"{scratch}/clash")
