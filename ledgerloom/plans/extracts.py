"""Checks, profiles and joins over the source extracts themselves (before any load)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import capitalize_first, matched_date_format, parse_amount, parse_date, parse_plain_decimal, parse_whole_number, trim_ws
from ledgerloom.functions.parse import MONEY_DECIMAL, run_time, seconds_between
from ledgerloom.operators import profile as P
from ledgerloom.operators import quality as Q
from ledgerloom.operators.dedupe import distinct_keyed_rows, surplus_rows, top_row_per_key
from ledgerloom.operators.quantiles import approx_quantiles
from ledgerloom.operators.scd import detect_changes, scd3_current_previous, scd2_versions
from ledgerloom.plans.dimensions import CUSTOMER_ATTRS
from ledgerloom.plans.staging import stage_customers
from ledgerloom.plans import DEFAULT_RUN_TS
from ledgerloom.sources.tables import SCHEMAS, read_source, table_path

KNOWN_STATUSES = ["Completed", "Pending", "Cancelled", "Returned"]


def _src(spark, source_dir, name):
    return read_source(spark, source_dir, name)


# Declared keys and references between the sources.
PRIMARY_KEYS = {
    "src_orders": ["order_id"],
    "src_customers": ["customer_id"],
    "src_products": ["product_id"],
    "src_stores": ["store_id"],
    "order_lines": ["order_id", "line_number"],
}
REFERENCES = [
    ("src_orders.customer_id", "src_customers"),
    ("src_orders.product_id", "src_products"),
    ("src_orders.store_id", "src_stores"),
    ("order_lines.order_id", "src_orders"),
    ("order_lines.product_id", "src_products"),
]
PARENT_KEY = {"src_customers": "customer_id", "src_products": "product_id", "src_stores": "store_id", "src_orders": "order_id"}


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [Q.key_uniqueness(_src(spark, source_dir, t), k, t) for t, k in PRIMARY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = []
    for child, parent in REFERENCES:
        table, col = child.split(".")
        parts.append(Q.foreign_key_violations(
            _src(spark, source_dir, table), col, _src(spark, source_dir, parent), PARENT_KEY[parent], child, parent
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_rules() -> list[tuple[str, Column]]:
    qty = parse_plain_decimal(F.col("quantity"), "decimal(38,10)")
    amt = parse_plain_decimal(F.col("amount"), "decimal(38,10)")
    status = F.lower(trim_ws(F.col("order_status")))
    return [
        ("quantity_positive", qty > 0),
        ("amount_non_negative", amt >= 0),
        ("status_known", status.isin(*[s.lower() for s in KNOWN_STATUSES])),
    ]


def check_constraints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.constraint_violations(_src(spark, source_dir, "src_orders"), order_rules())


# Declared layout of the customer extract.
CUSTOMER_SPEC = [
    Q.ColumnSpec("customer_id", "whole", mandatory=True),
    Q.ColumnSpec("customer_name", "text", 150, mandatory=True),
    Q.ColumnSpec("email", "text", 255, mandatory=True),
    Q.ColumnSpec("city", "text", 100),
    Q.ColumnSpec("country", "text", 100),
    Q.ColumnSpec("updated_at", "timestamp", mandatory=True),
]


def check_conformance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.conformance(_src(spark, source_dir, "src_customers"), CUSTOMER_SPEC)


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(_src(spark, source_dir, "src_orders")).select("column_name", "null_count", "message")


def classify_negatives(orders: DataFrame) -> DataFrame:
    """Negative amounts: 'refund' when the row is typed a refund, else 'rejected' as 'Invalid amount'."""
    rows = orders.distinct().withColumn("__amt", parse_amount(F.col("amount"))).where(F.col("__amt") < 0)
    refund = F.lower(trim_ws(F.col("order_type"))) == "refund"
    refund = F.coalesce(refund, F.lit(False))
    return rows.select(
        "order_id", "updated_at", F.col("__amt").alias("amount"), "order_type",
        F.when(refund, "refund").otherwise("rejected").alias("decision"),
        F.when(refund, F.lit(None).cast("string")).otherwise(F.lit("Invalid amount")).alias("reason"),
    )


def classify_negatives_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify_negatives(_src(spark, source_dir, "src_orders"))


def table_shape_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape of the order extract as its files declare it."""
    return P.table_shape(spark.read.parquet(table_path(source_dir, "src_orders")))


def column_sizes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.column_sizes(_src(spark, source_dir, "src_orders"))


def date_range(orders: DataFrame) -> DataFrame:
    d = parse_date(F.col("order_date"))
    return orders.agg(
        F.min(d).alias("min_order_date"), F.max(d).alias("max_order_date"),
        F.count_if(d.isNull()).cast("bigint").alias("unparsed_dates"),
        F.min("batch_date").alias("min_batch_date"), F.max("batch_date").alias("max_batch_date"),
    )


def date_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_range(_src(spark, source_dir, "src_orders"))


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    whole = surplus_rows(df).select(F.lit("whole_row").alias("basis"), "surplus", "groups")
    by_key = surplus_rows(df, [key]).select(F.lit(key).alias("basis"), "surplus", "groups")
    return whole.unionByName(by_key)


def duplicate_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_counts(_src(spark, source_dir, "src_orders"), "order_id")


def duplicate_keys(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Keys on more than one row with occurrences, distinct versions and the first and last ``ts``.

    Rows are first collapsed to distinct versions with their multiplicity (a partial
    aggregate), then summarised per key, so a key's rows never have to meet in one list.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("__n").cast("bigint").alias("occurrences"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
            F.min(ts).alias(f"first_{ts}"), F.max(ts).alias(f"last_{ts}"),
        )
        .where(F.col("occurrences") > 1)
    )


def duplicate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(_src(spark, source_dir, "src_orders"), "order_id", "updated_at")


def profile_report(customers: DataFrame) -> DataFrame:
    prof = P.profile_columns(customers, sample_order=["updated_at", "customer_id"])
    return prof.select(
        "column_name", "data_type", "null_count",
        P.null_percentage(F.col("null_count"), F.col("row_count")).alias("null_percentage"),
        "unique_count", "sample_value",
    )


def profile_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_report(_src(spark, source_dir, "src_customers"))


def approx_profile_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prof = P.profile_columns(_src(spark, source_dir, "src_orders"), approximate=True, rsd=0.01)
    return prof.select(
        "column_name", "data_type", "null_count",
        P.null_percentage(F.col("null_count"), F.col("row_count"), exact_decimal=False).alias("null_percentage"),
        F.col("unique_count").alias("approx_unique"),
    )


def profile_all_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = []
    for t in ["src_orders", "src_customers", "src_products", "src_stores"]:
        prof = P.profile_columns(_src(spark, source_dir, t))
        parts.append(prof.select(
            F.lit(t).alias("table_name"), "column_name", "data_type", "row_count", "null_count",
            P.null_percentage(F.col("null_count"), F.col("row_count")).alias("null_percentage"), "unique_count",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_skew_job(spark: SparkSession, source_dir: str, threshold: float = 0.8) -> DataFrame:
    return P.key_skew(_src(spark, source_dir, "src_orders"), ["customer_id", "product_id", "store_id"], threshold)


def uncastable_values(orders: DataFrame) -> DataFrame:
    """(order_id, updated_at, column_name, raw_value) for quantity or amount values that are null or do not convert."""
    qty_bad = parse_whole_number(F.col("quantity"), signed=True).isNull()
    amt_ok = trim_ws(F.col("amount")).rlike(MONEY_DECIMAL) & parse_amount(F.col("amount")).isNotNull()
    amt_bad = ~F.coalesce(amt_ok, F.lit(False))
    probs = F.filter(F.array(
        F.when(qty_bad, F.struct(F.lit("quantity").alias("column_name"), F.col("quantity").alias("raw_value"))),
        F.when(amt_bad, F.struct(F.lit("amount").alias("column_name"), F.col("amount").alias("raw_value"))),
    ), lambda x: x.isNotNull())
    return orders.select("order_id", "updated_at", F.inline(probs))


def uncastable_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return uncastable_values(_src(spark, source_dir, "src_orders"))


def parse_mixed_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    o = _src(spark, source_dir, "src_orders")
    return o.select(
        "order_id", "updated_at", "order_date",
        parse_date(F.col("order_date")).alias("parsed_date"), matched_date_format(F.col("order_date")).alias("matched_format"),
    )


def approx_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _src(spark, source_dir, "order_lines")
    value = F.col("quantity") * F.col("unit_price")
    return approx_quantiles(lines, value, [0.25, 0.5, 0.75, 0.95]).select(
        "p", F.col("estimate").cast("decimal(21,2)").alias("estimate"), "count"
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values on at least ``min_share`` of the non-null rows, with their row counts.

    Counting is a partial aggregate: each task combines its own rows per value before the
    shuffle, so even a value on a third of all rows arrives as one row per task.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("__n"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("approx_rows") >= F.col("__n") * min_share).select(
        column, "approx_rows"
    )


def approx_top_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitters(_src(spark, source_dir, "src_orders"), "customer_id")


def land_raw(df: DataFrame, run_ts) -> DataFrame:
    """Every column as text (timestamps yyyy-MM-dd HH:mm:ss, dates yyyy-MM-dd) plus ``load_date``."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString().startswith("timestamp"):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols, run_time(run_ts).alias("load_date"))


def land_raw_orders_job(spark: SparkSession, source_dir: str, target: str | None = None,
                        run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Append the order extract, all text, to the landing table; return the rows this load appended."""
    from ledgerloom.session import work_dir
    from ledgerloom.sources.layers import save_table

    path = os.path.join(target or work_dir(spark, "landing"), "src_orders_raw")
    landed = save_table(land_raw(_src(spark, source_dir, "src_orders"), run_ts), path, mode="append")
    return landed.where(F.col("load_date") == run_time(run_ts))


# Lesson joins over the raw extracts.


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each order's latest row: greatest updated_at, then batch_date, then largest amount text."""
    ordering = [F.col("updated_at").desc(), F.col("batch_date").desc(), F.col("amount").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in orders.columns if c not in ("order_id", "updated_at", "batch_date", "amount")
    ]
    return top_row_per_key(orders, ["order_id"], ordering)


def latest_customers(customers: DataFrame) -> DataFrame:
    """Each customer's latest version (ties to the greatest name, email, city), name trimmed."""
    ordering = [F.col("updated_at").desc()] + [F.col(c).desc_nulls_last() for c in ["customer_name", "email", "city", "country"]]
    return top_row_per_key(customers, ["customer_id"], ordering).withColumn(
        "customer_name", trim_ws(F.col("customer_name"))
    )


def latest_products(products: DataFrame) -> DataFrame:
    ordering = [F.col("updated_at").desc()] + [F.col(c).desc_nulls_last() for c in ["product_name", "category", "brand", "price", "is_active"]]
    return top_row_per_key(products, ["product_id"], ordering).withColumn("product_name", trim_ws(F.col("product_name")))


def order_totals(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_id", "line_number", "product_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)").alias("order_total"),
    )


def order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_totals(_src(spark, source_dir, "order_lines"))


def customer_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    o = latest_orders(_src(spark, source_dir, "src_orders"))
    c = latest_customers(_src(spark, source_dir, "src_customers"))
    return o.join(c.select("customer_id", "customer_name", "city"), "customer_id").select(
        "order_id", "customer_id", "customer_name", "city", "order_status"
    )


def order_details_job(spark: SparkSession, source_dir: str) -> DataFrame:
    o = latest_orders(_src(spark, source_dir, "src_orders")).where(
        F.lower(trim_ws(F.col("order_status"))) == "completed"
    ).select("order_id", "customer_id")
    lines = distinct_keyed_rows(_src(spark, source_dir, "order_lines"), "order_id")
    c = latest_customers(_src(spark, source_dir, "src_customers")).select("customer_id", "customer_name")
    p = latest_products(_src(spark, source_dir, "src_products")).select("product_id", "product_name")
    return (
        lines.join(o, "order_id").join(c, "customer_id").join(p, "product_id")
        .select(
            "order_id", "line_number", "customer_name", "product_name", "quantity", "unit_price",
            (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)").alias("line_value"),
        )
    )


def join_count_trace(steps: list[tuple[str, DataFrame]]) -> DataFrame:
    """(step_no, step, row_count) for each named intermediate result; counts are computed lazily per step."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"), "row_count") for i, (name, df) in enumerate(steps)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_count_trace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts through base -> Completed -> join customers -> join products.

    The joins multiply rows by the number of versions per id; the counts per step are
    computed from per-key counts (orders per customer times versions per customer), which
    gives the exact joined size without materialising the fan-out.
    """
    o = _src(spark, source_dir, "src_orders")
    done = o.where(F.lower(trim_ws(F.col("order_status"))) == "completed")
    cust_versions = _src(spark, source_dir, "src_customers").groupBy("customer_id").agg(F.count(F.lit(1)).alias("cv"))
    prod_versions = _src(spark, source_dir, "src_products").groupBy("product_id").agg(F.count(F.lit(1)).alias("pv"))
    per_pair = done.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    j1 = per_pair.join(cust_versions, "customer_id")
    j2 = j1.join(prod_versions, "product_id")
    base = o.agg(F.count(F.lit(1)).alias("c"))
    c2 = done.agg(F.count(F.lit(1)).alias("c"))
    c3 = j1.agg(F.coalesce(F.sum(F.col("n") * F.col("cv")), F.lit(0)).alias("c"))
    c4 = j2.agg(F.coalesce(F.sum(F.col("n") * F.col("cv") * F.col("pv")), F.lit(0)).alias("c"))
    parts = [(1, "base", base), (2, "completed", c2), (3, "join_customers", c3), (4, "join_products", c4)]
    out = None
    for i, name, df in parts:
        row = df.select(F.lit(i).alias("step_no"), F.lit(name).alias("step"), F.col("c").cast("bigint").alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


def join_fanout(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys whose one-to-many match would inflate joined totals: counts per key on each side, then joined."""
    lc = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("left_rows"))
    rc = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("right_rows"))
    j = lc.join(rc, key).where(F.col("right_rows") > 1)
    return j.select(
        key, "left_rows", "right_rows", (F.col("left_rows") * F.col("right_rows")).alias("joined_rows"),
        (F.col("left_rows") * F.col("right_rows") - F.col("left_rows")).alias("extra_rows"),
    )


def join_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_fanout(_src(spark, source_dir, "src_orders"), _src(spark, source_dir, "src_customers"), "customer_id")


def unknown_customer_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders keep their row when the customer is missing: key -1 and name 'Unknown'."""
    o = latest_orders(_src(spark, source_dir, "src_orders"))
    c = latest_customers(_src(spark, source_dir, "src_customers")).select(
        F.col("customer_id").alias("__cid"), "customer_name"
    )
    j = o.join(c, o["customer_id"] == c["__cid"], "left")
    status = trim_ws(F.col("order_status"))
    return j.select(
        "order_id",
        F.coalesce(F.col("__cid"), F.lit(-1).cast("bigint")).alias("customer_key"),
        F.coalesce(F.col("customer_name"), F.lit("Unknown")).alias("customer_name"),
        F.when(status.isNull() | (status == ""), F.lit("Unknown")).otherwise(status).alias("order_status"),
    )


def detect_changes_job(spark: SparkSession, source_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """New batch = latest version per customer from ``cutoff`` on; warehouse = history before it."""
    staged = stage_customers(_src(spark, source_dir, "src_customers"), DEFAULT_RUN_TS)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    current = scd2_versions(staged.where(F.col("updated_at") < cut), "customer_id", CUSTOMER_ATTRS, "updated_at").where(
        "is_current"
    )
    batch_rows = staged.where(F.col("updated_at") >= cut).select("customer_id", *CUSTOMER_ATTRS, "updated_at").distinct()
    ordering = [F.col("updated_at").desc()] + [F.col(a).desc_nulls_last() for a in CUSTOMER_ATTRS]
    batch = top_row_per_key(batch_rows, ["customer_id"], ordering)
    return detect_changes(batch, current, "customer_id", CUSTOMER_ATTRS)


def customer_scd3_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = stage_customers(_src(spark, source_dir, "src_customers"), DEFAULT_RUN_TS)
    versions = scd2_versions(staged, "customer_id", CUSTOMER_ATTRS, "updated_at")
    return scd3_current_previous(versions, "customer_id", "city").select(
        "customer_id", "current_city", "previous_city", "city_changed_at"
    )


def order_status_changes(orders: DataFrame) -> DataFrame:
    """Every change of an order's standardized status between consecutive versions.

    Versions are the distinct (updated_at, status) pairs of an order in updated_at order (ties by
    status); one row per change with the old and new status, when it changed and the days since
    the previous version. A window partitioned by order_id keeps each order's versions together.
    """
    staged = orders.select("order_id", "updated_at", capitalize_first(F.col("order_status")).alias("status")).distinct()
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc(), F.col("status").asc_nulls_first())
    seq = staged.withColumns({"from_status": F.lag("status").over(w), "from_time": F.lag("updated_at").over(w),
                              "n": F.row_number().over(w)})
    changed = seq.where((F.col("n") > 1) & ~F.col("status").eqNullSafe(F.col("from_status")))
    days = seconds_between(F.col("from_time"), F.col("updated_at")) / 86400.0
    return changed.select(
        "order_id", "from_status", F.col("status").alias("to_status"), F.col("updated_at").alias("changed_at"),
        days.alias("days_since_previous"),
    )


def order_status_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_changes(_src(spark, source_dir, "src_orders"))


def late_arrivals(arrivals: DataFrame, deadline_hour: int = 1) -> DataFrame:
    """Expected (feed, day) pairs that missed ``deadline_hour``:00 next day, arrived with no time, or never arrived.

    Expected deliveries are every feed on every day between the table's first and last
    business dates; that set grows with feeds x days, not with rows.
    """
    firsts = arrivals.groupBy("feed_name", "business_date").agg(
        F.min("arrived_at").alias("first_arrival"), F.lit(True).alias("__seen")
    )
    span = arrivals.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    # Each feed expands to the days of the table's span; the span is one row, broadcast to every feed.
    expected = arrivals.select("feed_name").distinct().join(F.broadcast(span), how="cross").select(
        "feed_name", F.explode(F.sequence("lo", "hi")).alias("business_date")
    )
    j = expected.join(firsts, ["feed_name", "business_date"], "left")
    deadline = F.to_timestamp_ntz(F.date_add(F.col("business_date"), 1)) + F.make_dt_interval(F.lit(0), F.lit(deadline_hour))
    status = (
        F.when(F.col("__seen").isNull(), "missing")
        .when(F.col("first_arrival").isNull(), "unknown")
        .when(F.col("first_arrival") >= deadline, "late")
    )
    hours = seconds_between(deadline, F.col("first_arrival")) / 3600.0
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "feed_name", "business_date", "status", "first_arrival",
        F.when(F.col("status") == "late", hours).alias("hours_late"),
    )


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(_src(spark, source_dir, "file_arrivals"))


# Rules every audit row must keep.
AUDIT_STATUSES = ["SUCCESS", "FAILED", "PARTIAL"]


def audit_rules() -> list[tuple[str, Column]]:
    return [
        ("counts_non_negative", (F.col("input_count") >= 0) & (F.col("output_count") >= 0) & (F.col("rejected_count") >= 0)),
        ("counts_balance", F.col("output_count") + F.col("rejected_count") <= F.col("input_count")),
        ("status_known", F.col("status").isin(*AUDIT_STATUSES)),
    ]


def reconcile_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.failing_rules(_src(spark, source_dir, "audit_history"), "audit_id", audit_rules())


def scan_prefix_job(spark: SparkSession, source_dir: str, bucket: str = "retail-landing-zone-7f3a",
                    prefix: str = "raw/sales/") -> DataFrame:
    from ledgerloom.sources.files import prefix_listing

    return prefix_listing(_src(spark, source_dir, "bucket_objects"), bucket, prefix)


__all__ = [n for n in dir() if n.endswith("_job")] + ["SCHEMAS"]
