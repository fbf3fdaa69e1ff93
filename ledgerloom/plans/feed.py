"""Jobs over the flat daily sales export: cleaning, contract enforcement, exploration and reports.

The file's columns stay as delivered (``OrderDate`` and ``Amount`` are text); each job parses
what it needs with the strict parsers, so a bad value counts exactly where a rule says it does.
``line_no`` is the line's position in the file and is the only notion of "earlier".
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import is_plain_decimal, parse_amount, parse_date, trim_ws
from ledgerloom.functions.parse import DATE_FORMATS
from ledgerloom.operators import profile as P
from ledgerloom.operators.aggregate import grouped_sum, ranked_top, value_counts, value_share
from ledgerloom.operators.dedupe import top_row_per_key
from ledgerloom.operators.quality import RowCheck, check_positive, require_columns, run_checks, schema_drift
from ledgerloom.sources.files import read_csv, write_csv
from ledgerloom.sources.tables import table_path
from ledgerloom.session import work_dir

FEED_COLUMNS = ["OrderId", "CustomerId", "OrderDate", "Amount", "City", "PaymentMode", "Channel"]
TAX_RATE = "0.18"



def amount() -> Column:
    """Amount as decimal(14,2): a trimmed plain decimal number, otherwise null."""
    return parse_amount(F.col("Amount"))


def order_date() -> Column:
    """OrderDate as a date in the first accepted format that reads it, otherwise null."""
    return parse_date(F.col("OrderDate"))


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export with the columns and types of the file itself, so that drift and missing columns show."""
    return spark.read.parquet(table_path(source_dir, "sales_feed"))


def add_tax(df: DataFrame, rate: str = TAX_RATE, amount: str = "Amount", name: str = "TaxAmount") -> DataFrame:
    """``TaxAmount = Amount x rate`` exactly, as decimal(16,4); net sales is the amount itself."""
    return df.withColumn(name, (F.col(amount) * F.lit(rate).cast("decimal(3,2)")).cast("decimal(16,4)"))


def keep_positive(df: DataFrame, column: str = "Amount", minimum: int = 0) -> DataFrame:
    """Keep rows with ``column > minimum``; nulls drop as well."""
    return df.where(F.col(column) > minimum)


def _with_amount(df: DataFrame) -> DataFrame:
    return df.withColumn("Amount", amount())


def first_line_per_order(df: DataFrame) -> DataFrame:
    """Each OrderId's line with the smallest line_no (null OrderIds form one group)."""
    return top_row_per_key(df, ["OrderId"], [F.col("line_no").asc()])


def drop_repeated_lines(df: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Drop lines equal to an earlier line in ``columns`` (nulls equal): a partial aggregate keeps the first line_no."""
    return df.groupBy(*columns).agg(F.min("line_no").alias("line_no")).select(*df.columns)


def clean_sales(feed: DataFrame) -> DataFrame:
    """Repeated lines out, positive amounts kept, tax added."""
    return add_tax(keep_positive(_with_amount(drop_repeated_lines(feed))))


def sales_etl(feed: DataFrame) -> DataFrame:
    """Required columns, first line per order, positive amounts, tax - in that order.

    The first-line choice happens before the amount filter, so an order whose first line is
    invalid is dropped even when a later line would pass.
    """
    require_columns(feed, ["OrderId", "CustomerId", "Amount"])
    return add_tax(keep_positive(_with_amount(first_line_per_order(feed))))


def sales_etl_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the ETL and write one headered CSV output (overwriting); return the output read back."""
    out = sales_etl(read_feed(spark, source_dir))
    target = target or work_dir(spark, "sales_etl")
    write_csv(out, target)
    return read_csv(spark, target, out.schema)


def clean_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales(read_feed(spark, source_dir))


# Exploration and quality summaries.


def _metric(metric: str, item: Column | None, value: Column) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        (item if item is not None else F.lit(None).cast("string")).alias("item"),
        value.cast("decimal(20,2)").alias("value"),
    )


def explore_source(feed: DataFrame) -> DataFrame:
    """Shape, nulls, repeated lines, invalid values, city totals and top customers as (metric, item, value)."""
    data = feed.select(*FEED_COLUMNS).persist()
    amt = amount()
    row_metrics = data.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(amt.isNotNull() & (amt <= 0)).alias("invalid_amount"),
        F.count_if(order_date().isNull()).alias("invalid_date"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FEED_COLUMNS],
    )
    distinct = data.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    summary = row_metrics.crossJoin(distinct).select(F.inline(F.array(
        _metric("rows", None, F.col("rows")),
        _metric("columns", None, F.lit(len(FEED_COLUMNS))),
        *[_metric("nulls", F.lit(c), F.col(f"null_{c}")) for c in FEED_COLUMNS],
        _metric("duplicate_rows", None, F.col("rows") - F.col("distinct_rows")),
        _metric("invalid_amount", None, F.col("invalid_amount")),
        _metric("invalid_date", None, F.col("invalid_date")),
    )))
    city = grouped_sum(data, ["City"], amt, "v").select(
        F.lit("city_sales").alias("metric"), F.col("City").alias("item"), F.col("v").cast("decimal(20,2)").alias("value")
    )
    totals = grouped_sum(data, ["CustomerId"], amt, "v")
    top = ranked_top(totals, "CustomerId", "v", 5).select(
        F.lit("top_customer").alias("metric"), F.col("CustomerId").cast("string").alias("item"),
        F.col("v").cast("decimal(20,2)").alias("value"),
    )
    return summary.unionByName(city).unionByName(top)


def quality_summary(feed: DataFrame) -> DataFrame:
    """(metric, column_name, value): total rows, columns, repeated lines and nulls per column."""
    data = feed.select(*FEED_COLUMNS)
    counts = data.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in FEED_COLUMNS])
    distinct = data.distinct().agg(F.count(F.lit(1)).alias("d"))

    def m(name, col, v):
        return F.struct(F.lit(name).alias("metric"), (F.lit(col) if col else F.lit(None).cast("string")).alias("column_name"),
                        v.cast("bigint").alias("value"))

    return counts.crossJoin(distinct).select(F.inline(F.array(
        m("total_rows", None, F.col("rows")),
        m("total_columns", None, F.lit(len(FEED_COLUMNS))),
        m("duplicate_rows", None, F.col("rows") - F.col("d")),
        *[m("null_count", c, F.col(f"n_{c}")) for c in FEED_COLUMNS],
    )))


# Contract enforcement and assessment.

CONTRACT_COLUMNS = ["OrderId", "CustomerId", "OrderDate", "Amount"]


def contract_reason() -> Column:
    """First failing contract rule of a line carrying ``__dup`` (OrderId seen on an earlier line)."""
    amt = parse_amount(F.col("Amount"))
    return (
        F.when(F.col("OrderId").isNull(), "Missing OrderId")
        .when(F.col("CustomerId").isNull(), "Missing CustomerId")
        .when(F.col("__dup"), "Duplicate OrderId")
        .when(amt.isNull() | (amt < 0), "Invalid amount")
        .when(order_date().isNull(), "Invalid date")
    )


def _order_seen_before(df: DataFrame) -> DataFrame:
    """``__dup``: a non-null OrderId that already occurs on a line with a smaller line_no."""
    firsts = df.where(F.col("OrderId").isNotNull()).groupBy("OrderId").agg(F.min("line_no").alias("__first"))
    j = df.join(firsts, "OrderId", "left")
    return j.withColumn("__dup", F.coalesce(F.col("line_no") > F.col("__first"), F.lit(False))).drop("__first")


def enforce_contract(feed: DataFrame) -> DataFrame:
    """Every line with status 'valid' or 'exception' and the first failing rule; stops on missing columns."""
    require_columns(feed, CONTRACT_COLUMNS)
    flagged = _order_seen_before(feed).withColumn("reason", contract_reason())
    return flagged.select(
        *feed.columns,
        F.when(F.col("reason").isNull(), "valid").otherwise("exception").alias("status"),
        "reason",
    )


def enforce_contract_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write valid lines to ``curated`` and exception lines with reasons to ``exceptions``; return the split."""
    target = target or work_dir(spark, "sales_contract")
    classified = enforce_contract(read_feed(spark, source_dir)).persist()
    classified.where("status = 'valid'").drop("status", "reason").write.mode("overwrite").parquet(f"{target}/curated")
    classified.where("status = 'exception'").drop("status").write.mode("overwrite").parquet(f"{target}/exceptions")
    classified.unpersist()
    valid = spark.read.parquet(f"{target}/curated").select(
        "line_no", F.lit("valid").alias("status"), F.lit(None).cast("string").alias("reason")
    )
    exc = spark.read.parquet(f"{target}/exceptions").select("line_no", F.lit("exception").alias("status"), "reason")
    return valid.unionByName(exc)


# Issues measured by the source assessment, with their business priority.
ISSUE_PRIORITY = {
    "duplicate_order_id": "High",
    "missing_customer_id": "Medium",
    "duplicate_line": "High",
    "invalid_amount": "High",
    "negative_amount": "Medium",
    "invalid_date": "High",
    "missing_city": "Low",
}


def source_assessment(feed: DataFrame) -> DataFrame:
    """Lines hit by each known issue as a count and a share of all lines, with a priority."""
    flagged = _order_seen_before(feed)
    dup_line = flagged.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_line")
    )
    amt = parse_amount(F.col("Amount"))
    issues = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__dup")).alias("duplicate_order_id"),
        F.count_if(F.col("CustomerId").isNull()).alias("missing_customer_id"),
        F.count_if(~F.coalesce(is_plain_decimal(F.col("Amount")), F.lit(False))).alias("invalid_amount"),
        F.count_if(amt < 0).alias("negative_amount"),
        F.count_if(order_date().isNull()).alias("invalid_date"),
        F.count_if(F.col("City").isNull() | (trim_ws(F.col("City")) == "")).alias("missing_city"),
    ).crossJoin(dup_line)
    def pct(c: str) -> Column:
        return P.null_percentage(F.col(c), F.col("rows"))

    return issues.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("issue"), F.col(k).cast("bigint").alias("affected_rows"), pct(k).alias("percentage"),
                 F.lit(v).alias("priority"))
        for k, v in ISSUE_PRIORITY.items()
    ])))


# Expected layout of the flat sales file.
EXPECTED_FEED_SCHEMA = T.StructType([
    T.StructField("OrderId", T.LongType()), T.StructField("CustomerId", T.LongType()),
    T.StructField("OrderDate", T.DateType()), T.StructField("Amount", T.DecimalType(14, 2)),
    T.StructField("City", T.StringType()), T.StructField("PaymentMode", T.StringType()),
    T.StructField("TaxAmount", T.DecimalType(16, 4)),
])


def suggest_rules(feed: DataFrame, skew_threshold: float = 0.05, share_threshold: float = 0.0) -> DataFrame:
    """Recommended pipeline rules derived from measured findings.

    Findings: the share of each known issue (from the assessment), the dominance of the top
    customer id (partition-key skew) and schema drift against the expected layout. Each
    finding above its threshold yields one rule: (rule_no, finding, measured, kind, rule).
    """
    spark = feed.sparkSession
    assess = source_assessment(feed)
    issue_rules = {
        "duplicate_order_id": ("validation", "Keep the first line per OrderId and route later ones to exceptions"),
        "missing_customer_id": ("transformation", "Map a missing CustomerId to the Unknown customer member (-1)"),
        "duplicate_line": ("transformation", "Drop lines that repeat an earlier line in every column"),
        "invalid_amount": ("validation", "Reject lines whose Amount is not a plain decimal number"),
        "negative_amount": ("validation", "Accept negative amounts only as refunds; reject the rest"),
        "invalid_date": ("transformation", "Parse OrderDate in yyyy-MM-dd, dd/MM/yyyy, yyyy/MM/dd; reject the rest"),
        "missing_city": ("transformation", "Fill a missing City with 'Unknown'"),
    }
    rule_map = F.create_map(*[x for k, (kind, text) in issue_rules.items() for x in (F.lit(k), F.struct(F.lit(kind).alias("kind"), F.lit(text).alias("rule")))])
    from_issues = assess.where(F.col("percentage") > share_threshold).select(
        F.col("issue").alias("finding"), F.col("percentage").cast("double").alias("measured"),
        rule_map[F.col("issue")]["kind"].alias("kind"), rule_map[F.col("issue")]["rule"].alias("rule"),
    )
    skew = P.key_skew(feed, ["CustomerId"], threshold=skew_threshold).where("skewed").select(
        F.concat(F.lit("skewed_key:"), F.col("column_name")).alias("finding"), F.col("top_share").alias("measured"),
        F.lit("partitioning").alias("kind"),
        F.format_string("Salt or pre-aggregate %s before shuffles: value %d holds %.1f%% of rows",
                        F.col("column_name"), F.col("top_value"), F.col("top_share") * 100).alias("rule"),
    )
    drift = schema_drift(feed.schema, EXPECTED_FEED_SCHEMA, spark).select(
        F.concat(F.lit("schema_"), F.col("kind"), F.lit(":"), F.col("column_name")).alias("finding"),
        F.lit(1.0).alias("measured"), F.lit("schema").alias("kind"),
        F.when(F.col("kind") == "type", F.format_string("Cast %s from %s to %s with a strict parser", F.col("column_name"), F.col("actual_type"), F.col("expected_type")))
        .when(F.col("kind") == "missing", F.format_string("Add %s (%s) or derive it before loading", F.col("column_name"), F.col("expected_type")))
        .otherwise(F.format_string("Drop or register the unexpected column %s", F.col("column_name"))).alias("rule"),
    )
    # A handful of findings at most: numbering them in one window is fine.
    out = from_issues.unionByName(skew).unionByName(drift)
    return out.select(
        F.row_number().over(Window.orderBy("kind", "finding")).alias("rule_no"), "finding", "measured", "kind", "rule"
    )


# Reports over the flat file.


def sales_by_city(feed: DataFrame) -> DataFrame:
    return grouped_sum(feed, ["City"], amount(), "total_amount").orderBy(F.col("total_amount").desc(), F.col("City").asc())


def sales_by_city_payment(feed: DataFrame) -> DataFrame:
    return grouped_sum(feed, ["City", "PaymentMode"], amount(), "total_amount").orderBy(
        F.col("total_amount").desc(), F.col("City").asc(), F.col("PaymentMode").asc()
    )


def daily_sales(feed: DataFrame) -> DataFrame:
    dated = feed.withColumn("SalesDate", order_date())
    return grouped_sum(dated, ["SalesDate"], amount(), "TotalSales").orderBy("SalesDate")


def weekend_pattern(feed: DataFrame) -> DataFrame:
    """Per (Channel, is_weekend): lines, total and the average per distinct sales day."""
    d = order_date()
    dated = feed.withColumn("__d", d).where(F.col("__d").isNotNull() & F.col("Channel").isNotNull())
    return dated.groupBy("Channel", F.dayofweek("__d").isin(1, 7).alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(amount()), F.lit(0)).cast("decimal(24,2)").alias("total_amount"),
        F.count_distinct("__d").alias("__days"),
    ).select(
        "Channel", "is_weekend", "line_count", "total_amount",
        (F.col("total_amount").cast("double") / F.col("__days")).alias("avg_per_day"),
    )


def top_customers(feed: DataFrame, n: int = 10) -> DataFrame:
    totals = grouped_sum(feed, ["CustomerId"], amount(), "total_amount")
    return ranked_top(totals, "CustomerId", "total_amount", n)


def sample_rows(feed: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, lines) distinct lines, chosen by a seeded hash of line_no.

    The hash ranks every line independently of partitioning, so the same seed and input give
    the same lines; ``orderBy().limit(n)`` keeps only n candidates per task.
    """
    h = F.xxhash64(F.col("line_no"), F.lit(seed))
    return feed.orderBy(h, F.col("line_no")).limit(n)


def invalid_sales_rows(feed: DataFrame) -> DataFrame:
    """(line_no, problem, problem_count) for non-positive amounts and missing dates."""
    problems = F.filter(
        F.array(
            F.when(amount() <= 0, F.lit("non_positive_amount")),
            F.when(order_date().isNull(), F.lit("missing_date")),
        ),
        lambda x: x.isNotNull(),
    )
    rows = feed.select("line_no", F.explode(problems).alias("problem"))
    # At most two problem kinds: their counts form a table of two rows, safe to broadcast.
    counts = rows.groupBy("problem").agg(F.count(F.lit(1)).alias("problem_count"))
    return rows.join(F.broadcast(counts), "problem").select("line_no", "problem", "problem_count")


def coerce_sales_types(feed: DataFrame) -> DataFrame:
    """OrderDate to date (yyyy-MM-dd only) and Amount to decimal; failures become null."""
    return feed.withColumns({
        "OrderDate": parse_date(F.col("OrderDate"), DATE_FORMATS[:1]),
        "Amount": amount(),
    })


def snake_case(name: str) -> str:
    """'OrderId', 'Order Id', 'order-id' and 'order_id' all become 'order_id'."""
    s = re.sub(r"[\s\-]+", "_", name.strip())
    s = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", s)
    return re.sub(r"_+", "_", s).lower()


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake case; fail naming the columns when two would collide."""
    mapping: dict[str, list[str]] = {}
    for c in df.columns:
        mapping.setdefault(snake_case(c), []).append(c)
    clashes = {k: v for k, v in mapping.items() if len(v) > 1}
    if clashes:
        detail = "; ".join(f"{', '.join(v)} -> {k}" for k, v in clashes.items())
        raise ValueError(f"Column names collide after standardizing: {detail}")
    return df.withColumnsRenamed({c: snake_case(c) for c in df.columns})


def approx_monthly_customers(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and estimated distinct customers per month (HyperLogLog++ sketch, relative error ``rsd``)."""
    dated = feed.withColumn("__d", order_date()).where(F.col("__d").isNotNull() & F.col("CustomerId").isNotNull())
    return dated.groupBy(F.trunc("__d", "month").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("CustomerId", rsd).alias("approx_customers")
    ).orderBy("sales_month")


def sales_checks() -> list[RowCheck]:
    """Not-null on the key columns, then positive Amount (nulls pass)."""
    return [
        RowCheck("OrderId", F.col("OrderId").isNull(), "{column} has {n} null values"),
        RowCheck("CustomerId", F.col("CustomerId").isNull(), "{column} has {n} null values"),
        RowCheck("Amount", F.col("Amount").isNull(), "{column} has {n} null values"),
        RowCheck("Amount", parse_amount(F.col("Amount")) <= 0, "{column} has {n} invalid values"),
    ]


# Jobs of (spark, source_dir).


def explore_source_job(spark, source_dir):
    return explore_source(read_feed(spark, source_dir))


def quality_summary_job(spark, source_dir):
    return quality_summary(read_feed(spark, source_dir))


def source_assessment_job(spark, source_dir):
    return source_assessment(read_feed(spark, source_dir))


def suggest_rules_job(spark, source_dir):
    return suggest_rules(read_feed(spark, source_dir))


def sales_by_city_job(spark, source_dir):
    return sales_by_city(read_feed(spark, source_dir))


def sales_by_city_payment_job(spark, source_dir):
    return sales_by_city_payment(read_feed(spark, source_dir))


def daily_sales_job(spark, source_dir):
    return daily_sales(read_feed(spark, source_dir))


def weekend_pattern_job(spark, source_dir):
    return weekend_pattern(read_feed(spark, source_dir))


def value_counts_job(spark, source_dir, column: str = "PaymentMode"):
    return value_counts(read_feed(spark, source_dir), column)


def value_share_job(spark, source_dir, column: str = "PaymentMode"):
    return value_share(read_feed(spark, source_dir), column)


def top_customers_job(spark, source_dir):
    return top_customers(read_feed(spark, source_dir))


def sample_rows_job(spark, source_dir, n: int = 1000, seed: int = 42):
    return sample_rows(read_feed(spark, source_dir), n, seed)


def schema_drift_job(spark, source_dir):
    return schema_drift(read_feed(spark, source_dir).schema, EXPECTED_FEED_SCHEMA, spark)


def check_positive_job(spark, source_dir):
    return check_positive(read_feed(spark, source_dir), parse_amount(F.col("Amount")), "Amount")


def validate_sales_job(spark, source_dir):
    """The failed checks as (seq, message); ``operators.quality.validate`` raises on the same checks."""
    return run_checks(read_feed(spark, source_dir), sales_checks())


def null_summary_job(spark, source_dir):
    return P.null_counts(read_feed(spark, source_dir)).select(
        F.col("column_name").alias("Column"), F.col("null_count").alias("NullCount")
    )


def describe_numeric_job(spark, source_dir):
    return P.describe(read_feed(spark, source_dir), amount())


def above_quantile_job(spark, source_dir, q: float = 0.95):
    return P.above_quantile(read_feed(spark, source_dir), amount(), q)


def iqr_outliers_job(spark, source_dir, k: float = 1.5):
    return P.iqr_outliers(read_feed(spark, source_dir), amount(), k)


def invalid_sales_rows_job(spark, source_dir):
    return invalid_sales_rows(read_feed(spark, source_dir))


def coerce_sales_types_job(spark, source_dir):
    return coerce_sales_types(read_feed(spark, source_dir))


def standardize_column_names_job(spark, source_dir):
    return standardize_column_names(read_feed(spark, source_dir))


def approx_monthly_customers_job(spark, source_dir):
    return approx_monthly_customers(read_feed(spark, source_dir))
