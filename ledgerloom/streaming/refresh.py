"""Incremental refresh of the monthly sales summary as order deliveries arrive.

Distinct order counts do not add across deliveries, so a touched month is recomputed whole
from everything delivered so far and its partition of the summary is replaced (dynamic
partition overwrite); untouched months are never rewritten. Each rewritten month also holds one marker row
without orders, so a month that loses its last sale is overwritten too and not left as it was.

A delivery is checked and looked up once. Its valid rows join those of earlier deliveries in a table bucketed by order, so
the months are recomputed from all rows delivered so far while only the new rows are shuffled.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_date
from ledgerloom.operators.keys import partitions_for
from ledgerloom.plans import DEFAULT_RUN_TS
from ledgerloom.plans.fact import choose_order_rows, sale_columns, with_member_keys
from ledgerloom.plans.quarantine import classify_orders, split_valid_rejected, unknown_ids
from ledgerloom.plans.reports import line_values, month_of_key, monthly_sales_summary
from ledgerloom.plans.staging import stage_orders
from ledgerloom.streaming.deliveries import BATCH_COL, order_stream, read_batches
from ledgerloom.session import path_exists
from ledgerloom.sources.tables import SCHEMAS

SUMMARY_SCHEMA = "sales_month date, region string, total_orders bigint, total_sales decimal(22,2)"


def refresh_summary(
    spark: SparkSession, raw_dir: str, order_lines: DataFrame, customers: DataFrame, products: DataFrame,
    stores: DataFrame, dims: tuple[DataFrame, DataFrame, DataFrame], work: str, checkpoint: str,
    files_per_trigger: int = 1, run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Keep ``work/monthly_sales_summary`` current after each delivery; returns the summary table.

    ``dims`` are the (customer, product, store) dimensions the fact load uses. Progress - the
    last applied batch_date - is written to ``work/progress`` after each delivery.
    """
    dc, dp, ds = dims
    delivered_dir = os.path.join(work, "delivered_orders")
    summary_dir = os.path.join(work, "monthly_sales_summary")
    progress_dir = os.path.join(work, "progress")

    # Kept for this run, by order: what the orders' lines are worth and the valid rows of all deliveries.
    partitions = partitions_for(spark, order_lines.count())
    values, sales = (f"{name}_{uuid.uuid4().hex}" for name in ("line_values", "delivered_sales"))

    def keep(rows: DataFrame, table: str) -> None:
        """Add ``rows`` to a table in buckets by order, which joins and choices by order read without a shuffle."""
        writer = rows.repartition(partitions, "order_id").write.mode("append").format("parquet")
        writer.option("path", os.path.join(work, table)).bucketBy(partitions, "order_id").saveAsTable(table)
        spark.catalog.refreshTable(table)

    def keep_valid(delivered: DataFrame) -> None:
        """Keep the best valid row of each order in ``delivered``, with the country of its customer."""
        staged = stage_orders(delivered, run_ts)
        lookups = {"customer_id": customers, "product_id": products, "store_id": stores}
        unknown = [unknown_ids(staged, members, key) for key, members in lookups.items()]
        classified = classify_orders(staged, *lookups.values(), partitions=partitions, unknown=unknown)
        valid, _ = split_valid_rejected(classified, run_ts)
        keep(with_member_keys(choose_order_rows(valid), dc, dp, ds, carried=["country"]), sales)
        for ids in unknown:
            ids.unpersist()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(delivered_dir, f"{BATCH_COL}={batch_id}"))
        if spark.catalog.tableExists(sales):
            keep_valid(batch)
        else:
            keep(line_values(order_lines), values)
            keep_valid(read_batches(spark, delivered_dir, SCHEMAS["src_orders"]))
        # Months touched: those of the delivered rows, and those that any valid version of their orders falls in.
        rows, month = spark.table(sales), F.trunc("order_date_parsed", "month").alias("m")
        versions = rows.join(batch.select("order_id").distinct(), "order_id", "left_semi").select(month)
        own = batch.select(F.trunc(parse_date(F.col("order_date")), "month").alias("m"))
        touched = [r["m"] for r in versions.union(own).where("m IS NOT NULL").distinct().collect()]
        if touched:
            fact = sale_columns(choose_order_rows(rows), ("country",)).where(month_of_key(F.col("date_key")).isin(touched))
            summary = monthly_sales_summary(fact, dc, spark.table(values))
            markers = spark.createDataFrame([(m, None, 0, None) for m in touched], SUMMARY_SCHEMA)
            (summary.unionByName(markers).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("sales_month").parquet(summary_dir))
        batch.agg(F.max("batch_date").alias("last_batch_date"), F.lit(batch_id).alias("micro_batch")).write.mode(
            "overwrite").parquet(progress_dir)

    q = (
        order_stream(spark, raw_dir, files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).foreachBatch(apply).start()
    )
    try:
        q.awaitTermination()
    finally:
        for table in (values, sales):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    if not path_exists(spark, summary_dir):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir).where("total_orders > 0").select("sales_month", "region", "total_orders", "total_sales")
