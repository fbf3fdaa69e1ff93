"""Staging: cleaned copies of the four source extracts, every row kept and stamped with the run time.

Each function is one projection, so staging never shuffles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import capitalize_first, lower_text, title_words, trim_ws
from ledgerloom.functions.parse import run_time
from ledgerloom.plans import DEFAULT_RUN_TS
from ledgerloom.session import work_dir
from ledgerloom.sources.snapshots import store
from ledgerloom.sources.tables import read_source


def stage_orders(orders: DataFrame, run_ts: datetime) -> DataFrame:
    """Status becomes 'Completed'-style capitalisation, type lower-case; raw text values stay as delivered."""
    return orders.select(
        "order_id", "customer_id", "product_id", "store_id", "order_date", "quantity", "amount",
        capitalize_first(F.col("order_status")).alias("order_status"),
        lower_text(F.col("order_type")).alias("order_type"),
        "updated_at", "batch_date",
        run_time(run_ts).alias("processed_at"),
    )


def stage_customers(customers: DataFrame, run_ts: datetime) -> DataFrame:
    """Names trimmed of white space, emails trimmed and lower-cased (empty becomes null)."""
    return customers.select(
        "customer_id",
        trim_ws(F.col("customer_name")).alias("customer_name"),
        lower_text(F.col("email")).alias("email"),
        "city", "country", "updated_at",
        run_time(run_ts).alias("processed_at"),
    )


def stage_products(products: DataFrame, run_ts: datetime) -> DataFrame:
    """Names trimmed, category in title case ('home & kitchen ' becomes 'Home & Kitchen')."""
    return products.select(
        "product_id",
        trim_ws(F.col("product_name")).alias("product_name"),
        title_words(F.col("category")).alias("category"),
        "brand", "price", "is_active", "updated_at",
        run_time(run_ts).alias("processed_at"),
    )


def stage_stores(stores: DataFrame, run_ts: datetime) -> DataFrame:
    """Names trimmed, region capitalised ('south' becomes 'South')."""
    return stores.select(
        "store_id",
        trim_ws(F.col("store_name")).alias("store_name"),
        capitalize_first(F.col("region")).alias("region"),
        "city", "updated_at",
        run_time(run_ts).alias("processed_at"),
    )


# Jobs of the whole extract: write the staged table under ``root`` and return it as stored.


def stage_orders_job(spark: SparkSession, source_dir: str, root: str | None = None,
                 run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    staged = stage_orders(read_source(spark, source_dir, "src_orders"), run_ts)
    return store(staged, root or work_dir(spark, "warehouse"), "stg_orders")


def stage_customers_job(spark: SparkSession, source_dir: str, root: str | None = None,
                 run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    staged = stage_customers(read_source(spark, source_dir, "src_customers"), run_ts)
    return store(staged, root or work_dir(spark, "warehouse"), "stg_customers")


def stage_products_job(spark: SparkSession, source_dir: str, root: str | None = None,
                 run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    staged = stage_products(read_source(spark, source_dir, "src_products"), run_ts)
    return store(staged, root or work_dir(spark, "warehouse"), "stg_products")


def stage_stores_job(spark: SparkSession, source_dir: str, root: str | None = None,
                 run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    staged = stage_stores(read_source(spark, source_dir, "src_stores"), run_ts)
    return store(staged, root or work_dir(spark, "warehouse"), "stg_stores")
