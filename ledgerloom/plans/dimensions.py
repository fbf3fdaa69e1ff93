"""Dimension loads: customers (type 2 history), products (type 1), stores (insert-only), calendar."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import parse_date
from ledgerloom.functions.parse import run_time
from ledgerloom.operators.keys import assign_dense_keys, keep_or_assign_keys
from ledgerloom.operators.scd import first_version, scd1_latest, scd2_versions

CUSTOMER_ATTRS = ["customer_name", "email", "city", "country"]
PRODUCT_ATTRS = ["product_name", "category", "brand", "price", "is_active"]
STORE_ATTRS = ["store_name", "region", "city"]


def dim_customer_scd2(stg_customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every real change of a customer becomes a version; keys follow (customer_id, effective_from).

    With ``existing`` (the stored dimension), versions already stored keep their keys and
    validity is rebuilt from the full history, so a late change closes the right interval.
    """
    versions = scd2_versions(stg_customers, "customer_id", CUSTOMER_ATTRS, "updated_at").persist()
    keyed = keep_or_assign_keys(versions, existing, ["customer_id", "effective_from"], "customer_key")
    return keyed.select(
        "customer_key", "customer_id", *CUSTOMER_ATTRS, "effective_from", "effective_to", "is_current"
    )


def dim_product_scd1(stg_products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per product with its latest attributes (type 1); keys follow product_id and never change."""
    latest = scd1_latest(stg_products, "product_id", PRODUCT_ATTRS, "updated_at").persist()
    return keep_or_assign_keys(latest, existing, ["product_id"], "product_key").select(
        "product_key", "product_id", *PRODUCT_ATTRS
    )


def dim_store_insert(stg_stores: DataFrame, run_ts: datetime, existing: DataFrame | None = None) -> DataFrame:
    """Each store enters once with its first version; later versions never change it.

    With ``existing``, stored members stay exactly as they are and only new stores are added,
    keyed above the stored maximum and stamped with this run's ``created_date``.
    """
    first = first_version(stg_stores, "store_id", STORE_ATTRS, "updated_at")
    if existing is not None:
        first = first.join(existing.select("store_id"), "store_id", "left_anti")
    start = 1 if existing is None else (existing.agg(F.max("store_key")).collect()[0][0] or 0) + 1
    added = assign_dense_keys(first, "store_key", ["store_id"], start=start).select(
        "store_key", "store_id", *STORE_ATTRS,
        F.lit(True).alias("is_active"),
        run_time(run_ts).alias("created_date"),
    )
    return added if existing is None else existing.select(*added.columns).unionByName(added)


def date_key(d) -> F.Column:
    """Calendar key yyyymmdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_rows(dates: DataFrame, col: str = "full_date") -> DataFrame:
    """Calendar attributes for a column of distinct dates."""
    d = F.col(col)
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per distinct order date that parses, whether or not its order is later rejected."""
    dates = orders.select(parse_date(F.col("order_date")).alias("full_date")).where("full_date IS NOT NULL").distinct()
    return calendar_rows(dates)
