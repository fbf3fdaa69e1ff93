"""Warehouse layers as catalog databases of typed Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.session import path_exists

# Typed layout of every warehouse table, by layer.
LAYER_TABLES: dict[str, dict[str, str]] = {
    "stg": {
        "stg_orders": "order_id bigint, customer_id bigint, product_id bigint, store_id bigint, order_date string, "
        "quantity string, amount string, order_status string, order_type string, updated_at timestamp_ntz, "
        "batch_date date, processed_at timestamp_ntz",
        "stg_customers": "customer_id bigint, customer_name string, email string, city string, country string, "
        "updated_at timestamp_ntz, processed_at timestamp_ntz",
        "stg_products": "product_id bigint, product_name string, category string, brand string, price decimal(12,2), "
        "is_active boolean, updated_at timestamp_ntz, processed_at timestamp_ntz",
        "stg_stores": "store_id bigint, store_name string, region string, city string, updated_at timestamp_ntz, "
        "processed_at timestamp_ntz",
        "rejected_orders": "order_id bigint, customer_id bigint, product_id bigint, store_id bigint, order_date string, "
        "quantity string, amount string, order_status string, updated_at timestamp_ntz, batch_date date, "
        "rejection_reason string, rejected_at timestamp_ntz",
    },
    "dim": {
        "dim_customer": "customer_key bigint, customer_id bigint, customer_name string, email string, city string, "
        "country string, effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean",
        "dim_product": "product_key bigint, product_id bigint, product_name string, category string, brand string, "
        "price decimal(12,2), is_active boolean",
        "dim_store": "store_key bigint, store_id bigint, store_name string, region string, city string, "
        "is_active boolean, created_date timestamp_ntz",
        "dim_date": "date_key int, full_date date, year int, month int, day int, quarter int, month_name string",
    },
    "fct": {
        "fct_sales": "sales_key bigint, order_id bigint, customer_key bigint, product_key bigint, store_key bigint, "
        "date_key int, quantity int, amount decimal(14,2), order_status string, order_month int",
    },
    "audit": {
        "pipeline_audit": "audit_id bigint, pipeline_name string, layer_name string, input_count bigint, "
        "output_count bigint, rejected_count bigint, status string, execution_time timestamp_ntz, comments string",
    },
}

PARTITIONS = {"fct_sales": "order_month"}


def table_location(root: str, table: str) -> str:
    for layer, tables in LAYER_TABLES.items():
        if table in tables:
            return os.path.join(root, layer, table)
    raise KeyError(table)


def create_layers(spark: SparkSession, root: str, replace: bool = False, prefix: str = "") -> DataFrame:
    """Create missing layer databases and typed, empty tables under ``root``.

    Existing tables are kept unless ``replace`` is set, in which case they are dropped and
    created empty in a new folder; the old files stay where they are. Returns (layer, table_name, action, location) per table.
    """
    rows = []
    for layer, tables in LAYER_TABLES.items():
        db = f"{prefix}{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{os.path.join(root, layer)}'")
        for table, ddl in tables.items():
            exists = spark.catalog.tableExists(f"{db}.{table}")
            if exists and not replace:
                rows.append((layer, table, "kept", table_location(root, table)))
                continue
            path = table_location(root, table)
            if exists:
                # Dropping a table with a location leaves its files, so the new table gets a folder of its own.
                spark.sql(f"DROP TABLE {db}.{table}")
                path = f"{path}-{uuid.uuid4().hex[:12]}"
            part = f" PARTITIONED BY ({PARTITIONS[table]})" if table in PARTITIONS else ""
            spark.sql(
                f"CREATE TABLE {db}.{table} ({ddl}) USING parquet{part} LOCATION '{path}'"
            )
            rows.append((layer, table, "replaced" if exists else "created", path))
    return spark.createDataFrame(rows, "layer string, table_name string, action string, location string")


def table_schema(table: str) -> T.StructType | None:
    """The declared columns of a warehouse table, None for tables that no layer declares."""
    for tables in LAYER_TABLES.values():
        if table in tables:
            return T._parse_datatype_string(tables[table])
    return None


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A warehouse table read with its declared schema; one that was never loaded is empty.

    Where loads publish their tables, only what the newest snapshot names counts; otherwise the table's own folder does.
    """
    from ledgerloom.sources.snapshots import read_version, snapshot

    schema, path = table_schema(table), table_location(root, table)
    if snapshot(spark, root):
        published = read_version(spark, root, table, schema)
        return spark.createDataFrame([], schema) if published is None else published
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def save_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table as stored (read back)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
