"""Fixed schemas of the retail source tables and a reader that enforces them.

Reading with a declared schema (instead of trusting each file) keeps a drifted delivery from
silently changing types downstream; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, TS, D, B, I = T.LongType(), T.StringType(), T.TimestampNTZType(), T.DateType(), T.BooleanType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "src_customers": _schema(
        ("customer_id", L), ("customer_name", S), ("email", S), ("city", S), ("country", S), ("updated_at", TS)
    ),
    "src_products": _schema(
        ("product_id", L), ("product_name", S), ("category", S), ("brand", S),
        ("price", T.DecimalType(12, 2)), ("is_active", B), ("updated_at", TS),
    ),
    "src_stores": _schema(("store_id", L), ("store_name", S), ("region", S), ("city", S), ("updated_at", TS)),
    "src_orders": _schema(
        ("order_id", L), ("customer_id", L), ("product_id", L), ("store_id", L), ("order_date", S),
        ("quantity", S), ("amount", S), ("order_status", S), ("order_type", S), ("updated_at", TS), ("batch_date", D),
    ),
    "order_lines": _schema(
        ("order_id", L), ("line_number", I), ("product_id", L), ("quantity", I), ("unit_price", T.DecimalType(10, 2))
    ),
    "sales_feed": _schema(
        ("OrderId", L), ("CustomerId", L), ("OrderDate", S), ("Amount", S), ("City", S),
        ("PaymentMode", S), ("Channel", S), ("line_no", L),
    ),
    "product_costs": _schema(("product_id", L), ("unit_cost", T.DecimalType(12, 2)), ("valid_from", D)),
    "file_arrivals": _schema(
        ("feed_name", S), ("business_date", D), ("file_name", S), ("arrived_at", TS), ("row_count", L), ("size_bytes", L)
    ),
    "bucket_objects": _schema(
        ("bucket", S), ("object_key", S), ("size_bytes", L), ("last_modified", TS), ("etag", S)
    ),
    "audit_history": _schema(
        ("audit_id", L), ("pipeline_name", S), ("layer_name", S), ("input_count", L), ("output_count", L),
        ("rejected_count", L), ("status", S), ("execution_time", TS), ("comments", S),
    ),
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``source_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))
