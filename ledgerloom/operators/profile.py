"""Profiling: shape, sizes, nulls, distinct values, samples, skew and outliers.

Row-level metrics for every column share one aggregate (one pass over the data); only
summary rows reach the driver, and results come back as tidy (column, metric) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.quantiles import exact_quantiles

# Bytes per value of fixed-width types when measuring data volume.
FIXED_WIDTH = {
    "bigint": 8, "timestamp": 8, "timestamp_ntz": 8, "double": 8, "date": 4, "int": 4, "float": 4,
    "smallint": 2, "tinyint": 1, "boolean": 1,
}


def type_name(dt: T.DataType) -> str:
    """Spark's simple type name: 'bigint', 'string', 'decimal(12,2)', 'timestamp_ntz'."""
    return dt.simpleString()


def _rows_by_column(df: DataFrame, metrics: dict[str, list[Column]], names: Sequence[str]) -> DataFrame:
    """Run per-column metric expressions in one aggregate and return one row per column.

    ``metrics`` maps a metric name to one expression per column of ``names`` (same order).
    """
    aggs = []
    for m, exprs in metrics.items():
        aggs += [e.alias(f"{m}__{i}") for i, e in enumerate(exprs)]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"),
            *[F.col(f"{m}__{i}").alias(m) for m in metrics],
        )
        for i, n in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column in schema order with the table's row and column counts."""
    fields = df.schema.fields
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    meta = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("data_type"))
        for i, f in enumerate(fields)
    ])
    return count.select(F.inline(meta), "row_count", F.lit(len(fields)).alias("column_count")).select(
        "position", "column_name", "data_type", F.col("row_count").cast("bigint"), "column_count"
    )


def column_sizes(df: DataFrame) -> DataFrame:
    """Non-null count and data volume in bytes per column (UTF-8 bytes for text, width x count otherwise)."""
    fields = df.schema.fields
    non_null = [F.count(F.col(f.name)) for f in fields]
    size = []
    for f in fields:
        t = type_name(f.dataType)
        if isinstance(f.dataType, T.StringType):
            size.append(F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0)))
        elif t in FIXED_WIDTH:
            size.append(F.count(F.col(f.name)) * F.lit(FIXED_WIDTH[t]))
        elif isinstance(f.dataType, T.DecimalType):
            size.append(F.count(F.col(f.name)) * F.lit(8 if f.dataType.precision <= 18 else 16))
        else:
            size.append(F.coalesce(F.sum(F.octet_length(F.col(f.name).cast("string"))), F.lit(0)))
    out = _rows_by_column(df, {"non_null": non_null, "bytes": size}, [f.name for f in fields])
    return out.select("column_name", F.col("non_null").cast("bigint"), F.col("bytes").cast("bigint"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(position, column_name, null_count) for every column, zeros included, in schema order."""
    names = list(columns) if columns else df.columns
    out = _rows_by_column(df, {"null_count": [F.count_if(F.col(c).isNull()) for c in names]}, names)
    return out.select("position", "column_name", F.col("null_count").cast("bigint"))


def as_text(c: Column, dt: T.DataType) -> Column:
    """Value as text; timestamps as yyyy-MM-dd HH:mm:ss."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def profile_columns(
    df: DataFrame, sample_order: Sequence[str] | None = None, approximate: bool = False, rsd: float = 0.01
) -> DataFrame:
    """Per column: data_type, null_count, null_percentage, unique_count and, with ``sample_order``, a sample.

    ``unique_count`` is exact (``count(DISTINCT)``) unless ``approximate``, which uses a
    HyperLogLog++ sketch of relative error ``rsd`` instead: for wide or very large tables
    exact distinct counts on many columns multiply the rows shuffled. The sample value is the
    column's non-null value on the first row in ``sample_order``, ties to the smallest text.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    rows = F.count(F.lit(1))
    metrics: dict[str, list[Column]] = {
        "null_count": [F.count_if(F.col(c).isNull()) for c in names],
        "rows": [rows for _ in names],
    }
    if approximate:
        metrics["unique_count"] = [F.approx_count_distinct(F.col(c), rsd) for c in names]
    else:
        metrics["unique_count"] = [F.count_distinct(F.col(c)) for c in names]
    if sample_order:
        samples = []
        for f in fields:
            text = as_text(F.col(f.name), f.dataType)
            key = F.struct(*[F.col(o) for o in sample_order], text)
            samples.append(F.min_by(text, F.when(F.col(f.name).isNotNull(), key)))
        metrics["sample_value"] = samples
    out = _rows_by_column(df, metrics, names)
    types = F.element_at(F.array(*[F.lit(type_name(f.dataType)) for f in fields]), F.col("position"))
    cols = [
        "position", "column_name", types.alias("data_type"), F.col("rows").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("unique_count").cast("bigint").alias("unique_count"),
    ]
    if sample_order:
        cols.append("sample_value")
    return out.select(*cols)


def null_percentage(null_count: Column, rows: Column, exact_decimal: bool = True) -> Column:
    """100 x nulls / rows: decimal(5,2) rounded half-even, or a double; 0 for an empty table."""
    if exact_decimal:
        # In whole numbers: a decimal division would round once before the rounding to two places.
        scaled = null_count.cast("bigint") * 10_000
        rest = scaled % rows
        down = ((scaled - rest) / rows).cast("bigint")
        up = (2 * rest > rows) | ((2 * rest == rows) & (down % 2 == 1))
        hundredths = F.when(rows == 0, F.lit(0)).otherwise(down + up.cast("bigint"))
        return (hundredths.cast("decimal(10,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(5,2)")
    return F.when(rows == 0, F.lit(0.0)).otherwise(null_count * 100.0 / rows)


def key_skew(df: DataFrame, columns: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Per candidate key column: the most frequent non-null value, its share, distinct values, a skew flag.

    Value counts come from a partial aggregate per column, so a dominant value is
    combined on each map task before the shuffle rather than piling into one reducer.
    """
    parts = []
    for c in columns:
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).count()
        parts.append(
            counts.agg(
                F.lit(c).alias("column_name"),
                F.max_by(F.col("v"), F.struct(F.col("count"), -F.col("v"))).alias("top_value"),
                F.max("count").alias("top_rows"),
                F.sum("count").alias("non_null"),
                F.count(F.lit(1)).alias("distinct_values"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    share = F.when(F.col("non_null") > 0, F.col("top_rows") / F.col("non_null"))
    return out.select(
        "column_name", F.col("top_value").cast("bigint"), share.alias("top_share"),
        F.col("distinct_values").cast("bigint"), F.coalesce(share >= threshold, F.lit(False)).alias("skewed"),
    )


def describe(df: DataFrame, value: Column) -> DataFrame:
    """count, mean, sample std, min, quartiles (exact, interpolated) and max as (stat, value) rows."""
    spark = df.sparkSession
    n, q = exact_quantiles(df, value, [0.25, 0.5, 0.75])
    row = df.agg(
        F.count(value).alias("count"), F.avg(value.cast("double")).alias("mean"),
        F.stddev_samp(value.cast("double")).alias("std"), F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    )
    stats = [
        ("count", F.col("count").cast("double")), ("mean", F.col("mean")),
        ("std", F.when(F.col("count") >= 2, F.col("std"))), ("min", F.col("min")),
        ("25%", F.lit(q[0.25]).cast("double")), ("50%", F.lit(q[0.5]).cast("double")),
        ("75%", F.lit(q[0.75]).cast("double")), ("max", F.col("max")),
    ]
    del spark, n
    return row.select(F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), e.alias("value")) for s, e in stats])))


def above_quantile(df: DataFrame, value: Column, q: float = 0.95, name: str = "amount_value") -> DataFrame:
    """Rows whose value is strictly above the exact interpolated ``q`` quantile."""
    _, qs = exact_quantiles(df, value, [q])
    with_value = df.withColumn(name, value)
    if qs[q] is None:
        return with_value.limit(0)
    return with_value.where(F.col(name).cast("double") > F.lit(qs[q]))


def iqr_outliers(df: DataFrame, value: Column, k: float = 1.5, name: str = "amount_value") -> DataFrame:
    """Rows strictly outside [q1 - k*iqr, q3 + k*iqr], with both bounds; nothing is removed."""
    _, qs = exact_quantiles(df, value, [0.25, 0.75])
    with_value = df.withColumn(name, value)
    if qs[0.25] is None:
        return with_value.withColumns({"lower_bound": F.lit(None).cast("double"), "upper_bound": F.lit(None).cast("double")}).limit(0)
    iqr = qs[0.75] - qs[0.25]
    lower, upper = qs[0.25] - k * iqr, qs[0.75] + k * iqr
    v = F.col(name).cast("double")
    return with_value.withColumns({"lower_bound": F.lit(lower), "upper_bound": F.lit(upper)}).where(
        (v < F.lit(lower)) | (v > F.lit(upper))
    )
