"""The warehouse load: stage -> quarantine -> dimensions -> fact -> audit, written layer by layer.

Every table is written to a new folder and published when its layer is complete (see ``sources.snapshots``), so a
load that stops never shows half a table and never loses stored keys. Each write is observed: the audit counts come
from the write itself. Dimension members keep their keys; the fact is insert-only, with new keys above the stored
maximum, so a rerun appends nothing; rejects of earlier deliveries stay. A load that fails leaves its audit rows too,
and the next run completes it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.parse import run_time
from ledgerloom.operators.dedupe import distinct_keyed_rows
from ledgerloom.operators.keys import assign_dense_keys
from ledgerloom.operators.lookup import Spread, join_members, spread_of
from ledgerloom.plans import DEFAULT_RUN_TS
from ledgerloom.plans.dimensions import dim_customer_scd2, dim_date, dim_product_scd1, dim_store_insert
from ledgerloom.plans.fact import CHOSEN_COLUMNS, FACT_COLUMNS, choose_order_rows, load_fact, sale_columns, with_member_keys
from ledgerloom.plans.quarantine import classify_orders, split_valid_rejected, unknown_ids
from ledgerloom.plans.staging import stage_customers, stage_orders, stage_products, stage_stores
from ledgerloom.plans.star import Sources, read_sources
from ledgerloom.session import checkpoint_root, work_dir
from ledgerloom.sources.layers import read_table
from ledgerloom.sources.snapshots import publish, read_version, replace_days, snapshot, store, write_version
from ledgerloom.sources.tables import read_source

PIPELINE = "retail_warehouse_load"
WRITTEN_TABLES = [
    "stg_orders", "stg_customers", "stg_products", "stg_stores", "rejected_orders",
    "dim_customer", "dim_product", "dim_store", "dim_date", "fct_sales",
]
AUDIT_SCHEMA = (
    "audit_id bigint, pipeline_name string, layer_name string, input_count bigint, output_count bigint, "
    "rejected_count bigint, status string, execution_time timestamp_ntz, comments string"
)


def audit_status(input_count: int, output_count: int, rejected_count: int) -> str:
    if output_count + rejected_count > input_count or min(input_count, output_count, rejected_count) < 0:
        return "FAILED"
    return "SUCCESS" if rejected_count == 0 or output_count > 0 else "PARTIAL"


def run_warehouse(
    spark: SparkSession, src: Sources, root: str, run_ts: datetime = DEFAULT_RUN_TS, pipeline: str = PIPELINE,
    check_fact: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Load every layer under ``root`` and return (table_name, record_count) of the written tables.

    ``check_fact`` may wrap the new fact rows in a last check that raises on a bad row. Whatever stops the load, the
    layers before it stay published, the failing one is audited as FAILED with no output, and the error is raised.
    """
    checkpoint_root(spark)
    layers: list[tuple] = []
    classified, unknown = None, []
    entered = ("Source", 0)
    try:
        # Stage: every source row, cleaned and stamped.
        staged = {
            "stg_orders": stage_orders(src.orders, run_ts), "stg_customers": stage_customers(src.customers, run_ts),
            "stg_products": stage_products(src.products, run_ts), "stg_stores": stage_stores(src.stores, run_ts),
        }
        written = {t: write_version(df, root, t) for t, df in staged.items()}
        publish(spark, root, {t: [entry] for t, (entry, _) in written.items()})
        n_source = written["stg_orders"][1]
        layers.append(("Source", n_source, n_source, 0, "source rows read"))
        layers.append(("Staging", n_source, n_source, 0, "rows cleaned and stamped"))
        stg_orders, stg_customers, stg_products, stg_stores = (read_table(spark, root, t) for t in staged)

        # Quarantine against the staged lookups.
        entered = ("Rejected", n_source)
        spread = spread_of(stg_orders, "customer_id", "product_id")
        members = {"customer_id": stg_customers, "product_id": stg_products, "store_id": stg_stores}
        unknown = [unknown_ids(stg_orders, ids, key) for key, ids in members.items()]
        classified = classify_orders(stg_orders, *members.values(), partitions=spread.partitions, unknown=unknown).persist()
        # Count distinct and valid rows while the rejected rows are written: no extra pass.
        split_obs = Observation()
        observed = classified.observe(
            split_obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("rejection_reason").isNull()).alias("valid")
        )
        valid = split_valid_rejected(classified, run_ts)[0]
        rejects, n_rejected = write_version(split_valid_rejected(observed, run_ts)[1], root, "rejected_orders")
        n_distinct, n_valid = int(split_obs.get["rows"]), int(split_obs.get["valid"])
        days = [str(r[0]) for r in stg_orders.select("batch_date").distinct().orderBy("batch_date").collect()]
        earlier = snapshot(spark, root).get("rejected_orders", [])
        publish(spark, root, {"rejected_orders": replace_days(earlier, rejects, days)})
        layers.append(("Rejected", n_distinct, n_valid, n_rejected, "distinct staged rows split into valid and rejected"))

        # Dimensions, complete before the fact and published together. Stored members keep their keys.
        n_entities = sum(written[t][1] for t in ("stg_customers", "stg_products", "stg_stores"))
        entered = ("Dimensions", n_entities)
        old = {t: read_version(spark, root, t) for t in ("dim_customer", "dim_product", "dim_store", "dim_date")}
        dates = dim_date(stg_orders)
        if old["dim_date"] is not None:
            dates = old["dim_date"].unionByName(dates.join(old["dim_date"].select("date_key"), "date_key", "left_anti"))
        members = {
            "dim_customer": dim_customer_scd2(stg_customers, old["dim_customer"]),
            "dim_product": dim_product_scd1(stg_products, old["dim_product"]),
            "dim_store": dim_store_insert(stg_stores, run_ts, old["dim_store"]),
            "dim_date": dates,
        }
        written = {t: write_version(df, root, t) for t, df in members.items()}
        publish(spark, root, {t: [entry] for t, (entry, _) in written.items()})
        n_dims = sum(n for t, (_, n) in written.items() if t != "dim_date")
        layers.append(("Dimensions", n_entities, n_dims, 0, "customer, product and store members"))

        # Fact: insert only orders not loaded before; keys continue above the stored maximum.
        entered = ("Fact", n_valid)
        loaded = read_version(spark, root, "fct_sales")
        start = 1 if loaded is None else (loaded.agg(F.max("sales_key")).collect()[0][0] or 0) + 1
        dc, dp, ds = (read_table(spark, root, t) for t in ("dim_customer", "dim_product", "dim_store"))
        new_rows = with_order_month(load_fact(valid, dc, dp, ds, loaded=loaded, start_key=start, spread=spread, checked=True))
        if check_fact:
            new_rows = check_fact(new_rows)
        entry, n_fact = write_version(new_rows, root, "fct_sales", partition_by="order_month")
        if n_fact or loaded is None:
            publish(spark, root, {"fct_sales": [*snapshot(spark, root).get("fct_sales", []), entry]})
        layers.append(("Fact", n_valid, n_fact, 0, "new orders loaded"))
    except Exception as error:
        layers.append((*entered, 0, 0, f"stopped by {type(error).__name__}"))
        append_audit(spark, root, pipeline, run_ts, layers, failed=True)
        raise
    finally:
        for kept in [*unknown, *([] if classified is None else [classified])]:
            kept.unpersist()
    append_audit(spark, root, pipeline, run_ts, layers)
    return table_counts(spark, root)


def with_order_month(fact: DataFrame) -> DataFrame:
    """Fact rows with the month (yyyymm) that the stored table is partitioned by."""
    return fact.withColumn("order_month", (F.col("date_key") / 100).cast("int"))


def append_audit(spark: SparkSession, root: str, pipeline: str, run_ts: datetime, layers: list[tuple],
                 failed: bool = False) -> None:
    """Append one audit row per layer, after the layer writes; ids continue the stored maximum.

    With ``failed``, the last layer is the one that stopped the load.
    """
    start = (read_table(spark, root, "pipeline_audit").agg(F.max("audit_id")).collect()[0][0] or 0) + 1
    rows = [
        (start + i, pipeline, layer, i_n, o_n, r_n,
         "FAILED" if failed and i == len(layers) - 1 else audit_status(i_n, o_n, r_n), run_ts, comment)
        for i, (layer, i_n, o_n, r_n, comment) in enumerate(layers)
    ]
    entry, _ = write_version(spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1), root, "pipeline_audit")
    publish(spark, root, {"pipeline_audit": [*snapshot(spark, root).get("pipeline_audit", []), entry]})


def table_counts(spark: SparkSession, root: str, tables: list[str] = WRITTEN_TABLES) -> DataFrame:
    """(table_name, record_count) of written tables, counted from the files."""
    parts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
        .select(F.lit(t).alias("table_name"), "record_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_warehouse_job(spark: SparkSession, source_dir: str, root: str | None = None,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load a fresh warehouse (or ``root``) from the four source tables; return the record counts."""
    root = root or work_dir(spark, "warehouse")
    return run_warehouse(spark, read_sources(spark, source_dir), root, run_ts)


def audit_run_job(spark: SparkSession, source_dir: str, root: str | None = None,
                  run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The audit rows one load appends, read back from the audit table."""
    root = root or work_dir(spark, "warehouse")
    run_warehouse(spark, read_sources(spark, source_dir), root, run_ts)
    audit = read_table(spark, root, "pipeline_audit")
    return audit.where(F.col("execution_time") == run_time(run_ts)).select(
        "layer_name", "input_count", "output_count", "rejected_count", "status", "execution_time"
    )


# Daily incremental loads.


def run_daily_loads(spark: SparkSession, src: Sources, root: str, batch_dates: list, run_ts: datetime = DEFAULT_RUN_TS) -> None:
    """One warehouse run per delivery day, in order; each sees every customer, product and store version.

    Existing facts and keys never change; each run appends only orders not loaded before.
    Running a delivery twice appends nothing.
    """
    for day in batch_dates:
        batch = Sources(src.orders.where(F.col("batch_date") == F.lit(day)), src.customers, src.products, src.stores)
        run_warehouse(spark, batch, root, run_ts)


def incremental_fact(valid: DataFrame, dc: DataFrame, dp: DataFrame, ds: DataFrame, spread: Spread | None = None) -> DataFrame:
    """The fact that per-delivery runs in ascending batch_date order end with, computed in one pass.

    An order enters with the first delivery that carries a valid row of it, and the row chosen
    is the load rule's pick among that delivery's valid rows; later deliveries never change it.
    So: restrict each order to its earliest valid delivery, then choose as a single load does.
    Keys follow (load delivery, order_id), as consecutive runs would assign them. The members of valid rows exist, so only
    the columns of a sale are shuffled to them, once the rows are chosen.
    """
    keyed = valid.where("order_id is not null and batch_date is not null")
    partitions = spread.partitions if spread else None
    keyed = keyed.repartition(partitions, "order_id") if partitions else keyed
    first = F.min("batch_date").over(Window.partitionBy("order_id"))
    in_first = keyed.withColumn("__first", first).where(F.col("batch_date") == F.col("__first")).drop("__first")
    chosen = choose_order_rows(in_first).select(*CHOSEN_COLUMNS, "batch_date")
    rows = sale_columns(with_member_keys(chosen, dc, dp, ds, spread), extra=("batch_date",))
    return assign_dense_keys(rows, "sales_key", ["batch_date", "order_id"], partitions=partitions).select(*FACT_COLUMNS, "batch_date")


def incremental_warehouse_runs_job(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Final fact of the daily loads: (order_id, batch_date of the loading run, order_status, amount)."""
    src = read_sources(spark, source_dir)
    so = stage_orders(src.orders, run_ts)
    dc = dim_customer_scd2(stage_customers(src.customers, run_ts)).persist()
    dp = dim_product_scd1(stage_products(src.products, run_ts)).persist()
    ds = dim_store_insert(stage_stores(src.stores, run_ts), run_ts).persist()
    lookups = {"customer_id": src.customers, "product_id": src.products, "store_id": src.stores}
    unknown = [unknown_ids(so, members, key) for key, members in lookups.items()]
    valid, _ = split_valid_rejected(classify_orders(so, *lookups.values(), dedupe=False, unknown=unknown), run_ts)
    return incremental_fact(valid, dc, dp, ds, spread_of(so, "customer_id", "product_id")).select("order_id", "batch_date", "order_status", "amount")


# Line-grain fact priced from order lines.


def load_fact_priced(order_lines: DataFrame, fact: DataFrame, dim_product: DataFrame, run_ts: datetime,
                     loaded: DataFrame | None = None) -> DataFrame:
    """Order lines of loaded orders with surrogate keys and ``sales_amount = quantity x unit_price``.

    Lines whose order is not in the fact, whose product is unknown or null, or whose quantity
    or unit price is null drop out. Lines in ``loaded`` are not loaded again; new keys continue above its largest.
    """
    spread = spread_of(order_lines, "product_id")
    lines = distinct_keyed_rows(order_lines, "order_id", spread.partitions).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("product_id").isNotNull()
    )
    orders = fact.select("order_id", "customer_key", "store_key", "date_key")
    rows = (
        join_members(lines.join(orders, "order_id"), dim_product.select("product_id", "product_key"), "product_id", spread)
        .select(
            "order_id", "line_number", "customer_key", "product_key", "store_key", "date_key", "quantity", "unit_price",
            (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)").alias("sales_amount"),
            run_time(run_ts).alias("load_date"),
        )
    )
    line = ["order_id", "line_number", "product_key", "quantity", "unit_price"]
    start = 1
    if loaded is not None:
        rows = rows.join(loaded.select(line), line, "left_anti")
        start = (loaded.agg(F.max("sales_key")).collect()[0][0] or 0) + 1
    return assign_dense_keys(rows, "sales_key", line, start=start, partitions=spread.partitions).select("sales_key", *rows.columns)


def load_fact_priced_job(spark: SparkSession, source_dir: str, root: str | None = None,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Add the order lines not loaded before to the ``fact_sales`` table under ``root``; return the table."""
    from ledgerloom.plans.star import build_star

    root = root or work_dir(spark, "warehouse")
    s = build_star(read_sources(spark, source_dir), run_ts, with_sales_key=False)
    loaded = read_version(spark, root, "fact_sales")
    new = load_fact_priced(read_source(spark, source_dir, "order_lines"), s.fact, s.dim_product, run_ts, loaded)
    entry, _ = write_version(new, root, "fact_sales")
    publish(spark, root, {"fact_sales": [*snapshot(spark, root).get("fact_sales", []), entry]})
    return read_version(spark, root, "fact_sales")


def create_layers_job(spark: SparkSession, source_dir: str, root: str | None = None,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Create the layer databases and typed tables under a warehouse root, then stage the sources into them.

    Returns (layer, table_name, action, record_count) per table after staging.
    """
    from ledgerloom.sources.layers import create_layers

    root = root or work_dir(spark, "layers")
    prefix = "ll_" + os.path.basename(root).replace("-", "_") + "_"
    created = create_layers(spark, root, replace=False, prefix=prefix)
    src = read_sources(spark, source_dir)
    staged = {
        "stg_orders": stage_orders(src.orders, run_ts), "stg_customers": stage_customers(src.customers, run_ts),
        "stg_products": stage_products(src.products, run_ts), "stg_stores": stage_stores(src.stores, run_ts),
    }
    for name, df in staged.items():
        df.write.insertInto(f"{prefix}stg.{name}", overwrite=True)
    counts = [
        spark.table(f"{prefix}{r['layer']}.{r['table_name']}").agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
        .select(F.lit(r["layer"]).alias("layer"), F.lit(r["table_name"]).alias("table_name"),
                F.lit(r["action"]).alias("action"), "record_count")
        for r in created.collect()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Single-table jobs of the load, each over the whole source extract: write the table, return it as stored.


def dim_customer_scd2_job(spark: SparkSession, source_dir: str, root: str | None = None,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    root = root or work_dir(spark, "warehouse")
    staged = stage_customers(read_source(spark, source_dir, "src_customers"), run_ts)
    return store(dim_customer_scd2(staged, read_version(spark, root, "dim_customer")), root, "dim_customer")


def dim_product_scd1_job(spark: SparkSession, source_dir: str, root: str | None = None,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    root = root or work_dir(spark, "warehouse")
    staged = stage_products(read_source(spark, source_dir, "src_products"), run_ts)
    return store(dim_product_scd1(staged, read_version(spark, root, "dim_product")), root, "dim_product")


def dim_store_insert_job(spark: SparkSession, source_dir: str, root: str | None = None,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    root = root or work_dir(spark, "warehouse")
    staged = stage_stores(read_source(spark, source_dir, "src_stores"), run_ts)
    return store(dim_store_insert(staged, run_ts, read_version(spark, root, "dim_store")), root, "dim_store")


def dim_date_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return store(dim_date(read_source(spark, source_dir, "src_orders")), root or work_dir(spark, "warehouse"), "dim_date")


def load_fact_job(spark: SparkSession, source_dir: str, root: str | None = None,
                  run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    from ledgerloom.plans.star import build_star

    fact = with_order_month(build_star(read_sources(spark, source_dir), run_ts).fact)
    stored = store(fact, root or work_dir(spark, "warehouse"), "fct_sales", partition_by="order_month")
    return stored.select(FACT_COLUMNS)


def recover_failed_load_job(spark: SparkSession, source_dir: str, root: str | None = None,
                            run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """A recovery drill: one load is stopped while it writes the fact, the next one completes it.

    Returns the audit rows of both runs: (run_no, layer_name, input_count, output_count, rejected_count, status).
    """
    root = root or work_dir(spark, "warehouse")
    sources = read_sources(spark, source_dir)

    def fail(rows: DataFrame) -> DataFrame:
        stop = F.raise_error(F.lit("recovery drill: the fact load is stopped")).cast("bigint")
        return rows.withColumn("sales_key", F.when(F.col("sales_key") % 2 == 1, stop).otherwise(F.col("sales_key")))

    try:
        run_warehouse(spark, sources, root, run_ts, check_fact=fail)
    except (PySparkException, Py4JError) as error:
        if "recovery drill" not in str(error):
            raise
    run_warehouse(spark, sources, root, run_ts)
    audit = read_table(spark, root, "pipeline_audit")
    run_no = F.ceil(F.col("audit_id") / 5).cast("int")
    return audit.select(run_no.alias("run_no"), "layer_name", "input_count", "output_count", "rejected_count", "status")
