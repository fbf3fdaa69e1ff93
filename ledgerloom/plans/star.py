"""The star schema computed from the four source extracts in one session.

``build_star`` wires staging -> quarantine -> dimensions -> fact as one lazy plan. The
dimensions, which the fact and the reports both read, are persisted (memory, spilling to
disk) so each is computed once; on executor loss Spark recomputes lost blocks from lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.lookup import spread_of
from ledgerloom.plans import DEFAULT_RUN_TS
from ledgerloom.plans.dimensions import dim_customer_scd2, dim_date, dim_product_scd1, dim_store_insert
from ledgerloom.plans.fact import load_fact
from ledgerloom.plans.quarantine import classify_orders, split_valid_rejected, well_formed_orders
from ledgerloom.plans.staging import stage_customers, stage_orders, stage_products, stage_stores
from ledgerloom.sources.tables import read_source


@dataclass
class Sources:
    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame


@dataclass
class Star:
    stg_orders: DataFrame
    stg_customers: DataFrame
    stg_products: DataFrame
    stg_stores: DataFrame
    valid: DataFrame
    rejected: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame
    fact: DataFrame


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(
        orders=read_source(spark, source_dir, "src_orders"),
        customers=read_source(spark, source_dir, "src_customers"),
        products=read_source(spark, source_dir, "src_products"),
        stores=read_source(spark, source_dir, "src_stores"),
    )


def build_dimensions(src: Sources, run_ts: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    sc, sp, ss = (stage_customers(src.customers, run_ts), stage_products(src.products, run_ts),
                  stage_stores(src.stores, run_ts))
    return dim_customer_scd2(sc).persist(), dim_product_scd1(sp).persist(), dim_store_insert(ss, run_ts).persist()


def build_star(src: Sources, run_ts: datetime = DEFAULT_RUN_TS, with_sales_key: bool = True,
               carried: Sequence[str] = ()) -> Star:
    """Every layer of one load as DataFrames. Dimensions, read by the fact and the reports, are persisted.

    They hold every customer, product and store of the extracts, so the fact's joins with them also check the references.
    """
    so = stage_orders(src.orders, run_ts)
    sc, sp, ss = (stage_customers(src.customers, run_ts), stage_products(src.products, run_ts),
                  stage_stores(src.stores, run_ts))
    spread = spread_of(so, "customer_id", "product_id")
    classified = classify_orders(so, src.customers, src.products, src.stores, partitions=spread.partitions)
    valid, rejected = split_valid_rejected(classified, run_ts)
    dc, dp, ds = dim_customer_scd2(sc).persist(), dim_product_scd1(sp).persist(), dim_store_insert(ss, run_ts).persist()
    fact = load_fact(well_formed_orders(so), dc, dp, ds, with_sales_key=with_sales_key, spread=spread, carried=carried)
    return Star(so, sc, sp, ss, valid, rejected, dc, dp, ds, dim_date(src.orders), fact)


def star_from(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
              with_sales_key: bool = False, carried: Sequence[str] = ()) -> Star:
    """The star for reports: by default without sales keys, which no report reads.

    Sales have the ``carried`` columns of their customers and products, which reports then need not join again.
    """
    return build_star(read_sources(spark, source_dir), run_ts, with_sales_key, carried)
