"""The warehouse load on small made-up extracts: quarantine, dimensions, fact and reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.dimensions import dim_customer_scd2, dim_product_scd1, dim_store_insert
from ledgerloom.plans.star import Sources, build_star
from ledgerloom.plans.staging import stage_customers
from ledgerloom.plans.warehouse import WRITTEN_TABLES, incremental_fact, load_fact_priced, run_daily_loads, run_warehouse, table_counts
from ledgerloom.plans.fact import with_member_keys
from ledgerloom.plans.quarantine import classify_orders, split_valid_rejected, unknown_ids
from ledgerloom.plans.staging import stage_orders, stage_products, stage_stores
from ledgerloom.sources.layers import create_layers, read_table, table_location
from ledgerloom.operators.scd import scd3_current_previous, scd2_versions
from tests import rows

RUN = dt.datetime(2026, 3, 1, 2)


def test_quarantine_reasons_and_partition(spark):
    src = rows.sources(spark)
    star = build_star(src, RUN)
    reasons = {(r["order_id"], r["rejection_reason"]) for r in star.rejected.collect()}
    assert reasons == {
        (1003, "Invalid order date"), (1004, "Invalid quantity"), (1005, "Customer not found"),
        (1006, "Product not found"), (1007, "Store not found"), (1008, "Invalid amount"),
        (1009, "Invalid amount"), (1010, "Invalid order date"),
    }
    distinct = src.orders.distinct().count()
    assert star.valid.count() + star.rejected.count() == distinct


def test_customer_history_keys_and_intervals(spark):
    dim = dim_customer_scd2(stage_customers(rows.sources(spark).customers, RUN)).orderBy("customer_key").collect()
    assert [r["customer_key"] for r in dim] == list(range(1, len(dim) + 1))
    by_id = {}
    for r in dim:
        by_id.setdefault(r["customer_id"], []).append(r)
    assert [r["city"] for r in by_id[2]] == ["Rome", "Milan", "Rome"]          # no-op version dropped
    assert [r["email"] for r in by_id[1]] == ["ann@x.example"] and by_id[1][0]["customer_name"] == "Ann Lee"
    assert len(by_id[3]) == 1 and by_id[3][0]["city"] == "Lima"               # tie keeps the greater tuple
    assert [r["city"] for r in by_id[4]] == ["Kyiv", None]                    # change to null is a change
    for versions in by_id.values():
        assert sum(r["is_current"] for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a["effective_to"] == b["effective_from"] and a["effective_to"] > a["effective_from"]


def test_type1_and_insert_only_dimensions(spark):
    src = rows.sources(spark)
    prod = {r["product_id"]: r for r in dim_product_scd1(stage_products(src.products, RUN)).collect()}
    assert float(prod[10]["price"]) == 35.0 and prod[10]["category"] == "Home & Kitchen"
    store = {r["store_id"]: r for r in dim_store_insert(stage_stores(src.stores, RUN), RUN).collect()}
    assert store[100]["region"] == "North" and store[100]["store_name"] == "North Hall"


def test_type3_city(spark):
    staged = stage_customers(rows.sources(spark).customers, RUN)
    v = scd2_versions(staged, "customer_id", ["customer_name", "email", "city", "country"], "updated_at")
    got = {r["customer_id"]: (r["current_city"], r["previous_city"]) for r in scd3_current_previous(v, "customer_id", "city").collect()}
    assert got[2] == ("Rome", "Milan") and got[4] == (None, "Kyiv") and got[1] == ("Oslo", None)


def test_fact_uses_latest_valid_row_and_current_keys(spark):
    star = build_star(rows.sources(spark), RUN)
    fact = {r["order_id"]: r for r in star.fact.collect()}
    assert set(fact) == {1000, 1001, 1002, 1011, 1012}
    assert fact[1002]["order_status"] == "Completed" and fact[1002]["quantity"] == 3
    current = {r["customer_key"] for r in star.dim_customer.where("is_current").collect()}
    assert {r["customer_key"] for r in fact.values()} <= current
    assert sorted(r["sales_key"] for r in fact.values()) == [1, 2, 3, 4, 5]


def test_run_twice_changes_nothing_and_audit_balances(spark, scratch):
    src = rows.sources(spark)
    first = {r["table_name"]: r["record_count"] for r in run_warehouse(spark, src, scratch, RUN).collect()}
    fact1 = sorted(tuple(r) for r in read_table(spark, scratch, "fct_sales").collect())
    second = {r["table_name"]: r["record_count"] for r in run_warehouse(spark, src, scratch, RUN).collect()}
    fact2 = sorted(tuple(r) for r in read_table(spark, scratch, "fct_sales").collect())
    assert first == second and fact1 == fact2 and first["fct_sales"] == 5
    audit = spark.read.parquet(table_location(scratch, "pipeline_audit")).collect()
    assert len(audit) == 10
    for a in audit:
        assert a["output_count"] + a["rejected_count"] <= a["input_count"] and a["status"] == "SUCCESS"


def test_known_unknown_ids_spare_orders_the_shuffles_of_look_ups(spark):
    src = rows.sources(spark)
    staged, lookups = stage_orders(src.orders, RUN), (src.customers, src.products, src.stores)
    unknown = [unknown_ids(staged, m, k) for m, k in zip(lookups, ("customer_id", "product_id", "store_id"), strict=True)]
    got = classify_orders(staged, *lookups, partitions=3, unknown=unknown)
    shuffles, cached = 0, None
    for line in got._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cached is None or depth <= cached:
            cached = depth if "InMemoryRelation" in line else None
            shuffles += "Exchange hashpartitioning" in line
    assert shuffles == 1
    assert sorted(map(str, got.collect())) == sorted(map(str, classify_orders(staged, *lookups).collect()))


def test_daily_loads_equal_the_one_pass_incremental_fact(spark, scratch):
    src = rows.sources(spark)
    days = sorted({r["batch_date"] for r in src.orders.select("batch_date").collect()})
    run_daily_loads(spark, src, scratch, days, RUN)
    looped = read_table(spark, scratch, "fct_sales").collect()
    so = stage_orders(src.orders, RUN)
    valid, _ = split_valid_rejected(classify_orders(so, src.customers, src.products, src.stores), RUN)
    dc = dim_customer_scd2(stage_customers(src.customers, RUN))
    dp = dim_product_scd1(stage_products(src.products, RUN))
    ds = dim_store_insert(stage_stores(src.stores, RUN), RUN)
    one_pass = incremental_fact(valid, dc, dp, ds).collect()
    def key(r):
        return (r["order_id"], r["sales_key"], r["order_status"], r["amount"])

    assert sorted(map(key, looped)) == sorted(map(key, one_pass))
    # Order 1002 entered with its first delivery, while still pending.
    assert {r["order_id"]: r["order_status"] for r in looped}[1002] == "Pending"
    again = table_counts(spark, scratch, ["fct_sales"]).collect()[0]["record_count"]
    run_daily_loads(spark, src, scratch, days[-2:], RUN)
    assert table_counts(spark, scratch, ["fct_sales"]).collect()[0]["record_count"] == again


def test_daily_loads_in_one_pass_look_up_only_the_columns_of_a_sale(spark, monkeypatch):
    star, seen = build_star(rows.sources(spark), RUN), []

    def with_keys(orders, *dimensions):
        seen.extend(orders.columns)
        return with_member_keys(orders, *dimensions)

    monkeypatch.setattr("ledgerloom.plans.warehouse.with_member_keys", with_keys)
    incremental_fact(star.valid, star.dim_customer, star.dim_product, star.dim_store)
    assert "order_id" in seen and not {"updated_at", "order_type", "order_date", "amount"} & set(seen)


def test_empty_sources_load_nothing(spark, scratch):
    src = rows.sources(spark)
    empty = Sources(src.orders.limit(0), src.customers, src.products, src.stores)
    counts = {r["table_name"]: r["record_count"] for r in run_warehouse(spark, empty, scratch, RUN).collect()}
    assert counts["fct_sales"] == 0 and counts["rejected_orders"] == 0 and counts["dim_customer"] > 0
    assert read_table(spark, scratch, "fct_sales").where(F.col("order_id").isNotNull()).count() == 0


def test_keys_survive_new_members_with_smaller_ids(spark, scratch):
    src = rows.sources(spark)
    late = Sources(src.orders, src.customers.where("customer_id <> 1"), src.products.where("product_id <> 10"),
                   src.stores.where("store_id <> 100"))
    run_warehouse(spark, late, scratch, RUN)
    before = {t: {tuple(r[1:3]): r[0] for r in read_table(spark, scratch, t).select(k, n, n2).collect()}
              for t, k, n, n2 in [("dim_customer", "customer_key", "customer_id", "effective_from"),
                                  ("dim_product", "product_key", "product_id", "product_id"),
                                  ("dim_store", "store_key", "store_id", "store_id")]}
    run_warehouse(spark, src, scratch, RUN)
    for t, k, n, n2 in [("dim_customer", "customer_key", "customer_id", "effective_from"),
                        ("dim_product", "product_key", "product_id", "product_id"),
                        ("dim_store", "store_key", "store_id", "store_id")]:
        after = {tuple(r[1:3]): r[0] for r in read_table(spark, scratch, t).select(k, n, n2).collect()}
        for member, key in before[t].items():
            assert after[member] == key
        assert sorted(after.values()) == list(range(1, len(after) + 1))
        assert min(after[m] for m in after if m not in before[t]) > max(before[t].values())


def contents(spark, root):
    """All published rows of every table but the audit."""
    return {t: sorted(map(tuple, read_table(spark, root, t).collect()), key=repr) for t in WRITTEN_TABLES}


def test_a_stopped_load_is_audited_shows_no_partial_fact_and_is_completed_by_the_next(spark, scratch):
    src, root = rows.sources(spark), f"{scratch}/stopped"
    run_warehouse(spark, src, f"{scratch}/whole", RUN)

    def bad_row(fact):
        return fact.withColumn("amount", F.when(F.col("order_id") == 1002, F.raise_error(F.lit("bad row")).cast("decimal(14,2)")).otherwise(F.col("amount")))

    with pytest.raises(Exception, match="bad row"):
        run_warehouse(spark, src, root, RUN, check_fact=bad_row)
    assert read_table(spark, root, "fct_sales").count() == 0 and read_table(spark, root, "dim_customer").count() > 0
    run_warehouse(spark, src, root, RUN)
    assert contents(spark, root) == contents(spark, f"{scratch}/whole")
    audit = [tuple(r) for r in read_table(spark, root, "pipeline_audit").orderBy("audit_id").select("layer_name", "output_count", "status").collect()]
    assert [a[2] for a in audit] == ["SUCCESS"] * 4 + ["FAILED"] + ["SUCCESS"] * 5
    assert audit[4] == ("Fact", 0, "FAILED") and audit[9] == ("Fact", 5, "SUCCESS") and audit[:4] == audit[5:9]


def test_rejects_of_earlier_deliveries_stay(spark, scratch):
    src = rows.sources(spark)
    days = [dt.date(2024, 4, d) for d in (2, 3, 4)]

    def load(*batch):
        run_warehouse(spark, Sources(src.orders.where(F.col("batch_date").isin(*batch)), src.customers, src.products, src.stores), scratch, RUN)
        return sorted((r.order_id, r.batch_date) for r in read_table(spark, scratch, "rejected_orders").collect())

    assert load(*days[:2]) == [(1003, days[0]), (1004, days[1])]
    # A day delivered again replaces its own rejects only.
    assert load(*days[1:]) == [(1003, days[0]), (1004, days[1]), (1005, days[2])]


def test_a_second_load_of_order_lines_adds_only_new_ones(spark):
    star = build_star(rows.sources(spark), RUN)
    lines = rows.order_lines(spark)
    first = load_fact_priced(lines.where("order_id <> 1000"), star.fact, star.dim_product, RUN)
    second = load_fact_priced(lines, star.fact, star.dim_product, RUN, loaded=first)
    assert {r.order_id for r in second.collect()} == {1000}
    assert {r.sales_key for r in second.collect()} == {first.count() + 1, first.count() + 2}


def test_layers_created_anew_are_empty(spark, scratch):
    prefix = f"anew_{scratch[-6:].replace('-', '_').lower()}_"
    create_layers(spark, scratch, prefix=prefix)
    stores = stage_stores(rows.sources(spark).stores, RUN)
    stores.write.insertInto(f"{prefix}stg.stg_stores")
    load_fact = build_star(rows.sources(spark), RUN).fact.withColumn("order_month", F.lit(202403))
    load_fact.write.insertInto(f"{prefix}fct.fct_sales")
    create_layers(spark, scratch, prefix=prefix)
    assert spark.table(f"{prefix}stg.stg_stores").count() == 3
    assert {r.action for r in create_layers(spark, scratch, replace=True, prefix=prefix).collect()} == {"replaced"}
    assert spark.table(f"{prefix}stg.stg_stores").count() == 0 and spark.table(f"{prefix}fct.fct_sales").count() == 0
