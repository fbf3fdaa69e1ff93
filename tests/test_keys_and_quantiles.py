"""Dense keys and exact quantiles agree with a single-machine computation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import keys
from ledgerloom.operators.keys import assign_dense_keys
from ledgerloom.operators.quantiles import exact_quantiles
from ledgerloom.plans import DEFAULT_RUN_TS
from ledgerloom.plans.quarantine import parsed_orders
from ledgerloom.plans.staging import stage_orders
from tests import rows as made_rows


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_keys_follow_the_order_without_gaps(spark, partitions):
    rnd = random.Random(partitions)
    # A third of the rows share one leading value, and some leading values are null.
    rows = [(rnd.choice([7, 7, 7, None, rnd.randint(0, 50)]), i) for i in range(600)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    got = assign_dense_keys(df, "k", ["a", "b"], start=10, partitions=partitions).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    by_row = {(r["a"], r["b"]): r["k"] for r in got}
    assert [by_row[r] for r in expected] == list(range(10, 10 + len(rows)))


def test_one_leading_value_spreads_over_tasks(spark):
    df = spark.range(4000).select(F.lit(7).alias("a"), F.col("id").alias("b"))
    keyed = assign_dense_keys(df, "k", ["a", "b"], partitions=8)
    assert keyed.where("k != b + 1").count() == 0
    assert keyed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 2000


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_dense_keys(df, "k", ["a"]).count() == 0


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_quantiles_match_numpy_linear_interpolation(spark, accuracy):
    rnd = random.Random(accuracy)
    vals = [rnd.choice([5.0, 5.0, rnd.uniform(-100, 100)]) for _ in range(3000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    n, q = exact_quantiles(df, F.col("v"), probs, accuracy=accuracy)
    clean = np.array([v for v in vals if v is not None])
    assert n == len(clean)
    for p in probs:
        assert q[p] == pytest.approx(float(np.quantile(clean, p)), abs=1e-9)


def test_exact_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, F.col("v"), [0.5]) == (0, {0.5: None})


def test_order_rows_are_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    src = made_rows.sources(spark)
    staged = stage_orders(src.orders, DEFAULT_RUN_TS)
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 1)
    expected = staged.count()
    assert expected > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parsed_orders(staged).rdd.getNumPartitions() == expected
