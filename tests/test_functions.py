import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from record_helpers import rows_of
from ledgerline.functions import assign_ids, explode_count, latest_per_key, running_scan, spread_rows


def test_assign_ids_are_dense_and_ordered(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10**9), 3000)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "a long, b long")
    want = {k: 100 + i + 1 for i, k in enumerate(sorted(keys))}
    for parts, buckets in ((1, 1), (5, 8), (13, 40)):
        got = {r.a: r.id for r in assign_ids(df.repartition(parts), ["a"], 100, buckets=buckets).collect()}
        assert got == want


def test_assign_ids_with_ties_on_the_lead_column(spark):
    df = spark.createDataFrame([(k // 10, k % 10) for k in range(500)], "a long, b long")
    ids = sorted((r.a, r.b, r.id) for r in assign_ids(df, ["a", "b"], 0, buckets=16).collect())
    assert [i for _, _, i in ids] == list(range(1, 501))


def test_assign_ids_spread_a_hot_lead_value(spark):
    df = spark.createDataFrame([(7 if k % 10 else k, k) for k in range(4000)], "a long, b long")
    numbered = assign_ids(df, ["a", "b"], 0, buckets=8)
    assert sorted(r.id for r in numbered.collect()) == list(range(1, 4001))
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "_id_bucket" in plan and "filter(array(" not in plan


def test_spread_rows_are_not_merged_into_few_tasks(spark):
    df = spark.range(1000)
    tasks = spread_rows(df, "id").groupBy("id", F.spark_partition_id().alias("task")).count()
    assert tasks.count() == 1000
    assert tasks.select("task").distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_running_scan_keeps_rows_without_a_group(spark):
    df = spark.createDataFrame([(None, 1, 5, 0), (None, 2, 6, None), (3, 1, 1, 0)], "g long, t long, v long, b long")
    got = {(r.g, r.t): r.run_v for r in running_scan(df, ["g"], ["t"], "b", ["v"]).collect()}
    assert got.keys() == {(None, 1), (None, 2), (3, 1)}


def test_explode_count(spark):
    df = spark.createDataFrame([(1, 7), (2, 0), (3, None), (4, -2), (5, 3)], "k long, n int")
    got = rows_of(explode_count(df, "n", "i", chunk_size=3, spread_by=["k"]).select("k", "i"))
    assert got == {(1, i): 1 for i in range(1, 8)} | {(5, i): 1 for i in range(1, 4)}


@pytest.mark.parametrize("how,inclusive", [("sum", True), ("sum", False), ("min", True), ("min", False)])
def test_running_scan_equals_one_window(spark, how, inclusive):
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 3), t, rnd.randint(-5, 5)) for t in rnd.sample(range(100000), 2000)]
    df = spark.createDataFrame(rows, "g long, t long, v long").withColumn("b", F.floor(F.col("t") / 997))
    agg = {"sum": F.sum, "min": F.min}[how]
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    plain = df.withColumn("want", agg("v").over(w))
    if how == "sum":
        plain = plain.withColumn("want", F.coalesce("want", F.lit(0)))
    got = running_scan(df, ["g"], ["t"], "b", ["v"], how, inclusive)
    joined = got.join(plain.select("g", "t", "want"), ["g", "t"])
    assert joined.count() == 2000
    assert joined.filter(~F.col("run_v").eqNullSafe(F.col("want"))).count() == 0


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")], "k long, t long, v string")
    assert rows_of(latest_per_key(df, ["k"], "t")) == {(1, 3, "c"): 1, (2, 5, "x"): 1}
