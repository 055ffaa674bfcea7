"""Loading delivery by delivery ends as one full load does."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.cleaning import LOADED_ROWS_SQL
from ledgerline.plans.common import Run
from ledgerline.plans.deliveries import RecordStore, load_deliveries
from ledgerline.sources.tables import read_table
from record_helpers import assert_matches_sql, folders, frame

DAY = dt.date(2024, 5, 2)


def image(i, worker, home, hour, paid="9.00"):
    return (i, worker, home, DAY, True, None, Decimal(paid), dt.datetime(2024, 5, 3, hour))


def test_waiting_replaced_and_repeated_rows(spark, tmp_path):
    def people(name, *rows):
        return {name: frame(spark, name, [(i, f"p{i}", tax) for i, tax in rows])}

    def homes(*rows):
        return {"residence": frame(spark, "residence", [(i, owner, "City", "District", "Street", None, 1, 1) for i, owner in rows])}

    def images(*rows):
        return {"cleaning": frame(spark, "cleaning", list(rows))}

    store = RecordStore(Run(spark, "test", str(tmp_path)), buckets=4)

    def ids(name):
        return sorted(r.id for r in store.stored(name).collect())

    # job 1 and home 5 come before what they refer to
    first = people("worker", (1, "11"), (2, "11 ")) | homes((5, 7), (6, 8)) | images(image(1, 1, 5, 3), image(2, 2, 5, 3))
    store.add(first)
    assert (ids("worker"), ids("residence"), ids("cleaning")) == ([1], [], [])
    store.add(people("homeowner", (7, "70")))
    assert (ids("residence"), ids("cleaning")) == ([5], [1])
    store.add(first)
    assert (ids("worker"), ids("residence"), ids("cleaning")) == ([1], [5], [1])
    # a newer image that breaks a rule takes the job out; an older one arriving late does not bring it back
    store.add(images(image(1, 1, 5, 9, "-1.00")))
    assert ids("cleaning") == []
    store.add(images(image(1, 1, 5, 5)) | people("worker", (3, "11"), (4, "44")))
    assert (ids("worker"), ids("cleaning")) == ([1, 4], [])
    store.add(images(image(1, 4, 5, 10)))
    assert [(r.id, r.worker_id, r.paid) for r in store.stored("cleaning").collect()] == [(1, 4, Decimal("9.00"))]


def test_stored_rows_are_not_moved(spark, tmp_path):
    store = RecordStore(Run(spark, "test", str(tmp_path)), buckets=16)
    store.add({"worker": frame(spark, "worker", [(i, "w", str(i)) for i in range(200)])})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = spark.range(50).join(store.stored("worker"), "id", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


@pytest.mark.parametrize("folder", folders())
def test_equals_a_full_load(spark, folder, tmp_path):
    cut = [{}, {}, {}]
    for name in ("worker", "homeowner", "residence", "cleaning"):
        rows = read_table(spark, folder, name)
        middle, late = rows.approxQuantile("id", [0.3, 0.7], 0.01)
        part = F.when(F.col("id") <= middle, 0).when(F.col("id") <= late, 1).otherwise(2)
        if name in ("residence", "cleaning"):
            part = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
        for number in range(3):
            cut[number][name] = rows.filter(part == number)
    assert_matches_sql(load_deliveries(spark, [*cut, cut[1]], out_dir=str(tmp_path)), folder, LOADED_ROWS_SQL)
