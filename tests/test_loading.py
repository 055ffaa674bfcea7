import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from record_helpers import assert_matches_sql, folders, frame, rows_of
from ledgerline.operators.tables import (
    LOAD_TYPED_SQL,
    apply_defaults,
    conform,
    delete_restrict,
    load_typed,
    post_defaults,
)
from ledgerline.plans import cleaning as jobs
from ledgerline.sources.schemas import HOMEOWNER, POST, WORKER
from test_attendance import visits

# made-up tax ids for the test; worker 4 repeats worker 2's, owner 3 repeats owner 1's
WORKERS = [(1, "w1", "70000000001"), (2, "w2", "70000000002"), (3, "w3", "70000000003"), (4, "w4", "70000000002")]
OWNERS = [(1, "o1", "80000000001"), (2, "o2", "80000000002"), (3, "o3", "80000000001")]
HOMES = [(home, owner, "City", "District", "Street", None, 40, 2) for home, owner in [(1, 2), (2, 1), (3, 3), (4, 1), (5, 2)]]


def brute_trigger(jobs_, year, threshold):
    kept, state = {}, {}
    for jid, worker, job_date, done, written in sorted(jobs_, key=lambda r: (r[4], r[0])):
        t, d = state.get(worker, (0, 0))
        if job_date.year == year:
            t2, d2 = t + 1, d + int(done)
            ok = t2 > 0 and 100 * d2 >= threshold * t2
            if ok:
                state[worker] = (t2, d2)
        else:
            ok = t > 0 and 100 * d >= threshold * t
        kept[jid] = ok
    return kept


def test_conform_and_defaults(spark):
    raw = spark.createDataFrame([("a  ", 1, " 007 ")], "name string, id int, tax_id string")
    typed = conform(raw, WORKER, fixed_length=("tax_id",)).collect()[0]
    assert (typed.id, typed.name, typed.tax_id) == (1, "a  ", " 007")
    with pytest.raises(ValueError):
        conform(raw.drop("tax_id"), WORKER)
    stacked = load_typed({"worker": (raw, WORKER), "homeowner": (raw, HOMEOWNER)})
    assert sorted(r.table_name for r in stacked.collect()) == ["homeowner", "worker"]
    posts = spark.createDataFrame([(1, "t", None)], "id long, title string, body string")
    filled = apply_defaults(posts, POST, post_defaults("2025-01-01 00:00:00")).collect()[0]
    assert filled.shared is False and filled.published_at == dt.datetime(2025, 1, 1) and filled.body is None
    full = frame(spark, "post", [(1, None, "t", None, None)])
    assert rows_of(apply_defaults(full, POST, post_defaults("2025-01-01 00:00:00"))) == rows_of(full)


def test_delete_restrict_blocks_referenced(spark):
    parent = frame(spark, "worker", [(1, "a", "1"), (2, "b", "2"), (3, "c", "3")])
    keys = spark.createDataFrame([(1,), (2,)], "id long")
    children = visits(spark).filter(F.col("worker_id") == 1)
    remaining, report = delete_restrict(parent, keys, [(children, "worker_id")])
    assert {r.id: (r.referencing_rows, r.outcome) for r in report.collect()} == {1: (3, "blocked"), 2: (0, "deleted")}
    assert sorted(r.id for r in remaining.collect()) == [1, 3]


@pytest.mark.parametrize("folder", folders())
def test_loads_match_sql(spark, folder, tmp_path):
    out = str(tmp_path)
    assert_matches_sql(jobs.load_validated_run(spark, folder, out_dir=out), folder, jobs.LOAD_VALIDATED_SQL)
    assert_matches_sql(jobs.cleaning_load_run(spark, folder, out_dir=out), folder, jobs.CLEANING_LOAD_RUN_SQL)
    assert_matches_sql(jobs.load_typed_report(spark, folder), folder, LOAD_TYPED_SQL)


def test_load_splits_every_row(spark, sf_small, tmp_path):
    from ledgerline.plans.common import Run

    run = Run(spark, "split", str(tmp_path))
    loaded = jobs.validated_load(spark, sf_small, run)
    for name in ("worker", "homeowner", "residence"):
        total = spark.read.parquet(f"{sf_small}/{name}.parquet").count()
        checked = loaded[f"{name}_checked"]
        rejected = checked.filter(F.size("_violations") > 0).count()
        assert checked.count() == total
        assert loaded[name].count() + rejected == total


def test_clean_time_clock_loads_and_writes(spark, tmp_path):
    from ledgerline.plans import timeclock as clock_jobs

    src = tmp_path / "src"
    frame(spark, "employee", [(1, "a", "p"), (2, "b", "p")]).write.parquet(str(src / "employee.parquet"))
    frame(spark, "shift", [(1, None, None, 1), (1, None, None, 1), (2, None, None, None)]).write.parquet(
        str(src / "shift.parquet")
    )
    report = {r.table_name: (r.violations, r.loaded) for r in clock_jobs.timeclock_load_run(spark, str(src), str(tmp_path / "out")).collect()}
    assert report == {"employee": (0, True), "shift": (0, True)}
    (run,) = list((tmp_path / "out" / "timeclock_load").iterdir())
    assert spark.read.parquet(str(run / "shift")).count() == 3
    frame(spark, "employee", [(1, None, "p")]).write.mode("overwrite").parquet(str(src / "employee.parquet"))
    report = {r.table_name: (r.violations, r.loaded) for r in clock_jobs.timeclock_load_run(spark, str(src), str(tmp_path / "out2")).collect()}
    assert report == {"employee": (1, False), "shift": (2, False)}
