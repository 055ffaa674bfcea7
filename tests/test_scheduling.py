import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from record_helpers import assert_matches_sql, folders, frame
from ledgerline.functions import monthly_visit
from ledgerline.operators import scheduling
from ledgerline.plans import cleaning as jobs

AS_OF = "2025-01-01"
T0 = dt.datetime(2024, 12, 1)


def request(rid, period, until=None, n=None, anchor=None, worker=1, residence=1):
    return (rid, worker, residence, period, until, n, anchor, T0)


def step_month(d: dt.date) -> dt.date:
    """One calendar month later, clamped to the month's last day."""
    year, month = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def test_month_ends_carry_over(spark):
    reqs = frame(spark, "schedule_request", [request(1, "monthly", n=3, anchor=dt.date(2024, 1, 31))])
    dates = [r.job_date for r in scheduling.schedule_count(reqs, AS_OF).orderBy("occurrence").collect()]
    assert dates == [dt.date(2024, 2, 29), dt.date(2024, 3, 29), dt.date(2024, 4, 29)]


def test_fortnights_until_inclusive(spark):
    reqs = frame(
        spark,
        "schedule_request",
        [request(1, "fortnightly", until=dt.date(2024, 1, 29), anchor=dt.date(2024, 1, 1))],
    )
    rows = scheduling.schedule_until(reqs, AS_OF).orderBy("occurrence").collect()
    assert [(r.occurrence, r.job_date) for r in rows] == [(1, dt.date(2024, 1, 15)), (2, dt.date(2024, 1, 29))]
    assert all(r.done is False and str(r.paid) == "0.00" for r in rows)


def test_guards_and_bad_periods(spark):
    reqs = frame(
        spark,
        "schedule_request",
        [
            request(1, "monthly", n=0),
            request(2, "monthly", n=-1),
            request(3, "monthly", n=None),
            request(4, "Monthly", n=2),
            request(5, " monthly", n=2),
            request(6, "weekly", n=0),
            request(7, None, n=2),
            request(8, "fortnightly", until=dt.date(2020, 1, 1)),
            request(9, "fortnightly", n=2),
        ],
    )
    counted = scheduling.schedule_count(reqs, AS_OF).collect()
    assert sorted((r.request_id, r.job_date) for r in counted) == [
        (9, dt.date(2025, 1, 15)),
        (9, dt.date(2025, 1, 29)),
    ]
    assert scheduling.schedule_until(reqs, AS_OF).count() == 0
    rejected = {r.request_id for r in scheduling.rejected_requests(reqs).collect()}
    assert rejected == {4, 5, 6, 7}


def test_monthly_dates_equal_stepping(spark):
    anchors = spark.range(0, 4 * 365 + 1).select(
        F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).alias("anchor")
    )
    steps = anchors.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(60))))
    got = {
        (r.anchor, r.k): r.d
        for r in steps.select("anchor", "k", monthly_visit(F.col("anchor"), F.col("k")).alias("d")).collect()
    }
    assert len(got) == 1461 * 60
    for anchor in {a for a, _ in got}:
        d = anchor
        for k in range(1, 61):
            d = step_month(d)
            assert got[(anchor, k)] == d, (anchor, k)


def test_huge_counts_are_split(spark):
    reqs = frame(spark, "schedule_request", [request(1, "fortnightly", n=25_000, anchor=dt.date(2000, 1, 1))])
    visits = scheduling.schedule_count(reqs, AS_OF)
    stats = visits.agg(F.count("*"), F.countDistinct("occurrence"), F.min("occurrence"), F.max("occurrence")).first()
    assert tuple(stats) == (25_000, 25_000, 1, 25_000)


@pytest.mark.parametrize("folder", folders())
def test_schedules_match_recursive_sql(spark, folder, tmp_path):
    out = str(tmp_path)
    assert_matches_sql(jobs.schedule_until_report(spark, folder, out_dir=out), folder, scheduling.SCHEDULE_UNTIL_SQL)
    assert_matches_sql(jobs.schedule_count_report(spark, folder, out_dir=out), folder, scheduling.SCHEDULE_COUNT_SQL)
    assert_matches_sql(jobs.schedule_run(spark, folder, out_dir=out), folder, jobs.SCHEDULE_RUN_SQL)
    assert_matches_sql(jobs.append_rows_run(spark, folder, out_dir=out), folder, jobs.APPEND_ROWS_SQL)


def test_scheduled_visits_fail_only_the_rule_as_declared(spark):
    from ledgerline.operators import quality
    from ledgerline.sources.schemas import CLEANING

    reqs = frame(spark, "schedule_request", [request(1, "monthly", n=2), request(2, "fortnightly", n=1)])
    visits = scheduling.schedule_count(reqs, AS_OF).select(
        F.col("request_id").alias("id"), "worker_id", "residence_id", "job_date", "done",
        F.lit(None).cast("string").alias("feedback"), "paid",
        F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("written_at"),
    )
    as_written = quality.check_predicate(visits, CLEANING, "done_and_paid", "paid", quality.done_and_paid())
    assert as_written.count() == 3
    assert quality.check_row_rules(visits, CLEANING).count() == 0
