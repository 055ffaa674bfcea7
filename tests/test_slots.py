"""Visits moved to free days, double bookings and revenue, on made-up rows and against SQL."""

import datetime as dt
import random

import pytest

from ledgerline.operators.scheduling import free_days
from ledgerline.plans import cleaning as jobs
from record_helpers import assert_matches_sql, folders

START = dt.date(2025, 1, 1)
VISITS = "id long, worker_id long, job_date date"
TAKEN = "worker_id long, job_date date"


def step_by_step(visits, taken):
    """Each visit in turn looks for its worker's next free day."""
    used, got = set(taken), {}
    for date, i, worker in sorted((date, i, worker) for i, worker, date in visits):
        while (worker, date) in used:
            if date == dt.date.max:
                date = None
                break
            date += dt.timedelta(days=1)
        got[i] = date
        used.add((worker, date) if date else None)
    return got


def test_equals_booking_one_by_one(spark):
    rng = random.Random(9)
    # worker 1 has most visits, many of them wanted on the same few days
    visits = [(i, 1 if i % 3 else rng.randrange(2, 6), START + dt.timedelta(days=rng.choice([0, 0, 3, rng.randrange(60)]))) for i in range(500)]
    taken = [(rng.randrange(1, 8), START + dt.timedelta(days=rng.randrange(-5, 90))) for _ in range(200)]
    got = free_days(spark.createDataFrame(visits, VISITS), spark.createDataFrame(taken, TAKEN)).collect()
    assert len(got) == len(visits)
    assert {r.id: r.job_date for r in got} == step_by_step(visits, taken)
    assert {r.id: r.wanted_date for r in got} == {i: date for i, _, date in visits}


def test_calendar_ends(spark):
    last = dt.date.max
    visits = [(1, 1, last - dt.timedelta(days=2)), (2, 1, last - dt.timedelta(days=2)), (3, 1, last), (4, 2, last)]
    got = free_days(spark.createDataFrame(visits, VISITS), spark.createDataFrame([(1, last - dt.timedelta(days=1))], TAKEN))
    assert {r.id: r.job_date for r in got.collect()} == {1: last - dt.timedelta(days=2), 2: last, 3: None, 4: last}


@pytest.mark.parametrize("folder", folders())
def test_visit_slots_of_the_tables(spark, folder, tmp_path):
    got = jobs.visit_slots_run(spark, folder, out_dir=str(tmp_path)).collect()
    taken = {(r.worker_id, r.job_date) for r in jobs.cleaning_current_report(spark, folder).collect()}
    assert {r.id: r.job_date for r in got} == step_by_step([(r.id, r.worker_id, r.wanted_date) for r in got], taken)
    (run,) = (tmp_path / "visit_slots").iterdir()
    stored = spark.read.parquet(str(run / "cleaning"))
    assert stored.count() == jobs.cleaning_current_report(spark, folder).count() + sum(r.job_date is not None for r in got)


@pytest.mark.parametrize("folder", folders())
def test_reports_match_sql(spark, folder, tmp_path):
    found = jobs.schedule_double_booking_report(spark, folder, out_dir=str(tmp_path))
    assert_matches_sql(found, folder, jobs.SCHEDULE_DOUBLE_BOOKING_SQL)
    assert_matches_sql(jobs.revenue_report(spark, folder), folder, jobs.REVENUE_SQL)
