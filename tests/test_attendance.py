import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from record_helpers import assert_matches_sql, folders, frame, rows_of
from ledgerline.operators import attendance, cleaning
from ledgerline.plans import cleaning as jobs

W0 = dt.datetime(2024, 3, 1)

# (job id, worker, residence, done) of ten February 2024 visits in write order, made up for the test
VISITS = [
    (1, 2, 3, True), (2, 2, 1, False), (3, 4, 2, True), (4, 1, 5, False), (5, 2, 3, True),
    (6, 4, 1, True), (7, 1, 2, True), (8, 2, 4, True), (9, 4, 4, False), (10, 1, 5, True),
]


def visits(spark, written=W0):
    rows = [
        (i, w, r, dt.date(2024, 2, i), done, None, Decimal("100.00") if done else Decimal("0.00"),
         written + dt.timedelta(minutes=i))
        for i, w, r, done in VISITS
    ]
    return frame(spark, "cleaning", rows)


def workers(spark, n=4):
    return frame(spark, "worker", [(i, f"w{i}", f"{i:011d}") for i in range(1, n + 1)])


def test_rates(spark):
    jobs_ = cleaning.current_jobs(visits(spark))
    rates = {r.worker_id: round(r.pct, 1) for r in attendance.attendance_rate(workers(spark), jobs_, 2024).collect()}
    assert rates == {1: 66.7, 2: 75.0, 3: 0.0, 4: 66.7}
    later = attendance.attendance_rate(workers(spark), jobs_, 2025).collect()
    assert {(r.total, r.pct) for r in later} == {(0, 0.0)}


def test_rates_by_year(spark):
    first = cleaning.current_jobs(visits(spark))
    next_year = first.filter("id <= 4").withColumn("job_date", F.add_months("job_date", 12))
    got = attendance.attendance_by_year(workers(spark, 2), first.unionByName(next_year)).collect()
    # worker 4 is unknown here
    assert {(r.worker_id, r.year, r.total, r.done) for r in got} == {
        (1, 2024, 3, 2), (2, 2024, 4, 3), (1, 2025, 1, 0), (2, 2025, 2, 1),
    }


def test_rates_with_booked_visits(spark):
    booked = [
        spark.createDataFrame([(w, dt.date(year, 6, 1), False)], "worker_id long, job_date date, done boolean")
        for w, year in ((3, 2024), (1, 2024), (1, 2025))
    ]
    jobs_ = cleaning.current_jobs(visits(spark))
    got = attendance.attendance_with_schedule(workers(spark), jobs_, *booked, year=2024).collect()
    assert {r.worker_id: (r.total, r.done) for r in got} == {1: (4, 2), 2: (4, 3), 3: (1, 0), 4: (3, 2)}


def test_prune_uses_the_clock_year(spark):
    removed, remaining = attendance.attendance_prune(workers(spark), visits(spark), 2024)
    assert sorted(r.worker_id for r in removed.collect()) == [1, 4]
    assert sorted(r.id for r in remaining.collect()) == [2, 3]
    # the same rows written during 2025 touch all workers with visits, and nobody has 2025 jobs
    removed, remaining = attendance.attendance_prune(workers(spark), visits(spark, dt.datetime(2025, 3, 1)), 2025)
    assert sorted(r.worker_id for r in removed.collect()) == [1, 2, 4]
    assert [r.id for r in remaining.collect()] == [3]


def test_prune_keeps_untouched_and_exact_threshold(spark):
    rows = [
        (1, 1, 1, dt.date(2024, 1, 1), True, None, Decimal("1"), dt.datetime(2023, 12, 1)),
        (2, 1, 1, dt.date(2024, 1, 2), False, None, Decimal("0"), dt.datetime(2023, 12, 2)),
        (3, 2, 1, dt.date(2024, 1, 1), True, None, Decimal("1"), dt.datetime(2024, 1, 1)),
        (4, 2, 1, dt.date(2024, 1, 2), True, None, Decimal("1"), dt.datetime(2024, 1, 2)),
        (5, 2, 1, dt.date(2024, 1, 3), True, None, Decimal("1"), dt.datetime(2024, 1, 3)),
        (6, 2, 1, dt.date(2024, 1, 4), False, None, Decimal("0"), dt.datetime(2024, 1, 4)),
        (7, 3, 1, dt.date(2024, 1, 4), False, None, Decimal("0"), dt.datetime(2024, 1, 4)),
        (7, 3, 1, dt.date(2024, 1, 4), True, None, Decimal("5"), dt.datetime(2024, 1, 5)),
        (8, 3, 1, dt.date(2024, 1, 5), False, None, Decimal("0"), dt.datetime(2024, 1, 6)),
    ]
    removed, _ = attendance.attendance_prune(workers(spark, 3), frame(spark, "cleaning", rows), 2024)
    # worker 1 (50%) is untouched in 2024; worker 2 sits at exactly 75; worker 3 is at 50
    assert [(r.worker_id, r.total, r.done) for r in removed.collect()] == [(3, 2, 1)]


def test_running_rates(spark):
    run = {r.id: (r.worker_id, round(r.pct, 1), r.breach) for r in attendance.attendance_running(visits(spark), 2024).collect()}
    assert [run[i][1] for i in (1, 2, 5, 8)] == [100.0, 50.0, 66.7, 75.0]
    assert [run[i][1] for i in (4, 7, 10)] == [0.0, 50.0, 66.7]
    assert [run[i][1] for i in (3, 6, 9)] == [100.0, 100.0, 66.7]
    assert sorted(i for i, r in run.items() if r[2]) == [2, 4, 5, 7, 9, 10]


def brute_running(images, year, threshold=75):
    """Replay images one at a time, recounting every job's state."""
    distinct = sorted(set(images), key=lambda r: (r[7], r[0]))
    state, out = {}, {}
    for img in distinct:
        jid, worker, job_date, done, written = img[0], img[1], img[3], img[4], img[7]
        if jid not in state or state[jid][7] < written:
            state[jid] = img
        mine = [s for s in state.values() if s[1] == worker and s[3].year == year]
        total, done_n = len(mine), sum(1 for s in mine if s[4])
        pct = 0.0 if total == 0 else done_n * 100 / total
        out[(jid, written)] = (worker, total, done_n, round(pct, 6), total == 0 or 100 * done_n < threshold * total)
    return out


def random_images(seed, n=300, jobs_=40, n_workers=4):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        jid = rnd.randint(1, jobs_)
        written = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 400))
        rows.append(
            (jid, rnd.randint(1, n_workers), 1, dt.date(rnd.choice([2023, 2024, 2025]), rnd.randint(1, 12), 1),
             rnd.random() < 0.7, None, Decimal("1.00"), written)
        )
    # one image per (id, written_at), plus exact copies
    unique = {(r[0], r[7]): r for r in rows}
    images = list(unique.values())
    return images + images[:20]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_equals_brute_force(spark, seed):
    images = random_images(seed)
    want = brute_running(images, 2024)
    for bucket in ("hour", "year"):
        got = {
            (r.id, r.written_at): (r.worker_id, r.total, r.done, round(r.pct, 6), r.breach)
            for r in attendance.attendance_running(frame(spark, "cleaning", images), 2024, bucket=bucket).collect()
        }
        assert got == want


def test_current_and_change_feed(spark):
    images = random_images(7)
    df = frame(spark, "cleaning", images)
    latest = {}
    for r in images:
        if r[0] not in latest or latest[r[0]][7] < r[7]:
            latest[r[0]] = r
    assert rows_of(cleaning.current_jobs(df).select("id", "written_at")) == {(k, v[7].isoformat()): 1 for k, v in latest.items()}
    feed = cleaning.change_feed(df)
    sums = {r.id: r.s for r in feed.groupBy("id").agg({"sign": "sum"}).withColumnRenamed("sum(sign)", "s").collect()}
    assert set(sums.values()) == {1} and set(sums) == set(latest)


@pytest.mark.parametrize("folder", folders())
def test_reports_match_sql(spark, folder, tmp_path):
    out = str(tmp_path)
    assert_matches_sql(jobs.cleaning_current_report(spark, folder), folder, cleaning.CLEANING_CURRENT_SQL)
    assert_matches_sql(jobs.cleaning_change_feed_report(spark, folder), folder, cleaning.CLEANING_CHANGE_FEED_SQL)
    assert_matches_sql(jobs.attendance_rate_report(spark, folder), folder, attendance.ATTENDANCE_RATE_2024_SQL)
    assert_matches_sql(jobs.attendance_by_year_report(spark, folder), folder, attendance.ATTENDANCE_BY_YEAR_SQL)
    assert_matches_sql(jobs.attendance_prune_run(spark, folder, out_dir=out), folder, attendance.ATTENDANCE_PRUNE_2024_SQL)
    assert_matches_sql(jobs.attendance_running_report(spark, folder), folder, attendance.ATTENDANCE_RUNNING_2024_SQL)
    assert_matches_sql(
        jobs.attendance_with_schedule_report(spark, folder), folder, jobs.ATTENDANCE_WITH_SCHEDULE_SQL
    )
    assert_matches_sql(jobs.delete_restrict_run(spark, folder, out_dir=out), folder, jobs.DELETE_RESTRICT_SQL)
