"""Payroll time and staffing peaks, on made-up shifts and against SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import timesheet
from ledgerline.plans import timeclock as jobs
from record_helpers import assert_matches_sql, folders, frame

DAY = dt.datetime(2024, 3, 1)
MINUTE = dt.timedelta(minutes=1)
DAY_US = 86_400_000_000


def pieces(spark, shifts):
    """``shifts``: (employee, minutes after DAY at which the shift starts, ends)."""
    rows = [(i, DAY + a * MINUTE, DAY + b * MINUTE, e) for i, (e, a, b) in enumerate(shifts)]
    return timesheet.worked_pieces(frame(spark, "shift", rows))


def worked(spark, shifts):
    got = timesheet.daily_timesheet(pieces(spark, shifts)).collect()
    return {(r.employee_id, (r.work_date - DAY.date()).days): r.worked_us / 60_000_000 for r in got}


def test_overlaps_count_once_and_midnight_splits(spark):
    shifts = [
        (1, 0, 60), (1, 30, 90), (1, 30, 90), (1, 40, 50), (1, 100, 110),
        (2, 1380, 1440),  # ends at midnight
        (3, 1380, 1500), (3, 1430, 5 * 1440),  # over three whole days
    ]
    assert worked(spark, shifts) == {
        (1, 0): 100, (2, 0): 60, (3, 0): 60, (3, 1): 1440, (3, 2): 1440, (3, 3): 1440, (3, 4): 1440,
    }


def test_hot_employee_equals_minute_by_minute_count(spark):
    rng = random.Random(1)
    shifts = []
    for _ in range(3000):
        start = rng.randrange(3 * 1440)
        shifts.append((1 if rng.random() < 0.9 else rng.randrange(2, 9), start, start + rng.randrange(1, 12)))
    minutes = {(e, m) for e, a, b in shifts for m in range(a, b)}
    expected = {}
    for e, m in minutes:
        expected[e, m // 1440] = expected.get((e, m // 1440), 0) + 1
    assert worked(spark, shifts) == expected
    # cutting every shift in two changes nothing
    cut = [part for e, a, b in shifts for part in ((e, a, (a + b) // 2), (e, (a + b) // 2, b)) if part[1] < part[2]]
    assert worked(spark, cut) == expected

    present = {}
    for _, m in minutes:
        present[m] = present.get(m, 0) + 1
    got = {r.work_date: r for r in timesheet.staffing_peaks(pieces(spark, shifts)).collect()}
    for n in range(3):
        row = got[DAY.date() + dt.timedelta(days=n)]
        peak = max((present.get(m, 0), -m) for m in range(n * 1440, (n + 1) * 1440))
        assert (row.peak, row.peak_at) == (peak[0], DAY - peak[1] * MINUTE)
        assert row.employees == len({e for e, d in expected if d == n})


def test_peak_carried_over_midnight_and_handover(spark):
    got = timesheet.staffing_peaks(pieces(spark, [(1, 1000, 1500), (2, 1500, 1600), (1, 1200, 1500)])).collect()
    assert sorted((r.work_date.day, r.employees, r.peak, r.peak_at) for r in got) == [
        (1, 1, 1, DAY + 1000 * MINUTE), (2, 2, 1, DAY + 1440 * MINUTE),
    ]


def test_shifts_that_do_not_count_have_a_reason(spark):
    employee = frame(spark, "employee", [(1, "a", "pw")])
    later = DAY + MINUTE
    shift = frame(
        spark, "shift",
        [(1, None, later, 1), (2, DAY, None, 1), (3, DAY, DAY, 1), (4, later, DAY, 1), (5, DAY, later, 9), (6, DAY, later, None), (7, DAY, later, 1)],
    )
    got = {r.id: r.reason for r in timesheet.check_shifts(employee, shift).collect()}
    assert got == {
        1: "no_clock_in", 2: "still_open", 3: "not_after_clock_in", 4: "not_after_clock_in",
        5: "unknown_employee", 6: "unknown_employee", 7: None,
    }


@pytest.fixture()
def shuffled_joins(spark):
    """Joins and partitions as for tables too large to broadcast or to merge into one task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_shifts_of_one_employee_are_checked_by_many_tasks(spark, shuffled_joins):
    employee = frame(spark, "employee", [(1, "a", "pw")])
    shift = frame(spark, "shift", [(i, DAY + i * MINUTE, DAY + (i + 5) * MINUTE, 1) for i in range(500)])
    checked = timesheet.check_shifts(employee, shift)
    assert checked.filter("reason IS NULL").count() == 500
    assert checked.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("folder", folders())
def test_jobs_match_sql(spark, folder, tmp_path):
    sheet = jobs.timesheet_run(spark, folder, out_dir=str(tmp_path))
    assert_matches_sql(sheet, folder, timesheet.TIMESHEET_SQL)
    assert sheet.filter(f"worked_us < 1 OR worked_us > {DAY_US}").count() == 0
    (run,) = (tmp_path / "timesheet").iterdir()
    aside = spark.read.parquet(str(run / "shifts_set_aside"))
    assert aside.count() == aside.select("id").distinct().count() == aside.filter("reason IS NOT NULL").count() > 0
    assert_matches_sql(jobs.staffing_peaks_report(spark, folder), folder, timesheet.STAFFING_PEAKS_SQL)
