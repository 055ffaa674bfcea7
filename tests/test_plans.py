"""Plan checks: batch reports stay in the JVM, never pair all rows, and push work to the scan."""

from __future__ import annotations

import re

import pytest

from ledgerline.plans import blog, cleaning, quality, timeclock

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin", "MapInPandas")

REPORTS = [
    timeclock.shift_missing_report, timeclock.shift_hours_report, timeclock.shift_open_report,
    blog.person_is_reader_report, blog.post_allows_coauthors_report, blog.authorship_valid_report,
    blog.person_directory_report, blog.post_author_count_report, blog.post_author_list_report,
    blog.credential_match_report, cleaning.cleaning_current_report, cleaning.cleaning_change_feed_report,
    cleaning.attendance_rate_report, cleaning.attendance_by_year_report, cleaning.attendance_running_report,
    cleaning.attendance_with_schedule_report, cleaning.load_typed_report,
    quality.not_null_report, quality.type_bounds_report, quality.primary_key_report, quality.unique_report,
    quality.foreign_key_report, quality.predicate_report, quality.lookup_report,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_stay_in_the_jvm(spark, sf_small, report):
    plan = plan_of(report(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, f"{report.__name__} plans {op}"


def scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]


def test_hours_ranking_pushes_filters_and_prunes(spark, sf_small):
    plan = plan_of(timeclock.shift_hours_report(spark, sf_small))
    (scan,) = scans(plan, "shift")
    for f in ("IsNotNull(clock_in)", "IsNotNull(clock_out)", "IsNotNull(employee_id)"):
        assert f in scan
    (employee_scan,) = scans(plan, "employee")
    assert "password" not in employee_scan


def test_missing_clock_ins_are_filtered_at_the_scan(spark, sf_small):
    plan = plan_of(timeclock.shift_missing_report(spark, sf_small))
    assert any("IsNull(clock_in)" in s for s in scans(plan, "shift"))
    assert all("clock_out" not in re.sub(r"PushedFilters: \[[^]]*\]", "", s) for s in scans(plan, "shift"))


def test_schedule_count_filters_requests_at_the_scan(spark, sf_small):
    from ledgerline.operators import scheduling
    from ledgerline.sources.tables import read_table

    plan = plan_of(scheduling.schedule_count(read_table(spark, sf_small, "schedule_request"), "2025-01-01"))
    (scan,) = scans(plan, "schedule_request")
    assert "GreaterThan(n,0)" in scan and "requested_at" not in scan


def test_hot_workers_are_split_by_time(spark, sf_small):
    plan = plan_of(cleaning.attendance_running_report(spark, sf_small))
    # the running counts are partitioned by worker and time bucket, never by worker alone
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    running = [w for w in windows if "run_d_total" in w or "_in_d_total" in w]
    assert running and all("_bucket" in w for w in running)


def test_latest_image_is_limited_before_the_shuffle(spark, sf_small):
    lines = plan_of(cleaning.cleaning_current_report(spark, sf_small)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(id" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    # the tree prints the scan last: the partial limit runs before the shuffle
    assert partial > exchange


def test_ids_are_numbered_without_a_global_sort_of_rows(spark, sf_small):
    from ledgerline.operators.scheduling import schedule_count
    from ledgerline.functions import assign_ids
    from ledgerline.sources.tables import read_table

    visits = schedule_count(read_table(spark, sf_small, "schedule_request"), "2025-01-01")
    plan = plan_of(assign_ids(visits, ["request_id", "occurrence"], 0, buckets=4))
    # rows are ranked inside ranges; only the per-range counts are broadcast
    assert "rangepartitioning" not in plan
    assert "BroadcastExchange" in plan
