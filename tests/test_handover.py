"""Jobs of removed workers handed to free ones, on made-up rows and on the tables."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerline.operators import scheduling
from ledgerline.plans import cleaning as jobs
from record_helpers import folders

START = dt.date(2025, 1, 1)


def check_given(given, staff, taken):
    """``given`` is (job_date, new worker or None): as many jobs as can be are given, each to a free worker."""
    busy, days = defaultdict(set), defaultdict(list)
    for worker, date in taken:
        busy[date].add(worker)
    for date, worker in given:
        days[date].append(worker)
    for date, workers in days.items():
        got = [w for w in workers if w is not None]
        free = set(staff) - busy[date]
        assert len(got) == len(set(got)) == min(len(workers), len(free))
        assert set(got) <= free


@pytest.mark.parametrize("slice_size", [3, 50_000])
def test_every_free_worker_is_used_once(spark, monkeypatch, slice_size):
    monkeypatch.setattr(scheduling, "PLACES_PER_SLICE", slice_size)
    rng = random.Random(4)
    staff = [w * 7 for w in range(30)]
    day = lambda: START + dt.timedelta(days=rng.choice([0, 0, 0, 5, rng.randrange(12)]))
    wanted = [(i, day(), 1000 + i % 3) for i in range(150)]
    # day 5 has no free worker, and workers outside the staff are busy too
    taken = [(rng.choice(staff + [1, 2]), day()) for _ in range(150)] + [(w, START + dt.timedelta(days=5)) for w in staff]
    frames = (
        spark.createDataFrame(wanted, "id long, job_date date, old long"),
        spark.createDataFrame([(w, "x") for w in staff + [None, 7]], "id long, name string"),
        spark.createDataFrame(taken, "worker_id long, job_date date"),
    )
    got = scheduling.hand_over(*frames).collect()
    assert sorted((r.id, r.job_date, r.old) for r in got) == wanted
    check_given([(r.job_date, r.new_worker_id) for r in got], staff, taken)
    nobody = scheduling.hand_over(frames[0], frames[1].limit(0), frames[2]).collect()
    assert len(nobody) == 150 and {r.new_worker_id for r in nobody} == {None}
    assert scheduling.hand_over(frames[0].limit(0), *frames[1:]).count() == 0


def test_work_goes_round(spark):
    wanted = [(i, START + dt.timedelta(days=i)) for i in range(12)]
    staff = spark.createDataFrame([(w,) for w in range(4)], "id long")
    nothing = spark.createDataFrame([], "worker_id long, job_date date")
    got = scheduling.hand_over(spark.createDataFrame(wanted, "id long, job_date date"), staff, nothing)
    assert sorted(r["count"] for r in got.groupBy("new_worker_id").count().collect()) == [3, 3, 3, 3]


@pytest.mark.parametrize("folder", folders())
def test_handover_of_the_tables(spark, folder, tmp_path):
    got = jobs.job_handover_run(spark, folder, out_dir=str(tmp_path)).collect()
    current = {r.id: r for r in jobs.cleaning_current_report(spark, folder).collect()}
    leaving = {r.worker_id for r in jobs.attendance_prune_run(spark, folder, out_dir=str(tmp_path)).collect()}
    coming = {i for i, r in current.items() if not r.done and r.job_date > dt.date(2024, 12, 31) and r.worker_id in leaving}
    assert coming and sorted(r.id for r in got) == sorted(coming)
    assert all((r.old_worker_id, r.residence_id) == (current[r.id].worker_id, current[r.id].residence_id) for r in got)
    staff = {r.id for r in spark.read.parquet(f"{folder}/worker.parquet").collect()} - leaving - {None}
    check_given([(r.job_date, r.new_worker_id) for r in got], staff, [(r.worker_id, r.job_date) for r in current.values()])
    (run,) = (tmp_path / "job_handover").iterdir()
    after = {r.id: r.worker_id for r in spark.read.parquet(str(run / "cleaning")).collect()}
    assert after == {i: r.worker_id for i, r in current.items()} | {r.id: r.new_worker_id for r in got}
    assert spark.read.parquet(str(run / "unstaffed")).count() == sum(r.new_worker_id is None for r in got)
