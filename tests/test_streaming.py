"""Streams: any split into micro-batches, copies across batches, restart from checkpoint.

Each test feeds a table as several files (one micro-batch each), in a
shuffled order with some rows repeated in later files, stops after half of
them, adds the rest and restarts from the same checkpoint; the final result
must equal the batch operator over all rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from record_helpers import duck_rows, rows_of
from ledgerline.operators import cleaning as cleaning_ops
from ledgerline.operators import timeclock
from ledgerline.operators.attendance import attendance_rate, in_breach
from ledgerline.sources.schemas import CLEANING
from ledgerline.sources.tables import read_table
from ledgerline.streaming import attendance, authorship, cleaning, shifts
from ledgerline.streaming.common import BatchSink, run_to_end, stream_table


def split(df, parts: int, seed: int):
    """Rows shuffled into ``parts`` pieces; a few rows are repeated in a later piece."""
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    pieces = [tagged.filter(F.col("_part") == i).drop("_part") for i in range(parts)]
    repeats = tagged.filter(F.col("_part") < parts - 1).sample(fraction=0.05, seed=seed).drop("_part")
    pieces[-1] = pieces[-1].unionByName(repeats)
    return pieces


def feed(pieces, folder: str, name: str):
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def two_rounds(spark, df, name, tmp_path, start, parts=6, seed=5):
    """Feed half the pieces, run to the end, feed the rest, restart; return all rows fed."""
    src = str(tmp_path / "src")
    pieces = split(df, parts, seed)
    for half in (pieces[: parts // 2], pieces[parts // 2 :]):
        feed(half, src, name)
        run_to_end(start(stream_table(spark, src, name, files_per_batch=1)))
    return spark.read.parquet(f"{src}/{name}.parquet")


@pytest.fixture()
def folder(sf_small):
    return sf_small


def test_shift_hours_stream(spark, folder, tmp_path):
    employee = read_table(spark, folder, "employee")
    sink = BatchSink(str(tmp_path / "totals"), shifts.TOTALS_SCHEMA)
    ck = str(tmp_path / "ck")
    fed = two_rounds(
        spark, read_table(spark, folder, "shift"), "shift", tmp_path,
        lambda s: shifts.start_shift_hours(s, employee, sink, ck),
    )
    assert rows_of(shifts.shift_hours_totals(spark, sink)) == rows_of(
        timeclock.shift_hours_ranking(employee, fed)
    )


def test_attendance_stream(spark, folder, tmp_path):
    sink = BatchSink(str(tmp_path / "verdicts"), attendance.VERDICT_SCHEMA)
    ck = str(tmp_path / "ck")
    fed = two_rounds(
        spark, read_table(spark, folder, "cleaning"), "cleaning", tmp_path,
        lambda s: attendance.start_attendance(s, 2024, 75, sink, ck),
    )
    seen = fed.select(F.col("worker_id").alias("id")).distinct()
    want = attendance_rate(seen, cleaning_ops.current_jobs(fed), 2024).withColumn(
        "breach", in_breach(F.col("done"), F.col("total"), 75)
    )
    assert rows_of(attendance.attendance_verdicts(spark, sink)) == rows_of(want)


def test_cleaning_merge(spark, folder, tmp_path):
    sink = BatchSink(str(tmp_path / "upserts"), CLEANING.schema)
    ck = str(tmp_path / "ck")
    fed = two_rounds(
        spark, read_table(spark, folder, "cleaning"), "cleaning", tmp_path,
        lambda s: cleaning.start_merge(s, sink, ck),
    )
    assert rows_of(cleaning.merged_table(spark, sink)) == rows_of(cleaning_ops.current_jobs(fed))


def test_cleaning_quarantine(spark, folder, tmp_path):
    worker, residence = read_table(spark, folder, "worker"), read_table(spark, folder, "residence")
    accepted = BatchSink(str(tmp_path / "images"), CLEANING.schema)
    quarantine = BatchSink(str(tmp_path / "quarantine"), cleaning.QUARANTINE_SCHEMA)
    ck = str(tmp_path / "ck")
    fed = two_rounds(
        spark, read_table(spark, folder, "cleaning"), "cleaning", tmp_path,
        lambda s: cleaning.start_quarantine(s, worker, residence, accepted, quarantine, ck),
    )
    checked = cleaning.image_checks(fed.dropDuplicates(["id", "written_at"]), worker, residence)
    want = checked.select("id", "written_at", F.explode("_violations").alias("h")).select(
        "id", "written_at", "h.rule", "h.column_name"
    )
    assert rows_of(quarantine.read(spark).drop("batch_id")) == rows_of(want)
    images = accepted.read(spark).drop("batch_id")
    assert images.count() == images.dropDuplicates(["id", "written_at"]).count()
    assert images.count() + checked.filter(F.size("_violations") > 0).count() == fed.dropDuplicates(
        ["id", "written_at"]
    ).count()


def test_authorship_quarantine(spark, folder, tmp_path):
    person, post = read_table(spark, folder, "person"), read_table(spark, folder, "post")
    sink = BatchSink(str(tmp_path / "arrivals"), authorship.ARRIVALS_SCHEMA)
    ck = str(tmp_path / "ck")
    two_rounds(
        spark, read_table(spark, folder, "authorship"), "authorship", tmp_path,
        lambda s: authorship.start_authorship_quarantine(s, person, post, sink, ck),
    )
    # the expected-result SQL over the person and post tables and every authorship row fed
    src = tmp_path / "src"
    for name in ("person", "post"):
        (src / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    arrivals = sink.latest(spark, authorship.OUTCOME_KEY)
    got = authorship.quarantined_rows(arrivals)
    assert rows_of(got) == duck_rows(str(src), authorship.AUTHORSHIP_STREAM_QUARANTINE_SQL, got.columns)
    pairs = authorship.accepted_pairs(arrivals)
    assert pairs.count() == pairs.distinct().count()


def test_attendance_updates_moves_and_late_images(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from record_helpers import frame

    def image(jid, worker, done, minute):
        return (jid, worker, 1, dt.date(2024, 5, 1), done, None, Decimal("0"),
                dt.datetime(2024, 5, 1, 12, minute))

    batches = [
        [image(1, 1, False, 0), image(2, 1, True, 0), image(3, 1, True, 0), image(4, 1, True, 0)],
        [image(1, 1, True, 5)],  # marked done: done rises, total does not
        [image(2, 2, True, 6), image(1, 1, False, 1)],  # job 2 moves; an older image of job 1 arrives late
        [image(2, 2, True, 6)],  # redelivered
    ]
    sink = BatchSink(str(tmp_path / "verdicts"), attendance.VERDICT_SCHEMA)
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    seen = []
    for rows in batches:
        frame(spark, "cleaning", rows).coalesce(1).write.mode("append").parquet(f"{src}/cleaning.parquet")
        run_to_end(attendance.start_attendance(stream_table(spark, src, "cleaning", 1), 2024, 75, sink, ck))
        seen.append({r.worker_id: (r.total, r.done, r.breach) for r in attendance.attendance_verdicts(spark, sink).collect()})
    assert seen[0] == {1: (4, 3, False)}
    assert seen[1] == {1: (4, 4, False)}
    assert seen[2] == {1: (3, 3, False), 2: (1, 1, False)}
    assert seen[3] == seen[2]


def test_image_rules_by_hand(spark):
    import datetime as dt
    from decimal import Decimal

    from record_helpers import frame

    day, at = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 12)
    images = frame(spark, "cleaning", [
        (1, 1, 1, day, True, None, Decimal("10"), at),
        (2, None, 1, day, True, None, Decimal("0"), at),
        (3, 9, 1, day, False, None, Decimal("0"), at),
        (4, 1, 9, day, None, None, Decimal("-1"), at),
    ])
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    got = {r.id: {tuple(v) for v in r["_violations"]} for r in cleaning.image_checks(images, ids, ids).collect()}
    assert got == {
        1: set(),
        2: {("not_null", "worker_id")},
        3: {("foreign_key", "worker_id")},
        4: {("foreign_key", "residence_id"), ("not_null", "done"), ("paid_not_negative", "paid")},
    }


def test_authorship_rules_by_hand(spark):
    person = spark.createDataFrame([(1, "A"), (2, "L")], "id long, kind string")
    post = spark.createDataFrame([(1, True), (2, False)], "id long, shared boolean")
    rows = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 1), (2, 1), (1, 2), (None, 1), (9, 9)], "person_id long, post_id long"
    )
    arrivals = authorship.row_checks(rows, person, post).groupBy(*authorship.OUTCOME_KEY).agg(
        F.count("*").alias("arrivals")
    )
    assert [tuple(r) for r in authorship.accepted_pairs(arrivals).collect()] == [(1, 1)]
    assert rows_of(authorship.quarantined_rows(arrivals)) == {
        (1, 1, "primary_key", "person_id,post_id"): 2,
        (2, 1, "author_not_reader", "person_id"): 1,
        (1, 2, "post_shared", "post_id"): 1,
        (None, 1, "not_null", "person_id"): 1,
        (9, 9, "foreign_key", "person_id"): 1,
        (9, 9, "foreign_key", "post_id"): 1,
        (9, 9, "post_shared", "post_id"): 1,
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_authorship_parents_are_never_broadcast(spark):
    person = spark.createDataFrame([(1, "A"), (2, "L")], "id long, kind string")
    post = spark.createDataFrame([(1, True)], "id long, shared boolean")
    rows = spark.createDataFrame([(1, 1)], "person_id long, post_id long")
    plan = physical_plan(authorship.row_checks(rows, person, post))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_image_parents_are_never_broadcast(spark):
    images = spark.createDataFrame([], CLEANING.schema)
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    plan = physical_plan(cleaning.image_checks(images.repartition(2), ids, ids))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_quarantine_state_stays_out_of_the_heap(spark, folder, tmp_path):
    worker, residence = read_table(spark, folder, "worker"), read_table(spark, folder, "residence")
    accepted = BatchSink(str(tmp_path / "images"), CLEANING.schema)
    quarantine = BatchSink(str(tmp_path / "quarantine"), cleaning.QUARANTINE_SCHEMA)
    images = stream_table(spark, folder, "cleaning")
    store = "spark.sql.streaming.stateStore.providerClass"
    heap_store = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(store)
    spark.conf.set(store, heap_store)
    try:
        query = cleaning.start_quarantine(images, worker, residence, accepted, quarantine, str(tmp_path / "ck"))
        run_to_end(query)
        assert spark.conf.get(store) == heap_store
    finally:
        spark.conf.set(store, before)
    metrics = query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)
