import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from record_helpers import assert_matches_sql, folders, frame, rows_of
from ledgerline.operators import quality
from ledgerline.plans import quality as jobs
from ledgerline.sources.schemas import ADDRESS, AUTHORSHIP, CLEANING, PERSON, RESIDENCE, SHIFT, TABLES, WORKER


def keys(df):
    return rows_of(df.select("row_key", "rule", "column_name"))


def test_not_null_and_lengths(spark):
    person = frame(
        spark,
        "person",
        [
            (1, None, "p", "L", None),
            (2, "", "p", "LA", None),
            (3, "x" * 100 + "   ", "p", "A ", None),
            (4, " " + "x" * 100, "p", "A", None),
            (5, "😀" * 100, "p", "L", "e" * 101),
        ],
    )
    assert keys(quality.check_not_null(person, PERSON)) == {("1", "not_null", "name"): 1}
    assert keys(quality.check_type_bounds(person, PERSON)) == {
        ("2", "too_long", "kind"): 1,
        ("4", "too_long", "name"): 1,
        ("5", "too_long", "email"): 1,
    }


def test_primary_and_unique_keys(spark):
    pairs = frame(spark, "authorship", [(1, 1), (1, 1), (1, 1), (None, 2), (2, None), (2, 2)])
    assert keys(quality.check_primary_key(pairs, AUTHORSHIP)) == {
        ("1,1", "primary_key", "person_id,post_id"): 2,
        ("null,2", "primary_key", "person_id,post_id"): 1,
        ("2,null", "primary_key", "person_id,post_id"): 1,
    }
    workers = frame(
        spark,
        "worker",
        [(5, "a", "00000000001"), (2, "b", "00000000001 "), (9, "c", "00000000001"),
         (3, "d", None), (4, "e", None), (6, "f", " 00000000001")],
    )
    assert keys(quality.check_unique(workers, WORKER)) == {("5", "unique", "tax_id"): 1, ("9", "unique", "tax_id"): 1}
    people = frame(spark, "person", [(1, "a", "p", "L", "X@e"), (2, "b", "p", "L", "x@e"), (3, "c", "p", "L", "X@e")])
    assert keys(quality.check_unique(people, PERSON)) == {("3", "unique", "email"): 1}


def test_foreign_keys_and_predicates(spark):
    employee = frame(spark, "employee", [(1, "a", "p")])
    shift = frame(spark, "shift", [(1, None, None, 1), (2, None, None, 7), (2, None, None, 7), (3, None, None, None)])
    assert keys(quality.check_foreign_key(shift, SHIFT, "employee_id", employee)) == {("2", "foreign_key", "employee_id"): 2}
    homes = frame(
        spark,
        "residence",
        [(1, 1, "c", "d", "s", None, 1, 1), (2, 1, "c", "d", "s", None, 1, 4), (3, 1, "c", "d", "s", None, 1, None)],
    )
    assert keys(quality.check_row_rules(homes, RESIDENCE)) == {("2", "size_in_list", "size_id"): 1}
    jobs_ = frame(
        spark,
        "cleaning",
        [
            (1, 1, 1, dt.date(2024, 1, 1), True, None, Decimal("1"), dt.datetime(2024, 1, 1)),
            (2, 1, 1, dt.date(2024, 1, 1), False, None, Decimal("0"), dt.datetime(2024, 1, 1)),
            (3, 1, 1, dt.date(2024, 1, 1), True, None, Decimal("-1"), dt.datetime(2024, 1, 1)),
            (4, 1, 1, dt.date(2024, 1, 1), None, None, None, dt.datetime(2024, 1, 1)),
        ],
    )
    assert keys(quality.check_row_rules(jobs_, CLEANING)) == {("3", "paid_not_negative", "paid"): 1}
    as_written = quality.check_predicate(jobs_, CLEANING, "done_and_paid", "paid", quality.done_and_paid())
    assert {k[0] for k in keys(as_written)} == {"2", "3"}


def test_kind_rule_and_address_lookup(spark):
    person = frame(
        spark, "person", [(1, "a", "p", "L ", None), (2, "b", "p", "l", None), (3, "c", "p", None, None)]
    )
    assert keys(quality.check_row_rules(person, PERSON)) == {("2", "kind_in_list", "kind"): 1}
    address = frame(
        spark,
        "address",
        [(1, "d", "s", "1", "p", 1), (2, "d", "s", "1", "p", 2), (3, "d", "s", "1", "p", None), (4, "d", "s", "1", "p", 9)],
    )
    assert {k[0] for k in keys(quality.check_address_reader(address, person, ADDRESS))} == {"2", "3", "4"}


CHECKS = [
    (jobs.not_null_report, jobs.CHECK_NOT_NULL_SQL),
    (jobs.type_bounds_report, jobs.CHECK_TYPE_BOUNDS_SQL),
    (jobs.primary_key_report, jobs.CHECK_PRIMARY_KEY_SQL),
    (jobs.unique_report, jobs.CHECK_UNIQUE_SQL),
    (jobs.foreign_key_report, jobs.CHECK_FOREIGN_KEY_SQL),
    (jobs.predicate_report, jobs.CHECK_PREDICATE_SQL),
    (jobs.predicate_as_written_report, jobs.CHECK_PREDICATE_AS_WRITTEN_SQL),
    (jobs.lookup_report, jobs.CHECK_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder", folders())
def test_checks_match_sql(spark, folder, tmp_path):
    for report, sql in CHECKS:
        assert_matches_sql(report(spark, folder), folder, sql)
    assert_matches_sql(jobs.quality_report_run(spark, folder, out_dir=str(tmp_path)), folder, jobs.QUALITY_REPORT_SQL)


def test_report_counts_equal_rows(spark, sf_small, tmp_path):
    summary = jobs.quality_report_run(spark, sf_small, out_dir=str(tmp_path))
    tables = jobs.checked_tables(spark, sf_small, *jobs.ALL_TABLES)
    assert summary.agg(F.sum("violations")).first()[0] == jobs.all_violations(tables).count()


def test_report_of_hand_made_tables(spark, tmp_path):
    day, at = dt.date(2024, 1, 5), dt.datetime(2024, 1, 6)
    tables = {
        "employee": [(1, "a", "p"), (1, "b", None)],
        "shift": [(1, None, None, 1), (2, None, None, 9), (3, None, None, 9)],
        "person": [(1, "a", "p", "A", "e"), (2, "r", "p", "L", "e"), (3, "b", "p", "A", None)],
        "post": [(1, at, "shared", None, True), (2, at, "own", None, False), (3, at, None, None, True)],
        "authorship": [(1, 1), (1, 1), (2, 1), (3, 2), (3, 8)],
        "address": [(1, "d", "s", "123456", "p", 2), (2, "d", "s", "1", "p", 1)],
        "worker": [(1, "w", "00000000001"), (2, "v", "00000000001 ")],
        "homeowner": [(1, "h", "00000000001")],
        "residence": [(1, 1, "c", "d", "s", None, 1, 1), (2, 5, "c", "d", "s", None, 1, 4)],
        "cleaning": [
            (1, 1, 1, day, True, None, Decimal("-1.00"), at),
            (1, 1, 1, day, True, None, Decimal("5.00"), at + dt.timedelta(days=1)),
            (2, 7, 1, day, True, None, Decimal("-2.00"), at),
        ],
    }
    for name in TABLES:
        frame(spark, name, tables.get(name, [])).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.quality_report_run(spark, str(tmp_path), out_dir=str(tmp_path / "runs"))
    assert {(r.table_name, r.rule, r.column_name): r.violations for r in got.collect()} == {
        ("employee", "not_null", "password"): 1,
        ("employee", "primary_key", "id"): 1,
        ("shift", "foreign_key", "employee_id"): 2,
        ("person", "unique", "email"): 1,
        ("post", "not_null", "title"): 1,
        ("authorship", "primary_key", "person_id,post_id"): 1,
        ("authorship", "author_not_reader", "person_id"): 1,
        ("authorship", "foreign_key", "post_id"): 1,
        # an unshared post and an unknown one
        ("authorship", "post_shared", "post_id"): 2,
        ("address", "too_long", "number"): 1,
        ("address", "address_reader", "person_id"): 1,
        ("worker", "unique", "tax_id"): 1,
        ("residence", "foreign_key", "owner_id"): 1,
        ("residence", "size_in_list", "size_id"): 1,
        # only the current image of a job counts
        ("cleaning", "foreign_key", "worker_id"): 1,
        ("cleaning", "paid_not_negative", "paid"): 1,
    }
