"""The price list, prices of jobs and owner statements, on made-up rows and against SQL."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline.operators import pricing
from ledgerline.plans import pricing as jobs
from record_helpers import assert_matches_sql, folders, frame

START = dt.date(2024, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def price(i, size, start, end, amount="10"):
    return (i, Decimal(amount), day(start), day(end), size)


def periods(spark, rows):
    got = pricing.price_periods(frame(spark, "price", rows)).collect()
    return sorted((r.size_id, (r.valid_from - START).days, r.valid_to and (r.valid_to - START).days, r.price_id) for r in got)


def test_later_start_wins_and_the_earlier_price_returns(spark):
    rows = [price(1, 1, 0, None), price(2, 1, 10, 19), price(3, 1, 15, 16), price(4, 1, 10, 12), price(5, 2, 5, 4), price(6, 2, 7, 7)]
    assert periods(spark, rows) == [
        (1, 0, 9, 1), (1, 10, 12, 4), (1, 13, 14, 2), (1, 15, 16, 3), (1, 17, 19, 2), (1, 20, None, 1), (2, 7, 7, 6),
    ]


def test_touching_days_of_one_price_are_one_period(spark):
    # the end of 2 and the hidden price 3 change nothing for price 4
    rows = [price(2, 1, 0, 5), price(3, 1, 0, 8), price(4, 1, 0, 20)]
    assert periods(spark, rows) == [(1, 0, 20, 4)]


def test_equals_choosing_day_by_day(spark):
    rng = random.Random(6)
    rows = []
    for i in range(1, 300):
        start = rng.randrange(200)
        rows.append(price(i, rng.choice([1, 1, 1, 2, 3]), start, rng.choice([None, start + rng.randrange(-2, 60)])))
    expected = {}
    for size in (1, 2, 3):
        for n in range(300):
            valid = [(p[2], p[0]) for p in rows if p[4] == size and p[2] <= day(n) and (p[3] is None or p[3] >= day(n))]
            if valid:
                expected[size, n] = max(valid)[1]
    got = {}
    for size, start, end, price_id in periods(spark, rows):
        for n in range(start, 300 if end is None else end + 1):
            assert (size, n) not in got
            got[size, n] = price_id
    assert got == expected


def test_rejected_prices_name_their_rules(spark):
    rows = [
        price(1, 4, 0, 1), price(2, 1, 0, 1, "99999999.995"), price(3, 1, 0, 1, "99999999.9949"), price(4, 9, 0, 1, "-100000000"),
        (5, None, START, None, 1), (6, Decimal(1), START, None, None),
    ]
    got = {r.id: r.rules for r in pricing.check_prices(frame(spark, "price", rows)).collect()}
    assert got == {
        1: ["size_in_list"], 2: ["decimal_overflow"], 3: [], 4: ["size_in_list", "decimal_overflow"], 5: ["not_null"], 6: ["not_null"],
    }


@pytest.mark.parametrize("folder", folders())
def test_jobs_match_sql(spark, folder, tmp_path):
    out = str(tmp_path)
    assert_matches_sql(jobs.price_list_run(spark, folder, out_dir=out), folder, pricing.PRICE_LIST_SQL)
    assert_matches_sql(jobs.price_on_date_report(spark, folder, out_dir=out), folder, pricing.PRICE_ON_DATE_SQL)
    statements = jobs.owner_statement_run(spark, folder, out_dir=out)
    assert_matches_sql(statements, folder, pricing.OWNER_STATEMENT_SQL)
    # every done job is either in a statement or set aside with a reason
    (run,) = (tmp_path / "owner_statement").iterdir()
    aside = spark.read.parquet(str(run / "visits_set_aside"))
    done = spark.read.parquet(str(run / "visits")).count()
    assert aside.filter("reason IS NULL").count() == 0
    assert sum(r.visits for r in statements.collect()) + aside.count() == done


def test_statement_of_one_owner(spark):
    money = "decimal(10,2)"
    visits = spark.createDataFrame(
        [
            (7, dt.date(2024, 5, 1), Decimal("50.00"), Decimal("40.00")),
            (7, dt.date(2024, 5, 31), None, Decimal("-5.00")),
            (7, dt.date(2024, 6, 1), None, Decimal("5.00")),
        ],
        f"owner_id long, job_date date, amount {money}, paid {money}",
    )
    got = sorted(map(tuple, pricing.owner_statements(visits).collect()))
    assert got == [
        (7, dt.date(2024, 5, 1), 2, 1, Decimal("50.00"), Decimal("35.00"), Decimal("10.00")),
        (7, dt.date(2024, 6, 1), 1, 1, Decimal("0.00"), Decimal("5.00"), Decimal("0.00")),
    ]
