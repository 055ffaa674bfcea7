"""Defaults of appended shifts, and amounts against their declared decimal column."""

import datetime as dt
from decimal import Decimal

from record_helpers import frame

from ledgerline.operators.quality import check_decimal_bounds
from ledgerline.plans.timeclock import clock_in_run
from ledgerline.sources.schemas import PRICE, PRICE_AMOUNT

NOW = dt.datetime(2025, 1, 1)


def test_omitted_clock_in_is_now_and_stated_ones_stay(spark, tmp_path):
    old = frame(spark, "shift", [(9, NOW, None, 5), (4, None, None, None)])
    batch = spark.createDataFrame([(8,), (5,)], "employee_id long")
    new = clock_in_run(batch, old, out_dir=str(tmp_path)).collect()
    assert sorted((r.id, r.clock_in, r.clock_out, r.employee_id) for r in new) == [(10, NOW, None, 5), (11, NOW, None, 8)]
    stored = spark.read.parquet(f"{next((tmp_path / 'clock_in').iterdir())}/shift")
    assert sorted(r.id for r in stored.collect()) == [4, 9, 10, 11]
    stated = spark.createDataFrame([(5, None)], "employee_id long, clock_in timestamp_ntz")
    assert [r.clock_in for r in clock_in_run(stated, old, out_dir=str(tmp_path)).collect()] == [None]


def test_oversized_amounts_are_flagged(spark):
    amounts = ["99999999.9949", "99999999.9950", "-99999999.9950", "0.0000", "-99999999.9949"]
    day = dt.date(2024, 1, 1)
    prices = frame(spark, "price", [(i, Decimal(a), day, None, 1) for i, a in enumerate(amounts)])
    assert {r.row_key for r in check_decimal_bounds(prices, PRICE, "amount", PRICE_AMOUNT).collect()} == {"1", "2"}
