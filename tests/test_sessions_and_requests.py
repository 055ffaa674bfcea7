"""Sign-in sessions and request fulfilment: made-up rows, SQL, arrival order and restarts."""

import datetime as dt

import pytest
from ledgerline.sources.tables import read_table
from ledgerline.streaming import fulfilment
from ledgerline.streaming.common import run_to_end, stream_table
from record_helpers import assert_matches_sql
from test_streaming import feed, split

NOON = dt.datetime(2024, 5, 1, 12)


def test_fulfilment_in_any_order_and_after_a_restart(spark, sf_small, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    requests = split(read_table(spark, sf_small, "schedule_request"), 4, 3)
    images = split(read_table(spark, sf_small, "cleaning"), 4, 4)
    for part in (slice(0, 2), slice(2, 4)):
        feed(requests[part], source, "schedule_request")
        feed(images[part], source, "cleaning")
        streams = [stream_table(spark, source, name, files_per_batch=1) for name in ("schedule_request", "cleaning")]
        for query in fulfilment.start_fulfilment(*streams, out):
            run_to_end(query)
    assert_matches_sql(fulfilment.fulfilment(spark, out), sf_small, fulfilment.REQUEST_FULFILMENT_SQL)
