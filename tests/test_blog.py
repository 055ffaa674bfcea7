import datetime as dt
import hashlib

import pytest

from record_helpers import assert_matches_sql, frame
from ledgerline.operators import  quality
from ledgerline.plans import blog as jobs

T0 = dt.datetime(2024, 2, 5, 10, 30)


def small_blog(spark):
    """Two readers (11, 14) and two authors (12, 13) with three shared posts, made up for the test."""
    person = frame(
        spark,
        "person",
        [
            (11, "Noor", "pw-n", "L", "noor@example.test"),
            (12, "Ilse", "pw-i", "A", "ilse@example.test"),
            (13, "Tomas", "pw-t", "A", None),
            (14, "Bea", "pw-b", "L", "bea@example.test"),
        ],
    )
    titles = {20: "Moss", 21: "Fern", 22: "Alder"}
    post = frame(spark, "post", [(i, T0, title, "body", True) for i, title in titles.items()])
    authorship = frame(spark, "authorship", [(12, 21), (13, 22), (13, 21)])
    address = frame(
        spark,
        "address",
        [(1, "Old Town", "Mill Lane", "7", "44100-020", 11), (2, "Harbour", "Quay", "12b", "44100-111", 14)],
    )
    return person, post, authorship, address


def test_report_orders(spark, sf_small):
    counted = jobs.post_author_count_report(spark, sf_small).collect()
    post = {r.id: r.published_at for r in spark.read.parquet(f"{sf_small}/post.parquet").collect()}

    def order_key(post_id):
        ts = post[post_id]
        return (0, 0.0, post_id) if ts is None else (1, -ts.timestamp(), post_id)

    assert [r.post_id for r in counted] == sorted(post, key=order_key)
    listed = jobs.post_author_list_report(spark, sf_small).collect()
    titles = [(r.title.encode("utf-8"), r.post_id) for r in listed]
    assert titles == sorted(titles)
