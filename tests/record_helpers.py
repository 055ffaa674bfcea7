"""Test tables and row comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb

from ledgerline.sources.schemas import TABLES

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


def folders() -> list[str]:
    """The smallest scale and, when present beside it, the copy with odd rows."""
    out = [str(DATA_DIR / "sf0.001")]
    odd = DATA_DIR / "odd"
    if odd.is_dir():
        out.append(str(odd))
    return out


def frame(spark, table: str, rows: list[tuple]):
    """A DataFrame of ``rows`` with ``table``'s declared schema."""
    return spark.createDataFrame(rows, TABLES[table].schema)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(folder: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            path = f"{folder}/{f}"
            if os.path.isdir(path):
                path = f"{path}/*.parquet"
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in res.fetchall())


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """``df`` holds the same multiset of rows as ``sql`` over ``folder``'s tables."""
    got, want = rows_of(df), duck_rows(folder, sql, df.columns)
    assert got == want, (
        f"only in Spark: {list((got - want).items())[:3]}; "
        f"only in DuckDB: {list((want - got).items())[:3]}"
    )
