"""Integrity rules as data-quality scans.

Each rule scans a table and returns its offending rows as
(table_name, row_key, rule, column_name); row_key is the row's id in
decimal, or several key columns joined by ',' with 'null' for a NULL.
A rule whose test evaluates to NULL passes, as a CHECK constraint does.

Rule names: not_null, too_long, primary_key, unique, foreign_key,
kind_in_list, size_in_list, paid_not_negative, done_and_paid,
address_reader, author_not_reader, post_shared.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import explode_count, row_key, rtrim_blanks
from ledgerline.operators.blog import person_is_reader, post_allows_coauthors
from ledgerline.sources.schemas import PERSON_KINDS, SIZE_CLASSES, TableSpec

VIOLATION_COLUMNS = ("table_name", "row_key", "rule", "column_name")


def flag_rows(
    df: DataFrame,
    table: str,
    key_cols: Sequence[str],
    checks: Iterable[tuple[str, str, Column]],
) -> DataFrame:
    """One violation row per input row and failing check, in one projection.

    ``checks`` are (rule, column_name, failing) where ``failing`` is true for
    a violation; NULL counts as passing.
    """
    checks = list(checks)
    if not checks:
        return empty_violations(df.sparkSession)
    hits = F.array(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in checks
        ]
    )
    return df.select(
        F.lit(table).alias("table_name"),
        row_key(*key_cols).alias("row_key"),
        F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_hit"),
    ).select("table_name", "row_key", "_hit.rule", "_hit.column_name")


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "table_name string, row_key string, rule string, column_name string"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- single-table rules ---------------------------------------------------


def not_null_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in spec.required]


def too_long_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Text longer than its declared length in code points, trailing blanks not counted."""
    return [
        ("too_long", c, F.length(rtrim_blanks(c)) > F.lit(n)) for c, n in spec.max_length.items()
    ]


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULL in a required column; empty text is not NULL.  Copies each count."""
    return flag_rows(df, spec.name, spec.row_key, not_null_checks(spec))


def check_type_bounds(df: DataFrame, spec: TableSpec) -> DataFrame:
    return flag_rows(df, spec.name, spec.row_key, too_long_checks(spec))


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose key has a NULL, and k - 1 rows for every key shared by k rows.

    Repeats are counted with a grouped count (partial aggregation absorbs a
    hot key) and re-expanded in chunks, rather than ranked in a window.
    """
    key = list(spec.key)
    column_name = ",".join(key)
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    nulls = df.filter(any_null).select(
        F.lit(spec.name).alias("table_name"),
        row_key(*spec.row_key).alias("row_key"),
        F.lit("primary_key").alias("rule"),
        F.lit(column_name).alias("column_name"),
    )
    repeats = (
        df.filter(~any_null)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_k"))
        .filter(F.col("_k") > 1)
        .withColumn("_extra", F.col("_k") - 1)
    )
    repeats = explode_count(repeats, "_extra", "_copy", spread_by=key)
    dup_rows = repeats.select(
        F.lit(spec.name).alias("table_name"),
        row_key(*spec.row_key).alias("row_key"),
        F.lit("primary_key").alias("rule"),
        F.lit(column_name).alias("column_name"),
    )
    return nulls.unionByName(dup_rows)


def _unique_value(spec: TableSpec, col: str) -> Column:
    return rtrim_blanks(col) if col in spec.unique_trimmed else F.col(col)


def unique_losers(df: DataFrame, spec: TableSpec, col: str) -> DataFrame:
    """Rows repeating a unique value after the row with the smallest id.

    NULLs never collide.  The first id per value is found by aggregation and
    joined back, so a hot value is absorbed map-side and split by adaptive
    skew handling in the join.
    """
    value = _unique_value(spec, col)
    keyed = df.filter(value.isNotNull()).withColumn("_value", value)
    firsts = keyed.groupBy("_value").agg(F.min("id").alias("_first_id"))
    return keyed.join(firsts, "_value").filter(F.col("id") > F.col("_first_id")).drop(
        "_value", "_first_id"
    )


def check_unique(df: DataFrame, spec: TableSpec) -> DataFrame:
    cols = [*spec.unique, *spec.unique_trimmed]
    if not cols:
        return empty_violations(df.sparkSession)
    return union_all(
        flag_rows(unique_losers(df, spec, c), spec.name, spec.row_key, [("unique", c, F.lit(True))])
        for c in cols
    )


def check_foreign_key(
    child: DataFrame,
    spec: TableSpec,
    column: str,
    parent: DataFrame,
    parent_key: str = "id",
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key; copies each count."""
    parents = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
    orphans = child.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return flag_rows(orphans, spec.name, spec.row_key, [("foreign_key", column, F.lit(True))])


def check_predicate(
    df: DataFrame, spec: TableSpec, rule: str, column: str, predicate: Column
) -> DataFrame:
    """Rows whose ``predicate`` is false; NULL passes."""
    return flag_rows(df, spec.name, spec.row_key, [(rule, column, ~F.coalesce(predicate, F.lit(True)))])


# --- the record tables' row rules -------------------------------------------


def kind_in_list() -> Column:
    return rtrim_blanks("kind").isin(*PERSON_KINDS)


def size_in_list() -> Column:
    return F.col("size_id").isin(*SIZE_CLASSES)


def paid_not_negative() -> Column:
    return F.col("paid") >= 0


def done_and_paid() -> Column:
    """The job rule as declared: done and paid >= 0 (fails every job not done)."""
    return F.col("done") & (F.col("paid") >= 0)


ROW_RULES: dict[str, list[tuple[str, str, callable]]] = {
    "person": [("kind_in_list", "kind", kind_in_list)],
    "residence": [("size_in_list", "size_id", size_in_list)],
    "cleaning": [("paid_not_negative", "paid", paid_not_negative)],
}


def predicate_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [
        (rule, col, ~F.coalesce(pred(), F.lit(True))) for rule, col, pred in ROW_RULES.get(spec.name, [])
    ]


def check_row_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    return flag_rows(df, spec.name, spec.row_key, predicate_checks(spec))


# --- rules that look up another table ---------------------------------------


def check_address_reader(address: DataFrame, person: DataFrame, spec: TableSpec) -> DataFrame:
    """Addresses whose person is not a known reader (a NULL person fails)."""
    tagged = person_is_reader(address, person, on="person_id")
    return flag_rows(tagged, spec.name, spec.row_key, [("address_reader", "person_id", ~F.col("is_reader"))])


def check_authorship_roles(
    authorship: DataFrame, person: DataFrame, post: DataFrame, spec: TableSpec
) -> DataFrame:
    """Authorships by a reader, and authorships on a post that is not known and shared.

    An unknown person passes the role rule (the foreign key catches it); a
    post that is not shared can have no author at all.
    """
    tagged = post_allows_coauthors(person_is_reader(authorship, person), post)
    return flag_rows(
        tagged,
        spec.name,
        spec.row_key,
        [
            ("author_not_reader", "person_id", F.col("is_reader")),
            ("post_shared", "post_id", ~F.coalesce(F.col("allows_coauthors"), F.lit(False))),
        ],
    )


def check_decimal_bounds(df: DataFrame, spec: TableSpec, column: str, declared: T.DecimalType) -> DataFrame:
    """Rows whose ``column``, rounded half away from zero, is too large for ``declared``."""
    limit = F.lit(10 ** (declared.precision - declared.scale))
    return df.filter(F.abs(F.round(column, declared.scale)) >= limit).select(
        F.lit(spec.name).alias("table_name"),
        F.concat_ws(",", *spec.row_key).alias("row_key"),
        F.lit("decimal_overflow").alias("rule"),
        F.lit(column).alias("column_name"),
    )


# Expected-result SQL (DuckDB).
CHECK_DECIMAL_BOUNDS_SQL = """
SELECT 'price' AS table_name, CAST(id AS VARCHAR) AS row_key, 'decimal_overflow' AS rule, 'amount' AS column_name
FROM price WHERE abs(amount) >= 99999999.995
"""
