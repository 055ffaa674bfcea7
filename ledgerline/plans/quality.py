"""Data-quality jobs: each integrity rule over all record tables, and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators.cleaning import current_jobs
from ledgerline.plans.common import Run, read
from ledgerline.sources.schemas import PRICE, PRICE_AMOUNT, TABLES
from ledgerline.sources.tables import read_table


def checked_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Tables by name; 'cleaning' is taken as its current job images."""
    out = dict(zip(names, read(spark, root, *names)))
    if "cleaning" in out:
        out["cleaning"] = current_jobs(out["cleaning"])
    return out


NOT_NULL_TABLES = ("employee", "person", "post", "authorship", "worker", "homeowner", "residence", "cleaning")
LENGTH_TABLES = ("employee", "person", "post", "address", "worker", "homeowner", "residence")
KEY_TABLES = ("employee", "person", "post", "address", "authorship", "worker", "homeowner", "residence", "cleaning")
UNIQUE_TABLES = ("person", "worker", "homeowner")
PREDICATE_TABLES = ("person", "residence", "cleaning")
# (child table, column, parent table)
REFERENCES = (
    ("shift", "employee_id", "employee"),
    ("address", "person_id", "person"),
    ("authorship", "person_id", "person"),
    ("authorship", "post_id", "post"),
    ("residence", "owner_id", "homeowner"),
    ("cleaning", "worker_id", "worker"),
    ("cleaning", "residence_id", "residence"),
)


# --- expected-result SQL (DuckDB), spelled out rule by rule from the table specs ---

_CURRENT_CLEANING_SQL = """(
  SELECT * FROM (SELECT DISTINCT * FROM cleaning)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1)"""


def _source_sql(table: str) -> str:
    return _CURRENT_CLEANING_SQL if table == "cleaning" else table


def _key_sql(table: str) -> str:
    cols = TABLES[table].row_key
    parts = [f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in cols]
    return " || ',' || ".join(parts)


def _select_sql(table: str, rule: str, column: str, where: str, alias: str = "t") -> str:
    return (
        f"SELECT '{table}' AS table_name, {_key_sql(table)} AS row_key, '{rule}' AS rule, "
        f"'{column}' AS column_name FROM {_source_sql(table)} {alias} WHERE {where}"
    )


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _not_null_sql(names) -> str:
    return _union_sql(
        [_select_sql(n, "not_null", c, f"{c} IS NULL") for n in names for c in TABLES[n].required]
    )


def _type_bounds_sql(names) -> str:
    return _union_sql(
        [
            _select_sql(n, "too_long", c, f"length(rtrim({c}, ' ')) > {k}")
            for n in names
            for c, k in TABLES[n].max_length.items()
        ]
    )


def _primary_key_sql(names) -> str:
    parts = []
    for n in names:
        key = TABLES[n].key
        any_null = " OR ".join(f"{c} IS NULL" for c in key)
        all_set = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(_select_sql(n, "primary_key", ",".join(key), any_null))
        grouped = (
            f"(SELECT {', '.join(key)}, unnest(range(count(*) - 1)) AS copy "
            f"FROM {_source_sql(n)} WHERE {all_set} GROUP BY {', '.join(key)} HAVING count(*) > 1)"
        )
        parts.append(
            f"SELECT '{n}' AS table_name, {_key_sql(n)} AS row_key, 'primary_key' AS rule, "
            f"'{','.join(key)}' AS column_name FROM {grouped} t"
        )
    return _union_sql(parts)


def _unique_sql(names) -> str:
    parts = []
    for n in names:
        spec = TABLES[n]
        for c in [*spec.unique, *spec.unique_trimmed]:
            value = f"rtrim({c}, ' ')" if c in spec.unique_trimmed else c
            ranked = (
                f"(SELECT id, min(id) OVER (PARTITION BY {value}) AS first_id "
                f"FROM {n} WHERE {c} IS NOT NULL)"
            )
            parts.append(
                f"SELECT '{n}' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, "
                f"'{c}' AS column_name FROM {ranked} t WHERE id > first_id"
            )
    return _union_sql(parts)


def _foreign_key_sql() -> str:
    return _union_sql(
        [
            _select_sql(
                child,
                "foreign_key",
                column,
                f"t.{column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent} p WHERE p.id = t.{column})",
            )
            for child, column, parent in REFERENCES
        ]
    )


_PREDICATE_SQL = {
    "person": ("kind_in_list", "kind", "rtrim(kind, ' ') IN ('L', 'A')"),
    "residence": ("size_in_list", "size_id", "size_id IN (1, 2, 3)"),
    "cleaning": ("paid_not_negative", "paid", "paid >= 0"),
}


def _predicate_sql(names) -> str:
    return _union_sql(
        [
            _select_sql(n, rule, col, f"NOT coalesce({cond}, true)")
            for n in names
            for rule, col, cond in [_PREDICATE_SQL[n]]
        ]
    )


_LOOKUP_SQL = """
SELECT 'address' AS table_name, CAST(a.id AS VARCHAR) AS row_key, 'address_reader' AS rule,
       'person_id' AS column_name
FROM address a LEFT JOIN person p ON p.id = a.person_id
WHERE NOT coalesce(rtrim(p.kind, ' ') = 'L', false)
UNION ALL
SELECT 'authorship', coalesce(CAST(a.person_id AS VARCHAR), 'null') || ',' ||
       coalesce(CAST(a.post_id AS VARCHAR), 'null'), 'author_not_reader', 'person_id'
FROM authorship a JOIN person p ON p.id = a.person_id
WHERE rtrim(p.kind, ' ') = 'L'
UNION ALL
SELECT 'authorship', coalesce(CAST(a.person_id AS VARCHAR), 'null') || ',' ||
       coalesce(CAST(a.post_id AS VARCHAR), 'null'), 'post_shared', 'post_id'
FROM authorship a LEFT JOIN post p ON p.id = a.post_id
WHERE NOT coalesce(p.shared, false)
"""


ALL_TABLES = ("employee", "shift", "person", "post", "address", "authorship", "worker",
              "homeowner", "residence", "cleaning")


def not_null_violations(t: dict[str, DataFrame]) -> DataFrame:
    return quality.union_all(quality.check_not_null(t[n], TABLES[n]) for n in NOT_NULL_TABLES)


def type_bounds_violations(t: dict[str, DataFrame]) -> DataFrame:
    return quality.union_all(quality.check_type_bounds(t[n], TABLES[n]) for n in LENGTH_TABLES)


def primary_key_violations(t: dict[str, DataFrame]) -> DataFrame:
    return quality.union_all(quality.check_primary_key(t[n], TABLES[n]) for n in KEY_TABLES)


def unique_violations(t: dict[str, DataFrame]) -> DataFrame:
    return quality.union_all(quality.check_unique(t[n], TABLES[n]) for n in UNIQUE_TABLES)


def foreign_key_violations(t: dict[str, DataFrame]) -> DataFrame:
    return quality.union_all(
        quality.check_foreign_key(t[child], TABLES[child], column, t[parent])
        for child, column, parent in REFERENCES
    )


def predicate_violations(t: dict[str, DataFrame]) -> DataFrame:
    return quality.union_all(quality.check_row_rules(t[n], TABLES[n]) for n in PREDICATE_TABLES)


def lookup_violations(t: dict[str, DataFrame]) -> DataFrame:
    return quality.check_address_reader(t["address"], t["person"], TABLES["address"]).unionByName(
        quality.check_authorship_roles(t["authorship"], t["person"], t["post"], TABLES["authorship"])
    )


def not_null_report(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns of every record table."""
    return not_null_violations(checked_tables(spark, root, *NOT_NULL_TABLES))


def type_bounds_report(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared length, trailing blanks not counted."""
    return type_bounds_violations(checked_tables(spark, root, *LENGTH_TABLES))


def decimal_bounds_report(spark: SparkSession, root: str) -> DataFrame:
    """Prices too large for their declared decimal column."""
    price = read_table(spark, root, "price")
    return quality.check_decimal_bounds(price, PRICE, "amount", PRICE_AMOUNT)


def primary_key_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated keys."""
    return primary_key_violations(checked_tables(spark, root, *KEY_TABLES))


def unique_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated unique values after the first arrival."""
    return unique_violations(checked_tables(spark, root, *UNIQUE_TABLES))


def foreign_key_report(spark: SparkSession, root: str) -> DataFrame:
    """References to no parent row."""
    names = sorted({n for ref in REFERENCES for n in (ref[0], ref[2])})
    return foreign_key_violations(checked_tables(spark, root, *names))


def predicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Row rules that evaluate to false."""
    return predicate_violations(checked_tables(spark, root, *PREDICATE_TABLES))


def predicate_as_written_report(spark: SparkSession, root: str) -> DataFrame:
    """The job rule as declared: done and paid >= 0, over current jobs."""
    t = checked_tables(spark, root, "cleaning")
    return quality.check_predicate(
        t["cleaning"], TABLES["cleaning"], "done_and_paid", "paid", quality.done_and_paid()
    )


def lookup_report(spark: SparkSession, root: str) -> DataFrame:
    """Rules that look up another table."""
    return lookup_violations(checked_tables(spark, root, "address", "authorship", "person", "post"))


def all_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Every rule's violations over all record tables (not the as-written job rule)."""
    # not-null, length and row-predicate rules need only the row itself, so
    # each table is flagged for all of them in a single projection
    row_level = [
        quality.flag_rows(
            t[n],
            n,
            TABLES[n].row_key,
            [
                *(quality.not_null_checks(TABLES[n]) if n in NOT_NULL_TABLES else []),
                *(quality.too_long_checks(TABLES[n]) if n in LENGTH_TABLES else []),
                *(quality.predicate_checks(TABLES[n]) if n in PREDICATE_TABLES else []),
            ],
        )
        for n in ALL_TABLES
        if n in NOT_NULL_TABLES or n in LENGTH_TABLES or n in PREDICATE_TABLES
    ]
    return quality.union_all(
        [
            *row_level,
            primary_key_violations(t),
            unique_violations(t),
            foreign_key_violations(t),
            lookup_violations(t),
        ]
    )


def quality_report_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store all violation rows and a summary of counts per table, rule and column.

    The current jobs, which several rules read, are computed and stored once.
    """
    run = Run(spark, "quality_report", out_dir)
    t = checked_tables(spark, root, *ALL_TABLES)
    t["cleaning"] = run.write(t["cleaning"], "current_jobs")
    violations = run.write(all_violations(t), "violations")
    summary = violations.groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations")
    )
    return run.write(summary, "summary")


CHECK_NOT_NULL_SQL = _not_null_sql(NOT_NULL_TABLES)
CHECK_TYPE_BOUNDS_SQL = _type_bounds_sql(LENGTH_TABLES)
CHECK_PRIMARY_KEY_SQL = _primary_key_sql(KEY_TABLES)
CHECK_UNIQUE_SQL = _unique_sql(UNIQUE_TABLES)
CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()
CHECK_PREDICATE_SQL = _predicate_sql(PREDICATE_TABLES)
CHECK_PREDICATE_AS_WRITTEN_SQL = _select_sql(
    "cleaning", "done_and_paid", "paid", "NOT coalesce(done AND paid >= 0, true)"
)
CHECK_LOOKUP_SQL = _LOOKUP_SQL
QUALITY_REPORT_SQL = (
    "SELECT table_name, rule, column_name, CAST(count(*) AS BIGINT) AS violations FROM (\n"
    + _union_sql(
        [
            CHECK_NOT_NULL_SQL,
            CHECK_TYPE_BOUNDS_SQL,
            CHECK_PRIMARY_KEY_SQL,
            CHECK_UNIQUE_SQL,
            CHECK_FOREIGN_KEY_SQL,
            CHECK_PREDICATE_SQL,
            CHECK_LOOKUP_SQL,
        ]
    )
    + "\n) v GROUP BY table_name, rule, column_name"
)
