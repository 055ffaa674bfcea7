"""Blog jobs over the ``person``, ``post``, ``authorship``, ``address`` and
``login_attempt`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import blog, credentials, quality
from ledgerline.operators.loading import all_or_nothing
from ledgerline.plans.common import Run, read
from ledgerline.plans.quality import (
    _LOOKUP_SQL,
    _not_null_sql,
    _predicate_sql,
    _primary_key_sql,
    _type_bounds_sql,
    _union_sql,
    _unique_sql,
)
from ledgerline.sources.schemas import ADDRESS, AUTHORSHIP, PERSON, POST

# Expected-result SQL (DuckDB): violation counts per blog table, parents first.
BLOG_LOAD_RUN_SQL = (
    "WITH v AS (\n"
    + _union_sql(
        [
            _not_null_sql(("person", "post", "authorship")),
            _type_bounds_sql(("person", "post", "address")),
            _primary_key_sql(("person", "post", "address", "authorship")),
            _unique_sql(("person",)),
            _predicate_sql(("person",)),
            _LOOKUP_SQL,
        ]
    )
    + """
), own AS (SELECT table_name, count(*) AS n FROM v GROUP BY table_name),
pe AS (SELECT coalesce((SELECT n FROM own WHERE table_name = 'person'), 0) AS n),
po AS (SELECT coalesce((SELECT n FROM own WHERE table_name = 'post'), 0) AS n),
ad AS (
  SELECT coalesce((SELECT n FROM own WHERE table_name = 'address'), 0)
    + (SELECT count(*) FROM address a WHERE a.person_id IS NOT NULL
         AND ((SELECT n FROM pe) > 0 OR NOT EXISTS (SELECT 1 FROM person p WHERE p.id = a.person_id)))
    AS n
), au AS (
  SELECT coalesce((SELECT n FROM own WHERE table_name = 'authorship'), 0)
    + (SELECT count(*) FROM authorship a WHERE a.person_id IS NOT NULL
         AND ((SELECT n FROM pe) > 0 OR NOT EXISTS (SELECT 1 FROM person p WHERE p.id = a.person_id)))
    + (SELECT count(*) FROM authorship a WHERE a.post_id IS NOT NULL
         AND ((SELECT n FROM po) > 0 OR NOT EXISTS (SELECT 1 FROM post p WHERE p.id = a.post_id)))
    AS n
)
SELECT 'person' AS table_name, CAST(n AS BIGINT) AS violations, n = 0 AS loaded FROM pe
UNION ALL SELECT 'post', CAST(n AS BIGINT), n = 0 FROM po
UNION ALL SELECT 'address', CAST(n AS BIGINT), n = 0 FROM ad
UNION ALL SELECT 'authorship', CAST(n AS BIGINT), n = 0 FROM au
"""
)


def person_is_reader_report(spark: SparkSession, root: str) -> DataFrame:
    """Every authorship row tagged with whether its person is a reader."""
    authorship, person = read(spark, root, "authorship", "person")
    return blog.person_is_reader(authorship.select("person_id", "post_id"), person)


def post_allows_coauthors_report(spark: SparkSession, root: str) -> DataFrame:
    """Every authorship row tagged with its post's shared flag."""
    authorship, post = read(spark, root, "authorship", "post")
    return blog.post_allows_coauthors(authorship.select("person_id", "post_id"), post)


def authorship_valid_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authorship pairs obeying the blog's rules."""
    authorship, person, post = read(spark, root, "authorship", "person", "post")
    return blog.authorship_valid(authorship, person, post)


def person_directory_report(spark: SparkSession, root: str, labeled: bool = False) -> DataFrame:
    """One row per person with a reader's addresses or an author's label."""
    person, address = read(spark, root, "person", "address")
    return blog.person_directory(person, address, labeled=labeled)


def person_directory_labeled_report(spark: SparkSession, root: str) -> DataFrame:
    """The directory where readers without any address get a label."""
    return person_directory_report(spark, root, labeled=True)


def post_author_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Date and valid author count of every post, newest first."""
    post, authorship, person = read(spark, root, "post", "authorship", "person")
    return blog.post_author_count(post, blog.authorship_valid(authorship, person, post))


def post_author_list_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid author names of every post, ordered by title."""
    post, authorship, person = read(spark, root, "post", "authorship", "person")
    return blog.post_author_list(post, blog.authorship_valid(authorship, person, post), person)


def coauthor_pairs_report(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of authors with posts in common, and how many."""
    return blog.coauthor_pairs(authorship_valid_report(spark, root))


def password_digest_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the person table with an MD5 digest and without the plain password."""
    (person,) = read(spark, root, "person")
    digested = credentials.with_password_digest(person).select(
        "id", "name", "kind", "email", "password_md5"
    )
    return Run(spark, "password_digest", out_dir).write(digested, "person")


def credential_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Sign-in attempts matched to people by email and password digest."""
    attempts, person = read(spark, root, "login_attempt", "person")
    return credentials.credential_match(attempts, person)


def login_lockout_report(
    spark: SparkSession,
    root: str,
    minutes: int = credentials.LOCKOUT_MINUTES,
    threshold: int = credentials.LOCKOUT_THRESHOLD,
) -> DataFrame:
    """Accounts with bursts of failed sign-ins, per time window."""
    attempts, person = read(spark, root, "login_attempt", "person")
    return credentials.lockout_windows(attempts, person, minutes, threshold)


def login_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decide every logged attempt against stored digests and record the decisions.

    Digests are computed and stored first; attempts are matched against the
    stored digests, never the plain passwords.
    """
    attempts, person = read(spark, root, "login_attempt", "person")
    run = Run(spark, "login", out_dir)
    stored = run.write(
        credentials.with_password_digest(person).select("id", "name", "kind", "email", "password_md5"),
        "person",
    )
    return run.write(credentials.login_decisions(attempts, stored), "decisions")


def _blog_violations(person, post, address, authorship) -> dict[str, DataFrame]:
    """Row-level rule violations of each blog table, without the references."""
    return {
        "person": quality.union_all(
            [
                quality.check_not_null(person, PERSON),
                quality.check_type_bounds(person, PERSON),
                quality.check_primary_key(person, PERSON),
                quality.check_unique(person, PERSON),
                quality.check_row_rules(person, PERSON),
            ]
        ),
        "post": quality.union_all(
            [
                quality.check_not_null(post, POST),
                quality.check_type_bounds(post, POST),
                quality.check_primary_key(post, POST),
            ]
        ),
        "address": quality.union_all(
            [
                quality.check_type_bounds(address, ADDRESS),
                quality.check_primary_key(address, ADDRESS),
                quality.check_address_reader(address, person, ADDRESS),
            ]
        ),
        "authorship": quality.union_all(
            [
                quality.check_not_null(authorship, AUTHORSHIP),
                quality.check_primary_key(authorship, AUTHORSHIP),
                quality.check_authorship_roles(authorship, person, post, AUTHORSHIP),
            ]
        ),
    }


def blog_load_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load person, post, address, authorship as all-or-nothing batches, parents first.

    Every table is validated before any is written.  Children fail on a
    reference to a parent that did not load or to no row of a loaded one.
    Person is stored with a password digest and without the plain password.
    Returns (table_name, violations, loaded) per table.
    """
    person, post, address, authorship = read(spark, root, "person", "post", "address", "authorship")
    tables = {"person": person, "post": post, "address": address, "authorship": authorship}
    report = all_or_nothing(
        tables,
        list(_blog_violations(person, post, address, authorship).values()),
        [
            ("address", "person_id", "person"),
            ("authorship", "person_id", "person"),
            ("authorship", "post_id", "post"),
        ],
    )
    run = Run(spark, "blog_load", out_dir)
    stored = {**tables, "person": credentials.with_password_digest(person)}
    for outcome in report:
        if outcome["loaded"]:
            run.write(stored[outcome["table_name"]], outcome["table_name"])
    return spark.createDataFrame(report, "table_name string, violations long, loaded boolean")
