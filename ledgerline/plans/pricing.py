"""Price-list jobs over the ``price``, ``cleaning``, ``residence`` and ``homeowner`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import pricing
from ledgerline.operators.cleaning import current_jobs
from ledgerline.plans.common import Run, read


def load_price_list(price: DataFrame, run: Run) -> DataFrame:
    """Store rejected prices with the rules they break, then the periods of the accepted ones."""
    checked = pricing.check_prices(price)
    run.write(checked.filter(F.size("rules") > 0), "rejected_prices")
    return run.write(pricing.price_periods(checked.filter(F.size("rules") == 0)), "price_periods")


def price_list_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Turn the price list into one price per residence size and period."""
    (price,) = read(spark, root, "price")
    return load_price_list(price, Run(spark, "price_list", out_dir))


def price_on_date_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The list price of every cleaning job on its date."""
    cleaning, residence, price = read(spark, root, "cleaning", "residence", "price")
    periods = load_price_list(price, Run(spark, "price_on_date", out_dir))
    jobs = current_jobs(cleaning.select("id", "residence_id", "job_date", "written_at"))
    # the dates of all images include those of the current ones, and need no ordering by job
    priced = pricing.price_jobs(jobs, residence, pricing.price_calendar(periods, cleaning))
    return priced.select("id", "residence_id", "job_date", "size_id", "price_id", "amount")


def owner_statement_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Monthly statement of every homeowner: visits, list price, payments and balance.

    Done jobs that lead to no homeowner are stored with the reason, so
    statements and set-aside jobs together account for every done job.
    """
    cleaning, residence, homeowner, price = read(spark, root, "cleaning", "residence", "homeowner", "price")
    run = Run(spark, "owner_statement", out_dir)
    periods = load_price_list(price, run)
    images = cleaning.select("id", "residence_id", "job_date", "done", "paid", "written_at")
    done = current_jobs(images).filter("done")
    priced = pricing.price_jobs(done, residence, pricing.price_calendar(periods, cleaning))
    visits = run.write(pricing.assign_owners(priced, residence, homeowner), "visits")
    run.write(visits.filter(F.col("reason").isNotNull()), "visits_set_aside")
    return run.write(pricing.owner_statements(visits.filter(F.col("reason").isNull())), "statements")
