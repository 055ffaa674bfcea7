"""ledgerline: operational-records analytics on Spark.

Three record domains share one set of building blocks:

* a time clock (employees and their shifts),
* a blog (people, posts, authorships, addresses, sign-in attempts),
* a house-cleaning service (workers, homeowners, residences, cleaning jobs
  and recurring-visit requests).

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst plans it and the work runs on the executors.  Jobs in
``ledgerline.plans`` read the Parquet tables of a folder, run operators and
write their outputs; ``ledgerline.streaming`` holds the Structured Streaming
versions of the jobs that follow arriving rows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
