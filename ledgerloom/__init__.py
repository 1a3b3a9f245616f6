"""ledgerloom: finance and data-operations analytics on PySpark.

Every job is a function from DataFrames to a DataFrame, built from Spark's
own expressions so that Catalyst can prune, push down and plan it.  The
``plans`` package holds the business jobs (receivables, order-to-cash,
portfolio, run, cost, workload, quality and alert analytics), ``operators``
the table-maintenance and check operators, ``sources`` the declared input
schemas, ``functions`` shared column expressions and ``streaming`` the
Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
