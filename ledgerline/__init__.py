"""ledgerline: a Spark-native daily mart for multi-currency money transfers.

Transaction records and exchange-rate quotes land as CSV files. ledgerline
validates them into typed staging tables, converts completed transfers to a
base currency at daily rates, and keeps a mart of turnover, transaction
counts and active accounts per day and currency up to date with repeatable
upserts. Every step is a DataFrame plan that Spark distributes; nothing is
pulled whole through the driver.

Packages:
    functions   column expressions (account rules, half-up ratios, dates)
    sources     table readers, landing-bucket listing and CSV scans
    operators   DataFrame -> DataFrame transforms (validation, metrics, ...)
    sinks       CSV/JDBC exports, clustered layouts, staging and mart stores
    jobs        the batch jobs: loads, mart refresh, daily run, catch-up
    streaming   Structured Streaming versions of the loads and the mart
    plans       one entry point per report, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
