"""Recover rows that landed but were never staged.

The load cursor skips rows that arrive after later-dated ones for good. This
job compares what landed with what is staged, row by row and repeats included,
appends what staging is short of, and refreshes the mart. Running it again
finds nothing more, so it is safe to repeat after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import day_of
from ledgerline.jobs.daily import latest_rates_file
from ledgerline.jobs.loads import currencies_table, transactions_table
from ledgerline.jobs.mart import mart_table, refresh_mart
from ledgerline.operators import metrics, validation
from ledgerline.session import materialize
from ledgerline.sources import landing

_COUNTED = ["amount_total", "cnt_transactions", "cnt_accounts_make_transactions"]


def missing_rows(landed: DataFrame, staged: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``landed``, each as often as ``staged`` lacks it.

    Equal rows are counted on both sides in one aggregation, which combines
    repeats before the shuffle. NULLs are equal to each other.
    """
    both = landed.select(*columns, F.lit(1).alias("_short")).unionByName(staged.select(*columns, F.lit(-1).alias("_short")))
    short = both.groupBy(*columns).agg(F.sum("_short").alias("_short")).where(F.col("_short") > 0)
    # In two steps, so that no row needs one long list for all its repeats.
    thousands = short.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col("_short") - 1) / 1000))))
    left = F.least(F.col("_short") - F.col("_part") * 1000, F.lit(1000))
    return thousands.withColumn("_copy", F.explode(F.sequence(F.lit(1), left.cast("int")))).select(*columns)


def accepted_landing(spark: SparkSession, root: str, schema, glob: str, pattern: str | None, validate) -> DataFrame:
    """Rows of all matching landing files that pass the staging rules."""
    rows = landing.read_landing_csv(spark, root, schema, glob, pattern, splittable="auto")
    return validation.accepted(validate(rows.where(~F.col(landing.MALFORMED))))


def backfill_skipped_rows(spark: SparkSession, landing_root: str, staging_root: str, mart_path: str,
                          base_country: str = schemas.BASE_COUNTRY) -> DataFrame:
    """Stage every accepted landing row that staging lacks, refresh the mart
    and report which of its figures that restates.

    One row per day and currency with recovered valid transactions:
    ``rows_recovered``, and the mart's measures before (``old_*``, NULL for a
    new key) and after (``new_*``). Quotes come from the newest rates file,
    which holds the whole history.
    """
    tx, quotes = transactions_table(spark, staging_root), currencies_table(spark, staging_root)
    tx_before, quotes_before = tx.committed_ids(), quotes.committed_ids()
    rates = latest_rates_file(spark, landing_root)
    if rates is not None:
        landed = accepted_landing(spark, rates, schemas.CURRENCIES_SCHEMA, "*.csv", None, validation.validate_currencies)
        quotes.append(missing_rows(landed, quotes.read(quotes_before), schemas.CURRENCY_COLUMNS))
    landed = accepted_landing(spark, landing_root, schemas.TRANSACTIONS_SCHEMA, landing.TRANSACTION_FILE_GLOB,
                               landing.TRANSACTION_FILE_PATTERN, validation.validate_transactions)
    tx.append(missing_rows(landed, tx.read(tx_before), schemas.TRANSACTION_COLUMNS))
    refresh_mart(spark, staging_root, mart_path, base_country)

    new_ids = [i for i in tx.committed_ids() if i not in set(tx_before)]
    recovered = metrics.valid_transactions(tx.read(new_ids)).groupBy(
        day_of("transaction_dt").alias("date_update"), F.col("currency_code").alias("currency_from")
    ).agg(F.count(F.lit(1)).alias("rows_recovered"))
    recovered = materialize(recovered)
    if recovered.isEmpty():
        old = spark.createDataFrame([], schemas.MART_SCHEMA)
    else:
        old = metrics.global_metrics(tx.read(tx_before), quotes.read(quotes_before), base_country)
    new = mart_table(spark, mart_path).read().dropDuplicates(schemas.MART_KEYS)
    out = recovered
    for name, rows in (("old", old), ("new", new)):
        side = rows.select(*(F.col(c).alias(f"{name}_{c}") for c in [*schemas.MART_KEYS, *_COUNTED]))
        match = [recovered[k].eqNullSafe(side[f"{name}_{k}"]) for k in schemas.MART_KEYS]
        out = out.join(side, match[0] & match[1], "left")
    return out.select(*schemas.MART_KEYS, "rows_recovered", *(f"{side}_{c}" for c in _COUNTED for side in ("old", "new")))
