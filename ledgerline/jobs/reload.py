"""Stage some event days anew after a faulty load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerline import schemas
from ledgerline.jobs.backfill import accepted_landing
from ledgerline.jobs.loads import transactions_table
from ledgerline.jobs.mart import refresh_mart_incremental
from ledgerline.operators import validation
from ledgerline.sources import landing


def reload_event_days(spark: SparkSession, landing_root: str, staging_root: str, mart_path: str,
                      first: dt.date, last: dt.date, base_country: str = schemas.BASE_COUNTRY) -> dict:
    """Replace what is staged for the event days from ``first`` to ``last`` by
    the accepted rows of all landing files, late and repeated ones included,
    then refresh the mart for what that changes. Returns the refresh's report.

    Other days stay as they are stored. A run that stopped is simply repeated:
    before its rows are complete nothing changes, and afterwards the same rows
    take their own place. Load new landing files first, so that their rows are
    not staged again by their own load. Copies that follow new loads only (a
    synced database, stored sender activity) have to be rebuilt.
    """
    landed = accepted_landing(spark, landing_root, schemas.TRANSACTIONS_SCHEMA, landing.TRANSACTION_FILE_GLOB,
                              landing.TRANSACTION_FILE_PATTERN, validation.validate_transactions)
    transactions_table(spark, staging_root).replace_days(landed, first, last)
    return refresh_mart_incremental(spark, staging_root, mart_path, base_country)
