"""Keep the mart current while transaction and rate files stream in.

Two streaming loads append to staging; after each committed micro-batch the
mart is refreshed incrementally (only the days the new loads touch, or in
full when a new base code appears). Refreshes are serialised with the
loads' write lock and publish atomically, so the mart is readable at all
times and always equals a refresh over some prefix of the staged loads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.jobs.mart import refresh_mart_incremental
from ledgerline.streaming import loads as stream_loads


def start_mart_streams(spark: SparkSession, transactions_root: str, rates_root: str,
                       staging_root: str, mart_path: str, checkpoint_root: str,
                       available_now: bool = True):
    """Start both loads with a mart refresh after every micro-batch; returns
    the two queries."""

    def refresh() -> None:
        with stream_loads.WRITE_LOCK:
            refresh_mart_incremental(spark, staging_root, mart_path)

    tx = stream_loads.start_transactions_stream(
        spark, transactions_root, staging_root, f"{checkpoint_root}/transactions", available_now, refresh)
    q = stream_loads.start_currencies_stream(
        spark, rates_root, staging_root, f"{checkpoint_root}/currencies", available_now, refresh)
    return tx, q


def run_until_caught_up(spark: SparkSession, transactions_root: str, rates_root: str,
                        staging_root: str, mart_path: str, checkpoint_root: str) -> dict:
    """Process everything that has landed, then stop (one catch-up round)."""
    queries = start_mart_streams(spark, transactions_root, rates_root, staging_root, mart_path, checkpoint_root)
    for q in queries:
        q.awaitTermination()
    with stream_loads.WRITE_LOCK:
        return refresh_mart_incremental(spark, staging_root, mart_path)
