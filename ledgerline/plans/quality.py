"""Entry points for validation and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import outliers, quality, replay, validation
from ledgerline.sources import tables


def validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every landed transaction row with the staging rule it breaks, if any."""
    return validation.validate_transactions(tables.transfers(spark, root))


def validate_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Every landed quote with the staging rule it breaks, if any."""
    return validation.validate_currencies(tables.fx_quotes(spark, root))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per feed, arrival day and reason."""
    return validation.rejection_summary(tables.transfers(spark, root), tables.fx_quotes(spark, root))


def account_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Completed transactions the mart drops for an invalid account, per day and reason."""
    return quality.account_filter_report(tables.transfers(spark, root))


def duplicate_operations(spark: SparkSession, root: str) -> DataFrame:
    """Operation ids recorded more than once: status updates and re-sends versus exact copies."""
    return quality.duplicate_operations(tables.transfers(spark, root))


def latest_operation_status(spark: SparkSession, root: str) -> DataFrame:
    """The current record of every operation id."""
    return quality.latest_operation_status(tables.transfers(spark, root))


def resent_records(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered again in a later file version."""
    return quality.resent_records(tables.transfers(spark, root))


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct operations per event day and raw status."""
    return quality.daily_status_counts(tables.transfers(spark, root))


def mart_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Mart keys stored more than once, NULL currencies included."""
    return quality.mart_duplicate_keys(tables.metrics_mart(spark, root))


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction-file version: rows, rejects, time range and late rows."""
    return quality.file_load_audit(tables.landing_objects(spark, root), tables.transfers(spark, root))


def skipped_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the daily cursor drops when every arrival day is loaded in order."""
    accepted = validation.accepted_transactions(tables.transfers(spark, root))
    return replay.skipped_late_rows(replay.replay_daily_loads(accepted, "transaction_dt"))


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows per arrival day and days of lag behind their event day."""
    return quality.arrival_lag_profile(tables.transfers(spark, root))


def catch_up_runs(spark: SparkSession, root: str) -> DataFrame:
    """Transaction-load accounting of every daily run when arrival days are
    replayed in order: cursor before and after, rows landed, appended and
    skipped as late."""
    accepted = validation.accepted_transactions(tables.transfers(spark, root))
    return replay.run_report(replay.replay_daily_loads(accepted, "transaction_dt"), "transaction_dt")


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Transactions over a thousand times the usual amount of their currency and type."""
    return outliers.amount_outliers(tables.transfers(spark, root))
