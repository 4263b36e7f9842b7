"""Entry points for the mart and its variants over the landed tables.

Staging holds the rows that pass the staging rules, so every mart entry
point reads the landed tables through the same validation the loads apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import metrics, upsert, validation
from ledgerline.sources import tables


def staged_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions a load would stage: landed rows that pass the rules."""
    return validation.accepted_transactions(tables.transfers(spark, root))


def staged_currencies(spark: SparkSession, root: str) -> DataFrame:
    """The quotes a load would stage: landed quotes that pass the rules."""
    return validation.accepted_currencies(tables.fx_quotes(spark, root))


def global_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily dollar turnover per currency with the per-quote rate join."""
    return metrics.global_metrics(tables.transfers(spark, root), tables.fx_quotes(spark, root))


def global_metrics_latest_rate(spark: SparkSession, root: str) -> DataFrame:
    """As global_metrics, converting each transaction with one quote per day."""
    return metrics.global_metrics(
        tables.transfers(spark, root), tables.fx_quotes(spark, root),
        rate_match=metrics.RATE_MATCH_LATEST,
    )


def global_metrics_gross(spark: SparkSession, root: str) -> DataFrame:
    """global_metrics plus gross turnover (sum of absolute converted amounts)."""
    return metrics.global_metrics(
        tables.transfers(spark, root), tables.fx_quotes(spark, root), with_gross=True
    )


def global_metrics_base_country(spark: SparkSession, root: str, base_country: str = "germany") -> DataFrame:
    """global_metrics converted to the currency of another base country."""
    return metrics.global_metrics(
        tables.transfers(spark, root), tables.fx_quotes(spark, root), base_country=base_country
    )


def approx_global_metrics(spark: SparkSession, root: str) -> DataFrame:
    """global_metrics with distinct senders estimated (HyperLogLog++)."""
    return metrics.global_metrics(
        tables.transfers(spark, root), tables.fx_quotes(spark, root), approx_rsd=0.01
    )


def monthly_turnover(spark: SparkSession, root: str) -> DataFrame:
    """The mart's measures per calendar month and currency."""
    return metrics.monthly_metrics(tables.transfers(spark, root), tables.fx_quotes(spark, root))


def base_currency_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes found on valid base-country transactions."""
    return metrics.base_currency_codes(tables.transfers(spark, root))


def converted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Row-level audit of the rate join."""
    return metrics.converted_transactions(tables.transfers(spark, root), tables.fx_quotes(spark, root))


def staged_mart_source(spark: SparkSession, root: str) -> DataFrame:
    """What a refresh computes: global_metrics over the staged rows."""
    return metrics.global_metrics(staged_transactions(spark, root), staged_currencies(spark, root))


def merge_classify(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed mart rows split into updates and inserts against the mart."""
    return upsert.merge_classify(staged_mart_source(spark, root), tables.metrics_mart(spark, root))


def mart_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored mart versus recomputed metrics."""
    return upsert.mart_drift_report(staged_mart_source(spark, root), tables.metrics_mart(spark, root))


def refreshed_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart after one upsert of the recomputed metrics (no write)."""
    return upsert.upsert(tables.metrics_mart(spark, root), staged_mart_source(spark, root))


def daily_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """The mart after replaying the daily job over every arrival day.

    Runs happen on each calendar day on which transactions or quotes
    arrived. Each run appends the day's accepted rows later than the staged
    maximum and refreshes the mart; since staging only grows, the mart after
    the last run is the upsert of the metrics over the final staging. The
    cursors of all runs come from one running maximum over per-day maxima
    (``operators.replay``), so the whole replay is a handful of aggregations
    instead of one Spark job per day. ``jobs.daily.catch_up`` runs the same
    replay day by day over real landing folders.
    """
    from pyspark.sql import functions as F

    from ledgerline.operators import replay

    tx = staged_transactions(spark, root)
    quotes = staged_currencies(spark, root)
    days = (
        tx.select(F.to_date("landed_at").alias(replay.ARRIVAL))
        .union(quotes.select(F.to_date("landed_at").alias(replay.ARRIVAL)))
        .distinct()
    )
    kept_tx = replay.replay_daily_loads(tx, "transaction_dt", arrival_days=days).where(~F.col("skipped"))
    kept_q = replay.replay_daily_loads(quotes, "date_update", arrival_days=days).where(~F.col("skipped"))
    source = metrics.global_metrics(kept_tx, kept_q)
    return upsert.upsert(tables.metrics_mart(spark, root), source)
