"""Entry points for the dashboard series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import activity, metrics
from ledgerline.sources import tables


def _mart(spark: SparkSession, root: str, **kw) -> DataFrame:
    return metrics.global_metrics(tables.transfers(spark, root), tables.fx_quotes(spark, root), **kw)


def daily_turnover_total(spark: SparkSession, root: str) -> DataFrame:
    """Headline series: dollar turnover and transactions per day over all currencies."""
    return activity.daily_turnover_total(_mart(spark, root))


def rolling_7day_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling dollar turnover and transaction count per currency."""
    return activity.rolling_7day_turnover(_mart(spark, root))


def turnover_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Change of each currency's dollar turnover against the day before."""
    return activity.turnover_day_over_day(_mart(spark, root))


def currency_share_gross(spark: SparkSession, root: str) -> DataFrame:
    """Each currency's share of the day's gross dollar turnover."""
    return activity.currency_share_gross(_mart(spark, root, with_gross=True))


def top_senders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten senders with the most valid transactions each day."""
    return activity.top_senders_per_day(tables.transfers(spark, root))


def active_senders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sending and receiving accounts per day, counted exactly."""
    return activity.active_senders_per_day(tables.transfers(spark, root))


def approx_active_senders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sending and receiving accounts per day, estimated with HyperLogLog++."""
    return activity.active_senders_per_day(tables.transfers(spark, root), approx_rsd=0.01)


def new_senders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Senders making their first valid transaction each day, and the running total."""
    return activity.new_senders_per_day(tables.transfers(spark, root))


def country_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Dollar turnover per day and servicing country, each transaction converted once."""
    return activity.turnover_by(tables.transfers(spark, root), tables.fx_quotes(spark, root), "country")


def transaction_type_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Dollar turnover per day and transaction type, each transaction converted once."""
    return activity.turnover_by(
        tables.transfers(spark, root), tables.fx_quotes(spark, root), "transaction_type", with_gross=True
    )


def sender_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per sender: transactions, active days, currencies, first and last day, dollar turnover."""
    return activity.sender_activity_summary(tables.transfers(spark, root), tables.fx_quotes(spark, root))


def sender_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the busiest sender's share of valid transactions."""
    return activity.sender_concentration(tables.transfers(spark, root))


def cross_border_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly dollar flows between the home countries of senders and recipients."""
    return activity.cross_border_flows(tables.transfers(spark, root), tables.fx_quotes(spark, root))


def turnover_change_by_senders(spark: SparkSession, root: str) -> DataFrame:
    """Weekly change in dollar turnover by new, returned, kept and stopped senders."""
    return activity.turnover_change_by_senders(tables.transfers(spark, root), tables.fx_quotes(spark, root))
