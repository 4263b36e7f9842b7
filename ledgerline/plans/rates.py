"""Entry points for the exchange-rate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import metrics, rates
from ledgerline.sources import tables


def _rated(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_conversion(tables.transfers(spark, root), tables.fx_quotes(spark, root))


def daily_closing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Last quote of each day per currency pair, with the day's quote count."""
    return rates.daily_closing_rates(tables.fx_quotes(spark, root))


def rate_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days and currencies whose valid transactions have no usable quote, so their dollar total is missing."""
    return rates.rate_coverage_gaps(_rated(spark, root))


def rate_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Days and currencies where several matching quotes repeat each transaction in the mart."""
    return rates.rate_fanout_report(_rated(spark, root))


def turnover_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of dollar turnover split into a volume and an exchange-rate effect."""
    return rates.turnover_change_drivers(_rated(spark, root))


def quote_inverse_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Closing rate of each pair times that of its inverse, per day."""
    return rates.quote_inverse_consistency(rates.daily_closing_rates(tables.fx_quotes(spark, root)))


def fill_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dollar turnover for days without a usable quote, at the last known rate."""
    return rates.fill_rate_gaps(_rated(spark, root), tables.fx_quotes(spark, root))
