"""Staging rules: every landed row either passes or carries a reject reason.

Rules are checked in a fixed order and the first failure names the reason:
a required column is NULL ('null_<column>'), or a text column is longer than
its declared length ('too_long:<column>', lengths in Unicode code points,
white space included). Nothing else rejects a row: NULL amounts, odd
accounts, unknown statuses and repeats are staged as they came, because the
mart query has its own filters and the staging layer keeps the raw record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas

REASON = "reject_reason"


def reject_reason(required: list[str], max_lengths: list[tuple[str, int]]) -> Column:
    """First failing rule as text, NULL when the row passes."""
    expr = None
    checks = [(F.col(c).isNull(), f"null_{c}") for c in required]
    checks += [(F.length(F.col(c)) > n, f"too_long:{c}") for c, n in max_lengths]
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def validate_transactions(df: DataFrame) -> DataFrame:
    """All input rows plus ``reject_reason`` (NULL when accepted)."""
    return df.withColumn(
        REASON, reject_reason(schemas.TRANSACTION_REQUIRED, schemas.TRANSACTION_MAX_LENGTHS)
    )


def validate_currencies(df: DataFrame) -> DataFrame:
    """All input rows plus ``reject_reason`` (NULL when accepted)."""
    return df.withColumn(
        REASON, reject_reason(schemas.CURRENCY_REQUIRED, schemas.CURRENCY_MAX_LENGTHS)
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(REASON).isNull()).drop(REASON)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(REASON).isNotNull())


def accepted_transactions(df: DataFrame) -> DataFrame:
    """Rows of a transaction feed that pass the staging rules."""
    return accepted(validate_transactions(df))


def accepted_currencies(df: DataFrame) -> DataFrame:
    """Rows of a quote feed that pass the staging rules."""
    return accepted(validate_currencies(df))


def rejection_summary(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rejected rows per source, arrival day and reason, with the number of
    distinct file versions involved. Inputs carry landed_at and src_version."""

    def summary(df: DataFrame, source: str) -> DataFrame:
        return (
            rejected(df)
            .groupBy(F.lit(source).alias("source"), F.to_date("landed_at").alias("arrival_date"), REASON)
            .agg(
                F.count(F.lit(1)).alias("rejected"),
                F.count_distinct("src_version").alias("files"),
            )
        )

    return summary(validate_transactions(transactions), "transactions").unionByName(
        summary(validate_currencies(quotes), "currencies")
    )
