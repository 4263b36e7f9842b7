"""One clean record per operation, spelled alike for every report."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import validation
from ledgerline.operators.quality import latest_record

CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "operation_id", "account_from", "account_to", "currency_code", "country", "status", "transaction_type")]
    + [
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_dt", T.TimestampNTZType()),
        T.StructField("first_transaction_dt", T.TimestampNTZType()),
        T.StructField("records", T.LongType()),
    ]
)

_OUTER_SPACE = r"^[\x09-\x0D\x20]+|[\x09-\x0D\x20]+\z"


def trimmed(text: Column) -> Column:
    """Text without tabs, line ends and blanks around it."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def clean_label(text: Column) -> Column:
    """Trimmed text with A to Z in lower case; NULL when nothing is left."""
    return F.nullif(F.translate(trimmed(text), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def clean_account(text: Column) -> Column:
    """A whole number without leading zeros, or NULL for any other text."""
    number = F.regexp_replace(trimmed(text), r"^(-?)0+(?=[0-9])", "$1")
    return F.when(number == "-0", F.lit("0")).when(number.rlike(r"^-?[0-9]+\z"), number)


def clean_currency(text: Column) -> Column:
    """As ``clean_label``, with the leading zeros of a three-digit code."""
    code = clean_label(text)
    return F.when(code.rlike(r"^[0-9]{1,2}\z"), F.lpad(code, 3, "0")).otherwise(code)


def clean_operations(transfers: DataFrame) -> DataFrame:
    """The latest accepted record of every operation in one spelling, with the
    operation's first time and its number of records."""
    latest = validation.accepted_transactions(transfers).groupBy("operation_id").agg(
        latest_record().alias("r"), F.min("transaction_dt").alias("first_transaction_dt"), F.count(F.lit(1)).alias("records"))
    label = lambda c: clean_label(F.col(f"r.{c}")).alias(c)
    return latest.select(
        "operation_id",
        clean_account(F.col("r.account_number_from")).alias("account_from"),
        clean_account(F.col("r.account_number_to")).alias("account_to"),
        clean_currency(F.col("r.currency_code")).alias("currency_code"),
        label("country"), label("status"), label("transaction_type"),
        "r.amount", "r.transaction_dt", "first_transaction_dt", "records")
