"""Transactions far above the usual amount of their kind.

A kind is a currency and a transaction type, and its usual amount is the exact
median of its amounts. No kind is ever sorted or held as a whole: a first pass
counts amounts in steps of about one percent, which tells the step that holds
the median, and a second pass ranks the distinct amounts of that step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import day_of
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.metrics import valid_transactions
from ledgerline.session import materialize

KIND = ["currency_code", "transaction_type"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> F.Column:
    """Equality on all columns, with NULLs equal."""
    match = F.lit(True)
    for c in columns:
        match = match & left[c].eqNullSafe(right[c])
    return match


def _up_to(partition: list[str], order: str) -> F.Column:
    """Amounts counted up to and including this row."""
    return F.sum("n").over(Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))


def usual_amounts(sized: DataFrame, steps: DataFrame) -> DataFrame:
    """The median ``size`` above 0 of each kind. ``steps`` counts the sizes of
    each kind (``n``) by ``step``, which never falls as the size grows."""
    counts = steps.where("step IS NOT NULL").groupBy(*KIND, "step").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*KIND))
    ranked = counts.select(*KIND, "step", (_up_to(KIND, "step") - F.col("n")).alias("below"), F.col("n").alias("held"), total.alias("total"))
    # The two middle places; they are the same one when the number is odd.
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = ranked.where((F.col("below") < high) & (F.col("below") + F.col("held") >= low))
    middle = bounded_broadcast(materialize(middle))
    near = sized.join(middle, _same(sized, middle, [*KIND, "step"])).select(*(sized[c] for c in [*KIND, "step", "size"]), "below", "total")
    places = near.groupBy(*KIND, "step", "size", "below", "total").agg(F.count(F.lit(1)).alias("n"))
    last = F.col("below") + _up_to([*KIND, "step"], "size")
    placed = places.withColumn("last", last).withColumn("first", F.col("last") - F.col("n") + 1)
    at = lambda place: F.max(F.when((F.col("first") <= place) & (F.col("last") >= place), F.col("size")))
    return placed.groupBy(*KIND).agg((at(low) / 2 + at(high) / 2).alias("usual_amount"))


def amount_outliers(transactions: DataFrame, factor: float = 1000.0) -> DataFrame:
    """Valid transactions whose size is above ``factor`` times the usual one.

    The size is the absolute amount in the original currency. Repeated rows
    stay repeated and count as often in the median. ``day_share`` is the size's
    share of all sizes of the same day and currency. Transactions without an
    amount or a currency take no part; a missing type is a kind of its own.
    """
    valid = valid_transactions(transactions).where(F.col("amount").isNotNull() & F.col("currency_code").isNotNull())
    size = F.abs("amount")
    sized = valid.select(
        day_of("transaction_dt").alias("date_update"), "operation_id", "account_number_from", *KIND, "amount",
        size.alias("size"), F.when(size > 0, F.floor(F.log(size) * 100)).alias("step"))
    steps = materialize(sized.groupBy(*KIND, "date_update", "step").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")))
    usual = bounded_broadcast(materialize(usual_amounts(sized, steps)))
    days = steps.groupBy("currency_code", "date_update").agg(F.sum("size").alias("day_size"))
    found = sized.join(usual, _same(sized, usual, KIND)).where(F.col("size") > F.col("usual_amount") * factor)
    found = found.select(*(sized[c] for c in ["date_update", "operation_id", "account_number_from", *KIND, "amount", "size"]), "usual_amount")
    return found.join(days, ["currency_code", "date_update"]).select(
        "date_update", "operation_id", "account_number_from", *KIND, "amount", "usual_amount",
        (F.col("size") / F.col("usual_amount")).alias("times_usual"),
        F.least(F.col("size") / F.col("day_size"), F.lit(1.0)).alias("day_share"))
