"""The mart query: dollar turnover and activity per day and currency.

Semantics:

* A transaction is valid when it has a time, its status is exactly 'done' and
  both accounts are positive whole numbers (see ``functions.accounts``).
* Base codes are the distinct currency codes of valid transactions from the
  base country ('usa'); base-code amounts are already in the target currency.
* Quotes join on currency and calendar day and are kept when either side of
  the pair is a base code. Every matching quote yields a joined row, so with
  K quotes a transaction is counted K times (``rate_match="all"``, the
  mart's established definition, kept so its history stays comparable).
  ``rate_match="latest"`` converts each transaction with one quote per day
  instead: the latest quote into a base code.
* Non-base amounts are multiplied by the quote's rate; without a quote the
  converted amount is NULL and the day's total is NULL, never 0.

Plan shape. The fact table is scanned once and reduced map-side to one row
per (day, currency, sender) and then per (day, currency); that small rollup
is materialised (``session.materialize``) because three branches read it
(the output, the base codes and the quote matching) and Catalyst would
otherwise prune and recompute it per branch, scanning the facts three times.
Everything after that works on small aggregates. The fan-out of the rate
join is applied arithmetically: a group's joined sum is ``sum(amounts) *
sum(rates)`` and its joined count is ``count * K``, so no transaction row is
ever multiplied by the number of quotes, and a hot currency or sender only
ever occupies one partial-aggregate row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import day_of, is_valid_account, month_of, ratio_half_up
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.session import materialize

RATE_MATCH_ALL = "all"
RATE_MATCH_LATEST = "latest"


def valid_transactions(transactions: DataFrame, status: str = schemas.COMPLETED_STATUS) -> DataFrame:
    """Completed transactions with a time and two valid accounts."""
    return transactions.where(
        F.col("transaction_dt").isNotNull()
        & (F.col("status") == F.lit(status))
        & is_valid_account("account_number_from")
        & is_valid_account("account_number_to")
    )


def sender_day_rollup(valid: DataFrame, base_country: str = schemas.BASE_COUNTRY) -> DataFrame:
    """One row per (date_update, currency_code, account_number_from).

    The first, map-side-combined stage of every per-day measure: sums of
    amounts and absolute amounts, operations (non-NULL ids), rows, rows
    with a NULL amount, and whether any row came from the base country.
    """
    return valid.groupBy(
        day_of("transaction_dt").alias("date_update"), "currency_code", "account_number_from"
    ).agg(
        F.sum("amount").alias("amount_sum"),
        F.sum(F.abs("amount")).alias("gross_sum"),
        F.count("operation_id").alias("operations"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.max(F.col("country") == F.lit(base_country)).alias("in_base_country"),
    )


def currency_day_rollup(sender_days: DataFrame) -> DataFrame:
    """Roll sender-day rows up to (date_update, currency_code) with exact
    distinct senders."""
    return sender_days.groupBy("date_update", "currency_code").agg(
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("gross_sum").alias("gross_sum"),
        F.sum("operations").alias("operations"),
        F.sum("rows").alias("rows"),
        F.sum("null_amounts").alias("null_amounts"),
        F.count("account_number_from").alias("senders"),
        F.max("in_base_country").alias("in_base_country"),
    )


def currency_day_rollup_approx(valid: DataFrame, base_country: str = schemas.BASE_COUNTRY,
                               rsd: float = 0.01) -> DataFrame:
    """As ``currency_day_rollup`` in one aggregation, with distinct senders
    estimated by HyperLogLog++ (relative standard deviation ``rsd``); no
    per-sender shuffle."""
    return valid.groupBy(day_of("transaction_dt").alias("date_update"), "currency_code").agg(
        F.sum("amount").alias("amount_sum"),
        F.sum(F.abs("amount")).alias("gross_sum"),
        F.count("operation_id").alias("operations"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.greatest(F.approx_count_distinct("account_number_from", rsd), F.lit(1)).alias("senders"),
        F.max(F.col("country") == F.lit(base_country)).alias("in_base_country"),
    )


def base_codes(currency_days: DataFrame) -> DataFrame:
    """Distinct non-NULL codes seen on a valid base-country transaction."""
    return (
        currency_days.where(F.col("in_base_country") & F.col("currency_code").isNotNull())
        .select("currency_code")
        .distinct()
    )


def quote_days(quotes: DataFrame) -> DataFrame:
    """Quotes that can match a transaction, stamped with their calendar day."""
    return quotes.where(
        F.col("currency_code").isNotNull() & F.col("date_update").isNotNull()
    ).select(
        "currency_code",
        "currency_code_with",
        day_of("date_update").alias("date_update"),
        F.col("date_update").alias("quote_time"),
        F.col("currency_code_div").alias("rate"),
    )


def _flag_codes(df: DataFrame, codes: DataFrame, column: str, flag: str) -> DataFrame:
    """Left-join a boolean ``flag``: is ``column`` one of ``codes``."""
    marks = codes.select(F.col("currency_code").alias(column), F.lit(True).alias(flag))
    return df.join(marks, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def matching_quote_stats(quotes: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (currency_code, date_update): what the rate join would attach.

    ``quotes_any``/``rate_sum_any``: all quotes of the currency that day
    (they all match when the currency itself is a base code).
    ``quotes_to_base``/``rate_sum_to_base``: quotes into a base code (what a
    non-base currency matches). ``latest_rate``: the rate of the latest
    quote into a base code (ties: greater target code, then greater rate,
    NULL lowest). ``rate_abs_*``: sums of absolute rates for gross turnover.
    """
    flagged = _flag_codes(quote_days(quotes), codes, "currency_code_with", "to_base")
    to_base = F.col("to_base")
    return flagged.groupBy("currency_code", "date_update").agg(
        F.count(F.lit(1)).alias("quotes_any"),
        F.sum("rate").alias("rate_sum_any"),
        F.count_if(to_base).alias("quotes_to_base"),
        F.sum(F.when(to_base, F.col("rate"))).alias("rate_sum_to_base"),
        F.sum(F.when(to_base, F.abs("rate"))).alias("rate_abs_to_base"),
        F.max_by(
            F.col("rate"),
            F.when(to_base, F.struct("quote_time", "currency_code_with", "rate")),
        ).alias("latest_rate"),
        F.max(F.when(to_base, F.lit(True))).alias("has_latest"),
    )


def attach_rates(currency_days: DataFrame, codes: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``is_base``, ``matching_quotes`` (K of the rate join) and the
    quote statistics to per-(day, currency) rows."""
    with_base = _flag_codes(currency_days, codes, "currency_code", "is_base")
    joined = with_base.join(stats, ["currency_code", "date_update"], "left")
    k = F.coalesce(
        F.when(F.col("is_base"), F.col("quotes_any")).otherwise(F.col("quotes_to_base")), F.lit(0)
    )
    return joined.withColumn("matching_quotes", k)


def converted_measures(rated: DataFrame, rate_match: str = RATE_MATCH_ALL) -> DataFrame:
    """Add ``amount_total``, ``amount_with_negative`` and ``cnt_transactions``.

    ``all``: a base-code group counts every transaction max(K, 1) times; a
    non-base group with K > 0 quotes sums amount x rate over all pairs, which
    equals sum(amounts) x sum(rates) (NULL factors ignored); with K = 0 its
    converted amounts are NULL. ``latest``: one quote per transaction.
    """
    is_base = F.col("is_base")
    k = F.col("matching_quotes")
    if rate_match == RATE_MATCH_ALL:
        fan = F.greatest(k, F.lit(1))
        amount = F.when(is_base, F.col("amount_sum") * fan).when(
            k > 0, F.col("amount_sum") * F.col("rate_sum_to_base")
        )
        gross = F.when(is_base, F.col("gross_sum") * fan).when(
            k > 0, F.col("gross_sum") * F.col("rate_abs_to_base")
        )
        count = F.col("operations") * fan
    elif rate_match == RATE_MATCH_LATEST:
        rate = F.col("latest_rate")
        amount = F.when(is_base, F.col("amount_sum")).otherwise(F.col("amount_sum") * rate)
        gross = F.when(is_base, F.col("gross_sum")).otherwise(F.col("gross_sum") * F.abs(rate))
        count = F.col("operations")
    else:
        raise ValueError(f"rate_match must be 'all' or 'latest', not {rate_match!r}")
    return (
        rated.withColumn("amount_total", amount)
        .withColumn("amount_with_negative", gross)
        .withColumn("cnt_transactions", count.cast("long"))
    )


def mart_rows(converted: DataFrame, with_gross: bool = False, period: str = "date_update") -> DataFrame:
    """Project to the mart's six columns (plus gross turnover if asked)."""
    cols = [
        F.col(period),
        F.col("currency_code").alias("currency_from"),
        F.col("amount_total"),
        F.col("cnt_transactions"),
        ratio_half_up(F.col("cnt_transactions"), F.col("senders")).alias("avg_transactions_per_account"),
        F.col("senders").cast("long").alias("cnt_accounts_make_transactions"),
    ]
    if with_gross:
        cols.append(F.col("amount_with_negative"))
    return converted.select(*cols)


def daily_conversion(
    transactions: DataFrame,
    quotes: DataFrame,
    base_country: str = schemas.BASE_COUNTRY,
    approx_rsd: float | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Per (day, currency) rollup with base flag and quote statistics; the
    shared input of the mart and its reports. ``codes`` overrides the base
    codes derived from ``transactions`` (incremental refreshes)."""
    valid = valid_transactions(transactions)
    if approx_rsd is None:
        days = currency_day_rollup(sender_day_rollup(valid, base_country))
    else:
        days = currency_day_rollup_approx(valid, base_country, approx_rsd)
    days = materialize(days)
    if codes is None:
        codes = base_codes(days)
    return attach_rates(days, codes, matching_quote_stats(quotes, codes))


def global_metrics(
    transactions: DataFrame,
    quotes: DataFrame,
    base_country: str = schemas.BASE_COUNTRY,
    rate_match: str = RATE_MATCH_ALL,
    with_gross: bool = False,
    approx_rsd: float | None = None,
) -> DataFrame:
    """The mart: one row per transaction day and original currency.

    ``transactions`` needs the nine staging columns, ``quotes`` the four
    rate columns. ``approx_rsd`` switches distinct senders to an estimate.
    """
    rated = daily_conversion(transactions, quotes, base_country, approx_rsd)
    return mart_rows(converted_measures(rated, rate_match), with_gross)


def monthly_metrics(
    transactions: DataFrame,
    quotes: DataFrame,
    base_country: str = schemas.BASE_COUNTRY,
    rate_match: str = RATE_MATCH_ALL,
) -> DataFrame:
    """The mart's measures per calendar month and currency.

    Converted amounts and counts are the daily ones summed (the rate join is
    per day). Senders are counted distinctly over the month in a second, narrow
    scan, so that only the table of days by currencies is stored.
    """
    daily = converted_measures(daily_conversion(transactions, quotes, base_country), rate_match)
    month_totals = daily.groupBy(month_of("date_update").alias("month"), "currency_code").agg(
        F.sum("amount_total").alias("amount_total"),
        F.sum("cnt_transactions").alias("cnt_transactions"),
    )
    month_senders = valid_transactions(transactions).groupBy(month_of("transaction_dt").alias("month"), "currency_code").agg(
        F.count_distinct("account_number_from").alias("senders")
    )
    joined = month_totals.join(
        month_senders,
        (month_totals.month == month_senders.month)
        & month_totals.currency_code.eqNullSafe(month_senders.currency_code),
    ).select(month_totals["*"], month_senders.senders)
    return mart_rows(joined, period="month")


def base_currency_codes(transactions: DataFrame, base_country: str = schemas.BASE_COUNTRY) -> DataFrame:
    """Distinct (currency_code, country) of valid base-country transactions,
    NULL code included, with the number of such rows."""
    return (
        valid_transactions(transactions)
        .where(F.col("country") == F.lit(base_country))
        .groupBy("currency_code", "country")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def dollar_amounts(transactions: DataFrame, quotes: DataFrame, base_country: str = schemas.BASE_COUNTRY) -> DataFrame:
    """Valid transactions with their day (``date_update``) and dollar amount
    (``usd``, NULL without an amount or a rate), each converted once.

    A narrow first pass finds the base codes; they and one rate per currency
    and day are sent to all tasks after a check of their size, so the
    transactions stay where they are.
    """
    valid = valid_transactions(transactions)
    in_base = valid.where((F.col("country") == F.lit(base_country)) & F.col("currency_code").isNotNull())
    codes = bounded_broadcast(materialize(in_base.select("currency_code").distinct()))
    stats = matching_quote_stats(quotes, codes).select("currency_code", "date_update", "latest_rate")
    tagged = _flag_codes(valid.withColumn("date_update", day_of("transaction_dt")), codes, "currency_code", "is_base")
    rated = tagged.join(bounded_broadcast(materialize(stats)), ["currency_code", "date_update"], "left")
    return rated.withColumn("usd", F.when(F.col("is_base"), F.col("amount")).otherwise(F.col("amount") * F.col("latest_rate")))


def converted_transactions(
    transactions: DataFrame,
    quotes: DataFrame,
    base_country: str = schemas.BASE_COUNTRY,
) -> DataFrame:
    """Row-level audit: each valid transaction joined to every matching quote.

    This is the one plan that materialises the rate join row by row. The
    matching quotes are a filtered subset of the quote table; they are
    broadcast when the quote table's row count proves them small, otherwise
    the join shuffles on (currency, day) and AQE splits skewed partitions.
    """
    valid = valid_transactions(transactions)
    codes = materialize(
        valid.where((F.col("country") == F.lit(base_country)) & F.col("currency_code").isNotNull())
        .select("currency_code")
        .distinct()
    )
    codes = bounded_broadcast(codes)
    q = _flag_codes(quote_days(quotes), codes, "currency_code", "from_base")
    q = _flag_codes(q, codes, "currency_code_with", "to_base")
    matching = q.where(F.col("from_base") | F.col("to_base")).select(
        "currency_code",
        "date_update",
        F.col("currency_code_with").alias("quote_currency_with"),
        F.col("quote_time").alias("quote_date_update"),
        "rate",
    )
    matching = bounded_broadcast(matching, bound=quotes)
    tx = _flag_codes(
        valid.select(
            "operation_id",
            "account_number_from",
            "currency_code",
            "amount",
            day_of("transaction_dt").alias("date_update"),
        ),
        codes,
        "currency_code",
        "is_base",
    )
    joined = tx.join(matching, ["currency_code", "date_update"], "left")
    return joined.select(
        "operation_id",
        "account_number_from",
        "currency_code",
        "amount",
        F.col("date_update").alias("transaction_day"),
        "quote_currency_with",
        "quote_date_update",
        "rate",
        "is_base",
        F.when(F.col("is_base"), F.col("amount"))
        .otherwise(F.col("amount") * F.col("rate"))
        .alias("amount_converted"),
    )


