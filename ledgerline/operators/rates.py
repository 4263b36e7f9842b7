"""Exchange-rate reports: closing rates, coverage gaps, join fan-out and the
volume/rate split of turnover changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import day_of


def daily_closing_rates(quotes: DataFrame) -> DataFrame:
    """Last quote of each day per currency pair, with the day's quote count."""
    q = quotes.where(
        F.col("currency_code").isNotNull()
        & F.col("currency_code_with").isNotNull()
        & F.col("date_update").isNotNull()
    )
    closing = F.max_by(
        F.struct(F.col("currency_code_div").alias("rate"), F.col("date_update").alias("time")),
        F.struct("date_update", "currency_code_div"),
    )
    return (
        q.groupBy("currency_code", "currency_code_with", day_of("date_update").alias("quote_date"))
        .agg(closing.alias("c"), F.count(F.lit(1)).alias("quotes"))
        .select(
            "currency_code",
            "currency_code_with",
            "quote_date",
            F.col("c.rate").alias("closing_rate"),
            F.col("c.time").alias("closing_time"),
            "quotes",
        )
    )


def rate_coverage_gaps(rated: DataFrame) -> DataFrame:
    """Days and currencies whose valid non-base transactions match no quote.

    ``rated`` is ``metrics.daily_conversion`` output. A quote match depends
    only on (currency, day), so in such a group every row is unconverted.
    """
    gap = ~F.col("is_base") & (F.col("matching_quotes") == 0)
    return rated.where(gap).select(
        "date_update",
        "currency_code",
        F.col("rows").alias("unconverted_transactions"),
        F.col("amount_sum").alias("unconverted_amount"),
        F.col("rows").alias("all_transactions"),
    )


def rate_fanout_report(rated: DataFrame) -> DataFrame:
    """Where the per-quote rate join repeats transactions (K > 1 quotes)."""
    return rated.where(
        F.col("currency_code").isNotNull() & (F.col("matching_quotes") > 1)
    ).select(
        "date_update",
        "currency_code",
        F.col("matching_quotes").cast("long").alias("matching_quotes"),
        F.col("rows").alias("transactions"),
        (F.col("rows") * F.col("matching_quotes")).cast("long").alias("joined_rows"),
    )


def chosen_rate(rated: DataFrame) -> F.Column:
    """The single conversion rate of a (currency, day): 1 for base codes,
    else the latest quote into a base code (NULL without one)."""
    return F.when(F.col("is_base"), F.lit(1.0)).otherwise(F.col("latest_rate"))


def turnover_change_drivers(rated: DataFrame) -> DataFrame:
    """Split each day-over-day change of dollar turnover into a volume and a
    rate effect, per non-NULL currency, where both days have a rate."""
    days = rated.where(F.col("currency_code").isNotNull()).select(
        "currency_code",
        "date_update",
        F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("amount"),
        chosen_rate(rated).alias("rate"),
    )
    cur = days.alias("cur")
    prev = days.alias("prev")
    joined = cur.join(
        prev,
        (F.col("cur.currency_code") == F.col("prev.currency_code"))
        & (F.col("prev.date_update") == F.date_sub(F.col("cur.date_update"), 1)),
    ).where(F.col("cur.rate").isNotNull() & F.col("prev.rate").isNotNull())
    a0, a1 = F.col("prev.amount"), F.col("cur.amount")
    r0, r1 = F.col("prev.rate"), F.col("cur.rate")
    return joined.select(
        F.col("cur.date_update").alias("date_update"),
        F.col("cur.currency_code").alias("currency_code"),
        a0.alias("amount_prev"),
        a1.alias("amount_cur"),
        r0.alias("rate_prev"),
        r1.alias("rate_cur"),
        (a0 * r0).alias("usd_prev"),
        (a1 * r1).alias("usd_cur"),
        ((a1 - a0) * r0).alias("volume_effect"),
        (a1 * (r1 - r0)).alias("rate_effect"),
    )


def quote_inverse_consistency(closing: DataFrame) -> DataFrame:
    """Per day and unordered currency pair (a < b): the closing rate a->b, the
    closing rate b->a, their product and its distance from 1.

    A healthy pair multiplies to about 1; a stale or mistyped quote (a rate
    a million times off, a rate entered the wrong way round) stands out
    before it reaches the mart. A pair quoted in one direction only has a
    NULL rate for the other. ``closing`` is ``daily_closing_rates`` output.
    """
    low, high = F.least("currency_code", "currency_code_with"), F.greatest("currency_code", "currency_code_with")
    forward = F.col("currency_code") == low
    pairs = (
        closing.where(F.col("currency_code") != F.col("currency_code_with"))
        .groupBy("quote_date", low.alias("a"), high.alias("b"))
        .agg(F.max(F.when(forward, F.col("closing_rate"))).alias("rate"), F.max(F.when(~forward, F.col("closing_rate"))).alias("inverse_rate"))
    )
    product = F.col("rate") * F.col("inverse_rate")
    return pairs.select(
        "quote_date",
        F.col("a").alias("currency_code"),
        F.col("b").alias("currency_code_with"),
        "rate",
        "inverse_rate",
        product.alias("product"),
        F.abs(product - F.lit(1.0)).alias("deviation"),
    )


def fill_rate_gaps(rated: DataFrame, quotes: DataFrame) -> DataFrame:
    """Days and currencies without a usable rate, converted at the last known one.

    ``rated`` is ``metrics.daily_conversion`` output. The rate is that of the
    latest earlier quote into a base code (or of one earlier the same day, when
    only the last is empty); ``days_old`` says how stale it is. Without such a
    quote the row stays, with NULL in its rate and dollar columns. Quotes are
    first reduced to one per currency and day, so each currency's history is a
    short list of days.
    """
    gaps = rated.where(F.col("currency_code").isNotNull() & ~F.col("is_base") & F.col("latest_rate").isNull())
    base = rated.where("is_base").select(F.col("currency_code").alias("currency_code_with")).distinct()
    usable = quotes.where(F.col("currency_code_div").isNotNull() & F.col("date_update").isNotNull()).join(base, "currency_code_with", "left_semi")
    last = F.max(F.struct("date_update", "currency_code_with", F.col("currency_code_div").alias("rate")))
    known = usable.groupBy("currency_code", day_of("date_update").alias("day")).agg(last.alias("quote"))
    days = gaps.select("currency_code", F.col("date_update").alias("day"), "rows", "amount_sum").unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy("currency_code").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.withColumn("quote", F.last("quote", ignorenulls=True).over(so_far)).where(F.col("rows").isNotNull())
    rate, rate_date = F.col("quote.rate"), F.to_date("quote.date_update")
    return filled.select(
        F.col("day").alias("date_update"),
        "currency_code",
        F.col("rows").alias("transactions"),
        F.col("amount_sum").alias("amount"),
        rate.alias("rate"),
        rate_date.alias("rate_date"),
        F.datediff("day", rate_date).alias("days_old"),
        (F.col("amount_sum") * rate).alias("amount_usd"),
    )
