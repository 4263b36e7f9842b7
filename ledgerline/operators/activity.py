"""Dashboard series built on the mart and on valid transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import day_of, month_of
from ledgerline.operators import metrics
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.rates import chosen_rate
from ledgerline.session import materialize

# Senders are hashed into this many slices when ranking a day's senders, so
# a day with very many senders never has to be sorted in one task.
RANK_SLICES = 64


def daily_turnover_total(mart: DataFrame) -> DataFrame:
    """Headline series: turnover and transactions per day over currencies."""
    return mart.groupBy("date_update").agg(
        F.sum("amount_total").alias("amount_total"),
        F.sum("cnt_transactions").cast("long").alias("cnt_transactions"),
        F.count(F.lit(1)).alias("currencies"),
        F.count_if(F.col("amount_total").isNull()).alias("currencies_without_total"),
    )


def rolling_7day_turnover(mart: DataFrame) -> DataFrame:
    """Seven-day rolling turnover per currency (NULL currency a series).

    The window runs over the mart (days x currencies), which is small; a
    currency's series is one window partition.
    """
    series = F.coalesce(F.col("currency_from"), F.lit("\u0000null"))
    w = (
        Window.partitionBy(series, F.col("currency_from").isNull())
        .orderBy(F.unix_date("date_update"))
        .rangeBetween(-6, 0)
    )
    return mart.select(
        "date_update",
        "currency_from",
        F.sum("amount_total").over(w).alias("rolling_amount_total"),
        F.sum("cnt_transactions").over(w).cast("long").alias("rolling_cnt_transactions"),
        F.count(F.lit(1)).over(w).alias("days_present"),
    )


def turnover_day_over_day(mart: DataFrame) -> DataFrame:
    """Change of each currency's turnover against the calendar day before."""
    cur = mart.select("date_update", "currency_from", "amount_total").alias("cur")
    prev = mart.select("date_update", "currency_from", "amount_total").alias("prev")
    joined = cur.join(
        prev,
        (F.col("prev.date_update") == F.date_sub(F.col("cur.date_update"), 1))
        & F.col("prev.currency_from").eqNullSafe(F.col("cur.currency_from")),
        "left",
    )
    change = F.col("cur.amount_total") - F.col("prev.amount_total")
    return joined.select(
        F.col("cur.date_update").alias("date_update"),
        F.col("cur.currency_from").alias("currency_from"),
        F.col("cur.amount_total").alias("amount_total"),
        F.col("prev.amount_total").alias("prev_amount_total"),
        change.alias("change"),
        F.when(F.col("prev.amount_total") != 0, change / F.abs(F.col("prev.amount_total"))).alias(
            "pct_change"
        ),
    )


def currency_share_gross(gross_mart: DataFrame) -> DataFrame:
    """Each currency's share of the day's gross turnover."""
    day_total = gross_mart.groupBy("date_update").agg(
        F.sum("amount_with_negative").alias("day_gross")
    )
    return gross_mart.join(day_total, "date_update").select(
        "date_update",
        "currency_from",
        "amount_with_negative",
        "day_gross",
        F.when(F.col("day_gross") != 0, F.col("amount_with_negative") / F.col("day_gross")).alias(
            "share"
        ),
    )


def top_senders_per_day(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The k senders with the most valid transactions per day.

    Counts are aggregated per (day, sender) map-side; the ranking runs in two
    rounds, first within (day, hash slice of sender) and then over the k best
    of each slice, which always contains the day's k best.
    """
    counts = (
        metrics.valid_transactions(transactions)
        .groupBy(day_of("transaction_dt").alias("date_update"), "account_number_from")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    order = [F.col("transactions").desc(), F.col("account_number_from").asc()]
    slice_ = F.pmod(F.xxhash64("account_number_from"), F.lit(RANK_SLICES))
    w_slice = Window.partitionBy("date_update", slice_.alias("slice")).orderBy(*order)
    pre = counts.withColumn("r", F.row_number().over(w_slice)).where(F.col("r") <= k)
    w_day = Window.partitionBy("date_update").orderBy(*order)
    return (
        pre.withColumn("rank", F.row_number().over(w_day))
        .where(F.col("rank") <= k)
        .select("date_update", F.col("rank").cast("int"), "account_number_from", "transactions")
    )


def active_senders_per_day(transactions: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Distinct sending and receiving accounts per day (exact or estimated)."""
    valid = metrics.valid_transactions(transactions)
    if approx_rsd is None:
        senders = F.count_distinct("account_number_from")
        recipients = F.count_distinct("account_number_to")
    else:
        senders = F.approx_count_distinct("account_number_from", approx_rsd)
        recipients = F.approx_count_distinct("account_number_to", approx_rsd)
    return valid.groupBy(day_of("transaction_dt").alias("date_update")).agg(
        senders.alias("senders"),
        recipients.alias("recipients"),
        F.count(F.lit(1)).alias("transactions"),
    )


def new_senders_per_day(transactions: DataFrame) -> DataFrame:
    """Senders first seen each day and the running count of senders.

    One pass: valid rows collapse to (sender, day) pairs map-side; a window
    per sender (a sender holds at most one row per day, however many
    transactions it makes) marks its first day; a per-day count follows.
    The running sum runs over the per-day table (one row per day).
    """
    pairs = (
        metrics.valid_transactions(transactions)
        .groupBy("account_number_from", day_of("transaction_dt").alias("date_update"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    first = F.min("date_update").over(Window.partitionBy("account_number_from"))
    per_day = pairs.withColumn("first_day", first).groupBy("date_update").agg(
        F.count_if(F.col("date_update") == F.col("first_day")).alias("new_senders")
    )
    running = Window.orderBy("date_update").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "date_update",
        F.col("new_senders").cast("long"),
        F.sum("new_senders").over(running).cast("long").alias("cumulative_senders"),
    )


def _rated_groups(transactions: DataFrame, quotes: DataFrame, dims: list[str],
                  base_country: str = schemas.BASE_COUNTRY) -> DataFrame:
    """Valid transactions rolled up per (day, currency, *dims) with the single
    chosen rate of their (currency, day) attached."""
    valid = metrics.valid_transactions(transactions)
    grouped = valid.groupBy(
        day_of("transaction_dt").alias("date_update"), "currency_code", *dims
    ).agg(
        F.sum("amount").alias("amount_sum"),
        F.sum(F.abs("amount")).alias("gross_sum"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.max(F.col("country") == F.lit(base_country)).alias("in_base_country"),
    )
    grouped = materialize(grouped)
    days = grouped.groupBy("date_update", "currency_code").agg(
        F.max("in_base_country").alias("in_base_country")
    )
    codes = metrics.base_codes(days)
    stats = metrics.matching_quote_stats(quotes, codes)
    rated = metrics.attach_rates(grouped, codes, stats)
    rate = chosen_rate(rated)
    return rated.select(
        "*",
        (F.col("amount_sum") * rate).alias("usd_sum"),
        (F.col("gross_sum") * F.abs(rate)).alias("usd_gross"),
        F.when(rate.isNull(), F.col("rows")).otherwise(F.col("null_amounts")).alias("unconverted"),
    )


def turnover_by(transactions: DataFrame, quotes: DataFrame, dim: str, with_gross: bool = False) -> DataFrame:
    """Dollar turnover per day and ``dim`` (country, transaction type, ...),
    each valid transaction converted once with the day's chosen quote."""
    rated = _rated_groups(transactions, quotes, [dim])
    aggs = [
        F.sum("rows").cast("long").alias("transactions"),
        F.sum("usd_sum").alias("amount_usd"),
    ]
    if with_gross:
        aggs.append(F.sum("usd_gross").alias("gross_usd"))
    aggs.append(F.sum("unconverted").cast("long").alias("unconverted"))
    return rated.groupBy("date_update", dim).agg(*aggs)


def sender_activity_summary(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per sender: valid transactions, active days, currencies,
    first and last day, dollar turnover and unconverted rows."""
    per_day = metrics.dollar_amounts(transactions, quotes).groupBy("account_number_from", "date_update", "currency_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("usd").alias("usd"), F.count_if(F.col("usd").isNull()).alias("unconverted")
    )
    return per_day.groupBy("account_number_from").agg(
        F.sum("rows").cast("long").alias("transactions"),
        F.count_distinct("date_update").alias("active_days"),
        F.count_distinct("currency_code").alias("currencies"),
        F.min("date_update").alias("first_day"),
        F.max("date_update").alias("last_day"),
        F.sum("usd").alias("amount_usd"),
        F.sum("unconverted").cast("long").alias("unconverted"),
    )


def account_homes(transactions: DataFrame) -> DataFrame:
    """(account, home): the country on most of the valid transactions that an
    account sent; the smaller text wins a tie. Accounts without any are left out."""
    counts = (
        metrics.valid_transactions(transactions).where(F.col("country").isNotNull())
        .groupBy(F.col("account_number_from").alias("account"), "country").agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("account").agg(F.min(F.struct(-F.col("n"), "country"))["country"].alias("home"))


def cross_border_flows(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Money per month between the home countries of senders and recipients.

    Transactions are summed up per month and pair of accounts before the homes
    are joined, so a busy account brings one row per partner and month.
    """
    homes = bounded_broadcast(materialize(account_homes(transactions)))
    pairs = (
        metrics.dollar_amounts(transactions, quotes)
        .groupBy(month_of("date_update").alias("month"), "account_number_from", "account_number_to")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs("usd")).alias("gross"), F.count_if(F.col("usd").isNull()).alias("missing"))
    )
    for side in ("from", "to"):
        own = homes.select(F.col("account").alias(f"account_number_{side}"), F.col("home").alias(f"country_{side}"))
        pairs = pairs.join(own, f"account_number_{side}", "left")
    keys = ["month", "country_from", "country_to"]
    by_sender = pairs.groupBy(*keys, "account_number_from").agg(F.sum("n").alias("n"), F.sum("gross").alias("gross"), F.sum("missing").alias("missing"))
    return by_sender.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("transactions"),
        F.count(F.lit(1)).alias("senders"),
        F.sum("gross").alias("gross_usd"),
        F.sum("missing").cast("long").alias("unconverted"),
    )


def turnover_change_by_senders(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each week's change in dollar turnover, split by whether senders are new,
    returned after a break, were kept from the week before or stopped.

    A sender has at most one row per week in its window, however busy it is.
    Weeks start on Monday; amounts without a rate add nothing.
    """
    weeks = (
        metrics.dollar_amounts(transactions, quotes)
        .groupBy("account_number_from", F.to_date(F.trunc("date_update", "week")).alias("week"))
        .agg(F.coalesce(F.sum("usd"), F.lit(0.0)).alias("usd"))
    )
    by_sender = Window.partitionBy("account_number_from").orderBy("week")
    before, after, following = F.lag("week").over(by_sender), F.lead("week").over(by_sender), F.date_add("week", 7)
    kept = F.col("before") == F.date_sub("week", 7)
    active = F.struct(
        F.col("week").alias("week_start"),
        F.when(F.col("before").isNull(), "new").when(kept, "kept").otherwise("returned").alias("sender_group"),
        F.when(kept, F.col("usd_before")).otherwise(0.0).alias("prev"),
        F.col("usd").alias("cur"),
    )
    stopped = F.struct(following.alias("week_start"), F.lit("stopped").alias("sender_group"), F.col("usd").alias("prev"), F.lit(0.0).alias("cur"))
    stops = F.col("after").isNull() | (F.col("after") > following)
    steps = weeks.withColumns({"before": before, "after": after, "usd_before": F.lag("usd").over(by_sender)})
    groups = (
        steps.select(F.explode(F.when(stops, F.array(active, stopped)).otherwise(F.array(active))).alias("s")).select("s.*")
        .groupBy("week_start", "sender_group")
        .agg(F.count(F.lit(1)).alias("senders"), F.sum("prev").alias("usd_prev"), F.sum("cur").alias("usd_cur"))
    )
    # Four rows per week: the last week with any activity ends the series.
    last = F.max(F.when(F.col("sender_group") != "stopped", F.col("week_start"))).over(Window.partitionBy())
    return groups.withColumn("last", last).where("week_start <= last").drop("last").withColumn("usd_change", F.col("usd_cur") - F.col("usd_prev"))


def sender_concentration(transactions: DataFrame) -> DataFrame:
    """Per day: valid transactions, distinct senders, the busiest sender's
    transactions and its share of the day.

    A settlement or system account that carries a large part of the traffic
    shows up here; it is also the key that would skew per-sender work. Counts
    per (day, sender) are combined map-side, then reduced per day.
    """
    counts = (
        metrics.valid_transactions(transactions)
        .groupBy(day_of("transaction_dt").alias("date_update"), "account_number_from")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("date_update").agg(
        F.sum("n").cast("long").alias("transactions"),
        F.count(F.lit(1)).alias("senders"),
        F.max("n").alias("top_sender_transactions"),
        (F.max("n") / F.sum("n")).alias("top_sender_share"),
    )
