"""Reports on a few records, with the rows worked out by hand.

The records are made up: the golden ones, one of them delivered again a day
later, and one with a currency code that is too long for staging.
"""

import datetime as dt

import pytest

from ledgerline.operators.activity import turnover_change_by_senders
from ledgerline.plans import activity, mart, quality, rates
from tests import fixtures as fx

TRANSFERS = (
    "operation_id string, account_number_from string, account_number_to string, currency_code string, country string, status string, "
    "transaction_type string, amount double, transaction_dt timestamp_ntz, src_file string, src_version long, landed_at timestamp_ntz"
)
QUOTES = "currency_code string, currency_code_with string, date_update timestamp_ntz, currency_code_div double, src_version long, landed_at timestamp_ntz"
FIRST, SECOND = fx.ts("2022-10-02 06:00:00"), fx.ts("2022-10-03 06:00:00")

EXPECTED = {
    activity.top_senders_per_day: [
        (fx.D1, 1, "1", 3), (fx.D1, 2, "2", 2), (fx.D1, 3, "3", 1), (fx.D1, 4, "4", 1),
        (fx.D2, 1, "2", 1), (fx.D2, 2, "5", 1), (fx.D2, 3, "7", 1)],
    activity.active_senders_per_day: [(fx.D1, 4, 3, 7), (fx.D2, 3, 1, 3)],
    activity.new_senders_per_day: [(fx.D1, 4, 4), (fx.D2, 2, 6)],
    # Two records stay unconverted: one without an amount, one without a quote into the dollar.
    activity.transaction_type_turnover: [(fx.D1, "refund", 1, -40.0, 40.0, 0), (fx.D1, "transfer", 6, 700.0, 700.0, 2), (fx.D2, "transfer", 3, 86.0, 86.0, 0)],
    activity.sender_activity_summary: [
        ("1", 3, 1, 1, fx.D1, fx.D1, 160.0, 0), ("2", 3, 2, 1, fx.D1, fx.D2, 575.0, 0), ("3", 1, 1, 1, fx.D1, fx.D1, None, 1),
        ("4", 1, 1, 1, fx.D1, fx.D1, None, 1), ("5", 1, 1, 1, fx.D2, fx.D2, 10.0, 0), ("7", 1, 1, 1, fx.D2, fx.D2, 1.0, 0)],
    activity.turnover_change_by_senders: [(dt.date(2022, 9, 26), "new", 6, 0.0, 746.0, 746.0)],
    activity.cross_border_flows: [
        (fx.D1, "usa", "italy", 3, 1, 240.0, 0), (fx.D1, "italy", "usa", 4, 2, 575.0, 1),
        (fx.D1, "australia", "usa", 1, 1, None, 1), (fx.D1, "usa", "usa", 2, 2, 11.0, 0)],
    activity.sender_concentration: [(fx.D1, 7, 4, 3, 3 / 7), (fx.D2, 3, 3, 1, 1 / 3)],
    # Every matching quote repeats a transaction: 160 x 2 + 500, and 10 + 50 x (1.25 + 1.5) + 1.
    activity.daily_turnover_total: [(fx.D1, 820.0, 10, 3, 1), (fx.D2, 148.5, 4, 3, 0)],
    quality.account_filter_report: [(fx.D1, "from_negative", 1), (fx.D1, "from_null", 1), (fx.D1, "to_zero", 1)],
    quality.resent_records: [(*fx.GOLDEN_TRANSACTIONS[0], 2, 2, FIRST, SECOND)],
    quality.daily_status_counts: [(fx.D1, "done", 10, 8), (fx.D1, "queued", 1, 1), (fx.D2, "done", 3, 3)],
    quality.rejection_summary: [("transactions", SECOND.date(), "too_long:currency_code", 1, 1)],
    rates.quote_inverse_consistency: [
        (fx.D1, "036", "840", None, 1.5, None, None), (fx.D1, "036", "978", 0.5, None, None, None),
        (fx.D1, "840", "978", 0.75, 1.25, 0.9375, 0.0625), (fx.D2, "840", "978", None, 1.5, None, None)],
    # No quote into the dollar is known for this currency.
    rates.fill_rate_gaps: [(fx.D1, "036", 1, 80.0, None, None, None, None)],
    quality.amount_outliers: [],
    mart.base_currency_codes: [("840", "usa", 4), ("USDX", "usa", 1)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(*r, f"landing/transactions_batch_{i % 2}.csv", 1 + i // 6, FIRST if i < 10 else SECOND) for i, r in enumerate(fx.GOLDEN_TRANSACTIONS)]
    rows.append((*fx.GOLDEN_TRANSACTIONS[0], "landing/transactions_batch_0.csv", 3, SECOND))
    rows.append(("t12", "7", "1", "USDX", "usa", "done", "transfer", 1.0, fx.ts("2022-10-02 09:00:00"), "landing/transactions_batch_0.csv", 3, SECOND))
    spark.createDataFrame(rows, TRANSFERS).write.parquet(f"{root}/transfers.parquet")
    spark.createDataFrame([(*q, 1, FIRST) for q in fx.GOLDEN_QUOTES], QUOTES).write.parquet(f"{root}/fx_quotes.parquet")
    return root


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, tables, report):
    assert sorted(map(tuple, report(spark, tables).collect()), key=str) == sorted(EXPECTED[report], key=str)


def test_senders_are_kept_stop_and_return(spark):
    def sent(account, day, amount):
        return ("x", account, "9", "840", "usa", "done", "transfer", amount, fx.ts(f"2022-10-{day} 10:00:00"))

    # Mondays are the 3rd, 10th, 17th and 24th. Nobody is active in the third week.
    rows = [sent("1", "03", 10.0), sent("1", "09", 5.0), sent("1", "16", 7.0), sent("1", "24", 1.0), sent("2", "04", 4.0)]
    got = turnover_change_by_senders(fx.transactions(spark, rows), fx.quotes(spark)).collect()
    day = lambda d: dt.date(2022, 10, d)
    assert sorted(map(tuple, got)) == [
        (day(3), "new", 2, 0.0, 19.0, 19.0), (day(10), "kept", 1, 15.0, 7.0, -8.0), (day(10), "stopped", 1, 4.0, 0.0, -4.0),
        (day(17), "stopped", 1, 7.0, 0.0, -7.0), (day(24), "returned", 1, 0.0, 1.0, 1.0)]
