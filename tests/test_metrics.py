import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import account_category, is_valid_account, ratio_half_up
from ledgerline.operators import metrics, rates
from tests import fixtures as fx


def test_golden_rate_join_keeps_fan_out(spark):
    got = fx.by_key(metrics.global_metrics(fx.transactions(spark), fx.quotes(spark)))
    assert got == fx.GOLDEN_ALL


def test_golden_latest_rate_counts_each_transaction_once(spark):
    got = fx.by_key(metrics.global_metrics(fx.transactions(spark), fx.quotes(spark), rate_match="latest"))
    assert got == fx.GOLDEN_LATEST


def test_latest_rate_counts_add_up_to_valid_rows(spark):
    tx = fx.transactions(spark)
    mart = metrics.global_metrics(tx, fx.quotes(spark), rate_match="latest")
    total = mart.agg(F.sum("cnt_transactions")).first()[0]
    assert total == metrics.valid_transactions(tx).where(F.col("operation_id").isNotNull()).count()


def test_gross_turnover_never_below_net(spark):
    g = metrics.global_metrics(fx.transactions(spark), fx.quotes(spark), with_gross=True).collect()
    for r in g:
        if r["amount_total"] is not None:
            assert r["amount_with_negative"] >= abs(r["amount_total"]) - 1e-9
    day1_usd = [r for r in g if r["currency_from"] == "840" and r["date_update"] == fx.D1][0]
    assert day1_usd["amount_with_negative"] == 280.0  # (100 + 40) x two quotes


def test_no_base_country_rows_gives_null_totals(spark):
    rows = [r for r in fx.GOLDEN_TRANSACTIONS if r[4] != "usa"]
    got = metrics.global_metrics(fx.transactions(spark, rows), fx.quotes(spark)).collect()
    assert got and all(r["amount_total"] is None for r in got)


def test_base_code_used_in_other_country_is_not_converted(spark):
    rows = list(fx.GOLDEN_TRANSACTIONS) + [
        ("t20", "9", "1", "978", "usa", "done", "transfer", 1.0, fx.ts("2022-10-01 08:00:00"))
    ]
    got = fx.by_key(metrics.global_metrics(fx.transactions(spark, rows), fx.quotes(spark)))
    # 978 is now a base code: amounts stay as they are, repeated per quote of
    # 978 that day (one), so the day total is 200 + 200 + 1.
    assert got[(fx.D1, "978")][0] == 401.0


def test_account_text_rules(spark):
    rows = [
        ("a", "abc", "1"), ("b", "007", "1"), ("c", "7", "1"), ("d", "9" * 20, "1"),
        ("e", " 12 ", "1"), ("f", "9" * 21, "1"), ("g", "12 345", "1"), ("h", "-5", "1"), ("i", "0", "1"),
        ("j", "", "1"), ("k", None, "1"), ("l", "-0", "1"),
    ]
    df = spark.createDataFrame(rows, "id string, acc string, other string")
    got = {r["id"]: (r["ok"], r["cat"]) for r in df.select(
        "id", is_valid_account("acc").alias("ok"), account_category("acc").alias("cat")).collect()}
    assert got == {
        "a": (False, "not_numeric"), "b": (True, "valid"), "c": (True, "valid"), "d": (True, "valid"),
        "e": (True, "valid"), "f": (False, "not_numeric"), "g": (False, "not_numeric"),
        "h": (False, "negative"), "i": (False, "zero"), "j": (False, "not_numeric"),
        "k": (False, "null"), "l": (False, "not_numeric"),
    }


def test_distinct_senders_count_text_as_stored(spark):
    t = fx.ts("2022-10-01 10:00:00")
    rows = [(f"x{i}", s, "1", "840", "usa", "done", "t", 1.0, t) for i, s in enumerate(["abc", "007", "7", "9" * 20])]
    got = metrics.global_metrics(fx.transactions(spark, rows), fx.quotes(spark)).collect()
    assert [r["cnt_accounts_make_transactions"] for r in got] == [3]


@pytest.mark.parametrize("n,d,expected", [(201, 200, 1.01), (1, 3, 0.33), (2, 3, 0.67), (1, 8, 0.13), (5, 1, 5.0)])
def test_ratio_rounds_half_up(spark, n, d, expected):
    got = spark.range(1).select(ratio_half_up(F.lit(n), F.lit(d)).alias("r")).first()["r"]
    assert got == expected


def test_rate_reports_on_golden(spark):
    rated = metrics.daily_conversion(fx.transactions(spark), fx.quotes(spark))
    gaps = {(r["date_update"], r["currency_code"]) for r in rates.rate_coverage_gaps(rated).collect()}
    assert gaps == {(fx.D1, "036")}
    fan = {(r["date_update"], r["currency_code"]): r["joined_rows"] for r in rates.rate_fanout_report(rated).collect()}
    assert fan == {(fx.D1, "840"): 4, (fx.D2, "978"): 2}


def test_converted_rows_regroup_to_mart(spark):
    tx, q = fx.transactions(spark), fx.quotes(spark)
    rows = metrics.converted_transactions(tx, q)
    regrouped = rows.groupBy(F.col("transaction_day").alias("date_update"), F.col("currency_code").alias("currency_from")).agg(
        F.sum("amount_converted").alias("amount_total"), F.count("operation_id").alias("cnt_transactions"))
    want = {k: (v[0], v[1]) for k, v in fx.GOLDEN_ALL.items()}
    assert {(r[0], r[1]): (r[2], r[3]) for r in regrouped.collect()} == want


def _formatted_plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plan_scans_facts_once_with_pushdown_and_no_python(spark, data_root):
    from ledgerline.operators import metrics as m
    from ledgerline.sources import tables

    root = f"{data_root}/sf0.001"
    valid = m.valid_transactions(tables.transfers(spark, root))
    plan = _formatted_plan(m.currency_day_rollup(m.sender_day_rollup(valid)))
    assert plan.count("transfers.parquet]") == 1
    assert "EqualTo(status,done)" in plan
    # Only the columns the mart needs are read.
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "src_file" not in read_schema and "landed_at" not in read_schema
    full = _formatted_plan(m.global_metrics(tables.transfers(spark, root), tables.fx_quotes(spark, root)))
    assert "transfers.parquet]" not in full  # the rollup is materialised once
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in full


def test_base_country_without_transactions_gives_null_totals_same_counts(spark):
    tx, q = fx.transactions(spark), fx.quotes(spark)
    usa = fx.by_key(metrics.global_metrics(tx, q))
    assert fx.by_key(metrics.global_metrics(tx, q, base_country="usa")) == usa
    nowhere = fx.by_key(metrics.global_metrics(tx, q, base_country="atlantis"))
    assert set(nowhere) == set(usa)
    assert all(v[0] is None for v in nowhere.values())
    # Without base codes no quote matches, so nothing fans out either.
    assert sum(v[1] for v in nowhere.values()) == metrics.valid_transactions(tx).count()
    assert {k: v[3] for k, v in nowhere.items()} == {k: v[3] for k, v in usa.items()}


def test_monthly_senders_are_distinct_over_the_month(spark):
    t1, t2 = fx.ts("2022-10-01 10:00:00"), fx.ts("2022-10-02 10:00:00")
    rows = [("m1", "7", "1", "840", "usa", "done", "t", 1.0, t1), ("m2", "7", "1", "840", "usa", "done", "t", 2.0, t2)]
    got = metrics.monthly_metrics(fx.transactions(spark, rows), fx.quotes(spark, [])).collect()
    assert [(r["cnt_transactions"], r["cnt_accounts_make_transactions"], r["amount_total"]) for r in got] == [(2, 1, 3.0)]


def test_rolling_window_counts_present_days_only(spark):
    from ledgerline.operators import activity

    d = dt.date
    mart = spark.createDataFrame([
        (d(2026, 2, 1), "840", 10.0, 1, 1.0, 1),
        (d(2026, 2, 3), "840", None, 2, 1.0, 1),   # NULL total ignored, count kept
        (d(2026, 2, 8), "840", 5.0, 3, 1.0, 1),    # Feb 1 is outside the 7 days ending Feb 8
        (d(2026, 2, 3), None, 7.0, 4, 1.0, 1),     # NULL currency is its own series
    ], schemas.MART_SCHEMA)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in activity.rolling_7day_turnover(mart).collect()}
    assert got == {
        (d(2026, 2, 1), "840"): (10.0, 1, 1),
        (d(2026, 2, 3), "840"): (10.0, 3, 2),
        (d(2026, 2, 8), "840"): (5.0, 5, 2),
        (d(2026, 2, 3), None): (7.0, 4, 1),
    }


def test_day_over_day_change(spark):
    from ledgerline.operators import activity

    d = dt.date
    mart = spark.createDataFrame([
        (d(2026, 2, 1), "840", 0.0, 1, 1.0, 1),
        (d(2026, 2, 2), "840", 5.0, 1, 1.0, 1),    # previous total 0: no percentage
        (d(2026, 2, 3), "840", None, 1, 1.0, 1),   # NULL total: no change
        (d(2026, 2, 5), "840", 4.0, 1, 1.0, 1),    # previous day missing
        (d(2026, 2, 6), "840", 2.0, 1, 1.0, 1),
    ], schemas.MART_SCHEMA)
    got = {r[0]: (r[3], r[4], r[5]) for r in activity.turnover_day_over_day(mart).collect()}
    assert got == {
        d(2026, 2, 1): (None, None, None),
        d(2026, 2, 2): (0.0, 5.0, None),
        d(2026, 2, 3): (5.0, None, None),
        d(2026, 2, 5): (None, None, None),
        d(2026, 2, 6): (4.0, -2.0, -0.5),
    }
