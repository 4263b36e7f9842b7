"""Identities the reports promise, checked on the sf0.001 tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.operators import metrics
from ledgerline.plans import activity, rates
from ledgerline.sources import tables


def test_change_drivers_add_up(spark, data_root):
    for r in rates.turnover_change_drivers(spark, f"{data_root}/sf0.001").collect():
        total = r["usd_cur"] - r["usd_prev"]
        assert math.isclose(r["volume_effect"] + r["rate_effect"], total, rel_tol=1e-9, abs_tol=1e-6)


def test_daily_gross_shares_sum_to_one(spark, data_root):
    sums = defaultdict(float)
    for r in activity.currency_share_gross(spark, f"{data_root}/sf0.001").collect():
        if r["share"] is not None:
            sums[r["date_update"]] += r["share"]
    assert sums and all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.values())


def test_country_counts_add_up_to_valid_rows(spark, data_root):
    root = f"{data_root}/sf0.001"
    per_day = defaultdict(int)
    for r in activity.country_turnover(spark, root).collect():
        per_day[r["date_update"]] += r["transactions"]
    valid = metrics.valid_transactions(tables.transfers(spark, root))
    expected = {r[0]: r[1] for r in valid.groupBy(F.to_date("transaction_dt")).count().collect()}
    assert dict(per_day) == expected


def test_lag_profile_covers_every_accepted_row(spark, data_root):
    from ledgerline.operators import validation
    from ledgerline.plans import quality

    root = f"{data_root}/odd"
    prof = quality.arrival_lag_profile(spark, root).agg(F.sum("rows"), F.sum("redelivered_rows")).first()
    accepted = validation.accepted_transactions(tables.transfers(spark, root)).count()
    assert prof[0] == accepted and 0 < prof[1] < accepted
