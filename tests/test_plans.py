"""Physical-plan properties that matter at scale."""

import contextlib
import io

import pytest
from ledgerline.plans import activity, mart, quality
# The load-cursor replays read per-day maxima first, then the rows.
TWO_SCANS = {"skipped_late_rows", "daily_catch_up", "catch_up_runs"}


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_senders_rank_in_slices_first(spark, data_root):
    plan = formatted(activity.top_senders_per_day(spark, f"{data_root}/sf0.001"))
    assert plan.count("Window (") == 2


@pytest.mark.parametrize("plan", [mart.converted_transactions, mart.daily_catch_up, quality.skipped_late_rows, quality.catch_up_runs])
def test_facts_stay_in_place_for_joins_with_small_tables(spark, data_root, plan):
    # Only the checked hints can broadcast here, as with tables of any size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    for line in text.splitlines():
        assert not ("Exchange hashpartitioning(arrival_date" in line and "transaction_dt" in line)
    assert "BroadcastHashJoin" in text
