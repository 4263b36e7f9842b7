"""Staging rules on hand-made rows (made up for the test)."""

import datetime as dt

from ledgerline import schemas
from ledgerline.operators import validation

T0 = dt.datetime(2026, 2, 1, 10)


def row(op="a", frm="1", to="2", code="840", country="usa", status="done", kind="t", amount=1.0, ts=T0):
    return (op, frm, to, code, country, status, kind, amount, ts)


def reasons(spark, rows):
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS_SCHEMA)
    return [r["reject_reason"] for r in validation.validate_transactions(df).collect()]


def test_rules_in_order_and_lengths_in_code_points(spark):
    rows = [
        row(),                                  # accepted
        row(op=None, ts=None),                  # first rule wins
        row(ts=None, code="TOOLONG"),           # time before lengths
        row(op="x" * 100),                      # at the limit: accepted
        row(op="x" * 101),
        row(code="ÜSD"),                        # 3 code points, 4 bytes: accepted
        row(code="US D"),
        row(status="done " * 3),                # 15 characters
        row(frm="9" * 21, status="x" * 13),     # first failing column in order
        row(amount=None, frm="abc", status="DONE"),  # no other rule rejects
    ]
    assert reasons(spark, rows) == [
        None, "null_operation_id", "null_transaction_dt", None, "too_long:operation_id", None,
        "too_long:currency_code", "too_long:status", "too_long:account_number_from", None,
    ]


def test_quote_rules(spark):
    quotes = spark.createDataFrame([
        ("840", "978", T0, 0.9), ("36", "840", T0, None), (None, "840", T0, 1.0), ("840", "840", T0, 1.0),
        ("8400", "978", T0, 1.0), ("840", "EURO", T0, 1.0), ("840", "978", None, 1.0),
    ], schemas.CURRENCIES_SCHEMA)
    got = [r["reject_reason"] for r in validation.validate_currencies(quotes).collect()]
    assert got == [None, None, None, None, "too_long:currency_code", "too_long:currency_code_with",
                   "null_date_update"]
