"""Small hand-made inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerline import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Transactions covering the mart semantics: repeated ids, a NULL amount, a
# code with a leading zero, invalid accounts and an unfinished status.
GOLDEN_TRANSACTIONS = [
    ("t01", "1", "2", "840", "usa", "done", "transfer", 100.0, ts("2022-10-01 10:00:00")),
    ("t02", "1", "3", "840", "usa", "done", "refund", -40.0, ts("2022-10-01 11:00:00")),
    ("t03", "2", "1", "978", "italy", "done", "transfer", 200.0, ts("2022-10-01 12:00:00")),
    ("t03", "2", "1", "978", "italy", "done", "transfer", 200.0, ts("2022-10-01 12:00:05")),
    ("t04", "3", "1", "978", "italy", "done", "transfer", None, ts("2022-10-01 23:59:59.999999")),
    ("t05", "4", "1", "036", "australia", "done", "transfer", 80.0, ts("2022-10-01 09:00:00")),
    ("t06", "-1", "2", "978", "italy", "done", "transfer", 999.0, ts("2022-10-01 13:00:00")),
    ("t07", "2", "0", "978", "italy", "done", "transfer", 999.0, ts("2022-10-01 14:00:00")),
    ("t08", "2", "1", "978", "italy", "queued", "transfer", 999.0, ts("2022-10-01 15:00:00")),
    ("t09", None, "1", "978", "italy", "done", "transfer", 999.0, ts("2022-10-01 16:00:00")),
    ("t10", "5", "1", "840", "usa", "done", "transfer", 10.0, ts("2022-10-02 00:00:00")),
    ("t11", "2", "1", "978", "italy", "done", "transfer", 50.0, ts("2022-10-02 08:00:00")),
]

# Quotes: two dollar quotes on the first day (fan-out), two quotes into the
# dollar on the second day, none for 036 into the dollar.
GOLDEN_QUOTES = [
    ("840", "978", ts("2022-10-01 00:00:00"), 0.75),
    ("840", "036", ts("2022-10-01 00:00:00"), 1.5),
    ("978", "840", ts("2022-10-01 00:00:00"), 1.25),
    ("036", "978", ts("2022-10-01 00:00:00"), 0.5),
    ("978", "840", ts("2022-10-02 00:00:00"), 1.25),
    ("978", "840", ts("2022-10-02 12:00:00"), 1.5),
]

D1, D2 = dt.date(2022, 10, 1), dt.date(2022, 10, 2)

GOLDEN_ALL = {
    (D1, "036"): (None, 1, 1.0, 1),
    (D1, "840"): (120.0, 4, 4.0, 1),
    (D1, "978"): (500.0, 3, 1.5, 2),
    (D2, "840"): (10.0, 1, 1.0, 1),
    (D2, "978"): (137.5, 2, 2.0, 1),
}

GOLDEN_LATEST = {
    (D1, "036"): (None, 1, 1.0, 1),
    (D1, "840"): (60.0, 2, 2.0, 1),
    (D1, "978"): (500.0, 3, 1.5, 2),
    (D2, "840"): (10.0, 1, 1.0, 1),
    (D2, "978"): (75.0, 1, 1.0, 1),
}


def transactions(spark, rows=GOLDEN_TRANSACTIONS):
    return spark.createDataFrame(rows, schemas.TRANSACTIONS_SCHEMA)


def quotes(spark, rows=GOLDEN_QUOTES):
    return spark.createDataFrame(rows, schemas.CURRENCIES_SCHEMA)


def by_key(df):
    return {
        (r["date_update"], r["currency_from"]): (
            r["amount_total"], r["cnt_transactions"], r["avg_transactions_per_account"],
            r["cnt_accounts_make_transactions"],
        )
        for r in df.collect()
    }
