"""Tie-breaking of closing rates and current records on hand-made rows
(made up for the test)."""

import datetime as dt

from ledgerline import schemas
from ledgerline.operators import quality, rates

T = dt.datetime


def test_closing_rate_prefers_latest_then_greater_rate_null_lowest(spark):
    q = spark.createDataFrame([
        ("840", "978", T(2026, 2, 1, 0), 0.90),
        ("840", "978", T(2026, 2, 1, 12), None),
        ("840", "978", T(2026, 2, 1, 12), 0.91),   # same time as the NULL rate: wins
        ("840", "978", T(2026, 2, 2, 0), 0.95),
        ("840", None, T(2026, 2, 1, 0), 1.0),      # no target code: left out
    ], schemas.CURRENCIES_SCHEMA)
    got = {(r["quote_date"], r["closing_rate"], r["closing_time"], r["quotes"])
           for r in rates.daily_closing_rates(q).collect()}
    assert got == {(dt.date(2026, 2, 1), 0.91, T(2026, 2, 1, 12), 3), (dt.date(2026, 2, 2), 0.95, T(2026, 2, 2), 1)}


def test_current_record_order(spark):
    cols = schemas.TRANSACTION_COLUMNS + schemas.LINEAGE_COLUMNS
    base = ("1", "2", "840", "usa", "done", "t", 1.0)
    rows = [
        ("a",) + base[:4] + ("queued",) + base[5:] + (T(2026, 2, 1, 10), "f", 1, T(2026, 2, 2)),
        ("a",) + base[:4] + ("done",) + base[5:] + (T(2026, 2, 1, 10), "f", 2, T(2026, 2, 3)),   # later arrival
        ("a",) + base[:4] + ("zzz",) + base[5:] + (None, "f", 9, T(2026, 2, 9)),               # NULL time lowest
        ("b",) + base[:4] + ("blocked",) + base[5:] + (T(2026, 2, 1, 10), "f", 3, T(2026, 2, 3)),
        ("b",) + base[:4] + ("declined",) + base[5:] + (T(2026, 2, 1, 10), "f", 4, T(2026, 2, 3)),  # greater version
        (None,) + base + (T(2026, 2, 1, 10), "f", 5, T(2026, 2, 3)),                           # no id: left out
    ]
    df = spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(cols, ["string"] * 7 + ["double", "timestamp_ntz", "string", "long", "timestamp_ntz"])))
    got = {r["operation_id"]: (r["status"], r["records"]) for r in quality.latest_operation_status(df).collect()}
    assert got == {"a": ("done", 3), "b": ("declined", 2)}
    dup = {r["operation_id"]: (r["records"], r["distinct_rows"], r["final_status"], r["versions"])
           for r in quality.duplicate_operations(df).collect()}
    assert dup == {"a": (3, 3, "done", 3), "b": (2, 2, "declined", 2)}


def test_duplicate_operations_sends_each_record_once(spark):
    """Made-up records: counting distinct statuses must not multiply the rows."""
    row = "id AS operation_id, '1' AS account_number_from, '2' AS account_number_to, '840' AS currency_code, 'usa' AS country, status, 't' AS transaction_type, 1.0D AS amount, TIMESTAMP_NTZ'2026-02-01 10:00:00' AS transaction_dt, 'f' AS src_file, v AS src_version, TIMESTAMP_NTZ'2026-02-02 00:00:00' AS landed_at"
    df = spark.sql(f"SELECT {row} FROM VALUES ('a', 'done', 1L), ('a', 'done', 1L), ('a', NULL, 2L), ('a', 'queued', 1L), ('b', 'done', 1L) AS t(id, status, v)")
    found = quality.duplicate_operations(df)
    assert [(r["operation_id"], r["records"], r["distinct_rows"], r["exact_copies"], r["distinct_statuses"], r["versions"], r["final_status"])
            for r in found.collect()] == [("a", 4, 3, 1, 2, 2, None)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
