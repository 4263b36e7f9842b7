"""Bucket listings on a hand-made version history (made up for the test)."""

import datetime as dt

from ledgerline.sources import landing

T = dt.datetime


def objects(spark):
    rows = [
        (1, "landing/a/transactions_batch_1.csv", 10, T(2026, 3, 1, 2), "e1"),
        (2, "landing/a/transactions_batch_1.csv", 20, T(2026, 3, 2, 2), "e2"),
        (3, "landing/a/transactions_batch_1.csv", 30, T(2026, 3, 2, 2), "e3"),  # same time: greater id wins
        (4, "landing/currencies_history.csv", 99, T(2026, 3, 2, 3), "e4"),
        (5, "landing/a/", 0, T(2026, 3, 1, 0), "e5"),
        (6, "landing/a/transactions_batch_2.csv.part", 5, T(2026, 3, 2, 1), "e6"),
        (7, "other/x.csv", 1, T(2026, 3, 1, 0), "e7"),
        (8, "landing/a/Transactions_batch_3.csv", 1, T(2026, 3, 2, 5), "e8"),
    ]
    return spark.createDataFrame(rows, "version_id long, object_key string, size_bytes long, "
                                       "last_modified timestamp_ntz, etag string")


def test_current_versions_at_a_time(spark):
    got = {r["object_key"]: r["version_id"] for r in landing.list_source_files(objects(spark)).collect()}
    assert got == {"landing/a/transactions_batch_1.csv": 3, "landing/currencies_history.csv": 4,
                   "landing/a/": 5, "landing/a/transactions_batch_2.csv.part": 6,
                   "landing/a/Transactions_batch_3.csv": 8}
    early = {r["object_key"]: r["version_id"]
             for r in landing.list_source_files(objects(spark), "landing/a/", as_of="2026-03-01 12:00:00").collect()}
    assert early == {"landing/a/transactions_batch_1.csv": 1, "landing/a/": 5}
    assert landing.list_source_files(objects(spark), "nothing/").count() == 0


def test_changed_files_are_classified(spark):
    got = {r["version_id"]: (r["kind"], r["versions_of_key"])
           for r in landing.changed_files_since(objects(spark), "2026-03-01 12:00:00", "2026-03-02 04:00:00").collect()}
    assert got == {2: ("transactions", 3), 3: ("transactions", 3), 4: ("rates", 1), 6: ("other", 1)}
