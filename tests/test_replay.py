"""The daily-cursor replay on hand-made rows (made up for the test)."""

import datetime as dt

from ledgerline.operators import replay

T = dt.datetime


def test_replay_skips_rows_at_or_before_the_previous_days_maximum(spark):
    rows = [
        # arrival day 1: no cursor yet, everything is appended
        ("a", T(2026, 2, 1, 10), T(2026, 2, 2, 2)),
        ("b", T(2026, 2, 1, 12), T(2026, 2, 2, 2)),
        # arrival day 2: cursor is 12:00 on Feb 1
        ("c", T(2026, 2, 1, 12), T(2026, 2, 3, 2)),  # equal to the cursor: skipped
        ("d", T(2026, 1, 31, 9), T(2026, 2, 3, 2)),  # late: skipped
        ("e", T(2026, 2, 2, 8), T(2026, 2, 3, 2)),
        # arrival day 3: cursor is 08:00 on Feb 2
        ("f", T(2026, 2, 2, 7), T(2026, 2, 4, 2)),
    ]
    df = spark.createDataFrame(rows, "operation_id string, transaction_dt timestamp_ntz, landed_at timestamp_ntz")
    replayed = replay.replay_daily_loads(df, "transaction_dt")
    skipped = sorted(r[0] for r in replayed.where("skipped").select("operation_id").collect())
    assert skipped == ["c", "d", "f"]
    runs = {r["arrival_date"]: r for r in replay.run_report(replayed, "transaction_dt").collect()}
    day2 = runs[dt.date(2026, 2, 3)]
    assert (day2["rows_landed"], day2["rows_appended"], day2["rows_skipped"]) == (3, 1, 2)
    assert day2["cursor_before"] == T(2026, 2, 1, 12) and day2["cursor_after"] == T(2026, 2, 2, 8)
    assert runs[dt.date(2026, 2, 2)]["cursor_before"] is None
    per_day = {(r[0], r[1]): (r[2], r[3]) for r in replay.skipped_late_rows(replayed).collect()}
    assert per_day == {(dt.date(2026, 2, 3), dt.date(2026, 2, 1)): (1, 1),
                       (dt.date(2026, 2, 3), dt.date(2026, 1, 31)): (1, 1),
                       (dt.date(2026, 2, 4), dt.date(2026, 2, 2)): (1, 1)}
