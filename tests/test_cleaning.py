"""Clean operations, reloaded days, carried rates and outlying amounts. All
rows are made up for the tests."""

import collections
import datetime as dt
import os
import random
import statistics
from ledgerline.jobs.cleaning import operations_table, rebuild_clean_operations
from ledgerline.operators import metrics, rates
from ledgerline.operators.outliers import amount_outliers
from tests import fixtures as fx
from tests.test_loads import write
from tests.test_reports_by_hand import TRANSFERS


def test_one_spelling_per_operation(spark, workdir):
    def row(op, sender, code, status, time):
        return (op, sender, "-007", code, " USA\t", status, "", 1.0, fx.ts(time), "f", 1, fx.ts("2026-02-02 06:00:00"))

    rows = [row("a", " 0012 ", "36", "Queued", "2026-02-01 10:00:00"), *2 * [row("a", " 0012 ", "36", "DONE ", "2026-02-01 11:00:00")],
            row("A", "-000", "uSd", None, "2026-02-01 10:00:00"), row("b", "1 ", "\x0b", "é", "2026-02-01 10:00:00"),
            row(None, "1", "840", "done", "2026-02-01 10:00:00")]
    for part in (rows[:1], rows):
        rebuild_clean_operations(spark.createDataFrame(part, TRANSFERS), workdir)
    got = {r[0]: tuple(r)[1:7] + (r["first_transaction_dt"].hour, r["records"]) for r in operations_table(spark, workdir).read().collect()}
    assert got == {
        "a": ("12", "-7", "036", "usa", "done", None, 10, 3),
        "A": ("0", "-7", "usd", "usa", None, None, 10, 1),
        "b": (None, "-7", None, "usa", "é", None, 10, 1)}


def test_last_known_rate_is_carried_forward(spark):
    def sent(day, code="978", country="italy", amount=10.0):
        return ("x", "1", "2", code, country, "done", "t", amount, fx.ts(f"2022-10-{day} 10:00:00"))

    rows = [sent("01", "840", "usa"), sent("01"), sent("02"), sent("04"), sent("04", amount=None), sent("05")]
    quotes = [("978", "840", fx.ts("2022-10-02 00:00:00"), 1.25), ("978", "840", fx.ts("2022-10-02 12:00:00"), 1.5),
              ("978", "036", fx.ts("2022-10-03 00:00:00"), 9.0), ("978", "840", fx.ts("2022-10-05 00:00:00"), 2.0),
              ("978", "840", fx.ts("2022-10-05 12:00:00"), None)]
    quotes = fx.quotes(spark, quotes)
    got = rates.fill_rate_gaps(metrics.daily_conversion(fx.transactions(spark, rows), quotes), quotes)
    day = lambda d: dt.date(2022, 10, d)
    assert sorted(map(tuple, got.collect())) == [
        (day(1), "978", 1, 10.0, None, None, None, None), (day(4), "978", 2, 10.0, 1.5, day(2), 2, 15.0), (day(5), "978", 1, 10.0, 2.0, day(5), 0, 20.0)]


def test_outliers_match_plain_medians(spark):
    rng = random.Random(4)
    rows = [(f"o{i}", "1", "2", rng.choice(["840", "978", None]), "usa", "done", rng.choice(["t", None]),
             rng.choice([None, 0.0, 7.0, -7.0, rng.lognormvariate(0, 3), 1.001 ** rng.randint(0, 9)]), fx.ts(f"2022-10-0{rng.randint(1, 3)} 10:00:00")) for i in range(600)]
    kinds, days = collections.defaultdict(list), collections.Counter()
    known = [r for r in rows if r[3] and r[7] is not None]
    for r in known:
        kinds[r[3], r[6]] += [abs(r[7])] if r[7] else []
        days[r[3], r[8]] += abs(r[7])
    usual = {k: statistics.median(v) for k, v in kinds.items()}
    expected = {r[0]: (usual[r[3], r[6]], abs(r[7]) / days[r[3], r[8]]) for r in known if abs(r[7]) > 3 * usual[r[3], r[6]]}
    got = {r["operation_id"]: (r["usual_amount"], r["day_share"]) for r in amount_outliers(fx.transactions(spark, rows), 3).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    assert all(abs(a - b) < 1e-9 for k in got for a, b in zip(got[k], expected[k]))
