"""Random small inputs (made up by Hypothesis) against brute-force Python."""

import datetime as dt
import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import metrics
from tests import fixtures as fx

DAY0 = dt.datetime(2026, 2, 1)
times = st.builds(lambda d, h: DAY0 + dt.timedelta(days=d, hours=h), st.integers(0, 1), st.sampled_from([0, 6, 23]))
codes = st.sampled_from(["840", "978", "036", None])
accounts = st.sampled_from(["1", "2", " 3", "007", "0", "-1", "x", "", None])
tx_rows = st.lists(st.tuples(
    st.sampled_from(["a", "b", "c", None]), accounts, accounts, codes,
    st.sampled_from(["usa", "italy", None]), st.sampled_from(["done", "queued"]), st.just("t"),
    st.sampled_from([None, -5.0, 0.0, 10.0, 2.5]), st.one_of(st.none(), times),
), max_size=12)
quote_rows = st.lists(st.tuples(codes, codes, st.one_of(st.none(), times), st.sampled_from([None, 0.5, 1.25, 2.0])),
                      max_size=8)


def ok_account(a):
    m = re.fullmatch(r"[ \t]*([0-9]{1,20})[ \t]*", a) if a is not None else None
    return bool(m) and int(m.group(1)) > 0


def brute(tx, quotes, mode):
    valid = [r for r in tx if r[8] is not None and r[5] == "done" and ok_account(r[1]) and ok_account(r[2])]
    base = {r[3] for r in valid if r[4] == "usa" and r[3] is not None}
    joined = []
    for r in valid:
        day = r[8].date()
        same_day = [q for q in quotes if q[0] is not None and q[0] == r[3] and q[2] is not None and q[2].date() == day]
        if mode == "all":
            matches = [q for q in same_day if q[0] in base or q[1] in base]
        else:
            cands = [q for q in same_day if q[1] in base]
            key = (lambda q: (q[2], q[1], (q[3] is not None, q[3] or 0.0)))
            matches = [max(cands, key=key)] if cands and r[3] not in base else []
        for q in matches or [None]:
            if r[3] in base:
                conv = r[7]
            else:
                conv = None if q is None or r[7] is None or q[3] is None else r[7] * q[3]
            joined.append((day, r[3], r[0], r[1], conv))
    groups = defaultdict(list)
    for j in joined:
        groups[(j[0], j[1])].append(j)
    out = {}
    for k, rows in groups.items():
        amounts = [j[4] for j in rows if j[4] is not None]
        n = sum(1 for j in rows if j[2] is not None)
        s = len({j[3] for j in rows})
        out[k] = (sum(amounts) if amounts else None, n, ((200 * n + s) // (2 * s)) / 100, s)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tx=tx_rows, quotes=quote_rows)
def test_global_metrics_equals_brute_force(spark, tx, quotes):
    for mode in ("all", "latest"):
        got = fx.by_key(metrics.global_metrics(fx.transactions(spark, tx), fx.quotes(spark, quotes), rate_match=mode))
        assert got == brute(tx, quotes, mode), mode
