"""Chat repairs against a search over all edits. The chats are made up."""

import itertools
import random
import re

from ledgerline.llm import chat_repair


def plain_repair(form):
    """The least (cost, audit), from the last turn to the first, with up to
    two insertions before every turn."""
    legal = re.compile(r"(s?(ua)+)?")
    best = [(0, "", "")]
    for turn in [*form, None]:
        more = []
        for cost, audit, roles in best:
            for new in ("", "u", "a", "ua", "au"):
                c, a, r = cost + 5 * len(new), audit + "I" * len(new), roles + new
                if turn is None:
                    more.append((c, a, r))
                    continue
                more.append((c + 2, a + "D", r))
                if turn != "x":
                    late = 5 if turn.isupper() else 0
                    more += [(c + late, a + "K", r + turn.lower()), (c + late + 1, a + "R", r + "u"), (c + late + 1, a + "R", r + "a")]
        best = [m for m in more if re.fullmatch(r"s?(ua)*u?", m[2])]
    return min((c, a) for c, a, r in best if legal.fullmatch(r))


def test_cheapest_edits_match_all_edits():
    for n in range(3):
        for form in itertools.product("suaoxUA", repeat=n):
            assert chat_repair.cheapest_edits("".join(form)) == plain_repair(form), form
    rng = random.Random(3)
    for _ in range(25):
        form = "".join(rng.choice("uauasoxUAS") for _ in range(5))
        assert chat_repair.cheapest_edits(form) == plain_repair(form), form


def test_a_long_chat():
    cost, audit = chat_repair.cheapest_edits("s" + "ua" * 20_000 + "uu" + "a" + "x")
    assert (cost, len(audit)) == (4, 40_005) and audit.endswith("KDKKD")


def test_repairs(spark):
    rows = [
        (1, 5, "system", "Be kind."), (1, 6, "user", "Hello?"), (1, 6, "user", "Hello?"), (1, 9, "assistant", "Hi. \n"),
        (2, None, "user", None), (2, 0, "user", "cut of"), (2, 3, "tool", "Done."), (2, 3, "assistant", "\t"),
        (None, 1, None, "Odd."), (None, 2, "assistant", "Odd."), (3, None, "user", " "),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS id", "1 AS cost")
    got = chat_repair.repair_chats(df).withColumn("text", chat_repair.chat_text("repaired")).drop("repaired").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        1: (2, 0, 1, 0, 1, 2, "KKDK", "system:Be kind.\nuser:Hello?\nassistant:Hi. \n"),
        2: (2, 2, 0, 1, 2, 8, "DDDD", ""),
        None: (0, 0, 0, 0, 1, 1, "RK", "user:Odd.\nassistant:Odd."),
        3: (0, 1, 0, 0, 0, 2, "D", ""),
    }
    assert chat_repair.repair_chats(df.limit(0)).count() == 0
