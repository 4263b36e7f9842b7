"""Repair the roles of chats at the least cost and render them for training.

A legal chat has a system turn at most once, at its start, then user and
assistant turns in alternation, beginning with the user. Other chats are
repaired by joining a turn to the one before, giving a turn another role, or
putting an empty turn before it. Dynamic programming over the last role finds
the cheapest repairs.

The table is sorted by chat and turn and cut into parts of bounded size. A
chat that runs over several parts is summed up by the least cost from each role
to each other within every part, which is enough to fix the roles at the cuts.
Of equally cheap repairs, the one whose roles come first when compared from the
last turn backwards is taken, so that cuts change nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored

START, ROLES = 0, ("", "system", "user", "assistant")
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
JOIN_COST, ROLE_COST, EMPTY_COST = 1, 2, 3
PART_CHARACTERS = 16_000_000
NEVER = 1 << 40

#: Which role an empty turn before a turn must have: by the last role and the turn's.
_EMPTY = {(a, c): b for a in NEXT for b in NEXT[a] if b != 1 for c in NEXT[b] if c not in NEXT[a]}


def _step_cost(before: int, after: int, role: int) -> int:
    """Cost of a turn marked ``role`` that counts as ``after``."""
    cost = ROLE_COST * (role != after)
    if after in NEXT[before]:
        return cost
    ways = [JOIN_COST] * (before == after) + [EMPTY_COST] * ((before, after) in _EMPTY)
    return cost + min(ways, default=NEVER)


STATES = range(len(ROLES))
COSTS = {role: [[NEVER if after == START else _step_cost(before, after, role) for after in STATES] for before in STATES] for role in (0, 1, 2, 3)}


def role_number(role: str | None) -> int:
    """0 for null and unknown roles, which fit none."""
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else 0


def least_costs(roles: list[int], enter: list[int]) -> tuple[list[int], list[list[int]]]:
    """Cost of ending in each role, and for each turn the best role before it."""
    costs, back = enter, []
    for role in roles:
        ways = COSTS[role]
        best = [min(STATES, key=lambda s: costs[s] + ways[s][t]) for t in STATES]
        costs = [costs[s] + ways[s][t] for t, s in enumerate(best)]
        back.append(best)
    return costs, back


def repaired(roles: list[int], enter: int = START, leave: int | None = None) -> list[int]:
    """The roles that the turns count as, from one given role to another or,
    without ``leave``, to the cheapest."""
    costs, back = least_costs(roles, [0 if s == enter else NEVER for s in STATES])
    at = min(STATES, key=costs.__getitem__) if leave is None else leave
    out = []
    for best in reversed(back):
        out.append(at)
        at = best[at]
    return out[::-1]


def _summary(roles: list[int]) -> list[list[list[int]]]:
    """For each role before and at the end of a part: the least cost, and the
    place of its roles among those from other roles before, compared from the
    end."""
    costs = [least_costs(roles, [0 if s == t else NEVER for s in STATES])[0] for t in STATES]
    ranks = [[0] * len(STATES) for _ in STATES]
    for t in STATES:
        paths = [(repaired(roles, s, t)[::-1], s) for s in STATES]
        for rank, (_, s) in enumerate(sorted(paths)):
            ranks[s][t] = rank
    return [[[c, r] for c, r in zip(*pair)] for pair in zip(costs, ranks)]


def _crossings(parts: pd.DataFrame) -> pd.DataFrame:
    """For each part of one chat that is cut: the roles before it and at its
    end, and whether it is the chat's last."""
    parts = parts.sort_values("part", ignore_index=True)
    costs, back = [0 if s == START else NEVER for s in STATES], []
    for ways in parts["ways"]:
        best = [min(STATES, key=lambda s: (costs[s] + ways[s][t][0], ways[s][t][1])) for t in STATES]
        costs = [costs[s] + ways[s][t][0] for t, s in enumerate(best)]
        back.append(best)
    at, fixed = min(STATES, key=costs.__getitem__), []
    for best in reversed(back):
        fixed.append((best[at], at, not fixed))
        at = best[at]
    return parts[["known", "chat", "part"]].join(pd.DataFrame(fixed[::-1], columns=["enter", "leave", "last"]))


def format_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
                 part_characters: int = PART_CHARACTERS) -> DataFrame:
    """One row per turn: id, turn, place, role, repair and rendered.

    The rendered texts of a chat, joined by rising ``place``, are the chat in
    ChatML. ``repair`` tells what was done: ``role``, ``join``, ``empty``,
    joined by ``+``, or nothing. Turns count in the order of their number
    (null last), then of role and text; repeated rows are turns of their own. A null
    text is empty, and marks like ``<|im_end|>`` in a text get a backslash before
    each bar, so that no text can end its turn or open another. Chats may end with any role. Ids are integers; turns without
    one form a chat of their own.
    """
    rows = turns.select(turns[id_column].isNotNull().alias("known"), F.coalesce(turns[id_column], F.lit(0)).alias("chat"), turns[turn_column].alias("turn"), turns[role_column].alias("role"), F.regexp_replace(F.coalesce(turns[text_column], F.lit("")), r"<\|([^|<>\s]*)\|>", r"<\\|$1\\|>").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.length("text") + 100), F.lit(0))).first()[0]
    order = [F.col("known"), F.col("chat"), F.col("turn").asc_nulls_last(), F.col("role").desc_nulls_last(), F.col("text")]
    placed = rows.repartitionByRange(1 + size // part_characters, *order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("part", F.spark_partition_id()).withColumn("n", F.monotonically_increasing_id()))
    ends = placed.groupBy("known", "chat").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("known", "chat")

    def summed(frame: pd.DataFrame) -> pd.DataFrame:
        ways = _summary([role_number(r) for r in frame.sort_values("n")["role"]])
        return pd.DataFrame({"known": frame["known"].iloc[:1], "chat": frame["chat"].iloc[:1], "part": frame["part"].iloc[:1], "ways": [ways]})

    cut = placed.select("known", "chat", "part", "n", "role").join(ends, ["known", "chat"]).groupBy("known", "chat", "part").applyInPandas(summed, "known boolean, chat long, part int, ways array<array<array<long>>>")
    fixed = cut.groupBy("known", "chat").applyInPandas(_crossings, "known boolean, chat long, part int, enter int, leave int, last boolean")

    def rendered(frame: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("n", ignore_index=True)
        ends_of = {(bool(r.known), int(r.chat)): (int(r.enter), int(r.leave), bool(r.last)) for r in cuts.itertuples()}
        out = []
        for (known, chat), group in frame.groupby(["known", "chat"], sort=False):
            enter, leave, last = ends_of.get((bool(known), int(chat)), (START, None, True))
            marked = [role_number(r) for r in group["role"]]
            before = enter
            for role, now, text in zip(marked, repaired(marked, enter, leave), group["text"]):
                joined = now == before  # cheaper than an empty turn between the two
                empty = _EMPTY.get((before, now)) if not joined else None
                steps = ["role"] * (role != now) + ["join"] * joined + ["empty"] * (empty is not None)
                head = "\n" if joined else "<|im_end|>\n" * (before != START)
                if empty is not None:
                    head += f"<|im_start|>{ROLES[empty]}\n<|im_end|>\n"
                out.append((ROLES[now], "+".join(steps), head + f"<|im_start|>{ROLES[now]}\n" * (not joined) + text))
                before = now
            if last:
                out[-1] = (*out[-1][:2], out[-1][2] + "<|im_end|>\n")
        result = pd.DataFrame(out, columns=["role", "repair", "rendered"])
        return pd.concat([frame[["known", "chat", "turn", "n"]], result], axis=1)

    kind = turns.schema[turn_column].dataType.simpleString()
    done = placed.groupBy("part").cogroup(fixed.groupBy("part")).applyInPandas(rendered, f"known boolean, chat long, turn {kind}, n long, role string, repair string, rendered string")
    return done.select(F.when(F.col("known"), F.col("chat")).alias(id_column), F.col("turn").alias(turn_column), F.col("n").alias("place"), "role", "repair", "rendered")
