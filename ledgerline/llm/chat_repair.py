"""Repair the structure of conversations with the cheapest edits.

The edits form a lattice: a node says how many turns are done and what the
repaired chat may go on with, and every edit is an edge. A search from the
start and one from the end take turns with the cheaper of their next nodes
until no path through both can be as cheap as the best one. By then all
crossings of the best cost are known, and the path whose edits spell the
smallest string is read off.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a truncated turn costs that isn't deleted.
TRUNCATED = 5
BLANKS = " \t\n\v\f\r"
ENDS = (".", "!", "?")

# What a legal chat may be waiting for: anything, its first user, an assistant,
# or another user (or the end). It may end in the first and the last state.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
_WANTED = "uuau"
_NAMES = {"u": "user", "a": "assistant"}
#: Chats of up to so many turns share their repairs with others of the same form.
SHARED_TURNS = 64


def _edits(turns: str, node: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next node) for all edits at a node."""
    at, state = divmod(node, 4)
    after = _NEXT[_WANTED[state]][state]
    if at < len(turns):
        turn = turns[at]
        yield DELETE, COSTS[DELETE], node + 4
        if turn != "x":
            more = TRUNCATED if turn.isupper() else 0
            kept = _NEXT.get(turn.lower(), (None,) * 4)[state]
            if kept is not None:
                yield KEEP, COSTS[KEEP] + more, 4 * at + 4 + kept
            yield REROLE, COSTS[REROLE] + more, 4 * at + 4 + after
    yield INSERT, COSTS[INSERT], 4 * at + after


def _back(turns: str, node: int) -> Iterator[tuple[int, int]]:
    """(node, cost) for all edits that lead to a node."""
    first = node - node % 4
    for before in range(max(first - 4, 0), first + 4):
        for _, cost, to in _edits(turns, before):
            if to == node:
                yield before, cost


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost and the smallest string of edits with that cost.

    ``turns`` has the first letter of each turn's role, in upper case if the
    turn is truncated, ``o`` for any role but system, user and assistant, and
    ``x`` for a turn that has to go.
    """
    goals = (4 * len(turns) + START, 4 * len(turns) + ASSISTANT)
    ahead, behind = {0: 0}, dict.fromkeys(goals, 0)
    ahead_done, behind_done = set(), set()
    ahead_heap, behind_heap = [(0, 0)], [(0, g) for g in goals]
    best = 0 if 0 in goals else float("inf")
    while ahead_heap and behind_heap and ahead_heap[0][0] + behind_heap[0][0] <= best:
        if ahead_heap[0][0] <= behind_heap[0][0]:
            heap, costs, others, done = ahead_heap, ahead, behind, ahead_done
        else:
            heap, costs, others, done = behind_heap, behind, ahead, behind_done
        cost, node = heapq.heappop(heap)
        if node in done:
            continue
        done.add(node)
        for to, step in ((t, c) for _, c, t in _edits(turns, node)) if heap is ahead_heap else _back(turns, node):
            if cost + step < costs.get(to, float("inf")):
                costs[to] = cost + step
                heapq.heappush(heap, (cost + step, to))
                best = min(best, cost + step + others.get(to, float("inf")))
    behind_done.update(goals)
    # Nodes before the crossings from which a best path goes on.
    open_ = [n for n in ahead_done if any(t in behind_done and ahead[n] + c + behind[t] == best for _, c, t in _edits(turns, n))]
    good = set(open_)
    while open_:
        node = open_.pop()
        for before, cost in _back(turns, node):
            if before in ahead_done and before not in good and ahead[before] + cost == ahead[node]:
                good.add(before)
                open_.append(before)
    node, spent, audit = 0, 0, []
    while not (node in goals and spent == best):
        edit, cost, node = min(
            (e, c, t) for e, c, t in _edits(turns, node)
            if t in behind_done and spent + c + behind[t] == best or t in good and spent + c == ahead[t])
        spent += cost
        audit.append(edit)
    return best, "".join(audit)


_shared_edits = functools.lru_cache(maxsize=100_000)(cheapest_edits)


def repair(turns: list[tuple[int | None, str | None, str | None]]) -> dict:
    """Faults and repair of one conversation, given as (turn, role, text)."""
    seen, form = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = (text or "").rstrip(BLANKS)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end.endswith(ENDS) else "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = role[0] if role and role[0] in _NEXT else "o"
        form.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    cost, audit = (_shared_edits if len(form) <= SHARED_TURNS else cheapest_edits)("".join(form))
    out, state, left = [], START, iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(left)[1:]
        if edit != DELETE:
            letter = role[0] if edit == KEEP else _WANTED[state]
            out.append({"role": role if edit == KEEP else _NAMES[letter], "text": text})
            state = _NEXT[letter][state]
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [(role or " ")[0] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return {"gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": audit, "repaired": out}


_RESULTS = {**dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()),
            "audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations of sorted turns; one may go on in the next batch."""
    ids, found, turns, current = [], [], [], None
    for batch in batches:
        kind = batch.schema.field(0).type
        for key, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and key != current:
                ids.append(current)
                found.append(repair(turns))
                turns = []
            current = key
            turns.append(turn)
        if found:
            yield _batch(ids, kind, found)
            ids, found = [], []
    if turns:
        yield _batch([current], kind, [repair(turns)])


def _batch(ids: list, kind: pa.DataType, found: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), *(pa.array([f[c] for f in found], t) for c, t in _RESULTS.items())], ["id", *_RESULTS])


def repair_chats(chats: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, faults, cost, audit and repaired turns.

    Turns follow their numbers, those without one first; equal numbers are
    ordered by role and text. A turn counts for the first fault that it has:
    ``blank`` (null texts too), ``duplicate`` of an earlier turn's role and
    text, or ``truncated`` (no ``.``, ``!`` or ``?`` at its end). ``gaps`` has
    the missing turn numbers and ``illegal`` the neighbours whose roles can't
    follow each other. Blank and repeated turns are deleted, and the cheapest
    further edits make the chat an optional system turn and then pairs of user
    and assistant, or nothing. ``audit`` has the edits' initials (delete,
    insert, keep, rerole); of equally cheap repairs the one with the smallest
    audit is taken. Rows with a null id are one conversation. A conversation
    is repaired in one piece, so a task holds its turns.
    """
    rows = chats.select(chats[id_column].alias("id"), chats[turn_column].cast("long").alias("turn"), chats[role_column].alias("role"), chats[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in list(_RESULTS)[:6])
    done = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInArrow(
        _repaired, f"id {kind}, {counts}, audit string, repaired array<struct<role:string,text:string>>")
    return done.withColumnRenamed("id", id_column)


def chat_text(turns: Column) -> Column:
    """Turns as lines of ``role:text``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit(":"), F.coalesce(t["text"], F.lit("")))), "\n")
