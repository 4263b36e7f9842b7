"""Repeated passages against a plain version, on texts made up for the test."""

import random
import re

import pytest

from ledgerline.llm import passage_copies


def plain_cut(rows, length):
    """(n_words, n_removed, text) per row, by looking up every window."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, split):
        for at in range(len(w) - length + 1):
            key, place = tuple(w[at : at + length]), (-1 if i is None else i, at)
            first[key] = min(first.get(key, place), place)
    out = []
    for (i, _), w in zip(rows, split):
        gone = set()
        for at in range(len(w) - length + 1):
            if first[tuple(w[at : at + length])] < (-1 if i is None else i, at):
                gone.update(range(at, at + length))
        out.append((i, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)))
    return out


@pytest.mark.parametrize("frequent, most, group", [(50_000, 1000, 2_000_000), (2, 3, 50)])
def test_cuts_match_a_plain_version(spark, monkeypatch, frequent, most, group):
    monkeypatch.setattr(passage_copies, "FREQUENT", frequent)
    monkeypatch.setattr(passage_copies, "MOST_WINDOWS", most)
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "A", "é", "the", f"w{rng.randrange(60)}"])
    text = lambda n: "".join(word() + rng.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(n))
    shared = [text(rng.randint(8, 40)) for _ in range(6)]
    rows = [(i, "".join(rng.choice([text(rng.randint(0, 12)), rng.choice(shared)]) for _ in range(rng.randint(0, 6)))) for i in range(300, 0, -1)]
    rows += [(400, "x " * 90), (401, None), (402, ""), (403, " \n"), (404, rows[0][1].rstrip()), (None, shared[0]), (405, "one"), (400, "x " * 90), (406, "y" * 300_000 + " " + shared[1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "'x' AS id", "text", "'y' AS key", "'z' AS n_words").repartition(5)
    got = passage_copies.cut_repeated_passages(df, length=8, key_words=3, group_windows=group)
    assert got.columns == ["doc_id", "id", "text", "key", "n_words", "n_removed"]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in got.collect()), key=key) == sorted(plain_cut(rows, 8), key=key)


def test_different_texts_of_one_id_and_ids_of_text(spark):
    a, b = "a b c d e f g h", "x a b c d e f g"
    rows = [("1", a), ("1", b), ("10", "h " + a), ("2", a)]
    got = passage_copies.cut_repeated_passages(spark.createDataFrame(rows, "doc_id string, text string"), length=4, key_words=2)
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == [("1", a), ("1", "x"), ("10", "h"), ("2", "")]
    assert passage_copies.cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
