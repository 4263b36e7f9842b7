"""Collocations against a plain count, on texts made up for the test."""

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import collocations


def plain_phrases(rows, least, top, share):
    f, n, langs = collections.Counter(), collections.Counter(), set()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    phrases = {g: c for g, c in f.items() if len(g) > 2 and c >= least}
    found = []
    for (lang, *w), a in phrases.items():
        score, k = min((2_000_000 * a // (f[(lang, *w[:k])] + f[(lang, *w[k:])]), k) for k in range(1, len(w)))
        longer = [c for (other, *v), c in phrases.items() if other == lang and len(v) > len(w) and any(v[i : i + len(w)] == w for i in range(len(v)))]
        if not any(100 * c >= share * a for c in longer):
            found.append((lang, -score, -a, " ".join(w).encode(), f[(lang, *w[:k])], f[(lang, *w[k:])]))
    out, ranks = [], collections.Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.mark.parametrize("known, group", [(4_000_000, 2_000_000), (0, 2_000_000), (4_000_000, 100), (0, 100)])
def test_phrases_match_a_plain_count(spark, monkeypatch, known, group):
    monkeypatch.setattr(collocations, "BROADCAST_WORDS", known)
    monkeypatch.setattr(collocations, "GROUP_EDGES", group)
    monkeypatch.setattr(collocations, "PIECE_BYTES", 2000)
    rng = random.Random(8)
    word = lambda: rng.choice(["a", "The", "é", "É", "of", "x", f"rare{rng.randrange(200)}", "new york city", "one two three four five"])
    text = lambda: "".join(word() + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for _ in range(rng.randint(0, 60)))
    rows = [(text(), rng.choice(["en", "en", "und", None, "fr"])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("...", "fr"), ("of x of x of x of x", "en"), (rows[0][0], rows[0][1])]
    df = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "'x' AS gram").repartition(3)
    got = collocations.find_collocations(df, least=12, top=25)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 12, 25, 80)


def test_no_phrases(spark):
    df = spark.createDataFrame([(None, None)], "text string, lang string")
    assert collocations.find_collocations(df).count() == collocations.find_collocations(df.limit(0)).count() == 0


def test_counting_words_and_phrases_needs_bounded_memory():
    """12 MB of made-up text in one batch is worked through in small pieces."""
    text = " ".join(str(n * 7919 % 5003) for n in range(20_000))
    texts = pa.array([text] * (12_000_000 // len(text)))
    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(texts), np.int64)), texts, pa.array(["en"] * len(texts))], ["kind", "text", "lang"])
    plan = collocations._Plan(None, np.empty(0, np.uint64), 4)
    for step, most in ((collocations._vocabulary, 100e6), (plan.packed, 150e6)):
        tracemalloc.start()
        assert sum(1 for _ in step([batch])) > 1
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most
