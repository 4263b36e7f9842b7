"""A long list of URL rules against trying every rule. All addresses are made
up for the test."""

import random
import re

from ledgerline.llm import url_rules


def test_many_rules_judge_like_trying_each(spark):
    rng = random.Random(12)
    word = lambda: rng.choice("abcdef") + str(rng.randrange(40))
    rows = [(f"{word()}.{word()}/{rng.choice(['', word(), word() + '/'])}", rng.choice(["allow", "block"]), True) for _ in range(6000)]
    rows += [(rng.choice(["^{}^{}^", "{}*{}", "^{}{}"]).format(word(), word()), rng.choice(["allow", "block"]), False) for _ in range(4000)]
    table = spark.createDataFrame(rows + [(None, "block", True), rows[0]], "text string, verdict string, site boolean")
    rules = url_rules.read_rules(table)
    assert len(rules) == len(set(rows))
    order = sorted(rules, key=lambda r: (not r.site, -len(r.text), r.verdict != "block", r.text))
    compiled = [(r, re.compile(r.regex, re.DOTALL)) for r in order]
    urls = [f"https://{word()}.{word()}.{word()}/{word()}/{word()}?{word()}" for _ in range(60)]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    for url, row in zip(urls, got):
        text = url.removeprefix("https://").partition("?")[0]
        first = next((r for r, regex in compiled if regex.match(text)), None)
        assert (row["rule"] or row["pattern"], row["verdict"]) == ((first.text, first.verdict) if first else (None, "allow"))
