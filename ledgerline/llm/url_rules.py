"""Allow and block rules for URLs, found through their rarest literal token.

A rule knows the literal words that every URL it fits must contain. It is
filed under the one of them that the fewest URLs of the table have, so a URL's
own words fetch the few rules worth a regular expression, however long the
rule list is.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """``site`` rules name a host and a path prefix; the others a pattern."""

    text: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    site: bool


def site_rule(text: str, verdict: str) -> UrlRule:
    """``example.com/en/`` fits that host and its subdomains where the path
    starts with ``/en/``; case matters in the path only."""
    host, _, path = text.partition("/")
    words = TOKEN.findall(host.translate(LOWER))
    words += [m[0] for m in TOKEN.finditer(path.translate(LOWER)) if m.end() < len(path)]
    return UrlRule(text, verdict, rf"(?:[^/]*\.)?{re.escape(host.translate(LOWER))}/{re.escape(path)}", tuple(words), True)


def pattern_rule(text: str, verdict: str = "block") -> UrlRule:
    """``^`` stands for any character that is no ASCII letter or digit, or for
    either end of the address; ``*`` for any text. Case does not matter."""
    text = text.translate(LOWER)
    parts = {"^": r"(?:[^a-z0-9]|\A|\Z)", "*": r".*"}
    regex = r".*?" + "".join(parts.get(c, re.escape(c)) for c in text)
    ends = lambda i: 0 <= i < len(text) and text[i] != "*"
    words = [m[0] for m in TOKEN.finditer(text) if ends(m.start() - 1) and ends(m.end())]
    return UrlRule(text, verdict, f"(?i:{regex})", tuple(words), False)


#: Host and path words of gambling, unlicensed pharmacy, adult and loan spam.
SPAM_PATTERNS = (
    "^casino^", "^free^bets^", "^sports^betting^", "^online^poker^", "^slot^machines^",
    "^cheap^pills^", "^viagra^", "^cialis^", "^no^prescription^",
    "^porn^", "^xxx^", "^sex^cams^", "^escorts^",
    "^payday^loans^", "^replica^watches^", "^buy^followers^",
)


def read_rules(table: DataFrame) -> list[UrlRule]:
    """Rules from rows of (text, verdict, site), such as a filter list kept as
    a file. ``site`` tells site rules from patterns; rows with a null are left
    out. The list is held by the driver and sent to all tasks."""
    rows = table.select("text", "verdict", "site").dropna().distinct().collect()
    return [site_rule(r["text"], r["verdict"]) if r["site"] else pattern_rule(r["text"], r["verdict"]) for r in rows]


def judge_urls(urls: DataFrame, rules: Iterable[UrlRule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per input row: id, host, path, rule, verdict and pattern.

    The longest fitting site rule decides and is named in ``rule``; equal
    lengths go to ``block``, then by text. Without one, a fitting pattern
    (named in ``pattern``, same order) decides, and else the URL is allowed.
    A null URL has an empty host and path and is allowed. Rows keep their
    repeats; other input columns are ignored.
    """
    rules = list(dict.fromkeys(rules))
    url = urls[url_column]
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)\A.*?://|[?#].*", ""))
    parts = (
        urls.select(urls[id_column].alias(id_column), F.coalesce(rest, F.lit("")).alias("rest"))
        .withColumn("host", F.substring_index("rest", "/", 1))
        .withColumn("path", F.expr("substring(rest, length(host) + 1)"))
        .withColumn("host", F.translate("host", string.ascii_uppercase, string.ascii_lowercase))
        .select(id_column, "host", "path")
    )
    index = _index(rules, _token_counts(parts, {t for r in rules for t in r.tokens}))

    @F.pandas_udf("rule string, verdict string, pattern string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_judge(h + p, index) for h, p in zip(host, path)], columns=["rule", "verdict", "pattern"])

    return parts.withColumn("found", judged("host", "path")).select(id_column, "host", "path", "found.rule", "found.verdict", "found.pattern")


def _token_counts(parts: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs; at most a row per
    token of the rule list reaches the driver."""
    if not tokens:
        return {}
    known = F.broadcast(parts.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string"))
    text = F.translate(F.concat("host", "path"), string.ascii_uppercase, string.ascii_lowercase)
    words = parts.select(F.explode(F.array_distinct(F.split(text, "[^a-z0-9]+"))).alias("token"))
    return {r["token"]: r["count"] for r in words.join(known, "token").groupBy("token").count().collect()}


def _index(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list]:
    """Rules by their rarest token; those without any under the empty text."""
    index: dict[str, list] = {}
    for r in rules:
        rarest = min(r.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        order = (not r.site, -len(r.text), r.verdict != "block", r.text)
        index.setdefault(rarest, []).append((order, r))
    return index


@functools.lru_cache(maxsize=None)
def _compiled(regex: str) -> re.Pattern:
    """Each rule that a worker comes to use is compiled there once."""
    return re.compile(regex, re.DOTALL)


def _judge(text: str, index: dict[str, list]) -> tuple[str | None, str, str | None]:
    words = {"", *TOKEN.findall(text.translate(LOWER))}
    candidates = sorted((x for w in words for x in index.get(w, ())), key=lambda x: x[0])
    for _, r in candidates:
        if _compiled(r.regex).match(text):
            return (r.text, r.verdict, None) if r.site else (None, r.verdict, r.text)
    return None, "allow", None
