"""Find credentials in texts and tell live-looking ones from copied examples.

Every candidate value is hashed and counted over the whole corpus by the
repositories and owners that have it. A value that many of them share is an
example from some manual; one that few have belongs to them. Patterns that
would find too much on their own report only values of the second kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored


@dataclass(frozen=True)
class Kind:
    """``regex`` finds candidates from left to right; ``value`` is the group
    that holds the secret, which needs ``least`` characters."""

    name: str
    regex: str
    value: int = 0
    least: int = 1
    always: bool = True


#: Kinds that are always reported.
BASE_KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Kind("access", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", r"[0-9a-f]{16,}"),
)

#: Kinds that are reported where their value is owner-specific: keys with
#: their issuer's prefix, signed web tokens, and logins inside of addresses.
OWNED_KINDS = (
    Kind("issued", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{16,})", always=False),
    Kind("webtoken", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", always=False),
    Kind("login", r"://[^\s/:@]+:([^\s/:@]{8,})@", 1, 8, always=False),
)


def _matches(text: Column, kind: Kind, number: int) -> Column:
    """All matches as (kind, n, before, size, value, long_enough): ``before``
    counts the code points between the last match and this one."""
    parts = F.arrays_zip(F.split(text, kind.regex, -1).alias("before"), F.regexp_extract_all(text, F.lit(kind.regex), F.lit(0)).alias("hit"))

    def match(part: Column, n: Column) -> Column:
        value = F.regexp_extract(part["hit"], kind.regex, kind.value) if kind.value else part["hit"]
        return F.struct(
            F.lit(number).alias("kind"), n.alias("n"), F.length(part["before"]).alias("before"), F.length(part["hit"]).alias("size"),
            F.xxhash64(value).alias("value"), (F.length(value) >= kind.least).alias("long_enough"))

    # What follows the last match is a part without one.
    found = F.filter(F.transform(parts, match), lambda m: m["size"].isNotNull())
    return F.when(text.rlike(kind.regex), found).otherwise(F.array().cast("array<struct<kind:int,n:int,before:int,size:int,value:bigint,long_enough:boolean>>"))


def find_credentials(docs: DataFrame, repository: Column, owner: Column, text: Column, kinds: Sequence[Kind] = BASE_KINDS + OWNED_KINDS,
                     max_owners: int = 2, max_repositories: int = 20, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id and ``spans``, ordered by start, then by kind.

    A span has kind (its name), start, end, the value's hash, the numbers of
    repositories and owners that have the value, and ``live``: neither number
    is above its limit. A null repository or owner counts as one of its own.
    A null or empty text has no spans. Rows with a repeated id each get theirs.
    """
    whole = F.coalesce(text, F.lit(""))
    scanned = stored(
        docs.select(docs[id_column].alias("id"), repository.alias("repository"), owner.alias("owner"), F.concat(*(_matches(whole, k, i) for i, k in enumerate(kinds))).alias("matches"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    matches = scanned.select("row", "repository", "owner", F.explode("matches").alias("m")).select("row", "repository", "owner", "m.*")
    end = F.sum(F.col("before") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("n")).cast("int")
    hits = matches.withColumn("end", end).where("long_enough").withColumn("start", F.col("end") - F.col("size"))
    owners = hits.select("value", "repository", "owner").distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
    spread = owners.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    always = F.array(*(F.lit(k.always) for k in kinds))
    names = F.array(*(F.lit(k.name) for k in kinds))
    judged = hits.join(spread, "value").withColumn("live", live).where(F.get(always, F.col("kind")) | F.col("live"))
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "value", "repositories", "owners", "live"))).alias("found"))
    named = F.transform("found", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["live"].alias("live")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:bigint,repositories:bigint,owners:bigint,live:boolean>>")
    return scanned.select("id", "row").join(by_row, "row", "left").select(F.col("id").alias(id_column), F.coalesce(named, none).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
