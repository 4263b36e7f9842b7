"""Mix documents so that every source gets its share of the training words.

A document may belong to several sources. Documents are summed up by the set
of sources they belong to (their pattern), and a minimum-cost flow routes
words from the patterns to the sources' quotas. Each further repetition of a
pattern costs more than the one before, so text is repeated only where quotas
need it. What a pattern sends decides how often its documents are taken: all
of them as often as it divides evenly, and for the rest a seeded selection.

The flow has a node for each pattern and source, never for a document.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored

WHITE = r"\x20\x09-\x0D"
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Runs of characters that are no ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, f"[^{WHITE}]+[{WHITE}]*", "x")
    return F.coalesce(F.length(F.regexp_replace(marks, f"[{WHITE}]+", "")), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: Sequence[float], max_repeats: int) -> dict[str | None, float]:
    """Split the total size over the sources by weight. Sources in code point
    order, null last, take the weights in turn. A source's target stops at
    ``max_repeats`` times its size; the others share the excess by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, open_ = {}, float(sum(sizes.values())), names
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > max_repeats * sizes[s]]
        for s in full or open_:
            targets[s] = float(max_repeats * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(patterns: Sequence[tuple[frozenset, int]], quotas: dict[str | None, int], max_repeats: int) -> list[int]:
    """Words to take from each pattern: a minimum-cost flow.

    A pattern offers its size once for each repetition, at the cost of the
    repetitions before it. The flow grows along the cheapest path that is
    left, which may move words that were routed earlier to another source.
    """
    members: dict[str | None, list[int]] = {}
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            members.setdefault(s, []).append(p)
    sent = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    total = [0] * len(patterns)
    for cost in range(max_repeats):
        # All cheaper repetitions are used up, so every path found now costs the same.
        for s in sorted(quotas, key=lambda s: (s is None, s or "")):
            while quotas[s] > (had := sum(sent[p][s] for p in members.get(s, ()))):
                came: dict = {s: None}
                queue, found = deque([s]), None
                while queue and found is None:
                    at = queue.popleft()
                    for p in members.get(at, ()):
                        if total[p] < (cost + 1) * patterns[p][1]:
                            found = (p, at)
                            break
                        for other in patterns[p][0]:
                            if other not in came and sent[p][other]:
                                came[other] = (p, at)
                                queue.append(other)
                if found is None:
                    break
                steps, at = [], found[1]
                while came[at] is not None:  # the source ``at`` gives up words of p, which go to the next
                    p, to = came[at]
                    steps.append((p, at, to))
                    at = to
                amount = min([quotas[s] - had, (cost + 1) * patterns[found[0]][1] - total[found[0]], *(sent[p][a] for p, a, _ in steps)])
                sent[found[0]][found[1]] += amount
                total[found[0]] += amount
                for p, a, to in steps:
                    sent[p][a] -= amount
                    sent[p][to] += amount
    return total


def mix(docs: DataFrame, sources: Column, text: Column, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17,
        id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, sources, size, source_size, target, copies
    and taken (words in all copies).

    ``sources`` is an array of the sources a document belongs to; source_size
    and target are sums over them. A document without words is not taken. The
    selection depends on the seed, the id and the size alone, so reruns agree,
    and repeated rows are taken alike. A pattern's words miss what the flow
    asks for by less than any document that is left out, with its repeated rows.
    """
    spark = docs.sparkSession
    sized = docs.select(docs[id_column].alias("id"), F.array_sort(F.array_distinct(sources)).alias("members"), word_count(text).alias("size"))
    place = F.xxhash64(F.lit(seed), "id", "size")
    sized = stored(sized.withColumns({"a": F.pmod(place, F.lit(BUCKETS)), "b": F.pmod(F.shiftright(place, 10), F.lit(BUCKETS)), "c": place}))

    rows = sized.groupBy("members").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: [(s is None, s or "") for s in r["members"]])
    patterns = [(frozenset(r["members"]), r["size"]) for r in rows]
    sizes: dict[str | None, int] = {}
    for members, size in patterns:
        for s in members:
            sizes[s] = sizes.get(s, 0) + size
    targets = share_out(sizes, weights, max_repeats)
    amounts = route(patterns, {s: round(t) for s, t in targets.items()}, max_repeats)
    plan = spark.createDataFrame(
        [(list(r["members"]), i, n // max(size, 1), n % max(size, 1), sum(sizes[s] for s in m), float(sum(targets[s] for s in m)))
         for i, (r, (m, size), n) in enumerate(zip(rows, patterns, amounts))],
        "pattern array<string>, p int, whole long, part long, source_size long, target double",
    )
    placed = sized.join(F.broadcast(plan), sized["members"].eqNullSafe(plan["pattern"])).drop("pattern")
    taken = _stretches(placed.where("part > 0 and size > 0").select("p", "part", "a", "b", "c", "id", "size"))
    at = F.struct("a", "b", "c", "id")
    inside = F.exists("stretches", lambda s: (s["after"].isNull() | (at > s["after"])) & (s["until"].isNull() | (at < s["until"])) & (F.col("size") <= s["most"]))
    chosen = F.coalesce(inside, F.lit(False))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + chosen.cast("long"))
    return (
        placed.join(F.broadcast(taken), "p", "left").withColumn("copies", copies)
        .select(F.col("id").alias(id_column), F.col("members").alias("sources"), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def _stretches(docs: DataFrame) -> DataFrame:
    """Per pattern, which documents are taken when each one in seeded order is
    taken if it still fits into ``part``.

    A stretch of the order ends before the first document that does not fit,
    and the next one begins after it, with what is left to fill. In a stretch,
    all documents of at most ``most`` words are taken. As the order is random,
    the number of stretches grows with the logarithm of the pattern's size.
    """
    at = F.struct("a", "b", "c", "id")
    found = []
    open_ = stored(docs.groupBy("p").agg(F.first("part").alias("most"), F.min(F.when(F.lit(False), at)).alias("after")))
    while not found or not open_.isEmpty():
        later = docs.drop("part").join(F.broadcast(open_), "p").where((F.col("after").isNull() | (at > F.col("after"))) & (F.col("size") <= F.col("most")))
        ends = stored(_first_over(later.withColumnRenamed("most", "part").drop("after")))
        found.append(open_.join(F.broadcast(ends), "p", "left").select("p", F.struct("after", "until", "most").alias("stretch")))
        open_ = ends.where("gap > 0").select("p", F.col("gap").alias("most"), F.col("until").alias("after"))
    return stored(reduce(DataFrame.union, found).groupBy("p").agg(F.collect_list("stretch").alias("stretches")))


def _first_over(docs: DataFrame) -> DataFrame:
    """Per pattern, the first document in seeded order with which the sizes
    exceed ``part``, and the gap that those before it leave. A pattern that
    fits as a whole has no row.

    Sums over 1,024 buckets find the bucket in which the order has to be cut,
    sums within it the bucket inside, and only that one, a millionth of the
    pattern, is put in order document by document.
    """
    for level in ("a", "b"):
        sums = docs.groupBy("p", level).agg(F.sum("size").alias("size"), F.first("part").alias("part"))
        ends = sums.withColumn("end", F.sum("size").over(Window.partitionBy("p").orderBy(level)))
        over = ends.where("end > part").groupBy("p").agg(F.min(F.struct(F.col(level).alias("cut"), (F.col("part") - F.col("end") + F.col("size")).alias("left"))).alias("x"))
        docs = docs.join(F.broadcast(over), "p").where(F.col(level) == F.col("x.cut")).withColumn("part", F.col("x.left")).drop("x")
    ends = docs.withColumn("end", F.sum("size").over(Window.partitionBy("p").orderBy("c", "id")))
    fits = F.col("end") <= F.col("part")
    return ends.groupBy("p").agg(
        F.min(F.when(~fits, F.struct("a", "b", "c", "id"))).alias("until"), (F.first("part") - F.coalesce(F.max(F.when(fits, F.col("end"))), F.lit(0))).alias("gap"))
