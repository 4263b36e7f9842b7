"""Find the phrases of a corpus whose words stick together.

The corpus is read as a weighted de Bruijn graph: phrases of up to three words
are its nodes, and every occurrence of four words is an edge from the node of
the first three to that of the last three. Only edges are counted. A shorter
phrase occurs as often as edges leave it, plus once wherever its piece of text
ends with it, and so on down to two words.

Words that are too rare for any phrase end a piece as well, which leaves out
most edges. Edges travel in sorted, packed blocks to the task of their first
two words, or of their first three if the two are frequent words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm import words
from ledgerline.llm.stored import stored

LONGEST = 4
#: Occurrences that one task counts at a time, about.
GROUP_EDGES = 2_000_000
#: So many words that may stand in phrases are sent to all tasks. With more of
#: them, edges with rare words are counted too.
BROADCAST_WORDS = 4_000_000
#: Text that is split into words at a time; its arrays take many times as much memory.
PIECE_BYTES = 4 << 20
SCALE = 2_000_000
_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_INSIDE = ~_ENDS & ~np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_COUNTED = "gram array<long>, n long"


def _coded(texts: pa.Array, kinds: np.ndarray) -> tuple[words.Words, np.ndarray, np.ndarray]:
    """Words, their codes, which differ between languages, and their pieces."""
    found = words.words(texts, _INSIDE)
    ends = np.sort(np.concatenate([np.flatnonzero(_ENDS[found.data]), found.texts[1:-1]]))
    codes = words.mixed(found.hashes ^ np.repeat(kinds, np.diff(found.rows)))
    return found, codes, np.searchsorted(ends, found.starts, side="right")


def _vocabulary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each part of the corpus: code, lang, word and count."""
    for batch in batches:
        for at, texts in words.in_pieces(batch.column("text"), PIECE_BYTES):
            found, codes, _ = _coded(texts, batch.column("kind").to_numpy()[at : at + len(texts)].view(np.uint64))
            distinct, first, counts = np.unique(codes, return_index=True, return_counts=True)
            data = found.data.tobytes()
            names = [data[a:b].lower().decode() for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
            owners = np.searchsorted(found.rows, first, side="right") - 1 + at
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), batch.column("lang").take(pa.array(owners)), pa.array(names, pa.string()), pa.array(counts)],
                ["code", "lang", "word", "n"])


def _sums(columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of a sorted array and the sums of their counts."""
    begins = np.ones(columns.shape[1], bool)
    begins[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    starts = np.flatnonzero(begins)
    return columns[:, starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _edges(codes: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct edges and their counts. Code 0 ends a piece; edges that
    meet an end have zeros from there on."""
    edges = np.zeros((LONGEST, len(codes)), codes.dtype)
    edges[0] = codes
    for k in range(1, min(LONGEST, len(codes))):
        more = (edges[k - 1, :-k] != 0) & (pieces[k:] == pieces[:-k])
        edges[k, :-k] = np.where(more, codes[k:], 0)
    edges = edges[:, edges[1] != 0]
    edges = edges[:, np.lexsort(edges[::-1])]
    return _sums(edges, np.ones(edges.shape[1], np.int64))


class _Plan:
    """What all tasks know: the words that phrases may have, if they are few
    enough, those that are frequent, and the number of tasks."""

    def __init__(self, known: np.ndarray | None, frequent: np.ndarray, tasks: int):
        self.known, self.tasks = known, tasks
        self.kind = np.dtype(np.uint64 if known is None else np.uint32)
        self.frequent = self.short(frequent)

    def short(self, codes: np.ndarray) -> np.ndarray:
        """Codes as places among the known words, 0 for others."""
        if self.known is None or not len(self.known):
            return codes.astype(self.kind)
        places = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        return np.where(self.known[places] == codes, places + 1, 0).astype(self.kind)

    def full(self, short: np.ndarray) -> np.ndarray:
        return short if self.known is None else self.known[short.astype(np.int64) - 1]

    def spread(self, edges: np.ndarray) -> np.ndarray:
        """Edges whose first two words are both frequent."""
        return np.isin(edges[0], self.frequent) & np.isin(edges[1], self.frequent)

    def packed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in words.in_pieces(batch.column("text"), PIECE_BYTES):
                _, codes, pieces = _coded(texts, batch.column("kind").to_numpy()[at : at + len(texts)].view(np.uint64))
                edges, counts = _edges(self.short(codes), pieces)
                heads = edges[:3].astype(np.uint64)
                heads[2, ~self.spread(edges)] = 0
                tasks = (words.mixed(heads[0] + words.mixed(heads[1] + words.mixed(heads[2]))) % np.uint64(self.tasks)).astype(np.int64)
                order = np.argsort(tasks, kind="stable")
                rows = np.concatenate([edges, counts[None].astype(self.kind)])[:, order]
                own, starts = np.unique(tasks[order], return_index=True)
                blocks = [rows[:, a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], rows.shape[1]))]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(blocks, pa.binary())], ["task", "edges"])

    def counted(self, table: pa.Table, least: int) -> pa.Table:
        """Phrases of one task's edges that occur ``least`` times or more, and
        all parts of counts that other tasks add to."""
        # Blocks are read where Arrow holds them, without a copy.
        rows = np.concatenate([np.frombuffer(b.as_buffer(), self.kind).reshape(LONGEST + 1, -1) for b in table["edges"]], axis=1)
        rows = rows[:, np.lexsort(rows[:LONGEST][::-1])]
        edges, counts = rows[:LONGEST], rows[LONGEST].astype(np.int64)
        out = []
        for length in range(LONGEST, 1, -1):
            edges, counts = _sums(edges[:length], counts)
            chosen = (edges[-1] != 0) & (counts >= least)
            if length == 2:
                chosen |= self.spread(edges)
            grams = self.full(edges[:, chosen].T.reshape(-1)).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(grams) + 1, length, dtype=np.int32)), pa.array(grams))
            out.append(pa.table([lists, pa.array(counts[chosen])], names=["gram", "n"]))
        return pa.concat_tables(out)


def _exact(x: Column) -> Column:
    return x.cast("decimal(38,0)")


def _scored(grams: DataFrame, least: int, share: int) -> DataFrame:
    """(gram, a, l, r, score) of all candidates that no longer one stands for."""
    size = F.size("gram")
    parts = grams.select("gram", "n")
    cuts = grams.where(size > 1).select("gram", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("gram", 1, F.col("k")), "rest": F.slice("gram", F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(parts.select(F.col("gram").alias("first"), F.col("n").alias("l")), "first").join(parts.select(F.col("gram").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr(f"CAST({SCALE} AS DECIMAL(38,0)) * a DIV (CAST(l AS DECIMAL(38,0)) + r)")
    best = cuts.groupBy("gram").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a")).alias("cut")).select("gram", "cut.*")
    inner = grams.where(size > 2).select(F.col("n").alias("longer"), "gram", F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
    inner = inner.select("longer", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("k") + 1), lambda at: F.slice("gram", at, F.col("k")))).alias("gram"))
    covered = best.join(inner.groupBy("gram").agg(F.max("longer").alias("longer")), "gram", "left")
    stands = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * share
    return covered.where(F.col("longer").isNull() | ~stands).select("gram", "a", "l", "r", "score")


def find_collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = 30, top: int = 2000, share: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts end a piece at ``.,;:!?`` and line breaks, and words are runs without
    blanks and tabs, with A-Z as a-z. ``a`` counts a phrase of two to four
    words within pieces, and ``l`` and ``r`` count its two parts at the cut
    where it holds together worst: where 2,000,000 * a / (l + r), rounded down,
    is smallest. Phrases are left out if they occur fewer than ``least`` times
    or if a longer phrase has them at ``share`` percent of their places. ``n``
    counts all words of the language; a null language is ``und``, a null text
    is empty, and repeated rows count again. Words are told apart by 64-bit
    hashes.
    """
    lang = F.coalesce(docs[lang_column], F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("kind"), docs[text_column].alias("text"))
    every = stored(rows.mapInArrow(_vocabulary, "code long, lang string, word string, n long").groupBy("code").agg(F.sum("n").alias("n"), F.min("lang").alias("lang"), F.min("word").alias("word")))
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    known = every.where(F.col("n") >= least)
    total, usable = every.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") >= least)).first()

    def codes(chosen: DataFrame) -> np.ndarray:
        return np.sort(chosen.select("code").toArrow()["code"].to_numpy().view(np.uint64))

    # At most one frequent word for as many words of text.
    plan = _Plan(codes(known) if usable <= BROADCAST_WORDS else None, codes(every.where(F.col("n") > GROUP_EDGES)), 1 + total // GROUP_EDGES)
    edges = rows.select("kind", "text").mapInArrow(plan.packed, "task long, edges binary")
    counted = edges.groupBy("task").applyInArrow(lambda table: plan.counted(table, least), _COUNTED)
    longer = counted.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    grams = stored(longer.unionByName(known.select(F.array("code").alias("gram"), "n")))

    scored = _scored(grams, least, share).withColumn("code", F.col("gram")[0]).join(known.select("code", "lang"), "code").drop("code")
    # The best of each part of a language, then of the whole; ties stay for now.
    order = [F.desc("score"), F.desc("a")]
    for part in (["lang", F.pmod(F.xxhash64("gram"), F.lit(64))], ["lang"]):
        scored = scored.withColumn("rank", F.rank().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("rank") <= top)
    scored = stored(scored)
    spelled = scored.select("gram", F.posexplode("gram").alias("at", "code")).join(known.select("code", "word"), "code")
    phrases = spelled.groupBy("gram").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    ranked = scored.join(phrases, "gram").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
