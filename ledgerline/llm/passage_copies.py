"""Cut out passages that repeat earlier ones word for word.

Every run of 20 words is a window. Its minimiser is the smallest hash of any 6
neighbouring words in it, so equal windows have the same one, and neighbouring
windows mostly share it. Such neighbours travel as one packed string, 48 bits a
window, to the task of their minimiser, which sorts all windows and tells from
each run of equals which ones start later than the first. Different windows of
one minimiser are taken for equal with a chance of 2**-48.

Copies within one batch of documents are settled before that, so that a passage
of a third of all documents reaches its task a few times only. Minimisers that
are frequent for another reason (a common phrase in ever new surroundings) are
counted first, and their windows spread by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.stored import stored

KEY_WORDS = 6
#: Windows that one task sorts at a time.
GROUP_WINDOWS = 2_000_000
#: A minimiser with more packed strings is spread. There is at most one such
#: minimiser for as many strings, so the list that all tasks get is short.
FREQUENT = 50_000
#: Longest run of windows in one packed string.
MOST_WINDOWS = 1000
#: Bytes of a window's hash that are sent.
PRINT_BYTES = 6
_PLACE = np.int64((1 << 40) - 1)


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - width + span], x[width - span :]) if span < width else x


def _windows(found: words.Words, length: int, key_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word in it, minimiser) of every window."""
    counts = np.maximum(np.diff(found.rows) - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = words.runs(found.hashes, key_words)
    keys = _least(keys, length - key_words + 1)[found.rows[owner] + first] if len(first) else np.empty(0, np.uint64)
    return owner, first, keys


def _later(prints: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at a smaller place."""
    order = np.lexsort((places, prints))
    ordered, at = prints[order], places[order]
    begins = np.ones(len(order), bool)
    begins[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(begins)
    out = np.empty(len(order), bool)
    out[order] = at > np.repeat(at[starts], np.diff(np.append(starts, len(order))))
    return out


def _ranks(ids: pa.Array) -> np.ndarray:
    return pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)


def _cut_runs(*changes: np.ndarray) -> np.ndarray:
    """Where a run of neighbours begins: some value isn't the last one's, or
    a number isn't the last one's successor. The last array has the numbers."""
    *same, numbers = changes
    begins = np.ones(len(numbers), bool)
    begins[1:] = numbers[1:] != numbers[:-1] + 1
    for x in same:
        begins[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(begins)


def _frequent(docs: DataFrame, length: int, key_words: int) -> tuple[np.ndarray, int]:
    """Minimisers of very many packed strings, and the number of windows."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for _, texts in words.in_pieces(batch.column(0)):
                owner, first, keys = _windows(words.words(texts, words.SPACED, fold_case=False), length, key_words)
                total += len(keys)
                seen.append(keys[_cut_runs(owner, keys, first)])
        keys, counts = np.unique(np.concatenate(seen), return_counts=True)
        more = counts > 1  # the others add one a partition at most
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *keys[more].view(np.int64).tolist()], pa.int64()), pa.array([total, *counts[more].tolist()], pa.int64())], ["key", "n"])

    counts = stored(docs.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    keys = [r[0] for r in counts.where(F.col("key").isNotNull() & (F.col("n") > FREQUENT)).select("key").collect()]
    total = counts.where(F.col("key").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return np.array(sorted(keys), np.int64).view(np.uint64), total


_PASSAGES = "key long, id {kind}, place long, n int, prints binary"


def _packed(batches: Iterable[pa.RecordBatch], length: int, key_words: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Neighbouring windows as packed strings, and without one those that
    repeat an earlier window of the same batch. A place is the first window's
    number, with 23 bits above it that tell apart texts of the same id."""
    for batch in batches:
        for at, texts in words.in_pieces(batch.column("text"), 4 << 20):
            rows = batch.slice(at, len(texts))
            found = words.words(texts, words.SPACED, fold_case=False)
            owner, first, keys = _windows(found, length, key_words)
            if not len(keys):
                continue
            prints = words.runs(found.hashes, length)[found.rows[owner] + first]
            known = _later(prints, (_ranks(rows.column("id"))[owner] << 40) + first)
            if len(frequent):
                spread = frequent[np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)] == keys
                keys[spread] = prints[spread]
            variants = rows.column("variant").to_numpy()
            for repeated in (True, False):
                chosen = known == repeated
                own, begins = owner[chosen], first[chosen]
                starts = _cut_runs(own, begins) if repeated else _cut_runs(own, keys[chosen], begins)
                if not repeated:
                    lengths = np.diff(np.append(starts, len(own)))
                    parts = -(-lengths // MOST_WINDOWS)
                    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    starts = np.repeat(starts, parts) + inner * MOST_WINDOWS
                sizes = np.diff(np.append(starts, len(own)))
                if repeated:
                    packed = pa.nulls(len(starts), pa.binary())
                else:
                    offsets = np.append(starts, len(own)).astype(np.int32) * np.int32(PRINT_BYTES)
                    sent = prints[chosen].view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES].tobytes()
                    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(sent)])
                texts_of = own[starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((prints if repeated else keys)[chosen][starts].view(np.int64)),
                        rows.column("id").take(pa.array(texts_of)),
                        pa.array((variants[texts_of] << 40) + begins[starts]),
                        pa.array(sizes.astype(np.int32)),
                        packed,
                    ],
                    ["key", "id", "place", "n", "prints"],
                )


def _repeated(table: pa.Table) -> pa.Table:
    """Runs of repeated windows (id, place, n) among one task's."""
    known = table.filter(pc.is_null(table["prints"])).select(["id", "place", "n"])
    table = table.filter(pc.is_valid(table["prints"])).combine_chunks()
    if not len(table):
        return known
    ids, place = (table[c].combine_chunks() for c in ("id", "place"))
    sizes = table["n"].to_numpy()
    run = np.repeat(np.arange(len(sizes)), sizes)
    first = place.to_numpy()[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sent = np.zeros((len(run), 8), np.uint8)
    sent[:, :PRINT_BYTES] = np.frombuffer(b"".join(table["prints"].to_pylist()), np.uint8).reshape(-1, PRINT_BYTES)
    # The minimiser tells windows apart as well.
    prints = sent.view(np.uint64)[:, 0] ^ words.mixed(table["key"].to_numpy().view(np.uint64))[run]
    later = _later(prints, (_ranks(ids)[run] << 40) + (first & _PLACE))
    run, first = run[later], first[later]
    starts = _cut_runs(run, first)
    found = pa.table([ids.take(pa.array(run[starts])), pa.array(first[starts]), pa.array(np.diff(np.append(starts, len(run))).astype(np.int32))], names=["id", "place", "n"])
    return pa.concat_tables([known, found.cast(known.schema)])


def _without(texts: pa.Array, removed: pa.Array, length: int) -> pa.StructArray:
    """(n_words, n_removed, text) of each text without the words of its
    windows ``removed`` (first, n)."""
    counts, gone, out = [], [], []
    for at, piece in words.in_pieces(texts):
        found = words.words(piece, words.SPACED, fold_case=False)
        cover = np.zeros(len(found.hashes) + 1, np.int32)
        runs = removed.slice(at, len(piece))
        owner, flat = pc.list_parent_indices(runs).to_numpy(), runs.flatten()
        if len(flat):
            begins = found.rows[owner] + flat.field("first").to_numpy()
            np.add.at(cover, begins, 1)
            np.add.at(cover, begins + flat.field("n").to_numpy() + length - 1, -1)
        kept = np.cumsum(cover)[:-1] == 0
        # Every kept word with the byte after it, which becomes a space, unless
        # the next text begins there.
        data = np.append(found.data, np.uint8(0x20))
        spaced = np.ones(len(data), bool)
        spaced[found.texts[1:-1]] = False
        ends = found.ends[kept]
        data[ends[spaced[ends]]] = 0x20
        edges = np.zeros(len(data) + 1, np.int8)
        edges[found.starts[kept]] += 1
        edges[ends + spaced[ends]] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
        sizes = np.zeros(len(data) + 1, np.int64)
        np.cumsum(inside, out=sizes[1:])
        clean = data[inside].tobytes()
        places = sizes[found.texts].tolist()
        places[-1] = len(clean)
        total = np.diff(found.rows)
        left = np.zeros(len(kept) + 1, np.int64)
        np.cumsum(kept, out=left[1:])
        counts.append(total)
        gone.append(total - np.diff(left[found.rows]))
        out += [clean[a:b].removesuffix(b" ").decode() for a, b in zip(places, places[1:])]
    if not counts:
        counts = gone = [np.empty(0, np.int64)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(gone), pa.int64()), pa.array(out, pa.string())], ["n_words", "n_removed", "text"])


def cut_repeated_passages(docs: DataFrame, length: int = 20, key_words: int = KEY_WORDS, id_column: str = "doc_id", text_column: str = "text",
                          group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """``docs`` with the texts that are left and the columns n_words and
    n_removed, which replace any of these names.

    A word is a run without ASCII white space. It is removed if it lies in a
    window of ``length`` words that also starts earlier: in a document with a
    smaller id, or further up in the same one. All windows are judged on the
    whole input. What is left is joined by one space; null texts have no words
    and become empty. A null id comes before all others. Rows that repeat an
    id count as one document: equal rows stay alike, and of different texts
    the words that come first stay.
    """
    variant = F.xxhash64(docs[text_column]).bitwiseAND((1 << 23) - 1)
    rows = docs.select(docs[id_column].alias("id"), variant.alias("variant"), docs[text_column].alias("text"))
    frequent, total = _frequent(rows, length, key_words)
    kind = docs.schema[id_column].dataType.simpleString()
    packed = rows.mapInArrow(lambda batches: _packed(batches, length, key_words, frequent), _PASSAGES.format(kind=kind))
    groups = packed.withColumn("task", F.pmod("key", F.lit(1 + total // group_windows))).groupBy("task")
    found = groups.applyInArrow(lambda table: _repeated(table.drop(["task"])), f"id {kind}, place long, n int")
    first = F.struct(F.col("place").bitwiseAND(int(_PLACE)).alias("first"), "n")
    passages = found.groupBy("id", F.shiftright("place", 40).alias("variant")).agg(F.collect_list(first).alias("removed"))

    @F.arrow_udf("struct<n_words:long,n_removed:long,text:string>")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return _without(texts, removed, length)

    kept = [c for c in docs.columns if c not in (text_column, "n_words", "n_removed")]
    own = docs.select(F.struct(*(docs[c] for c in docs.columns if c in kept)).alias("row"), docs[id_column].alias("id"), variant.alias("variant"), docs[text_column].alias("text"))
    told = own.join(passages.withColumnsRenamed({"id": "of", "variant": "of_variant"}), F.col("id").eqNullSafe(F.col("of")) & (F.col("variant") == F.col("of_variant")), "left")
    done = told.select("row", cut("text", F.coalesce("removed", F.array().cast("array<struct<first:long,n:int>>"))).alias("cut"))
    return done.select(*(F.col("cut.text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c in kept or c == text_column), "cut.n_words", "cut.n_removed")
