"""Find benchmark phrases in training documents with an FM-index.

Every task indexes its share of the corpus piece by piece: the words that
occur in phrases become numbers, their suffixes are sorted, and the words
before the sorted suffixes go into a wavelet tree. All phrases are searched
there at once, from their last word to their first. Matches are located by
stepping back through the text to the next sampled suffix, and the words they
cover merge into spans to remove.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.stored import shared_folder, stored

#: Distinct phrases that one pass over the corpus searches for. More of them
#: take further passes in the same stage.
PASS_PHRASES = 500_000
_WRITTEN = 1 << 16
SAMPLED = 8
GAP = 0


@dataclass
class Phrases:
    """Distinct phrases as numbers of ``vocabulary`` words, right-aligned with
    -1 before them; phrase i is part of items ``owners[first[i]:first[i + 1]]``."""

    vocabulary: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    first: np.ndarray
    names: list[str]


def _windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(phrase, item) for all runs of ``window`` words of each item, as word
    hashes; an item with fewer words is one phrase, an item without any has none."""
    for batch in batches:
        for at, texts in words.in_pieces(batch.column("text")):
            found = words.words(texts, words.PLAIN)
            sizes = np.diff(found.rows)
            counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
            owners = np.repeat(np.arange(len(texts)), counts)
            starts = found.rows[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
            for cut in range(0, len(owners), _WRITTEN):
                some = owners[cut : cut + _WRITTEN]
                lengths = np.minimum(sizes[some], window)
                ends = np.cumsum(lengths)
                places = np.repeat(starts[cut : cut + _WRITTEN] - ends + lengths, lengths) + np.arange(ends[-1])
                phrases = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found.hashes[places].view(np.int64)))
                yield pa.RecordBatch.from_pydict({"phrase": phrases, "item": batch.column("item").take(pa.array(some + at))})


def _phrase_blocks(items: DataFrame, window: int, block_phrases: int) -> list[str | None]:
    """Folders that each hold about ``block_phrases`` of the distinct phrases in
    ``items`` (item, text) with the items they are from; None stands for no phrases."""
    found = items.mapInArrow(lambda batches: _windows(batches, window), "phrase array<long>, item string")
    phrases = stored(found.groupBy("phrase").agg(F.collect_set("item").alias("items")))
    blocks = -(-phrases.count() // block_phrases)
    if not blocks:
        return [None]
    folder = f"{shared_folder(items.sparkSession)}/{uuid.uuid4().hex}.parquet"
    dealt = phrases.withColumn("block", F.pmod(F.xxhash64("phrase"), F.lit(blocks)))
    dealt.repartition(blocks, "block").write.partitionBy("block").parquet(folder)
    return [f"{folder}/block={r[0]}" for r in dealt.select("block").distinct().orderBy("block").collect()]


@functools.lru_cache(maxsize=1)
def _read_phrases(folder: str | None, window: int) -> Phrases:
    """One block of phrases, kept by the worker for its next tasks."""
    table = pa.table({"phrase": pa.array([], pa.list_(pa.int64())), "items": pa.array([], pa.list_(pa.string()))})
    if folder is not None:
        files, path = pa.fs.FileSystem.from_uri(folder)
        table = pa.dataset.dataset(path, filesystem=files, format="parquet").to_table(["phrase", "items"])
    phrases, items = (pa.concat_arrays(table[c].chunks) if table[c].num_chunks else pa.array([], table[c].type) for c in ("phrase", "items"))
    lengths = np.diff(phrases.offsets.to_numpy()).astype(np.int64)
    vocabulary, numbers = np.unique(phrases.flatten().to_numpy().view(np.uint64), return_inverse=True)
    padded = np.full((len(phrases), window), -1, np.int64)
    padded[np.arange(window) >= window - lengths[:, None]] = numbers + 1
    names = items.flatten().dictionary_encode()
    first = np.append(0, np.cumsum(np.diff(items.offsets.to_numpy())))
    return Phrases(vocabulary, padded, lengths, names.indices.to_numpy(), first, names.dictionary.to_pylist())


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order. Every gap counts as a symbol of its own,
    so no comparison runs beyond one. Suffixes that are told apart by their
    first words leave the sort; for the others, twice as many words count in
    each round."""
    n = len(text)
    symbols = text.copy()
    gaps = text == GAP
    symbols[~gaps] += int(gaps.sum())
    symbols[gaps] = np.arange(gaps.sum())
    order = np.argsort(symbols, kind="stable")
    ranks = np.zeros(2 * n + 1, np.int64)
    keys, at, place = symbols[order], order, np.arange(n)
    step = 0
    while len(at):
        begins = np.ones(len(keys), bool)
        begins[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(keys)))
        ranks[at] = np.repeat(place[starts], sizes) + 1
        open_ = np.repeat(sizes > 1, sizes)
        at, place = at[open_], place[open_]
        step = max(1, 2 * step)
        keys = ranks[at] * (n + 1) + ranks[at + step]
        moved = np.argsort(keys, kind="stable")
        keys, at = keys[moved], at[moved]
        order[place] = at
    return order


class Index:
    """An FM-index: wavelet tree over the words before the sorted suffixes,
    and the positions of every eighth suffix and of those after a gap."""

    def __init__(self, text: np.ndarray, symbols: int):
        suffixes = sorted_suffixes(text)
        self.before = text[suffixes - 1]
        self.first = np.searchsorted(text[suffixes], np.arange(symbols + 1))
        self.levels = []
        rest = self.before
        for bit in reversed(range(max(symbols.bit_length(), 1))):
            ones = (rest >> bit) & 1 == 1
            counts = np.zeros(len(rest) + 1, np.int64)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, len(rest) - int(counts[-1])))
            rest = np.concatenate([rest[~ones], rest[ones]])
        sampled = (suffixes % SAMPLED == 0) | (self.before == GAP)
        self.sampled = sampled
        self.samples = np.cumsum(sampled) - 1
        self.positions = suffixes[sampled]

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        low = np.zeros_like(places)
        for bit, counts, zeros in self.levels:
            ones = (symbols >> bit) & 1 == 1
            places = np.where(ones, zeros + counts[places], places - counts[places])
            low = np.where(ones, zeros + counts[low], low - counts[low])
        return places - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first, end) in the suffix order for all that occur."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[which, column]
            more = symbols > 0
            now = symbols[more]
            low[more] = self.first[now] + self.rank(now, low[more])
            high[more] = self.first[now] + self.rank(now, high[more])
            found = low < high
            which, low, high = which[found], low[found], high[found]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, given by their places in the order."""
        out, steps = np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            out[left[done]] = self.positions[self.samples[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            before = self.before[rows]
            rows = self.first[before] + self.rank(before, rows)
            steps += 1
        return out


def matches(found: words.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every occurrence in one piece of the corpus."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(phrases.vocabulary) or not len(found.hashes):
        return none
    numbers = np.minimum(np.searchsorted(phrases.vocabulary, found.hashes), len(phrases.vocabulary) - 1)
    numbers = np.where(phrases.vocabulary[numbers] == found.hashes, numbers + 1, GAP)
    # A gap stands for any run of words that no phrase has, and ends each text.
    ends = np.unique(found.rows[1:])
    text = np.insert(numbers, ends, GAP)
    origin = np.insert(np.arange(len(numbers)), ends, -1)
    kept = np.ones(len(text), bool)
    kept[1:] = (text[1:] != GAP) | (text[:-1] != GAP)
    text, origin = text[kept], origin[kept]
    index = Index(text, len(phrases.vocabulary) + 1)
    which, low, high = index.search(phrases.numbers)
    counts = high - low
    rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return np.repeat(which, counts), origin[index.locate(rows)]


def _pass(batches: Iterable[pa.RecordBatch], folder: str | None, window: int, last: bool, keep_text: bool) -> Iterator[pa.RecordBatch]:
    phrases = _read_phrases(folder, window)
    for batch in batches:
        for at, texts in words.in_pieces(batch.column("text")):
            rows = batch.slice(at, len(texts))
            found = words.words(texts, words.PLAIN)
            which, begins = matches(found, phrases)
            cover = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(cover, begins, 1)
            np.add.at(cover, begins + phrases.lengths[which], -1)
            hit = np.cumsum(cover)[:-1] > 0
            owner = np.searchsorted(found.rows, begins, side="right") - 1
            names: dict[int, set[str]] = {}
            for row, phrase in set(zip(owner.tolist(), which.tolist())):
                names.setdefault(row, set()).update(phrases.names[i] for i in phrases.owners[phrases.first[phrase] : phrases.first[phrase + 1]])
            hits, items, spans, clean, n_hit = [], [], [], [], []
            earlier = zip(rows.column("hits").to_pylist(), rows.column("items").to_pylist())
            for row, (old, old_items) in enumerate(earlier):
                a, b = found.rows[row], found.rows[row + 1]
                own = hit[a:b]
                if old:
                    own |= np.unpackbits(np.frombuffer(old, np.uint8), count=b - a).astype(bool)
                any_ = bool(own.any())
                n_hit.append(int(own.sum()))
                hits.append(np.packbits(own).tobytes() if any_ and not last else None)
                items.append(sorted(names.get(row, set()).union(old_items or ())))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))) if any_ else []
                data = found.data[found.texts[row] : found.texts[row + 1]].tobytes() if any_ else b""
                cuts = [(int(found.starts[a + x] - found.texts[row]), int(found.ends[a + y - 1] - found.texts[row])) for x, y in zip(edges[::2], edges[1::2])]
                spans.append(_in_characters(data, cuts))
                if keep_text and last:
                    clean.append(_without(data, cuts) if any_ else texts[row].as_py())
            columns = {"row": rows.column("row"), "n_words": pa.array(np.diff(found.rows)), "n_hit": pa.array(n_hit, pa.int64()), "hits": pa.array(hits, pa.binary()), "items": pa.array(items, pa.list_(pa.string()))}
            columns["spans"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            columns["text"] = rows.column("text") if not last else pa.array(clean if keep_text else [None] * len(rows), pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def _in_characters(data: bytes, cuts: list[tuple[int, int]]) -> list[dict[str, int]]:
    out, at, count = [], 0, 0
    for a, b in cuts:
        start = count + len(data[at:a].decode())
        at, count = b, start + len(data[a:b].decode())
        out.append({"start": start, "end": count})
    return out


def _without(data: bytes, cuts: list[tuple[int, int]]) -> str:
    at, parts = 0, []
    for a, b in cuts:
        parts.append(data[at:a])
        at = b
    return b"".join([*parts, data[at:]]).decode()


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 10, keep_text: bool = False, text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", pass_phrases: int = PASS_PHRASES) -> DataFrame:
    """``docs`` with the columns n_words, n_hit, items and spans, which replace
    any of these names, and with ``text_column`` cut or without it.

    A word is a run of ASCII letters and digits and characters beyond ASCII,
    with A-Z as a-z. A word that lies in any occurrence of a phrase is hit;
    runs of hit words are the ``spans``, in code points. ``items`` has the ids
    of the items found, as sorted strings; items without an id are found but
    not listed. If ``keep_text`` is set, the texts
    come without the spans. Null texts have no words and stay null; repeated
    rows stay repeated.
    """
    blocks = _phrase_blocks(items.select(items[item_column].cast("string").alias("item"), items[item_text_column].alias("text")), window, pass_phrases)
    results = ["n_words", "n_hit", "items", "spans"]
    kept = [c for c in docs.columns if c not in (text_column, *results)]
    out = docs.select(F.struct(F.lit(0), *(docs[c] for c in kept)).alias("row"), F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"), docs[text_column].alias("text"))
    schema = f"row {out.schema['row'].dataType.simpleString()}, n_words long, n_hit long, hits binary, items array<string>, spans array<struct<start:long,end:long>>, text string"
    for folder in blocks:
        last = folder == blocks[-1]
        out = out.select("row", "hits", "items", "text").mapInArrow(lambda batches, folder=folder, last=last: _pass(batches, folder, window, last, keep_text), schema)
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c in kept or keep_text and c == text_column]
    return out.select(*columns, *results)
