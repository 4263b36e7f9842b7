"""Join documents whose word-shingle sets are alike, with signature trees.

A signature tree keeps a bitmap of its shingles and the range of their numbers
for every document, and for every node above the bitmaps' union and the joint
range. Two nodes can only hold a matching pair if their bitmaps have enough in
common for the smallest documents below them, so descending two trees together
leaves few pairs to compare shingle by shingle.

Trees of unrelated documents would prune little, so documents first meet in
groups: those that share a band of min-hashes, directly or through others. A
pair at the threshold of 0.8 misses all 48 bands with a chance of 5e-9. A group
that is too large for one task is cut into blocks, and blocks are joined by way
of the documents that their largest common component has not taken in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.components import components
from ledgerline.llm.stored import stored

BANDS, ROWS = 48, 5
_random = np.random.default_rng(7)
_MULTIPLIERS = _random.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_WEIGHTS = words.mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
FANOUT = 8
#: Of one task's documents, with a flat share for each beside its shingles.
BLOCK_BYTES, ROW_BYTES = 16 << 20, 2000
#: Groups this small are sent to all tasks instead of shuffling every document.
BROADCAST_ROWS = 2_000_000


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of min-hashes."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    half = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(half), 4096):
        np.minimum(low, ((half[at : at + 4096] ^ _MASKS) * _MULTIPLIERS).min(axis=1), out=low)
    keys = (low.reshape(BANDS, ROWS).astype(np.uint64) * _WEIGHTS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    return words.mixed(keys).view(np.int64)


def sketch(docs: DataFrame, text: Column, id_column: str, length: int) -> DataFrame:
    """Per row: id, size, digest of the set, band keys, and the set itself."""

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in words.in_pieces(batch.column(1)):
                sets = list(words.shingles(words.words(texts, words.SPACED), length))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([int(words.mixed(s).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                        pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    ["id", "size", "digest", "keys", "shingles"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column].alias("id"), text.alias("text")).mapInArrow(sketched, f"id {kind}, size long, digest long, keys array<long>, shingles binary")


class Tree:
    """Documents ``first`` to ``last`` of a list in an order that puts similar
    ones side by side. Level 0 has the documents, each further one a node for
    every eight below."""

    def __init__(self, sets: list[np.ndarray], first: int, width: int):
        self.first, self.count = first, len(sets)
        bits = np.zeros((len(sets), width), np.uint8)
        for row, s in zip(bits, sets):
            row[(s % np.uint64(width)).astype(np.int64)] = 1
        sizes = np.array([len(s) for s in sets])
        level = (np.packbits(bits, axis=1).view(np.uint64), sizes, sizes - bits.sum(axis=1))
        self.levels = [level]
        while len(level[0]) > 1:
            cuts = np.arange(0, len(level[0]), FANOUT)
            level = (np.bitwise_or.reduceat(level[0], cuts), np.minimum.reduceat(level[1], cuts), np.maximum.reduceat(level[2], cuts))
            self.levels.append(level)

    def below(self, level: int, node: int) -> tuple[int, int]:
        """The documents under a node."""
        wide = FANOUT**level
        return self.first + node * wide, self.first + min((node + 1) * wide, self.count)


def join_trees(one: Tree, two: Tree, sets: list[np.ndarray], labels: np.ndarray, percent: int) -> None:
    """Give linked documents the same label, the smaller one. A pair of nodes
    is skipped once all documents below it have the same label."""
    stack = [(len(one.levels) - 1, 0, len(two.levels) - 1, 0)]
    while stack:
        a, i, b, j = stack.pop()
        (a1, a2), (b1, b2) = one.below(a, i), two.below(b, j)
        label = labels[a1]
        if (labels[a1:a2] == label).all() and (labels[b1:b2] == label).all():
            continue
        if a == b == 0:
            x, y = sets[a1], sets[b1]
            common = len(x) + len(y) - len(np.union1d(x, y))
            if common * (100 + percent) >= percent * (len(x) + len(y)):
                low, high = sorted((labels[a1], labels[b1]))
                labels[labels == high] = low
            continue
        down_a, down_b = a >= b, b >= a
        left = np.arange(i * FANOUT, min((i + 1) * FANOUT, len(one.levels[a - 1][0]))) if down_a else np.array([i])
        right = np.arange(j * FANOUT, min((j + 1) * FANOUT, len(two.levels[b - 1][0]))) if down_b else np.array([j])
        a, b = a - down_a, b - down_b
        (bits1, least1, more1), (bits2, least2, more2) = ([x[at] for x in tree.levels[k]] for tree, k, at in ((one, a, left), (two, b, right)))
        # Shingles in common: at most one for each common bit, and those that share a bit with others.
        most = np.bitwise_count(bits1[:, None] & bits2[None]).sum(axis=2, dtype=np.int64) + np.minimum(more1[:, None], more2[None])
        hopeful = most * (100 + percent) >= percent * (least1[:, None] + least2[None])
        if one is two:
            hopeful &= left[:, None] <= right[None]
        # The last pushed comes first: a node with itself, then its neighbours.
        pairs = sorted(zip(*(x.tolist() for x in np.nonzero(hopeful))), key=lambda p: -abs(left[p[0]] - right[p[1]]))
        stack += [(a, int(left[p]), b, int(right[q])) for p, q in pairs]


def link_block(ids: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, percent: int, late: np.ndarray | None = None) -> np.ndarray:
    """Labels after joining all documents with each other or, given ``late``,
    those with the others only."""
    order = np.lexsort((ids, [s[0] for s in sets], np.zeros(len(sets)) if late is None else late))
    width = 64 << max(0, int(max(len(s) for s in sets)).bit_length() - 4)
    width = min(width, 1 << 15)
    ordered, own = [sets[i] for i in order], labels[order]
    if late is None:
        tree = Tree(ordered, 0, width)
        join_trees(tree, tree, ordered, own, percent)
    else:
        cut = len(sets) - int(late.sum())
        if 0 < cut < len(sets):
            join_trees(Tree(ordered[cut:], cut, width), Tree(ordered[:cut], 0, width), ordered, own, percent)
    out = np.empty_like(own)
    out[order] = own
    return out


def _linked(rows: DataFrame, percent: int, by: list[str]) -> DataFrame:
    """(id, component) after joining the documents of each task's groups."""

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in frame.groupby("group", sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            ids = group["id"].to_numpy()
            late = group["late"].to_numpy() if "late" in group else None
            out.append(pd.DataFrame({"id": ids, "component": link_block(ids, sets, group["component"].to_numpy().copy(), percent, late)}))
        return pd.concat(out)

    return rows.groupBy(*by).applyInPandas(linked, "id long, component long")


def join_groups(members: DataFrame, percent: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Links (a, b) that connect exactly the documents of ``members`` (group,
    id, size, shingles) which matching pairs connect."""
    weight = F.col("size") * 8 + ROW_BYTES
    groups = stored(members.groupBy("group").agg(F.sum(weight).alias("bytes")))
    total = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("all"), F.coalesce(F.max("bytes"), F.lit(0)).alias("most")).first()
    small = groups.where(F.col("bytes") <= block_bytes).select("group")
    tasks = 1 + 2 * total["all"] // block_bytes
    first = members.withColumn("component", F.col("id"))
    if total["most"] <= block_bytes:
        done = _linked(first.withColumn("task", F.pmod(F.xxhash64("group"), F.lit(tasks))), percent, ["task"])
        return done.select(F.col("id").alias("a"), F.col("component").alias("b"))
    done = _linked(first.join(small, "group").withColumn("task", F.pmod(F.xxhash64("group"), F.lit(tasks))), percent, ["task"])

    large = groups.where(F.col("bytes") > block_bytes).select("group", F.ceil(F.col("bytes") / block_bytes).alias("blocks"))
    cut = stored(first.join(F.broadcast(large), "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    links = stored(_linked(cut, percent, ["group", "block"]))
    # A few documents of each block's components tell most blocks' components to be one.
    rank = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(64))
    leaders = cut.drop("component").join(links, "id").where((rank < 1) | (F.col("id") == F.col("component")))
    lead_task = F.pmod(F.xxhash64("component"), F.ceil(F.col("blocks") / 64))
    links = links.union(_linked(leaders.withColumn("task", lead_task), percent, ["group", "task"]))
    merged = components(links.select(F.col("id").alias("a"), F.col("component").alias("b")))
    now = stored(cut.drop("component").join(merged, "id", "left").withColumn("component", F.coalesce("component", "id")))
    # What the largest component of a group lacks is compared with every block.
    counts = now.groupBy("group", "component").agg(F.sum(weight).alias("bytes"))
    sums = counts.groupBy("group").agg(F.max_by("component", F.struct("bytes", "component")).alias("main"), (F.sum("bytes") - F.max("bytes")).alias("rest"))
    known = now.join(F.broadcast(sums.withColumn("parts", F.ceil(F.col("rest") / block_bytes))), "group")
    blocks = known.where("parts > 0").withColumn("late", F.lit(False)).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    late = known.where("component <> main").withColumn("late", F.lit(True)).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn("home", F.col("block"))
    late = late.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block <> home").drop("home")
    rest = _linked(blocks.unionByName(late), percent, ["group", "block", "part"])
    every = done.union(links).union(merged).union(rest)
    return every.select(F.col("id").alias("a"), F.col("component").alias("b"))


def similar_documents(docs: DataFrame, text: Column, percent: int = 80, length: int = 5, id_column: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: id, n_shingles and component_id.

    Documents link when their sets of ``length``-word shingles have a Jaccard
    similarity of ``percent`` or more; the component is the smallest id that
    links reach. Words are runs without ASCII white space, A-Z in lower case.
    A document with fewer words has one shingle, one without any (or null)
    none and is linked with nothing. Ids are integers; rows with a repeated id
    keep their number and share their component.
    """
    rows = stored(sketch(docs, text, id_column, length))
    postings = rows.select("id", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("key", "least")
    groups = stored(components(postings.join(shared, "key").select(F.col("id").alias("a"), F.col("least").alias("b"))))
    few = groups.count() <= BROADCAST_ROWS
    told = F.broadcast(groups) if few else groups
    grouped = rows.select("id", "size", "digest").join(told, "id").withColumnRenamed("component", "group")
    # Equal sets are one document to the trees.
    same = stored(grouped.groupBy("group", "size", "digest").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    single = same.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    open_ = same.join(single, "group").select("group", F.col("first").alias("id"))
    members = rows.select("id", "size", "shingles").join(F.broadcast(open_) if few else open_, "id").dropDuplicates(["id"])
    found = components(join_groups(stored(members), percent, block_bytes))
    classes = same.join(found.withColumnRenamed("id", "first"), "first", "left").select("size", "digest", F.coalesce("component", "first").alias("component"))
    classes = classes.groupBy("size", "digest").agg(F.min("component").alias("component"))
    return rows.select("id", "size", "digest").join(classes, ["size", "digest"], "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))
