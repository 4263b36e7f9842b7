"""Link vectors of high cosine similarity by comparing all pairs.

The vectors are dealt into blocks of bounded size, and every two blocks meet in
one task, so its memory and its share of the pairs are bounded however many
vectors crowd in one place. A task gets the cosines of many pairs at once as a
matrix product in single precision. Pairs that this cannot tell from the limit
are computed again in double precision, so no link is missed.

The work grows with the square of the number of distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.stored import stored

BLOCK_ROWS = 4096
#: Rows of a block whose cosines with another block are held at once.
TILE_ROWS = 64


def _unit(vectors: Iterable) -> np.ndarray:
    rows = np.array(list(vectors), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _found_pairs(left: np.ndarray, right: np.ndarray, same: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between two blocks of unit vectors, as row numbers."""
    rough = left.astype(np.float32), right.astype(np.float32).T
    error = (left.shape[1] + 4) * 2.0**-23  # twice what rounding can add up to
    for at in range(0, len(left), TILE_ROWS):
        start = at if same else 0
        cosines = rough[0][at : at + TILE_ROWS] @ rough[1][:, start:]
        near = np.flatnonzero(cosines >= np.float32(cosine - error))
        a, b = np.divmod(near, cosines.shape[1])
        sure = cosines.ravel()[near] > np.float32(cosine + error)
        a, b = a + at, b + start
        if same:
            a, b, sure = a[a < b], b[a < b], sure[a < b]
        unsure = np.flatnonzero(~sure)
        for cut in range(0, len(unsure), 1 << 14):
            some = unsure[cut : cut + (1 << 14)]
            sure[some] = np.einsum("ij,ij->i", left[a[some]], right[b[some]]) >= cosine
        yield a[sure], b[sure]


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the components of each pair the smaller of their labels, which are
    the places of their first members."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: id, n_links and component_id.

    Vectors of the same length link when their cosine, in double precision, is
    at least ``cosine``; no other pair does, and none is missed. Equal vectors
    always link. The component is the smallest id
    that links reach. Null, empty and zero vectors and those with a null or
    non-finite part link with nothing. Ids are integers without repeats.
    """
    vector = vectors[vector_column]
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(vectors[id_column].alias("id"), vector.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"))
    rows = stored(rows.withColumn("code", F.when(F.col("sound"), F.struct(F.xxhash64("vector"), F.hash("vector")))))
    equal = rows.where("sound").groupBy("code").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    single = stored(rows.select("id", "vector").join(equal, "id").withColumn("size", F.size("vector")))
    counts, links = [], []
    for size, n in sorted(single.groupBy("size").count().collect()):
        found = _links(single.where(F.col("size") == size), n, cosine, block_rows)
        counts.append(found.groupBy("id").agg(F.sum("links").alias("links")))
        links.append(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    found = single.select("code", "id", "copies")
    if counts:
        total, pairs = counts[0], links[0]
        for more, others in zip(counts[1:], links[1:]):
            total, pairs = total.union(more), pairs.union(others)
        found = found.join(total, "id", "left").join(components(pairs), "id", "left")
    else:
        found = found.withColumns({"links": F.lit(0), "component": F.col("id")})
    classes = found.select("code", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.select("id", "code").join(classes, "code", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _links(vectors: DataFrame, n: int, cosine: float, block_rows: int) -> DataFrame:
    """(id, links, least) for each task's linked vectors: how many others they
    link with, and the smallest id that the task's links reach."""
    blocks = -(-n // block_rows)
    rows = vectors.select("id", "vector", "copies", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = met.select("id", "vector", "copies", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), (F.col("block") > F.col("other")).alias("second"))

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        same = frame["one"].iloc[0] == frame["two"].iloc[0]
        frame = frame.sort_values(["second", "id"], ignore_index=True)
        cut = 0 if same else int((~frame["second"]).sum())
        units = _unit(frame["vector"])
        left, right = (units, units) if same else (units[:cut], units[cut:])
        ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
        by_id = np.argsort(ids)
        rank = np.empty_like(by_id)
        rank[by_id] = np.arange(len(ids))
        links, labels = np.zeros(len(frame), np.int64), np.arange(len(frame))
        for a, b in _found_pairs(left, right, same, cosine) if len(left) and len(right) else ():
            b = b + cut
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _unite(labels, rank[a], rank[b])
        hit = links > 0
        return pd.DataFrame({"id": ids[hit], "links": links[hit], "least": ids[by_id[labels[rank[hit]]]]})

    return stored(tasks.groupBy("one", "two").applyInPandas(linked, "id long, links long, least long"))
