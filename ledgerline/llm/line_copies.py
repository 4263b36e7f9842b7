"""Remove lines that repeat an earlier line with at most a few edits.

A line that is cut into one segment more than edits are allowed keeps at least
one segment whole under so many edits. So every line files its own segments
under their place and its length, and looks up the substrings that such a
segment of an equally long or slightly shorter line could have become. Lines
that meet under a key are compared by their edit distance within a band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.stored import sent_if_few, stored

def segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """(hash, key, own) of every line: the keys of its own segments, and those of
    the substrings to look up.

    If segment i is the first that is whole, at most i edits lie before it and
    the others behind it, which bounds how far it can have moved. Each row makes
    one key, since Java leaves one long function for all keys uncompiled.
    """
    places = [(i, 0, 0, True) for i in range(edits + 1)] + [
        (i, shorter, moved, False)
        for shorter in range(edits + 1) for i in range(edits + 1)
        for moved in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1)
        if shorter or moved
    ]
    names = ("i", "shorter", "moved", "own")
    listed = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, place))) for place in places))
    each = lines.select("hash", "line", F.length("line").alias("length"), F.inline(listed))
    size = F.col("length") - F.col("shorter")
    start, end = (F.floor(size * j / (edits + 1)).cast("int") for j in (F.col("i"), F.col("i") + 1))
    return each.select("hash", F.xxhash64(F.substring("line", start + F.col("moved") + 1, end - start), "i", size).alias("key"), "own")


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """The ``hash`` of every line within ``edits`` edits of an earlier one.

    ``lines`` has hash, line and place (rising with age); equal lines may
    repeat. Each line only asks whether there is such an earlier line, so a
    family of similar lines gives a row per line and not one per pair.
    """
    posted = segment_keys(lines, edits)
    met = posted.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.max("own").alias("filed"))
    keys = sent_if_few(met.where("low < high and filed").select("key"))
    meeting = stored(posted.join(keys, "key").distinct())
    texts = lines.join(sent_if_few(meeting.select("hash").distinct()), "hash").groupBy("hash").agg(F.min("place").alias("place"), F.first("line").alias("line"))
    full = stored(meeting.join(texts, "hash"))

    def later(one: DataFrame, two: DataFrame) -> DataFrame:
        a, b = one.alias("a"), two.alias("b")
        close = F.levenshtein(F.col("a.line"), F.col("b.line"), edits) >= 0
        return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("b.place") < F.col("a.place")) & close, "left_semi").select("hash")

    return later(full, full.where("own")).union(later(full.where("own"), full.where("not own"))).distinct()


def _without(lines: Column, gone: Column) -> Column:
    """The runs of lines between those at the sorted places ``gone``."""
    ends = F.arrays_zip(F.concat(F.array(F.lit(-1)), gone).alias("last"), F.concat(gone, F.array(F.size(lines))).alias("next"))
    return F.flatten(F.transform(ends, lambda e: F.slice(lines, e["last"] + 2, e["next"] - e["last"] - 1)))


def drop_repeated_lines(docs: DataFrame, text_column: str = "text", edits: int = 2, min_length: int = 20, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with its texts cut, and the columns n_lines and n_dropped,
    which replace any of these names.

    Of equal lines the first stays, by id and place in the text; a line within
    ``edits`` edits of an earlier one goes, whether or not that one stays.
    Lines of fewer than ``min_length`` code points always stay. A null text
    has no lines and stays null; rows with a repeated id are edited alike, as
    one document.
    """
    text = docs[text_column]
    lines = docs.select(docs[id_column].alias("id"), F.posexplode(F.split(text, "\n", -1)).alias("n", "line")).where(F.length("line") >= min_length)
    lines = stored(lines.select(F.struct("id", "n").alias("place"), F.xxhash64("line").alias("hash"), "line"))
    repeated = lines.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").select("hash", "first")
    marked = repeated.join(similar_lines(lines, edits).withColumn("close", F.lit(True)), "hash", "full")
    gone = lines.select("place", "hash").join(sent_if_few(marked), "hash").where("close or place > first")
    gone = sent_if_few(gone.groupBy(F.col("place.id").alias("id")).agg(F.array_sort(F.collect_set("place.n")).alias("gone")))
    whole = docs.select(docs[id_column].alias("id"), text.alias("text"), F.struct("*").alias("row"))
    parts = F.split("text", "\n", -1)
    left = F.array_join(F.get(F.transform(F.array(parts), lambda lines: _without(lines, F.col("gone"))), F.lit(0)), "\n")
    results = {
        text_column: F.when(F.col("gone").isNull(), F.col("text")).otherwise(left),
        "n_lines": F.coalesce(F.size(parts), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
    }
    columns = {c: F.col("row")[c] for c in docs.columns} | results
    return whole.join(gone, "id", "left").select(*(v.alias(k) for k, v in columns.items()))
