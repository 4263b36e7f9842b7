"""Turn the documents table into a training mix, one stage after another.

Every stage takes (spark, docs, tables_dir) and returns what it keeps, with
the columns of ``documents``; the last one adds ``copy``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import line_copies, mixing, phrase_index, quality, shingle_join
from ledgerline.llm.queries import PASSING_SCORE, quality_model
from ledgerline.llm.stored import sent_if_few, shared_folder, stored
from ledgerline.sources.tables import read_table


def _with_text(docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    """Set changed texts and their lengths; documents of which nothing is left go."""
    cut = docs.withColumn("changed", changed).withColumn("text", text)
    cut = cut.where(~F.col("changed") | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop("changed")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose quality score does not pass. Without labels of
    both kinds, all stay."""
    labels = read_table(spark, tables_dir, "labels")
    labelled = docs.join(sent_if_few(labels.select("doc_id").distinct()), "doc_id", "left_semi")
    model = quality_model(stored(labelled.select("doc_id", quality.features("text").alias("features"))), labels)
    return docs if model is None else docs.where(quality.score(quality.features("text"), model) >= PASSING_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line of any document."""
    cut = line_copies.drop_repeated_lines(docs)
    return _with_text(cut, F.col("text"), F.col("n_dropped") > 0).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that share an id, one stays. Documents without an id go, since no
    later stage could tell them apart."""
    found = shingle_join.similar_documents(docs, docs["text"])
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.where("doc_id IS NOT NULL").join(sent_if_few(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = sent_if_few(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    cut = phrase_index.find_phrases(docs, read_table(spark, tables_dir, "benchmark"), keep_text=True)
    return _with_text(cut, F.col("text"), F.col("n_hit") > 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share.
    ``copy`` numbers the copies of a document from 1."""
    mixed = mixing.mix(docs, F.array(docs["source"]), docs["text"])
    copies = sent_if_few(mixed.where("copies > 0").select("doc_id", "copies").distinct())
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns, "copy")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", cut_benchmark_passages),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads the last one's Parquet."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = f"{shared_folder(spark)}/{uuid.uuid4().hex}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
