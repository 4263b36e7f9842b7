"""One entry per job over a folder of tables: ``fn(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import chat_roles, collocations, credentials, html_text, line_copies, mixing, passage_copies, phrase_index, quality, shingle_join, url_rules, vector_links
from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

SITE_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
)

#: Documents pass from this quality score on.
PASSING_SCORE = 0.7


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with its host, path and verdict."""
    rules = [url_rules.site_rule(*r) for r in SITE_RULES] + [url_rules.pattern_rule(p) for p in url_rules.SPAM_PATTERNS]
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixing.mix(docs, F.array(docs["source"]), docs["text"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of the plain kinds, and
    of all spans with those that only owner-specific values bring in."""
    docs = read_table(spark, tables_dir, "documents")
    found = credentials.find_credentials(docs, docs["doc_id"], docs["source"], docs["text"])
    plain = [k.name for k in credentials.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(plain))
    return found.select(
        "doc_id",
        *((F.size("spans") - F.size(F.array_remove(F.col("spans.kind"), k))).cast("long").alias(f"n_{k}") for k in plain),
        F.sha2(credentials.span_text(base), 256).alias("base_sha256"),
        credentials.span_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document and whether it passes at 0.7."""
    docs = read_table(spark, tables_dir, "documents")
    rows = stored(docs.select("doc_id", quality.features("text").alias("features")))
    scored = rows.withColumn("score", quality.score(rows["features"], quality_model(rows, read_table(spark, tables_dir, "labels"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= PASSING_SCORE).cast("int").alias("predicted"))


def quality_model(rows: DataFrame, labels: DataFrame) -> quality.Discriminant | None:
    """Learn from (doc_id, features) and the labels that are not held out."""
    known = labels.where(~held_out(labels["doc_id"])).select("doc_id", labels["quality"].alias("label"))
    return quality.fit(rows.join(known, "doc_id"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates it belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    return shingle_join.similar_documents(docs, docs["text"])


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = phrase_index.find_phrases(docs, items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = read_table(spark, tables_dir, "documents")
    return line_copies.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its near-duplicates counted and its component."""
    found = vector_links.link_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of all conversations with its repaired role, rendered."""
    return chat_roles.format_chats(read_table(spark, tables_dir, "conversations"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more
    that repeat earlier ones."""
    cut = passage_copies.cut_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stick together most."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))
