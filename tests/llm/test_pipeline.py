"""The corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_drop_the_rest(spark, workdir):
    rng = random.Random(6)
    sentence = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n)) + "."
    passage = sentence(20)
    clean = {i: "\n".join(sentence(30) for _ in range(3)) for i in range(60)}
    shouted = {100 + i: sentence(60).upper().replace(" ", "!! ") for i in range(40)}
    near = {200: clean[0].replace(clean[0].split()[4], "other"), 201: clean[1] + "\n" + passage}
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t)) for i, t in (clean | shouted | near).items()]
    rows += [(300, None, None, None, None), (301, "", "en", "a", 0), (302, " \n ", "en", "a", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*clean, *shouted]] + [(300, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        own = {r["doc_id"]: r["text"] for r in stage(spark, docs, workdir).collect()}
        kept[name] = own
        assert stage(spark, docs.limit(0), workdir).count() == 0
    assert not set(shouted) & set(kept["quality"]) and len(set(clean) - set(kept["quality"])) <= 3
    assert all(kept["lines"][i] == clean[i] for i in clean) and kept["lines"][201] == passage
    assert 200 not in kept["near duplicates"] and set(clean) <= set(kept["near duplicates"])
    assert passage[:-1] not in kept["decontamination"][201] and all(kept["decontamination"][i] == clean[i] for i in clean)
    twice = docs.where("doc_id = 0 OR doc_id = 200")
    both = docs.unionByName(twice).unionByName(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    ids = [r[0] for r in dict(corpus_pipeline.STAGES)["near duplicates"](spark, both, workdir).select("doc_id").collect()]
    assert ids.count(0) == 1 and None not in ids and len(ids) == len(set(ids))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, workdir).columns == columns
    mixed = corpus_pipeline.run(spark, workdir)
    assert mixed.columns == [*columns, "copy"] and mixed.where(F.col("doc_id").between(100, 199)).count() == 0
    assert 0 < mixed.count() <= 3 * len(clean)
