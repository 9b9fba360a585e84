"""Stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_documents_stay_when_none_names_its_language(spark):
    rows = [(1, "some words", None, "a"), (2, None, None, "a"), (3, "12 !?", None, "a"), (4, "日本語", None, "b")]
    kept = corpus_pipeline.identify(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[3]]


def test_one_row_stays_of_repeated_and_unnumbered_documents(spark):
    one, two, three = ("the first text of all", "quite another story is told here", "nothing like the others at any point")
    texts = [(5, one), (5, one), (7, one), (None, one), (None, two), (None, two), (9, three)]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in texts], SCHEMA)
    kept = corpus_pipeline.deduplicate(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted([(one, 5), (two, None), (three, 9)])


def test_whole_pipeline_with_clashing_columns(spark, tmp_path):
    rng = random.Random(1)
    words = {"en": "the a storm came over hills late at night and took roof".split(), "de": "der ein Sturm zog spät über die Hügel und nahm das Dach".split()}
    texts = [(i, " ".join(rng.choices(words[lang], k=30)), lang if i % 3 else None, f"src{i % 3}") for i in range(60) for lang in [rng.choice(("en", "de"))]]
    texts += [(100 + i, texts[0][1], "en", "src0") for i in range(20)] + [(200, None, "en", "src1"), (201, "", None, None)]
    extra = ["score", "lang_pred", "copies", "tokens", "domain", "epochs", "row", "number", "_row", "component_id", "fingerprint", "share", "place", "ids", "start"]
    docs = spark.createDataFrame(texts, SCHEMA).select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in extra])
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    given = {r["doc_id"]: r for r in docs.collect()}
    for r in kept.collect():
        before = given[r["doc_id"]].asDict()
        assert r.asDict() == before | {"lang": before["lang"] or r["lang"]} and r["lang"] in words
    assert sum(r["text"] == texts[0][1] for r in kept.collect()) <= 1 and 30 < kept.count() < 61

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in kept.collect()}
    per_document = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert per_document.where("n <> all").count() == 0
