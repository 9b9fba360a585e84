"""Collocations against a plain count on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import collocations


def plain_collocations(docs, least, longest):
    found = []
    for lang in {lang or "und" for _, lang in docs}:
        counts = Counter()
        for text, own in docs:
            if (own or "und") == lang:
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    counts.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if c >= least and len(p) > 1}
        for p, a in frequent.items():
            inside = any(c >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, c in frequent.items())
            if not inside:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((lang, " ".join(p), a, counts[p[:k]], counts[p[k:]], n, score))
    return sorted(found)


@pytest.mark.parametrize("shard_words,sent", [(300, 3), (300, 400_000), (1_000_000, 400_000)])
def test_collocations(spark, monkeypatch, shard_words, sent):
    monkeypatch.setattr(collocations, "_SHARD_WORDS", shard_words)
    monkeypatch.setattr(collocations, "_SENT", sent)  # at 3, words and pairs are joined to their shards
    monkeypatch.setattr(collocations, "_SPLIT_BYTES", 200)
    rng = random.Random(4)
    words = ["The", "the", "a b", "ß", "日本", "q\x1fr", "New", "York", "city", "x"]
    docs = [(None, "en"), ("", "en"), (" \t ", None), ("!?", "de"), ("New York " * 400, "en"), ("lonely", "fr"), ("a a a a a a a a", "fr")]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\x0b"]) for _ in range(rng.randrange(60)))
        docs.append((text + "we like the same phrase here", rng.choice(["en", "de", None])))
    table = spark.createDataFrame([(t, lang, "x", 1, "y") for t, lang in docs], "text string, lang string, words string, n int, shard string")
    got = collocations.mine_collocations(table, least=5, longest=5)
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs, 5, 5)
    top = collocations.best_per_language(got, 3).collect()
    for lang in ("en", "de", "und"):
        rows = sorted((r for r in plain_collocations(docs, 5, 5) if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:3]
        assert [tuple(r)[:7] for r in sorted((r for r in top if r["lang"] == lang), key=lambda r: r["rank"])] == rows


def test_no_texts(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_a_file_holds_few_shards(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_SHARD_WORDS", 20)
    monkeypatch.setattr("starloom.llm.batches.BATCH_BYTES", 1_000)
    texts = spark.range(0, 600, 1, 1).selectExpr("concat('some words of text ', id) text", "'en' lang")
    files = collocations.write_shards(texts).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(r["count"] for r in files) <= 8
