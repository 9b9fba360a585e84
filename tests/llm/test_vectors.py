"""Whitening and vector search against plain versions on small made-up vectors, odd ones included."""

import numpy as np
import pytest

from starloom.llm.queries import whole_numbers
from starloom.llm.vector_search import nearest_vectors
from starloom.llm.whitening import whiten_vectors


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, x array<long>, n string, score string, component string")


def random_rows(n, size, seed):
    rng = np.random.default_rng(seed)
    return [(i, (rng.normal(size=size) * 90).astype(int).tolist(), "n", "s", "c") for i in range(n)]


def test_whole_numbers(spark):
    inf = float("inf")
    rows = [([0.5, -0.001],), (None,), ([None, 1.0],), ([inf, 1.0],), ([float("nan")],), ([1e300],), ([],)]
    got = spark.createDataFrame(rows, "e array<double>").select(whole_numbers("e", 256, 7).alias("x")).collect()
    assert [r["x"] for r in got] == [[135, 6], None, None, None, None, [2**52 + 7], []]


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening(spark, weigh_copies):
    rows = random_rows(200, 12, 1)
    rows += [(1000 + i, rows[3][1], "n", "s", "c") for i in range(90)] + [(5, rows[5][1], "n", "s", "c")]  # copies, a repeated row
    odd = [(-1, None, "", "", ""), (-2, [1, None], "", "", ""), (-3, [], "", "", ""), (None, rows[0][1], "", "", "")]
    got = whiten_vectors(vectors(spark, rows + odd), 8, weigh_copies).collect()
    assert len(got) == 8 * (len(rows) + 1)
    known = [r[1] for r in rows + odd[3:]]
    fit = np.array(known if weigh_copies else sorted(set(map(tuple, known))))
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = {(r["vec_id"], r["component"]): r for r in got}
    sums = fit.sum(0)
    for vec_id, x, *_ in rows:
        for k in range(8):
            r = found[vec_id, k + 1]
            assert r["n"] == len(fit) and r["deviation"] == sum((len(fit) * a - int(s)) ** 2 for a, s in zip(x, sums))
            assert abs(r["whitened"]) == pytest.approx(abs((np.array(x) - fit.mean(0)) @ axes[:, -1 - k]) / values[-1 - k] ** 0.5, abs=1e-9)
            assert r["explained"] == pytest.approx(values[-1 - k] / values.sum()) and r["identity_error"] < 1e-9


def test_whitening_without_variance_and_with_huge_numbers(spark):
    assert whiten_vectors(vectors(spark, [])).collect() == []
    got = whiten_vectors(vectors(spark, [(1, [4, 5], "", "", ""), (2, [2**52, -(2**52), 0], "", "", ""), (3, [0, 0, 0], "", "", "")])).collect()
    assert [(r["whitened"], r["deviation"]) for r in got if r["vec_id"] == 1] == [(None, 0)] * 2
    assert {r["deviation"] for r in got if r["vec_id"] == 2} == {2**105}


def plain_search(rows, asked, k):
    known = {(i, tuple(x)) for i, x, *_ in rows if i is not None and x and None not in x}
    found = []
    for i, q in known:
        if asked(i):
            scores = sorted((-sum(a * b for a, b in zip(q, x)), j) for j, x in known if j != i and len(x) == len(q))[:k]
            found += [(i, rank, j, max(min(-s, 2**63 - 1), 1 - 2**63)) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(found)


def test_search(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.vector_search._HELD", 100)
    rows = random_rows(600, 8, 2) + [(700 + i, [9, 9, 9, 9, 0, 0, 0, 0], "", "", "") for i in range(150)]  # many copies and ties
    rows += [(900, None, "", "", ""), (910, [None], "", "", ""), (920, [], "", "", ""), (None, [1] * 8, "", "", ""), (30, rows[30][1], "", "", ""),
             (930, [0] * 8, "", "", ""), (940, [3, 4], "", "", ""), (950, [2**52, 1, 2], "", "", ""), (951, [2**52, 0, 1], "", "", "")]
    found = nearest_vectors(vectors(spark, rows), spark_mod(10), 5).collect()
    assert sorted(map(tuple, found)) == plain_search(rows, lambda i: i % 10 == 0, 5)
    assert nearest_vectors(vectors(spark, []), spark_mod(10)).collect() == []


def spark_mod(n):
    from pyspark.sql import functions as F

    return F.col("vec_id") % n == 0
