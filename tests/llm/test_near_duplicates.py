"""SimHash groups, embedding links and components against brute force."""

import math
import random

import numpy as np
import xxhash

from starloom.llm import grid_join, simhash
from starloom.llm.components import connected_components


def components(ids, linked):
    """Smallest reachable id of each id, by repeated relaxation."""
    low = {i: i for i in ids}
    while True:
        new = {i: min([low[i], *(low[j] for j in ids if linked(i, j))]) for i in ids}
        if new == low:
            return low
        low = new


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", "  \t", "One", "one", "two words", " ".join(base), " ".join(base).upper()]
    for _ in range(60):  # made-up near copies: one word changed
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        texts.append("  ".join(copy))
    texts += [" ".join(f"v{rng.randrange(900)}" for _ in range(40)) for _ in range(40)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    monkeypatch.setattr(simhash, "_BLOCK", 24)  # so that the large group is compared block by block
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    assert {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == components(
        prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)


def test_simhash_of_nothing(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_embedding_links(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.12).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]  # equal vectors
    rows += [(300, None, 0), (301, [0.0] * 8, 0), (302, [1.0, float("nan")] * 4, 0), (303, [None] * 8, 0), (304, [], 0),
             (305, rows[0][1], None), (306, [float("inf")] * 8, 0), (307, [1.0, 2.0], 0), (308, [2.0, 4.0], 0)]
    monkeypatch.setattr(grid_join, "_INTERVAL", 40)
    monkeypatch.setattr(grid_join, "_LEAF", 8)
    got = grid_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()

    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if usable(v, label)}

    def linked(a, b):
        return (a != b and a in good and b in good and good[a][1] == good[b][1] and len(good[a][0]) == len(good[b][0])
                and good[a][0] @ good[b][0] >= 0.98)
    ids = [r[0] for r in rows]
    low = components(ids, linked)
    assert {r["vec_id"]: r["n_links"] for r in got} == {i: sum(linked(i, j) for j in ids) for i in ids}
    assert {r["vec_id"]: r["component_id"] for r in got} == low
    assert {r["vec_id"] for r in got if r["kept"]} == set(low.values())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}}
