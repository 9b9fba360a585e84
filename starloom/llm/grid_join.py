"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, spanning_links
from starloom.llm.ordering import running_totals
from starloom.session import checkpointed

#: Leading principal dimensions whose cells order the vectors, and those in which their distance is judged first.
_DIMENSIONS, _PROJECTED = 6, 12
#: Vectors from which the principal dimensions are found.  Any others would give the same links, only slower.
_AXES_SAMPLE = 2_000
#: Vectors in an interval of the sequence, and in the blocks at which recursion stops.
_INTERVAL, _LEAF = 4096, 512


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.array([np.asarray(v, dtype=float) for v in vectors])
    x /= np.abs(x).max(1, keepdims=True)  # squares can't overflow or vanish
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """By vector length, the directions of largest variance in a sample that a hash of the id picks."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").select("embedding").limit(_AXES_SAMPLE).toPandas()
    axes = {}
    for length, rows in sample.groupby(sample["embedding"].map(len)):
        x = unit_rows(rows["embedding"])
        _, _, directions = np.linalg.svd(x - x.mean(0), full_matrices=True)
        axes[int(length)] = directions[:_PROJECTED]
    return axes


def _pairs_of_intervals(placed: DataFrame) -> DataFrame:
    """Intervals (low, high) of one label whose bounds in the projection are at most 1 apart."""
    sides = [F.col("near")[d] for d in range(_PROJECTED)]
    boxes = checkpointed(placed.groupBy("label", "length", "interval").agg(
        F.array(*[F.min(c) for c in sides]).alias("least"), F.array(*[F.max(c) for c in sides]).alias("most")))

    def over(margin: int) -> DataFrame:
        """Each box once for every cell of the first two dimensions that it touches, or nearly touches."""
        found = boxes
        for d in range(2):
            found = found.withColumn(f"cell{d}", F.explode(F.sequence(F.floor(F.col("least")[d]) - margin, F.floor(F.col("most")[d]) + margin)))
        return found

    a, b = over(0).alias("a"), over(1).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("label", "length", "cell0", "cell1")]
    gaps = [F.greatest(F.lit(0.0), F.col("a.least")[d] - F.col("b.most")[d], F.col("b.least")[d] - F.col("a.most")[d]) for d in range(_PROJECTED)]
    return (a.join(b, [*same, sum(g * g for g in gaps) <= 1, F.col("a.interval") <= F.col("b.interval")])
            .select("a.label", "a.length", F.col("a.interval").alias("low"), F.col("b.interval").alias("high")).distinct())


def _join_sequences(near: np.ndarray, a: slice, b: slice, compare: Callable[[slice, slice], None]) -> None:
    """Call ``compare`` with blocks of two stretches, halving them until they are small or provably apart."""
    one, other = near[a], near[b]
    gaps = np.maximum(np.maximum(one.min(0) - other.max(0), other.min(0) - one.max(0)), 0)
    if gaps @ gaps > 1:
        return
    if a.stop - a.start <= _LEAF and b.stop - b.start <= _LEAF:
        compare(a, b)
        return
    longer, rest = (a, b) if a.stop - a.start >= b.stop - b.start else (b, a)
    middle = (longer.start + longer.stop) // 2
    first, second = slice(longer.start, middle), slice(middle, longer.stop)
    if a == b:
        _join_sequences(near, first, first, compare)
        _join_sequences(near, first, second, compare)
        _join_sequences(near, second, second, compare)
    else:
        _join_sequences(near, first, rest, compare)
        _join_sequences(near, second, rest, compare)


def _join_intervals(group: pd.DataFrame, near: np.ndarray, compare: Callable[[slice, slice], None]) -> None:
    """Join a pair of intervals, or one with itself; ``group`` holds their rows by position."""
    ends = int((group["interval"] == group["low"]).sum())
    itself = group["low"].iloc[0] == group["high"].iloc[0]
    first, second = slice(0, ends), slice(0 if itself else ends, len(group))
    if ends and second.stop > second.start:
        _join_sequences(near, first, second, compare)


def _with_partners(group: pd.DataFrame) -> pd.DataFrame:
    """Rows of a pair of intervals that have another of its rows within distance 1 in the projection."""
    group = group.sort_values("position", ignore_index=True)
    near = np.stack(group["near"])
    squares, partners = (near * near).sum(1), np.zeros(len(group), bool)
    limit = 1 + 1e-12 * squares.max()  # products are that exact

    def compare(a: slice, b: slice) -> None:
        close = squares[a, None] + squares[b] - 2 * near[a] @ near[b].T <= limit
        if a == b:
            np.fill_diagonal(close, False)
        partners[a] |= close.any(1)
        partners[b] |= close.any(0)

    _join_intervals(group, near, compare)
    return group.loc[partners, ["position", "low", "high"]]


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels and lengths are equal and their cosine
    is ``threshold`` (above 0) or more.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id that links reach, and
    ``kept`` marks the one vector that stays of each component.  Vectors that
    are null, empty or zero, or hold null, NaN or infinite components, link with nothing,
    as do vectors without a label.  Repeated rows are vectors of their own.

    Equal vectors are joined as one.  The others are sorted by their cells in a
    grid over the leading principal dimensions, as wide as two linked vectors can
    be apart.  The sequence is cut into intervals, and pairs of intervals that
    lie near each other are joined as separate groups of work: first by the
    distance in the leading dimensions, which is never above the whole one, then
    in full for the vectors that still have a partner.
    """
    number = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.coalesce(F.size(number) > 0, F.lit(False))
              & ~F.coalesce(F.exists(number, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(True))
              & F.coalesce(F.exists(number, lambda v: v != 0), F.lit(False)))
    rows = vectors.select("vec_id", "embedding", "label", usable.alias("usable"))
    distinct = checkpointed(rows.where("usable").groupBy("label", "embedding")
                            .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    axes = _principal_axes(distinct)
    width = math.sqrt(2 - 2 * threshold) * (1 + 1e-9)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["embedding"].map(len)):
                x = unit_rows(part["embedding"])
                directions = axes.get(length, np.eye(length)[:_PROJECTED])
                near = np.zeros((len(x), _PROJECTED))
                near[:, : len(directions)] = x @ directions.T / width
                cells = np.floor(near[:, :_DIMENSIONS]).astype(np.int32)
                yield part.drop(columns="embedding").assign(length=length, cells=list(cells), near=list(near), x=[r.tobytes() for r in x])

    label_type = dict(distinct.dtypes)["label"]
    gridded = distinct.mapInPandas(place, f"label {label_type}, id long, copies long, length int, cells array<int>, near array<double>, x binary")
    placed = checkpointed(running_totals(gridded.withColumn("one", F.lit(1).cast("long")),
                                         ["label", "length", "cells", "id"], {"position": "one"})
                          .withColumn("interval", F.floor(F.col("position") / _INTERVAL)).drop("one", "cells"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("position", ignore_index=True)
        x = np.frombuffer(b"".join(group["x"]), float).reshape(len(group), -1)
        copies = group["copies"].to_numpy()
        links, kept = np.zeros(len(group), np.int64), []

        def compare(a: slice, b: slice) -> None:
            i, j = np.nonzero(x[a] @ x[b].T >= threshold)
            if a == b:
                i, j = i[i < j], j[i < j]
            if len(i):
                i, j = i + a.start, j + b.start
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                kept.append(_few_links(i, j))

        _join_intervals(group, np.stack(group["near"]), compare)
        ids = group["id"].to_numpy()
        i, j = (np.concatenate(side) for side in zip(*kept)) if kept else (np.empty(0, int), np.empty(0, int))
        i, j = spanning_links(len(group), i, j)
        counted = np.flatnonzero(links)
        return pd.DataFrame({"id": np.concatenate([ids[counted], ids[i]]),
                             "other": np.concatenate([ids[counted], ids[j]]),
                             "n": np.concatenate([links[counted], np.zeros(len(i), np.int64)])})

    pairs = _pairs_of_intervals(placed)
    member = pairs.select("label", "length", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("interval"))
    keys = ["label", "length", "low", "high"]
    partners = checkpointed(placed.select("label", "length", "interval", "position", "near").join(member, ["label", "length", "interval"])
                            .groupBy(*keys).applyInPandas(_with_partners, "position long, low long, high long"))
    found = checkpointed(placed.join(partners, "position").groupBy(*keys).applyInPandas(join, "id long, other long, n long"))
    groups = connected_components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    result = (distinct.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    joined = rows.where("usable").join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _few_links(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as the given ones, fewer than there are rows."""
    nodes, at = np.unique(np.concatenate([i, j]), return_inverse=True)
    a, b = spanning_links(len(nodes), at[: len(i)], at[len(i) :])
    return nodes[a], nodes[b]
