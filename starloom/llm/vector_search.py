"""Exact search for the vectors of highest inner product, by scanning approximations of one byte per component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches
from starloom.session import checkpointed

#: Vectors that one task holds at a time, and questions that it answers together.
_HELD, _TOGETHER = 65_536, 64


class ApproximateVectors:
    """Whole-number vectors with, for each, the grid cell it lies in and how far it may be from the cell's centre.

    A scan of the cells bounds every inner product from above.  Exact vectors are then read from the highest bound
    down, until no unread one can reach the last result.
    """

    def __init__(self, vectors: np.ndarray, ids: list[np.ndarray]):
        self.vectors, self.ids = vectors, ids
        self.widths = np.maximum(np.abs(vectors.astype(float)).max(1), 1) / 127
        self.cells = np.rint(vectors / self.widths[:, None]).astype(np.int8)
        centres = self.cells * self.widths[:, None]
        rounding = (vectors.shape[1] + 8) * 2.0**-22 * np.sqrt((centres**2).sum(1))  # of single-precision products
        self.reach = np.sqrt(((vectors - centres) ** 2).sum(1)) * (1 + 1e-9) + rounding
        self.largest = int(np.abs(vectors.astype(float)).max()) + 1

    def bounds(self, questions: np.ndarray) -> np.ndarray:
        """For each question and vector, what their inner product is at most."""
        length = np.sqrt((questions.astype(float) ** 2).sum(1, keepdims=True))
        unit = (questions / np.maximum(length, 1)).astype(np.float32)
        products = np.empty((len(questions), len(self.cells)))
        for at in range(0, len(self.cells), 8192):
            rows = slice(at, at + 8192)
            products[:, rows] = unit @ self.cells[rows].T.astype(np.float32)
        return (products * self.widths + self.reach) * np.maximum(length, 1)

    def best(self, question: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id), highest score and then smallest id first."""
        exact = question.astype(object if len(question) * self.largest * (int(np.abs(question.astype(float)).max()) + 1) >= 1 << 62 else np.int64)
        read = 4 * k
        while True:
            everything = read >= len(bounds)
            order = np.arange(len(bounds)) if everything else np.argpartition(-bounds, read)
            near = order[:read]
            scores = (self.vectors[near] @ exact).tolist()
            found = sorted((-score, int(self.ids[i][0]), i) for score, i in zip(scores, near.tolist()))[:k]
            if everything or -found[-1][0] > bounds[order[read]]:
                return [(-score, i) for score, i in sorted((score, int(i)) for score, _, row in found for i in self.ids[row])[:k]]
            read *= 4


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The k vectors of highest inner product for every row where ``asked`` holds, among all rows but its own id.

    ``vectors`` has vec_id and x (array of long, within 2^60 either way).  Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id, and a score beyond 64 bits is given as the nearest long.  A query with fewer than k others gets all of them.  Rows without
    vec_id or x, or with a null in x, take no part, nor do empty vectors.  Only vectors of one length are compared.  Equal
    rows count once; an id that names several vectors is searched for each of them.

    Equal vectors are searched once and stand for their k + 1 smallest ids, so frequent ones make no more work.  All
    others are dealt into blocks, past which the queries stream.
    """
    known = in_small_batches(vectors).where(F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0) & F.col("vec_id").isNotNull())
    known = known.select("vec_id", "x", asked.alias("asked"))
    first = F.dense_rank().over(Window.partitionBy("x").orderBy("vec_id"))
    distinct = checkpointed(known.withColumn("place", first).where(F.col("place") <= k + 1)
                            .groupBy("x").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("row", F.monotonically_increasing_id()))
    queries = known.where("asked").select(F.col("vec_id").alias("query_id"), "x").distinct()
    questions = checkpointed(queries.select("x").distinct().withColumn("question", F.monotonically_increasing_id()))
    blocks = max(1, -(-distinct.count() // _HELD))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, index = None, [], None
        for rows in batches:
            for block, part in rows.groupby(["length", "block"]):
                if block != at:
                    at, held, index = block, [], None
                is_question = part["question"].notna()
                held.append(part[~is_question])
                part = part[is_question]
                if len(part) and index is None:
                    data = pd.concat(held)
                    if data.empty:
                        continue
                    index, held = ApproximateVectors(np.stack(data["x"]), list(data["ids"])), []
                for start in range(0, len(part), _TOGETHER):
                    some = part.iloc[start : start + _TOGETHER]
                    x = np.stack(some["x"])
                    yield _answers(some["question"], [index.best(q, b, k + 1) for q, b in zip(x, index.bounds(x))])

    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (distinct.select(F.lit(None).cast("long").alias("question"), "x", "ids", block.alias("block"))
             .unionByName(questions.select("question", "x", F.lit(None).cast("array<long>").alias("ids"), every_block.alias("block")))
             .withColumn("length", F.size("x")).repartition("length", "block").sortWithinPartitions("length", "block", F.asc_nulls_first("question")))
    found = dealt.mapInPandas(search, "question long, score long, vec_id long")
    order = [F.desc("score"), F.asc("vec_id")]
    best = (found.withColumn("place", F.row_number().over(Window.partitionBy("question").orderBy(*order)))
            .where(F.col("place") <= k + 1).drop("place"))
    per_query = Window.partitionBy("query_id", "question").orderBy(*order)
    return (queries.join(questions, "x").select("query_id", "question").join(best, "question").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(per_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _answers(questions: pd.Series, found: list[list[tuple[int, int]]]) -> pd.DataFrame:
    most = (1 << 63) - 1
    rows = [(int(question), min(max(score, -most), most), i) for question, best in zip(questions, found) for score, i in best]
    return pd.DataFrame(rows, columns=["question", "score", "vec_id"], dtype="int64")
