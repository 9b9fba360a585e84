"""Whitening of embeddings: projections on the principal components, scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches
from starloom.session import checkpointed


@dataclass
class Whitener:
    """What one vector length's fit list says: size, exact sums, and the components by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray  # one unit vector per row
    variances: np.ndarray
    total_variance: float

    def __post_init__(self):
        self.nearest = np.array([round(s / self.n) for s in self.sums], np.int64)
        self.rest = [s - self.n * int(c) for s, c in zip(self.sums, self.nearest)]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean.  The difference to the nearest whole numbers is exact, so no digits cancel."""
        return (x - self.nearest) - np.array([r / self.n for r in self.rest])

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row, the exact sum over dimensions of (n*x - sum)^2."""
        off = x - self.nearest
        largest = self.n * (int(np.abs(off).max(initial=0)) + 1)
        if x.shape[1] * largest**2 >= 1 << 63:
            off = off.astype(object)
        return ((off * self.n - np.array(self.rest, off.dtype)) ** 2).sum(1).tolist()

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """One column per component; NaN where the fit list doesn't vary."""
        flat = self.variances <= 1e-12 * self.total_variance
        return self.centred(x) @ self.axes.T / np.sqrt(np.where(flat, np.nan, self.variances))


def _by_length(rows: pd.DataFrame, column: str) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    for length, part in rows.groupby(rows[column].map(len)):
        yield int(length), part, np.stack(part[column])


def exact_sums(distinct: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """By vector length: the sum of the weights, and of the weighted vectors in each dimension, exactly."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for length, part, x in _by_length(rows, "x"):
                weights = part["weight"].to_numpy()
                halves = [weights @ (x >> 32), weights @ (x & 0xFFFFFFFF)]  # neither can overflow
                yield pd.DataFrame({"length": length, "place": range(length), "n": weights.sum(), "high": halves[0], "low": halves[1]})

    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("n", "high", "low")]
    found = (distinct.select("x", "weight").mapInPandas(add, "length int, place int, n long, high long, low long")
             .groupBy("length", "place").agg(*exact).orderBy("length", "place").collect())
    sums: dict[int, tuple[int, list[int]]] = {}
    for r in found:
        sums.setdefault(r["length"], (int(r["n"]), []))[1].append((int(r["high"]) << 32) + int(r["low"]))
    return sums


def covariances(distinct: DataFrame, column: str, sizes: dict[int, int],
                centred: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """By length of the vector they come from: the weighted covariance of the vectors in ``column``, centred first.

    Each task multiplies its own rows and hands on one matrix.
    """
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for rows in batches:
            for length, part in rows.groupby("length"):
                z = centred(int(length), np.stack(part[column]))
                totals[length] = totals.get(length, 0) + (z * part["weight"].to_numpy()[:, None]).T @ z
        for length, total in totals.items():
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"length": length, "i": i.ravel(), "j": j.ravel(), "product": total.ravel()})

    found = (distinct.select("length", column, "weight").mapInPandas(multiply, "length int, i int, j int, product double")
             .groupBy("length", "i", "j").agg(F.sum("product").alias("product")).toPandas())
    matrices = {}
    for length, part in found.groupby("length"):
        size = int(part["i"].max()) + 1
        matrices[int(length)] = np.zeros((size, size))
        matrices[int(length)][part["i"], part["j"]] = part["product"] / sizes[int(length)]
    return matrices


def whiten_vectors(vectors: DataFrame, components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """Project whole-number vectors on their leading principal components, each scaled to variance 1.

    ``vectors`` has vec_id and x (array of long, within 2^60 either way).  Rows without x, or with a null in
    it, are left out, as are empty vectors.  Vectors of different lengths are whitened apart.

    Equal vectors are grouped first.  The covariance is that of the distinct vectors, weighted by how often
    each occurs, or by one if ``weigh_copies`` is false.  Each distinct vector is then whitened
    once, and the results are joined back to all its rows.  Only sums per dimension and one matrix reach the driver.

    Returns one row per vector and component: vec_id, component (from 1, by falling variance), n (weights in all),
    deviation (exact sum over dimensions of (n*x - sum)^2, decimal), whitened, explained (the component's share of the variance),
    identity_error (largest difference between the results' covariance and the identity).  Where vectors do not vary in a
    component, as with a single one, whitened is null.  Repeated rows and ids come back as often as they were given.
    """
    known = vectors.where(F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0)).select("vec_id", "x")
    weight = F.count(F.lit(1)) if weigh_copies else F.lit(1).cast("long")
    distinct = checkpointed(in_small_batches(known).groupBy("x").agg(weight.alias("weight")).withColumn("length", F.size("x")))

    sums = exact_sums(distinct)
    sizes = {length: n for length, (n, _) in sums.items()}
    plain = {length: Whitener(n, s, np.empty(0), np.empty(0), 0.0) for length, (n, s) in sums.items()}
    fitted = {}
    for length, matrix in covariances(distinct, "x", sizes, lambda length, x: plain[length].centred(x)).items():
        variances, axes = np.linalg.eigh(matrix)
        leading = slice(None, -components - 1, -1)
        fitted[length] = Whitener(*sums[length], axes.T[leading], np.maximum(variances[leading], 0), float(np.trace(matrix)))
    shared = distinct.sparkSession.sparkContext.broadcast(fitted)

    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for length, part, x in _by_length(rows, "x"):
                yield part.assign(deviation=[str(d) for d in shared.value[length].deviations(x)],
                                  whitened=list(shared.value[length].whitened(x)))

    done = checkpointed(distinct.mapInPandas(whiten, "x array<long>, weight long, length int, deviation string, whitened array<double>"))
    errors = {length: np.nanmax(np.abs(matrix - np.eye(len(matrix))), initial=0.0)
              for length, matrix in covariances(done, "whitened", sizes, lambda _, z: z).items()}
    facts = [(length, k + 1, w.n, float(v / w.total_variance) if w.total_variance else 0.0, float(errors[length]))
             for length, w in fitted.items() for k, v in enumerate(w.variances)]
    described = distinct.sparkSession.createDataFrame(facts, "length int, component int, n long, explained double, identity_error double")
    back = known.join(done.drop("weight"), "x").select("vec_id", "length", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return (back.withColumn("component", F.col("place") + 1).join(F.broadcast(described), ["length", "component"])
            .select("vec_id", "component", "n", F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                    F.when(~F.isnan("whitened"), F.col("whitened")).alias("whitened"), "explained", "identity_error"))
