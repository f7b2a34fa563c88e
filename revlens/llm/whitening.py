"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

Components are written as whole numbers (64 steps to a unit), so sums over all
vectors are exact and don't depend on their order. With X the centred distinct
vectors as rows, the method builds orthonormal vectors v and u in turn from the
products Xv and X'u; in their terms X is a small bidiagonal matrix, and its
singular vectors give the components. Each new vector is orthogonalised against
all before it.

The u are as long as the table, so they stay where the rows are: every u is X
times some short vector w, from which a task makes its own part of u again. As
orthogonalising is linear, one pass over the rows gives all that a step needs,
and what reaches the driver is a few numbers per dimension and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import read, stored

COMPONENTS = 16
STEPS_PER_UNIT, ZERO = 64, 1_000_000
_LARGEST = 2.0**40
_TINY = 1e-12


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x as whole numbers) of the vectors that have neither null nor non-finite components."""
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(
        c * STEPS_PER_UNIT, F.lit(_LARGEST)), F.lit(-_LARGEST))) + ZERO)
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "embedding is not null and size(embedding) > 0").where(~odd).select("vec_id", steps.alias("x"))


def _matrix(values: pa.Array, size: int) -> np.ndarray:
    return values.flatten().to_numpy().reshape(-1, size)


class DistinctVectors:
    """The fit list, packed into blocks of rows that every pass reads again, with its size and sums."""

    def __init__(self, x: DataFrame, size: int) -> None:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0), size).tobytes()], pa.binary())], ["rows"])

        packed = stored(x.select("x").distinct().mapInArrow(pack, "rows binary"))
        # A few tasks per core: as many partial sums reach the driver, however many rows there are.
        self._blocks, self.size = packed.coalesce(4 * x.sparkSession.sparkContext.defaultParallelism), size
        counts = self._total(lambda x: np.append(x.sum(0), len(x)), np.int64)
        self.sums, self.n = counts[:-1], int(counts[-1])

    def _total(self, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
        size = self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for rows in batch.column(0):
                    own = part(np.frombuffer(rows.as_py(), np.int64).reshape(-1, size))
                    total = own if total is None else total + own
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

        return sum(np.frombuffer(r.total, kind) for r in self._blocks.mapInArrow(run, "total binary").collect())

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``part`` of the centred rows, added up over all blocks."""
        n, sums = self.n, self.sums
        return self._total(lambda x: part((n * x - sums) / n), float)


def components(rows: DistinctVectors, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit eigenvectors (columns) of the covariance by falling eigenvalue, the eigenvalues, and their sum over all.

    Directions without variance give no component. The steps end when the
    vectors span the whole space, or before if the wanted components no longer
    change and the variance outside of them is too small to hold another.
    """
    size, random = rows.size, np.random.default_rng(0)
    spread = float(rows.total(lambda x: (x * x).sum(keepdims=True)[0])[0])
    v, w, back = (np.zeros((size, 0)) for _ in range(3))  # back: X'u
    alphas, betas, vectors, found = [], [], np.zeros((size, 0)), np.zeros(0)
    beta, following = 0.0, random.standard_normal(size)
    while v.shape[1] < size and spread > 0:
        if beta == 0:  # the start, or the vectors so far span a space that X maps to itself
            following = random.standard_normal(size)
        for _ in range(2):
            following = following - v @ (v.T @ following)
        v = np.column_stack([v, following / np.linalg.norm(following)])
        q = v[:, -1] - (beta * w[:, -1] if beta else 0)

        def step(x: np.ndarray, q: np.ndarray = q, w: np.ndarray = w) -> np.ndarray:
            p = x @ q
            return np.concatenate([[p @ p], x.T @ p, (x @ w).T @ p])

        sums = rows.total(step)
        overlap = sums[1 + size:]
        square = sums[0] - overlap @ overlap
        alpha = np.sqrt(square) if square > spread * _TINY**2 else 0.0
        scale = 1 / alpha if alpha else 0.0
        w = np.column_stack([w, (q - w @ overlap) * scale])
        back = np.column_stack([back, (sums[1:1 + size] - back @ overlap) * scale])
        following = back[:, -1] - alpha * v[:, -1]
        for _ in range(2):
            following = following - v @ (v.T @ following)
        beta = float(np.linalg.norm(following))
        alphas.append(alpha)
        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        beta = beta if beta > np.sqrt(spread) * _TINY else 0.0
        betas.append(beta)
        vectors, found = v @ right.T, values**2 / rows.n
        if len(found) > wanted and (np.abs(left[-1, :wanted]) * beta < 1e-15 * values[0]).all() and (
                spread / rows.n - found.sum() < found[wanted - 1]):
            break
    kept = np.flatnonzero(found > 1e-14 * found.sum())[:wanted]
    return vectors[:, kept], found[kept], spread / rows.n


@dataclass
class Whitening:
    """Turns vectors into uncorrelated coordinates of variance 1."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # a column per component, divided by its standard deviation
    explained: np.ndarray
    identity_error: float

    @classmethod
    def fit(cls, x: DataFrame, size: int, wanted: int = COMPONENTS) -> Whitening:
        rows = DistinctVectors(x, size)
        vectors, values, variance = components(rows, wanted)
        axes = vectors / np.sqrt(values)
        products = rows.total(lambda x: ((x @ axes).T @ (x @ axes)).ravel()).reshape(2 * (len(values),)) / rows.n
        return cls(rows.n, rows.sums, axes, values / variance if len(values) else values,
                   float(np.abs(products - np.eye(len(values))).max(initial=0)))


def whiten(vectors: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per usable vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``. The model is fitted to the
    distinct vectors, ``n`` of them, so copies don't count more. ``deviation`` is
    the sum over dimensions of (n x - S)^2, null if it exceeds 64 bits. Vectors
    that are null or empty or have a null or non-finite component give no rows,
    and neither do those of another size than most. If all vectors are equal,
    there is no component and no row.
    """
    x = whole_vectors(vectors)
    sizes = x.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes["size"]
    x = x.where(F.size("x") == size)
    model = Whitening.fit(x, size, wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.explained)
        for batch in batches:
            apart = model.n * _matrix(batch.column(1), size) - model.sums
            known = (apart.astype(float)**2).sum(1) < 2.0**62
            deviation = pa.array((apart * apart).sum(1), mask=~known)
            rows = np.repeat(np.arange(len(apart)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(apart))),
                 pa.array(np.full(len(rows), model.n)), deviation.take(pa.array(rows)), pa.array((apart / model.n @ model.axes).ravel()),
                 pa.array(np.tile(model.explained, len(apart))), pa.array(np.full(len(rows), model.identity_error))],
                [c.split()[0] for c in schema.split(", ")])

    return x.mapInArrow(run, schema)


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in the 16 leading components."""
    return whiten(read(spark, folder, "embeddings"))
