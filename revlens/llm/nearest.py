"""Nearest neighbours by inner product, over randomly rotated one-bit codes.

Every vector is scaled to length 1, turned by one random rotation and kept as
the signs of its coordinates, packed into bits, with two correction scalars:
its length and how far the signs lean towards it. From these alone the inner
product with a query is estimated, with a bound on the error that holds with
high probability. A vector is scored exactly only if its estimate plus bound
reaches the k-th best exact score found so far; everything else is passed over.

Queries and vectors are dealt into blocks of bounded size. Each pair of a query
block and a vector block is one task's work and gives at most k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import read, stored

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 4_096
BOUND_WIDTH = 3.0
_CHUNK = 128


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """One random rotation for all vectors of ``size`` components."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length, and lean (cosine between the signs and the rotated vector) of each row."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) without vectors that are null, zero or not finite throughout."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and embedding is not null").where(~odd & F.exists("embedding", lambda x: x != 0))


def index(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, code, length, lean) for every usable vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1)
            sizes = np.diff(values.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                codes, lengths, leans = encode(rows.column(1).flatten().to_numpy().reshape(-1, size))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(lengths), pa.array(leans)],
                    ["vec_id", "embedding", "code", "length", "lean"])

    return usable(vectors).mapInArrow(
        run, "vec_id long, embedding array<double>, code binary, length double, lean double")


def _search(k: int):
    def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).sum(1)

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.zeros((0,), np.dtype([("q", "i8"), ("v", "i8"), ("s", "f8")]))]
        if len(queries) and len(vectors):
            vectors = vectors.sort_by("vec_id")
            q_ids, v_ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
            q = queries["embedding"].combine_chunks().flatten().to_numpy().reshape(len(q_ids), -1)
            v = vectors["embedding"].combine_chunks().flatten().to_numpy().reshape(len(v_ids), -1)
            size = v.shape[1]
            codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(v), -1)
            signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
            lean, length = vectors["lean"].to_numpy(), vectors["length"].to_numpy()
            scale = (length / (lean * np.sqrt(size))).astype(np.float32)
            spread = (length * np.sqrt(np.maximum(1 - lean**2, 0)) / lean / np.sqrt(max(size - 1, 1))).astype(np.float32)
            for at in range(0, len(q), _CHUNK):
                some, ids = q[at:at + _CHUNK], q_ids[at:at + _CHUNK]
                turned = (some @ rotation(size)).astype(np.float32)
                estimate = (turned @ signs.T) * scale
                estimate[ids[:, None] == v_ids] = -np.inf
                reach = estimate + BOUND_WIDTH * np.linalg.norm(some, axis=1)[:, None].astype(np.float32) * spread
                first = min(k, len(v))
                best = np.argpartition(-estimate, first - 1, axis=1)[:, :first]
                exact = np.einsum("qkd,qd->qk", v[best], some)
                exact[np.take_along_axis(estimate, best, 1) == -np.inf] = -np.inf
                floor = exact.min(1) - 1e-9 * np.abs(exact.min(1))  # the k-th best of some k vectors: no better than the true one
                floor[~np.isfinite(floor)] = -np.finfo(np.float64).max
                for row in range(len(some)):
                    near = np.flatnonzero(reach[row] >= floor[row])
                    score = scores(v[near], some[row])
                    top = np.lexsort((v_ids[near], -score))[:k]
                    own = np.zeros(len(top), found[0].dtype)
                    own["q"], own["v"], own["s"] = ids[row], v_ids[near[top]], score[top]
                    found.append(own)
        rows = np.concatenate(found)
        return pa.table({"query_id": rows["q"], "vec_id": rows["v"], "score": rows["s"]})

    return run


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product to each query.

    Both tables have ``vec_id`` and ``embedding``. A vector isn't its own
    neighbour. Ties go to the smaller vec_id. Vectors that are null, zero or not
    finite take no part, and vectors of different sizes never meet. A query
    given twice is answered once; a vector given twice can be found twice.
    """
    indexed = stored(index(vectors))
    asked = usable(queries).dropDuplicates(["vec_id"])
    parts = -(-indexed.count() // VECTOR_BLOCK) or 1
    groups = -(-asked.count() // QUERY_BLOCK) or 1
    size = F.size("embedding").alias("size")
    left = asked.select("vec_id", "embedding", size, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("asked"),
                        F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    right = indexed.select("*", size, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"),
                           F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("asked"))
    keys = ["size", "asked", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
