"""Vector and text search against scoring every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from revlens.llm import nearest


def test_nearest_vectors_match_all_inner_products(spark, monkeypatch):
    rnd = np.random.default_rng(7)
    vectors = {i: v for i, v in enumerate(rnd.standard_normal((600, 24)).astype(np.float32))}
    for i in range(100, 240):
        vectors[i] = vectors[100]  # copies: ties go to the smaller id
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    rows += [(1000, None, "x"), (1020, [0.0] * 24, "x"), (1040, [float("nan")] * 24, "x"), (1060, [None, 1.0], "x"), (None, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", 250)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 15)
    found = {}
    for r in nearest.nearest(table.where("vec_id % 20 = 0"), table, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 600, 20))
    for q, got in found.items():
        scores = {i: float((v.astype(float) * vectors[q].astype(float)).sum()) for i, v in vectors.items() if i != q}
        want = sorted(scores, key=lambda i: (-scores[i], i))[:10]
        assert [i for i, _ in got] == want and np.allclose([s for _, s in got], [scores[i] for i in want])


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [5.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.nearest(table.where("vec_id = 0"), table).collect()] == [(0, 1, 1, 4.0)]
    assert nearest.nearest(table.limit(0), table.limit(0)).collect() == []
