"""Global ranks and positions agree with a brute-force ranking."""

from __future__ import annotations

import random
from decimal import Decimal

from revlens.operators.ranking import position_by, rank_by


def _brute_rank(values):
    non_null = [v for v in values if v is not None]
    out = []
    for v in values:
        if v is None:
            out.append(1 + len(non_null))
        else:
            out.append(1 + sum(1 for w in non_null if w > v))
    return out


def test_rank_matches_brute_force_with_ties_nulls_and_signs(spark):
    rng = random.Random(7)
    values = [Decimal(rng.choice([-5, 0, 0, 3, 7, 7, 1000, 123456789])) + Decimal(rng.randint(0, 3)) / 100
              for _ in range(300)]
    values += [None, None, Decimal("0"), Decimal("-0.01")]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v decimal(20,2)")
    got = {r.id: r["rank"] for r in rank_by(df, "v").collect()}
    want = dict(enumerate(_brute_rank(values)))
    assert got == want


def test_position_is_a_permutation_in_sort_order(spark):
    rng = random.Random(11)
    rows = [(i, float(rng.choice([1.5, 2.5, 2.5, 1e9, -3.0])) if i % 17 else None, f"n{rng.randint(0, 50):03d}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v double, name string")
    got = position_by(df, "v", ties=["name", "id"]).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(ordered)}
    assert {r.id: r["rank"] for r in got} == want


def test_ascending_positions_of_clustered_ids(spark):
    rng = random.Random(3)
    # Clustered and sparse ids: most in a narrow range, a few far away.
    ids = rng.sample(range(1, 5_000), 400) + rng.sample(range(10**15, 10**15 + 10**12), 100)
    df = spark.createDataFrame([(i,) for i in ids], "request_id long")
    got = position_by(df, "request_id", out="pos", descending=False).collect()
    want = {v: i + 1 for i, v in enumerate(sorted(ids))}
    assert {r.request_id: r.pos for r in got} == want


def test_position_splits_a_key_shared_by_most_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        v = 0.0 if i % 5 < 3 else float(rng.choice([1.5, 2.5, 7.0]))
        prefix = rng.choice(["", "a", "ab", "b", "zz", "é", "光速光速光速光速", "a\u00ff"])
        name = None if i % 97 == 0 else f"{prefix}{rng.randint(0, 999) if i % 7 else ''}"
        rows.append((i, v, name))
    df = spark.createDataFrame(rows, "id long, v double, name string")
    got = {r.id: r["rank"] for r in position_by(df, "v", ties=["name", "id"]).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[2] is None, (r[2] or "").encode(), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}
