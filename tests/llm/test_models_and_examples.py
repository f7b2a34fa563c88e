"""Infilling examples, language-model scores and whitening against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import infilling, sequences, whitening

DOCS = "doc_id long, text string, lang string, source string, learn boolean, n long, form string, block long, score double"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts():
    rnd = random.Random(11)
    words = "the stone river Green hill é 日本 walks over it's 𠀀x under house".split()
    say = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", "  ", "\n", "\t", " ", "\x1f "]) for _ in range(n))
    copied = say(30)
    return [None, "", " \n\t ", "one", "two words", " a ", "x" * 5000, "has <P> in it", "ends in <S", "M> starts", "<" * 9, copied, copied,
            copied.upper(), "the " * 300, say(8000), *(say(rnd.randint(1, 60)) for _ in range(120))]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that the operators use themselves have other contents here."""
    rows = [(i * 7 - 20, t, "en", None, None, 5, "x", 1, 0.5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "without an id", *rows[0][2:]), rows[4], rows[4]], DOCS).repartition(3).cache()


def test_a_skip_list_finds_every_rank():
    for widths in (np.zeros(0, np.int64), np.array([4]), np.random.default_rng(0).integers(1, 30, 5000)):
        ranks = np.random.default_rng(1).permutation(len(widths) + 1)
        found = infilling.SkipList(widths).points_before(ranks)
        assert found.tolist() == np.concatenate([[0], np.cumsum(widths)])[ranks].tolist()


def plain_example(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    one, two = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:one], units[one:two], units[two:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_are_cut_between_units_and_can_be_undone(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = infilling.fill_in_middle(docs).withColumn("restored", infilling.original(F.col("text"), F.col("form"))).collect()
    assert len(found) == docs.count() and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == plain_example(r.doc_id, texts[r.doc_id])
        assert r.restored == texts[r.doc_id]


def plain_scores(rows, order, strength):
    """Scores by the smoothing formula, word by word. ``rows`` are (text, whether to learn from it)."""
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    texts = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for t, _ in rows]
    times = Counter()
    for words, (_, learn) in zip(texts, rows):
        for length in range(order):
            times.update(tuple(words[i - length:i + 1]) for i in range(length, len(words)) if learn)
    single = {k: n for k, n in times.items() if len(k) == 1}
    total = sum(single.values())

    def chance(words):
        if len(words) == 1:
            return (times[words] + 0.5) / (total + 0.5 * (len(single) + 1))
        return (times[words] + strength * chance(words[1:])) / (times[words[:-1]] + strength)

    return [(len(w), sum((x,) in single for x in w), total, sum(math.log10(chance((x,))) for x in w),
             sum(math.log10(chance(tuple(w[max(0, i - order + 1):i + 1]))) for i in range(len(w)))) for w in texts]


@pytest.mark.parametrize(("order", "strength", "block"), [(1, 5.0, 1 << 24), (2, 500.0, 1 << 24), (2, 3.0, 9000), (4, 2.0, 9000)])
def test_scores_match_the_smoothing_formula(spark, monkeypatch, order, strength, block):
    monkeypatch.setattr(sequences, "BLOCK_BYTES", block)
    rows = [(i, t, i % 3 != 1) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part boolean").repartition(4)
    found = {r.doc_id: r[1:] for r in sequences.score_texts(docs, F.col("part"), order, strength).collect()}
    want = plain_scores([r[1:] for r in rows], order, strength)
    assert len(found) == len(rows)
    for i, row in enumerate(want):
        assert found[i] == pytest.approx(row, rel=1e-9), i


def test_scores_without_ids_or_anything_to_learn_from(docs):
    found = sequences.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(found) == docs.count() and {(r.n_known, r.train_tokens, r.score) for r in found} == {(0, 0, 0.0)}


def vectors_like(spark, rows):
    return spark.createDataFrame([(i, v, 3, 0.1) for i, v in rows], "vec_id long, embedding array<float>, component int, x double")


def plain_whitening(kept, wanted=16):
    x = np.floor(64 * np.array(kept, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    deviation = [sum((len(fit) * a - b) ** 2 for a, b in zip(row, fit.sum(0).tolist())) for row in x.tolist()]
    count = min(wanted, int((values > 1e-9 * values[0]).sum()))
    return len(fit), deviation, ((x - fit.mean(0)) @ axes / np.sqrt(np.maximum(values, 1e-30)))[:, :count], values[:count] / values.sum()


@pytest.mark.parametrize(("size", "rank"), [(24, 24), (3, 3), (30, 5)])
def test_whitened_vectors_match_a_full_decomposition(spark, size, rank):
    rnd = np.random.default_rng(size)
    kept = (rnd.standard_normal((400, rank)) * np.linspace(1, 9, rank) @ np.linalg.qr(rnd.standard_normal((size, size)))[0][:rank])
    if rank < size:  # whole numbers in a few columns, so that rounding leaves the rank as it is
        kept = np.pad(np.round(rnd.standard_normal((400, rank)) * np.arange(4, 4 + rank)), ((0, 0), (0, size - rank)))
    kept = kept.astype(np.float32).tolist()
    kept += [kept[0]] * 150 + [[0.0] * size]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [1.0] * (size + 1)]
    rows = [*enumerate(kept), *((-1, v) for v in odd)]
    found = whitening.whiten(vectors_like(spark, rows)).collect()
    n, deviation, white, explained = plain_whitening(kept)
    assert len(found) == white.size
    got = np.zeros(white.shape)
    for r in found:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        got[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(got * np.sign((got * white).sum(0)), white, atol=1e-7)


def test_equal_variances_are_all_found(spark):
    rows = [(i, [4.0 * s if j == axis else 0.0 for j in range(20)]) for i, (axis, s) in enumerate((a, s) for a in range(20) for s in (-1, 1))]
    found = whitening.whiten(vectors_like(spark, rows)).collect()
    assert len(found) == 40 * 16 and {round(r.explained, 12) for r in found} == {0.05} and max(r.identity_error for r in found) < 1e-9


def test_empty_tables_and_equal_vectors(spark, docs):
    none = docs.limit(0)
    assert infilling.fill_in_middle(none).collect() == sequences.score_texts(none, F.lit(True)).collect() == []
    assert whitening.whiten(vectors_like(spark, [])).collect() == []
    assert whitening.whiten(vectors_like(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
