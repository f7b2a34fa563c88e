"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics (length, letter case, symbols,
repetition and so on), transformed to be roughly bell-shaped. A class is a
Gaussian over them: its covariance is shrunk towards the pooled one and then
towards its own diagonal, so few labelled rows or near-constant statistics
don't make it singular. The score of a document is the probability of the good
class given by the two log densities, whose Mahalanobis distances come from
Cholesky factors computed once per model.

Fitting needs only sums of the statistics and of their products per class.
Every labelled row counts, and what reaches the driver is one small matrix per
class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import read, stored
from revlens.llm.text import Powers, SpanHash, blocks, lists, split_words

KEEP_FROM = 0.7
STATISTICS = ("words", "word_length", "upper_case", "digits", "symbols", "shouted_words", "symbol_words",
              "repeated_next", "distinct_words", "lines", "non_ascii")

_UPPER, _LOWER, _DIGIT, _STOP, _HIGH = (np.zeros(256, np.int64) for _ in range(5))
_UPPER[65:91] = _LOWER[97:123] = _DIGIT[48:58] = _HIGH[0xC0:] = 1
_STOP[[ord(c) for c in " \t\n\v\f\r.,'-"]] = 1
_SYMBOL = np.concatenate([np.ones(128, np.int64), np.zeros(128, np.int64)]) - _UPPER - _LOWER - _DIGIT - _STOP


def document_statistics(texts: pa.Array, powers: Powers) -> np.ndarray:
    """One row of transformed statistics per text. A text without words has 0 in every column."""
    words = split_words(texts)
    count = words.counts
    n = np.maximum(count, 1)
    data, starts, ends = words.data, words.starts, words.ends

    def per_word(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks[data])])
        return total[ends] - total[starts]

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[words.first[1:]] - total[words.first[:-1]]

    upper, lower, symbol, high = (per_word(m) for m in (_UPPER, _LOWER, _SYMBOL, _HIGH))
    size = ends - starts
    bytes_ = np.maximum(per_text(size), 1)
    letters = np.maximum(per_text(upper + lower), 1)
    owner = np.repeat(np.arange(len(count)), count)
    hashes = SpanHash(data, powers).of(starts, ends)
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    distinct = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(count))
    newline = np.zeros(256, np.int64)
    newline[10] = 1
    lines = np.concatenate([[0], np.cumsum(newline[data])])
    first = np.append(starts, len(data))[words.first[:-1]] if len(starts) else np.zeros(len(count), np.int64)
    last = np.append(ends, 0)[words.first[1:] - 1] if len(ends) else np.zeros(len(count), np.int64)
    within = np.where(count > 0, lines[np.maximum(last, first)] - lines[first], 0)
    share = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / whole, 0, 1)))
    x = np.stack([
        np.log1p(count), np.log1p(per_text(size - high) / n), share(per_text(upper), letters),
        share(per_text(per_word(_DIGIT)), bytes_), share(per_text(symbol), bytes_),
        share(per_text((upper > 1) & (lower == 0)), n), share(per_text(symbol > 0), n), share(per_text(same), n),
        np.log(np.maximum(distinct, 1) / n), share(within, n), share(per_text(high), bytes_)], axis=1)
    return np.where(count[:, None] > 0, x, 0.0)


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) per row of ``docs``: the transformed statistics of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in blocks(texts):
                x = document_statistics(texts.slice(start, stop - start), powers)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), lists(x.ravel(), np.full(len(x), x.shape[1]))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, x array<double>")


@dataclass
class QuadraticDiscriminant:
    """Two Gaussians: log share, mean, inverse Cholesky factor and log determinant of each class."""

    log_share: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    @classmethod
    def fit(cls, moments: np.ndarray, to_pooled: float = 0.3, to_diagonal: float = 0.2,
            ridge: float = 1e-4) -> QuadraticDiscriminant | None:
        """From the summed outer products of (1, x) per class; None unless both classes have rows."""
        counts = moments[:, 0, 0]
        if (counts < 1).any():
            return None
        means = moments[:, 0, 1:] / counts[:, None]
        scatter = moments[:, 1:, 1:] - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        own = scatter / counts[:, None, None]
        cov = (1 - to_pooled) * own + to_pooled * scatter.sum(0) / counts.sum()
        diagonal = np.eye(cov.shape[1]) * cov
        cov = (1 - to_diagonal) * cov + to_diagonal * diagonal + ridge * np.eye(cov.shape[1])
        factors = np.linalg.cholesky(cov)
        return cls(np.log(counts / counts.sum()), means, np.linalg.inv(factors),
                   2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1))

    def good(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        z = np.einsum("kij,nkj->nki", self.whiten, x[:, None, :] - self.means)
        density = self.log_share - 0.5 * (self.log_det + (z * z).sum(2))
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -700, 700)))


def fit(described: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """A model from (doc_id, x) and (doc_id, quality 0 or 1); other labels and unmatched rows are left out."""
    width = len(STATISTICS) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width, width))
        for batch in batches:
            good = batch.column(0).to_numpy()
            x = batch.column(1).flatten().to_numpy().reshape(-1, width - 1)
            x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
            for k in (0, 1):
                total[k] += x[good == k].T @ x[good == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    rows = described.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("long")), "doc_id")
    cells = rows.select("quality", "x").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total"))
    moments = np.zeros(2 * width * width)
    for cell, total in cells.collect():
        moments[cell] = total
    return QuadraticDiscriminant.fit(moments.reshape(2, width, width))


def held_out(doc_id: Column) -> Column:
    """Rows that no model learns from: a quarter, chosen by the CRC-32 of the id written as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``; needs ``doc_id`` and ``text``.

    ``score`` is the probability that the document is good, ``predicted`` is 1
    from 0.7 on. The model learns from ``labels`` (doc_id, quality) of documents
    that aren't held out; labels given twice count twice, null ones not at all.
    Null and empty texts are scored like any other, as a text with no words. If
    a class has no labelled document, every score is 1.
    """
    described = stored(statistics(docs))
    model = fit(described.where(~held_out(F.col("doc_id"))), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = model.good(x) if model else np.ones(len(x))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    scored = described.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects.

    A repeated doc_id stays if any of its rows passes. Rows without doc_id stay.
    Columns are unchanged.
    """
    rejected = score_quality(docs, labels).groupBy(F.col("doc_id").alias("scored_id")).agg(
        F.max("predicted").alias("best")).where("best = 0")
    return docs.join(rejected, docs["doc_id"] == rejected["scored_id"], "left_anti")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
