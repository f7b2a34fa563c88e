"""Removal of passages that repeat across documents, or within one.

A run of ``LENGTH`` words is a repeat when the same words start earlier: in a
document with a smaller id, or further ahead in the same one. Every word that
lies in a repeat is removed.

Seeds: of the ``SEED``-word sequences in each run, the one with the smallest
hash is the run's anchor (winnowing). Equal runs have equal anchors at the same
place, so comparing places that share an anchor finds every repeat, while most
anchors of ordinary text occur once and drop out. Neighbouring runs mostly
share their anchor and form a stretch.

Extension: stretches around the same anchor are compared as a whole first, as
far to both sides as the anchor reaches. A stretch that occurs earlier word for
word is a repeat in full. Where an anchor stands in different surroundings, the
match is extended run by run instead, each run against all others around that
anchor. Pairing all places of an anchor would be quadratic for a passage that
many documents share; grouping equal stretches and runs finds the same matches
with one row per place. Matches that touch are joined to maximal repeats.

Very common anchors don't gather in one task: within each batch, a place whose
stretch or run has occurred before is settled at once, and so are most places
of an anchor with many surroundings. Only the first few go on to be compared
with other batches.

Stretches and runs are compared by two independent 64-bit hashes, the anchor's
and their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import read, stored
from revlens.llm.text import Powers, SpanHash, Words, blocks, gather, mix, split_words

LENGTH = 20
SEED = 6
_OPEN, _REPEATED, _EXTEND = 0, 1, 2
_MANY = 8
_PLACES = "anchor long, stretch long, doc_id long, place int, runs int, state int"


class _Runs:
    """Hashes of the words of a block of texts, and the anchor of every run in them."""

    def __init__(self, words: Words, length: int, powers: tuple[Powers, Powers]) -> None:
        self.words, self.length = words, length
        self._hash = SpanHash(SpanHash(words.data, powers[0]).of(words.starts, words.ends), powers[1])
        n, seed = len(words.starts), min(SEED, length)
        at = np.arange(max(n - seed + 1, 0))
        self.seeds = self._hash.of(at, at + seed)
        # Leftmost smallest seed of each run, from those of ever longer spans.
        reach, span = length - seed + 1, 1
        best = at
        while span * 2 <= reach:
            best = self._better(best[:len(best) - span], best[span:])
            span *= 2
        if span < reach:
            best = self._better(best[:max(len(best) - (reach - span), 0)], best[reach - span:])
        self.anchors = best
        starts = np.arange(max(n - length + 1, 0))
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        inside = owner[starts] == owner[starts + length - 1] if len(starts) else np.zeros(0, bool)
        self.starts, self.owner = starts[inside], owner

    def _better(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(self.seeds[left] <= self.seeds[right], left, right)

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """First run and number of runs of each stretch with one anchor."""
        p = self.starts
        if not len(p):
            return p, p
        change = (np.diff(self.anchors[p]) != 0) | (np.diff(p) != 1) | (np.diff(self.owner[p]) != 0)
        first = np.flatnonzero(np.append(True, change))
        return p[first], np.diff(np.append(first, len(p)))

    def hashes(self, first: np.ndarray, runs: np.ndarray | int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Of stretches from ``first`` over ``runs`` runs: the anchor's hash and that of all their words."""
        return self.seeds[self.anchors[first]].view(np.int64), self._hash.of(first, first + runs + self.length - 1).view(np.int64)


def _settle(rows: np.ndarray, many: int | None) -> np.ndarray:
    """Settle what one batch of places shows by itself. Columns as in ``_PLACES``.

    Settled rows get a key of their own, so they spread over all tasks.
    """
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    if not len(rows):
        return rows
    same_anchor = np.append(False, rows[1:, 0] == rows[:-1, 0])
    same = same_anchor & np.append(False, rows[1:, 1] == rows[:-1, 1])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))
    later = same & (rows[:, 2:4] != rows[first, 2:4]).any(1)
    rows[later, 5] = _REPEATED
    if many:
        group = np.cumsum(~same_anchor) - 1
        kinds = np.cumsum(~same)  # different stretches so far
        begin = np.flatnonzero(~same_anchor)
        nth = kinds - kinds[begin][group]
        rows[(nth >= many) & ~later, 5] = _EXTEND
    settled = np.flatnonzero(rows[:, 5])
    # Runs are extended under their anchor's own hash, which is recomputed from the text.
    rows[settled, 0] = mix((rows[settled, 2] * 1_000_003 + rows[settled, 3]).view(np.uint64)).view(np.int64)
    rows[settled, 1] = 0
    return rows


def _batch(rows: np.ndarray) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.int32()] * 3
    return pa.RecordBatch.from_arrays([pa.array(rows[:, i].astype(t.to_pandas_dtype())) for i, t in enumerate(types)],
                                      ["anchor", "stretch", "doc_id", "place", "runs", "state"])


def _places(docs: DataFrame, length: int) -> DataFrame:
    """A row per stretch of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(), Powers(0xD1342543DE82EF95)
        for batch in batches:
            found = [np.zeros((0, 6), np.int64)]
            for start, stop in blocks(batch.column(1)):
                ids = batch.column(0).slice(start, stop - start).to_numpy()
                runs = _Runs(split_words(batch.column(1).slice(start, stop - start)), length, powers)
                first, count = runs.stretches()
                doc = runs.owner[first]
                found.append(np.stack([*runs.hashes(first, count), ids[doc], first - runs.words.first[doc], count,
                                       np.zeros(len(first), np.int64)], axis=1))
            yield _batch(_settle(np.concatenate(found), _MANY))

    return docs.mapInArrow(run, _PLACES)


def _runs_to_extend(docs: DataFrame, length: int) -> DataFrame:
    """A row per run of the stretches in ``found`` (places with their numbers of runs), read from the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(), Powers(0xD1342543DE82EF95)
        for batch in batches:
            out = [np.zeros((0, 6), np.int64)]
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                runs = _Runs(split_words(part.column(1)), length, powers)
                found = part.column(2)
                owner = np.repeat(np.arange(len(part)), np.diff(found.offsets.to_numpy()))
                place, count = (found.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
                first = gather(runs.words.first[owner] + place, count)
                doc = np.repeat(owner, count)
                ones = np.ones(len(first), np.int64)
                out.append(np.stack([*runs.hashes(first), part.column(0).to_numpy()[doc], first - runs.words.first[doc],
                                     ones, 0 * ones], axis=1))
            yield _batch(_settle(np.concatenate(out), None))

    return docs.mapInArrow(run, _PLACES)


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_list(F.struct("place", "runs")).alias("found"))


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, place, runs): from word ``place`` on, ``runs`` successive runs of ``length`` words start earlier too."""
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    around = Window.partitionBy("anchor")
    earlier = Window.partitionBy("anchor", "stretch").orderBy("doc_id", "place")
    compared = _places(texts, length).withColumn("nth", F.rank().over(earlier)).withColumn(
        "varied", F.min("stretch").over(around) != F.max("stretch").over(around))
    state = F.when(F.col("state") != _OPEN, F.col("state")).when(F.col("nth") > 1, _REPEATED).when(
        F.col("varied"), _EXTEND).otherwise(_OPEN)
    places = stored(compared.select("doc_id", "place", "runs", state.alias("state")).where(F.col("state") != _OPEN))
    to_extend = _by_document(places.where(F.col("state") == _EXTEND))
    runs = _runs_to_extend(texts.join(to_extend, F.col("doc_id") == F.col("found_id")).select("doc_id", "text", "found"), length)
    extended = runs.withColumn("nth", F.rank().over(earlier)).where((F.col("state") == _REPEATED) | (F.col("nth") > 1))
    return places.where(F.col("state") == _REPEATED).select("doc_id", "place", "runs").union(
        extended.select("doc_id", "place", "runs"))


def _cut(length: int):
    """Rows (doc_id, text, found) to (doc_id, n_words, n_removed, repeats, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                yield _cut_block(batch.slice(start, stop - start), length)

    return run


def _cut_block(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    words, found = split_words(part.column(1)), part.column(2)
    sizes = np.where(found.is_valid().to_numpy(zero_copy_only=False), np.diff(found.offsets.to_numpy()), 0)
    owner = np.repeat(np.arange(len(part)), sizes)
    place, runs = (found.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
    first = words.first[owner] + place
    n = len(words.starts)
    depth = np.bincount(first, minlength=n + 1) - np.bincount(first + runs + length - 1, minlength=n + 1)
    gone = np.cumsum(depth)[:n] > 0
    docs = np.repeat(np.arange(len(part)), words.counts)
    n_gone = np.bincount(docs[gone], minlength=len(part))
    edge = np.append(True, docs[1:] != docs[:-1])[:n]
    begins = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])[:n]))
    closes = np.flatnonzero(gone & (np.append(edge[1:], True)[:n] | ~np.append(gone[1:], False)[:n])) + 1
    repeats = pa.StructArray.from_arrays(
        [pa.array((begins - words.first[docs[begins]]).astype(np.int32)), pa.array((closes - begins).astype(np.int32))],
        ["start", "words"])
    per_doc = np.bincount(docs[begins], minlength=len(part))
    kept = np.flatnonzero(~gone)
    last = np.append(docs[kept][1:] != docs[kept][:-1], True)[:len(kept)]
    size = (words.ends - words.starts)[kept] + ~last  # and a space, but for the last word of a text
    out = np.append(words.data, np.uint8(32))[gather(words.starts[kept], size)]
    out[(np.cumsum(size) - 1)[~last]] = 32
    ends = np.concatenate([[0], np.cumsum(np.bincount(docs[kept], weights=size, minlength=len(part)))]).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(ends), pa.py_buffer(out.tobytes())).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array(words.counts), pa.array(n_gone),
         pa.ListArray.from_arrays(np.append(0, np.cumsum(per_doc)).astype(np.int32), repeats), text],
        ["doc_id", "n_words", "n_removed", "repeats", "text"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_words, n_removed, repeats, text) per row of ``docs``; needs ``doc_id`` and ``text``.

    ``repeats`` are the maximal repeats removed (first word and number of
    words), ``text`` the words left, joined by one space. Null and empty texts
    have no words and give an empty text. Rows with the same doc_id are one
    document and aren't repeats of each other. Texts without doc_id have no
    place in the order: they keep all words and don't count as earlier.
    """
    found = _by_document(repeated_runs(docs, length))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(found, F.col("doc_id") == F.col("found_id"), "left").select("doc_id", "text", "found").mapInArrow(
        _cut(length), "doc_id long, n_words long, n_removed long, repeats array<struct<start:int,words:int>>, text string")


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and documents left out of which nothing remains.

    Texts without repeats stay as they are, white space included. ``n_chars``
    follows the text where the column exists; other columns are unchanged.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    found = _by_document(repeated_runs(docs, length))
    joined = docs.join(found, docs["doc_id"] == found["found_id"], "left")
    names = docs.columns
    id_at, text_at = names.index("doc_id"), names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(text_at)):
                part = batch.slice(start, stop - start)
                cut = _cut_block(part.select([id_at, text_at, part.num_columns - 1]), length)
                gone, words = cut.column(2).to_numpy(), cut.column(1).to_numpy()
                columns = part.columns[:-1]
                columns[text_at] = pc.if_else(pa.array(gone > 0), cut.column(4), part.column(text_at))
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array((gone < words) | (words == 0)))

    beside = found["found"].alias(max(docs.columns, key=len) + "_repeats")  # a name that no column of the table has
    cut = joined.select(*(docs[c] for c in docs.columns), beside).mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in repeats, and the SHA-256 of the text without them."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
