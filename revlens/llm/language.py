"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary,
learned by counting where the pieces occur in its texts. A word's probability
in a language is the sum over all ways to cut it into pieces, found by a
forward pass over its characters, rescaled on the way so that no word is too
long for it. So a score doesn't hang on one choice of cuts, as it would with a
tokenizer. A text's probability is the product over its words.

Words repeat, so each is scored once per task. Learning is a count per
language and piece: what reaches the driver is bounded by the vocabulary size
times the number of languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import read
from revlens.llm.pieces import model_file
from revlens.llm.quality import held_out
from revlens.llm.text import Lookup, Numbered, Powers, SpanHash, blocks

_BLOCK = 8 << 20
_WORDS_HELD = 1_000_000
_WORDS_AT_ONCE = 50_000
_RESCALED_EVERY = 4
_COMMON_LETTER = re.compile("[a-zA-Z]")
_START = "▁"


class Pieces:
    """The lower-case pieces of a SentencePiece vocabulary, found by hash. ``longest`` is in characters."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = (model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        self.texts = sorted({t for t in texts if t == t.lower()})
        self.size, self.longest = len(self.texts), max(map(len, self.texts))
        self._powers = Powers()
        codes, bounds = _codes(self.texts)
        hashes = SpanHash(codes, self._powers).of(bounds[:-1], bounds[1:])
        self._numbers = Lookup(hashes, np.arange(self.size), -1)

    def ending_at(self, codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Number of the piece that the ``length`` characters before each end spell, or -1."""
        return self._numbers.get(self._hashes.of(ends - length, ends))

    def load(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes, bounds = _codes(words)
        self._hashes = SpanHash(codes, self._powers)
        return codes, bounds


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])


def _count_pieces(pieces: Pieces, words: list[str], weights: np.ndarray) -> np.ndarray:
    """How often each piece occurs in the words, per row of ``weights`` (times of each word)."""
    codes, bounds = pieces.load(words)
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    place = np.arange(len(codes)) - bounds[owner]
    total = np.zeros((len(weights), pieces.size))
    for length in range(1, pieces.longest + 1):
        at = np.flatnonzero(place >= length - 1)
        found = pieces.ending_at(codes, at + 1, length)
        at, found = at[found >= 0], found[found >= 0]
        for row, weight in zip(total, weights):
            row += np.bincount(found, weights=weight[owner[at]], minlength=pieces.size)
    return total


@dataclass
class LanguageModel:
    """Piece probabilities by language, with one further row for characters outside the vocabulary."""

    languages: list[str]
    probabilities: np.ndarray

    def words(self, pieces: Pieces, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over all its segmentations."""
        parts = [self._forward(pieces, words[at:at + _WORDS_AT_ONCE]) for at in range(0, len(words), _WORDS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))

    def _forward(self, pieces: Pieces, words: list[str]) -> np.ndarray:
        codes, bounds = pieces.load(words)
        sizes = np.diff(bounds)
        place = np.arange(len(codes)) - np.repeat(bounds[:-1], sizes)
        # chance[ending[l - 1, i]] is that of the piece of l characters that ends at character i: 0 if there is none.
        chance = np.vstack([self.probabilities, np.zeros(len(self.languages))])
        ending = np.full((pieces.longest, len(codes)), pieces.size + 1, np.int32)
        ending[0] = pieces.size
        for length, own in enumerate(ending, 1):
            at = np.flatnonzero(place >= length - 1)
            found = pieces.ending_at(codes, at + 1, length)
            own[at[found >= 0]] = found[found >= 0]

        order = np.argsort(-sizes, kind="stable")  # long ones first, so those still open are a prefix
        starts, sizes = bounds[:-1][order], sizes[order]
        still = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0)) + 1), side="left")
        # The sums for the last characters, newest first, each divided by exp(scale).
        before = np.zeros((pieces.longest, len(order), len(self.languages)))
        before[-1] = 1
        newest, scale, total = pieces.longest - 1, np.zeros((len(order), len(self.languages))), np.zeros((len(order), len(self.languages)))
        for at, reading in enumerate(still[:-1].tolist()):
            rows = (newest + np.arange(pieces.longest)) % pieces.longest
            sums = np.einsum("lwk,lwk->wk", before[rows, :reading], chance[ending[:, starts[:reading] + at]])
            newest = (newest - 1) % pieces.longest
            before[newest, :reading] = sums
            done = slice(int(still[at + 1]), reading)
            total[done] = np.log(sums[done]) + scale[done]
            if at % _RESCALED_EVERY == _RESCALED_EVERY - 1:
                scale[:reading] += np.log(sums)
                before[:, :reading] /= sums
        out = np.empty_like(total)
        out[order] = total
        return out


def has_letter(text: str | None) -> bool:
    return bool(text) and bool(_COMMON_LETTER.search(text) or any(map(str.isalpha, text)))


def _words_of(text: str | None) -> list[str]:
    return (_START + (text or "").lower().replace(" ", f" {_START}")).split()


def fit(docs: DataFrame, model_path: str) -> LanguageModel | None:
    """Piece probabilities from every row of ``docs`` (text, lang); None without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, totals = Pieces(model_path), {}
        for batch in batches:
            texts, langs = batch.columns
            for start, stop in blocks(texts, _BLOCK):
                numbers, found = Numbered(), {}
                for text, lang in zip(texts.slice(start, stop - start).to_pylist(),
                                      langs.slice(start, stop - start).to_pylist()):
                    found.setdefault(lang, []).append(numbers.of(_words_of(text)))
                weights = np.stack([np.bincount(np.concatenate(f), minlength=len(numbers)) for f in found.values()])
                for lang, row in zip(found, _count_pieces(pieces, list(numbers), weights)):
                    totals[lang] = totals.get(lang, 0) + row
        for lang, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])],
                ["lang", "piece", "times"])

    counts = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        run, "lang string, piece long, times double").groupBy("lang", "piece").agg(F.sum("times").alias("times")).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    total = np.full((Pieces(model_path).size + 1, len(languages)), 0.5)
    np.add.at(total, (counts["piece"], np.searchsorted(languages, counts["lang"])), counts["times"])
    total[-1] = 0.01
    return LanguageModel(languages, total / total.sum(0))


def identify(docs: DataFrame, model: LanguageModel | None, model_path: str) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs``; needs ``doc_id`` and ``text``.

    ``score`` is the probability of the language found against the others. A
    null text or one without a letter is ``und`` with score 0, and so is every
    text if the model is None. Ties go to the first language in code point order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, numbers, known = Pieces(model_path), Numbered(), None
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in blocks(texts, _BLOCK):
                if len(numbers) > _WORDS_HELD:
                    numbers.clear()
                before = len(numbers)
                rows = texts.slice(start, stop - start).to_pylist()
                lettered = [model is not None and has_letter(t) for t in rows]
                names, scores = ["und"] * len(rows), np.zeros(len(rows))
                found = [numbers.of(_words_of(t)) for t, ok in zip(rows, lettered) if ok]
                if found:
                    if len(numbers) > before:
                        fresh = model.words(pieces, numbers.since(before))
                        known = np.concatenate([known, fresh]) if before else fresh
                    sums = np.add.reduceat(known[np.concatenate(found)], np.cumsum([0, *map(len, found[:-1])]))
                    best = sums.argmax(1)
                    at = np.flatnonzero(lettered)
                    scores[at] = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
                    for i, b in zip(at.tolist(), best.tolist()):
                        names[i] = model.languages[b]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of the labelled documents that aren't held out."""
    docs, path = read(spark, folder, "documents"), model_file()
    found = identify(docs, fit(docs.where(~held_out(F.col("doc_id"))), path), path)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
