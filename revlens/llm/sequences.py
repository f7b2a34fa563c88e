"""Language-model scores by a weighted backoff automaton.

The states of the automaton are the word sequences known from the corpus, up to
one word shorter than the longest that are counted. A state has an arc for every
word that has followed it, weighted with the word's probability there, and a
failure arc to the state without its first word, taken (at a price) when the
word read has no arc. A text is read once from left to right: the state is
carried from word to word, and the log weights of the arcs taken add up.

Probabilities are smoothed by a Dirichlet prior, which is the distribution one
word shorter: after h, word w has (count(hw) + strength p(w)) / (count(h) +
strength). So the weights follow from plain counts, whatever the key.

The automaton grows with the corpus and is never held as a whole. Documents are
dealt into blocks of bounded size. A block asks for the counts of its own
sequences; requests are dealt by sequence, added up and answered; and with the
answers a task builds the part of the automaton that its documents can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import read
from revlens.llm.text import Powers, SpanHash, blocks, mix, split_words

ORDER = 2
STRENGTH = 500.0
BLOCK_BYTES = 8 << 20
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, in place of a word's hash
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Tokens:
    """Hashes of the words of some texts and of the end after each; ``first`` is each text's first token."""

    keys: np.ndarray
    first: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, powers: Powers) -> Tokens:
        words = split_words(texts)
        sizes = words.counts + 1
        keys = np.full(int(sizes.sum()), _END)
        place = np.arange(len(words.starts)) + np.repeat(np.arange(len(sizes)), words.counts)
        keys[place] = SpanHash(_LOWER[words.data], powers).of(words.starts, words.ends)
        return cls(keys, np.cumsum(sizes) - sizes, sizes)


class Sequences:
    """The distinct sequences of up to ``order`` tokens in some texts.

    ``keys`` are their hashes in rising order; ``ending[m, i]`` is the number of
    the sequence of m + 1 tokens that ends at token i (-1 if the text is shorter).
    """

    def __init__(self, tokens: Tokens, order: int) -> None:
        place = np.arange(len(tokens.keys)) - np.repeat(tokens.first, tokens.sizes)
        keys, at = [tokens.keys], [np.arange(len(tokens.keys))]
        longest = tokens.keys
        for length in range(1, order):
            longest = np.append(np.uint64(0), mix(longest[:-1] * np.uint64(3) + mix(tokens.keys[1:])))[:len(longest)]
            at.append(np.flatnonzero(place >= length))
            keys.append(longest[at[-1]])
        self.keys, self.example, numbers = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        self.ending = np.full((order, len(tokens.keys)), -1, np.int32)
        for own, where, found in zip(self.ending, at, np.split(numbers, np.cumsum([len(a) for a in at])[:-1])):
            own[where] = found
        self.at = np.concatenate(at)[self.example]
        self.length = np.searchsorted(np.cumsum([len(a) for a in at]), self.example, side="right")

    def counted(self, tokens: np.ndarray) -> np.ndarray:
        """How often each sequence ends at one of the chosen tokens."""
        return sum(np.bincount(own[tokens & (own >= 0)], minlength=len(self.keys)) for own in self.ending)


class Automaton:
    """The states and arcs that some texts can reach. Sequence number s is a state, and the arc that leads to it."""

    def __init__(self, found: Sequences, times: np.ndarray, tokens: int, words: int, strength: float) -> None:
        self.ending, self.order, self.known = found.ending, len(found.ending), times > 0
        self.shorter = np.where(found.length > 0, found.ending[found.length - 1, found.at], -1)
        chance = (times + 0.5) / (tokens + 0.5 * (words + 1))
        for length in range(1, self.order):
            own = np.flatnonzero(found.length == length)
            before = times[found.ending[length - 1, found.at[own] - 1]]
            chance[own] = (times[own] + strength * chance[self.shorter[own]]) / (before + strength)
        self.arc, self.failure = np.log10(chance), np.log10(strength / (times + strength))

    def read(self, tokens: Tokens) -> np.ndarray:
        """Log10 probability of each text. All texts are read side by side, a token at a time."""
        order = np.argsort(-tokens.sizes, kind="stable")  # long ones first, so those not yet at their end are in front
        first, sizes = tokens.first[order], tokens.sizes[order]
        still = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
        state, length, total = np.full(len(order), -1), np.zeros(len(order), np.int64), np.zeros(len(order))
        for step, reading in enumerate(still.tolist()):
            at, now, words, sums = first[:reading] + step, state[:reading], length[:reading], total[:reading]
            arc = self.ending[words, at]
            failing = np.flatnonzero(~self.known[arc] & (words > 0))
            while len(failing):
                sums[failing] += self.failure[now[failing]]
                now[failing] = self.shorter[now[failing]]
                words[failing] -= 1
                arc[failing] = self.ending[words[failing], at[failing]]
                failing = failing[~self.known[arc[failing]] & (words[failing] > 0)]
            sums += self.arc[arc]
            full = words == self.order - 1
            now[:] = np.where(full, self.shorter[arc], np.where(self.known[arc], arc, -1))
            words += ~full & self.known[arc]
        out = np.empty(len(order))
        out[order] = total
        return out


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on: sorted or small ones compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def _ask(order: int, parts: int):
    """A block's distinct sequences and their counts in what is learned from, cut by ranges of the hash."""
    bounds = np.array([(part << 64) // parts for part in range(parts)], np.uint64)

    def run(key: tuple, docs: pa.Table) -> pa.Table:
        tokens = Tokens.of(docs["text"].combine_chunks(), Powers())
        found = Sequences(tokens, order)
        times = found.counted(np.repeat(docs["learn"].to_numpy(), tokens.sizes))
        cuts = np.append(np.searchsorted(found.keys, bounds), len(found.keys))
        some = np.flatnonzero(np.diff(cuts))
        spans = [slice(cuts[part], cuts[part + 1]) for part in some]
        return pa.table({"block": pa.array([key[0].as_py()] * len(some), pa.int64()), "part": pa.array(some, pa.int64()),
                         "keys": pa.array([_planes(found.keys[s]) for s in spans], pa.binary()),
                         "times": pa.array([_planes(times[s]) for s in spans], pa.binary())})

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """The requests of all blocks for one range of sequences, with the counts of all blocks together."""
    keys = [_numbers(k) for k in asked["keys"].to_pylist()]
    _, number = np.unique(np.concatenate(keys), return_inverse=True)
    times = np.bincount(number, weights=np.concatenate([_numbers(t) for t in asked["times"].to_pylist()]).astype(float))[number]
    totals = [_planes(t) for t in np.split(times, np.cumsum([len(k) for k in keys])[:-1])]
    return pa.table({"block": asked["block"], "part": asked["part"], "times": pa.array(totals, pa.binary())})


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct ones in all texts, an end after each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for start, stop in blocks(batch.column(0), BLOCK_BYTES):
                words, times = np.unique(Tokens.of(batch.column(0).slice(start, stop - start), powers).keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    words = docs.select("text").mapInArrow(run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    found = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("word")).first()
    return found[0], found[1]


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs`` (doc_id, text).

    ``score`` is the model's log10 probability of the whole text, its end
    included, and ``base_score`` the same without any context. The model learns
    from the rows where ``learn`` holds, each as often as it occurs. A null text
    counts as empty: only its end is scored. Words are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"))
    tokens, words = corpus_size(docs.where("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(-(-size // BLOCK_BYTES)) or 1
    dealt = docs.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        own = Tokens.of(texts["text"].combine_chunks(), Powers())
        found = Sequences(own, order)
        times = np.concatenate([_numbers(t) for t in answers.sort_by("part")["times"].to_pylist()]).astype(np.int64)
        automaton = Automaton(found, times, tokens, words, strength)
        single = found.ending[0]
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": own.sizes, "n_known": np.add.reduceat(automaton.known[single], own.first, dtype=np.int64),
            "train_tokens": np.full(len(own.sizes), tokens), "base_score": np.add.reduceat(automaton.arc[single], own.first),
            "score": automaton.read(own)})

    answers = dealt.groupBy("block").applyInArrow(_ask(order, parts), "block long, part long, keys binary, times binary").groupBy(
        "part").applyInArrow(_answer, "block long, part long, times binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model of four fifths of them, chosen by the CRC-32 of the id."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
