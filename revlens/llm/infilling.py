"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is cut between units, a word with the white space before it, at two
places drawn from its id. Places are ranks (so many units) and cutting needs
characters, which an indexable skip list turns into each other: its lowest lane
has every unit, each lane above it about a quarter of the one below, and every
node carries how many units and how many code points it spans. A search walks
along a lane while the units it passes fit the rank, then goes down a lane, and
has then passed exactly the characters before the cut. One list holds a block
of texts, and all their cuts are searched for at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import read
from revlens.llm.text import blocks, split_words, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
TRANSFORMED = 50  # of 100 texts
SUFFIX_FIRST = 80  # of 100 transformed ones
_SHARE_ABOVE = 0.25
_NEVER = np.int64(1) << 62


class SkipList:
    """Units and their widths in code points, found by rank."""

    def __init__(self, widths: np.ndarray, seed: int = 0) -> None:
        # The last node of every lane ends the list: no search can pass it.
        units, points = np.append(np.ones(len(widths), np.int64), _NEVER), np.append(widths, 0).astype(np.int64)
        heights = np.random.default_rng(seed).geometric(1 - _SHARE_ABOVE, len(units)) - 1
        heights[[0, -1]] = _NEVER
        self._lanes = [(units, points, np.arange(len(units)))]
        while len(units) > 8:
            kept = np.flatnonzero(heights >= len(self._lanes))
            heights = heights[kept]
            units, points = np.add.reduceat(units, kept), np.add.reduceat(points, kept)
            self._lanes.append((units, points, kept))

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Code points in the first ``ranks[i]`` units."""
        node, left, passed = np.zeros(len(ranks), np.int64), ranks.astype(np.int64), np.zeros(len(ranks), np.int64)
        for units, points, below in reversed(self._lanes):
            going = np.flatnonzero(units[node] <= left)
            while len(going):
                at = node[going]
                left[going] -= units[at]
                passed[going] += points[at]
                node[going] += 1
                going = going[units[node[going]] <= left[going]]
            node = below[node]
        return passed


def unit_widths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each unit, text after text, and the number of units of each text.

    White space after the last word, or without any word, is a unit of its own.
    """
    data, bounds = text_bytes(texts)
    words = split_words(texts)
    last = np.append(words.ends, 0)[words.first[1:] - 1]
    tail = np.where(words.counts > 0, last, bounds[:-1]) < bounds[1:]
    ends = np.sort(np.concatenate([words.ends, bounds[1:][tail]]))
    starts = np.append(0, ends)[:len(ends)]
    leads = (data & 0xC0) != 0x80
    return np.add.reduceat(leads, starts, dtype=np.int64) if len(ends) else np.zeros(0, np.int64), words.counts + tail


def _draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    return tuple(np.frombuffer(hashlib.sha256(key.encode()).digest()[:16], ">u4").tolist())


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, text) per row of ``docs`` (doc_id, text).

    ``n`` is the number of units and ``text`` the example. ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: the text as it
    is, also if it is empty or has a marker in it; then the lengths are null. A
    null text counts as empty. Draws depend on seed and id alone, so rows with
    the same id, or without one, are cut at the same ranks as far as they go.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                yield examples(batch.slice(start, stop - start))

    def examples(batch: pa.RecordBatch) -> pa.RecordBatch:
        widths, counts = unit_widths(batch.column(1))
        draws = np.array([_draws(i, seed) for i in batch.column(0).to_pylist()], np.int64)
        first = np.cumsum(counts) - counts
        cuts = np.sort(draws[:, :2] % (counts + 1)[:, None], axis=1)
        found = SkipList(widths).points_before(np.concatenate([first, first + cuts[:, 0], first + cuts[:, 1]])).reshape(3, -1)
        forms, prefixes, middles, out = [], [], [], []
        for text, begin, one, two, (_, _, chosen, order) in zip(batch.column(1).to_pylist(), *found.tolist(), draws.tolist()):
            text = text or ""
            if not text or chosen % 100 >= TRANSFORMED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                form, sizes, example = "plain", (None, None), text
            else:
                sizes = one - begin, two - one
                prefix, middle, suffix = text[:one - begin], text[one - begin:two - begin], text[two - begin:]
                form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
                example = (f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if form == "spm" else
                           f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")
            forms.append(form)
            prefixes.append(sizes[0])
            middles.append(sizes[1])
            out.append(example)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()),
             pa.array(middles, pa.int64()), pa.array(out, pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def original(text: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def infilling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as an example, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(original(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
