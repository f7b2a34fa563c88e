"""Word boundaries and rolling hashes over Arrow text columns, without a Python loop per word.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All of these are single bytes in
UTF-8 that occur in no other character, so words can be cut on bytes.

``split_words`` looks at one block of texts at a time; ``blocks`` cuts an Arrow
batch into such blocks, so the working memory follows the block size and the
longest single text, not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """The words of a block of texts: byte spans in ``data``, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``[start, stop)`` of about ``limit`` bytes of text; a longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, one after the other, and the offsets between them. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    inside = ~_SPACE[data]
    begins, closes = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cut = bounds[(bounds > 0) & (bounds < len(data))]
        begins[cut] = inside[cut]
        closes[cut - 1] = inside[cut - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int = _BASE) -> None:
        self._steps = [np.uint64(base), np.uint64(pow(base, -1, 1 << 64))]
        self._tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """At least ``n`` powers of the base, and as many of its inverse."""
        if len(self._tables[0]) < n:
            for i, step in enumerate(self._steps):
                table = np.full(max(n, 1 << 16), step, np.uint64)
                table[0] = 1
                self._tables[i] = np.multiply.accumulate(table)
        return self._tables[0], self._tables[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of a sequence, from one running sum over it.

    The hash of a span depends on its values and length alone, not on where
    the span lies.
    """

    def __init__(self, values: np.ndarray, powers: Powers) -> None:
        up, self._down = powers.upto(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Numbered(dict):
    """Numbers strings 0, 1, 2... in the order of their first lookup."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def since(self, number: int) -> list[str]:
        """The strings numbered from ``number`` on."""
        return list(islice(self, number, None))


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the spans ``starts[i] .. starts[i] + lengths[i]``, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values)


class Lookup:
    """A fixed map from 64-bit keys to 64-bit values, asked for many keys at once."""

    _BITS = 20

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int) -> None:
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        slots, first = np.unique(self._slot(keys), return_index=True)
        self._missing = missing
        self._keys, self._values = np.zeros(1 << self._BITS, keys.dtype), np.full(1 << self._BITS, missing, np.int64)
        self._keys[slots], self._values[slots] = keys[first], values[first]
        self._used = np.zeros(1 << self._BITS, np.int8)
        self._used[slots] = 1
        # Keys whose slot was taken are kept sorted beside the slots.
        self._more, self._more_values = np.delete(keys, first), np.delete(values, first)
        self._used[self._slot(self._more)] = 2

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(_BASE) >> np.uint64(64 - self._BITS)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = np.where(self._keys[slot] == keys, self._values[slot], self._missing)
        more = np.flatnonzero((found == self._missing) & (self._used[slot] == 2))
        if len(more):
            at = np.minimum(np.searchsorted(self._more, keys[more]), len(self._more) - 1)
            found[more] = np.where(self._more[at] == keys[more], self._more_values[at], self._missing)
        return found


class WordIds:
    """Encodes texts word by word, and each different word once.

    ``encode`` gives the ids of a list of words, one after the other, and the
    number of ids of each. ``words`` cuts a text into parts that are encoded
    alike wherever they stand. Words met before are remembered within a task
    and forgotten when there are more than ``held``.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 words: Callable[[str | None], list[str]], end: int, held: int = 1_500_000) -> None:
        self._encode, self._words, self._end, self._held = encode, words, end, held
        self._forget()

    def _forget(self) -> None:
        self._numbers = Numbered({"": 0})  # no text contains it: stands for the end of a text
        self._ids, self._lengths = np.array([self._end], np.int32), np.ones(1, np.int32)
        self._starts = np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, the end id after each, and the number of ids of each text."""
        if len(self._numbers) > self._held:
            self._forget()
        known, found, counts = len(self._numbers), [], []
        for text in texts:
            words = self._words(text)
            words.append("")
            found.append(self._numbers.of(words))
            counts.append(len(words))
        if len(self._numbers) > known:
            ids, lengths = self._encode(self._numbers.since(known))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._lengths = np.concatenate([self._lengths, lengths.astype(np.int32)])
        at = np.concatenate(found)
        sizes = self._lengths[at].astype(np.int64)
        return self._ids[gather(self._starts[at], sizes)], np.add.reduceat(sizes, np.cumsum([0, *counts[:-1]]))


class HashedWords:
    """Encodes texts word by word, and each different word once, without a Python object per word.

    Words are those of ``split_words``, told apart by 64-bit hashes. ``encode`` gives
    the ids of a list of words, one after the other, and the number of ids of each.
    Words met before are remembered, and forgotten when there are more than ``held``.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], end: int, held: int) -> None:
        self._encode, self._end, self._held, self._powers = encode, end, held, Powers()
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in the order of the hashes
        # Number 0 stands for the end of a text.
        self._ids, self._lengths, self._starts = np.array([self._end], np.int32), np.ones(1, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, the end id after each, and the number of ids of each text."""
        if len(self._hashes) > self._held:
            self._forget()
        words = split_words(texts)
        hashes = SpanHash(words.data, self._powers).of(words.starts, words.ends)
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
        different = hashes[first]
        self._learn(different, words, order[first])
        numbers = np.empty(len(order), np.int32)
        numbers[order] = self._numbers[np.searchsorted(self._hashes, different)][np.cumsum(first) - 1]
        numbers = np.insert(numbers, words.first[1:], 0)
        sizes = self._lengths[numbers].astype(np.int64)
        ends = np.cumsum(words.counts + 1)
        return self._ids[gather(self._starts[numbers], sizes)], np.diff(np.cumsum(sizes)[ends - 1], prepend=0)

    def _learn(self, hashes: np.ndarray, words: Words, at: np.ndarray) -> None:
        """Encode those of the different words, which stand at ``at``, that weren't met before."""
        place = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self._hashes)
        new[inside] = self._hashes[place[inside]] != hashes[inside]
        if not new.any():
            return
        starts = words.starts[at[new]]
        lengths = words.ends[at[new]] - starts + 1
        lines = words.data.take(gather(starts, lengths), mode="clip")
        lines[np.cumsum(lengths) - 1] = ord("\n")
        ids, lengths = self._encode(lines.tobytes().decode().split("\n")[:-1])
        numbers = len(self._lengths) + np.arange(len(lengths), dtype=np.int32)
        self._hashes, self._numbers = (np.insert(a, place[new], b) for a, b in ((self._hashes, hashes[new]), (self._numbers, numbers)))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        self._lengths = np.concatenate([self._lengths, lengths.astype(np.int32)])
