"""Token-id files with grammar compression and random access.

Documents are written in ascending order of their ids, in shards of about
``SHARD_TOKENS`` token ids. Each shard is compressed by itself with Re-Pair:
pairs of ids that occur often are replaced by a new symbol, again and again,
and the rules are stored with the shard. Beside each rule stands the length it
expands to, so the symbols that hold a given range of tokens are found by
summing lengths, and only those are expanded.

The files are Parquet; a row is a shard:

- ``part``, ``shard``: its place in the order
- ``before``: the number of token ids in earlier shards of the same part
- ``doc_ids``, ``doc_tokens``: the documents and their numbers of token ids
- ``first_rule``: the first symbol that stands for a pair
- ``rules``: the pairs, two 32-bit integers each, little-endian; later rules may use earlier ones
- ``lengths``: how many token ids each rule stands for, 32-bit
- ``symbols``: the compressed sequence, 32-bit
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import read
from revlens.llm.text import HashedWords, WordIds, blocks, gather, lists
from revlens.session import shared_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END = 1
SHARD_TOKENS = 1 << 20
_WORDS_HELD, _PARTS_HELD = 3_000_000, 800_000
_LEAST = 4  # a rule is stored as three integers, so it pays from four uses on
_SPAN = 32  # pairs this many times rarer than the most frequent one wait for a later round
_FIELDS = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("doc_tokens", pa.list_(pa.int64())), ("first_rule", pa.int64()),
                     ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
_COLUMNS = ("part int, shard int, before long, doc_ids array<long>, doc_tokens array<long>, first_rule long, "
            "rules binary, lengths binary, symbols binary")


def _apart(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and pairs without those that overlap the same pair: of a run, every other one from the left."""
    follows = np.flatnonzero(keys[1:] == keys[:-1])
    follows = follows[at[follows + 1] - at[follows] == 1] + 1
    place = np.arange(len(follows))
    first = np.append(True, np.diff(follows) != 1)[:len(follows)]
    taken = follows[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
    return (np.delete(at, taken), np.delete(keys, taken)) if len(taken) else (at, keys)


@dataclass
class Grammar:
    """A compressed id sequence: symbols, and the pair and expanded length of every rule."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Re-Pair in rounds, until no pair occurs often enough to pay for its rule.

        A round replaces the most frequent pairs together; where two of them
        overlap, the more frequent one is taken. A pair that has become too rare
        never gets frequent again, so later rounds look only at ``live`` places: those
        beside new symbols and those of pairs that are still frequent.
        """
        first_rule = int(ids.max(initial=0)) + 1
        symbols = ids.astype(np.int64)
        live = np.arange(len(symbols)) < len(symbols) - 1
        claims = np.zeros(len(symbols) + 2, np.int32)  # by place, how frequent the pair is that wants it; else 0
        rules, made = [np.zeros((0, 2), np.int64)], 0
        while True:
            at = np.flatnonzero(live)
            keys = symbols[at] << 32 | symbols[at + 1]
            bits = min(max(len(at), 2).bit_length(), 18)
            slots = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
            at_most = np.bincount(slots, minlength=1)  # pairs can share a slot, so none is more frequent than this
            if at_most.max() < _LEAST:
                break
            at_most, least = at_most[slots], max(_LEAST, int(at_most.max()) // _SPAN)
            live[at[at_most < _LEAST]] = False
            frequent = np.flatnonzero(at_most >= least)
            at, keys = _apart(at[frequent], keys[frequent])
            order = np.argsort(keys)
            at, keys = at[order], keys[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            times = np.diff(starts, append=len(keys))
            live[at[np.repeat(times < _LEAST, times)]] = False
            if times.max() < _LEAST:
                continue
            chosen = np.flatnonzero(times >= min(least, times.max()))
            chosen = chosen[np.argsort(times[chosen], kind="stable")]
            rank = np.zeros(len(times), np.int32)
            rank[chosen] = np.arange(1, len(chosen) + 1)
            rank = np.repeat(rank, times)
            claims[at + 1] = rank
            won = (rank > claims[at]) & (rank > claims[at + 2])
            claims[at + 1] = 0
            at, rank = at[won], rank[won]
            pays = np.bincount(rank, minlength=len(chosen) + 1) >= _LEAST
            at, rank = at[pays[rank]], rank[pays[rank]]
            symbols[at] = first_rule + made + np.cumsum(pays)[rank] - 1
            live[at] = live[np.maximum(at - 1, 0)] = True
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            kept = np.flatnonzero(kept)
            symbols, live = symbols[kept], live[kept]
            live[-1] = False
            pairs = keys[starts[chosen[pays[1:]]]]
            rules.append(np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1))
            made += len(pairs)
        grammar = cls(first_rule, np.concatenate(rules), np.zeros(0, np.int64), symbols)
        grammar.lengths = grammar._rule_lengths([len(r) for r in rules])
        return grammar

    def _rule_lengths(self, rounds: list[int]) -> np.ndarray:
        """How many ids each rule stands for; the rules of one round use only those of earlier ones."""
        lengths, at = np.ones(len(self.rules) + 1, np.int64), 0  # the last one is that of a plain id
        for n in rounds:
            parts = self.rules[at:at + n] - self.first_rule
            lengths[at:at + n] = lengths[np.where(parts < 0, len(self.rules), parts)].sum(1)
            at += n
        return lengths[:-1]

    def _expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """What each rule stands for, one after the other, and where each begins."""
        flat = self.rules.reshape(-1)
        while (flat >= self.first_rule).any():
            size = 1 + (flat >= self.first_rule)
            at = (np.cumsum(size) - size)[size == 2]
            pairs = self.rules[flat[size == 2] - self.first_rule]
            flat = np.repeat(flat, size)
            flat[at], flat[at + 1] = pairs[:, 0], pairs[:, 1]
        return flat, np.cumsum(self.lengths) - self.lengths

    def tokens(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; only the symbols that hold them are expanded."""
        rule = self.symbols - self.first_rule
        size = np.where(rule < 0, 1, np.append(self.lengths, 1)[np.maximum(rule, -1)])
        ends = np.cumsum(size)
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        symbols, rule, size = self.symbols[first:last], rule[first:last], size[first:last]
        skipped = int(ends[first - 1]) if first else 0
        out = np.repeat(symbols, size)
        flat, starts = self._expansions()
        made = np.flatnonzero(rule >= 0)
        out[gather((np.cumsum(size) - size)[made], size[made])] = flat[gather(starts[rule[made]], size[made])]
        return out[start - skipped:stop - skipped]


class WordTokenizer:
    """The tokenizers library on single words, with a short cut for their parts.

    The tokenizer lower-cases and then cuts words into letters, digits and
    other signs. In words of plain and accented Latin characters those parts
    are cut here, so that ``Word,`` and ``word.`` need no encoding of their own.
    Other words are encoded whole. Many parts go to the library as one text,
    with a control character between them whose id marks the borders.
    """

    _LATIN = "!-;=-~À-įı-ž"
    _OTHER_LINE = re.compile(rf"(^[{_LATIN}]*[^{_LATIN}\n].*)", re.MULTILINE)
    # One word a line. A line with any other character is one part; a line's end gives an empty part.
    _PART = re.compile(rf"(^[{_LATIN}]*[^{_LATIN}\n].*|'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+)|\n", re.MULTILINE)
    _BORDER = "\x1f"
    _TOGETHER = 1_024

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._border, = self._ids(self._BORDER)
        self._parts = WordIds(self._encode, self._PART.findall, -1, held=_PARTS_HELD)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, lengths = [], []
        for at in range(0, len(parts), self._TOGETHER):
            some = parts[at:at + self._TOGETHER]
            ids = np.array(self._ids(f" {self._BORDER} ".join(some)), np.int64)
            borders = np.flatnonzero(ids == self._border)
            if len(borders) == len(some) - 1:
                found.append(np.delete(ids, borders))
                lengths.append(np.diff(borders, prepend=-1, append=len(ids)) - 1)
            else:  # a part holds the character itself
                alone = [self._ids(p) for p in some]
                found.append(np.array([i for own in alone for i in own], np.int64))
                lengths.append(np.array([len(own) for own in alone]))
        return np.concatenate(found), np.concatenate(lengths)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after the other, and the number of ids of each."""
        stretches = self._OTHER_LINE.split("\n".join(words))
        stretches[::2] = map(str.lower, stretches[::2])
        ids, _ = self._parts.encode(["".join(stretches)])
        ends = np.flatnonzero(ids < 0)
        return ids[ids >= 0].astype(np.int64), np.diff(ends, prepend=-1) - 1


@cache
def _known_words(tokenizer_path: str) -> HashedWords:
    """The words met so far; a Python worker keeps them for its later tasks."""
    return HashedWords(WordTokenizer(tokenizer_path), END, held=_WORDS_HELD)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, an end id after each, to a new folder ``path``.

    Null and empty texts are written as the end id alone. Rows without doc_id
    come first; rows with the same doc_id stand side by side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        words = _known_words(tokenizer_path)
        held: list[tuple] = []

        def shard_row() -> pa.RecordBatch:
            names, counts, ids = zip(*held)
            g = Grammar.compress(np.concatenate(ids))
            names = [n for some in names for n in some]
            packed = [a.astype("<u4").tobytes() for a in (g.rules, g.lengths, g.symbols)]
            return pa.RecordBatch.from_pylist([dict(zip(_FIELDS.names, (
                part, shard, before, names, np.concatenate(counts).tolist(), g.first_rule, *packed)))], schema=_FIELDS)

        for batch in batches:
            names, texts = batch.columns
            for start, stop in blocks(texts):
                ids, counts = words.encode(texts.slice(start, stop - start))
                held.append((names.slice(start, stop - start).to_pylist(), counts, ids))
                size = sum(len(h[2]) for h in held)
                if size >= SHARD_TOKENS:
                    yield shard_row()
                    shard, before, held = shard + 1, before + size, []
        if held:
            yield shard_row()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(run, _COLUMNS).write.parquet(path)


def shard_grammar(row: dict) -> Grammar:
    """The grammar held in one row of the files."""
    rules, lengths, symbols = (np.frombuffer(row[k], "<u4").astype(np.int64) for k in ("rules", "lengths", "symbols"))
    return Grammar(row["first_rule"], rules.reshape(-1, 2), lengths, symbols)


def _read(spark: SparkSession, path: str, columns: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
          schema: str) -> DataFrame:
    """(doc_id, start, ...) per document, with what ``columns`` makes of a shard's ids and the number of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", *(c.split()[0] for c in schema.split(", "))]
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                counts = np.array(row["doc_tokens"], np.int64)
                starts = row["parts_before"] + row["before"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts),
                     *columns(shard_grammar(row).tokens().astype("<i4"), counts)], names)

    shards = spark.read.parquet(path)
    sizes = shards.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition written, so as many as ``spark.sql.shuffle.partitions`` at most.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))
    return shards.join(F.broadcast(parts), "part").mapInArrow(run, f"doc_id long, start long, {schema}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) per document: its token ids, and how many ids of all documents come before them."""
    return _read(spark, path, lambda ids, counts: [lists(ids, counts)], "ids array<int>")


def file_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document in the files, to compare them with other copies.

    The ids are summed up where they are decoded, so they don't leave the task.
    """

    def sums(ids: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        ends = np.cumsum(counts)
        found = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip((ends - counts).tolist(), ends.tolist())]
        return [pa.array(counts), pa.array(found, pa.int64())]

    return _read(spark, path, sums, "n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder, read them back and sum up what they hold."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read(spark, folder, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return file_digests(spark, path)
