"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint from the XXH64 values of its word
shingles. Two documents are linked when their fingerprints differ in at most
``max_bits`` bits, and a group is everything reachable over links.

Finding the links (pigeonhole): with the 64 bits split into ``max_bits + 3``
blocks, a close pair differs in at most ``max_bits`` of them and so agrees in
at least three. Every distinct fingerprint is filed under each choice of three
blocks, and only fingerprints filed together are compared, bit by bit. Equal
fingerprints count once, so exact copies cost nothing here. Fingerprints under
one key are joined into groups with one link each, not one per pair. A key
with more than ``KEY_ROWS`` fingerprints isn't held in memory: its rows go
round again, filed under further blocks of the bits that are still free. No
link is lost on the way, since the same argument holds for the free bits. After
two rounds at most 16 bits are free, so a key can't hold more than 65,536.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import read, stored
from revlens.llm.components import components
from revlens.llm.text import blocks

KEY_ROWS = 20_000
_SEED = 42
_CHUNK = 1 << 16
_FEW_BITS = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: A-Z lower-cased, white-space separated words, shingles joined by a space.

    A bit is set when more than half of the shingles' XXH64 values have it.
    A text shorter than one shingle is a single shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        to = min(count, at + _CHUNK)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1:to + size - 1].tolist())
        values = np.fromiter((digest(line[s:e], _SEED) for s, e in spans), np.uint64, to - at)
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``; the 64 bits are held as a signed bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in blocks(texts):
                found = [fingerprint(t, shingle_words) for t in texts.slice(start, stop - start).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(np.array(found, np.uint64).view(np.int64))],
                    ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _masks(taken: int, max_bits: int) -> list[int]:
    """``taken`` with each choice of three further blocks of the free bits, as signed 64-bit numbers."""
    free = [b for b in range(64) if not taken >> b & 1]
    parts = [p for p in np.array_split(free, max_bits + 3)]
    found = [taken | sum(1 << int(b) for p in chosen for b in p) for chosen in combinations(parts, 3)]
    return np.array(found, np.uint64).view(np.int64).tolist()


def _spanning(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect every group of close fingerprints, one per member beyond the first."""
    todo = np.arange(len(prints))
    left, right = [], []
    while len(todo):
        frontier, todo = [todo[0]], todo[1:]
        while frontier and len(todo):
            at = frontier.pop()
            near = np.bitwise_count(prints[todo] ^ prints[at]) <= max_bits
            if near.any():
                found, todo = todo[near], todo[~near]
                left.append(np.full(len(found), at))
                right.append(found)
                frontier.extend(found.tolist())
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def _compare(max_bits: int, key_rows: int):
    """Rows (mask, value, fingerprint, node), sorted by key, to links (a, b, 0) or, of large keys, (node, print, mask)."""

    def links(run: np.ndarray) -> np.ndarray:
        a, b = _spanning(run[:, 2].view(np.uint64), max_bits)
        return np.stack([run[a, 3], run[b, 3], np.zeros(len(a), np.int64)], axis=1)

    def again(run: np.ndarray) -> np.ndarray:
        return run[:, [3, 2, 0]]

    def fits(run: np.ndarray) -> bool:
        return len(run) <= key_rows or 64 - (int(run[0, 0]) & (1 << 64) - 1).bit_count() <= _FEW_BITS

    def flush(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        sizes = np.diff(cuts)
        pairs = cuts[:-1][sizes == 2]
        close = pairs[np.bitwise_count((rows[pairs, 2] ^ rows[pairs + 1, 2]).view(np.uint64)) <= max_bits]
        out = [np.stack([rows[close, 3], rows[close + 1, 3], np.zeros(len(close), np.int64)], axis=1)]
        for i in np.flatnonzero(sizes > 2):
            run = rows[cuts[i]:cuts[i + 1]]
            out.append(links(run) if fits(run) else again(run))
        return np.concatenate(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.zeros((0, 4), np.int64), None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            if not len(rows):
                continue
            out = []
            if large is not None:
                same = int((rows[:, :2] == large).all(1).sum())
                out.append(again(rows[:same]))
                rows = rows[same:]
            if len(rows):
                large = None
                rows = np.concatenate([held, rows])
                change = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
                last = int(change[-1]) if len(change) else 0
                out.append(flush(rows[:last], np.concatenate([[0], change])) if last else rows[:0, :3])
                held = rows[last:]
                if not fits(held):
                    large = held[0, :2].copy()
                    out.append(again(held))
                    held = held[:0]
            yield _table(np.concatenate(out))
        if len(held):
            yield _table(flush(held, np.array([0, len(held)])))

    return run


def _table(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[:, i])) for i in range(3)], ["a", "b", "mask"])


def close_links(nodes: DataFrame, max_bits: int = 3, key_rows: int = KEY_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``nodes`` has (node, fingerprint), each fingerprint once. The links span the
    groups: two close fingerprints are always connected, if not always directly.
    """
    spark = nodes.sparkSession
    masks = [0]
    todo = nodes.select("node", "fingerprint", F.lit(0).cast("long").alias("taken"))
    found = None
    while True:
        finer = spark.createDataFrame([(m, _masks(m & (1 << 64) - 1, max_bits)) for m in masks],
                                      "taken long, masks array<long>")
        keyed = todo.join(F.broadcast(finer), "taken").select("node", "fingerprint", F.explode("masks").alias("mask"))
        compared = stored(
            keyed.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint", "node")
            .repartition("mask", "value").sortWithinPartitions("mask", "value", "node")
            .mapInArrow(_compare(max_bits, key_rows), "a long, b long, mask long"))
        links = compared.where("mask = 0").select("a", "b")
        found = links if found is None else found.union(links)
        large = compared.where("mask <> 0")
        masks = [r.mask for r in large.select("mask").distinct().collect()]
        if not masks:
            return found
        todo = large.select(F.col("a").alias("node"), F.col("b").alias("fingerprint"), F.col("mask").alias("taken"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``; needs columns ``doc_id`` and ``text``.

    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included. Null and empty texts have fingerprint 0 and are linked like
    any other. A repeated row gets the same answer each time. A row without
    doc_id can't name a group: it takes its group's smallest id, or null if no
    row of the group has one. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words))
    nodes = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components(close_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    A repeated doc_id stays once. Rows without doc_id stay, as none of them can
    be named as a copy. Columns are unchanged.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["first_id"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(docs["doc_id"].isNull()))


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint as 16 hex digits and its near-duplicate group."""
    groups = near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
