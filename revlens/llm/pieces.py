"""SentencePiece BPE encoding and decoding, as vectorised merge rounds over flat symbol arrays.

A text is a row of words: a run of spaces (written as U+2581) and what follows
it. No piece of the vocabulary reaches over such a border, which is checked when
the model is read, so words can be encoded apart and a word seen before needn't
be encoded again.

The words of a block lie in one array of symbols. In each round every word
looks for the best-ranked pair of neighbours it holds and merges all its
occurrences at once, from the left and without overlap; the array is then
compacted. A word is done when no pair of it is in the vocabulary.

The library merges one pair at a time. Both ways agree as long as merging a
pair never makes a better one while other occurrences still wait. Where that
happens, the word is encoded again with a single merge each round.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from revlens.llm import read
from revlens.llm.text import Lookup, WordIds, blocks, gather, lists

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_NONE = np.iinfo(np.int64).max
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceModel:
    """The vocabulary of a SentencePiece BPE model: its pieces, merges and byte pieces."""

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if (proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces
                or not proto.normalizer_spec.add_dummy_prefix or any(_SPACE in p.lstrip(_SPACE) for p in normal)):
            raise ValueError(f"{path}: the model normalises text or has pieces that span words")
        self.end = next(i for i, p in enumerate(proto.pieces) if p.piece == proto.trainer_spec.eos_piece)
        self.size = len(proto.pieces)
        scores = sorted({proto.pieces[i].score for i in normal.values()}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        merges = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = normal.get(piece[:cut], -1), normal.get(piece[cut:], -1)
                # Characters outside the vocabulary can't be parts: every part of a piece is a piece or never arises.
                if left >= 0 and right >= 0:
                    merges[left << 32 | right] = rank[proto.pieces[i].score] << 32 | i
        self.merges = Lookup(np.array(list(merges), np.int64), np.array(list(merges.values()), np.int64), _NONE)
        self.chars = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in normal.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        self.bytes = np.zeros(256, np.int64)
        self.surface = []
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                value = int(p.piece[1:-1], 16)
                self.bytes[value] = i
                self.surface.append(bytes([value]))
            else:
                self.surface.append({_CONTROL: b"", _UNKNOWN: proto.trainer_spec.unk_surface.encode()}.get(
                    p.type, p.piece.replace(_SPACE, " ").encode()))

    def _ranks(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and id of the merges of the symbols at ``at`` with the next ones of the same words."""
        found = self.merges.get(symbols[at] << 32 | symbols[at + 1])
        found[words[at] != words[at + 1]] = _NONE
        return found

    def _merge(self, symbols: np.ndarray, words: np.ndarray, count: int, single: bool) -> tuple:
        """Final symbols, their words, and the words whose merges may have come in another order."""
        done, done_words, doubtful = [], [], np.zeros(count, bool)
        last, many = np.full(count, -1, np.int64), np.zeros(count, bool)
        ranks = np.append(self._ranks(symbols, words, np.arange(len(symbols) - 1)), _NONE)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            lengths = np.diff(np.append(starts, len(words)))
            best = np.minimum.reduceat(ranks, starts) >> 32
            own = words[starts]
            doubtful[own] |= many[own] & (best <= last[own])
            open_ = best != _NONE >> 32
            if not open_.all():
                keep = np.repeat(open_, lengths)
                done.append(symbols[~keep])
                done_words.append(words[~keep])
                symbols, words, ranks = symbols[keep], words[keep], ranks[keep]
                best, own, lengths = best[open_], own[open_], lengths[open_]
                if not len(symbols):
                    break
            hit = np.flatnonzero(ranks >> 32 == np.repeat(best, lengths))
            if single:
                hit = hit[np.append(True, words[hit[1:]] != words[hit[:-1]])]
            else:  # of neighbouring hits, every other one from the left
                run = np.append(True, np.diff(hit) != 1)
                first = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
                hit = hit[(np.arange(len(hit)) - first) % 2 == 0]
            last[own] = best
            many[own] = np.bincount(words[hit], minlength=count)[own] > 1
            symbols[hit] = ranks[hit] & 0xFFFFFFFF
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, words, ranks = symbols[keep], words[keep], ranks[keep]
            hit -= np.arange(len(hit))  # where the merged symbols are now
            touched = np.zeros(len(symbols) + 1, bool)
            touched[hit] = touched[hit - 1] = True
            ranks[hit] = _NONE
            near = np.flatnonzero(touched[:len(symbols) - 1])
            ranks[near] = self._ranks(symbols, words, near)
        symbols, words = np.concatenate(done or [symbols]), np.concatenate(done_words or [words])
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order], np.flatnonzero(doubtful)

    def encode_words(self, words: list[str], single: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and the number of ids of each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols, owner, doubtful = self._merge(self.chars[codes], np.repeat(np.arange(len(words)), sizes),
                                               len(words), single)
        symbols, owner = self._as_bytes(symbols, owner)
        counts = np.bincount(owner, minlength=len(words))
        if len(doubtful):
            again, lengths = self.encode_words([words[i] for i in doubtful], single=True)
            keep = ~np.isin(owner, doubtful)
            symbols = np.concatenate([symbols[keep], again])
            owner = np.concatenate([owner[keep], np.repeat(doubtful, lengths)])
            symbols = symbols[np.argsort(owner, kind="stable")]
            counts[doubtful] = lengths
        return symbols, counts

    def _as_bytes(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary become the byte pieces of their UTF-8 form."""
        alien = np.flatnonzero(symbols >= self.size)
        if not len(alien):
            return symbols, owner
        forms = [chr(c).encode("utf-8", "surrogatepass") for c in (symbols[alien] - self.size).tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[alien] = [len(f) for f in forms]
        out = np.repeat(symbols, sizes)
        first = np.cumsum(sizes) - sizes
        out[gather(first[alien], sizes[alien])] = self.bytes[np.frombuffer(b"".join(forms), np.uint8)]
        return out, np.repeat(owner, sizes)


def _words(text: str | None) -> list[str]:
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " " or _SPACE in text:
        return _WORD.findall(_SPACE + text.replace(" ", _SPACE))
    return (_SPACE + text.replace(" ", f" {_SPACE}")).split(" ")


def encode(docs: DataFrame, model_path: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, ids) per row of ``docs``: the ids of the whole text and the model's end id.

    Columns named in ``carried`` stay beside them, between doc_id and ids.
    Null and empty texts have the end id alone. ``model_path`` is read where
    the tasks run, so it has to be in the same place on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_path)
        known = WordIds(model.encode_words, _words, model.end)
        for batch in batches:
            *kept, texts = batch.columns
            for start, stop in blocks(texts):
                ids, counts = known.encode(texts.slice(start, stop - start).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(start, stop - start) for c in kept), lists(ids.astype(np.int32), counts)], ["doc_id", *carried, "ids"])

    kept = docs.select(F.col("doc_id").cast("long"), *carried)
    return docs.select(F.col("doc_id").cast("long"), *carried, F.col("text").cast("string")).mapInArrow(
        run, StructType([*kept.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(surface: list[bytes], ids: np.ndarray) -> str:
    """The text of one row of ids; bytes that aren't UTF-8 become U+FFFD."""
    text = b"".join(map(surface.__getitem__, ids.tolist()))
    return (text[1:] if text[:1] == b" " else text).decode("utf-8", "replace")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``text``; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface = PieceModel(model_path).surface
        for batch in batches:
            ids = batch.column(1)
            flat, bounds = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts = [decode_ids(surface, flat[a:b]) if ok else None
                     for a, b, ok in zip(bounds[:-1], bounds[1:], ids.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def model_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of ids, and SHA-256 of the ids and of the text decoded from them, per document."""
    both = decode(encode(docs, model_path), model_path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return encoded_digests(read(spark, folder, "documents"), model_file())
