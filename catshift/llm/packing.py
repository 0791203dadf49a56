"""Packing tokenised documents into fixed-length sequences along a space-filling curve.

Hashed word vectors are projected to a few dimensions, whose Hilbert key orders the documents.
Range partitions of that order are packed independently, so neighbours on the curve share
sequences and each partition ends with at most one sequence that is not full.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from catshift.llm.storage import read_columns, store
from catshift.llm.words import hashed_words, text_blocks


@dataclass(frozen=True)
class PackingSettings:
    """``tokenizer`` is a tokenizer file that every executor has; by default the byte-level BPE
    in the folder that TOKENIZER_DIR names.  ``separator`` ends every document."""

    length: int = 1024
    separator: int = 0
    dimensions: int = 4
    bits: int = 10
    tokenizer: str = field(
        default_factory=lambda: os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points``, integers below ``2**bits``."""
    axes = [column.astype(np.int64) for column in points.T]
    for shift in range(bits - 1, 0, -1):
        below = (1 << shift) - 1
        for i, axis in enumerate(axes):
            high = (axis >> shift) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(high, below, swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for shift in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    keys = np.zeros_like(axes[0])
    for shift in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> shift) & 1
    return keys


def curve_order(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """``docs`` (doc_id, text) with ``place``, their key on the curve through word space."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 64 // settings.dimensions
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.int64)
            for first, data, bounds in text_blocks(batch.column(1)):
                words, at = hashed_words(data, bounds, fold_case=True)
                vectors = np.empty((len(at) - 1, settings.dimensions))
                for axis in range(settings.dimensions):
                    part = (words >> np.uint64(axis * width)) & np.uint64((1 << width) - 1)
                    total = np.concatenate([[0.0], np.cumsum(part / (1 << width) - 0.5)])
                    vectors[:, axis] = total[at[1:]] - total[at[:-1]]
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                cells = ((vectors + 1) / 2 * ((1 << settings.bits) - 1)).astype(np.int64)
                keys[first:first + len(cells)] = hilbert_keys(cells, settings.bits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["doc_id", "text", "place"])

    return docs.select("doc_id", "text").mapInArrow(locate, "doc_id long, text string, place long")


#: How a byte-level BPE splits a text before it merges: contractions, then letters, digits and
#: other signs with one space before them, then white space.
_SPLITS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same byte-level BPE for the faster encoder, or None for any other kind of tokenizer.

    Merging by the rank of the result finds the ids that merging by the list of pairs finds, as
    long as the ids follow the order of the merges and every token of the vocabulary encodes to
    itself, which is checked here.
    """
    stages = json.loads(tokenizer.to_str())
    split, model = stages["pre_tokenizer"] or {}, stages["model"]
    usual = (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
             and not stages["normalizer"] and model["type"] == "BPE" and not model["dropout"])
    special = {token["content"]: token["id"] for token in stages["added_tokens"]}
    vocabulary = {token: rank for token, rank in model["vocab"].items() if token not in special}
    merged = [vocabulary.get("".join(pair)) for pair in model["merges"]] if usual else [None]
    if None in merged or merged != sorted(merged) or any(
            [part.id for part in tokenizer.model.tokenize(token)] != [rank] for token, rank in vocabulary.items()):
        return None
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=_SPLITS, mergeable_ranks=ranks, special_tokens=special)


class _Encoder:
    """Ids of whole texts as 32-bit little-endian bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.fast = _byte_level(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        if self.fast:
            try:
                ids = self.fast.encode_to_numpy(text or "", allowed_special="all")
                return ids.astype("<u4", copy=False).tobytes()
            except ValueError:
                pass  # A run of white space too long for its splitting pattern.
        return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@cache
def _encoder(path: str) -> _Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(path)


_PIECES = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame, settings: PackingSettings | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns a row for each piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of its ids as 32-bit little-endian integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  A null or empty text is its separator
    alone.  A repeated doc_id is packed once for each row.  Other columns are ignored.
    """
    settings = settings or PackingSettings()
    ordered = (curve_order(docs, settings).repartitionByRange("place", "doc_id")
               .sortWithinPartitions("place", "doc_id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(settings.tokenizer)
        end = np.array([settings.separator], "<u4").tobytes()
        filled = TaskContext.get().partitionId() * (settings.length << 33)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                doc_id, ids = doc_id.as_py(), memoryview(encoder.encode(text.as_py()) + end)
                total, start = len(ids) // 4, 0
                while start < total:
                    sequence, offset = divmod(filled, settings.length)
                    length = min(total - start, settings.length - offset)
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total,
                                 sequence, offset))
                    start, filled = start + length, filled + length
            columns = zip(*rows) if rows else [[]] * len(_PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], _PIECES)

    return ordered.select("doc_id", "text").mapInArrow(pack, ", ".join(f"{name} long" for name in _PIECES))


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of an export folder packed into sequences of 1,024 tokens."""
    return store(pack_documents(read_columns(spark, tables_dir, "documents", "doc_id", "text")), "packed")
