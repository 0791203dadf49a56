"""Byte-pair tokens of whole texts by a table of ranked byte sequences, and the way back.

Each task splits its own texts into words and merges every distinct word once, many words at a
time.  Texts are read once and never shuffled, and what a task keeps of its words is bounded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift.llm.storage import read_columns, store

#: How texts are split before merging: contractions, then letters, digits and other signs, each
#: with one space before them, then white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The rank of neighbours that do not merge.
_NONE = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class TokenSettings:
    """``ranks`` is a file with a line for each token, its bytes in base64 and its rank; by
    default the multilingual one in the folder that TOKENIZER_DIR names.  Only the driver reads
    it.  ``block_chars`` is how much text a task splits at once, and how much of merged words it
    keeps for later texts."""

    ranks: str = field(
        default_factory=lambda: os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern: str = WORD_PATTERN
    block_chars: int = 4 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token of each byte, the pairs of tokens that merge, in order, and what they merge to."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    known = sorted(pairs)
    return (np.array([ranks[bytes([byte])] for byte in range(256)], np.uint32),
            np.array([*known, 2**64 - 1], np.uint64), np.array([*map(pairs.get, known), _NONE], np.uint32))


def merge_words(words: Sequence[bytes], table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[bytes]:
    """The token ids of each word, as unsigned 32-bit little-endian integers.

    All words are merged side by side: each step finds the neighbours of every word that merge to
    its lowest rank and merges them wherever they meet, until no neighbours merge.
    """
    single, pairs, merged = table
    ids = single[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    ended = []
    while len(ids):
        pair = ids[:-1].astype(np.uint64) << np.uint64(32) | ids[1:]
        at = np.searchsorted(pairs, pair)
        inside = owner[1:] == owner[:-1]
        rank = np.append(np.where(inside & (pairs[at] == pair), merged[at], _NONE), _NONE)
        starts = np.append(0, np.flatnonzero(~inside) + 1)
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
        stay = lowest != _NONE
        ended.append((owner[~stay], ids[~stay]))
        found = np.flatnonzero(stay & (rank == lowest))
        # In a run of equal tokens every pair fits; those from its first token on merge.
        begins = np.where(np.diff(found, prepend=-2) > 1, found, 0)
        found = found[(found - np.maximum.accumulate(begins)) % 2 == 0]
        ids[found] = lowest[found]
        stay[found + 1] = False
        ids, owner = ids[stay], owner[stay]
    owner, ids = (np.concatenate([part[i] for part in ended]) if ended else np.zeros(0, np.int64) for i in (0, 1))
    tokens = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
    ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
    return [tokens[start:end] for start, end in zip([0, *ends], ends)]


def _runs(texts: pa.Array, size: int) -> Iterator[list[str]]:
    """``texts`` in lists of about ``size`` characters; nulls are empty."""
    run, held = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        held += len(run[-1])
        if held >= size:
            yield run
            run, held = [], 0
    yield run


Batches = Iterator[pa.RecordBatch]


def _encoder(settings: TokenSettings) -> Callable[[Batches], Batches]:
    """What turns batches of doc_id and text into batches of doc_id and ids."""
    table = merge_table(read_ranks(settings.ranks))

    def encode(batches: Batches) -> Batches:
        find = regex.compile(settings.pattern).findall
        known: dict[str, bytes] = {}
        held = 0
        for batch in batches:
            tokens: list[bytes] = []
            for texts in _runs(batch.column(1), settings.block_chars):
                if held > settings.block_chars:
                    known, held = {}, 0
                split = [find(text) for text in texts]
                new = list(set().union(*split).difference(known))
                words = [word.encode() for word in new]
                known.update(zip(new, merge_words(words, table)))
                held += sum(map(len, words))
                tokens += (b"".join(map(known.__getitem__, text)) for text in split)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["doc_id", "ids"])

    return encode


def _decoder(settings: TokenSettings) -> Callable[[Batches], Batches]:
    """What adds the column ``decoded`` to batches with a column ``ids``."""
    ranks = read_ranks(settings.ranks)
    pieces: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            texts = [None if ids is None else b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in (value.as_py() for value in batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return decode


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)


def encode_texts(docs: DataFrame, settings: TokenSettings | None = None) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (doc_id, text).

    ``ids`` holds the token ids of the whole text as unsigned 32-bit little-endian integers; it is
    empty for a null or empty text.  A repeated doc_id gives one row for each repetition.  Other
    columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(settings or TokenSettings()), f"{_schema(docs.select('doc_id'))}, ids binary")


def decode_ids(tokens: DataFrame, settings: TokenSettings | None = None) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that the tokens in its column ``ids`` stand for.

    Null ids give null, an id without a token is an error, and no ids are no bytes.
    """
    return tokens.mapInArrow(_decoder(settings or TokenSettings()), f"{_schema(tokens)}, decoded binary")


def encode_and_decode(docs: DataFrame, settings: TokenSettings | None = None) -> DataFrame:
    """``decode_ids`` of ``encode_texts``, in one pass of one Python process for each task."""
    settings = settings or TokenSettings()
    encode, decode = _encoder(settings), _decoder(settings)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decode(encode(batches)), f"{_schema(docs.select('doc_id'))}, ids binary, decoded binary")


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of an export folder encoded and decoded again, as digests of both."""
    tokens = encode_and_decode(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return store(tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")), "tokens")
