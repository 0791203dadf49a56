"""SHA-256 of texts that lie in pieces over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_digest(role: Column, text: Column) -> Column:
    """32 bytes that stand for what a turn of a conversation says; neither part may be null."""
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))


def digest_in_order(pieces: DataFrame, separator: str) -> DataFrame:
    """``key, sha256`` for each key of ``pieces`` (key, piece), whose rows lie in order.

    The rows of a key must follow each other in one partition.  Their pieces are hashed as they
    pass, joined by ``separator``, so that a key of any number of rows takes no memory.
    """
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, rows in groupby(zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0)):
                text = between.join(piece.encode() for _, piece in rows)
                if state and key == current:
                    state.update(between + text)
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, hashlib.sha256(text)
            yield pa.RecordBatch.from_pylist([{"key": key, "sha256": value} for key, value in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"key": current, "sha256": state.hexdigest()}], schema)

    schema = pa.schema([("key", pa.int64()), ("sha256", pa.string())])
    return pieces.select("key", "piece").mapInArrow(digest, "key long, sha256 string")
