"""Removing long passages that repeat anywhere in a corpus, by de Bruijn graph compaction.

The corpus is a walk through a sparse de Bruijn graph.  Each window of the passage length names
one of its short word sequences as its node, by content alone, and the windows that share an
occurrence of a node form an edge: a run of text that contains them all.  Nodes seen once cannot
lie on a repeated path and are dropped.  Where a node has one edge, the path does not branch and
every window on it repeats as often as the edge.  Only at branching nodes, where copies begin,
end or differ, are single windows read back from their source coordinates and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift.llm.storage import read_columns, store
from catshift.llm.words import WORD_BASE, hashed_words, runs, text_blocks, windows


#: Tasks that share the rows of a very common node.
SPREAD = 256


@dataclass(frozen=True)
class PassageSettings:
    """Passages of ``words`` words count as repeated; nodes hold ``node`` words."""

    words: int = 35
    node: int = 11


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value of every ``width`` consecutive ones."""
    place = np.arange(len(values))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        covered += step
    return place


def _edges(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """``node, edge, doc, start, n``: every edge occurrence, as ``n`` windows from ``start``."""
    names = ["node", "edge", "doc", "start", "n"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, bounds in text_blocks(batch.column(1)):
                words, at = hashed_words(data, bounds)
                starts, _ = windows(words, at, settings.words)
                if not len(starts):
                    continue
                begins = np.arange(len(words) - settings.node + 1)
                nodes = runs(words, WORD_BASE, begins, begins + settings.node)
                owner = leftmost_minima(nodes, settings.words - settings.node + 1)[starts]
                cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                count = np.diff(np.append(cuts, len(owner)))
                begin = starts[cuts]
                edges = runs(words, WORD_BASE, begin, begin + count - 1 + settings.words)
                row = np.searchsorted(at, begin, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in (nodes[owner[cuts]].view(np.int64), edges.view(np.int64),
                                                     ids[first + row], begin - at[row], count)], names)

    return docs.mapInArrow(walk, ", ".join(f"{name} long" for name in names))


def _join_frequent(rows: DataFrame, counted: DataFrame, *keys: str) -> DataFrame:
    """``rows`` whose ``keys`` are in the stored table ``counted`` (keys, seen), with ``seen``.

    A key with a large share of all rows is spread over many tasks.  There are at most SPREAD
    such keys, so the list of them is small whatever the corpus.
    """
    large = counted.agg((F.sum("seen") / SPREAD).alias("large"))
    frequent = (counted.join(F.broadcast(large), F.col("seen") > F.col("large"))
                .select(*keys, F.lit(True).alias("frequent")))
    salts = F.when(F.col("frequent"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    salt = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc", "start"), F.lit(SPREAD)).cast("int")).otherwise(0)
    counted = counted.join(F.broadcast(frequent), list(keys), "left").select(*keys, "seen", F.explode(salts).alias("salt"))
    rows = rows.join(F.broadcast(frequent), list(keys), "left").withColumn("salt", salt).drop("frequent")
    return rows.join(counted, [*keys, "salt"]).drop("salt")


def _windows_at(places: DataFrame, docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """``node, window, seen, doc, start`` for the single windows of the given edges."""
    names = ["node", "window", "seen", "doc", "start"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch["doc"].to_numpy(), batch["places"]
            of_row = lists.offsets.to_numpy()
            fields = [lists.values.field(name).to_numpy() for name in ("start", "n", "seen", "node")]
            for first, data, bounds in text_blocks(batch["text"]):
                words, at = hashed_words(data, bounds)
                part = slice(of_row[first], of_row[first + len(at) - 1])
                start, count, seen, node = (values[part] for values in fields)
                row = np.repeat(np.arange(len(at) - 1), np.diff(of_row[first:first + len(at)]))
                row, seen, node = (np.repeat(values, count) for values in (row, seen, node))
                start = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                found = runs(words, WORD_BASE, at[row] + start, at[row] + start + settings.words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in (node, found.view(np.int64), seen, ids[first + row], start)], names)

    listed = places.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "seen", "node")).alias("places"))
    return (docs.join(listed, "doc").select("doc", "text", "places")
            .mapInArrow(read, ", ".join(f"{name} long" for name in names)))


def repeated_windows(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """``doc, start, n``: runs of window starts whose word sequences start elsewhere too.

    ``docs`` (doc, text) is a stored table with a number of its own for each row.
    """
    nodes = store(_edges(docs, settings).groupBy("node").agg(F.count("*").alias("seen")).where("seen > 1"), "nodes")
    walks = store(_join_frequent(_edges(docs, settings), nodes, "node").drop("seen"), "walks")
    edges = store(walks.groupBy("node", "edge").agg(
        F.count("*").alias("seen"), F.min(F.struct("doc", "start", "n")).alias("at")), "edges")
    branching = (edges.groupBy("node").agg(F.count("*").alias("edges"), F.min("seen").alias("least"))
                 .where("edges > 1 AND least = 1").select("node"))
    single = store(_windows_at(edges.join(branching, "node").select("at.*", "seen", "node"), docs, settings), "windows")
    again = single.groupBy("node", "window").agg(F.sum("seen").alias("total")).where("total > 1").select("node", "window")
    return (_join_frequent(walks, edges.where("seen > 1").select("node", "edge", "seen"), "node", "edge")
            .select("doc", "start", "n")
            .unionByName(single.where("seen = 1").join(again, ["node", "window"])
                         .select("doc", "start", F.lit(1).cast("long").alias("n"))))


def remove_repeated_passages(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every row of ``docs`` (doc_id, text).

    A word goes if it lies in a run of ``words`` consecutive words of its document that also
    starts anywhere else, the same document included.  All runs are judged on the input, so
    every copy of a passage goes.  ``kept_text`` joins the other words by one space.  Null,
    empty and shorter texts lose nothing.  Every row counts as a document of its own, whether its
    doc_id is null or repeated.  Other columns are ignored.
    """
    docs = store(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("doc")), "numbered")
    kind = docs.schema["doc_id"].dataType.simpleString()
    passages = repeated_windows(docs.select("doc", "text"), settings).groupBy("doc").agg(
        F.collect_set(F.struct("start", "n")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"].to_pylist(), batch["places"]):
                words = (text or "").encode().split()
                removed = 0
                if places.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    start = places.values.field("start").to_numpy()
                    np.add.at(change, start, 1)
                    np.add.at(change, start + places.values.field("n").to_numpy() - 1 + settings.words, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    removed = len(words) - int(keep.sum())
                    words = [word for word, kept in zip(words, keep.tolist()) if kept]
                kept = b" ".join(words)
                rows.append((len(words) + removed, removed, hashlib.sha256(kept).hexdigest(), kept.decode()))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, kind) for column, kind in
                                    zip(zip(*rows) if rows else [[]] * 4, types))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return (docs.join(passages, "doc", "left").select("doc_id", "text", "places")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string"))


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents of an export folder lose to repeated passages of 35 words."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return store(remove_repeated_passages(docs).drop("kept_text"), "passages")
