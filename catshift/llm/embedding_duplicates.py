"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

In each of several tables a vector's bucket is the signs of its products with random hyperplanes.
Vectors that share a bucket are compared exactly, in blocks and in memory; only counts and the
links that connect components leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift.llm.components import connected_components
from catshift.llm.storage import read_columns, store


@dataclass(frozen=True)
class EmbeddingSettings:
    """``missed`` is the chance that a pair right at the cosine threshold shares no bucket.

    Buckets aim at ``bucket`` vectors each, so the number of hyperplanes follows the logarithm of
    the input and the number of tables follows from it.  A bucket beyond ``block`` vectors is
    compared block by block."""

    cosine: float = 0.9
    missed: float = 1e-4
    bucket: int = 256
    block: int = 1024

    def planes(self, vectors: int) -> int:
        return max(6, math.ceil(math.log2(max(vectors, 1) / self.bucket)))

    def tables(self, planes: int) -> int:
        agree = (1 - math.acos(self.cosine) / math.pi) ** planes
        return math.ceil(math.log(self.missed) / math.log(1 - agree))


@cache
def _hyperplanes(width: int, planes: int, tables: int) -> np.ndarray:
    return np.random.default_rng(width).standard_normal((width, planes * tables))


def _codes(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The bucket of every vector in every table."""
    signs = vectors @ _hyperplanes(vectors.shape[1], planes, tables) > 0
    return signs.reshape(len(vectors), tables, planes) @ (1 << np.arange(planes))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one width as unit rows in double precision."""
    found = column.flatten().to_numpy(False).astype(np.float64).reshape(len(column), -1)
    found = found / np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _compare(group: pa.RecordBatch, settings: EmbeddingSettings, planes: int, tables: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the linked vectors of one pair of blocks, new links of each, and its local component."""
    vectors, ids = _matrix(group["embedding"]), group["vec_id"].to_numpy()
    copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
    near = vectors @ vectors.T >= settings.cosine
    np.fill_diagonal(near, False)
    if block.min() < block.max():
        near &= block[:, None] != block
    linked = np.flatnonzero(near.any(1))
    if not len(linked):
        return linked, linked, linked
    near, ids, copies = near[np.ix_(linked, linked)], ids[linked], copies[linked]
    # A pair that meets in several tables counts in the first of them.
    table, one, other = group["table"][0].as_py(), *np.nonzero(near)
    codes = _codes(vectors[linked], planes, tables)
    new = np.ones(len(one), bool)
    for earlier in range(table):
        new &= codes[one, earlier] != codes[other, earlier]
    links = np.bincount(one[new], copies[other[new]], len(ids)).astype(np.int64)
    label = ids.copy()
    while True:
        least = np.minimum(label, np.where(near, label, np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            return ids, links, label
        label = least


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The groups of rows sorted by ``keys``, whatever batches they arrive in."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[key].to_numpy() for key in keys], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(values)]
        for begin, end in zip(cuts, cuts[1:]):
            key = tuple(values[begin])
            if held and key != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.concat_batches(held)


def near_duplicate_vectors(vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked when their cosine, in double precision, reaches the threshold.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id
    reachable, itself included, and ``kept`` marks that vector.  Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing, and vectors of different
    widths never link.  Equal vectors are compared as one.  Other columns are ignored.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = vectors.select("vec_id", "embedding")
    classes = store(vectors.where(usable).groupBy("embedding")
                    .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    planes = settings.planes(classes.count())
    tables = settings.tables(planes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch["width"].to_numpy()
            codes = np.zeros((len(width), tables), np.int64)
            for size in np.unique(width):
                rows = np.flatnonzero(width == size)
                codes[rows] = _codes(_matrix(batch["embedding"].take(pa.array(rows))), planes, tables)
            bounds = pa.array(np.arange(len(width) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["width"], pa.ListArray.from_arrays(bounds, pa.array(codes.ravel()))],
                ["vec_id", "width", "codes"])

    placed = store(classes.select("vec_id", F.size("embedding").cast("long").alias("width"), "embedding")
                   .mapInArrow(place, "vec_id long, width long, codes array<long>")
                   .select("vec_id", "width", F.posexplode("codes").alias("table", "bucket")), "vector-buckets")
    bucket = ["table", "bucket", "width"]
    blocks = (placed.groupBy(bucket).agg(F.count("*").alias("size")).where("size > 1")
              .select(*bucket, F.ceil(F.col("size") / settings.block).alias("blocks")))
    dealt = (placed.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", F.col("table").cast("long"), "bucket", "width", "block",
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    keys = [*bucket, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            found = _compare(group, settings, planes, tables)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found],
                                             ["vec_id", "links", "near"])

    found = store(dealt.join(classes, "vec_id").repartition(*keys).sortWithinPartitions(*keys)
                  .mapInArrow(compare, "vec_id long, links long, near long")
                  .groupBy("vec_id", "near").agg(F.sum("links").alias("links")), "vector-links")
    components = connected_components(found.select("vec_id", "near")).withColumnRenamed("node", "vec_id")
    classes = (classes.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
               .join(components, "vec_id", "left")
               .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    return (vectors.join(classes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings of an export folder."""
    return near_duplicate_vectors(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding"))
