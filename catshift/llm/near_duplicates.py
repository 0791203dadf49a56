"""Near-duplicate documents by word shingles: SuperMinHash signatures, banding, verification.

A document's set holds its distinct runs of five words.  Every element draws one random
permutation of the signature's slots, so one element reaches different slots at different ranks;
this correlation lowers the variance of the estimate, and a document is finished as soon as no
later rank can lower any slot.  Documents that agree in all slots of a band become candidates.
Every link is confirmed on the full sets, and linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift.llm.components import connected_components
from catshift.llm.storage import read_columns, store
from catshift.llm.words import mix, shingle_sets


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``bands`` of ``rows`` slots each: a pair at the threshold escapes all bands with
    probability ``(1 - 0.75**rows) ** bands``, about one in 100,000 here.  Buckets of up to
    ``small_bucket`` documents are compared pairwise, larger ones in blocks of ``block``."""

    shingle_words: int = 5
    percent: int = 75
    bands: int = 43
    rows: int = 5
    small_bucket: int = 8
    block: int = 512

    @property
    def slots(self) -> int:
        return self.bands * self.rows


def signatures(elements: np.ndarray, owner: np.ndarray, count: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values for each of ``count`` sets.

    ``elements`` are 64-bit hashes and ``owner`` the set of each.  At rank r every element of a
    set that is not finished moves on to the next slot of its permutation, with a value in
    [r, r+1).  A set is finished when all its slots hold values below the next rank.
    """
    best = np.full(count * slots, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for rank in range(slots):
        draw = mix(elements + np.uint64((rank + 1) * 0xA0761D6478BD642F % 2**64))
        pick = rank + ((draw >> np.uint64(32)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        value = (np.uint64(rank) << np.uint64(56)) | (mix(draw) >> np.uint64(8))
        np.minimum.at(best, owner * slots + slot, value)
        open_sets = best.reshape(count, slots).max(1) >= np.uint64(rank + 1) << np.uint64(56)
        left = open_sets[owner]
        if not left.any():
            break
        elements, owner = elements[left], owner[left]
        if order is None:
            pick = pick[left]
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots < 256 else np.uint16), (len(pick), 1))
            order[np.arange(len(pick)), pick] = 0
        else:
            order = order[left]
    return best.reshape(count, slots)


_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def sketches(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Per document: size and 128-bit digest of its shingle set, and one hash per band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found for _, found in shingle_sets(batch.column(1), settings.shingle_words)]
            sizes = np.array([len(found) for found in sets], np.int64)
            digests = np.zeros((2, len(sets)), np.uint64)
            bands = np.zeros((len(sets), settings.bands), np.uint64)
            begin = 0
            while begin < len(sets):
                count = max(1, int(np.searchsorted(np.cumsum(sizes[begin:]), 100_000)))
                end = min(begin + count, len(sets))
                count = end - begin
                elements = np.concatenate(sets[begin:end])
                owner = np.repeat(np.arange(count), sizes[begin:end])
                for row, salt in enumerate((1, 2)):
                    np.add.at(digests[row, begin:end], owner, mix(elements ^ np.uint64(salt)))
                found = signatures(elements, owner, count, settings.slots)
                found = found.reshape(count, settings.bands, settings.rows)
                key = np.broadcast_to(np.arange(settings.bands, dtype=np.uint64), (count, settings.bands))
                for row in range(settings.rows):
                    key = mix(key * np.uint64(0xD1342543DE82EF95) + found[:, :, row])
                bands[begin:end] = key
                begin = end
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * settings.bands
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(row.view(np.int64)) for row in digests),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, _SKETCH)


def confirmed(pairs: DataFrame, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are alike enough."""
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = np.zeros(batch.num_rows, bool)
            sides = (shingle_sets(batch.column(name), settings.shingle_words)
                     for name in ("text_a", "text_b"))
            for (row, one), (_, two) in zip(*sides):
                both = len(np.intersect1d(one, two, assume_unique=True))
                alike[row] = both > 0 and 100 * both >= settings.percent * (len(one) + len(two) - both)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(verify, "a long, b long")


def _first_pairs(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """All pairs of each small bucket, and each member of a larger one with the bucket's hub.

    ``members`` hold ``band, doc_id, size``.  The hub is the member that shares most buckets
    with others, which in a group of near copies is close to what they were copied from.
    """
    small = members.where(F.col("size") <= settings.small_bucket).select("band", "doc_id")
    within = (small.withColumnRenamed("doc_id", "a").join(small.withColumnRenamed("doc_id", "b"), "band")
              .where("a < b"))
    large = members.where(F.col("size") > settings.small_bucket)
    weights = large.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    hubs = (large.join(weights, "doc_id").groupBy("band")
            .agg(F.max(F.struct("weight", "doc_id")).getField("doc_id").alias("b")))
    spokes = large.withColumnRenamed("doc_id", "a").join(hubs, "band").where("a != b")
    return within.select("a", "b").unionByName(spokes.select("a", "b")).distinct()


def _between_components(members: DataFrame, components: DataFrame, docs: DataFrame,
                        settings: NearDuplicateSettings) -> DataFrame:
    """Links ``a, b`` between different components that still share a large bucket.

    Everything outside a bucket's most frequent component is compared with the whole bucket.
    Both sides are dealt into blocks by a hash, and each task compares two blocks in memory, so
    neither memory nor the rows exchanged depend on the number of pairs.
    """
    placed = (members.where(F.col("size") > settings.small_bucket)
              .join(components, F.col("doc_id") == F.col("node"), "left")
              .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    counted = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    block = F.lit(float(settings.block))
    buckets = (counted.groupBy("band")
               .agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("most"))
               .where("size > most.n")
               .select("band", F.col("most.component").alias("main"),
                       F.ceil((F.col("size") - F.col("most.n")) / block).alias("rest_blocks"),
                       F.ceil(F.col("size") / block).alias("blocks")))
    placed = placed.join(buckets, "band")
    spread = F.xxhash64("doc_id")
    every = placed.select("band", "doc_id", "component", F.lit(False).alias("rest"),
                          F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)).alias("i"),
                          F.pmod(spread, "blocks").alias("j"))
    rest = placed.where("component != main").select(
        "band", "doc_id", "component", F.lit(True).alias("rest"), F.pmod(spread, "rest_blocks").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, component = group["doc_id"].to_numpy(), group["component"].to_numpy()
        rest = group["rest"].to_numpy()
        text = group["text"].chunk(0)
        sets = [found for _, found in shingle_sets(text, settings.shingle_words)]
        sizes = np.array([len(found) for found in sets])
        ones, others = np.flatnonzero(rest), np.flatnonzero(~rest)
        both = shared_counts([sets[i] for i in ones], [sets[i] for i in others])
        alike = 100 * both >= settings.percent * (sizes[ones][:, None] + sizes[others] - both)
        one, other = np.nonzero(alike & (component[ones][:, None] != component[others]))
        links = np.unique(np.stack([ids[ones[one]], component[others[other]]]), axis=1)
        return pa.table({"a": links[0].astype(np.int64), "b": links[1].astype(np.int64)})

    return (rest.unionByName(every).join(docs, "doc_id").groupBy("band", "i", "j")
            .applyInArrow(compare, "a long, b long"))


def shared_counts(ones: list[np.ndarray], others: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the intersection of each of ``ones`` with each of ``others`` (sorted distinct)."""
    result = np.zeros((len(ones), len(others)), np.int64)
    if not ones or not others:
        return result
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
             for sets in (ones, others)]
    columns = np.intersect1d(sides[0][0], sides[1][0])
    for begin in range(0, len(columns), width):
        part = columns[begin:begin + width]
        marks = []
        for (values, owner), sets in zip(sides, (ones, others)):
            at = np.searchsorted(part, values)
            hit = part[np.minimum(at, len(part) - 1)] == values
            mark = np.zeros((len(sets), len(part)), np.float32)
            mark[owner[hit], at[hit]] = 1
            marks.append(mark)
        result += (marks[0] @ marks[1].T).astype(np.int64)
    return result


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
                    ) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets share at least ``percent`` of their union.
    ``component_id`` is the smallest doc_id reachable by links, itself included, and ``kept``
    marks that document.  Null, empty and blank texts have no shingles and no links; shorter
    texts have their whole word sequence as one shingle.  A repeated doc_id with one text gives
    one row for each repetition.  Other columns are ignored.

    Equal sets are one document from the start.  Candidates of small buckets are compared
    pairwise, those of larger ones with their hub first; whatever then still belongs to another
    component is compared with the whole bucket in blocks.  So no link between components is
    lost, and no large group is written out as pairs.
    """
    sketched = store(sketches(docs, settings), "sketches")
    digest = ["n_shingles", "set_a", "set_b"]
    distinct = store(sketched.where("n_shingles > 0").groupBy(digest)
                     .agg(F.min("doc_id").alias("leader"), F.min("bands").alias("bands")), "sets")
    banded = distinct.select(F.explode("bands").alias("band"), F.col("leader").alias("doc_id"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = store(banded.join(sizes, "band"), "buckets")
    texts = store(docs.select("doc_id", "text").dropDuplicates(["doc_id"])
                  .join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")

    links = store(confirmed(_first_pairs(members, settings), texts, settings), "near-links")
    components = connected_components(links)
    late = _between_components(members, components, texts, settings)
    components = connected_components(
        components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))
    placed = (distinct.drop("bands").join(components, distinct.leader == components.node, "left")
              .select(*digest, F.coalesce("component", "leader").alias("component_id")))
    return (sketched.drop("bands").join(placed, digest, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents of an export folder."""
    return near_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
