"""Mixing sources to target weights, whole corpus, with DataFrame operations only.

Each source is cut into blocks of documents in a random but repeatable order.  Its target says
how many passes over the source the mix takes, the last one in part.  The drawn blocks then go
down a splitting tree: each node draws half of its blocks without replacement for its left child,
so every output shard gets a multivariate-hypergeometric share of each source and the shares add
up to the exact quotas.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catshift.llm.storage import read_columns, store


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in code-point order, the null source last.  No source
    is taken more than ``passes`` times.  The mix goes to ``2**levels`` output shards."""

    weights: Sequence[int] = (1, 2, 3)
    passes: int = 3
    levels: int = 4
    seed: int = 17


def word_count(text: Column) -> Column:
    """Runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """``source, number, source_size, target``: words to take from each source.

    Targets share the total by weight.  None exceeds ``passes`` times its source; what that
    leaves over is shared again by weight among the others.  With the sources ordered by how
    soon they reach their limit, the final share for one unit of weight is the largest of the
    shares that remain after setting the first 0, 1, 2, ... sources aside.  The windows run over
    one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, settings.weights))
    sources = (sources.withColumn("number", number)
               .withColumn("weight", F.get(weights, F.col("number") % len(settings.weights)))
               .withColumn("limit", F.col("source_size") * settings.passes))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    aside = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("share", (F.sum("source_size").over(everything) - aside) / left)
    unit = F.max("share").over(everything)
    return sources.select("source", "number", "source_size",
                          F.least(F.col("limit").cast("double"), unit * F.col("weight")).alias("target"))


def _last_pass(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """``number, full, edge, left``: complete passes over each source, the cell of its order where
    the last pass ends, and the words still to take there.

    Two rounds narrow the end down to one of 65,536 cells, so no task sums up a whole source.
    """
    edge = sources.select("number", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("full"),
                          "source_size", "target")
    edge = edge.select("number", "full", F.round(F.col("target") - F.col("full") * F.col("source_size"))
                       .cast("long").alias("left"), F.lit(0).alias("edge"))
    for width in (256, 1):
        inside = F.floor(F.col("cell") / (width * 256)) == F.floor(F.col("edge") / (width * 256))
        sums = (placed.join(edge, "number").where(inside)
                .groupBy("number", "full", "left", (F.floor(F.col("cell") / width) * width).alias("edge"))
                .agg(F.sum("size").alias("words")))
        before = F.sum("words").over(Window.partitionBy("number").orderBy("edge")) - F.col("words")
        edge = (sums.withColumn("before", before).where("before <= left").groupBy("number", "full")
                .agg(F.max(F.struct("edge", (F.col("left") - F.col("before")).alias("left"))).alias("at"))
                .select("number", "full", "at.edge", "at.left"))
    return edge


def _split(blocks: DataFrame, settings: MixSettings) -> DataFrame:
    """Deal block copies to shards, level by level, each node drawing half of its blocks."""
    blocks = blocks.withColumn("shard", F.lit(0))
    for level in range(settings.levels):
        draw = F.xxhash64("number", "block", "pass", F.lit(settings.seed + level))
        node = Window.partitionBy("shard")
        right = (F.row_number().over(node.orderBy(draw, "number", "block", "pass")) * 2
                 > F.count("*").over(node) + F.col("shard") % 2)
        blocks = blocks.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    return blocks


def _sized(docs: DataFrame, keep: Sequence[str], settings: MixSettings) -> DataFrame:
    """``row, key, source, size, cell`` of each document, ``row`` holding its columns ``keep``."""
    key = F.coalesce("doc_id", F.xxhash64("text"))
    spread = F.shiftrightunsigned(F.xxhash64(key, F.lit(settings.seed)), 48).cast("int")
    return docs.select(F.struct(*keep).alias("row"), key.alias("key"), "source",
                       word_count(F.col("text")).alias("size"), spread.alias("cell"))


def _plan(rows: DataFrame, sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """The plan of ``mix_sources`` for ``rows``, whose other columns than ``row`` are stored in ``sizes``."""
    sources = store(source_targets(sizes, settings), "sources")
    same = F.col("source").eqNullSafe(F.col("known"))
    known = sources.withColumnRenamed("source", "known")
    edge = store(_last_pass(sizes.join(known, same).select("size", "cell", "number"), sources), "edges")

    placed = (rows.join(known, same).select("row", "key", "size", "cell", "number", "source_size", "target")
              .join(edge, "number"))
    running = Window.partitionBy("number", "cell").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(running), F.lit(0))
    ending = placed.where("cell = edge").withColumn(
        "part", F.least("size", F.greatest(F.col("left") - before, F.lit(0))))
    placed = ending.unionByName(placed.where("cell != edge").withColumn(
        "part", F.when(F.col("cell") < F.col("edge"), F.col("size")).otherwise(0)))
    placed = placed.withColumn("block", F.floor(F.col("cell") / 256))

    blocks = (F.explode(F.sequence(F.lit(0), F.lit(255))).alias("block"),)
    drawn = (edge.select("number", "full", "edge", *blocks)
             .select("number", "block", F.explode(F.sequence(F.lit(0), F.col("full"))).alias("pass"), "full", "edge")
             .where("pass < full OR block <= floor(edge / 256)"))
    shards = (_split(drawn.select("number", "block", "pass"), settings).groupBy("number", "block")
              .agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("shards")))
    words = F.transform("shards", lambda copy: F.struct(
        copy["shard"].alias("shard"),
        F.when(copy["pass"] < F.col("full"), F.col("size")).otherwise(F.col("part")).alias("words")))
    return (placed.join(shards, ["number", "block"], "left")
            .select("row", "key", "size", "source_size", "target",
                    (F.col("full") * F.col("size") + F.col("part")).cast("long").alias("taken"),
                    F.coalesce(F.filter(words, lambda copy: copy["words"] > 0), F.array()).alias("copies")))


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Plan the mix for every row of ``docs`` (doc_id, text, source).

    Returns ``doc_id, size, source_size, target, taken, copies``: the words of the document and
    its source, the source's target, the words that the mix takes of the document, repeats
    counted, and for each copy its output shard and words.  Only the document in which a
    source's last pass ends is taken in part, from its start.  Null and blank texts have size 0
    and no copies.  Null is a source like any other.  The order depends on doc_id alone, or
    on the text where that is null, so reruns agree; a repeated doc_id is planned once for each
    row.  Other columns are ignored.
    """
    sizes = store(_sized(docs, ["doc_id"], settings), "sizes")
    return _plan(sizes, sizes, settings).select("row.doc_id", "size", "source_size", "target", "taken", "copies")


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The rows of ``docs`` that the mix takes, once for each copy, shuffled within its shards.

    A document taken in part keeps its first words, joined by spaces.
    """
    rows = _sized(docs, docs.columns, settings)
    taken = _plan(rows, store(rows.drop("row"), "sizes"), settings).select("row", "key", "size", F.explode("copies").alias("copy"))
    words = F.filter(F.split("row.text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    text = F.when(F.col("copy.words") == F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.slice(words, 1, F.col("copy.words").cast("int")), " "))
    return (taken.select("key", "copy.shard", F.col("row").withField("text", text).alias("row"))
            .repartition(2 ** settings.levels, "shard")
            .sortWithinPartitions("shard", F.xxhash64("key", F.lit(settings.seed + 1))).select("row.*"))


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over all documents of an export folder."""
    return mix_sources(read_columns(spark, tables_dir, "documents", "doc_id", "text", "source"))
