"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes the documents that its predecessor kept.  ``run`` writes each result as Parquet
to the folder that the cluster shares and rereads it, so a lost executor never reaches back
beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift.llm.exact_duplicates import DigestIndex, mark_exact_duplicates
from catshift.llm.language import identify_languages, learn_languages
from catshift.llm.mixing import mixed_documents
from catshift.llm.near_duplicates import near_duplicates
from catshift.llm.packing import pack_documents
from catshift.llm.storage import read_columns, store
from catshift.session import work_folder


def keep_texts_with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, and fill in missing language labels.

    Without a single label to learn from, the language of all stays undetermined.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(written, learn_languages(docs), docs.columns)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, since a doc_id may be repeated or null."""
    return store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _by_number(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("_row").alias("doc_id"), "text")


def _first_of_each(docs: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """The row of numbered ``docs`` that is least by ``order`` in each of ``groups`` (doc_id, group)."""
    members = docs.select("_row", order.alias("order")).join(groups.withColumnRenamed("doc_id", "_row"), "_row")
    first = members.groupBy("group").agg(F.min(F.struct("order", "_row")).getField("_row").alias("_row"))
    return docs.join(store(first, "kept"), "_row", "left_semi").drop("_row")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest doc_id."""
    docs = _numbered(docs)
    index = DigestIndex(spark, work_folder(spark, "digest-index"))
    groups = mark_exact_duplicates(_by_number(docs), index).select("doc_id", F.col("keep_id").alias("group"))
    return _first_of_each(docs, groups, F.struct(F.isnull("doc_id"), -F.col("doc_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id."""
    docs = _numbered(docs)
    groups = near_duplicates(_by_number(docs)).select("doc_id", F.col("component_id").alias("group"))
    return _first_of_each(docs, groups, F.struct(F.isnull("doc_id"), "doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share of the words."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_texts_with_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of an export folder; returns the packed pieces."""
    docs = read_columns(spark, tables_dir, "documents", "*")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
