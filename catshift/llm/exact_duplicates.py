"""Exact duplicate texts against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest.  New texts are reduced to one row for
each digest, meet the index in a sort-merge anti-join whose index side needs no shuffle, and what
the index lacks is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift.llm.storage import read_columns, store
from catshift.session import work_folder

#: What ``exact_duplicate_report`` returns, for DuckDB.
EXACT_DUPLICATE_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


class DigestIndex:
    """The texts seen so far: ``digest binary, keep_id long``, one row for each distinct text.

    ``location`` is a folder that the cluster shares.  A folder that an earlier session filled is
    picked up again with its buckets, so ``buckets`` must then be the number it was made with.
    One writer at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
                  "LOCATION '" + location.replace("'", "\\'") + "'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Register the texts of ``digests`` (doc_id, digest) that the index lacks.

        Of new equal texts the row with the largest doc_id is registered.  A text registered
        earlier keeps its first entry, so adding a batch again changes nothing.
        """
        new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        unseen = new.join(self.rows().hint("merge"), "digest", "left_anti")
        (unseen.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def mark_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` (doc_id, text) to the index and say of every row whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row for each input row.
    Texts are equal when all their bytes are; null counts as empty.  ``keep_id`` is the document
    that the index holds for the text: the largest doc_id of the batch, or an earlier batch's
    document, in which case no row of this batch stays.  ``group_size`` counts the batch's rows
    with that text.  A repeated doc_id gives one row for each repetition, all kept or none.
    Other columns are ignored.
    """
    digests = store(docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")),
                    "digests")
    index.add(digests)
    groups = (digests.groupBy("digest").agg(F.count("*").alias("group_size"))
              .join(index.rows().hint("merge"), "digest"))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates over all documents of an export folder, on an index of their own."""
    index = DigestIndex(spark, work_folder(spark, "digest-index"))
    return mark_exact_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"), index)
