"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm.text import without_spaces
from jobmarket.session import new_run_dir

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its ASCII white space; NULL counts as empty."""
    return F.unhex(F.sha2(without_spaces(text), 256))


class DigestIndex:
    """The digests of all texts accepted so far, each with the document that stands for it.

    A table bucketed and sorted by digest, so a batch of new digests meets it in a sort-merge
    join that shuffles the batch alone. It lives in the session's warehouse folder and outlasts
    the session where the catalog does.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = BUCKETS):
        self.spark, self.table, self.buckets = spark, table, buckets

    def entries(self) -> DataFrame:
        if self.spark.catalog.tableExists(self.table):
            return self.spark.table(self.table)
        return self.spark.createDataFrame([], "digest binary, keep_id long, batch string")

    def append(self, entries: DataFrame, batch: str) -> None:
        (entries.select("digest", "keep_id", F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest")
         .write.bucketBy(self.buckets, "digest").sortBy("digest").format("parquet")
         .mode("append").saveAsTable(self.table))


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Judges a batch (``doc_id``, ``text``) and adds its new texts to the index.

    Returns one row per input row: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (rows of
    the batch with this text) and ``kept``. Of equal texts the row with the most code points,
    then the smallest id, stays; a text that the index already held stays nowhere, and
    ``keep_id`` names the earlier document. Rows that repeat an id and a text share one verdict.

    Texts are read once; what follows works on the stored digests. A merge join with the index finds
    the texts that it lacks; their documents are appended, and then the index, which holds every
    text of the batch, decides on each of them. Groups are counted map-side, so copies that fill a
    large share of the batch cost one partial row per task, and the join back to the rows is one
    that adaptive execution splits when a digest is that frequent.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "digests")
    batch = folder.rsplit("/", 1)[1]
    documents.select(
        "doc_id", text_digest(F.col("text")).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("length"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("digest").agg(
        F.min(F.struct(-F.col("length"), "doc_id")).getField("doc_id").alias("best_id"),
        F.count("*").alias("group_size")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    known = index.entries().select("digest")
    fresh = groups.hint("merge").join(known.hint("merge"), "digest", "left_anti")
    fresh.select("digest", F.col("best_id").alias("keep_id")).write.parquet(f"{folder}/fresh")
    index.append(spark.read.parquet(f"{folder}/fresh"), batch)
    (groups.hint("merge").join(index.entries().hint("merge"), "digest")
     .select("digest", "keep_id", "group_size", (F.col("batch") == batch).alias("fresh"))
     .write.parquet(f"{folder}/verdicts"))
    return (rows.join(spark.read.parquet(f"{folder}/verdicts"), "digest")
            .select("doc_id", "digest", "keep_id", "group_size",
                    (F.col("fresh") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept")))


def deduplicate_table(documents: DataFrame) -> DataFrame:
    """``deduplicate`` for a table that is a corpus of its own: its index is dropped afterwards."""
    spark = documents.sparkSession
    table = "digests_" + new_run_dir(spark, "index").rsplit("-", 1)[1]
    verdicts = deduplicate(documents, DigestIndex(spark, table))
    spark.sql(f"DROP TABLE {table}")
    return verdicts
