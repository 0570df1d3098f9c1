"""Prepares a corpus for training in stages, each written as Parquet before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import bpe, exact_dedup, language, mixing, simhash
from jobmarket.llm.queries import held_out, tokenizer_file
from jobmarket.llm.text import word_count
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import read_table


def _staying(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """One document for each ``doc_id`` and ``digest`` of its text in ``kept``.

    Rows travel packed, so columns of any name pass.
    """
    ident = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = documents.select(ident.alias("id"), exact_dedup.text_digest(F.col("text")).alias("digest"),
                            F.struct("*").alias("row"))
    return (rows.join(kept.select(ident.alias("id"), "digest"), ["id", "digest"], "left_semi")
            .dropDuplicates(["id", "digest"]).select("row.*"))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found in the text and drops texts without a letter.

    Where no language can be told, as when no text had one to learn from, ``lang`` stays.
    """
    model = language.learn(docs.where(~held_out()))
    packed = docs.withColumn("_row", F.struct(*docs.columns))
    found = language.predict_languages(packed, model, "_row")
    told = F.col("lang_pred") != language.UNKNOWN
    return found.where(told | F.col("_row")["text"].rlike(r"\p{L}")).select(
        *(F.when(told, F.col("lang_pred")).otherwise(F.col("_row")["lang"]).alias("lang")
          if name == "lang" else F.col("_row")[name].alias(name) for name in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, the longest as written, then that with the smallest id.

    NULL counts as empty text, and of rows that repeat an id and a text one stays.
    """
    return _staying(docs, exact_dedup.deduplicate_table(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest id.

    Where ids are missing or shared, the digest of the text decides.
    """
    texts = docs.select("doc_id", "text", exact_dedup.text_digest(F.col("text")).alias("digest"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")).alias("first")
    groups = simhash.near_groups(texts, carried=("digest",))
    return _staying(docs, groups.groupBy("group").agg(first).select("first.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their target weights.

    Copies are dealt by id, source and size, so texts move once, to be repeated. Rows that share
    id, source and text are one document, taken as often as all of them together.
    """
    ident = F.to_json(F.struct("doc_id", "source"))
    digest = exact_dedup.text_digest(F.col("text"))
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        digest.alias("digest"))
    taken = (mixing.systematic_copies(sizes).where("copies > 0")
             .groupBy(ident.alias("id"), "digest").agg(F.sum("copies").cast("int").alias("copies")))
    rows = docs.select(ident.alias("id"), digest.alias("digest"), F.struct("*").alias("row"))
    return (rows.join(taken, ["id", "digest"]).dropDuplicates(["id", "digest"])
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix, and the text that they decode to."""
    return bpe.round_trip(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
