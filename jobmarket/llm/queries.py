"""Ready queries of the corpus operators over a folder of Parquet tables: query(spark, root).

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import (
    bpe,
    chat,
    exact_dedup,
    language,
    mixing,
    outliers,
    overlap,
    search,
    simhash,
    token_counts,
    token_files,
    url_filter,
)
from jobmarket.llm.text import word_count
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Documents that pass the base rules and resemble others of their language and source."""
    return outliers.judge_quality(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule that decides on each page's URL."""
    folder = new_run_dir(spark, "url-rules")
    url_filter.write_rules(
        spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string"), folder)
    return url_filter.judge_urls(
        read_table(spark, root, "pages"), url_filter.ship_rules(spark, folder))


def held_out() -> F.Column:
    """Documents kept from the language model's training, to measure it on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a model that has not seen a quarter of them."""
    documents = read_table(spark, root, "documents")
    model = language.learn(documents.where(~held_out()))
    return language.predict_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as legal chat text."""
    return chat.repair_chats(read_table(spark, root, "conversations"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = bpe.round_trip(read_table(spark, root, "documents"),
                           tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    documents = read_table(spark, root, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.systematic_copies(documents).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text, judged by an index of all texts."""
    verdicts = exact_dedup.deduplicate_table(read_table(spark, root, "documents"))
    return verdicts.select("doc_id", "keep_id", "group_size", "kept",
                           F.lower(F.hex("digest")).alias("text_sha256"))


def word_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return token_counts.token_counts(read_table(spark, root, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token-id files and reads each one's ids back."""
    folder = new_run_dir(spark, "token-files")
    ids = f"{folder}/ids"
    token_files.token_ids(read_table(spark, root, "documents"),
                          tokenizer_file("word_bpe_49k.json"), END_ID).write.option(
        "compression", "zstd").parquet(ids)
    token_files.write_token_files(spark.read.parquet(ids), f"{folder}/files")
    return token_files.token_file_summary(spark, f"{folder}/files")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_matches(read_table(spark, root, "documents"),
                               read_table(spark, root, "benchmark"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return overlap.overlap_groups(read_table(spark, root, "documents"))
