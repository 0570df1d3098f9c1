"""Token counts of texts: every distinct part of them is encoded once, and Spark adds up the rest.

A byte-level BPE tokenizer first splits a text by a pattern and never joins what it parted. The same
pattern splits the texts in Spark, so the tokenizer only sees distinct parts.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.session import new_run_dir, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# Contractions, letters, digits, other marks, and white space, as the vocabulary was made for.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHAT_MARKS = r"<\|im_start\|>|<\|im_end\|>"  # one token each
VOCABULARY = "byte_bpe_50k.tiktoken"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _part_sizes(vocabulary: str):
    def run(batches) -> Iterator:
        import pyarrow as pa
        import tiktoken
        from tiktoken.load import load_tiktoken_bpe

        encoder = tiktoken.Encoding("parts", pat_str=PATTERN, special_tokens={},
                                    mergeable_ranks=load_tiktoken_bpe(vocabulary))
        for batch in batches:
            sizes = [len(encoder.encode_ordinary(part)) for part in batch.column("part").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(sizes, pa.int64())],
                                             names=["part", "size"])
    return run


def with_token_counts(texts: DataFrame, column: str, vocabulary: str | None = None) -> DataFrame:
    """``texts`` with ``n_tokens``, the number of tokens of a column; 0 for NULL.

    The rows are written to a run folder first, which fixes their numbers. Parts are counted per
    row before they meet their sizes, so a row shuffles each of its parts once.
    """
    folder = new_run_dir(texts.sparkSession, "token-counts")
    texts.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = texts.sparkSession.read.parquet(folder)
    pieces = F.split(F.col(column), CHAT_MARKS)
    parts = F.flatten(F.transform(pieces, lambda piece: F.regexp_extract_all(
        piece, F.lit("(?U)" + PATTERN), F.lit(0))))
    counted = rows.select("_row", F.explode(parts).alias("part")).where("part != ''").groupBy(
        "_row", "part").agg(F.count("*").alias("n"))
    sizes = counted.select("part").distinct().mapInArrow(
        _part_sizes(vocabulary or default_vocabulary()), "part string, size long")
    totals = counted.join(sizes, "part").groupBy("_row").agg(F.sum(F.col("n") * F.col("size")).alias("_n"))
    marks = F.coalesce(F.size(pieces) - 1, F.lit(0))
    return rows.join(totals, "_row", "left").withColumn("n_tokens", F.when(
        F.col(column).isNull(), 0).otherwise(F.coalesce("_n", F.lit(0)) + marks).cast("long")).drop("_row", "_n")
