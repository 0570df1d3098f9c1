"""Token-id files: Huffman-coded ids of each document, in document order."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmarket.llm.huffman import Codebook, code_lengths
from jobmarket.llm.tasks import map_batches
from jobmarket.llm.text import blocks
from jobmarket.llm.word_parts import PartTable, WordParts
from jobmarket.llm.word_values import ValueTable
from jobmarket.session import new_run_dir

ID_BYTES = np.dtype("<u4")


class LibraryTokenizer:
    """Ids of whole words by the tokenizers library, as bytes, shared by a worker's tasks.

    Right for tokenizers that drop white space and never join what it parts.
    """

    def __init__(self, path: str):
        self.words = WordParts(path)
        merge = self.words.library.model.tokenize
        packed = [number.tobytes() for number in np.arange(
            self.words.library.get_vocab_size(), dtype=ID_BYTES)]
        parts = PartTable(lambda part: b"".join([packed[token.id] for token in merge(part)]))
        self.table = ValueTable(lambda new: self.words.values(new, parts, self.encode))

    def encode(self, word: str) -> bytes:
        return np.array(self.words.library.encode(word, add_special_tokens=False).ids,
                        ID_BYTES).tobytes()


LOADED: dict[str, LibraryTokenizer] = {}


def token_ids(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, 32 bits each) of each text, with the end id
    appended. NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in LOADED:
            LOADED[tokenizer_file] = LibraryTokenizer(tokenizer_file)
        tokenizer = LOADED[tokenizer_file]
        for batch in batches:
            for block in blocks(batch, "text"):
                data, offsets = tokenizer.table.joined(
                    tokenizer.words.spaced(block.column("text")))
                offsets = offsets // ID_BYTES.itemsize
                ids = np.insert(np.frombuffer(data, ID_BYTES), offsets[1:], end_id)
                offsets = (offsets + np.arange(len(offsets))) * ID_BYTES.itemsize
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.Array.from_buffers(
                    pa.large_binary(), block.num_rows, [None, *map(pa.py_buffer, (offsets, ids))])
                    .cast(pa.binary())], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").transform(map_batches, run, "doc_id long, ids binary")


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for block in blocks(batch, "ids"):
            found = np.bincount(np.frombuffer(b"".join(block.column("ids").to_pylist()), ID_BYTES),
                                minlength=len(total))
            found[:len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def write_token_files(ids: DataFrame, folder: str, shortest_limit: int = 16) -> None:
    """Writes ``ids`` (``doc_id``, ``ids``) to ``folder``, files and rows in order of id.

    The folder holds two Parquet tables: ``codes`` (id, length), the lengths of canonical
    Huffman codes from the counts over all documents, and ``blocks``, one independently readable
    block per document with its number of ids, its bits and the bit offset of every 256th id.
    Codes take at most 16 bits, or as many as the number of ids in use requires. Only one count
    per id reaches the driver, so its share is bounded by the vocabulary.
    """
    spark = ids.sparkSession
    counts = ids.select("ids").transform(map_batches, _id_counts, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas().sort_values("id")
    limit = max(shortest_limit, len(counts).bit_length())
    symbols = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64), limit) if len(symbols) else symbols
    spark.createDataFrame(pa.table({"id": symbols, "length": lengths})).coalesce(
        1).write.parquet(f"{folder}/codes")
    shared = spark.sparkContext.broadcast((symbols, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*shared.value)
        for batch in batches:
            for block in blocks(batch, "ids"):
                rows = block.column("ids").to_pylist()
                sizes = np.array([len(row) // ID_BYTES.itemsize for row in rows], dtype=np.int64)
                bits, offsets = book.pack(
                    np.frombuffer(b"".join(rows), ID_BYTES).astype(np.int64), sizes)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(sizes), pa.array(bits, pa.binary()),
                     pa.array(offsets, pa.list_(pa.int64()))],
                    names=["doc_id", "n_ids", "bits", "offsets"])

    # Ordering reads its input twice, so it starts from packed rows and not from the packing.
    packed = new_run_dir(spark, "packed-ids")
    ids.transform(map_batches, pack, "doc_id long, n_ids long, bits binary, offsets array<long>"
                  ).write.option("compression", "none").parquet(packed)
    (spark.read.parquet(packed)
     .repartitionByRange("doc_id", "n_ids").sortWithinPartitions("doc_id", "n_ids")
     .withColumn("part", F.spark_partition_id())
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def _map_documents(spark: SparkSession, folder: str, column: pa.Field,
                   value: Callable[[np.ndarray], object], schema: str) -> DataFrame:
    """``part`` (the folder's files in order), ``doc_id``, ``n_tokens`` and ``value`` of the ids
    of each document."""
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    shared = spark.sparkContext.broadcast(
        (codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*shared.value)
        for batch in batches:
            for block in blocks(batch, "bits", 500_000):
                sizes = block.column("n_ids").to_numpy()
                offsets = block.column("offsets")
                ids = book.unpack(
                    block.column("bits").to_pylist(), sizes,
                    [offsets[i].values.to_numpy() for i in range(block.num_rows)]).astype(ID_BYTES)
                values = [value(ids[end - size:end])
                          for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [block.column("part"), block.column("doc_id"), block.column("n_ids"),
                     pa.array(values, column.type)],
                    names=["part", "doc_id", "n_tokens", column.name])

    return spark.read.parquet(f"{folder}/blocks").transform(map_batches,
        unpack, f"part int, doc_id long, n_tokens long, {schema}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``part``, ``doc_id``, ``n_tokens`` and ``ids``."""
    return _map_documents(spark, folder, pa.field("ids", pa.binary()), np.ndarray.tobytes,
                          "ids binary")


def token_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of a folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids."""
    run = new_run_dir(spark, "token-summary")
    _map_documents(spark, folder, pa.field("ids_crc32", pa.int64()),
                   lambda ids: zlib.crc32(ids.tobytes()), "ids_crc32 long").write.parquet(run)
    rows = spark.read.parquet(run)
    # One sum per part is few rows; within a part the order is that of the files.
    earlier = (Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(
            Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start"))
    inside = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(*earlier))
    return rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
