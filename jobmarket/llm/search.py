"""Ranked lexical search the other way round: documents stream past an index of the queries."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.tasks import map_batches
from jobmarket.llm.text import blocks, word_lists
from jobmarket.session import new_run_dir

# ASCII letters and digits and all bytes beyond ASCII form terms; the rest parts them.
TERM_BYTES = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32
                   for byte in range(256))
COUNT = np.dtype("<i4")
BLOCK_BYTES = 4_000_000  # item text whose index is broadcast at once
CELLS = 2_000_000  # scores and postings that a task holds at once
NO_ID = np.iinfo(np.int64).max


def term_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in order, in lists of bounded length."""
    return word_lists((text or b"").translate(TERM_BYTES))


class ItemIndex:
    """For each term of some items, the items that hold it and how often."""

    def __init__(self, texts: list[bytes | None]):
        self.size = len(texts)
        self.terms: dict[bytes, int] = {}
        found = []
        for item, text in enumerate(texts):
            for term, repeats in Counter(t for part in term_lists(text) for t in part).items():
                found.append((self.terms.setdefault(term, len(self.terms)), item, repeats))
        postings = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
        self.items, self.repeats = postings[:, 1].copy(), postings[:, 2].copy()
        self.starts = np.searchsorted(postings[:, 0], np.arange(len(self.terms) + 1))

    def scores(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray,
               n_rows: int) -> np.ndarray:
        """For each document (row) and item the sum of ``values``, one per document and term,
        over the terms of the item, repeats included."""
        total = np.zeros(n_rows * self.size, dtype=np.int64)
        sizes = self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(sizes)
        cuts = [0, *(np.searchsorted(ends, np.arange(CELLS, ends[-1], CELLS)) + 1).tolist(),
                len(terms)] if len(terms) else []
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                size = sizes[low:high]
                first = np.repeat(self.starts[terms[low:high]] - np.cumsum(size) + size, size)
                at = first + np.arange(size.sum())
                np.add.at(total, np.repeat(rows[low:high], size) * self.size + self.items[at],
                          np.repeat(values[low:high], size) * self.repeats[at])
        return total.reshape(n_rows, self.size)


class BestDocuments:
    """The highest-scoring documents of each item, equal scores by ascending id, in heaps of
    bounded size. A document without an id comes after all others of its score."""

    def __init__(self, items: int, best: int):
        self.best = best
        self.heaps: list[list[tuple[int, int, bool]]] = [[] for _ in range(items)]
        self.score = np.zeros(items, dtype=np.int64)  # what a document has to beat
        self.doc = np.full(items, np.iinfo(np.int64).min)

    def update(self, ids: list[int | None], scores: np.ndarray) -> None:
        keys = np.array([NO_ID if doc is None else doc for doc in ids], dtype=np.int64)
        enters = (scores > self.score) | (scores == self.score) & (keys[:, None] < self.doc)
        for row, item in zip(*(x.tolist() for x in np.nonzero(enters))):
            heap = self.heaps[item]
            entry = int(scores[row, item]), -int(keys[row]), ids[row] is not None
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.best:
                self.score[item], self.doc[item] = heap[0][0], -heap[0][1]

    def rows(self) -> Iterator[tuple[int, int, int | None]]:
        for item, heap in enumerate(self.heaps):
            for score, doc, known in heap:
                yield item, score, -doc if known else None


def _count_terms(documents: DataFrame, index) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats) and, for terms of the index, their numbers and how
    often each occurs, as packed integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.terms
        for batch in batches:
            for block in blocks(batch, "text"):
                sizes, terms, counts = [], [], []
                for text in block.column("text").cast(pa.binary()).to_pylist():
                    size, found = 0, Counter()
                    for words in term_lists(text):
                        size += len(words)
                        found.update(map(known.get, words))
                    found.pop(None, None)
                    sizes.append(size)
                    terms.append(np.fromiter(found.keys(), COUNT, len(found)).tobytes())
                    counts.append(np.fromiter(found.values(), COUNT, len(found)).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                    names=["doc_id", "n", "terms", "counts"])

    return documents.select("doc_id", "text").transform(
        map_batches, run, "doc_id long, n long, terms binary, counts binary")


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), COUNT),
                            minlength=len(total))
        found[:len(total)] += total
        total = found
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])


def term_weights(holders: np.ndarray, documents: int) -> np.ndarray:
    """1000 times the logarithm of how rare each term is, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                     for df in holders.tolist()], dtype=np.int64)


def _rank(counted: DataFrame, index, weights: np.ndarray, documents: int, terms: int,
          best: int) -> DataFrame:
    """The best documents of each item among those of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        found = BestDocuments(items.size, best)
        step = max(1, CELLS // max(1, items.size))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                packed = part.column("terms").to_pylist()
                rows = np.repeat(np.arange(part.num_rows),
                                 [len(x) // COUNT.itemsize for x in packed])
                held = np.frombuffer(b"".join(packed), COUNT).astype(np.int64)
                times = np.frombuffer(b"".join(part.column("counts").to_pylist()), COUNT).astype(
                    np.int64)
                length = 25 + 75 * part.column("n").to_numpy() * documents // max(1, terms)
                values = weights[held] * (
                    1_000_000_000 * times // (1000 * times + 8 * length[rows]))
                found.update(part.column("doc_id").to_pylist(),
                             items.scores(rows, held, values, part.num_rows))
        item, score, doc = zip(*found.rows()) if any(found.heaps) else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int64()), pa.array(score, pa.int64()), pa.array(doc, pa.int64())],
            names=["item", "score", "doc_id"])

    return counted.transform(map_batches, run, "item long, score long, doc_id long")


def best_matches(documents: DataFrame, items: DataFrame, best: int = 10,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents (``doc_id``, ``text``) for each item (``item_id``, ``text``):
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores above 0.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as a-z. A document
    scores for each term of the item, repeats included, the more the rarer the term is among all
    documents, the more often it occurs in the document and the shorter the document is; all
    sums are whole numbers, so results do not depend on the order of the rows.

    The items are few and the documents many, so the items are indexed: their inverted index is
    broadcast, each task streams its documents through it and keeps a heap of ``best`` documents
    per item, and the heaps of all tasks are merged. Items of more than ``block_bytes`` of text
    are dealt to blocks of about that size, which are searched one after the other, so what is
    broadcast stays bounded however many items there are.

    NULL and empty texts have no terms and match nothing. Equal scores rank by ascending
    ``doc_id``, NULL last; repeated documents rank one by one. An item that is repeated with its
    id and text counts once; texts that share an id are searched one by one.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "search")
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for block in range(n_blocks):
        rows = items.where(block_of == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([row.text.encode() for row in rows]))
        path = f"{folder}/{block}"
        _count_terms(documents, index).write.parquet(f"{path}/terms")
        counted = spark.read.parquet(f"{path}/terms")
        totals = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        held = (counted.select("terms").transform(map_batches, _holders, "term long, df long")
                .groupBy("term").agg(F.sum("df").alias("df")).collect())
        holders = np.zeros(len(index.value.terms), dtype=np.int64)
        for term, df in held:
            holders[term] = df
        ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                    "item long, item_id long")
        (_rank(counted, index, term_weights(holders, totals[0]), totals[0], totals[1] or 0, best)
         .join(F.broadcast(ids), "item").withColumn("block", F.lit(block))
         .write.parquet(f"{path}/found"))
    found = spark.read.parquet(*(f"{folder}/{block}/found" for block in range(n_blocks)))
    order = Window.partitionBy("block", "item").orderBy(
        F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
