"""URL rules in a sorted array of digests that tasks map into memory."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm.tasks import map_batches
from jobmarket.llm.text import blocks

DEFAULT_VERDICT = "allow"


def write_rules(rules: DataFrame, folder: str) -> None:
    """Writes ``rules`` (``rule``: host and path in one string, ``verdict``) sorted by digest.

    A rule given twice counts once; if its verdicts differ, it blocks.
    """
    (rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
     .select(F.xxhash64("rule").alias("digest"), "rule", "verdict")
     .orderBy("digest", "rule").write.parquet(folder))


def ship_rules(spark: SparkSession, folder: str) -> list[str]:
    """Has Spark copy the files of a rule folder to every node, once; returns their names."""
    files = sorted(spark.read.parquet(folder).inputFiles())
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rsplit("/", 1)[1] for file in files]


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in an unnamed file, mapped into memory: pages load as they are probed."""
    if not values.size:
        return values
    with TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


class DigestArray:
    """Sorted 64-bit keys with the strings they stand for."""

    def __init__(self, rules: pa.Table):
        rules = rules.sort_by("digest")
        texts = [text.encode() for text in rules.column("rule").to_pylist()]
        self.keys = _mapped(rules.column("digest").to_numpy().astype(np.int64))
        self.ends = _mapped(np.cumsum([0, *map(len, texts)]))
        self.text = _mapped(np.frombuffer(b"".join(texts), dtype=np.uint8))
        self.blocks = _mapped(np.array(
            [verdict == "block" for verdict in rules.column("verdict").to_pylist()], dtype=bool))
        paths = {len(text) - text.find(b"/") for text in texts if b"/" in text}
        self.path_lengths = sorted(paths, reverse=True)
        self.longest_host = max((len(text.partition(b"/")[0].decode()) for text in texts), default=0)

    def find(self, strings: list[bytes]) -> np.ndarray:
        """The position of each string, or -1. All keys are searched together; equal keys are
        then compared in full, so strings that share a digest are told apart."""
        digests = np.array([xxhash.xxh64_intdigest(text, 42) for text in strings],
                           dtype=np.uint64).view(np.int64)
        found = np.full(len(strings), -1)
        at = np.searchsorted(self.keys, digests)
        open_rows = np.arange(len(strings))
        while True:
            open_rows = open_rows[at[open_rows] < len(self.keys)]
            open_rows = open_rows[self.keys[at[open_rows]] == digests[open_rows]]
            if not len(open_rows):
                return found
            same = np.array([self.text[self.ends[at[row]]:self.ends[at[row] + 1]].tobytes()
                             == strings[row] for row in open_rows])
            found[open_rows[same]] = at[open_rows[same]]
            open_rows = open_rows[~same]
            at[open_rows] += 1


@lru_cache(maxsize=4)
def _load(names: tuple[str, ...]) -> DigestArray:
    return DigestArray(pa.concat_tables([pq.read_table(SparkFiles.get(name)) for name in names]))


def url_host(url: Column) -> Column:
    """From the first :// up to a slash, ?, # or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _candidates(host: str, path: str, lengths: list[int], longest_host: int) -> list[bytes]:
    """Every string by which a rule could fit: the host and its parent domains, as far as rules
    have hosts of that length, each with the beginnings of the path that rules have, longest
    first."""
    tail = ("." + host)[-longest_host - 1:] if host else ""
    hosts = [tail[i + 1:].encode() for i, char in enumerate(tail) if char == "."]
    full = path.encode()
    return sorted((name + full[:length] for name in hosts for length in lengths
                   if length <= len(full)), key=len, reverse=True)


def judge_urls(pages: DataFrame, files: list[str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row (``page_id``,
    ``url``), by the rules that ``ship_rules`` sent out.

    A rule fits its host and all subdomains where the path starts with the rule's path; the
    longest rule wins. A URL that no rule fits is allowed and has no rule; so are NULL and text
    without ``://``, whose host and path are empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _load(tuple(files))
        for batch in batches:
            for block in blocks(batch, "path", 200_000):
                options = [
                    _candidates(host, path, rules.path_lengths, rules.longest_host)
                    for host, path in zip(block.column("host").to_pylist(),
                                          block.column("path").to_pylist())]
                found = iter(rules.find([text for row in options for text in row]).tolist())
                names, verdicts = [], []
                for row in options:
                    hits = [(text, at) for text, at in zip(row, found) if at >= 0]
                    names.append(hits[0][0].decode() if hits else None)
                    blocked = hits and rules.blocks[hits[0][1]]
                    verdicts.append("block" if blocked else DEFAULT_VERDICT)
                yield pa.RecordBatch.from_arrays(
                    [block.column("page_id"), block.column("host"), block.column("path"),
                     pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                    names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path")).transform(map_batches,
        run, "page_id long, host string, path string, rule string, verdict string")
