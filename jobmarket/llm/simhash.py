"""SimHash fingerprints and exact near-duplicate groups by vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobmarket.llm.components import connected_components
from jobmarket.llm.tasks import map_batches
from jobmarket.llm.text import blocks
from jobmarket.session import new_run_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARD_ROWS = 2_000  # fingerprints that a shard of a tree should hold
BLOCK_ROWS = 20_000  # larger shards are compared in blocks of about so many
LEAF_ROWS = 512
DEEPEST = 12


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each 1 if it is set in over half of the hashes of the text's word shingles.

    A-Z count as a-z, and words are parted by ASCII white space. A text shorter than a shingle
    is one shingle; NULL and texts without a word give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int,
                         carried: tuple[str, ...]):
    for batch in batches:
        for block in blocks(batch, "text"):
            bits = [fingerprint(text, shingle_words) for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64)),
                 *map(block.column, carried)], names=["doc_id", "fp", *carried])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, for each row, followed by the
    ``carried`` columns as they are."""
    rows = documents.select("doc_id", "text", *carried)
    schema = StructType([StructField("doc_id", LongType()), StructField("fp", LongType()),
                         *(rows.schema[name] for name in carried)])
    return rows.transform(map_batches, partial(
        _fingerprint_batches, shingle_words=shingle_words, carried=carried), schema)


def tree_slices(trees: int) -> list[int]:
    """The 64 bits dealt out to ``trees`` slices, as signed masks."""
    edges = [round(64 * i / trees) for i in range(trees + 1)]
    return [_signed((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def shard_paths(fp: Column, mask: int, levels: int, radius: int) -> tuple[Column, Column]:
    """The leaf of a vantage-point tree that holds a fingerprint, and all leaves that can hold
    one within ``radius`` bits of it, both as numbers with one binary digit per level.

    Each level has a vantage point and parts the fingerprints at half the width of the slice by
    their Hamming distance to it, counted within the slice. By the triangle inequality the
    distances of two fingerprints to a vantage point differ by no more than the fingerprints
    do, so only one that lies within the radius of the border has to look on both sides.
    """
    width = (mask & (1 << 64) - 1).bit_count()
    home, near = F.lit(0), F.array(F.lit(0))
    for level in range(levels):
        vantage = _signed(xxhash.xxh64_intdigest(f"{mask} {level}".encode()))
        distance = F.bit_count(fp.bitwiseXOR(F.lit(vantage)).bitwiseAND(F.lit(mask)))
        border = width // 2
        home = home * 2 + (distance > border).cast("int")
        if radius:
            sides = F.filter(F.array(F.lit(0), F.lit(1)), lambda side: F.when(
                side == 0, distance - radius <= border).otherwise(distance + radius > border))
            near = F.flatten(F.transform(near, lambda path: F.transform(
                sides, lambda side: path * 2 + side)))
    return home, near if radius else F.array(home)


def _one_neighbour(points: np.ndarray, labels: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point, some point of another label within ``max_bits`` of it, or -1.

    Walks a vantage-point tree: at each node the points part at the median distance to one of
    them, and a query enters a side only if the triangle inequality leaves room for a match.
    """
    found = np.full(len(points), -1)
    todo = [(np.arange(len(points)), np.arange(len(points)))]
    while todo:
        held, asking = todo.pop()
        asking = asking[found[asking] < 0]
        if not len(held) or not len(asking):
            continue
        if len(held) > LEAF_ROWS:
            vantage = points[held[len(held) // 2]]
            distance = np.bitwise_count(points[held] ^ vantage).astype(np.int64)
            border = int(np.median(distance))
            inside = distance <= border
            if inside.any() and not inside.all():
                away = np.bitwise_count(points[asking] ^ vantage).astype(np.int64)
                todo.append((held[inside], asking[away - max_bits <= border]))
                todo.append((held[~inside], asking[away + max_bits > border]))
                continue
        for low in range(0, len(held), LEAF_ROWS):
            part = held[low:low + LEAF_ROWS]
            for start in range(0, len(asking), LEAF_ROWS):
                rows = asking[start:start + LEAF_ROWS]
                close = np.bitwise_count(points[rows][:, None] ^ points[part]) <= max_bits
                close &= labels[rows][:, None] != labels[part]
                hit = close.any(axis=1)
                found[rows[hit]] = part[close[hit].argmax(axis=1)]
    return found


def linked_groups(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point, the index of a point that stands for all it is linked to, directly or
    through others.

    Every point looks for one neighbour outside its group, groups merge, and those with such a
    neighbour look again. A point without one never gets one later, so random points drop out
    after the first pass, and a dense cluster never spells out its pairs.
    """
    labels = np.arange(len(points))
    active = labels
    while len(active) > 1:
        found = _one_neighbour(points[active], labels[active], max_bits)
        hit = found >= 0
        if not hit.any():
            break
        a, b = labels[active[hit]], labels[active[found[hit]]]
        parent = np.arange(len(points))
        while (parent[a] != parent[b]).any():
            low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
            np.minimum.at(parent, high, low)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        labels = parent[labels]
        active = active[hit]
    return labels


def _shard_links(batches: Iterator[pa.RecordBatch], max_bits: int):
    """Links between the fingerprints of each shard, one per member of a group at most."""
    for batch in batches:
        for row in range(batch.num_rows):
            a = np.unique(batch.column("members")[row].values.to_numpy(zero_copy_only=False))
            b = a[linked_groups(a.view(np.uint64), max_bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def in_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Adds ``low`` and ``high``, the numbers of two blocks, to the fingerprints (``fp``) of each
    shard (``leaf``), so that any two of a shard meet under some pair of blocks.

    Shards of up to ``block_rows`` are one block. In a larger one, each fingerprint is repeated
    for every other block, so no task holds more than two blocks however large the shard is.
    """
    large = members.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > block_rows).select(
        "leaf", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.struct(
        F.lit(0).alias("low"), F.lit(0).alias("high")))).otherwise(F.transform(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own),
            lambda other: F.struct(F.least(own, other).alias("low"),
                                   F.greatest(own, other).alias("high"))))
    return members.join(F.broadcast(large), "leaf", "left").select(
        "leaf", "fp", F.explode(pairs).alias("pair")).select("leaf", "fp", "pair.*")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, trees: int | None = None,
                    shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) whose fingerprints differ in few bits.

    Returns for each row ``doc_id``, ``fp`` and ``component_id``, the smallest id that can be
    reached over links of at most ``max_bits`` differing bits. No pair is missed.
    """
    return near_groups(documents, shingle_words, max_bits, trees, shard_rows, block_rows).select(
        "doc_id", "fp", "component_id")


def near_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS, trees: int | None = None,
                shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS,
                carried: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``near_duplicates`` with ``group``, a fingerprint that stands for the group
    whatever ids its documents have, and the ``carried`` columns.

    Equal fingerprints are merged first, so copies of any number count once. The others are
    dealt to shards by a forest of vantage-point trees, each over a slice of the bits: of two
    linked fingerprints, at least one slice holds no more than max_bits // trees of the
    differing bits, so each tree only has to search within that radius. With the default of
    max_bits + 1 trees the radius is 0 and no fingerprint lies near a border; with fewer trees,
    fingerprints near a border query the shards on both sides. Within a shard a local tree over
    all 64 bits finds exact pairs. The depth of the trees follows the number of fingerprints;
    shards that stay large are compared block against block.
    """
    spark = documents.sparkSession
    trees = trees or max_bits + 1
    folder = new_run_dir(spark, "fingerprints")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(fingerprints(documents, shingle_words, carried), "rows")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct")
    levels = min(DEEPEST, max(0, math.ceil(math.log2(max(1, distinct.count()) / shard_rows))))
    leaves = []
    for tree, mask in enumerate(tree_slices(trees)):
        _, near = shard_paths(F.col("fp"), mask, levels, max_bits // trees)
        leaves.append(F.transform(near, lambda path: F.struct(
            F.lit(tree).alias("tree"), path.alias("path"))))
    members = distinct.select("fp", F.explode(F.concat(*leaves)).alias("leaf"))
    shards = (in_blocks(members, block_rows).groupBy("leaf", "low", "high")
              .agg(F.collect_list("fp").alias("members"))
              .where(F.size("members") > 1).select("members"))
    links = shards.transform(map_batches, partial(_shard_links, max_bits=max_bits), "a long, b long")
    linked = stored(distinct.join(connected_components(links), F.col("fp") == F.col("node"))
                    .select("fp", "rep", F.col("component").alias("group")), "linked")
    smallest = stored(linked.groupBy("group").agg(F.min("rep").alias("component_id")), "smallest")
    named = stored(linked.join(smallest, "group").select("fp", "group", "component_id").unionByName(
        distinct.join(linked, "fp", "left_anti").select(
            "fp", F.col("fp").alias("group"), F.col("rep").alias("component_id"))), "named")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id", "group", *carried)
