"""Groups documents that share most of their word n-grams, by an index of count vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.components import connected_components
from jobmarket.llm.simhash import in_blocks
from jobmarket.llm.tasks import map_batches
from jobmarket.llm.text import blocks, word_lists
from jobmarket.session import new_run_dir

SHINGLE_WORDS = 4
SIMILARITY = 85  # percent of the union that two documents have to share
GROUPS = 256  # coordinates of a point; fewer let texts pass that share much less
LEAF_ROWS = 64
BLOCK_ROWS = 10_000  # more members of a page are compared in blocks of about so many
HASH, COUNT = np.dtype("<u8"), np.dtype("<i4")
ODD = 0x9E3779B97F4A7C15
MARKS = 4_194_301  # a prime: the most that the driver hears of the rows in use


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers after which every bit depends on all."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a UTF-8 text, A-Z as a-z. A text shorter
    than a shingle is one shingle; NULL and texts without a word have none."""
    words = np.concatenate([np.zeros(0, HASH), *(
        np.fromiter(map(xxhash.xxh64_intdigest, part), HASH, len(part))
        for part in word_lists((text or b"").lower()))])
    size = min(shingle_words, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, HASH)
    for place in range(size):
        total += words[place:len(words) - size + place + 1] * np.uint64(ODD ** (place + 1) % 2**64)
    return np.unique(mixed(total))


class Slices:
    """Where linked sets have to agree.

    Shingles are dealt to slices by their hash. Two sets that link differ in few shingles, so of
    any more slices at least one holds the same in both. How many may differ follows from the
    size: sizes fall into bands, linked sets lie in the same band or in neighbouring ones, and
    meet in the higher one.
    """

    def __init__(self, similarity: int = SIMILARITY):
        self.similarity = similarity
        step = max(150, -(-10_000 // similarity))  # percent
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            self.edges.append(-(-step * self.edges[-1] // 100))

    def differing(self, sizes: int) -> int:
        """In how many shingles linked sets can differ whose sizes add up to ``sizes``."""
        return (100 - self.similarity) * sizes // (100 + self.similarity)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Keys for what slices of a set hold, in its own band and, if a linked set can lie
        there, in the next.

        The first slices that are not empty suffice, one more than can differ. Whichever of two
        linked sets needs fewer slices for that, they agree in one of those. A set with too few
        also has keys for its empty slices, where two such sets may agree.
        """
        size = len(hashes)
        band = int(np.searchsorted(self.edges, size, side="right")) - 1
        partner = 100 * size // self.similarity  # the largest set that can link
        found = [np.zeros(0, HASH)]
        for number in (band, band + 1):
            largest = self.edges[number + 1] - 1
            most = self.differing(2 * largest)
            if not most or partner < self.edges[number]:
                continue  # only equal sets link, or none
            slices = most + 3 + most // 16
            part = ((hashes >> np.uint64(8)) % np.uint64(slices)).astype(np.int64)
            held = np.zeros(slices, HASH)
            np.add.at(held, part, hashes)
            used = np.flatnonzero(np.bincount(part, minlength=slices))
            needed = self.differing(size + min(partner, largest)) + 1
            used = used[:needed] if len(used) >= needed else np.arange(slices)
            found.append(mixed(held[used] + np.uint64(ODD) * (
                used.astype(HASH) + np.uint64(number << 40))))
        return np.concatenate(found)


def node_id(hashes: np.ndarray) -> int | None:
    """The number of a set, the same for equal ones; the empty set has none."""
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).view(np.int64)) if len(hashes) else None


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int,
          similarity: int) -> Iterator[pa.RecordBatch]:
    """Size, node and keys of each text's set; copies that a task meets again mostly have no keys."""
    slices, seen = Slices(similarity), set()
    for batch in batches:
        for block in blocks(batch, "text"):
            sizes, nodes, keys = [], [], [np.zeros(0, HASH)]
            for text in block.column("text").cast(pa.binary()):
                hashes = shingle_set(text.as_py(), shingle_words)
                node = node_id(hashes)
                sizes.append(len(hashes))
                nodes.append(node)
                keys.append(keys[0] if node is None or node in seen else slices.keys(hashes))
                seen.add(node)
            if len(seen) > 1_000_000:
                seen.clear()
            ends = np.cumsum(list(map(len, keys)))
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("row"), pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.concatenate(keys).view(np.int64)))],
                names=["doc_id", "row", "n_shingles", "node", "keys"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and node: those whose key has several nodes, each once."""
    last, joined = None, False  # the row before, and whether its key began earlier
    for batch in batches:
        rows = np.stack([batch.column("key").to_numpy(), batch.column("node").to_numpy()], axis=1)
        if last is not None:
            rows = np.concatenate([last, rows])
        if not len(rows):
            continue
        rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])]
        follows = np.concatenate([[joined], rows[1:, 0] == rows[:-1, 0]])
        kept = rows[:-1][follows[:-1] | follows[1:]]
        last, joined = rows[-1:], bool(follows[-1])
        yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0]), pa.array(kept[:, 1])],
                                         names=["key", "node"])
    if joined:
        yield pa.RecordBatch.from_arrays([pa.array(last[:, 0]), pa.array(last[:, 1])],
                                         names=["key", "node"])


def _marked(batches: Iterator[pa.RecordBatch], marks, shingle_words: int) -> Iterator[pa.RecordBatch]:
    """The whole sets of the rows in use and few others, repeated rows of a task mostly once."""
    marked, seen = np.unpackbits(marks.value).astype(bool), set()
    for batch in batches:
        used = batch.filter(pa.array(marked[batch.column("row").to_numpy() % MARKS]))
        for block in blocks(used, "text"):
            ids, found = [], []
            for row, text in zip(block.column("row").to_pylist(),
                                 block.column("text").cast(pa.binary())):
                if row not in seen:
                    seen.add(row)
                    ids.append(row)
                    found.append(shingle_set(text.as_py(), shingle_words))
            if len(seen) > 1_000_000:
                seen.clear()
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(map(node_id, found), pa.int64()),
                pa.array([np.bincount(x % np.uint64(GROUPS), minlength=GROUPS).astype(
                    COUNT).tobytes() for x in found], pa.binary()),
                pa.array([x.tobytes() for x in found], pa.binary())],
                names=["row", "node", "point", "hashes"])


class CountTree:
    """An R-tree over points, the counts of a set's shingles per group.

    Two sets share no more shingles than the minima of their counts add up to. The same sum with
    the largest counts of a page bounds what any of its sets can share, so a search skips pages
    that fall short. Pages split at the median of their widest coordinate.
    """

    def __init__(self, points: np.ndarray, similarity: int = SIMILARITY):
        self.sizes = points.sum(axis=1, dtype=np.int64)
        # No sum of minima exceeds the largest size, and short numbers add up several times faster.
        self.points = points.astype(np.min_scalar_type(self.sizes.max(initial=0)))
        self.similarity = similarity
        self.root = self._page(np.arange(len(points)))

    def _page(self, rows: np.ndarray) -> tuple:
        held = self.points[rows]
        top, smallest = held.max(axis=0), self.sizes[rows].min()
        if len(rows) > LEAF_ROWS:
            widest = int((top - held.min(axis=0)).argmax())
            order = np.argsort(held[:, widest], kind="stable")
            if held[order[0], widest] < held[order[-1], widest]:
                half = len(rows) // 2
                return top, smallest, None, (self._page(rows[order[:half]]),
                                             self._page(rows[order[half:]]))
        return top, smallest, rows, ()

    def _shared(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The most that sets with these counts can share."""
        return np.minimum(points, others).sum(axis=-1, dtype=self.points.dtype).astype(np.int64)

    def enough(self, overlap, sizes):
        """Whether two sets whose sizes add up to ``sizes`` link if they share ``overlap``."""
        return (100 + self.similarity) * overlap >= self.similarity * sizes

    def matches(self, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of the given points and one that may link with it, itself included."""
        found, todo = [], [(self.root, asking)]
        while todo:
            (top, smallest, rows, pages), asking = todo.pop()
            bound = self._shared(self.points[asking], top)
            asking = asking[self.enough(bound, self.sizes[asking] + smallest)]
            if len(asking):
                todo.extend((page, asking) for page in pages)
                if rows is not None:
                    shared = self._shared(self.points[asking][:, None], self.points[rows])
                    one, other = np.nonzero(self.enough(
                        shared, self.sizes[asking][:, None] + self.sizes[rows]))
                    found.append((asking[one], rows[other]))
        one, other = zip(*found)
        return np.concatenate(one), np.concatenate(other)


def first_pairs(tree: CountTree) -> np.ndarray:
    """Links to look at first: the first point with all that may link with it, then the first of
    the rest, and so on. Dense groups give one pair per member instead of all pairs."""
    pairs = []
    left = np.arange(len(tree.points))
    while len(left) > 1:
        one, other = tree.matches(left[:LEAF_ROWS])
        taken = np.zeros(len(tree.points), dtype=bool)
        for row in left[:LEAF_ROWS].tolist():
            if not taken[row]:
                taken[row] = True
                near = other[one == row]
                near = near[~taken[near] & (near > row)]
                taken[near] = True
                pairs.append(np.stack([np.full(len(near), row), near], axis=1))
        left = left[~taken[left]]
    return np.concatenate(pairs)


def pairs_between(tree: CountTree, labels: np.ndarray) -> np.ndarray:
    """All pairs with different labels that may link. Points with the most common label only
    answer, so a large group costs nothing by itself."""
    names, counts = np.unique(labels, return_counts=True)
    asking = np.flatnonzero(labels != names[counts.argmax()])
    pairs = []
    for start in range(0, len(asking), LEAF_ROWS):
        one, other = tree.matches(asking[start:start + LEAF_ROWS])
        apart = labels[one] != labels[other]
        pairs.append(np.stack([one[apart], other[apart]], axis=1))
    return np.concatenate(pairs)


def _candidates(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((0, 2), np.int64)]
        for row in range(batch.num_rows):
            members = batch.column("members")[row].values
            nodes = members.field("node").to_numpy()
            points = np.frombuffer(b"".join(members.field("point").to_pylist()), COUNT)
            tree = CountTree(points.reshape(-1, GROUPS), similarity)
            labels = members.field("label")
            pairs = (first_pairs(tree) if labels.null_count
                     else pairs_between(tree, labels.to_numpy()))
            found.append(nodes[pairs])
        # Sets that are alike meet in many pages.
        ends = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def _links(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Pairs with whether their whole sets share enough."""
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
            x, y = np.frombuffer(left, HASH), np.frombuffer(right, HASH)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * shared >= similarity * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
            names=["a", "b", "linked"])


def overlap_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                   similarity: int = SIMILARITY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) that share at least ``similarity`` percent of
    the union of their word shingles.

    Returns for each row ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest id that can be reached over links, itself included. No link is missed.

    Equal sets are one node, so copies count once. The index is an R-tree over count vectors whose
    upper pages are spread over the cluster: a set goes to one page for what each of its slices
    holds (see ``Slices``), and sets that link meet in at least one. Within a page, a local tree
    (``CountTree``) finds the pairs that may link, and a join with the whole sets decides. That
    happens twice: first each member of a dense group is compared with one other, then all pairs
    that are still in different groups.  A page with very many members is compared block by block.

    NULL texts and texts without a word have no shingle and link with nothing. A NULL id counts
    only where its whole group has no other. Sets are held as 64-bit hashes. ``documents`` is read
    twice: whole sets are stored only for texts that share a page with another.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "overlap")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    rows = stored(texts.transform(
        map_batches, partial(_sets, shingle_words=shingle_words, similarity=similarity),
        "doc_id long, row long, n_shingles long, node long, keys array<long>"), "sets")
    shared = stored(rows.select(F.explode("keys").alias("key"), "node").repartition("key")
                    .sortWithinPartitions("key", "node").transform(
                        map_batches, _shared, "key long, node long"), "shared")
    pages = (in_blocks(shared.select(F.col("key").alias("leaf"), F.col("node").alias("fp")), block_rows)
             .groupBy("leaf", "low", "high").agg(F.array_sort(F.collect_set("fp")).alias("nodes"))
             .where(F.size("nodes") > 1).select("nodes").distinct())
    members = stored(pages.select(F.monotonically_increasing_id().alias("page"), "nodes"),
                     "pages").select("page", F.explode("nodes").alias("node"))
    first = stored(rows.select("node", "row").join(members.select("node").distinct(), "node")
                   .groupBy("node").agg(F.min("row").alias("row")), "first")
    marked = np.zeros(MARKS, dtype=bool)
    marked[first.select(F.pmod("row", F.lit(MARKS)).alias("mark")).distinct().toPandas()["mark"]] = True
    marks = spark.sparkContext.broadcast(np.packbits(marked))
    nodes = stored(texts.select("text", "row").transform(
        map_batches, partial(_marked, marks=marks, shingle_words=shingle_words),
        "row long, node long, point binary, hashes binary")
        .join(first, ["row", "node"], "left_semi"), "nodes")

    def compared(members: DataFrame, name: str, known: DataFrame | None = None) -> DataFrame:
        """Pairs that may link, with whether they do; ``members`` has their pages and labels."""
        gathered = members.join(nodes.select("node", "point"), "node").groupBy("page").agg(
            F.array_sort(F.collect_list(F.struct("node", "point", "label"))).alias("members"))
        pairs = gathered.select("members").transform(
            map_batches, partial(_candidates, similarity=similarity), "a long, b long").distinct()
        if known is not None:
            pairs = pairs.join(known, ["a", "b"], "left_anti")
        pairs = stored(pairs.where("a != b"), f"{name}-pairs")
        # Only sets of a pair move, each to its pairs.
        ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(
            nodes.select("node", "hashes"), "node")
        return stored(
            ends.groupBy("a", "b").agg(
                F.first(F.when(F.col("node") == F.col("a"), F.col("hashes")), True).alias("left"),
                F.first(F.when(F.col("node") == F.col("b"), F.col("hashes")), True).alias("right"))
            .transform(map_batches, partial(_links, similarity=similarity),
                       "a long, b long, linked boolean"), name)

    begun = compared(members.withColumn("label", F.lit(None).cast("long")), "begun")
    links = begun.where("linked").select("a", "b")
    groups = stored(connected_components(links), "groups")
    labelled = members.join(groups, "node", "left").select(
        "page", "node", F.coalesce("component", "node").alias("label"))
    split = labelled.groupBy("page").agg(
        F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    rest = compared(labelled.join(split, "page", "left_semi"), "rest", begun).where("linked")
    if not rest.isEmpty():
        groups = stored(connected_components(links.unionByName(rest.select("a", "b"))), "all-groups")
    named = rows.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    smallest = named.where("group is not null").groupBy("group").agg(
        F.min("doc_id").alias("component_id"))
    return named.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))
