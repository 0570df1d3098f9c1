"""Groups by shingle overlap equal those of comparing every pair."""

import random

import numpy as np
import pytest

from jobmarket.llm import overlap


def plain_sets(text, size=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split() if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(documents, percent=85):
    sets = [plain_sets(text) for _, text in documents]
    group = list(range(len(documents)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[top(i)] = top(j)
    ids = {}
    for i, (doc, _) in enumerate(documents):
        ids.setdefault(top(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(ids[top(i)])) for i, (doc, _) in enumerate(documents))


def made_up_documents(seed):
    """Unrelated texts of many lengths, each with copies edited a little more every time, a dense
    group of near copies, and texts too short for a shingle."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for length in [1, 2, 3, 4, 5, 8, 9, 10, 11, 12, 14, 17, 21, 30, 44, 60, 90, 150, 400]:
        text = rng.choices(words, k=length)
        for _ in range(7):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 1 + length // 60)):
                if rng.random() < 0.5 and len(text) > 1:
                    text.pop(rng.randrange(len(text)))
                else:
                    text.insert(rng.choice([0, len(text)]), rng.choice(words))
    base = rng.choices(words, k=120)
    for _ in range(60):
        text = list(base)
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))
    texts += ["", None, " \n\t", "Only ONE", "only one", "only\x0bone", "été ÉTÉ", "ÉtÉ étÉ"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed,block_rows", [(1, 10_000), (2, 8)])
def test_groups_equal_comparing_every_pair(spark, seed, block_rows):
    documents = made_up_documents(seed)
    rows = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    got = overlap.overlap_groups(rows, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == plain_groups(documents)


def test_tree_finds_all_that_may_link():
    rng = np.random.default_rng(1)
    centres = rng.poisson(4, (30, overlap.GROUPS))
    points = np.maximum(0, centres[rng.integers(0, 30, 900)] + rng.integers(-1, 2, (900, overlap.GROUPS)))
    tree = overlap.CountTree(points)
    assert tree.root[3]  # more than one page
    for row in range(0, 900, 90):
        shared = np.minimum(points, points[row]).sum(axis=1)
        want = np.flatnonzero(185 * shared >= 85 * (points.sum(axis=1) + points[row].sum()))
        assert sorted(tree.matches(np.array([row]))[1]) == want.tolist()


def test_linked_sets_agree_in_a_slice():
    rng = np.random.default_rng(2)
    slices = overlap.Slices()
    for size in [7, 8, 12, 20, 33, 100, 700]:
        for _ in range(200):
            whole = np.unique(rng.integers(0, 2**63, size + size // 5, dtype=np.uint64))
            a, b = whole[:size], whole[rng.integers(0, size // 10 + 1):size + rng.integers(0, size // 10 + 1)]
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 85 * (len(a) + len(b) - shared) and len(a) != shared:
                assert np.intersect1d(slices.keys(a), slices.keys(b)).size


def test_empty_table(spark):
    rows = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert overlap.overlap_groups(rows.limit(0)).count() == 0
    assert overlap.overlap_groups(rows).collect() == [(1, 1, 1)]


def test_texts_that_share_a_passage_are_not_compared():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 2**63, 240, dtype=np.uint64)
    sets = [np.concatenate([passage, rng.integers(0, 2**63, 160, dtype=np.uint64)]) for _ in range(100)]
    groups = np.uint64(overlap.GROUPS)
    tree = overlap.CountTree(np.stack([
        np.bincount((x % groups).astype(np.int64), minlength=overlap.GROUPS) for x in sets]))
    assert len(overlap.first_pairs(tree)) == 0
    assert len(overlap.pairs_between(tree, np.arange(100))) == 0
