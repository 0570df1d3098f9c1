"""Search results and repaired conversations equal those of plain versions that try everything."""

import hashlib
import heapq
import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmarket.llm import search, structure
from jobmarket.llm.text import word_lists
from tests.conftest import rows_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, best):
    """Scores every document for every item."""
    bags = [(doc, Counter(terms(text))) for doc, text in documents]
    n_docs, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    found = []
    for item, text in items:
        ranked = []
        for doc, bag in bags:
            length = 25 + 75 * bag.total() * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                * (10**9 * bag[term] // (1000 * bag[term] + 8 * length))
                for term in terms(text) if bag[term])
            if score:
                ranked.append((-score, doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in
                  enumerate(heapq.nsmallest(best, ranked), 1)]
    return found


@pytest.mark.parametrize("block_bytes", [4_000_000, 40])
def test_search_equals_scoring_every_pair(spark, block_bytes):
    # Made-up texts: frequent and rare words, ties, accents, and rows without a term.
    words = ["data", "Data", "spark", "ÉTÉ", "été", "x1", "of", "the", "rare-word", "日本"]
    rng = random.Random(5)
    documents = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(1, 30))))
                 for i in range(150)]
    documents += [(200 + i, "spark of data") for i in range(30)]
    documents += [(300, None), (301, ""), (302, "--- !"), (None, "the spark"), (303, "the " * 5000)]
    items = [(1, "spark DATA data"), (2, "été of the"), (3, None), (4, "nowhere"), (5, "--"),
             (6, "rare word 日本 x1")]
    rows = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = search.best_matches(rows, asked, 10, block_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        plain_search(documents, items, 10), key=str)


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "spark")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "spark")], "item_id long, text string")
    assert search.best_matches(documents.limit(0), items).count() == 0
    assert search.best_matches(documents, items.limit(0)).count() == 0


def test_words_of_a_long_text_do_not_depend_on_the_slices():
    text = ("Word\tété  \n" * 300).encode()
    assert sum(word_lists(text, 7), []) == sum(word_lists(text), []) == text.split()


LEGAL = re.compile("(s?(ua)+)?")


def every_repair(turns, most_inserted=3):
    """The cheapest edits found by trying all, with up to some insertions anywhere."""
    best = None
    choices = [[(cost + (fault == "t"), edit, role) for cost, edit, role in (
        [(0, "K", initial)] + [(2, "R", role) for role in "ua"])
        if fault not in "bd"] + [(3, "D", "")] for initial, fault in turns]
    inserts = [[(2 * n, "I" * n, "".join(roles)) for roles in itertools.product("ua", repeat=n)]
               for n in range(most_inserted + 1)]
    inserts = list(itertools.chain(*inserts))
    for edits in itertools.product(inserts, *itertools.chain(*((c, inserts) for c in choices))):
        if LEGAL.fullmatch("".join(role or "?" * (edit == "K") for _, edit, role in edits)):
            found = sum(cost for cost, _, _ in edits), "".join(edit for _, edit, _ in edits)
            best = found if best is None else min(best, found)
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice(["s", "u", "a", ""]), rng.choice("---bdt"))
                 for _ in range(rng.randint(0, 3))]
        assert structure.cheapest_edits(turns) == every_repair(turns, 2), turns


def test_windows_do_not_change_the_edits(monkeypatch):
    rng = random.Random(4)
    for _ in range(200):
        turns = [(rng.choice("suuaa"), rng.choice("----bdt")) for _ in range(rng.randint(5, 14))]
        whole = structure.cheapest_edits(turns)
        with monkeypatch.context() as patch:
            patch.setattr(structure, "WINDOW", 3)
            assert structure.cheapest_edits(turns) == whole


def test_long_conversations_end():
    rng = random.Random(8)
    turns = [(rng.choice("suuaa"), rng.choice("---bdt")) for _ in range(5000)]
    cost, audit = structure.cheapest_edits(turns)
    assert cost > 0 and len(audit) - audit.count("I") == 5000


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_structure_reports(spark):
    # Made-up conversations with one fault or several each.
    turns = spark.createDataFrame([
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 3, "user", "One."), (2, 4, "assistant", "Two"),
        (3, None, None, "Who?"), (3, 1, "assistant", " \n"), (3, 2, "assistant", "Me."),
        (4, 5, "user", None),
        (None, 0, "user", "Lost?"), (None, 1, "assistant", "Found!"),
    ], "conv_id long, turn long, role string, text string").withColumn("row_at", F.lit(1))
    got = {row[0]: tuple(row)[1:] for row in structure.repair_reports(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello.")),
        2: (2, 0, 1, 1, 1, 4, "KDK", digest("user:One.", "assistant:Two")),
        3: (0, 1, 0, 0, 2, 5, "RDK", digest("user:Who?", "assistant:Me.")),
        4: (0, 1, 0, 0, 0, 3, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Lost?", "assistant:Found!")),
    }
    repair = structure.repair_structure(turns)
    assert [row[1:] for row in rows_of(repair.messages.where("conv_id = 3"))] == [
        (0, "user", "Who?"), (1, "assistant", "Me.")]
    assert structure.repair_reports(turns.limit(0)).count() == 0
