"""Operators on documents against plain-Python versions, on small tables made up for the test."""

import hashlib
import os
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmarket.llm import (
    bpe,
    exact_dedup,
    language,
    mixing,
    outliers,
    simhash,
    token_counts,
    token_files,
)
from jobmarket.llm.text import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = "the of and to in is on that with for market team data work ship plan note river".split()
rng = random.Random(5)


def prose(n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


LONG = "\n".join(prose(200) for _ in range(60))
BASE = prose(120)
TEXTS = [
    None, "", " \t\n", "a", "a b", "a b c", "a b c a b c a b c", "a a a a a", "x\n\nx\n x\nx",
    "tab\tand\x0bfeed\x0creturn\r\n", "no\xa0break and \x1c separator", "<|endoftext|> b<|endoftext|>",
    "Ünïcödé ÀÉ ß 日本語 😀 e\u0301", "### %% $$ <b>", "123 456 789", LONG, BASE, BASE, BASE + " more",
    BASE.upper(), BASE.replace(" ", "  "), "\n".join([BASE] * 3), *(prose(n) for n in range(40, 90)),
]
ROWS = [(i, text, ["en", "de", None][i % 3], ["s1", "s2", "s2", "s2", None][i % 5], i, "clash")
        for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS + ROWS[-2:], SCHEMA)  # the last two rows come twice


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_statistics(documents):
    found = by_id(outliers.text_statistics(documents))
    for i, text in enumerate(TEXTS):
        words, text = words_of(text), text or ""
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        counts = Counter(windows)
        inside = {j + k for j, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                len(lines) - len(set(lines)), len(inside))
        assert tuple(found[i][3:]) == want, text[:40]


def test_outliers_are_rejected_in_groups_of_any_size(spark):
    def odd(n):
        return " ".join(word + "###" for word in prose(n).split())

    groups = [("en", "s", 300, 30), ("en", "small", 20, 9), ("en", None, 0, 3), ("fr", "s", 30, 5),
              (None, None, 4, 1)]
    rows, bad = [], set()
    for lang, source, good, outliers_in in groups:
        for i in range(good + outliers_in):
            if i >= good:
                bad.add(len(rows))
            rows.append((len(rows), odd(100) if i >= good else prose(100), lang, source, None, None))
    found = by_id(outliers.judge_quality(spark.createDataFrame(rows, SCHEMA)))
    assert len(found) == len(rows)
    assert {i for i, row in found.items() if not row["kept"]} == bad
    few = outliers.judge_quality(spark.createDataFrame(rows[320:340], SCHEMA)).collect()
    assert len(few) == 20 and all(row["kept"] and row["distance"] is None for row in few)


def test_base_rules(documents, empty):
    found = outliers.judge_quality(documents)
    assert found.count() == documents.count()
    for row in found.collect():
        assert row["base_failed"] == (
            row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])
    assert outliers.judge_quality(empty).count() == 0


def test_languages(spark, empty):
    # Made-up languages: syllables that differ between them.
    sounds = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "die"], "fr": ["eau", "oi", "que"],
              "es": ["cion", "os", "lla"], "xx": ["zk", "qwy", "vv"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40)), lang, None,
             None, None) for i, lang in enumerate(list(sounds) * 30)]
    odd = [(1000, None, "en", None, None, None), (1001, "12 !! ²", "en", None, None, None),
           (1002, "", None, None, None, None)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    model = language.learn(df.where("doc_id % 4 != 2"))
    found = by_id(language.predict_languages(df, model))
    assert all(found[row[0]]["lang_pred"] == row[2] for row in rows if row[0] % 4 == 2)
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    nothing = language.learn(empty)
    assert {r["lang_pred"] for r in language.predict_languages(df, nothing).collect()} == {"und"}
    assert language.predict_languages(empty, model).count() == 0


def test_bpe_round_trip(documents, empty):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = by_id(bpe.round_trip(documents, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids"] == " ".join(map(str, ids))
        assert found[i]["decoded"] == decoded
    assert bpe.round_trip(empty, path).count() == 0


def test_tokenizers_equal_the_library_on_odd_texts():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made-up texts of marks, cases, white space of all kinds and special tokens.
    pieces = [*"abXZ.,;:!?'\"-()<|> \t\n\r\x1c\x85\xa0\u2003\u3000éİßſKΣς\u0301\u03070½日語🙂\u200d\ufeff\x00",
              "'s", "<|endoftext|>", "<|ENDOFTEXT|>", "...", "don't.", "Hello,"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(3000)] + [None, LONG]
    want = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    for tokenizer in (bpe.loaded(path), token_files.LibraryTokenizer(path)):
        tokenizer.table.limit = 50_000  # forgets most words
        data, offsets = tokenizer.table.joined(tokenizer.words.spaced(pa.array(texts)))
        ids = [np.frombuffer(data[a:b], "<u4").tolist() for a, b in zip(offsets, offsets[1:])]
        assert ids == want


def test_merge_automaton_matches_merging_by_rank():
    merges = [("a", "a"), ("a", "b"), ("b", "a"), ("aa", "ab"), ("aa", "aa"), ("ba", "b"),
              ("ab", "ab")]
    vocab = {x: i for i, x in enumerate(["a", "b", *("".join(m) for m in merges)])}
    automaton = bpe.MergeAutomaton(vocab, merges)
    for _ in range(500):
        word = "".join(rng.choice("ab") for _ in range(rng.randint(1, 14)))
        tokens = list(word)
        for left, right in merges:
            i = 0
            while i < len(tokens) - 1:
                if (tokens[i], tokens[i + 1]) == (left, right):
                    tokens[i:i + 2] = [left + right]
                i += 1
        assert automaton.decode(automaton.encode(word)) == tokens, word


def test_unigram_token_counts(documents, empty):
    scores = {"\u2581": -5.0, "\u2581the": -2.0, "t": -4.0, "h": -4.0, "e": -4.0, "he": -5.0,
              "er": -4.5, "r": -4.0, "e1": -6.0}
    words = {"the", "ther", "there", "he", "", "rrr", "xé"}

    def best(word):
        if not word:
            return 0.0, 0
        size = len(word[-1].encode())
        options = [(best(word[:-1])[0] + size * (min(scores.values()) - 10),
                    best(word[:-1])[1] - size)]
        for start in range(len(word)):
            if word[start:] in scores:
                score, count = best(word[:start])
                options.append((score + scores[word[start:]], count - 1))
        return max(options)

    counts = dict(token_counts.PrefixTrie(scores).counts(words))
    assert counts == {word: -best("\u2581" + word)[1] for word in words}
    path = tokenizer_file("piece_bpe_32k.model")
    found = by_id(token_counts.token_counts(documents, path))
    assert (found[0]["n_words"], found[0]["n_tokens"]) == (0, 0)
    assert found[15]["n_tokens"] >= found[15]["n_words"] == len(LONG.split())
    assert token_counts.token_counts(empty, path).count() == 0


def test_token_files(spark, documents, empty, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(token_files.token_ids(documents, path, 2), f"{tmp_path}/files")
    rows = token_files.token_file_summary(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in documents.collect())
    start = 0
    for row in rows:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(data))
        start += len(ids)
    token_files.write_token_files(token_files.token_ids(empty, path, 2), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_exact_dedup_and_persistent_index(spark, documents, empty):
    index = exact_dedup.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=4)
    found = by_id(exact_dedup.deduplicate(documents, index))
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault("".join(words_of(text)), []).append(i)
    extra = {len(TEXTS) - 2, len(TEXTS) - 1}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in ids:
            assert found[i]["keep_id"] == keep and found[i]["kept"] == (i == keep)
            assert found[i]["group_size"] == len(ids) + len(extra & set(ids))
            assert found[i]["digest"] == hashlib.sha256(text.encode()).digest()
    more = spark.createDataFrame([(5000, "a  b"), (5001, "new text"), (5002, "newtext")],
                                 "doc_id long, text string")
    found = by_id(exact_dedup.deduplicate(more, index))
    assert [(found[i]["keep_id"], found[i]["kept"]) for i in (5000, 5001, 5002)] == [
        (4, False), (5001, True), (5001, False)]
    assert index.entries().count() == len(groups) + 1
    assert exact_dedup.deduplicate(empty, index).count() == 0


def test_the_index_decides_on_each_text(spark, monkeypatch):
    index = exact_dedup.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=2)
    append = index.append
    monkeypatch.setattr(index, "append", lambda entries, batch: append(
        entries.withColumn("keep_id", F.col("keep_id") + 1), batch))
    rows = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    found = by_id(exact_dedup.deduplicate(rows, index))
    assert [(found[i]["keep_id"], found[i]["kept"]) for i in (1, 2)] == [(2, False), (2, True)]


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = words_of(words)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(points, max_bits):
    label = {p: p for p in points}

    def find(p):
        while label[p] != p:
            p = label[p]
        return p
    points = list(label)
    for i, p in enumerate(points):
        for q in points[:i]:
            if (p ^ q).bit_count() <= max_bits:
                label[find(p)] = find(q)
    return {p: find(p) for p in points}


@pytest.mark.parametrize("trees", [None, 3, 1])
def test_near_duplicates(documents, empty, trees):
    found = by_id(simhash.near_duplicates(documents, trees=trees, shard_rows=4))
    prints = [plain_fingerprint(text) for text in TEXTS]
    groups = components(prints, 4)
    for i, value in enumerate(prints):
        assert found[i]["fp"] & (1 << 64) - 1 == value
        assert found[i]["component_id"] == min(
            j for j, other in enumerate(prints) if groups[other] == groups[value])
    assert found[16]["component_id"] == found[19]["component_id"] == 16
    assert simhash.near_duplicates(empty).count() == 0


def test_large_shards_are_compared_in_blocks(spark, documents):
    shard = spark.range(300).selectExpr("id as fp", "id div 290 as leaf")
    held = {}
    for row in simhash.in_blocks(shard, 50).collect():
        held.setdefault((row["leaf"], row["low"], row["high"]), set()).add(row["fp"])
    assert max(map(len, held.values())) < 150
    met = {(a, b) for part in held.values() for a in part for b in part}
    assert met == {(a, b) for a in range(300) for b in range(300) if a // 290 == b // 290}
    whole = simhash.near_duplicates(documents, shard_rows=1000)
    parted = simhash.near_duplicates(documents, shard_rows=1000, block_rows=5)
    assert sorted(parted.collect()) == sorted(whole.collect())


def test_linked_groups_on_dense_and_chained_points():
    import numpy as np
    points = {rng.getrandbits(64) for _ in range(700)}
    centre = rng.getrandbits(64)
    points |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
               for _ in range(900)}
    for _ in range(60):  # a chain that drifts away
        centre ^= sum(1 << b for b in rng.sample(range(64), 4))
        points.add(centre)
    points = sorted(points)
    labels = simhash.linked_groups(np.array(points, dtype=np.uint64), 4)
    want = components(points, 4)
    pairs = {(int(label), want[p]) for label, p in zip(labels, points)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def plain_targets(sizes):
    total, open_, taken = sum(sizes.values()), dict(sizes), {}
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    while open_:
        share = (total - sum(taken.values())) / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > 3 * sizes[s]]
        if not full:
            return taken | {s: share * weight[s] for s in open_}
        for s in full:
            taken[s] = 3.0 * open_.pop(s)
    return taken


def test_source_targets(spark):
    for _ in range(5):
        sizes = {s: rng.choice([0, 5, 100, 3000, 90000]) for s in ["a", "B", "é", "z", None, "y"]}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
        want = plain_targets(sizes)
        assert all(found[s] == pytest.approx(want[s]) for s in sizes), sizes


def test_systematic_copies(documents, empty):
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = mixing.systematic_copies(sized).collect()
    assert len(rows) == sized.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(len(words_of(TEXTS[r["doc_id"]])) for r in own)
        ratio = own[0]["target"] / own[0]["source_size"]
        assert all(int(ratio) <= r["copies"] <= int(ratio) + 1 and r["copies"] <= 3 for r in own)
        assert abs(sum(r["copies"] for r in own) - ratio * len(own)) < 1
        taken = sum(r["copies"] * r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own)
    again = mixing.systematic_copies(sized.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mixed(sized).count() == sum(r["copies"] for r in rows)
    assert mixing.mixed(empty.withColumn("size", F.lit(1))).count() == 0
