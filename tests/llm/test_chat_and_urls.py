"""Chat repair against a search over all repairs, and URL rules against a plain scan. The turns
and addresses are made up for the test."""

import random
import re
from itertools import product

import pytest

from jobmarket.llm import chat, url_filter

rng = random.Random(3)
NUMBERS = {"system": 0, "user": 1, "assistant": 2}
TURNS = "conv_id long, turn long, role string, text string"


def cheapest(roles):
    """Lowest cost over all legal role sequences that the turns can be read as."""
    best = {chat.START: 0.0}
    for role in roles:
        after = {}
        for state, cost in best.items():
            for extra in range(3):
                for added in product(range(3), repeat=extra):
                    at, legal = state, True
                    for step in added:
                        legal = legal and step in chat.NEXT[at]
                        at = step
                    for to in chat.NEXT[at] if legal else ():
                        total = cost + 3 * extra + 2 * (to != role)
                        after[to] = min(after.get(to, 99e9), total)
            if state != chat.START:
                total = cost + 1 + 2 * (state != role)
                after[state] = min(after.get(state, 99e9), total)
        best = after
    return min(cost + (0 if state in chat.ENDS else 3) for state, cost in best.items())


@pytest.mark.parametrize("bits", [8, 1])
def test_repaired_chats(spark, monkeypatch, bits):
    monkeypatch.setattr(chat, "CHUNK_BITS", bits)
    names = ["system", "user", "assistant", "tool", None, " User ", "user\n", "\tSYSTEM"]
    rows = [(conv, turn, rng.choice(names), rng.choice(["hi", "", None, "é"]) if conv else "t")
            for conv in range(40) for turn in range(rng.randint(1, 9))]
    rows += rows[:3] + [(None, None, "user", "lost"), (77, 0, "system", "alone")]
    parts = {}
    for row in chat.repair_chats(spark.createDataFrame(rows, TURNS)).collect():
        parts.setdefault(row["conv_id"], []).append(row)
    assert set(parts) == {row[0] for row in rows}
    for conv, found in parts.items():
        found.sort(key=lambda row: row["part"])
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0, r[2] or ""))
        text = "".join(row["chat"] for row in found)
        opened = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert re.fullmatch(r"(system )?(user assistant )*(user )?", " ".join(opened) + " ")
        assert text.count("<|im_end|>\n") == len(opened) and opened[-1] != "system"
        assert sum(row["n_turns"] for row in found) == len(own)
        if len({(r[1]) for r in own}) == len(own):  # else the order of equal turns matters
            assert sum(row["cost"] for row in found) == cheapest(
                [NUMBERS.get((r[2] or "").strip().lower(), 3) for r in own])
        if len(own) <= 1 << bits:
            assert len(found) == 1 and found[0]["part"] == 0
    assert chat.repair_chats(spark.createDataFrame([], TURNS)).count() == 0


def test_short_conversations_stay_whole(spark):
    rows = [(conv, turn, "user", "t") for conv in range(150) for turn in range(7)]
    rows += [(None, turn, "user\n", "t") for turn in range(256)]
    rows += [(999, turn, ("user\n", "user")[turn % 2], "t") for turn in range(600)]
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    found = {}
    for row in chat.repair_chats(turns).collect():
        found.setdefault(row["conv_id"], []).append(row)
    assert [conv for conv, parts in found.items() if len(parts) > 1] == [999]
    assert {sum(r["n_turns"] for r in found[conv]) for conv in range(150)} == {7}
    assert sum(r["cost"] for r in found[None]) == 255 and sum(r["cost"] for r in found[999]) == 599


def test_legal_chat_is_left_alone(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a")]
    row = chat.repair_chats(spark.createDataFrame(rows, TURNS)).first()
    assert row["cost"] == 0 and row["chat"] == (
        "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\nu<|im_end|>\n"
        "<|im_start|>assistant\na<|im_end|>\n")


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "host.org/": "block"}
URLS = [None, "", "no scheme", "http://", "http://example.com", "http://example.com/",
        "HTTPS://WWW.Example.COM/en/x?q=/en/", "http://a.example.com/en/1", "http://example.com/en",
        "http://badexample.com/en/", "x://y.net/es/#z", "x://y.net/ES/", "a://net/es/b://c.com/",
        "http://host.org?x", "http://sub.host.org/deep/er", "http://É.com/é",
        "http://" + "a." * 20_000 + "example.com/en/", "http://..com/", "http://com./", "http://./"]


def test_url_rules(spark, tmp_path):
    rules = [*RULES.items(), ("com/", "allow"), (None, "block")]
    url_filter.write_rules(spark.createDataFrame(rules, "rule string, verdict string"),
                           f"{tmp_path}/rules")
    files = url_filter.ship_rules(spark, f"{tmp_path}/rules")
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {row["page_id"]: row for row in url_filter.judge_urls(pages, files).collect()}
    for i, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [rule for rule in RULES
                if ("." + host).endswith("." + rule.split("/", 1)[0])
                and path.startswith("/" + rule.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert tuple(found[i])[1:] == (host, path, rule, RULES.get(rule, "allow")), url
    assert url_filter.judge_urls(pages.limit(0), files).count() == 0


def test_equal_digests_are_told_apart():
    import pyarrow as pa
    import xxhash
    import numpy as np
    digest = int(np.uint64(xxhash.xxh64_intdigest(b"b/", 42)).astype(np.int64))
    array = url_filter.DigestArray(pa.table({
        "digest": [digest, digest, digest], "rule": ["a/", "b/", "c/"],
        "verdict": ["block", "allow", "block"]}))
    assert array.find([b"b/", b"a/"]).tolist()[0] == 1
    assert array.find([b"a/"]).tolist() == [-1]  # its own digest is not stored
