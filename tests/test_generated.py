"""Rules checked on generated odd strings: each case draws a few hundred inputs, evaluates
them in one Spark job and compares with a plain-Python version of the rule."""

import datetime
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmarket.operators.cleaning import clean_text
from jobmarket.operators.crawl import clean_name_part
from jobmarket.operators.json_records import scan_json_records
from jobmarket.operators.labeling import parse_label_json
from jobmarket.operators.pages import extract_job_id
from jobmarket.schemas import LABEL_BODY_SCHEMA

LINK_ALPHABET = "0123456789/?=&-abjosvwiepnrtu٣٤"
CASES = settings(max_examples=3, deadline=None)


def python_job_id(link):
    if not link:
        return None
    digit = r"[^\W\D_]"
    m = re.search(rf"(?:/view/|/jobs/|/postings/|/opportunities/)({digit}{{8,}})", link)
    if m:
        return m.group(1)
    head = link.split("?", 1)[0]
    m = re.search(rf"/({digit}{{10,}})", head) or re.search(rf"({digit}{{8,}})", head)
    return m.group(1) if m else None


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", expr(F.col("s")).alias("o")).orderBy("i").collect()]


@CASES
@given(st.lists(st.text(alphabet=LINK_ALPHABET, max_size=40), min_size=200, max_size=300))
def test_job_id_rule(spark, links):
    links = links + ["/jobs/view/" + "1" * 9, "/x/12345678/y/1234567890", None]
    assert evaluate(spark, links, extract_job_id) == [python_job_id(x) for x in links]


def python_clean(text):
    kept = "".join(c if (c.isalpha() or c.isdecimal() or c.isspace() or c in "+#.") else " "
                   for c in text.lower())
    return re.sub(r"\s+", " ", kept).strip(" ")


TITLE_ALPHABET = "aBcÉé ñ \t+#./-&–_()Ω1٣"


@CASES
@given(st.lists(st.text(alphabet=TITLE_ALPHABET, max_size=30), min_size=200, max_size=300))
def test_clean_text_rule_and_idempotence(spark, titles):
    once = evaluate(spark, titles, clean_text)
    assert once == [python_clean(t) for t in titles]
    assert evaluate(spark, once, clean_text) == once


def python_name_part(text):
    cut = "".join(c for c in text[:50] if c not in "\\/*?:\"<>|'.")
    return re.sub(r"\s+", "_", cut).strip("_")


@CASES
@given(st.lists(st.text(alphabet="ab \t_./\\*?:\"<>|'Zé", max_size=70), min_size=200,
                max_size=300))
def test_page_name_part_rule(spark, words):
    assert evaluate(spark, words, clean_name_part) == [python_name_part(w) for w in words]


def python_single_object(text):
    text = text[1:] if text.startswith("﻿") else text
    text = text.strip(" \t\n\r")
    try:
        value = json.loads(text, object_pairs_hook=list)
    except ValueError:
        return None
    if not isinstance(value, list) or text[:1] != "{":
        return None
    keys = [k for k, _ in value]
    return len(keys) if len(keys) == len(set(keys)) else None


JSON_PIECES = ['{', '}', '[', ']', '"a"', '"b"', ':', ',', '1', '2.5', 'null', 'true', ' ',
               '\n', 'x', "'a'", '"\\u00e9"']


@CASES
@given(st.lists(st.lists(st.sampled_from(JSON_PIECES), max_size=12).map("".join),
                min_size=200, max_size=300))
def test_single_object_rule(spark, texts):
    texts = texts + ['{"a": {"b": 1}}', '{"a": 1} {"b": 2}', '{"a": [1, {"c": null}]}',
                     '{"a": {"b": 1, "b": 2}, "c": 3}', '{"a": 1, "a": 2}', '{}']
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)],
                               "source_file string, json string")
    got = {r.source_file: r.n_keys for r in scan_json_records(df).collect()}
    assert [got[str(i)] for i in range(len(texts))] == [python_single_object(t) for t in texts]


def _field_values():
    leaf = st.one_of(st.none(), st.text(max_size=4), st.integers(-3, 3), st.floats(0, 5),
                     st.booleans(), st.lists(st.one_of(st.none(), st.text(max_size=3)),
                                             max_size=2),
                     st.lists(st.integers(0, 3), min_size=1, max_size=2))
    return leaf


def _label_like(schema):
    from pyspark.sql import types as T

    fields = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            fields[f.name] = st.one_of(st.none(), _label_like(f.dataType), _field_values())
        else:
            fields[f.name] = _field_values()
    return st.fixed_dictionaries({}, optional=fields)


@CASES
@given(st.lists(st.tuples(_label_like(LABEL_BODY_SCHEMA),
                          st.sampled_from(["", " ", "x", "```", "}", "]"])),
                min_size=150, max_size=200))
def test_answer_classification_rule(spark, answers):
    from tests.test_brute_force import outcome_of
    raws = [json.dumps(body) + tail for body, tail in answers]
    raws += ["", "null", "[]", '{"job_summary": {"role_title": "A"}', "```json\n{}\n```"]
    df = spark.createDataFrame(
        [(str(i), "ok", r, datetime.datetime(2025, 1, 1)) for i, r in enumerate(raws)],
        "job_id string, status string, raw string, responded_at timestamp")
    got = {r.job_id: r.outcome for r in parse_label_json(df).collect()}
    assert [got[str(i)] for i in range(len(raws))] == [outcome_of("ok", r) for r in raws]
