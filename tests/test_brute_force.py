"""Queries not stated in SQL, checked against plain-Python versions of their rules run
over the same tables."""

import json
import re

import pyarrow.parquet as pq
import pytest

from jobmarket.plans import cleaning, ingest, labeling, pages
from jobmarket.schemas import CLOSED_LIST_PATHS, LABEL_SCHEMA
from tests.conftest import duck


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def newest_descriptions(folder):
    best = {}
    for r in table(folder, "staging_postings"):
        jid, desc = r["job_id"], r["job_description"]
        if jid in (None, "", "None", "nan") or desc is None or not re.search(r"\S", desc):
            continue
        key = (-r["ingestionDate"].toordinal(), r["source_file"] is None,
               r["source_file"] or "", desc)
        if jid not in best or key < best[jid][0]:
            best[jid] = (key, desc)
    return {k: v[1] for k, v in best.items()}


def is_word(ch):
    return ch.isalpha() or ch.isdecimal() or ch == "_"


def occurs(text, form):
    hay, needle = (text, form) if len(form) < 3 else (text.lower(), form.lower())
    start = hay.find(needle)
    while start >= 0:
        end = start + len(needle)
        if (start == 0 or not is_word(hay[start - 1])) and (end == len(hay) or not is_word(hay[end])):
            return True
        start = hay.find(needle, start + 1)
    return False


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_tag_skills(spark, sf_small, odd_dir, folder_name):
    folder = sf_small if folder_name == "sf0.01" else odd_dir
    vocab = [r for r in table(folder, "label_vocabulary") if r["path"] not in CLOSED_LIST_PATHS]
    want = set()
    for jid, desc in newest_descriptions(folder).items():
        for r in vocab:
            for form in (r["term"], r["alias"]):
                if form and occurs(desc, form):
                    want.add((jid, r["path"], r["term"]))
    got = {tuple(r) for r in labeling.tag_skills(spark, folder).collect()}
    assert got == want


FORMS = [
    (r"([0-9]+)-([0-9]+)\s+years", True), (r"([0-9]+)\s+to\s+([0-9]+)\s+years", True),
    (r"between\s+([0-9]+)\s+and\s+([0-9]+)\s+years", True),
    (r"entre\s+([0-9]+)\s+e\s+([0-9]+)\s+anos", True), (r"([0-9]+)\+\s+years", False),
    (r"([0-9]+)\+\s+anos", False), (r"at\s+least\s+([0-9]+)\s+years", False),
    (r"minimum\s+([0-9]+)\s+years", False), (r"pelo\s+menos\s+([0-9]+)", False),
    (r"al\s+menos\s+([0-9]+)\s+años", False),
]


def years_of(text):
    found = []
    for pattern, is_range in FORMS:
        m = re.search(pattern, text, re.IGNORECASE)
        if m:
            found.append((m.start(), -len(m.group(0)), m, is_range))
    if not found:
        return (None, None, None)
    _, _, m, is_range = min(found, key=lambda f: (f[0], f[1]))
    return (int(m.group(1)), int(m.group(2)) if is_range else None, m.group(0))


def test_extract_experience_years(spark, sf_small):
    want = {jid: years_of(d) for jid, d in newest_descriptions(sf_small).items()}
    got = {r.job_id: (r.years_min, r.years_max, r.matched_text)
           for r in labeling.extract_experience_years(spark, sf_small).collect()}
    assert got == want


def _type_ok(expected, value):
    if value is None:
        return True
    if isinstance(expected, dict):
        return isinstance(value, dict) and all(
            _type_ok(expected[k], v) for k, v in value.items() if k in expected)
    if expected == "array":
        return isinstance(value, list) and all(x is None or isinstance(x, str) for x in value)
    if expected == "bigint":
        return isinstance(value, int) and not isinstance(value, bool)
    if expected == "boolean":
        return isinstance(value, bool)
    return isinstance(value, str)


def _expected(dtype):
    from pyspark.sql import types as T
    if isinstance(dtype, T.StructType):
        return {f.name: _expected(f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return "array"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "string"


def outcome_of(status, raw):
    if status in ("skipped", "model_error"):
        return status
    text = (raw or "").strip(" \t\n\r")

    try:
        value = json.loads(text)
    except ValueError:
        return "invalid_json"
    if not isinstance(value, dict):
        return "invalid_json"
    shape = {f.name: _expected(f.dataType) for f in LABEL_SCHEMA.fields if f.name != "job_id"}
    return "ok" if _type_ok(shape, value) else "schema_error"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_label_json(spark, sf_small, odd_dir, folder_name):
    folder = sf_small if folder_name == "sf0.01" else odd_dir
    want = sorted((r["job_id"], str(r["responded_at"].replace(tzinfo=None)),
                   outcome_of(r["status"], r["raw"])) for r in table(folder, "model_responses"))
    got = sorted((r.job_id, str(r.responded_at), r.outcome)
                 for r in labeling.parse_label_json(spark, folder).collect())
    assert got == want


def json_verdict(text):
    text = text[1:] if text.startswith("﻿") else text
    text = text.strip(" \t\n\r")

    def top(pairs):
        return pairs

    try:
        value = json.loads(text, object_pairs_hook=top)
    except ValueError:
        return None
    if not isinstance(value, list) or (value and not isinstance(value[0], tuple)) or \
            (not value and text[:1] != "{"):
        return None
    keys = [k for k, _ in value]
    return len(keys) if len(keys) == len(set(keys)) else None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_scan_json_records(spark, sf_small, odd_dir, folder_name):
    folder = sf_small if folder_name == "sf0.01" else odd_dir
    want = {r["source_file"]: json_verdict(r["json"]) for r in table(folder, "json_files")}
    got = {r.source_file: r.n_keys for r in scan_rows(spark, folder)}
    assert got == want


def scan_rows(spark, folder):
    from jobmarket.plans import exports
    return exports.scan_json_records(spark, folder).collect()


def clean(text):
    kept = "".join(c if (c.isalpha() or c.isdecimal() or c.isspace() or c in "+#.") else " "
                   for c in text.lower())
    return re.sub(r"\s+", " ", kept).strip(" ")


def test_clean_text(spark, sf_small):
    got = {r.job_title: r.clean_title for r in cleaning.clean_text(spark, sf_small).collect()}
    assert got == {t: clean(t) for t in got}


def name_part(text, n, dropped, spaces):
    cut = "".join(c for c in text[:n] if c not in dropped)
    if spaces:
        cut = re.sub(r"\s+", "_", cut).strip("_")
    return cut


def test_page_file_name(spark, sf_small):
    for r in pages.page_file_name(spark, sf_small).collect():
        k = name_part(r.keywords, 50, "\\/*?:\"<>|'.", True)
        loc = name_part(r.location, 50, "\\/*?:\"<>|'.", True)
        assert r.current_name == f"jobboard_{k}_{loc}_p{r.page_num:02d}_id{r.job_id}.html"
        k2 = name_part(r.keywords, 30, "\\/*?:\"<>|", False)
        l2 = name_part(r.location, 20, "\\/*?:\"<>|", False)
        assert r.legacy_name == f"jobboard_{k2}_{l2}_page_{r.page_num:02d}_job_{r.job_id}.html"


def test_approx_daily_distincts_within_five_percent(spark, sf_small):
    exact = dict(((d, (a, b)) for d, a, b in duck(sf_small).sql(
        "SELECT ingestionDate, count(DISTINCT job_id), count(DISTINCT company_name) "
        "FROM staging_postings GROUP BY 1").fetchall()))
    for r in ingest.approx_daily_distincts(spark, sf_small).collect():
        ids, companies = exact[r.ingestionDate]
        assert abs(r.approx_ids - ids) <= 0.05 * ids
        assert abs(r.approx_companies - companies) <= 0.05 * companies


def test_export_labels_json_round_trip(spark, sf_small):
    rows = table(sf_small, "job_labels")
    got = [json.loads(r.json) for r in labeling.export_labels_json(spark, sf_small).collect()]
    assert sorted(json.dumps(x, sort_keys=True) for x in got) == \
        sorted(json.dumps(x, sort_keys=True) for x in rows)
    assert all(list(x) == LABEL_SCHEMA.fieldNames() for x in got)


def test_normalize_tech_names(spark, sf_small):
    vocab = [r for r in table(sf_small, "label_vocabulary") if r["path"] not in CLOSED_LIST_PATHS]
    lookup = {}
    for r in vocab:
        for form in (r["term"], r["alias"]):
            if form:
                key = (r["path"], form.lower())
                lookup[key] = min(lookup.get(key, r["term"]), r["term"])
    paths = {r["path"] for r in vocab}
    want = set()
    for rec in table(sf_small, "job_labels"):
        if rec["job_id"] is None:
            continue
        for path in paths:
            node = rec
            for part in path.split("."):
                node = node.get(part) if isinstance(node, dict) else None
            for item in node or []:
                if item is None or not item.strip():
                    continue
                t = item.strip()
                want.add((rec["job_id"], path, lookup.get((path, t.lower()), t).lower()
                          if (path, t.lower()) in lookup else t))
    got = {tuple(r) for r in cleaning.normalize_tech_names(spark, sf_small).collect()}
    assert got == want
