"""Edge cases of single operators, on small rows built here (odd rows included)."""

import datetime
import json

from pyspark.sql import functions as F

from jobmarket.functions.html import LINES, TEXT, compile_fields, extract_fields
from jobmarket.operators import crawl as CR
from jobmarket.operators import dashboard as D
from jobmarket.operators import json_records as J
from jobmarket.operators import labeling as LB
from jobmarket.operators import load as L
from jobmarket.operators import pages as P
from jobmarket.operators import tagging as TG
from jobmarket.operators.cleaning import clean_text, location_spelling


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_extract_job_id_patterns(spark):
    cases = {
        "/jobs/view/4212345678/?ref=x": "4212345678",
        "/x/12345678/y/1234567890": "1234567890",
        "/jobs/view/data-engineer-at-acme-4212345678?x=1": "4212345678",
        "/a/1234567890?next=/view/87654321": "87654321",
        "/jobs/search/?currentJobId=4212345678": None,
        "/jobs/view/1234567": None,
        "": None,
        None: None,
    }
    df = one_col(spark, list(cases)).select("s", P.extract_job_id(F.col("s")).alias("id"))
    got = {r.s: r.id for r in df.collect()}
    assert got == cases


def test_date_from_filename(spark):
    cases = {
        "/lake/raw/jobboard_scrap_2025-04-30.parquet": datetime.date(2025, 4, 30),
        "/lake/raw/jobboard_scrap_2025-02-30.parquet": None,
        "/lake/raw/jobboard_scrap_2025-04.parquet": None,
        "/lake/raw/jobboard_jobs_data_2025-04-30.parquet": None,
        "/lake/x_jobboard_scrap_2025-05-01.parquet": datetime.date(2025, 5, 1),
    }
    df = one_col(spark, list(cases)).select("s", L.date_from_filename(F.col("s")).alias("d"))
    assert {r.s: r.d for r in df.collect()} == cases


def test_page_file_names(spark):
    df = spark.createDataFrame(
        [(" Sr. Data/ML  Engineer ", "Lisbon, Portugal", 3, "42"),
         ("a" * 60, "b c", 123, "7")],
        "keywords string, location string, page_num int, job_id string")
    rows = CR.page_file_names(df).orderBy("page_num").collect()
    assert rows[0].current_name == "jobboard_Sr_DataML_Engineer_Lisbon,_Portugal_p03_id42.html"
    assert rows[0].legacy_name == "jobboard_ Sr. DataML  Engineer _Lisbon, Portugal_page_03_job_42.html"
    assert rows[1].current_name == f"jobboard_{'a' * 50}_b_c_p123_id7.html"


def test_kpi_rounding_mode_and_remote(spark):
    rows = [(1, "b", "Remote"), (2, "a", "REMOTE (EU)"), (3, "b", "Hybrid"), (3, "a", None),
            (None, None, None)]
    df = spark.createDataFrame(rows, "x long, role string, workplace_type string")
    enriched = df.select(
        F.struct(F.col("x").alias("experience_years_min")).alias("required_qualifications"),
        F.struct(F.col("role").alias("role_title")).alias("job_summary"),
        F.lit("c").alias("company_name"), F.lit("loc").alias("location"), "workplace_type")
    k = D.kpis(enriched).first()
    assert k.avg_min_experience == 2.2  # (1+2+3+3)/4 = 2.25, ties to even
    assert k.common_role == "a"
    assert k.remote_percentage == 40.0
    assert k.total_jobs == 5


def test_array_frequencies_counts_occurrences(spark):
    df = spark.createDataFrame(
        [(["SQL", "SQL", None],), (["sql"],), ([],), (None,)], "tags array<string>")
    got = {r.item: r.frequency for r in D.item_frequencies(df, "tags").collect()}
    assert got == {"SQL": 2, "sql": 1}


def test_first_seen_keeps_first_page_and_limit(spark):
    rows = [("r", 1, 2, "A", False), ("r", 2, 0, "A", True), ("r", 6, 0, "B", True),
            ("r", 1, 3, "", True), ("r", 1, 4, None, True), ("r", 1, 2, "A", False)]
    df = spark.createDataFrame(rows, "run_id string, page_num int, position int, job_id string, "
                                     "saved boolean").select(
        "run_id", F.lit("k").alias("keywords"), F.lit("l").alias("location"), "page_num",
        "position", "job_id", "saved", F.lit(None).cast("timestamp").alias("seen_at"))
    got = [(r.job_id, r.page_num, r.position, r.saved)
           for r in CR.first_seen_jobs(df).collect()]
    assert got == [("A", 1, 2, False)]


def test_tag_skills_whole_tokens(spark):
    vocab = spark.createDataFrame(
        [("p.langs", "C++", None), ("p.langs", "Java", None), ("p.langs", "JavaScript", None),
         ("p.langs", "Go (Golang)", "Go"), ("p.langs", "R", None), ("p.langs", "Python", "python3"),
         ("job_summary.role_seniority", "Senior", None)],
        "path string, term string, alias string")
    docs = spark.createDataFrame(
        [("1", "C++ and JavaScript"), ("2", "Going to use r and PYTHON3; R."),
         ("3", "We use Go, not Senior"), ("4", "C++and")],
        "job_id string, job_description string")
    got = sorted((r.job_id, r.term) for r in TG.tag_terms(docs, vocab).collect())
    assert got == [("1", "C++"), ("1", "JavaScript"), ("2", "Python"), ("2", "R"),
                   ("3", "Go (Golang)")]


def test_experience_years_forms(spark):
    texts = {
        "Need 1-6 years of data": (1, 6, "1-6 years"),
        "3+ years with Spark": (3, None, "3+ years"),
        "entre 1 e 6 anos de experiência": (1, 6, "entre 1 e 6 anos"),
        "pelo menos 2 anos": (2, None, "pelo menos 2"),
        "At Least 4  Years, or 2-3 years": (4, None, "At Least 4  Years"),
        "Al menos 5 años": (5, None, "Al menos 5 años"),
        "no numbers": (None, None, None),
    }
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)],
                               "job_id string, job_description string")
    got = {r.job_id: (r.years_min, r.years_max, r.matched_text)
           for r in TG.extract_experience_years(df).collect()}
    assert got == {str(i): v for i, v in enumerate(texts.values())}


def test_json_object_test(spark):
    # Made-up file texts, many deliberately broken.
    cases = {
        '{"b":1}': 1, '  {"a":2, "c": [1]}\n': 2, '﻿{"a":1}': 1,
        '[1]': None, '{oops': None, '': None, 'null': None, '42': None, '"t"': None,
        '{"a":1} trailing': None, '{"a":1}]': None, '{"a":1}}': None, '{"a":1},{"b":2}': None,
        '{"a":1,"a":2}': None, "{'a':1}": None, '{"a":{"b":1,"b":2},"c":1}': 2, '{}': 0,
    }
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(cases)],
                               "source_file string, json string")
    got = {r.source_file: r.n_keys for r in J.scan_json_records(df).collect()}
    assert got == {str(i): v for i, v in enumerate(cases.values())}


def test_response_outcomes(spark):
    # Model answers made up for the test.
    ok = json.dumps({"job_summary": {"role_title": "X", "visa_sponsorship": None},
                     "unknown": 1, "benefits": {"paid_time_off_days": 25}})
    rows = [
        ("skipped", None, "skipped"), ("model_error", None, "model_error"),
        ("ok", ok, "ok"), ("ok", " \n" + ok + "\n", "ok"), ("ok", "", "invalid_json"),
        ("ok", None, "invalid_json"), ("ok", "null", "invalid_json"),
        ("ok", "[]", "invalid_json"), ("ok", "```json\n{}\n```", "invalid_json"),
        ("ok", '{"job_summary": {"role_title": "X"}', "invalid_json"),
        ("ok", '{"required_qualifications": {"experience_years_min": "3+"}}', "schema_error"),
        ("ok", '{"required_qualifications": {"experience_years_min": 3.5}}', "schema_error"),
        ("ok", '{"required_qualifications": {"experience_years_max": "2"}}', "schema_error"),
        ("ok", '{"job_summary": {"role_title": 5}}', "schema_error"),
        ("ok", '{"job_summary": {"visa_sponsorship": "yes"}}', "schema_error"),
        ("ok", '{"company_information": {"company_values_keywords": [1]}}', "schema_error"),
        ("ok", '{"company_information": {"company_values_keywords": ["a", null]}}', "ok"),
        ("ok", '{"required_qualifications": {"technical_skills": []}}', "schema_error"),
        ("ok", '{}', "ok"),
    ]
    df = spark.createDataFrame(
        [(str(i), s, r, datetime.datetime(2025, 1, 1)) for i, (s, r, _) in enumerate(rows)],
        "job_id string, status string, raw string, responded_at timestamp")
    got = {r.job_id: r.outcome for r in LB.parse_label_json(df).collect()}
    assert got == {str(i): want for i, (_, _, want) in enumerate(rows)}


def test_conform_fills_every_struct_and_list(spark):
    # A made-up stored answer: an empty object and one with a NULL struct.
    df = spark.createDataFrame(
        [("1", "{}", "ok", datetime.datetime(2025, 1, 1)),
         ("2", '{"benefits": null}', "ok", datetime.datetime(2025, 1, 1))],
        "job_id string, raw string, status string, responded_at timestamp")
    labels = LB.accepted_labels(df)
    texts = [r.label for r in LB.with_text(labels).collect()]
    for t in texts:
        rec = json.loads(t)
        assert rec["benefits"]["learning_platforms"] == []
        assert rec["required_qualifications"]["technical_skills"]["programming_languages"][
            "general_purpose"] == []
        assert rec["job_summary"]["role_title"] is None
    again = LB.with_text(LB.conform_labels(labels)).collect()
    assert sorted(r.label for r in again) == sorted(texts)


def test_clean_text_and_locations(spark):
    df = one_col(spark, [" Sr. Data/ML  Engineer ", "Data Engineer – Spark & Kafka",
                         "C++/C# .NET Développeur"])
    got = [r.c for r in df.select(clean_text(F.col("s")).alias("c")).collect()]
    assert got == ["sr. data ml engineer", "data engineer spark kafka", "c++ c# .net développeur"]
    twice = df.select(clean_text(clean_text(F.col("s"))).alias("c")).collect()
    assert [r.c for r in twice] == got
    loc = one_col(spark, ["LISBOA", "  são   paulo "]).select(
        location_spelling(F.col("s")).alias("l")).collect()
    assert [r.l for r in loc] == ["Lisboa", "São Paulo"]


def test_html_fields_round_trip_on_broken_markup():
    # A made-up page with unclosed list items, entities, a comment and a script holding </p>.
    page = """<HTML><body><script>var s = "</p><div class='mt4'>x</div>";</script>
    <!-- <div id="job-details"><div class="mt4">old</div></div> -->
    <div class="top"><h1><a href="/jobs/view/4212345678/?a=1&amp;b=2"> Data <b>Engineer</b></a></h1>
    <span class="c"></span></div>
    <div id="job-details"><div class="mt4"><p>Line one &amp; more</p><ul><li>a<li>b</ul></div></div>
    </body></HTML>"""
    fields = compile_fields({
        "job_title": (".top h1 a", TEXT), "job_link": (".top h1 a", "href"),
        "job_description": ("#job-details > div.mt4", LINES), "company_name": ("span.c", TEXT),
        "location": ("span.missing", TEXT), "second": ("ul li:nth-child(2)", TEXT),
    })
    got = extract_fields(page, fields)
    assert got == {"job_title": "DataEngineer", "job_link": "/jobs/view/4212345678/?a=1&b=2",
                   "job_description": "Line one & more\na\nb", "company_name": "",
                   "location": None, "second": "b"}


def test_scan_html_statuses(spark):
    # Made-up files, some deliberately empty, not UTF-8 or not HTML.
    rows = [("/d/2025-03-03/a.html", b""), ("/d/2025-03-03/b.html", b"\xff\xfe<html>"),
            ("/d/2025-03-03/c.htm", b"sign in"), ("/d/2025-03-03/d.html", b"<HTML><p>x</p>"),
            ("/d/2025-03-03/e.HTML", b"<html>"), ("/d/2025-03-03/_f.html", b"<html>")]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r.source_file: r.status for r in P.scan_html_pages(df).collect()}
    assert got == {"a.html": "empty", "b.html": "not_utf8", "c.htm": "not_html",
                   "d.html": "ok", "_f.html": "ok"}


def test_drop_loaded_rows_keeps_nulls_and_repeats(spark):
    staging = spark.createDataFrame([("1", datetime.date(2025, 5, 1))],
                                    "job_id string, ingestionDate date")
    batch = spark.createDataFrame(
        [("1", datetime.date(2025, 5, 1)), ("1", datetime.date(2025, 5, 2)),
         ("2", datetime.date(2025, 5, 1)), ("2", datetime.date(2025, 5, 1)),
         (None, datetime.date(2025, 5, 1)), ("3", None)],
        "job_id string, ingestionDate date")
    got = sorted((r.job_id or "", str(r.ingestionDate)) for r in
                 L.drop_loaded_rows(batch, staging).collect())
    assert got == [("", "2025-05-01"), ("1", "2025-05-02"), ("2", "2025-05-01"),
                   ("2", "2025-05-01"), ("3", "None")]


def test_answer_strings_are_written_as_python_json(spark):
    from jobmarket.operators.training import json_value
    from pyspark.sql import types as T
    values = ["a\x1fb", "x\\u001Fy", "tab\there", 'q"uote', "é\x0b", "\\\x1e", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r.o for r in df.select("i", json_value(T.StringType(), F.col("s")).alias("o"))
           .orderBy("i").collect()]
    assert got == [json.dumps(v, ensure_ascii=False) for v in values]


class RaisingOnB:
    """A made-up model that raises on the prompt 'b' and echoes any other prompt."""

    def __call__(self, prompt):
        if prompt == "b":
            raise RuntimeError("no answer")
        return prompt


def test_model_failures_are_isolated_per_row(spark):
    from jobmarket.operators.model import label_descriptions
    prompts = spark.createDataFrame(
        [("1", "a", True), ("2", "b", True), ("3", None, False), ("4", "c", True)],
        "job_id string, prompt string, sendable boolean")
    got = {r.job_id: (r.status, r.raw) for r in
           label_descriptions(prompts, RaisingOnB, concurrency=2).collect()}
    assert got == {"1": ("ok", "a"), "2": ("model_error", None), "3": ("skipped", None),
                   "4": ("ok", "c")}
