"""Nothing is capped, cut or left behind, on small rows made up for the test."""

import datetime
import json

from pyspark.sql import functions as F

from jobmarket.functions.html import compile_fields, extract_fields
from jobmarket.operators.cleaning import clean_labels, skill_pairs_by_role
from jobmarket.operators.dashboard import top_n
from jobmarket.operators.load import order_posting_columns
from jobmarket.operators.pages import (
    extract_job_fields,
    page_failures,
    postings_by_day,
    scan_html_pages,
    valid_pages,
)
from jobmarket.operators.tagging import tag_terms
from jobmarket.plans import ingest, labeling, pages
from jobmarket.schemas import LABEL_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA

LANGUAGES = "required_qualifications.technical_skills.programming_languages.general_purpose"
VOCABULARY = "path string, term string, alias string"


def label(job_id, languages, role="Engineer"):
    return {"job_id": job_id, "job_summary": {"role_title": role}, "required_qualifications": {
        "technical_skills": {
            "programming_languages": {"general_purpose": languages}}}}


def label_table(spark, rows):
    texts = spark.createDataFrame([(json.dumps(row),) for row in rows], "text string")
    return texts.select(F.from_json("text", LABEL_SCHEMA).alias("r")).select("r.*")


def test_labels_are_cleaned_with_a_large_vocabulary(spark):
    terms = [(LANGUAGES, f"Term{i}", f"T-{i}") for i in range(25_000)]
    rows = [label("1", [" t-7 ", None, "Own", "TERM7", ""]), label("1", [" t-7 ", None, "Own"]),
            label("2", None)]
    cleaned = clean_labels(label_table(spark, rows),
                           spark.createDataFrame(terms, VOCABULARY))
    found = sorted((r.job_id, r.languages) for r in cleaned.select(
        "job_id", F.col(LANGUAGES).alias("languages")).collect())
    assert found == [("1", ["term7", "Own"]), ("1", ["term7", "Own"]), ("2", [])]


def test_long_forms_are_tagged(spark):
    form = "Certified " + "very " * 60 + "Long-Term"
    docs = spark.createDataFrame([("1", f"x {form.upper()}, y"), ("2", form + "s"), ("3", "go Go")],
                                 "job_id string, job_description string")
    vocabulary = spark.createDataFrame([("p", form, None), ("p", "Go", None)], VOCABULARY)
    assert sorted(map(tuple, tag_terms(docs, vocabulary).collect())) == [
        ("1", "p", form), ("3", "p", "Go")]


def test_ranking_is_complete_for_any_n(spark):
    counts = spark.range(6000).select(F.col("id").cast("string").alias("item"),
                                      (F.col("id") % 7).alias("frequency"))
    rows = top_n(counts, 5000).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 5001))
    assert [(-r["frequency"], r["item"]) for r in rows] == sorted(
        (-(i % 7), str(i)) for i in range(6000))[:5000]


def test_skill_pairs_form_within_a_posting(spark):
    rows = [label("1", ["Go", "python"]), label("1", ["SQL", "GO"]), label("2", ["sql", "python"]),
            label("3", ["Go", "Python"], "Analyst"), label(None, ["Go", "SQL"]), label("4", ["Go"])]
    vocabulary = [(LANGUAGES, term, None) for term in ("Go", "Python", "SQL")]
    found = skill_pairs_by_role(label_table(spark, rows),
                                spark.createDataFrame(vocabulary, VOCABULARY))
    assert sorted(map(tuple, found.collect())) == [
        ("Analyst", 1, "go", "python", 1), ("Engineer", 1, "python", "sql", 2),
        ("Engineer", 2, "go", "python", 1), ("Engineer", 3, "go", "sql", 1)]


def test_text_nodes_of_a_page():
    fields = compile_fields({"a": ("#a", "text"), "b": ("#b", "lines"), "c": ("#c", "text")})
    html = ("<html><p id=a>Senior <!----> Data Engineer</p><p id=b>one<!-- x -->two</p>"
            "<div id=c><noscript>seen</noscript><script>no</script>" + "<span>" * 3000 + "deep</div>")
    assert extract_fields(html, fields) == {
        "a": "SeniorData Engineer", "b": "one\ntwo", "c": "seendeep"}


def page(path, text, when=1):
    return path, datetime.datetime(2025, 5, when), len(text), bytearray(text, "utf-8")


PAGE_FILES = "path string, modification_time timestamp, length bigint, content binary"
POSTING = ("<html><div class='job-details-jobs-unified-top-card__job-title'><h1>"
           "<a href='/jobs/view/12345678/'>x</a></h1></div></html>")


def test_every_page_is_in_a_snapshot_or_reported(spark):
    files = spark.createDataFrame([
        page("/l/2025-05-01/a.html", POSTING), page("/l/other/b.html", POSTING),
        page("/l/2025-05-01/c.html", "<html></html>"), page("/l/2025-05-01/d.html", ""),
        page("/l/2025-05-01/e.html", "sign in"), page("/l/2025-05-01/f.log", "")], PAGE_FILES)
    reasons = {r.source_file: r.reason for r in page_failures(files).collect()}
    assert reasons == {"b.html": "undated", "c.html": "no_job_id", "d.html": "empty",
                       "e.html": "not_html"}
    stored = postings_by_day(extract_job_fields(valid_pages(files))).where("snapshot_day is not null").count()
    assert stored + len(reasons) == scan_html_pages(files).count()


def test_archive_moves_a_page_saved_again(spark, tmp_path):
    archive = f"{tmp_path}/archive"
    for day in (1, 2):
        files = spark.createDataFrame([page("/l/a.html", f"<html>{day}", day)], PAGE_FILES)
        assert pages.run_archive_pages(spark, files, archive) == 1
    assert pages.read_archive(spark, archive).first()["html"] == "<html>2"


def staged(job_id, day, source="a.html"):
    return {**dict.fromkeys(STAGING_COLUMNS), "job_id": job_id, "source_file": source,
            "ingestionDate": datetime.date(2025, 5, day)}


def test_repair_empties_a_day_of_legacy_ids(spark, tmp_path):
    table = f"{tmp_path}/staging"
    spark.createDataFrame([staged("None", 1), staged("1", 2)], STAGING_SCHEMA).write.partitionBy(
        "ingestionDate").parquet(table)
    assert ingest.run_repair_legacy_nulls(spark, table).count() == 1
    assert [r.job_id for r in spark.read.parquet(table).collect()] == ["1"]


def test_overwriting_load_replaces_the_table(spark, tmp_path):
    table = f"{tmp_path}/staging"
    spark.createDataFrame([staged("1", 2), staged("9", 1)], STAGING_SCHEMA).write.partitionBy(
        "ingestionDate").parquet(table)
    snapshots = spark.createDataFrame(
        [("1", "/raw/jobboard_scrap_2025-05-02.parquet"), ("2", "/raw/jobboard_scrap_2025-05-02.parquet")],
        "job_id string, snapshot_path string").withColumn("source_file", F.lit("x"))
    report = ingest.run_incremental_load(spark, snapshots, table)
    assert (report.rows_loaded, report.table_total) == (1, 3)
    report = ingest.run_incremental_load(spark, snapshots, table, mode="overwrite")
    assert (report.rows_loaded, report.table_total) == (2, 2)
    assert sorted(str(r.job_id) for r in spark.read.parquet(table).collect()) == ["1", "2"]


def test_further_columns_stay(spark):
    df = spark.createDataFrame([(1, "t", "j", 2)], "`a.b` int, job_title string, job_id string, z int")
    ordered = order_posting_columns(df)
    assert ordered.columns == ["job_id", "job_title", "a.b", "z"]
    assert order_posting_columns(ordered).columns == ordered.columns


def test_every_description_is_answered(spark, tmp_path):
    day = datetime.date(2025, 5, 1)
    staged = [("1", "labelled", day), ("1", "labelled", day + datetime.timedelta(1)),
              ("1", "edited", day), ("2", "pending", day), ("3", " ", day), ("3", None, day)]
    rows = spark.createDataFrame(staged, "job_id string, job_description string, ingestionDate date")
    rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in STAGING_SCHEMA)).write.parquet(f"{tmp_path}/staging_postings.parquet")
    label_table(spark, [label("1", ["Python"])]).write.parquet(f"{tmp_path}/job_labels.parquet")
    answers = labeling.label_descriptions(spark, str(tmp_path)).collect()
    assert sorted((r.job_id, r.status) for r in answers) == [
        ("1", "ok"), ("1", "ok"), ("2", "ok"), ("3", "skipped")]
