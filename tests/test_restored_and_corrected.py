"""Reports and repairs over made-up rows with results written out by hand."""

import datetime
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from jobmarket.operators import cleaning, crawl, load
from jobmarket.operators import pages as page_operators
from jobmarket.plans import labeling, pages
from jobmarket.schemas import LABEL_SCHEMA, LABEL_STRUCTS, POSTING_COLUMNS, STAGING_SCHEMA
from jobmarket.sources.files import write_staging
from tests.test_new_jobs import PATH, day, label, staged


def test_search_yield(spark):
    at = datetime.datetime(2025, 3, 1)
    late = at + datetime.timedelta(hours=1)
    rows = [("r1", " Data  Engineer", "Porto", "1", late), ("r2", "data engineer ", "PORTO", "1", late),
            ("r2", "analyst", "Porto", "1", late), ("r2", "analyst", "Porto", "2", at),
            ("r3", "data engineer", "porto", "2", late), ("r3", "data engineer", "porto", "3", at),
            ("r1", "none", "x", None, at), ("r1", "none", "x", "", at)]
    cards = spark.createDataFrame(
        rows + rows, "run_id string, keywords string, location string, job_id string, seen_at timestamp")
    assert sorted(map(tuple, crawl.search_yield(cards).collect())) == [
        ("analyst", "porto", 1, 2, 2), ("data engineer", "porto", 3, 3, 1), ("none", "x", 1, 0, 0)]


def test_regional_skill_demand(spark):
    vocabulary = spark.createDataFrame(
        [(PATH, "Python", None), (PATH, "Python", "py"), (PATH, "Java", None)],
        "path string, term string, alias string")
    labels = spark.createDataFrame([
        label("1", general_purpose=["PY", "python"], locations=["porto", "Portugal "]),
        label("1", general_purpose=["Java"], locations=[" PORTO"]),
        label("2", general_purpose=["Java", "Cobol"]), label("3", locations=["Porto"]),
        label("4", general_purpose=["java"], locations=["Lisboa"]),
        label(None, general_purpose=["java"], locations=["Porto"])], LABEL_SCHEMA)
    got = sorted(map(tuple, cleaning.regional_skill_demand(labels, vocabulary).collect()))
    assert [row[:4] for row in got] == [
        ("Lisboa", "java", 1, 1), ("Porto", "java", 1, 2), ("Porto", "python", 1, 2),
        ("Portugal", "java", 1, 1), ("Portugal", "python", 1, 1)]
    assert [row[4:] for row in got] == [
        pytest.approx(x) for x in [(1, .75, 4 / 3), (.5, .75, 2 / 3), (.5, .25, 2), (1, .75, 4 / 3), (1, .25, 4)]]


def test_parse_drift(spark):
    def rows(on, *titles):
        return [{"job_id": "1", "ingestionDate": day(on), "job_title": title} for title in titles]

    staging = staged(spark, *rows("03-01", "None", "a"), *rows("03-02", "b", "c"), *rows("03-09", None, " \xa0", "d"),
                     *rows("03-10", "nan"))
    found = load.parse_drift(staging, days=2)
    assert found.count() == 4 * 13 and found.where("alert").count() == 2
    titles = found.where("field = 'job_title'").orderBy("ingestionDate").drop("field", "ingestionDate")
    assert [tuple(row) for row in titles.collect()] == [
        (2, 1, .5, None, False), (2, 0, 0, .5, False), (3, 2, 2 / 3, .25, True), (1, 1, 1, .4, True)]


def test_clean_postings(spark):
    def row(source, title="Data-Engineer (M/F)", **more):
        return {"job_id": "1", "ingestionDate": day("03-01"), "source_file": source, "job_title": title, **more}

    kept = row("a", company_name=" ACME \t  Ltda ", location=" são  PAULO ", workplace_type="Remoto",
               employment_type="nan", experience_level=" ", job_description=" As is ", applicant_count="None")
    staging = staged(spark, row("b"), kept, kept, row("a", "Zoo keeper"), {**kept, "ingestionDate": day("03-02")},
                     {**kept, "job_id": "None"}, {**kept, "job_id": ""})
    cleaned = cleaning.clean_postings(staging)
    assert cleaned.schema.fieldNames() == STAGING_SCHEMA.fieldNames()
    first, second = (row.asDict() for row in cleaned.orderBy("ingestionDate").collect())
    assert {name: value for name, value in first.items() if value is not None} == {
        "job_id": "1", "ingestionDate": day("03-01"), "source_file": "a", "job_title": "data engineer m f",
        "company_name": "acme ltda", "location": "São Paulo", "workplace_type": "remoto",
        "job_description": " As is "}
    assert second == {**first, "ingestionDate": day("03-02")}


def test_restore_labels(spark):
    def backup(job_id, title="Engineer", **more):
        return json.dumps({"job_id": job_id, "job_summary": {"role_title": title}, **more})

    files = {
        "b.json": backup("1", "second"), "a.json": "﻿ " + backup("1", "first"), "c.json": backup(12345678901234567890),
        "known.json": backup("9"), "float.json": backup(1.0), "blank.json": backup(" "), "nan.json": backup("nan"),
        "flat.json": '{"job_id": "5", "title": "x"}', "null.json": '{"job_id": "6", "benefits": null}',
        "type.json": backup("7", 3), "list.json": "[1]", "cut.json": backup("8")[:-1], "true.json": backup(True),
        "part.json": backup("10", benefits="none")}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(list(files.items()), "source_file string, json string").write.parquet(f"{root}/json_files.parquet")
    spark.createDataFrame([label("9"), label(None)], LABEL_SCHEMA).write.parquet(f"{root}/job_labels.parquet")
    shown = {row.job_id: row for row in labeling.restore_labels_job(spark, root).collect()}
    assert {i: row.source_file for i, row in shown.items()} == {"1": "a.json", "12345678901234567890": "c.json"}
    text = json.loads(shown["1"].label)
    assert list(text) == list(LABEL_STRUCTS) and text["job_summary"]["role_title"] == "first"
    assert text["benefits"]["learning_platforms"] == []
    run_dir = f"{root}/run"
    assert labeling.run_restore_labels(spark, root, run_dir=run_dir) == {"restored": 2, "rejected": 10}
    assert dict(map(tuple, spark.read.parquet(f"{run_dir}/rejects").collect())) == {
        **dict.fromkeys(["float.json", "blank.json", "nan.json", "true.json"], "no_job_id"),
        **dict.fromkeys(["flat.json", "null.json"], "no_label"),
        **dict.fromkeys(["type.json", "part.json"], "wrong_type"),
        **dict.fromkeys(["list.json", "cut.json"], "not_one_object")}
    assert labeling.run_restore_labels(spark, root)["restored"] == 0
    assert spark.read.parquet(f"{root}/job_labels.parquet").count() == 4


def test_corrected_postings(spark):
    def row(source, on="03-01", **more):
        return {"job_id": "1", "source_file": source, "ingestionDate": day(on), "job_title": "Old",
                "location": "None", "company_name": "Acme", **more}

    staging = staged(spark, row("a"), row("a"), row("b"), row("a", "03-02"), row("a", job_id="2"), row(None))
    read = spark.createDataFrame(
        [tuple({"job_id": "1", "source_file": "a", "job_title": title, "company_name": ""}.get(name)
               for name in POSTING_COLUMNS) + (f"/{folder}/2025-03-01/a",) for folder, title in [("y", "Late"), ("x", "New")]],
        ", ".join(f"{name} string" for name in [*POSTING_COLUMNS, "path"]))
    got = page_operators.corrected_postings(staging, read)
    assert got.count() == 6 and got.where("changed").count() == 2
    assert {tuple(r) for r in got.where("changed").select("job_title", "location", "company_name").collect()} == {
        ("New", "None", "Acme")}
    again = page_operators.corrected_postings(got.drop("changed"), read)
    assert again.where("changed").count() == 0


def test_reparsing_replaces_only_days_that_change(spark, sf_tiny):
    files = spark.read.parquet(f"{sf_tiny}/page_files.parquet")
    read = pages.extract_job_fields(spark, sf_tiny).where("job_id <> ''").select(
        *POSTING_COLUMNS, page_operators.snapshot_day(F.col("path")).alias("ingestionDate")).where(
        "ingestionDate is not null").dropDuplicates(["job_id", "source_file", "ingestionDate"])
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/staging_postings"
    write_staging(read.withColumn("company_name", F.lit("wrong")), path)
    rows = spark.read.parquet(path).count()
    assert 0 < pages.run_reparse_postings(spark, files, path) <= rows
    assert spark.read.parquet(path).count() == rows
    assert pages.run_reparse_postings(spark, files, path) == 0
