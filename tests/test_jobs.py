"""Jobs that write: their outputs read back, and a second run adds nothing."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jobmarket.plans import cleaning, exports, ingest, labeling, pages
from jobmarket.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def warehouse(request, spark, sf_tiny, odd_dir):
    """A scratch copy of the smallest tables, or of the odd ones, each written as a table
    folder that jobs may append to."""
    source = sf_tiny if request.param == "sf0.001" else odd_dir
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("staging_postings", "job_labels", "snapshot_rows", "model_responses",
                 "label_vocabulary", "page_files", "json_files", "card_sightings"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_incremental_load_twice_adds_nothing(spark, warehouse):
    snaps = tables.snapshot_rows(spark, warehouse)
    target = f"{warehouse}/staging_loaded"
    tables.staging_postings(spark, warehouse).write.partitionBy("ingestionDate").parquet(target)
    expected = ingest.incremental_load_job(spark, warehouse).count()
    first = ingest.run_incremental_load(spark, snaps, target)
    assert first.rows_loaded == expected
    second = ingest.run_incremental_load(spark, snaps, target)
    assert second.rows_loaded == 0
    assert second.table_total == first.table_total
    assert spark.read.parquet(target).count() == first.table_total


def test_missing_staging_table_is_an_error_unless_created(spark, warehouse):
    snaps = tables.snapshot_rows(spark, warehouse)
    with pytest.raises(FileNotFoundError):
        ingest.run_incremental_load(spark, snaps, f"{warehouse}/nothing_here")
    report = ingest.run_incremental_load(spark, snaps, f"{warehouse}/new_staging", create=True)
    assert report.table_total == report.rows_loaded


class FlakyBackend:
    """A made-up model: fails on prompts whose code-point sum is a multiple of three (about
    a third, the same ones in every process), else answers a fixed label."""

    def __init__(self):
        self.n = 0

    def __call__(self, prompt):
        self.n += 1
        if sum(map(ord, prompt)) % 3 == 0:
            raise TimeoutError("model did not answer")
        return json.dumps({"job_summary": {"role_title": "Data Engineer"}})


def test_label_job_isolates_failures_and_retries_only_them(spark, warehouse):
    pending_before = labeling.pending_job_ids(spark, warehouse).count()
    counts = labeling.run_incremental_label(spark, warehouse, FlakyBackend, concurrency=2)
    assert counts["labelled"] == counts["ok"]
    assert counts["ok"] + counts["model_errors"] + counts["skipped"] == pending_before
    pending_after = labeling.pending_job_ids(spark, warehouse).count()
    assert pending_after == pending_before - counts["labelled"]
    again = labeling.run_incremental_label(spark, warehouse, FlakyBackend, concurrency=2)
    assert again["ok"] + again["model_errors"] + again["skipped"] == pending_after


def test_offline_label_job_second_run_labels_nothing(spark, warehouse):
    from jobmarket.functions.labels import label_text
    from tests.conftest import rows_of
    planned = rows_of(labeling.offline_label_job(spark, warehouse))
    before = {r.job_id for r in tables.job_labels(spark, warehouse).select("job_id").collect()
              if r.job_id is not None}
    expected = len(planned)
    assert labeling.run_offline_label(spark, warehouse) == expected
    stored = tables.job_labels(spark, warehouse).where(~F.col("job_id").isin(*before)) \
        if before else tables.job_labels(spark, warehouse)
    assert rows_of(stored.where(F.col("job_id").isNotNull()).select(
        "job_id", label_text().alias("label"))) == planned
    assert labeling.run_offline_label(spark, warehouse) == 0
    assert labeling.offline_label_job(spark, warehouse).count() == 0


def test_parse_pages_writes_one_snapshot_per_day(spark, warehouse):
    out = f"{warehouse}/snapshots"
    files = tables.page_files(spark, warehouse)
    report = pages.run_parse_pages(spark, files, out)
    want = pages.parse_pages_job(spark, warehouse)
    for day, n in report["rows_per_day"].items():
        got = spark.read.parquet(f"{out}/jobboard_scrap_{day}.parquet")
        assert got.count() == n == want.where(F.col("snapshot_day") == day).count()
    pages.run_parse_pages(spark, files, out)
    for day, n in report["rows_per_day"].items():
        assert spark.read.parquet(f"{out}/jobboard_scrap_{day}.parquet").count() == n


def test_archive_resave_replaces_rows(spark, warehouse):
    path = f"{warehouse}/archive"
    files = tables.page_files(spark, warehouse)
    want = sorted(tuple(r) for r in pages.archive_pages_job(spark, warehouse).collect())
    half = files.where(F.col("path") < "/landing/job_pages/2025-04")
    pages.run_archive_pages(spark, half, path)
    assert pages.run_archive_pages(spark, files, path) == len(want)
    assert pages.run_archive_pages(spark, half, path) == len(want)
    got = sorted(tuple(r) for r in pages.read_archive(spark, path).collect())
    assert got == want


def test_compact_json_union_of_keys(spark):
    # Made-up exported records.
    records = spark.createDataFrame(
        [("a.json", '{"b":1}'), ("b.json", '{"a":2, "source_file": "x"}'), ("c.json", "[1]"),
         ("d.json", "{oops")], "source_file string, json string")
    out = exports.compact_json_records(spark, records)
    assert out.columns == ["source_file", "a", "b"]
    got = sorted((r.source_file, r.a, r.b) for r in out.collect())
    assert got == [("a.json", None, 1), ("x", 2, None)]


def test_compact_json_keeps_every_key_and_value(spark):
    # Made-up exported records.
    records = spark.createDataFrame([
        ("a.json", '{"Title":"x", "empty":{}, "v":1.0, "n":1, "ok":true, "nothing":null}'),
        ("b.json", '\ufeff {"title":"y", "v":1.10, "n":12345678901, "a b.c":[1, {"k": 2.50}]}'),
        ("c.json", '{"TITLE":"z", "v":"text", "n":null, "ok":false}'),
        ("d.json", "{}")], "source_file string, json string")
    out = exports.compact_json_records(spark, records)
    assert [f.simpleString() for f in out.schema] == [
        "source_file:string", "TITLE:string", "Title_2:string", "a b.c:string", "empty:string",
        "n:bigint", "nothing:string", "ok:boolean", "title_3:string", "v:string"]
    rows = {r[0]: tuple(r)[1:] for r in out.collect()}
    assert rows == {
        "a.json": (None, "x", None, "{}", 1, None, True, None, "1.0"),
        "b.json": (None, None, '[1,{"k":2.5}]', None, 12345678901, None, None, "y", "1.10"),
        "c.json": ("z", None, None, None, None, None, False, None, "text"),
        "d.json": (None,) * 9}


def test_dashboard_refresh_equals_queries(spark, sf_small):
    from jobmarket.plans import dashboard
    from tests.conftest import rows_of
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kpi = exports.run_dashboard_refresh(spark, sf_small, out)
    assert kpi.collect() == dashboard.kpi_summary(spark, sf_small).collect()
    assert rows_of(spark.read.parquet(f"{out}/facet_report")) == rows_of(
        dashboard.facet_report(spark, sf_small))
    assert rows_of(spark.read.parquet(f"{out}/job_list")) == rows_of(
        dashboard.job_list_view(spark, sf_small))


def test_clean_labels_job_writes_table_and_report(spark, warehouse):
    from jobmarket.functions.labels import label_text
    from tests.conftest import rows_of
    counts = cleaning.run_clean_labels(spark, warehouse, f"{warehouse}/clean")
    assert counts["labels"] == tables.job_labels(spark, warehouse).where(
        F.col("job_id").isNotNull()).count()
    assert counts["report"] == cleaning.validate_vocabularies(spark, warehouse).count()
    written = spark.read.parquet(f"{warehouse}/clean/job_labels_clean.parquet")
    assert rows_of(written.select("job_id", label_text().alias("label"))) == rows_of(
        cleaning.clean_labels_job(spark, warehouse))
    assert rows_of(spark.read.parquet(f"{warehouse}/clean/vocabulary_report.parquet")) == \
        rows_of(cleaning.validate_vocabularies(spark, warehouse))


def test_repair_rewrites_only_affected_days(spark, warehouse):
    target = f"{warehouse}/staging_repair"
    staging = tables.staging_postings(spark, warehouse)
    staging.write.partitionBy("ingestionDate").parquet(target)
    left_out = ingest.run_repair_legacy_nulls(spark, target)
    repaired = spark.read.parquet(target)
    legacy = F.lit(False)
    for c in ("job_title", "company_name", "location"):
        legacy = legacy | F.col(c).isin("None", "nan")
    assert repaired.where(legacy).count() == 0
    assert left_out.count() == staging.where(F.col("job_id").isin("None", "nan")).count()


def test_label_run_summary_counts(spark, sf_small):
    row = labeling.label_run_summary(spark, sf_small).first()
    assert row.calls == row.ok + row.model_errors + row.invalid_json + row.schema_errors
    assert row.labelled == labeling.label_responses_job(spark, sf_small).count()
    stored = tables.model_responses(spark, sf_small)
    assert row.ok + row.skipped + row.model_errors + row.invalid_json + row.schema_errors \
        == stored.count()


def test_file_readers_shape_pages_and_snapshots(spark):
    from jobmarket.operators.pages import scan_html_pages
    from jobmarket.sources.files import read_page_files, read_snapshots
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = f"{root}/landing/2025-05-01"
    os.makedirs(day)
    # Made-up captured files: a page, a log line and bytes that are not UTF-8.
    for name, body in (("a.html", b"<html><h1>x</h1></html>"), ("b.log", b"done"),
                       ("c.htm", b"\xff\xfe")):
        with open(f"{day}/{name}", "wb") as fh:
            fh.write(body)
    files = read_page_files(spark, f"{root}/landing")
    got = {r.source_file: r.status for r in scan_html_pages(files).collect()}
    assert got == {"a.html": "ok", "c.htm": "not_utf8"}
    rows = spark.createDataFrame([("1", "T")], "job_id string, job_title string")
    rows.write.parquet(f"{root}/raw/jobboard_scrap_2025-05-02.parquet")
    snaps = read_snapshots(spark, f"{root}/raw/*.parquet").collect()
    assert [(r.job_id, r.job_title, r.company_name) for r in snaps] == [("1", "T", None)]
    assert snaps[0].snapshot_path.endswith("/raw/jobboard_scrap_2025-05-02.parquet")


def test_union_batches_aligns_by_name(spark):
    from jobmarket.operators.load import union_batches
    a = spark.createDataFrame([("1", "T", "x.html")], "job_id string, job_title string, source_file string")
    b = spark.createDataFrame([("Acme", "2"), ("Acme", "2")], "company_name string, job_id string")
    out = union_batches([a, b])
    assert out.columns[:3] == ["job_id", "job_title", "company_name"]
    got = sorted((r.job_id, r.job_title, r.company_name, r.source_file) for r in out.collect())
    assert got == [("1", "T", None, "x.html"), ("2", None, "Acme", None), ("2", None, "Acme", None)]


def test_label_export_writes_utf8_json_lines(spark, warehouse):
    out = f"{warehouse}/export"
    labeling.write_label_export(spark, warehouse, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(f"{out}/{name}", encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    stored = tables.job_labels(spark, warehouse)
    assert len(lines) == stored.count()
    assert all(list(x) == stored.columns for x in lines)
    assert all("benefits" in x and x["benefits"] is None or isinstance(x["benefits"], dict)
               for x in lines)


def test_crawl_capture_job_writes_pages_and_counts(spark, warehouse):
    sightings = tables.card_sightings(spark, warehouse)
    counts = pages.run_crawl_capture(spark, sightings, f"{warehouse}/crawl")
    captured = spark.read.parquet(f"{warehouse}/crawl/captured_pages.parquet")
    assert captured.count() == pages.first_seen_jobs(spark, warehouse).count()
    totals = counts.select("run_id", "distinct_ids").distinct().collect()
    assert sum(r.distinct_ids for r in totals) == captured.count()


def test_training_examples_job_writes_the_filtered_examples(spark, sf_small):
    from tests.conftest import rows_of
    written = exports.run_training_examples(
        spark, sf_small, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/examples")
    want = exports.filter_training_examples(spark, sf_small)
    assert rows_of(written) == rows_of(want)
    assert written.where(F.col("n_tokens") <= 0).count() == 0
    assert written.columns[-2:] == ["n_tokens", "over_window"]


def test_label_responses_stores_labels_and_rejects(spark, warehouse):
    out = f"{warehouse}/from_answers"
    answers = tables.model_responses(spark, warehouse)
    counts = labeling.run_label_responses(spark, answers, out)
    outcomes = labeling.parse_label_json(spark, warehouse)
    labels = tables.job_labels(spark, out)
    assert labels.count() == counts["labelled"] == labels.select("job_id").distinct().count()
    rejects = tables.read_table(spark, out, "label_rejects")
    assert rejects.count() == outcomes.where("outcome != 'ok'").count()
    assert rejects.where("outcome = 'ok' OR outcome IS NULL").count() == 0
    assert tables.model_responses(spark, out).count() == answers.count()
