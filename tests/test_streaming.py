"""The snapshot stream keeps the same rows whatever pieces a snapshot comes in."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jobmarket.schemas import POSTING_SCHEMA, STAGING_SCHEMA
from jobmarket.streaming.snapshots import batch_loader, start_snapshot_load


def postings(spark, *rows):
    """Made-up postings: (job_id, title, source_file)."""
    return spark.createDataFrame(rows, "job_id string, job_title string, source_file string")


def land(spark, rows, folder):
    """Adds one part file to a snapshot."""
    full = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast("string").alias(f.name)
                         for f in POSTING_SCHEMA.fields))
    full.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def run():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def load(spark, run):
    start_snapshot_load(spark, f"{run}/landing/*.parquet/*.parquet", f"{run}/staging",
                        f"{run}/checkpoint", f"{run}/skipped", max_files_per_trigger=1).awaitTermination()
    rows = spark.read.schema(STAGING_SCHEMA).parquet(f"{run}/staging")
    return sorted((r.job_id, str(r.ingestionDate)[5:], r.job_title, r.source_file) for r in rows.collect())


def test_later_part_with_a_smaller_source_replaces_the_row(spark, run):
    day = f"{run}/landing/jobboard_scrap_2025-05-02.parquet"
    land(spark, postings(spark, ("1", "b", "b.html"), ("2", "only", "x.html"), ("", "no id", "a")), day)
    assert load(spark, run) == [("1", "05-02", "b", "b.html"), ("2", "05-02", "only", "x.html")]
    land(spark, postings(spark, ("1", "a", "a.html"), ("3", "new", "c.html")), day)
    land(spark, postings(spark, ("1", "c", "c.html")), day)
    land(spark, postings(spark, ("1", "late", "z.html")), f"{run}/landing/jobboard_scrap_2025-04-01.parquet")
    land(spark, postings(spark, ("9", "skipped", "z.html")), f"{run}/landing/jobboard_scrap_2025-02-30.parquet")
    want = [("1", "04-01", "late", "z.html"), ("1", "05-02", "a", "a.html"),
            ("2", "05-02", "only", "x.html"), ("3", "05-02", "new", "c.html")]
    assert load(spark, run) == want
    assert load(spark, run) == want
    skipped = spark.read.parquet(f"{run}/skipped")
    assert [os.path.basename(r.snapshot_path) for r in skipped.collect()] == [
        "jobboard_scrap_2025-02-30.parquet"]


def test_rows_from_elsewhere_stay_and_replays_change_nothing(spark, run):
    stored = postings(spark, ("1", "old", "z.html"), ("1", "old copy", "y.html")).withColumn(
        "ingestionDate", F.to_date(F.lit("2025-05-02")))
    stored.select(*(F.col(f.name) if f.name in stored.columns else F.lit(None).cast("string").alias(f.name)
                    for f in STAGING_SCHEMA.fields)).write.partitionBy("ingestionDate").parquet(f"{run}/staging")
    batch = postings(spark, ("1", "new", "a.html"), ("2", "b", "b.html"), ("2", "a", "a.html")).select(
        "*", F.lit("/x/jobboard_scrap_2025-05-02.parquet").alias("snapshot_path"),
        F.current_timestamp().alias("arrived_at"))
    step = batch_loader(f"{run}/staging", f"{run}/skipped", f"{run}/ledger")
    for _ in range(2):
        step(batch, 0)
        rows = spark.read.schema(STAGING_SCHEMA).parquet(f"{run}/staging").collect()
        assert sorted((r.job_id, r.job_title) for r in rows) == [
            ("1", "old"), ("1", "old copy"), ("2", "a")]
