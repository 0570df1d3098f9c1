"""Queries that follow postings over time and through the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.operators import history as H
from jobmarket.operators import pages as P
from jobmarket.session import new_run_dir
from jobmarket.sources import tables


def posting_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every staged posting, written to a fresh run folder and read back."""
    out = f"{new_run_dir(spark, 'posting-history')}/posting_versions"
    H.posting_history(tables.staging_postings(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def trace_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """The stages in which every posting occurs, and the number of postings per combination,
    written to a fresh run folder; returns the postings."""
    out = new_run_dir(spark, "trace")
    read = P.extract_job_fields(P.valid_pages(tables.page_files(spark, root)))
    H.trace_postings({
        "cards": tables.card_sightings(spark, root), "pages": read,
        "snapshots": tables.snapshot_rows(spark, root),
        "staging": tables.staging_postings(spark, root),
        "labels": tables.job_labels(spark, root, missing_ok=True),
    }).write.parquet(f"{out}/postings")
    traced = spark.read.parquet(f"{out}/postings")
    H.stage_counts(traced).write.parquet(f"{out}/stage_counts")
    return traced
