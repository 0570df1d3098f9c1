"""Snapshot loading and staging checks over a table folder, and the load job itself.

Query functions take (spark, root) where ``root`` holds the package's Parquet tables; they
return lazy DataFrames. ``run_incremental_load`` performs the load: it writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobmarket.operators import load as L
from jobmarket.schemas import STAGING_SCHEMA
from jobmarket.session import new_run_dir
from jobmarket.sources import tables
from jobmarket.sources.files import read_parquet_or_none, replace_days, write_staging


def date_from_filename(spark: SparkSession, root: str) -> DataFrame:
    return L.file_dates(tables.snapshot_rows(spark, root))


def latest_snapshot_file(spark: SparkSession, root: str) -> DataFrame:
    return L.latest_snapshot_file(tables.snapshot_rows(spark, root))


def distinct_load_keys(spark: SparkSession, root: str) -> DataFrame:
    return L.distinct_load_keys(tables.snapshot_rows(spark, root))


def existing_keys(spark: SparkSession, root: str) -> DataFrame:
    keys = L.distinct_load_keys(tables.snapshot_rows(spark, root))
    return L.existing_keys(keys, tables.staging_postings(spark, root))


def drop_loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    batch = L.dated_rows(tables.snapshot_rows(spark, root))
    return L.drop_loaded_rows(batch, tables.staging_postings(spark, root))


def incremental_load_job(spark: SparkSession, root: str) -> DataFrame:
    """One load of the newest snapshot file, its new rows appended to a table in a fresh run
    folder; returns the rows it appended."""
    target = f"{new_run_dir(spark, 'load')}/staging_postings"
    run_incremental_load(spark, tables.snapshot_rows(spark, root), target, create=True,
                         stored=tables.staging_postings(spark, root))
    loaded = read_parquet_or_none(spark, target, STAGING_SCHEMA)
    return spark.createDataFrame([], STAGING_SCHEMA) if loaded is None else loaded


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return L.load_audit(tables.snapshot_rows(spark, root), tables.staging_postings(spark, root))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    return L.union_batches([tables.snapshot_rows(spark, root).drop("arrived_at")])


def order_posting_columns(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows with the posting columns first and every further column after them."""
    return L.order_posting_columns(tables.snapshot_rows(spark, root))


def repair_legacy_nulls(spark: SparkSession, root: str) -> DataFrame:
    """The staging table with legacy texts turned into NULL, and the rows left out for a legacy
    id, written to a fresh run folder; returns the repaired table."""
    out = new_run_dir(spark, "repaired-staging")
    staging = tables.staging_postings(spark, root)
    write_staging(L.repair_legacy_nulls(staging), f"{out}/staging_postings")
    L.legacy_id_rows(staging).write.parquet(f"{out}/left_out")
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{out}/staging_postings")


def staging_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return L.staging_duplicate_keys(tables.staging_postings(spark, root))


def posting_presence(spark: SparkSession, root: str) -> DataFrame:
    return L.posting_presence(tables.staging_postings(spark, root))


def approx_daily_distincts(spark: SparkSession, root: str) -> DataFrame:
    return L.approx_daily_distincts(tables.staging_postings(spark, root))


def label_coverage_by_date(spark: SparkSession, root: str) -> DataFrame:
    return L.label_coverage_by_date(tables.staging_postings(spark, root),
                                    tables.job_labels(spark, root, missing_ok=True))


def parse_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per staged day, the posting fields missing more often than before."""
    return L.parse_drift(tables.staging_postings(spark, root))


def reposted_postings(spark: SparkSession, root: str) -> DataFrame:
    return L.reposted_postings(tables.staging_postings(spark, root))


def company_hiring_activity(spark: SparkSession, root: str) -> DataFrame:
    return L.company_hiring_activity(tables.staging_postings(spark, root))


# --- the load job ------------------------------------------------------------------------

@dataclass
class LoadReport:
    snapshot_path: str | None
    file_date: object
    rows_read: int
    null_ids: int
    keys_stored: int
    rows_removed: int
    rows_loaded: int
    table_total: int


def run_incremental_load(spark: SparkSession, snapshots: DataFrame, staging_path: str,
                         mode: str = "append", create: bool = False,
                         snapshot_path: str | None = None,
                         stored: DataFrame | None = None) -> LoadReport:
    """Load one snapshot file (default: the newest) into the staging table at
    ``staging_path``, partitioned by ingestionDate.

    ``append`` adds the keys that the table does not hold; a second run of the same file adds
    nothing. ``overwrite`` replaces the whole table by the file, so no key counts as stored.
    The rows are written to a run folder first, which fixes them, and their number is compared
    with the audit before the table changes. An empty batch writes nothing in either mode. With
    ``create`` false a missing staging table is an error. ``stored`` gives the rows that count
    as loaded when they are not those of the table written to.
    """
    staging = read_parquet_or_none(spark, staging_path)
    if staging is None and not create:
        raise FileNotFoundError(f"staging table {staging_path} does not exist")
    if snapshot_path is None:
        row = L.latest_snapshot_file(snapshots).first()
        snapshot_path = row.snapshot_path if row else None
    if snapshot_path is None:
        return LoadReport(None, None, 0, 0, 0, 0, 0, staging.count() if staging else 0)
    if mode == "overwrite" or (staging is None and stored is None):
        stored = spark.createDataFrame([], STAGING_SCHEMA)
    elif stored is None:
        stored = staging
    run_dir = new_run_dir(spark, "incremental-load")
    L.incremental_load(snapshots, stored, snapshot_path).write.parquet(run_dir)
    batch = spark.read.parquet(run_dir)
    audit = L.load_audit(snapshots, stored, snapshot_path).first().asDict()
    loaded = batch.count()
    if audit["rows_loaded"] != loaded:
        raise RuntimeError(f"{loaded} rows to load, expected {audit['rows_loaded']}")
    if loaded:
        write_staging(batch, staging_path, mode)
    elif staging is not None:
        audit["table_total"] = staging.count()
    return LoadReport(snapshot_path=snapshot_path, **audit)


def run_repair_legacy_nulls(spark: SparkSession, staging_path: str) -> DataFrame:
    """Rewrite the days of the staging table that hold legacy NULL texts.

    Repaired rows of the affected days are written to a run folder first, then those days
    alone are replaced; a day that held nothing but legacy ids ends up empty. Returns the rows left out for a
    legacy NULL id, read from the run folder.
    """
    staging = spark.read.parquet(staging_path)
    days = L.days_with_legacy_nulls(staging)
    affected = staging.join(days, "ingestionDate", "left_semi")
    run_dir = new_run_dir(spark, "repair-legacy-nulls")
    L.repair_legacy_nulls(affected).write.parquet(f"{run_dir}/repaired")
    L.legacy_id_rows(affected).write.parquet(f"{run_dir}/left_out")
    replace_days(spark.read.parquet(f"{run_dir}/repaired"), staging_path, "ingestionDate",
                 [r.ingestionDate for r in days.collect()], "job_id")
    return spark.read.parquet(f"{run_dir}/left_out")
