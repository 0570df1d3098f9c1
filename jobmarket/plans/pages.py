"""Page and crawl queries over a table folder, and the jobs that write snapshots and the
page archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.operators import crawl as CR
from jobmarket.operators import pages as P
from jobmarket.operators.load import date_from_filename
from jobmarket.schemas import (
    POSTING_COLUMNS,
    POSTING_SCHEMA,
    SNAPSHOT_PREFIX,
    SNAPSHOT_SUFFIX,
    STAGING_SCHEMA,
)
from jobmarket.session import new_run_dir
from jobmarket.sources import tables
from jobmarket.sources.files import (
    read_parquet_or_none,
    read_snapshots,
    replace_days,
    write_named_tables,
    write_staging,
)

ARCHIVE_SCHEMA = ("source_file string, html string, captured_at timestamp, path string, "
                  "captured_on date")


def scan_html_pages(spark: SparkSession, root: str) -> DataFrame:
    return P.scan_html_pages(tables.page_files(spark, root))


def extract_job_fields(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_job_fields(P.valid_pages(tables.page_files(spark, root)))


def parse_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily snapshots of all page files, written to a fresh run folder; returns their rows,
    each with the day of its snapshot."""
    out = f"{new_run_dir(spark, 'snapshots')}/raw"
    report = run_parse_pages(spark, tables.page_files(spark, root), out)
    if not report["rows_per_day"]:
        return spark.createDataFrame([], T.StructType(
            [*POSTING_SCHEMA.fields, T.StructField("snapshot_day", T.DateType())]))
    rows = read_snapshots(spark, f"{out}/{SNAPSHOT_PREFIX}*{SNAPSHOT_SUFFIX}")
    return rows.select(*POSTING_COLUMNS,
                       date_from_filename(F.col("snapshot_path")).alias("snapshot_day"))


def reparse_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """The staging table with every posting corrected by its captured page, written by day to a
    fresh run folder; returns it as written."""
    out = new_run_dir(spark, "reparsed")
    read = extract_job_fields(spark, root)
    write_staging(P.corrected_postings(tables.staging_postings(spark, root), read),
                  f"{out}/staging_postings")
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{out}/staging_postings")


def run_reparse_postings(spark: SparkSession, files: DataFrame, staging_path: str) -> int:
    """Correct the staging table at ``staging_path`` by reading the page files again, and return the
    number of rows that changed.

    Only days with pages are read and only days with changed rows are replaced, so a second run
    rewrites nothing.
    """
    run_dir = new_run_dir(spark, "reparsed")
    P.extract_job_fields(P.valid_pages(files)).write.parquet(f"{run_dir}/pages")
    read = spark.read.parquet(f"{run_dir}/pages")
    captured = read.select(P.snapshot_day(F.col("path")).alias("ingestionDate")).distinct()
    staging = spark.read.schema(STAGING_SCHEMA).parquet(staging_path).join(
        captured, "ingestionDate", "left_semi")
    P.corrected_postings(staging, read).write.parquet(f"{run_dir}/corrected")
    corrected = spark.read.parquet(f"{run_dir}/corrected")
    changed = corrected.where("changed").groupBy("ingestionDate").agg(F.count("*").alias("n")).collect()
    if changed:
        days = [row.ingestionDate for row in changed]
        replace_days(corrected.where(F.col("ingestionDate").isin(days)).drop("changed"),
                     staging_path, "ingestionDate", days, "job_id")
    return sum(row.n for row in changed)


def page_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Every page file that reaches no daily snapshot, with the reason."""
    return P.page_failures(tables.page_files(spark, root))


def extract_job_id(spark: SparkSession, root: str) -> DataFrame:
    links = tables.staging_postings(spark, root).select("job_link").distinct()
    return links.select("job_link", P.extract_job_id(F.col("job_link")).alias("extracted_id"))


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """The page archive written to a fresh run folder; returns its rows."""
    archive = f"{new_run_dir(spark, 'archive')}/pages"
    run_archive_pages(spark, tables.page_files(spark, root), archive)
    return read_archive(spark, archive)


def first_seen_jobs(spark: SparkSession, root: str) -> DataFrame:
    return CR.first_seen_jobs(tables.card_sightings(spark, root))


def crawl_summary(spark: SparkSession, root: str) -> DataFrame:
    return CR.crawl_summary(tables.card_sightings(spark, root))


def search_yield_report(spark: SparkSession, root: str) -> DataFrame:
    """Searches by the postings that they were the first to find."""
    return CR.search_yield(tables.card_sightings(spark, root))


def page_file_name(spark: SparkSession, root: str) -> DataFrame:
    return CR.page_file_names(tables.card_sightings(spark, root))


def crawl_capture_job(spark: SparkSession, root: str) -> DataFrame:
    """Captured cards and the counts per run, written to a fresh run folder; returns the cards."""
    out = new_run_dir(spark, "crawl-capture")
    run_crawl_capture(spark, tables.card_sightings(spark, root), out)
    return spark.read.parquet(f"{out}/captured_pages.parquet")


# --- jobs ------------------------------------------------------------------------------

def run_parse_pages(spark: SparkSession, files: DataFrame, out_dir: str,
                    keep_without_id: bool = False) -> dict:
    """Write one snapshot per landing day, ``<out_dir>/jobboard_scrap_<day>.parquet``.

    Each page is parsed once, into a run folder; snapshots and failures come from there. One Spark
    job writes all days. A rerun replaces the snapshots of its days, and a day with no postings
    writes nothing. Pages that reach no snapshot are written to ``<out_dir>/page_failures.parquet``
    with the reason. Returns the page statuses and rows per day.
    """
    run_dir = new_run_dir(spark, "parse-pages")
    P.extract_job_fields(P.valid_pages(files)).write.parquet(f"{run_dir}/read")
    read = spark.read.parquet(f"{run_dir}/read")
    postings = P.postings_by_day(read, keep_without_id)
    name = F.concat(F.lit(SNAPSHOT_PREFIX), F.col("snapshot_day").cast("string"),
                    F.lit(SNAPSHOT_SUFFIX))
    write_named_tables(postings.select(*POSTING_COLUMNS, name.alias("snapshot")), "snapshot", out_dir,
                       "job_id")
    P.page_failures(files, read, keep_without_id).write.mode("overwrite").parquet(
        f"{out_dir.rstrip('/')}/page_failures.parquet")
    statuses = P.scan_html_pages(files).groupBy("status").count().collect()
    per_day = postings.where("snapshot_day is not null").groupBy("snapshot_day").count().collect()
    return {"statuses": {r.status: r["count"] for r in statuses},
            "rows_per_day": {r.snapshot_day.isoformat(): r["count"] for r in per_day}}


def run_archive_pages(spark: SparkSession, files: DataFrame, archive_path: str) -> int:
    """Save pages into the archive table at ``archive_path``: one row per page name, the
    newest capture winning; returns the number of names archived.

    Each name's row lives in the partition of its capture day (``captured_on``) and keeps
    the path it was read from, so ties on time resolve as they would in one save. A save
    rewrites only the days that receive a new capture or hold a row a new capture replaces,
    which are usually the last few days, so its cost follows the pages saved, not the size
    of the archive. The merged days are written to a run folder first and then replace
    those days of the table.
    """
    new = P.newest_per_name(P.archive_candidates(files))
    run_dir = new_run_dir(spark, "page-archive")
    new.write.parquet(f"{run_dir}/new")
    new = spark.read.parquet(f"{run_dir}/new")
    existing = read_parquet_or_none(spark, archive_path)
    day = F.to_date("captured_at").alias("captured_on")
    days = []
    if existing is None:
        merged = new.select("source_file", "html", "captured_at", "path", day)
    else:
        replaced_days = (
            existing.select("source_file", "captured_on")
            .join(new.select("source_file"), "source_file", "left_semi")
            .select("captured_on")
        )
        affected = replaced_days.union(new.select(day)).distinct()
        days = [r.captured_on for r in affected.collect()]
        kept = existing.where(F.col("captured_on").isin(*days)).select(
            "source_file", "html", "captured_at", "path")
        merged = (
            P.newest_per_name(kept.unionByName(new.select(
                "source_file", "html", "captured_at", "path")))
            .select("source_file", "html", "captured_at", "path", day)
        )
    merged.write.parquet(f"{run_dir}/merged")
    replace_days(spark.read.parquet(f"{run_dir}/merged"), archive_path, "captured_on", days,
                 "source_file")
    return read_archive(spark, archive_path).count()


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The page archive: (source_file, html, captured_at), one row per page name."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).select(
        "source_file", "html", "captured_at")


def run_crawl_capture(spark: SparkSession, sightings: DataFrame, out_dir: str,
                      max_pages: int = CR.DEFAULT_MAX_PAGES) -> DataFrame:
    """Write the captured cards with their page names and the per-run counts; returns the
    counts table."""
    CR.captured_pages(sightings, max_pages).write.mode("overwrite").parquet(
        f"{out_dir}/captured_pages.parquet")
    CR.crawl_summary(sightings, max_pages).write.mode("overwrite").parquet(
        f"{out_dir}/crawl_summary.parquet")
    return spark.read.parquet(f"{out_dir}/crawl_summary.parquet")
