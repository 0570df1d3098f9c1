"""JSON export compaction, training examples and the dashboard refresh, as queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.operators import cleaning as C
from jobmarket.operators import dashboard as D
from jobmarket.operators import json_records as J
from jobmarket.operators import labeling as LB
from jobmarket.operators import training as TR
from jobmarket.session import new_run_dir
from jobmarket.sources import tables
from jobmarket.sources.files import read_parquet_or_none


def scan_json_records(spark: SparkSession, root: str) -> DataFrame:
    return J.scan_json_records(tables.json_files(spark, root))


def compact_json_records(spark: SparkSession, records: DataFrame, out_path: str | None = None
                         ) -> DataFrame:
    """One row per accepted JSON file with the sorted union of their top-level keys.

    The table is written to ``out_path`` (default: the run folder) and returned as read back.
    Rejected files are written to the run folder as ``rejects``.
    """
    run_dir = new_run_dir(spark, "compact-json")
    J.accepted_records(records).write.parquet(f"{run_dir}/accepted")
    accepted = spark.read.parquet(f"{run_dir}/accepted")
    out = out_path or f"{run_dir}/compacted"
    J.compact(accepted, J.record_columns(accepted)).write.mode("overwrite").parquet(out)
    J.rejected_records(records).write.mode("overwrite").parquet(f"{run_dir}/rejects")
    return spark.read.parquet(out)


def compact_json_job(spark: SparkSession, root: str) -> DataFrame:
    return compact_json_records(spark, tables.json_files(spark, root))


def build_training_examples(spark: SparkSession, root: str) -> DataFrame:
    descriptions = LB.newest_descriptions(tables.staging_postings(spark, root))
    return TR.build_training_examples(tables.job_labels(spark, root), descriptions)


def filter_training_examples(spark: SparkSession, root: str) -> DataFrame:
    return TR.filter_training_examples(
        tables.job_labels(spark, root),
        LB.newest_descriptions(tables.staging_postings(spark, root)))


def run_training_examples(spark: SparkSession, root: str, out_path: str | None = None
                          ) -> DataFrame:
    """Write the kept examples, with token counts and the window flag, and read them back."""
    out = out_path or f"{new_run_dir(spark, 'training-examples')}/examples"
    filter_training_examples(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def training_examples_job(spark: SparkSession, root: str) -> DataFrame:
    return run_training_examples(spark, root)


def run_incremental_training_examples(spark: SparkSession, root: str, out_path: str,
                                      after: str | None = "2025-04-15", until: str | None = None
                                      ) -> int:
    """Append the examples of postings first seen after one day and until another to the training
    set at ``out_path``, and return their number.

    The set is stored by first day. A posting that it holds is left out, so a repeated run, or one
    that was cut off and starts again, adds what is missing and nothing else.
    """
    staging = tables.staging_postings(spark, root)
    cleaned = C.clean_labels(tables.job_labels(spark, root), tables.label_vocabulary(spark, root))
    examples = TR.new_training_examples(cleaned, staging, after, until)
    stored = read_parquet_or_none(spark, out_path)
    if stored is not None:
        examples = examples.join(stored.select("job_id"), "job_id", "left_anti")
    run_dir = new_run_dir(spark, "new-examples")
    examples.write.parquet(run_dir)
    new = spark.read.parquet(run_dir)
    added = new.count()
    if added or stored is None:
        new.repartitionByRange("first_date", "job_id").write.mode("append").partitionBy(
            "first_date").parquet(out_path)
    return added


def incremental_training_examples_job(spark: SparkSession, root: str) -> DataFrame:
    """The examples of recently appeared postings, appended to a new training set; returns the set."""
    out = f"{new_run_dir(spark, 'training-set')}/examples"
    run_incremental_training_examples(spark, root, out)
    columns = "job_id string, first_date date, user_turn string, assistant_turn string, chat_text string"
    return spark.read.schema(columns).parquet(out).select(
        "job_id", "first_date", "user_turn", "assistant_turn", "chat_text")


def run_dashboard_refresh(spark: SparkSession, root: str, out_root: str | None = None
                          ) -> DataFrame:
    """Recompute the dashboard tables from the newest day's labelled postings.

    The enriched rows are built once and checkpointed to the shared folder; the KPI
    record, the facet report and the job list are derived from that copy and written as
    ``kpi_summary``, ``facet_report`` and ``job_list`` under ``out_root``. Returns the KPI
    record as written.
    """
    out = out_root or new_run_dir(spark, "dashboard")
    staging = tables.staging_postings(spark, root)
    enriched = D.latest_enriched(staging, tables.job_labels(spark, root)).checkpoint(eager=True)
    date_text = D.latest_date_text(staging).first()["latest_date"]
    kpis = D.kpis(enriched)
    kpis.select(F.lit(date_text).cast("string").alias("latest_date"), *D.KPI_COLUMNS).write.mode(
        "overwrite").parquet(f"{out}/kpi_summary")
    D.facet_report(enriched).write.mode("overwrite").parquet(f"{out}/facet_report")
    D.job_list_view(enriched).write.mode("overwrite").parquet(f"{out}/job_list")
    return spark.read.parquet(f"{out}/kpi_summary")


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return run_dashboard_refresh(spark, root)
