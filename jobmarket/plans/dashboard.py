"""Dashboard queries over a warehouse folder holding staging_postings and job_labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.operators import dashboard as D
from jobmarket.schemas import GENERAL_PURPOSE_PATH
from jobmarket.sources import tables


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_enriched(tables.staging_postings(spark, root), tables.job_labels(spark, root))


def top_languages_latest(spark: SparkSession, root: str) -> DataFrame:
    """The ten general-purpose languages most requested by the newest day's labelled postings."""
    return D.top_n_items(_enriched(spark, root), GENERAL_PURPOSE_PATH, 10)


def top_n_items(spark: SparkSession, root: str, path: str = GENERAL_PURPOSE_PATH,
                n: int = 10) -> DataFrame:
    return D.top_n_items(_enriched(spark, root), path, n)


def scalar_frequencies(spark: SparkSession, root: str,
                       path: str = "job_summary.role_seniority") -> DataFrame:
    return D.item_frequencies(_enriched(spark, root), path)


def array_frequencies(spark: SparkSession, root: str,
                      path: str = "required_qualifications.technical_skills.cloud_platforms"
                      ) -> DataFrame:
    return D.item_frequencies(_enriched(spark, root), path)


def facet_report(spark: SparkSession, root: str) -> DataFrame:
    return D.facet_report(_enriched(spark, root))


def facet_report_by_ingestion_date(spark: SparkSession, root: str) -> DataFrame:
    enriched = D.enrich(tables.staging_postings(spark, root), tables.job_labels(spark, root))
    return D.facet_report(enriched, keys=("ingestionDate",))


def latest_partition(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_partition(tables.staging_postings(spark, root))


def latest_enriched_jobs(spark: SparkSession, root: str) -> DataFrame:
    return D.with_label_text(_enriched(spark, root))


def latest_ingestion_date(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_date_text(tables.staging_postings(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return D.kpi_summary(tables.staging_postings(spark, root), tables.job_labels(spark, root))


def kpi_by_ingestion_date(spark: SparkSession, root: str) -> DataFrame:
    return D.kpis_by_date(tables.staging_postings(spark, root), tables.job_labels(spark, root))


def _kpi(spark: SparkSession, root: str, name: str) -> DataFrame:
    return D.kpis(_enriched(spark, root)).select(name)


def kpi_total_jobs(spark: SparkSession, root: str) -> DataFrame:
    return _kpi(spark, root, "total_jobs")


def kpi_unique_companies(spark: SparkSession, root: str) -> DataFrame:
    return _kpi(spark, root, "unique_companies")


def kpi_avg_min_experience(spark: SparkSession, root: str) -> DataFrame:
    return _kpi(spark, root, "avg_min_experience")


def kpi_common_role(spark: SparkSession, root: str) -> DataFrame:
    return _kpi(spark, root, "common_role")


def kpi_common_location(spark: SparkSession, root: str) -> DataFrame:
    return _kpi(spark, root, "common_location")


def kpi_remote_percentage(spark: SparkSession, root: str) -> DataFrame:
    return _kpi(spark, root, "remote_percentage")


def job_list_view(spark: SparkSession, root: str) -> DataFrame:
    return D.job_list_view(_enriched(spark, root))


def job_lookup(spark: SparkSession, root: str, link: str = "/jobs/3900000078") -> DataFrame:
    return D.job_lookup(_enriched(spark, root), link)


def job_detail_view(spark: SparkSession, root: str) -> DataFrame:
    return D.job_detail_view(_enriched(spark, root))
