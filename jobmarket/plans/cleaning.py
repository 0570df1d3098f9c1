"""Cleaning queries over a table folder, and the label cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.operators import cleaning as C
from jobmarket.operators import dashboard as D
from jobmarket.operators.labeling import with_text
from jobmarket.schemas import LABEL_SCHEMA, STAGING_SCHEMA
from jobmarket.session import new_run_dir
from jobmarket.sources import tables
from jobmarket.sources.files import write_staging


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    titles = tables.staging_postings(spark, root).select("job_title").where(
        F.col("job_title").isNotNull()).distinct()
    return titles.select("job_title", C.clean_text(F.col("job_title")).alias("clean_title"))


def normalize_tech_names(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_tech_names(tables.job_labels(spark, root),
                                  tables.label_vocabulary(spark, root))


def standardize_locations_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.standardize_locations(tables.job_labels(spark, root))


def validate_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_vocabularies(tables.job_labels(spark, root),
                                   tables.label_vocabulary(spark, root))


def clean_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned label table and the vocabulary report, written to a fresh run folder; returns
    the cleaned labels as written, in text form."""
    out = new_run_dir(spark, "clean-labels")
    run_clean_labels(spark, root, out)
    return with_text(spark.read.parquet(f"{out}/job_labels_clean.parquet"))


def normalized_facet_report(spark: SparkSession, root: str) -> DataFrame:
    enriched = D.latest_enriched(tables.staging_postings(spark, root),
                                 tables.job_labels(spark, root))
    return C.normalized_facet_report(enriched, tables.label_vocabulary(spark, root))


def run_clean_labels(spark: SparkSession, root: str, out_root: str) -> dict:
    """Write the cleaned label table and the vocabulary report beside it under
    ``out_root``; returns their row counts."""
    labels = tables.job_labels(spark, root)
    vocabulary = tables.label_vocabulary(spark, root)
    cleaned = C.clean_labels(labels, vocabulary).select(*LABEL_SCHEMA.fieldNames())
    cleaned.write.mode("overwrite").parquet(f"{out_root}/job_labels_clean.parquet")
    report = C.validate_vocabularies(labels, vocabulary)
    report.write.mode("overwrite").parquet(f"{out_root}/vocabulary_report.parquet")
    return {
        "labels": spark.read.parquet(f"{out_root}/job_labels_clean.parquet").count(),
        "report": spark.read.parquet(f"{out_root}/vocabulary_report.parquet").count(),
    }


def skill_share_by_week(spark: SparkSession, root: str) -> DataFrame:
    return C.skill_share_by_week(tables.staging_postings(spark, root),
                                 tables.job_labels(spark, root),
                                 tables.label_vocabulary(spark, root))


def skill_pairs_by_role(spark: SparkSession, root: str) -> DataFrame:
    """The standard skills that postings of each role title name together."""
    return C.skill_pairs_by_role(tables.job_labels(spark, root),
                                 tables.label_vocabulary(spark, root))


def match_postings_job(spark: SparkSession, root: str,
                       known: tuple[str, ...] = ("Python", "SQL")) -> DataFrame:
    """How far known skills cover each current posting, and the skills worth learning next, written
    to a fresh run folder; returns the postings."""
    out = new_run_dir(spark, "matches")
    enriched = D.latest_enriched(tables.staging_postings(spark, root), tables.job_labels(spark, root))
    C.match_postings(enriched, tables.label_vocabulary(spark, root), list(known)).write.parquet(
        f"{out}/postings")
    matches = spark.read.parquet(f"{out}/postings")
    C.missing_skills(matches).write.parquet(f"{out}/missing_skills")
    return matches


def regional_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Skills by location, against the market as a whole."""
    return C.regional_skill_demand(tables.job_labels(spark, root),
                                   tables.label_vocabulary(spark, root))


def clean_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned postings, written by day to a fresh run folder; returns them as written."""
    out = f"{new_run_dir(spark, 'clean-postings')}/postings_clean"
    write_staging(C.clean_postings(tables.staging_postings(spark, root)), out)
    return spark.read.schema(STAGING_SCHEMA).parquet(out)
