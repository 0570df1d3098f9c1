"""Named Parquet tables of a warehouse folder.

A warehouse folder holds one Parquet table per name (``<root>/<name>.parquet``). Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from jobmarket.schemas import LABEL_SCHEMA
from jobmarket.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def staging_postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staging_postings")


def job_labels(spark: SparkSession, root: str, missing_ok: bool = False) -> DataFrame:
    """The nested label table. With ``missing_ok`` a table that does not exist yet reads as
    empty; any other read failure still raises, so a broken table never looks unlabelled."""
    try:
        return read_table(spark, root, "job_labels")
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], LABEL_SCHEMA)
        raise


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_rows")


def card_sightings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_sightings")


def page_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_files")


def model_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_responses")


def json_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "json_files")


def label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_vocabulary")
