"""Reading landed files into the table shapes the jobs work on, and writing tables.

Real deployments land page captures and daily snapshots as files. These readers turn a
folder of them into DataFrames whose columns match the package's tables: pages as
(path, modification_time, length, content) and snapshot rows as the posting columns plus
(snapshot_path, arrived_at). File metadata comes from Spark's hidden ``_metadata`` column.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from jobmarket.schemas import POSTING_SCHEMA, STAGING_COLUMNS


def read_page_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Every file under ``folder`` as (path, modification_time, length, content).

    Spark's binary reader skips names starting with '_' or '.'; callers who need those
    must list them separately.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length",
                "content")
    )


def snapshot_location(file_path) -> F.Column:
    """The snapshot a data file belongs to: the enclosing ``*.parquet`` folder written by
    Spark, or the file itself when it is a single Parquet file."""
    folder = F.regexp_extract(file_path, r"^(.*\.parquet)/[^/]+$", 1)
    return F.when(folder != "", folder).otherwise(file_path)


def read_snapshots(spark: SparkSession, pattern: str) -> DataFrame:
    """Snapshot files matching ``pattern`` as posting rows with snapshot_path and
    arrived_at, read with the fixed posting schema."""
    df = spark.read.schema(POSTING_SCHEMA).parquet(pattern)
    return df.select(
        *POSTING_SCHEMA.fieldNames(),
        snapshot_location(F.col("_metadata.file_path")).alias("snapshot_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when the path does not exist; other errors raise.
    With ``schema`` a folder that exists but holds no data file reads as empty."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def write_staging(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write staging rows partitioned by day, clustered by job_id inside each file.

    Rows are range-partitioned on (ingestionDate, job_id), so one day's rows (a whole load)
    are written by many tasks in parallel, each file holding a contiguous range of ids.
    """
    (
        df.select(*STAGING_COLUMNS)
        .repartitionByRange("ingestionDate", "job_id")
        .sortWithinPartitions("ingestionDate", "job_id")
        .write.mode(mode).partitionBy("ingestionDate").parquet(path)
    )


def replace_days(rows: DataFrame, path: str, day: str, days: list, *order: str) -> None:
    """Replace the partitions ``days`` of the table at ``path`` (partitioned by the date column
    ``day``) by ``rows``. A day without rows ends up empty; other days stay as they are.

    Rows are range-partitioned by day and ``order``, so many tasks write a large day. The rows
    must not be read from the table itself.
    """
    left = {getattr(r, day) for r in rows.select(day).distinct().collect()}
    (rows.repartitionByRange(day, *order).sortWithinPartitions(day, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).parquet(path))
    nothing = rows.sparkSession.createDataFrame([], rows.drop(day).schema)
    for emptied in sorted(set(days) - left):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day}={emptied.isoformat()}")


def write_named_tables(rows: DataFrame, name: str, out_dir: str, *order: str) -> list[str]:
    """Write one Parquet table per value of the column ``name`` as ``<out_dir>/<value>``, and return
    the values. A table that exists is replaced; no row, no table.

    One Spark job writes them all, clustered by ``order``, into a folder of ``out_dir`` that readers
    skip. Each table then moves to its place, so a reader meets the old one or the new one, never a
    part. The replaced tables move to ``<out_dir>/_replaced-<run>`` and stay there.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex[:12]
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    out_dir = out_dir.rstrip("/")
    (rows.where(F.col(name).isNotNull()).repartitionByRange(name, *order)
     .sortWithinPartitions(name, *order).write.partitionBy(name).parquet(f"{out_dir}/_new-{run}"))
    files = path_of(out_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    written = []
    for found in files.listStatus(path_of(f"{out_dir}/_new-{run}")):
        key, _, value = found.getPath().getName().partition("=")
        if key != name:
            continue
        value = unquote(value)
        target = path_of(f"{out_dir}/{value}")
        if files.exists(target):
            files.mkdirs(path_of(f"{out_dir}/_replaced-{run}"))
            _move(files, target, path_of(f"{out_dir}/_replaced-{run}/{value}"))
        _move(files, found.getPath(), target)
        written.append(value)
    return sorted(written)


def _move(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")
