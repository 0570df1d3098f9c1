"""Loading snapshot files into staging as they land, with Structured Streaming.

Files are read as a stream with the fixed posting schema; each micro-batch dates its files by
name and skips and records the files whose name is not exactly ``jobboard_scrap_<date>.parquet``
with a real date. Of all rows of a day and id, the one with the smallest ``source_file`` stays,
in whatever batches they come: a ledger beside the stream's progress names the keys that the
stream loaded, and a later, smaller row replaces such a row. A key that staging holds from
elsewhere is never touched. Days that only gain new keys are appended to; only a day with a key to
compare is written anew, so a batch touches a few partitions, not the whole history.

A batch enters its keys in the ledger before it changes staging, so one that is replayed after a
failure finds its own rows and changes nothing, like a restart or a file that lands twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmarket.operators import load as L
from jobmarket.schemas import (
    POSTING_COLUMNS,
    POSTING_SCHEMA,
    SNAPSHOT_PREFIX,
    SNAPSHOT_SUFFIX,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
)
from jobmarket.session import new_run_dir
from jobmarket.sources.files import (
    read_parquet_or_none,
    replace_days,
    snapshot_location,
    write_staging,
)

KEY_SCHEMA = "job_id string, ingestionDate date"


def exact_file_date(path: Column, prefix: str = SNAPSHOT_PREFIX,
                    suffix: str = SNAPSHOT_SUFFIX) -> Column:
    """The date of a file whose base name is exactly <prefix>YYYY-MM-DD<suffix>, else NULL."""
    pattern = "^" + L._quote(prefix) + r"([0-9]{4}-[0-9]{2}-[0-9]{2})" + L._quote(suffix) + "$"
    text = F.regexp_extract(L.base_name(path), pattern, 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def snapshot_stream(spark: SparkSession, pattern: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot files matching ``pattern`` as a stream of posting rows with snapshot_path
    (the snapshot folder or file) and arrived_at (the file's modification time)."""
    reader = spark.readStream.schema(POSTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern).select(
        *POSTING_COLUMNS,
        snapshot_location(F.col("_metadata.file_path")).alias("snapshot_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def first_rows(rows: DataFrame) -> DataFrame:
    """One row per (job_id, date): the one with the smallest source_file, NULL last."""
    rest = [c for c in STAGING_COLUMNS if c not in (*L.KEY, "source_file")]
    ranked = F.struct(F.col("source_file").isNull().alias("_n"),
                      F.col("source_file").alias("source_file"), *[F.col(c) for c in rest])
    return (
        rows.groupBy(*L.KEY).agg(F.min(ranked).alias("_r"))
        .select(*L.KEY, "_r.source_file", *[f"_r.{c}" for c in rest]).select(*STAGING_COLUMNS)
    )


def accepted_rows(batch: DataFrame) -> DataFrame:
    """The dated rows of a micro-batch that may be loaded: valid-dated files, ids present, one row
    per (job_id, date)."""
    dated = L.conform_staging(batch, exact_file_date(F.col("snapshot_path")))
    return first_rows(dated.where(L.has_id(F.col("job_id")) & F.col("ingestionDate").isNotNull()))


def skipped_files(batch: DataFrame) -> DataFrame:
    return (
        batch.where(exact_file_date(F.col("snapshot_path")).isNull())
        .groupBy("snapshot_path").agg(F.count(F.lit(1)).alias("rows"),
                                      F.min("arrived_at").alias("arrived_at"))
    )


def batch_loader(staging_path: str, skipped_path: str, ledger_path: str,
                 also_stored: DataFrame | None = None):
    """The foreachBatch function: load a batch's rows into staging, record skipped files."""

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_dir = new_run_dir(spark, "stream-batch")
        accepted_rows(batch).write.parquet(f"{run_dir}/rows")
        skipped_files(batch).write.mode("overwrite").parquet(f"{skipped_path}/batch_id={batch_id}")
        rows = spark.read.parquet(f"{run_dir}/rows")
        # The days this batch's files name: at most one per file, so a small list.
        days = [r.ingestionDate for r in rows.select("ingestionDate").distinct().collect()]
        on_days = F.col("ingestionDate").isin(*days) if days else F.lit(False)

        def keys(table: DataFrame | None) -> DataFrame:
            if table is None:
                return spark.createDataFrame([], KEY_SCHEMA)
            return table.where(on_days).select(*L.KEY).distinct()

        staged = read_parquet_or_none(spark, staging_path, STAGING_SCHEMA)
        entry = f"{ledger_path}/batch_id={batch_id}"
        if read_parquet_or_none(spark, entry, KEY_SCHEMA) is None:
            # Keys of earlier batches are the stream's own; others in staging are not to be touched.
            own = keys(read_parquet_or_none(spark, ledger_path, KEY_SCHEMA))
            foreign = keys(staged).join(own, L.KEY, "left_anti").unionByName(keys(also_stored))
            (rows.select(*L.KEY).join(foreign, L.KEY, "left_anti").write.parquet(entry))
        rows = rows.join(spark.read.schema(KEY_SCHEMA).parquet(entry), L.KEY, "left_semi")
        if staged is None:
            write_staging(rows, staging_path)
            return
        known = staged.where(on_days).join(rows.select(*L.KEY), L.KEY, "left_semi")
        compared = [r.ingestionDate for r in known.select("ingestionDate").distinct().collect()]
        to_compare = F.col("ingestionDate").isin(*compared) if compared else F.lit(False)
        if compared:
            day = staged.where(to_compare).select(*STAGING_COLUMNS)
            merged = day.join(rows.select(*L.KEY), L.KEY, "left_anti").select(
                *STAGING_COLUMNS).unionByName(first_rows(
                    known.select(*STAGING_COLUMNS).unionByName(rows.where(to_compare).select(
                        *STAGING_COLUMNS))))
            merged.write.parquet(f"{run_dir}/merged")
        write_staging(rows.where(~to_compare), staging_path)
        if compared:
            replace_days(spark.read.parquet(f"{run_dir}/merged"), staging_path, "ingestionDate",
                         compared, "job_id")

    return load


def start_snapshot_load(spark: SparkSession, pattern: str, staging_path: str,
                        checkpoint_path: str, skipped_path: str,
                        also_stored: DataFrame | None = None,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream that loads landing snapshot files into staging.

    With ``available_now`` the query processes every file present and stops (a scheduled
    run); otherwise it keeps watching the folder. ``also_stored`` adds keys treated as
    already stored (e.g. a table the stream does not write to).
    """
    writer = (
        snapshot_stream(spark, pattern, max_files_per_trigger).writeStream
        .foreachBatch(batch_loader(
            staging_path, skipped_path, f"{checkpoint_path}/loaded_keys", also_stored))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
