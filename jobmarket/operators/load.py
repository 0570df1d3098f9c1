"""Loading daily snapshots into the staging table, and checks over what is stored.

A snapshot is one Parquet file of parsed postings, dated only by its file name. Loading a file
means: date it from its name, keep one row per posting id, drop the (job_id, date) keys that
staging already holds, and append the rest under that date. Every step is a DataFrame
expression; the key probe is an anti-join against the staging table restricted to the batch's
dates, which on a table partitioned by ``ingestionDate`` reads only those partitions.

Snapshot rows carry ``snapshot_path`` (the file they came from); see
``jobmarket.sources.files.read_snapshots`` for reading real files into that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.schemas import (
    LEGACY_NULL_TEXTS,
    POSTING_COLUMNS,
    SNAPSHOT_PREFIX,
    SNAPSHOT_SUFFIX,
    STAGING_COLUMNS,
)

KEY = ["job_id", "ingestionDate"]


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path (the whole text when there is none)."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def date_from_filename(path: Column, prefix: str = SNAPSHOT_PREFIX,
                       suffix: str = SNAPSHOT_SUFFIX) -> Column:
    """The YYYY-MM-DD date named by a snapshot file, or NULL.

    The first match of ``<prefix>YYYY-MM-DD<suffix>`` anywhere in the base name gives the
    date; an impossible calendar date such as 2025-02-30 gives NULL instead of an error.
    """
    pattern = _quote(prefix) + r"([0-9]{4}-[0-9]{2}-[0-9]{2})" + _quote(suffix)
    text = F.regexp_extract(base_name(path), pattern, 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def is_snapshot_name(path: Column, prefix: str = SNAPSHOT_PREFIX,
                     suffix: str = SNAPSHOT_SUFFIX) -> Column:
    name = base_name(path)
    return name.startswith(prefix) & name.endswith(suffix)


def file_dates(snapshots: DataFrame, prefix: str = SNAPSHOT_PREFIX,
               suffix: str = SNAPSHOT_SUFFIX) -> DataFrame:
    """One row per snapshot file: (snapshot_path, file_date)."""
    return (
        snapshots.select("snapshot_path").distinct()
        .select("snapshot_path", date_from_filename(F.col("snapshot_path"), prefix, suffix)
                .alias("file_date"))
    )


def latest_snapshot_file(snapshots: DataFrame, prefix: str = SNAPSHOT_PREFIX,
                         suffix: str = SNAPSHOT_SUFFIX) -> DataFrame:
    """The file to load next: the greatest full path (code-point order) whose base name has
    the prefix and suffix, valid date or not; no row when none matches."""
    return (
        snapshots.where(is_snapshot_name(F.col("snapshot_path"), prefix, suffix))
        .agg(F.max("snapshot_path").alias("snapshot_path"))
        .where(F.col("snapshot_path").isNotNull())
    )


def dated_rows(snapshots: DataFrame, prefix: str = SNAPSHOT_PREFIX,
               suffix: str = SNAPSHOT_SUFFIX) -> DataFrame:
    """Snapshot rows as the 15 posting columns plus ingestionDate, the date of their file."""
    return conform_staging(
        snapshots, date_from_filename(F.col("snapshot_path"), prefix, suffix))


def conform_staging(df: DataFrame, ingestion_date) -> DataFrame:
    """Exactly the 16 staging columns: the posting columns as text (NULL stays NULL, a
    missing column becomes NULL), extras dropped, and the given date stamped."""
    present = set(df.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in POSTING_COLUMNS
    ]
    date = ingestion_date if isinstance(ingestion_date, Column) else F.lit(ingestion_date)
    return df.select(*cols, date.cast("date").alias("ingestionDate"))


def distinct_load_keys(snapshots: DataFrame) -> DataFrame:
    """Distinct (job_id, ingestionDate) pairs of incoming rows, neither of them NULL."""
    return (
        dated_rows(snapshots).select(*KEY)
        .where(F.col("job_id").isNotNull() & F.col("ingestionDate").isNotNull())
        .distinct()
    )


def stored_keys(staging: DataFrame) -> DataFrame:
    """The key columns of staging; only they are read from the table."""
    return staging.select(*KEY)


def existing_keys(keys: DataFrame, staging: DataFrame) -> DataFrame:
    """Incoming keys that staging already stores (exact comparison)."""
    return keys.join(stored_keys(staging), KEY, "left_semi")


def drop_loaded_rows(batch: DataFrame, staging: DataFrame) -> DataFrame:
    """Rows of a dated batch whose key staging does not hold. NULL keys never match, so they
    stay, and repeats inside the batch all stay."""
    return batch.join(stored_keys(staging), KEY, "left_anti").select(*batch.columns)


def has_id(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """One row per job_id: the one with the smallest source_file (NULL last).

    A grouped ``min`` over a struct led by the sort key is combined map-side before the
    shuffle, so an id that fills a large share of the batch costs one partial row per task.
    """
    rest = [c for c in rows.columns if c not in ("job_id", "source_file")]
    ranked = F.struct(
        F.col("source_file").isNull().alias("_nulls_last"),
        F.col("source_file").alias("source_file"),
        *[F.col(c) for c in rest],
    )
    return (
        rows.groupBy("job_id").agg(F.min(ranked).alias("_r"))
        .select("job_id", "_r.source_file", *[F.col(f"_r.{c}").alias(c) for c in rest])
        .select(*rows.columns)
    )


def load_batch(file_rows: DataFrame, staging: DataFrame) -> DataFrame:
    """The rows one dated file adds to staging: ids present, one row per id, new keys only."""
    accepted = file_rows.where(has_id(F.col("job_id")) & F.col("ingestionDate").isNotNull())
    return drop_loaded_rows(one_row_per_id(accepted), staging).select(*STAGING_COLUMNS)


def rows_of_file(snapshots: DataFrame, path) -> DataFrame:
    """Dated rows of one snapshot file; ``path`` is a literal or a scalar column."""
    target = path if isinstance(path, Column) else F.lit(path)
    return dated_rows(snapshots.where(F.col("snapshot_path") == target))


def incremental_load(snapshots: DataFrame, staging: DataFrame, path=None) -> DataFrame:
    """The rows the incremental load appends: those of the newest snapshot file (or ``path``)
    that pass ``load_batch``. A file without a valid date loads nothing."""
    target = latest_snapshot_file(snapshots).scalar() if path is None else path
    return load_batch(rows_of_file(snapshots, target), stored_on_date(staging, target))


def stored_on_date(staging: DataFrame, path) -> DataFrame:
    """Staging rows of the day a snapshot file names: the only partition its keys can hit,
    so on a table partitioned by ingestionDate the probe reads one day."""
    target = path if isinstance(path, Column) else F.lit(path)
    return staging.where(F.col("ingestionDate") == date_from_filename(target))


def load_audit(snapshots: DataFrame, staging: DataFrame, path=None) -> DataFrame:
    """The counts a load reports, over staging as it was before the load: file_date,
    rows_read, null_ids, keys_stored, rows_removed, rows_loaded, table_total."""
    target = latest_snapshot_file(snapshots).scalar() if path is None else path
    rows = rows_of_file(snapshots, target)
    same_day = stored_on_date(staging, target)
    loaded = load_batch(rows, same_day).agg(F.count(F.lit(1))).scalar()
    stored = (
        rows.select(*KEY).where(F.col("job_id").isNotNull() & F.col("ingestionDate").isNotNull())
        .distinct().join(stored_keys(same_day), KEY, "left_semi")
        .agg(F.count(F.lit(1))).scalar()
    )
    before = staging.agg(F.count(F.lit(1))).scalar()
    target_col = target if isinstance(target, Column) else F.lit(target)
    read = F.count(F.lit(1))
    return rows.agg(
        date_from_filename(target_col).alias("file_date"),
        read.alias("rows_read"),
        F.count_if(~has_id(F.col("job_id"))).alias("null_ids"),
        stored.alias("keys_stored"),
        (read - loaded).alias("rows_removed"),
        loaded.alias("rows_loaded"),
        (before + loaded).alias("table_total"),
    )


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """UNION ALL of parsed batches aligned by column name; a column a batch lacks is NULL.
    All posting columns come first in canonical order, then every other column."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    missing = {c: F.lit(None).cast("string") for c in POSTING_COLUMNS if c not in out.columns}
    return order_posting_columns(out.withColumns(missing) if missing else out)


def order_posting_columns(df: DataFrame) -> DataFrame:
    """The posting columns that ``df`` has, in canonical order, then all its other columns."""
    known = [c for c in POSTING_COLUMNS if c in df.columns]
    return df.select(*known, *(F.col(f"`{c}`") for c in df.columns if c not in known))


# --- checks over the stored staging table -------------------------------------------------

def is_legacy_null(col: Column) -> Column:
    """The exact texts an older loader wrote for a missing value."""
    return col.isin(*LEGACY_NULL_TEXTS)


def repair_legacy_nulls(staging: DataFrame) -> DataFrame:
    """Staging rows with the texts None and nan turned back into NULL.

    Rows whose job_id is such a text are left out (the key may not be NULL); every other
    row is kept once per stored copy. Repairing twice equals repairing once.
    """
    cols = [
        F.when(is_legacy_null(F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        for c in POSTING_COLUMNS[1:]
    ]
    return (
        staging.where(~is_legacy_null(F.col("job_id")))
        .select("job_id", *cols, "ingestionDate")
        .select(*STAGING_COLUMNS)
    )


def legacy_id_rows(staging: DataFrame) -> DataFrame:
    """Rows a repair leaves out because their job_id is a legacy NULL text."""
    return staging.where(is_legacy_null(F.col("job_id")))


def days_with_legacy_nulls(staging: DataFrame) -> DataFrame:
    """The days holding at least one legacy NULL text: the partitions a repair rewrites."""
    any_legacy = None
    for c in POSTING_COLUMNS:
        cond = is_legacy_null(F.col(c))
        any_legacy = cond if any_legacy is None else (any_legacy | cond)
    return staging.where(any_legacy).select("ingestionDate").distinct()


def staging_duplicate_keys(staging: DataFrame) -> DataFrame:
    """Keys stored two or more times, with how many copies and how many distinct rows.

    Keys are counted first from the key columns alone; only rows of keys stored more than
    once are then grouped by all 16 columns (NULL equal to NULL), so full rows, descriptions
    included, cross the shuffle only for the repeated keys.
    """
    repeated = (
        staging.groupBy(*KEY).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )
    copies = (
        staging.join(repeated.select(*KEY), KEY, "left_semi")
        .groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*KEY).agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    )
    return repeated.join(copies, KEY).select(
        *KEY, F.col("row_count").cast("bigint").alias("row_count"), "distinct_rows")


def posting_presence(staging: DataFrame) -> DataFrame:
    """Per posting id: first and last day seen, days present and rows stored."""
    per_day = (
        staging.where(~is_legacy_null(F.col("job_id")))
        .groupBy("job_id", "ingestionDate").agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_day.groupBy("job_id").agg(
        F.min("ingestionDate").alias("first_date"),
        F.max("ingestionDate").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("days_seen"),
        F.sum("_n").cast("bigint").alias("row_count"),
    )


def approx_daily_distincts(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, HyperLogLog++ estimates of distinct ids and companies (relative standard
    deviation ``rsd``); the sketches merge map-side, so the whole history is one pass."""
    return staging.groupBy("ingestionDate").agg(
        F.approx_count_distinct("job_id", rsd).cast("double").alias("approx_ids"),
        F.approx_count_distinct("company_name", rsd).cast("double").alias("approx_companies"),
    )


def label_coverage_by_date(staging: DataFrame, labels: DataFrame) -> DataFrame:
    """Per day: rows stored, distinct ids, ids with a label and ids still waiting."""
    per_id = staging.groupBy("ingestionDate", "job_id").agg(F.count(F.lit(1)).alias("_n"))
    labelled = (
        labels.select("job_id").where(F.col("job_id").isNotNull()).distinct()
        .withColumn("_labelled", F.lit(True))
    )
    flagged = per_id.join(labelled, "job_id", "left")
    return (
        flagged.groupBy("ingestionDate").agg(
            F.sum("_n").cast("bigint").alias("staged_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
            F.count_if(F.col("_labelled").isNotNull()).cast("bigint").alias("labelled_ids"),
        )
        .withColumn("pending_ids", F.col("distinct_ids") - F.col("labelled_ids"))
    )


def reposted_postings(staging: DataFrame) -> DataFrame:
    """Postings whose repost text or applicant count changed while the id stayed the same:
    per id (legacy NULL texts left out) with two or more distinct non-NULL values of either,
    the days it was staged, its first and last day, and the number of distinct repost texts
    and applicant counts. Each id is reduced by grouped aggregations that Spark combines
    map-side before the shuffle."""
    values = (
        staging.where(~is_legacy_null(F.col("job_id")))
        .groupBy("job_id").agg(
            F.count_distinct("ingestionDate").cast("bigint").alias("days_seen"),
            F.min("ingestionDate").alias("first_date"),
            F.max("ingestionDate").alias("last_date"),
            F.count_distinct("reposted_info").cast("bigint").alias("repost_texts"),
            F.count_distinct("applicant_count").cast("bigint").alias("applicant_counts"),
        )
    )
    return values.where((F.col("repost_texts") >= 2) | (F.col("applicant_counts") >= 2))


def company_hiring_activity(staging: DataFrame) -> DataFrame:
    """Per company and ISO week (its Monday): postings first seen that week, their mean
    number of days between first and last sighting (both counted), and how many are still
    staged on the newest day.

    A posting's company is the company_name of its first staged row (smallest day, then
    smallest source_file); postings without a company and the legacy NULL texts are left
    out. Postings are reduced to one row each by a grouped minimum before the per-company
    aggregation, so a company with a large share of the rows costs one partial row per task.
    """
    first = F.struct(
        F.col("ingestionDate").alias("day"),
        F.col("source_file").isNull().alias("_nulls_last"),
        F.col("source_file").alias("source"),
        F.col("company_name").alias("company_name"),
    )
    postings = (
        staging.where(~is_legacy_null(F.col("job_id")))
        .groupBy("job_id").agg(F.min(first).alias("_f"), F.max("ingestionDate").alias("last_date"))
        .select("job_id", F.col("_f.day").alias("first_date"), "last_date",
                F.col("_f.company_name").alias("company_name"))
        .where(F.col("company_name").isNotNull())
    )
    newest = staging.agg(F.max("ingestionDate")).scalar()
    return (
        postings.groupBy(
            "company_name",
            F.date_trunc("week", F.col("first_date")).cast("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("new_postings"),
            F.avg(F.datediff("last_date", "first_date") + 1).alias("avg_days_open"),
            F.count_if(F.col("last_date") == newest).cast("bigint").alias("still_open"),
        )
    )


def parse_drift(staging: DataFrame, days: int = 7, limit: float = 0.5) -> DataFrame:
    """Posting fields that are suddenly missing, as when the site changes its pages.

    Per staged day and field: the day's rows, how many lack the field (NULL, blank or a legacy NULL
    text), their ``share``, and ``usual_share``, that of the ``days`` staged days before. ``alert``
    tells that the share rose above ``limit``; the first day has nothing to compare with. All fields
    are counted in one aggregation, so the window sees one row per day and field.
    """
    fields = [name for name in POSTING_COLUMNS if name not in ("job_id", "source_file")]

    def is_missing(name: str) -> Column:
        value = F.col(name)
        return value.isNull() | ~value.rlike(r"(?U)\S") | is_legacy_null(value)

    counts = staging.groupBy("ingestionDate").agg(
        F.count("*").alias("row_count"),
        F.array(*(F.struct(F.lit(name).alias("field"), F.count_if(is_missing(name)).alias("missing"))
                  for name in fields)).alias("fields"))
    before = Window.partitionBy("field").orderBy("ingestionDate").rowsBetween(-days, -1)
    return (counts.select("ingestionDate", "row_count", F.inline("fields"))
            .withColumn("share", F.col("missing") / F.col("row_count"))
            .withColumn("usual_share", F.sum("missing").over(before) / F.sum("row_count").over(before))
            .select("ingestionDate", "field", "row_count", "missing", "share", "usual_share",
                    F.coalesce((F.col("share") > limit) & (F.col("usual_share") <= limit),
                               F.lit(False)).alias("alert")))
