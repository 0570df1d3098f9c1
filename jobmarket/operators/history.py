"""What happened to a posting: its versions over time, and how far it came through the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.labeling import is_real_id
from jobmarket.operators.load import is_legacy_null

TRACKED = ["job_title", "company_name", "location", "employment_type", "experience_level",
           "workplace_type", "application_type", "job_description"]
STAGES = ["cards", "pages", "snapshots", "staging", "labels"]


def posting_history(staging: DataFrame) -> DataFrame:
    """The versions of each posting: runs of staged days on which no tracked column changed.

    A day counts with its row of the smallest source_file; equal ones go to the smallest values. The
    texts an old loader wrote for missing values count as NULL. Days without the posting end no
    version. One row per day and id is left before the window, so a posting never has more rows in
    a task than there are days; copies are merged map-side.
    """
    values = [F.when(~is_legacy_null(F.col(c)), F.col(c)).alias(c) for c in TRACKED]
    days = (staging.where(is_real_id(F.col("job_id")))
            .groupBy("job_id", "ingestionDate")
            .agg(F.min(F.struct("source_file", F.struct(*values).alias("now"))).alias("first"))
            .select("job_id", "ingestionDate", F.col("first.now").alias("now")))
    by_day = Window.partitionBy("job_id").orderBy("ingestionDate")
    before = F.lag("now").over(by_day)
    begins = F.when(before.isNull() | ~before.eqNullSafe(F.col("now")), 1).otherwise(0)
    newest = Window.partitionBy("job_id")
    return (days.withColumn("begins", begins)
            .withColumn("version", F.sum("begins").over(by_day).cast("int"))
            .groupBy("job_id", "version").agg(
                F.min("ingestionDate").alias("valid_from"), F.max("ingestionDate").alias("valid_to"),
                F.count("*").alias("days_seen"), F.min("now").alias("now"))
            .withColumn("is_current", F.col("version") == F.max("version").over(newest))
            .select("job_id", "version", "valid_from", "valid_to", "days_seen", "is_current", "now.*"))


def trace_postings(ids: dict[str, DataFrame]) -> DataFrame:
    """In which stages each posting occurs, and the last of them.

    ``ids`` has a table with a ``job_id`` for each name of ``STAGES``. Every table gives a mark per
    row, and one aggregation, combined map-side, gathers the marks of an id; nothing is joined.
    """
    marked = [ids[stage].select("job_id", F.lit(1 << place).alias("mark"))
              for place, stage in enumerate(STAGES)]
    seen = (reduce(DataFrame.unionByName, marked).where(is_real_id(F.col("job_id")))
            .groupBy("job_id").agg(F.bit_or("mark").alias("marks")))

    def has(place: int) -> Column:
        return F.col("marks").bitwiseAND(1 << place) != 0

    last = F.coalesce(*(F.when(has(place), F.lit(stage))
                        for place, stage in reversed(list(enumerate(STAGES)))))
    return seen.select("job_id", *(has(place).alias(f"in_{stage}") for place, stage in enumerate(STAGES)),
                       last.alias("last_stage"))


def stage_counts(traced: DataFrame) -> DataFrame:
    """How many postings occur in each combination of stages."""
    flags = [f"in_{stage}" for stage in STAGES]
    return traced.groupBy(*flags, "last_stage").agg(F.count("*").alias("postings"))
