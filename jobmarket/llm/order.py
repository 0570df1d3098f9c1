"""Rows in a global order, with positions that survive a lost executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.session import new_run_dir

AT = "row_at"


def written_in_order(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """The rows range-partitioned and sorted by ``keys``, written to the shared work folder and
    read back with a column ``row_at`` that grows in this order.

    The upper bits of ``row_at`` are the partition, the lower 33 count from 0 in it. A key of
    any size spreads over partitions as long as further keys tell its rows apart.
    """
    folder = new_run_dir(rows.sparkSession, "ordered")
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn(AT, F.monotonically_increasing_id()).write.parquet(folder))
    return rows.sparkSession.read.parquet(folder)


def with_positions(ordered: DataFrame, group: str, position: str) -> DataFrame:
    """Adds each row's position in its group, from 0, to rows of ``written_in_order`` whose
    first key is ``group``. Only one count per group and partition is shuffled."""
    part = F.shiftright(AT, 33)
    counts = ordered.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min(AT).alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = counts.select("_group", "_part", (
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (ordered.join(shifts, F.col(group).eqNullSafe(F.col("_group"))
                         & (part == F.col("_part")))
            .withColumn(position, F.col(AT) + F.col("_shift"))
            .drop("_group", "_part", "_shift"))
