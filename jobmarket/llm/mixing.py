"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.order import AT, with_positions, written_in_order
from jobmarket.session import new_run_dir

SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                   most: float = 3.0) -> DataFrame:
    """How much the mix takes from each source.

    ``sizes``: ``source``, ``source_size``, one row per source. Sources in code point order,
    NULL last, get ``weights`` in turn and share the total of all sizes by weight. A target
    stops at ``most`` times its source's size; the excess goes to the others by weight.

    The share per unit of weight at which the targets add up to the total is found directly:
    sources reach their limit in order of limit per weight, so running sums in that order
    tell how many have reached it. One row per source is sorted, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    up_to = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)),
                        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    placed = (sizes.withColumn("weight", turn)
              .withColumn("limit", most * F.col("source_size"))
              .withColumn("full_at", F.col("limit") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("used", F.coalesce(F.sum("limit").over(up_to), F.lit(0.0)))
              .withColumn("rest", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)))
              .withColumn("share", (F.col("total") - F.col("used")) / F.col("rest")))
    # The first source that does not reach its limit sets the share of all that follow; taking
    # further ones as full would only lower it.
    share = F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything)
    return placed.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(share, F.col("full_at")) * F.col("weight")).alias("target"))


def systematic_copies(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                      most: float = 3.0, seed: int = SEED) -> DataFrame:
    """How often each document enters the mix: ``documents`` (``doc_id``, ``source``, ``size``
    and any further columns) with ``source_size``, ``target`` and ``copies``.

    Every document of a source expects target / source_size copies. The expectations are summed
    up along the source and shifted by one offset that depends on source and seed only; a
    document is emitted once for each whole number its interval crosses. Documents are sorted by
    size first, so neighbours are alike and the words taken stay within about one document of
    the target. The sum up to a document is its position times the expectation, and positions
    come from counts per partition, so a source of any size spreads over all tasks.

    A NULL source is a source of its own. Documents of size 0 take part and weigh nothing; a
    source with such documents only, like an empty table, yields no copies. Rows with equal ids
    are sampled one by one.
    """
    ordered = written_in_order(
        documents, F.col("source").asc_nulls_last(), "size",
        F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"))
    folder = new_run_dir(documents.sparkSession, "targets")
    source_targets(sizes, weights, most).write.parquet(folder)
    targets = documents.sparkSession.read.parquet(folder).withColumnRenamed("source", "_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    return (with_positions(ordered, "source", "_position")
            .join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.floor((F.col("_position") + 1) * ratio + offset)
                        - F.floor(F.col("_position") * ratio + offset))
            .drop("_position", "_source", AT))


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``systematic_copies`` as often as it has copies."""
    return (systematic_copies(documents, **options).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
