"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``, both long): ``node`` and ``component``, the
    smallest node that can be reached. Nodes without a link to another node are absent.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones and itself. Each pass is written to the shared
    work folder, so plans stay short and a lost executor repeats one pass at most. The number
    of passes grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def stored(edges: DataFrame, name: str) -> DataFrame:
        edges.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))

    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    step, before = 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(both.join(smallest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct(), f"large-{step}")
        small = large.join(smallest(large), "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                              F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = stored(small.where("a != b").distinct(), f"small-{step}")
        # The passes keep the components; a star for each is the only state that stays as it is.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        step, before = step + 1, state
