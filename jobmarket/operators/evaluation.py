"""How well a labelling model agrees with accepted labels, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.labels import label_text
from jobmarket.operators.cleaning import trim_space
from jobmarket.operators.labeling import classified, parsed_label
from jobmarket.schemas import LABEL_BODY_SCHEMA, LABEL_STRUCTS, leaf_paths


def leaf_values(path: str, dtype: T.DataType) -> Column:
    """The set of values that a label holds at a leaf: texts trimmed and in lower case, blank and
    NULL ones left out."""
    held = F.col(path) if isinstance(dtype, T.ArrayType) else F.array(F.col(path).cast("string"))
    texts = F.transform(F.coalesce(held, F.array().cast("array<string>")),
                        lambda x: F.lower(trim_space(x)))
    return F.array_distinct(F.filter(texts, lambda x: x.isNotNull() & (x != "")))


def leaf_sets() -> Column:
    """The values of every leaf of a label, with its path, in schema order."""
    return F.array(*(F.struct(F.lit(path).alias("path"), leaf_values(path, dtype).alias("held"))
                     for path, dtype in leaf_paths(LABEL_BODY_SCHEMA)))


def evaluate_model(responses: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision, recall and agreement of stored answers per leaf of the label schema.

    Every usable answer meets each distinct label of its posting. Equal answers to a posting are
    compared once and counted as often as they occur, so repeated runs cost nothing. The sizes of
    the compared sets are added up map-side; only one row per leaf is shuffled.
    """
    answers = (classified(responses)
               .groupBy("job_id", "raw").agg(F.count_if(F.col("outcome") == "ok").alias("times"))
               .where("times > 0").select("job_id", "times", parsed_label(F.col("raw")).alias("label"))
               .select("job_id", "times", "label.*"))
    distinct = (labels.where(F.col("job_id").isNotNull()).groupBy("job_id", label_text().alias("text"))
                .agg(F.first(F.struct(*LABEL_STRUCTS)).alias("label")).select("job_id", "label.*"))
    pairs = answers.select("job_id", "times", leaf_sets().alias("answer")).join(
        distinct.select("job_id", leaf_sets().alias("label")), "job_id")
    leaves = pairs.select("times", F.inline(F.zip_with("answer", "label", lambda a, b: F.struct(
        a["path"].alias("path"), a["held"].alias("answer"), b["held"].alias("label")))))
    shared = F.size(F.array_intersect("answer", "label"))
    sizes = leaves.select("path", "times", F.size("answer").alias("p"), F.size("label").alias("r"),
                          shared.alias("c"))
    times = F.col("times")
    sums = sizes.groupBy("path").agg(
        F.sum("times").alias("pairs"),
        F.sum(F.when((F.col("p") == F.col("c")) & (F.col("r") == F.col("c")), times).otherwise(0))
        .alias("agreeing"),
        F.sum(times * F.col("p")).alias("predicted"), F.sum(times * F.col("r")).alias("reference"),
        F.sum(times * F.col("c")).alias("common"))
    every = labels.sparkSession.createDataFrame(
        [(path,) for path, _ in leaf_paths(LABEL_BODY_SCHEMA)], "path string")
    counts = ["pairs", "agreeing", "predicted", "reference", "common"]
    return (every.join(sums, "path", "left").select(
        "path", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts))
        .select("path", *counts,
                F.try_divide("common", "predicted").alias("precision"),
                F.try_divide("common", "reference").alias("recall"),
                F.try_divide(2 * F.col("common"), F.col("predicted") + F.col("reference")).alias("f1")))
