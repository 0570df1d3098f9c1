"""Loose JSON exports: validate one object per file and compact them into one table.

The object test is native (see ``jobmarket.functions.json``). The columns of the compacted table are
the keys that occur, found by an aggregation over all files. A column whose values are all texts,
all whole numbers or all booleans gets that type; any other holds each value as text: numbers digit for
digit, objects and lists as compact JSON. So no key and no value is rounded, widened or dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.json import (
    duplicate_keys_allowed,
    single_object,
    strip_bom,
    strip_json_space,
    top_level_keys,
)


def with_object(records: DataFrame) -> DataFrame:
    """Records with ``_obj``, the parsed object, and ``_n``, its number of top-level keys.
    ``_obj`` is NULL unless the text (after one optional byte-order mark and surrounding
    white space) is exactly one JSON object whose top-level keys are all different; keys
    repeated inside nested objects are allowed."""
    text = strip_json_space(strip_bom(F.col("json")))
    with duplicate_keys_allowed(records.sparkSession):
        parsed = records.withColumn("_obj", single_object(text))
    keys = top_level_keys(text)
    unique = F.size(keys) == F.size(F.array_distinct(keys))
    return (
        parsed.withColumn("_obj", F.when(F.col("_obj").isNotNull() & unique, F.col("_obj")))
        .withColumn("_n", F.when(F.col("_obj").isNotNull(), F.size(keys)))
    )


def scan_json_records(records: DataFrame) -> DataFrame:
    """(source_file, accepted, n_keys) for every file."""
    return with_object(records).select(
        "source_file",
        F.col("_obj").isNotNull().alias("accepted"),
        F.col("_n").cast("int").alias("n_keys"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Files that are not single JSON objects, with their text, for the report."""
    return with_object(records).where(F.col("_obj").isNull()).select("source_file", "json")


def _fraction_reader():
    @F.udf("map<string,string>")
    def fractions(text):
        """The numbers with a point or an exponent among an object's values, as written."""
        class Written(str):
            pass

        if text is None:
            return None
        try:
            values = json.loads(text, parse_float=Written, parse_int=len, strict=False)
        except (ValueError, RecursionError):  # these keep the text that Spark gives
            return None
        return {key: str(value) for key, value in values.items() if isinstance(value, Written)}

    return fractions


def accepted_records(records: DataFrame) -> DataFrame:
    """(source_file, values, types) of each accepted file: the text of every value by key, as
    written, and the name of its type. Spark's readers turn 1.10 into 1.1, so Python reads the
    objects that hold such numbers once more."""
    text = strip_json_space(strip_bom(F.col("json")))
    types = F.transform_values(F.from_json(text, "map<string,variant>"), lambda _, v: F.coalesce(
        F.substring_index(F.schema_of_variant(v), "<", 1), F.lit("VOID")))
    fractional = F.exists(F.map_values("types"), lambda t: t.rlike("^(DECIMAL|DOUBLE|FLOAT)"))
    return (
        with_object(records).where(F.col("_obj").isNotNull())
        .select("source_file", text.alias("text"), F.from_json(text, "map<string,string>").alias("values"),
                types.alias("types"))
        .withColumn("written", _fraction_reader()(F.when(fractional, F.col("text"))))
        .select("source_file", F.transform_values("values", lambda key, value: F.coalesce(
            F.element_at("written", key), value)).alias("values"), "types")
    )


def record_columns(accepted: DataFrame) -> list[tuple[str, str]]:
    """Every key that occurs, sorted, with the type of its column. The list is the width of the
    table, so it fits wherever the table's schema does."""
    kinds = F.collect_set(F.when(F.col("type") != "VOID", F.col("type")))
    found = accepted.select(F.explode("types").alias("key", "type")).groupBy("key").agg(
        kinds.alias("kinds")).collect()
    column_type = {("BIGINT",): "bigint", ("BOOLEAN",): "boolean"}
    return sorted((row.key, column_type.get(tuple(row.kinds), "string")) for row in found)


def column_names(keys: list[str]) -> list[str]:
    """Column names for sorted keys: the keys themselves. Spark and most readers take names that
    differ in case only for one, so of such keys all but the first get a number."""
    taken: set[str] = {"source_file"}
    names = []
    for key in keys:
        name, number = key, 2
        while name.lower() in taken and key != "source_file":
            name, number = f"{key}_{number}", number + 1
        taken.add(name.lower())
        names.append(name)
    return names


def compact(accepted: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One row per accepted file: source_file, then a column for every key, NULL where a file
    lacks it. A source_file key in the data replaces the file name."""
    own = F.when(F.map_contains_key("values", F.lit("source_file")), F.element_at(
        "values", F.lit("source_file"))).otherwise(F.col("source_file"))
    return accepted.select(own.alias("source_file"), *(
        F.element_at("values", F.lit(key)).cast(kind).alias(name)
        for (key, kind), name in zip(columns, column_names([key for key, _ in columns]))
        if key != "source_file"))
