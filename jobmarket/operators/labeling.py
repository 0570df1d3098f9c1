"""Labelling postings: what is pending, what the model is asked, and what its answers hold.

The label table holds one nested record per accepted answer. Model calls are side effects, so
the raw answers are stored first and everything else (accepted labels, rejects, counts) is
derived from the stored answers with native expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.json import (
    duplicate_keys_allowed,
    single_object,
    strip_bom,
    strip_json_space,
    variant_type,
)
from jobmarket.functions.labels import conformed_label_columns, label_text
from jobmarket.operators.json_records import with_object
from jobmarket.schemas import LABEL_BODY_SCHEMA, LABEL_STRUCTS, LEGACY_NULL_TEXTS

def has_text(col: Column) -> Column:
    """Not NULL and holding at least one non-white-space character (Unicode)."""
    return col.isNotNull() & col.rlike(r"(?U)\S")


def is_real_id(col: Column) -> Column:
    """A usable posting id: not NULL, not empty, not a legacy NULL text."""
    return col.isNotNull() & (col != F.lit("")) & ~col.isin(*LEGACY_NULL_TEXTS)


def labelled_ids(labels: DataFrame) -> DataFrame:
    return labels.select("job_id").where(F.col("job_id").isNotNull()).distinct()


def pending_job_ids(staging: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct staged ids with no label yet (exact comparison)."""
    staged = staging.select("job_id").where(is_real_id(F.col("job_id"))).distinct()
    return staged.join(labelled_ids(labels), "job_id", "left_anti")


def fetch_pending_descriptions(staging: DataFrame, pending: DataFrame) -> DataFrame:
    """Every staging row of a pending id, on every date, blank descriptions included."""
    return (
        staging.select("job_id", "ingestionDate", "job_description")
        .join(pending, "job_id", "left_semi")
    )


def newest_descriptions(staging: DataFrame) -> DataFrame:
    """(job_id, job_description): per id, the non-blank description of its newest day.

    Ties go to the smallest source_file, then the smallest description. The choice is a
    grouped ``min`` over a struct led by the sort keys, which Spark combines map-side, so an
    id staged on many days or copied many times shuffles one partial row per task.
    """
    ranked = F.struct(
        (-F.unix_date("ingestionDate")).alias("_day"),
        F.col("source_file").isNull().alias("_nulls_last"),
        F.col("source_file").alias("_source"),
        F.col("job_description").alias("job_description"),
    )
    return (
        staging.where(is_real_id(F.col("job_id")) & has_text(F.col("job_description")))
        .groupBy("job_id").agg(F.min(ranked).alias("_r"))
        .select("job_id", F.col("_r.job_description").alias("job_description"))
    )


def pending_descriptions(staging: DataFrame, labels: DataFrame) -> DataFrame:
    """Newest description of each pending id; ids without one give no row."""
    return newest_descriptions(staging).join(
        pending_job_ids(staging, labels), "job_id", "left_semi")


# --- the prompt --------------------------------------------------------------------------

def _skeleton(dtype: T.DataType):
    if isinstance(dtype, T.StructType):
        return {f.name: _skeleton(f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return ["string"]
    if isinstance(dtype, T.LongType):
        return "integer or null"
    if isinstance(dtype, T.BooleanType):
        return "true, false or null"
    return "string or null"


def label_prompt(schema: T.StructType = LABEL_BODY_SCHEMA) -> str:
    """Instruction text generated from the label schema; the description follows it."""
    shape = json.dumps({f.name: _skeleton(f.dataType) for f in schema.fields}, indent=2)
    return (
        "You label job postings. Read the job description at the end and answer with one "
        "JSON object, and nothing else, that has exactly this shape. Every key must be "
        "present. Lists hold short standard names, each once; use [] when the posting names "
        "none. Use null for a fact the posting does not state. Counts of years and days are "
        "whole numbers.\n\n"
        f"{shape}\n\nJob description:\n"
    )


def build_label_prompt(descriptions: DataFrame, prompt: str | None = None) -> DataFrame:
    """(job_id, prompt): the instruction text followed directly by the description."""
    text = label_prompt() if prompt is None else prompt
    return descriptions.select("job_id", F.concat(F.lit(text), F.col("job_description"))
                               .alias("prompt"))


# --- classifying stored answers -----------------------------------------------------------

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _type_ok(dtype: T.DataType, t: Column) -> Column:
    """Whether a JSON value whose variant type name is ``t`` fits ``dtype``; NULL type
    names (absent keys) and VOID (explicit null) always fit."""
    if isinstance(dtype, T.StructType):
        good = t.startswith("OBJECT")
    elif isinstance(dtype, T.ArrayType):
        good = t.isin("ARRAY<STRING>", "ARRAY<VOID>")
    elif isinstance(dtype, T.LongType):
        good = t.isin(*_INTEGER_TYPES)
    elif isinstance(dtype, T.BooleanType):
        good = t == F.lit("BOOLEAN")
    else:
        good = t == F.lit("STRING")
    return t.isNull() | (t == F.lit("VOID")) | good


def _all_types_ok(v: Column, schema: T.StructType, prefix: str = "$") -> Column:
    checks = []
    for field in schema.fields:
        path = f"{prefix}.{field.name}"
        t = variant_type(F.try_variant_get(v, path, "variant"))
        checks.append(_type_ok(field.dataType, t))
        if isinstance(field.dataType, T.StructType):
            checks.append(_all_types_ok(v, field.dataType, path))
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def classified(responses: DataFrame) -> DataFrame:
    """Stored answers with their outcome: skipped or model_error as recorded; else
    invalid_json unless the trimmed text is one JSON object; else schema_error when a present
    value has the wrong type; else ok.

    The text is parsed once into a column, and the type checks read that column, so each
    answer is parsed once however many fields are checked. A repeated key is valid JSON;
    its last value counts, as when the label is read.
    """
    with duplicate_keys_allowed(responses.sparkSession):
        parsed = responses.withColumn("_obj", single_object(strip_json_space(F.col("raw"))))
    status, obj = F.col("status"), F.col("_obj")
    outcome = (
        F.when(status == F.lit("skipped"), F.lit("skipped"))
        .when(status == F.lit("model_error"), F.lit("model_error"))
        .when(obj.isNull(), F.lit("invalid_json"))
        .when(~_all_types_ok(obj, LABEL_BODY_SCHEMA), F.lit("schema_error"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("outcome", outcome).drop("_obj")


def parse_label_json(responses: DataFrame) -> DataFrame:
    """(job_id, responded_at, outcome) for every stored answer, repeats included."""
    return classified(responses).select("job_id", "responded_at", "outcome")


def parsed_label(raw: Column) -> Column:
    """The seven label structs read from an accepted answer; unknown keys are dropped."""
    return F.from_json(strip_json_space(raw), LABEL_BODY_SCHEMA)


def accepted_labels(responses: DataFrame) -> DataFrame:
    """One conformed label record per id: its latest usable answer (job_id from the row).

    The latest usable answer is chosen by ``max_by`` over answers masked to the usable ones,
    an aggregate that Spark combines map-side. Filtering on the outcome instead would let
    the optimizer push the filter below the parse and repeat the parse in every type check.
    """
    ok = F.col("outcome") == F.lit("ok")
    latest = (
        classified(responses)
        .groupBy("job_id")
        .agg(F.max_by(F.when(ok, F.col("raw")), F.when(ok, F.col("responded_at"))).alias("raw"))
        .where(F.col("raw").isNotNull())
    )
    return (
        latest.select("job_id", parsed_label(F.col("raw")).alias("_l"))
        .select(*conformed_label_columns(prefix="_l."), "job_id")
    )


def rejected_responses(classified_answers: DataFrame) -> DataFrame:
    """Answers that give no label, from stored answers that already carry their outcome."""
    return (
        classified_answers.where(F.col("outcome") != "ok")
        .select("job_id", "responded_at", "outcome", "error", "raw")
    )


def with_text(labels: DataFrame) -> DataFrame:
    """(job_id, label) with the record in its JSON text form."""
    return labels.select("job_id", label_text().alias("label"))


def conform_labels(labels: DataFrame) -> DataFrame:
    """Every label row with no NULL struct or list anywhere; scalars and job_id unchanged."""
    return labels.select(*conformed_label_columns(), "job_id")


def duplicate_label_report(labels: DataFrame) -> DataFrame:
    """Ids labelled two or more times, with how many rows and how many distinct labels.

    Ids are counted first; only labels of ids with two or more rows are then grouped by
    their text form (equal labels have equal text: field by field, NULL equal to NULL, lists
    in order), so full labels cross the shuffle only for repeated ids.
    """
    with_id = labels.where(F.col("job_id").isNotNull())
    repeated = (
        with_id.groupBy("job_id").agg(F.count(F.lit(1)).alias("label_rows"))
        .where(F.col("label_rows") >= 2)
    )
    distinct = (
        with_id.join(repeated.select("job_id"), "job_id", "left_semi")
        .groupBy("job_id", label_text().alias("_label")).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("job_id").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_labels"))
    )
    return repeated.join(distinct, "job_id").select(
        "job_id", F.col("label_rows").cast("bigint").alias("label_rows"), "distinct_labels")


def label_json_lines(labels: DataFrame) -> DataFrame:
    """(job_id, json): each label row as one JSON object, the seven structs then job_id,
    every field present and NULL written as null."""
    record = F.struct(*[F.col(n) for n in LABEL_STRUCTS], F.col("job_id"))
    return labels.select("job_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def outcome_counts(responses: DataFrame) -> DataFrame:
    """One row of answer counts per outcome; calls counts every answer that was sent."""
    o = F.col("outcome")
    return parse_label_json(responses).agg(
        F.count_if(o == "ok").alias("ok"),
        F.count_if(o == "skipped").alias("skipped"),
        F.count_if(o == "model_error").alias("model_errors"),
        F.count_if(o == "invalid_json").alias("invalid_json"),
        F.count_if(o == "schema_error").alias("schema_errors"),
        F.count_if(o != "skipped").alias("calls"),
    )


def label_run_summary(staging: DataFrame, labels: DataFrame, responses: DataFrame) -> DataFrame:
    """One row of labelling bookkeeping: ids pending, descriptions fetched, answers per
    outcome, model calls and labels stored."""
    pending = pending_job_ids(staging, labels)
    ids_pending = pending.agg(F.count(F.lit(1))).scalar()
    fetched = fetch_pending_descriptions(staging, pending).agg(F.count(F.lit(1))).scalar()
    labelled = accepted_labels(responses).agg(F.count(F.lit(1))).scalar()
    return outcome_counts(responses).select(
        ids_pending.alias("ids_pending"), fetched.alias("rows_fetched"),
        "ok", "skipped", "model_errors", "invalid_json", "schema_errors", "calls",
        labelled.alias("labelled"),
    )


# --- labels in backup files ------------------------------------------------------------------

def label_backups(records: DataFrame) -> DataFrame:
    """Exported JSON files (``source_file``, ``json``) judged as label backups: ``job_id`` and
    ``raw``, the record's text, and ``reason`` where a file is none.

    A backup is one JSON object with a usable id, text or whole number, and at least one label
    part, in which every label value has the right type. Write the result before filtering by
    ``reason``, or each use parses the files again.
    """
    text = strip_json_space(strip_bom(F.col("json")))
    parsed = with_object(records)
    obj = F.col("_obj")

    def type_at(name: str) -> Column:
        return variant_type(F.try_variant_get(obj, f"$.{name}", "variant"))

    written = F.element_at(F.from_json(text, "map<string,string>"), F.lit("job_id"))
    is_id = F.when(type_at("job_id") == "STRING", has_text(written) & is_real_id(written)).otherwise(
        written.rlike("^-?[0-9]+$"))
    has_part = F.greatest(*(F.coalesce(type_at(name).startswith("OBJECT"), F.lit(False))
                            for name in LABEL_STRUCTS))
    reason = (F.when(obj.isNull(), "not_one_object").when(~has_part, "no_label")
              .when(~_all_types_ok(obj, LABEL_BODY_SCHEMA), "wrong_type")
              .when(~F.coalesce(is_id, F.lit(False)), "no_job_id"))
    return parsed.select("source_file", written.alias("job_id"), text.alias("raw"),
                         reason.alias("reason"))


def restored_labels(backups: DataFrame, labels: DataFrame) -> DataFrame:
    """Conformed labels, with their ``source_file``, of the ids in ``label_backups`` that have none
    yet; of several backups the one with the smallest file name counts."""
    first = F.min(F.struct("source_file", "raw")).alias("first")
    return (backups.where("reason is null").groupBy("job_id").agg(first)
            .join(labelled_ids(labels), "job_id", "left_anti")
            .select("job_id", "first.source_file", parsed_label(F.col("first.raw")).alias("_l"))
            .select(*conformed_label_columns(prefix="_l."), "job_id", "source_file"))
