"""Labelling queries over a table folder, and the labelling jobs (model and offline).

The model job stores its raw answers batch by batch before anything is parsed, so a later action or
a run that starts again never repeats a stored call; labels, rejects and counts are all read back
from the stored answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.labels import label_text
from jobmarket.operators import evaluation as EV
from jobmarket.operators import labeling as LB
from jobmarket.operators import tagging as TG
from jobmarket.operators.model import CALLS_PER_BATCH, TemplateBackend, answer_in_batches
from jobmarket.schemas import LABEL_BODY_SCHEMA, LABEL_SCHEMA
from jobmarket.session import new_run_dir, table_path
from jobmarket.sources import tables


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return tables.job_labels(spark, root, missing_ok=True)


def pending_job_ids(spark: SparkSession, root: str) -> DataFrame:
    return LB.pending_job_ids(tables.staging_postings(spark, root), _labels(spark, root))


def fetch_pending_descriptions(spark: SparkSession, root: str) -> DataFrame:
    staging = tables.staging_postings(spark, root)
    return LB.fetch_pending_descriptions(staging, LB.pending_job_ids(staging, _labels(spark, root)))


def build_label_prompt(spark: SparkSession, root: str) -> DataFrame:
    staging = tables.staging_postings(spark, root)
    return LB.build_label_prompt(LB.pending_descriptions(staging, _labels(spark, root)))


def parse_label_json(spark: SparkSession, root: str) -> DataFrame:
    return LB.parse_label_json(tables.model_responses(spark, root))


def label_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """Labels and rejects of the stored answers, written to a fresh run folder; returns the
    labels as written, in text form (one per labelled id)."""
    run_dir = new_run_dir(spark, "label-responses")
    run_label_responses(spark, tables.model_responses(spark, root), f"{run_dir}/tables", run_dir)
    return LB.with_text(spark.read.parquet(f"{run_dir}/labels"))


def conform_labels(spark: SparkSession, root: str) -> DataFrame:
    return LB.with_text(LB.conform_labels(tables.job_labels(spark, root)))


def label_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return LB.label_run_summary(tables.staging_postings(spark, root), _labels(spark, root),
                                tables.model_responses(spark, root))


def duplicate_label_report(spark: SparkSession, root: str) -> DataFrame:
    return LB.duplicate_label_report(tables.job_labels(spark, root))


def export_labels_json(spark: SparkSession, root: str) -> DataFrame:
    """The label table written as JSON Lines to a fresh run folder; returns the lines of the
    files with their ids."""
    out = f"{new_run_dir(spark, 'label-export')}/labels"
    write_label_export(spark, root, out)
    lines = spark.read.option("lineSep", "\n").text(out)
    return lines.select(F.get_json_object("value", "$.job_id").alias("job_id"),
                        F.col("value").alias("json"))


def _newest(spark: SparkSession, root: str) -> DataFrame:
    return LB.newest_descriptions(tables.staging_postings(spark, root))


def tag_skills(spark: SparkSession, root: str) -> DataFrame:
    return TG.tag_terms(_newest(spark, root), tables.label_vocabulary(spark, root))


def extract_experience_years(spark: SparkSession, root: str) -> DataFrame:
    return TG.extract_experience_years(_newest(spark, root))


def label_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Answers of the stand-in template model for every staged description, labelled or not, read
    from the ledger of a fresh run folder."""
    return answer_in_batches(description_inputs(tables.staging_postings(spark, root)),
                             TemplateBackend, f"{new_run_dir(spark, 'answers')}/ledger",
                             spark.sparkContext.defaultParallelism, calls_per_batch=5_000)


def evaluate_model_job(spark: SparkSession, root: str) -> DataFrame:
    """How well the stored answers agree with the accepted labels, per field."""
    return EV.evaluate_model(tables.model_responses(spark, root), tables.job_labels(spark, root))


# --- model inputs and the model job ------------------------------------------------------

def description_inputs(staging: DataFrame, prompt: str | None = None) -> DataFrame:
    """(job_id, prompt, sendable) per distinct description of each posting, so that a text
    staged on many days is sent once; blank ones give one row marked not sendable."""
    text = F.when(LB.has_text(F.col("job_description")), F.col("job_description"))
    descriptions = staging.select("job_id", text.alias("job_description")).distinct()
    return LB.build_label_prompt(descriptions, prompt).select(
        "job_id", "prompt", F.col("prompt").isNotNull().alias("sendable"))


def model_inputs(staging: DataFrame, labels: DataFrame, prompt: str | None = None) -> DataFrame:
    """(job_id, prompt, sendable) per pending id: the prompt over its newest non-blank
    description, or a row marked not sendable when it has none."""
    pending = LB.pending_job_ids(staging, labels)
    prompts = LB.build_label_prompt(LB.newest_descriptions(staging), prompt)
    return (
        pending.join(prompts, "job_id", "left")
        .select("job_id", "prompt", F.col("prompt").isNotNull().alias("sendable"))
    )


def run_incremental_label(spark: SparkSession, root: str, backend_factory=TemplateBackend,
                          concurrency: int = 4, delay_seconds: float = 0.0,
                          prompt: str | None = None, out_root: str | None = None,
                          run_dir: str | None = None, ledger_path: str | None = None,
                          calls_per_batch: int = CALLS_PER_BATCH) -> dict:
    """Label every pending posting once and append the accepted labels.

    Model calls go through the ledger at ``ledger_path`` (default: ``label_answers`` under
    ``out_root``), which keeps every batch of answers: a run that was stopped starts again without
    repeating a stored call. Then follow ``model_responses`` (the run's answers), classification, conformed labels appended to ``job_labels`` and the
    rest written to ``label_rejects``, all under ``out_root`` (default: ``root``). Failed
    ids stay unlabelled, so the next run retries them and only them. Returns the run's
    counts; the run's accepted labels stay readable under ``<run_dir>/labels``.
    """
    out_root = out_root or root
    staging = tables.staging_postings(spark, root)
    labels = _labels(spark, root)
    run_dir = run_dir or new_run_dir(spark, "label-run")
    answers = answer_in_batches(
        model_inputs(staging, labels, prompt), backend_factory,
        ledger_path or table_path(out_root, "label_answers"), concurrency, delay_seconds,
        calls_per_batch)
    return run_label_responses(spark, answers, out_root, run_dir)


def run_label_responses(spark: SparkSession, answers: DataFrame, out_root: str,
                        run_dir: str | None = None) -> dict:
    """Store answers, then append the labels they give to ``job_labels`` and the failed ones,
    with their outcome and error, to ``label_rejects``, all under ``out_root``.

    The answers are stored before anything is parsed, and only the stored ones are read. Returns
    the counts of ``outcome_counts`` and the labels appended; the run's own labels and rejects
    stay readable under ``run_dir``.
    """
    run_dir = run_dir or new_run_dir(spark, "label-responses")
    answers.write.parquet(f"{run_dir}/responses")
    stored = spark.read.parquet(f"{run_dir}/responses")
    stored.write.mode("append").parquet(table_path(out_root, "model_responses"))
    LB.classified(stored).write.parquet(f"{run_dir}/classified")
    classified_answers = spark.read.parquet(f"{run_dir}/classified")
    LB.accepted_labels(stored).write.parquet(f"{run_dir}/labels")
    LB.rejected_responses(classified_answers).write.parquet(f"{run_dir}/rejects")
    new_labels = spark.read.parquet(f"{run_dir}/labels")
    new_labels.write.mode("append").parquet(table_path(out_root, "job_labels"))
    spark.read.parquet(f"{run_dir}/rejects").write.mode("append").parquet(
        table_path(out_root, "label_rejects"))
    counts = LB.outcome_counts(stored).first().asDict()
    counts["labelled"] = new_labels.count()
    return counts


def incremental_label_job(spark: SparkSession, root: str) -> DataFrame:
    """One labelling run with the stand-in template model over the tables of ``root``,
    its outputs written to a fresh run folder; returns the labels it appended, in text
    form."""
    run_dir = new_run_dir(spark, "label-run")
    run_incremental_label(spark, root, TemplateBackend,
                          concurrency=spark.sparkContext.defaultParallelism,
                          out_root=f"{run_dir}/tables", run_dir=run_dir, calls_per_batch=5_000)
    return LB.with_text(spark.read.parquet(f"{run_dir}/labels"))


# --- the offline labeller ----------------------------------------------------------------


def offline_labels(staging: DataFrame, labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Label records for pending ids from the vocabulary and the stated years.

    Each list at a vocabulary path holds the terms found in the newest description, sorted
    and distinct; other lists are []; years come from ``extract_experience_years``; every
    other scalar is NULL. The per-id terms are gathered into one map of path to terms, so
    building the record needs no join per path.
    """
    descriptions = LB.pending_descriptions(staging, labels)
    found = (
        TG.tag_terms(descriptions, vocabulary)
        .groupBy("job_id", "path").agg(F.array_sort(F.collect_set("term")).alias("terms"))
        .groupBy("job_id").agg(F.map_from_entries(F.collect_list(F.struct("path", "terms")))
                               .alias("_tags"))
    )
    years = TG.extract_experience_years(descriptions)
    rows = descriptions.select("job_id").join(found, "job_id", "left").join(years, "job_id", "left")

    def build(dtype, prefix: str):
        fields = []
        for f in dtype.fields:
            path = f"{prefix}{f.name}"
            if isinstance(f.dataType, T.StructType):
                value = build(f.dataType, path + ".")
            elif isinstance(f.dataType, T.ArrayType):
                value = F.coalesce(F.element_at(F.col("_tags"), F.lit(path)),
                                   F.array().cast("array<string>"))
            elif f.name == "experience_years_min":
                value = F.col("years_min")
            elif f.name == "experience_years_max":
                value = F.col("years_max")
            elif f.name == "experience_description":
                value = F.col("matched_text")
            else:
                value = F.lit(None).cast(f.dataType)
            fields.append(value.cast(f.dataType).alias(f.name))
        return F.struct(*fields)

    return rows.select(
        *[build(f.dataType, f.name + ".").alias(f.name) for f in LABEL_BODY_SCHEMA.fields],
        "job_id",
    )


def offline_label_job(spark: SparkSession, root: str) -> DataFrame:
    """One run of the offline labeller over the tables of ``root``, its output written to a
    fresh run folder; returns the labels it appended, in text form."""
    run_dir = new_run_dir(spark, "offline-label")
    run_offline_label(spark, root, f"{run_dir}/tables", f"{run_dir}/labels")
    return LB.with_text(spark.read.parquet(f"{run_dir}/labels"))


def run_offline_label(spark: SparkSession, root: str, out_root: str | None = None,
                      run_dir: str | None = None) -> int:
    """Append offline labels for every pending id to the label table under ``out_root``
    (default: ``root``, where a second run appends nothing). ``run_dir`` keeps this run's."""
    recs = offline_labels(tables.staging_postings(spark, root), _labels(spark, root),
                          tables.label_vocabulary(spark, root))
    run_dir = run_dir or new_run_dir(spark, "offline-label")
    recs.select(*LABEL_SCHEMA.fieldNames()).write.parquet(run_dir)
    fixed = spark.read.parquet(run_dir)
    n = fixed.count()
    if n:
        fixed.write.mode("append").parquet(table_path(out_root or root, "job_labels"))
    return n


def write_label_export(spark: SparkSession, root: str, out_path: str) -> None:
    """Export the label table as UTF-8 JSON Lines, nulls kept, non-ASCII text as itself."""
    (tables.job_labels(spark, root)
     .select(*LABEL_SCHEMA.fieldNames())
     .write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8")
     .json(out_path))


def restore_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Labels found only in backup files, written to a fresh run folder; returns them in text form,
    each with its file."""
    run_dir = new_run_dir(spark, "restored-labels")
    run_restore_labels(spark, root, f"{run_dir}/tables", run_dir)
    return spark.read.parquet(f"{run_dir}/labels").select(
        "job_id", "source_file", label_text().alias("label"))


def run_restore_labels(spark: SparkSession, root: str, out_root: str | None = None,
                       run_dir: str | None = None) -> dict:
    """Append the labels that only the backup files of ``root`` hold to the label table under
    ``out_root`` (default: ``root``, where a second run appends nothing).

    Under ``run_dir`` stay this run's ``labels`` and ``rejects``, the files that are no backups,
    with the reason. Returns the number of both.
    """
    run_dir = run_dir or new_run_dir(spark, "restored-labels")
    LB.label_backups(tables.json_files(spark, root)).write.parquet(f"{run_dir}/files")
    files = spark.read.parquet(f"{run_dir}/files")
    rejects = files.where("reason is not null").select("source_file", "reason")
    rejects.write.parquet(f"{run_dir}/rejects")
    LB.restored_labels(files, _labels(spark, root)).write.parquet(f"{run_dir}/labels")
    restored = spark.read.parquet(f"{run_dir}/labels")
    counts = {"restored": restored.count(), "rejected": rejects.count()}
    if counts["restored"]:
        restored.select(*LABEL_SCHEMA.fieldNames()).write.mode("append").parquet(
            table_path(out_root or root, "job_labels"))
    return counts
