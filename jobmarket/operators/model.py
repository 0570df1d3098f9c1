"""Calling a language model for each description, as a distributed, paced, fault-isolated step.

A backend is any callable ``prompt -> answer text``; ``label_descriptions`` receives a factory
so that each task builds its own client. Calls run inside ``mapInArrow``: the input is
repartitioned to the wanted concurrency, each task calls the model once per row and sleeps
``delay_seconds`` between calls, so the overall rate is about ``concurrency / delay``. A call
that raises gives a ``model_error`` row and the task goes on; a blank description is not sent
and gives a ``skipped`` row. Each action re-runs the calls, so callers write the result once and
derive everything else from the stored answers. ``answer_in_batches`` does so in small batches, so
that a run that is cut off keeps the answers it paid for.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.schemas import LABEL_BODY_SCHEMA
from jobmarket.session import new_run_dir, ship_with_tasks
from jobmarket.sources.files import read_parquet_or_none

ship_with_tasks(sys.modules[__name__])

RESPONSE_SCHEMA = "job_id string, raw string, status string, error string, responded_at timestamp"
LEDGER_SCHEMA = f"{RESPONSE_SCHEMA}, prompt_sha256 string"
CALLS_PER_BATCH = 50  # of each task: what a lost executor or a stopped run repeats at most

BackendFactory = Callable[[], Callable[[str], str]]


def _caller(factory: BackendFactory, delay_seconds: float):
    def run(batches):
        import datetime
        import time

        import pyarrow as pa

        backend = factory()
        first = True
        for batch in batches:
            ids = batch.column("job_id").to_pylist()
            prompts = batch.column("prompt").to_pylist()
            sendable = batch.column("sendable").to_pylist()
            raw, status, error, when = [], [], [], []
            for prompt, send in zip(prompts, sendable):
                if not send:
                    raw.append(None)
                    status.append("skipped")
                    error.append("blank description")
                else:
                    if not first and delay_seconds > 0:
                        time.sleep(delay_seconds)
                    first = False
                    try:
                        answer = backend(prompt)
                        raw.append(answer)
                        status.append("ok")
                        error.append(None)
                    except Exception as exc:
                        raw.append(None)
                        status.append("model_error")
                        error.append(f"{type(exc).__name__}: {exc}")
                when.append(datetime.datetime.now(datetime.timezone.utc))
            yield pa.RecordBatch.from_pydict({
                "job_id": pa.array(ids, pa.string()),
                "raw": pa.array(raw, pa.string()),
                "status": pa.array(status, pa.string()),
                "error": pa.array(error, pa.string()),
                "responded_at": pa.array(when, pa.timestamp("us", tz="UTC")),
                "prompt_sha256": batch.column("prompt_sha256"),
            })

    return run


def label_descriptions(prompts: DataFrame, backend_factory: BackendFactory,
                       concurrency: int | None = None, delay_seconds: float = 0.0) -> DataFrame:
    """One stored answer per input row: (job_id, raw, status, error, responded_at).

    ``prompts`` holds (job_id, prompt, sendable); rows with ``sendable`` false are recorded
    as skipped without a call. ``concurrency`` caps the number of tasks calling at once.
    """
    return _answers(prompts, backend_factory, concurrency, delay_seconds).drop("prompt_sha256")


def _answers(prompts: DataFrame, backend_factory: BackendFactory, concurrency: int | None,
             delay_seconds: float) -> DataFrame:
    rows = prompts.select("job_id", "prompt", F.col("sendable").cast("boolean"),
                          F.sha2(F.coalesce("prompt", F.lit("")), 256).alias("prompt_sha256"))
    if concurrency:
        rows = rows.repartition(concurrency, "job_id", "prompt")
    return rows.mapInArrow(_caller(backend_factory, delay_seconds), LEDGER_SCHEMA)


def answer_in_batches(prompts: DataFrame, backend_factory: BackendFactory, ledger_path: str,
                      concurrency: int = 4, delay_seconds: float = 0.0,
                      calls_per_batch: int = CALLS_PER_BATCH) -> DataFrame:
    """The stored answers to ``prompts`` (as in ``label_descriptions``), asking for those that the
    ledger lacks.

    The ledger is a table at ``ledger_path``. It grows by one batch at a time, of about
    ``concurrency * calls_per_batch`` prompts. A run that starts again with the same ledger sends
    only prompts without a stored answer; failed calls are sent again. Returns one row per posting
    and prompt, its latest.
    """
    spark = prompts.sparkSession
    asked = prompts.withColumn("prompt_sha256", F.sha2(F.coalesce("prompt", F.lit("")), 256))
    key = ["job_id", "prompt_sha256"]
    stored = read_parquet_or_none(spark, ledger_path, LEDGER_SCHEMA)
    if stored is not None:
        asked = asked.join(stored.where("status != 'model_error'").select(*key), key, "left_anti")
    todo_path = new_run_dir(spark, "prompts")
    asked.write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    n_batches = -(-todo.count() // (concurrency * calls_per_batch))
    for number in range(n_batches):
        batch = todo.where(F.pmod(F.xxhash64(*key), F.lit(n_batches)) == number)
        _answers(batch, backend_factory, concurrency, delay_seconds).write.mode("append").parquet(
            ledger_path)
    ledger = read_parquet_or_none(spark, ledger_path, LEDGER_SCHEMA)
    if ledger is None:
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    wanted = prompts.select("job_id", F.sha2(F.coalesce("prompt", F.lit("")), 256).alias("prompt_sha256"))
    latest = F.max_by(F.struct("raw", "status", "error", "responded_at"), "responded_at")
    return ledger.join(wanted, key, "left_semi").groupBy(*key).agg(latest.alias("answer")).select(
        "job_id", "answer.*")


def _empty_answer(dtype):
    from pyspark.sql import types as T

    if isinstance(dtype, T.StructType):
        return {f.name: _empty_answer(f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return []
    return None


class TemplateBackend:
    """A stand-in model for dry runs: answers every prompt with a complete label whose
    lists are empty and scalars null, so the whole labelling flow can run without a model."""

    def __init__(self):
        self.answer = json.dumps(_empty_answer(LABEL_BODY_SCHEMA))

    def __call__(self, prompt: str) -> str:
        return self.answer
