"""Jobs over made-up rows with results written out by hand."""

import datetime
import json
import os
import tempfile

import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken.load import load_tiktoken_bpe

from jobmarket.functions import tokens
from jobmarket.operators import cleaning, evaluation, history, training
from jobmarket.operators.model import answer_in_batches
from jobmarket.schemas import LABEL_SCHEMA, STAGING_SCHEMA, leaf_paths


def day(text):
    return datetime.date.fromisoformat(f"2025-{text}")


def staged(spark, *rows):
    """Staged postings from dictionaries; other columns are NULL."""
    return spark.createDataFrame(
        [tuple(row.get(name) for name in STAGING_SCHEMA.fieldNames()) for row in rows], STAGING_SCHEMA)


def label(job_id, **leaves):
    """A label with some leaves set, named by their last part; the rest is NULL."""
    def build(dtype):
        return tuple(build(f.dataType) if isinstance(f.dataType, T.StructType) else leaves.get(f.name)
                     for f in dtype.fields)
    return (*build(T.StructType(LABEL_SCHEMA.fields[:-1])), job_id)


def test_posting_history(spark):
    def row(job, on, title, source="a", **more):
        return {"job_id": job, "ingestionDate": day(on), "job_title": title, "source_file": source, **more}

    staging = staged(
        spark, row("1", "03-01", "Engineer"), row("1", "03-01", "Ignored", "b"), row("1", "03-02", "Engineer"),
        row("1", "03-02", "Engineer"), row("1", "03-09", "Engineer", "z", applicant_count="9"),
        row("1", "03-10", "None"), row("1", "03-11", None), row("1", "03-12", "Engineer"),
        row("2", "03-05", "B", None), row("2", "03-05", "A", "a"), row("None", "03-01", "x"), row("", "03-01", "x"))
    got = [tuple(r)[:7] for r in history.posting_history(staging).orderBy("job_id", "version").collect()]
    assert got == [
        ("1", 1, day("03-01"), day("03-09"), 3, False, "Engineer"),
        ("1", 2, day("03-10"), day("03-11"), 2, False, None),
        ("1", 3, day("03-12"), day("03-12"), 1, True, "Engineer"),
        ("2", 1, day("03-05"), day("03-05"), 1, True, "B")]


def test_trace_postings(spark):
    ids = {"cards": ["1", "2", "2", None, ""], "pages": ["1", "nan"], "snapshots": [], "staging": ["1", "3"],
           "labels": ["3", "4", "None"]}
    traced = history.trace_postings({stage: spark.createDataFrame([(x,) for x in found], "job_id string")
                                     for stage, found in ids.items()})
    assert sorted(map(tuple, traced.collect())) == [
        ("1", True, True, False, True, False, "staging"), ("2", True, False, False, False, False, "cards"),
        ("3", False, False, False, True, True, "labels"), ("4", False, False, False, False, True, "labels")]
    assert history.stage_counts(traced).agg(F.sum("postings")).first()[0] == 4


def test_evaluate_model(spark):
    answer = json.dumps({"job_summary": {"role_title": " data ENGINEER", "visa_sponsorship": True},
                         "benefits": {"paid_time_off_days": 25, "learning_platforms": ["B", "a", "A ", ""]}})
    responses = spark.createDataFrame(
        [("1", answer, "ok", None), ("1", answer, "ok", None), ("1", "{oops", "ok", None),
         ("2", None, "model_error", "x"), ("3", "{}", "ok", None)],
        "job_id string, raw string, status string, error string").withColumn(
            "responded_at", F.current_timestamp())
    first = label("1", role_title="Data Engineer", paid_time_off_days=24, learning_platforms=["a", "c", None])
    labels = spark.createDataFrame([first, first, label("1", role_title="Data Engineer"), label("9"),
                                    label(None)], LABEL_SCHEMA)
    rows = {r.path: tuple(r)[1:] for r in evaluation.evaluate_model(responses, labels).collect()}
    assert set(rows) == {path for path, _ in leaf_paths()} and len(rows) == 50
    assert rows["job_summary.role_title"] == (4, 4, 4, 4, 4, 1.0, 1.0, 1.0)
    assert rows["job_summary.visa_sponsorship"] == (4, 0, 4, 0, 0, 0.0, None, 0.0)
    assert rows["benefits.paid_time_off_days"] == (4, 0, 4, 2, 0, 0.0, 0.0, 0.0)
    assert rows["benefits.learning_platforms"] == (4, 0, 8, 4, 2, 0.25, 0.5, 4 / 12)
    assert rows["benefits.training_development"] == (4, 4, 0, 0, 0, None, None, None)


PATH = "required_qualifications.technical_skills.programming_languages.general_purpose"


def test_match_postings(spark):
    vocabulary = spark.createDataFrame(
        [(PATH, "Python", None), (PATH, "Python", "Python 3"), (PATH, "Java", None), (PATH, "Go (Golang)", None),
         (PATH, "Go (Golang)", "golang")], "path string, term string, alias string")
    labels = spark.createDataFrame([
        label("1", general_purpose=[" python 3 ", "PYTHON", "Java", "Cobol"]), label("1", general_purpose=["golang"]),
        label("1", general_purpose=["golang"]), label("2", general_purpose=["Cobol", None]), label("3")], LABEL_SCHEMA)

    def found(*known):
        return sorted(map(tuple, cleaning.match_postings(labels, vocabulary, list(known)).collect()))

    nothing = [("2", 0, 0, None, []), ("3", 0, 0, None, [])]
    assert found("python 3", "SQL") == [("1", 3, 1, 1 / 3, ["go (golang)", "java"]), *nothing]
    assert found(" GOLANG ", "Python") == [("1", 3, 2, 2 / 3, ["java"]), *nothing]
    missing = cleaning.missing_skills(cleaning.match_postings(labels, vocabulary, ["Java"]))
    assert sorted(map(tuple, missing.collect())) == [("go (golang)", 1), ("python", 1)]


def test_training_examples_by_first_day(spark):
    staging = staged(spark, *({"job_id": job, "ingestionDate": day(on), "job_description": text} for job, on, text in [
        ("1", "04-01", "Old"), ("1", "04-20", "New"), ("2", "04-16", "Two"), ("3", "04-20", "Three"),
        ("4", "04-20", " "), ("nan", "04-20", "x")]))
    labels = spark.createDataFrame([label(j, role_title=f"R{j}") for j in ("1", "2", "3", "3", "4", "nan")]
                                   + [label("2", locations=[])], LABEL_SCHEMA)

    def ids(after, until):
        rows = training.new_training_examples(labels, staging, after, until)
        return sorted((r.job_id, r.first_date, r.user_turn) for r in rows.collect())

    two, three = ("2", day("04-16"), "Two"), ("3", day("04-20"), "Three")
    assert ids("2025-04-15", None) == [two, three, three]
    assert ids("2025-04-15", "2025-04-16") == [two]
    assert ids("2025-04-16", "2025-04-20") == [three, three]
    assert ids(None, None) == [("1", day("04-01"), "New"), two, three, three]


def test_token_counts_equal_the_tokenizer(spark):
    texts = ["", None, "Hello, world's  end\n\n  x", "<|im_start|>user\nHé llo…   <|im_end|>\n", "a?<|im_end|>!",
             "日本語 123 4567  tab\t\tend  ", "I'll don't 'S 's ½² é🙂🙂"]
    marks = {"<|im_start|>": 50256, "<|im_end|>": 50257}
    encoder = tiktoken.Encoding("whole", pat_str=tokens.PATTERN, special_tokens=marks,
                                mergeable_ranks=load_tiktoken_bpe(tokens.default_vocabulary()))
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: r.n_tokens for r in tokens.with_token_counts(rows, "text").collect()}
    assert got == {i: len(encoder.encode(text or "", allowed_special="all")) for i, text in enumerate(texts)}


class CountingBackend:
    """A made-up model that notes each call in a folder and fails where a file tells it to."""

    folder = ""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, prompt):
        if os.path.exists(f"{self.folder}/down") and prompt >= "p5":
            os._exit(1)  # the worker dies, as when a run is stopped
        fd, _ = tempfile.mkstemp(prefix=f"{prompt}-", dir=f"{self.folder}/calls")
        os.close(fd)
        return f"answer to {prompt}"


def test_stopped_label_run_resumes_without_repeating_stored_calls(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/calls")
    open(f"{folder}/down", "w").close()
    prompts = spark.createDataFrame([(str(i), f"p{i}", True) for i in range(10)] + [("x", None, False)],
                                    "job_id string, prompt string, sendable boolean")

    def run():
        return answer_in_batches(prompts, lambda: CountingBackend(folder), f"{folder}/ledger", 1,
                                 calls_per_batch=1)

    with pytest.raises(Exception):
        run()
    stored = {r.job_id for r in spark.read.parquet(f"{folder}/ledger").collect()} if os.path.exists(
        f"{folder}/ledger/_SUCCESS") else set()
    before = len(os.listdir(f"{folder}/calls"))
    os.rename(f"{folder}/down", f"{folder}/up")
    answers = {r.job_id: (r.raw, r.status) for r in run().collect()}
    assert answers == {**{str(i): (f"answer to p{i}", "ok") for i in range(10)}, "x": (None, "skipped")}
    assert len(os.listdir(f"{folder}/calls")) - before == 10 - len(stored - {"x"})
    calls = len(os.listdir(f"{folder}/calls"))
    assert run().count() == 11 and len(os.listdir(f"{folder}/calls")) == calls
