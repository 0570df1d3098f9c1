"""Fine-tuning examples: each labelled posting as a chat with its label as the answer.

The answer text is rendered natively from the label schema, field by field, in the JSON style
of Python's ``json.dumps`` with ``ensure_ascii=False`` (", " and ": " separators).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.tokens import with_token_counts
from jobmarket.operators.labeling import is_real_id, newest_descriptions
from jobmarket.schemas import LABEL_BODY_SCHEMA, leaf_paths

DEFAULT_SYSTEM_PROMPT = (
    "You extract structured information from job postings. Answer with one JSON object "
    "that follows the label schema exactly."
)
MAX_TOKENS = 5120


# Control characters written as \u00XX escapes whose hex digits include a letter; Python's
# JSON writer spells those letters in lower case.
_HEX_LETTER_ESCAPES = ["0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F"]


def _lower_hex_escapes(text: Column) -> Column:
    out = text
    for code in _HEX_LETTER_ESCAPES:
        # Only a \u preceded by an even number of backslashes is an escape.
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\u00" + code,
                               "$1\\\\u00" + code.lower())
    return out


def _json_string(s: Column) -> Column:
    # to_json of a one-element array gives the escaped, quoted string between brackets.
    quoted = F.regexp_extract(F.to_json(F.array(s)), r"(?s)^\[(.*)\]$", 1)
    fixed = F.when(quoted.contains("\\u00"), _lower_hex_escapes(quoted)).otherwise(quoted)
    return F.when(s.isNotNull(), fixed)


def json_value(dtype: T.DataType, col: Column) -> Column:
    """A value as JSON text with ", " and ": " separators; NULL written as null."""
    null = F.lit("null")
    if isinstance(dtype, T.StructType):
        parts = []
        for i, f in enumerate(dtype.fields):
            key = ("" if i == 0 else ", ") + '"' + f.name + '": '
            parts += [F.lit(key), json_value(f.dataType, col.getField(f.name))]
        return F.when(col.isNull(), null).otherwise(
            F.concat(F.lit("{"), *parts, F.lit("}")))
    if isinstance(dtype, T.ArrayType):
        items = F.transform(col, lambda x: F.coalesce(_json_string(x), null))
        return F.when(col.isNull(), null).otherwise(
            F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false")).otherwise(null)
    if isinstance(dtype, T.StringType):
        return F.coalesce(_json_string(col), null)
    return F.coalesce(col.cast("string"), null)


def assistant_turn(schema: T.StructType = LABEL_BODY_SCHEMA) -> Column:
    """The label without job_id: the seven structs in schema order, every field present."""
    parts = []
    for i, f in enumerate(schema.fields):
        key = ("" if i == 0 else ", ") + '"' + f.name + '": '
        parts += [F.lit(key), json_value(f.dataType, F.col(f.name))]
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def chat_text(system: str, user: Column, assistant: Column) -> Column:
    """The three turns in ChatML."""
    return F.concat(
        F.lit(f"<|im_start|>system\n{system}<|im_end|>\n<|im_start|>user\n"), user,
        F.lit("<|im_end|>\n<|im_start|>assistant\n"), assistant, F.lit("<|im_end|>"))


def build_training_examples(labels: DataFrame, descriptions: DataFrame,
                            system: str = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """One example per label row whose id has a newest description."""
    joined = labels.where(F.col("job_id").isNotNull()).join(descriptions, "job_id", "inner")
    return (
        joined.select("job_id", F.col("job_description").alias("user_turn"),
                      assistant_turn().alias("assistant_turn"))
        .withColumn("chat_text", chat_text(system, F.col("user_turn"),
                                           F.col("assistant_turn")))
    )


def holds_something(schema: T.StructType = LABEL_BODY_SCHEMA) -> Column:
    """Whether a label states any fact: a scalar that is not NULL or a list that is not empty."""
    found = [F.coalesce(F.size(path) > 0, F.lit(False)) if isinstance(dtype, T.ArrayType)
             else F.col(path).isNotNull() for path, dtype in leaf_paths(schema)]
    return F.array_contains(F.array(*found), True)


def filter_training_examples(labels: DataFrame, descriptions: DataFrame,
                             system: str = DEFAULT_SYSTEM_PROMPT, max_tokens: int = MAX_TOKENS,
                             vocabulary: str | None = None) -> DataFrame:
    """Examples with something to read and something to answer, each with its token count and
    whether it exceeds the training window. Descriptions are never blank; a label that holds
    nothing teaches nothing and is left out."""
    examples = build_training_examples(labels.where(holds_something()), descriptions, system)
    return with_token_counts(examples, "chat_text", vocabulary).withColumn(
        "over_window", F.col("n_tokens") > max_tokens)


def first_seen_between(staging: DataFrame, after: str | None, until: str | None) -> DataFrame:
    """(job_id, first_date) of the postings first staged later than ``after`` and not later than
    ``until``; None sets no bound. Neighbouring ranges share no posting."""
    first = staging.where(is_real_id(F.col("job_id"))).groupBy("job_id").agg(
        F.min("ingestionDate").alias("first_date"))
    if after is not None:
        first = first.where(F.col("first_date") > F.lit(after).cast("date"))
    return first if until is None else first.where(F.col("first_date") <= F.lit(until).cast("date"))


def new_training_examples(cleaned: DataFrame, staging: DataFrame, after: str | None,
                          until: str | None, system: str = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Examples from cleaned labels for postings first seen in a range of days, with that day.
    Labels that hold nothing give no example."""
    examples = build_training_examples(cleaned.where(holds_something()), newest_descriptions(staging),
                                       system)
    return examples.join(first_seen_between(staging, after, until), "job_id").select(
        "job_id", "first_date", "user_turn", "assistant_turn", "chat_text")
