"""SQL (DuckDB dialect) stating independently what the training-example query returns."""

from pyspark.sql import types as T

from jobmarket.operators.training import DEFAULT_SYSTEM_PROMPT
from jobmarket.plans.labeling_sql import NEWEST_DESCRIPTIONS
from jobmarket.schemas import LABEL_BODY_SCHEMA


def _text(dtype, expr: str) -> str:
    """JSON text of a value with ', ' and ': ' separators; NULL written as null."""
    if isinstance(dtype, T.StructType):
        parts = " || ', ' || ".join(
            f"'\"{f.name}\": ' || {_text(f.dataType, f'{expr}.{f.name}')}" for f in dtype.fields)
        return f"(CASE WHEN {expr} IS NULL THEN 'null' ELSE '{{' || {parts} || '}}' END)"
    if isinstance(dtype, T.ArrayType):
        items = f"list_transform({expr}, lambda v: coalesce(to_json(v)::VARCHAR, 'null'))"
        return (f"(CASE WHEN {expr} IS NULL THEN 'null' "
                f"ELSE '[' || array_to_string({items}, ', ') || ']' END)")
    if isinstance(dtype, T.BooleanType):
        return f"(CASE WHEN {expr} THEN 'true' WHEN NOT {expr} THEN 'false' ELSE 'null' END)"
    if isinstance(dtype, T.StringType):
        return f"coalesce(to_json({expr})::VARCHAR, 'null')"
    return f"coalesce(CAST({expr} AS VARCHAR), 'null')"


_ASSISTANT = "'{' || " + " || ', ' || ".join(
    f"'\"{f.name}\": ' || {_text(f.dataType, 'l.' + f.name)}" for f in LABEL_BODY_SCHEMA.fields
) + " || '}'"

_SYSTEM = DEFAULT_SYSTEM_PROMPT.replace("'", "''")

BUILD_TRAINING_EXAMPLES_SQL = f"""
WITH {NEWEST_DESCRIPTIONS},
ex AS (
  SELECT l.job_id, n.job_description AS user_turn, {_ASSISTANT} AS assistant_turn
  FROM job_labels l JOIN newest n ON l.job_id = n.job_id
)
SELECT job_id, user_turn, assistant_turn,
  '<|im_start|>system' || chr(10) || '{_SYSTEM}' || '<|im_end|>' || chr(10)
  || '<|im_start|>user' || chr(10) || user_turn || '<|im_end|>' || chr(10)
  || '<|im_start|>assistant' || chr(10) || assistant_turn || '<|im_end|>' AS chat_text
FROM ex
"""
