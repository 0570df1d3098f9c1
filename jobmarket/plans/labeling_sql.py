"""SQL (DuckDB dialect) stating independently what the labelling queries return."""

import json

from pyspark.sql import types as T

from jobmarket.operators.labeling import label_prompt
from jobmarket.schemas import LABEL_BODY_SCHEMA, LABEL_STRUCTS

PENDING_JOB_IDS_SQL = """
SELECT DISTINCT job_id FROM staging_postings
WHERE job_id IS NOT NULL AND job_id <> '' AND job_id NOT IN ('None', 'nan')
  AND job_id NOT IN (SELECT job_id FROM job_labels WHERE job_id IS NOT NULL)
"""

FETCH_PENDING_DESCRIPTIONS_SQL = f"""
SELECT job_id, ingestionDate, job_description FROM staging_postings
WHERE job_id IN ({PENDING_JOB_IDS_SQL})
"""

# Unicode white space, spelled out (the SQL engine's \s is ASCII only).
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

_LABEL_STRUCT = "{" + ", ".join(f"'{s}': {s}" for s in LABEL_STRUCTS) + "}"

NEWEST_DESCRIPTIONS = rf"""
newest AS (
  SELECT job_id, job_description FROM (
    SELECT job_id, job_description, row_number() OVER (
      PARTITION BY job_id
      ORDER BY ingestionDate DESC, source_file ASC NULLS LAST, job_description ASC) AS rn
    FROM staging_postings
    WHERE job_id IS NOT NULL AND job_id NOT IN ('', 'None', 'nan')
      AND regexp_matches(job_description, '[^{WS}]')
  ) WHERE rn = 1
)
"""

DUPLICATE_LABEL_REPORT_SQL = f"""
WITH l AS (
  SELECT job_id, to_json({_LABEL_STRUCT})::VARCHAR AS t FROM job_labels WHERE job_id IS NOT NULL
)
SELECT job_id, count(*)::BIGINT AS label_rows, count(DISTINCT t)::BIGINT AS distinct_labels
FROM l GROUP BY job_id HAVING count(*) >= 2
"""

EXPORT_LABELS_JSON_SQL = (
    "SELECT job_id, to_json(" + _LABEL_STRUCT[:-1] + ", 'job_id': job_id})::VARCHAR AS json "
    "FROM job_labels"
)

_YEAR_FORMS = [
    r"([0-9]+)-([0-9]+){s}years", r"([0-9]+){s}to{s}([0-9]+){s}years",
    r"between{s}([0-9]+){s}and{s}([0-9]+){s}years", r"entre{s}([0-9]+){s}e{s}([0-9]+){s}anos",
    r"([0-9]+)\+{s}years", r"([0-9]+)\+{s}anos", r"at{s}least{s}([0-9]+){s}years",
    r"minimum{s}([0-9]+){s}years", r"pelo{s}menos{s}([0-9]+)", r"al{s}menos{s}([0-9]+){s}años",
]
_YEARS = "(?i)" + "|".join("(?:" + f.format(s=f"[{WS}]+") + ")" for f in _YEAR_FORMS)

EXTRACT_EXPERIENCE_YEARS_SQL = f"""
WITH {NEWEST_DESCRIPTIONS},
m AS (
  SELECT job_id, nullif(regexp_extract(job_description, '{_YEARS}', 0), '') AS matched
  FROM newest
),
n AS (SELECT job_id, matched, regexp_extract_all(matched, '[0-9]+') AS nums FROM m)
SELECT job_id, TRY_CAST(nums[1] AS BIGINT) AS years_min,
       CASE WHEN len(nums) >= 2 THEN TRY_CAST(nums[2] AS BIGINT) END AS years_max,
       matched AS matched_text
FROM n
"""

_PROMPT = label_prompt().replace("'", "''")

BUILD_LABEL_PROMPT_SQL = f"""
WITH {NEWEST_DESCRIPTIONS},
pending AS ({PENDING_JOB_IDS_SQL})
SELECT job_id, '{_PROMPT}' || job_description AS prompt
FROM newest WHERE job_id IN (SELECT job_id FROM pending)
"""

SCAN_JSON_RECORDS_SQL = r"""
WITH t AS (
  SELECT source_file,
         regexp_replace(regexp_replace(json, '^\x{FEFF}', ''), '^[ \t\n\r]+|[ \t\n\r]+$', '',
                        'g') AS text
  FROM json_files
),
k AS (
  SELECT source_file, text,
         CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN json_keys(text) END
           AS keys
  FROM t
)
SELECT source_file,
       keys IS NOT NULL AND len(keys) = len(list_distinct(keys)) AS accepted,
       CASE WHEN keys IS NOT NULL AND len(keys) = len(list_distinct(keys))
            THEN len(keys)::INTEGER END AS n_keys
FROM k
"""


def _type_checks(schema, prefix: str = "$") -> list[str]:
    """Per field of the label schema: the JSON value at its path is absent, null or of the
    field's type (objects for structs, arrays of strings or nulls for lists)."""
    checks = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}"
        t = f"json_type(t, '{path}')"
        if isinstance(f.dataType, T.StructType):
            good = f"{t} = 'OBJECT'"
            checks += _type_checks(f.dataType, path)
        elif isinstance(f.dataType, T.ArrayType):
            good = (f"({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform("
                    f"json_type(t, '{path}[*]'), lambda x: x IN ('VARCHAR', 'NULL'))), true))")
        elif isinstance(f.dataType, T.LongType):
            good = f"{t} IN ('BIGINT', 'UBIGINT')"
        elif isinstance(f.dataType, T.BooleanType):
            good = f"{t} = 'BOOLEAN'"
        else:
            good = f"{t} = 'VARCHAR'"
        checks.append(f"({t} IS NULL OR {t} = 'NULL' OR {good})")
    return checks


def _structure(schema) -> str:
    """The label schema as a JSON structure for json_transform."""
    def walk(dtype):
        if isinstance(dtype, T.StructType):
            return {f.name: walk(f.dataType) for f in dtype.fields}
        if isinstance(dtype, T.ArrayType):
            return ["VARCHAR"]
        if isinstance(dtype, T.LongType):
            return "BIGINT"
        if isinstance(dtype, T.BooleanType):
            return "BOOLEAN"
        return "VARCHAR"
    return json.dumps(walk(schema))


def _conformed(schema, expr: str) -> str:
    """A struct expression rebuilding ``expr`` with no NULL struct or list at any depth."""
    parts = []
    for f in schema.fields:
        sub = f"{expr}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            value = _conformed(f.dataType, sub)
        elif isinstance(f.dataType, T.ArrayType):
            value = f"coalesce({sub}, []::VARCHAR[])"
        else:
            value = sub
        parts.append(f"'{f.name}': {value}")
    return "{" + ", ".join(parts) + "}"


_OUTCOME = f"""
CASE WHEN status = 'skipped' THEN 'skipped'
     WHEN status = 'model_error' THEN 'model_error'
     WHEN t IS NULL OR NOT json_valid(t) THEN 'invalid_json'
     WHEN json_type(t) <> 'OBJECT' THEN 'invalid_json'
     WHEN NOT ({' AND '.join(_type_checks(LABEL_BODY_SCHEMA))}) THEN 'schema_error'
     ELSE 'ok' END
"""

_ANSWERS = r"""
answers AS (
  SELECT job_id, responded_at, status,
         regexp_replace(raw, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS t
  FROM model_responses
)
"""

PARSE_LABEL_JSON_SQL = f"WITH {_ANSWERS} SELECT job_id, responded_at, {_OUTCOME} AS outcome FROM answers"

def _conformed_text(prefix: str) -> str:
    """The conformed label record of the structs under ``prefix``, in its JSON text form."""
    return "to_json({" + ", ".join(
        f"'{f.name}': {_conformed(f.dataType, prefix + f.name)}"
        for f in LABEL_BODY_SCHEMA.fields
    ) + "})::VARCHAR"


CONFORM_LABELS_SQL = f"SELECT job_id, {_conformed_text('l.')} AS label FROM job_labels l"

LABEL_RESPONSES_JOB_SQL = f"""
WITH {_ANSWERS},
judged AS (SELECT *, {_OUTCOME} AS outcome FROM answers),
latest AS (
  SELECT job_id, arg_max(t, responded_at) AS t FROM judged WHERE outcome = 'ok' GROUP BY job_id
),
parsed AS (SELECT job_id, json_transform(t, '{_structure(LABEL_BODY_SCHEMA)}') AS p FROM latest)
SELECT job_id, {_conformed_text('p.')} AS label FROM parsed
"""

LABEL_RUN_SUMMARY_SQL = f"""
WITH outcomes AS ({PARSE_LABEL_JSON_SQL})
SELECT
  (SELECT count(*) FROM ({PENDING_JOB_IDS_SQL}))::BIGINT AS ids_pending,
  (SELECT count(*) FROM ({FETCH_PENDING_DESCRIPTIONS_SQL}))::BIGINT AS rows_fetched,
  count(*) FILTER (WHERE outcome = 'ok')::BIGINT AS ok,
  count(*) FILTER (WHERE outcome = 'skipped')::BIGINT AS skipped,
  count(*) FILTER (WHERE outcome = 'model_error')::BIGINT AS model_errors,
  count(*) FILTER (WHERE outcome = 'invalid_json')::BIGINT AS invalid_json,
  count(*) FILTER (WHERE outcome = 'schema_error')::BIGINT AS schema_errors,
  count(*) FILTER (WHERE outcome <> 'skipped')::BIGINT AS calls,
  (SELECT count(*) FROM ({LABEL_RESPONSES_JOB_SQL}))::BIGINT AS labelled
FROM outcomes
"""

_CLOSED_PATHS = (
    "'job_summary.role_seniority', 'company_information.company_type', "
    "'location_and_work_model.specification_level', 'location_and_work_model.remote_status'"
)

TAG_SKILLS_SQL = rf"""
WITH {NEWEST_DESCRIPTIONS},
forms AS (
  SELECT path, term, term AS form FROM label_vocabulary WHERE path NOT IN ({_CLOSED_PATHS})
  UNION
  SELECT path, term, alias AS form FROM label_vocabulary
  WHERE path NOT IN ({_CLOSED_PATHS}) AND alias IS NOT NULL AND alias <> ''
)
SELECT DISTINCT n.job_id, f.path, f.term
FROM newest n, forms f
WHERE regexp_matches(
  CASE WHEN length(f.form) >= 3 THEN lower(n.job_description) ELSE n.job_description END,
  '(^|[^\p{{L}}\p{{Nd}}_])'
    || regexp_escape(CASE WHEN length(f.form) >= 3 THEN lower(f.form) ELSE f.form END)
    || '($|[^\p{{L}}\p{{Nd}}_])')
"""


def _offline_record(schema, prefix: str = "") -> str:
    """The offline label as a struct expression: lists from the per-path term map ``tags``,
    the three experience fields from ``y``, every other scalar NULL."""
    parts = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            value = _offline_record(f.dataType, path + ".")
        elif isinstance(f.dataType, T.ArrayType):
            value = f"coalesce(tags['{path}'], []::VARCHAR[])"
        elif f.name == "experience_years_min":
            value = "y.years_min"
        elif f.name == "experience_years_max":
            value = "y.years_max"
        elif f.name == "experience_description":
            value = "y.matched_text"
        elif isinstance(f.dataType, T.LongType):
            value = "NULL::BIGINT"
        elif isinstance(f.dataType, T.BooleanType):
            value = "NULL::BOOLEAN"
        else:
            value = "NULL::VARCHAR"
        parts.append(f"'{f.name}': {value}")
    return "{" + ", ".join(parts) + "}"


OFFLINE_LABEL_JOB_SQL = f"""
WITH pending AS ({PENDING_JOB_IDS_SQL}),
years AS ({EXTRACT_EXPERIENCE_YEARS_SQL}),
found AS ({TAG_SKILLS_SQL}),
per_path AS (
  SELECT job_id, path, list_sort(list(DISTINCT term)) AS terms FROM found GROUP BY 1, 2
),
per_job AS (
  SELECT job_id, map_from_entries(list({{'k': path, 'v': terms}})) AS tags
  FROM per_path GROUP BY 1
)
SELECT y.job_id, to_json({{{', '.join(
    f"'{f.name}': {_offline_record(f.dataType, f.name + '.')}" for f in LABEL_BODY_SCHEMA.fields
)}}})::VARCHAR AS label
FROM years y LEFT JOIN per_job p ON p.job_id = y.job_id
WHERE y.job_id IN (SELECT job_id FROM pending)
"""


def _empty_record(schema) -> str:
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            value = _empty_record(f.dataType)
        elif isinstance(f.dataType, T.ArrayType):
            value = "[]::VARCHAR[]"
        elif isinstance(f.dataType, T.LongType):
            value = "NULL::BIGINT"
        elif isinstance(f.dataType, T.BooleanType):
            value = "NULL::BOOLEAN"
        else:
            value = "NULL::VARCHAR"
        parts.append(f"'{f.name}': {value}")
    return "{" + ", ".join(parts) + "}"


# A labelling run with the stand-in template model appends, for every pending id that has
# a description, the complete label whose lists are empty and scalars null.
INCREMENTAL_LABEL_JOB_SQL = f"""
WITH pending AS ({PENDING_JOB_IDS_SQL}), {NEWEST_DESCRIPTIONS}
SELECT job_id, to_json({_empty_record(LABEL_BODY_SCHEMA)})::VARCHAR AS label
FROM newest WHERE job_id IN (SELECT job_id FROM pending)
"""
