"""SQL (DuckDB dialect) stating independently what the cleaning queries return."""

from pyspark.sql import types as T

from jobmarket.plans.dashboard_sql import FACET_ROWS, facet_title_text
from jobmarket.schemas import LABEL_BODY_SCHEMA
from jobmarket.plans.labeling_sql import WS

_CLOSED = [
    "job_summary.role_seniority",
    "company_information.company_type",
    "location_and_work_model.specification_level",
    "location_and_work_model.remote_status",
]

_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS path, {p} AS value FROM job_labels" for p in _CLOSED
)

VALIDATE_VOCABULARIES_SQL = f"""
WITH v AS ({_VALUES})
SELECT path, value, count(*)::BIGINT AS frequency FROM v
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM label_vocabulary t WHERE t.path = v.path AND t.term = v.value)
GROUP BY path, value
"""

CLEAN_TEXT_SQL = rf"""
SELECT job_title,
  trim(regexp_replace(
         regexp_replace(lower(job_title), '[^\p{{L}}\p{{Nd}}{WS}+#.]', ' ', 'g'),
         '[{WS}]+', ' ', 'g')) AS clean_title
FROM (SELECT DISTINCT job_title FROM staging_postings WHERE job_title IS NOT NULL)
"""

STANDARDIZE_LOCATIONS_SQL = rf"""
WITH items AS (
  SELECT job_id, unnest(location_and_work_model.locations) AS raw FROM job_labels
  WHERE job_id IS NOT NULL
),
spaced AS (
  SELECT job_id, regexp_replace(regexp_replace(raw, '^[{WS}]+|[{WS}]+$', '', 'g'),
                                '[{WS}]+', ' ', 'g') AS t
  FROM items WHERE raw IS NOT NULL
)
SELECT DISTINCT job_id,
  array_to_string(list_transform(string_split(t, ' '),
                                 lambda w: upper(w[1]) || lower(w[2:])), ' ') AS location
FROM spaced WHERE t <> ''
"""

_LIST_PATHS = [
    "company_information.company_values_keywords",
    "location_and_work_model.flexibility",
    "location_and_work_model.locations",
] + [
    f"required_qualifications.technical_skills.programming_languages.{f}" for f in (
        "general_purpose", "scripting_frontend", "query", "data_ml_libs", "platform_runtime",
        "configuration", "other_specialized")
] + [
    f"required_qualifications.technical_skills.{f}" for f in (
        "cloud_services_tools", "cloud_platforms", "database_technologies")
] + [
    f"required_qualifications.technical_skills.data_architecture_concepts.{f}" for f in (
        "data_modeling", "data_storage_paradigms", "etl_elt_pipelines",
        "data_governance_quality", "architecture_patterns", "big_data_concepts",
        "cloud_data_architecture", "ml_ai_data_concepts", "core_principles_optimization")
] + [
    f"required_qualifications.technical_skills.{f}" for f in (
        "etl_integration_tools", "data_visualization_bi_tools", "devops_mlops_ci_cd_tools",
        "orchestration_workflow_tools", "other_tools")
] + [
    "required_qualifications.methodologies_practices",
    "required_qualifications.soft_skills_keywords",
    "preferred_qualifications.skills_keywords",
    "role_context.collaboration_with",
    "role_context.key_responsibilities",
    "benefits.learning_platforms",
    "benefits.other_benefits_keywords",
]

_ITEMS = "\nUNION ALL\n".join(
    f"SELECT job_id, '{p}' AS path, unnest({p}) AS raw FROM job_labels WHERE job_id IS NOT NULL"
    for p in _LIST_PATHS
)

_CLOSED_IN = ", ".join(f"'{p}'" for p in _CLOSED)

NORMALIZE_TECH_NAMES_SQL = rf"""
WITH forms AS (
  SELECT path, term, term AS form FROM label_vocabulary WHERE path NOT IN ({_CLOSED_IN})
  UNION
  SELECT path, term, alias AS form FROM label_vocabulary
  WHERE path NOT IN ({_CLOSED_IN}) AND alias IS NOT NULL
),
lookup AS (SELECT path, lower(form) AS key, lower(min(term)) AS standard FROM forms
           WHERE form <> '' GROUP BY 1, 2),
items AS ({_ITEMS}),
trimmed AS (
  SELECT job_id, path, regexp_replace(raw, '^[{WS}]+|[{WS}]+$', '', 'g') AS t
  FROM items WHERE raw IS NOT NULL AND path IN (SELECT path FROM forms)
)
SELECT DISTINCT t.job_id, t.path, coalesce(l.standard, t.t) AS item
FROM trimmed t LEFT JOIN lookup l ON l.path = t.path AND l.key = lower(t.t)
WHERE t.t <> ''
"""

SKILL_SHARE_BY_WEEK_SQL = f"""
WITH skills AS ({NORMALIZE_TECH_NAMES_SQL}),
postings AS (
  SELECT DISTINCT date_trunc('week', ingestionDate)::DATE AS week_start, job_id
  FROM staging_postings
  WHERE job_id IN (SELECT job_id FROM job_labels WHERE job_id IS NOT NULL)
),
totals AS (SELECT week_start, count(*) AS labelled_postings FROM postings GROUP BY 1),
named AS (
  SELECT p.week_start, s.path, s.item, count(*) AS postings
  FROM postings p JOIN skills s ON p.job_id = s.job_id GROUP BY 1, 2, 3
)
SELECT n.week_start, n.path, n.item, n.postings::BIGINT AS postings,
       t.labelled_postings::BIGINT AS labelled_postings,
       n.postings / t.labelled_postings AS share
FROM named n JOIN totals t ON n.week_start = t.week_start
"""


def _facet_rows():
    return [(i, t, n, p) for i, (t, n, p, listy) in enumerate(FACET_ROWS) if listy]


_LATEST = """
e AS (
  SELECT row_number() OVER () AS rid, l.*
  FROM (SELECT * FROM staging_postings
        WHERE ingestionDate = (SELECT max(ingestionDate) FROM staging_postings)) s
  JOIN job_labels l ON s.job_id = l.job_id
)
"""


def _normalized_facets_sql() -> str:
    rows = _facet_rows()
    items = "\nUNION ALL\n".join(
        f"SELECT rid, {i} AS f, '{p}' AS path, unnest({p}) AS raw FROM e" for i, _, _, p in rows)
    catalogue = ", ".join(
        f"({i}, '{t}', '{p.split('.')[-1]}', '{facet_title_text(n, p)}', {n})" for i, t, n, p in rows)
    return f"""
WITH forms AS (
  SELECT path, term, term AS form FROM label_vocabulary WHERE path NOT IN ({_CLOSED_IN})
  UNION
  SELECT path, term, alias AS form FROM label_vocabulary
  WHERE path NOT IN ({_CLOSED_IN}) AND alias IS NOT NULL
),
lookup AS (SELECT path, lower(form) AS key, lower(min(term)) AS standard FROM forms
           WHERE form <> '' GROUP BY 1, 2),
{_LATEST},
items AS ({items}),
trimmed AS (
  SELECT rid, f, path, regexp_replace(raw, '^[{WS}]+|[{WS}]+$', '', 'g') AS t
  FROM items WHERE raw IS NOT NULL AND path IN (SELECT path FROM forms)
),
mapped AS (
  SELECT DISTINCT x.rid, x.f, coalesce(l.standard, x.t) AS item
  FROM trimmed x LEFT JOIN lookup l ON l.path = x.path AND l.key = lower(x.t)
  WHERE x.t <> ''
),
counts AS (SELECT f, item, count(*) AS frequency FROM mapped GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY f ORDER BY frequency DESC, item ASC) AS rank
  FROM counts
),
catalogue(f, tab, facet, title, n) AS (VALUES {catalogue})
SELECT c.tab, c.facet, c.title, r.rank::INTEGER AS rank, r.item,
       r.frequency::BIGINT AS frequency
FROM ranked r JOIN catalogue c ON r.f = c.f
WHERE r.rank <= c.n
"""


NORMALIZED_FACET_REPORT_SQL = _normalized_facets_sql()


def _cleaned(schema, expr: str, prefix: str = "") -> str:
    """The cleaned record: conformed, skill lists mapped to standard names (each once, in
    order of first occurrence), locations in one spelling (each once, sorted)."""
    parts = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        sub = f"{expr}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            value = _cleaned(f.dataType, sub, path + ".")
        elif path == "location_and_work_model.locations":
            spelled = (
                f"list_transform(list_filter(coalesce({sub}, []::VARCHAR[]), lambda v: v IS NOT NULL), "
                f"lambda v: array_to_string(list_transform(string_split(regexp_replace("
                f"regexp_replace(v, '^[{WS}]+|[{WS}]+$', '', 'g'), '[{WS}]+', ' ', 'g'), ' '), "
                f"lambda w: upper(w[1]) || lower(w[2:])), ' '))"
            )
            value = f"list_sort(list_distinct(list_filter({spelled}, lambda v: v <> '')))"
        elif isinstance(f.dataType, T.ArrayType):
            trimmed = (f"list_transform(list_filter(coalesce({sub}, []::VARCHAR[]), "
                       f"lambda v: v IS NOT NULL), "
                       f"lambda v: regexp_replace(v, '^[{WS}]+|[{WS}]+$', '', 'g'))")
            mapped = (f"list_transform(list_filter({trimmed}, lambda v: v <> ''), "
                      f"lambda v: coalesce(map_extract_value(lk, '{path}' || chr(0) || lower(v)), v))")
            value = (f"CASE WHEN '{path}' IN (SELECT path FROM forms) THEN "
                     f"list_filter({mapped}, lambda v, i: list_position({mapped}, v) = i) "
                     f"ELSE coalesce({sub}, []::VARCHAR[]) END")
        else:
            value = sub
        parts.append(f"'{f.name}': {value}")
    return "{" + ", ".join(parts) + "}"


CLEAN_LABELS_JOB_SQL = f"""
WITH forms AS (
  SELECT path, term, term AS form FROM label_vocabulary WHERE path NOT IN ({_CLOSED_IN})
  UNION
  SELECT path, term, alias AS form FROM label_vocabulary
  WHERE path NOT IN ({_CLOSED_IN}) AND alias IS NOT NULL
),
lookup AS (SELECT path || chr(0) || lower(form) AS key, lower(min(term)) AS standard
           FROM forms WHERE form <> '' GROUP BY 1),
m AS (SELECT map_from_entries(list({{'k': key, 'v': standard}})) AS lk FROM lookup)
SELECT l.job_id, to_json({{{', '.join(
    f"'{f.name}': {_cleaned(f.dataType, 'l.' + f.name, f.name + '.')}"
    for f in LABEL_BODY_SCHEMA.fields)}}})::VARCHAR AS label
FROM job_labels l, m
WHERE l.job_id IS NOT NULL
"""
