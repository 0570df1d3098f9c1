"""SQL (DuckDB dialect) stating independently what the dashboard queries return.

Each constant reads the warehouse tables registered as views under their own names and is
used by the test-suite to check the Spark plans against an independent engine.
"""

_LATEST_ENRICHED = """
WITH latest AS (
  SELECT * FROM staging_postings
  WHERE ingestionDate = (SELECT max(ingestionDate) FROM staging_postings)
),
e AS (
  SELECT l.*, j.job_summary, j.company_information, j.location_and_work_model,
         j.required_qualifications, j.preferred_qualifications, j.role_context, j.benefits
  FROM latest l JOIN job_labels j ON l.job_id = j.job_id
)
"""

TOP_LANGUAGES_LATEST_SQL = _LATEST_ENRICHED + """
, items AS (
  SELECT unnest(required_qualifications.technical_skills.programming_languages.general_purpose)
         AS item
  FROM e
),
counts AS (
  SELECT item, count(*)::BIGINT AS frequency FROM items WHERE item IS NOT NULL GROUP BY item
)
SELECT rank, item, frequency FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, item ASC)::INTEGER AS rank, item, frequency
  FROM counts
) WHERE rank <= 10
"""

KPI_SUMMARY_SQL = _LATEST_ENRICHED + """
SELECT
  (SELECT strftime(max(ingestionDate), '%Y-%m-%d') FROM staging_postings) AS latest_date,
  count(*)::BIGINT AS total_jobs,
  count(DISTINCT company_name)::BIGINT AS unique_companies,
  round_even(avg(required_qualifications.experience_years_min) * 10, 0) / 10
    AS avg_min_experience,
  (SELECT role FROM (
     SELECT job_summary.role_title AS role, count(*) AS c FROM e
     WHERE job_summary.role_title IS NOT NULL GROUP BY 1 ORDER BY c DESC, role ASC LIMIT 1))
    AS common_role,
  (SELECT location FROM (
     SELECT location, count(*) AS c FROM e
     WHERE location IS NOT NULL GROUP BY 1 ORDER BY c DESC, location ASC LIMIT 1))
    AS common_location,
  CASE WHEN count(*) > 0 THEN round_even(
    100.0 * count(*) FILTER (WHERE lower(workplace_type) LIKE '%remote%') / count(*) * 10, 0
  ) / 10 END AS remote_percentage
FROM e
"""

LATEST_INGESTION_DATE_SQL = """
SELECT strftime(max(ingestionDate), '%Y-%m-%d') AS latest_date FROM staging_postings
"""

KPI_TOTAL_JOBS_SQL = _LATEST_ENRICHED + "SELECT count(*)::BIGINT AS total_jobs FROM e"

KPI_UNIQUE_COMPANIES_SQL = _LATEST_ENRICHED + (
    "SELECT count(DISTINCT company_name)::BIGINT AS unique_companies FROM e")

JOB_LIST_VIEW_SQL = _LATEST_ENRICHED + """
SELECT job_id,
       coalesce(job_title, 'N/A') AS job_title,
       coalesce(company_name, 'N/A') AS company_name,
       coalesce(location, 'N/A') AS location,
       coalesce(company_name, 'N/A') || ' - ' || coalesce(location, 'N/A') AS subtitle,
       '/jobs/' || job_id AS link
FROM e
"""

LATEST_PARTITION_SQL = """
SELECT * FROM staging_postings
WHERE ingestionDate = (SELECT max(ingestionDate) FROM staging_postings)
"""

_ALL_ENRICHED = """
WITH e AS (
  SELECT l.*, j.job_summary, j.company_information, j.location_and_work_model,
         j.required_qualifications, j.preferred_qualifications, j.role_context, j.benefits
  FROM staging_postings l JOIN job_labels j ON l.job_id = j.job_id
)
"""

KPI_AVG_MIN_EXPERIENCE_SQL = _LATEST_ENRICHED + """
SELECT round_even(avg(required_qualifications.experience_years_min) * 10, 0) / 10
  AS avg_min_experience FROM e
"""

KPI_COMMON_ROLE_SQL = _LATEST_ENRICHED + """
SELECT (SELECT role FROM (
  SELECT job_summary.role_title AS role, count(*) AS c FROM e
  WHERE job_summary.role_title IS NOT NULL GROUP BY 1 ORDER BY c DESC, role ASC LIMIT 1))
  AS common_role
"""

KPI_COMMON_LOCATION_SQL = _LATEST_ENRICHED + """
SELECT (SELECT location FROM (
  SELECT location, count(*) AS c FROM e
  WHERE location IS NOT NULL GROUP BY 1 ORDER BY c DESC, location ASC LIMIT 1))
  AS common_location
"""

KPI_REMOTE_PERCENTAGE_SQL = _LATEST_ENRICHED + """
SELECT CASE WHEN count(*) > 0 THEN round_even(
  100.0 * count(*) FILTER (WHERE lower(workplace_type) LIKE '%remote%') / count(*) * 10, 0
) / 10 END AS remote_percentage FROM e
"""

SCALAR_FREQUENCIES_SQL = _LATEST_ENRICHED + """
SELECT job_summary.role_seniority AS item, count(*)::BIGINT AS frequency FROM e
WHERE job_summary.role_seniority IS NOT NULL GROUP BY 1
"""

ARRAY_FREQUENCIES_SQL = _LATEST_ENRICHED + """
, items AS (
  SELECT unnest(required_qualifications.technical_skills.cloud_platforms) AS item FROM e
)
SELECT item, count(*)::BIGINT AS frequency FROM items WHERE item IS NOT NULL GROUP BY item
"""

TOP_N_ITEMS_SQL = TOP_LANGUAGES_LATEST_SQL

KPI_BY_INGESTION_DATE_SQL = _ALL_ENRICHED + """
, days AS (SELECT DISTINCT ingestionDate FROM staging_postings),
agg AS (
  SELECT ingestionDate, count(*) AS n, count(DISTINCT company_name) AS uc,
         round_even(avg(required_qualifications.experience_years_min) * 10, 0) / 10 AS am,
         round_even(100.0 * count(*) FILTER (WHERE lower(workplace_type) LIKE '%remote%')
                    / count(*) * 10, 0) / 10 AS rp
  FROM e GROUP BY 1
),
roles AS (
  SELECT ingestionDate, role,
         row_number() OVER (PARTITION BY ingestionDate ORDER BY c DESC, role ASC) AS rn
  FROM (SELECT ingestionDate, job_summary.role_title AS role, count(*) AS c FROM e
        WHERE job_summary.role_title IS NOT NULL GROUP BY 1, 2)
),
locs AS (
  SELECT ingestionDate, location,
         row_number() OVER (PARTITION BY ingestionDate ORDER BY c DESC, location ASC) AS rn
  FROM (SELECT ingestionDate, location, count(*) AS c FROM e
        WHERE location IS NOT NULL GROUP BY 1, 2)
)
SELECT d.ingestionDate, coalesce(a.n, 0)::BIGINT AS total_jobs,
       coalesce(a.uc, 0)::BIGINT AS unique_companies, a.am AS avg_min_experience,
       r.role AS common_role, l.location AS common_location, a.rp AS remote_percentage
FROM days d
LEFT JOIN agg a ON a.ingestionDate = d.ingestionDate
LEFT JOIN roles r ON r.ingestionDate = d.ingestionDate AND r.rn = 1
LEFT JOIN locs l ON l.ingestionDate = d.ingestionDate AND l.rn = 1
"""

# The dashboard's facets, stated plainly: (tab, n, path). Scalar facets are the staged
# company name and three label strings; the rest are lists.
_TS = "required_qualifications.technical_skills"
FACET_ROWS = (
    [("General", 15, p, False) for p in (
        "company_name", "job_summary.role_title", "company_information.company_type",
        "job_summary.role_seniority")]
    + [("General", 15, p, True) for p in (
        "company_information.company_values_keywords", "location_and_work_model.locations")]
    + [("Core Technical Skills", 10, f"{_TS}.{f}", True) for f in (
        "cloud_platforms", "database_technologies", "data_visualization_bi_tools",
        "cloud_services_tools", "etl_integration_tools", "devops_mlops_ci_cd_tools",
        "orchestration_workflow_tools", "other_tools")]
    + [("Programming Languages", 10, f"{_TS}.programming_languages.{f}", True) for f in (
        "general_purpose", "scripting_frontend", "query", "data_ml_libs", "platform_runtime",
        "configuration", "other_specialized")]
    + [("Data Architecture Concepts", 10, f"{_TS}.data_architecture_concepts.{f}", True)
       for f in ("data_modeling", "data_storage_paradigms", "etl_elt_pipelines",
                 "data_governance_quality", "architecture_patterns", "big_data_concepts",
                 "cloud_data_architecture", "ml_ai_data_concepts",
                 "core_principles_optimization")]
    + [("Other Qualifications", 10, f"required_qualifications.{f}", True) for f in (
        "methodologies_practices", "soft_skills_keywords")]
)


def facet_title_text(n, path):
    return f"Top {n} " + " ".join(w.capitalize() for w in path.split(".")[-1].split("_"))


def _facet_sql(keys: str) -> str:
    items = "\nUNION ALL\n".join(
        (f"SELECT {keys}{i} AS f, unnest({p}) AS item FROM e" if listy
         else f"SELECT {keys}{i} AS f, CAST({p} AS VARCHAR) AS item FROM e")
        for i, (_, _, p, listy) in enumerate(FACET_ROWS)
    )
    catalogue = ", ".join(
        f"({i}, '{t}', '{p.split('.')[-1]}', '{facet_title_text(n, p)}', {n})"
        for i, (t, n, p, _) in enumerate(FACET_ROWS)
    )
    part = f"{keys}f"
    return f"""
, items AS ({items}),
counts AS (
  SELECT {keys}f, item, count(*) AS frequency FROM items WHERE item IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY frequency DESC, item ASC) AS rank
  FROM counts
),
catalogue(f, tab, facet, title, n) AS (VALUES {catalogue})
SELECT {keys}c.tab, c.facet, c.title, r.rank::INTEGER AS rank, r.item,
       r.frequency::BIGINT AS frequency
FROM ranked r JOIN catalogue c ON r.f = c.f
WHERE r.rank <= c.n
"""


FACET_REPORT_SQL = _LATEST_ENRICHED + _facet_sql("")

FACET_REPORT_BY_INGESTION_DATE_SQL = _ALL_ENRICHED + _facet_sql("ingestionDate, ")

_STAGING_COLS = (
    "job_id, job_title, company_name, location, employment_type, experience_level, "
    "workplace_type, applicant_count, reposted_info, skills_summary, application_type, "
    "job_description, job_link, company_logo_url, source_file, ingestionDate"
)

_LABEL_TEXT = (
    "to_json({'job_summary': job_summary, 'company_information': company_information, "
    "'location_and_work_model': location_and_work_model, "
    "'required_qualifications': required_qualifications, "
    "'preferred_qualifications': preferred_qualifications, 'role_context': role_context, "
    "'benefits': benefits})::VARCHAR"
)

LATEST_ENRICHED_JOBS_SQL = _LATEST_ENRICHED + f"SELECT {_STAGING_COLS}, {_LABEL_TEXT} AS label FROM e"

JOB_LOOKUP_SQL = _LATEST_ENRICHED + f"""
SELECT {_STAGING_COLS}, {_LABEL_TEXT} AS label FROM e
WHERE job_id = '3900000078'
ORDER BY source_file ASC NULLS LAST, label ASC NULLS LAST LIMIT 1
"""

# Unicode white space, spelled out (the SQL engine's \s is ASCII only).
_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_TS_ = "required_qualifications.technical_skills"

# The detail page's facts in order: (section, fact, column or label path, kind).
DETAIL_FACT_ROWS = [
    ("Job Overview", "Company", "company_name", "text"),
    ("Job Overview", "Role", "job_summary.role_title", "text"),
    ("Job Overview", "Seniority", "job_summary.role_seniority", "text"),
    ("Job Overview", "Employment Type", "employment_type", "text"),
    ("Job Overview", "Experience Level", "experience_level", "text"),
    ("Job Overview", "Workplace", "workplace_type", "text"),
    ("Job Overview", "Locations", "location_and_work_model.locations", "list"),
    ("Job Overview", "Visa Sponsorship", "job_summary.visa_sponsorship", "bool"),
    ("Company Details", "Company Type", "company_information.company_type", "text"),
    ("Company Details", "Company Values", "company_information.company_values_keywords", "list"),
    ("Qualifications Summary", "Experience Min (Yrs)", "required_qualifications.experience_years_min", "text"),
    ("Qualifications Summary", "Experience Max (Yrs)", "required_qualifications.experience_years_max", "text"),
    ("Qualifications Summary", "Education", "required_qualifications.education_requirements", "text"),
    ("Qualifications Summary", "Key Tech Platforms", f"{_TS_}.cloud_platforms", "list"),
    ("Qualifications Summary", "Key Languages", f"{_TS_}.programming_languages.general_purpose", "list"),
    ("Qualifications Summary", "Key Databases", f"{_TS_}.database_technologies", "list"),
    ("Qualifications Summary", "Methodologies", "required_qualifications.methodologies_practices", "list"),
    ("Qualifications Summary", "Soft Skills", "required_qualifications.soft_skills_keywords", "list"),
    ("Qualifications Summary", "Preferred Skills", "preferred_qualifications.skills_keywords", "list"),
]


def _detail_fact(no, section, fact, path, kind):
    has_text = f"regexp_matches(v, '[^{_WS}]')"
    if kind == "list":
        kept = f"list_filter({path}, lambda v: v IS NOT NULL AND {has_text})"
        return (f"SELECT job_id, '{section}' AS section, {no} AS fact_no, '{fact}' AS fact, "
                f"unnest(generate_series(0, len({kept}) - 1)) AS item_no, "
                f"unnest({kept}) AS value FROM first WHERE len({kept}) > 0")
    value = (f"CASE WHEN {path} THEN 'Yes' WHEN NOT {path} THEN 'No' END" if kind == "bool"
             else f"CAST({path} AS VARCHAR)")
    return (f"SELECT job_id, '{section}' AS section, {no} AS fact_no, '{fact}' AS fact, "
            f"0 AS item_no, v AS value FROM (SELECT job_id, {value} AS v FROM first) "
            f"WHERE v IS NOT NULL AND {has_text}")


JOB_DETAIL_VIEW_SQL = _LATEST_ENRICHED + f"""
, labelled AS (SELECT *, {_LABEL_TEXT} AS label FROM e),
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id
                                 ORDER BY source_file ASC NULLS LAST, label ASC NULLS LAST) AS rn
    FROM labelled
  ) WHERE rn = 1
),
facts AS ({' UNION ALL '.join(_detail_fact(i, *f) for i, f in enumerate(DETAIL_FACT_ROWS, 1))})
SELECT job_id, section, fact_no::INTEGER AS fact_no, fact, item_no::INTEGER AS item_no, value
FROM facts
"""
