"""Table schemas, label schema and the dashboard's facet catalogue.

The label schema is defined once here, in table order, and everything else (defaults, prompt
text, facet paths, JSON rendering) is derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 parsed posting columns, in canonical table order.
POSTING_COLUMNS = [
    "job_id",
    "job_title",
    "company_name",
    "location",
    "employment_type",
    "experience_level",
    "workplace_type",
    "applicant_count",
    "reposted_info",
    "skills_summary",
    "application_type",
    "job_description",
    "job_link",
    "company_logo_url",
    "source_file",
]

# Staging adds the snapshot day; (job_id, ingestionDate) is its logical key.
STAGING_COLUMNS = POSTING_COLUMNS + ["ingestionDate"]

POSTING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in POSTING_COLUMNS])
STAGING_SCHEMA = T.StructType(
    POSTING_SCHEMA.fields + [T.StructField("ingestionDate", T.DateType())]
)

_S = T.StringType()
_A = T.ArrayType(T.StringType())
_L = T.LongType()
_B = T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# The nested label record, in table order: seven structs, then job_id.
LABEL_STRUCT_TYPES = [
    ("job_summary", _struct(
        ("role_title", _S), ("role_objective", _S), ("role_seniority", _S),
        ("visa_sponsorship", _B),
    )),
    ("company_information", _struct(
        ("company_type", _S), ("company_values_keywords", _A),
    )),
    ("location_and_work_model", _struct(
        ("specification_level", _S), ("remote_status", _S), ("flexibility", _A),
        ("locations", _A),
    )),
    ("required_qualifications", _struct(
        ("experience_years_min", _L), ("experience_years_max", _L),
        ("experience_description", _S), ("education_requirements", _S),
        ("technical_skills", _struct(
            ("programming_languages", _struct(
                ("general_purpose", _A), ("scripting_frontend", _A), ("query", _A),
                ("data_ml_libs", _A), ("platform_runtime", _A), ("configuration", _A),
                ("other_specialized", _A),
            )),
            ("cloud_services_tools", _A), ("cloud_platforms", _A),
            ("database_technologies", _A),
            ("data_architecture_concepts", _struct(
                ("data_modeling", _A), ("data_storage_paradigms", _A),
                ("etl_elt_pipelines", _A), ("data_governance_quality", _A),
                ("architecture_patterns", _A), ("big_data_concepts", _A),
                ("cloud_data_architecture", _A), ("ml_ai_data_concepts", _A),
                ("core_principles_optimization", _A),
            )),
            ("etl_integration_tools", _A), ("data_visualization_bi_tools", _A),
            ("devops_mlops_ci_cd_tools", _A), ("orchestration_workflow_tools", _A),
            ("other_tools", _A),
        )),
        ("methodologies_practices", _A), ("soft_skills_keywords", _A),
    )),
    ("preferred_qualifications", _struct(
        ("skills_keywords", _A), ("other_notes", _S),
    )),
    ("role_context", _struct(
        ("collaboration_with", _A), ("team_structure", _S), ("project_scope", _S),
        ("key_responsibilities", _A),
    )),
    ("benefits", _struct(
        ("training_development", _S), ("learning_platforms", _A),
        ("paid_time_off_days", _L), ("other_benefits_keywords", _A),
    )),
]

LABEL_STRUCTS = [name for name, _ in LABEL_STRUCT_TYPES]

# The seven structs without the id: the shape of one model answer.
LABEL_BODY_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in LABEL_STRUCT_TYPES]
)

# The stored label table: the seven structs, then job_id.
LABEL_SCHEMA = T.StructType(
    LABEL_BODY_SCHEMA.fields + [T.StructField("job_id", T.StringType())]
)


def leaf_paths(schema: T.StructType = LABEL_BODY_SCHEMA, prefix: str = ""):
    """Yield (dotted_path, data_type) for every non-struct leaf, in schema order."""
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            yield from leaf_paths(field.dataType, path + ".")
        else:
            yield path, field.dataType


def resolve_path(schema: T.StructType, path: str):
    """Data type at a dotted path of a schema, or None when the path does not exist."""
    dtype: T.DataType = schema
    for part in path.split("."):
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype


# Closed lists the model is asked to pick from; the vocabulary table holds their terms.
CLOSED_LIST_PATHS = [
    "job_summary.role_seniority",
    "company_information.company_type",
    "location_and_work_model.specification_level",
    "location_and_work_model.remote_status",
]

_TS = "required_qualifications.technical_skills"
_PL = f"{_TS}.programming_languages"
_DA = f"{_TS}.data_architecture_concepts"

# Dashboard facets: (tab, n, path) in tab order. A facet's name is its last path element.
FACETS = (
    [("General", 15, p) for p in (
        "company_name",
        "job_summary.role_title",
        "company_information.company_type",
        "job_summary.role_seniority",
        "company_information.company_values_keywords",
        "location_and_work_model.locations",
    )]
    + [("Core Technical Skills", 10, f"{_TS}.{f}") for f in (
        "cloud_platforms", "database_technologies", "data_visualization_bi_tools",
        "cloud_services_tools", "etl_integration_tools", "devops_mlops_ci_cd_tools",
        "orchestration_workflow_tools", "other_tools",
    )]
    + [("Programming Languages", 10, f"{_PL}.{f}") for f in (
        "general_purpose", "scripting_frontend", "query", "data_ml_libs",
        "platform_runtime", "configuration", "other_specialized",
    )]
    + [("Data Architecture Concepts", 10, f"{_DA}.{f}") for f in (
        "data_modeling", "data_storage_paradigms", "etl_elt_pipelines",
        "data_governance_quality", "architecture_patterns", "big_data_concepts",
        "cloud_data_architecture", "ml_ai_data_concepts", "core_principles_optimization",
    )]
    + [("Other Qualifications", 10, f"required_qualifications.{f}") for f in (
        "methodologies_practices", "soft_skills_keywords",
    )]
)


def facet_title(n: int, path: str) -> str:
    """Chart title of a facet: 'Top <n> <last element, underscores as spaces, title case>'."""
    key = path.split(".")[-1]
    return f"Top {n} " + " ".join(w[:1].upper() + w[1:].lower() for w in key.split("_") if w)


GENERAL_PURPOSE_PATH = f"{_PL}.general_purpose"

# The detail page's facts: (section, fact label, source). A source is a staged column or a
# dotted label path; preferred skills come from preferred_qualifications.
DETAIL_FACTS = [
    ("Job Overview", "Company", "company_name"),
    ("Job Overview", "Role", "job_summary.role_title"),
    ("Job Overview", "Seniority", "job_summary.role_seniority"),
    ("Job Overview", "Employment Type", "employment_type"),
    ("Job Overview", "Experience Level", "experience_level"),
    ("Job Overview", "Workplace", "workplace_type"),
    ("Job Overview", "Locations", "location_and_work_model.locations"),
    ("Job Overview", "Visa Sponsorship", "job_summary.visa_sponsorship"),
    ("Company Details", "Company Type", "company_information.company_type"),
    ("Company Details", "Company Values", "company_information.company_values_keywords"),
    ("Qualifications Summary", "Experience Min (Yrs)", "required_qualifications.experience_years_min"),
    ("Qualifications Summary", "Experience Max (Yrs)", "required_qualifications.experience_years_max"),
    ("Qualifications Summary", "Education", "required_qualifications.education_requirements"),
    ("Qualifications Summary", "Key Tech Platforms", f"{_TS}.cloud_platforms"),
    ("Qualifications Summary", "Key Languages", GENERAL_PURPOSE_PATH),
    ("Qualifications Summary", "Key Databases", f"{_TS}.database_technologies"),
    ("Qualifications Summary", "Methodologies", "required_qualifications.methodologies_practices"),
    ("Qualifications Summary", "Soft Skills", "required_qualifications.soft_skills_keywords"),
    ("Qualifications Summary", "Preferred Skills", "preferred_qualifications.skills_keywords"),
]

# Texts an older loader wrote in place of missing values.
LEGACY_NULL_TEXTS = ["None", "nan"]

# Default snapshot naming: <site>_scrap_<YYYY-MM-DD>.parquet
DEFAULT_SITE = "jobboard"
SNAPSHOT_PREFIX = f"{DEFAULT_SITE}_scrap_"
SNAPSHOT_SUFFIX = ".parquet"
