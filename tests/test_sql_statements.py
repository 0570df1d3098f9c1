"""Every query stated in SQL returns the same rows and columns as that SQL run on DuckDB,
on the regular tables and on the small table set full of NULLs, repeats and repeated keys."""

import os

import pytest

from jobmarket.plans import (
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    exports,
    exports_sql,
    ingest,
    ingest_sql,
    labeling,
    labeling_sql,
    pages,
    pages_sql,
)
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (dashboard.top_languages_latest, dashboard_sql.TOP_LANGUAGES_LATEST_SQL),
    (dashboard.kpi_summary, dashboard_sql.KPI_SUMMARY_SQL),
    (dashboard.latest_ingestion_date, dashboard_sql.LATEST_INGESTION_DATE_SQL),
    (dashboard.kpi_total_jobs, dashboard_sql.KPI_TOTAL_JOBS_SQL),
    (dashboard.kpi_unique_companies, dashboard_sql.KPI_UNIQUE_COMPANIES_SQL),
    (dashboard.job_list_view, dashboard_sql.JOB_LIST_VIEW_SQL),
    (dashboard.latest_partition, dashboard_sql.LATEST_PARTITION_SQL),
    (dashboard.latest_enriched_jobs, dashboard_sql.LATEST_ENRICHED_JOBS_SQL),
    (dashboard.job_lookup, dashboard_sql.JOB_LOOKUP_SQL),
    (dashboard.job_detail_view, dashboard_sql.JOB_DETAIL_VIEW_SQL),
    (dashboard.kpi_avg_min_experience, dashboard_sql.KPI_AVG_MIN_EXPERIENCE_SQL),
    (dashboard.kpi_common_role, dashboard_sql.KPI_COMMON_ROLE_SQL),
    (dashboard.kpi_common_location, dashboard_sql.KPI_COMMON_LOCATION_SQL),
    (dashboard.kpi_remote_percentage, dashboard_sql.KPI_REMOTE_PERCENTAGE_SQL),
    (dashboard.scalar_frequencies, dashboard_sql.SCALAR_FREQUENCIES_SQL),
    (dashboard.array_frequencies, dashboard_sql.ARRAY_FREQUENCIES_SQL),
    (dashboard.top_n_items, dashboard_sql.TOP_N_ITEMS_SQL),
    (dashboard.kpi_by_ingestion_date, dashboard_sql.KPI_BY_INGESTION_DATE_SQL),
    (dashboard.facet_report, dashboard_sql.FACET_REPORT_SQL),
    (dashboard.facet_report_by_ingestion_date, dashboard_sql.FACET_REPORT_BY_INGESTION_DATE_SQL),
    (ingest.date_from_filename, ingest_sql.DATE_FROM_FILENAME_SQL),
    (ingest.latest_snapshot_file, ingest_sql.LATEST_SNAPSHOT_FILE_SQL),
    (ingest.distinct_load_keys, ingest_sql.DISTINCT_LOAD_KEYS_SQL),
    (ingest.existing_keys, ingest_sql.EXISTING_KEYS_SQL),
    (ingest.drop_loaded_rows, ingest_sql.DROP_LOADED_ROWS_SQL),
    (ingest.incremental_load_job, ingest_sql.INCREMENTAL_LOAD_SQL),
    (ingest.load_audit, ingest_sql.LOAD_AUDIT_SQL),
    (ingest.union_batches, ingest_sql.UNION_BATCHES_SQL),
    (ingest.staging_duplicate_keys, ingest_sql.STAGING_DUPLICATE_KEYS_SQL),
    (ingest.posting_presence, ingest_sql.POSTING_PRESENCE_SQL),
    (ingest.label_coverage_by_date, ingest_sql.LABEL_COVERAGE_BY_DATE_SQL),
    (ingest.company_hiring_activity, ingest_sql.COMPANY_HIRING_ACTIVITY_SQL),
    (ingest.reposted_postings, ingest_sql.REPOSTED_POSTINGS_SQL),
    (ingest.repair_legacy_nulls, ingest_sql.REPAIR_LEGACY_NULLS_SQL),
    (labeling.pending_job_ids, labeling_sql.PENDING_JOB_IDS_SQL),
    (labeling.fetch_pending_descriptions, labeling_sql.FETCH_PENDING_DESCRIPTIONS_SQL),
    (pages.first_seen_jobs, pages_sql.FIRST_SEEN_JOBS_SQL),
    (pages.crawl_summary, pages_sql.CRAWL_SUMMARY_SQL),
    (pages.extract_job_id, pages_sql.EXTRACT_JOB_ID_SQL),
    (pages.scan_html_pages, pages_sql.SCAN_HTML_PAGES_SQL),
    (pages.archive_pages_job, pages_sql.ARCHIVE_PAGES_SQL),
    (pages.page_file_name, pages_sql.PAGE_FILE_NAME_SQL),
    (pages.crawl_capture_job, pages_sql.CRAWL_CAPTURE_SQL),
    (cleaning.validate_vocabularies, cleaning_sql.VALIDATE_VOCABULARIES_SQL),
    (cleaning.clean_text, cleaning_sql.CLEAN_TEXT_SQL),
    (cleaning.normalize_tech_names, cleaning_sql.NORMALIZE_TECH_NAMES_SQL),
    (cleaning.skill_share_by_week, cleaning_sql.SKILL_SHARE_BY_WEEK_SQL),
    (cleaning.normalized_facet_report, cleaning_sql.NORMALIZED_FACET_REPORT_SQL),
    (labeling.label_run_summary, labeling_sql.LABEL_RUN_SUMMARY_SQL),
    (exports.scan_json_records, labeling_sql.SCAN_JSON_RECORDS_SQL),
    (exports.dashboard_refresh_job, dashboard_sql.KPI_SUMMARY_SQL),
    (exports.build_training_examples, exports_sql.BUILD_TRAINING_EXAMPLES_SQL),
    (cleaning.standardize_locations_dates, cleaning_sql.STANDARDIZE_LOCATIONS_SQL),
    (labeling.duplicate_label_report, labeling_sql.DUPLICATE_LABEL_REPORT_SQL),
    (labeling.export_labels_json, labeling_sql.EXPORT_LABELS_JSON_SQL),
    (labeling.extract_experience_years, labeling_sql.EXTRACT_EXPERIENCE_YEARS_SQL),
    (labeling.build_label_prompt, labeling_sql.BUILD_LABEL_PROMPT_SQL),
    (labeling.parse_label_json, labeling_sql.PARSE_LABEL_JSON_SQL),
    (labeling.tag_skills, labeling_sql.TAG_SKILLS_SQL),
    (labeling.offline_label_job, labeling_sql.OFFLINE_LABEL_JOB_SQL),
    (labeling.incremental_label_job, labeling_sql.INCREMENTAL_LABEL_JOB_SQL),
    (cleaning.clean_labels_job, cleaning_sql.CLEAN_LABELS_JOB_SQL),
    (labeling.conform_labels, labeling_sql.CONFORM_LABELS_SQL),
    (labeling.label_responses_job, labeling_sql.LABEL_RESPONSES_JOB_SQL),
    (pages.search_yield_report, pages_sql.SEARCH_YIELD_SQL),
    (ingest.parse_drift_report, ingest_sql.PARSE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_statement(spark, sf_small, odd_dir, folder_name, query, sql):
    folder = sf_small if folder_name == "sf0.01" else odd_dir
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    df = query(spark, folder)
    cols, want = sql_rows(duck(folder), sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert rows_of(df) == want
