"""SQL (DuckDB dialect) stating independently what the snapshot-loading and staging queries return.

Each constant reads the tables registered as views under their own names; the test-suite runs
them on an independent engine and compares the Spark plans' rows with theirs.
"""

POSTING_COLS = (
    "job_id, job_title, company_name, location, employment_type, experience_level, "
    "workplace_type, applicant_count, reposted_info, skills_summary, application_type, "
    "job_description, job_link, company_logo_url, source_file"
)

_FILES = r"""
WITH files AS (
  SELECT snapshot_path,
         try_strptime(nullif(regexp_extract(regexp_extract(snapshot_path, '([^/]*)$', 1),
                      'jobboard_scrap_([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet', 1), ''),
                      '%Y-%m-%d')::DATE AS file_date
  FROM (SELECT DISTINCT snapshot_path FROM snapshot_rows)
),
dated AS (
  SELECT s.*, f.file_date AS ingestionDate
  FROM snapshot_rows s JOIN files f ON s.snapshot_path = f.snapshot_path
),
target AS (
  SELECT max(snapshot_path) AS p FROM snapshot_rows
  WHERE starts_with(regexp_extract(snapshot_path, '([^/]*)$', 1), 'jobboard_scrap_')
    AND ends_with(regexp_extract(snapshot_path, '([^/]*)$', 1), '.parquet')
)
"""

DATE_FROM_FILENAME_SQL = _FILES + "SELECT snapshot_path, file_date FROM files"

LATEST_SNAPSHOT_FILE_SQL = _FILES + "SELECT p AS snapshot_path FROM target WHERE p IS NOT NULL"

DISTINCT_LOAD_KEYS_SQL = _FILES + """
SELECT DISTINCT job_id, ingestionDate FROM dated
WHERE job_id IS NOT NULL AND ingestionDate IS NOT NULL
"""

EXISTING_KEYS_SQL = _FILES + """
SELECT DISTINCT d.job_id, d.ingestionDate FROM dated d
WHERE d.job_id IS NOT NULL AND d.ingestionDate IS NOT NULL
  AND EXISTS (SELECT 1 FROM staging_postings s
              WHERE s.job_id = d.job_id AND s.ingestionDate = d.ingestionDate)
"""

DROP_LOADED_ROWS_SQL = _FILES + f"""
SELECT {POSTING_COLS}, ingestionDate FROM dated d
WHERE NOT EXISTS (SELECT 1 FROM staging_postings s
                  WHERE s.job_id = d.job_id AND s.ingestionDate = d.ingestionDate)
"""

_LOADED = _FILES + f"""
, f AS (SELECT * FROM dated WHERE snapshot_path = (SELECT p FROM target)),
one AS (
  SELECT *, row_number() OVER (
    PARTITION BY job_id
    ORDER BY source_file ASC NULLS LAST, job_title NULLS FIRST, company_name NULLS FIRST,
      location NULLS FIRST, employment_type NULLS FIRST, experience_level NULLS FIRST,
      workplace_type NULLS FIRST, applicant_count NULLS FIRST, reposted_info NULLS FIRST,
      skills_summary NULLS FIRST, application_type NULLS FIRST, job_description NULLS FIRST,
      job_link NULLS FIRST, company_logo_url NULLS FIRST) AS rn
  FROM f WHERE job_id IS NOT NULL AND job_id <> '' AND ingestionDate IS NOT NULL
),
loaded AS (
  SELECT {POSTING_COLS}, ingestionDate FROM one o
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM staging_postings s
                               WHERE s.job_id = o.job_id AND s.ingestionDate = o.ingestionDate)
)
"""

INCREMENTAL_LOAD_SQL = _LOADED + "SELECT * FROM loaded"

LOAD_AUDIT_SQL = _LOADED + r"""
SELECT
  try_strptime(nullif(regexp_extract(regexp_extract((SELECT p FROM target), '([^/]*)$', 1),
               'jobboard_scrap_([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet', 1), ''),
               '%Y-%m-%d')::DATE AS file_date,
  count(*)::BIGINT AS rows_read,
  count(*) FILTER (WHERE job_id IS NULL OR job_id = '')::BIGINT AS null_ids,
  (SELECT count(*) FROM (SELECT DISTINCT job_id, ingestionDate FROM f x
     WHERE EXISTS (SELECT 1 FROM staging_postings s
                   WHERE s.job_id = x.job_id AND s.ingestionDate = x.ingestionDate)))::BIGINT
    AS keys_stored,
  (count(*) - (SELECT count(*) FROM loaded))::BIGINT AS rows_removed,
  (SELECT count(*) FROM loaded)::BIGINT AS rows_loaded,
  ((SELECT count(*) FROM staging_postings) + (SELECT count(*) FROM loaded))::BIGINT
    AS table_total
FROM f
"""

UNION_BATCHES_SQL = f"SELECT {POSTING_COLS}, snapshot_path FROM snapshot_rows"

STAGING_DUPLICATE_KEYS_SQL = f"""
WITH copies AS (
  SELECT {POSTING_COLS}, ingestionDate, count(*) AS n FROM staging_postings
  GROUP BY ALL
)
SELECT job_id, ingestionDate, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM copies GROUP BY job_id, ingestionDate HAVING sum(n) >= 2
"""

POSTING_PRESENCE_SQL = """
SELECT job_id, min(ingestionDate) AS first_date, max(ingestionDate) AS last_date,
       count(DISTINCT ingestionDate)::BIGINT AS days_seen, count(*)::BIGINT AS row_count
FROM staging_postings WHERE job_id NOT IN ('None', 'nan')
GROUP BY job_id
"""

LABEL_COVERAGE_BY_DATE_SQL = """
WITH lab AS (SELECT DISTINCT job_id FROM job_labels WHERE job_id IS NOT NULL),
s AS (
  SELECT st.ingestionDate, st.job_id, lab.job_id IS NOT NULL AS labelled
  FROM staging_postings st LEFT JOIN lab ON st.job_id = lab.job_id
)
SELECT ingestionDate, count(*)::BIGINT AS staged_rows,
       count(DISTINCT job_id)::BIGINT AS distinct_ids,
       count(DISTINCT CASE WHEN labelled THEN job_id END)::BIGINT AS labelled_ids,
       (count(DISTINCT job_id) - count(DISTINCT CASE WHEN labelled THEN job_id END))::BIGINT
         AS pending_ids
FROM s GROUP BY ingestionDate
"""

_REPAIRED = ", ".join(
    f"CASE WHEN {c} IN ('None', 'nan') THEN NULL ELSE {c} END AS {c}"
    for c in POSTING_COLS.split(", ")[1:]
)

REPAIR_LEGACY_NULLS_SQL = f"""
SELECT job_id, {_REPAIRED}, ingestionDate FROM staging_postings
WHERE job_id NOT IN ('None', 'nan')
"""

COMPANY_HIRING_ACTIVITY_SQL = """
WITH firsts AS (
  SELECT job_id, ingestionDate AS first_date, company_name,
         row_number() OVER (PARTITION BY job_id
                            ORDER BY ingestionDate, source_file ASC NULLS LAST,
                                     company_name ASC NULLS FIRST) AS rn
  FROM staging_postings WHERE job_id NOT IN ('None', 'nan')
),
lasts AS (SELECT job_id, max(ingestionDate) AS last_date FROM staging_postings GROUP BY 1),
p AS (
  SELECT f.job_id, f.first_date, l.last_date, f.company_name
  FROM firsts f JOIN lasts l ON f.job_id = l.job_id
  WHERE f.rn = 1 AND f.company_name IS NOT NULL
)
SELECT company_name, date_trunc('week', first_date)::DATE AS week_start,
       count(*)::BIGINT AS new_postings,
       avg(date_diff('day', first_date, last_date) + 1) AS avg_days_open,
       count(*) FILTER (WHERE last_date = (SELECT max(ingestionDate) FROM staging_postings))::BIGINT
         AS still_open
FROM p GROUP BY 1, 2
"""

REPOSTED_POSTINGS_SQL = """
SELECT job_id, count(DISTINCT ingestionDate)::BIGINT AS days_seen,
       min(ingestionDate) AS first_date, max(ingestionDate) AS last_date,
       count(DISTINCT reposted_info)::BIGINT AS repost_texts,
       count(DISTINCT applicant_count)::BIGINT AS applicant_counts
FROM staging_postings WHERE job_id NOT IN ('None', 'nan')
GROUP BY job_id
HAVING count(DISTINCT reposted_info) >= 2 OR count(DISTINCT applicant_count) >= 2
"""

PARSE_DRIFT_SQL = r"""
WITH fields AS (
    UNPIVOT (SELECT ingestionDate, COLUMNS(* EXCLUDE (job_id, source_file, ingestionDate))
                    IS NULL OR regexp_full_match(COLUMNS(* EXCLUDE (job_id, source_file, ingestionDate)),
                                                 '[\s\x{a0}]*|None|nan') AS "\0"
             FROM staging_postings)
    ON COLUMNS(* EXCLUDE (ingestionDate)) INTO NAME field VALUE lacking),
days AS (
    SELECT ingestionDate, field, count(*) AS row_count, count_if(lacking) AS missing
    FROM fields GROUP BY ALL),
usual AS (
    SELECT *, missing / row_count AS share, sum(missing) OVER w / sum(row_count) OVER w AS usual_share
    FROM days WINDOW w AS (PARTITION BY field ORDER BY ingestionDate ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT ingestionDate, field, row_count, missing, share, usual_share,
       coalesce(share > 0.5 AND usual_share <= 0.5, false) AS alert
FROM usual
"""
