"""SQL (DuckDB dialect) stating independently what the crawl queries return."""

_FIRST = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, job_id
    ORDER BY page_num, position, keywords NULLS FIRST, location NULLS FIRST,
             saved NULLS FIRST, seen_at NULLS FIRST) AS rn
  FROM card_sightings
  WHERE page_num <= 5 AND job_id IS NOT NULL AND job_id <> ''
),
first AS (
  SELECT run_id, keywords, location, page_num, position, job_id, saved, seen_at
  FROM ranked WHERE rn = 1
)
"""

FIRST_SEEN_JOBS_SQL = _FIRST + "SELECT * FROM first"

CRAWL_SUMMARY_SQL = _FIRST + """
, pages AS (SELECT DISTINCT run_id, page_num FROM card_sightings WHERE page_num <= 5),
per_page AS (
  SELECT run_id, page_num, count(*) AS new_ids, count(*) FILTER (WHERE saved) AS saves
  FROM first GROUP BY run_id, page_num
),
rows AS (
  SELECT p.run_id, p.page_num, coalesce(x.new_ids, 0) AS new_ids, coalesce(x.saves, 0) AS saves
  FROM pages p LEFT JOIN per_page x ON p.run_id = x.run_id AND p.page_num = x.page_num
)
SELECT run_id, page_num, new_ids::BIGINT AS new_ids,
       (count(*) OVER (PARTITION BY run_id))::BIGINT AS pages,
       (sum(new_ids) OVER (PARTITION BY run_id))::BIGINT AS distinct_ids,
       (sum(saves) OVER (PARTITION BY run_id))::BIGINT AS saves
FROM rows
"""

# Unicode white space, spelled out (the SQL engine's \s is ASCII only).
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

EXTRACT_JOB_ID_SQL = r"""
SELECT job_link, coalesce(
  nullif(regexp_extract(job_link, '(?:/view/|/jobs/|/postings/|/opportunities/)(\p{Nd}{8,})', 1), ''),
  nullif(regexp_extract(split_part(job_link, '?', 1), '/(\p{Nd}{10,})', 1), ''),
  nullif(regexp_extract(split_part(job_link, '?', 1), '(\p{Nd}{8,})', 1), '')
) AS extracted_id
FROM (SELECT DISTINCT job_link FROM staging_postings)
"""

SCAN_HTML_PAGES_SQL = r"""
WITH f AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS source_file, content,
         try(decode(content)) AS text
  FROM page_files
)
SELECT path, source_file,
  CASE WHEN octet_length(content) = 0 THEN 'empty'
       WHEN text IS NULL THEN 'not_utf8'
       WHEN NOT contains(lower(text), '<html') THEN 'not_html'
       ELSE 'ok' END AS status,
  CASE WHEN octet_length(content) > 0 AND text IS NOT NULL AND contains(lower(text), '<html')
       THEN text END AS html
FROM f
WHERE ends_with(source_file, '.html') OR ends_with(source_file, '.htm')
"""

ARCHIVE_PAGES_SQL = r"""
WITH f AS (
  SELECT path, modification_time, regexp_extract(path, '([^/]*)$', 1) AS source_file,
         CASE WHEN octet_length(content) = 0 THEN '' ELSE try(decode(content)) END AS html
  FROM page_files
),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY source_file
                               ORDER BY modification_time DESC, path ASC) AS rn
  FROM f
  WHERE (ends_with(source_file, '.html') OR ends_with(source_file, '.htm')) AND html IS NOT NULL
)
SELECT source_file, html, modification_time AS captured_at FROM ok WHERE rn = 1
"""


def _clean(col: str, n: int) -> str:
    cut = f"substring({col}, 1, {n})"
    kept = f"""regexp_replace({cut}, '[\\\\/*?:"<>|''.]', '', 'g')"""
    spaced = f"regexp_replace({kept}, '{_WS}+', '_', 'g')"
    return f"regexp_replace({spaced}, '^_+|_+$', '', 'g')"


def _legacy(col: str, n: int) -> str:
    return f"""regexp_replace(substring({col}, 1, {n}), '[\\\\/*?:"<>|]', '', 'g')"""


PAGE_FILE_NAME_SQL = f"""
SELECT keywords, location, page_num, job_id,
  'jobboard_' || {_clean('keywords', 50)} || '_' || {_clean('location', 50)} || '_p'
    || printf('%02d', page_num) || '_id' || job_id
    || '.html' AS current_name,
  'jobboard_' || {_legacy('keywords', 30)} || '_' || {_legacy('location', 20)} || '_page_'
    || printf('%02d', page_num) || '_job_' || job_id
    || '.html' AS legacy_name
FROM (SELECT DISTINCT keywords, location, page_num, job_id FROM card_sightings
      WHERE job_id IS NOT NULL AND job_id <> '')
"""

CRAWL_CAPTURE_SQL = _FIRST + f"""
SELECT run_id, job_id, page_num, position,
  'jobboard_' || {_clean('keywords', 50)} || '_' || {_clean('location', 50)} || '_p'
    || printf('%02d', page_num) || '_id' || job_id
    || '.html' AS source_file
FROM first
"""

SEARCH_YIELD_SQL = r"""
WITH cards AS (
    SELECT trim(regexp_replace(lower(keywords), '\s+', ' ', 'g')) AS keywords,
           trim(regexp_replace(lower(location), '\s+', ' ', 'g')) AS location,
           run_id, seen_at, nullif(job_id, '') AS job_id
    FROM card_sightings),
firsts AS (
    SELECT keywords, location FROM cards WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seen_at, keywords, location) = 1)
SELECT keywords, location, count(DISTINCT run_id) AS runs, count(DISTINCT job_id) AS postings,
       (SELECT count(*) FROM firsts f
        WHERE f.keywords = c.keywords AND f.location = c.location) AS new_postings
FROM cards c GROUP BY keywords, location
"""
