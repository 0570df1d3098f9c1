"""Captured posting pages: which files are pages, what each page says, and the page archive.

Classifying files, decoding them and reading the id from a link are native expressions. Only
reading fields out of markup runs Python: ``extract_job_fields`` parses each page once inside
``mapInArrow``, with the selectors compiled once per task, and every other step stays in the
JVM around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions import html as html_reader
from jobmarket.functions.html import LINES, TEXT
from jobmarket.operators.load import base_name, has_id
from jobmarket.schemas import POSTING_COLUMNS, STAGING_COLUMNS
from jobmarket.session import ship_with_tasks

ship_with_tasks(html_reader)

# Where each posting field sits in a captured page: (CSS selector, how it is read). The
# selectors are those of the job board's page layout; job_link and job_id come from the
# title anchor's href, job_description keeps one line per text node.
DEFAULT_FIELDS = {
    "company_name": (".job-details-jobs-unified-top-card__company-name a", TEXT),
    "company_logo_url": ("a[aria-label*='logo'] img.ivm-view-attr__img--centered", "src"),
    "job_title": (".job-details-jobs-unified-top-card__job-title h1 a", TEXT),
    "location": (".job-details-jobs-unified-top-card__tertiary-description-container "
                 "span[dir='ltr'] > span.tvm__text:first-child", TEXT),
    "reposted_info": (".job-details-jobs-unified-top-card__tertiary-description-container "
                      "span[dir='ltr'] > span.tvm__text:nth-child(3)", TEXT),
    "applicant_count": (".job-details-jobs-unified-top-card__tertiary-description-container "
                        "span[dir='ltr'] > span.tvm__text:nth-child(5)", TEXT),
    "workplace_type": ("li.job-details-jobs-unified-top-card__job-insight--highlight "
                       "span.ui-label:first-of-type span[aria-hidden='true']", TEXT),
    "employment_type": ("li.job-details-jobs-unified-top-card__job-insight--highlight "
                        "span.ui-label:nth-of-type(2) span[aria-hidden='true']", TEXT),
    "experience_level": (
        "li.job-details-jobs-unified-top-card__job-insight--highlight span[dir='ltr']"
        ".job-details-jobs-unified-top-card__job-insight-view-model-secondary", TEXT),
    "skills_summary": ("li.job-details-jobs-unified-top-card__job-insight a[href='#HYM']", TEXT),
    "application_type": ("button.jobs-apply-button span.artdeco-button__text", TEXT),
    "job_link": (".job-details-jobs-unified-top-card__job-title h1 a", "href"),
    "job_description": ("#job-details > div.mt4", LINES),
}

PAGE_SUFFIXES = (".html", ".htm")


def is_page_name(name: Column) -> Column:
    """Base names ending in .html or .htm, in exactly that case."""
    return name.endswith(PAGE_SUFFIXES[0]) | name.endswith(PAGE_SUFFIXES[1])


def decoded(content: Column) -> Column:
    return content.cast("string")


def page_status(content: Column) -> Column:
    """ok, or why a file is not a page: empty, not_utf8 or not_html, tested in that order."""
    text = decoded(content)
    return (
        F.when(content.isNull() | (F.length(content) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~F.lower(text).contains("<html"), F.lit("not_html"))
        .otherwise(F.lit("ok"))
    )


def scan_html_pages(files: DataFrame) -> DataFrame:
    """(path, source_file, status, html) for every file named like a page; html is the
    decoded text of pages with status ok."""
    named = files.select("path", "content", base_name(F.col("path")).alias("source_file"))
    status = page_status(F.col("content"))
    return (
        named.where(is_page_name(F.col("source_file")))
        .select("path", "source_file", status.alias("status"), "content")
        .select("path", "source_file", "status",
                F.when(F.col("status") == "ok", decoded(F.col("content"))).alias("html"))
    )


def valid_pages(files: DataFrame) -> DataFrame:
    return scan_html_pages(files).where(F.col("status") == "ok")


# --- posting id from a link --------------------------------------------------------------

ID_IN_PATH = r"(?:/view/|/jobs/|/postings/|/opportunities/)(\p{Nd}{8,})"
ID_AFTER_SLASH = r"/(\p{Nd}{10,})"
ID_ANYWHERE = r"(\p{Nd}{8,})"


def extract_job_id(link: Column) -> Column:
    """The posting id of a link: the first of three patterns that matches, tried in order:
    a known path segment followed by 8+ digits (whole link, query included); a slash and
    10+ digits, or else any 8+ digits, in the text before the first '?'. NULL otherwise."""
    before_query = F.substring_index(link, "?", 1)

    def found(text: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))

    return F.coalesce(
        found(link, ID_IN_PATH), found(before_query, ID_AFTER_SLASH),
        found(before_query, ID_ANYWHERE))


# --- fields from markup ------------------------------------------------------------------

FIELD_NAMES = [c for c in POSTING_COLUMNS if c not in ("job_id", "source_file")]


def _extractor(fields: dict, block_bytes: int = 1_000_000):
    """Reads pages one by one and hands on their values every ``block_bytes`` of markup, so a
    worker's memory does not follow the number of pages in an Arrow batch."""
    import pyarrow as pa
    import pyarrow.compute as pc

    compile_fields, extract_fields = html_reader.compile_fields, html_reader.extract_fields
    names = [c for c in FIELD_NAMES if c in fields]

    def slices(htmls):
        """Row numbers in runs of about ``block_bytes`` of markup, one row at least."""
        start, size = 0, 0
        for i, length in enumerate(pc.binary_length(htmls).to_pylist()):
            if size and size + (length or 0) > block_bytes:
                yield range(start, i)
                start, size = i, 0
            size += length or 0
        yield range(start, len(htmls))

    def run(batches):
        compiled = compile_fields(fields)
        for batch in batches:
            htmls = batch.column("html")
            for rows in slices(htmls):
                cols = {n: [] for n in names}
                keep = []
                for i in rows:
                    try:
                        values = extract_fields(htmls[i].as_py(), compiled)
                    except Exception:  # page_failures reports pages that give no row
                        continue
                    keep.append(i)
                    for n in names:
                        cols[n].append(values.get(n))
                idx = pa.array(keep, type=pa.int64())
                out = {"path": batch.column("path").take(idx),
                       "source_file": batch.column("source_file").take(idx)}
                for n in names:
                    out[n] = pa.array(cols[n], type=pa.string())
                yield pa.RecordBatch.from_pydict(out)

    schema = ", ".join(["path string", "source_file string"] + [f"{n} string" for n in names])
    return run, schema


def extract_job_fields(pages: DataFrame, fields: dict | None = None) -> DataFrame:
    """One posting row per readable page: the 15 posting columns and the page's path.

    ``pages`` holds (path, source_file, html). A page whose markup cannot be read gives no
    row. job_id is read natively from job_link after extraction.
    """
    fields = DEFAULT_FIELDS if fields is None else fields
    run, schema = _extractor(fields)
    extracted = pages.select("path", "source_file", "html").mapInArrow(run, schema)
    present = set(extracted.columns)
    cols = [
        (F.col(c) if c in present else F.lit(None).cast("string")).alias(c)
        for c in FIELD_NAMES
    ]
    return extracted.select(
        extract_job_id(F.col("job_link")).alias("job_id"), *cols, "source_file", "path"
    ).select(*POSTING_COLUMNS, "path")


def snapshot_day(path: Column) -> Column:
    """The day named by a page's landing folder: /.../<YYYY-MM-DD>/<file>."""
    day = F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def postings_by_day(read: DataFrame, keep_without_id: bool = False) -> DataFrame:
    """Postings of ``extract_job_fields``, each with the day of its landing folder; rows without
    an id are dropped unless ``keep_without_id``."""
    rows = read if keep_without_id else read.where(has_id(F.col("job_id")))
    return rows.select(*POSTING_COLUMNS, snapshot_day(F.col("path")).alias("snapshot_day"))


def corrected_postings(staging: DataFrame, read: DataFrame) -> DataFrame:
    """Staged rows with the values that their pages give now, from rows of ``extract_job_fields``.

    A row's page has its id, file name and day; of several the smallest path counts. A value that
    the page lacks stays as stored, and so do rows without a page. ``changed`` marks rows that
    differ from before.
    """
    fields = [name for name in POSTING_COLUMNS if name not in ("job_id", "source_file")]
    keys = ["job_id", "source_file", "ingestionDate"]
    pages = (read.where(has_id(F.col("job_id")))
             .withColumn("ingestionDate", snapshot_day(F.col("path"))).groupBy(*keys)
             .agg(F.min(F.struct("path", *fields)).alias("page")))
    current = {name: F.coalesce(F.nullif(F.col(f"page.{name}"), F.lit("")), F.col(name))
               for name in fields}
    same = reduce(lambda a, b: a & b, (F.col(n).eqNullSafe(value) for n, value in current.items()))
    return staging.join(pages, keys, "left").select(
        *(current.get(name, F.col(name)).alias(name) for name in STAGING_COLUMNS),
        (~same).alias("changed"))


def page_failures(files: DataFrame, read: DataFrame | None = None,
                  keep_without_id: bool = False) -> DataFrame:
    """(path, source_file, reason) for every page file that no daily snapshot holds.

    The reason is the file's status, or ``unreadable`` for markup that gave no row,
    ``no_job_id``, or ``undated`` when the landing folder names no day. ``read`` has the rows of
    ``extract_job_fields`` for the files, if they are at hand.
    """
    pages = scan_html_pages(files)
    if read is None:
        read = extract_job_fields(pages.where(F.col("status") == "ok"))
    found = read.select("path", (has_id(F.col("job_id")) | F.lit(keep_without_id)).alias("_kept"))
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("_kept").isNull(), F.lit("unreadable"))
        .when(~F.col("_kept"), F.lit("no_job_id"))
        .when(snapshot_day(F.col("path")).isNull(), F.lit("undated"))
    )
    return (
        pages.select("path", "source_file", "status").join(found, "path", "left")
        .select("path", "source_file", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# --- page archive ------------------------------------------------------------------------

def archive_candidates(files: DataFrame) -> DataFrame:
    """(source_file, html, captured_at, path) for page-named files holding valid UTF-8."""
    named = files.select("path", "modification_time", "content",
                         base_name(F.col("path")).alias("source_file"))
    text = decoded(F.col("content"))
    return (
        named.where(is_page_name(F.col("source_file")) & F.is_valid_utf8(text))
        .select("source_file", text.alias("html"),
                F.col("modification_time").alias("captured_at"), "path")
    )


def newest_per_name(candidates: DataFrame) -> DataFrame:
    """One row per source_file: the newest capture, ties to the smallest path. A grouped
    minimum over a struct led by the negated time is combined map-side, so only one copy
    per name and task crosses the shuffle."""
    ranked = F.struct(
        (-F.unix_micros("captured_at")).alias("_t"), F.col("path").alias("_p"),
        F.col("html").alias("html"), F.col("captured_at").alias("captured_at"))
    return (
        candidates.groupBy("source_file").agg(F.min(ranked).alias("_r"))
        .select("source_file", "_r.html", "_r.captured_at", F.col("_r._p").alias("path"))
    )


def archive_pages(files: DataFrame) -> DataFrame:
    """The archive of ``files``: one row per page name, the newest capture winning."""
    return newest_per_name(archive_candidates(files)).select(
        "source_file", "html", "captured_at")
