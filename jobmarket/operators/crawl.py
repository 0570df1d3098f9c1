"""Crawl bookkeeping over search-result sightings: which cards a crawl captures, under which
file name, and how many new postings each page and run yielded.

A run reads result pages in order and captures each posting the first time it sees it. In
table form that is "first sighting per (run, id)", a grouped minimum over (page, position)
that Spark combines map-side, so a promoted posting present on every page of every run (a
large share of all rows) costs one partial row per task instead of a hot shuffle key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.cleaning import lower_spaced
from jobmarket.schemas import DEFAULT_SITE

SIGHTING_COLUMNS = ["run_id", "keywords", "location", "page_num", "position", "job_id",
                    "saved", "seen_at"]
DEFAULT_MAX_PAGES = 5

# Characters removed from keywords and location in current page names.
CURRENT_NAME_DROPPED = "\\/*?:\"<>|'."
# Characters removed in legacy page names.
LEGACY_NAME_DROPPED = "\\/*?:\"<>|"


def _char_class(chars: str) -> str:
    return "[" + "".join("\\" + c for c in chars) + "]"


def counted_sightings(sightings: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Sightings within the page limit that carry an id."""
    job_id = F.col("job_id")
    return sightings.where(
        (F.col("page_num") <= max_pages) & job_id.isNotNull() & (job_id != ""))


def first_seen_jobs(sightings: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """One row per (run_id, job_id): its sighting on the smallest page, then position.

    A failed capture still counts as seen. Ties beyond (page, position) go to the smallest
    remaining columns, so exact repeats collapse and the choice is deterministic.
    """
    rest = [c for c in SIGHTING_COLUMNS if c not in ("run_id", "job_id", "page_num", "position")]
    first = F.min(F.struct("page_num", "position", *rest)).alias("_f")
    return (
        counted_sightings(sightings, max_pages)
        .groupBy("run_id", "job_id").agg(first)
        .select("run_id", "_f.keywords", "_f.location", "_f.page_num", "_f.position",
                "job_id", "_f.saved", "_f.seen_at")
    )


def crawl_summary(sightings: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per run and page read (within the limit): new ids captured there; per run, repeated
    on its rows: pages read, distinct ids captured and successful saves."""
    first = first_seen_jobs(sightings, max_pages)
    pages = (
        sightings.where(F.col("page_num") <= max_pages)
        .select("run_id", "page_num").distinct()
    )
    per_page = first.groupBy("run_id", "page_num").agg(
        F.count(F.lit(1)).alias("new_ids"),
        F.count_if(F.col("saved")).alias("_saves"),
    )
    run = Window.partitionBy("run_id")
    return (
        pages.join(per_page, ["run_id", "page_num"], "left")
        .select(
            "run_id", "page_num",
            F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
            F.coalesce("_saves", F.lit(0)).alias("_saves"),
        )
        .select(
            "run_id", "page_num", "new_ids",
            F.count(F.lit(1)).over(run).cast("bigint").alias("pages"),
            F.sum("new_ids").over(run).cast("bigint").alias("distinct_ids"),
            F.sum("_saves").over(run).cast("bigint").alias("saves"),
        )
    )


def clean_name_part(text: Column, max_len: int = 50) -> Column:
    """A search term as used in current page names: its first ``max_len`` characters, the
    characters \\ / * ? : " < > | ' and . removed, white-space runs as _, outer _ stripped."""
    cut = F.substring(text, 1, max_len)
    kept = F.regexp_replace(cut, _char_class(CURRENT_NAME_DROPPED), "")
    spaced = F.regexp_replace(kept, r"(?U)\s+", "_")
    return F.regexp_replace(spaced, "^_+|_+$", "")


def legacy_name_part(text: Column, max_len: int) -> Column:
    """A search term as used in legacy page names: cut, then \\ / * ? : " < > | removed."""
    return F.regexp_replace(F.substring(text, 1, max_len), _char_class(LEGACY_NAME_DROPPED), "")


def page_number(page_num: Column) -> Column:
    """The page number with at least two digits (3 gives 03, 123 gives 123)."""
    return F.format_string("%02d", page_num)


def current_page_name(keywords: Column, location: Column, page_num: Column, job_id: Column,
                      site: str = DEFAULT_SITE) -> Column:
    return F.concat(
        F.lit(f"{site}_"), clean_name_part(keywords), F.lit("_"), clean_name_part(location),
        F.lit("_p"), page_number(page_num), F.lit("_id"), job_id, F.lit(".html"))


def legacy_page_name(keywords: Column, location: Column, page_num: Column, job_id: Column,
                     site: str = DEFAULT_SITE) -> Column:
    return F.concat(
        F.lit(f"{site}_"), legacy_name_part(keywords, 30), F.lit("_"),
        legacy_name_part(location, 20), F.lit("_page_"), page_number(page_num),
        F.lit("_job_"), job_id, F.lit(".html"))


def page_file_names(sightings: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Distinct (keywords, location, page_num, job_id) with both page-name forms."""
    k, loc, p, j = (F.col(c) for c in ("keywords", "location", "page_num", "job_id"))
    return (
        sightings.where(j.isNotNull() & (j != ""))
        .select("keywords", "location", "page_num", "job_id").distinct()
        .select("keywords", "location", "page_num", "job_id",
                current_page_name(k, loc, p, j, site).alias("current_name"),
                legacy_page_name(k, loc, p, j, site).alias("legacy_name"))
    )


def captured_pages(sightings: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                   site: str = DEFAULT_SITE) -> DataFrame:
    """The cards a crawl captures, with the file name each page is saved under."""
    first = first_seen_jobs(sightings, max_pages)
    return first.select(
        "run_id", "job_id", "page_num", "position",
        current_page_name(F.col("keywords"), F.col("location"), F.col("page_num"),
                          F.col("job_id"), site).alias("source_file"))


def search_yield(sightings: DataFrame) -> DataFrame:
    """Which searches bring postings that no search had found before.

    Per search (``keywords`` and ``location``, ignoring letter case and stray spaces): ``runs``,
    distinct ``postings`` and ``new_postings``, those whose earliest sighting is this search's; at
    equal times the smaller search has it. A search that found nothing has 0. Sightings shrink to
    one row per search and posting map-side, so a promoted posting is no hot key.
    """
    cards = sightings.select(
        lower_spaced(F.col("keywords")).alias("keywords"),
        lower_spaced(F.col("location")).alias("location"), "run_id", "seen_at",
        F.nullif("job_id", F.lit("")).alias("job_id"))
    search = ["keywords", "location"]
    found = cards.where("job_id is not null").groupBy(*search, "job_id").agg(
        F.min("seen_at").alias("seen_at"))
    first = found.groupBy("job_id").agg(F.min(F.struct("seen_at", *search)).alias("first"))
    counts = [cards.select(*search, "run_id").distinct().select(*search, F.lit("runs").alias("of")),
              found.select(*search, F.lit("postings").alias("of")),
              first.select("first.keywords", "first.location", F.lit("new_postings").alias("of"))]
    return reduce(DataFrame.unionByName, counts).groupBy(*search).agg(*(
        F.count_if(F.col("of") == name).alias(name) for name in ("runs", "postings", "new_postings")))
