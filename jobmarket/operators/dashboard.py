"""The dashboard's numbers: latest day, enriched rows, KPIs, item frequencies and rankings.

Everything here is a lazy DataFrame over the staging and label tables. The newest day is a
scalar subquery, so on a table partitioned by ``ingestionDate`` the scan reads one partition;
the 32 ranked facet lists come from a single explode and a single aggregation, and ranking
uses a per-facet window whose limit Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.labels import is_list, label_text, path_type
from jobmarket.schemas import DETAIL_FACTS, FACETS, STAGING_COLUMNS, facet_title

FREQUENCY_SCHEMA = "item string, frequency bigint"
RANKED_SCHEMA = "rank int, item string, frequency bigint"
FACET_REPORT_COLUMNS = ["tab", "facet", "title", "rank", "item", "frequency"]


def latest_date(staging: DataFrame) -> Column:
    """The newest ingestionDate of staging, as a scalar subquery column."""
    return staging.select(F.max("ingestionDate")).scalar()


def latest_partition(staging: DataFrame) -> DataFrame:
    """Staging rows of the newest ingestion date, repeats kept; the date comes from staging
    alone, before any join to labels."""
    return staging.where(F.col("ingestionDate") == latest_date(staging))


def enrich(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of staged postings to labels on job_id (exact, NULL never matches).

    A posting with k labels, or stored k times, appears once per pair. The result keeps the
    16 staging columns and the seven label structs; job_id appears once.
    """
    structs = [c for c in labels.columns if c != "job_id"]
    right = labels.where(F.col("job_id").isNotNull()).select("job_id", *structs)
    return postings.select(*STAGING_COLUMNS).join(right, "job_id", "inner")


def latest_enriched(staging: DataFrame, labels: DataFrame) -> DataFrame:
    """The row set behind every dashboard number: newest day's postings with their labels."""
    return enrich(latest_partition(staging), labels)


def with_label_text(enriched: DataFrame) -> DataFrame:
    """Enriched rows as 16 staging columns plus the label in its JSON text form."""
    return enriched.select(*STAGING_COLUMNS, label_text().alias("label"))


def _round_tenth(x: Column) -> Column:
    # One decimal, ties to even on the double: rint(x * 10) / 10.
    return F.rint(x * 10) / 10


KPI_COLUMNS = ["total_jobs", "unique_companies", "avg_min_experience", "common_role",
               "common_location", "remote_percentage"]


def kpi_table(enriched: DataFrame, keys: tuple = ()) -> DataFrame:
    """The six KPIs per key (or once for all rows), from a single pass over the rows.

    Each row contributes four (kind, value) entries: the row itself (with its minimum
    years and remote flag), its company, its role title and its location. One grouped
    aggregation by (keys, kind, value), combined map-side, yields everything: rows and sums
    from the row entries, distinct companies as the number of company groups, and the most
    frequent role and location (ties to the smallest value) as the group with the largest
    count. No task holds all distinct values, and the join behind ``enriched`` runs once.
    """
    null_text = F.lit(None).cast("string")
    null_long = F.lit(None).cast("bigint")
    remote = F.lower(F.col("workplace_type")).contains("remote")

    def entry(kind, value, years=null_long, flag=null_long):
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), years.alias("years"),
                        flag.alias("remote"))

    entries = F.array(
        entry("row", null_text, F.col("required_qualifications.experience_years_min"),
              F.when(remote, F.lit(1)).otherwise(F.lit(0)).cast("bigint")),
        entry("company", F.col("company_name")),
        entry("role", F.col("job_summary.role_title")),
        entry("location", F.col("location")),
    )
    kind = F.col("kind")
    groups = (
        enriched.select(*keys, F.inline(entries))
        .where((kind == "row") | F.col("value").isNotNull())
        .groupBy(*keys, "kind", "value")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("years").alias("years_sum"),
             F.count("years").alias("years_n"), F.sum("remote").alias("remote_n"))
    )
    is_row = kind == "row"

    def most_frequent(which):
        pick = kind == which
        return F.min_by(F.when(pick, F.col("value")),
                        F.when(pick, F.struct((-F.col("c")).alias("c"), F.col("value"))))

    total = F.coalesce(F.sum(F.when(is_row, F.col("c"))), F.lit(0))
    years_n = F.sum(F.when(is_row, F.col("years_n")))
    mean = F.sum(F.when(is_row, F.col("years_sum"))).cast("double") / years_n
    remote_n = F.sum(F.when(is_row, F.col("remote_n")))
    return groups.groupBy(*keys).agg(
        total.cast("bigint").alias("total_jobs"),
        F.count_if(kind == "company").cast("bigint").alias("unique_companies"),
        F.when(years_n > 0, _round_tenth(mean)).alias("avg_min_experience"),
        most_frequent("role").alias("common_role"),
        most_frequent("location").alias("common_location"),
        F.when(total > 0, _round_tenth(F.lit(100.0) * remote_n / total)).alias(
            "remote_percentage"),
    )


def kpis(enriched: DataFrame) -> DataFrame:
    """One row of the six KPIs; empty input gives 0, 0 and NULL for the rest."""
    return kpi_table(enriched).select(*KPI_COLUMNS)


def latest_date_text(staging: DataFrame) -> DataFrame:
    """The newest staging date as YYYY-MM-DD, or NULL for an empty table."""
    return staging.agg(F.date_format(F.max("ingestionDate"), "yyyy-MM-dd").alias("latest_date"))


def kpi_summary(staging: DataFrame, labels: DataFrame) -> DataFrame:
    """The KPI record: latest date, then the six KPIs over the newest day's labelled rows.

    The date is a scalar subquery over staging, so it is reported even when no posting of
    that day has a label.
    """
    enriched = latest_enriched(staging, labels)
    date_text = latest_date_text(staging).scalar()
    return kpis(enriched).select(date_text.alias("latest_date"), *KPI_COLUMNS)


def kpis_by_date(staging: DataFrame, labels: DataFrame) -> DataFrame:
    """The KPI record for every staged day; a day with no labelled posting gives 0, 0, NULLs."""
    per_day = kpi_table(enrich(staging, labels), ("ingestionDate",))
    days = staging.select("ingestionDate").distinct()
    return days.join(per_day, "ingestionDate", "left").select(
        "ingestionDate",
        F.coalesce("total_jobs", F.lit(0)).cast("bigint").alias("total_jobs"),
        F.coalesce("unique_companies", F.lit(0)).cast("bigint").alias("unique_companies"),
        "avg_min_experience", "common_role", "common_location", "remote_percentage",
    )


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def item_column(df: DataFrame, path: str):
    """(column, is_list) for a staged column name or dotted label path; None if unknown."""
    dtype = path_type(df, path)
    if dtype is None or isinstance(dtype, T.StructType):
        return None
    return F.col(path), is_list(dtype)


def item_frequencies(df: DataFrame, path: str) -> DataFrame:
    """Count of each item at a path: list items by occurrence (repeats count, NULL items
    dropped, empty strings kept) or scalar values as text. Unknown paths give no rows."""
    resolved = item_column(df, path)
    if resolved is None:
        return _empty(df, FREQUENCY_SCHEMA)
    col, listy = resolved
    item = F.explode(col) if listy else col.cast("string")
    return (
        df.select(item.alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def _rank_order():
    return [F.desc("frequency"), F.asc("item")]


def top_n(frequencies: DataFrame, n: int) -> DataFrame:
    """The n most frequent items, frequency descending then item ascending, ranked from 1."""
    best = frequencies.orderBy(*_rank_order()).limit(n)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int")
    ).select("rank", "item", "frequency")


def top_n_items(df: DataFrame, path: str, n: int = 10) -> DataFrame:
    return top_n(item_frequencies(df, path), n)


def _tagger(idx: int):
    # A one-argument lambda: transform passes the element index to two-argument ones.
    return lambda x: F.struct(F.lit(idx).alias("f"), x.alias("item"))


def facet_items(df: DataFrame, facets=FACETS, keys: tuple = (), values=None) -> DataFrame:
    """One row per (facet index, item) occurrence over every facet, from a single scan.

    Each facet becomes an array of (f, item) structs: list facets map their items, scalar
    facets contribute one element. NULL lists and structs contribute nothing. ``values``
    optionally gives each facet's items as a ready array column instead of its path.
    """
    parts = []
    for idx, (_, _, path) in enumerate(facets):
        if values is not None:
            col, listy = values[idx], True
        else:
            resolved = item_column(df, path)
            if resolved is None:
                continue
            col, listy = resolved
        if listy:
            tagged = F.transform(
                F.coalesce(col, F.array().cast("array<string>")), _tagger(idx))
        else:
            tagged = F.array(F.struct(F.lit(idx).alias("f"), col.cast("string").alias("item")))
        parts.append(tagged)
    if not parts:
        parts = [F.array().cast("array<struct<f:int,item:string>>")]
    return (
        df.select(*keys, F.inline(F.concat(*parts)))
        .where(F.col("item").isNotNull())
    )


def rank_facets(counts: DataFrame, facets=FACETS, keys: tuple = ()) -> DataFrame:
    """Rank (keys, f, item, frequency) within each facet and keep each facet's top n.

    The window is filtered by a constant bound first, which lets Spark keep only the top
    rows of each facet inside every task before shuffling; the facet's own n, tab and title
    are then looked up from literal arrays, with no join.
    """
    max_n = max(n for _, n, _ in facets)
    w = Window.partitionBy(*keys, "f").orderBy(*_rank_order())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_n)
    tabs = F.array(*[F.lit(t) for t, _, _ in facets])
    ns = F.array(*[F.lit(n) for _, n, _ in facets])
    names = F.array(*[F.lit(p.split(".")[-1]) for _, _, p in facets])
    titles = F.array(*[F.lit(facet_title(n, p)) for _, n, p in facets])
    return (
        ranked.where(F.col("rank") <= F.get(ns, F.col("f")))
        .select(
            *keys,
            F.get(tabs, F.col("f")).alias("tab"),
            F.get(names, F.col("f")).alias("facet"),
            F.get(titles, F.col("f")).alias("title"),
            F.col("rank").cast("int").alias("rank"),
            "item",
            "frequency",
        )
    )


def facet_report(enriched: DataFrame, facets=FACETS, keys: tuple = (),
                 values=None) -> DataFrame:
    """The ranked facet lists over enriched rows, optionally per grouping key (e.g. a day)."""
    counts = (
        facet_items(enriched, facets, keys, values)
        .groupBy(*keys, "f", "item")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return rank_facets(counts, facets, keys)


def job_list_view(enriched: DataFrame) -> DataFrame:
    """The job list: id, title, company and location (NULL shown as N/A), a
    'company - location' subtitle and a /jobs/<id> link; one row per enriched row."""
    na = F.lit("N/A")
    title = F.coalesce("job_title", na)
    company = F.coalesce("company_name", na)
    location = F.coalesce("location", na)
    return enriched.select(
        "job_id",
        title.alias("job_title"),
        company.alias("company_name"),
        location.alias("location"),
        F.concat(company, F.lit(" - "), location).alias("subtitle"),
        F.concat(F.lit("/jobs/"), F.col("job_id")).alias("link"),
    )


def id_from_job_link(link: str | None) -> str | None:
    """The id of a /jobs/<id> link: the text after /jobs/ up to the next /; None otherwise."""
    prefix = "/jobs/"
    if not link or not link.startswith(prefix):
        return None
    job_id = link[len(prefix):].split("/", 1)[0]
    return job_id or None


def job_lookup(enriched: DataFrame, link: str) -> DataFrame:
    """At most one enriched row for a /jobs/<id> link: the match with the smallest
    source_file, then the smallest label text."""
    job_id = id_from_job_link(link)
    if job_id is None:
        return with_label_text(enriched).limit(0)
    return (
        with_label_text(enriched.where(F.col("job_id") == F.lit(job_id)))
        .orderBy(F.asc_nulls_last("source_file"), F.asc_nulls_last("label"))
        .limit(1)
    )


def first_per_job(enriched: DataFrame) -> DataFrame:
    """One enriched row per job_id, the one a /jobs/<id> lookup opens: the smallest
    source_file, then the smallest label text, so the choice never depends on row order."""
    w = Window.partitionBy("job_id").orderBy(F.asc_nulls_last("source_file"),
                                             label_text().asc_nulls_last())
    return enriched.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def _has_text(x: Column) -> Column:
    return x.isNotNull() & x.rlike(r"(?U)\S")


def detail_facts(rows: DataFrame, facts=DETAIL_FACTS) -> DataFrame:
    """Flatten each row into the detail page's labelled facts, one row per shown value.

    Scalars give one value (item_no 0) unless NULL or only white space; numbers are written
    as decimal text and booleans as Yes or No. Lists give one value per item that is not NULL
    and not only white space, item_no counting the kept items from 0. A NULL struct on the
    way hides its facts.
    """
    entries = []
    for fact_no, (section, fact, path) in enumerate(facts, start=1):
        dtype = path_type(rows, path)
        if dtype is None:
            continue
        col = F.col(path)
        if isinstance(dtype, T.ArrayType):
            values = F.filter(F.coalesce(col, F.array().cast("array<string>")), _has_text)
        else:
            if isinstance(dtype, T.BooleanType):
                text = F.when(col, F.lit("Yes")).when(~col, F.lit("No"))
            else:
                text = col.cast("string")
            values = F.when(_has_text(text), F.array(text)).otherwise(
                F.array().cast("array<string>"))
        entries.append(F.struct(
            F.lit(section).alias("section"),
            F.lit(fact_no).alias("fact_no"),
            F.lit(fact).alias("fact"),
            values.alias("values"),
        ))
    flat = rows.select("job_id", F.inline(F.array(*entries)))
    return flat.select(
        "job_id", "section", F.col("fact_no").cast("int").alias("fact_no"), "fact",
        F.posexplode("values").alias("item_no", "value"),
    ).select("job_id", "section", "fact_no", "fact",
             F.col("item_no").cast("int").alias("item_no"), "value")


def job_detail_view(enriched: DataFrame) -> DataFrame:
    """Detail facts of every latest labelled posting, for the row its link opens."""
    return detail_facts(first_per_job(enriched))
