"""Cleaning labels and text: one spelling per technology and place, and vocabulary checks.

Skill lists are rewritten by a join: items are exploded with their place, matched to the
vocabulary's spellings and gathered again per row, so the vocabulary may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.labels import conformed_label_columns, label_text
from jobmarket.operators.dashboard import facet_report
from jobmarket.operators.labeling import is_real_id
from jobmarket.operators.load import is_legacy_null
from jobmarket.operators.tagging import skill_paths, skill_vocabulary
from jobmarket.schemas import (
    CLOSED_LIST_PATHS,
    FACETS,
    LABEL_BODY_SCHEMA,
    STAGING_COLUMNS,
    leaf_paths,
)

_SEP = "\u0000"


def clean_text(text: Column) -> Column:
    """Lower case; every character other than a letter, digit, white space, +, # or . becomes
    a space; white-space runs become one space; both ends trimmed. Idempotent."""
    kept = F.regexp_replace(F.lower(text), r"(?U)[^\p{L}\p{Nd}\s+#.]", " ")
    return F.trim(F.regexp_replace(kept, r"(?U)\s+", " "))


def trim_space(text: Column) -> Column:
    """Remove surrounding white space (Unicode)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def lower_spaced(text: Column) -> Column:
    """Lower case, with every white-space run as one space and none at the ends (Unicode)."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def location_spelling(text: Column) -> Column:
    """Trimmed, inner white-space runs as one space, each word capitalised (Unicode)."""
    return F.initcap(F.regexp_replace(trim_space(text), r"(?U)\s+", " "))


def _vocab_key(path: Column, form: Column) -> Column:
    return F.concat(path, F.lit(_SEP), F.lower(form))


def vocabulary_lookup(vocabulary: DataFrame) -> DataFrame:
    """(key, standard): path and lower-cased spelling to the term in lower case; a spelling
    shared by two terms of one path goes to the smaller term."""
    return (
        skill_vocabulary(vocabulary)
        .groupBy(_vocab_key(F.col("path"), F.col("form")).alias("key"))
        .agg(F.lower(F.min("term")).alias("standard"))
    )


def with_standard_lists(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Rows (repeats included) as ``row``, with ``lists``: for each skill path, the row's items
    in standard form, NULL and empty ones dropped, each once in order of first occurrence.

    An item is trimmed and becomes the standard term in lower case when it equals a spelling of
    its path, ignoring case. Rows are numbered before their items part and gathered by that
    number, which is combined map-side when the vocabulary is small enough to broadcast.
    """
    empty = F.array().cast("array<string>")
    tagged = F.flatten(F.array(*[
        F.transform(F.coalesce(F.col(p), empty), _item_tagger(p)) for p in list_leaves()]))
    numbered = rows.select(F.struct("*").alias("row"), tagged.alias("_tagged"),
                           F.monotonically_increasing_id().alias("_n"))
    items = numbered.select("row", "_n", F.posexplode_outer("_tagged").alias("_at", "_item"))
    trimmed = trim_space(F.col("_item.raw"))
    known = vocabulary_lookup(vocabulary)
    found = items.join(known, _vocab_key(F.col("_item.path"), trimmed) == F.col("key"), "left")
    named = F.when(trimmed != "", F.struct(
        "_at", F.col("_item.path").alias("path"), F.coalesce("standard", trimmed).alias("item")))
    paths = [r.path for r in skill_paths(vocabulary).where(
        F.col("path").isin(*list_leaves())).collect()]  # some of the schema's few lists
    gathered = found.groupBy("_n").agg(
        F.first("row").alias("row"), F.array_sort(F.collect_list(named)).alias("_items"))
    lists = [F.array_distinct(F.transform(
        F.filter("_items", _on_path(p)), lambda x: x["item"])).alias(p) for p in paths]
    return gathered.select("row", (F.struct(*lists) if lists else F.lit(None)).alias("lists"))


def _item_tagger(path: str):
    return lambda raw: F.struct(F.lit(path).alias("path"), raw.alias("raw"))


def _on_path(path: str):
    return lambda x: x["path"] == path


def _listed_paths(rows: DataFrame) -> list[str]:
    dtype = rows.schema["lists"].dataType
    return dtype.fieldNames() if isinstance(dtype, T.StructType) else []


def list_leaves(schema: T.StructType = LABEL_BODY_SCHEMA) -> list[str]:
    return [p for p, t in leaf_paths(schema) if isinstance(t, T.ArrayType)]


def normalize_tech_names(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(job_id, path, item): distinct standard items of every skill list of every label.

    Items of all list leaves are exploded once, kept for skill paths by a join, and mapped
    by a join to the spelling lookup, so the vocabulary may be of any size.
    """
    paths = list_leaves()
    tagged = F.array(*[
        F.struct(F.lit(p).alias("path"),
                 F.coalesce(F.col(p), F.array().cast("array<string>")).alias("items"))
        for p in paths
    ])
    items = (
        labels.where(F.col("job_id").isNotNull())
        .select("job_id", F.inline(tagged))
        .join(skill_paths(vocabulary), "path", "left_semi")
        .select("job_id", "path", F.explode("items").alias("raw"))
        .where(F.col("raw").isNotNull())
        .withColumn("trimmed", trim_space(F.col("raw")))
        .where(F.col("trimmed") != "")
    )
    lookup = vocabulary_lookup(vocabulary)
    return (
        items.withColumn("key", _vocab_key(F.col("path"), F.col("trimmed")))
        .join(lookup, "key", "left")
        .select("job_id", "path", F.coalesce("standard", "trimmed").alias("item"))
        .distinct()
    )


def standardize_locations(labels: DataFrame) -> DataFrame:
    """(job_id, location): distinct standard spellings of each label's locations."""
    return (
        labels.where(F.col("job_id").isNotNull())
        .select("job_id", F.explode("location_and_work_model.locations").alias("raw"))
        .where(F.col("raw").isNotNull())
        .select("job_id", location_spelling(F.col("raw")).alias("location"))
        .where(F.col("location") != "")
        .distinct()
    )


def validate_vocabularies(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(path, value, frequency): closed-list values not exactly among the path's terms,
    with the number of label rows holding each."""
    values = F.array(*[
        F.struct(F.lit(p).alias("path"), F.col(p).alias("value")) for p in CLOSED_LIST_PATHS
    ])
    terms = vocabulary.where(F.col("path").isin(*CLOSED_LIST_PATHS)).select(
        "path", F.col("term").alias("value")).distinct()
    return (
        labels.select(F.inline(values))
        .where(F.col("value").isNotNull())
        .join(terms, ["path", "value"], "left_anti")
        .groupBy("path", "value").agg(F.count(F.lit(1)).alias("frequency"))
    )


def _rebuild(dtype: T.StructType, col: Column, prefix: str, fix) -> Column:
    fields = []
    for f in dtype.fields:
        path = f"{prefix}{f.name}"
        sub = col.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            fields.append(_rebuild(f.dataType, sub, path + ".", fix).alias(f.name))
        else:
            fields.append(fix(path, f.dataType, sub).alias(f.name))
    return F.struct(*fields)


def clean_labels(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every label with a job_id, conformed, skill lists in standard names (each once, in
    order of first occurrence) and locations in one spelling (each once, sorted)."""
    listed = with_standard_lists(labels.where(F.col("job_id").isNotNull()), vocabulary)
    paths = _listed_paths(listed)
    conformed = listed.select("row.*", "lists").select(*conformed_label_columns(), "job_id", "lists")

    def fix(path, dtype, value):
        if path == "location_and_work_model.locations":
            spelled = F.transform(value, lambda x: F.when(
                x.isNotNull(), location_spelling(x)))
            return F.array_sort(F.array_distinct(
                F.filter(spelled, lambda x: x.isNotNull() & (x != F.lit("")))))
        if path in paths:
            return F.col("lists")[path]
        return value

    structs = [
        _rebuild(f.dataType, F.col(f.name), f.name + ".", fix).alias(f.name)
        for f in LABEL_BODY_SCHEMA.fields
    ]
    return conformed.select(*structs, "job_id")


def clean_labels_text(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return clean_labels(labels, vocabulary).select("job_id", label_text().alias("label"))


def normalized_facet_report(enriched: DataFrame, vocabulary: DataFrame,
                            facets=FACETS) -> DataFrame:
    """The skill facets of the facet report, counted after mapping items to standard names;
    an item repeated within one row after mapping counts once. Facets that are not skill
    lists of the vocabulary give no rows."""
    rows = with_standard_lists(enriched, vocabulary)
    paths = _listed_paths(rows)
    listed = [(t, n, p) for t, n, p in facets if p in paths]
    return facet_report(rows, listed, values=[F.col("lists")[p] for _, _, p in listed])


def skill_share_by_week(staging: DataFrame, labels: DataFrame,
                        vocabulary: DataFrame) -> DataFrame:
    """Per ISO week and standard skill: how many of the week's labelled postings name it,
    and their share of all the week's labelled postings.

    A posting counts once per week however many days it was staged; skills are the
    standard names of ``normalize_tech_names``, so spelling variants count together. The
    week is identified by its Monday. Each step is a grouped aggregation or a join on
    job_id, so the work grows with the data and no task sees a whole week.
    """
    week = F.date_trunc("week", F.col("ingestionDate")).cast("date")
    postings = (
        staging.select(week.alias("week_start"), "job_id").distinct()
        .join(labels.select("job_id").where(F.col("job_id").isNotNull()).distinct(),
              "job_id", "left_semi")
    )
    totals = postings.groupBy("week_start").agg(F.count(F.lit(1)).alias("labelled_postings"))
    skills = normalize_tech_names(labels, vocabulary)
    named = (
        postings.join(skills, "job_id")
        .groupBy("week_start", "path", "item").agg(F.count(F.lit(1)).alias("postings"))
    )
    return named.join(totals, "week_start").select(
        "week_start", "path", "item", F.col("postings").cast("bigint").alias("postings"),
        F.col("labelled_postings").cast("bigint").alias("labelled_postings"),
        (F.col("postings") / F.col("labelled_postings")).alias("share"),
    )


def named_skills(labels: DataFrame, vocabulary: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` and ``standard`` for each item of a label's lists that equals a spelling of its
    path, ignoring case and surrounding white space."""
    tagged = F.array(*[F.struct(F.lit(p).alias("path"), F.col(p).alias("items"))
                       for p in list_leaves()])
    rows = labels.select(F.struct(*columns).alias("row"), F.inline(tagged))
    keys = rows.select("row", "path", F.explode("items").alias("raw")).select(
        "row", _vocab_key(F.col("path"), trim_space(F.col("raw"))).alias("key"))
    return keys.join(vocabulary_lookup(vocabulary), "key").select("row.*", "standard")


def match_postings(enriched: DataFrame, vocabulary: DataFrame, known: list[str]) -> DataFrame:
    """How far a person's skills cover what each posting asks for: ``job_id``, ``required``,
    ``matched``, ``coverage`` and ``missing``, sorted.

    ``known`` may name a skill by its term or any of its aliases. A posting's skills are those of
    all its labels, each once; one without a standard skill keeps its row. The vocabulary bounds the
    skills of a posting, and copies of rows are dropped map-side.
    """
    asked = named_skills(enriched, vocabulary, "job_id").distinct()
    own = F.lower(trim_space(F.col("form"))).isin([skill.strip().lower() for skill in known])
    mastered = skill_vocabulary(vocabulary).where(own).select(
        F.lower("term").alias("standard"), F.lit(True).alias("mastered")).distinct()
    counts = asked.join(mastered, "standard", "left").groupBy("job_id").agg(
        F.count("*").alias("required"), F.count("mastered").alias("matched"),
        F.array_sort(F.collect_list(F.when(F.col("mastered").isNull(), F.col("standard")))).alias("missing"))
    none = F.array().cast("array<string>")
    return enriched.select("job_id").distinct().join(counts, "job_id", "left").select(
        "job_id", F.coalesce("required", F.lit(0)).alias("required"),
        F.coalesce("matched", F.lit(0)).alias("matched"),
        F.try_divide("matched", "required").alias("coverage"),
        F.coalesce("missing", none).alias("missing"))


def missing_skills(matches: DataFrame) -> DataFrame:
    """The skills that a person lacks, with the number of postings that ask for each."""
    return matches.select(F.explode("missing").alias("skill")).groupBy("skill").agg(
        F.count("*").alias("postings"))


def skill_pairs_by_role(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(role_title, rank, skill_a, skill_b, postings): how many postings of a role title name
    both of two standard skills.

    Only items that equal a spelling of their path count, and a posting's skills are those of
    all its labels with that title. Pairs form inside one posting's set of skills, which the
    vocabulary bounds, and are counted map-side.
    """
    role = F.col("job_summary.role_title")
    named = named_skills(labels.where(F.col("job_id").isNotNull() & role.isNotNull()), vocabulary,
                         "job_id", role.alias("role_title"))
    sets = named.groupBy("role_title", "job_id").agg(
        F.array_sort(F.collect_set("standard")).alias("skills"))
    pairs = F.flatten(F.transform("skills", lambda a, i: F.transform(
        F.filter("skills", lambda b: b > a), lambda b: F.struct(
            a.alias("skill_a"), b.alias("skill_b")))))
    counts = sets.select("role_title", F.inline(pairs)).groupBy(
        "role_title", "skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings"))
    order = Window.partitionBy("role_title").orderBy(F.desc("postings"), "skill_a", "skill_b")
    return counts.select("role_title", F.row_number().over(order).alias("rank"), "skill_a",
                         "skill_b", "postings")


def regional_skill_demand(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How much more or less often each standard skill is asked for in a location than anywhere.

    One row per ``location`` and ``skill`` that a posting has together: ``postings``,
    ``location_postings``, their quotient ``share``, the skill's ``market_share`` among all
    postings, and ``ratio``, the first share over the second. A posting counts once however many
    labels it has. The vocabulary bounds the skills of a posting, and pairs are counted map-side.
    """
    labelled = labels.where(F.col("job_id").isNotNull())
    skills = named_skills(labelled, vocabulary, "job_id").distinct()
    places = standardize_locations(labelled)
    in_place = places.groupBy("location").agg(F.count("*").alias("location_postings"))
    everywhere = labelled.agg(F.count_distinct("job_id")).scalar()
    market = skills.groupBy("standard").agg((F.count("*") / everywhere).alias("market_share"))
    share = F.col("postings") / F.col("location_postings")
    return (places.join(skills, "job_id").groupBy("location", "standard")
            .agg(F.count("*").alias("postings"))
            .join(in_place, "location").join(market, "standard")
            .select("location", F.col("standard").alias("skill"), "postings", "location_postings",
                    share.alias("share"), "market_share", (share / F.col("market_share")).alias("ratio")))


LOWER_CASE_COLUMNS = ["company_name", "employment_type", "experience_level", "workplace_type",
                      "application_type"]


def clean_postings(staging: DataFrame) -> DataFrame:
    """One row per posting and day, with consistent text and real NULLs.

    Of the stored copies the one with the smallest source_file stays, then the smallest row; a
    grouped minimum, so copies merge map-side. The texts an old loader wrote for missing values
    become NULL, titles and locations get their standard form, and names and types lower case. Rows
    without a usable id are left out.
    """
    smallest = F.min(F.struct("source_file", F.struct(*STAGING_COLUMNS).alias("row"))).alias("first")
    rows = (staging.where(is_real_id(F.col("job_id"))).groupBy("job_id", "ingestionDate").agg(smallest)
            .select("first.row.*"))
    spelling = {"job_title": clean_text, "location": location_spelling,
                **dict.fromkeys(LOWER_CASE_COLUMNS, lower_spaced)}

    def cleaned(name: str) -> Column:
        value = F.when(~is_legacy_null(F.col(name)), F.col(name))
        return (F.nullif(spelling[name](value), F.lit("")) if name in spelling else value).alias(name)

    return rows.select("job_id", *(cleaned(name) for name in STAGING_COLUMNS[1:-1]), "ingestionDate")
