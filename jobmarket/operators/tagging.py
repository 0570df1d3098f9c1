"""Offline labelling: standard skill terms and years of experience read from descriptions.

``tag_skills`` finds vocabulary terms as whole tokens. Rather than one regular expression per
term, each description is cut once into short snippets that start at token boundaries, and the
snippets are equi-joined to the vocabulary forms on their first characters; a candidate pair
is then confirmed by comparing the snippet's prefix with the form. Spark picks the join
strategy from the vocabulary's size (a broadcast for the usual few hundred forms, a shuffle
join beyond the broadcast threshold), and the cost grows with the text, not with text times
vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.schemas import CLOSED_LIST_PATHS

# Characters that make a neighbouring match part of a longer token.
WORD_CHAR = r"[\p{L}\p{Nd}_]"
# Forms shorter than this match with exact letter case (R, Go, JS, C#).
CASE_EXACT_BELOW = 3
KEY_LEN = 3


def skill_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """(path, term, form): every spelling of a skill term, the term itself included.

    Closed-list paths (seniority, company type, specification level, remote status) are
    not skill lists and are left out.
    """
    skills = vocabulary.where(~F.col("path").isin(*CLOSED_LIST_PATHS))
    terms = skills.select("path", "term", F.col("term").alias("form"))
    aliases = skills.where(F.col("alias").isNotNull()).select(
        "path", "term", F.col("alias").alias("form"))
    return terms.unionByName(aliases).where(F.length("form") > 0).distinct()


def skill_paths(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.where(~F.col("path").isin(*CLOSED_LIST_PATHS)).select("path").distinct()


def _match_key(text: Column, n: Column) -> Column:
    return F.lower(F.substring(text, 1, n))


def token_snippets(docs: DataFrame, text_col: str, width: int) -> DataFrame:
    """(job_id, snippet) for every position of the text that starts a token candidate: a
    non-space character not preceded by a letter, digit or underscore. A snippet holds up
    to ``width`` characters from there, enough to compare a form and the character after."""
    pattern = rf"(?<!{WORD_CHAR})(?=(\S[\s\S]{{0,{width - 1}}}))"
    return docs.select(
        "job_id", F.explode(F.regexp_extract_all(F.col(text_col), F.lit(pattern), 1))
        .alias("snippet"))


def _form_key(form: Column, flen: Column) -> Column:
    """Join key of a form: its first three characters lower-cased (tag L), or for forms
    matched with exact case, its first character as written (tag S)."""
    return F.when(flen >= KEY_LEN, F.concat(F.lit("L"), _match_key(form, F.lit(KEY_LEN)))) \
        .otherwise(F.concat(F.lit("S"), F.substring(form, 1, 1)))


def tag_terms(docs: DataFrame, vocabulary: DataFrame, text_col: str = "job_description",
              snippet_len: int = 60) -> DataFrame:
    """(job_id, path, term) for each skill term whose term or alias occurs in the text as a
    whole token. Forms of three or more characters match in any letter case, shorter ones
    exactly.

    The texts are cut into snippets once; each snippet offers two keys (its lower-cased
    three-character prefix and its first character), so one equi-join to the forms finds
    every candidate, which is then confirmed by comparing the snippet's prefix with the
    form and checking the character after it. A form that does not fit into a snippet of
    ``snippet_len`` characters is found by its beginning and then looked up in the full text of
    the few postings that have it.
    """
    forms = skill_vocabulary(vocabulary).select(
        "path", "term", "form", F.length("form").alias("flen"))
    keyed_forms = forms.withColumn("key", _form_key(F.col("form"), F.col("flen")))
    snippet = F.col("snippet")
    keys = F.array(F.concat(F.lit("L"), _match_key(snippet, F.lit(KEY_LEN))),
                   F.concat(F.lit("S"), F.substring(snippet, 1, 1)))
    candidates = (
        token_snippets(docs, text_col, snippet_len)
        .select("job_id", "snippet", F.explode(keys).alias("key"))
        .join(keyed_forms, "key")
    )
    head = F.substring(snippet, 1, F.col("flen"))
    after = F.substring(snippet, F.col("flen") + 1, 1)
    same = F.when(
        F.col("flen") >= CASE_EXACT_BELOW,
        F.lower(head) == F.lower(F.substring("form", 1, snippet_len))
    ).otherwise(head == F.col("form"))
    bounded = (F.length(snippet) == F.col("flen")) | ~after.rlike(f"^{WORD_CHAR}$")
    fits = F.col("flen") < snippet_len
    started = candidates.where(same & (bounded | ~fits)).withColumn(
        "rest", F.when(~fits, F.lower("form"))).select("job_id", "path", "term", "rest").distinct()
    long_form = F.concat(F.lit(rf"(?<!{WORD_CHAR})\Q"), F.col("rest"), F.lit(rf"\E(?!{WORD_CHAR})"))
    confirmed = started.where(F.col("rest").isNotNull()).join(
        docs.select("job_id", F.lower(text_col).alias("_text")), "job_id").where(
        F.regexp_like("_text", long_form))
    return (
        started.where(F.col("rest").isNull()).select("job_id", "path", "term")
        .unionByName(confirmed.select("job_id", "path", "term"))
        .distinct()
    )


# --- years of experience -----------------------------------------------------------------

_N = "([0-9]+)"
_S = r"\s+"
# Stated forms, ranges first: a-b years, a to b years, between a and b years,
# entre a e b anos; open bounds: a+ years, a+ anos, at least a years, minimum a years,
# pelo menos a, al menos a años.
EXPERIENCE_FORMS = [
    f"{_N}-{_N}{_S}years",
    f"{_N}{_S}to{_S}{_N}{_S}years",
    f"between{_S}{_N}{_S}and{_S}{_N}{_S}years",
    f"entre{_S}{_N}{_S}e{_S}{_N}{_S}anos",
    rf"{_N}\+{_S}years",
    rf"{_N}\+{_S}anos",
    f"at{_S}least{_S}{_N}{_S}years",
    f"minimum{_S}{_N}{_S}years",
    f"pelo{_S}menos{_S}{_N}",
    f"al{_S}menos{_S}{_N}{_S}años",
]
EXPERIENCE_PATTERN = "(?iU)" + "|".join(f"(?:{f})" for f in EXPERIENCE_FORMS)


def experience_years(text: Column):
    """(years_min, years_max, matched_text) of the leftmost stated form; NULLs when none.

    At one start position only one form can match, as every form's first word differs or
    is followed by a different character, so the leftmost match is the unique longest one.
    """
    matched = F.nullif(F.regexp_extract(text, EXPERIENCE_PATTERN, 0), F.lit(""))
    numbers = F.regexp_extract_all(matched, F.lit("([0-9]+)"), 1)
    is_range = F.size(numbers) >= 2
    first = F.try_element_at(numbers, F.lit(1)).try_cast("bigint")
    second = F.when(is_range, F.try_element_at(numbers, F.lit(2)).try_cast("bigint"))
    return (F.when(matched.isNotNull(), first), F.when(matched.isNotNull(), second), matched)


def extract_experience_years(descriptions: DataFrame) -> DataFrame:
    """(job_id, years_min, years_max, matched_text) per description."""
    lo, hi, text = experience_years(F.col("job_description"))
    return descriptions.select(
        "job_id", lo.alias("years_min"), hi.alias("years_max"), text.alias("matched_text"))
