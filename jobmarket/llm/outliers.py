"""Quality rules: texts whose statistics lie far from those of their language and source."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.text import words
from jobmarket.session import new_run_dir

POSITION_BITS = 26  # of a word in its text; the rest of a long holds the hash of a window
FEATURES = 4
CORE_SHARE = 0.75  # of a group's rows that the estimate rests on
STEPS = 6
SMALLEST_GROUP = 100  # smaller groups are judged by their whole language, or by all rows
REJECTED = 1e-7  # share of a normal group beyond the limit
# The smallest spread a feature counts with, so that a group of nearly equal texts, or one in
# which a statistic is mostly 0, does not turn small differences into outliers.
LEAST_SPREAD = (0.05, 0.35, 0.35, 0.35)
PAIRS = list(combinations_with_replacement(range(FEATURES), 2))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each whole text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal an earlier line;
    ``n_repeat_words``, the words inside a window of three words that the text has twice or
    more. All are 0 for NULL.

    Windows are found in place: a long holds a window's hash and position, so sorting brings
    equal windows together, and neighbours with equal hashes are compared word by word.
    """
    low = (1 << POSITION_BITS) - 1
    text = F.coalesce("text", F.lit(""))

    def window(i: Column) -> Column:
        return F.slice("words", i + 1, 3)

    def same(x: Column, y: Column) -> Column:
        return (F.shiftright(x, POSITION_BITS) == F.shiftright(y, POSITION_BITS)) & (
            window(x.bitwiseAND(F.lit(low)).cast("int"))
            == window(y.bitwiseAND(F.lit(low)).cast("int")))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select(
        "doc_id", "lang", "source", words(F.col("text")).alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    hashed = F.sort_array(F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.shiftleft(
            F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)), POSITION_BITS)
        .bitwiseOR(i.cast("long"))))
    counted = counted.select(
        "doc_id", "lang", "source", "words", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashed.alias("windows"))
    repeated = F.sort_array(F.transform(
        F.filter("windows", lambda x, i:
                 F.coalesce(same(x, F.get("windows", i + 1)), F.lit(False))
                 | F.coalesce(same(x, F.get("windows", i - 1)), F.lit(False))),
        lambda x: x.bitwiseAND(F.lit(low))))
    counted = counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        repeated.alias("starts"))
    # A window adds the words up to the next one's start, three at most.
    covered = F.aggregate(F.transform("starts", lambda x, i: F.least(
        F.coalesce(F.get("starts", i + 1) - x, F.lit(3)), F.lit(3)).cast("long")),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return counted.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
                          "n_dup_lines", covered.alias("n_repeat_words"))


def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution with an even number of degrees that lies below x."""
    term = total = math.exp(-x / 2)
    for i in range(1, degrees // 2):
        term *= x / 2 / i
        total += term
    return 1 - total


def chi_square_bound(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return high


def _x(i: int) -> Column:
    return F.col(f"x{i}")


def _moments() -> list[Column]:
    return [F.count("*").alias("n"), *(F.sum(_x(i)).alias(f"s{i}") for i in range(FEATURES)),
            *(F.sum(_x(i) * _x(j)).alias(f"s{i}{j}") for i, j in PAIRS)]


def _estimate(moments: DataFrame, scale: float) -> DataFrame:
    """Centre ``m`` and the triangular root ``l`` of the covariance, per group."""
    n = F.col("n")
    spread = {(i, j): scale * (F.col(f"s{i}{j}") / n - F.col(f"s{i}") * F.col(f"s{j}") / n / n)
              for i, j in PAIRS}
    named = moments.select("cell", *((F.col(f"s{i}") / n).alias(f"m{i}") for i in range(FEATURES)),
                           *(spread[i, j].alias(f"c{i}{j}") for i, j in PAIRS))
    for j in range(FEATURES):  # column by column; each is stored before the next uses it
        rest = reduce(lambda a, k: a - F.col(f"l{j}{k}") ** 2, range(j),
                      F.greatest(F.col(f"c{j}{j}"), F.lit(0.0)) + LEAST_SPREAD[j] ** 2)
        named = named.withColumn(f"l{j}{j}", F.sqrt(F.greatest(
            rest, F.lit(LEAST_SPREAD[j] ** 2 / 4))))
        named = named.withColumns({f"l{i}{j}": reduce(
            lambda a, k, i=i: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j),
            F.col(f"c{j}{i}")) / F.col(f"l{j}{j}") for i in range(j + 1, FEATURES)})
    return named.drop(*(f"c{i}{j}" for i, j in PAIRS))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from the centre, by forward substitution."""
    solved: list[Column] = []
    for i in range(FEATURES):
        rest = reduce(lambda a, k, i=i: a - F.col(f"l{i}{k}") * solved[k], range(i),
                      _x(i) - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, (x * x for x in solved))


def robust_distances(rows: DataFrame, folder: str) -> DataFrame:
    """Adds ``distance``, the squared robust Mahalanobis distance, to rows with a group ``cell``
    and features ``x0`` to ``x3``.

    Minimum covariance determinant: starting from medians and absolute deviations, each step
    estimates centre and covariance from the three quarters of a group that lie closest under
    the step before, which never makes the determinant larger. Rows are summed up by group and
    by narrow rings of distance, so one aggregation finds that core and its moments, and only
    sums leave the tasks. The last ring of the core counts whole. The estimates of each step are
    written under ``folder``.
    """
    def stored(params: DataFrame, step: int | str) -> DataFrame:
        params.write.parquet(f"{folder}/estimate-{step}")
        return rows.sparkSession.read.parquet(f"{folder}/estimate-{step}")

    medians = rows.groupBy("cell").agg(*(
        F.round(F.percentile_approx(_x(i), 0.5, 1000), 3).alias(f"m{i}") for i in range(FEATURES)))
    start = rows.join(stored(medians, "medians"), "cell").groupBy("cell", *(f"m{i}" for i in range(FEATURES))).agg(*(
        F.round(F.percentile_approx(F.abs(_x(i) - F.col(f"m{i}")), 0.5, 1000), 3).alias(f"d{i}")
        for i in range(FEATURES)))
    params = start.select(
        "cell", *(f"m{i}" for i in range(FEATURES)),
        *(F.greatest(1.4826 * F.col(f"d{i}"), F.lit(LEAST_SPREAD[i])).alias(f"l{i}{i}")
          for i in range(FEATURES)),
        *(F.lit(0.0).alias(f"l{j}{i}") for i, j in PAIRS if i != j))
    # The core of a normal group has less spread than the group; this makes up for it.
    scale = CORE_SHARE / chi_square_share(chi_square_bound(CORE_SHARE, FEATURES), FEATURES + 2)
    sums = ["n", *(f"s{i}" for i in range(FEATURES)), *(f"s{i}{j}" for i, j in PAIRS)]
    params = stored(params, 0)
    for step in range(1, STEPS + 1):
        rings = rows.join(params, "cell").withColumn(
            "ring", F.floor(8 * F.log2(_distance() + 0.01))).groupBy("cell", "ring").agg(*_moments())
        # A group has a few hundred rings at most. They add up from the centre until the core is full.
        whole = rings.groupBy("cell").agg(F.sum("n").alias("all"), F.sort_array(F.collect_list(
            F.struct("ring", F.array(*(F.col(c).cast("double") for c in sums)).alias("sums"))))
            .alias("rings"))
        core = whole.withColumn("core", F.aggregate(
            "rings", F.array(*(F.lit(0.0) for _ in sums)),
            lambda total, ring: F.when(
                total[0] < CORE_SHARE * F.col("all"),
                F.zip_with(total, ring["sums"], lambda a, b: a + b)).otherwise(total)))
        params = stored(_estimate(core.select("cell", *(
            F.col("core")[i].alias(c) for i, c in enumerate(sums))), scale), step)
    return rows.join(params, "cell").withColumn("distance", _distance())


def estimation_cells(groups: DataFrame) -> DataFrame:
    """The estimates that the rows of each group (``lang``, ``source``, ``n``) take part in, as
    ``cells``: the one that judges them is marked ``judged``.

    Rows also enter the estimate of their language, or that of all rows, where a smaller group
    needs it. Without 100 rows in all there is no estimate.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    in_language = Window.partitionBy("lang")
    own = F.col("n") >= SMALLEST_GROUP
    language = F.col("lang_rows") >= SMALLEST_GROUP
    sized = groups.withColumn("lang_rows", F.sum("n").over(in_language)).withColumn(
        "small_inside", F.max(~own).over(in_language))
    rest = not sized.where(~language).isEmpty()

    def cell(level: str, judged: Column, *keys: str) -> Column:
        key = F.xxhash64(F.lit(level), *keys, *(F.isnull(key) for key in keys))
        return F.struct(key.alias("cell"), judged.alias("judged"))

    cells = F.array(
        F.when(own, cell("source", F.lit(True), "lang", "source")),
        F.when(language & F.col("small_inside"), cell("language", ~own, "lang")),
        F.when(F.lit(rest), cell("all", ~own & ~language)))
    return sized.where(F.lit(total >= SMALLEST_GROUP)).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.array_compact(cells).alias("cells"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Judges every row (``doc_id``, ``text``, ``lang``, ``source``) by base rules and by its
    distance from its language and source.

    Returns ``doc_id``, the counts of ``text_statistics``, ``base_failed`` (under 50 words, or
    over half of them in repeated windows), ``distance`` and ``kept``. The statistic vector is
    the logarithm of the mean word length and of the percentages of symbols, repeated lines and
    repeated words. Rows that fail the base rules are in no estimate and have no distance.

    A group under 100 rows is judged by an estimate over its whole language, and where that has
    fewer too, by one over all rows. Only a table with under 100 usable rows is judged by the base
    rules alone. NULL languages and sources are groups like any other.
    """
    folder = new_run_dir(documents.sparkSession, "quality")
    spark = documents.sparkSession
    text_statistics(documents).write.parquet(f"{folder}/statistics")
    counts = spark.read.parquet(f"{folder}/statistics").withColumn(
        "base_failed", (F.col("n_words") < 50)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    n = F.greatest("n_words", F.lit(1))
    per_word = [F.log(F.col("word_chars") / n), *(
        F.log1p(100 * F.col(c) / n)
        for c in ("n_symbols", "n_dup_lines", "n_repeat_words"))]
    good = counts.where(~F.col("base_failed"))
    groups = good.groupBy("lang", "source").agg(F.count("*").alias("n"))
    groups.write.parquet(f"{folder}/groups")
    cells = estimation_cells(spark.read.parquet(f"{folder}/groups"))
    (counts.join(cells, ~F.col("base_failed") & F.col("lang").eqNullSafe(F.col("_lang"))
                 & F.col("source").eqNullSafe(F.col("_source")), "left")
     .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "cells", *(x.alias(f"x{i}") for i, x in enumerate(per_word)))
     .write.parquet(f"{folder}/vectors"))
    vectors = spark.read.parquet(f"{folder}/vectors")
    judged = robust_distances(vectors.select("*", F.inline("cells")), folder).where("judged")
    measured = judged.unionByName(
        vectors.where("cells is null").withColumn("distance", F.lit(None).cast("double")),
        allowMissingColumns=True)
    limit = chi_square_bound(1 - REJECTED, FEATURES)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(
            F.col("distance") <= limit, F.lit(True))).alias("kept"), "distance")
