"""Language identification: first the language family, then the language within it."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from jobmarket.llm.tasks import map_batches
from jobmarket.llm.text import blocks
from jobmarket.session import new_run_dir

UNKNOWN = "und"
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "indic": ("hi", "ur", "bn", "mr", "ne", "gu", "pa"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "semitic": ("ar", "he", "mt", "am"),
    "uralic": ("fi", "et", "hu"),
}
FEATURES = 2048
ROWS_PER_LANGUAGE = 400  # the classifiers are fitted on about so many texts of each language
LETTER = regex.compile(r"\p{L}")
# ASCII characters that are no letters all count as a space.
FOLDED = np.array([byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)],
                  dtype=np.uint32)


def profile(text: str) -> np.ndarray:
    """How often each hashed sequence of three bytes occurs in the lower-cased text: square
    roots of the counts, scaled to length 1."""
    data = FOLDED[np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)]
    if len(data) < 3:
        data = np.concatenate([data, np.full(3 - len(data), 32, np.uint32)])
    hashed = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761)
    counts = np.bincount(hashed >> np.uint32(21), minlength=FEATURES).astype(np.float64)
    counts[(32 * 993 * 2654435761 % 2**32) >> 21] = 0.0  # runs of spaces
    return np.sqrt(counts) / max(1.0, math.sqrt(counts.sum()))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.column("lang"),
                 pa.array([profile(text or "") for text in block.column("text").to_pylist()],
                          pa.list_(pa.float64()))], names=["lang", "profile"])


def family_of(lang: str) -> str:
    """The family of a language code; a language outside the table is a family of its own."""
    base = re.split("[-_]", lang.lower())[0]
    return next((name for name, members in FAMILIES.items() if base in members), lang)


class Machines:
    """One linear support vector machine for every pair of classes."""

    def __init__(self, classes: list[str], weights: np.ndarray, biases: np.ndarray):
        self.classes, self.weights, self.biases = classes, weights, biases

    def winners(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the class that wins most of its pairs, by number, and how sure its
        closest pair is, from 0 to 1. Ties go to the larger sum of margins."""
        votes = np.zeros((len(profiles), len(self.classes)))
        closest = np.full(votes.shape, np.inf)
        if len(self.classes) > 1:
            margins = profiles @ self.weights.T + self.biases
            for pair, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
                margin = margins[:, pair]
                for one, sign in ((a, -1), (b, 1)):
                    votes[:, one] += (sign * margin > 0) + 0.01 * np.tanh(sign * margin)
                    closest[:, one] = np.minimum(closest[:, one], sign * margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-np.clip(closest[np.arange(len(best)), best], -30, 30)))


def _fit(rows: DataFrame, name: Column, classes: list[str]) -> Machines:
    weights, biases = [], []
    for a, b in combinations(classes, 2):
        pair = rows.select("features", name.alias("name")).where(F.col("name").isin(a, b))
        model = LinearSVC(maxIter=20, regParam=0.001, standardization=False).fit(
            pair.select("features", (F.col("name") == b).cast("double").alias("label")))
        weights.append(model.coefficients.toArray())
        biases.append(model.intercept)
    return Machines(classes, np.array(weights).reshape(-1, FEATURES), np.array(biases))


class LanguageModel:
    """Machines between families, and within each family between its languages."""

    def __init__(self, families: Machines, languages: list[Machines]):
        self.families, self.languages = families, languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text. A text that is NULL or has no letter is ``und`` at
        score 0, as is every text if nothing could be learned."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if text and LETTER.search(text)]
        if not known or not self.languages:
            return names, scores
        profiles = np.array([profile(texts[i]) for i in known])
        family, sure = self.families.winners(profiles)
        for number, machines in enumerate(self.languages):
            rows = np.flatnonzero(family == number)
            best, within = machines.winners(profiles[rows])
            for row, lang, score in zip(rows, best, np.minimum(within, sure[rows])):
                names[known[row]], scores[known[row]] = machines.classes[lang], float(score)
        return names, scores


def learn(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fits the machines on labelled texts (``doc_id``, ``text``, ``lang``).

    The fit uses about ``rows_per_language`` texts of each language, picked by a hash of their
    id, so its cost does not depend on the corpus. Rows without a language or text are left out.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(Machines([], np.zeros((0, FEATURES)), np.zeros(0)), [])
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, rows_per_language / count).otherwise(share)
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    folder = new_run_dir(spark, "language-profiles")
    picked.select("lang", "text").transform(map_batches,
        _profiles, "lang string, profile array<double>").write.parquet(folder)
    rows = spark.read.parquet(folder).coalesce(4).select(
        "lang", array_to_vector("profile").alias("features")).persist()
    learned = sorted(row["lang"] for row in rows.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for lang in learned:
        members.setdefault(family_of(lang), []).append(lang)
    family = F.lit(None)
    for name, langs in members.items():
        family = F.when(F.col("lang").isin(langs), name).otherwise(family)
    model = LanguageModel(_fit(rows, family, list(members)),
                          [_fit(rows, F.col("lang"), langs) for langs in members.values()])
    rows.unpersist()
    return model


def predict_languages(documents: DataFrame, model: LanguageModel, *carried: str) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row (``doc_id``, ``text``), followed by
    the ``carried`` columns as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select("doc_id", "text", *carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 500_000):
                names, scores = shared.value.predict(block.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(names, pa.string()),
                     pa.array(scores, pa.float64()), *map(block.column, carried)],
                    names=["doc_id", "lang_pred", "score", *carried])

    schema = StructType([StructField("doc_id", LongType()), StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), *(rows.schema[x] for x in carried)])
    return rows.transform(map_batches, run, schema)
