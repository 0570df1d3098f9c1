"""The corpus pipeline on small tables made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.test_documents import BASE, SCHEMA, TEXTS, documents, empty

__all__ = ["documents", "empty"]


def test_stages_keep_columns_and_take_effect(spark, documents, tmp_path):
    columns = documents.columns
    docs = documents
    kept = []
    for number, (_, stage) in enumerate(pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns
        kept.append([row["doc_id"] for row in docs.collect()])
    languages, exact, near, mixed = kept
    assert {0, 1, 2, 13, 14} & set(languages) == {13}  # no letters; index 13 has a tag's name
    same = [i for i, text in enumerate(TEXTS) if text in (BASE, BASE.replace(" ", "  "))]
    assert len(exact) == len(set(exact)) and len(set(same) & set(exact)) == 1
    assert len(near) == len(set(near)) and set(near) <= set(exact)
    alike = {*same, TEXTS.index(BASE.upper()), TEXTS.index(BASE + " more")}
    assert len(alike & set(near)) == 1
    assert set(mixed) <= set(near) and len(mixed) >= len(near) // 2
    final = pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert final.count() == len(mixed)


def test_empty_corpus(spark, empty, tmp_path):
    docs = empty
    for number, (_, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert docs.count() == 0


def test_documents_stay_when_no_language_can_be_learned(spark, documents, tmp_path):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    found = pipeline.identify_languages(spark, unlabelled, str(tmp_path)).collect()
    assert {row["doc_id"] for row in found} == {
        i for i, text in enumerate(TEXTS) if text and any(map(str.isalpha, text))}
    assert {row["lang"] for row in found} == {None}


def test_near_copies_with_missing_or_shared_ids(spark, tmp_path):
    other = " ".join(reversed(BASE.split()))
    rows = [(None, BASE), (None, BASE + " more"), (7, other), (7, other + " more"), (None, "a b c")]
    docs = spark.createDataFrame([(i, text, None, None, 0, "") for i, text in rows], SCHEMA)
    kept = [row["text"] for row in pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()]
    assert sorted(text.removesuffix(" more") for text in kept) == sorted([BASE, other, "a b c"])
