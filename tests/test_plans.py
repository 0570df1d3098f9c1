"""Properties of the physical plans: partition pruning, column pruning, one scan for the facet
report, Python only where it is needed, and results that do not depend on partitioning."""

import tempfile

import pytest
from pyspark.sql import functions as F

from jobmarket.operators import cleaning as C
from jobmarket.operators import dashboard as D
from jobmarket.operators import load as L
from jobmarket.plans import dashboard, ingest, labeling, pages
from jobmarket.schemas import FACETS, GENERAL_PURPOSE_PATH
from jobmarket.sources import tables
from tests.conftest import rows_of


def incremental_load(spark, root):
    """The rows that a load appends, before they are written."""
    return L.incremental_load(tables.snapshot_rows(spark, root), tables.staging_postings(spark, root))


def clean_labels(spark, root):
    return C.clean_labels(tables.job_labels(spark, root), tables.label_vocabulary(spark, root))


def plan_of(df):
    df.collect()
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def partitioned(spark, sf_small):
    """The tables with staging stored by day, as the loader writes it."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf_small}/staging_postings.parquet").write.partitionBy(
        "ingestionDate").parquet(f"{root}/staging_postings.parquet")
    for name in ("job_labels", "snapshot_rows", "label_vocabulary", "model_responses",
                 "page_files", "card_sightings"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_latest_day_reads_one_partition(spark, partitioned):
    plan = plan_of(dashboard.latest_partition(spark, partitioned))
    assert "PartitionFilters: [isnotnull(ingestionDate" in plan
    assert "ingestionDate" in plan and "Subquery" in plan


def test_flagship_reads_one_label_leaf(spark, partitioned):
    plan = plan_of(dashboard.top_languages_latest(spark, partitioned))
    label_scans = [ln for ln in plan.splitlines()
                   if "ReadSchema" in ln and "required_qualifications" in ln]
    assert label_scans
    for ln in label_scans:
        assert "general_purpose" in ln and "cloud_platforms" not in ln
        assert "job_summary" not in ln


def test_load_probe_reads_the_file_day(spark, partitioned):
    plan = plan_of(incremental_load(spark, partitioned))
    assert "PartitionFilters: [isnotnull(ingestionDate" in plan


def test_facet_report_scans_labels_once(spark, partitioned):
    plan = plan_of(dashboard.facet_report(spark, partitioned))
    scans = [ln for ln in plan.splitlines() if ln.strip().startswith("(") and "Scan parquet" in ln]
    label_scans = [ln for ln in scans if "job_labels" in ln]
    assert len(label_scans) <= 1 or "ReusedExchange" in plan


@pytest.mark.parametrize("query", [
    dashboard.facet_report, dashboard.kpi_summary, incremental_load,
    labeling.parse_label_json, labeling.tag_skills, clean_labels,
    pages.first_seen_jobs, ingest.staging_duplicate_keys,
])
def test_no_python_outside_extraction_model_and_tokens(spark, partitioned, query):
    plan = plan_of(query(spark, partitioned))
    for node in ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert node not in plan


def test_extraction_is_the_only_python_step_of_parsing(spark, partitioned):
    plan = plan_of(pages.extract_job_fields(spark, partitioned))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan


def test_facet_report_restricted_to_one_facet_equals_top_n(spark, partitioned):
    report = dashboard.facet_report(spark, partitioned).where(F.col("facet") == "general_purpose")
    top = dashboard.top_n_items(spark, partitioned, GENERAL_PURPOSE_PATH, 10)
    assert rows_of(report.select("rank", "item", "frequency")) == rows_of(top)
    assert len(FACETS) == 32


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/staging_postings.parquet")
    labels = spark.read.parquet(f"{sf_small}/job_labels.parquet")
    one = D.facet_report(D.latest_enriched(staging.coalesce(1), labels.coalesce(1)))
    many = D.facet_report(D.latest_enriched(staging.repartition(13), labels.repartition(7)))
    assert rows_of(one) == rows_of(many)
