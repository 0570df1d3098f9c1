"""Page extraction with the default field map: known fields rendered into the job board's
layout come back out, also when elements are missing, empty or wrapped in other markup."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobmarket.operators import pages as P

# A made-up posting page in the layout the default selectors describe.
TEMPLATE = """<!DOCTYPE html><HTML lang="en"><head><title>{title} | {company}</title>
<script>var tpl = "</p><div class='mt4'>x</div>";</script><style>.mt4{{margin:4px}}</style></head>
<body><!-- <div id="job-details"><div class="mt4">old text</div></div> -->
<div class="job-details-jobs-unified-top-card__container--two-pane">
<div class="job-details-jobs-unified-top-card__company-name" dir="ltr">{company_block}</div>
<a aria-label="{company} logo" href="/company/x/"><img src="{logo}" class="ivm-view-attr__img--centered EntityPhoto"></a>
<div class="job-details-jobs-unified-top-card__job-title"><h1 class="t-24"><a href="{link}">{title_markup}</a></h1></div>
<div class="job-details-jobs-unified-top-card__tertiary-description-container"><span dir="ltr"><span class="tvm__text">{location}</span><span class="tvm__text"> · </span><span class="tvm__text">{reposted}</span><span class="tvm__text"> · </span><span class="tvm__text">{applicants}</span></span></div>
<ul><li class="job-details-jobs-unified-top-card__job-insight job-details-jobs-unified-top-card__job-insight--highlight"><span class="ui-label"><span aria-hidden="true">{workplace}</span><span class="visually-hidden">{workplace}</span></span><span class="ui-label"><span aria-hidden="true">{employment}</span></span><span dir="ltr" class="job-details-jobs-unified-top-card__job-insight-view-model-secondary">{level}</span></li>
<li class="job-details-jobs-unified-top-card__job-insight"><a href="#HYM">{skills}</a></li></ul>
<button class="jobs-apply-button"><span class="artdeco-button__text">{apply}</span></button>
</div>
<div id="job-details"><div class="mt4"><span><p>{line1}</p><ul><li>{line2}<li>{line3}</ul></span></div></div>
</body></HTML>"""


def page(**over):
    values = dict(
        title="Data Engineer", company="Acme &amp; Sons", logo="https://img.example.test/a.png",
        link="/jobs/view/4212345678/?refId=1&amp;x=2", location="Lisbon, Portugal",
        reposted="Reposted 2 days ago", applicants="Over 100 applicants", workplace="Hybrid",
        employment="Full-time", level="Mid-Senior level", skills="Skills: SQL, +3 more",
        apply="Easy Apply", line1="We build pipelines.", line2="Spark &lt;3", line3="Python",
    )
    values.update(over)
    values.setdefault("title_markup", values["title"])
    values.setdefault("company_block", f'<a href="/company/c/">{values["company"]}</a>')
    return TEMPLATE.format(**values)


EXPECTED = {
    "job_id": "4212345678", "job_title": "Data Engineer", "company_name": "Acme & Sons",
    "location": "Lisbon, Portugal", "employment_type": "Full-time",
    "experience_level": "Mid-Senior level", "workplace_type": "Hybrid",
    "applicant_count": "Over 100 applicants", "reposted_info": "Reposted 2 days ago",
    "skills_summary": "Skills: SQL, +3 more", "application_type": "Easy Apply",
    "job_description": "We build pipelines.\nSpark <3\nPython",
    "job_link": "/jobs/view/4212345678/?refId=1&x=2",
    "company_logo_url": "https://img.example.test/a.png",
}


@pytest.fixture(scope="module")
def extracted(spark):
    cases = {
        "plain.html": page(),
        "nested.html": page(title_markup=" Data <b>Engi<i>neer</i></b> "),
        "no_company.html": page(company_block=""),
        "empty_apply.html": page(apply=""),
        "slug.html": page(link="/jobs/view/data-engineer-at-acme-4212345678?x=1"),
        "search.html": page(link="/jobs/search/?currentJobId=4212345678"),
    }
    rows = [(f"/landing/job_pages/2025-05-01/{name}", body.encode("utf-8"))
            for name, body in cases.items()]
    files = spark.createDataFrame(rows, "path string, content binary")
    out = P.extract_job_fields(P.valid_pages(files)).collect()
    return {r.source_file: r.asDict() for r in out}


def test_all_fields_round_trip(extracted):
    got = extracted["plain.html"]
    assert {k: got[k] for k in EXPECTED} == EXPECTED


def test_nested_markup_joins_text_without_separator(extracted):
    assert extracted["nested.html"]["job_title"] == "DataEngineer"


def test_missing_element_is_null_and_empty_element_is_empty(extracted):
    assert extracted["no_company.html"]["company_name"] is None
    assert extracted["empty_apply.html"]["application_type"] == ""


def test_id_from_link_forms(extracted):
    assert extracted["slug.html"]["job_id"] == "4212345678"
    assert extracted["search.html"]["job_id"] is None


def test_snapshot_day_from_folder(spark):
    df = spark.createDataFrame([("/landing/job_pages/2025-05-01/a.html",),
                                ("/landing/job_pages/x/a.html",)], "path string")
    got = [r.d for r in df.select(P.snapshot_day(F.col("path")).alias("d")).collect()]
    assert [str(d) for d in got] == ["2025-05-01", "None"]


def test_reading_pages_needs_no_memory_for_the_whole_batch():
    # Made-up pages with much markup and one field.
    link = "<div class='job-details-jobs-unified-top-card__job-title'><h1><a href='/jobs/{0}'>{0}</a></h1></div>"
    htmls = [None, *(f"<html>{link.format(i)}<p>{'x' * 300_000}</p></html>" for i in range(40))]
    names = [str(i) for i in range(len(htmls))]
    batch = pa.RecordBatch.from_pydict({"path": names, "source_file": names, "html": htmls})
    run, _ = P._extractor(P.DEFAULT_FIELDS)
    tracemalloc.start()
    try:
        titles = [title for out in run([batch]) for title in out.column("job_title").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert titles == [str(i) for i in range(40)]
    assert peak < 6_000_000  # the batch holds 12 MB of markup
