"""Label queries checked against plain-Python versions of their rules."""

import datetime
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from jobmarket.plans import cleaning, exports, labeling
from jobmarket.schemas import CLOSED_LIST_PATHS, FACETS, LABEL_BODY_SCHEMA, facet_title
from pyspark.sql import types as T
from tests.test_brute_force import newest_descriptions, outcome_of, years_of, occurs


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def body(rec):
    return {k: v for k, v in rec.items() if k != "job_id"}


def conform(dtype, value):
    if isinstance(dtype, T.StructType):
        value = value or {}
        return {f.name: conform(f.dataType, value.get(f.name)) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [] if value is None else value
    return value


def test_training_examples_match_python_json(spark, sf_small):
    news = newest_descriptions(sf_small)
    want = sorted(
        (r["job_id"], news[r["job_id"]], json.dumps(body(r), ensure_ascii=False))
        for r in table(sf_small, "job_labels") if r["job_id"] in news)
    got = sorted((r.job_id, r.user_turn, r.assistant_turn)
                 for r in exports.build_training_examples(spark, sf_small).collect())
    assert got == want


def test_duplicate_label_report(spark, sf_small):
    by_id = defaultdict(list)
    for r in table(sf_small, "job_labels"):
        if r["job_id"] is not None:
            by_id[r["job_id"]].append(json.dumps(body(r)))
    want = {k: (len(v), len(set(v))) for k, v in by_id.items() if len(v) >= 2}
    got = {r.job_id: (r.label_rows, r.distinct_labels)
           for r in labeling.duplicate_label_report(spark, sf_small).collect()}
    assert got == want


def test_label_responses_job(spark, sf_small):
    latest = {}
    for r in table(sf_small, "model_responses"):
        if outcome_of(r["status"], r["raw"]) != "ok":
            continue
        if r["job_id"] not in latest or r["responded_at"] > latest[r["job_id"]]["responded_at"]:
            latest[r["job_id"]] = r
    want = {k: conform(LABEL_BODY_SCHEMA, json.loads(v["raw"])) for k, v in latest.items()}
    got = {r.job_id: json.loads(r.label)
           for r in labeling.label_responses_job(spark, sf_small).collect()}
    assert got == want


def spelled(loc):
    return " ".join(w[:1].upper() + w[1:].lower() for w in loc.split())


def vocabulary_lookup(folder):
    lookup, paths = {}, set()
    for r in table(folder, "label_vocabulary"):
        if r["path"] in CLOSED_LIST_PATHS:
            continue
        paths.add(r["path"])
        for form in (r["term"], r["alias"]):
            if form:
                key = (r["path"], form.lower())
                lookup[key] = min(lookup.get(key, r["term"]), r["term"])
    return lookup, paths


def mapped(path, items, lookup):
    out = []
    for x in items or []:
        if x is None or not x.strip():
            continue
        t = x.strip()
        m = lookup[(path, t.lower())].lower() if (path, t.lower()) in lookup else t
        if m not in out:
            out.append(m)
    return out


def get(rec, path):
    for part in path.split("."):
        rec = rec.get(part) if isinstance(rec, dict) else None
    return rec


def test_standardize_locations(spark, sf_small):
    want = set()
    for r in table(sf_small, "job_labels"):
        if r["job_id"] is None:
            continue
        for loc in get(r, "location_and_work_model.locations") or []:
            if loc is not None and spelled(loc):
                want.add((r["job_id"], spelled(loc)))
    got = {tuple(r) for r in cleaning.standardize_locations_dates(spark, sf_small).collect()}
    assert got == want


def test_clean_labels_job(spark, sf_small):
    lookup, paths = vocabulary_lookup(sf_small)

    def fix(dtype, value, prefix):
        out = {}
        for f in dtype.fields:
            path = prefix + f.name
            v = value[f.name]
            if isinstance(f.dataType, T.StructType):
                out[f.name] = fix(f.dataType, v, path + ".")
            elif path == "location_and_work_model.locations":
                out[f.name] = sorted({spelled(x) for x in v if x is not None and spelled(x)})
            elif path in paths:
                out[f.name] = mapped(path, v, lookup)
            else:
                out[f.name] = v
        return out

    want = sorted(json.dumps(fix(LABEL_BODY_SCHEMA, conform(LABEL_BODY_SCHEMA, body(r)), ""))
                  for r in table(sf_small, "job_labels") if r["job_id"] is not None)
    got = sorted(json.dumps(json.loads(r.label))
                 for r in cleaning.clean_labels_job(spark, sf_small).collect())
    assert got == want


def test_offline_labels(spark, sf_small):
    vocab = [r for r in table(sf_small, "label_vocabulary") if r["path"] not in CLOSED_LIST_PATHS]
    labelled = {r["job_id"] for r in table(sf_small, "job_labels") if r["job_id"] is not None}
    news = {k: v for k, v in newest_descriptions(sf_small).items() if k not in labelled}
    want = {}
    for jid, desc in news.items():
        found = defaultdict(set)
        for r in vocab:
            if any(f and occurs(desc, f) for f in (r["term"], r["alias"])):
                found[r["path"]].add(r["term"])
        lo, hi, text = years_of(desc)
        rec = conform(LABEL_BODY_SCHEMA, {})
        for path, terms in found.items():
            node = rec
            parts = path.split(".")
            for part in parts[:-1]:
                node = node[part]
            node[parts[-1]] = sorted(terms)
        rq = rec["required_qualifications"]
        rq["experience_years_min"], rq["experience_years_max"] = lo, hi
        rq["experience_description"] = text
        want[jid] = rec
    got = {r.job_id: json.loads(r.label) for r in labeling.offline_label_job(spark, sf_small).collect()}
    assert got == want


def test_normalized_facet_report(spark, sf_small):
    lookup, paths = vocabulary_lookup(sf_small)
    staging = table(sf_small, "staging_postings")
    latest = max(r["ingestionDate"] for r in staging)
    labels = defaultdict(list)
    for r in table(sf_small, "job_labels"):
        if r["job_id"] is not None:
            labels[r["job_id"]].append(r)
    rows = [lab for s in staging if s["ingestionDate"] == latest for lab in labels[s["job_id"]]]
    want = set()
    for tab, n, path in FACETS:
        if path not in paths:
            continue
        counts = Counter()
        for lab in rows:
            counts.update(mapped(path, get(lab, path), lookup))
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        for rank, (item, freq) in enumerate(ranked, start=1):
            want.add((tab, path.split(".")[-1], facet_title(n, path), rank, item, freq))
    got = {tuple(r) for r in cleaning.normalized_facet_report(spark, sf_small).collect()}
    assert got == want
    assert datetime.date(2025, 1, 1) < latest


DETAIL = [
    ("Job Overview", "Company", "company_name"), ("Job Overview", "Role", "job_summary.role_title"),
    ("Job Overview", "Seniority", "job_summary.role_seniority"),
    ("Job Overview", "Employment Type", "employment_type"),
    ("Job Overview", "Experience Level", "experience_level"),
    ("Job Overview", "Workplace", "workplace_type"),
    ("Job Overview", "Locations", "location_and_work_model.locations"),
    ("Job Overview", "Visa Sponsorship", "job_summary.visa_sponsorship"),
    ("Company Details", "Company Type", "company_information.company_type"),
    ("Company Details", "Company Values", "company_information.company_values_keywords"),
    ("Qualifications Summary", "Experience Min (Yrs)", "required_qualifications.experience_years_min"),
    ("Qualifications Summary", "Experience Max (Yrs)", "required_qualifications.experience_years_max"),
    ("Qualifications Summary", "Education", "required_qualifications.education_requirements"),
    ("Qualifications Summary", "Key Tech Platforms",
     "required_qualifications.technical_skills.cloud_platforms"),
    ("Qualifications Summary", "Key Languages",
     "required_qualifications.technical_skills.programming_languages.general_purpose"),
    ("Qualifications Summary", "Key Databases",
     "required_qualifications.technical_skills.database_technologies"),
    ("Qualifications Summary", "Methodologies", "required_qualifications.methodologies_practices"),
    ("Qualifications Summary", "Soft Skills", "required_qualifications.soft_skills_keywords"),
    ("Qualifications Summary", "Preferred Skills", "preferred_qualifications.skills_keywords"),
]


def facts(row):
    out = []
    for no, (section, fact, path) in enumerate(DETAIL, start=1):
        value = get(row, path)
        if isinstance(value, list):
            kept = [x for x in value if x is not None and x.strip()]
            out += [(section, no, fact, i, x) for i, x in enumerate(kept)]
        elif value is not None:
            text = ("Yes" if value else "No") if isinstance(value, bool) else str(value)
            if text.strip():
                out.append((section, no, fact, 0, text))
    return sorted(out)


def test_job_detail_view(spark, sf_small):
    staging = table(sf_small, "staging_postings")
    latest = max(r["ingestionDate"] for r in staging)
    labels = defaultdict(list)
    for r in table(sf_small, "job_labels"):
        if r["job_id"] is not None:
            labels[r["job_id"]].append(r)
    rows = defaultdict(list)
    for s in staging:
        if s["ingestionDate"] == latest:
            for lab in labels[s["job_id"]]:
                rows[s["job_id"]].append({**s, **body(lab)})
    got = defaultdict(list)
    for r in detail_rows(spark, sf_small):
        got[r.job_id].append((r.section, r.fact_no, r.fact, r.item_no, r.value))
    for jid, candidates in rows.items():
        first = min(c["source_file"] or "￿" for c in candidates)
        tied = [c for c in candidates if (c["source_file"] or "￿") == first]
        assert sorted(got.get(jid, [])) in [facts(c) for c in tied]
    assert set(got) <= set(rows)


def detail_rows(spark, folder):
    from jobmarket.plans import dashboard
    return dashboard.job_detail_view(spark, folder).collect()


def test_job_lookup_opens_an_existing_posting(spark, sf_small):
    from jobmarket.plans import dashboard
    some = dashboard.job_list_view(spark, sf_small).orderBy("job_id").first()
    row = dashboard.job_lookup(spark, sf_small, some.link + "/extra").collect()
    assert len(row) == 1 and row[0].job_id == some.job_id
    assert dashboard.job_lookup(spark, sf_small, "/job/123").count() == 0
    assert dashboard.job_lookup(spark, sf_small, "/jobs/").count() == 0


def test_skill_share_by_week(spark, sf_small):
    lookup, paths = vocabulary_lookup(sf_small)
    skills = defaultdict(set)
    labelled = set()
    for r in table(sf_small, "job_labels"):
        if r["job_id"] is None:
            continue
        labelled.add(r["job_id"])
        for path in paths:
            for item in mapped(path, get(r, path), lookup):
                skills[r["job_id"]].add((path, item))
    weeks = defaultdict(set)
    for s in table(sf_small, "staging_postings"):
        if s["job_id"] in labelled:
            d = s["ingestionDate"]
            weeks[d - datetime.timedelta(days=d.weekday())].add(s["job_id"])
    want = {}
    for week, ids in weeks.items():
        counts = Counter(pair for jid in ids for pair in skills[jid])
        for (path, item), n in counts.items():
            want[(week, path, item)] = (n, len(ids))
    got = {(r.week_start, r.path, r.item): (r.postings, r.labelled_postings)
           for r in cleaning.skill_share_by_week(spark, sf_small).collect()}
    assert got == want
