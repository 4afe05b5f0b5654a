"""Catalog files: loading, normalisation and description enhancement agree with plain
Python over the whole test tables (sf0.01 and the table copy with odd rows)."""

from __future__ import annotations

import pytest

from brute_catalog import catalog, enhanced, snake
from fieldweave.functions.names import snake_case
from fieldweave.plans import jobs
from oracle_compare import data_dir

SCALES = ["sf0.01", "odd"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _plain(v):
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return enhanced(folder)


def test_load_status(spark, folder, expected):
    got = _rows(jobs.catalog_load_errors(spark, folder))
    assert got == sorted(expected["catalog"]["load"], key=repr)
    assert {r[2] for r in got} >= {"good", "malformed", "falsy"}


def test_normalize_catalog_files(spark, folder, expected):
    got = sorted((tuple(_plain(x) for x in r) for r in
                  jobs.normalize_catalog_files(spark, folder).collect()), key=repr)
    want = sorted((tuple(x if not isinstance(x, list) else [tuple(p) for p in x] for x in r)
                   for r in expected["catalog"]["normalize"]), key=repr)
    assert got == want


def test_normalized_fields(spark, folder, expected):
    got = sorted((tuple(_plain(x) for x in r) for r in
                  jobs.normalized_fields(spark, folder).collect()), key=repr)
    assert got == sorted(expected["catalog"]["fields"], key=repr)


def test_name_changes_and_summary(spark, folder, expected):
    fields = expected["catalog"]["fields"]
    want = sorted(((f[0], f[1], f[3], f[2]) for f in fields if f[2] != f[3]), key=repr)
    assert _rows(jobs.name_changes(spark, folder)) == want
    summary = {r.file_id: r for r in jobs.normalization_summary(spark, folder).collect()}
    ok = [r for r in expected["catalog"]["normalize"] if r[2] == "ok"]
    assert set(summary) == {r[0] for r in ok}
    for r in ok:
        s = summary[r[0]]
        assert (s.total_fields, s.fields_renamed) == (r[4], r[5])
        assert [tuple(p) for p in s.name_changes] == r[6]


def test_name_mapping(spark, folder, expected):
    by_name = {}
    for f in expected["catalog"]["fields"]:
        files, n = by_name.get(f[3], (set(), 0))
        by_name[f[3]] = (files | {f[0]}, n + 1)
    want = sorted(((o, snake(o), snake(o) != o, len(fs), n) for o, (fs, n) in by_name.items()),
                  key=repr)
    assert _rows(jobs.name_mapping(spark, folder)) == want


def test_enhance_catalog_files(spark, folder, expected):
    got = {(r.file_id, r.field_pos): r for r in jobs.enhance_catalog_files(spark, folder).collect()}
    want = expected["fields"]
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g.name, g.field_type, g.table_name, g.original_description,
                g.enhanced_description, g.is_enhanced) == (
            w["name"], w["field_type"], w["table_name"], w["original_description"],
            w["enhanced_description"], w["is_enhanced"]), key


def test_guard_sources_and_reasons(spark, folder, expected):
    want = expected["fields"]
    got = {(r.file_id, r.field_pos): r.source for r in
           jobs.guarded_descriptions(spark, folder).collect()}
    assert got == {k: w["source"] for k, w in want.items()}
    reasons = {(r.file_id, r.field_pos): r.reason for r in
               jobs.fallback_reasons(spark, folder).collect()}
    assert reasons == {k: ("timeout" if w["all_failed"] else
                           "fallback" if w["source"] in ("copy", "bad_start") else None)
                       for k, w in want.items()}


def test_fallback_and_attach(spark, folder, expected):
    want = expected["fields"]
    fb = {(r.file_id, r.field_pos): r.fallback for r in
          jobs.fallback_descriptions(spark, folder).collect()}
    assert fb == {k: w["fallback"] for k, w in want.items()}
    att = {(r.file_id, r.field_pos): (r.has_response, r.all_failed, r.response) for r in
           jobs.attach_responses(spark, folder).collect()}
    assert att == {k: (w["has_response"], w["all_failed"], w["response"]) for k, w in want.items()}


def test_enhance_errors(spark, folder, expected):
    assert dict(_rows(jobs.enhance_errors(spark, folder))) == expected["errors"]


def test_enhanced_docs_totals(spark, folder, expected):
    want = expected["fields"]
    per_file = {}
    for (fid, pos), w in want.items():
        n, e = per_file.get(fid, (0, 0))
        per_file[fid] = (n + 1, e + int(w["is_enhanced"]))
    docs = {r.file_id: r for r in jobs.enhanced_docs(spark, folder).collect()}
    for fid, (n, e) in per_file.items():
        d = docs[fid]
        assert (d.total_fields, d.total_fields_enhanced, d.failed_enhancements) == (n, e, n - e)
        assert [f.name for f in d.fields] == [want[(fid, p)]["name"] for p in range(n)]
    assert all(docs[f].total_fields == 0 for f in set(docs) - set(per_file))


def test_snake_case_examples(spark):
    # Examples of the naming rule, including odd inputs made up for this test.
    cases = {
        "stockLocal_priorityPoints": "stock_local_priority_points",
        "HTMLParser": "html_parser",
        "XMLHttpRequest": "xml_http_request",
        "__A__bC_": "a_b_c",
        "A1B2": "a1_b2",
        "userÉtat": "userétat",
        "éVolume": "é_volume",
        "_": "",
        "x\rAbc": "x\r_abc",
        "id": "id",
        "a\nBc": "a\nbc",
        "totalElements": "total_elements",
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = dict(df.select("name", snake_case(df["name"]).alias("s")).collect())
    assert got == cases
    assert all(snake(k) == v for k, v in cases.items())


def test_snake_case_idempotent(spark, folder):
    df = jobs.snake_case_names(spark, folder)
    again = df.select("snake_name", snake_case(df["snake_name"]).alias("twice"))
    assert again.where("snake_name != twice").count() == 0


def test_name_collisions(spark, folder, expected):
    groups = {}
    for f in expected["catalog"]["fields"]:
        g = groups.setdefault((f[0], f[2]), [set(), 0, f[1]])
        g[0].add(f[3])
        g[1] += 1
        g[2] = min(g[2], f[1])
    want = sorted(((fid, n, sorted(o), c, p) for (fid, n), (o, c, p) in groups.items()
                   if len(o) > 1), key=repr)
    got = sorted((tuple(r) for r in jobs.normalized_name_collisions(spark, folder).collect()),
                 key=repr)
    assert got == want


def test_catalog_file_summary(spark, folder):
    import json as _json

    from brute_catalog import file_name, load_status, read, text

    want = []
    for f in read(folder, "catalog_files"):
        if not file_name(f["file_path"]).endswith(".json"):
            continue
        status, doc = load_status(f["body"])
        if status != "good":
            tn = tf = ed = None
        elif not isinstance(doc, dict):
            tn, tf, ed = "unknown", 0, "unknown"
        else:
            tn = text(doc["table_name"]) if "table_name" in doc else "unknown"
            ed = text(doc["extraction_date"]) if "extraction_date" in doc else "unknown"
            v = doc.get("total_fields", 0)
            tf = v if isinstance(v, int) and not isinstance(v, bool) else None
            if tn is None:
                tn = _json.dumps(None)
            if ed is None:
                ed = _json.dumps(None)
        want.append((f["file_id"], tn, tf, ed))
    got = [(r.file_id, r.table_name, r.total_fields, r.extraction_date)
           for r in jobs.catalog_file_summary(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_run_summary_advice_and_quality(spark, folder, expected):
    import duckdb

    want = expected["fields"]
    rows = {r.file_id: r for r in jobs.enhancement_run_summary(spark, folder).collect()}
    total = rows.pop(None)
    n = len(want)
    enhanced = sum(w["is_enhanced"] for w in want.values())
    timeouts = sum(w["all_failed"] for w in want.values())
    fallbacks = sum((not w["all_failed"]) and w["source"] in ("copy", "bad_start")
                    for w in want.values())
    assert (total.enhanced, total.failed, total.requests, total.timeouts, total.fallbacks) == (
        enhanced, n - enhanced, n, timeouts, fallbacks)
    assert abs(total.success_pct - (100.0 * enhanced / n if n else 0.0)) < 1e-9
    assert sum(r.requests for r in rows.values()) == n

    lat = duckdb.sql(f"SELECT DISTINCT file_id, field_pos, attempt, latency_ms FROM "
                     f"'{folder}/responses.parquet' WHERE attempt <= 2").fetchall()
    seconds = sum(ms for fid, pos, _, ms in lat if (fid, pos) in want) / 1000.0
    advice = jobs.run_advice(spark, folder).first()
    assert abs(advice.avg_seconds - seconds / max(n, 1)) < 1e-9
    assert abs(advice.timeout_rate - (100.0 * timeouts / n if n else 0.0)) < 1e-9

    per_api = {}
    for w in want.values():
        a = per_api.setdefault(w["api_id"], [0, 0, 0, 0, 0])
        a[0] += 1
        a[1] += w["source"] == "response"
        a[2] += w["source"] in ("template", "copy", "bad_start")
        a[3] += w["source"] in ("original", "empty")
        a[4] += w["is_enhanced"]
    got = {r.api_id: [r.fields, r.from_response, r.templates, r.kept_original, r.enhanced]
           for r in jobs.enhancement_quality_by_api(spark, folder).collect()}
    assert got == per_api


def test_approximate_reports(spark, folder):
    import duckdb

    from brute_catalog import snake

    names = duckdb.sql(f"SELECT api_id, name FROM '{folder}/schema_rows.parquet' "
                       "WHERE name IS NOT NULL AND name <> ''").fetchall()
    exact = {}
    for api, name in names:
        exact.setdefault(api, [0, set()])
        exact[api][0] += 1
        exact[api][1].add(snake(name))
    for r in jobs.distinct_field_names_by_api(spark, folder).collect():
        rows, distinct = exact[r.api_id]
        assert r.rows == rows
        assert abs(r.approx_names - len(distinct)) <= 0.05 * len(distinct)

    calls = duckdb.sql(
        f"SELECT f.api_id, r.latency_ms FROM (SELECT DISTINCT file_id, field_pos, attempt, "
        f"latency_ms FROM '{folder}/responses.parquet' WHERE attempt <= 2) r "
        f"JOIN '{folder}/catalog_files.parquet' f USING (file_id)").fetchall()
    by_api = {}
    for api, ms in calls:
        by_api.setdefault(api, []).append(ms)
    for r in jobs.response_latency_quantiles(spark, folder).collect():
        lat = sorted(by_api[r.api_id])
        assert r.calls == len(lat)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = lat.index(v) if v in lat else None
            hi = len(lat) - 1 - lat[::-1].index(v) if v in lat else None
            assert lo is not None
            target = q * len(lat)
            assert lo - 0.01 * len(lat) - 1 <= target <= hi + 0.01 * len(lat) + 1


def test_select_catalog_file(spark, folder):
    from fieldweave.sources.catalog_files import select_catalog_file
    from fieldweave.sources.tables import read_table

    files = read_table(spark, folder, "catalog_files")
    some = files.where(files.file_path.endswith(".json")).first().file_path
    name = some.rsplit("/", 1)[-1]
    got = select_catalog_file(files, name[: -len(".json")]).collect()
    assert got and all(r.file_path.rsplit("/", 1)[-1] == name for r in got)
    assert select_catalog_file(files, "no-such-file").count() == 0


def test_prompts(spark, folder, expected):
    want = {k: ("Write a short API field description:\n\n"
                f"Field: {w['name']} ({w['field_type']})\nAPI: {w['label']} {w['table_name']}\n\n"
                f"Start with \"This field\" and mention \"{w['label']} {w['table_name']} endpoint\". "
                "Max 100 chars.\n\nDescription:")
            for k, w in expected["fields"].items()}
    got = {(r.file_id, r.field_pos): r.prompt for r in jobs.field_prompts(spark, folder).collect()}
    assert got == want


def test_run_summary_and_failed_files(spark, folder, expected):
    from brute_catalog import file_name, read

    cat = expected["catalog"]
    paths = [f["file_path"] for f in read(folder, "catalog_files", "file_path")]
    load = [r[2] for r in cat["load"]]
    statuses = [r[2] for r in cat["normalize"]]
    s = jobs.normalization_run_summary(spark, folder).first()
    processed = load.count("good")
    assert tuple(s) == (len(load), processed, processed, load.count("malformed"),
                        load.count("falsy"), statuses.count("error"),
                        sum(not file_name(p).endswith(".json") for p in paths), processed > 0)
    names = {r[0]: file_name(r[1]) for r in cat["load"]}
    want = sorted([(fid, names[fid], "load", "malformed") for fid, _, st in cat["load"]
                   if st == "malformed"] +
                  [(fid, names[fid], "enhance", why) for fid, why in expected["errors"].items()],
                  key=repr)
    assert _rows(jobs.failed_files(spark, folder)) == want


def test_run_advice_branches(spark):
    from fieldweave.operators import enhance

    # Made-up enhanced fields and generator calls that force each advice branch.
    def advice(reasons, latency_ms):
        fields = spark.createDataFrame(
            [(1, i, r) for i, r in enumerate(reasons)], "file_id long, field_pos int, reason string")
        calls = spark.createDataFrame(
            [(1, i, 1, latency_ms) for i in range(len(reasons))],
            "file_id long, field_pos int, attempt int, latency_ms int")
        return enhance.run_advice(fields, calls).first()

    slow = advice([None] * 4, 20_000)
    assert (slow.advice, slow.high_timeouts, slow.avg_seconds) == ("fast_mode", False, 20.0)
    timeouts = advice(["timeout", None, None, None], 100)
    assert (timeouts.advice, timeouts.high_timeouts, timeouts.timeout_rate) == (
        "smaller_batches", False, 25.0)
    many = advice(["timeout", "timeout", "fallback", None], 100)
    assert (many.advice, many.high_timeouts, many.fallback_rate) == ("smaller_batches", True, 25.0)
    calm = advice(["fallback", None, None, None], 100)
    assert (calm.advice, calm.high_timeouts) == (None, False)


def test_run_summary_of_empty_run(spark):
    from fieldweave.operators import enhance

    fields = spark.createDataFrame([], "file_id long, field_pos int, is_enhanced boolean, reason string")
    rows = enhance.enhancement_run_summary(fields).collect()
    assert [tuple(r) for r in rows] == [(None, 0, 0, 0, 0, 0, 0.0)]
