"""The described catalog and the work lists, against results recomputed in plain Python."""

from __future__ import annotations

import csv
import glob
import json
from collections import Counter, defaultdict

import pytest

from fieldweave.plans import dictionary, jobs, worklists
from fieldweave.sources.tables import read_table
from oracle_compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def catalog(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("described"))
    return out, jobs.build_described_catalog(spark, folder, out).collect()


def valid_endpoints(spark, folder):
    return {r.endpoint_id: r for r in jobs.valid_requests(spark, folder).collect()}


def test_each_table_takes_its_latest_request_with_fields(spark, folder, catalog):
    requests, fields = valid_endpoints(spark, folder), defaultdict(dict)
    for source in (jobs.extract_catalog_from_rows, jobs.extract_catalog_from_pages):  # pages win
        own = defaultdict(dict)
        for r in source(spark, folder).collect():
            own[r.endpoint_id][r.pos] = (r.name, r.field_type, r.description, r.hierarchy_level)
        fields.update(own)
    newest = {}
    for i in fields:
        key = requests[i].api_id, requests[i].table_name
        newest[key] = max(newest.get(key, i), i, key=lambda e: (requests[e].requested_at, e))
    want = {(*key, i, pos): f for key, i in newest.items() for pos, f in fields[i].items()}
    assert {(r.api_id, r.table_name, r.endpoint_id, r.pos): (r.original_field_name, r.field_type, r.description, r.hierarchy_level)
            for r in catalog[1]} == want
    assert len(catalog[1]) == len(want) and {r.source for r in catalog[1]} >= {"response"}


def test_documents_reports_and_resuming(spark, folder, catalog):
    out, rows = catalog
    tables = {(r.api_id, r.table_name) for r in rows}
    for stage, end in (("extracted", ".json"), ("normalized", ".json"), ("described", "_enhanced.json")):
        files = glob.glob(f"{out}/{stage}/files/*/*{end}")
        assert len(files) == len(tables)
        assert sum(json.load(open(f, encoding="utf-8"))["total_fields"] for f in files) == len(rows)
    report = spark.read.parquet(f"{out}/extracted/report").collect()
    assert {(r.api_id, r.table_name) for r in report if r.status == "ok"} == tables
    assert len(report) == len({(r.api_id, r.table_name) for r in valid_endpoints(spark, folder).values()})
    assert {(r.api_id, r.table_name): r.total_fields for r in report} == {
        **{(r.api_id, r.table_name): 0 for r in valid_endpoints(spark, folder).values()}, **Counter((r.api_id, r.table_name) for r in rows)}
    again = jobs.build_described_catalog(spark, folder, out, resume=True).collect()
    assert sorted(again, key=repr) == sorted(rows, key=repr)


def test_type_conflicts(spark, folder, catalog):
    types, tables = defaultdict(set), defaultdict(set)
    for r in catalog[1]:
        if r.name and r.field_type and r.field_type.lower() != "unknown":
            types[r.api_id, r.name].add(r.field_type.lower())
            tables[r.api_id, r.name].add(r.table_name)
    want = {k: (sorted(t), len(tables[k])) for k, t in types.items() if len(t) > 1 and len(tables[k]) > 1}
    assert {(r.api_id, r.name): (r.types, r.tables) for r in jobs.field_type_conflicts(spark, folder).collect()} == want


def test_coverage(spark, folder, catalog):
    requests = valid_endpoints(spark, folder)
    asked = {(r.api_id, r.table_name) for r in requests.values()}
    extracted = {(r.api_id, r.table_name) for r in catalog[1]}
    described = {(r.api_id, r.table_name) for r in catalog[1] if r.source == "response"}
    rows = {r.api_id: r for r in jobs.catalog_coverage(spark, folder).collect()}
    assert set(rows) == {r.api_id for r in read_table(spark, folder, "apis").collect()} | {a for a, _ in asked}
    for api, r in rows.items():
        assert (r.requested_tables, r.extracted_tables, r.described_tables) == tuple(sum(a == api for a, _ in x) for x in (asked, extracted, described))
        assert r.complete_tables <= r.exported_tables <= r.requested_tables
        assert r.coverage == (r.complete_tables / r.requested_tables if r.requested_tables else 0)
    assert sum(r.complete_tables for r in rows.values()) > 0


def test_recapture_reasons(spark):
    box = '<div data-testid="two-column-left"></div>'
    asked = [(i, 1, f"t{i}", "u", None) for i in range(1, 7)]
    endpoints = spark.createDataFrame(asked, "endpoint_id long, api_id long, table_name string, url string, requested_at timestamp")
    snapshots = spark.createDataFrame([(1, 2, 1, "<p>"), (1, 2, 1, "<p>"), (2, 3, 2, box), (3, 4, 3, "<p>"), (4, 6, 1, "<p>")],
                                      "snapshot_id long, endpoint_id long, attempt int, html string")
    rows = spark.createDataFrame([(6, 1)], "endpoint_id long, attempt int")
    found = spark.createDataFrame([(5,)], "endpoint_id long")
    got = worklists.recapture_worklist(endpoints, snapshots, rows, found).collect()
    assert {r.endpoint_id: (r.next_attempt, r.reason) for r in got} == {
        1: (1, "never_captured"), 2: (2, "no_container"), 3: (3, "no_fields"), 6: (2, "no_fields")}


def test_calls_end_once_all_succeed(spark, folder):
    files, responses, apis = (read_table(spark, folder, t) for t in ("catalog_files", "responses", "apis"))
    todo = worklists.description_call_worklist(files, responses, apis).collect()
    tried = defaultdict(dict)
    for r in responses.collect():
        tried[r.file_id, r.field_pos][r.attempt] = r.error
    fields = {(r.file_id, r.field_pos) for r in jobs.field_prompts(spark, folder).collect()}
    want = {(*k, max(tried[k], default=0) + 1) for k in fields if None not in tried[k].values() and max(tried[k], default=0) < 2}
    assert {(r.file_id, r.field_pos, r.next_attempt) for r in todo} == want and want
    answers = spark.createDataFrame([(r.file_id, r.field_pos, r.next_attempt) for r in todo], "file_id long, field_pos int, attempt int")
    done = responses.unionByName(answers, allowMissingColumns=True)
    assert worklists.description_call_worklist(files, done, apis).count() == 0


def test_dictionary_keeps_every_character(spark, tmp_path):
    texts = ['a "quoted", value', "back\\slash\\", "line\nbreak\r\nand\rreturn", "  blanks\t", "", "é 漢 \U0001f600", '"', "\\\"", None]
    rows = [(i % 2, "t", i, t, t, "string", t) for i, t in enumerate(texts)]
    described = spark.createDataFrame(rows, dictionary.COLUMNS.replace("description", "enhanced_description"))
    back = dictionary.publish_data_dictionary(described, str(tmp_path)).collect()
    assert sorted(map(tuple, back), key=lambda r: r[2]) == rows
    for api in (0, 1):
        file, = glob.glob(f"{tmp_path}/dictionary/api={api}/*.csv")
        with open(file, encoding="utf-8", newline="") as lines:
            header, *own = csv.reader(lines)
        assert header[0] == "api_id" and [r[6] for r in own] == [t or "" for t in texts[api::2]]
    dictionary.publish_data_dictionary(described.where("api_id = 0"), str(tmp_path))
    assert not glob.glob(f"{tmp_path}/dictionary/api=1/*")


def test_single_files_match_the_whole_run(spark, folder, tmp_path):
    paths = {r.file_id: r.file_path for r in read_table(spark, folder, "catalog_files").collect()}
    whole = [tuple(r) for r in jobs.enhance_catalog_files(spark, folder).collect()]
    name = paths[whole[0][0]].rsplit("/", 1)[-1]
    out = str(tmp_path / "single")
    got = jobs.refine_single_file(spark, folder, name.removesuffix(".json"), out).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((r for r in whole if paths[r[0]].rsplit("/", 1)[-1] == name), key=repr)
    assert glob.glob(f"{out}/normalized/files/**/{name}", recursive=True)
    assert glob.glob(f"{out}/enhanced/files/**/{name.removesuffix('.json')}_enhanced.json", recursive=True)

    broken = jobs.catalog_load_errors(spark, folder).where("load_status = 'malformed'").first()
    assert jobs.refine_single_file(spark, folder, broken.file_path.rsplit("/", 1)[-1], out).count() == 0
    assert (broken.file_id, "malformed") in {tuple(r) for r in spark.read.parquet(f"{out}/problems").collect()}
    assert glob.glob(f"{out}/normalized/files/**/{name}", recursive=True)
    assert jobs.refine_single_file(spark, folder, "no such file", out).count() == 0
