"""Scheduled jobs: written outputs, reruns that replace instead of appending, and a
refinement run that resumes after a stop."""

from __future__ import annotations

import glob
import json
import os

from fieldweave.plans import refinement, runs, upserts
from fieldweave.plans.jobs import DEFAULT_RUN_TS, assemble_catalog_docs, extraction_report
from fieldweave.sources.catalog_files import catalog_load_errors, read_export_folder
from fieldweave.sources.tables import read_table
from fieldweave.streaming import field_totals, page_extraction
from oracle_compare import data_dir


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _docs_on_disk(path):
    out = {}
    for f in glob.glob(f"{path}/**/*", recursive=True):
        if os.path.isfile(f):
            assert f.endswith(".json"), f
            with open(f, encoding="utf-8") as fh:
                out[f] = fh.read()
    return out


def test_extraction_rerun_replaces(spark, tmp_path):
    folder = data_dir("odd")
    ep, rows = read_table(spark, folder, "endpoints"), read_table(spark, folder, "schema_rows")
    out = str(tmp_path / "extraction")
    first = _sorted(runs.run_extraction_from_rows(ep, rows, out, DEFAULT_RUN_TS)["fields"])
    again = runs.run_extraction_from_rows(ep, rows, out, DEFAULT_RUN_TS)
    assert _sorted(again["fields"]) == first
    assert again["rejected_requests"].count() > 0

    files = _docs_on_disk(f"{out}/catalog")
    want = {(r.api_id, r.table_name): r for r in assemble_catalog_docs(spark, folder).collect()}
    assert len(files) == len(want)
    for path, text in files.items():
        doc = json.loads(text)
        api = int(path.split("/")[-2])
        w = want[(api, doc["table_name"])]
        assert doc["total_fields"] == w.total_fields == len(doc["fields"])
        assert doc["extraction_date"] == w.extraction_date
        assert [f["name"] for f in doc["fields"]] == [f.name for f in w.fields]
    assert any(not t.isascii() and "\\u" not in t for t in files.values())

    assert _sorted(again["extraction_report"]) == _sorted(extraction_report(spark, folder))


def test_normalization_and_enhancement_write_documents(spark, tmp_path):
    folder = data_dir("odd")
    files = read_table(spark, folder, "catalog_files")
    out = str(tmp_path / "normalized")
    runs.run_normalization(files, out, DEFAULT_RUN_TS)
    norm = runs.run_normalization(files, out, DEFAULT_RUN_TS)
    on_disk = _docs_on_disk(f"{out}/files")
    assert len(on_disk) == norm["documents"].count() == norm["normalize_catalog_files"].count()
    for text in on_disk.values():
        doc = json.loads(text, parse_constant=float)
        if isinstance(doc, dict) and doc.get("normalization_applied") and "fields" in doc \
                and isinstance(doc["fields"], list):
            assert doc["processing_date"] == DEFAULT_RUN_TS
            assert all("original_field_name" in f for f in doc["fields"])
    summary = norm["normalization_run_summary"].first()
    assert summary.load_errors == norm["load_errors"].count()
    assert summary.unsupported == norm["unsupported_files"].count()

    enh = runs.run_enhancement(files, read_table(spark, folder, "responses"),
                               read_table(spark, folder, "apis"), str(tmp_path / "enhanced"),
                               DEFAULT_RUN_TS)
    names = [p for p in _docs_on_disk(f"{tmp_path}/enhanced/files")]
    assert names and all(p.endswith("_enhanced.json") for p in names)
    for written in (f"{out}/files", f"{tmp_path}/enhanced/files"):
        listed = catalog_load_errors(read_export_folder(spark, written, recursive=True))
        assert {r.load_status for r in listed.collect()} == {"good"}
    keys = {tuple(sorted(json.loads(t))) for t in _docs_on_disk(f"{tmp_path}/enhanced/files").values()}
    assert keys == {("ai_enhancement_date", "enhancement_summary", "extraction_date", "fields",
                     "processing_date", "table_name", "total_fields")}
    assert enh["failed_files"].where("stage = 'load'").count() == summary.load_errors


def test_refinement_resumes(spark, tmp_path):
    folder = data_dir("odd")
    files, responses, apis = (read_table(spark, folder, t)
                              for t in ("catalog_files", "responses", "apis"))
    whole = _sorted(refinement.run_refinement(spark, files, responses, apis,
                                              str(tmp_path / "a"), DEFAULT_RUN_TS))
    work = str(tmp_path / "b")
    refinement.run_refinement(spark, files, responses, apis, work, DEFAULT_RUN_TS, stop_after=1)
    stage_one = os.path.getmtime(f"{work}/normalized/documents/_SUCCESS")
    resumed = _sorted(refinement.run_refinement(spark, files, responses, apis, work,
                                                DEFAULT_RUN_TS))
    assert resumed == whole and whole
    assert os.path.getmtime(f"{work}/normalized/documents/_SUCCESS") == stage_one


def test_extracted_documents_are_normalised_and_described(spark, tmp_path):
    folder = data_dir("odd")
    endpoints, rows, responses, apis = (read_table(spark, folder, t) for t in ("endpoints", "schema_rows", "responses", "apis"))
    found = refinement.build_catalog(spark, endpoints, rows, responses, apis, str(tmp_path), DEFAULT_RUN_TS)
    docs = assemble_catalog_docs(spark, folder).collect()
    assert found.count() == sum(r.total_fields for r in docs)
    assert found.where("enhanced_description IS NULL OR enhanced_description = ''").count() == 0
    extracted = read_export_folder(spark, f"{tmp_path}/extracted/catalog", recursive=True)
    assert extracted.count() == len(docs)


def test_written_documents_keep_their_values(spark, tmp_path):
    # Made-up documents with numbers JSON has no name for, nulls, and text that looks like them.
    bodies = [
        '{"a": NaN, "b": [-Infinity, Infinity, "NaN", "-Infinity", 1.5e300], "q": "x\\\\\\" NaN", "n": null,'
        ' "fields": [{"name": "unitPrice", "low": -Infinity, "high": -7, "note": null, "text": "\\"Infinity"}]}',
        '{"a": NaN,   "z": 1, "fields": [{"name": null}]}',
        '{"score": NaN, "c": "é"}',
        f'{{"id": {"7" * 45}, "e": [-{"8" * 39}, {"9" * 38}, 0.{"3" * 45}, {"4" * 40}.5, 1e-7], "t": "{"5" * 50}",'
        f' "fields": [{{"name": "unitPrice", "max": {"6" * 60}}}]}}',
        '[NaN, 1]',
    ]
    files = spark.createDataFrame([(i, 1, f"out/{i}.json", b) for i, b in enumerate(bodies)],
                                  "file_id long, api_id long, file_path string, body string")
    docs = runs.run_normalization(files, str(tmp_path), DEFAULT_RUN_TS)["documents"]
    written = {r.file_id: r.body for r in docs.collect()}
    assert (written[1], written[4]) == (bodies[1], bodies[4])
    for i in (0, 2, 3):
        path = f"{tmp_path}/files/out/{i}.json"
        with open(path, encoding="utf-8") as file:
            assert file.read() == written[i]
        old, new = (json.loads(t, parse_constant=lambda name: ("number", name)) for t in (bodies[i], written[i]))
        field = {**old.get("fields", [{}])[0]}
        if field:
            field |= {"original_field_name": "unitPrice", "name": "unit_price"}
            assert new.pop("fields") == [field]
            old.pop("fields")
        assert {k: new.get(k, "absent") for k in old} == old


def test_compacted_tables_read_the_same(spark, tmp_path):
    folder = data_dir("odd")
    responses = read_table(spark, folder, "responses")
    table, compacted = f"{tmp_path}/a", f"{tmp_path}/b"
    upserts.create_descriptions(read_table(spark, folder, "catalog_files"), read_table(spark, folder, "apis"), table)
    upserts.merge_responses(responses.where("attempt = 2"), table, 1)
    upserts.compact_descriptions(spark, table, compacted)
    assert _sorted(upserts.current_descriptions(spark, compacted)) == _sorted(upserts.current_descriptions(spark, table))
    for path in (table, compacted):
        upserts.merge_responses(responses.where("attempt = 1"), path, 0)
    assert _sorted(upserts.current_descriptions(spark, compacted)) == _sorted(upserts.current_descriptions(spark, table))

    rows, endpoints = read_table(spark, folder, "schema_rows"), read_table(spark, folder, "endpoints")
    halves = [endpoints.where(f"endpoint_id % 2 = {i}") for i in (0, 1)]
    fields, small, smaller = (f"{tmp_path}/fields{i}" for i in range(3))
    upserts.merge_field_catalog(halves[0], rows, fields, 0)
    upserts.compact_field_catalog(spark, fields, small)
    for path in (fields, small):
        upserts.merge_field_catalog(halves[1], rows, path, 1)
        upserts.merge_field_catalog(halves[0], rows, path, 0)
    want = _sorted(upserts.current_field_catalog(spark, fields))
    assert _sorted(upserts.current_field_catalog(spark, small)) == want
    report = upserts.compact_merged_tables(spark, small, compacted, smaller, f"{tmp_path}/c").collect()
    assert _sorted(upserts.current_field_catalog(spark, smaller)) == want
    assert {r.merged_table: (r.current_rows, r.stored_rows) for r in report} == {
        "field_catalog": (len(want), len(want)), "enhanced_descriptions": 2 * (upserts.current_descriptions(spark, table).count(),)}

    snapshots = read_table(spark, folder, "snapshots")
    for batch in (0, 1):
        part = snapshots.where(f"snapshot_id % 2 = {batch}")
        page_extraction.process_snapshot_batch(part, batch, endpoints, table)
    page_extraction.compact_pages(spark, table, compacted)
    want = _sorted(page_extraction.current_page_catalog(spark, table))
    assert want and _sorted(page_extraction.current_page_catalog(spark, compacted)) == want

    for batch in (0, 1):
        field_totals.process_rows_batch(rows.where(f"ord % 2 = {batch}"), batch, endpoints, table, buckets=4)
    field_totals.compact_field_totals(spark, table, compacted, buckets=3)
    want = _sorted(field_totals.current_field_totals(spark, table))
    assert want and _sorted(field_totals.current_field_totals(spark, compacted)) == want
    field_totals.process_rows_batch(rows.where("ord = 1"), 2, endpoints, compacted, buckets=3)
    assert _sorted(field_totals.current_field_totals(spark, compacted)) == want
