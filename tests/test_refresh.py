"""Refreshes of the described catalog: they end as a full build and report what changed."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fieldweave.plans import jobs, refresh
from fieldweave.plans.jobs import DEFAULT_RUN_TS
from fieldweave.sources.tables import read_table
from oracle_compare import data_dir

INPUTS = {"endpoints": "endpoint_id", "snapshots": "snapshot_id", "schema_rows": "endpoint_id", "field_responses": "response_id"}


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def whole(spark, folder):
    return {(r.api_id, r.table_name, r.pos): r for r in jobs.build_described_catalog(spark, folder).collect()}


def by_position(df):
    return {(r.api_id, r.table_name, r.pos): r for r in df.collect()}


def given(spark, folder, part=None, of=3):
    """The input tables, or the rows of one of several parts dealt by their ids."""
    apis = read_table(spark, folder, "apis")
    tables = (read_table(spark, folder, t).where(F.lit(True) if part is None else F.pmod(F.xxhash64(key), F.lit(of)) == part) for t, key in INPUTS.items())
    return [*tables, apis]


def test_refreshing_by_arrival_time(spark, folder, whole, tmp_path):
    path, since = str(tmp_path / "catalog"), "2026-03-01 00:00:00"
    report = jobs.refresh_described_catalog(spark, folder, since, path).collect()
    now = by_position(refresh.current_catalog(spark, path))
    assert now == whole

    earlier = [read_table(spark, folder, t).where(F.col(c) < since) for t, c in zip(INPUTS, ("requested_at", "ingested_at", "captured_at", "received_at"))]
    first = str(tmp_path / "earlier")
    refresh.refresh_catalog(*earlier, read_table(spark, folder, "apis"), first, DEFAULT_RUN_TS)
    before = by_position(refresh.current_catalog(spark, first))
    want = {}
    for api, table in {k[:2] for k in before.keys() | whole.keys()}:
        old, new = ({k[2]: r for k, r in side.items() if k[:2] == (api, table)} for side in (before, whole))
        changed = sum(old.get(i) != new.get(i) for i in old.keys() | new.keys())
        want[api, table] = ("added" if not old else "removed" if not new else "rewritten" if changed else "kept", len(new), changed)
    assert {(r.api_id, r.table_name): (r.action, r.total_fields, r.changed_fields) for r in report} == want
    assert {a for a, _, _ in want.values()} >= {"added", "rewritten", "kept"}

    documents = refresh.current_documents(spark, path).collect()
    assert {(r.api_id, r.table_name) for r in documents} == {k[:2] for k in whole}
    for r in documents:
        with open(r.file, encoding="utf-8") as file:
            text = file.read()
        assert text == r.body and [f.get("enhanced_description") for f in json.loads(text)["fields"]] == [
            x.enhanced_description for k, x in sorted(whole.items()) if k[:2] == (r.api_id, r.table_name)]


def test_nothing_at_all(spark, folder, tmp_path):
    inputs = given(spark, folder)
    assert refresh.refresh_catalog(*(t.limit(0) for t in inputs), str(tmp_path / "c"), DEFAULT_RUN_TS, buckets=1).collect() == []
    assert refresh.current_catalog(spark, str(tmp_path / "c")).collect() == []


def test_logs_read_for_the_touched_tables(spark, tmp_path, monkeypatch):
    requests, read = spark.createDataFrame([(1, 1, "t")], "endpoint_id long, api_id long, table_name string"), []

    def noted(session, path, schema, read_batches=refresh.read_batches):
        read.append(path.rsplit("/", 1)[-1])
        return requests.withColumn("batch", F.lit("2")) if read[-1] == "requests" else read_batches(session, path, schema)

    monkeypatch.setattr(refresh, "read_batches", noted)
    for done, logs in (([], {"requests", "labels"}), (["1"], {*refresh.LOGS, "labels"})):
        read.clear()
        assert [tuple(r) for r in refresh._touched_tables(spark, str(tmp_path), requests, done).collect()] == [(1, "t")]
        assert set(read) == logs


def test_fields_of_current_tables_are_counted_by_position_alone(spark, tmp_path, capsys):
    path, schema = str(tmp_path), refresh.TABLES
    field = (0, 1, "n", "n", "string", "", 0, "This field", "response", True)
    # Made-up releases: 'grown' changes, 'gone' loses all fields, 'kept' stays and 'later' is not complete.
    for release, tables in (("1", {"grown": 1, "gone": 2, "kept": 3}), ("2", {"grown": 4, "gone": 0}), ("3", {"later": 1})):
        rows = [(1, name, [(i, *field[1:]) for i in range(n)], n) for name, n in tables.items()]
        refresh.write_batch(spark.createDataFrame(rows, schema), f"{path}/tables", release)
    stored = refresh._stored(spark, path, ["1", "2"])
    sizes = refresh._current_sizes(stored)
    assert {r.table_name: r._was for r in sizes.collect()} == {r.table_name: len(r.fields) for r in refresh._current(stored).collect()} == {"grown": 4, "kept": 3}
    sizes.explain("formatted")
    assert "fields:array<struct<pos:int>>>" in capsys.readouterr().out
