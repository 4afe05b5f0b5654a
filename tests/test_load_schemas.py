"""Record schemas of documented tables: their nesting, their files, and reading records by them."""

from __future__ import annotations

import glob
import json

import pytest

from fieldweave.plans import jobs, load_schemas
from fieldweave.plans.load_schemas import nest, read_records
from oracle_compare import data_dir

# A made-up page: (prefixed name, original name, displayed type).
PAGE = [("user", "user", "Object"), ("user_Name", "Name", "string"), ("user_name", "name", "integer"), ("user_tags", "tags", "Array[string]"),
        ("user_items", "items", "Array[Object]"), ("user_items_a_b", "a_b", "number"), ("bare", "bare", "object"), ("list", "list", "array[object]"),
        ("when", "when", "string<date>"), ("odd", "odd", "unknown"), ("any", "any", "array"), ("on", "on", "Boolean"), ("grid", "grid", "array[array[integer]]")]


def test_nesting():
    schema, places = nest([{"pos": i, "name": n, "original_name": o, "field_type": t, "comment": f"about {n}"} for i, (n, o, t) in enumerate(PAGE)])
    assert [(p["parent_pos"], "/".join(p["json_path"]), p["data_type"]) for p in places] == [
        (None, "user", "struct"), (0, "user/Name", "string"), (0, "user/name", "bigint"), (0, "user/tags", "array<string>"),
        (0, "user/items", "array<struct>"), (4, "user/items/a_b", "double"), (None, "bare", "string"), (None, "list", "array<string>"),
        (None, "when", "string"), (None, "odd", "string"), (None, "any", "array<string>"), (None, "on", "boolean"), (None, "grid", "array<array<bigint>>")]
    assert schema.names == [n for n, o, _ in PAGE if n == o]
    assert schema["user"].dataType.simpleString() == "struct<Name:string,name:bigint,tags:array<string>,items:array<struct<a_b:double>>>"
    assert schema["user"].dataType["items"].metadata == {"comment": "about user_items"}
    assert nest([]) == (load_schemas.StructType(), [])


def test_records_are_read_by_the_schema(spark, tmp_path):
    schema, _ = nest([{"pos": i, "name": n, "original_name": o, "field_type": t, "comment": None} for i, (n, o, t) in enumerate(PAGE)])
    record = {"user": {"Name": "x", "name": 7, "items": [{"a_b": 0.5}, {}]}, "bare": {"k": [1]}, "grid": [[1], []]}
    (tmp_path / "records.json").write_text(json.dumps(record) + "\n{}\n", encoding="utf-8")
    first, empty = sorted(read_records(spark, str(tmp_path / "records.json"), schema.json()).collect(), key=lambda r: r.user is None)
    assert first.user.asDict(True) == {"Name": "x", "name": 7, "tags": None, "items": [{"a_b": 0.5}, {"a_b": None}]}
    assert (first.bare, first.grid, first.on) == ('{"k": [1]}', [[1], []], None) and set(empty) == {None}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("schemas"))
    return out, jobs.table_load_schemas(spark, data_dir("odd"), out).collect()


def test_every_field_of_the_catalog_has_its_place(spark, written):
    out, rows = written
    fields = {(r.api_id, r.table_name, r.pos): r for r in spark.read.parquet(f"{out}/catalog/described/fields").collect()}
    names = {(r.api_id, r.table_name, r.pos): (r.name, r.original_name) for r in spark.read.parquet(f"{out}/catalog/extracted/fields").collect()}
    assert len(rows) == len(fields) > 0 and any(r.parent_pos is not None for r in rows)
    for r in rows:
        table = r.api_id, r.table_name
        name, own = names[*table, r.pos]
        assert r.comment == fields[*table, r.pos].enhanced_description and r.json_path[-1] == own
        assert "_".join(r.json_path) == name and (r.parent_pos is None) == (name == own)
        if r.parent_pos is not None:
            assert f"{names[*table, r.parent_pos][0]}_{own}" == name
    files = glob.glob(f"{out}/schemas/*/*.json")
    assert len(files) == len({(r.api_id, r.table_name) for r in rows})
    for file in files:
        assert spark.createDataFrame([], load_schemas.StructType.fromJson(json.load(open(file, encoding="utf-8")))).columns


def test_schemas_are_nested_for_a_few_tables_at_a_time():
    import pyarrow as pa

    from fieldweave.plans import load_schemas

    field = {"pos": 0, "name": "id", "original_name": "id", "field_type": "integer", "comment": "c"}
    batch = pa.RecordBatch.from_pydict({"api_id": list(range(500)), "table_name": ["t"] * 500, "fields": [[field]] * 500})
    pieces = list(load_schemas._nest_tables([batch]))
    assert max(p.num_rows for p in pieces) <= load_schemas.TABLES_PER_PIECE
    assert [i for p in pieces for i in p["api_id"].to_pylist()] == list(range(500))
