"""Reading a catalog export folder from disk and normalising it."""

from __future__ import annotations

import json

from fieldweave.plans import runs
from fieldweave.plans.jobs import DEFAULT_RUN_TS
from fieldweave.sources.catalog_files import catalog_load_errors, read_export_folder


def test_export_folder(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    # Made-up export files: good, malformed, falsy, another extension, non-ASCII text.
    files = {
        "orders.json": json.dumps({"table_name": "orders", "fields": [
            {"name": "orderId", "description": "Pedido número"}, {"nope": 1}, 5]},
            ensure_ascii=False, indent=2),
        "broken.json": '{"a": 1} x',
        "empty.json": "{}",
        "notes.csv": "a,b\n1,2\n",
        "UPPER.JSON": "{}",
    }
    for name, body in files.items():
        (folder / name).write_text(body, encoding="utf-8")
    (folder / "sub").mkdir()
    (folder / "sub" / "deep.json").write_text("[]", encoding="utf-8")

    df = read_export_folder(spark, str(folder))
    assert df.count() == 5
    status = {r.file_path.rsplit("/", 1)[-1]: r.load_status
              for r in catalog_load_errors(df).collect()}
    assert status == {"orders.json": "good", "broken.json": "malformed", "empty.json": "falsy"}
    body = df.where(df.file_path.endswith("orders.json")).first()
    assert body.file_size == len(files["orders.json"].encode("utf-8"))
    assert read_export_folder(spark, str(folder), recursive=True).count() == 6

    out = runs.run_normalization(df, str(tmp_path / "out"), DEFAULT_RUN_TS)
    row = out["normalize_catalog_files"].first()
    assert (row.status, row.total_fields, row.fields_renamed) == ("ok", 1, 1)
    doc = json.loads(out["documents"].first().body)
    assert doc["fields"] == [{"description": "Pedido número", "name": "order_id",
                              "original_field_name": "orderId"}]
    summary = out["normalization_run_summary"].first()
    assert (summary.total_files, summary.processed, summary.load_errors, summary.skipped,
            summary.unsupported) == (3, 1, 1, 1, 2)
