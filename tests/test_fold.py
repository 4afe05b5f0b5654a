"""The hierarchical fold: hand-made cases and a brute-force check on whole test tables."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

from brute_force import fold_capture
from fieldweave.operators.captures import collect_captures, with_scope
from fieldweave.operators.hierarchy import explode_fields, with_fields
from fieldweave.plans import extraction as X
from fieldweave.plans import jobs
from oracle_compare import data_dir

ROW_SCHEMA = ("endpoint_id long, attempt int, ord int, level int, name string, field_type string,"
              " description string")


def fold_rows(spark, cases):
    """cases: {endpoint_id: [(level, name, type), ...]} in page order."""
    data = [(eid, 1, i * 10, lvl, name, ft, "d") for eid, rows in cases.items()
            for i, (lvl, name, ft) in enumerate(rows)]
    df = spark.createDataFrame(data, ROW_SCHEMA)
    caps = with_fields(with_scope(collect_captures(df)))
    out = explode_fields(caps, ["endpoint_id"]).orderBy("endpoint_id", "pos").collect()
    got = defaultdict(list)
    for r in out:
        got[r.endpoint_id].append((r.name, r.hierarchy_level))
    return got


def test_fold_cases(spark):
    # Schema rows made up for this test, one capture per rule of the fold.
    got = fold_rows(spark, {
        # content mode: scope, level - 1, stop at a pagination row, content removed
        1: [(0, "first", "boolean"), (0, "content", "array[object]"), (1, "id", "integer"),
            (1, "stockLocal", "object"), (2, "priorityPoints", "integer"),
            (2, "defaultLocal", "boolean"), (1, "title", "string"), (0, "page", "object"),
            (1, "number", "integer")],
        # no content list: pagination skipped, a repeated parent is not pushed again
        2: [(0, "id", "integer"), (0, "parent", "object"), (1, "name", "string"),
            (0, "size", "integer"), (0, "parent", "object"), (1, "name", "string"),
            (1, "code", "string")],
        # nested content is never a parent; array[string] is no parent; nested size stops
        3: [(0, "content", "array[object]"), (1, "sku", "object"), (2, "content", "object"),
            (3, "weight", "number"), (2, "tags", "array[string]"), (3, "label", "string"),
            (2, "size", "string"), (1, "price", "number")],
        # children of a skipped row stay; the type test ignores case; stack shorter than level
        4: [(0, "page", "object"), (1, "total", "integer"), (0, "items", "Array[Object]"),
            (2, "deep", "object"), (3, "leaf", "string")],
    })
    assert got[1] == [("id", 0), ("stockLocal", 0), ("stockLocal_priorityPoints", 1),
                      ("stockLocal_defaultLocal", 1), ("title", 0)]
    assert got[2] == [("id", 0), ("parent", 0), ("parent_name", 1), ("name", 1), ("code", 1)]
    assert got[3] == [("sku", 0), ("sku_weight", 2), ("sku_tags", 1), ("sku_label", 2)]
    assert got[4] == [("total", 1), ("items", 0), ("items_deep", 2), ("items_deep_leaf", 3)]


def _brute_hierarchical(folder):
    rows = duckdb.sql(f"SELECT endpoint_id, attempt, ord, level, name, field_type, description "
                      f"FROM '{folder}/schema_rows.parquet' WHERE name IS NOT NULL AND name <> ''"
                      ).fetchall()
    by_capture = defaultdict(list)
    for e, a, o, lvl, n, ft, d in rows:
        by_capture[(e, a)].append((o, lvl, n, ft, d))
    fields, dups = [], []
    for (e, a), rs in by_capture.items():
        mode, emitted, dup = fold_capture(rs)
        fields += [(e, a, pos, *f, mode) for pos, f in enumerate(emitted)]
        dups += [(e, a, *d) for d in dup]
    return sorted(fields, key=repr), sorted(dups, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fold_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    want_fields, want_dups = _brute_hierarchical(folder)
    got = [tuple(r) for r in jobs.hierarchical_fields(spark, folder).collect()]
    assert sorted(got, key=repr) == want_fields
    got_d = [tuple(r) for r in jobs.duplicate_prefixed_names(spark, folder).collect()]
    assert sorted(got_d, key=repr) == want_dups


def _brute_extract(folder):
    ep = duckdb.sql(f"SELECT endpoint_id, api_id, table_name FROM '{folder}/endpoints.parquet' "
                    "WHERE coalesce(table_name, '') <> '' AND coalesce(url, '') <> ''").fetchall()
    valid = {e: (a, t) for e, a, t in ep}
    rows = duckdb.sql(f"SELECT endpoint_id, attempt, ord, level, name, field_type, description "
                      f"FROM '{folder}/schema_rows.parquet' WHERE name IS NOT NULL AND name <> ''"
                      ).fetchall()
    by_ep = defaultdict(lambda: defaultdict(list))
    for e, a, o, lvl, n, ft, d in rows:
        if e in valid:
            by_ep[e][a].append((o, lvl, n, ft, d))
    out = []
    for e, attempts in by_ep.items():
        for a in sorted(attempts):
            if a > 3:
                break
            _, emitted, _ = fold_capture(attempts[a])
            if emitted:
                out += [(e, *valid[e], a, pos, *f) for pos, f in enumerate(emitted)]
                break
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extraction_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    got = [tuple(r) for r in jobs.extract_catalog_from_rows(spark, folder).collect()]
    assert sorted(got, key=repr) == _brute_extract(folder)


def test_result_independent_of_storage_order(spark, data_root):
    folder = data_dir("sf0.001")
    from fieldweave.plans import extraction as X
    from fieldweave.sources.tables import read_table
    ep = read_table(spark, folder, "endpoints")
    rows = read_table(spark, folder, "schema_rows")
    shuffled = rows.orderBy("description", "ord")
    a = sorted(map(tuple, X.extract_catalog_from_rows(ep, rows).collect()), key=repr)
    b = sorted(map(tuple, X.extract_catalog_from_rows(ep, shuffled).collect()), key=repr)
    assert a == b and a


def _brute_changes(folder):
    ep = {e: (a, t, ts) for e, a, t, ts in duckdb.sql(
        f"SELECT endpoint_id, api_id, table_name, requested_at FROM '{folder}/endpoints.parquet'"
    ).fetchall()}
    by_ep = defaultdict(dict)
    for e, _a, _t, _att, _pos, name, _o, ftype, _d, _lvl in _brute_extract(folder):
        by_ep[e][name] = ftype
    by_table = defaultdict(list)
    for e in by_ep:
        a, t, ts = ep[e]
        by_table[(a, t)].append((ts, e))
    out = []
    for (a, t), reqs in by_table.items():
        if len(reqs) < 2:
            continue
        (_, new), (_, old) = sorted(reqs, reverse=True)[:2]
        nf, of = by_ep[new], by_ep[old]
        for n in set(nf) | set(of):
            if n not in of:
                out.append((a, t, new, old, n, "added", None, nf[n]))
            elif n not in nf:
                out.append((a, t, new, old, n, "removed", of[n], None))
            elif nf[n] != of[n]:
                out.append((a, t, new, old, n, "retyped", of[n], nf[n]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_list_changes(spark, scale):
    folder = data_dir(scale)
    got = sorted((tuple(r) for r in jobs.field_list_changes(spark, folder).collect()), key=repr)
    want = _brute_changes(folder)
    assert got == want


def test_hot_copy_group(spark):
    # Made-up capture whose rows are each delivered thousands of times.
    base = [(7, 1, i * 10, lvl, name, ft, "d") for i, (lvl, name, ft) in enumerate(
        [(0, "content", "array[object]"), (1, "sku", "object"), (2, "weight", "number"),
         (1, "price", "number"), (0, "page", "integer")])]
    from pyspark.sql import functions as F
    copies = (spark.createDataFrame(base, ROW_SCHEMA)
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("copy"))
    caps = with_fields(with_scope(collect_captures(copies)))
    got = [(r.name, r.hierarchy_level) for r in
           explode_fields(caps, ["endpoint_id"]).orderBy("pos").collect()]
    assert got == [("sku", 0), ("sku_weight", 1), ("price", 0)]


def test_single_endpoint(spark):
    folder = data_dir("odd")
    all_rows = sorted(map(tuple, jobs.extract_catalog_from_rows(spark, folder).collect()), key=repr)
    some = all_rows[len(all_rows) // 2][0]
    one = sorted(map(tuple, jobs.extract_single_endpoint(spark, folder, some).collect()), key=repr)
    assert one == [r for r in all_rows if r[0] == some]
    assert jobs.extract_single_endpoint(spark, folder, -12345).count() == 0
    rejected = jobs.rejected_requests(spark, folder).first().endpoint_id
    assert jobs.extract_single_endpoint(spark, folder, rejected).count() == 0


def test_fold_is_linear_in_the_rows_of_a_page():
    import time

    from fieldweave.operators.hierarchy import fold_rows

    rows = [{"level": i % 7, "name": f"n{i}", "field_type": "object", "is_content": False} for i in range(100_000)]
    start = time.perf_counter()
    assert len({r["p"] for r in fold_rows(rows)}) == len(rows)
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_capture_consistency(spark, scale):
    folder = data_dir(scale)
    valid = {e for (e,) in duckdb.sql(
        f"SELECT endpoint_id FROM '{folder}/endpoints.parquet' "
        "WHERE coalesce(table_name, '') <> '' AND coalesce(url, '') <> ''").fetchall()}
    rows = duckdb.sql(f"SELECT endpoint_id, attempt, ord, level, name, field_type, description "
                      f"FROM '{folder}/schema_rows.parquet' WHERE name IS NOT NULL AND name <> ''"
                      ).fetchall()
    by_ep = defaultdict(lambda: defaultdict(list))
    for e, a, o, lvl, n, ft, d in rows:
        if e in valid and a <= 3:
            by_ep[e][a].append((o, lvl, n, ft, d))
    want = []
    for e, attempts in by_ep.items():
        good = []
        for a in sorted(attempts):
            names = {f[0] for f in fold_capture(attempts[a])[1]}
            if names:
                good.append((a, names))
        for a, names in good[1:]:
            c_att, c_names = good[0]
            common = len(c_names & names)
            want.append((e, c_att, a, len(c_names), len(names), common, c_names == names))
    got = sorted(map(tuple, jobs.page_capture_consistency(spark, folder).collect()), key=repr)
    assert got and got == sorted(want, key=repr)


def test_the_fold_works_on_a_few_captures_at_a_time():
    import pyarrow as pa

    from fieldweave.operators import hierarchy

    row = {"level": 0, "name": "id", "field_type": "string", "is_content": False}
    batch = pa.RecordBatch.from_pydict({"endpoint_id": list(range(1000)), "scoped": [[row, row]] * 1000})
    pieces = list(hierarchy.fold_batches([batch]))
    assert max(p.num_rows for p in pieces) <= hierarchy.CAPTURES_PER_PIECE
    assert [i for p in pieces for i in p["endpoint_id"].to_pylist()] == list(range(1000))
    assert all(out == [{"p": "id", "dup": False}, {"p": "id", "dup": True}] for p in pieces for out in p["_out"].to_pylist())


def test_page_captures_are_chosen_like_those_of_rows(spark):
    # Made-up captures: only pagination rows first, a fourth attempt, no rows, null keys, a request given twice, one without URL.
    good, empty = [(0, 0, "id", "integer", "d"), (1, 0, "box", "object", None), (2, 1, "n", None, "")], [(0, 0, "page", "object", "d")]
    captures = spark.createDataFrame(
        [(1, 1, 10, empty), (1, 2, 12, good), (1, 3, 11, good[:1]), (2, 4, 20, good), (3, 1, 30, []), (4, 1, 40, good), (5, 1, 50, good),
         (None, 1, 60, good), (6, None, 70, good), (6, 2, 71, good), (7, 1, 80, good)],
        "endpoint_id long, attempt int, snapshot_id long, rows array<struct<ord: int, level: int, name: string, field_type: string, description: string>>")
    requests = [(i, 1, f"t{i}", None if i == 5 else "u", None) for i in (1, 2, 3, 4, 4, 5, 6)]
    endpoints = spark.createDataFrame(requests, "endpoint_id long, api_id long, table_name string, url string, requested_at timestamp")
    columns = ["endpoint_id", "attempt", "snapshot_id", "api_id", "table_name", "content_mode", "fields"]
    pages, rows = (sorted(map(tuple, X.choose_captures(captures, endpoints, extra_key=key).select(*columns).collect())) for key in (("snapshot_id",), ()))
    assert pages == rows and [r[:3] for r in pages] == [(1, 2, 12), (4, 1, 40), (4, 1, 40), (6, 2, 71)]
