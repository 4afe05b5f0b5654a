"""Published table documents and the continued work list, against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from fieldweave.plans import jobs, worklists
from fieldweave.sources.tables import read_table
from oracle_compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def fields_of(body):
    """The first field of each name in a document, as text; none if it is unusable."""
    try:
        document = json.loads(body)
        elements = [f for f in document["fields"] if isinstance(f, dict) and "name" in f]
    except (ValueError, TypeError, KeyError):
        return {}
    if any(not isinstance(f["name"], str) for f in elements):
        return {}
    out = {}
    for f in elements:
        values = (f.get("field_type"), f.get("description"))
        out.setdefault(f["name"], tuple("" if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":")) for v in values))
    return out


@pytest.mark.parametrize("cap", [1, 50])
def test_each_object_is_listed_once(spark, folder, tmp_path, cap):
    snapshots = read_table(spark, folder, "snapshots")
    marks = {(r.snapshot_id, r.ord): r.fingerprint for r in jobs.row_fingerprints(spark, folder).collect()}
    pages, chosen = defaultdict(list), {}
    for r in jobs.parse_field_rows(spark, folder).collect():
        pages[r.snapshot_id].append((r.ord, r.level, r.name, r.field_type.lower()))
    for r in snapshots.select("endpoint_id", "attempt", "snapshot_id").collect():
        chosen[r.endpoint_id, r.attempt] = min(chosen.get((r.endpoint_id, r.attempt), r.snapshot_id), r.snapshot_id)
    want, seen = set(), defaultdict(set)
    for (endpoint, attempt), page in sorted(chosen.items()):
        rows = sorted(pages[page])
        closed = [(o, n, marks[page, o]) for (o, level, n, kind), after in zip(rows, [*rows[1:], None])
                  if (kind == "object" or "array[object]" in kind) and (after is None or after[1] <= level)]
        new = [x for x in closed if x[2] not in seen[endpoint]][:cap]
        seen[endpoint] |= {x[2] for x in new}
        want |= {(endpoint, attempt, *x, rank + 1) for rank, x in enumerate(new)}
    path = str(tmp_path / "lists")
    for batch, part in enumerate(("attempt = 1", "attempt <= 2", "true")):
        found = worklists.continue_expansion_worklist(snapshots.where(part), path, batch, cap)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    whole = worklists.continue_expansion_worklist(snapshots, str(tmp_path / "at once"), 0, cap)
    assert {tuple(r) for r in whole.collect()} == want
