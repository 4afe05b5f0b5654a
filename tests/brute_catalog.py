"""Plain-Python versions of the catalog-file steps (load, normalise, enhance), used to
check the Spark plans row by row on whole test tables."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import duckdb

PREFIXES = ("This field", "This column", "This property", "This attribute")


def read(folder: str, table: str, columns: str = "*") -> list[dict]:
    rel = duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'")
    names = rel.columns
    return [dict(zip(names, r)) for r in rel.fetchall()]


def snake(name: str) -> str:
    s = re.sub(r"([^\n])([A-Z][a-z]+)", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"_+", "_", s.lower())
    return s.strip("_")


def load_status(body: str) -> tuple[str, object]:
    try:
        value = json.loads(body)
    except ValueError:
        return "malformed", None
    if isinstance(value, float) and value != value:
        return "good", value
    if not value:
        return "falsy", value
    return "good", value


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def int_value(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def normalize(doc) -> tuple[str, list[dict] | None]:
    """(status, kept field objects for 'ok')."""
    if not isinstance(doc, dict):
        return "error", None
    fields = doc.get("fields")
    if isinstance(fields, list):
        for e in fields:
            if isinstance(e, dict) and "name" in e and not isinstance(e["name"], str):
                return "error", None
        return "ok", [e for e in fields if isinstance(e, dict) and "name" in e]
    return "no_fields", None


def written_fields(doc, status, kept):
    """The fields list of the document as normalisation writes it (None when absent)."""
    if status == "ok":
        return kept
    return doc.get("fields", None) if isinstance(doc, dict) else None


def enhance_error(doc, status, kept) -> str | None:
    if not isinstance(doc, dict):
        return "not_object"
    if "fields" not in doc and status != "ok":
        return None
    fields = written_fields(doc, status, kept)
    if not isinstance(fields, list):
        return "fields_not_list"
    for e in fields:
        if not isinstance(e, dict):
            return "bad_field"
        if not isinstance(e.get("name"), str) or not isinstance(e.get("field_type"), str):
            return "bad_field"
    return None


def catalog(folder: str) -> dict:
    """Everything the checks compare, keyed like the Spark outputs."""
    files = read(folder, "catalog_files")
    apis = {a["api_id"]: a["label"] for a in read(folder, "apis")}
    out = defaultdict(list)
    docs = {}
    for f in files:
        name = file_name(f["file_path"])
        if not name.endswith(".json"):
            continue
        status, value = load_status(f["body"])
        out["load"].append((f["file_id"], f["file_path"], status))
        if status != "good":
            continue
        nstatus, kept = normalize(value)
        docs[f["file_id"]] = (f, value, nstatus, kept)
        changes = None
        if nstatus == "ok":
            changes = [(e["name"], snake(e["name"])) for e in kept if e["name"] != snake(e["name"])]
            out["normalize"].append((f["file_id"], f["file_path"], nstatus, True, len(kept),
                                     len(changes), changes))
            for pos, e in enumerate(kept):
                extra = sorted(k for k in e if k not in
                               ("name", "description", "field_type", "original_name",
                                "hierarchy_level"))
                out["fields"].append((f["file_id"], pos, snake(e["name"]), e["name"],
                                      text(e.get("description")), text(e.get("field_type")),
                                      text(e.get("original_name")),
                                      int_value(e.get("hierarchy_level")), extra))
        else:
            out["normalize"].append((f["file_id"], f["file_path"], nstatus,
                                     nstatus == "no_fields", None, None, None))
    out["docs"] = docs
    out["apis"] = apis
    return out


def first_good_responses(folder: str, max_attempts: int = 2) -> dict:
    rows = set(tuple(r.values()) for r in read(
        folder, "responses", "file_id, field_pos, attempt, response, error, latency_ms"))
    best = {}
    seen = set()
    for fid, pos, att, resp, err, _lat in rows:
        seen.add((fid, pos))
        if att <= max_attempts and err is None:
            if (fid, pos) not in best or att < best[(fid, pos)][0]:
                best[(fid, pos)] = (att, resp)
    return {k: best.get(k, (None, None)) for k in seen}


def fallback(name, ftype, label, table):
    n = name.replace("_", " ")
    if "id" in name.lower():
        return f"This field represents the unique {n} identifier from the {label} {table} endpoint, returned as {ftype}."
    if ftype == "boolean":
        return f"This field indicates the {n} status, returned as a boolean (true/false) from the {label} {table} endpoint."
    if "int" in ftype:
        return f"This field contains the {n} value, returned as an integer from the {label} {table} endpoint."
    if ftype == "string":
        return f"This field stores the {n} information as a string value from the {label} {table} endpoint."
    if "array" in ftype:
        return f"This field contains an array of {n} objects from the {label} {table} endpoint."
    if ftype == "object":
        return f"This field represents a {n} object structure from the {label} {table} endpoint."
    return f"This field contains {n} data from the {label} {table} endpoint, returned as {ftype}."


def guard(resp, orig, name, label, table, fb):
    if resp is None:
        return fb, "template"
    r = resp.strip()
    if not r:
        if orig:
            return orig, "original"
        return f"Field {name} from {label} {table} endpoint.", "empty"
    if len(r) > 250:
        r = r[:247] + "..."
    if r == orig:
        return fb, "copy"
    if not r.startswith(PREFIXES):
        return fb, "bad_start"
    return r, "response"


def enhanced(folder: str) -> dict:
    """Per enhanced field: (file_id, pos) -> dict of everything the queries report."""
    cat = catalog(folder)
    responses = first_good_responses(folder)
    out = {}
    errors = {}
    for fid, (f, doc, status, kept) in cat["docs"].items():
        err = enhance_error(doc, status, kept)
        if err:
            errors[fid] = err
            continue
        if status == "error":
            continue
        table = doc.get("table_name")
        if not isinstance(table, str):
            stem = file_name(f["file_path"])
            table = stem[: -len(".json")]
        label = cat["apis"].get(f["api_id"])
        for pos, e in enumerate(kept or []):
            name = snake(e["name"])
            orig = text(e.get("description")) or ""
            ftype = e["field_type"]
            fb = fallback(name, ftype, label, table)
            has = (fid, pos) in responses
            att, resp = responses.get((fid, pos), (None, None))
            all_failed = has and att is None
            d, source = guard(resp, orig, name, label, table, fb)
            is_enh = (d != orig and d.startswith(PREFIXES) and label in d and len(d) > 50)
            out[(fid, pos)] = dict(name=name, field_type=ftype, table_name=table,
                                   original_description=orig, enhanced_description=d,
                                   is_enhanced=is_enh, source=source, fallback=fb,
                                   has_response=has, all_failed=all_failed, response=resp,
                                   label=label, api_id=f["api_id"])
    return {"fields": out, "errors": errors, "catalog": cat}
