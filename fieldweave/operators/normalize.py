"""Field-name normalisation of catalog documents, with an audit of every rename.

Documents are VARIANT values (see sources.catalog_files). Every step is per document and
map-only: no shuffle. Status of a loadable document:
  'error'      the document is no object, or some fields element is an object whose
               ``name`` is present but not a string (JSON null included) - written unchanged;
  'no_fields'  ``fields`` is absent or not a list - stamped, no summary;
  'ok'         otherwise: elements that are objects with a name are kept, renamed to
               snake_case with the original in ``original_field_name``; others are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldweave.functions.bind import bind
from fieldweave.functions.names import snake_case
from fieldweave.sources.catalog_files import INTEGER_KINDS, JSON_STRING, load_catalog_docs, parse_body

# Field keys with a column of their own in normalized_fields; the rest are extra keys.
KNOWN_FIELD_KEYS = ("name", "description", "field_type", "original_name", "hierarchy_level")

PROCESSING_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

_ELEMS = ("transform(try_variant_get(doc, '$.fields', 'array<variant>'),"
          " e -> try_variant_get(e, '$', 'map<string,variant>'))")
_HAS_NAME = "m IS NOT NULL AND try_element_at(m, 'name') IS NOT NULL"
_KEPT = f"filter(_elems, m -> {_HAS_NAME})"
_NAME_NOT_STRING = "NOT coalesce(schema_of_variant(try_element_at(m, 'name')) = 'STRING', false)"


def value_text(value: Column) -> Column:
    """Text of a VARIANT value: strings unquoted, JSON null / absent as NULL, else compact JSON."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(value, "$", "string"))
            .otherwise(F.to_json(value)))


def value_int(value: Column) -> Column:
    """The value when it is a JSON integer, else NULL."""
    return F.when(F.schema_of_variant(value).isin(*INTEGER_KINDS),
                  F.try_variant_get(value, "$", "int"))


def normalized_docs(files: DataFrame, include_all: bool = False) -> DataFrame:
    """Per loadable catalog file: doc, status, and the kept field elements.

    Columns: file_id, api_id, file_path, file_name, body, doc, status, normalization_applied,
    kept (array<map<string,variant>>: elements that are objects with a name),
    names (their names, for 'ok' documents). With ``include_all`` every file of the
    folder is returned with ``listed`` and ``load_status``; status is null unless good.
    """
    docs = load_catalog_docs(files, include_unsupported=include_all)
    if not include_all:
        docs = docs.where(F.col("load_status") == "good")
    extra = ["listed", "load_status"] if include_all else []
    d = bind(docs.select("file_id", "api_id", "file_path", "file_name", "body", "doc", *extra),
             _obj=F.try_variant_get("doc", "$", "map<string,variant>"),
             _elems=F.expr(_ELEMS))
    bad_name = F.expr(f"exists(_elems, m -> {_HAS_NAME} AND {_NAME_NOT_STRING})")
    status = (F.when(F.col("doc").isNull(), F.lit(None).cast("string"))
              .when(F.col("_obj").isNull() | F.coalesce(bad_name, F.lit(False)), F.lit("error"))
              .when(F.col("_elems").isNull(), F.lit("no_fields"))
              .otherwise(F.lit("ok")))
    d = bind(d, status=status)
    d = d.withColumn("normalization_applied", F.col("status").isin("ok", "no_fields"))
    d = bind(d, kept=F.when(F.col("status") == "ok", F.expr(_KEPT)))
    d = bind(d, names=F.expr("transform(kept, m -> variant_get(m['name'], '$', 'string'))"))
    return d.drop("_obj")


def _changes(names: Column) -> Column:
    pairs = F.transform(names, lambda n: F.struct(n.alias("original"),
                                                  snake_case(n).alias("normalized")))
    return F.filter(pairs, lambda p: p["original"] != p["normalized"])


NORMALIZE_COLUMNS = ("file_id", "file_path", "status", "normalization_applied", "total_fields",
                     "fields_renamed", "name_changes")


def with_summary(docs: DataFrame) -> DataFrame:
    """Add total_fields, fields_renamed and name_changes (null unless 'ok') to the output
    of normalized_docs."""
    ok = F.col("status") == "ok"
    d = docs.withColumn("name_changes", F.when(ok, _changes(F.col("names"))))
    return (d.withColumn("total_fields", F.when(ok, F.size("kept")).cast("int"))
            .withColumn("fields_renamed", F.when(ok, F.size("name_changes")).cast("int")))


def normalize_catalog_files(files: DataFrame) -> DataFrame:
    """Per loadable listed file: status, and for 'ok' documents the normalisation summary."""
    return with_summary(normalized_docs(files)).select(*NORMALIZE_COLUMNS)


def normalized_fields(docs: DataFrame) -> DataFrame:
    """One row per kept field of 'ok' documents (input: normalized_docs)."""
    f = (docs.where(F.col("status") == "ok")
         .select("file_id", F.posexplode("kept").alias("field_pos", "m")))
    m = F.col("m")
    known = F.array(*[F.lit(k) for k in KNOWN_FIELD_KEYS])
    original = F.variant_get(m["name"], "$", "string")
    return f.select(
        "file_id", F.col("field_pos").cast("int").alias("field_pos"),
        snake_case(original).alias("name"),
        original.alias("original_field_name"),
        value_text(F.try_element_at(m, F.lit("description"))).alias("description"),
        value_text(F.try_element_at(m, F.lit("field_type"))).alias("field_type"),
        value_text(F.try_element_at(m, F.lit("original_name"))).alias("original_name"),
        value_int(F.try_element_at(m, F.lit("hierarchy_level"))).alias("hierarchy_level"),
        F.array_sort(F.filter(F.map_keys(m), lambda k: ~F.array_contains(known, k)))
        .alias("extra_keys"))


def name_changes(fields: DataFrame) -> DataFrame:
    """Renamed fields: original and snake_case name at their field position."""
    return (fields.where(F.col("name") != F.col("original_field_name"))
            .select("file_id", "field_pos", F.col("original_field_name").alias("original"),
                    F.col("name").alias("normalized")))


def normalization_summary(files: DataFrame) -> DataFrame:
    """Per 'ok' document: fields kept, fields renamed, ordered list of name changes."""
    n = normalize_catalog_files(files).where(F.col("status") == "ok")
    return n.select("file_id", "total_fields", "fields_renamed", "name_changes")


def name_mapping(fields: DataFrame) -> DataFrame:
    """Per distinct original name: its snake_case form, whether it changes, in how many
    files and how many fields it occurs."""
    return fields.groupBy("original_field_name").agg(
        F.first("name").alias("normalized"),
        F.count_distinct("file_id").alias("files"),
        F.count("*").alias("occurrences"),
    ).select(F.col("original_field_name").alias("original"), "normalized",
             (F.col("normalized") != F.col("original_field_name")).alias("changed"),
             "files", "occurrences")


# Numbers that a VARIANT cannot give back as they are: to_json writes those that are not finite as strings,
# and integers of more than 38 digits lose precision. While a document is rewritten they are strings
# behind a private-use character, which is taken off again together with the quotes.
_MARK = "\uE000"
_LONG_INTEGER = "[0-9]{39,}+(?![.eE])"
_SPECIAL = f"-?Infinity|NaN|-?{_LONG_INTEGER}"
_BEFORE_SPECIAL = (rf'\G((?:[^"NI0-9-]++|-(?!I|{_LONG_INTEGER})|[0-9]++[.eE][0-9.eE+-]*+|[0-9]{{1,38}}+(?![0-9.eE])'
                   rf'|{JSON_STRING})*+)({_SPECIAL})')


def _markable(doc: Column, body: Column) -> Column:
    """``doc`` with marked strings for its special numbers; only such documents are parsed again."""
    marked = F.regexp_replace(body, F.lit(_BEFORE_SPECIAL), F.lit(f'$1"{_MARK}$2"'))
    return F.when(body.rlike(_SPECIAL) & (marked != body), parse_body(marked)).otherwise(doc)


def with_written_json(docs: DataFrame, run_ts: str) -> DataFrame:
    """Add ``json``, the text each document of normalized_docs is written back as.

    'ok': fields renamed (with original_field_name), processing_date,
    normalization_applied and normalization_summary stamped, other keys kept;
    'no_fields': stamped only; 'error': the file's text as it is; null for files that did not load.
    Values are kept, NaN, infinite numbers and integers of any length included; keys are written in sorted order (VARIANT
    objects are key-sorted).
    """
    stamp = F.date_format(F.to_timestamp(F.lit(run_ts)), PROCESSING_DATE_FORMAT)
    d = bind(docs.drop("kept", "_elems"), _doc=_markable(F.col("doc"), F.col("body")))
    d = bind(d, _obj=F.try_variant_get("_doc", "$", "map<string,variant>"),
             _elems=F.expr(_ELEMS.replace("(doc,", "(_doc,")))
    d = d.withColumn("kept", F.expr(_KEPT)).withColumn("_stamp", stamp)

    def rewrite(m: Column) -> Column:
        orig = F.variant_get(m["name"], "$", "string")
        kept_keys = F.map_filter(m, lambda k, v: ~k.isin("name", "original_field_name"))
        return F.map_concat(kept_keys, F.create_map(
            F.lit("name"), snake_case(orig).cast("variant"),
            F.lit("original_field_name"), orig.cast("variant")))

    d = d.withColumn("_new_fields", F.transform("kept", rewrite))
    summary = F.struct(
        F.size("kept").alias("total_fields"),
        F.size(_changes(F.col("names"))).alias("fields_renamed"),
        _changes(F.col("names")).alias("name_changes"))
    stamped_keys = ("'processing_date', 'normalization_applied'")
    ok_json = F.expr(
        "to_json(map_concat(map_filter(_obj, (k, v) -> k NOT IN ('fields', 'processing_date',"
        " 'normalization_applied', 'normalization_summary')),"
        " map('fields', to_variant_object(_new_fields), 'processing_date', CAST(_stamp AS variant),"
        " 'normalization_applied', CAST(true AS variant),"
        " 'normalization_summary', to_variant_object(_summary))))")
    no_fields_json = F.expr(
        f"to_json(map_concat(map_filter(_obj, (k, v) -> k NOT IN ({stamped_keys})),"
        " map('processing_date', CAST(_stamp AS variant),"
        " 'normalization_applied', CAST(true AS variant))))")
    d = d.withColumn("_summary", summary)
    body = (F.when(F.col("status") == "ok", ok_json)
            .when(F.col("status") == "no_fields", no_fields_json))
    body = F.regexp_replace(body, f'"{_MARK}({_SPECIAL})"', "$1")
    return d.select(*(c for c in docs.columns if c not in ("kept", "_elems")),
                    F.when(F.col("status") == "error", F.col("body")).otherwise(body).alias("json"))


def normalization_run_summary(files: DataFrame) -> DataFrame:
    """One row for a run over the export folder: files found, processed, failed, skipped,
    unsupported, documents in error, and success (something was processed).

    One pass over the folder and one global aggregation; 0 everywhere on an empty folder.
    """
    return run_summary(normalized_docs(files, include_all=True))


def run_summary(d: DataFrame) -> DataFrame:
    """The run summary from per-file rows with ``listed``, ``load_status`` and ``status``."""
    s = d.agg(
        F.count_if("listed").alias("total_files"),
        F.count_if(F.col("load_status") == "good").alias("processed"),
        F.count_if(F.col("load_status") == "malformed").alias("load_errors"),
        F.count_if(F.col("load_status") == "falsy").alias("skipped"),
        F.count_if(F.col("status") == "error").alias("doc_errors"),
        F.count_if(~F.col("listed")).alias("unsupported"))
    return s.select("total_files", "processed", F.col("processed").alias("normalized"),
                    "load_errors", "skipped", "doc_errors", "unsupported",
                    (F.col("processed") > 0).alias("success"))


def name_collisions(fields: DataFrame) -> DataFrame:
    """Per normalised document, snake_case names that two or more different original names
    map to: the table would get two columns of one name. Input: normalized_fields.

    Columns: file_id, name, originals (distinct original names, sorted), fields (fields
    carrying the name), first_pos (smallest field_pos among them).
    """
    per_name = fields.groupBy("file_id", "name").agg(
        F.array_sort(F.collect_set("original_field_name")).alias("originals"),
        F.count("*").alias("fields"),
        F.min("field_pos").alias("first_pos"))
    return per_name.where(F.size("originals") > 1)
