"""Catalog export files: which are processed, which load, and their parsed documents.

A catalog file is one JSON document. Bodies are parsed into VARIANT with Spark's JSON
reader, configured to the strict rules catalog files follow: exactly one value with
optional surrounding white space, NaN / Infinity / -Infinity read as numbers, repeated
object keys accepted with the last one winning (``spark.sql.variant.allowDuplicateKeys``),
single quotes refused. The reader alone accepts trailing text (``{"a":1} x``), so a body
is loadable only when it also parses wrapped as ``[body]`` and as ``{"d":body}``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldweave.functions.bind import bind

log = logging.getLogger(__name__)

# Extension of processed files; compared case-sensitively at the very end of the name.
CATALOG_EXTENSION = ".json"

# Strings and numbers may be as long as the file.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true",
                "maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}

# Spellings of infinity that the reader takes but catalog files may not use, outside strings.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
OTHER_INFINITY = r"\+Infinity|INF"

# Variant schema names of integer JSON numbers.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder(path: Column) -> Column:
    """The part of a path before its last '/' ('' without one)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def catalog_file_listing(files: DataFrame) -> DataFrame:
    """Files that are processed: names ending in '.json' (case-sensitive), any folder."""
    name = file_name(F.col("file_path"))
    return (files.where(name.endswith(CATALOG_EXTENSION))
            .select("file_id", folder(F.col("file_path")).alias("folder"), name.alias("file_name")))


def unsupported_files(files: DataFrame) -> DataFrame:
    """Files that are not processed, with their extension ('' when the name has no dot)."""
    name = file_name(F.col("file_path"))
    ext = F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(F.lit(""))
    return (files.where(~name.endswith(CATALOG_EXTENSION))
            .select("file_id", "file_path", ext.alias("extension")))


def parse_body(body: Column) -> Column:
    """VARIANT of a body that is exactly one JSON value, else NULL (malformed)."""
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "variant", JSON_OPTIONS)
    as_member = F.from_json(F.concat(F.lit('{"d":'), body, F.lit("}")), "variant", JSON_OPTIONS)
    value = F.try_variant_get(wrapped, "$[0]", "variant")
    refused = body.rlike(OTHER_INFINITY) & F.regexp_replace(body, JSON_STRING, "").rlike(OTHER_INFINITY)
    return F.when(as_member.isNotNull() & ~refused, value)


def as_object(doc: Column) -> Column:
    """The document's top-level keys as map<string, variant>; NULL when it is no object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def as_list(doc: Column, path: str = "$") -> Column:
    """The value at ``path`` as array<variant>; NULL when absent or not a list."""
    return F.try_variant_get(doc, path, "array<variant>")


def scalar_kind(value: Column) -> Column:
    """Variant type name of a value, computed only for scalars (containers give NULL)."""
    return F.when(as_object(value).isNull() & as_list(value).isNull(), F.schema_of_variant(value))


def is_falsy(doc: Column) -> Column:
    """{} [] null false "" and numbers equal to zero."""
    kind = scalar_kind(doc)
    numeric = kind.isin(*INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    return F.coalesce(
        (F.size(as_object(doc)) == 0) | (F.size(as_list(doc)) == 0)
        | kind.isin("VOID") | ((kind == "BOOLEAN") & ~F.try_variant_get(doc, "$", "boolean"))
        | ((kind == "STRING") & (F.try_variant_get(doc, "$", "string") == ""))
        | (numeric & (F.try_variant_get(doc, "$", "double") == 0)),
        F.lit(False))


def load_catalog_docs(files: DataFrame, include_unsupported: bool = False) -> DataFrame:
    """Listed files with ``doc`` (VARIANT, null unless good) and ``load_status``:
    'malformed', 'falsy' or 'good'. Only the listed files are parsed.

    With ``include_unsupported`` every file is returned, ``listed`` tells which are
    processed, and unsupported files have a null load_status.
    """
    name = file_name(F.col("file_path"))
    listed = name.endswith(CATALOG_EXTENSION)
    src = files if include_unsupported else files.where(listed)
    src = src.withColumn("file_name", name).withColumn("listed", listed)
    parsed = bind(src, _v=F.when(F.col("listed"), parse_body(F.col("body"))))
    status = (F.when(~F.col("listed"), F.lit(None).cast("string"))
              .when(F.col("_v").isNull(), F.lit("malformed"))
              .when(is_falsy(F.col("_v")), F.lit("falsy")).otherwise(F.lit("good")))
    parsed = bind(parsed, load_status=status)
    return parsed.withColumn("doc", F.when(F.col("load_status") == "good", F.col("_v"))).drop("_v")


def catalog_load_errors(files: DataFrame) -> DataFrame:
    """Per listed file: 'good', 'malformed' (reported) or 'falsy' (skipped silently)."""
    return load_catalog_docs(files).select("file_id", "file_path", "load_status")


def _text_value(doc: Column, path: str) -> Column:
    # Strings unquoted, other values (JSON null included) as compact JSON text.
    v = F.try_variant_get(doc, path, "variant")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(scalar_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def is_object(doc: Column) -> Column:
    return as_object(doc).isNotNull()


def catalog_file_summary(files: DataFrame) -> DataFrame:
    """Per listed file: size and change time; for good ones table name, field count and
    extraction date ('unknown' / 0 / 'unknown' when absent or the document is no object)."""
    docs = load_catalog_docs(files)
    good = F.col("load_status") == "good"
    obj = is_object(F.col("doc"))
    tf = F.try_variant_get("doc", "$.total_fields", "variant")
    tf_kind = F.schema_of_variant(tf)

    def text_or_unknown(path: str) -> Column:
        return F.when(~good, F.lit(None).cast("string")).when(
            ~obj, F.lit("unknown")).otherwise(F.coalesce(_text_value(F.col("doc"), path),
                                                         F.lit("unknown")))

    total = (F.when(~good, F.lit(None).cast("bigint"))
             .when(~obj | tf.isNull(), F.lit(0).cast("bigint"))
             .when(tf_kind.isin(*INTEGER_KINDS), F.try_variant_get(tf, "$", "bigint"))
             .otherwise(F.lit(None).cast("bigint")))
    return docs.select(
        "file_id", "file_name", "file_size", "modified_at",
        text_or_unknown("$.table_name").alias("table_name"),
        total.alias("total_fields"),
        text_or_unknown("$.extraction_date").alias("extraction_date"))


def files_named(files: DataFrame, name: str) -> DataFrame:
    """Files whose name equals ``name`` ('.json' appended when missing), any folder, all columns.

    Only file names are compared; bodies of other files are never parsed."""
    wanted = name if name.endswith(CATALOG_EXTENSION) else name + CATALOG_EXTENSION
    return files.where(file_name(F.col("file_path")) == F.lit(wanted))


def select_catalog_file(files: DataFrame, name: str) -> DataFrame:
    """Text of the files named ``name`` (see files_named)."""
    return files_named(files, name).select("file_id", "file_path", "body")


def report_missing_file(files: DataFrame, name: str) -> bool:
    """Log when no file has the requested name; True when one exists."""
    found = select_catalog_file(files, name).limit(1).count() > 0
    if not found:
        log.warning("catalog file %s not found", name)
    return found


# Reference SQL (DuckDB dialect) over the input tables, used by the tests.
CATALOG_FILE_LISTING_SQL = """
SELECT file_id, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(file_path, '([^/]*)$', 1) AS file_name
FROM catalog_files
WHERE suffix(regexp_extract(file_path, '([^/]*)$', 1), '.json')
"""

UNSUPPORTED_FILES_SQL = r"""
SELECT file_id, file_path,
       CASE WHEN contains(regexp_extract(file_path, '([^/]*)$', 1), '.')
            THEN regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '\.([^.]*)$', 1)
            ELSE '' END AS extension
FROM catalog_files
WHERE NOT suffix(regexp_extract(file_path, '([^/]*)$', 1), '.json')
"""


def read_export_folder(spark, path: str, recursive: bool = False,
                       api_id: int | None = None) -> DataFrame:
    """Read a catalog export folder into the shape of the catalog_files table.

    Every file becomes one row holding its whole text (UTF-8): file_id (a stable 64-bit
    hash of the path), api_id (the argument, else null), file_path, file_size (bytes),
    modified_at and body. All files are read, whatever their extension, so the listing
    and the unsupported-file report see them; only ``recursive`` descends into
    sub-folders. Files are split across tasks as Spark lists them; a file is never split.
    """
    raw = (spark.read.option("recursiveFileLookup", "true" if recursive else "false")
           .text(path, wholetext=True))
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(file_path).alias("file_id"),
        F.lit(api_id).cast("bigint").alias("api_id"),
        file_path.alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"))
