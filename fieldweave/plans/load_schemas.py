"""Nested schemas of the documented tables' JSON records, so that the API's data can be loaded as documented."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructType

from fieldweave.operators.requests import TABLE_KEY
from fieldweave.plans.extraction import document_path
from fieldweave.plans.runs import save_table, write_document_files

SCALARS = {"string": StringType(), "integer": LongType(), "number": DoubleType(), "boolean": BooleanType()}

# Tables whose fields are Python objects at the same time.
TABLES_PER_PIECE = 64

FIELDS = pa.list_(pa.struct([("pos", pa.int32()), ("parent_pos", pa.int32()), ("json_path", pa.list_(pa.string())),
                             ("data_type", pa.string()), ("comment", pa.string())]))
SCHEMAS = ("api_id long, table_name string, body string, "
           "fields array<struct<pos: int, parent_pos: int, json_path: array<string>, data_type: string, comment: string>>")


def data_type(shown: str, members: StructType | None) -> DataType:
    """The type of a field documented as ``shown`` (lower case) whose nested fields are ``members``.
    An object without documented fields is read as its JSON text, and so is any unknown type."""
    if shown.startswith("array[") and shown.endswith("]"):
        return ArrayType(data_type(shown[6:-1], members))
    if shown == "array":
        return ArrayType(StringType())
    return members if shown == "object" and members else SCALARS.get(shown, StringType())


def type_name(kind: DataType) -> str:
    """SQL name of a type, without the members of a struct."""
    if isinstance(kind, ArrayType):
        return f"array<{type_name(kind.elementType)}>"
    return "struct" if isinstance(kind, StructType) else kind.simpleString()


def nest(fields: list[dict]) -> tuple[StructType, list[dict]]:
    """The record schema of one table, and each field's place in it.

    ``fields`` are in page order, so a parent comes before its members. A name that differs from the
    original one is the parent's name, an underscore and the original name.
    """
    known, places = {}, []
    for f in fields:
        own = f["original_name"]
        parent = known.get(f["name"][:len(f["name"]) - len(own) - 1]) if f["name"] != own else None
        place = {"pos": f["pos"], "parent_pos": parent and parent["pos"], "comment": f["comment"],
                 "json_path": [*(parent["json_path"] if parent else []), own]}
        known[f["name"]] = place
        places.append(place)
    members: dict[int | None, list] = {}
    for f, place in zip(reversed(fields), reversed(places)):
        inner = members.pop(place["pos"], None)
        kind = data_type(re.sub("<[^<>]*>", "", (f["field_type"] or "").lower()), inner and struct(inner))
        place["data_type"] = type_name(kind)
        members.setdefault(place["parent_pos"], []).append((f["original_name"], kind, f["comment"]))
    return struct(members.get(None, [])), places


def struct(members: list[tuple[str, DataType, str]]) -> StructType:
    """A struct of these (name, type, comment), last one first."""
    out = StructType()
    for name, kind, comment in reversed(members):
        out.add(name, kind, True, {"comment": comment or ""})
    return out


def _nest_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (batch.slice(start, TABLES_PER_PIECE) for batch in batches for start in range(0, batch.num_rows, TABLES_PER_PIECE))
    for batch in pieces:
        nested = [nest(fields) for fields in batch["fields"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["api_id"], batch["table_name"], pa.array([schema.json() for schema, _ in nested], pa.string()),
             pa.array([places for _, places in nested], FIELDS)], ["api_id", "table_name", "body", "fields"])


def table_schemas(extracted: DataFrame, described: DataFrame) -> DataFrame:
    """One row per table: api_id, table_name, its record schema as JSON (``body``) and its ``fields``.

    ``extracted`` and ``described`` are the fields of one catalog build, before and after the
    descriptions (see described.build_described_catalog). A table's fields meet in one task; they come from one page.
    """
    originals = extracted.select(*TABLE_KEY, "pos", "original_name")
    field = F.struct("pos", F.col("original_field_name").alias("name"), "original_name", "field_type",
                     F.col("enhanced_description").alias("comment"))
    return (described.join(originals, [*TABLE_KEY, "pos"]).groupBy(*TABLE_KEY)
            .agg(F.sort_array(F.collect_list(field)).alias("fields")).mapInArrow(_nest_tables, SCHEMAS))


def write_load_schemas(extracted: DataFrame, described: DataFrame, out: str) -> DataFrame:
    """Write the record schema of each table (see table_schemas) to ``out/schemas/<api_id>/<table_name>.json``.

    Returns one row per field: api_id, table_name, pos, parent_pos (null at the top), json_path, data_type
    and comment. Read records with ``read_records``.
    """
    stored = save_table(table_schemas(extracted, described).withColumn("file_path", document_path()), out, "schema_documents")
    write_document_files(stored, f"{out.rstrip('/')}/schemas")
    return stored.select(*TABLE_KEY, F.inline("fields"))


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON records at ``path``, one a line, read by a written schema.

    Members that differ only in case stay apart, for which the result belongs to a session of its own."""
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    return own.read.schema(StructType.fromJson(json.loads(schema))).json(path)
