"""The hierarchical fold: ordered, indented schema rows become flat prefixed field names.

The fold is sequential by nature - whether a row opens a parent depends on whether its
prefixed name was already seen, which depends on every earlier row - so each capture's sorted
row array is walked once, in Python, in time linear in its rows.
State: the parent stack S and the list Seen of names emitted so far.

For each row in ord order:
  1. cut S to its first min(|S|, level) names;
  2. p = name when S is empty or the row is a content row, else S + [name] joined by '_';
  3. p already in Seen (case-sensitive): skip the row, push nothing;
  4. otherwise add p to Seen and emit it;
  5. push name when lower(field_type) is exactly 'object' or 'array[object]', level < 10
     and the row is no content row.
Emitted fields named 'content' (any case) are dropped last in content-mode captures.
A window over ancestors by level is not equivalent: S can be shorter than the level when
a parent was no object or was a duplicate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# Types that open a parent object, compared lower-cased and exactly.
PARENT_TYPES = ("object", "array[object]")

# Rows at this level or deeper never become parents.
MAX_PARENT_LEVEL = 10

_OUT_TYPE = ArrayType(StructType([StructField("p", StringType()),
                                   StructField("dup", BooleanType())]))
_OUT_ARROW = pa.list_(pa.struct([("p", pa.string()), ("dup", pa.bool_())]))

# Captures whose rows are Python objects at the same time.
CAPTURES_PER_PIECE = 64


def fold_rows(scoped) -> list[dict]:
    """The fold over one capture's scoped rows (in ord order), in plain Python: per row
    its prefixed name p and whether it was skipped as already seen. Linear in the rows."""
    stack: list[str] = []
    seen: set[str] = set()
    out = []
    for r in scoped:
        level = r["level"]
        stack = stack[:max(0, min(len(stack), level))]
        p = r["name"] if (not stack or r["is_content"]) else "_".join([*stack, r["name"]])
        if p in seen:
            out.append({"p": p, "dup": True})
            continue
        seen.add(p)
        out.append({"p": p, "dup": False})
        if (r["field_type"].lower() in PARENT_TYPES and level < MAX_PARENT_LEVEL
                and not r["is_content"]):
            stack = [*stack, r["name"]]
    return out


def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures with a column ``_out``: what ``fold_rows`` gives for their ``scoped`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, CAPTURES_PER_PIECE):
            piece = batch.slice(start, CAPTURES_PER_PIECE)
            out = pa.array([fold_rows(rows) for rows in piece["scoped"].to_pylist()], _OUT_ARROW)
            yield pa.RecordBatch.from_arrays([*piece.columns, out], [*piece.schema.names, "_out"])


def fold(scoped_captures: DataFrame) -> DataFrame:
    """Add ``folded``: per scoped row (same order) struct(row fields..., p, dup).

    Input needs ``scoped`` (see captures.with_scope) and ``content_mode``. Each capture is one row
    and is walked once. Only the rows of a few captures at a time become Python objects, so a task's
    memory does not grow with the number of captures it is given.
    """
    # Send this module with the tasks, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = StructType(scoped_captures.schema.fields + [StructField("_out", _OUT_TYPE)])

    c = scoped_captures.mapInArrow(fold_batches, schema)
    c = c.withColumn("folded", F.expr(
        "transform(arrays_zip(scoped, _out), z -> named_struct('ord', z.scoped.ord,"
        " 'level', z.scoped.level, 'name', z.scoped.name, 'field_type', z.scoped.field_type,"
        " 'description', z.scoped.description, 'is_content', z.scoped.is_content,"
        " 'p', z._out.p, 'dup', z._out.dup))"))
    return c.drop("_out")


def with_fields(scoped_captures: DataFrame) -> DataFrame:
    """Add ``fields``: the emitted fields of each capture in emission order."""
    c = fold(scoped_captures)
    return c.withColumn("fields", F.expr(
        "transform(filter(folded, f -> NOT f.dup AND NOT (content_mode AND lower(f.p) = 'content')),"
        " f -> named_struct('name', f.p, 'original_name', f.name, 'field_type', f.field_type,"
        " 'description', f.description, 'hierarchy_level', f.level))"))


def explode_fields(captures_with_fields: DataFrame, keep: list[str]) -> DataFrame:
    """One row per emitted field; ``pos`` numbers the fields of a capture from 0."""
    # The outer form keeps Spark from inferring a size(fields) > 0 filter that it would push
    # below the fold and evaluate once per element; the empty rows are dropped right after.
    return (captures_with_fields
            .select(*keep, F.posexplode_outer("fields").alias("pos", "f"))
            .where(F.col("pos").isNotNull())
            .select(*keep, F.col("pos").cast("int").alias("pos"), "f.*"))


def duplicate_rows(captures_with_fold: DataFrame, keep: list[str]) -> DataFrame:
    """Rows the fold skipped because their prefixed name was already emitted."""
    return (captures_with_fold
            .select(*keep, F.explode_outer(F.filter("folded", lambda f: f["dup"])).alias("f"))
            .where(F.col("f").isNotNull())
            .select(*keep, "f.ord", "f.name", F.col("f.p").alias("prefixed_name")))


# Reference SQL (DuckDB dialect) over the input tables, used by the tests. The fold is a
# recursive CTE that walks each capture's scoped rows in ord order carrying S and Seen.
FOLD_CTES_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT endpoint_id, attempt, ord, level, name, field_type, description
  FROM schema_rows WHERE name IS NOT NULL AND name <> ''),
c AS (
  SELECT endpoint_id, attempt,
         min(ord) FILTER (WHERE lower(name) = 'content') AS content_ord
  FROM r GROUP BY endpoint_id, attempt),
s AS (
  SELECT c.endpoint_id, c.attempt, min(r.ord) AS stop_ord
  FROM c JOIN r ON r.endpoint_id = c.endpoint_id AND r.attempt = c.attempt
  WHERE lower(r.name) IN ('page', 'size', 'totalelements', 'totalpages') AND r.ord > c.content_ord
  GROUP BY c.endpoint_id, c.attempt),
cs AS (SELECT c.*, s.stop_ord, c.content_ord IS NOT NULL AS content_mode
       FROM c LEFT JOIN s USING (endpoint_id, attempt)),
sc AS (
  SELECT r.endpoint_id, r.attempt, r.ord, r.name,
         coalesce(r.field_type, 'unknown') AS field_type,
         coalesce(r.description, '') AS description,
         lower(r.name) = 'content' AS is_content,
         CASE WHEN cs.content_mode AND lower(r.name) <> 'content' AND r.level > 0
              THEN r.level - 1 ELSE r.level END AS level,
         row_number() OVER (PARTITION BY r.endpoint_id, r.attempt ORDER BY r.ord) AS rn
  FROM r JOIN cs USING (endpoint_id, attempt)
  WHERE CASE WHEN cs.content_mode
             THEN r.ord >= cs.content_ord AND (cs.stop_ord IS NULL OR r.ord < cs.stop_ord)
             ELSE lower(r.name) NOT IN ('page', 'size', 'totalelements', 'totalpages') END),
f(endpoint_id, attempt, rn, stack, seen, ord, name, field_type, description, level, p, dup) AS (
  SELECT endpoint_id, attempt, 0, []::VARCHAR[], []::VARCHAR[], NULL::INTEGER, NULL::VARCHAR,
         NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, NULL::VARCHAR, NULL::BOOLEAN
  FROM cs
  UNION ALL
  SELECT q.endpoint_id, q.attempt, q.rn,
         CASE WHEN q.dup THEN q.st
              WHEN lower(q.field_type) IN ('object', 'array[object]') AND q.level < 10
                   AND NOT q.is_content THEN list_append(q.st, q.name)
              ELSE q.st END,
         CASE WHEN q.dup THEN q.seen ELSE list_append(q.seen, q.p) END,
         q.ord, q.name, q.field_type, q.description, q.level, q.p, q.dup
  FROM (
    SELECT p2.*, list_contains(p2.seen, p2.p) AS dup FROM (
      SELECT p1.*,
             CASE WHEN len(p1.st) = 0 OR p1.is_content THEN p1.name
                  ELSE array_to_string(list_append(p1.st, p1.name), '_') END AS p
      FROM (
        SELECT f.seen, x.endpoint_id, x.attempt, x.rn, x.ord, x.name, x.field_type,
               x.description, x.level, x.is_content,
               list_slice(f.stack, 1, greatest(0, least(len(f.stack), x.level))) AS st
        FROM f JOIN sc x
          ON x.endpoint_id = f.endpoint_id AND x.attempt = f.attempt AND x.rn = f.rn + 1
      ) p1) p2) q),
hf AS (
  SELECT f.endpoint_id, f.attempt,
         CAST(row_number() OVER (PARTITION BY f.endpoint_id, f.attempt ORDER BY f.rn) - 1
              AS INTEGER) AS pos,
         f.p AS name, f.name AS original_name, f.field_type, f.description,
         f.level AS hierarchy_level, cs.content_mode
  FROM f JOIN cs USING (endpoint_id, attempt)
  WHERE f.rn > 0 AND NOT f.dup AND NOT (cs.content_mode AND lower(f.p) = 'content'))
"""

HIERARCHICAL_FIELDS_SQL = FOLD_CTES_SQL + """
SELECT * FROM hf
"""

DUPLICATE_PREFIXED_NAMES_SQL = FOLD_CTES_SQL + """
SELECT endpoint_id, attempt, ord, name, p AS prefixed_name FROM f WHERE rn > 0 AND dup
"""
