"""Captured pages as ordered row lists: cleaning, content scope, pagination and attempt choice.

A *capture* is one attempt at one endpoint's page. Its schema rows are collected into one
array, sorted by ``ord`` and cleaned there (copies delivered twice, rows without a name),
so every later step of a capture is array work inside a single task: no join, no extra
shuffle. Pages are bounded documents (up to a few thousand rows), so a capture array is
bounded as well, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.functions.bind import bind

# Names of pagination rows, lower case: they end a content list or are skipped without one.
SENTINELS = ("page", "size", "totalelements", "totalpages")

ROW_COLUMNS = ("ord", "level", "name", "field_type", "description")

CAPTURE_KEY = ("endpoint_id", "attempt")

_SENTINEL_SQL = "(" + ", ".join(f"'{s}'" for s in SENTINELS) + ")"


def named_rows(rows: DataFrame) -> DataFrame:
    """Rows that carry a name (the filter reaches the Parquet scan)."""
    return rows.where(F.col("name").isNotNull() & (F.col("name") != ""))


def collect_captures(rows: DataFrame, key: Sequence[str] = CAPTURE_KEY) -> DataFrame:
    """One row per capture with ``rows``: its named rows sorted by ord, copies once.

    One shuffle of the rows, by the capture key. The rows are gathered with ``collect_set``,
    whose partial aggregation runs before the shuffle: identical copies are dropped inside
    each map task, so a row delivered any number of times crosses the network about once
    per task and never piles up in a capture's array.
    """
    src = named_rows(rows).select(*key, F.struct(*[F.col(c) for c in ROW_COLUMNS]).alias("r"))
    out = src.groupBy(*key).agg(F.sort_array(F.collect_set("r")).alias("_sorted"))
    # Rows of one ord are copies; once sorted they sit next to each other: keep the first.
    return out.withColumn(
        "rows", F.expr("filter(_sorted, (r, i) -> i = 0 OR r.ord != get(_sorted, i - 1).ord)")
    ).drop("_sorted")


def with_scope(captures: DataFrame) -> DataFrame:
    """Add content detection and the fold input to a capture table.

    content_ord  ord of the first row named 'content' (any case), else null;
    content_mode content_ord is set;
    stop_ord     ord of the first pagination row after content_ord (content mode only);
    n_rows       rows kept;
    scoped       the rows the fold reads: in content mode from the content row up to the
                 stop row, one level shallower except content rows; otherwise all rows
                 but pagination rows. Type null reads 'unknown', description null ''.
    yields       the capture yields at least one field (some scoped row is no content row).
    """
    c = bind(captures,
             content_ord=F.expr("get(filter(rows, r -> lower(r.name) = 'content'), 0).ord"))
    c = c.withColumn("content_mode", F.col("content_ord").isNotNull())
    c = bind(c, stop_ord=F.expr(
        f"get(filter(rows, r -> lower(r.name) IN {_SENTINEL_SQL} AND r.ord > content_ord), 0).ord"))
    c = c.withColumn("n_rows", F.size("rows").cast("bigint"))
    c = bind(c, scoped=F.expr(f"""
        transform(
          filter(rows, r -> IF(content_mode,
                              r.ord >= content_ord AND (stop_ord IS NULL OR r.ord < stop_ord),
                              NOT lower(r.name) IN {_SENTINEL_SQL})),
          r -> named_struct(
                 'ord', r.ord,
                 'level', IF(content_mode AND lower(r.name) != 'content' AND r.level > 0,
                             r.level - 1, r.level),
                 'name', r.name,
                 'field_type', coalesce(r.field_type, 'unknown'),
                 'description', coalesce(r.description, ''),
                 'is_content', lower(r.name) = 'content'))"""))
    return c.withColumn("yields", F.expr("exists(scoped, r -> NOT r.is_content)"))


def content_mode_captures(captures: DataFrame) -> DataFrame:
    """Per capture: content mode, where the content list starts and stops, rows kept."""
    return with_scope(captures).select(
        "endpoint_id", "attempt", "content_mode", "content_ord", "stop_ord",
        F.col("n_rows").alias("rows"))


def _explode_rows(captures: DataFrame, array_col: str, keep: Sequence[str]) -> DataFrame:
    return (captures.select(*keep, F.explode(array_col).alias("r"))
            .select(*keep, "r.*"))


def content_scope_rows(captures: DataFrame) -> DataFrame:
    """Rows of content-mode captures cut to the record schema, levels one shallower."""
    scoped = with_scope(captures).where("content_mode")
    return _explode_rows(scoped, "scoped", CAPTURE_KEY).select(
        "endpoint_id", "attempt", "ord", "name", "field_type", "level", "is_content")


def pagination_free_rows(captures: DataFrame) -> DataFrame:
    """Rows of captures without a content list, pagination rows dropped, children kept."""
    scoped = with_scope(captures).where("NOT content_mode")
    return _explode_rows(scoped, "scoped", CAPTURE_KEY).select(
        "endpoint_id", "attempt", "ord", "name", "field_type", "level")


def first_good_attempts(scoped: DataFrame, max_attempts: int = 3,
                        extra_key: Sequence[str] = ()) -> DataFrame:
    """Per endpoint with a capture that yields a field: the smallest such attempt at most
    ``max_attempts`` (column ``attempt``), with the ``extra_key`` columns of that capture.
    An aggregation of one flag per capture: only these small rows are shuffled, never the
    captures' row arrays."""
    best = F.min(F.struct("attempt", *extra_key)).alias("_b")
    return (scoped.where(F.col("yields") & (F.col("attempt") <= max_attempts))
            .groupBy("endpoint_id").agg(best)
            .select("endpoint_id", "_b.attempt", *[f"_b.{c}" for c in extra_key]))


# Reference SQL (DuckDB dialect) over the input tables, used by the tests.
_NAMED_ROWS_SQL = """
WITH r AS (
  SELECT DISTINCT endpoint_id, attempt, ord, level, name, field_type, description
  FROM schema_rows WHERE name IS NOT NULL AND name <> ''),
c AS (
  SELECT endpoint_id, attempt, count(*) AS n_rows,
         min(ord) FILTER (WHERE lower(name) = 'content') AS content_ord
  FROM r GROUP BY endpoint_id, attempt),
s AS (
  SELECT c.endpoint_id, c.attempt, min(r.ord) AS stop_ord
  FROM c JOIN r ON r.endpoint_id = c.endpoint_id AND r.attempt = c.attempt
  WHERE lower(r.name) IN ('page', 'size', 'totalelements', 'totalpages')
    AND r.ord > c.content_ord
  GROUP BY c.endpoint_id, c.attempt),
cs AS (SELECT c.*, s.stop_ord FROM c LEFT JOIN s USING (endpoint_id, attempt))
"""

CONTENT_MODE_CAPTURES_SQL = _NAMED_ROWS_SQL + """
SELECT endpoint_id, attempt, content_ord IS NOT NULL AS content_mode, content_ord, stop_ord,
       n_rows AS rows
FROM cs
"""

CONTENT_SCOPE_ROWS_SQL = _NAMED_ROWS_SQL + """
SELECT r.endpoint_id, r.attempt, r.ord, r.name, coalesce(r.field_type, 'unknown') AS field_type,
       CASE WHEN lower(r.name) <> 'content' AND r.level > 0 THEN r.level - 1 ELSE r.level END
         AS level,
       lower(r.name) = 'content' AS is_content
FROM r JOIN cs USING (endpoint_id, attempt)
WHERE cs.content_ord IS NOT NULL AND r.ord >= cs.content_ord
  AND (cs.stop_ord IS NULL OR r.ord < cs.stop_ord)
"""

PAGINATION_FREE_ROWS_SQL = _NAMED_ROWS_SQL + """
SELECT r.endpoint_id, r.attempt, r.ord, r.name, coalesce(r.field_type, 'unknown') AS field_type,
       r.level
FROM r JOIN cs USING (endpoint_id, attempt)
WHERE cs.content_ord IS NULL
  AND lower(r.name) NOT IN ('page', 'size', 'totalelements', 'totalpages')
"""

FIRST_GOOD_ATTEMPT_SQL = _NAMED_ROWS_SQL + """,
y AS (
  SELECT cs.endpoint_id, cs.attempt,
         bool_or(CASE WHEN cs.content_ord IS NOT NULL
                      THEN r.ord > cs.content_ord
                           AND (cs.stop_ord IS NULL OR r.ord < cs.stop_ord)
                           AND lower(r.name) <> 'content'
                      ELSE lower(r.name) NOT IN ('page', 'size', 'totalelements', 'totalpages')
                 END) AS yields
  FROM cs JOIN r USING (endpoint_id, attempt)
  GROUP BY cs.endpoint_id, cs.attempt),
v AS (SELECT endpoint_id FROM endpoints
      WHERE table_name IS NOT NULL AND table_name <> '' AND url IS NOT NULL AND url <> '')
SELECT endpoint_id, CAST(count(*) AS INTEGER) AS attempts,
       CAST(count(*) FILTER (WHERE yields AND attempt <= 3) AS INTEGER) AS good_attempts,
       min(attempt) FILTER (WHERE yields AND attempt <= 3) AS chosen_attempt
FROM y WHERE endpoint_id IN (SELECT endpoint_id FROM v)
GROUP BY endpoint_id
"""
