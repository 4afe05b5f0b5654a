"""Extraction jobs: captured schema rows or rendered pages -> flat field catalog.

Shape of the plan (schema rows): the named rows are shuffled once, by capture
(endpoint_id, attempt), and gathered with collect_set, whose map-side partial aggregation
drops delivered copies before the shuffle. Each capture gets one ``yields`` flag; the first
good attempt per endpoint is a small aggregation of those flags, joined with the valid
requests (broadcast when Spark measures them small) and then back onto the captures on
(endpoint_id, attempt), which keeps the large side where it is. Only the chosen capture is
folded.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldweave.operators.captures import collect_captures, first_good_attempts, with_scope
from fieldweave.operators.hierarchy import FOLD_CTES_SQL, explode_fields, with_fields
from fieldweave.operators.requests import latest_request_per_table, valid_requests
from fieldweave.sources.html_pages import parse_pages

log = logging.getLogger(__name__)

FIELD_COLUMNS = ("endpoint_id", "api_id", "table_name", "attempt", "pos", "name",
                 "original_name", "field_type", "description", "hierarchy_level")

EXTRACTION_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

ROW_INPUT = ("endpoint_id", "attempt", "ord", "level", "name", "field_type", "description")


def choose_captures(captures: DataFrame, endpoints: DataFrame, max_attempts: int = 3,
                    endpoint_filter: DataFrame | None = None,
                    extra_key: tuple[str, ...] = ()) -> DataFrame:
    """Join captures (endpoint_id, attempt, [extra_key], rows) to the valid requests, keep
    each endpoint's first good attempt (at most ``max_attempts``) and fold it.

    Captures of schema rows are partitioned by (endpoint_id, attempt). There the choice is made
    on one small row per capture (its ``yields`` flag) and joined back on that key, so the
    captures - the large side - are not shuffled again. Captures with an ``extra_key`` are those
    of pages (see page_captures) and lie together by endpoint_id already, so the choice takes the
    whole capture along: no shuffle, and the pages are not read a second time to join it back.
    """
    valid = valid_requests(endpoints).select("endpoint_id", "api_id", "table_name")
    if endpoint_filter is not None:
        valid = valid.join(endpoint_filter.select("endpoint_id"), "endpoint_id", "left_semi")
    scoped = with_scope(captures.where(F.col("attempt") <= max_attempts))
    if extra_key:
        whole = first_good_attempts(scoped, max_attempts, (*extra_key, "content_mode", "scoped"))
        return with_fields(whole.join(valid, "endpoint_id"))
    chosen = first_good_attempts(scoped, max_attempts).join(valid, "endpoint_id")
    return with_fields(scoped.join(chosen, ["endpoint_id", "attempt"]))


def chosen_captures(endpoints: DataFrame, rows: DataFrame, max_attempts: int = 3,
                    endpoint_filter: DataFrame | None = None) -> DataFrame:
    """One row per valid endpoint that has a good attempt: its chosen capture, folded.

    ``rows`` has the columns of ROW_INPUT. ``endpoint_filter`` (endpoint_id) restricts
    the work to some endpoints before the fold.
    Columns: endpoint_id, api_id, table_name, attempt, content_mode, scoped, fields, ...
    """
    captures = collect_captures(rows.select(*ROW_INPUT))
    return choose_captures(captures, endpoints, max_attempts, endpoint_filter)


def page_captures(snapshots: DataFrame) -> DataFrame:
    """Captures parsed from rendered pages: one row per (endpoint_id, attempt) with the
    smallest snapshot_id of that attempt and its named container rows, copies once.

    The HTML is parsed where it is read; only the parsed rows are shuffled, once, by
    endpoint_id. Every page emits a marker row, so a failed page with the smallest id
    still wins its attempt (and yields nothing).
    """
    return captures_from_parsed(parse_pages(snapshots))


def captures_from_parsed(parsed: DataFrame) -> DataFrame:
    """page_captures from rows already parsed by ``html_pages.parse_pages``.

    Copies of a page parse to identical rows and are dropped first (the partial
    aggregation runs map-side, so repeated deliveries never pile up anywhere). The rows
    are then hash-partitioned by endpoint_id once; the smallest snapshot of each
    (endpoint_id, attempt) is found with a window on that partitioning (sorted, spillable,
    no further shuffle), and only that snapshot's named container rows are collected.
    Every page has a marker row, so a chosen page without rows still gives its capture.
    """
    distinct = parsed.dropDuplicates(["snapshot_id", "page_ord"]).repartition("endpoint_id")
    w = Window.partitionBy("endpoint_id", "attempt")
    chosen = (distinct.withColumn("_first", F.min("snapshot_id").over(w))
              .where(F.col("snapshot_id") == F.col("_first")))
    named = (F.col("in_container") & F.col("name").isNotNull() & (F.col("name") != ""))
    row = F.struct("ord", "level", "name", "field_type", "description")
    return chosen.groupBy("endpoint_id", "attempt").agg(
        F.min("snapshot_id").alias("snapshot_id"),
        F.sort_array(F.collect_list(F.when(named, row))).alias("rows"))


def extract_catalog_from_pages(endpoints: DataFrame, snapshots: DataFrame,
                               max_attempts: int = 3) -> DataFrame:
    """Flat field catalog from rendered page snapshots (first good attempt, folded)."""
    caps = choose_captures(page_captures(snapshots), endpoints, max_attempts,
                           extra_key=("snapshot_id",))
    out = explode_fields(caps, ["endpoint_id", "api_id", "table_name", "attempt", "snapshot_id"])
    return out.select(*FIELD_COLUMNS, "snapshot_id")


def fields_from_captures(captures: DataFrame) -> DataFrame:
    """One row per field of the chosen captures (see FIELD_COLUMNS)."""
    out = explode_fields(captures, ["endpoint_id", "api_id", "table_name", "attempt"])
    return out.select(*FIELD_COLUMNS)


def extract_catalog_from_rows(endpoints: DataFrame, schema_rows: DataFrame,
                              max_attempts: int = 3) -> DataFrame:
    """Flat field catalog from captured schema rows (first good attempt, folded)."""
    return fields_from_captures(chosen_captures(endpoints, schema_rows, max_attempts))


def extract_single_endpoint(endpoints: DataFrame, schema_rows: DataFrame, endpoint_id: int,
                            max_attempts: int = 3) -> DataFrame:
    """The catalog rows of one endpoint; rows of other endpoints are never read."""
    one_ep = endpoints.where(F.col("endpoint_id") == F.lit(endpoint_id))
    one_rows = schema_rows.where(F.col("endpoint_id") == F.lit(endpoint_id))
    return extract_catalog_from_rows(one_ep, one_rows, max_attempts)


def endpoint_status(endpoints: DataFrame, endpoint_id: int) -> DataFrame:
    """One row telling whether an endpoint is 'valid', 'invalid' or 'unknown'."""
    spark = endpoints.sparkSession
    probe = spark.range(1).select(F.lit(endpoint_id).cast("bigint").alias("endpoint_id"))
    valid = valid_requests(endpoints).select("endpoint_id", F.lit(True).alias("_valid"))
    known = endpoints.select("endpoint_id", F.lit(True).alias("_known"))
    return (probe.join(known, "endpoint_id", "left").join(valid, "endpoint_id", "left")
            .select("endpoint_id",
                    F.when(F.col("_valid"), "valid").when(F.col("_known"), "invalid")
                    .otherwise("unknown").alias("status")))


def report_single_endpoint(spark: SparkSession, endpoints: DataFrame, endpoint_id: int) -> str:
    """Log and return the status of a requested endpoint (one tiny lookup, no failure)."""
    status = endpoint_status(endpoints, endpoint_id).first()["status"]
    if status != "valid":
        log.warning("endpoint %s is %s: no fields are extracted", endpoint_id, status)
    return status


def first_good_attempt(endpoints: DataFrame, schema_rows: DataFrame,
                       max_attempts: int = 3) -> DataFrame:
    """Per valid endpoint with rows: attempts present, good attempts, chosen attempt."""
    valid = valid_requests(endpoints).select("endpoint_id")
    # Requests are joined to one small flag row per capture, not to the row arrays.
    flags = (with_scope(collect_captures(schema_rows.select(*ROW_INPUT)))
             .select("endpoint_id", "attempt", "yields").join(valid, "endpoint_id", "left_semi"))
    good = F.col("yields") & (F.col("attempt") <= max_attempts)
    return flags.groupBy("endpoint_id").agg(
        F.count("*").cast("int").alias("attempts"),
        F.count_if(good).cast("int").alias("good_attempts"),
        F.min(F.when(good, F.col("attempt"))).alias("chosen_attempt"))


def extraction_result(endpoints: DataFrame, schema_rows: DataFrame,
                      max_attempts: int = 3) -> DataFrame:
    """Per requested table (latest valid request): fields extracted and ok / failed."""
    latest = latest_request_per_table(endpoints)
    counts = (chosen_captures(endpoints, schema_rows, max_attempts,
                              endpoint_filter=latest.select("endpoint_id"))
              .select("endpoint_id", F.size("fields").cast("bigint").alias("n_fields")))
    out = latest.join(counts, "endpoint_id", "left")
    total = F.coalesce(F.col("n_fields"), F.lit(0)).cast("bigint")
    return out.select("api_id", "table_name", "endpoint_id", total.alias("total_fields"),
                      F.when(total > 0, "ok").otherwise("failed").alias("status"))


def extraction_report(result: DataFrame) -> DataFrame:
    """extraction_result rows plus one grand-total row (api_id, table_name, status null)."""
    rows = result.select("api_id", "table_name", "total_fields", "status",
                         F.lit(None).cast("bigint").alias("ok_tables"))
    total = result.agg(
        F.lit(None).cast("bigint").alias("api_id"), F.lit(None).cast("string").alias("table_name"),
        F.coalesce(F.sum("total_fields"), F.lit(0)).cast("bigint").alias("total_fields"),
        F.lit(None).cast("string").alias("status"),
        F.count_if(F.col("status") == "ok").cast("bigint").alias("ok_tables"))
    return rows.unionByName(total)


def extraction_success_rate(result: DataFrame) -> DataFrame:
    """Per API: requested tables, tables with fields, fields, and their share."""
    return result.groupBy("api_id").agg(
        F.count("*").alias("tables"),
        F.count_if(F.col("status") == "ok").alias("ok_tables"),
        F.sum("total_fields").cast("bigint").alias("fields"),
    ).withColumn("success_rate", F.col("ok_tables") / F.col("tables"))


def attempts_used(endpoints: DataFrame, schema_rows: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per API and chosen attempt (null = never): number of endpoints."""
    fga = first_good_attempt(endpoints, schema_rows, max_attempts)
    return (fga.join(endpoints.select("endpoint_id", "api_id"), "endpoint_id")
            .groupBy("api_id", "chosen_attempt").agg(F.count("*").alias("endpoints")))


def field_preview(captures: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` fields per endpoint, description cut to 100 characters + '...'."""
    c = captures.select("endpoint_id", F.slice("fields", 1, n).alias("head"),
                        F.greatest(F.size("fields") - n, F.lit(0)).cast("bigint").alias("remaining"))
    out = c.select("endpoint_id", "remaining", F.posexplode("head").alias("pos", "f"))
    d = F.col("f.description")
    return out.select(
        "endpoint_id", F.col("pos").cast("int").alias("pos"), F.col("f.name").alias("name"),
        F.col("f.field_type").alias("field_type"),
        F.when(d != "", F.concat(F.substring(d, 1, 100), F.lit("..."))).otherwise(F.lit(""))
        .alias("preview"),
        "remaining")


def assemble_catalog_docs(endpoints: DataFrame, schema_rows: DataFrame, run_ts: str,
                          max_attempts: int = 3) -> DataFrame:
    """One catalog document per requested table whose winning request yielded fields."""
    latest = latest_request_per_table(endpoints).select("endpoint_id")
    caps = chosen_captures(endpoints, schema_rows, max_attempts, endpoint_filter=latest)
    doc_fields = F.transform("fields", lambda f: F.struct(
        f["name"].alias("name"), f["description"].alias("description"),
        f["field_type"].alias("field_type"), f["original_name"].alias("original_name"),
        f["hierarchy_level"].alias("hierarchy_level")))
    return caps.where(F.size("fields") > 0).select(
        "api_id", "table_name",
        F.date_format(F.to_timestamp(F.lit(run_ts)), EXTRACTION_DATE_FORMAT).alias("extraction_date"),
        F.size("fields").cast("int").alias("total_fields"),
        doc_fields.alias("fields"))


def document_path() -> Column:
    """``<api_id>/<table_name>.json``. A slash in the name is written as %2F, and so are a percent
    sign and a leading dot or underscore, which would hide the file from Spark."""
    name = F.replace(F.replace("table_name", F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    name = F.regexp_replace(F.regexp_replace(name, r"^\.", "%2E"), "^_", "%5F")
    return F.concat(F.col("api_id").cast("string"), F.lit("/"), name, F.lit(".json"))


def catalog_files(docs: DataFrame) -> DataFrame:
    """Catalog documents (see assemble_catalog_docs) as files of an export folder: file_id (a hash
    of api_id and table_name), api_id, table_name, total_fields, file_path and body.

    The files are named by document_path.
    """
    body = F.to_json(F.struct("table_name", "extraction_date", "total_fields", "fields"))
    return docs.select(F.xxhash64("api_id", "table_name").alias("file_id"), "api_id", "table_name", "total_fields",
                       document_path().alias("file_path"), body.alias("body"))


def field_list_changes(endpoints: DataFrame, captures: DataFrame) -> DataFrame:
    """Fields added, removed or retyped between the two latest requests of a documented
    table that yielded fields (latest by requested_at, ties: larger endpoint_id).

    ``captures`` is chosen_captures (one row per endpoint with its ``fields`` array). The
    two latest field lists of a table meet in one row (a window and an aggregation keyed
    by table), and are compared there as arrays: a table's field list is page-sized.
    Only tables with at least two such requests appear; names are prefixed field names.
    Columns: api_id, table_name, endpoint_id, previous_endpoint_id, name, change
    ('added', 'removed' or 'retyped'), old_type, new_type.
    """
    lists = (captures.where(F.size("fields") > 0)
             .select("endpoint_id", "api_id", "table_name",
                     F.transform("fields", lambda f: F.struct(
                         f["name"].alias("name"), f["field_type"].alias("field_type")))
                     .alias("f"))
             .join(endpoints.select("endpoint_id", "requested_at"), "endpoint_id"))
    w = Window.partitionBy("api_id", "table_name").orderBy(
        F.col("requested_at").desc(), F.col("endpoint_id").desc())
    ranked = lists.withColumn("_rank", F.row_number().over(w)).where("_rank <= 2")

    def pick(rank: int):
        return F.max(F.when(F.col("_rank") == rank, F.struct("endpoint_id", "f")))

    pairs = (ranked.groupBy("api_id", "table_name").agg(pick(1).alias("new"), pick(2).alias("old"))
             .where(F.col("old").isNotNull()))
    pairs = pairs.select(
        "api_id", "table_name", F.col("new.endpoint_id").alias("endpoint_id"),
        F.col("old.endpoint_id").alias("previous_endpoint_id"),
        F.col("new.f").alias("new_f"), F.col("old.f").alias("old_f"),
        F.map_from_entries("new.f").alias("new_m"), F.map_from_entries("old.f").alias("old_m"))
    changes = F.concat(
        F.transform("new_f", lambda f: F.struct(
            f["name"].alias("name"), F.element_at(F.col("old_m"), f["name"]).alias("old_type"),
            f["field_type"].alias("new_type"))),
        F.transform(F.filter("old_f", lambda f: ~F.map_contains_key(F.col("new_m"), f["name"])),
                    lambda f: F.struct(f["name"].alias("name"), f["field_type"].alias("old_type"),
                                       F.lit(None).cast("string").alias("new_type"))))
    out = pairs.select("api_id", "table_name", "endpoint_id", "previous_endpoint_id",
                       F.explode(changes).alias("c")).select(
        "api_id", "table_name", "endpoint_id", "previous_endpoint_id", "c.*")
    change = (F.when(F.col("old_type").isNull(), F.lit("added"))
              .when(F.col("new_type").isNull(), F.lit("removed"))
              .when(F.col("old_type") != F.col("new_type"), F.lit("retyped")))
    return (out.withColumn("change", change).where(F.col("change").isNotNull())
            .select("api_id", "table_name", "endpoint_id", "previous_endpoint_id", "name",
                    "change", "old_type", "new_type"))


# Reference SQL (DuckDB dialect) over the input tables, used by the tests: the fold of
# operators.hierarchy plus the valid requests and each endpoint's first good attempt.
_EXTRACTION_CTES_SQL = FOLD_CTES_SQL + """,
v AS (SELECT endpoint_id, api_id, table_name, url, requested_at FROM endpoints
      WHERE table_name IS NOT NULL AND table_name <> '' AND url IS NOT NULL AND url <> ''),
chosen AS (SELECT endpoint_id, min(attempt) AS attempt FROM hf
           WHERE attempt <= 3 AND endpoint_id IN (SELECT endpoint_id FROM v)
           GROUP BY endpoint_id),
x AS (SELECT hf.endpoint_id, v.api_id, v.table_name, hf.attempt, hf.pos, hf.name,
             hf.original_name, hf.field_type, hf.description, hf.hierarchy_level
      FROM hf JOIN chosen USING (endpoint_id, attempt) JOIN v USING (endpoint_id)),
latest AS (
  SELECT api_id, table_name, arg_max(endpoint_id, (requested_at, endpoint_id)) AS endpoint_id
  FROM v GROUP BY api_id, table_name),
res AS (
  SELECT l.api_id, l.table_name, l.endpoint_id,
         CAST(coalesce(n.k, 0) AS BIGINT) AS total_fields,
         CASE WHEN coalesce(n.k, 0) > 0 THEN 'ok' ELSE 'failed' END AS status
  FROM latest l
  LEFT JOIN (SELECT endpoint_id, count(*) AS k FROM x GROUP BY endpoint_id) n
    USING (endpoint_id))
"""

EXTRACT_CATALOG_FROM_ROWS_SQL = _EXTRACTION_CTES_SQL + """
SELECT * FROM x
"""

EXTRACTION_RESULT_SQL = _EXTRACTION_CTES_SQL + """
SELECT * FROM res
"""

EXTRACTION_REPORT_SQL = _EXTRACTION_CTES_SQL + """
SELECT api_id, table_name, total_fields, status, CAST(NULL AS BIGINT) AS ok_tables FROM res
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(total_fields), 0) AS BIGINT), NULL,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT)
FROM res
"""

EXTRACTION_SUCCESS_RATE_SQL = _EXTRACTION_CTES_SQL + """
SELECT api_id, count(*) AS tables, count(*) FILTER (WHERE status = 'ok') AS ok_tables,
       CAST(sum(total_fields) AS BIGINT) AS fields,
       CAST(count(*) FILTER (WHERE status = 'ok') AS DOUBLE) / count(*) AS success_rate
FROM res GROUP BY api_id
"""

FIELD_PREVIEW_SQL = _EXTRACTION_CTES_SQL + """
SELECT endpoint_id, pos, name, field_type,
       CASE WHEN description <> '' THEN substr(description, 1, 100) || '...' ELSE '' END
         AS preview,
       CAST(greatest(count(*) OVER (PARTITION BY endpoint_id) - 3, 0) AS BIGINT) AS remaining
FROM x QUALIFY pos < 3
"""

ATTEMPTS_USED_SQL = FOLD_CTES_SQL + """,
v AS (SELECT endpoint_id, api_id FROM endpoints
      WHERE table_name IS NOT NULL AND table_name <> '' AND url IS NOT NULL AND url <> ''),
e AS (SELECT DISTINCT endpoint_id FROM r WHERE endpoint_id IN (SELECT endpoint_id FROM v)),
chosen AS (SELECT endpoint_id, min(attempt) AS attempt FROM hf WHERE attempt <= 3
           GROUP BY endpoint_id)
SELECT v.api_id, chosen.attempt AS chosen_attempt, count(*) AS endpoints
FROM e JOIN v USING (endpoint_id) LEFT JOIN chosen USING (endpoint_id)
GROUP BY v.api_id, chosen.attempt
"""


def capture_consistency(endpoints: DataFrame, schema_rows: DataFrame,
                        max_attempts: int = 3) -> DataFrame:
    """Per valid endpoint with two or more good capture attempts (at most ``max_attempts``):
    how each later good attempt compares with the chosen (first good) one, by the set of
    extracted field names. It sizes how much the retry loop's choice matters.

    All attempts of an endpoint are folded; the good ones meet in one row per endpoint (an
    aggregation on the endpoint partitioning the captures already have), so no join runs.
    Columns: endpoint_id, chosen_attempt, attempt, chosen_fields, attempt_fields,
    common_fields, same (equal name sets).
    """
    valid = valid_requests(endpoints).select("endpoint_id")
    rows = schema_rows.select(*ROW_INPUT).where(F.col("attempt") <= max_attempts)
    caps = with_fields(with_scope(collect_captures(rows)))
    # Requests are joined to the per-capture name lists, not to the row arrays.
    good = (caps.where(F.size("fields") > 0)
            .select("endpoint_id", F.struct(
                "attempt", F.array_sort(F.transform("fields", lambda f: f["name"])).alias("names"))
                .alias("a"))
            .join(valid, "endpoint_id", "left_semi"))
    per_ep = (good.groupBy("endpoint_id").agg(F.sort_array(F.collect_list("a")).alias("all"))
              .where(F.size("all") >= 2))
    first = F.col("all")[0]
    out = per_ep.select("endpoint_id", first.alias("c"),
                        F.explode(F.slice("all", 2, max_attempts)).alias("o"))
    common = F.size(F.array_intersect("c.names", "o.names"))
    return out.select(
        "endpoint_id", F.col("c.attempt").alias("chosen_attempt"), F.col("o.attempt").alias("attempt"),
        F.size("c.names").cast("bigint").alias("chosen_fields"),
        F.size("o.names").cast("bigint").alias("attempt_fields"),
        common.cast("bigint").alias("common_fields"),
        ((common == F.size("c.names")) & (common == F.size("o.names"))).alias("same"))
