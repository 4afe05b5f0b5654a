"""Description enhancement: generated responses joined to catalog fields, validated,
replaced by templates when unusable, scored and summarised.

Generated text arrives as the ``responses`` table (one row per call attempt of one field,
keyed by file_id and field_pos). Fields come from the normalised catalog documents. The
heavy steps are one aggregation of the responses by field and one join on
(file_id, field_pos); everything else is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldweave.functions.bind import bind
from fieldweave.functions.descriptions import (
    fallback_description, field_prompt, guard_description, is_enhanced)
from fieldweave.functions.names import snake_case
from fieldweave.operators.normalize import normalized_docs, value_text

# Calls per field that count; later attempts never do, even when they succeeded.
DEFAULT_MAX_ATTEMPTS = 2

DEFAULT_MODEL = "gemini-2.5-flash-lite"

FIELD_KEY = ("file_id", "field_pos")

_NOT_STRING = "NOT coalesce(schema_of_variant(try_element_at(m, '{k}')) = 'STRING', false)"
_MISSING = "try_element_at(m, '{k}') IS NULL"


def _bad_element_sql() -> str:
    parts = ["m IS NULL"]
    for k in ("name", "field_type"):
        parts += [_MISSING.format(k=k), _NOT_STRING.format(k=k)]
    return " OR ".join(parts)


def with_error(docs: DataFrame) -> DataFrame:
    """Add ``error``: why the enhancement of a normalised document fails as a whole, else null.
    The first of 'not_object', 'fields_not_list' (present but null or no list) and 'bad_field'
    (an element that is no object, or lacks a string name or field_type).

    Input: normalize.normalized_docs. Files that did not load have no error here.
    """
    obj = F.try_variant_get("doc", "$", "map<string,variant>")
    fields_present = F.try_variant_get("doc", "$.fields", "variant").isNotNull()
    check = F.when(F.col("status") == "ok", F.col("kept")).otherwise(F.col("_elems"))
    d = bind(docs, _check=check)
    bad = F.expr(f"exists(_check, m -> {_bad_element_sql()})")
    reason = (F.when(F.col("status").isNull(), F.lit(None).cast("string"))
              .when(obj.isNull(), F.lit("not_object"))
              .when(fields_present & F.col("_elems").isNull(), F.lit("fields_not_list"))
              .when(F.coalesce(bad, F.lit(False)), F.lit("bad_field")))
    return bind(d, error=reason).drop("_check")


def enhance_errors(docs: DataFrame) -> DataFrame:
    """Normalised documents whose enhancement fails, with the reason (see with_error)."""
    return with_error(docs).where(F.col("error").isNotNull()).select("file_id", F.col("error").alias("reason"))


def enhancement_docs(files: DataFrame, apis: DataFrame) -> DataFrame:
    """Normalised documents that go through enhancement ('ok' or 'no_fields', no error),
    with label, table_name (the document's string table_name, else the file stem) and
    extraction_date (as text, null when absent)."""
    return enhancement_docs_of(normalized_docs(files), apis)


def enhancement_docs_of(docs: DataFrame, apis: DataFrame) -> DataFrame:
    """enhancement_docs from documents already parsed by normalize.normalized_docs (for
    instance a table written once and read by every step of a run)."""
    ok = with_error(docs.where(F.col("status").isin("ok", "no_fields"))).where(F.col("error").isNull())
    tn = F.try_variant_get("doc", "$.table_name", "variant")
    table = F.when(F.schema_of_variant(tn) == "STRING", F.try_variant_get(tn, "$", "string")) \
        .otherwise(F.regexp_replace("file_name", r"\.json$", ""))
    return (ok.join(apis.select("api_id", "label"), "api_id", "left")
            .select("file_id", "api_id", "file_name", "status", "kept", "label",
                    table.alias("table_name"),
                    value_text(F.try_variant_get("doc", "$.extraction_date", "variant"))
                    .alias("extraction_date")))


def catalog_fields(docs: DataFrame, empty_docs: bool = False) -> DataFrame:
    """One row per field of the enhancement documents (input: enhancement_docs). With
    ``empty_docs``, a document without fields has one row, whose field_pos is null."""
    explode = F.posexplode_outer if empty_docs else F.posexplode
    f = docs.select("file_id", "api_id", "label", "table_name", explode("kept").alias("field_pos", "m"))
    m = F.col("m")
    orig = F.variant_get(m["name"], "$", "string")
    description = value_text(F.try_element_at(m, F.lit("description")))
    return f.select(
        "file_id", F.col("field_pos").cast("int").alias("field_pos"), "api_id", "label",
        "table_name", snake_case(orig).alias("name"),
        F.variant_get(m["field_type"], "$", "string").alias("field_type"),
        description.alias("description"),
        F.coalesce(description, F.lit("")).alias("original_description"))


def first_good_response(responses: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Per (file_id, field_pos) with responses: the first attempt <= max_attempts without
    error and its response as stored; all_failed when there is none.

    Repeated deliveries need no extra pass: they are identical, so min/min_by are unchanged.
    """
    good = f"error IS NULL AND attempt <= {int(max_attempts)}"
    return responses.groupBy(*FIELD_KEY).agg(
        F.expr(f"min(attempt) FILTER (WHERE {good})").alias("attempt"),
        F.expr(f"min_by(response, attempt) FILTER (WHERE {good})").alias("response"),
    ).withColumn("all_failed", F.col("attempt").isNull())


def attach_responses(fields: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every field with its chosen response (null when none); has_response, all_failed."""
    c = chosen.select(*FIELD_KEY, "response", "all_failed", F.lit(True).alias("_has"))
    out = fields.join(c, list(FIELD_KEY), "left")
    return (out.withColumn("has_response", F.coalesce("_has", F.lit(False)))
            .withColumn("all_failed", F.coalesce("all_failed", F.lit(False))).drop("_has"))


def with_fallback(fields: DataFrame) -> DataFrame:
    return fields.withColumn("fallback", fallback_description(
        F.col("name"), F.col("field_type"), F.col("label"), F.col("table_name")))


def with_prompt(fields: DataFrame) -> DataFrame:
    return fields.withColumn("prompt", field_prompt(
        F.col("name"), F.col("field_type"), F.col("label"), F.col("table_name")))


def guarded(attached: DataFrame) -> DataFrame:
    """Add enhanced_description, source, is_enhanced and reason to attached fields."""
    g = with_fallback(attached).withColumn("_g", guard_description(
        F.col("response"), F.col("original_description"), F.col("fallback"),
        F.col("name"), F.col("label"), F.col("table_name")))
    g = g.withColumn("enhanced_description", F.col("_g.enhanced_description")) \
        .withColumn("source", F.col("_g.source")).drop("_g")
    g = g.withColumn("is_enhanced", is_enhanced(
        F.col("enhanced_description"), F.col("original_description"), F.col("label")))
    return g.withColumn("reason", F.when(F.col("all_failed"), F.lit("timeout"))
                        .when(F.col("source").isin("copy", "bad_start"), F.lit("fallback")))


def enhanced_fields(files: DataFrame, responses: DataFrame, apis: DataFrame,
                    max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Fields of the enhancement documents with every enhancement column."""
    fields = catalog_fields(enhancement_docs(files, apis))
    return guarded(attach_responses(fields, first_good_response(responses, max_attempts)))


ENHANCED_COLUMNS = ("file_id", "field_pos", "name", "field_type", "table_name",
                    "original_description", "enhanced_description", "is_enhanced")


def enhanced_docs(docs: DataFrame, fields: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One enhanced document per enhancement document (fields may be empty)."""
    per_doc = fields.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "field_pos", "name", "field_type", "description", "enhanced_description",
            "original_description"))).alias("_f"),
        F.count_if("is_enhanced").alias("_enh"))
    d = docs.select("file_id", "table_name", "extraction_date").join(per_doc, "file_id", "left")
    fields_col = F.transform(F.coalesce("_f", F.array().cast(per_doc.schema["_f"].dataType)),
                             lambda f: F.struct(f["name"].alias("name"),
                                                f["field_type"].alias("field_type"),
                                                f["description"].alias("description"),
                                                f["enhanced_description"].alias("enhanced_description"),
                                                f["original_description"].alias("original_description")))
    d = d.withColumn("fields", fields_col)
    total = F.size("fields").cast("int")
    enh = F.coalesce("_enh", F.lit(0)).cast("int")
    return d.select("file_id", "table_name", "extraction_date", total.alias("total_fields"),
                    enh.alias("total_fields_enhanced"), (total - enh).alias("failed_enhancements"),
                    F.lit(model).alias("model_used"), "fields")


def enhanced_docs_json(docs: DataFrame, run_ts: str) -> DataFrame:
    """The JSON text of each enhanced document, with its closed set of top-level keys."""
    stamp = F.date_format(F.to_timestamp(F.lit(run_ts)), "yyyy-MM-dd HH:mm:ss")
    body = F.to_json(F.struct(
        "table_name", "extraction_date", stamp.alias("processing_date"),
        stamp.alias("ai_enhancement_date"), "total_fields", "fields",
        F.struct("total_fields_enhanced", "failed_enhancements", "model_used")
        .alias("enhancement_summary")), {"ignoreNullFields": "false"})
    return docs.select("file_id", body.alias("json"))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, F.lit(100.0) * num / den).otherwise(F.lit(0.0))


def enhancement_run_summary(fields: DataFrame) -> DataFrame:
    """Per enhanced document plus a total row (file_id null): enhanced, failed, requests,
    timeouts, fallbacks and the success percentage.

    Takes the enhanced fields, with one row of null field_pos for each document that has none.
    A single pass: the total is a rollup of the documents' counts. An extra row without counts
    makes the total exist (with zeros) even for an empty run.
    """
    field = F.col("field_pos").isNotNull()
    counts = {"enhanced": field & F.col("is_enhanced"), "requests": field,
              "timeouts": field & (F.col("reason") == "timeout"),
              "fallbacks": field & (F.col("reason") == "fallback")}
    per_doc = fields.groupBy("file_id").agg(*(F.count_if(c).alias(n) for n, c in counts.items()))
    nothing = fields.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("file_id"), *(F.lit(0).cast("bigint").alias(n) for n in counts))
    out = (per_doc.unionByName(nothing).rollup("file_id")
           .agg(*(F.sum(n).alias(n) for n in counts), F.grouping("file_id").alias("_total"))
           .where("_total = 1 OR file_id IS NOT NULL"))
    return out.select("file_id", "enhanced", (F.col("requests") - F.col("enhanced")).alias("failed"),
                      "requests", "timeouts", "fallbacks", _rate(F.col("enhanced"), F.col("requests")).alias("success_pct"))


def field_call_ms(responses: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Per field: total latency (ms) of its counted calls (attempt <= max, copies once)."""
    per_field = (responses.where(F.col("attempt") <= max_attempts)
                 .groupBy(*FIELD_KEY)
                 .agg(F.collect_set(F.struct("attempt", "latency_ms")).alias("_calls")))
    return per_field.select(*FIELD_KEY, F.aggregate(
        "_calls", F.lit(0).cast("bigint"), lambda acc, c: acc + c["latency_ms"]).alias("call_ms"))


def run_advice(fields: DataFrame, responses: DataFrame,
               max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Warnings and advice from the run totals: timeout and fallback rates, time per field.

    One global aggregation over the enhanced fields (the totals equal the total row of
    enhancement_run_summary) with each field's call time joined on its key.
    """
    timed = fields.select(*FIELD_KEY, "reason").join(
        field_call_ms(responses, max_attempts), list(FIELD_KEY), "left")
    t = timed.agg(F.count("*").alias("requests"),
                  F.count_if(F.col("reason") == "timeout").alias("timeouts"),
                  F.count_if(F.col("reason") == "fallback").alias("fallbacks"),
                  (F.coalesce(F.sum("call_ms"), F.lit(0)) / 1000.0).alias("seconds"))
    req = F.col("requests")
    avg = F.col("seconds") / F.greatest(req, F.lit(1))
    timeout_rate = _rate(F.col("timeouts"), req)
    return t.select(
        timeout_rate.alias("timeout_rate"),
        _rate(F.col("fallbacks"), req).alias("fallback_rate"),
        avg.alias("avg_seconds"),
        (timeout_rate > 30).alias("high_timeouts"),
        F.when(avg > 10, F.lit("fast_mode")).when(timeout_rate > 20, F.lit("smaller_batches"))
        .alias("advice"))


def failed_files(files: DataFrame) -> DataFrame:
    """Files that could not be carried through: malformed at load, or failing enhancement."""
    return failed_files_of(normalized_docs(files, include_all=True))


def failed_files_of(docs: DataFrame) -> DataFrame:
    """failed_files from normalize.normalized_docs(files, include_all=True)."""
    malformed = F.coalesce(F.col("load_status") == "malformed", F.lit(False))
    return with_error(docs).where(malformed | F.col("error").isNotNull()).select(
        "file_id", "file_name", F.when(malformed, F.lit("load")).otherwise(F.lit("enhance")).alias("stage"),
        F.when(malformed, F.lit("malformed")).otherwise(F.col("error")).alias("reason"))


def enhancement_quality_by_api(fields: DataFrame) -> DataFrame:
    """Per API: fields, generated texts kept, templates, originals kept, enhanced share."""
    src = F.col("source")
    return fields.groupBy("api_id").agg(
        F.count("*").alias("fields"),
        F.count_if(src == "response").alias("from_response"),
        F.count_if(src.isin("template", "copy", "bad_start")).alias("templates"),
        F.count_if(src.isin("original", "empty")).alias("kept_original"),
        F.count_if("is_enhanced").alias("enhanced"),
    ).withColumn("enhanced_share", F.col("enhanced") / F.col("fields"))


# Rank accuracy of the latency quantile sketch: 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def response_latency_quantiles(responses: DataFrame, files: DataFrame,
                               max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Per API: counted calls and approximate p50 / p90 / p99 latency (rank error 0.01 %)."""
    calls = (responses.where(F.col("attempt") <= max_attempts)
             .select(*FIELD_KEY, "attempt", "latency_ms")
             .dropDuplicates([*FIELD_KEY, "attempt"]))
    calls = calls.join(files.select("file_id", "api_id"), "file_id")
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return calls.groupBy("api_id").agg(F.count("*").alias("calls"), q.alias("_q")).select(
        "api_id", "calls", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


# Reference SQL (DuckDB dialect) over the input tables, used by the tests.
FIRST_GOOD_RESPONSE_SQL = """
WITH r AS (SELECT DISTINCT file_id, field_pos, attempt, response, error FROM responses),
k AS (SELECT file_id, field_pos,
             min(attempt) FILTER (WHERE error IS NULL AND attempt <= 2) AS attempt
      FROM r GROUP BY file_id, field_pos)
SELECT k.file_id, k.field_pos, k.attempt, g.response, k.attempt IS NULL AS all_failed
FROM k LEFT JOIN r AS g
  ON g.file_id = k.file_id AND g.field_pos = k.field_pos AND g.attempt = k.attempt
"""
