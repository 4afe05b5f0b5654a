"""Generated descriptions used again: fields still without one take the answer to an equal request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldweave.functions.names import snake_case
from fieldweave.operators import enhance
from fieldweave.operators.hierarchy import explode_fields
from fieldweave.operators.requests import TABLE_KEY, valid_requests
from fieldweave.plans.runs import save_table

OWNER = ("origin", "owner_id", "field_pos")

# Reused answers count as an attempt before the first call, so they are taken whatever calls failed.
REUSED_ATTEMPT = 0


def requested_fields(endpoints: DataFrame, found: DataFrame, apis: DataFrame) -> DataFrame:
    """The fields of every request for a table (``found``: see described.found_fields), with ``current``
    for those of the table's latest request that has any. ``found`` should be a stored table, as it is read twice."""
    # Dealt by endpoint_id alone, the fields need no further shuffle for the join with the latest requests.
    fields = found.repartition("endpoint_id").groupBy("endpoint_id", *TABLE_KEY).agg(F.max_by("fields", "from_pages").alias("fields"))
    asked = valid_requests(endpoints).select("endpoint_id", "requested_at")
    latest = (found.select("endpoint_id", *TABLE_KEY).join(asked, "endpoint_id").groupBy(*TABLE_KEY)
              .agg(F.max(F.struct("requested_at", "endpoint_id")).alias("_latest")).select(F.col("_latest.endpoint_id"), F.lit(True).alias("_current")))
    fields = fields.join(latest, "endpoint_id", "left").withColumn("current", F.coalesce("_current", F.lit(False)))
    return (explode_fields(fields, ["endpoint_id", *TABLE_KEY, "current"]).join(apis.select("api_id", "label"), "api_id", "left")
            .select(F.lit("table").alias("origin"), F.col("endpoint_id").alias("owner_id"), F.col("pos").alias("field_pos"), "current", "label",
                    "table_name", snake_case(F.col("name")).alias("name"), "field_type", F.coalesce("description", F.lit("")).alias("original_description")))


def exported_fields(files: DataFrame, apis: DataFrame) -> DataFrame:
    """The fields of the exported catalog files, in the form of requested_fields."""
    return enhance.catalog_fields(enhance.enhancement_docs(files, apis)).select(
        F.lit("file").alias("origin"), F.col("file_id").alias("owner_id"), "field_pos", F.lit(True).alias("current"), "label",
        "table_name", "name", "field_type", "original_description")


def answered_requests(fields: DataFrame, calls: DataFrame, max_attempts: int = enhance.DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Each field with its request text (``prompt``), whether a call succeeded (``done``), and that call's
    ``response``, ``received_at`` and checked ``text`` (null if the response is unusable)."""
    good = calls.where(F.col("error").isNull() & (F.col("attempt") <= max_attempts)).groupBy(*OWNER).agg(
        F.min_by(F.struct("response", "received_at"), "attempt").alias("_call"), F.lit(True).alias("_done"))
    # The long request texts are made after the join, so that they are not shuffled.
    fields = enhance.with_prompt(fields.withColumn("label", F.coalesce("label", F.lit(""))).join(good, [*OWNER], "left"))
    # Checked as the answer for a field without a text of its own; whether it copies one is known only later.
    checked = enhance.guarded(fields.select(*OWNER, "current", "prompt", F.col("original_description").alias("original"), "name", "field_type",
                                            "label", "table_name", "_call.*", F.coalesce("_done", F.lit(False)).alias("done"),
                                            F.lit("").alias("original_description"), F.lit(False).alias("all_failed")))
    return checked.select(*OWNER, "current", "prompt", "original", "done", "response", "received_at",
                          F.when(F.col("source") == "response", F.col("enhanced_description")).alias("text"))


def best_answers(requests: DataFrame) -> DataFrame:
    """Per request text the latest answer, and the latest whose checked text differs from it.

    A field refuses an answer only if it equals the field's own description, so one of the two serves
    every field that any answer serves. Equal times: the smaller response.
    """
    age = F.coalesce(-F.unix_micros("received_at"), F.lit(2**63 - 1)).alias("age")
    texts = (requests.where("text IS NOT NULL").groupBy("prompt", "text")
             .agg(F.min(F.struct(age, "response", "received_at")).alias("answer")))
    rank = F.row_number().over(Window.partitionBy("prompt").orderBy("answer"))
    best = texts.withColumn("rank", rank).where("rank <= 2")
    return best.groupBy("prompt").agg(F.sort_array(F.collect_list(F.struct("rank", "text", "answer"))).alias("answers"))


def reuse_paid_descriptions(endpoints: DataFrame, found: DataFrame, field_responses: DataFrame, files: DataFrame, responses: DataFrame,
                            apis: DataFrame, out: str) -> DataFrame:
    """Answer fields without a successful call from earlier calls with exactly the same request text.

    Such fields stand in the current tables (origin 'table') and the exported files ('file'); answers may
    also come from earlier requests of a table. An answer is used only if it would pass the checks for the field.
    Returns origin, owner_id (endpoint_id or file_id), field_pos, response and received_at.

    The tables ``out/field_responses`` and ``out/responses`` hold the same answers as rows that the
    description jobs take together with the generated ones (see REUSED_ATTEMPT).
    """
    calls = [source.select(F.lit(origin).alias("origin"), F.col(key).alias("owner_id"), "field_pos", "attempt", "response", "error", "received_at")
             for origin, key, source in (("table", "endpoint_id", field_responses), ("file", "file_id", responses))]
    found = save_table(found, out, "found")
    fields = requested_fields(endpoints, found, apis).unionByName(exported_fields(files, apis))
    requests = save_table(answered_requests(fields, calls[0].union(calls[1])), out, "requests")
    # Stored before the join, so that Spark can split the fields of a frequent request text over several tasks.
    answers = save_table(best_answers(requests), out, "answers")
    usable = F.filter("answers", lambda a: a["text"] != F.col("original"))
    reused = (requests.where("current AND NOT done").join(answers, "prompt").withColumn("_use", F.get(usable, F.lit(0)))
              .where("_use IS NOT NULL").select(*OWNER, "_use.answer.response", "_use.answer.received_at"))
    reused = save_table(reused, out, "reused")
    for origin, key, name in (("table", "endpoint_id", "field_responses"), ("file", "file_id", "responses")):
        save_table(reused.where(F.col("origin") == origin).select(
            F.col("owner_id").alias(key), "field_pos", F.lit(REUSED_ATTEMPT).alias("attempt"), "response",
            F.lit(None).cast("string").alias("error"), F.lit(0).alias("latency_ms"), "received_at"), out, name)
    return reused
