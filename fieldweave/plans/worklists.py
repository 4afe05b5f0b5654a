"""What a stopped or partly failed run still has to do: pages to capture, descriptions to generate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.operators import enhance
from fieldweave.operators.audit import DEFAULT_WORKLIST_CAP, with_unexpanded
from fieldweave.operators.requests import latest_request_per_table
from fieldweave.plans.merge import read_batches, write_batch
from fieldweave.sources.html_pages import fingerprint, parse_pages, with_container

LISTED = "attempt int, ord int, name string, fingerprint string, rank int"


def recapture_worklist(endpoints: DataFrame, snapshots: DataFrame, schema_rows: DataFrame, found: DataFrame,
                       max_attempts: int = 3) -> DataFrame:
    """Requested tables whose page must be captured again: no attempt gave a field and retries are left.

    ``found`` holds the endpoint_id of every endpoint with fields. ``reason`` is 'never_captured',
    'no_container' (the last page lacks the container of schema rows) or 'no_fields'.
    """
    tries = (snapshots.select("endpoint_id", "attempt", F.col("attempt").alias("page"), F.lit(None).cast("int").alias("row"))
             .union(schema_rows.select("endpoint_id", "attempt", F.lit(None).cast("int"), "attempt"))
             .groupBy("endpoint_id").agg(F.max("attempt").alias("last"), F.max("row").alias("last_row")))
    open_requests = (latest_request_per_table(endpoints).join(found.select("endpoint_id").distinct(), "endpoint_id", "left_anti")
                     .join(tries, "endpoint_id", "left").where(F.coalesce("last", F.lit(0)) < max_attempts))
    only_pages = open_requests.where("last_row IS NULL OR last_row < last").select("endpoint_id", F.col("last").alias("attempt"))
    last_pages = (snapshots.join(only_pages, ["endpoint_id", "attempt"]).groupBy("endpoint_id", "attempt")
                  .agg(F.min("snapshot_id").alias("snapshot_id"), F.min_by("html", "snapshot_id").alias("html")))
    empty = with_container(last_pages).where("NOT has_container").select("endpoint_id", F.lit(True).alias("_empty"))
    reason = F.when(F.col("last").isNull(), "never_captured").when(F.col("_empty"), "no_container").otherwise("no_fields")
    return open_requests.join(empty, "endpoint_id", "left").select(
        "endpoint_id", "api_id", "table_name", "url", (F.coalesce("last", F.lit(0)) + 1).cast("int").alias("next_attempt"),
        reason.alias("reason"))


def description_call_worklist(files: DataFrame, responses: DataFrame, apis: DataFrame,
                              max_attempts: int = enhance.DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Generator calls still to be made, with their prompts: fields without a call that succeeded and
    with attempts left. A call that succeeded is never repeated, whatever it returned."""
    calls = responses.groupBy(*enhance.FIELD_KEY).agg(
        F.max("attempt").alias("last"), F.max_by("error", "attempt").alias("last_error"), F.bool_or(F.col("error").isNull()).alias("done"))
    fields = enhance.with_prompt(enhance.catalog_fields(enhance.enhancement_docs(files, apis)))
    last = F.coalesce("last", F.lit(0))
    return (fields.join(calls, [*enhance.FIELD_KEY], "left").where(~F.coalesce("done", F.lit(False)) & (last < max_attempts))
            .select(*enhance.FIELD_KEY, (last + 1).cast("int").alias("next_attempt"), "last_error", "prompt"))


def continued_expansion_worklist(snapshots: DataFrame, listed: DataFrame, cap: int = DEFAULT_WORKLIST_CAP) -> DataFrame:
    """Collapsed objects to open on captures that were not listed yet, each object once per endpoint.

    Captures of an endpoint are taken by attempt, each by its smallest snapshot. An object that an
    earlier list holds, by its fingerprint, was opened and is left out. Of the rest the first ``cap`` in page
    order are listed; later ones may come with the next capture. ``listed`` holds earlier results. Returns
    the new rows: endpoint_id, attempt, ord, name, fingerprint, rank.
    """
    named = F.col("in_container") & (F.col("name") != "")
    row = F.struct("ord", "level", "name", "field_type", fingerprint().alias("fingerprint"))
    pages = parse_pages(snapshots).groupBy("endpoint_id", "attempt", "snapshot_id").agg(F.sort_array(F.collect_set(F.when(named, row))).alias("rows"))
    captures = pages.groupBy("endpoint_id", "attempt").agg(F.min_by("rows", "snapshot_id").alias("rows"))
    captures = captures.join(listed.select("endpoint_id", "attempt").distinct(), ["endpoint_id", "attempt"], "left_anti")
    captures = with_unexpanded(captures).groupBy("endpoint_id").agg(F.sort_array(F.collect_list(F.struct("attempt", "unexpanded"))).alias("captures"))
    known = listed.groupBy("endpoint_id").agg(F.collect_set("fingerprint").alias("known"))
    worklist = F.expr(f"""
        aggregate(captures, CAST(array() AS array<struct<{LISTED.replace(" ", ": ").replace(",:", ",")}>>), (done, c) -> concat(done, transform(
            slice(filter(c.unexpanded, r -> NOT array_contains(coalesce(known, array()), r.fingerprint)
                                           AND NOT exists(done, d -> d.fingerprint = r.fingerprint)), 1, {int(cap)}),
            (r, i) -> named_struct('attempt', c.attempt, 'ord', r.ord, 'name', r.name, 'fingerprint', r.fingerprint, 'rank', i + 1))))""")
    return captures.join(known, "endpoint_id", "left").select("endpoint_id", F.inline(worklist))


def continue_expansion_worklist(snapshots: DataFrame, path: str, batch_id: str | int, cap: int = DEFAULT_WORKLIST_CAP) -> DataFrame:
    """Add the new captures among ``snapshots`` to the work lists kept at ``path``; returns all lists.
    A batch that is run again replaces only its own rows."""
    spark = snapshots.sparkSession
    schema = f"endpoint_id bigint, {LISTED}"
    earlier = read_batches(spark, path, schema).where(F.col("batch") != str(batch_id))
    write_batch(continued_expansion_worklist(snapshots, earlier, cap), path, batch_id)
    return read_batches(spark, path, schema).drop("batch")
