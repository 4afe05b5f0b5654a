"""Reused descriptions, against a plain search through all answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from fieldweave.operators import enhance
from fieldweave.plans import jobs, reuse, worklists
from fieldweave.sources.tables import read_table
from oracle_compare import data_dir


def test_reused_answers_equal_a_plain_search(spark, tmp_path):
    folder, out = data_dir("odd"), str(tmp_path)
    got = {(r.origin, r.owner_id, r.field_pos): (r.response, r.received_at) for r in jobs.reuse_paid_descriptions(spark, folder, out).collect()}
    requests = spark.read.parquet(f"{out}/requests").collect()
    calls = defaultdict(dict)
    for origin, key, table in (("table", "endpoint_id", "field_responses"), ("file", "file_id", "responses")):
        for r in read_table(spark, folder, table).collect():
            if r.error is None and r.attempt <= 2:
                calls[origin, r[key], r.field_pos][r.attempt] = r.response, r.received_at
    answers = defaultdict(set)
    for r in requests:
        own = calls.get((r.origin, r.owner_id, r.field_pos))
        if own and own[min(own)][0] is not None:
            answers[r.prompt].add(own[min(own)])
    want = {}
    for r in requests:
        key = r.origin, r.owner_id, r.field_pos
        if r.current and key not in calls:
            usable = []
            for response, at in answers[r.prompt]:
                text = response.strip()
                text = text[:247] + "..." if len(text) > 250 else text
                if text != r.original and text.startswith(("This field", "This column", "This property", "This attribute")):
                    usable.append((-at.timestamp(), response, at))
            if usable:
                want[key] = min(usable)[1:]
    assert got == want and want

    current = {(r.owner_id, r.field_pos) for r in requests if r.current and r.origin == "table"}
    assert current == {(r.endpoint_id, r.pos) for r in jobs.build_described_catalog(spark, folder, f"{out}/catalog").collect()}
    prompts = {(r.file_id, r.field_pos): r.prompt for r in jobs.field_prompts(spark, folder).collect()}
    assert {(r.owner_id, r.field_pos): r.prompt for r in requests if r.origin == "file"} == prompts

    files, responses, apis = (read_table(spark, folder, t) for t in ("catalog_files", "responses", "apis"))
    more = responses.unionByName(spark.read.parquet(f"{out}/responses"), allowMissingColumns=True)
    sources = {(r.file_id, r.field_pos): r.source for r in enhance.enhanced_fields(files, more, apis).collect()}
    reused = {key[1:] for key in got if key[0] == "file"}
    assert {sources[key] for key in reused} <= {"response"}
    assert not reused & {(r.file_id, r.field_pos) for r in worklists.description_call_worklist(files, more, apis).collect()}


def test_an_answer_equal_to_the_own_description_is_passed_over(spark):
    # Made-up answers to one request text.
    rows = [(1, "This field is new", 3), (2, "This field is new ", 2), (3, "This field is old", 1), (4, "no such start", 9), (5, None, 9)]
    calls = spark.createDataFrame([("file", i, 0, 1, text, None, at) for i, text, at in rows],
                                  "origin string, owner_id long, field_pos int, attempt int, response string, error string, at long")
    calls = calls.withColumn("received_at", F.timestamp_seconds("at"))
    fields = spark.range(1, 7).select(F.lit("file").alias("origin"), F.col("id").alias("owner_id"), F.lit(0).alias("field_pos"), F.lit(True).alias("current"),
                                      F.lit(None).cast("string").alias("label"), F.lit("t").alias("table_name"), F.lit("n").alias("name"),
                                      F.lit("string").alias("field_type"), F.lit("").alias("original_description"))
    requests = reuse.answered_requests(fields, calls)
    assert {r.owner_id for r in requests.collect() if not r.done} == {6}
    best = reuse.best_answers(requests).first().answers
    assert [(a.text, a.answer.response) for a in best] == [("This field is new", "This field is new"), ("This field is old", "This field is old")]
