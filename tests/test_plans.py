"""Plan properties the jobs rely on at scale, read from Spark's formatted plans."""

from __future__ import annotations

import re

from fieldweave.operators import enhance
from fieldweave.plans import extraction as X
from fieldweave.plans import jobs, reuse
from fieldweave.sources.tables import read_table
from oracle_compare import data_dir


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_rows_extraction_plan(spark, capsys):
    folder = data_dir("sf0.01")
    df = X.extract_catalog_from_rows(read_table(spark, folder, "endpoints"),
                                     read_table(spark, folder, "schema_rows"))
    plan = _plan(df, capsys)
    # Copies are dropped map-side, before the one shuffle of the rows.
    assert "partial_collect_set" in plan
    # The attempt choice is an aggregation joined back, not a window over the captures.
    assert "Window" not in plan
    scan = plan[plan.index("schema_rows.parquet"):]
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", scan).group(1)
    for f in ("IsNotNull(name)", "Not(EqualTo(name,))", "LessThanOrEqual(attempt,3)"):
        assert f in pushed, pushed
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", scan).group(1)
    assert "captured_at" not in read_schema and "api_id" not in read_schema


def test_request_texts_are_not_shuffled_with_the_calls(spark, capsys):
    # A made-up field and a made-up call.
    fields = spark.createDataFrame([("file", 1, 0, True, "L", "t", "n", "string", "")], "origin string, owner_id long, field_pos int, current boolean,"
                                   " label string, table_name string, name string, field_type string, original_description string")
    calls = spark.createDataFrame([("file", 1, 0, 1, "This field", None, None)], "origin string, owner_id long, field_pos int, attempt int,"
                                  " response string, error string, received_at timestamp")
    with_calls = reuse.answered_requests(fields.hint("merge"), calls)
    shuffled = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\n]*)\]", _plan(with_calls, capsys))
    assert shuffled and not any("prompt" in columns for columns in shuffled)


def test_responses_reduced_before_join(spark, capsys):
    folder = data_dir("sf0.01")
    df = enhance.first_good_response(read_table(spark, folder, "responses"))
    plan = _plan(df, capsys)
    # min / min_by per field are partial aggregations: copies collapse map-side.
    assert "partial_min" in plan and "partial_min_by" in plan


def test_catalog_files_are_read_once(spark, capsys):
    folder = data_dir("sf0.01")
    for job in (jobs.guarded_descriptions, jobs.failed_files, jobs.enhancement_run_summary, jobs.enhance_errors):
        plan = _plan(job(spark, folder), capsys)
        assert len(re.findall(r"Location: InMemoryFileIndex \[[^\n]*catalog_files", plan)) == 1, job
