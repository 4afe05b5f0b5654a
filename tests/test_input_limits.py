"""Inputs at the edges of what the readers accept: made-up pages, files and rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from fieldweave.sources.catalog_files import parse_body

PAGE = """<div data-testid="two-column-left"><div data-level="99999999999"><div data-test="schema-row">
<span data-test="property-name-a">a < b</span><p data-test="property-description">x<!-- note -->y</p></div></div></div>"""


def test_json_values_that_load(spark):
    bodies = {"long": '{"a": "' + "x" * 25_000_000 + '"}', "infinite": '{"a": -Infinity, "b": "+Infinity INF"}',
              "signed": '{"a": +Infinity}', "short": '{"a": INF}'}
    df = spark.createDataFrame(list(bodies.items()), "name string, body string")
    loads = {r.name for r in df.where(parse_body(F.col("body")).isNotNull()).select("name").collect()}
    assert loads == {"long", "infinite"}
