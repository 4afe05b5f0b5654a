"""Extraction requests: which can be crawled, which are refused, which one wins per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_COLUMNS = ("endpoint_id", "api_id", "table_name", "url", "requested_at")

TABLE_KEY = ("api_id", "table_name")


def _given(c: str):
    # A value counts as given unless it is null or the empty string; blanks are kept.
    return F.col(c).isNotNull() & (F.col(c) != "")


def valid_requests(endpoints: DataFrame) -> DataFrame:
    """Requests with both a table name and a URL; all columns unchanged."""
    return endpoints.where(_given("table_name") & _given("url")).select(*REQUEST_COLUMNS)


def rejected_requests(endpoints: DataFrame) -> DataFrame:
    """Requests that cannot be crawled, with reason 'missing_table' or 'missing_url'."""
    return (endpoints.where(~(_given("table_name") & _given("url")))
            .select("endpoint_id", "api_id",
                    F.when(~_given("table_name"), F.lit("missing_table"))
                    .otherwise(F.lit("missing_url")).alias("reason")))


def latest_request_per_table(endpoints: DataFrame) -> DataFrame:
    """One row per (api_id, table_name) of the valid requests: the latest request wins
    (by requested_at, then the larger endpoint_id); ``requests`` counts the key's requests."""
    valid = valid_requests(endpoints)
    latest = F.max_by(F.struct("endpoint_id", "url", "requested_at"),
                      F.struct("requested_at", "endpoint_id"))
    return (valid.groupBy(*TABLE_KEY)
            .agg(latest.alias("w"), F.count("*").alias("requests"))
            .select(*TABLE_KEY, "w.endpoint_id", "w.url", "w.requested_at", "requests"))


# Reference SQL (DuckDB dialect) over the input tables, used by the tests.
VALID_REQUESTS_SQL = """
SELECT endpoint_id, api_id, table_name, url, requested_at
FROM endpoints
WHERE table_name IS NOT NULL AND table_name <> '' AND url IS NOT NULL AND url <> ''
"""

REJECTED_REQUESTS_SQL = """
SELECT endpoint_id, api_id,
       CASE WHEN table_name IS NULL OR table_name = '' THEN 'missing_table'
            ELSE 'missing_url' END AS reason
FROM endpoints
WHERE NOT (coalesce(table_name, '') <> '' AND coalesce(url, '') <> '')
"""

LATEST_REQUEST_PER_TABLE_SQL = """
SELECT api_id, table_name, endpoint_id, url, requested_at, requests
FROM (
  SELECT *, row_number() OVER (PARTITION BY api_id, table_name
                               ORDER BY requested_at DESC, endpoint_id DESC) AS rn,
         count(*) OVER (PARTITION BY api_id, table_name) AS requests
  FROM endpoints
  WHERE table_name IS NOT NULL AND table_name <> '' AND url IS NOT NULL AND url <> ''
) WHERE rn = 1
"""
