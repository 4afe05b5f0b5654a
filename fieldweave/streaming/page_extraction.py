"""Keep the field catalog current while page snapshots arrive as a stream.

A page lies whole in one snapshot, so each micro-batch (``foreachBatch``) parses and folds its
own pages and stores the field list of each (endpoint, attempt) - that of the smallest snapshot.
Nothing of earlier batches is read. Readers choose, per attempt, the smallest snapshot over all
batches and then the smallest attempt with fields, so an endpoint's fields are always replaced
together, also when a smaller good attempt arrives late. Replayed batches rewrite only their own
folder. No watermark drops anything, and the stream's checkpoint records which input was consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldweave.operators.captures import with_scope
from fieldweave.operators.hierarchy import explode_fields, with_fields
from fieldweave.operators.requests import valid_requests
from fieldweave.plans import extraction as X
from fieldweave.plans.merge import COMPACTED, read_batches, write_batch

FIELD_NAMES = ("name", "original_name", "field_type", "description", "hierarchy_level")

SNAPSHOT_SCHEMA = ("snapshot_id bigint, endpoint_id bigint, attempt int, url string,"
                   " captured_at timestamp, ingested_at timestamp, html string")

PAGE_FIELDS_SCHEMA = ("endpoint_id bigint, attempt int, api_id bigint, table_name string, snapshot_id bigint,"
                      " fields array<struct<name: string, original_name: string,"
                      " field_type: string, description: string, hierarchy_level: int>>")


def process_snapshot_batch(batch: DataFrame, batch_id: int, endpoints: DataFrame,
                           state_path: str, max_attempts: int = 3) -> None:
    """Store the field list of each attempt of a valid request in one micro-batch of snapshots;
    a page without fields has an empty list, as it still takes its attempt."""
    valid = valid_requests(endpoints).select("endpoint_id", "api_id", "table_name")
    pages = X.page_captures(batch.where(F.col("attempt") <= max_attempts)).join(valid, "endpoint_id")
    fields = F.transform("fields", lambda f: F.struct(*(f[n].alias(n) for n in FIELD_NAMES)))
    write_batch(with_fields(with_scope(pages)).select(
        "endpoint_id", "attempt", "api_id", "table_name", "snapshot_id", fields.alias("fields")),
        f"{state_path}/pages", batch_id)


def start_page_extraction(snapshot_stream: DataFrame, endpoints: DataFrame, state_path: str,
                          checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``available_now`` consumes what is there and stops."""
    def run(batch: DataFrame, batch_id: int) -> None:
        process_snapshot_batch(batch, batch_id, endpoints, state_path)

    writer = (snapshot_stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def resolved_pages(spark: SparkSession, state_path: str) -> DataFrame:
    """Per (endpoint, attempt) the field list of the smallest snapshot over all batches."""
    page = F.struct("api_id", "table_name", "snapshot_id", "fields")
    return (read_batches(spark, f"{state_path}/pages", PAGE_FIELDS_SCHEMA).groupBy("endpoint_id", "attempt")
            .agg(F.min_by(page, "snapshot_id").alias("p")).select("endpoint_id", "attempt", "p.*"))


def compact_pages(spark: SparkSession, state_path: str, new_state_path: str) -> None:
    """Rewrite the state of a stopped stream as one batch; restart it with ``new_state_path``."""
    write_batch(resolved_pages(spark, state_path), f"{new_state_path}/pages", COMPACTED)


def current_page_catalog(spark: SparkSession, state_path: str) -> DataFrame:
    """The sink: per endpoint the fields of its first good attempt (columns of
    extract_catalog_from_pages)."""
    page = F.struct("attempt", "api_id", "table_name", "snapshot_id", "fields")
    chosen = (resolved_pages(spark, state_path).where(F.size("fields") > 0).groupBy("endpoint_id")
              .agg(F.min_by(page, "attempt").alias("p")).select("endpoint_id", "p.*"))
    out = explode_fields(chosen, ["endpoint_id", "api_id", "table_name", "attempt", "snapshot_id"])
    return out.select(*X.FIELD_COLUMNS, "snapshot_id")


def snapshot_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Snapshots arriving as Parquet files in ``source_dir``."""
    return (spark.readStream.schema(SNAPSHOT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
