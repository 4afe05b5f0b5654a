"""Live per-API totals of extracted endpoints and fields while schema rows stream in.

Each micro-batch appends its rows to a log (one folder per batch and endpoint bucket,
rewritten on replay), recomputes the extraction of the endpoints it touched from all
their logged rows (reading only those endpoints' buckets), and
writes those endpoints' field counts as a new version. Totals per API are the sum over
each endpoint's latest version, so late captures and repeated rows end as in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldweave.plans import extraction as X
from fieldweave.plans.merge import (COMPACTED, LOG_BUCKETS, latest_per_key, read_batches, read_keyed_rows,
                                    write_batch, write_keyed_batch)

SCHEMA_ROW_SCHEMA = ("endpoint_id bigint, attempt int, ord int, level int, name string,"
                     " field_type string, description string, api_id bigint, table_name string,"
                     " captured_at timestamp")

COUNTS_SCHEMA = "endpoint_id bigint, api_id bigint, n_fields bigint"

ROW_LOG_SCHEMA = ("endpoint_id bigint, attempt int, ord int, level int, name string,"
                  " field_type string, description string")


def process_rows_batch(batch: DataFrame, batch_id: int, endpoints: DataFrame,
                       state_path: str, max_attempts: int = 3, buckets: int = LOG_BUCKETS) -> None:
    spark = batch.sparkSession
    write_keyed_batch(batch.select(*X.ROW_INPUT), f"{state_path}/rows", batch_id, "endpoint_id", buckets)
    touched = batch.select("endpoint_id").distinct()
    rows = read_keyed_rows(spark, f"{state_path}/rows", touched, "endpoint_id", ROW_LOG_SCHEMA, buckets)
    caps = X.chosen_captures(endpoints.join(touched, "endpoint_id", "left_semi"), rows, max_attempts)
    counts = caps.select("endpoint_id", "api_id", F.size("fields").cast("bigint").alias("n_fields"))
    write_batch(touched.join(counts, "endpoint_id", "left"), f"{state_path}/counts", batch_id)


def start_field_totals(row_stream: DataFrame, endpoints: DataFrame, state_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       buckets: int = LOG_BUCKETS) -> StreamingQuery:
    """Start the stream. ``buckets`` is the number of folders the log is cut into by endpoint, the
    same on every start; a batch reads those of its endpoints."""
    def run(batch: DataFrame, batch_id: int) -> None:
        process_rows_batch(batch, batch_id, endpoints, state_path, buckets=buckets)

    writer = (row_stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Each endpoint's field count of the last batch that touched it."""
    c = read_batches(spark, f"{state_path}/counts", COUNTS_SCHEMA)
    return latest_per_key(c.withColumn("_v", F.col("batch").cast("long")), ["endpoint_id"], ["_v"]).drop("_v", "batch")


def compact_field_totals(spark: SparkSession, state_path: str, new_state_path: str, buckets: int = LOG_BUCKETS) -> None:
    """Rewrite the state of a stopped stream as one batch without repeated rows; restart it with
    ``new_state_path`` and ``buckets``."""
    rows = read_batches(spark, f"{state_path}/rows", ROW_LOG_SCHEMA).select(*X.ROW_INPUT).distinct()
    write_keyed_batch(rows, f"{new_state_path}/rows", COMPACTED, "endpoint_id", buckets)
    write_batch(latest_counts(spark, state_path), f"{new_state_path}/counts", COMPACTED)


def current_field_totals(spark: SparkSession, state_path: str) -> DataFrame:
    """Per API with extracted fields: endpoints with fields and their fields."""
    c = latest_counts(spark, state_path).where(F.col("n_fields") > 0)
    return c.groupBy("api_id").agg(F.count_distinct("endpoint_id").alias("endpoints"),
                                   F.sum("n_fields").cast("bigint").alias("fields"))


def schema_row_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMA_ROW_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
