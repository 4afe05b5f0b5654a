"""Apply generated descriptions as responses arrive in a stream.

The table of descriptions (``plans.upserts``) is created once from the catalog files. Each
micro-batch then describes the fields whose responses it brings and stores only these. A field
takes its smallest good attempt over all batches, so an attempt 1 arriving after attempt 2 takes
over, and replayed batches rewrite only their own folder. Read it with
``upserts.current_descriptions``; fields without a good response hold their template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldweave.plans.upserts import merge_responses

RESPONSE_STREAM_SCHEMA = ("response_id bigint, file_id bigint, field_pos int, attempt int,"
                          " response string, error string, latency_ms int, received_at timestamp")


def start_response_enhancement(response_stream: DataFrame, state_path: str, checkpoint_path: str,
                               available_now: bool = True) -> StreamingQuery:
    """Start the stream into the table that ``upserts.create_descriptions`` made at ``state_path``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        merge_responses(batch, state_path, batch_id)

    writer = (response_stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def response_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(RESPONSE_STREAM_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
