"""The data dictionary as CSV: one file per API, for readers without Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = "api_id long, table_name string, pos int, name string, original_field_name string, field_type string, description string"

# Quotes are doubled and a backslash is an ordinary character (RFC 4180); nothing is trimmed.
# An empty text is written as "", a null as nothing.
CSV = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def publish_data_dictionary(described: DataFrame, out: str) -> DataFrame:
    """Write the described catalog (see described.described_fields) to ``out/dictionary/api=<api_id>/``,
    one CSV file each, and return it as read back.

    A new run replaces the whole dictionary, so APIs without fields have no file. A file's rows pass
    through one task as a sorted stream, which may spill but is never held in memory.
    """
    rows = described.select("api_id", "table_name", "pos", "name", "original_field_name", "field_type",
                            F.col("enhanced_description").alias("description"), F.col("api_id").alias("api"))
    path = f"{out.rstrip('/')}/dictionary"
    (rows.repartition("api").sortWithinPartitions("api", "table_name", "pos")
     .write.mode("overwrite").options(**CSV).option("maxRecordsPerFile", 0).partitionBy("api").csv(path))
    return read_data_dictionary(described.sparkSession, path)


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """All files of a published dictionary."""
    # Spark turns values equal to nullValue into nulls, by default empty texts; this one is in no file.
    return (spark.read.options(**CSV).option("nullValue", "\uE000null\uE000")
            .option("multiLine", "true").option("maxCharsPerColumn", -1).option("recursiveFileLookup", "true").schema(COLUMNS).csv(path))
