"""Reading the input tables of a catalog build from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldweave.session import ensure_conf

# Input tables of a catalog build and what each row is.
TABLES = {
    "apis": "one documented API: id, short name, display label",
    "endpoints": "one extraction request: table name and URL of a documentation page",
    "snapshots": "one capture attempt of a rendered documentation page (whole HTML)",
    "schema_rows": "one schema row of a captured page, already split from the page",
    "catalog_files": "one file of a catalog export folder (path, size, change time, body)",
    "responses": "one call of the description generator for one catalog field",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    ensure_conf(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
