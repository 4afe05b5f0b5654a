"""Batch merges that keep the field catalog and its descriptions current.

Both tables are merge-on-read (see ``merge``): a merged batch stores, per key, its best
candidate; reading resolves each key with a rule that is independent of batch order and
of repeated merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldweave.operators import enhance
from fieldweave.operators.requests import TABLE_KEY
from fieldweave.plans import extraction as X
from fieldweave.plans.merge import COMPACTED, latest_per_key, read_batches, write_batch

CATALOG_SCHEMA = (
    "api_id bigint, table_name string, requested_at timestamp, endpoint_id bigint, attempt int,"
    " fields array<struct<name: string, original_name: string, field_type: string,"
    " description: string, hierarchy_level: int>>")

# Columns of a compacted catalog table, which has a row per field in place of ``fields``.
FIELD_SCHEMA = "pos int, name string, original_name string, field_type string, description string, hierarchy_level int"

DESCRIPTION_SCHEMA = "file_id bigint, field_pos int, attempt int, enhanced_description string, is_enhanced boolean"


def field_catalog_candidates(endpoints: DataFrame, schema_rows: DataFrame,
                             max_attempts: int = 3) -> DataFrame:
    """Per (api_id, table_name) of a batch of requests: the latest valid request that
    yields fields, with its fields. Only the batch's endpoints' rows are read."""
    rows = schema_rows.join(endpoints.select("endpoint_id"), "endpoint_id", "left_semi")
    caps = X.chosen_captures(endpoints, rows, max_attempts).where(F.size("fields") > 0)
    caps = caps.join(endpoints.select("endpoint_id", "requested_at"), "endpoint_id")
    doc_fields = F.transform("fields", lambda f: F.struct(
        f["name"].alias("name"), f["original_name"].alias("original_name"),
        f["field_type"].alias("field_type"), f["description"].alias("description"),
        f["hierarchy_level"].alias("hierarchy_level")))
    best = F.max_by(F.struct("requested_at", "endpoint_id", "attempt", doc_fields.alias("fields")),
                    F.struct("requested_at", "endpoint_id"))
    return (caps.groupBy(*TABLE_KEY).agg(best.alias("b"))
            .select(*TABLE_KEY, "b.requested_at", "b.endpoint_id", "b.attempt", "b.fields"))


def merge_field_catalog(endpoints_batch: DataFrame, schema_rows: DataFrame, path: str,
                        batch_id: str | int) -> None:
    """Merge one batch of extraction requests into the catalog table at ``path``."""
    write_batch(field_catalog_candidates(endpoints_batch, schema_rows), path, batch_id)


def _merged_fields(spark: SparkSession, path: str) -> DataFrame:
    """The fields of each table's latest request with fields, over the compacted rows and all batches
    merged since: one row per field, with the time of the request."""
    rows = read_batches(spark, path, f"{CATALOG_SCHEMA}, {FIELD_SCHEMA}")
    best = F.max_by(F.struct("requested_at", "endpoint_id", "attempt", "fields"), F.struct("requested_at", "endpoint_id"))
    merged = rows.where("fields IS NOT NULL").groupBy(*TABLE_KEY).agg(best.alias("b")).select(
        *TABLE_KEY, "b.requested_at", "b.endpoint_id", "b.attempt", F.posexplode("b.fields").alias("pos", "f"))
    merged = merged.select(*TABLE_KEY, "requested_at", "endpoint_id", "attempt", "pos", "f.*")
    compacted = rows.where("fields IS NULL").select(*merged.columns)
    return latest_per_key(compacted.union(merged), [*TABLE_KEY], ["requested_at", "endpoint_id"]).dropDuplicates([*TABLE_KEY, "pos"])


def compact_field_catalog(spark: SparkSession, path: str, new_path: str) -> None:
    """Rewrite the catalog table at ``new_path`` with its current fields only, one row each. It takes the
    old table's place for readers and later merges; until it is complete, that one is as before."""
    write_batch(_merged_fields(spark, path), new_path, COMPACTED)


def current_field_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The merged catalog, one row per field (columns of extract_catalog_from_rows)."""
    return _merged_fields(spark, path).select(*X.FIELD_COLUMNS)


def create_descriptions(files: DataFrame, apis: DataFrame, path: str) -> None:
    """Start the table of enhanced descriptions at ``path`` with every field of the catalog files
    and its template description. The files are parsed here and not again."""
    fields = enhance.catalog_fields(enhance.enhancement_docs(files, apis))
    no_response = fields.withColumn("response", F.lit(None).cast("string")).withColumn("all_failed", F.lit(False)).withColumn(
        "attempt", F.lit(None).cast("int"))
    (enhance.guarded(no_response).drop("response", "all_failed", "fallback", "source", "reason")
     .write.mode("overwrite").parquet(f"{path}/fields"))


def merge_responses(responses_batch: DataFrame, path: str, batch_id: str | int,
                    max_attempts: int = enhance.DEFAULT_MAX_ATTEMPTS) -> None:
    """Merge one batch of generated responses into the table at ``path``: only the fields whose
    responses it brings are described anew, by the first good attempt in the batch."""
    fields = responses_batch.sparkSession.read.parquet(f"{path}/fields").drop("attempt")
    chosen = enhance.first_good_response(responses_batch, max_attempts).where("NOT all_failed")
    write_batch(enhance.guarded(fields.join(chosen, list(enhance.FIELD_KEY))).select(
        *enhance.FIELD_KEY, "attempt", "enhanced_description", "is_enhanced"), f"{path}/descriptions", batch_id)


def resolved_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Per described field, the description from its smallest good attempt over all batches."""
    best = F.min_by(F.struct("attempt", "enhanced_description", "is_enhanced"), "attempt")
    return (read_batches(spark, f"{path}/descriptions", DESCRIPTION_SCHEMA).groupBy(*enhance.FIELD_KEY)
            .agg(best.alias("b")).select(*enhance.FIELD_KEY, "b.*"))


def _current_fields(spark: SparkSession, path: str) -> DataFrame:
    """Every catalog field with the description of its smallest good attempt, else its template. The
    attempt is null for templates."""
    fields = spark.read.parquet(f"{path}/fields")
    found = resolved_descriptions(spark, path).select(
        *enhance.FIELD_KEY, F.struct("attempt", "enhanced_description", "is_enhanced").alias("_new"))
    now = fields.join(found, list(enhance.FIELD_KEY), "left")
    newer = F.col("_new").isNotNull() & (F.col("attempt").isNull() | (F.col("_new.attempt") < F.col("attempt")))
    now = now.withColumn("_new", F.when(newer, F.col("_new")).otherwise(F.struct("attempt", "enhanced_description", "is_enhanced")))
    return now.drop("attempt", "enhanced_description", "is_enhanced").select("*", "_new.*").drop("_new")


def compact_descriptions(spark: SparkSession, path: str, new_path: str) -> None:
    """Rewrite the table at ``new_path`` with one row per field, its current description included. It
    takes the old table's place; until it is complete, that one is as before."""
    _current_fields(spark, path).write.parquet(f"{new_path}/fields")


def current_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Every catalog field with its current description (enhance.ENHANCED_COLUMNS); fields with
    no good response yet hold their template."""
    return _current_fields(spark, path).select(*enhance.ENHANCED_COLUMNS)


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows that all files of a merged table hold, those that later ones replace included."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path).count()


def compact_merged_tables(spark: SparkSession, catalog: str, descriptions: str, new_catalog: str, new_descriptions: str) -> DataFrame:
    """Compact the field catalog and the enhanced descriptions into new folders. Returns per table the
    rows that a reader sees then and those that its files hold."""
    compact_field_catalog(spark, catalog, new_catalog)
    compact_descriptions(spark, descriptions, new_descriptions)
    return spark.createDataFrame(
        [("field_catalog", current_field_catalog(spark, new_catalog).count(), stored_rows(spark, new_catalog)),
         ("enhanced_descriptions", current_descriptions(spark, new_descriptions).count(), stored_rows(spark, new_descriptions))],
        "merged_table string, current_rows bigint, stored_rows bigint")
