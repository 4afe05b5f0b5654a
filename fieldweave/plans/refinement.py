"""Catalog refinement end to end, with resumable stages.

Stage one normalises every loadable JSON catalog file and persists the documents as they
are written back (a Parquet table with the JSON text, plus one file per document) with
its reports. Stage two reads stage one's table - the lineage is cut there, so a failure
later never recomputes stage one - enhances the descriptions and persists the field
table, the enhanced documents and their reports. A stage that
finished (its ``_SUCCESS`` marker exists) is not run again, so a stopped run started again
resumes from the last complete stage and no document is written twice.

Normalising a normalised document changes nothing (snake_case is idempotent and the
dropped elements are gone), so stage two can treat stage one's documents exactly like
export files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldweave.operators import enhance, normalize
from fieldweave.plans import runs
from fieldweave.plans.merge import path_exists
from fieldweave.sources import catalog_files as cf

# Tables each stage writes last; their completion marks the stage complete.
EXTRACTION_LAST = "extraction_report"
STAGE_ONE_LAST = "normalization_run_summary"
STAGE_TWO_LAST = "run_advice"

log = logging.getLogger(__name__)


def stage_done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def run_refinement(spark: SparkSession, files: DataFrame, responses: DataFrame, apis: DataFrame,
                   work_path: str, run_ts: str, model: str = enhance.DEFAULT_MODEL,
                   stop_after: int | None = None) -> DataFrame:
    """Run (or resume) both stages under ``work_path``; returns the final field rows
    (columns of enhance_catalog_files), read from stage two's output.

    Stage one is ``runs.run_normalization`` into ``work_path/normalized``, stage two
    ``runs.run_enhancement`` over stage one's written documents into
    ``work_path/enhanced``. Each stage's last table marks it complete. ``stop_after=1``
    ends the run after stage one (as a stopped run would).
    """
    stage1 = f"{work_path.rstrip('/')}/normalized"
    stage2 = f"{work_path.rstrip('/')}/enhanced"
    if not stage_done(spark, f"{stage1}/{STAGE_ONE_LAST}"):
        runs.run_normalization(files, stage1, run_ts)
    else:
        log.info("stage one already complete: %s", stage1)
    if stop_after == 1:
        return spark.read.parquet(f"{stage1}/documents").limit(0)
    if not stage_done(spark, f"{stage2}/{STAGE_TWO_LAST}"):
        normalized = spark.read.parquet(f"{stage1}/documents")
        load_failures = spark.read.parquet(f"{stage1}/load_errors").select(
            "file_id", cf.file_name(F.col("file_path")).alias("file_name"),
            F.lit("load").alias("stage"), F.lit("malformed").alias("reason"))
        runs.run_enhancement(normalized, responses, apis, stage2, run_ts, model,
                             earlier_failures=load_failures)
    else:
        log.info("stage two already complete: %s", stage2)
    return spark.read.parquet(f"{stage2}/fields").select(*enhance.ENHANCED_COLUMNS)


def refine_files(files: DataFrame, responses: DataFrame, apis: DataFrame, out: str, run_ts: str) -> DataFrame:
    """Both stages over a few chosen ``files``, always run anew; returns the described fields.

    The documents go to ``out/normalized/files`` and ``out/enhanced/files``; those of other files there
    stay as they are. The table ``out/problems`` (file_id, reason) holds the files that gave no fields.
    """
    runs.run_normalization(files, f"{out}/normalized", run_ts)
    result = runs.run_enhancement(files, responses, apis, f"{out}/enhanced", run_ts)
    not_loaded = cf.catalog_load_errors(files).where("load_status <> 'good'").select("file_id", F.col("load_status").alias("reason"))
    errors = enhance.enhance_errors(normalize.normalized_docs(files))
    problems = runs.save_table(not_loaded.unionByName(errors), out, "problems")
    for problem in problems.take(20):
        log.warning("catalog file %s was not refined: %s", problem.file_id, problem.reason)
    return result["fields"].select(*enhance.ENHANCED_COLUMNS)


def build_catalog(spark: SparkSession, endpoints: DataFrame, schema_rows: DataFrame, responses: DataFrame,
                  apis: DataFrame, work_path: str, run_ts: str, model: str = enhance.DEFAULT_MODEL) -> DataFrame:
    """From captured schema rows to described fields: extract the catalog documents into
    ``work_path/extracted``, then run_refinement over them. Complete stages are not run again.

    ``responses`` are matched by the documents' file_id (see extraction.catalog_files); fields
    without one get their template description.
    """
    extracted = f"{work_path.rstrip('/')}/extracted"
    if not stage_done(spark, f"{extracted}/{EXTRACTION_LAST}"):
        runs.run_extraction_from_rows(endpoints, schema_rows, extracted, run_ts)
    files = spark.read.parquet(f"{extracted}/documents")
    return run_refinement(spark, files, responses, apis, work_path, run_ts, model)
