"""Scheduled catalog jobs: each one computes a stage, persists its outputs under one
output folder and reports on the run.

Every output is written with ``mode('overwrite')``, so running a job again over the same
input replaces its outputs and never appends. The main table of each job is written first
and the later outputs are derived from the written table (not from the lineage again), so
the expensive part - parsing pages, folding captures, parsing documents - runs once per job.
Reports are tables as well; only their one-row totals reach the driver's log.

Layout under ``out``:
  extraction   rejected_requests/  fields/  documents/  extraction_report/
               catalog/<api_id>/<table_name>.json
  normalisation per_file/  documents/ (file_id, api_id, file_path, status, body)
               normalize_catalog_files/  load_errors/  unsupported_files/  normalization_run_summary/
               files/<path of the export file>
  enhancement  fields/  enhanced_docs/  documents/  failed_files/  enhancement_run_summary/
               run_advice/  files/<path of the export file, with the stem _enhanced>
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.operators import enhance, normalize
from fieldweave.operators.requests import latest_request_per_table, rejected_requests
from fieldweave.plans import extraction as X
from fieldweave.sources import catalog_files as cf
from fieldweave.sources.document_files import write_documents

log = logging.getLogger(__name__)


def _path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def save_table(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``out`` (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(_path(out, name))
    return df.sparkSession.read.parquet(_path(out, name))


def _log_one_row(df: DataFrame, what: str) -> None:
    row = df.first()
    log.info("%s: %s", what, row.asDict() if row is not None else None)


def write_document_files(docs: DataFrame, path: str) -> None:
    """Write each document of a stored table (file_path, body) to its ``file_path`` under ``path``."""
    name = F.regexp_replace("file_path", "^[A-Za-z][A-Za-z0-9+.-]*:/+", "")
    write_documents(docs.select(name.alias("name"), "body"), path)


def save_catalog_docs(docs: DataFrame, out: str) -> DataFrame:
    """Store catalog documents as the table ``documents`` under ``out`` (see extraction.catalog_files)
    and each one as a JSON file in the folder ``catalog``; returns the table."""
    stored = save_table(X.catalog_files(docs), out, "documents")
    write_document_files(stored, _path(out, "catalog"))
    return stored


# --- extraction -----------------------------------------------------------------------

def _finish_extraction(endpoints: DataFrame, fields: DataFrame, out: str, run_ts: str
                       ) -> dict[str, DataFrame]:
    """Catalog documents and the report, from the written fields table."""
    latest = latest_request_per_table(endpoints).select("endpoint_id", "api_id", "table_name")
    per_endpoint = fields.groupBy("endpoint_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "pos", "name", "description", "field_type", "original_name", "hierarchy_level")))
        .alias("_f"))
    docs = latest.join(per_endpoint, "endpoint_id").select(
        "api_id", "table_name",
        F.date_format(F.to_timestamp(F.lit(run_ts)), X.EXTRACTION_DATE_FORMAT)
        .alias("extraction_date"),
        F.size("_f").cast("int").alias("total_fields"),
        F.transform("_f", lambda f: F.struct(
            f["name"].alias("name"), f["description"].alias("description"),
            f["field_type"].alias("field_type"), f["original_name"].alias("original_name"),
            f["hierarchy_level"].alias("hierarchy_level"))).alias("fields"))
    written = save_catalog_docs(docs, out)

    counts = fields.groupBy("endpoint_id").agg(F.count("*").alias("_n"))
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    result = (latest_request_per_table(endpoints).join(counts, "endpoint_id", "left")
              .select("api_id", "table_name", "endpoint_id", total.alias("total_fields"),
                      F.when(total > 0, "ok").otherwise("failed").alias("status")))
    report = save_table(X.extraction_report(result), out, "extraction_report")
    total = report.where("status IS NULL AND api_id IS NULL AND ok_tables IS NOT NULL").first()
    print(f"Extracted {total.total_fields} fields of {total.ok_tables} tables; report: {_path(out, 'extraction_report')}")
    return {"fields": fields, "catalog": written, "extraction_report": report}


def run_extraction_from_rows(endpoints: DataFrame, schema_rows: DataFrame, out: str,
                             run_ts: str, max_attempts: int = 3) -> dict[str, DataFrame]:
    """Extraction job over captured schema rows: record rejected requests, write the
    fields table, one JSON catalog document per (api_id, table_name) and the report.
    Returns the written tables: fields, catalog (what was written), extraction_report,
    rejected_requests."""
    rejected = save_table(rejected_requests(endpoints), out, "rejected_requests")
    fields = save_table(X.extract_catalog_from_rows(endpoints, schema_rows, max_attempts), out, "fields")
    return {**_finish_extraction(endpoints, fields, out, run_ts), "rejected_requests": rejected}


def run_extraction_from_pages(endpoints: DataFrame, snapshots: DataFrame, out: str,
                              run_ts: str, max_attempts: int = 3) -> dict[str, DataFrame]:
    """Extraction job over rendered page snapshots: every snapshot is parsed once (in the
    fields table's job); then as run_extraction_from_rows, with the same tables."""
    rejected = save_table(rejected_requests(endpoints), out, "rejected_requests")
    fields = save_table(X.extract_catalog_from_pages(endpoints, snapshots, max_attempts), out, "fields")
    return {**_finish_extraction(endpoints, fields, out, run_ts), "rejected_requests": rejected}


# --- normalisation --------------------------------------------------------------------

def run_normalization(files: DataFrame, out: str, run_ts: str,
                      export_files: bool = True) -> dict[str, DataFrame]:
    """Normalisation job over an export folder's files: every loadable JSON document is
    written back (renamed fields with their original name and a summary for 'ok',
    stamped for 'no_fields', unchanged for 'error'), malformed files are listed as errors,
    falsy ones skipped, other extensions reported, and the run summary written.

    Returns the written tables: documents (file_id, api_id, file_path, status, body - the
    input of the enhancement job), normalize_catalog_files, load_errors,
    unsupported_files, normalization_run_summary.
    """
    # One parse of every file; all outputs are read from the per-file table written here.
    docs = normalize.with_summary(normalize.normalized_docs(files, include_all=True))
    per_file = save_table(normalize.with_written_json(docs, run_ts).select(
        "file_id", "api_id", "file_path", "listed", "load_status", *normalize.NORMALIZE_COLUMNS[2:],
        F.col("json").alias("body")), out, "per_file")
    good = per_file.where(F.col("load_status") == "good")
    written = save_table(good.select("file_id", "api_id", "file_path", "status", "body"),
                    out, "documents")
    if export_files:
        write_document_files(written, _path(out, "files"))
    result = save_table(good.select(*normalize.NORMALIZE_COLUMNS), out, "normalize_catalog_files")
    errors = save_table(per_file.where(F.col("load_status") == "malformed")
                   .select("file_id", "file_path", "load_status"), out, "load_errors")
    unsupported = save_table(cf.unsupported_files(per_file.where(~F.col("listed"))),
                        out, "unsupported_files")
    summary = save_table(normalize.run_summary(per_file), out, "normalization_run_summary")
    _log_one_row(summary, "normalisation run")
    return {"documents": written, "normalize_catalog_files": result, "load_errors": errors,
            "unsupported_files": unsupported, "normalization_run_summary": summary}


# --- enhancement ----------------------------------------------------------------------

def run_enhancement(files: DataFrame, responses: DataFrame, apis: DataFrame, out: str,
                    run_ts: str, model: str = enhance.DEFAULT_MODEL,
                    export_files: bool = True, earlier_failures: DataFrame | None = None
                    ) -> dict[str, DataFrame]:
    """Enhancement job over catalog documents (export files or normalised documents):
    write the enhanced field table, one enhanced document per file (closed top-level keys,
    dates stamped from ``run_ts``, '_enhanced' file stem), the failed files (plus
    ``earlier_failures`` of a previous stage), the run summary and the advice.

    Returns the written tables: fields (every enhancement column), enhanced_docs,
    documents, failed_files, enhancement_run_summary, run_advice.
    """
    # One parse of every document, written with its VARIANT values; every later step
    # (fields, documents, failed files) reads this table instead of parsing again.
    parsed = save_table(normalize.normalized_docs(files, include_all=True).drop("body"), out, "parsed")
    docs = enhance.enhancement_docs_of(parsed, apis)
    fields = enhance.guarded(enhance.attach_responses(
        enhance.catalog_fields(docs), enhance.first_good_response(responses)))
    stored = save_table(fields, out, "fields")
    edocs = save_table(enhance.enhanced_docs(docs, stored, model), out, "enhanced_docs")
    paths = files.select("file_id", enhanced_file_path(F.col("file_path")).alias("file_path"))
    documents = save_table(enhance.enhanced_docs_json(edocs, run_ts).join(paths, "file_id")
                      .select("file_id", "file_path", F.col("json").alias("body")),
                      out, "documents")
    if export_files:
        write_document_files(documents, _path(out, "files"))
    failures = enhance.failed_files_of(parsed)
    if earlier_failures is not None:
        failures = earlier_failures.unionByName(failures)
    failed = save_table(failures, out, "failed_files")
    summary = save_table(enhance.enhancement_run_summary(
        edocs.select("file_id").join(stored, "file_id", "left")), out, "enhancement_run_summary")
    _log_one_row(summary.where(F.col("file_id").isNull()), "enhancement run")
    advice = save_table(enhance.run_advice(stored, responses), out, "run_advice")
    _log_one_row(advice, "enhancement advice")
    return {"fields": stored, "enhanced_docs": edocs, "documents": documents,
            "failed_files": failed, "enhancement_run_summary": summary, "run_advice": advice}


def enhanced_file_path(path):
    """Output name of an enhanced document: the file stem gets '_enhanced'."""
    return F.regexp_replace(path, r"\.json$", "_enhanced.json")
