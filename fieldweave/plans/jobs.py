"""Ready-to-run jobs: each takes a session and the folder holding the input tables
(``{folder}/{table}.parquet``) and returns the result DataFrame, lazily.

These are the entry points a data team schedules; each composes the operators of the
library over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldweave.operators import audit, captures, enhance, metrics, normalize, requests
from fieldweave.operators.hierarchy import duplicate_rows, explode_fields, fold, with_fields
from fieldweave.plans import extraction as X
from fieldweave.sources import catalog_files as cf
from fieldweave.sources import html_pages as hp
from fieldweave.plans import described, dictionary, exports, load_schemas, refinement, refresh, reuse, runs, worklists
from fieldweave.session import work_dir
from fieldweave.sources.releases import releases
from fieldweave.sources.tables import read_table

# Run time stamped into written documents when the caller gives none.
DEFAULT_RUN_TS = "2026-07-01 00:00:00"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _captures(spark: SparkSession, folder: str) -> DataFrame:
    rows = _t(spark, folder, "schema_rows").select(*X.ROW_INPUT)
    return captures.collect_captures(rows)


# --- requests -------------------------------------------------------------------------

def valid_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.valid_requests(_t(spark, folder, "endpoints"))


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.rejected_requests(_t(spark, folder, "endpoints"))


def latest_request_per_table(spark: SparkSession, folder: str) -> DataFrame:
    return requests.latest_request_per_table(_t(spark, folder, "endpoints"))


# --- captures and the fold ------------------------------------------------------------

def content_mode_captures(spark: SparkSession, folder: str) -> DataFrame:
    return captures.content_mode_captures(_captures(spark, folder))


def content_scope_rows(spark: SparkSession, folder: str) -> DataFrame:
    return captures.content_scope_rows(_captures(spark, folder))


def pagination_free_rows(spark: SparkSession, folder: str) -> DataFrame:
    return captures.pagination_free_rows(_captures(spark, folder))


def hierarchical_fields(spark: SparkSession, folder: str) -> DataFrame:
    caps = with_fields(captures.with_scope(_captures(spark, folder)))
    out = explode_fields(caps, ["endpoint_id", "attempt", "content_mode"])
    return out.select("endpoint_id", "attempt", "pos", "name", "original_name", "field_type",
                      "description", "hierarchy_level", "content_mode")


def duplicate_prefixed_names(spark: SparkSession, folder: str) -> DataFrame:
    caps = fold(captures.with_scope(_captures(spark, folder)))
    return duplicate_rows(caps, ["endpoint_id", "attempt"])


def first_good_attempt(spark: SparkSession, folder: str) -> DataFrame:
    return X.first_good_attempt(_t(spark, folder, "endpoints"), _t(spark, folder, "schema_rows"))


def extract_catalog_from_rows(spark: SparkSession, folder: str, out_dir: str | None = None,
                              run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The extraction job over schema rows (see runs.run_extraction_from_rows); returns
    the written fields table. Without ``out_dir`` a fresh work folder is used."""
    out = out_dir or work_dir(spark, "extraction-rows")
    return runs.run_extraction_from_rows(_t(spark, folder, "endpoints"),
                                         _t(spark, folder, "schema_rows"), out, run_ts)["fields"]


def extract_single_endpoint(spark: SparkSession, folder: str, endpoint_id: int | None = None
                            ) -> DataFrame:
    """One endpoint's fields; without an id, the first valid endpoint that has schema rows."""
    endpoints = _t(spark, folder, "endpoints")
    if endpoint_id is None:
        rows = _t(spark, folder, "schema_rows").select("endpoint_id")
        first = (requests.valid_requests(endpoints).join(rows, "endpoint_id", "left_semi")
                 .agg(F.min("endpoint_id")).first()[0])
        endpoint_id = int(first) if first is not None else -1
    X.report_single_endpoint(spark, endpoints, endpoint_id)
    return X.extract_single_endpoint(endpoints, _t(spark, folder, "schema_rows"), endpoint_id)


def field_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields added, removed or retyped between each table's two latest requests with fields."""
    endpoints, rows = _t(spark, folder, "endpoints"), _t(spark, folder, "schema_rows")
    return X.field_list_changes(endpoints, X.chosen_captures(endpoints, rows))


def page_capture_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """How later good capture attempts of an endpoint compare with the chosen one."""
    return X.capture_consistency(_t(spark, folder, "endpoints"), _t(spark, folder, "schema_rows"))


def extraction_result(spark: SparkSession, folder: str) -> DataFrame:
    return X.extraction_result(_t(spark, folder, "endpoints"), _t(spark, folder, "schema_rows"))


def extraction_report(spark: SparkSession, folder: str) -> DataFrame:
    return X.extraction_report(extraction_result(spark, folder))


def extraction_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return X.extraction_success_rate(extraction_result(spark, folder))


def attempts_used(spark: SparkSession, folder: str) -> DataFrame:
    return X.attempts_used(_t(spark, folder, "endpoints"), _t(spark, folder, "schema_rows"))


def field_preview(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    caps = X.chosen_captures(_t(spark, folder, "endpoints"), _t(spark, folder, "schema_rows"))
    return X.field_preview(caps, n)


def assemble_catalog_docs(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS
                          ) -> DataFrame:
    return X.assemble_catalog_docs(_t(spark, folder, "endpoints"),
                                   _t(spark, folder, "schema_rows"), run_ts)


def write_catalog_docs(spark: SparkSession, folder: str, out_dir: str | None = None,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Write the assembled documents (one JSON file per table) and list what was written.
    Without ``out_dir`` a fresh folder under the session's work folder is used."""
    out = out_dir or work_dir(spark, "catalog-docs")
    return runs.save_catalog_docs(assemble_catalog_docs(spark, folder, run_ts), out).select(
        "api_id", "table_name", "total_fields")


# --- rendered pages -------------------------------------------------------------------

def parse_field_rows(spark: SparkSession, folder: str) -> DataFrame:
    return hp.parse_field_rows(_t(spark, folder, "snapshots"))


def parse_field_rows_self_first(spark: SparkSession, folder: str) -> DataFrame:
    return hp.parse_field_rows(_t(spark, folder, "snapshots"), self_first=True)


def row_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return hp.row_fingerprints(_t(spark, folder, "snapshots"))


def dedup_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return hp.dedup_by_fingerprint(hp.row_fingerprints(_t(spark, folder, "snapshots")))


def page_array_object_count(spark: SparkSession, folder: str) -> DataFrame:
    return hp.page_array_object_count(_t(spark, folder, "snapshots"))


def simple_field_names(spark: SparkSession, folder: str) -> DataFrame:
    return hp.simple_field_names(_t(spark, folder, "snapshots"))


def extract_catalog_from_pages(spark: SparkSession, folder: str, out_dir: str | None = None,
                               run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The extraction job over rendered pages (see runs.run_extraction_from_pages);
    returns the written fields table."""
    out = out_dir or work_dir(spark, "extraction-pages")
    return runs.run_extraction_from_pages(_t(spark, folder, "endpoints"),
                                          _t(spark, folder, "snapshots"), out, run_ts)["fields"]


# --- audits ---------------------------------------------------------------------------

def type_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return audit.type_histogram(_captures(spark, folder))


def unexpanded_objects(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unexpanded_objects(_captures(spark, folder))


def expansion_worklist(spark: SparkSession, folder: str,
                       cap: int = audit.DEFAULT_WORKLIST_CAP) -> DataFrame:
    return audit.expansion_worklist(_captures(spark, folder), cap)


def snapshot_gain(spark: SparkSession, folder: str) -> DataFrame:
    return audit.snapshot_gain(_captures(spark, folder))


def late_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.late_snapshots(_t(spark, folder, "snapshots"), _t(spark, folder, "endpoints"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.duplicate_deliveries({
        "snapshots": (_t(spark, folder, "snapshots"), ("snapshot_id",)),
        "schema_rows": (_t(spark, folder, "schema_rows"), ("endpoint_id", "attempt", "ord")),
        "responses": (_t(spark, folder, "responses"), ("file_id", "field_pos", "attempt")),
    })


def distinct_field_names_by_api(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.distinct_field_names_by_api(_t(spark, folder, "schema_rows"))


def snake_case_names(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.snake_case_names(_t(spark, folder, "schema_rows"))


# --- catalog files and normalisation --------------------------------------------------

def catalog_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    return cf.catalog_file_listing(_t(spark, folder, "catalog_files"))


def unsupported_files(spark: SparkSession, folder: str) -> DataFrame:
    return cf.unsupported_files(_t(spark, folder, "catalog_files"))


def catalog_load_errors(spark: SparkSession, folder: str) -> DataFrame:
    return cf.catalog_load_errors(_t(spark, folder, "catalog_files"))


def catalog_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cf.catalog_file_summary(_t(spark, folder, "catalog_files"))


def _first_file_name(files: DataFrame) -> str:
    first = files.agg(F.min_by(cf.file_name(F.col("file_path")), F.col("file_id"))).first()
    return first[0] or "catalog.json"


def select_catalog_file(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """One file by name; without a name, the name of the smallest file_id's file."""
    files = _t(spark, folder, "catalog_files")
    name = name or _first_file_name(files)
    cf.report_missing_file(files, name)
    return cf.select_catalog_file(files, name)


def normalize_catalog_files(spark: SparkSession, folder: str, out_dir: str | None = None,
                            run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The normalisation job (see runs.run_normalization); returns the written per-file
    status table."""
    out = out_dir or work_dir(spark, "normalization")
    return runs.run_normalization(_t(spark, folder, "catalog_files"), out,
                                  run_ts)["normalize_catalog_files"]


def normalized_fields(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalized_fields(normalize.normalized_docs(_t(spark, folder, "catalog_files")))


def name_changes(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.name_changes(normalized_fields(spark, folder))


def normalized_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """snake_case names that several original names of one document map to."""
    return normalize.name_collisions(normalized_fields(spark, folder))


def normalization_summary(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalization_summary(_t(spark, folder, "catalog_files"))


def name_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.name_mapping(normalized_fields(spark, folder))


def normalization_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalization_run_summary(_t(spark, folder, "catalog_files"))


# --- enhancement ----------------------------------------------------------------------

def _enhancement_inputs(spark: SparkSession, folder: str):
    return (_t(spark, folder, "catalog_files"), _t(spark, folder, "responses"),
            _t(spark, folder, "apis"))


def enhanced_fields(spark: SparkSession, folder: str) -> DataFrame:
    files, responses, apis = _enhancement_inputs(spark, folder)
    return enhance.enhanced_fields(files, responses, apis)


def _run_enhancement(spark: SparkSession, folder: str, out_dir: str | None, run_ts: str,
                     model: str = enhance.DEFAULT_MODEL) -> dict[str, DataFrame]:
    files, responses, apis = _enhancement_inputs(spark, folder)
    out = out_dir or work_dir(spark, "enhancement")
    return runs.run_enhancement(files, responses, apis, out, run_ts, model)


def enhance_catalog_files(spark: SparkSession, folder: str, out_dir: str | None = None,
                          run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The enhancement job over the export files (see runs.run_enhancement); returns the
    written field table."""
    fields = _run_enhancement(spark, folder, out_dir, run_ts)["fields"]
    return fields.select(*enhance.ENHANCED_COLUMNS)


def field_prompts(spark: SparkSession, folder: str) -> DataFrame:
    files, _, apis = _enhancement_inputs(spark, folder)
    fields = enhance.catalog_fields(enhance.enhancement_docs(files, apis))
    return enhance.with_prompt(fields).select("file_id", "field_pos", "prompt")


def fallback_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    files, _, apis = _enhancement_inputs(spark, folder)
    fields = enhance.catalog_fields(enhance.enhancement_docs(files, apis))
    return enhance.with_fallback(fields).select("file_id", "field_pos", "fallback")


def first_good_response(spark: SparkSession, folder: str) -> DataFrame:
    return enhance.first_good_response(_t(spark, folder, "responses")).select(
        "file_id", "field_pos", "attempt", "response", "all_failed")


def attach_responses(spark: SparkSession, folder: str) -> DataFrame:
    return enhanced_fields(spark, folder).select(
        "file_id", "field_pos", "has_response", "all_failed", "response")


def guarded_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return enhanced_fields(spark, folder).select(
        "file_id", "field_pos", "enhanced_description", "source")


def enhancement_scores(spark: SparkSession, folder: str) -> DataFrame:
    return enhanced_fields(spark, folder).select("file_id", "field_pos", "is_enhanced")


def fallback_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return enhanced_fields(spark, folder).select("file_id", "field_pos", "reason")


def enhance_errors(spark: SparkSession, folder: str) -> DataFrame:
    return enhance.enhance_errors(normalize.normalized_docs(_t(spark, folder, "catalog_files")))


def enhanced_docs(spark: SparkSession, folder: str, out_dir: str | None = None,
                  run_ts: str = DEFAULT_RUN_TS, model: str = enhance.DEFAULT_MODEL) -> DataFrame:
    """The enhanced documents as the enhancement job writes them (one JSON file per
    document with the '_enhanced' stem); returns the written document table."""
    return _run_enhancement(spark, folder, out_dir, run_ts, model)["enhanced_docs"]


def enhancement_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    files, responses, apis = _enhancement_inputs(spark, folder)
    fields = enhance.catalog_fields(enhance.enhancement_docs(files, apis), empty_docs=True)
    return enhance.enhancement_run_summary(enhance.guarded(
        enhance.attach_responses(fields, enhance.first_good_response(responses))))


def run_advice(spark: SparkSession, folder: str) -> DataFrame:
    files, responses, apis = _enhancement_inputs(spark, folder)
    return enhance.run_advice(enhance.enhanced_fields(files, responses, apis), responses)


def failed_files(spark: SparkSession, folder: str) -> DataFrame:
    return enhance.failed_files(_t(spark, folder, "catalog_files"))


def enhancement_quality_by_api(spark: SparkSession, folder: str) -> DataFrame:
    return enhance.enhancement_quality_by_api(enhanced_fields(spark, folder))


def response_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return enhance.response_latency_quantiles(_t(spark, folder, "responses"),
                                              _t(spark, folder, "catalog_files"))


def extract_and_enhance_catalog(spark: SparkSession, folder: str, work: str | None = None,
                                run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The whole catalog build from captured schema rows: extract, normalise and describe the
    fields, each stage persisted under ``work`` (resumed when already there)."""
    _, responses, apis = _enhancement_inputs(spark, folder)
    return refinement.build_catalog(spark, _t(spark, folder, "endpoints"), _t(spark, folder, "schema_rows"),
                                    responses, apis, work or work_dir(spark, "catalog"), run_ts)


def normalize_and_enhance_catalog(spark: SparkSession, folder: str, work: str | None = None,
                                  run_ts: str = DEFAULT_RUN_TS, name: str | None = None) -> DataFrame:
    """Both refinement stages, persisted under ``work`` (resumed when already there), for all
    catalog files or only those called ``name``."""
    files, responses, apis = _enhancement_inputs(spark, folder)
    if name is not None:
        cf.report_missing_file(files, name)
        files = cf.files_named(files, name)
    return refinement.run_refinement(spark, files, responses, apis,
                                     work or work_dir(spark, "refinement"), run_ts)


# --- the described catalog ------------------------------------------------------------

def _found_fields(spark: SparkSession, folder: str) -> DataFrame:
    return described.found_fields(*(_t(spark, folder, t) for t in ("endpoints", "snapshots", "schema_rows")))


def build_described_catalog(spark: SparkSession, folder: str, out_dir: str | None = None,
                            run_ts: str = DEFAULT_RUN_TS, resume: bool = False) -> DataFrame:
    """Extract, normalise and describe the fields of all requested tables (see
    described.build_described_catalog); returns the written fields."""
    inputs = (_t(spark, folder, t) for t in ("endpoints", "snapshots", "schema_rows", "field_responses", "apis"))
    return described.build_described_catalog(*inputs, out_dir or work_dir(spark, "described-catalog"), run_ts, resume)


def refresh_described_catalog(spark: SparkSession, folder: str, since: str = "2026-03-01 00:00:00", path: str | None = None,
                              run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Bring the described catalog at ``path`` up to date with the rows that arrived at ``since`` or later,
    and report what changed (see refresh.refresh_catalog). A catalog that does not exist is first
    built from the earlier rows."""
    path = path or work_dir(spark, "refreshed-catalog")
    arrival = {"endpoints": "requested_at", "snapshots": "ingested_at", "schema_rows": "captured_at", "field_responses": "received_at"}

    def arrived(earlier: bool) -> list[DataFrame]:
        new = {t: F.coalesce(F.col(time) >= F.to_timestamp(F.lit(since)), F.lit(True)) for t, time in arrival.items()}
        return [*(_t(spark, folder, t).where(~n if earlier else n) for t, n in new.items()), _t(spark, folder, "apis")]

    if not releases(spark, path):
        refresh.refresh_catalog(*arrived(earlier=True), path, run_ts)
    return refresh.refresh_catalog(*arrived(earlier=False), path, run_ts)


def field_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Field names with different types in different tables of one API."""
    return described.field_type_conflicts(described.table_fields(_t(spark, folder, "endpoints"), _found_fields(spark, folder)))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per API, how many requested tables were extracted, exported and described."""
    apis, endpoints = _t(spark, folder, "apis"), _t(spark, folder, "endpoints")
    fields = described.described_fields(described.table_fields(endpoints, _found_fields(spark, folder)),
                                        _t(spark, folder, "field_responses"), apis)
    return described.catalog_coverage(apis, endpoints, fields, _t(spark, folder, "table_exports"))


def recapture_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Requested tables whose page the crawler must capture again."""
    inputs = (_t(spark, folder, t) for t in ("endpoints", "snapshots", "schema_rows"))
    return worklists.recapture_worklist(*inputs, _found_fields(spark, folder))


def continue_expansion_worklist(spark: SparkSession, folder: str, path: str | None = None, batch_id: str = "0") -> DataFrame:
    """Collapsed objects that the crawler must open, once each over all captures of a page. The lists kept
    at ``path`` are continued with the captures they don't hold yet."""
    return worklists.continue_expansion_worklist(_t(spark, folder, "snapshots"), path or work_dir(spark, "expansion-worklist"), batch_id)


def description_call_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Description generator calls still to be made."""
    return worklists.description_call_worklist(*_enhancement_inputs(spark, folder))


def sync_table_exports(spark: SparkSession, folder: str, out_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the current table documents and report how the exported ones differ (see exports)."""
    endpoints = _t(spark, folder, "endpoints")
    return exports.sync_table_exports(endpoints, described.table_fields(endpoints, _found_fields(spark, folder)), _t(spark, folder, "table_exports"),
                                      out_dir or work_dir(spark, "table-exports"), run_ts)


def publish_data_dictionary(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the described catalog and publish it as CSV files, one per API."""
    out = out_dir or work_dir(spark, "data-dictionary")
    return dictionary.publish_data_dictionary(build_described_catalog(spark, folder, f"{out}/catalog"), out)


def table_load_schemas(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the described catalog and write a nested schema for each table's JSON records (see
    load_schemas.write_load_schemas)."""
    out = out_dir or work_dir(spark, "load-schemas")
    fields = build_described_catalog(spark, folder, f"{out}/catalog")
    return load_schemas.write_load_schemas(spark.read.parquet(f"{out}/catalog/extracted/fields"), fields, out)


def reuse_paid_descriptions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Answers of earlier generator calls for fields whose equal request is still open."""
    files, responses, apis = _enhancement_inputs(spark, folder)
    return reuse.reuse_paid_descriptions(_t(spark, folder, "endpoints"), _found_fields(spark, folder), _t(spark, folder, "field_responses"),
                                         files, responses, apis, out_dir or work_dir(spark, "reused-descriptions"))


def refine_single_file(spark: SparkSession, folder: str, name: str | None = None, out_dir: str | None = None,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Normalise and describe the catalog files called ``name`` and save their documents (see
    refinement.refine_files); without a name, that of the smallest file_id."""
    files, responses, apis = _enhancement_inputs(spark, folder)
    name = name or _first_file_name(files)
    cf.report_missing_file(files, name)
    return refinement.refine_files(cf.files_named(files, name), responses, apis, out_dir or work_dir(spark, "single-file"), run_ts)
