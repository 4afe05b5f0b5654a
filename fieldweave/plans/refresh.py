"""The described catalog as a stored table that new captures and responses bring up to date.

What arrives is logged in small pieces: each page as its folded fields, so that no page is ever
parsed again, schema rows and good responses as they are. A refresh works on the tables whose requests
it touches and reads only their parts of the logs. It stores tables that changed, and only these, as a
new release; a table's newest release counts. Logged pieces are facts that may be repeated, so a refresh
that stopped is simply run again, and readers see the former release until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldweave.operators import enhance
from fieldweave.operators.captures import with_scope
from fieldweave.operators.hierarchy import with_fields
from fieldweave.operators.requests import REQUEST_COLUMNS, TABLE_KEY, valid_requests
from fieldweave.plans import described
from fieldweave.plans import extraction as X
from fieldweave.plans.merge import read_batches, read_keyed_rows, wanted_buckets, write_batch, write_keyed_batch
from fieldweave.plans.runs import save_table, write_document_files
from fieldweave.sources.releases import complete_release, next_release, releases

# Files that each log gains with a refresh; choose it once per catalog.
BUCKETS = 16

FOLDED = "array<struct<name: string, original_name: string, field_type: string, description: string, hierarchy_level: int>>"
LOGS = {
    "requests": "endpoint_id bigint, api_id bigint, table_name string, url string, requested_at timestamp",
    "pages": f"endpoint_id bigint, attempt int, snapshot_id bigint, fields {FOLDED}",
    "rows": "endpoint_id bigint, attempt int, ord int, level int, name string, field_type string, description string",
    "responses": "endpoint_id bigint, field_pos int, attempt int, response string",
}
LABELS = "api_id bigint, label string"
TABLES = ("api_id bigint, table_name string, fields array<struct<pos: int, endpoint_id: bigint, name: string, original_field_name: string,"
          " field_type: string, description: string, hierarchy_level: int, enhanced_description: string, source: string, is_enhanced: boolean>>,"
          " changed_fields bigint")
DOCUMENTS = "file_id bigint, api_id bigint, table_name string, total_fields int, file_path string, body string"
DOCUMENT_FIELDS = ("name", "original_field_name", "field_type", "description", "hierarchy_level", "enhanced_description")


def _log(path: str, arrived: dict[str, DataFrame], release: str, buckets: int) -> None:
    for name, rows in arrived.items():
        write_keyed_batch(rows, f"{path}/{name}", release, "endpoint_id", buckets)


def _touched_tables(spark: SparkSession, path: str, requests: DataFrame, done: list[str]) -> DataFrame:
    """Tables with a request that something was logged for since the last complete release, and those of
    APIs whose label changed."""
    new = None
    # Before the first release every request is new itself, so the ids of what was logged for them add nothing.
    for name in LOGS if done else ("requests",):
        ids = (read_batches(spark, f"{path}/{name}", "endpoint_id bigint, bucket int").where(~F.col("batch").isin(done))
               .select("endpoint_id").distinct())
        new = ids if new is None else new.union(ids)
    labels = read_batches(spark, f"{path}/labels", LABELS).where(F.col("batch") > (done[-1] if done else ""))
    former = read_batches(spark, f"{path}/labels", LABELS).where(F.col("batch") == (done[-1] if done else ""))
    labels, former = labels.select("api_id", "label").distinct(), former.select("api_id", "label").distinct()
    relabelled = labels.exceptAll(former).union(former.exceptAll(labels)).select("api_id").distinct()
    by_label = requests.join(relabelled, "api_id", "left_semi") if done else requests.limit(0)
    return requests.join(new, "endpoint_id", "left_semi").union(by_label).select(*TABLE_KEY).distinct()


def _described_now(spark: SparkSession, path: str, requests: DataFrame, apis: DataFrame, max_attempts: int, buckets: int) -> DataFrame:
    """The described fields of the tables of ``requests``, from the logs."""
    wanted = wanted_buckets(requests, "endpoint_id", buckets)

    def logged(name: str) -> DataFrame:
        return read_keyed_rows(spark, f"{path}/{name}", requests, "endpoint_id", LOGS[name], buckets, wanted)

    by_attempt = logged("pages").groupBy("endpoint_id", "attempt").agg(F.min_by("fields", "snapshot_id").alias("fields"))
    pages = by_attempt.where("size(fields) > 0").groupBy("endpoint_id").agg(F.min_by("fields", "attempt").alias("fields"))
    rows = X.chosen_captures(requests, logged("rows"), max_attempts).select("endpoint_id", *TABLE_KEY, F.col("fields").cast(FOLDED).alias("fields"))
    found = pages.join(requests.select("endpoint_id", *TABLE_KEY), "endpoint_id").select(*rows.columns, F.lit(True).alias("from_pages")).union(
        rows.withColumn("from_pages", F.lit(False)))
    responses = logged("responses").withColumn("error", F.lit(None).cast("string"))
    return described.described_fields(described.table_fields(requests, found), responses, apis)


def _stored(spark: SparkSession, path: str, done: list[str]) -> DataFrame:
    return read_batches(spark, f"{path}/tables", TABLES).where(F.col("batch").isin(done))


def _current(stored: DataFrame) -> DataFrame:
    newest = stored.groupBy(*TABLE_KEY).agg(F.max_by(F.struct("fields", "batch"), "batch").alias("t"))
    return newest.select(*TABLE_KEY, "t.*").where("size(fields) > 0")


def _current_sizes(stored: DataFrame) -> DataFrame:
    """The number of fields (``_was``) of each current table; the fields themselves are neither read nor shuffled."""
    newest = stored.groupBy(*TABLE_KEY).agg(F.max_by(F.size("fields.pos"), "batch").alias("_was"))
    return newest.where("_was > 0")


def refresh_catalog(endpoints: DataFrame, snapshots: DataFrame, schema_rows: DataFrame, field_responses: DataFrame, apis: DataFrame,
                    path: str, run_ts: str, max_attempts: int = 3, buckets: int = BUCKETS) -> DataFrame:
    """Take newly arrived rows into the catalog at ``path``; the first refresh makes it.

    The result is that of ``described.build_described_catalog`` over all rows ever given, whatever their
    split and order. ``apis`` is the whole table. Tables that changed get a new JSON document (see
    ``current_documents``). Returns per table, before or after, its ``action`` ('added', 'removed',
    'rewritten' or 'kept'), ``total_fields`` and ``changed_fields`` (positions whose field differs).
    """
    spark = endpoints.sparkSession
    done = releases(spark, path)
    release = next_release(done)
    pages = with_fields(with_scope(X.page_captures(snapshots.where(F.col("attempt") <= max_attempts))))
    _log(path, {
        "requests": endpoints.select(*REQUEST_COLUMNS),
        "pages": pages.select("endpoint_id", "attempt", "snapshot_id", F.col("fields").cast(FOLDED).alias("fields")),
        "rows": schema_rows.select(*X.ROW_INPUT),
        "responses": field_responses.where(F.col("error").isNull() & (F.col("attempt") <= enhance.DEFAULT_MAX_ATTEMPTS))
        .select("endpoint_id", "field_pos", "attempt", "response"),
    }, release, buckets)
    write_batch(apis.select("api_id", "label"), f"{path}/labels", release)

    requests = valid_requests(read_batches(spark, f"{path}/requests", LOGS["requests"])).dropDuplicates(["endpoint_id"])
    requests = requests.join(_touched_tables(spark, path, requests, done), [*TABLE_KEY], "left_semi")
    requests = save_table(requests, f"{path}/touched", release)
    touched = requests.select(*TABLE_KEY).distinct()
    now = _described_now(spark, path, requests, apis, max_attempts, buckets)
    now = now.groupBy(*TABLE_KEY).agg(F.sort_array(F.collect_list(F.struct("pos", *(c for c in described.COLUMNS if c not in ("pos", *TABLE_KEY))))).alias("fields"))
    stored = _stored(spark, path, done)
    before = _current(stored.join(touched, [*TABLE_KEY], "left_semi"))
    nothing = F.expr("slice(fields, 1, 0)")
    both = touched.join(now, [*TABLE_KEY], "left").join(before.select(*TABLE_KEY, F.col("fields").alias("_was")), [*TABLE_KEY], "left").where(
        "fields IS NOT NULL OR _was IS NOT NULL").withColumn("fields", F.coalesce("fields", F.expr("slice(_was, 1, 0)"))).withColumn(
        "_was", F.coalesce("_was", nothing))
    differ = F.expr("size(filter(sequence(0, greatest(size(fields), size(_was)) - 1), i -> NOT (get(fields, i) <=> get(_was, i))))")
    write_batch(both.select(*TABLE_KEY, "fields", differ.cast("bigint").alias("changed_fields")).where("changed_fields > 0"), f"{path}/tables", release)

    changed = read_batches(spark, f"{path}/tables", TABLES).where(F.col("batch") == release)
    documents = described.table_documents(changed.select(*TABLE_KEY, F.inline("fields")), DOCUMENT_FIELDS, run_ts)
    write_batch(documents, f"{path}/documents", release)
    write_document_files(read_batches(spark, f"{path}/documents", DOCUMENTS).where(F.col("batch") == release), f"{path}/files/{release}")
    complete_release(spark, path, release)

    report = _current_sizes(stored).join(
        changed.select(*TABLE_KEY, F.size("fields").alias("_now"), "changed_fields"), [*TABLE_KEY], "full")
    action = (F.when(F.col("_now").isNull(), "kept").when(F.col("_was").isNull(), "added")
              .when(F.col("_now") == 0, "removed").otherwise("rewritten"))
    return report.select(*TABLE_KEY, action.alias("action"), F.coalesce("_now", "_was").cast("bigint").alias("total_fields"),
                         F.coalesce("changed_fields", F.lit(0)).cast("bigint").alias("changed_fields"))


def current_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The described fields of the last complete release (columns of build_described_catalog)."""
    return _current(_stored(spark, path, releases(spark, path))).select(*TABLE_KEY, F.inline("fields")).select(*described.COLUMNS)


def current_documents(spark: SparkSession, path: str) -> DataFrame:
    """The JSON document of each table of the last complete release: api_id, table_name, file and body.

    Files of replaced documents stay where they are, for readers that still use the former release.
    """
    written = read_batches(spark, f"{path}/documents", DOCUMENTS)
    return _current(_stored(spark, path, releases(spark, path))).select(*TABLE_KEY, "batch").join(written, [*TABLE_KEY, "batch"]).select(
        *TABLE_KEY, F.concat_ws("/", F.lit(f"{path.rstrip('/')}/files"), "batch", "file_path").alias("file"), "body")
