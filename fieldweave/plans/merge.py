"""Idempotent batch merges into a persistent Parquet table (merge-on-read).

Plain Parquet has no MERGE. A merged table is kept as one folder per merged batch,
``{path}/batch=<id>``; merging a batch (re)writes only its own folder, so merging the same
batch twice changes nothing and a crashed merge is simply repeated. Reading the table
resolves every key with an order-independent rule (the latest version, or the best
candidate), so the result does not depend on the order in which batches arrived.
Compaction writes the resolved table as the single batch ``COMPACTED`` of a new folder, which
takes the old one's place for readers and later merges and keeps reads cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"

# Batch of a compacted table; older than every other one.
COMPACTED = -1


def write_batch(df: DataFrame, path: str, batch_id: str | int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path`` (replacing that batch only)."""
    (df.withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of the table (with the ``batch`` column, a string); none before the first merge."""
    schema = f"{schema}, {BATCH_COLUMN} string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(path)


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Rows of each key's greatest ``order`` value (all rows sharing it are kept)."""
    w = Window.partitionBy(*key)
    return (df.withColumn("_best", F.max(F.struct(*order)).over(w))
            .where(F.struct(*order) == F.col("_best")).drop("_best"))


# Hash buckets of a keyed log: a reader of some keys lists only their buckets' folders.
LOG_BUCKETS = 64
BUCKET_COLUMN = "bucket"


def bucket_of(key: str, buckets: int):
    """Bucket of a key column: 0 .. buckets - 1."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_keyed_batch(df: DataFrame, path: str, batch_id: str | int, key: str,
                      buckets: int = LOG_BUCKETS) -> None:
    """Write ``df`` as batch ``batch_id`` of a log partitioned by the bucket of ``key`` and
    by batch (``{path}/bucket=<b>/batch=<id>``); a repeated batch replaces only itself.
    Each bucket is written by one task, so a batch adds one file per bucket it holds; choose
    ``buckets`` once per log, at least as many as tasks should write."""
    (df.withColumn(BUCKET_COLUMN, bucket_of(key, buckets)).withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
     .repartition(buckets, BUCKET_COLUMN).sortWithinPartitions(BUCKET_COLUMN)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN, BATCH_COLUMN).parquet(path))


def wanted_buckets(keys: DataFrame, key: str, buckets: int = LOG_BUCKETS) -> list[int]:
    """Buckets of the wanted keys: at most ``buckets`` small integers reach the driver."""
    return sorted(r[0] for r in keys.select(bucket_of(key, buckets).alias("b")).distinct().collect())


def read_keyed_rows(spark: SparkSession, path: str, keys: DataFrame, key: str, schema: str,
                    buckets: int = LOG_BUCKETS, wanted: list[int] | None = None) -> DataFrame:
    """Rows of a keyed log whose ``key`` is in ``keys``, over every batch.

    The buckets of the wanted keys are computed first; only those buckets' folders are listed
    and read, so the cost of a micro-batch follows the keys it touches, not the size of the
    whole log. A caller that reads several logs by the same keys gives their ``wanted_buckets``.
    """
    wanted = wanted_buckets(keys, key, buckets) if wanted is None else wanted
    folders = [f"{path.rstrip('/')}/{BUCKET_COLUMN}={b}" for b in wanted]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    log = (spark.read.option("basePath", path)
           .schema(f"{schema}, {BUCKET_COLUMN} int, {BATCH_COLUMN} string").parquet(*folders))
    return (log.join(keys.select(key), key, "left_semi").drop(BATCH_COLUMN, BUCKET_COLUMN))
