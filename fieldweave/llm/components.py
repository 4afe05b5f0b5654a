"""Steps that several operators share: stored tables, samples, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldweave.session import work_dir

# Whether Spark drops a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and read it back: later steps, and
    tasks repeated after an executor is lost, start from the files.

    What was shuffled for it is dropped once it is written, so the disk holds the shuffles of one
    step at a time, not those of all steps so far."""
    spark = df.sparkSession
    path, before = work_dir(spark, name), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def sampled(rows: int, of: int, *columns: str) -> Column:
    """True for about ``rows`` of ``of`` rows, chosen by a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 50)) < int(min(1.0, rows / max(1, of)) * (1 << 50))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row (node, component) for each node that has a link to another.

    ``component`` is the smallest node reachable. Large-star and small-star steps take turns:
    every node's neighbours are tied to the smallest of them until only stars are left, after
    about log(n) turns. Minima are aggregated before the shuffle and stored before they are joined
    back, so that Spark can spread the links of one node over several tasks. Each turn's links are
    written out, so a lost executor repeats no earlier turn.
    Links with a null end are ignored.
    """
    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a is not null and b is not null and a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        low = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest")
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = store(large.groupBy("a").agg(F.min("b").alias("low")), "smallest")
        small = large.join(low, "a").where("b <> low").select("b", "low")
        links = store(small.union(low).distinct().toDF("a", "b"), "links")
