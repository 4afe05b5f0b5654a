"""Steps stored between operators."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from fieldweave.llm import components


def test_a_stored_step_leaves_no_shuffle_files(spark):
    def shuffled() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))

    before = shuffled()
    stored = components.store(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    until = time.monotonic() + 20
    while shuffled() > before and time.monotonic() < until:
        time.sleep(0.2)
    assert shuffled() <= before and stored.count() == 100
