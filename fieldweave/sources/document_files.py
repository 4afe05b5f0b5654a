"""Writing documents as files of their own (catalog documents, normalised and enhanced files).

The tasks write each document straight to its final name on the shared file system, so a file
costs one write and one rename. A repeated task replaces its files by equal ones.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files one task writes at most, so that the fixed cost of a file is spread over the tasks.
DOCUMENTS_PER_TASK = 2_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as returned by ``full_path``, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark resolves it to, for use outside of Spark."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def write_documents(docs: DataFrame, path: str) -> int:
    """Write each row's ``body`` as UTF-8 text to the file ``name`` under ``path``; returns the
    number of files. ``docs`` should be a stored table, as it is read twice (once to count it).

    ``name`` may hold folders; it never leads out of ``path``. Files of the same names are
    replaced, others in the folder stay. A file appears under its name only when it is complete.
    Rows with a null name or body are skipped.
    """
    docs = docs.select("name", "body").where("name IS NOT NULL AND body IS NOT NULL")
    spark, documents = docs.sparkSession, docs.count()
    root = full_path(spark, path)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(documents / DOCUMENTS_PER_TASK))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = file_system(root)
        made: set[str] = set()
        written = 0
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                target = folder + posixpath.normpath("/" + name)
                parent = posixpath.dirname(target)
                if parent not in made:
                    where.create_dir(parent)
                    made.add(parent)
                part = f"{parent}/_{uuid.uuid4().hex}.part"
                with where.open_output_stream(part) as out:
                    out.write(body.as_buffer())
                where.move(part, target)
                written += 1
        yield pa.RecordBatch.from_pydict({"written": [written]})

    if not documents:
        return 0
    return docs.repartition(min(tasks, documents)).mapInArrow(write, "written long").agg(F.sum("written")).first()[0]
