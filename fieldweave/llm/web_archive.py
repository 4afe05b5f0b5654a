"""Web archives: WARC files compressed record by record with a Zstandard dictionary of their own."""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import store
from fieldweave.llm.textarrays import text_blocks
from fieldweave.session import work_dir
from fieldweave.sources.document_files import file_system, full_path

SKIPPABLE = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that points to the ``original`` page's record and
    repeats only the HTTP header."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if original is None else http
    head = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": record_id(page_id),
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if original is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = record_id(original)
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "WARC/1.1\r\n{}\r\n\r\n".format("\r\n".join(f"{k}: {v}" for k, v in head.items())).encode() + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for records like these; too few to train on serve as one themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[bytes]:
        for batch in text_blocks(batches, "html"):
            for row in batch.to_pylist():
                yield warc_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["original"], date)

    rest, first, size = records(), [], 0
    for record in rest:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    # Each attempt of a task has a file of its own; only files of finished tasks are listed.
    name = f"part-{TaskContext.get().partitionId():05d}-{TaskContext.get().taskAttemptId()}.warc.zst"
    where, path = file_system(folder)
    where.create_dir(path)
    dictionary = train_dictionary(first)
    raw = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    with where.open_output_stream(f"{path}/{name}") as out:
        out.write(SKIPPABLE.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw)
        for source in (first, rest):
            for record in source:
                out.write(compressor.compress(record))
                count += 1
    yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [count]})


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", revisit_bytes: int = 0) -> DataFrame:
    """Write one WARC record per page to ``folder`` and list the files: (file, records).

    Takes (page_id, url, html); other columns are ignored, a null html is an empty payload. Of the
    pages with equal payloads of at least ``revisit_bytes`` bytes, that with the smallest page_id is
    archived as a response; the others are revisits of it. Each task writes one file: a Zstandard
    dictionary built from its first records stands in a skippable frame at the start, and each
    record is a frame of its own, so a reader can start at any record. Every executor must reach
    ``folder`` (a path or URI of a shared file system).
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    digests = pages.where(F.octet_length("html") >= revisit_bytes).select("page_id", "digest")
    # Stored before it is joined back, so that Spark can spread the copies of one page over several tasks.
    first = store(digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"), "first-copies")
    revisits = digests.join(first, "digest").where("page_id <> original").select("page_id", "digest", "original").distinct()
    return store(pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        partial(_write, folder=full_path(pages.sparkSession, folder), date=date), "file string, records long"), "archive-files")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The fields of ``RECORDS`` for each WARC record of an uncompressed stream."""
    def header() -> dict[str, str]:
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    while stream.readline():
        head = header()
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        page, original = (int(n) if (n := head.get(k, "").strip("<>").rpartition(":")[2]) else None
                          for k in ("warc-record-id", "warc-refers-to"))
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response":
            if base32_sha1(payload) != digest:
                raise ValueError(f"payload of record {head['warc-record-id']} does not match its digest")
            length = len(payload)
        else:
            length, payload = int(http.lower().partition(b"content-length:")[2].split()[0]), None
        yield page, head.get("warc-target-uri"), head["warc-type"], original, length, digest, payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORDS.split(", "))])
    for batch in batches:
        for file in batch["file"].to_pylist():
            where, path = file_system(file)
            with where.open_input_stream(path) as source:
                size = int.from_bytes(source.read(8)[4:], "little")
                dictionary = zstandard.ZstdCompressionDict(source.read(size))
                plain = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
                rows, held = [], 0
                for row in parse_records(io.BufferedReader(plain, 1 << 20)):
                    rows.append(row)
                    held += row[4]
                    if held > 1 << 22 or len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archive ``files`` (column file), a file at a time, digests checked."""
    n = max(1, files.count())
    return files.select("file").repartition(n).mapInArrow(_read, RECORDS)


def archive_folder(pages: DataFrame) -> str:
    """A new shared folder for the archives of one run."""
    return work_dir(pages.sparkSession, "archives")
