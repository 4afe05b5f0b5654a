"""Removal of lines that many documents share, kept up to date as documents come and go.

A table holds the exact number of documents of each line. Lines of too many documents are also in
cuckoo filters, one for each shard of the lines. The filters are small enough to test every line of a
corpus where it is read, and unlike Bloom filters they forget a line again when documents are deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import store
from fieldweave.llm.textarrays import LOWER, SPACE, SpanHash, mix, text_blocks, utf8

# Lines of one filter; it takes about 6 bytes for each.
SHARD_LINES = 1 << 18
# Filters up to this size in all are sent to every task. Larger ones are not: lines are then joined.
SCREEN_BYTES = 64 << 20
SLOTS = 4
FILTERS = "shard int, cells binary"

# Another order of the byte values, for a second hash that is independent of the first.
OTHER = np.random.default_rng(7).permutation(256).astype(np.uint8)


class CuckooFilter:
    """A set of lines, each a pair of hashes, in buckets of four 32-bit marks. Never misses a member
    and takes one in about 500 million others for one."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, SLOTS)

    @classmethod
    def sized(cls, lines: int) -> CuckooFilter:
        """An empty filter with room for ``lines``."""
        return cls(np.zeros(SLOTS << max(6, int(np.ceil(np.log2(max(1, lines) / SLOTS / 0.8)))), np.uint32))

    def _other(self, at: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return at ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = np.maximum((checks.view(np.uint64) >> np.uint64(32)).astype(np.uint32), np.uint32(1))
        at = (keys.view(np.uint64) & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return marks, at, self._other(at, marks)

    def __contains__(self, line: tuple[int, int]) -> bool:
        return bool(self.has(np.array(line[:1]), np.array(line[1:]))[0])

    def has(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        marks, at, other = self._places(keys, checks)
        return ((self.cells[at] == marks[:, None]) | (self.cells[other] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray, checks: np.ndarray) -> bool:
        """Add lines that are not in the filter. False if it is too full; it is then of no use."""
        marks, at, _ = self._places(keys, checks)
        rng = np.random.default_rng(0)
        for _ in range(1000):
            if not len(marks):
                return True
            # Each turn, one newcomer enters each bucket. From a full bucket it drives out another mark.
            _, now = np.unique(at, return_index=True)
            spot, new = at[now], marks[now]
            free = self.cells[spot] == 0
            full = ~free.any(axis=1)
            slot = np.where(full, rng.integers(0, SLOTS, len(now)), free.argmax(axis=1))
            driven = self.cells[spot, slot][full]
            self.cells[spot, slot] = new
            marks = np.concatenate([np.delete(marks, now), driven])
            at = np.concatenate([np.delete(at, now), self._other(spot[full], driven)])
        return False

    def delete(self, keys: np.ndarray, checks: np.ndarray) -> None:
        """Remove lines that are in the filter."""
        for mark, *places in zip(*self._places(keys, checks)):
            bucket = next(p for p in places if mark in self.cells[p])
            self.cells[bucket, np.flatnonzero(self.cells[bucket] == mark)[0]] = 0


def lines_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's lines: their text, whether they are more than white space, and two hashes of the
    line in lower case without white space around it."""
    data, bounds = utf8(column)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    row = np.repeat(np.arange(len(column)), 1 + np.diff(np.searchsorted(breaks, bounds)))
    solid = np.flatnonzero(~SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = last > first
    hashes = np.zeros((2, len(starts)), np.int64)
    if full.any():
        begin, stop = solid[first[full]], solid[last[full] - 1] + 1
        lower = LOWER[data]
        hashes[0, full] = SpanHash(lower)(begin, stop).view(np.int64)
        hashes[1, full] = SpanHash(OTHER[lower])(begin, stop).view(np.int64)
    return row, full, *hashes


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines and the number of a block's documents that hold them."""
    for batch in text_blocks(batches):
        row, full, keys, checks = lines_of(batch["text"])
        lines = np.stack([keys, checks, row])[:, full]
        lines = lines[:, np.lexsort(lines[::-1])]
        same = (lines[:2, 1:] == lines[:2, :-1]).all(axis=0)
        new_line = np.append(True, ~same)[:lines.shape[1]]
        new_text = new_line | np.append(True, lines[2, 1:] != lines[2, :-1])[:lines.shape[1]]
        at = np.flatnonzero(new_line)
        docs = np.add.reduceat(new_text.astype(np.int64), at) if len(at) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(lines[0, at]), pa.array(lines[1, at]), pa.array(docs)], ["key", "check", "docs"])


def line_counts(docs: DataFrame) -> DataFrame:
    """The number of documents of each line (key, check, docs)."""
    counts = docs.select("text").mapInArrow(_counted, "key long, check long, docs long")
    return counts.groupBy("key", "check").agg(F.sum("docs").alias("docs"))


@dataclass(frozen=True)
class LineIndex:
    """How many documents hold each line, and filters of the lines that ``min_docs`` or more hold.

    Stored tables; a change makes a new index and leaves this one as it is.
    """

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int
    shard_lines: int


def shard_of(shards: int) -> Column:
    return F.pmod(F.shiftrightunsigned("key", 32), F.lit(shards)).cast("int")


def _filled(lines: pa.Table, room: int) -> pa.Table:
    while not (made := CuckooFilter.sized(room)).insert(lines["key"].to_numpy(), lines["check"].to_numpy()):
        room *= 2
    return pa.table({"shard": lines["shard"][:1], "cells": pa.array([made.cells.tobytes()], pa.binary())})


def _changed(filters: pa.Table, lines: pa.Table, room: int) -> pa.Table:
    """A shard's filter after lines came and went; null if it got too full."""
    cells = filters["cells"][0].as_py() if filters.num_rows else None
    made = CuckooFilter(np.frombuffer(cells, np.uint32).copy()) if cells else CuckooFilter.sized(room)
    fits = True
    if lines.num_rows:
        keys, checks, common = (lines[c].to_numpy() for c in ("key", "check", "common"))
        made.delete(keys[~common], checks[~common])
        fits = made.insert(keys[common], checks[common])
    return pa.table({"shard": (filters if filters.num_rows else lines)["shard"][:1], "cells": pa.array([made.cells.tobytes() if fits else None], pa.binary())})


def _indexed(counts: DataFrame, min_docs: int) -> LineIndex:
    common = counts.where(F.col("docs") >= min_docs)
    lines = common.count()
    shards = -(-lines // SHARD_LINES) or 1
    room = lines // shards
    filters = common.select(shard_of(shards).alias("shard"), "key", "check").groupBy("shard").applyInArrow(
        lambda lines: _filled(lines, room), FILTERS)
    return LineIndex(counts, store(filters, "line-filters"), min_docs, shards, room)


def index_lines(docs: DataFrame, min_docs: int = 10) -> LineIndex:
    """Index the lines of ``docs`` (text), each row a document."""
    return _indexed(store(line_counts(docs), "line-counts"), min_docs)


def update_index(index: LineIndex, added: DataFrame | None = None, deleted: DataFrame | None = None) -> LineIndex:
    """The index after documents were added and others, indexed before, deleted.

    Only the lines of these documents are read. Filters are changed in place of being built anew,
    unless the number of common lines has outgrown them.
    """
    parts = [index.counts.withColumn("change", F.lit(0).cast("long"))]
    for docs, sign in ((added, 1), (deleted, -1)):
        if docs is not None:
            parts.append(line_counts(docs).select("key", "check", F.lit(0).cast("long").alias("docs"), (sign * F.col("docs")).alias("change")))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    both = store(both.groupBy("key", "check").agg(F.sum("docs").alias("before"), F.sum(F.col("docs") + F.col("change")).alias("docs")), "line-counts")
    counts = both.where("docs > 0").select("key", "check", "docs")
    common, was = F.col("docs") >= index.min_docs, F.col("before") >= index.min_docs
    moved = both.where(common != was).select(shard_of(index.shards).alias("shard"), "key", "check", common.alias("common"))
    room = index.shard_lines
    filters = store(index.filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(
        lambda filters, lines: _changed(filters, lines, room), FILTERS), "line-filters")
    if counts.where(common).count() > 2 * index.shards * SHARD_LINES or filters.where("cells IS NULL").count():
        return _indexed(counts, index.min_docs)
    return LineIndex(counts, filters, index.min_docs, index.shards, index.shard_lines)


def _screen(index: LineIndex) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test for common lines, exact on all lines of the index. The lines that the filters take for
    common ones by mistake are found once, from the counts, and left out."""
    filters = {r.shard: CuckooFilter(np.frombuffer(r.cells, np.uint32)) for r in index.filters.collect()}
    shards = index.shards

    def has(keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), bool)
        shard = ((keys.view(np.uint64) >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
        for own in np.unique(shard):
            at = np.flatnonzero(shard == own)
            if own in shared.value:
                out[at] = shared.value[own].has(keys[at], checks[at])
        return out

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has(batch["key"].to_numpy(), batch["check"].to_numpy())))

    shared = index.counts.sparkSession.sparkContext.broadcast(filters)
    wrong = index.counts.where(F.col("docs") < index.min_docs).select("key", "check").mapInArrow(mistaken, "key long, check long")
    wrong = np.array(wrong.collect(), np.int64).reshape(-1, 2)
    return lambda keys, checks: has(keys, checks) & ~(np.isin(keys, wrong[:, 0]) & np.isin(checks, wrong[:, 1]))


def _kept(batch: pa.RecordBatch, row: np.ndarray, drop: np.ndarray) -> pa.RecordBatch:
    first = np.searchsorted(row, np.arange(len(batch) + 1))
    dropped = np.add.reduceat(drop.astype(np.int64), first[:-1])
    texts = [t or "" for t in batch["text"].to_pylist()]
    for i in np.flatnonzero(dropped):
        texts[i] = "\n".join(compress(texts[i].split("\n"), ~drop[first[i]:first[i + 1]]))
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first)), pa.array(dropped), pa.array(texts, pa.string())],
                                      ["doc_id", "n_lines", "n_dropped", "kept"])


def _dropped_by_filter(batches: Iterator[pa.RecordBatch], common: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        row, full, keys, checks = lines_of(batch["text"])
        yield _kept(batch, row, full & common(keys, checks))


def _text_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        row, full, keys, checks = lines_of(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row[full])), pa.array(keys[full]), pa.array(checks[full])], ["id", "key", "check"])


def _dropped_by_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        row, full, keys, checks = lines_of(batch["text"])
        listed = [{(c["key"], c["check"]) for c in own or ()} for own in batch["common"].to_pylist()]
        drop = np.fromiter(((k, c) in listed[r] for r, k, c in zip(row, keys.tolist(), checks.tolist())), bool, len(row))
        yield _kept(batch, row, full & drop)


def drop_common_lines(docs: DataFrame, index: LineIndex, screen_bytes: int = SCREEN_BYTES) -> DataFrame:
    """Drop each document's lines that are common by ``index``, which must cover ``docs``.

    Takes (doc_id, text); other columns are ignored. Texts are split at line feeds. Lines are compared in
    ASCII lower case without ASCII white space around them; those of white space only always stay.
    Returns per row ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept`` (the other lines, joined by line
    feeds). Null and empty texts are one empty line.

    Texts are read once more and not shuffled, as long as the filters take up to ``screen_bytes``. Beyond
    that, the lines are joined with the counts instead, with the same result.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines long, n_dropped long, kept string"
    docs = docs.select("doc_id", "text")
    if (index.filters.agg(F.sum(F.octet_length("cells"))).first()[0] or 0) <= screen_bytes:
        return docs.mapInArrow(partial(_dropped_by_filter, common=_screen(index)), schema)
    docs = docs.withColumn("id", F.xxhash64("doc_id", "text"))
    common = store(index.counts.where(F.col("docs") >= index.min_docs).select("key", "check"), "common-lines")
    found = docs.select("id", "text").mapInArrow(_text_lines, "id long, key long, check long").join(common, ["key", "check"])
    found = found.groupBy("id").agg(F.collect_set(F.struct("key", "check")).alias("common"))
    return docs.join(found, "id", "left").select("doc_id", "text", "common").mapInArrow(_dropped_by_list, schema)
