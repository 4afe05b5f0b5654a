"""Removal of long repeated passages, found as intervals of a suffix array.

A full suffix array of a corpus is larger than the corpus. Here it holds only suffixes at anchors:
of each ``length``-byte string, the ``GRAM``-byte piece with the smallest hash. Equal strings have
their anchor at the same place, so every repeat shows up among the suffixes of one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import store
from fieldweave.llm.textarrays import SpanHash, mix, text_blocks, utf8

GRAM = 50
BUCKET_BYTES = 8 << 20
TILES = "anchor long, tile long, key long, start long, at long, end long"
PARTS = "anchor long, tile long, low long, high long, core long, whole long"


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _tiles(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per anchor occurrence: the strings it is the anchor of start from ``start`` on and
    the last of them ends at ``end``. ``tile`` is a hash of that stretch and of the anchor's place."""
    names = [x.split()[0] for x in TILES.split(", ")]
    for batch in text_blocks(batches):
        data, bounds = utf8(batch["text"])
        if len(data) < length:
            continue
        spans = SpanHash(data)
        place = np.arange(len(data) - GRAM + 1, dtype=np.uint64)
        grams = spans(place.astype(np.int64), place.astype(np.int64) + GRAM)
        anchor = (smallest_ahead(grams & np.uint64(0xFFFFFFFF00000000) | place, length - GRAM + 1)
                  & np.uint64(0xFFFFFFFF)).astype(np.int64)
        row = np.searchsorted(bounds, np.arange(len(anchor)), "right") - 1
        inside = np.flatnonzero(np.arange(len(anchor)) + length <= bounds[row + 1])
        if not len(inside):
            continue
        new = np.concatenate([[True], (anchor[inside][1:] != anchor[inside][:-1]) | (row[inside][1:] != row[inside][:-1])])
        start, at = inside[new], anchor[inside][new]
        end = inside[np.append(np.flatnonzero(new)[1:], len(inside)) - 1] + length
        own, begin = row[start], bounds[row[start]]
        tile = mix(spans(start, end) ^ mix((at - start).astype(np.uint64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams[at].view(np.int64)), pa.array(tile.view(np.int64)), batch["key"].take(pa.array(own)),
             pa.array(start - begin), pa.array(at - begin), pa.array(end - begin)], names)


def common_prefixes(texts: list[bytes]) -> np.ndarray:
    """Length of the common prefix of each text with the one before it; 0 for the first."""
    sizes = np.array([len(t) for t in texts])
    width = int(sizes.max()) + 1
    table = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
    differ = table[1:] != table[:-1]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return np.concatenate([[0], np.minimum(first, np.minimum(sizes[1:], sizes[:-1]))])


class RangeMinimum:
    """Minimum of any range of an array, from minima of ranges of power-of-two lengths."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))
        self.values = np.zeros((len(self.levels), len(values)), values.dtype)
        for level, own in enumerate(self.levels):
            self.values[level, :len(own)] = own

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(self.values[level, starts], self.values[level, ends - (1 << level)])


def repeat_groups(after: list[bytes], before: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of suffixes with a common prefix, longest prefixes first within each subtree:
    (common length, members, how far each member's left context agrees with another's).

    ``after`` are the suffixes in sorted order and ``before`` their left contexts, reversed. A stack
    scan of the common-prefix array yields the intervals. An interval whose members' left contexts
    are not diverse says nothing new about the intervals above it: of such members one goes up.
    """
    common = common_prefixes(after)
    common[common < GRAM] = 0  # suffixes of different anchors
    order = sorted(range(len(before)), key=before.__getitem__)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    left = RangeMinimum(common_prefixes([before[i] for i in order]))

    def agreement(members: np.ndarray) -> np.ndarray:
        by_rank = np.argsort(rank[members])
        ranks = rank[members][by_rank]
        near = np.concatenate([[0], left(ranks[:-1] + 1, ranks[1:] + 1), [0]])
        out = np.empty(len(members), np.int64)
        out[by_rank] = np.maximum(near[:-1], near[1:])
        return out

    stack: list[tuple[int, list[np.ndarray]]] = [(0, [])]
    for i in range(len(after)):
        depth = int(common[i + 1]) if i + 1 < len(after) else 0
        own = [np.array([i])]
        if depth > stack[-1][0]:
            stack.append((depth, own))
            continue
        stack[-1][1].extend(own)
        while stack[-1][0] > depth:
            shared, parts = stack.pop()
            members = np.concatenate(parts)
            agree = agreement(members)
            yield shared, members, agree
            if len({before[j] for j in members}) == 1:
                members = members[:1]
            if stack[-1][0] < depth:
                stack.append((depth, []))
            stack[-1][1].append(members)


def _intervals(table: pa.Table, length: int) -> pa.Table:
    """How far left and right of its anchor each tile is part of a repeated string."""
    rows = sorted(zip(table["text"].to_pylist(), table["offset"].to_pylist(), table["anchor"].to_pylist(), table["tile"].to_pylist()),
                  key=lambda r: r[0][r[1]:])
    after, before = [t[o:] for t, o, _, _ in rows], [t[:o][::-1] for t, o, _, _ in rows]
    reach = np.zeros((2, len(rows)), np.int64)
    for shared, members, agree in repeat_groups(after, before, length):
        long = agree + shared >= length
        np.maximum.at(reach[0], members[long], agree[long])
        np.maximum.at(reach[1], members[long], shared)
    found = np.flatnonzero(reach[1])
    return pa.table({"anchor": pa.array([rows[i][2] for i in found], pa.int64()), "tile": pa.array([rows[i][3] for i in found], pa.int64()),
                     "left": reach[0, found], "right": reach[1, found]})


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        out = []
        for text, tiles in zip(batch["text"].to_pylist(), batch["tiles"].to_pylist()):
            raw = text.encode()
            out += [(t["anchor"], t["tile"], t["at"] - t["start"], raw[t["start"]:t["end"]]) for t in tiles]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["anchor", "tile", "offset", "text"])


def _parts(batches: Iterator[pa.RecordBatch], length: int, step: int) -> Iterator[pa.RecordBatch]:
    """Each context's strings that start ``low`` to ``high`` bytes before the anchor, in parts of
    ``step`` neighbouring starts: hashes of what all strings of a part have in common (``core``)
    and of all they cover (``whole``)."""
    names = [x.split()[0] for x in PARTS.split(", ")]
    for batch in text_blocks(batches):
        texts = batch["text"].to_pylist()
        spans = SpanHash(np.frombuffer(b"".join(texts), np.uint8))
        at = np.cumsum([0, *map(len, texts[:-1])]) + batch["offset"].to_numpy()
        low, high = batch["low"].to_numpy(), batch["high"].to_numpy()
        count = high // step - low // step + 1
        row = np.repeat(np.arange(len(texts)), count)
        part = (low // step)[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
        least, most = np.maximum(low[row], part * step), np.minimum(high[row], part * step + step - 1)
        core = spans(at[row] - part * step, at[row] - part * step - step + 1 + length)
        whole = spans(at[row] - most, at[row] - least + length)
        yield pa.RecordBatch.from_arrays(
            [batch["anchor"].take(pa.array(row)), batch["tile"].take(pa.array(row)), pa.array(least), pa.array(most),
             pa.array(mix(core ^ mix(part.astype(np.uint64))).view(np.int64)),
             pa.array(mix(whole ^ mix((most * length + least).astype(np.uint64))).view(np.int64))], names)


def counted_intervals(contexts: DataFrame, length: int) -> DataFrame:
    """What ``_intervals`` finds, for anchors with more contexts than one task can hold.

    Two contexts share a string only if they share the core of its part, so parts with a core of
    their own are done. Contexts that agree in a whole part repeat all of its strings, and one of
    them stands for all from there on. Only what is then left is compared string by string. All of
    this counts hashes, so no task gathers the contexts of an anchor.
    """
    contexts = store(contexts.withColumn("high", F.col("offset")).withColumn(
        "low", F.col("offset") - F.octet_length("text") + length), "common-anchors")
    found, todo = [], contexts
    for step in (isqrt(length - GRAM) + 1, 1):
        parts = store(todo.mapInArrow(partial(_parts, length=length, step=step), PARTS), "parts")
        kinds = store(parts.groupBy("core", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("anchor", "tile", "low", "high")).alias("one")), "part-kinds")
        found.append(parts.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]))
        if step > 1:
            several = store(kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "common-cores")
            todo = contexts.drop("low", "high").join(kinds.join(several, "core").select("one.*"), ["anchor", "tile"])
    return found[0].union(found[1]).groupBy("anchor", "tile").agg(
        F.max("high").alias("left"), (length - F.min("low")).alias("right"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        out = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            raw, runs = (text or "").encode(), []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(span)
            edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(raw)]
            out.append((len(raw), runs, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        size, removed, kept = zip(*out)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts elsewhere.

    Takes (doc_id, text); other columns are ignored. Strings lie within one text, may overlap, and
    are judged on the input. Returns ``doc_id``, ``n_bytes``, ``removed`` (array of start, end: the
    maximal removed runs, in bytes) and ``kept`` (the bytes left). One row per input row; null and
    short texts are kept as they are.

    Stretches around an anchor that are equal as a whole are settled by counting their hashes, so
    copies are never gathered. Only different stretches around a common anchor go, once each, to a
    suffix array, in buckets of about ``BUCKET_BYTES``. Where those of one anchor alone are more,
    as around a line that very many texts quote, hashes of their parts are counted instead.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    tiles = docs.where(F.octet_length("text") >= length).select("text", "key").mapInArrow(partial(_tiles, length=length), TILES)
    tiles = store(tiles, "anchors")
    # Counts are stored before they are joined back: a join that shares the shuffle of a count cannot
    # spread a frequent key over several tasks.
    shared = store(tiles.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchor-counts")
    tiles = store(tiles.join(shared, "anchor"), "shared-anchors")

    kinds = store(tiles.groupBy("anchor", "tile").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "at", "end")).alias("one")), "stretches")
    several = store(kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(F.expr("one.end - one.start")).alias("size"))
                    .where("n > 1").select("anchor", (F.col("size") > BUCKET_BYTES).alias("common"), "size"), "stretch-counts")
    sizes = several.agg(F.sum(F.expr("if(common, 0, size)")).alias("rare"), F.max("common").alias("common")).first()
    different = kinds.join(several, "anchor").select("anchor", "tile", "common", "one.*")

    def contexts(tiles: DataFrame) -> DataFrame:
        tiles = tiles.groupBy("key").agg(F.collect_list(F.struct("anchor", "tile", "start", "at", "end")).alias("tiles"))
        return docs.join(tiles, "key").select("text", "tiles").mapInArrow(_contexts, "anchor long, tile long, offset long, text binary")

    def intervals(table: pa.Table) -> pa.Table:
        return _intervals(table, length)

    found = contexts(different.where("not common")).groupBy(F.pmod("anchor", F.lit(1 + (sizes.rare or 0) // BUCKET_BYTES))).applyInArrow(
        intervals, "anchor long, tile long, left long, right long")
    if sizes.common:
        found = found.union(counted_intervals(contexts(different.where("common")), length))
    spans = (tiles.join(kinds.where("copies > 1").select("anchor", "tile"), ["anchor", "tile"]).select("key", "start", "end")
             .union(tiles.join(found, ["anchor", "tile"]).select("key", F.expr("at - left"), F.expr("at + right"))))
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary")
