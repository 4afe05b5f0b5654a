"""Search for benchmark passages in documents: q-gram filter in diagonal bands, then alignment."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.textarrays import LOWER, SpanHash, row_of, text_blocks, utf8

Q = 10
TABLE_BITS = 22
SHARD_BYTES = 1 << 20
# A q-gram that more items hold is common, such as one of a usual opening.
RARE_ITEMS = 8
# Common q-grams of text and items that are counted at a time, unless a few lines of text have more.
HITS = 1 << 21
FOUND = "doc_id long, item_id long, start long, end long, edits long"


class PassageIndex:
    """The q-grams of the passages, with each passage's edit budget.

    A copy of an ``m``-byte passage with ``e`` edits keeps at least ``m + 1 - q - q * e`` of its
    q-grams, near one diagonal of the alignment matrix. The budget is ``edit_share`` of the length,
    or less where that count would fall below one. The most common q-grams of a passage are not looked
    up, as long as the others suffice: each that is left out lowers the count they must reach by one.
    """

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, LOWER[np.frombuffer(t.encode(), np.uint8)]) for i, t in items]
        self.size = np.array([len(t) for _, t in self.items])
        self.budget = np.minimum((edit_share * self.size).astype(np.int64), (self.size - Q) // Q)
        self.need = self.size + 1 - Q - Q * self.budget
        grams = [SpanHash(t)(at := np.arange(len(t) - Q + 1), at + Q) for _, t in self.items]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        position = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        _, of, times = np.unique(grams, return_inverse=True, return_counts=True)
        order = np.lexsort((-times[of], item))
        first = np.searchsorted(item, np.arange(len(self.items)))  # items come in order
        rank = np.empty(len(grams), np.int64)
        rank[order] = np.arange(len(grams)) - first[item]
        common = (times[of] > RARE_ITEMS) & (rank < self.need[item] - 1)
        self.own = np.split(grams, first[1:])
        self.enough = self.need - np.bincount(item[common], minlength=len(self.items))
        grams, item, position = grams[~common], item[~common], position[~common]
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.position = grams[order], item[order], position[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[grams >> np.uint64(64 - TABLE_BITS)] = True

    def bands(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, first, last diagonal) of the bands with enough common q-grams. A band is
        twice as wide as the edit budget and overlaps its neighbours by half, so one of them
        holds every copy whole."""
        every = np.arange(max(0, len(data) - Q + 1))
        grams = SpanHash(data)(every, every + Q)
        at = every[self.known[grams >> np.uint64(64 - TABLE_BITS)]]
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        at, low, hits = at[high > low], low[high > low], (high - low)[high > low]
        done = np.concatenate([[0], np.cumsum(hits)])
        # Stretches of text overlap by the widest band, so each band lies in one of them.
        reach = int(self.size.max() + 2 * self.budget.max()) + 2
        start = stop = 0
        while stop < len(at):
            stop = int(max(np.searchsorted(done, done[start] + HITS, "right") - 1, np.searchsorted(at, at[start] + 2 * reach, "right")))
            for row, item, first, last in self._bands(at[start:stop], low[start:stop], hits[start:stop], bounds):
                region = grams[max(first, bounds[row]):last + self.size[item]]
                if np.isin(region, self.own[item]).sum() >= self.need[item]:
                    yield row, item, first, last
            start = int(np.searchsorted(at, at[stop - 1] - reach))

    def _bands(self, at: np.ndarray, low: np.ndarray, hits: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(hits)[:-1]]), hits) + np.arange(hits.sum())
        at = np.repeat(at, hits)
        row, item = row_of(bounds, at), self.item[entry]
        inside = at + Q <= bounds[row + 1]
        diagonal, row, item = (at - self.position[entry])[inside], row[inside], item[inside]
        half = self.budget[item] + 1
        keys = np.stack([np.concatenate([row, row]), np.concatenate([item, item]),
                         np.concatenate([diagonal // half, diagonal // half - 1])])
        order = np.lexsort(keys)
        keys = keys[:, order]
        new = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])) if keys.size else np.zeros(0, int)
        count = np.diff(np.append(new, keys.shape[1]))
        for row, item, band in keys[:, new[count >= self.enough[keys[1, new]]]].T.tolist():
            half = int(self.budget[item]) + 1
            yield row, item, band * half, (band + 2) * half - 1


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Best alignment of a whole passage within ``text`` along diagonals ``low`` to ``high``, with
    ``budget`` more on either side: (edits, start, end), or None beyond the budget."""
    low, width = low - budget, high - low + 1 + 2 * budget
    first = max(0, low)
    exact = text[first:max(0, high) + budget + len(passage)].tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, first + exact, first + exact + len(passage)
    far, step = len(passage) + len(text) + 1, np.arange(width)
    start = low + step
    cost = np.where((start >= 0) & (start <= len(text)), 0, far)
    for i, byte in enumerate(passage):
        column = low + i + step
        valid = (column >= 0) & (column < len(text))
        across = np.full(width, far)
        across[valid] = cost[valid] + (text[column[valid]] != byte)
        down = np.where((column >= -1) & (column < len(text)), np.append(cost[1:], far) + 1, far)
        best, origin = np.minimum(across, down), np.where(across <= down, start, np.append(start[1:], 0))
        slid = np.minimum.accumulate((best - step) * width + step)
        cost, start = slid // width + step, origin[slid % width]
        if cost.min() > budget:
            return None
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), low + len(passage) + end


def apart(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The best (edits, start, end) of those that overlap, as neighbouring bands find a copy twice."""
    kept: list[tuple[int, int, int]] = []
    for edits, start, end in sorted(set(found)):
        if all(end <= a or start >= b for _, a, b in kept):
            kept.append((edits, start, end))
    return kept


def _find(batches: Iterator[pa.RecordBatch], index: PassageIndex) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(x.split()[0], pa.int64()) for x in FOUND.split(", ")])
    for batch in text_blocks(batches):
        data, bounds = utf8(batch["text"])
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        data, found = LOWER[data], defaultdict(list)
        for row, item, low, high in index.bands(data, bounds):
            begin = int(bounds[row])
            best = align(index.items[item][1], data[begin:bounds[row + 1]], low - begin, high - begin, int(index.budget[item]))
            if best:
                found[row, index.items[item][0]].append(best)
        docs = batch["doc_id"].to_pylist()
        rows = [(docs[row], item, *(int(chars[bounds[row] + x] - chars[bounds[row]]) for x in (start, end)), edits)
                for (row, item), own in found.items() for edits, start, end in apart(own)]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.07) -> DataFrame:
    """Copies of benchmark texts in documents, with at most ``edit_share`` of their bytes edited.

    Takes documents (doc_id, text) and benchmark (item_id, text); other columns are ignored. A-Z
    and a-z count as equal. Returns one row per copy: ``doc_id``, ``item_id``, ``start`` and
    ``end`` in code points, ``edits`` in bytes. Documents without a copy have no row, nor have null
    or empty texts. Items shorter than ``Q`` bytes are ordinary words and are not searched.

    The index of the benchmark goes to every task. Its size is bounded: a benchmark of more than
    ``SHARD_BYTES`` is searched in several shards, one pass over the documents each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.octet_length("text") >= Q)
    shards = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    found = docs.sparkSession.createDataFrame([], FOUND)
    for shard in range(shards):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).distinct().collect()]
        if part:
            found = found.union(docs.mapInArrow(partial(_find, index=PassageIndex(part, edit_share)), FOUND))
    return found
