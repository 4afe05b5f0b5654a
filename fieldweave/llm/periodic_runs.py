"""Stretches of a text that repeat a short sequence of words at least three times.

A suffix automaton holds every distinct word sequence of a text; its suffix links form a tree. When
a word is appended, the path from its state to the root is given the new last occurrence. Each
segment of that path which had one previous occurrence says how far back the words up to here
occurred before, and how much of them. Where that is as long as the distance, the words repeat
back to back.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldweave.llm.textarrays import SpanHash, mix, row_of, text_blocks, utf8, words

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of each state, and the state of each prefix.

    Most states have one transition, kept in two lists; ``more`` holds those of the others.
    """
    length, link, symbol, to = [0], [-1], [-1], [-1]
    more: dict[int, dict[int, int]] = {}
    ends, last = [], 0
    for c in symbols:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        symbol.append(-1)
        to.append(-1)
        state = last
        while state >= 0:
            if symbol[state] == c:
                found = to[state]
            elif state in more and c in more[state]:
                found = more[state][c]
            else:
                if symbol[state] < 0:
                    symbol[state], to[state] = c, new
                else:
                    more.setdefault(state, {})[c] = new
                state = link[state]
                continue
            if length[found] == length[state] + 1:
                link[new] = found
                break
            copy = len(length)
            length.append(length[state] + 1)
            link.append(link[found])
            symbol.append(symbol[found])
            to.append(to[found])
            if found in more:
                more[copy] = dict(more[found])
            link[found] = link[new] = copy
            while state >= 0:
                if symbol[state] == c and to[state] == found:
                    to[state] = copy
                elif symbol[state] != c and state in more and more[state].get(c) == found:
                    more[state][c] = copy
                else:
                    break
                state = link[state]
            break
        ends.append(new)
        last = new
    return length, link, ends


class PathTree:
    """A rooted tree whose paths to the root can be recoloured in logarithmic time on average.

    Paths of one colour are kept as splay trees ordered by depth (a link-cut tree without changes
    of its shape). The colour of a path is stored at the root of its splay tree.
    """

    def __init__(self, parents: list[int]):
        self.up = list(parents)
        self.left, self.right = [-1] * len(parents), [-1] * len(parents)
        self.colour = [-1] * len(parents)

    def _rotate(self, x: int, p: int) -> None:
        up, left, right = self.up, self.left, self.right
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner >= 0:
            up[inner] = p
        up[p], up[x] = x, g
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
            else:
                self.colour[x] = self.colour[p]
        else:
            self.colour[x] = self.colour[p]

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) >= 0 and (left[p] == x or right[p] == x):
            g = up[p]
            if g >= 0 and (left[g] == p or right[g] == p):
                if (left[g] == p) == (left[p] == x):
                    self._rotate(p, g)
                else:
                    self._rotate(x, p)
            self._rotate(x, up[x])

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root; returns its former segments as (deepest node, colour)."""
        up, right, colours = self.up, self.right, self.colour
        segments, below, x = [], -1, node
        while x >= 0:
            self._splay(x)
            segments.append((x, colours[x]))
            if right[x] >= 0:
                colours[right[x]] = colours[x]
            right[x] = below
            below, x = x, up[x]
        self._splay(node)
        colours[node] = colour
        return segments


def runs_of(symbols: list[int], min_length: int, repeats: int) -> list[tuple[int, int, int]]:
    """Maximal stretches (start, length, smallest period) of at least ``min_length`` symbols and
    ``repeats`` periods, by start and period."""
    length, link, ends = suffix_automaton(symbols)
    tree, last = PathTree(link), {}
    for at, state in enumerate(ends):
        for node, before in tree.recolour(state, at):
            period, known = at - before, length[node]
            if before >= 0 and known >= (repeats - 1) * period and known + period >= min_length:
                last[at - period - known + 1, period] = at
    return sorted((start, end - start + 1, period) for (start, period), end in last.items())


def candidate_stretches(values: np.ndarray, row: np.ndarray, gram: int) -> np.ndarray:
    """Stretches (start, end) of the word hashes ``values`` that hold every run of ``3 * gram`` words and
    three periods. ``row`` is the text of each word.

    In such a run, every sequence of ``gram`` words that starts before its last two periods is
    followed by two more occurrences of itself.
    """
    n = len(values) - gram + 1
    if n < 3:
        return np.zeros((0, 2), np.int64)
    grams = np.zeros(n, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0xC2B2AE3D27D4EB4F) + values[k:k + n]
    inside = np.flatnonzero(row[:n] == row[gram - 1:])
    keys = mix(grams[inside] ^ mix(row[inside].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    thrice = np.flatnonzero(keys[order[:-2]] == keys[order[2:]]) if len(order) > 2 else np.zeros(0, np.int64)
    opened = np.bincount(inside[order[thrice]], minlength=len(values))
    closed = np.bincount(inside[order[thrice + 2]] + gram, minlength=len(values) + 1)[:-1]
    covered = np.concatenate([[False], np.cumsum(opened - closed) > 0, [False]])
    edges = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= 3 * gram]


def _runs(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        data, bounds = utf8(batch["text"])
        starts, ends = words(data, bounds)
        row = row_of(bounds, starts)
        first = np.searchsorted(row, np.arange(len(batch) + 1))
        values = SpanHash(data)(starts, ends)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
        for a, b in candidate_stretches(values, row, min_length // 3):
            # A text's last word may touch the next text's first.
            for text in range(row[a], row[b - 1] + 1):
                low, high = max(a, first[text]), min(b, first[text + 1])
                symbols = np.unique(values[low:high], return_inverse=True)[1].tolist()
                found[text] += [(int(low - first[text]) + s, n, p) for s, n, p in runs_of(symbols, min_length, 3)]
        strongest, kept = [], []
        for text, runs in zip(batch["text"].to_pylist(), found):
            own = (text or "").encode().split()  # at ASCII white space, as the text is in bytes
            keep = np.ones(len(own), bool)
            for start, length, period in runs:
                keep[start + period:start + length] = False
            kept.append(b" ".join(compress(own, keep) if runs else own))
            strongest.append(min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([[dict(zip(RUN.names, r)) for r in runs] for runs in found], pa.list_(RUN)),
             pa.array([r and dict(zip(RUN.names, r)) for r in strongest], RUN), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "strongest", "collapsed"])


def collapse_runs(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """Find runs of repeated words in each text and cut them down to one period.

    Takes (doc_id, text); other columns are ignored. Words are separated by ASCII white space and
    compared exactly. A run has at least ``min_length`` words (24 or more, a multiple of 3) and three
    periods, and cannot be extended. Returns per row ``doc_id``, ``runs`` (start, length, period in
    words, by start), ``strongest`` (the run with the most periods; ties: first start, then
    period; null without runs) and ``collapsed`` (the words outside of runs and the first period of
    each, joined by a space). Null and empty texts have no words. Each text is judged on its own.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_runs, min_length=min_length),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{RUN_TYPE}>, strongest {RUN_TYPE}, collapsed string")
