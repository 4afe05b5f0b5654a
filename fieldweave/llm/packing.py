"""Packing of tokenised documents into windows of fixed length, best fit decreasing."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldweave.llm.textarrays import text_blocks

# How byte-level BPE vocabularies of this family cut text into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken's splitter overflows its stack on white space of several hundred thousand characters.
LONG_SPACE = 100_000
POOL_PIECES = 20_000
PACKED = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks stand in ``path`` (lines of base64 token and rank)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@cache
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Ids of a text as the ``tokenizers`` file beside the ranks in ``path`` gives them.

    tiktoken gives the same ids several times faster, but for texts with an added token. These and
    texts with very long white space go to ``tokenizers`` itself.
    """
    fast, full = load_tokenizer(path), Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    added = [token.content for token in full.get_added_tokens_decoder().values()]
    long_space = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or len(text) >= LONG_SPACE and long_space.search(text):
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


class OpenWindows:
    """Open windows by remaining capacity: a segment tree of counts over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def _add(self, room: int, n: int) -> None:
        at = self.leaves + room
        while at:
            self.count[at] += n
            at >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove the window with the least capacity of at least ``need``: (capacity, window)."""
        at = self.leaves + need
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` (each at most ``capacity``) by window, in order of placement."""
    open_windows, windows = OpenWindows(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room, window = open_windows.take_tightest(need) or (capacity, len(windows))
        if window == len(windows):
            windows.append([])
        windows[window].append(i)
        if room > need:
            open_windows.put(room - need, window)
    return windows


def _sequences(pieces: list[tuple], capacity: int, fill: float) -> Iterator[list[tuple]]:
    """Pieces (doc_id, start, ids, doc_tokens) by sequence. A window filled below ``fill`` is cut
    into sequences whose lengths are powers of two, which need no padding."""
    for window in best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), capacity):
        inside = [pieces[i] for i in window]
        total = sum(len(p[2]) for p in inside)
        if total >= fill * capacity:
            yield inside
            continue
        while total:
            room, sequence = 1 << (total.bit_length() - 1), []
            total -= room
            while room:
                doc, start, ids, doc_tokens = inside.pop(0)
                sequence.append((doc, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    inside.insert(0, (doc, start + room, ids[room:], doc_tokens))
                room -= len(sequence[-1][2])
            yield sequence


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int,
          fill: float) -> Iterator[pa.RecordBatch]:
    encode = load_encoder(tokenizer)
    number = TaskContext.get().partitionId() << 40
    schema = pa.schema([(x.split()[0], pa.binary() if x == "ids binary" else pa.int64()) for x in PACKED.split(", ")])

    def rows(sequences: Iterable[list[tuple]]) -> Iterator[pa.RecordBatch]:
        nonlocal number
        for some in batched(sequences, 500):
            out = []
            for sequence in some:
                offset = 0
                for doc, start, ids, doc_tokens in sequence:
                    out.append((doc, start, len(ids), ids.tobytes(), doc_tokens, number, offset))
                    offset += len(ids)
                number += 1
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), schema.types)), schema=schema)

    pool: list[tuple] = []
    for batch in text_blocks(batches):
        full = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.array([*encode(text or ""), end_id], "<u4")
            for start in range(0, len(ids), capacity):
                piece = (doc, start, ids[start:start + capacity], len(ids))
                if len(piece[2]) == capacity:
                    full.append([piece])
                else:
                    pool.append(piece)
        yield from rows(full)
        if len(pool) >= POOL_PIECES:
            yield from rows(_sequences(pool, capacity, fill))
            pool = []
    if pool:
        yield from rows(_sequences(pool, capacity, fill))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   end_id: int = 1, fill: float = 0.95) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Takes (doc_id, text); other columns are ignored, a null text is empty. Each document's ids end
    with ``end_id``. A document longer than a window is cut into full windows; what is left of all
    documents goes, longest first, into the open window it fits most tightly. This happens inside
    each task, ``POOL_PIECES`` rests at a time, so nothing is shuffled and the padding stays at
    that of a pool's last windows. Windows filled below ``fill`` are cut at powers of two.

    Returns one row per piece: ``ids`` (little-endian unsigned 32-bit), where it starts in its
    document and in its sequence, and the document's number of ids. ``tokenizer`` is a file of BPE
    ranks that every executor can open, with the same vocabulary for ``tokenizers`` beside it (.json);
    by default that of the folder in TOKENIZER_DIR. An added token's string in a text is that token.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pack, tokenizer=tokenizer, capacity=capacity, end_id=end_id, fill=fill), PACKED)
