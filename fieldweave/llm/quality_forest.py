"""Quality filter: fixed rules, then an isolation forest over the statistics the rules use."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import sampled, store
from fieldweave.llm.textarrays import SpanHash, mix, row_of, text_blocks, utf8, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), range(65, 91))
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)])
LEAD = (np.arange(256) & 0xC0) != 0x80

WINDOW = 5
FEATURES = ["symbol_share", "upper_share", "letter_share", "word_length", "repeat_share", "line_share"]
STATISTICS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, n_upper long, n_letters long, n_lines long")


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``STATISTICS`` after doc_id, for each text."""
    data, bounds = utf8(texts)
    rows = len(bounds) - 1
    starts, ends = words(data, bounds)
    word_row = row_of(bounds, starts)
    spans = SpanHash(data)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    solid = np.zeros(len(data) + 1, np.int8)
    solid[starts] += 1
    np.subtract.at(solid, ends, 1)
    in_word = np.cumsum(solid[:-1], dtype=np.int8).astype(bool) if len(data) else np.zeros(0, bool)
    n_words = np.bincount(word_row, minlength=rows)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(bounds[row_of(bounds, line_starts) + 1],
                           np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)])
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_row = row_of(bounds, line_starts)
    _, first = np.unique(mix(spans(line_starts, line_ends) + line_row.astype(np.uint64)), return_index=True)
    n_lines = np.bincount(line_row, minlength=rows)

    repeated = np.zeros(len(starts) + 1, np.int64)
    at = np.arange(max(0, len(starts) - WINDOW + 1))
    at = at[word_row[at] == word_row[at + WINDOW - 1]]
    if len(at):
        hashes, window = spans(starts, ends), word_row[at].astype(np.uint64)
        for k in range(WINDOW):
            window = mix(window * np.uint64(31) + hashes[at + k])
        _, same, count = np.unique(window, return_inverse=True, return_counts=True)
        at = at[count[same] > 1]
        np.add.at(repeated, at, 1)
        np.subtract.at(repeated, at + WINDOW, 1)
    covered = np.cumsum(repeated)[:-1] > 0
    return [n_words, total(LEAD[data] & in_word), total(SYMBOLS[data]),
            n_lines - np.bincount(line_row[first], minlength=rows),
            np.bincount(word_row[covered], minlength=rows), total(UPPER[data]), total(LETTER[data]), n_lines]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in STATISTICS.split(", ")]
    for batch in text_blocks(batches):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x.astype(np.int64)) for x in text_statistics(batch["text"]))], names)


def _features(stats: pd.DataFrame) -> np.ndarray:
    chars, count = np.maximum(stats.word_chars, 1), np.maximum(stats.n_words, 1)
    return np.stack([stats.n_symbols / chars, stats.n_upper / chars, stats.n_letters / chars,
                     np.minimum(chars / count, 50), stats.n_repeat_words / count,
                     stats.n_dup_lines / np.maximum(stats.n_lines, 1)], axis=1).astype(np.float64)


def average_path(n: np.ndarray) -> np.ndarray:
    """Expected depth at which one of ``n`` points is found in a random search tree."""
    n = np.maximum(np.asarray(n, np.float64), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Random trees over random rows: the fewer splits it takes to isolate a point, the odder it is."""

    def __init__(self, points: np.ndarray, trees: int, rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self.rows = min(rows, len(points))
        self.trees = [self._grow(points[rng.choice(len(points), self.rows, replace=False)], rng) for _ in range(trees)]

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Arrays over nodes: feature (-1 at a leaf), threshold, left child (right is next), path length."""
        nodes, todo = [[-1, 0.0, 0, 0.0]], [(0, points, 0)]
        deepest = int(np.ceil(np.log2(max(self.rows, 2))))
        while todo:
            at, own, depth = todo.pop()
            low, high = own.min(axis=0), own.max(axis=0)
            free = np.flatnonzero(high > low)
            if depth >= deepest or not len(free):
                nodes[at] = [-1, 0.0, at, depth + float(average_path(len(own)))]
                continue
            feature = rng.choice(free)
            threshold = rng.uniform(low[feature], high[feature])
            left = own[:, feature] <= threshold
            nodes[at] = [feature, threshold, len(nodes), 0.0]
            todo += [(len(nodes), own[left], depth + 1), (len(nodes) + 1, own[~left], depth + 1)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
        feature, threshold, left, path = zip(*nodes)
        return np.array(feature), np.array(threshold), np.array(left), np.array(path)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Between 0 and 1; about 0.5 for ordinary points, more for those isolated early."""
        total, each = np.zeros(len(points)), np.arange(len(points))
        for feature, threshold, left, path in self.trees:
            node = np.zeros(len(points), np.int64)
            while (inner := feature[node] >= 0).any():
                right = points[each, feature[node]] > threshold[node]
                node = np.where(inner, left[node] + right, node)
            total += path[node]
        return 2.0 ** (-total / len(self.trees) / max(float(average_path(self.rows)), 1e-9))


def _scores(batches: Iterator[pd.DataFrame], forest: IsolationForest) -> Iterator[pd.DataFrame]:
    for stats in batches:
        yield stats.assign(anomaly=forest.score(_features(stats)))


def quality_verdicts(docs: DataFrame, labels: DataFrame, trees: int = 100, tree_rows: int = 256,
                     lost_good: float = 0.01, seed: int = 7) -> DataFrame:
    """Rule statistics of every document and whether to keep it.

    Takes (doc_id, text) and labels (doc_id, quality: 1 good, 0 bad); other columns are ignored.
    ``base_failed``: fewer than 10 words, or over 20 % of the words in repeated 5-word windows.
    The rest are judged by an isolation forest over shares of symbols, capitals, letters and
    repetition. Each of its ``trees`` trees sees ``tree_rows`` documents of a sample drawn by a
    hash, about as large as all trees together; this sample is all that reaches the driver. The threshold is the one that catches
    most bad labelled documents while it loses at most ``lost_good`` of the good ones. Without
    good and bad labels the forest rejects nothing.

    One row per input row. Null, empty and blank texts have no words and fail the rules.
    """
    stats = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_statistics, STATISTICS), "text-statistics")
    stats = stats.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    fit = stats.where("not base_failed")
    sample = fit.where(sampled(trees * tree_rows, fit.count(), "doc_id", "n_words", "word_chars")).toPandas()
    if sample.empty:
        return stats.select("*", F.lit(0.0).alias("anomaly"), F.expr("not base_failed").alias("kept"))
    forest = IsolationForest(_features(sample), trees, tree_rows, seed)
    scored = stats.mapInPandas(partial(_scores, forest=forest), f"{STATISTICS}, base_failed boolean, anomaly double")

    known = labels.select(F.col("doc_id").cast("long"), "quality").where("quality in (0, 1)").distinct()
    counts = (scored.where("not base_failed").join(known, "doc_id")
              .groupBy(F.round("anomaly", 3).alias("at")).agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
              .orderBy(F.desc("at")).toPandas())
    good, bad = counts.good.cumsum(), (counts.n - counts.good).cumsum()
    threshold = 2.0
    if len(counts) and good.iloc[-1] and bad.iloc[-1]:
        allowed = np.flatnonzero(good <= lost_good * good.iloc[-1])
        if len(allowed):
            threshold = float(counts["at"][allowed[np.argmax(bad[allowed])]])
    return scored.withColumn("kept", ~F.col("base_failed") & (F.round("anomaly", 3) < F.lit(threshold)))
