"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from fieldweave.llm.periodic_runs import collapse_runs, runs_of


def all_runs(words, min_length=24):
    out, n = [], len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            own = words[start:end]
            if end - start >= max(min_length, 3 * period) and not any(own[q:] == own[:-q] for q in range(1, period)):
                out.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def sequence(seed: int) -> list[int]:
    rng, out = random.Random(seed), []
    while len(out) < rng.randint(5, 150):
        unit = [rng.randint(0, rng.choice([0, 1, 2, 9])) for _ in range(rng.randint(1, 12))]
        out += (unit * rng.randint(1, 9))[:rng.randint(1, 70)]
    return out


@pytest.mark.parametrize("seed", range(200))
def test_runs_of_short_sequences(seed):
    assert runs_of(sequence(seed), 24, 3) == all_runs(sequence(seed))


def test_collapsed_texts(spark):
    texts = dict(enumerate(" ".join(map(str, sequence(s))) for s in range(1000, 1150)))
    texts |= {200: None, 201: "", 202: " \t\n", 203: "na\t" * 30_000, 204: "Na na " * 12, 205: "é ü\n" * 12, 206: "a " * 23, 207: "a " * 24,
              208: " ".join(map(str, range(20_000)))}
    rows = [(i, t, "x", 1) for i, t in [*texts.items(), (207, texts[207])]]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (texts[r.doc_id] or "").split()
        runs = [(0, 30_000, 1)] if r.doc_id == 203 else [] if r.doc_id == 208 else all_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        assert (tuple(r.strongest) if r.strongest else None) == best


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
