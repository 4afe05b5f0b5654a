"""Keys by which similar documents meet: few, and none for copies."""

from __future__ import annotations

import numpy as np

from fieldweave.llm import ngram_join


def test_sets_that_link_share_one_of_few_keys():
    rng = np.random.default_rng(5)
    for size in (1, 6, 7, 40, 300, 2000):
        for _ in range(30):
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            dropped = rng.integers(0, int(0.15 * size) + 1)
            b = a[np.sort(rng.permutation(len(a))[dropped:])]
            assert 100 * len(b) >= 85 * len(a)
            common = np.sort(np.append(rng.permutation(a)[:len(a) * 2 // 3], np.uint64(0)))
            keys = [ngram_join.part_keys(s, 85, common) for s in (a, b)]
            assert np.intersect1d(*keys).size
            # At most one key more than n-grams can differ, for sizes up to the end of the next band.
            assert len(keys[0]) <= 2 + 2 * 2 * size * (100 / 84.9) ** 2 * 15 / 185


def test_copies_send_no_keys_of_their_own(spark):
    docs = spark.createDataFrame([(i, "a b c d e" if i < 8 else f"{i} b c d e") for i in range(12)], "doc_id long, text string")
    classes = spark.createDataFrame([(0, 8)] + [(i, 1) for i in range(8, 12)], "first long, copies long")
    copies = spark.createDataFrame([(i,) for i in range(1, 8)], "doc_id long")
    assert {r.doc_id for r in ngram_join.without_copies(docs, classes, copies).collect()} == {0, 8, 9, 10, 11}
    assert {r.doc_id for r in ngram_join.without_copies(docs, classes, copies.limit(0)).collect()} == set(range(12))
