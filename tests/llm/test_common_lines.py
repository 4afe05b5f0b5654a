"""Dropping common lines against a plain version, also after documents came and went."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fieldweave.llm import common_lines
from fieldweave.llm.common_lines import CuckooFilter, drop_common_lines, index_lines, update_index

SCHEMA = "doc_id long, text string, key long, docs string"
SPACE = " \t\n\v\f\r"


def rows(seed: int, n: int) -> dict[int, str | None]:
    """Made-up documents: a few lines that many hold in several spellings, and lines of their own."""
    rng = random.Random(seed)
    shared = ["Footer", " footer\t", "FOOTER\r", "Été", "été", "x", "", "  ", "word " * 400]
    texts = ["\n".join(rng.choice([*shared, f"own line {rng.randint(0, 60)}"]) for _ in range(rng.randint(0, 12))) for _ in range(n - 5)]
    return {seed * 1000 + i: t for i, t in enumerate([*texts, None, "", "\n", "\n\nfooter\n", "only this\n" * 5000])}


def table(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], SCHEMA)


def expected(judged: dict[int, str | None], counted: dict[int, str | None], min_docs: int):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    held: dict[str, int] = {}
    for text in counted.values():
        for k in {key(x) for x in (text or "").split("\n")}:
            held[k] = held.get(k, 0) + 1
    out = {}
    for i, text in judged.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or held[key(x)] < min_docs]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def result(df):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in df.collect()}


@pytest.mark.parametrize("screen_bytes", [common_lines.SCREEN_BYTES, -1])
def test_common_lines_are_dropped(spark, screen_bytes):
    texts = rows(1, 80)
    docs = table(spark, texts).repartition(4)
    assert result(drop_common_lines(docs, index_lines(docs), screen_bytes)) == expected(texts, texts, 10)


def test_deleting_documents_undoes_adding_them(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "SHARD_LINES", 3)
    first, second, third = rows(1, 60), rows(2, 60), rows(3, 60)
    index = index_lines(table(spark, first), min_docs=4)
    grown = update_index(index, added=table(spark, second))
    assert result(drop_common_lines(table(spark, first | second), grown)) == expected(first | second, first | second, 4)
    both = update_index(grown, added=table(spark, third), deleted=table(spark, first))
    assert result(drop_common_lines(table(spark, second | third), both)) == expected(second | third, second | third, 4)
    back = update_index(update_index(both, added=table(spark, first)), deleted=table(spark, second | third))
    assert sorted(back.counts.collect()) == sorted(index.counts.collect())
    assert result(drop_common_lines(table(spark, first), back)) == expected(first, first, 4)


def test_empty_table(spark):
    docs = table(spark, {})
    index = index_lines(docs)
    assert drop_common_lines(docs, index).collect() == drop_common_lines(docs, index, -1).collect() == []
    assert result(drop_common_lines(table(spark, {1: "a"}), update_index(index, added=table(spark, {1: "a"})))) == {1: (1, 0, "a")}


def test_cuckoo_filter_keeps_and_forgets():
    rng = np.random.default_rng(5)
    keys, checks = rng.integers(-2**63, 2**63, (2, 20_000))
    made = CuckooFilter.sized(10_000)
    assert made.insert(keys[:10_000], checks[:10_000])
    assert made.has(keys[:10_000], checks[:10_000]).all() and not made.has(keys[10_000:], checks[10_000:]).any()
    made.delete(keys[:5_000], checks[:5_000])
    assert not made.has(keys[:5_000], checks[:5_000]).any() and made.has(keys[5_000:10_000], checks[5_000:10_000]).all()
    assert not CuckooFilter.sized(1).insert(keys, checks)
