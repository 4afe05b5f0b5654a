"""Exact Jaccard join of documents on word n-grams, by blocked products of a sparse matrix.

Row d, column g of the incidence matrix is 1 if document d holds n-gram g. The product of the
matrix with its transpose counts the common n-grams of each pair. It is computed only where a
pair can link:

* Documents with equal n-gram sets become one class, represented by its smallest id.
* Two sets that link differ in a bounded number of n-grams. Cut the hash space into more parts
  than that, and some parts are the same in both sets. Each class emits keys for one part more than
  can differ, the first in an order common to all, so a pair without a common key cannot link. The
  number of parts comes from the documents' size; each takes part with the keys of its own size band and the next.
* Documents joined by keys form families. Large ones are cut by size band. A family's product is
  computed in blocks of rows and columns; pairs that can no longer reach the count their sizes ask for drop out on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import connected_components, store
from fieldweave.llm.textarrays import LOWER, SpanHash, mix, shingles, text_blocks, utf8, words

FAMILY_ROWS = 1024
FAMILY_GRAMS = 1 << 22
COLUMNS = 8192
COMMON_EVERY = 1 << 19


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct ``n``-word sequences as sorted hashes; a shorter text has one."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends = words(data, bounds)
    hashes = SpanHash(data)(starts, ends)
    cuts = np.searchsorted(starts, bounds)
    return [np.unique(shingles(hashes[a:b], n)) if b > a else hashes[:0] for a, b in zip(cuts, cuts[1:])]


def band_step(percent: int) -> float:
    """Width of the size bands, as a logarithm: sets that link lie in one band or in neighbours."""
    return float(np.log(100 / (percent - 0.1)))


def part_keys(grams: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of a set's parts, such that two sets that link have a key in common.

    A band holds sizes up to ``100 / percent`` times its smallest, so partners lie in the same
    band or in neighbouring ones. For sizes up to ``top``, linked sets differ in at most
    ``(100 - percent) / (100 + percent) * 2 * top`` n-grams, and so in as many parts at most. There
    are some parts more than that. In any order of parts that goes by what they hold, the first part that
    both sets have comes after no more others than can differ, so one key more than that is enough.
    A part says little if all its n-grams are among ``common``, those of passages that many
    documents quote. Such parts come last; whatever ``common`` holds, no pair is lost.
    """
    step = band_step(percent)
    own = int(np.log(len(grams)) / step)
    out, mixed = [], np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(1)))])
    place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
    rare = np.concatenate([[0], np.cumsum(common[place] != grams)])
    for band in (own, own + 1):
        top = np.exp((band + 1) * step)
        differ = int(2 * top * (100 - percent) / (100 + percent) + 1e-6)
        parts = differ + 1 + (2 + differ // 4 if differ else 0)
        cuts = np.searchsorted(grams >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(parts))
        salt = np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)
        keys = mix(mix(salt) ^ (mixed[cuts[1:]] - mixed[cuts[:-1]]))
        out.append(keys[np.lexsort((keys, rare[cuts[1:]] == rare[cuts[:-1]]))[:differ + 1]])
    return np.concatenate(out)


def _sizes(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        sets = gram_sets(batch["text"], n)
        digests = [[int(f(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
                   for f in (mix, lambda s: mix(s ^ np.uint64(0x5851F42D4C957F2D)))]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, digests)],
            ["doc_id", "n_shingles", "digest", "digest2"])


def merged_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``grams`` in order, each with the sum of its ``counts``."""
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    return grams[new], np.add.reduceat(counts, new) if len(new) else counts


def _frequent(batches: Iterator[pa.RecordBatch], n: int, every: int) -> Iterator[pa.RecordBatch]:
    """The n-grams that make up at least one of ``2 * every`` of this task's, with their counts.

    Now and then those that are rarer so far are forgotten. So at most ``2 * every`` are held, and
    a count falls short by at most one of ``2 * every`` n-grams seen. N-grams that a task sees only
    once are left out, as a small task would otherwise send nearly all it has."""
    held, counts, fresh, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def settle() -> tuple[np.ndarray, np.ndarray]:
        new = np.concatenate(fresh)
        grams, sums = merged_counts(np.concatenate([held, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        often = sums * 2 * every >= seen
        return grams[often], sums[often]

    for batch in text_blocks(batches):
        fresh += gram_sets(batch["text"], n)
        waiting = sum(map(len, fresh))
        if waiting >= 4 * every:
            seen += waiting
            held, counts = settle()
            fresh = []
    if fresh:
        seen += sum(map(len, fresh))
        held, counts = settle()
    several = counts > 1
    yield pa.RecordBatch.from_arrays([pa.array(held[several].view(np.int64)), pa.array(counts[several])], ["gram", "n"])


def common_grams(docs: DataFrame, n: int, total: int, every: int = COMMON_EVERY) -> np.ndarray:
    """The n-grams of passages that many documents quote, in order, counted over all documents.

    Where tasks are large enough to see them twice, all that make up at least one of ``every`` of the
    ``total`` n-grams are found; none below half of that is, so there are at most ``2 * every``."""
    often = (docs.mapInArrow(partial(_frequent, n=n, every=every), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(3, total // (2 * every))).select("gram").toPandas())
    return np.sort(np.append(often.gram.to_numpy(np.int64).view(np.uint64), np.uint64(0)))


def _keys(batches: Iterator[pa.RecordBatch], n: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc_id). Documents of one batch that share a key are tied to the first of them
    by a key of their own, so a key is sent once a batch however many documents have it."""
    for batch in text_blocks(batches, limit=1 << 23):
        keys, ids = [], []
        for piece in text_blocks([batch]):
            for doc, grams in zip(piece["doc_id"].to_pylist(), gram_sets(piece["text"], n)):
                if len(grams):
                    keys.append(part_keys(grams, percent, common))
                    ids.append(np.full(len(keys[-1]), doc, np.int64))
        if not keys:
            continue
        keys, ids = np.concatenate(keys), np.concatenate(ids)
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = ids[new][np.cumsum(new) - 1]
        ties = np.unique(np.stack([ids[~new], first[~new]]), axis=1)
        tie = mix(mix(ties[0].astype(np.uint64)) + ties[1].astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys[new], tie, tie]).view(np.int64)),
             pa.array(np.concatenate([ids[new], ties[0], ties[1]]))], ["key", "doc_id"])


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs with ``100 * common >= percent * union``."""
    sizes = np.array([len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    need = -(-percent * (sizes[:, None] + sizes) // (100 + percent))
    common = np.zeros((len(sets), len(sets)), np.int64)
    left = np.bincount(row, minlength=len(sets))
    alive = np.arange(len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        common[np.ix_(alive, alive)] += (block[alive] @ block[alive].T).astype(np.int64)
        left -= np.bincount(row[a:b], minlength=len(sets))
        reach = common[np.ix_(alive, alive)] + np.minimum(left[alive, None], left[alive]) >= need[np.ix_(alive, alive)]
        np.fill_diagonal(reach, False)
        alive = alive[reach.any(axis=1)]
        if not len(alive):
            break
    out = common >= need
    np.fill_diagonal(out, False)
    return out


def _family_links(table: pa.Table, n: int, percent: int) -> pa.Table:
    """Ties each document of a block to the smallest one reachable by links within the block."""
    table = table.select(["doc_id", "text"]).combine_chunks().sort_by("doc_id")
    sets = []
    for piece in text_blocks(table.to_batches()):
        sets += gram_sets(piece["text"], n)
    ids = table["doc_id"].to_numpy()
    links = linked_pairs(sets, percent)
    label, before = np.arange(len(ids)), None
    while not np.array_equal(label, before):
        before = label
        label = np.minimum(label, np.where(links, label, len(ids)).min(axis=1, initial=len(ids)))
    return pa.table({"a": ids, "b": ids[label]})


def without_copies(docs: DataFrame, classes: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` without those that only repeat the set of their class's ``first``. Of the ids to keep and
    those to drop, the shorter list is joined, which Spark can mostly send to the texts."""
    firsts = classes.select(F.col("first").alias("doc_id")).distinct()
    repeats = store(copies.select("doc_id").distinct().join(firsts, "doc_id", "left_anti"), "repeats")
    if repeats.count() < classes.count():
        return docs.join(repeats, "doc_id", "left_anti")
    return docs.join(firsts, "doc_id", "left_semi")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``n``-word sequences have a Jaccard similarity of at least
    ``percent`` %, directly or through others.

    Takes (doc_id, text); other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id`` (smallest doc_id of the group, its own
    if it has no partner). Words are cut at ASCII white space, and only A-Z are lower-cased.
    Null, empty and blank texts have empty sets and no partner. Rows with a null doc_id are
    returned with a null component. Sets are compared by 64-bit hashes of their n-grams.

    A family is compared in blocks of about ``FAMILY_ROWS`` documents or ``FAMILY_GRAMS`` n-grams, each pair of blocks in a
    task of its own, so memory is bounded; the work grows with the square of the number of
    different texts that resemble each other, not with that of copies.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = store(docs.mapInArrow(partial(_sizes, n=n), "doc_id long, n_shingles long, digest long, digest2 long"), "ngram-sizes")
    known = sizes.where("doc_id is not null and n_shingles > 0")
    classes = store(known.groupBy("digest", "digest2", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "equal-sets")
    copies = known.join(classes.where("copies > 1"), ["digest", "digest2", "n_shingles"]).where("doc_id <> first")

    common = common_grams(docs, n, sizes.agg(F.sum("n_shingles")).first()[0] or 0)
    keys = without_copies(docs.where("doc_id is not null"), classes, copies).mapInArrow(partial(_keys, n=n, percent=percent, common=common), "key long, doc_id long")
    shared = keys.withColumn("low", F.expr("min(doc_id) over (partition by key)")).where("doc_id <> low")
    family = connected_components(shared.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))

    members = family.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / FAMILY_ROWS, F.sum("n_shingles") / FAMILY_GRAMS))
    large = members.groupBy("component").agg(blocks.alias("parts"), F.count("*").alias("n")).where("n > 1")
    band = F.floor(F.log("n_shingles") / band_step(percent))
    members = members.join(large, "component").withColumn("band", F.explode(
        F.when(F.col("parts") > 1, F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long")))))
    blocks = members.groupBy("component", "band").agg(blocks.alias("blocks"))
    members = (members.join(blocks, ["component", "band"])
               .withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .select(F.col("node").alias("doc_id"), "component", "band", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")))

    def family_links(table: pa.Table) -> pa.Table:
        return _family_links(table, n, percent)

    links = (docs.join(members, "doc_id").groupBy("component", "band", "low", "high")
             .applyInArrow(family_links, "a long, b long"))
    groups = connected_components(links.union(copies.select("doc_id", "first")))
    return (sizes.join(groups, sizes.doc_id == groups.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
