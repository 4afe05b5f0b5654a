"""Language identification: text, declared language and host fused by Bayes' rule."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import store
from fieldweave.llm.textarrays import LOWER, SPACE, text_blocks, utf8

BUCKET_BITS = 15
RARE_ROWS = 200
# ISO 639-1 codes of languages.
LANGUAGES = """
aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et
eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk
kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny
oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk
tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
""".split()
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0x80, 0x100)])


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams that consist of letters and white space, and their texts' rows."""
    data, bounds = utf8(texts)
    use = (LETTER | SPACE)[data]
    data = np.where(SPACE, 32, LOWER)[data].astype(np.uint32)
    ends = np.zeros(len(data) + 1, bool)
    ends[bounds] = True
    good = use[:-2] & use[1:-1] & use[2:] & ~ends[1:-2] & ~ends[2:-1]
    value = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    at = np.flatnonzero(good)
    return value[at], np.searchsorted(bounds, at, "right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in text_blocks(batches):
        bucket, row = trigrams(batch["text"])
        cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
        for language, a, b in zip(batch["declared"].to_pylist(), cuts, cuts[1:]):
            own = totals.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
            own += np.bincount(bucket[a:b], minlength=len(own))
    for language, own in totals.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(own[at])],
                                         ["language", "bucket", "n"])


def _likelihood(batches: Iterator[pa.RecordBatch], table: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Mean log-likelihood of a text's trigrams, counted for at most ``most`` of them: neighbours
    share letters, so more are no independent evidence."""
    for batch in text_blocks(batches):
        bucket, row = trigrams(batch["text"])
        count = np.bincount(row, minlength=batch.num_rows)
        sums = np.stack([np.bincount(row, own[bucket], minlength=batch.num_rows) for own in table], axis=1)
        score = sums * (np.minimum(count, most) / np.maximum(count, 1))[:, None]
        yield pa.RecordBatch.from_arrays([*(batch[x] for x in ("doc_id", "declared", "host", "suffix")),
                                          pa.array(count.astype(np.int64)), pa.array(list(score))],
                                         ["doc_id", "declared", "host", "suffix", "n_trigrams", "text_score"])


def language_code(tag: Column) -> Column:
    """The language of a tag such as ``en``, ``en-GB`` or ``zh_Hant_TW``; null if it names none."""
    code = F.regexp_extract(F.lower(F.trim(tag)), "^([a-z]+)([-_].*)?$", 1)
    return F.when(code.isin(LANGUAGES), code)


def _shares(counts: str, parent: Column, weight: float) -> Column:
    """Share of each language in ``counts``, pulled to ``parent`` as if by ``weight`` texts."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, parent, lambda x, p: (x + weight * p) / (total + weight))


def identify_languages(docs: DataFrame, declared: str = "lang", host: str = "source", fit_rows: int = 20_000,
                       most_trigrams: int = 50, prior_weight: float = 20.0, least_documents: int = 5,
                       confidence: float = 0.6) -> DataFrame:
    """Most probable language of every document: (doc_id, language, probability, accepted).

    Takes doc_id, text, and the names of a column with the declared language (of the markup or
    feed) and one with the host; all others are ignored. The evidence, as log-probabilities:

    * byte trigrams of the whole text, by naive Bayes. The model is fitted on about ``fit_rows``
      documents with a declared language, as many of each where there are, chosen by a hash of their
      id. Of a rare language at least ``RARE_ROWS`` are taken, if it has them;
    * the declared language, by how often texts of each language carry it;
    * the host: its languages by text alone, smoothed towards those of its address suffix (after
      the last dot), and these towards those of all documents.

    Declared are tags with an ISO 639-1 code; regions and scripts in them are left out, and any other
    value counts as none. So the model never exceeds that list, whatever a corpus declares.

    A language is known if at least ``least_documents`` documents declare it, however many and long
    the others are. Documents
    without any letters, and those whose best language has less than ``confidence``, are not
    accepted. Without any declared language nothing can be told apart: language and probability
    are null and every text with letters is accepted. Null texts are empty. One row per input row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", language_code(F.col(declared).cast("string")).alias("declared"),
                       F.coalesce(F.lower(F.col(host).cast("string")), F.lit("")).alias("host"))
    docs = docs.withColumn("suffix", F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)).otherwise(""))
    declarations = (docs.where("declared is not null").groupBy("declared").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= least_documents).toPandas())
    each = max(RARE_ROWS, fit_rows // max(1, len(declarations)))
    shares = docs.sparkSession.createDataFrame(
        [(r.declared, int(min(1.0, each / r.n) * (1 << 50))) for r in declarations.itertuples()], "declared string, share long")
    counts = (docs.join(F.broadcast(shares), "declared").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) < F.col("share"))
              .select("text", "declared").mapInArrow(_count, "language string, bucket long, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts.language.unique())
    table = np.full((max(1, len(languages)), 1 << BUCKET_BITS), 0.5)
    table[np.searchsorted(languages, counts.language) if languages else [], counts.bucket.astype(int)] += counts.n.astype(float)
    table = np.log(table / table.sum(axis=1, keepdims=True))

    scored = store(docs.mapInArrow(partial(_likelihood, table=table, most=most_trigrams),
                                   "doc_id long, declared string, host string, suffix string, n_trigrams long, text_score array<double>"),
                   "language-scores")
    if not languages:
        return scored.select("doc_id", F.lit(None).cast("string").alias("language"),
                             F.lit(None).cast("double").alias("probability"), F.expr("n_trigrams > 0").alias("accepted"))
    guess = F.array_position("text_score", F.array_max("text_score")) - 1
    scored = scored.withColumn("guess", F.when(F.col("n_trigrams") > 0, guess))

    votes = F.array(*(F.count_if(F.col("guess") == i).cast("double") for i in range(len(languages))))
    total = scored.agg(votes.alias("n")).first().n
    everywhere = F.array(*(F.lit((n + 1) / (sum(total) + len(total))) for n in total))
    suffixes = scored.groupBy("suffix").agg(votes.alias("n")).select("suffix", _shares("n", everywhere, prior_weight).alias("suffix_prior"))
    hosts = (scored.groupBy("host", "suffix").agg(votes.alias("n")).join(suffixes, "suffix")
             .select("host", _shares("n", F.col("suffix_prior"), prior_weight).alias("prior")))
    marks = scored.where("declared is not null").groupBy("declared").agg(votes.alias("n")).select(
        "declared", F.zip_with("n", F.array(*map(F.lit, total)), lambda n, of: (n + 1) / (of + 2)).alias("mark"))

    score = F.zip_with("text_score", F.zip_with("prior", F.coalesce("mark", F.array_repeat(F.lit(1.0), len(languages))),
                                                lambda p, m: F.log(p) + F.log(m)), lambda a, b: a + b)
    weight = F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("score")))
    return (scored.join(hosts, "host").join(marks, "declared", "left").withColumn("score", score)
            .select("doc_id", F.when(F.col("n_trigrams") > 0, F.element_at(F.array(*map(F.lit, languages)), F.array_position("score", F.array_max("score")).cast("int"))).alias("language"),
                    F.when(F.col("n_trigrams") > 0, 1 / weight).alias("probability"))
            .withColumn("accepted", F.coalesce(F.col("probability") >= confidence, F.lit(False))))
