"""Personal data: fixed patterns, and boosted trees over the candidates of looser ones.

Everything here is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import store

# Possessive quantifiers and look-behinds keep each pattern linear in the text. They match what
# the plain ones do: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and so on.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
NEEDS = {"email": "contains(text, '@')", "ip": "text rlike '[0-9][.][0-9]'", "card": "text rlike '[0-9]'", "phone": "contains(text, '+')"}
BYTE = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
FOUR_BYTES = f"x.match rlike '^{BYTE}([.]{BYTE}){{3}}$'"
DIGITS = "regexp_replace(x.match, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": FOUR_BYTES,
    "card": f"length({DIGITS}) between 16 and 19 and luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) between 8 and 15",
}

# Anything around an at sign, and six digits or more with little between them and no letter beside them.
CANDIDATE = r"(?<![^\s@])[^\s@]++@[^\s@]++|(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().:/-]{0,2}[0-9]){5,}+(?![A-Za-z0-9])"
CONTEXT = "(?i)(mail|contact|tel|phone|call|fax|mobile|card|visa|iban|account|address|host|server|client)[^a-z0-9]*$"
FEATURES = {
    "length": "length(x.match)",
    "digits": f"length({DIGITS})",
    "at_sign": "int(contains(x.match, '@'))",
    "plus": "int(startswith(x.match, '+'))",
    "dots": "length(x.match) - length(replace(x.match, '.', ''))",
    "separators": "length(regexp_replace(x.match, '[^ ()/-]', ''))",
    "domain": "int(x.match rlike '@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+')",
    "checksum": f"int(coalesce(luhn_check({DIGITS}), false))",
    "bytes": f"int({FOUR_BYTES})",
    "inside_word": "int(x.before rlike '[A-Za-z0-9]$')",
    "context": f"int(x.before rlike '{CONTEXT}')",
}
LOOKS_LIKE = f"""case when contains(x.match, '@') then 'email' when {FOUR_BYTES} then 'ip'
    when not startswith(x.match, '+') and length({DIGITS}) > 12 then 'card' else 'phone' end"""

# A confirmed phone or card number as people also write it, in a form the fixed patterns miss:
# without the plus, without the country code, or with other separators.
REWRITTEN = f"""case when startswith(x.match, '+') then element_at(array(
        substr(x.match, 2), regexp_replace(x.match, '^[+]([0-9]{{1,3}}[ .-]+)?', ''),
        regexp_replace(substr(x.match, 2), '[ ()-]+', '.')), 1 + pmod(hash(x.match), 3))
    when {VALID['card']} then regexp_replace({DIGITS}, '([0-9]{{4}})(?=[0-9])', '$1.') end"""

# Parts matches from the rest of a text; a text that has this private-use character gets another.
MARK = ""
NO_SPANS = "cast(array() as array<struct<start: int, end: int, match: string, before: string>>)"
# Long arrays are worked on in parts of this size (an even number), so that no step is repeated for all of them.
PART = 256


# Fixed spans in parts with their bounds, so that an overlap is found without trying all.
FIXED_PARTS = f"""transform(transform(sequence(0, size(fixed) div {PART}), i -> slice(fixed, 1 + i * {PART}, {PART})),
    s -> struct(array_min(s.start) as low, array_max(s.end) as high, s as spans))"""


def spans_of(pattern: str, needs: str) -> Column:
    """Leftmost, non-overlapping matches in column ``text`` as an array of (start, end, match,
    before), in code points; ``before`` is up to 20 characters in front.

    Matches are wrapped in marks and the text is split there, so every other piece is a match and
    positions are running lengths. These are added up in parts of the pieces, as the state of a fold is
    copied with each step.
    """
    marked = F.regexp_replace(F.translate("text", MARK, "�"), F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), F.expr(NO_SPANS).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        end = done["at"] + F.length(piece)
        span = F.struct(done["at"].alias("start"), end.alias("end"), piece.alias("match"), done["before"].alias("before"))
        return F.struct(end.alias("at"), (~done["inside"]).alias("inside"), F.right(piece, F.lit(20)).alias("before"),
                        F.when(done["inside"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def in_parts(pieces: Column) -> Column:
        parts = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / PART).cast("int"))
        return F.transform(parts, lambda i: F.aggregate(F.slice(pieces, i * PART + 1, F.lit(PART)), start, step))

    def with_offset(parts: Column) -> Column:
        return F.transform(parts, lambda part, i: F.struct(
            F.aggregate(F.slice(parts, F.lit(1), i), F.lit(0), lambda n, p: n + p["at"]).alias("at"), part["spans"].alias("spans")))

    def moved(part: Column) -> Column:
        return F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + part["at"]).alias("start"), (s["end"] + part["at"]).alias("end"), s["match"].alias("match"), s["before"].alias("before")))

    parts = F.transform(F.transform(F.array(F.split(marked, MARK)), in_parts), with_offset)[0]
    return F.when(F.expr(needs), F.flatten(F.transform(parts, moved))).otherwise(F.expr(NO_SPANS))


def tree_expression(lines: list[str]) -> str:
    """One tree of a model's printed form as nested conditions on the fields of ``f``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split(':')[1])}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = tree_expression(lines)
    lines.pop(0)
    return f"if(f[{feature}] <= {threshold}D, {low}, {tree_expression(lines)})"


def boosted_score(model: GBTClassificationModel) -> str:
    """The margin of a gradient-boosted model as an SQL expression over an array ``f``."""
    lines = [x for x in model.toDebugString.splitlines()[1:] if x.strip()]
    starts = [i for i, x in enumerate(lines) if x.strip().startswith("Tree ")] + [len(lines)]
    return " + ".join(f"{w}D * {tree_expression(lines[a + 1:b])}" for w, a, b in zip(model.treeWeights, starts, starts[1:]))


def fit_candidates(candidates: DataFrame, trees: int, depth: int, precision: float, seed: int) -> tuple[str, float] | None:
    """Score expression and threshold, from candidates with array ``f``, ``label`` (0 or 1) and ``half`` (0 or 1).

    Candidates with equal values are counted first and weigh as many, so the trees see all of them. Trees are fitted on half of the candidates. On the other half, the threshold is the lowest
    score at and above which at least ``precision`` of the candidates are personal data. None if
    either half lacks positive or negative ones, or no score is that precise.
    """
    counted = candidates.groupBy("f", "label", "half").agg(F.count("*").alias("n"))
    rows = counted.select("label", "half", "n", *(F.col("f")[i].alias(name) for i, name in enumerate(FEATURES)))
    rows = store(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("label", "half", "n", "features"), "candidates")
    kinds = {(r.half, r.label) for r in rows.select("half", "label").distinct().collect()}
    if len(kinds) < 4:
        return None
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, weightCol="n").fit(rows.where("half = 0"))
    scores = (model.transform(rows.where("half = 1")).select("label", "n", F.round(vector_to_array("rawPrediction")[1] / 2, 2).alias("score"))
              .groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect())
    hits = total = 0
    threshold = float("inf")
    for r in scores:
        hits, total = hits + r.hits, total + r.n
        if hits >= precision * total:
            threshold = r.score
    return (boosted_score(model), threshold) if threshold < float("inf") else None


def find_personal_data(docs: DataFrame, trees: int = 10, depth: int = 4, precision: float = 0.98, seed: int = 7) -> DataFrame:
    """Personal data in every text: (doc_id, spans), spans an array of (kind, start, end).

    Takes (doc_id, text); other columns are ignored. Spans are ordered by kind (email, ip, card,
    phone), then start. The fixed patterns' matches that pass their checks (bytes of an address,
    checksum and length of a card number, digits of a phone number) are always reported, with
    ``fixed`` true. Looser patterns then propose candidates. Gradient-boosted trees score them by
    format and context; those above the threshold that overlap no fixed span are added, as the kind
    they look like. The trees learn from the candidates of all documents. Their
    positive examples are confirmed phone and card numbers, rewritten in place to forms that the
    fixed patterns miss; the negative ones are the candidates that no fixed span confirms. Where
    either class has no example, nothing is added.

    One row per input row. Null and empty texts have no spans.
    """
    kinds = list(PATTERNS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    features = f"array({', '.join(f'double({f})' for f in FEATURES.values())})"

    def with_candidates(texts: DataFrame, loose: str) -> DataFrame:
        found = texts.select("doc_id", *(spans_of(PATTERNS[k], NEEDS[k]).alias(k) for k in kinds),
                             spans_of(CANDIDATE, "text rlike '@|[0-9]'").alias("loose"))
        fixed = (f"transform(filter({k}, x -> {VALID[k]}), x -> struct({i} as place, x.start, x.end, '{k}' as kind, true as fixed))"
                 for i, k in enumerate(kinds))
        found = found.select("doc_id", F.expr(f"concat({', '.join(fixed)})").alias("fixed"), "loose")
        return found.withColumn("parts", F.expr(FIXED_PARTS)).select("doc_id", "fixed", "parts", F.expr(loose).alias("loose"))

    confirmed = "exists(parts, p -> p.low < x.end and p.high > x.start and exists(p.spans, y -> y.start < x.end and y.end > x.start))"
    examples = f"""filter(transform(loose, x -> if({confirmed}, struct(x.start, {REWRITTEN} as match, x.before, 1 as label),
        struct(x.start, x.match, x.before, 0 as label))), x -> x.match is not null)"""
    model = fit_candidates(with_candidates(texts, examples).select(F.explode(F.expr(
        f"transform(loose, x -> struct({features} as f, x.label as label, pmod(hash(x.match, x.start), 2) as half))"))).select("col.*"),
        trees, depth, precision, seed)
    added = "filter(loose, x -> false)"
    if model:
        added = f"filter(loose, x -> not {confirmed} and element_at(transform(array(x.f), f -> {model[0]}), 1) >= {model[1]}D)"
    order = " ".join(f"when '{k}' then {i}" for i, k in enumerate(kinds))
    scored = f"transform(loose, x -> struct(x.start, x.end, {LOOKS_LIKE} as kind, {features} as f))"
    return with_candidates(texts, scored).select("doc_id", F.expr(
        f"transform(array_sort(concat(fixed, transform({added}, x -> struct(case x.kind {order} end as place, x.start, x.end, x.kind, false as fixed)))), "
        "x -> struct(x.kind, x.start, x.end, x.fixed))").alias("spans"))
