"""Secret scan: fixed patterns, and literals assigned to names that speak of secrets."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.textarrays import text_blocks

# Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# The type in a declaration, such as str | None, Option<String> or &'static str. It counts as one only
# before an equals sign and a value; a bare value needs spaces there, as Base64 has equals signs too.
TYPE = r"""(?:&(?:'\w+[ \t]+)?(?:mut[ \t]+)?)?(?:[\w.?!*]|::|\[[^\]\n="]{0,80}\]|<[^>\n="]{0,80}>|[\]>]){1,80}+"""
TYPED = rf"""[?!]?[ \t]*:[ \t]*{TYPE}(?:[ \t]*\|[ \t]*{TYPE}){{0,8}}(?=[ \t]*=[ \t]*["']|[ \t]+=[ \t]+[^\s=])"""

# What a lexer of source and configuration text needs: a name, in which -> and dots lead to members, and
# a string with its prefix, in triple quotes or single ones. Each start is read once, whatever follows.
NAME = r"(?<![\w$.-])(?<!->)(?:->|[\w$.-])++"
STRING = (r"""(?:[A-Za-z]{0,2}(?:\"{3}(?P<long_double>.*?)\"{3}|"(?P<double>(?:[^"\\\n]|\\.)*+)")"""
          r"""|[bBrRfFuU]{0,2}(?:'{3}(?P<long_single>.*?)'{3}|'(?P<single>(?:[^'\\\n]|\\.)*+)')|`(?P<template>[^`]*)`)""")

# What gives a name its value: an operator (after a name that may stand in quotes, a subscript or a tag,
# and after its type), or brackets around a string. A tag that ends after an attribute opens a text too.
SIGN = re.compile(r"[=:>(]")
BEFORE_SIGN = re.compile(r"(?<![\w$.-])[\w$.-]++\Z", re.ASCII)
TARGET = re.compile(
    rf"""(?P<name>{NAME})(?:(?P<call>\(\s*+)(?=[A-Za-z]{{0,2}}["'`])"""
    rf"""|["']?(?:[ \t]*\])?(?:{TYPED})?[ \t]*(?::=|=>|={{1,3}}|:|>)[ \t]*+(?:\(\s*+)*+)""", re.ASCII)
TAG_END = re.compile(r"""(?<=["'])>(?=[^\s<])""")
CALLS = re.compile(r"(?:(?:new[ \t]+|await[ \t]+)?(?P<callee>[\w$.:>-]++)\(\s*+)++", re.ASCII)
ARGUMENT = re.compile(rf"(?:{STRING}|[\w$.]++(?=\s*,))\s*+,?\s*+", re.ASCII | re.DOTALL)

# A string, or a bare value up to white space or a delimiter, unless that is the next target of a
# chained assignment; and an indented block of lines (YAML).
VALUE = re.compile(
    rf"""{STRING}|(?![\w$.]++[ \t]+=[ \t])(?P<bare>[^\s"'`<>,;(){{}}\[\]]++)""", re.ASCII | re.DOTALL)
BLOCK = re.compile(r"[|>][+-]?[0-9]?[+-]?[ \t]*\n(?P<indent>[ \t]+)(?P<block>[^\n]+(?:\n(?P=indent)[^\n]+)*+)")

# Functions that are given the name of a value, not the value.
READER = re.compile(r"(?:^|[.>:_-])(?:get|read|load|fetch|find|lookup|has|is|env)(?![a-z])|getenv|environ")
IDENTIFIER = re.compile(r"[\w$.-]+", re.ASCII)
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How strongly a word in a target's name says that the value is secret, and words that deny it.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3,
             "credentials": 3, "apikey": 3, "token": 2, "private": 2, "auth": 1, "access": 1,
             "key": 1, "api": 1, "signing": 1, "encryption": 1, "client": 0.5}
HARMLESS = {"public", "example", "sample", "count", "length", "name", "type", "file", "path", "url", "id", "expiry", "ttl"}
PLACEHOLDER = re.compile(r"(?i)^(?:<.*>|\$.*|%.*%|\{.*|x{4,}|\*+|.*(?:example|changeme|placeholder|your[_-]).*|true|false|null|none)$")


def name_score(name: str) -> float:
    """Sum over the words of a name in any spelling (snake, kebab, dotted, camel case)."""
    parts = {x.lower() for x in WORD.findall(name)} | {name.lower()}
    return sum(SENSITIVE.get(x, 0) for x in parts) - 2 * len(parts & HARMLESS)


def literal_score(value: str) -> float:
    """How much a value looks generated: bits of entropy, weighted by length, and mixed classes."""
    if len(value) < 6 or PLACEHOLDER.match(value):
        return -10.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    classes = sum(any(test(c) for c in value) for test in (str.isdigit, str.isupper, str.islower))
    return entropy * min(len(value), 32) / 40 + classes / 2 - 2 * value.count(" ")


def next_target(text: str, at: int) -> re.Match | None:
    """The first target from ``at`` on (without groups for the text of a tag). Prose has few of the signs
    that follow a name, so they are looked for first."""
    while sign := SIGN.search(text, at):
        before = text[at:sign.start()].rstrip(" \t]?!\"'")
        word = at + max(map(before.rfind, " \t\n")) + 1
        name = BEFORE_SIGN.search(text, word, at + len(before))
        if target := name and TARGET.match(text, name.start()) or TAG_END.match(text, sign.start()):
            return target
        at = sign.end()
    return None


def named_literals(text: str) -> Iterator[tuple[str, int, int]]:
    """Pairs of a name and the span of a literal that the text gives to it, in reading order.

    Besides plain assignments these are arguments (``setPassword("...")``, ``define("NAME", "...")``, the
    default in ``name = getenv("NAME", "...")``) and entries that spell out name and value
    (``<add key="..." value="..."/>``, ``{"name": "...", "value": "..."}``). A bare value that names an earlier
    target stands for that target's literal, so a string that is only later handed to a sensitive
    name is found where it is written.
    """
    constants: dict[str, tuple[int, int]] = {}
    entry, entry_age, at = "", 0, 0
    while target := next_target(text, at):
        at = target.end()
        name, called = target.group("name", "call") if target.re is TARGET else (None, None)
        if called:
            yield from argument_literals(text, at, name, None)
            continue
        if name and (call := CALLS.match(text, at)):
            yield from argument_literals(text, call.end(), call["callee"], name)
            continue
        # Only a sensitive name takes a block as a whole; others are read on, as they may hold settings.
        block = BLOCK.match(text, at) if text[at:at + 1] in ("|", ">") and name and name_score(name) > 0 else None
        value = block or VALUE.match(text, at)
        if not value:
            continue
        span = value.span(value.lastgroup)
        if value.lastgroup in ("bare", "block"):
            at = value.end()
            span = constants.get(value[0], span)
        entry_age += 1
        role = name.strip("-.").lower() if name else "value"
        if role in ("key", "name"):
            entry, entry_age = text[slice(*span)], 0
        elif role in ("value", "default") and entry and entry_age <= 2:
            yield entry, *span
        if name:
            constants[name] = span
            yield name, *span


def argument_literals(text: str, at: int, callee: str, target: str | None) -> Iterator[tuple[str, int, int]]:
    """Pairs among the leading arguments at ``at`` of a call whose result goes to ``target``, if to any."""
    spans = []
    while argument := ARGUMENT.match(text, at):
        at = argument.end()
        if argument.lastgroup:
            spans.append(argument.span(argument.lastgroup))
    for name, value in pairwise(spans):
        if IDENTIFIER.fullmatch(text, *name):
            yield text[slice(*name)], *value
    values = spans[1:] if READER.search(callee) else spans
    for value in values:
        yield target or callee, *value


def assigned_literals(text: str, threshold: float) -> list[tuple[int, int]]:
    """Spans of the literals whose targets' names and own looks together reach ``threshold``. One of
    several lines is judged by its most telling line."""
    found = set()
    for name, start, end in named_literals(text):
        named = name_score(name)
        if named > 0 and named + max(literal_score(line.strip()) for line in text[start:end].split("\n")) >= threshold:
            found.add((start, end))
    return sorted(found)


def secret_spans(text: str, threshold: float = 4.5) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, ordered by start, then kind, then end."""
    out = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    out += [("hex", *m.span()) for m in HEX.finditer(text)]
    out += [("literal", *span) for span in assigned_literals(text, threshold)]
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with each stretch covered by spans replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan(batches: Iterator[pa.RecordBatch], threshold: float, mark: str) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in text_blocks(batches):
        texts = batch["text"].to_pylist()
        spans = [secret_spans(text or "", threshold) for text in texts]
        clean = [redact(text, own, mark) if own else None for text, own in zip(texts, spans)]
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind), pa.array(clean, pa.string())],
                                         ["doc_id", "spans", "redacted"])


def scan_secrets(docs: DataFrame, threshold: float = 4.5, mark: str = "[SECRET]") -> DataFrame:
    """Secrets in every text: (doc_id, spans, redacted).

    Takes (doc_id, text); other columns are ignored. ``spans`` is an array of (kind, start, end):
    'assign', 'access' and 'hex' are matches of fixed patterns, 'literal' is a literal that an
    assignment gives to a sensitive name. ``redacted`` is the text with ``mark`` for each secret,
    null where there is none. One row per input row; null and empty texts have no spans.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, threshold=threshold, mark=mark),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "spans array<struct<kind: string, start: bigint, end: bigint>>, redacted string")


def _redact(batches: Iterator[pa.RecordBatch], threshold: float, mark: str) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        texts = [text and redact(text, secret_spans(text, threshold), mark) for text in batch["text"].to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))


def redact_secrets(docs: DataFrame, threshold: float = 4.5, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret in ``text`` and all other columns as they are,
    but for a column ``n_chars``, which follows the text."""
    out = docs.mapInArrow(partial(_redact, threshold=threshold, mark=mark), docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
