"""Chat formatting: collapse logged snapshots of growing conversations, then render the rest."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import store

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: list[dict]) -> list[bytes]:
    """For each turn, a hash of all turns up to it, rolled on from the one before."""
    out, last = [], b""
    for turn in turns:
        digest = blake2b(last, digest_size=16)
        for part in (turn["role"], turn["text"]):
            raw = (part or "").encode()
            digest.update(len(raw).to_bytes(8, "little") + raw)
        out.append(last := digest.digest())
    return out


def render(turns: list[dict]) -> str:
    """Turns between the markers of the ChatML format. A marker inside a text is broken up by a
    space, so that no text can open or close a turn."""
    def plain(part: str | None) -> str:
        return (part or "").replace(OPEN, "< |im_start|>").replace(CLOSE, "< |im_end|>")

    return "".join(f"{OPEN}{plain(t['role']) or 'unknown'}\n{plain(t['text'])}{CLOSE}\n" for t in turns)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            turns = part["turns"].to_pylist()
            hashes = [prefix_hashes(t) for t in turns]
            yield pa.RecordBatch.from_arrays(
                [part["conv_id"], part["logged"], pa.array([len(t) for t in turns], pa.int64()), pa.array([h[-1] for h in hashes], pa.binary()),
                 pa.array([h[:-1] for h in hashes], pa.list_(pa.binary())), pa.array([render(t) for t in turns], pa.string())],
                ["conv_id", "logged", "n_turns", "whole", "prefixes", "rendered"])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with, rendered for training.

    Takes (conv_id, turn, role, text); other columns are ignored. A log that stores the whole
    conversation at each turn holds many prefixes of one exchange. A conversation whose turns
    (role and text) are the first turns of a longer one is dropped; of equal ones, that with the
    smallest conv_id stays. Returns ``conv_id``, ``n_turns``, ``copies`` (equal conversations, itself
    included) and ``rendered``.

    Turns are ordered by ``turn``, ties by role and text; repeated rows count once. A null role is
    rendered as 'unknown', a null text as empty. Nothing tells which rows with a null conv_id belong
    together, so each is a conversation of one turn.
    """
    talks = turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.lit(1).cast("long").alias("logged"), F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    single = (turns.where("conv_id is null").groupBy(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
              .agg(F.count("*").alias("logged"), F.min("turn").alias("turn")))
    talks = talks.union(single.select(F.lit(None).cast(turns.schema["conv_id"].dataType), "logged", F.array(F.struct("turn", "role", "text"))))
    talks = store(talks.mapInArrow(_format, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, logged long, n_turns long, "
                                            "whole binary, prefixes array<binary>, rendered string"), "conversations")
    begun = talks.select(F.explode("prefixes").alias("whole")).distinct()
    kept = talks.groupBy("whole").agg(F.min("conv_id").alias("first"), F.sum("logged").alias("copies")).join(begun, "whole", "left_anti")
    return (talks.join(kept, "whole").where(F.col("conv_id").eqNullSafe(F.col("first")))
            .select("conv_id", "n_turns", "copies", "rendered"))
