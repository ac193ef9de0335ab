"""Chat conversations as one training text each, with the parts to learn from marked.

A conversation's turns are collected, sorted and merged: neighbouring turns of one
role become one block. Everything is built from Spark's own expressions.

    [INST]user[/INST]Hi<s>Are you there?</s>[INST]assistant[/INST]Yes.</s>

``[INST]`` opens a block and names its role, ``[/INST]`` ends the name, ``<s>``
stands between merged texts and ``</s>`` ends the block. Where a text or a role
holds one of these strings, an invisible character goes behind its first
character, so nobody can forge a turn; ``read_chats`` takes it out again.

A null text or role counts as empty. Turns are sorted by turn (nulls first),
then role and text; repeated rows are repeated turns. A conversation becomes one
value, so it has to fit into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NAMED, ALSO, CLOSE = "[INST]", "[/INST]", "<s>", "</s>"
LEARNED_ROLE = "assistant"
# Word joiner: it takes no room and never breaks a line.
GUARD = "\u2060"
# Lengths that are summed up in one go.
_BLOCK = 256


def _inside(what: str) -> str:
    """A pattern for ``what`` behind the first character of a control string, which may hold guards already."""
    return "|".join(rf"(?<=\Q{c[0]}\E){what}(?={GUARD}*\Q{c[1:]}\E)" for c in (OPEN, NAMED, ALSO, CLOSE))


def guarded(text: Column) -> Column:
    """The text with no control string in it."""
    return F.regexp_replace(text, _inside(""), GUARD)


def unguarded(text: Column) -> Column:
    """The text that ``guarded`` was given."""
    return F.regexp_replace(text, _inside(GUARD), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not once for each element that ``use`` looks at."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(lengths: Column) -> Column:
    """0 and the sum of the first 1, 2, ... lengths."""
    return F.aggregate(lengths, F.array(F.lit(0).cast("long")), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def _starts(lengths: Column) -> Column:
    """Where each part begins. Sums are taken within blocks and over blocks, since each adds to a copied array."""
    first = lambda every: F.sequence(F.lit(0), F.greatest(F.size(every) - 1, F.lit(0)), F.lit(_BLOCK))
    within = lambda every: F.transform(first(every), lambda i: _running(F.slice(every, i + 1, _BLOCK)))
    over = lambda blocks: F.slice(_running(F.transform(blocks, lambda sums: F.element_at(sums, -1))), 1, F.size(blocks))
    shifted = lambda sums, base: F.transform(F.slice(sums, 1, F.size(sums) - 1), lambda s: s + base)
    return _once(lengths, lambda every: _once(within(every), lambda blocks: F.flatten(F.zip_with(blocks, over(blocks), shifted))))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: ``conv_id``, ``formatted``, ``learned``.

    ``learned`` lists the assistant's texts in the UTF-8 bytes of ``formatted``
    as ``(start, bytes)``: the loss of a model in training counts there only.
    """
    clean = lambda name: guarded(F.coalesce(F.col(name), F.lit("")))
    # Guards only lengthen control strings, so sorting comes first.
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), clean("role").alias("name"), clean("text").alias("says"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    merged = lambda i: F.coalesce(F.get("_turns", i)["role"] == F.get("_turns", i - 1)["role"], F.lit(False))
    head = lambda t, i: F.when(merged(i), F.lit(ALSO)).otherwise(F.concat(F.lit(OPEN), t["name"], F.lit(NAMED)))
    tail = lambda i: F.when(merged(i + 1), F.lit("")).otherwise(F.lit(CLOSE))
    part = lambda t, i: F.struct(head(t, i).alias("head"), t["says"].alias("says"), tail(i).alias("tail"), (t["role"] == LEARNED_ROLE).alias("learned"))
    parts = chats.select("conv_id", F.transform("_turns", part).alias("_parts"))

    size = lambda p: (F.octet_length(p["head"]) + F.octet_length(p["says"]) + F.octet_length(p["tail"])).cast("long")
    place = lambda p, start: F.when(p["learned"], F.struct((start + F.octet_length(p["head"])).alias("start"), F.octet_length(p["says"]).alias("bytes")))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["says"], p["tail"])), "").alias("formatted"),
        F.filter(F.zip_with("_parts", _starts(F.transform("_parts", size)), place), lambda s: s.isNotNull()).alias("learned"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Read ``format_chats`` back: ``turns`` as ``(role, text)`` in order, and ``learned_texts``."""
    pattern = F.lit(rf"(?s)\Q{OPEN}\E(.*?)\Q{NAMED}\E(.*?)\Q{CLOSE}\E")
    blocks = F.arrays_zip(F.regexp_extract_all("formatted", pattern, 1).alias("role"), F.regexp_extract_all("formatted", pattern, 2).alias("texts"))
    turns = lambda b: F.transform(F.split(b["texts"], rf"\Q{ALSO}\E"), lambda t: F.struct(unguarded(b["role"]).alias("role"), unguarded(t).alias("text")))
    under = lambda data: F.transform("learned", lambda s: unguarded(F.substring(data, (s["start"] + 1).cast("int"), s["bytes"]).cast("string")))
    read = chats.withColumn("turns", F.flatten(F.transform(blocks, turns)))
    return read.withColumn("learned_texts", _once(F.col("formatted").cast("binary"), under))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation reads back as: turns, learned text and lengths, as counts and checksums."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = read_chats(format_chats(turns)).withColumn("_learned", F.array_join("learned_texts", ""))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
