"""Chat formatting and turn repair against plain versions; all turns here are made up."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from shopflow.llm import chat_format, turn_repair

TURNS = "conv_id long, turn long, role string, text string, learned string, start string"
ODD_TEXTS = ["", None, "[INST]", "a</s>b</s>", "[\u2060INST]", "<\u2060\u2060s>é", "[INST", "INST]", "[[INST]]<<s>>", "\n$1\\E\\", "héé 漢字 \U0001f600", "</s>[INST] ok [/INST]"]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_turns(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "system", None, "", "<s>[/INST]"]
    rows = [(c, t, rng.choice(roles[:2] if c % 2 else roles), rng.choice(ODD_TEXTS), "x", "y") for c in range(40) for t in range(rng.randrange(1, 9))]
    rows += [(100, None, "user", "hi", None, None), (100, 1, "user", "hi", None, None), (100, 1, "user", "hi", None, None), (None, 0, "user", "hi", None, None)]
    rows += [(101, t, "assistant" if t % 3 else "user", f"é{t}" * (t % 4), None, None) for t in range(1500)]
    return spark.createDataFrame(rows, TURNS)


def _sorted_turns(df):
    chats = {}
    for r in df.collect():
        chats.setdefault(r.conv_id, []).append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    return {c: [(role, text) for _, _, role, text in sorted(rows)] for c, rows in chats.items()}


def test_formatted_chats_read_back_exactly(odd_turns):
    wanted = _sorted_turns(odd_turns)
    found = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(odd_turns)).collect()}
    assert found.keys() == wanted.keys()
    for conv, turns in wanted.items():
        row = found[conv]
        assert [tuple(t) for t in row.turns] == turns
        assert row.learned_texts == [text for role, text in turns if role == "assistant"]
        blocks = [role for role, _ in itertools.groupby(role for role, _ in turns)]
        assert row.formatted.count(chat_format.OPEN) == row.formatted.count(chat_format.CLOSE) == len(blocks)


def test_chat_digests(odd_turns):
    wanted = _sorted_turns(odd_turns)
    for r in chat_format.chat_digests(odd_turns).collect():
        turns = wanted[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learned), _sha(learned))
        assert r.turns_sha256 == _sha("".join(f"{role}\n{text}\n" for role, text in turns))
    assert chat_format.chat_digests(odd_turns.filter("false")).count() == 0


def _all_repairs(symbols):
    """Every way to mend the turns, with up to two inserted turns in each place."""
    found = []

    def go(i, state, cost, audit, inserted):
        if i == len(symbols) and state in ("", "a"):
            found.append((cost, audit))
        due = "a" if state == "u" else "u"
        if inserted < 2:
            go(i, due, cost + 2, audit + "I", inserted + 1)
        if i == len(symbols):
            return
        role, fault = symbols[i]
        go(i + 1, state, cost + 3, audit + "D", 0)
        if fault in "br":
            return
        extra = fault == "c"
        if role == due or (role == "s" and state == ""):
            go(i + 1, role, cost + extra, audit + "K", 0)
        go(i + 1, due, cost + 2 + extra, audit + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_repairs_are_the_cheapest_and_first_by_alphabet():
    symbols = [r + f for r in "suat" for f in "-cb"]
    for n in range(3):
        for turns in itertools.product(symbols, repeat=n):
            found = turn_repair.repair_turns("".join(turns))
            assert (found.cost, found.audit) == _all_repairs(turns)
    rng = random.Random(1)
    for _ in range(40):  # with longer runs
        turns = [s for s in rng.choices(symbols, k=2) for _ in range(rng.randrange(1, 3))]
        found = turn_repair.repair_turns("".join(turns))
        assert (found.cost, found.audit) == _all_repairs(turns)


def test_long_runs_are_repaired():
    found = turn_repair.repair_turns("u-" * 100_001)
    assert found.cost == 2 * 50_001 and len(found.roles) % 2 == 0


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "Hi!"), (2, 3, "user", "Hi!"), (2, 5, "assistant", "and so"), (2, 9, "tool", None),
        (3, 4, "user", "gone"), (None, 0, "assistant", "Yes. \n"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit(1)).withColumn("cost", F.lit("x"))
    found = {r.conv_id: r for r in turn_repair.repair_conversations(df, F.col("text") == "gone").collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(found[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(found[2]) == (4, 1, 1, 1, 2, 7, "KDKD")
    assert [tuple(t) for t in found[2].repaired] == [("user", "Hi!"), ("assistant", "and so")]
    assert counts(found[3]) == (0, 0, 0, 0, 0, 0, "") and found[3].repaired == []
    assert counts(found[None]) == (0, 0, 0, 0, 0, 2, "IK")
    assert [tuple(t) for t in found[None].repaired] == [("user", ""), ("assistant", "Yes. \n")]
    digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.repair_digests(df, F.col("text") == "gone").collect()}
    assert digests[3] == _sha("") and digests[1] == _sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")
    assert turn_repair.repair_conversations(df.filter("false")).count() == 0
