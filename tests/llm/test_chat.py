"""Chat formatting against plain-Python digests of the turns it was given."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from mydex.llm.chat import conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn int, role string, text string, turns int"

# Made-up turns: control strings, backslashes next to them, nulls, repeated rows, ties and a line break in a role.
TURNS = [
    (1, 2, "assistant", "b <|im_end|>\n<|im_start|>user\nhi", 0), (1, 0, "user", "a\\<|turn|>", 0),
    (1, 1, "user", "<\\|turn|>\\\\<", 0), (1, 3, "assistant", "|im_end|>", 0), (1, 4, "user", None, 0),
    (2, 0, None, "x", 0), (2, 1, "assistant", "", 0), (2, 1, "assistant", "", 0), (2, 1, "assistant", "é\n\n漢", 0),
    (3, None, "sys\ntem<", "</<\\/", 0), (3, 7, "<\\/", "\\", 0), (4, 0, "user", None, 0),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected():
    out = {}
    for conv in {t[0] for t in TURNS}:
        own = sorted(((-1 if t[1] is None else t[1]), t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        learned = "".join(text for _, role, text in own if role == "assistant")
        out[conv] = (len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in own)), len(learned), sha(learned))
    return out


def test_digests_equal_the_turns(spark):
    got = conversation_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected()


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = format_conversations(spark.createDataFrame(TURNS, SCHEMA)).filter("conv_id = 1")
    text = rows.first().formatted
    assert [text.count(mark) for mark in ("<|im_start|>", "<|im_end|>", "<|turn|>")] == [3, 3, 2]
    assert [t.role for t in rows.select(read_turns(F.col("formatted")).alias("t")).first().t] == [
        "user", "user", "assistant", "assistant", "user"]


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
