"""Chat conversations as training text with a mask of what the model learns to say.

A conversation is its turns in order.  Turns of one role that follow each
other share one block; a mark between them keeps them apart:

    <|im_start|>user
    first text<|turn|>second text<|im_end|>
    <|im_start|>assistant
    ...

Texts and roles may hold the marks themselves.  They are escaped, so every
``<|`` of the result is one that this module wrote, and reading the result
gives back exactly the turns it was made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_START, BLOCK_END, NEXT_TURN = "<|im_start|>", "<|im_end|>\n", "<|turn|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double every backslash, then part ``<|`` by a single one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def escape_role(role: Column) -> Column:
    """As for texts; a line break, which would end the role, becomes ``<\\/``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\/"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\/"), F.lit("\n")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of a table (conv_id, turn, role, text): ``segments`` and ``formatted``.

    ``segments`` holds the text in order as (text, learned), where learned
    marks what assistants say; ``formatted`` is all of it joined.  Rows are
    ordered by turn, then role, then text, so ties and repeated rows have one
    result; a null turn comes first, and null roles and texts are empty.  Other
    columns are ignored.  A conversation is one row of the result, so its turns
    meet in one task.
    """
    ordered = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn")
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        opening = F.concat(F.when(i > 0, F.lit(BLOCK_END)).otherwise(F.lit("")), F.lit(BLOCK_START),
                           escape_role(turn["role"]), F.lit("\n"))
        return F.array(
            F.struct(F.when(before == turn["role"], F.lit(NEXT_TURN)).otherwise(opening).alias("text"),
                     F.lit(False).alias("learned")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == LEARNED_ROLE).alias("learned")))

    closing = F.array(F.struct(F.lit(BLOCK_END).alias("text"), F.lit(False).alias("learned")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), closing)
    return (ordered.select("conv_id", segments.alias("segments"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    def block(text: Column) -> Column:
        role = unescape_role(F.substring_index(text, "\n", 1))
        start = F.length(F.substring_index(text, "\n", 1)) + 2
        content = F.substring(text, start, F.length(text) - start - len(BLOCK_END) + 1)
        return F.transform(F.split(content, r"<\|turn\|>", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks) - 1), block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back and digest its turns and what is learned from it."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
        .alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
