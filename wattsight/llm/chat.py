"""Conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are context, and only
the reply itself is trained on. Texts may contain the strings that mark turns, here or in other
templates; those are escaped so that no text can open or close a turn, and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# What follows the first character, < or [, of the control strings of common chat templates.
CONTROL_TAILS = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, in front of any there."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL_TAILS})", "$1$2")


def reply_examples(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """One example for each turn of ``role``, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns`` (context and reply), ``text`` (the formatted example) and
    ``loss_start`` and ``loss_chars``: the code points of ``text`` to train on, from 0. Turns behind
    the last reply, or all turns if there is none, come as one more example with nothing to train on,
    so that the longest example of a conversation always holds all of it.

    Null roles and texts count as empty. Turns are ordered by ``turn``, null first; rows that
    share a turn number are ordered by role and text, and repeated rows stay. Rows with a null
    ``conv_id`` form one conversation.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    name = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(TURN_START), F.url_encode(name), F.lit("\n"))
    part = F.struct("turn", name.alias("role"), text.alias("raw"), head.alias("head"), escape(text).alias("body"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("turns"))
    rendered = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END + "\n")))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.get("turns", i - 1)["role"] == role) | (i == F.size("turns")))
    last = F.get("turns", F.col("n_turns") - 1)
    before = F.array_join(F.slice("rendered", F.lit(1), F.col("n_turns") - 1), "")
    trained = last["role"] == role
    return (
        whole.withColumn("rendered", rendered)
        .withColumn("n_turns", F.explode(ends))
        .select(
            "conv_id", F.col("n_turns").cast("long").alias("n_turns"),
            F.array_join(F.slice("rendered", F.lit(1), F.col("n_turns")), "").alias("text"),
            F.when(trained, F.length(before) + F.length(last["head"])).otherwise(0).alias("loss_start"),
            F.when(trained, F.length(last["body"])).otherwise(0).alias("loss_chars"),
        )
    )


def read_turns(text: Column) -> Column:
    """Turns of a formatted example as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(text, rf"\Q{TURN_END}\E\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substring(F.substring_index(p, "\n", 1), len(TURN_START) + 1, 2 ** 31 - 1)).alias("role"),
        unescape(F.substring(p, F.locate("\n", p) + 1, F.length(p))).alias("text"),
    ))


def read_reply(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The trained part of a formatted example as it was before formatting."""
    return unescape(F.substring(text, loss_start + 1, loss_chars))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted examples say when read back.

    ``turns_sha256`` covers role and text of all turns, each followed by a line feed;
    ``loss_sha256`` and ``loss_chars`` cover all trained replies in order.
    """
    spoken = F.array_join(F.transform(read_turns(F.col("longest")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    reply = F.struct("n_turns", read_reply(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply"))
    trained = F.array_join(F.transform(F.sort_array("replies"), lambda r: r["reply"]), "")
    return (
        examples.groupBy("conv_id").agg(
            F.max("n_turns").alias("n_turns"), F.max_by("text", "n_turns").alias("longest"),
            F.collect_list(reply).alias("replies"), F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_examples"))
        .withColumn("trained", trained)
        .select("conv_id", F.size(read_turns(F.col("longest"))).cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                F.col("formatted_chars").cast("long").alias("formatted_chars"), "n_examples")
    )
