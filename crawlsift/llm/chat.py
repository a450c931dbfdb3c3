"""Chat formatting: one training example per assistant reply, with all earlier turns as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Double the bar of every ``<|``, so that no text holds a control string; ``unescape`` undoes it."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Expand each conversation into one example per assistant turn.

    A turn reads ``<|turn|>role<|text|>text<|end|>``. An example holds the turns up to one reply, and
    only that reply's text is trainable: ``loss_length`` characters from ``loss_start`` (from 0).
    Turns after the last reply follow in a last example with nothing trainable, so no turn is lost.

    Takes rows of conv_id, turn, role and text, in any order; other columns are left out. Null roles
    and texts count as empty, repeated rows as turns of their own, turns of one number are ordered by
    role and text. Returns conv_id, n_turns (in this example), text, loss_start and loss_length.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = F.transform("turns", lambda t: F.struct(
        (t.role == "assistant").alias("reply"),
        F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT)).alias("head"), escape(t.text).alias("body")))
    lasts = F.filter(F.sequence(F.lit(1), F.size("parts")),
                     lambda i: F.element_at("parts", i).reply | (i == F.size("parts")))
    examples = turns.select("conv_id", parts.alias("parts")).select("conv_id", "parts", F.explode(lasts).alias("n_turns"))
    context = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("n_turns") - 1),
                                       lambda p: F.concat(p.head, p.body, F.lit(END))), "")
    last = F.element_at("parts", F.col("n_turns"))
    examples = examples.select("conv_id", "n_turns", F.concat(context, last.head).alias("before"), last.alias("last"))
    return examples.select(
        "conv_id", "n_turns", F.concat("before", "last.body", F.lit(END)).alias("text"),
        F.length("before").alias("loss_start"), F.when(F.col("last.reply"), F.length("last.body")).otherwise(0).alias("loss_length"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back into one row per conversation.

    turns_sha256 is the digest of role, line feed, text and line feed of each turn; loss_sha256 that of
    all trainable text in order, loss_chars its length; formatted_chars counts all examples.
    """
    reply = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length")))
    per = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("n_turns", reply.alias("reply")))).alias("replies"))
    turns = F.split(F.col("whole"), r"<\|turn\|>")
    turns = F.slice(turns, F.lit(2), F.size(turns))
    plain = F.array_join(F.transform(turns, lambda t: F.concat(
        unescape(F.substring_index(t, TEXT, 1)), F.lit("\n"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)), F.lit("\n"))), "")
    loss = F.array_join("replies.reply", "")
    return per.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
                      F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
