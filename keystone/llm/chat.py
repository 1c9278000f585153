"""Chat formatting with prefix-target expansion.

Every assistant turn becomes one training example: all turns up to it are the
text, and only its reply is under the loss mask.  A conversation that doesn't
end with an assistant turn has one more example, with an empty mask, so the
examples always hold every turn.

``<|im_start|>role<|im_sep|>text<|im_end|>`` marks a turn.  Roles and texts are
escaped so that ``<|`` never stands in them: a backslash becomes two, and ``<|``
becomes ``<\\|``.  Reading back undoes both.

Turns are ordered by ``turn``, then role and text, so repeated turn numbers and
repeated rows keep a fixed order.  Null roles and texts are empty.  The output
grows with the square of a conversation's turns: that is what the expansion
asks for.  Turns are shuffled once, before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def prefix_target_examples(conversations: DataFrame) -> DataFrame:
    """Examples of ``conv_id, turn, role, text``.

    Returns ``conv_id, example`` (from 1), ``text``, ``loss_start`` and
    ``loss_length`` (code points; the reply without its marks), and ``is_last``
    for the example that holds the whole conversation.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR)).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    is_target = lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns"))
    chosen = turns.select("conv_id", "turns", F.posexplode(F.filter(places, is_target)).alias("example", "upto"))
    last = F.element_at("turns", F.col("upto"))
    before = F.transform(
        F.slice("turns", F.lit(1), F.col("upto") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))
    )
    parts = chosen.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        F.concat(F.array_join(before, ""), last["head"]).alias("context"),
        last["body"].alias("reply"),
        (last["role"] == "assistant").alias("trainable"),
        (F.col("upto") == F.size("turns")).alias("is_last"),
    )
    return parts.select(
        "conv_id",
        "example",
        F.concat("context", "reply", F.lit(END)).alias("text"),
        F.char_length("context").alias("loss_start"),
        F.when(F.col("trainable"), F.char_length("reply")).otherwise(0).alias("loss_length"),
        "is_last",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    marked = F.filter(F.split(text, r"<\|im_end\|>"), lambda t: t != "")
    halves = F.transform(marked, lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|im_sep\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def read_loss_text(example: DataFrame) -> Column:
    """The unescaped text under the loss mask of an example."""
    return unescape(F.substr(example["text"], example["loss_start"] + 1, example["loss_length"]))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Digests of each conversation, all read back from its formatted examples."""
    turns = read_turns(F.col("text"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        "conv_id",
        F.when(F.col("is_last"), F.size(turns)).cast("long").alias("n_turns"),
        F.when(F.col("is_last"), F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.struct("example", read_loss_text(examples).alias("text")).alias("loss"),
        F.char_length("text").alias("chars"),
    )
    loss = F.array_join(F.array_sort("losses")["text"], "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.collect_list("loss").alias("losses"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.char_length(loss).cast("long").alias("loss_chars"),
            F.sha2(loss, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
