"""Chat formatting: conversations become training examples, one for each reply of the assistant.

An example holds all turns up to a reply, and only that reply's text is to be trained on.
Each turn is written as ``<|role|>text<|end|>``.  A text may itself contain such marks, or
those of other chat templates that a tokenizer would take for control tokens; a backslash
after their first character breaks them up, and one is taken away on reading back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY = "assistant"
END = "<|end|>"
#: First character and rest of the marks <|...|>, <s>, </s>, [INST] and [/INST], with any backslashes between.
_MARK = r"([<\[]){}(\\*)(\||/?s>|/?INST\])"
_CLOSE = r"\|{}(\\*)>"


def escape(text: Column) -> Column:
    """``text`` without a mark that a tokenizer could take for a control token."""
    return F.regexp_replace(text, _MARK.format(""), r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _MARK.format(r"\\"), "$1$2$3")


def _opening(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.regexp_replace(escape(role), _CLOSE.format(""), r"|\\$1>"), F.lit("|>"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, formatted, loss_start, loss_chars, whole) from rows of (conv_id, turn, role, text).

    ``example`` counts a conversation's examples from 1.  The text to train on has
    ``loss_chars`` code points and follows the first ``loss_start`` ones of ``formatted``.
    ``whole`` marks the example that holds the entire conversation.  Where that doesn't end
    with a reply, a last example without anything to train on holds all of it, so no turn is lost.

    Turns with the same number, repeated rows among them, are all kept, in the order of their
    formatted text; a null number comes first.  Null roles and texts count as empty ones, and rows without a
    conv_id form one conversation.  The examples of a conversation grow with the square of its length.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    turn = F.struct(
        F.col("turn"), F.concat(_opening(role), text, F.lit(END)).alias("written"),
        F.when(role == REPLY, F.length(text)).alias("reply_chars"),
    )
    gathered = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    size = F.size("turns")
    # Only positions are exploded, so that one example at a time is in memory.
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (i == size) | F.get("turns", i - 1)["reply_chars"].isNotNull())
    last = F.get("turns", F.col("end") - 1)
    written = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end")), lambda t: t["written"]), "")
    examples = gathered.select("conv_id", "turns", F.posexplode(ends).alias("place", "end")).select(
        "conv_id", (F.col("place") + 1).alias("example"), written.alias("formatted"),
        F.coalesce(last["reply_chars"], F.lit(0)).alias("loss_chars"), (F.col("end") == size).alias("whole"),
    )
    start = F.length("formatted") - F.col("loss_chars") - len(END)
    return examples.select("conv_id", "example", "formatted", start.alias("loss_start"), "loss_chars", "whole")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    turns = F.split(formatted, r"<\|end\|>")

    def read(turn: Column) -> Column:
        close = F.instr(turn, F.lit("|>"))
        role = F.regexp_replace(F.substring(turn, F.lit(3), close - 3), _CLOSE.format(r"\\"), "|$1>")
        return F.struct(unescape(role).alias("role"), unescape(F.substring(turn, close + 2, F.length(turn))).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), read)


def read_reply(examples: DataFrame) -> Column:
    """The text that an example is to be trained on."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_chars"]))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), all read back from the examples.

    They tell whether formatting kept every turn and trains on every reply once.
    """
    examples = reply_examples(conversations)
    turns = F.when(F.col("whole"), read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select("conv_id", "example", turns.alias("turns"), read_reply(examples).alias("reply"), F.length("formatted").alias("chars"))
    gathered = read.select(
        "conv_id", F.when(F.col("turns").isNotNull(), F.struct(F.size("turns").alias("n"), F.sha2(lines, 256).alias("sha256"))).alias("whole"),
        F.struct("example", "reply").alias("reply"), "chars",
    ).groupBy("conv_id").agg(F.max("whole").alias("whole"), F.sort_array(F.collect_list("reply")).alias("replies"), F.sum("chars").alias("chars"))
    trained = gathered.withColumn("trained", F.array_join(F.transform("replies", lambda r: r["reply"]), ""))
    return trained.select(
        "conv_id", F.col("whole.n").cast("long").alias("n_turns"), F.col("whole.sha256").alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
