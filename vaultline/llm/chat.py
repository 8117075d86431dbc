"""Chat formatting: every assistant turn becomes a training example of its own.

A conversation is formatted once.  The example of an assistant turn is the
formatted text up to that turn's end: all preceding turns are context, and
only the reply is trainable.  All steps are native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The template: a turn is START role MIDDLE text END.
START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"

#: Strings that this or another common chat template gives a meaning: <|...|> marks,
#: <s>, </s>, [INST] and [/INST].  Inside a text, a backslash after the first
#: character breaks them up; one that stands there already gets one more.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Text without control strings, from which :func:`unescape` restores the original."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def format_examples(conversations: DataFrame) -> DataFrame:
    """One training example for each assistant turn.

    Takes conv_id, turn, role, text; returns conv_id, example (from 1), text,
    loss_start and loss_length (in characters, from 0): the reply without its
    role and closing mark.  Turns are ordered by turn, then role and text
    (NULLs first), so repeated turns stay and keep one order.  A NULL role or
    text is empty.  Turns after the last reply close the conversation with an
    example that has nothing to learn (loss_length 0 and loss_start NULL), so
    no turn is lost.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(START), escape(t.role), F.lit(MIDDLE)).alias("head"),
            escape(t.text).alias("body"),
            (t.role == "assistant").alias("reply"),
        ),
    )
    formatted = turns.select("conv_id", pieces.alias("pieces")).select(
        "conv_id", "pieces", F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body, F.lit(END))), "").alias("whole")
    )
    # Walk over the turns once, noting where each one's text begins and ends.
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int,until:int>>)").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state.at + F.length(piece.head)
        until = begin + F.length(piece.body) + F.lit(len(END))
        span = F.struct(begin.alias("start"), F.length(piece.body).alias("length"), until.alias("until"))
        return F.struct(until.alias("at"), F.when(piece.reply, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    spans = F.aggregate("pieces", start, step, lambda s: s.spans)
    tail = F.struct(F.lit(None).cast("int").alias("start"), F.lit(0).alias("length"), F.length("whole").alias("until"))
    answered = formatted.select("conv_id", "whole", spans.alias("spans")).select(
        "conv_id", "whole",
        F.when(F.coalesce(F.try_element_at("spans", F.lit(-1)).until, F.lit(0)) == F.length("whole"), F.col("spans")).otherwise(F.concat("spans", F.array(tail))).alias("spans"),
    )
    return answered.select("conv_id", "whole", F.posexplode("spans").alias("example", "span")).select(
        "conv_id", (F.col("example") + 1).alias("example"), F.expr("substring(whole, 1, span.until)").alias("text"),
        F.col("span.start").alias("loss_start"), F.col("span.length").alias("loss_length"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, as digests.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    of each turn), loss_chars and loss_sha256 (the replies as trained on),
    formatted_chars (characters of all examples) and n_examples.
    """
    reply = F.expr(f"substring(text, loss_start + 1, loss_length)")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", unescape(reply).alias("reply"))))).alias("replies"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        F.count("loss_start").alias("n_examples"),
    )
    turns = F.slice(F.split("text", r"<\|turn\|>"), F.lit(2), F.size(F.split("text", r"<\|turn\|>")))
    read = F.transform(
        turns,
        lambda t: F.concat(unescape(F.substring_index(t, MIDDLE, 1)), F.lit("\n"), unescape(F.regexp_extract(t, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)), F.lit("\n")),
    )
    loss = F.array_join(F.transform("replies", lambda r: r.reply), "")
    return whole.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars", "n_examples",
    )
