"""Chat transcripts as training text, with the loss on what the assistant says.

Template: ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed.  Adjacent turns of one role share a block, and ``<|im_sep|>`` keeps
their border.  Inside texts and roles every ``<|`` gets a backslash between
its characters (one more if it has some), so no text can forge a marker and
``read_turns`` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BORDER, LINE = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>", "<|im_line|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _pattern(marker: str) -> str:
    return marker.replace("|", r"\|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted`` and its ``segments`` (text, loss).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Rows are ordered by turn, then role and text; repeated rows stay.  A null
    text or role counts as empty, null turns come first, and null ids form a
    conversation of their own.  The segments joined are the formatted text;
    those with ``loss`` hold the assistant's escaped texts and no marker.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    starts = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]),
    )

    def block(start: Column, k: Column) -> Column:
        """Marker and text segments of the turns from ``start`` to the next block."""
        end = F.coalesce(F.get("starts", k + 1), F.size("turns") + 1)
        role = F.get("turns", start - 1)["role"]
        head = F.concat(F.lit(START), F.regexp_replace(escaped(role), "\n", LINE), F.lit("\n"))
        marks_loss = role == "assistant"
        texts = F.transform(
            F.slice("turns", start, end - start),
            lambda t, i: F.array(
                F.struct(F.when(i == 0, head).otherwise(F.lit(BORDER)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escaped(t["text"]).alias("text"), marks_loss.alias("loss")),
            ),
        )
        closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
        return F.concat(F.flatten(texts), closing)

    segments = collected.withColumn("starts", starts).select(
        "conv_id", F.flatten(F.transform("starts", block)).alias("segments")
    )
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    blocks = F.filter(F.split(formatted, _pattern(START)), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        role = unescaped(F.replace(role, F.lit(LINE), F.lit("\n")))
        texts = F.split(body, _pattern(BORDER))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
