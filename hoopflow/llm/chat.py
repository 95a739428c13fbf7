"""Chat formatting: conversations to training text with a loss mask, in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT = "<|im_start|>", "<|im_end|>", "<|im_next|>"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless; `unescape` gives the text back."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and `segments`, whose texts in order are the training text.

    Turns are sorted by turn, then role and text. Adjacent turns of one role share a block, parted by a
    control string. Each segment says whether the loss counts it: exactly the assistants' texts do.
    Null roles and texts count as empty, repeated rows are turns of their own, other columns
    are ignored. A conversation is one output row, so its turns meet in one task.
    """
    role = F.replace(escape(F.coalesce(F.col("role").cast("string"), F.lit(""))), F.lit("\n"), F.lit("&nl;"))
    turn = F.struct("turn", role.alias("role"), escape(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        joins = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        opening = F.concat(F.when(i > 0, F.lit(f"{END}\n")).otherwise(F.lit("")), F.lit(START), t["role"], F.lit("\n"))
        control = F.when(joins, F.lit(NEXT)).otherwise(opening)
        return F.array(
            F.struct(control.alias("text"), F.lit(False).alias("loss")),
            F.struct(t["text"].alias("text"), (t["role"] == "assistant").alias("loss")),
        )

    closing = F.array(F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")))
    return sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), closing).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a training text, merged blocks parted again."""
    blocks = F.filter(F.split(text, "<\\|im_end\\|>\n", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        body = F.substr(block, F.lit(len(START) + 1))
        cut = F.instr(body, F.lit("\n"))
        role = unescape(F.replace(F.substr(body, F.lit(1), cut - 1), F.lit("&nl;"), F.lit("\n")))
        texts = F.split(F.substr(body, cut + 1), "<\\|im_next\\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report, read back from the output, their turns and what the loss counts."""
    formatted = format_conversations(turns).withColumn("text", training_text(F.col("segments")))
    counted = F.filter("segments", lambda s: s["loss"])
    rows = formatted.select(
        "conv_id",
        "text",
        read_turns(F.col("text")).alias("turns"),
        F.array_join(F.transform(counted, lambda s: unescape(s["text"])), "").alias("loss_text"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
