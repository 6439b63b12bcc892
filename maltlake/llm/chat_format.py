"""Turn conversations into training examples, one for every assistant turn.

An example holds all turns before the reply as context and the reply itself
as the only part that a model is trained on.  A turn is written as

    <|turn|>role<|text|>text<|end|>

and every control string starts with ``<|``.  Inside roles and texts each
backslash is doubled and ``<|`` becomes ``<\\|``, so a text can never forge a
turn and :func:`read_turns` gives the texts back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def training_examples(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", reply_role: str = "assistant") -> DataFrame:
    """One example per reply: ``conv``, ``example``, ``formatted``, ``loss_start`` and ``loss_chars``.

    ``formatted`` is the written context and reply; the model is trained on
    the ``loss_chars`` characters from ``loss_start`` (from 0) only, which are
    the escaped reply.  A conversation that does not end in a reply gets one
    more example, with all of its turns and nothing to train on, so that
    the examples hold every turn.

    NULL roles and texts are written as empty.  Turns are ordered by ``turn``
    (NULL first), then role and text; repeated rows are turns of their own.  A
    NULL ``conv`` is one conversation.  An empty table gives no example.
    """
    said = F.struct(F.col(turn).alias("at"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = conversations.groupBy(F.col(conv).alias("conv")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    written = turns.select("conv", F.transform("turns", lambda t: F.struct(
        (t["role"] == reply_role).alias("reply"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    each = written.select("conv", "turns", F.posexplode("turns").alias("at", "last")).where(
        F.col("last.reply") | (F.col("at") == F.size("turns") - 1))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("at")),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    opened = each.select("conv", "at", "last", F.concat(context, F.col("last.head")).alias("opened"))
    return opened.select(
        F.col("conv").alias(conv), F.col("at").alias("example"),
        F.concat("opened", "last.body", F.lit(END)).alias("formatted"),
        F.length("opened").cast("long").alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.body")).otherwise(0).cast("long").alias("loss_chars"))


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of (role, text), read back from its written form."""
    parts = F.split(formatted, "<\\|turn\\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def trained_text(formatted: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The text under an example's loss mask, unescaped."""
    return unescape(F.substring(formatted, loss_start.cast("int") + 1, loss_chars.cast("int")))


def digest_examples(examples: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples hold, read back from the written form.

    ``n_turns`` and ``turns_sha256`` (role, line end, text, line end per turn)
    come from the longest example; ``loss_chars`` (code points) and ``loss_sha256`` from the
    text under every loss mask, in order; ``formatted_chars`` sums all examples.
    """
    masked = trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars"))
    per = examples.select(F.col(conv).alias("conv"), "example", F.length("formatted").alias("chars"), masked.alias("loss"),
                          "formatted")
    whole = per.groupBy("conv").agg(
        F.max_by("formatted", "example").alias("longest"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"))
    turns = whole.withColumn("turns", read_turns(F.col("longest")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        F.col("conv").alias(conv), F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")

