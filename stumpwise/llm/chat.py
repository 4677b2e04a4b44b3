"""Chat examples for fine-tuning: one for every reply, with all that was said before it.

Turns are written between control strings. Where a text holds such a string itself, or
one that common chat templates use, a backslash goes into it, so that no text can pass
for a mark; reading back takes it out again. Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Opening character, then the rest, of control strings in common templates: <|...|>, <s>,
#: </s>, [INST], [/INST], <<SYS>>, <</SYS>>. Backslashes between them mark an escaped one.
_CONTROL = r"(?:\||/?s>|/?INST\]|</?SYS>>)"
_TURN = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"


def escape(text: Column) -> Column:
    """One backslash more inside each control string."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """One backslash less: the exact reverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL})", "$1")


def reply_examples(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One example per reply: conv_id, example, text, loss_start, loss_chars.

    ``conversations`` has conv_id, turn, role and text. ``text`` holds all turns up to the
    reply that ends it, and only that reply's ``loss_chars`` characters from
    ``loss_start`` are to be learnt. ``example`` is the number of turns in it. What
    follows the last reply makes one more example of the whole conversation without
    anything to learn (``loss_chars`` null), so nothing said is lost.

    A null role or text is empty. Turns of one number, and repeated rows, stay and are
    ordered by role and text; a null number comes first. Rows without a conv_id form one
    conversation. The examples of a conversation are as long together as its turns and
    their predecessors, so its size is that of one training text, not of the table.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("_turns"))
    body = F.transform("_turns", lambda t: escape(t["text"]))
    heads = F.transform("_turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)))
    roles = F.transform("_turns", lambda t: t["role"])
    parts = turns.select("conv_id", roles.alias("_roles"), heads.alias("_heads"), body.alias("_body"))
    written = F.zip_with("_heads", "_body", lambda head, text: F.concat(head, text, F.lit(END)))
    parts = parts.select("conv_id", "_roles", "_body", written.alias("_written"))
    size = F.size("_roles")
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (F.get("_roles", i - 1) == reply_role) | (i == size))
    each = parts.select("conv_id", "_roles", "_body", "_written", F.explode(ends).alias("example"))
    reply = F.element_at("_body", F.col("example"))
    taught = F.element_at("_roles", F.col("example")) == reply_role
    text = F.array_join(F.slice("_written", 1, F.col("example")), "")
    return (each.select("conv_id", "example", text.alias("text"), F.when(taught, F.length(reply)).alias("loss_chars"))
            .select("conv_id", "example", "text",
                    (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars"))


def read_back(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say: conv_id, turns (role, text), taught, formatted_chars.

    ``turns`` is read from the longest example, ``taught`` joins what the loss masks of all
    examples cover, both unescaped.
    """
    taught = F.when(F.col("loss_chars").isNotNull(),
                    unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars"))))
    read = (examples.withColumn("_taught", taught).groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("_whole"), F.sum(F.length("text")).alias("formatted_chars"),
                 F.sort_array(F.collect_list(F.struct("example", F.coalesce("_taught", F.lit("")).alias("said")))).alias("_said")))
    turns = F.zip_with(F.regexp_extract_all("_whole", F.lit(_TURN), F.lit(1)),
                       F.regexp_extract_all("_whole", F.lit(_TURN), F.lit(2)),
                       lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))
    return read.select("conv_id", turns.alias("turns"),
                       F.array_join(F.transform("_said", lambda s: s["said"]), "").alias("taught"), "formatted_chars")
