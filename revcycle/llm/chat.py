"""Rendering conversations for training, checked by reading them back.

A turn is its text between two control strings that tell its role. A deterministic
grammar reads rendered text back into turns. Where the turns read back differ from
the source, the texts hold control strings themselves (or look escaped); these get
one more backslash, which reading removes. The result can always be read back.
Everything runs in built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# control strings of the chat template
CONTROL = r"(?:</?s>|\[/?INST\]|<</?SYS>>)"
TURN = rf"(?s)(?<!\\)(\[INST\]|<s>|<<SYS>>)(.*?)(?<!\\){CONTROL}"


def escape(text: Column) -> Column:
    """One more backslash before every control string."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    """One backslash less before every control string that has any."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{CONTROL})", "$1")


def _render(turn: Column, text: Column) -> Column:
    other = F.concat(F.lit("<<SYS>> "), F.url_encode(turn["role"]), F.lit(" "), text, F.lit(" <</SYS>>"))
    return (F.when(turn["role"] == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
            .when(turn["role"] == "assistant", F.concat(F.lit("<s> "), text, F.lit(" </s>"))).otherwise(other))


def render(turns: Column, escaped: bool) -> Column:
    """One string of all turns, an array of structs with ``role`` and ``text``."""
    return F.array_join(F.transform(turns, lambda t: _render(t, escape(t["text"]) if escaped else t["text"])), "")


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation."""
    def read(opening: Column, inner: Column) -> Column:
        text = F.substring(inner, F.lit(2), F.length(inner) - 2)
        role_end = F.locate(" ", text)
        other = opening == "<<SYS>>"
        role = (F.when(opening == "[INST]", "user").when(opening == "<s>", "assistant")
                .otherwise(F.try_url_decode(F.substring(text, F.lit(1), role_end - 1))))
        return F.struct(role.alias("role"),
                        unescape(F.when(other, F.substring(text, role_end + 1, F.length(text))).otherwise(text))
                        .alias("text"))

    openings, inner = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(openings, inner, read)


def format_conversations(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: ``formatted`` text and ``turns`` as read back from it.

    ``rows`` has ``turn``, ``role`` and ``text``; turns are ordered by number, ties by role and
    text, and repeated rows stay. Null roles and texts count as empty. Other columns are
    ignored. One conversation is one row here, so it must fit into memory.
    """
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy(conversation).agg(F.sort_array(F.collect_list(filled)).alias("_source"))
    source = F.transform("_source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = grouped.select(conversation, source.alias("_source")).withColumn("_plain", render(F.col("_source"), False))
    same = F.coalesce(parse(F.col("_plain")) == F.col("_source"), F.lit(False))
    formatted = F.when(same, F.col("_plain")).otherwise(render(F.col("_source"), True))
    return plain.select(conversation, formatted.alias("formatted")).withColumn("turns", parse(F.col("formatted")))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation: digests and sizes of its turns and of the assistant's texts, which alone count as loss."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    answers = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"])
    return (formatted.withColumn("_loss", F.array_join(answers, ""))
            .select(conversation, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
