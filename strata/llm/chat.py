"""Chat formatting with a grammar that can be read back.

A conversation is written as turns ``<s>role``, a line feed, the text and
``</s>``. After writing, the result is parsed again; conversations that do not
come back identical, or in which somebody says a control string, are written
anew with these strings escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: Strings that mean something to a model or to the parser, in the pattern's groups: first
#: character, escapes, rest.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|<SYS>>|</SYS>>)"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, one more if it has some."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _render(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE)))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    bodies = F.filter(F.split(formatted, f"(?<={CLOSE})"), lambda x: x != "")
    return F.transform(bodies, _parse_turn)


def _parse_turn(turn: Column) -> Column:
    inner = F.regexp_replace(turn, f"^{OPEN}|{CLOSE}$", "")
    return F.struct(
        unescape(F.substring_index(inner, "\n", 1)).alias("role"),
        unescape(F.substring(inner, F.instr(inner, "\n") + 1, F.length(inner))).alias("text"),
    )


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id, formatted, loss_spans``: one text per conversation.

    ``loss_spans`` are the places (first character from 0, number of characters) of what the
    assistant says, the part that a model learns. ``parse`` returns the turns as they were.
    Turns are in the order of their number, equal ones by role and text. A null role or text
    is empty; a line feed in a role is a space. Repeated rows are repeated turns, and a row without
    a conversation id is a conversation of its own. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.when(F.col(conv_col).isNull(), F.monotonically_increasing_id()).alias("alone"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.translate(F.coalesce(F.col(role_col), F.lit("")), "\n", " ").alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ).alias("t"),
    )
    talks = rows.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    said = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    safe = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    plain = talks.withColumn("parts", _render(F.col("turns")))
    speaks_control = F.exists("turns", lambda t: t["role"].rlike(CONTROL) | t["text"].rlike(CONTROL))
    same = ~speaks_control & (parse(F.array_join("parts", "")) == said)
    written = (
        plain.withColumn("parts", F.when(same, F.col("parts")).otherwise(_render(safe)))
        .withColumn("formatted", F.array_join("parts", ""))
        .withColumn("identical", parse(F.col("formatted")) == said)
    )
    lengths = F.transform("parts", F.length)
    spans = F.aggregate(
        F.arrays_zip(F.col("turns.role").alias("role"), lengths.alias("size")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + x["size"]).alias("at"),
            F.when(
                x["role"] == "assistant",
                F.concat(acc["spans"], F.array(F.struct(
                    (acc["at"] + len(OPEN + "assistant\n")).alias("start"),
                    (x["size"] - len(OPEN + "assistant\n" + CLOSE)).alias("length"),
                ))),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
    )["spans"]
    checked = F.when(F.col("identical"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not read back identically: "), F.col("conv_id").cast("string")))
    )
    return written.select("conv_id", checked.alias("formatted"), spans.alias("loss_spans"))


def masked_text(formatted: Column, spans: Column) -> Column:
    """What lies under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
