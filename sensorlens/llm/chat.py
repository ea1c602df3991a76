"""Chat formatting: conversations as marked-up texts with a loss mask, in Spark expressions only.

A turn reads `<|im_start|>role`, a line feed, the text, `<|im_end|>` and a line
feed. Adjacent turns of one role share one pair of markers, with `<|im_sep|>`
between their texts. A control string begins with `<|`; where a text holds `<`,
any number of backslashes and `|`, one backslash is added after the `<`, so texts
never form a marker and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE_FEED = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|lf|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: conversation, formatted, loss_spans.

    loss_spans holds (start, length) of each text of `learned_role` in `formatted`, in code
    points from 1. Null roles and texts count as empty. Turns are ordered by turn number,
    null first, and turns with equal numbers by role and text; repeated rows stay. A null
    conversation id is a conversation of its own.
    """
    rows = turns.select(
        F.col(conversation_column).alias("conversation"),
        F.struct(
            F.col(turn_column).alias("turn"),
            F.replace(escape(F.coalesce(role_column, F.lit(""))), F.lit("\n"), F.lit(LINE_FEED)).alias("role"),
            escape(F.coalesce(text_column, F.lit(""))).alias("text"),
        ).alias("item"),
    )
    sorted_turns = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("item")).alias("items"))

    def differs(i: Column, j: Column) -> Column:
        """Whether turns i and j, from 1, have different roles; also true beyond either end."""
        return ~F.coalesce(
            F.try_element_at("items", F.nullif(i, F.lit(0)))["role"] == F.try_element_at("items", j)["role"], F.lit(False)
        )

    def mark(item: Column, i: Column) -> Column:
        """What stands before a turn's text, the text, and what stands after it."""
        opens = F.concat(F.lit(START), item["role"], F.lit("\n"))
        return F.struct(
            F.when(differs(i, i + 1), opens).otherwise(SEPARATOR).alias("before"),
            item["text"].alias("text"),
            F.when(differs(i + 1, i + 2), END + "\n").otherwise("").alias("after"),
            (item["role"] == learned_role).alias("learned"),
        )

    def add_span(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["before"])
        span = F.struct(begin.alias("start"), F.length(piece["text"]).alias("length"))
        return F.struct(
            (begin + F.length(piece["text"]) + F.length(piece["after"])).alias("at"),
            F.when(piece["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    none = F.lit(None).cast("struct<at: int, spans: array<struct<start: int, length: int>>>")
    begin = F.coalesce(
        none, F.from_json(F.lit('{"at": 1, "spans": []}'), "at int, spans array<struct<start: int, length: int>>")
    )
    marked = sorted_turns.select("conversation", F.transform("items", mark).alias("pieces"))
    return marked.select(
        "conversation",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("pieces", begin, add_span, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns, structs of role and text, that a formatted conversation was made of."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turns_of(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(LINE_FEED), F.lit("\n")))
        body = F.substr(block, F.locate("\n", block) + F.lit(1))
        texts = F.split(F.substring_index(body, END, 1), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, without a break."""
    parts = F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"], s["length"])))
    return F.array_join(parts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learned text, both read back from its formatted text."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = format_conversations(turns).select(
        "conversation",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
