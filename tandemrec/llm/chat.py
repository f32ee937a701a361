"""Formats conversations as training text, with column expressions only.

The turns of a conversation are collected, sorted and merged where one role
speaks twice in a row. A block of one speaker reads::

    [INST]role
    text
    [/INST]further text of the same speaker
    </s>

``[INST]``, ``[/INST]`` and ``</s>`` are control strings. Where a text holds one
itself, a backslash goes before it, so that a text can neither end its block nor
start another; taking that backslash away gives back the text. Roles are
URL-encoded. Each line break before a control string belongs to the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "[INST]", "[/INST]", "</s>"
CONTROL = r"(\[/?INST\]|</s>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def merged_turns(turns: Column) -> Column:
    """Blocks of ``role, texts`` from sorted turns: neighbours of the same role share a block."""
    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        same = F.when(F.size(blocks) > 0, last["role"].eqNullSafe(turn["role"])).otherwise(F.lit(False))
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(same, F.concat(F.slice(blocks, F.lit(1), F.size(blocks) - 1), F.array(longer))).otherwise(
            F.concat(blocks, F.array(fresh)))

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    go by number, then role, then text; those without a number come first, and
    repeated rows are repeated turns. A null text or role counts as empty.
    ``loss_spans`` are the parts (start and length in code points) that a model
    is trained to write: the texts of ``learned_role``, without the template
    around them.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    blocks = rows.groupBy("conv_id").agg(merged_turns(F.sort_array(F.collect_list("row"))).alias("blocks"))

    # The formatted text in parts, each with its length and whether it is learned.
    part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    plain = lambda text: part(text, F.lit(False))
    inner = lambda block: F.flatten(F.transform(block["texts"], lambda text, i: F.array(
        plain(F.when(i == 0, F.concat(F.lit(OPEN), F.url_encode(block["role"]), F.lit("\n"))).otherwise(F.lit(NEXT))),
        part(escaped(text), block["role"] == learned_role), plain(F.lit("\n")))))
    parts = F.flatten(F.transform("blocks", lambda block: F.concat(inner(block), F.array(plain(F.lit(CLOSE))))))

    spans = "array<struct<start:int,length:int>>"
    start = F.struct(F.lit(1).alias("at"), F.array().cast(spans).alias("spans"))

    def measure(state: Column, piece: Column) -> Column:
        size = F.length(piece["text"])
        span = F.when(piece["learned"], F.array(F.struct(state["at"].alias("start"), size.alias("length"))))
        return F.struct((state["at"] + size).alias("at"), F.concat(state["spans"], F.coalesce(span, F.array().cast(spans))).alias("spans"))

    return (blocks.select("conv_id", parts.alias("parts"))
            .select("conv_id", F.array_join(F.col("parts.text"), "").alias("formatted"),
                    F.aggregate("parts", start, measure, lambda s: s["spans"]).alias("loss_spans")))


def parsed_turns(formatted: str | Column) -> Column:
    """Read the turns back from a formatted text: an array of ``role, text``."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.filter(F.split(formatted, "\n</s>", -1), lambda block: block != "")

    def turns_of(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        texts = F.split(F.substring(block, F.length(header) + 2, F.length(block)), r"\n\[/INST\]", -1)
        role = F.url_decode(F.substring(header, F.lit(len(OPEN) + 1), F.length(header)))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all taken from the formatted text.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; ``loss_sha256`` and ``loss_chars`` cover the learned texts alone.
    """
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"], s["length"])))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (conversations.select("conv_id", "formatted", parsed_turns("formatted").alias("turns"), F.array_join(learned, "").alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
