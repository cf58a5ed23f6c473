"""Conversations of any known layout as one marked-up text with a loss mask.

Records differ in how they hold a conversation: one row for each turn, a prompt with its answer, an instruction with
optional input, a list of messages. The nested field paths of a schema, sorted and hashed, are its fingerprint, and a
table of fingerprints says by which expressions a layout becomes turns. Everything is column expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout, and SQL for its turns: an array of (role, text), or one turn of a conversation."""

    paths: tuple[str, ...]
    turns: str
    by_turn: bool = False


LAYOUTS = (
    Layout(("conv_id", "role", "text", "turn"), "struct(role AS role, text AS text)", by_turn=True),
    Layout(("conv_id", "messages[].content", "messages[].role"),
           "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout(("conv_id", "conversations[].from", "conversations[].value"),
           "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))"),
    Layout(("completion", "conv_id", "prompt"),
           "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    Layout(("conv_id", "prompt", "response"),
           "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    Layout(("conv_id", "instruction", "output"),
           "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))"),
    Layout(("conv_id", "input", "instruction", "output"),
           "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))"),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """The paths of all leaves of a schema; `[]` stands for the items of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}".lstrip("."))]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def find_layout(schema: T.StructType) -> Layout:
    """The layout whose fields a schema has, whatever else it has; of several, the one with most fields, then the first listed."""
    paths = field_paths(schema)
    known = [layout for layout in LAYOUTS if fingerprint([p for p in paths if p in layout.paths]) == fingerprint(layout.paths)]
    if not known:
        raise ValueError(f"no layout has the fields {sorted(paths)}")
    return max(known, key=lambda layout: len(layout.paths))


def canonical_turns(records: DataFrame) -> DataFrame:
    """`conv_id` and `turns`, an array of (role, text), for each conversation of `records`.

    Further columns are left aside, also those that other layouts use. Rows each hold a turn are put in
    order of `turn`; equal numbers are ordered by role and text. A null role or text is empty, and a null list has no turns.
    """
    layout = find_layout(records.schema)
    turns = F.expr(layout.turns)
    if layout.by_turn:
        item = F.struct(F.col("turn").alias("turn"), turns.alias("said"))
        rows = records.select("conv_id", item.alias("item")).groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
        rows = rows.select("conv_id", F.col("items.said").alias("turns"))
    else:
        rows = records.select("conv_id", F.coalesce(turns, F.expr("array()")).alias("turns"))
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(text(t["role"]).alias("role"), text(t["text"]).alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    """Break up every `<|` so that no text holds a mark; a backslash more for each that already stands between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `formatted` and `loss_spans` (start and length in characters of what a model should learn to say).

    Takes the result of `canonical_turns`. Each turn is written as start mark, role, separator, text and end mark; the
    spans cover the texts of the assistant's turns.
    """
    parts = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == LEARNED_ROLE).alias("learned"))).alias("parts"))
    span = "struct<start:int,length:int>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start, length = state["at"] + F.char_length(part["head"]), F.char_length(part["body"])
        here = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(part["learned"], F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return parts.select("conv_id", text.alias("formatted"), F.aggregate("parts", begin, add, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns, an array of (role, text), that a formatted text was made of."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SEPARATOR, -1), END, 1)).alias("text")))


def learned_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result, to compare two builds of a corpus.

    `n_turns`, `turns_sha256` (of role, newline, text, newline of every turn), `loss_chars` and `loss_sha256` (of all
    text under the loss mask) and `formatted_chars`, for each `conv_id`.
    """
    read = format_turns(canonical_turns(records)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(line, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
