"""Chat formatting: any common layout of prompts, instructions and messages to one template.

The names of a table's columns and nested fields are its fingerprint. It selects the
declaration that says where that layout keeps its roles and texts, so a new layout is
one more entry in LAYOUTS. The canonical form is one row per conversation with its
turns in order; ``format_turns`` writes it in a template and marks what to train on.

The template wraps each turn as ``<|im_start|>role``, the text, ``<|im_end|>``. Control
strings of this and other common templates inside a text get a backslash after their
first character (one more if there were some), so no text can end its turn or start
another, and reading back removes exactly what was added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = r"(\|\w+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
LEARNED_ROLE = "assistant"
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> Iterable[str]:
    """Paths of all leaf fields, with [] for the elements of an array."""
    if isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{prefix}[]")
    elif isinstance(kind, StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)
    else:
        yield prefix


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def _turn(role: Column | str, text: Column, order: Column | None = None) -> Column:
    role = F.lit(role) if isinstance(role, str) else F.coalesce(role.cast("string"), F.lit(""))
    named = F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair)), role), role)
    fields = [named.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text")]
    return F.struct(*([order.alias("turn")] if order is not None else []), *fields)


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns. ``turns`` makes an array of (role, text), or,
    if ``per_row``, one row's (turn, role, text)."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]
    per_row: bool = False


def _messages(column: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(column, lambda m: _turn(m[role], m[text]))


def _instruction() -> Column:
    given = F.when(F.trim(F.coalesce("input", F.lit(""))) != "", F.concat_ws("\n\n", "instruction", "input"))
    return F.array(_turn("user", F.coalesce(given, "instruction")), _turn("assistant", F.col("output")))


# The first layout whose fields a table has is taken.
LAYOUTS = (
    Layout(("turn", "role", "text"), lambda: _turn(F.col("role"), F.col("text"), F.col("turn")), per_row=True),
    Layout(("messages[].role", "messages[].content"), _messages("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), _messages("conversations", "from", "value")),
    Layout(("instruction", "input", "output"), _instruction),
    Layout(("prompt", "response"), lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("response")))),
    Layout(("prompt", "completion"), lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("completion")))),
)
BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def layout_of(frame: DataFrame) -> Layout:
    """The layout whose fingerprint the table's fields contain; other fields do not matter."""
    paths = set(field_paths(frame.schema))
    for layout in LAYOUTS:
        found = BY_FINGERPRINT.get(fingerprint(paths & set(layout.paths)))
        if found is layout:
            return layout
    raise ValueError(f"no known conversation layout has only these fields: {sorted(paths)}")


def canonical_turns(frame: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: (conv_id, turns), turns an array of (role, text).

    NULL roles and texts count as empty. In the row-per-turn layout, rows that share
    a turn number are all kept, ordered by role and text; in the others each row is a
    conversation.
    """
    layout = layout_of(frame)
    turns = frame.select(F.col(id_col).alias("conv_id"), layout.turns().alias("turns"))
    if not layout.per_row:
        return turns.withColumn("turns", F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turns")).alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role, t.text)))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Conversations in the template: (conv_id, formatted, loss).

    ``loss`` lists (start, length) in code points of the assistant's texts, the only
    parts that a model should learn to write.
    """

    def parts(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.url_encode(turn.role), F.lit("\n"))
        return F.struct(head.alias("head"), escape(turn.text).alias("text"), (turn.role == LEARNED_ROLE).alias("learn"))

    def add(done: Column, part: Column) -> Column:
        start = done.n + F.length(part.head)
        span = F.struct(start.alias("start"), F.length(part.text).alias("length"))
        spans = F.when(part.learn, F.array_append(done.loss, span)).otherwise(done.loss)
        return F.struct((start + F.length(part.text) + len(END) + 1).alias("n"), spans.alias("loss"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    start = F.struct(F.lit(0).alias("n"), none.alias("loss"))
    written = F.transform("parts", lambda p: F.concat(p.head, p.text, F.lit(END + "\n")))
    return conversations.withColumn("parts", F.transform("turns", parts)).select(
        "conv_id", F.array_join(written, "").alias("formatted"),
        F.aggregate("parts", start, add).loss.alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    written = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        text = piece.substr(F.length(head) + 2, F.length(piece))
        role = F.url_decode(head.substr(F.lit(len(START) + 1), F.length(head)))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(written, turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """The original text under the loss mask, nothing between its parts."""
    return F.array_join(F.transform(loss, lambda s: unescape(formatted.substr(s.start + 1, s.length))), "")
