"""Chat records of different layouts as canonical turns, and turns as reversible training text."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """How one record layout gives turns.

    ``fields`` are its nested field paths, ``[]`` for list elements. With ``messages``, the turns are that
    list's elements, whose ``role`` and ``text`` are named; else ``turns`` lists a role and the field or
    fields that make up its text, joined by a blank line. ``roles`` renames roles.
    """

    fields: tuple[str, ...]
    messages: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), "messages", "role", "content"),
    Layout(("conversations[].from", "conversations[].value"), "conversations", "from", "value",
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(("instruction", "output"), turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("instruction", "input", "output"), turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("prompt", "completion"), turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("prompt", "response"), turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("system", "prompt", "response"), turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("role", "text"), turns=(("", ("role", "text")),)),
)


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The nested field paths of a type that lead to values."""
    if isinstance(kind, T.StructType):
        return [p for field in kind for p in field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)]
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, T.ArrayType) else [path]


def layout_fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """A hash of the field paths that doesn't depend on their order or types."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _layout_turns(layout: Layout) -> Column:
    """The layout's mapping as an expression over a record's columns."""
    if layout.messages:
        def turn(message: Column) -> Column:
            role = message[layout.role]
            for old, new in layout.roles:
                role = F.when(message[layout.role] == old, new).otherwise(role)
            return F.struct(role.alias("role"), message[layout.text].alias("text"))
        return F.transform(F.col(layout.messages), turn).cast(TURNS)
    if layout.fields == ("role", "text"):
        return F.array(F.struct("role", "text")).cast(TURNS)
    texts = {role: F.array_join(F.filter(F.array(*(F.col(f).cast("string") for f in fields)), lambda x: x != ""), "\n\n")
             for role, fields in layout.turns}
    every = F.array(*(F.struct(F.lit(role).alias("role"), text.alias("text")) for role, text in texts.items()))
    return F.filter(every, lambda x: (x["role"] != "system") | (x["text"] != "")).cast(TURNS)


def canonical_turns(records: DataFrame, key: str, order: str | None = None, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row ``(conv_id, turn, role, text)`` per turn of records in any known layout.

    The fingerprint of the columns besides ``key`` and ``order`` selects the mapping. Where it is unknown, columns that
    belong to no layout are ignored, and the layout with the most fields is taken; without any, a
    ``ValueError`` names the fields. ``order`` is the column that numbers rows where each holds
    one turn. A record without messages has no turns; null texts stay null.
    """
    schema = T.StructType([field for field in records.schema if field.name not in (key, order)])
    paths, known = field_paths(schema), {layout_fingerprint(layout.fields): layout for layout in layouts}
    parts = [paths, *([p for p in paths if p in x.fields] for x in sorted(layouts, key=lambda x: -len(x.fields)))]
    layout = next((known[mark] for mark in map(layout_fingerprint, parts) if mark in known), None)
    if layout is None:
        raise ValueError(f"no layout for the fields {sorted(field_paths(schema))}")
    at = F.col(order).cast("long") if order else F.lit(0).cast("long")
    turns = records.select(F.col(key).alias("conv_id"), at.alias("row"), F.posexplode(_layout_turns(layout)).alias("place", "said"))
    return turns.select("conv_id", (F.col("row") if order else F.col("place").cast("long")).alias("turn"), "said.role", "said.text")


# Control strings of the template. Each that occurs inside a text, with any backslashes before it, gets one
# more; a line break parts texts from the template's own control strings.
_CONTROL = r"(\\*(?:### (?=[^\n:]*:)|</turn>))"
HEAD, END = "### ", "\n</turn>\n"


def format_turns(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """Training text of each turn, with the part that counts for the loss.

    A turn is ``### role: text`` with ``</turn>`` on a line of its own; control strings inside texts are
    escaped. Returns ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and
    ``loss_length`` (characters; length 0 for all but turns of the role ``learned``). The texts of a
    conversation's turns in order are its text, so no conversation has to fit into one row. A null
    text is empty, a null role too.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"([\\:\n])", r"\\$1")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _CONTROL, r"\\$1")
    head = F.concat(F.lit(HEAD), role, F.lit(": "))
    return turns.select("conv_id", "turn", F.concat(head, text, F.lit(END)).alias("formatted"), F.length(head).cast("long").alias("loss_start"),
                        F.when(F.col("role") == learned, F.length(text)).otherwise(0).cast("long").alias("loss_length"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The inverse of ``format_turns``: ``role``, ``text`` and ``learned``, the text under the loss mask."""
    head = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)\n</turn>\n$"

    def plain(text: Column) -> Column:
        return F.regexp_replace(text, r"\\" + _CONTROL, "$1")

    masked = F.col("formatted").substr(F.col("loss_start").cast("int") + 1, F.col("loss_length").cast("int"))
    return formatted.select("conv_id", "turn", F.regexp_replace(F.regexp_extract("formatted", head, 1), r"(?s)\\(.)", "$1").alias("role"),
                            plain(F.regexp_extract("formatted", head, 2)).alias("text"), plain(masked).alias("learned"),
                            F.length("formatted").cast("long").alias("chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Count, length and SHA-256 of every conversation's turns and learned text, as ``read_turns`` gives them.

    Turns go through in order, a batch at a time, so a conversation may be longer than memory. Turns
    with the same number are ordered by role and text.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        key, count, loss, chars, turns_hash, loss_hash = None, 0, 0, 0, sha256(), sha256()

        def row() -> list:
            return [key, count, turns_hash.hexdigest(), loss, loss_hash.hexdigest(), chars]

        for batch in batches:
            rows = []
            for conversation, role, text, learned, length in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "learned", "chars"))):
                if conversation != key or not count:
                    if count:
                        rows.append(row())
                    key, count, loss, chars, turns_hash, loss_hash = conversation, 0, 0, 0, sha256(), sha256()
                turns_hash.update(f"{role}\n{text}\n".encode())
                loss_hash.update(learned.encode())
                count, loss, chars = count + 1, loss + len(learned), chars + length
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in rows], schema)
        if count:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = turns.select("conv_id", "turn", "role", "text", "learned", "chars").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
