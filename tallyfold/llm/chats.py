"""Formatting conversations that come in many layouts as training text of one template.

Sources write conversations as lists of messages, as prompt and completion, or as instruction and output.
Read together, they are rows of one table that fill different fields. The paths of the nested fields that
a row fills are hashed to a fingerprint, and the fingerprint selects the mapping that turns the row into
turns of role and text. Mappings are data: a new layout is a new entry.

A formatted conversation is a list of segments whose texts, joined, are the training text; each says
whether the model should learn to write it. Strings with which the template or common tokenizers control
a model are escaped inside roles and texts, and come back when turns are read from the formatted text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What begins a turn, ends its role, and ends its text.
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: All strings escaped in texts: after its first sign each takes one more backslash.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: The role whose texts the model should learn to write.
LEARNED = "assistant"


@dataclass(frozen=True)
class Fields:
    """A layout with one field for each turn: role and path, in order. Optional turns may be missing."""

    name: str
    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(path for _, path in self.turns if path not in self.optional)

    def read(self, value) -> Column:
        return F.array_compact(F.array(*(F.when(value(path).isNotNull(), _turn(F.lit(role), value(path))) for role, path in self.turns)))


@dataclass(frozen=True)
class Messages:
    """A layout with a list of messages: the list's path, the fields of role and text, and other names of roles."""

    name: str
    list: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        return (f"{self.list}[]",)

    @property
    def optional(self) -> tuple[str, ...]:
        return f"{self.list}[].{self.role}", f"{self.list}[].{self.text}"

    def read(self, value) -> Column:
        def turn(message: Column) -> Column:
            role = message[self.role]
            for other, usual in self.roles.items():
                role = F.when(message[self.role] == other, F.lit(usual)).otherwise(role)
            return _turn(role, message[self.text])

        return F.transform(value(self.list), turn)


LAYOUTS = (
    Messages("messages", "messages", "role", "content"),
    Messages("from-value", "conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields("prompt", (("user", "prompt"), ("assistant", "completion"))),
    Fields("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), ("system", "input")),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _paths(kind: T.DataType, at: str = "") -> Iterator[str]:
    """The paths of all fields of a schema, as layouts write them."""
    if isinstance(kind, T.StructType):
        for part in kind.fields:
            path = f"{at}.{part.name}" if at else part.name
            yield path
            yield from _paths(part.dataType, path)
    elif isinstance(kind, T.ArrayType):
        yield f"{at}[]"
        yield from _paths(kind.elementType, f"{at}[]")


def _filled(path: str, inside: Column | None = None) -> Column:
    """Whether a row has a value at a path; in lists, whether any entry has."""
    outer, brackets, rest = path.partition("[]")
    value = inside
    for name in filter(None, outer.split(".")):
        value = F.col(f"`{name}`") if value is None else value[name]
    if not brackets or not rest:
        return value.isNotNull()
    return F.coalesce(F.exists(value, lambda entry: _filled(rest, entry)), F.lit(False))


def _fingerprint(paths: Sequence[Column]) -> Column:
    return F.xxhash64(F.array_compact(F.array(*paths, F.lit(None).cast("string"))))


def fingerprint(rows: DataFrame, layouts: Sequence[Fields | Messages] = LAYOUTS) -> Column:
    """A hash of the paths that a row fills, of all those that layouts name."""
    named = {path for layout in layouts for path in (*layout.required, *layout.optional)}
    return _fingerprint([F.when(_filled(path), F.lit(path)) for path in sorted(named & {*_paths(rows.schema)})])


def _matches(layout: Fields | Messages, found: Column) -> Column:
    """Whether a fingerprint is one of a layout, with any of its optional fields."""
    several = (c for n in range(len(layout.optional) + 1) for c in combinations(layout.optional, n))
    return found.isin(*(_fingerprint([F.lit(path) for path in sorted((*layout.required, *more))]) for more in several))


def canonical_turns(rows: DataFrame, layouts: Sequence[Fields | Messages] = LAYOUTS) -> DataFrame:
    """``rows`` with layout, the name of the mapping that fits, and turns, a list of role and text.

    Both replace the fields that layouts read. A null role or text of a message is empty. Both are null
    where no mapping fits: where no field that layouts name is filled, or those of several layouts are.
    Other columns stay as they are; those named layout or turns are replaced.
    """
    there = {*_paths(rows.schema)}
    usable = [layout for layout in layouts if there.issuperset(layout.required)]

    def value(path: str) -> Column:
        return F.col(path) if path in there else F.lit(None).cast("string")

    read = {path.partition("[]")[0].partition(".")[0] for layout in layouts for path in (*layout.required, *layout.optional)}
    others = [c for c in rows.columns if c not in read | {"layout", "turns"}]
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in usable:
        fits = _matches(layout, F.col("_fingerprint"))
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, layout.read(value)).otherwise(turns)
    marked = rows.withColumn("_fingerprint", fingerprint(rows, layouts))
    return marked.select(*(F.col(f"`{c}`") for c in others), name.alias("layout"), turns.alias("turns"))


def _control(before: str) -> str:
    """Matches after the first sign of a control string, of which backslashes may have been put already."""
    rest = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in sorted({c[0] for c in CONTROL})}
    return "|".join(f"(?<={re.escape(first)}){before}(?=\\\\*(?:{ends}))" for first, ends in rest.items())


def escaped(text: Column) -> Column:
    """A text without control strings, from which ``unescaped`` makes the same text again."""
    return F.regexp_replace(text, _control(""), "\\\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _control("\\\\"), "")


def segments(turns: Column) -> Column:
    """The formatted conversation: a list of text and learned, whether the model should learn to write it."""
    part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    return F.flatten(F.transform(turns, lambda turn: F.array(
        part(F.concat(F.lit(START), escaped(turn["role"]), F.lit(SEPARATOR)), F.lit(False)),
        part(escaped(turn["text"]), turn["role"] == LEARNED),
        part(F.lit(END), F.lit(False)),
    )))


def formatted_text(parts: Column) -> Column:
    """The training text of a list of segments."""
    return F.array_join(F.transform(parts, lambda part: part["text"]), "")


def learned_texts(parts: Column) -> Column:
    """The texts that the model should learn to write, as they were before formatting."""
    return F.transform(F.filter(parts, lambda part: part["learned"]), lambda part: unescaped(part["text"]))


def turns_of(text: Column) -> Column:
    """The turns of a formatted text."""
    each = F.split(text, re.escape(END))
    return F.transform(F.slice(each, F.lit(1), F.size(each) - 1), lambda turn: F.struct(
        unescaped(F.substring_index(F.substring(turn, len(START) + 1, 2**31 - 1), SEPARATOR, 1)).alias("role"),
        unescaped(F.substring_index(turn, SEPARATOR, -1)).alias("text"),
    ))


def gathered(rows: DataFrame, id: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Conversations stored as one row for each turn, in the layout of messages: ``id`` and messages.

    Turns of equal order are sorted by role and text. Repeated rows stay. Each conversation becomes one
    row, so it has to fit into a task.
    """
    turn = F.struct(F.col(order).alias("order"), F.col(role).alias("role"), F.col(text).alias("content"))
    found = rows.groupBy(id).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select(id, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages"))


def format_chats(rows: DataFrame, layouts: Sequence[Fields | Messages] = LAYOUTS) -> DataFrame:
    """``canonical_turns`` with segments, the formatted conversation, in place of turns; null where they are."""
    found = canonical_turns(rows, layouts)
    others = [F.col(f"`{c}`") for c in found.columns if c not in ("turns", "segments")]
    return found.select(*others, segments(F.col("turns")).alias("segments"))
