"""Chat formatting: bring differently laid out conversations into one template with a loss mask.

A layout is recognised by its *fingerprint*, a hash of the nested field paths it consists of, and each known
fingerprint selects a declarative mapping to canonical turns (role and text). Layouts may differ from row to
row: a record's fingerprint is taken over the fields that are filled in it. Everything is expressed with
built-in functions.

The template marks turns with control strings. Where a text holds something that looks like one, a
backslash goes between its first two characters (and one more where there are some already), which
``read_back`` undoes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role: string, text: string>>"


def fingerprint_of(paths: Iterable[str]) -> str:
    """Hash of nested field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """How a record's fields become turns.

    Either ``each`` names a list of messages and its role and text fields, or ``parts`` lists for each turn
    its role and the fields that make up its text, or ``rows`` names the conversation, order, role and text
    columns of a table with one row per turn.
    """

    name: str
    each: tuple[str, str, str] | None = None
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    rows: tuple[str, str, str, str] | None = None

    @property
    def paths(self) -> list[str]:
        if self.each:
            return sorted(f"{self.each[0]}[].{field}" for field in self.each[1:])
        return sorted(self.rows or [field for _, fields in self.parts for field in fields])

    @property
    def fingerprint(self) -> str:
        return fingerprint_of(self.paths)


#: Tried in this order: a layout with more fields comes before one that it contains.
LAYOUTS = (
    Layout("turn rows", rows=("conv_id", "turn", "role", "text")),
    Layout("messages", each=("messages", "role", "content")),
    Layout("shared conversations", each=("conversations", "from", "value")),
    Layout("system, instruction and input", parts=(
        ("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction and input", parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction", parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("prompt and completion", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and response", parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question and answer", parts=(("user", ("question",)), ("assistant", ("answer",)))),
)


def field_paths(schema: T.StructType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of a list."""
    found = set()
    for field in schema.fields:
        path, kind = prefix + field.name, field.dataType
        while isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        found |= field_paths(kind, path + ".") if isinstance(kind, T.StructType) else {path}
    return found


def _fingerprint(layout: Layout) -> Column:
    """Hash of those paths of the layout that are filled in a row."""
    fields = {layout.each[0]: layout.paths} if layout.each else {path: [path] for path in layout.paths}
    filled = [F.when(F.col(f"`{field}`").isNotNull(), F.lit("\n".join(paths))) for field, paths in fields.items()]
    return F.sha2(F.concat_ws("\n", *filled), 256)


def _turns(layout: Layout) -> Column:
    if layout.each:
        items, role, text = layout.each
        return F.transform(f"`{items}`", lambda m: F.struct(
            m[role].cast("string").alias("role"), m[text].cast("string").alias("text"))).cast(TURNS)
    said = [F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *(
        F.when(F.col(f"`{f}`") != "", F.col(f"`{f}`")) for f in fields)).alias("text"))
        for role, fields in layout.parts]
    return F.array(*said).cast(TURNS)


def canonical_turns(records: DataFrame, id_col: str | None = None, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(``id``, ``layout``, ``turns``) for each conversation; unknown layouts have null turns.

    A table with one row per turn gives one row per conversation, its turns in order; turns without a number
    come last, and equal numbers are ordered by role and text. Other tables give one row per row, ``id``
    from ``id_col``. Null texts are empty, null roles are empty roles, fields that no layout names are ignored.
    A row that fills only some fields of the table's layouts, and so has no fingerprint of its own, gets the
    first of them that it fills at all, with nothing said in the other fields.
    """
    paths = field_paths(records.schema)
    known = [layout for layout in layouts if fingerprint_of(paths.intersection(layout.paths)) == layout.fingerprint]
    if known and known[0].rows:
        conversation, turn, role, text = (F.col(f"`{c}`") for c in known[0].rows)
        said = F.struct(turn.isNull().alias("last"), turn.alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"))
        turns = F.transform(F.array_sort(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"]))
        return records.groupBy(conversation.alias("id")).agg(turns.cast(TURNS).alias("turns")).select(
            "id", F.lit(known[0].name).alias("layout"), "turns")
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    partly = [(option, F.coalesce(*(F.col(f"`{path}`") for path in option.paths)).isNotNull()) for option in known if option.parts]
    filled = [(option, _fingerprint(option) == option.fingerprint) for option in known]
    for option, chosen in reversed(filled + partly):
        layout = F.when(chosen, F.lit(option.name)).otherwise(layout)
        turns = F.when(chosen, _turns(option)).otherwise(turns)
    key = F.col(id_col) if id_col else F.lit(None).cast("string")
    return records.select(key.alias("id"), layout.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """Keep a text from looking like a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role(name: Column) -> Column:
    name = F.coalesce(name, F.lit(""))
    for old, new in ROLES.items():
        name = F.when(name == old, F.lit(new)).otherwise(name)
    return escape(F.replace(F.replace(name, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def format_chat(conversations: DataFrame) -> DataFrame:
    """Add ``segments`` and ``formatted`` to a table with canonical ``turns``.

    ``segments`` are consecutive parts of the formatted text, each with ``loss``: whether a model is trained
    to produce it. Only what assistants say is. ``formatted`` is all segments joined.
    """
    def parts(turn: Column) -> Column:
        role = _role(turn["role"])
        said = escape(F.coalesce(turn["text"], F.lit("")))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(said.alias("text"), (role == "assistant").alias("loss")),
            F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")))

    cut = conversations.withColumn("segments", F.flatten(F.transform("turns", parts)))
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they went in (roles in canonical names)."""
    # The text before the first mark is empty; a text's own control strings are escaped.
    bodies = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda part, place: place > 0)

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        rest = F.substring(body, F.char_length(role) + 2, F.char_length(body) - F.char_length(role) - 1 - len(END) - 1)
        plain = F.regexp_replace(F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(plain.alias("role"), unescape(rest).alias("text"))

    return F.transform(bodies, turn)
