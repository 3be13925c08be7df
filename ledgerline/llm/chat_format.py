"""Chat records of many layouts written in one template, with a mask over what a model should learn.

The nested field paths of a record are hashed, and the hash selects the
mapping that turns its fields into turns. All work is column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The first character of a control string of this or another common chat template.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>|(?:start|end)_of_turn>)"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """How a record's fields become turns.

    ``turns`` pairs a role with the fields that make up its text; ``@name``
    takes the role from that field. With ``items``, the fields belong to the
    items of that list, and each item is a turn.
    """

    turns: dict[str, tuple[str, ...]]
    items: str = ""
    renamed: dict[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        names = [name for role, texts in self.turns.items() for name in (*([role[1:]] if role[0] == "@" else []), *texts)]
        return [f"{self.items}.{name}" if self.items else name for name in names]


LAYOUTS = (
    Layout({"@role": ("text",)}),
    Layout({"@role": ("content",)}, items="messages"),
    Layout({"@from": ("value",)}, items="conversations", renamed={"human": "user", "gpt": "assistant"}),
    Layout({"system": ("system",), "user": ("instruction", "input"), "assistant": ("output",)}),
    Layout({"system": ("system",), "user": ("prompt",), "assistant": ("completion",)}),
    Layout({"system": ("system",), "user": ("prompt",), "assistant": ("response",)}),
    Layout({"system": ("system",), "user": ("question",), "assistant": ("answer",)}),
)
KNOWN_PATHS = sorted({path for layout in LAYOUTS for path in layout.paths})


def fingerprint(paths: Sequence[str]) -> int:
    """The checksum of sorted field paths, the same as the column expression's."""
    return crc32(" ".join(sorted(paths)).encode())


def _layouts_by_fingerprint() -> dict[int, Layout]:
    """A record may lack some of its layout's fields; the first layout that has all it holds applies."""
    found: dict[int, Layout] = {}
    for layout in LAYOUTS:
        for size in range(len(layout.paths), 0, -1):
            for paths in combinations(layout.paths, size):
                found.setdefault(fingerprint(paths), layout)
    return found


BY_FINGERPRINT = _layouts_by_fingerprint()


def known_paths(schema: StructType) -> list[str]:
    """The known field paths that a table has."""
    found = []
    for column in schema:
        kind = column.dataType.elementType if isinstance(column.dataType, ArrayType) else None
        found += [f"{column.name}.{name}" for name in kind.names] if isinstance(kind, StructType) else [column.name]
    return [path for path in KNOWN_PATHS if path in found]


def _filled(path: str) -> Column:
    items, _, name = path.rpartition(".")
    return F.exists(items, lambda item: item[name].isNotNull()) if items else F.col(path).isNotNull()


def _turns(layout: Layout, there: list[str]) -> Column:
    """The record's turns: a list of role and text."""

    def turn(get, role: str, texts: tuple[str, ...]) -> Column:
        name = get(role[1:]) if role[0] == "@" else F.lit(role)
        for old, new in layout.renamed.items():
            name = F.when(name == old, new).otherwise(name)
        filled = F.array_compact(F.array(*map(get, texts)))
        made = F.struct(F.coalesce(name, F.lit("")).alias("role"), F.array_join(filled, "\n\n").alias("text"))
        return made if role[0] == "@" else F.when(F.size(filled) > 0, made)

    def field_of(item: Column | None):
        def get(name: str) -> Column:
            if (f"{layout.items}.{name}" if item is not None else name) not in there:
                return F.lit(None).cast("string")
            return (F.col(name) if item is None else item[name]).cast("string")

        return get

    if layout.items:
        ((role, texts),) = layout.turns.items()
        return F.transform(layout.items, lambda item: turn(field_of(item), role, texts))
    return F.array_compact(F.array(*[turn(field_of(None), role, texts) for role, texts in layout.turns.items()]))


def canonical_turns(records: DataFrame) -> Column:
    """Each record's turns, as a list of role and text.

    A table whose own fields are those of one layout is converted whole, so
    null fields count as empty. In a table that merges layouts, as a JSON
    reader returns for mixed files, the fields that a record fills select its
    layout. Records of no known layout have null turns. Other columns are not read.
    """
    there = known_paths(records.schema)
    whole = BY_FINGERPRINT.get(fingerprint(there))
    if whole:
        return _turns(whole, there)
    filled = F.array(*[F.when(_filled(path), path) for path in there]) if there else F.array().cast("array<string>")
    own = F.crc32(F.array_join(F.array_compact(filled), " ").cast("binary"))
    found = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in LAYOUTS:
        if set(layout.paths) & set(there):
            found = F.when(own.isin([k for k, v in BY_FINGERPRINT.items() if v is layout]), _turns(layout, there)).otherwise(found)
    return found


def escaped(text: Column) -> Column:
    """The text with every control string broken by a backslash, and every backslash doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """One formatted text per conversation.

    ``key`` names the conversation that a record belongs to; a conversation's
    records are joined in the order of the ``order`` columns (nulls first, ties
    by role and text; repeated records repeat). Returns ``key``; ``formatted``,
    the text; and ``loss``, the places of the assistant's texts in it as
    ``start`` and ``size``, in bytes of UTF-8. Null roles and texts count as
    empty. A conversation without turns has an empty text, an empty table no
    rows. Texts may be of any length, but a whole conversation must fit in a task.
    """
    turns = records.select(F.col(key).alias("key"), F.struct(F.lit(0), *order).alias("place"), F.posexplode_outer(canonical_turns(records)))
    role = escaped(F.col("col.role"))
    head, text = F.concat(F.lit(TURN), role, F.lit(TEXT)), escaped(F.col("col.text"))
    parts = turns.select(
        "key", "place", "pos", F.coalesce(head, F.lit("")).alias("head"), F.coalesce(F.concat(text, F.lit(END)), F.lit("")).alias("rest"),
        F.when(F.col("col.role") == LEARNED_ROLE, F.octet_length(text)).alias("size"),
    )
    before = Window.partitionBy("key").orderBy("place", "pos", "head", "rest").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("at", F.coalesce(F.sum(F.octet_length("head") + F.octet_length("rest")).over(before), F.lit(0)))
    loss = F.when(F.col("size").isNotNull(), F.struct((F.col("at") + F.octet_length("head")).alias("start"), F.col("size").cast("long").alias("size")))
    pieces = F.sort_array(F.collect_list(F.struct("at", F.concat("head", "rest").alias("text"))))
    return placed.groupBy("key").agg(
        F.array_join(F.transform(pieces, lambda piece: piece["text"]), "").alias("formatted"), F.sort_array(F.collect_list(loss)).alias("loss")
    ).withColumnRenamed("key", key)


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted text: a list of role and text, as they were before."""
    parts = F.split(formatted, END.replace("|", r"\|"))
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            unescaped(F.substring(F.substring_index(part, TEXT, 1), len(TURN) + 1, 1 << 30)).alias("role"),
            unescaped(F.substring_index(part, TEXT, -1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the mask, as it was before formatting, nothing between."""

    def under_mask(data: Column) -> Column:
        return F.transform(loss, lambda span: unescaped(F.substring(data, (span["start"] + 1).cast("int"), span["size"].cast("int")).cast("string")))

    # The list of one item holds the text's bytes, so that they are made once and not for every span.
    return F.array_join(F.flatten(F.transform(F.array(F.encode(formatted, "UTF-8")), under_mask)), "")


def chat_digests(chats: DataFrame, key: str) -> DataFrame:
    """What can be read back from formatted conversations: turns and learned text, as counts and digests."""
    turns, learned = turns_of(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss"))
    read = chats.select(key, turns.alias("turns"), learned.alias("learned"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
