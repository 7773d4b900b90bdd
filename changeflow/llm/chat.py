"""Chat records of different layouts as one training text with a loss mask.

A record is JSON text or a struct. Its schema fingerprint is a hash of its nested field paths,
values and types left out; texts are cut from JSON before it is taken, so their length does not matter. ``LAYOUTS`` maps fingerprints to declarations of how the
layout's fields become turns of a role and a text. A record of an unknown layout, and
one that is not JSON, has null turns.

The training text marks turns with tags. In roles and texts the characters that make a tag
are escaped, so a text can hold any control string and is read back unchanged. The
mask says for each stretch of the training text how many characters it has and
whether they count for the loss: only the texts of assistants do.

A null text is empty, and so is a null role. Turns of equal number are ordered by role, then text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, SHUT, CLOSE = "<turn ", ">", "</turn>"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
_TURNS = "array<struct<role:string,text:string>>"

# The inside of a valid JSON string. Nothing in it is tried twice, so long texts need no stack.
_INSIDE = r'[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+'
_STRING = rf'"(?:({_INSIDE})"(?=\s*+:)|{_INSIDE}")'
_REPEATED = r"(\{[^{}]*+\})(?:\s*+,\s*+\1)++"
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

_ROLES = {"human": "user", "gpt": "assistant"}


def _listed(field: str, role: str, text: str, other_names: dict[str, str] | None = None):
    """Turns from a list of messages; ``other_names`` maps a layout's own names for the roles."""

    def turn(message: Column) -> Column:
        named = message[role]
        for other, name in (other_names or {}).items():
            named = F.when(message[role] == other, name).otherwise(named)
        return F.struct(named.alias("role"), message[text].alias("text"))

    return lambda record: F.transform(record[field], turn)


def _pair(answer: str, *asked: str):
    """A user's turn from the fields ``asked``, those not empty joined by a new line, and the assistant's answer."""

    def turns(record: Column) -> Column:
        question = F.concat_ws("\n", *(F.nullif(record[field], F.lit("")) for field in asked))
        return F.array(
            F.struct(F.lit("user").alias("role"), question.alias("text")),
            F.struct(F.lit("assistant").alias("role"), record[answer].alias("text")),
        )

    return turns


# Field paths of a record, the types to read it with, and its turns.
LAYOUTS = (
    ("OBJECT<messages: ARRAY<OBJECT<content, role>>>", "messages array<struct<role:string,content:string>>", _listed("messages", "role", "content")),
    ("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", "conversations array<struct<from:string,value:string>>", _listed("conversations", "from", "value", _ROLES)),
    ("OBJECT<prompt, response>", "prompt string, response string", _pair("response", "prompt")),
    ("OBJECT<completion, prompt>", "prompt string, completion string", _pair("completion", "prompt")),
    ("OBJECT<instruction, output>", "instruction string, output string", _pair("output", "instruction")),
    ("OBJECT<input, instruction, output>", "instruction string, input string, output string", _pair("output", "instruction", "input")),
)


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON record in order, without types."""
    names = F.regexp_replace(F.regexp_replace(record, _STRING, '"$1"'), _REPEATED, "$1")
    return F.regexp_replace(F.schema_of_variant(F.try_parse_json(names)), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?", "")


def type_paths(kind: DataType) -> str:
    """The nested field names of a type, as ``field_paths`` gives them; empty for a plain value."""
    if isinstance(kind, ArrayType):
        return f"ARRAY<{type_paths(kind.elementType)}>"
    if isinstance(kind, StructType):
        fields = ((field.name, type_paths(field.dataType)) for field in sorted(kind, key=lambda field: field.name))
        return f"OBJECT<{', '.join(f'{name}: {inner}' if inner else name for name, inner in fields)}>"
    return ""


def canonical_turns(record: Column, kind: DataType) -> Column:
    """The turns of a record of type ``kind``, by the layout that its fingerprint selects."""
    nested = isinstance(kind, StructType)
    fingerprint = F.sha2(F.lit(type_paths(kind)) if nested else field_paths(record), 256)
    turns = F.lit(None).cast(_TURNS)
    for paths, schema, mapping in LAYOUTS:
        if nested and paths != type_paths(kind):
            continue
        mapped = mapping(record if nested else F.from_json(record, schema, _ANY_LENGTH)).cast(_TURNS)
        turns = F.when(fingerprint == F.sha2(F.lit(paths), 256), mapped).otherwise(turns)
    return turns


def _escape(text: Column) -> Column:
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescape(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def training_text(turns: Column) -> Column:
    """``formatted`` and ``mask`` (runs of ``chars`` and ``loss``) of an array of turns."""
    text = lambda value: _escape(F.coalesce(value, F.lit("")))
    pieces = F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit(OPEN), text(t["role"]), F.lit(SHUT)).alias("text"), F.lit(False).alias("loss")),
                F.struct(text(t["text"]).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("loss")),
                F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return F.struct(
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("formatted"),
        F.transform(pieces, lambda p: F.struct(F.char_length(p["text"]).alias("chars"), p["loss"].alias("loss"))).alias("mask"),
    )


def read_turns(formatted: Column, mask: Column) -> Column:
    """The turns of a training text: ``role``, ``text`` and whether the text counts for the loss."""
    roles = F.regexp_extract_all(formatted, F.lit(f"{OPEN}([^<>]*){SHUT}"), F.lit(1))
    pieces = F.split(formatted, "<[^<>]*>")
    texts = F.filter(pieces, lambda _, i: i % 2 == 1)
    loss = F.transform(F.filter(mask, lambda _, i: i % 3 == 1), lambda run: run["loss"])
    return F.transform(
        F.arrays_zip(roles.alias("role"), texts.alias("text"), loss.alias("loss")),
        lambda t: F.struct(_unescape(t["role"]).alias("role"), _unescape(t["text"]).alias("text"), t["loss"].alias("loss")),
    )


def records(rows: DataFrame) -> DataFrame:
    """Conversations given by turn as one record each."""
    empty = lambda name: F.coalesce(name, F.lit(""))
    messages = F.array_sort(F.collect_list(F.struct("turn", empty("role").alias("role"), empty("text").alias("content"))))
    return rows.groupBy("conv_id").agg(
        F.struct(F.transform(messages, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages")).alias("record")
    )


def format_records(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``mask`` of rows with a ``conv_id`` and a ``record``."""
    turns = canonical_turns(F.col("record"), rows.schema["record"].dataType)
    return rows.select("conv_id", training_text(turns).alias("out")).select("conv_id", "out.*")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Turns and loss text of every conversation, as read back from its training text."""
    turns = format_records(records(rows)).select("conv_id", "formatted", read_turns(F.col("formatted"), F.col("mask")).alias("turns"))
    joined = lambda part: F.array_join(part, "")
    loss = joined(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
