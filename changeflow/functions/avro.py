"""Avro binary bodies: schema parsing, resolution and a per-message reader.

The reader is the small per-row helper behind the decode operator
(``changeflow.operators.decode``), which runs it inside Arrow batches on the
executors. It follows the Avro 1.x specification:

* ``int``/``long`` are zig-zag varints, ``float``/``double`` little-endian
  IEEE 754, ``boolean`` one byte, ``string``/``bytes`` a long length and the
  bytes, a union a long branch index and the branch, ``enum`` a long symbol
  index, ``fixed`` its declared size, ``array``/``map`` a series of blocks.
* Writer-to-reader resolution matches record fields by name, fills fields the
  writer lacks with the reader's declared default, skips fields the reader
  lacks and applies the promotions int -> long/float/double, long ->
  float/double, float -> double and string <-> bytes.
* Decimals, dates and timestamps convert wherever they stand, also inside
  arrays, maps and records. A union of several types becomes a struct with one
  member per type, of which the stored one is set.

A body "decodes exactly" only when the writer schema consumes every byte; a
short body, a bad union index, invalid UTF-8 text or left-over bytes raise
``AvroDecodeError``.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from decimal import Context, Decimal
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Promotions a reader may apply to a writer's value (Avro schema resolution rules).
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


class AvroDecodeError(ValueError):
    """The body does not decode with the writer schema."""


def parse_schema(text: str | dict | list) -> Any:
    """Parse schema JSON into plain nodes with named types resolved inline."""
    node = json.loads(text) if isinstance(text, str) else text
    return _normalize(node, {}, None)


def _normalize(node: Any, names: dict, namespace: str | None) -> Any:
    if isinstance(node, str):
        if node in PRIMITIVES:
            return {"type": node}
        full = node if "." in node or namespace is None else f"{namespace}.{node}"
        if full in names:
            return names[full]
        if node in names:
            return names[node]
        raise ValueError(f"unknown Avro type {node!r}")
    if isinstance(node, list):
        return {"type": "union", "branches": [_normalize(b, names, namespace) for b in node]}
    kind = node.get("type")
    if isinstance(kind, (dict, list)):
        return _normalize(kind, names, namespace)
    if kind in PRIMITIVES:
        out = {"type": kind}
        if "logicalType" in node:
            out["logicalType"] = node["logicalType"]
            for extra in ("precision", "scale"):
                if extra in node:
                    out[extra] = node[extra]
        return out
    if kind in ("record", "error"):
        ns = node.get("namespace", namespace)
        name = node["name"]
        full = name if "." in name or ns is None else f"{ns}.{name}"
        rec: dict = {"type": "record", "name": full, "fields": []}
        names[full] = rec
        names[name.split(".")[-1]] = rec
        for field in node.get("fields", []):
            entry = {"name": field["name"], "type": _normalize(field["type"], names, ns)}
            if "default" in field:
                entry["default"] = field["default"]
            rec["fields"].append(entry)
        return rec
    if kind == "enum":
        ns = node.get("namespace", namespace)
        out = {"type": "enum", "name": node["name"], "symbols": list(node["symbols"])}
        if "default" in node:
            out["default"] = node["default"]
        names[node["name"]] = out
        return out
    if kind == "fixed":
        out = {"type": "fixed", "name": node["name"], "size": int(node["size"])}
        out |= {extra: node[extra] for extra in ("logicalType", "precision", "scale") if extra in node}
        names[node["name"]] = out
        return out
    if kind == "array":
        return {"type": "array", "items": _normalize(node["items"], names, namespace)}
    if kind == "map":
        return {"type": "map", "values": _normalize(node["values"], names, namespace)}
    raise ValueError(f"unsupported Avro schema node {node!r}")


def field_names(schema: Any) -> list[str]:
    return [f["name"] for f in schema["fields"]]


# ---------------------------------------------------------------- primitives

def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    n = len(buf)
    while True:
        if pos >= n:
            raise AvroDecodeError("varint runs past the end of the body")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint longer than 10 bytes")
    return (acc >> 1) ^ -(acc & 1), pos


def _take(buf: bytes, pos: int, size: int) -> tuple[bytes, int]:
    if size < 0:
        raise AvroDecodeError("negative length")
    end = pos + size
    if end > len(buf):
        raise AvroDecodeError("length runs past the end of the body")
    return buf[pos:end], end


_FLOAT = struct.Struct("<f")
_DOUBLE = struct.Struct("<d")

Reader = Callable[[bytes, int], tuple[Any, int]]


def _read_null(buf: bytes, pos: int) -> tuple[Any, int]:
    return None, pos


def _read_boolean(buf: bytes, pos: int) -> tuple[Any, int]:
    if pos >= len(buf):
        raise AvroDecodeError("boolean past the end of the body")
    b = buf[pos]
    if b > 1:
        raise AvroDecodeError("boolean byte is not 0 or 1")
    return b == 1, pos + 1


def _read_int(buf: bytes, pos: int) -> tuple[Any, int]:
    v, pos = _read_long(buf, pos)
    if not -(1 << 31) <= v < (1 << 31):
        raise AvroDecodeError("int out of range")
    return v, pos


def _read_float(buf: bytes, pos: int) -> tuple[Any, int]:
    raw, pos = _take(buf, pos, 4)
    return _FLOAT.unpack(raw)[0], pos


def _read_double(buf: bytes, pos: int) -> tuple[Any, int]:
    raw, pos = _take(buf, pos, 8)
    return _DOUBLE.unpack(raw)[0], pos


def _read_bytes(buf: bytes, pos: int) -> tuple[Any, int]:
    size, pos = _read_long(buf, pos)
    return _take(buf, pos, size)


def _read_string(buf: bytes, pos: int) -> tuple[Any, int]:
    raw, pos = _read_bytes(buf, pos)
    try:
        return raw.decode("utf-8"), pos
    except UnicodeDecodeError as exc:
        raise AvroDecodeError("string is not valid UTF-8") from exc


_PRIMITIVE_READERS: dict[str, Reader] = {
    "null": _read_null,
    "boolean": _read_boolean,
    "int": _read_int,
    "long": _read_long,
    "float": _read_float,
    "double": _read_double,
    "bytes": _read_bytes,
    "string": _read_string,
}


# ---------------------------------------------------------------- resolution

# Microseconds in one unit of a timestamp type.
MICROS = {"timestamp-millis": 1000, "timestamp-micros": 1}
_EXACT = Context(prec=100)


def _micros(schema: Any) -> int | None:
    return MICROS.get(schema.get("logicalType", "").removeprefix("local-")) if schema["type"] == "long" else None


def _is_decimal(schema: Any) -> bool:
    return schema.get("logicalType") == "decimal" and schema["type"] in ("bytes", "fixed")


def logical_value(writer: Any, reader: Any) -> Callable[[Any], Any] | None:
    """What turns a stored value into the reader's logical type: decimals, and timestamps in microseconds."""
    if _is_decimal(reader):
        scale, limit = reader.get("scale", 0), 10 ** reader.get("precision", 10)

        def to_decimal(raw: bytes) -> Decimal:
            unscaled = int.from_bytes(raw, "big", signed=True)
            if abs(unscaled) >= limit:
                raise AvroDecodeError("decimal has more digits than declared")
            return Decimal(unscaled).scaleb(-scale, _EXACT)

        return to_decimal
    unit = _micros(reader) and (_micros(writer) or _micros(reader))
    return (lambda value: value * unit) if unit and unit > 1 else None


def _members(union: Any) -> list:
    """The types of a union that are told apart by struct members; none if one column type holds them all."""
    members = [b for b in union["branches"] if b["type"] != "null"]
    plain = {b["type"] for b in members}
    return [] if len(members) < 2 or plain in ({"int", "long"}, {"float", "double"}) else members


def _matches(writer: Any, reader: Any) -> bool:
    w, r = writer["type"], reader["type"]
    if _is_decimal(writer) and _is_decimal(reader) and writer.get("scale", 0) != reader.get("scale", 0):
        return False
    if w == r:
        if w in ("record", "enum", "fixed"):
            return writer.get("name", "").split(".")[-1] == reader.get("name", "").split(".")[-1]
        return True
    return r in PROMOTIONS.get(w, ())


def _promote(value: Any, writer_type: str, reader_type: str) -> Any:
    if value is None or writer_type == reader_type:
        return value
    if reader_type in ("float", "double"):
        return float(value)
    if reader_type == "bytes" and isinstance(value, str):
        return value.encode("utf-8")
    if reader_type == "string" and isinstance(value, bytes):
        return value.decode("utf-8")
    return value


def default_value(schema: Any, value: Any) -> Any:
    """A declared JSON default as the value the reader yields."""
    kind = schema["type"]
    if kind == "union":
        first = schema["branches"][0]
        value = default_value(first, value)
        place = next((i for i, b in enumerate(_members(schema)) if b is first), None)
        return value if place is None else {f"member{place}": value}
    if value is None:
        return None
    if kind in ("bytes", "fixed") and isinstance(value, str):
        value = value.encode("latin-1")
    if kind in ("bytes", "fixed", "long") and (convert := logical_value(schema, schema)):
        return convert(value)
    if kind in ("float", "double"):
        return float(value)
    if kind == "record":
        return {f["name"]: default_value(f["type"], value.get(f["name"], f.get("default"))) for f in schema["fields"]}
    if kind == "array":
        return [default_value(schema["items"], v) for v in value]
    if kind == "map":
        return {k: default_value(schema["values"], v) for k, v in value.items()}
    return value


def compile_reader(writer: Any, reader: Any | None = None) -> Reader:
    """Build a function ``(buf, pos) -> (value, pos)`` reading ``writer`` data as ``reader``."""
    reader = writer if reader is None else reader
    wk, rk = writer["type"], reader["type"]

    if wk == "union":
        branches = [compile_reader(b, reader) for b in writer["branches"]]

        def read_union(buf: bytes, pos: int) -> tuple[Any, int]:
            idx, pos = _read_long(buf, pos)
            if not 0 <= idx < len(branches):
                raise AvroDecodeError("union branch index out of range")
            return branches[idx](buf, pos)

        return read_union
    if rk == "union":
        branch = _pick_branch(writer, reader)
        read = compile_reader(writer, branch)
        place = next((i for i, b in enumerate(_members(reader)) if b is branch), None)
        if place is None:
            return read

        def read_member(buf: bytes, pos: int) -> tuple[Any, int]:
            value, pos = read(buf, pos)
            return {f"member{place}": value}, pos

        return read_member
    if not _matches(writer, reader):
        raise ValueError(f"writer type {wk} cannot be read as {rk}")
    if wk in _PRIMITIVE_READERS or wk == "fixed":
        size = writer.get("size")
        base = _PRIMITIVE_READERS.get(wk) or (lambda buf, pos: _take(buf, pos, size))
        if convert := logical_value(writer, reader):

            def read_logical(buf: bytes, pos: int) -> tuple[Any, int]:
                v, pos = base(buf, pos)
                return convert(v), pos

            return read_logical
        if wk == rk:
            return base

        def read_promoted(buf: bytes, pos: int) -> tuple[Any, int]:
            v, pos = base(buf, pos)
            return _promote(v, wk, rk), pos

        return read_promoted
    if wk == "enum":
        symbols = writer["symbols"]

        def read_enum(buf: bytes, pos: int) -> tuple[Any, int]:
            idx, pos = _read_long(buf, pos)
            if not 0 <= idx < len(symbols):
                raise AvroDecodeError("enum index out of range")
            return symbols[idx], pos

        return read_enum
    if wk == "array":
        item = compile_reader(writer["items"], reader["items"])

        def read_array(buf: bytes, pos: int) -> tuple[Any, int]:
            out: list = []
            while True:
                count, pos = _read_long(buf, pos)
                if count == 0:
                    return out, pos
                if count < 0:
                    count = -count
                    _, pos = _read_long(buf, pos)
                for _ in range(count):
                    v, pos = item(buf, pos)
                    out.append(v)

        return read_array
    if wk == "map":
        value = compile_reader(writer["values"], reader["values"])

        def read_map(buf: bytes, pos: int) -> tuple[Any, int]:
            out: dict = {}
            while True:
                count, pos = _read_long(buf, pos)
                if count == 0:
                    return out, pos
                if count < 0:
                    count = -count
                    _, pos = _read_long(buf, pos)
                for _ in range(count):
                    k, pos = _read_string(buf, pos)
                    out[k], pos = value(buf, pos)

        return read_map
    if wk == "record":
        return _compile_record(writer, reader, as_tuple=False)
    raise ValueError(f"unsupported Avro type {wk}")


def _pick_branch(writer: Any, reader: Any) -> Any:
    if reader["type"] != "union":
        return reader
    for branch in reader["branches"]:
        if branch["type"] == writer["type"] and _matches(writer, branch):
            return branch
    for branch in reader["branches"]:
        if _matches(writer, branch):
            return branch
    raise ValueError(f"no reader branch accepts writer type {writer['type']}")


def _compile_record(writer: Any, reader: Any, as_tuple: bool, fill_defaults: bool = True) -> Reader:
    reader_names = [f["name"] for f in reader["fields"]]
    reader_index = {n: i for i, n in enumerate(reader_names)}
    reader_fields = {f["name"]: f for f in reader["fields"]}
    steps: list[tuple[int, Reader]] = []
    seen = set()
    for wf in writer["fields"]:
        name = wf["name"]
        if name in reader_fields:
            steps.append((reader_index[name], compile_reader(wf["type"], reader_fields[name]["type"])))
            seen.add(name)
        else:
            steps.append((-1, compile_reader(wf["type"])))
    defaults = [None] * len(reader_names)
    for i, name in enumerate(reader_names):
        if name in seen:
            continue
        rf = reader_fields[name]
        if "default" not in rf and fill_defaults:
            raise ValueError(f"reader field {name!r} has no default and the writer lacks it")
        defaults[i] = default_value(rf["type"], rf.get("default")) if fill_defaults else None
    def read_record(buf: bytes, pos: int) -> tuple[Any, int]:
        values = list(defaults)
        for idx, step in steps:
            v, pos = step(buf, pos)
            if idx >= 0:
                values[idx] = v
        if as_tuple:
            return values, pos
        return dict(zip(reader_names, values)), pos

    return read_record


def body_reader(writer: Any, reader: Any | None = None, fill_defaults: bool = True) -> Callable[[bytes], list]:
    """A function from a whole body to the reader's top-level field values.

    Raises ``AvroDecodeError`` unless the body decodes exactly.
    """
    read = _compile_record(writer, writer if reader is None else reader, as_tuple=True, fill_defaults=fill_defaults)

    def decode(body: bytes) -> list:
        values, pos = read(body, 0)
        if pos != len(body):
            raise AvroDecodeError("bytes left over after the record")
        return values

    return decode


# ---------------------------------------------------------------- Spark types

def spark_type(schema: Any) -> T.DataType:
    """The Spark type of an Avro schema node, as Spark's own Avro reader maps it."""
    kind = schema["type"]
    logical = schema.get("logicalType")
    if kind == "union":
        if members := _members(schema):
            return T.StructType([T.StructField(f"member{i}", spark_type(b), True) for i, b in enumerate(members)])
        plain = {b["type"]: b for b in schema["branches"]}
        widest = next((plain[k] for k in ("long", "double") if k in plain), None)
        return spark_type(widest or next((b for k, b in plain.items() if k != "null"), {"type": "null"}))
    if logical in ("timestamp-millis", "timestamp-micros") and kind == "long":
        return T.TimestampType()
    if logical in ("local-timestamp-millis", "local-timestamp-micros") and kind == "long":
        return T.TimestampNTZType()
    if logical == "date" and kind == "int":
        return T.DateType()
    if _is_decimal(schema):
        return T.DecimalType(schema.get("precision", 10), schema.get("scale", 0))
    simple = {
        "null": T.NullType(),
        "boolean": T.BooleanType(),
        "int": T.IntegerType(),
        "long": T.LongType(),
        "float": T.FloatType(),
        "double": T.DoubleType(),
        "bytes": T.BinaryType(),
        "string": T.StringType(),
        "enum": T.StringType(),
        "fixed": T.BinaryType(),
    }
    if kind in simple:
        return simple[kind]
    if kind == "array":
        return T.ArrayType(spark_type(schema["items"]), True)
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(schema["values"]), True)
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), True) for f in schema["fields"]])
    raise ValueError(f"unsupported Avro type {kind}")


def record_struct(schema: Any) -> T.StructType:
    return spark_type(schema)


def type_label(schema: Any) -> str:
    """A short text form of a field type, used when comparing versions."""
    kind = schema["type"]
    if kind == "union":
        return "[" + ",".join(type_label(b) for b in schema["branches"]) + "]"
    if kind in ("record", "enum", "fixed"):
        return f"{kind}:{schema.get('name')}"
    if kind == "array":
        return f"array<{type_label(schema['items'])}>"
    if kind == "map":
        return f"map<{type_label(schema['values'])}>"
    logical = schema.get("logicalType")
    return f"{kind}({logical})" if logical else kind
