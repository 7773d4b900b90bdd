"""Decode framed Avro messages into typed rows, and classify the ones that fail.

A message is valid when its value is non-NULL, its first byte is 0, bytes
2-5 name (big-endian) a schema id registered under ``<topic>-value`` and the
rest decodes exactly with that writer schema. Invalid messages get the first
reason that applies:

``tombstone``       the value is NULL (a delete marker)
``bad_magic``       the first byte is not 0, or the value is shorter than 5 bytes
``unknown_schema``  the id is not registered under the message's subject
``undecodable``     the body does not decode with that schema, or bytes are left over

Decoding runs on the executors in Arrow batches (``mapInArrow``); the work is
split by the topic's partitions and needs no shuffle. The registry travels in
the task closure: it is a bounded dimension (see ``sources.registry``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from changeflow.functions import avro
from changeflow.session import ship_package
from changeflow.sources.registry import Registry

# Reasons a message is set aside, in the order they are checked.
REASONS = ("tombstone", "bad_magic", "unknown_schema", "undecodable")


def _classify_one(value: bytes | None, subject: str, registry: Registry, readers: dict):
    """(reason, schema_id, decoded values or None) for one message."""
    if value is None:
        return "tombstone", None, None
    if len(value) < 5 or value[0] != 0:
        sid = int.from_bytes(value[1:5], "big", signed=True) if len(value) >= 5 else None
        return "bad_magic", sid, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    reader = readers.get((subject, sid))
    if reader is None:
        if registry.writer(subject, sid) is None:
            return "unknown_schema", sid, None
        reader = readers.setdefault((subject, sid), readers["__factory__"](subject, sid))
    try:
        return None, sid, reader(value[5:])
    except avro.AvroDecodeError:
        return "undecodable", sid, None


def classify(messages: DataFrame, registry: Registry) -> DataFrame:
    """Every message with its writer ``schema_id`` and ``reason`` (NULL when valid).

    Works on any mix of topics; nothing is decoded into columns.
    """
    ship_package(messages.sparkSession)
    in_cols = messages.columns
    out_schema = T.StructType(
        [f for f in messages.schema.fields]
        + [T.StructField("schema_id", T.IntegerType(), True), T.StructField("reason", T.StringType(), True)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers: dict = {}

        def factory(subject: str, sid: int):
            _, text = registry.writer(subject, sid)
            return avro.body_reader(avro.parse_schema(text))

        readers["__factory__"] = factory
        for batch in batches:
            values = batch.column("value").to_pylist()
            topics = batch.column("topic").to_pylist()
            reasons, ids = [], []
            for value, topic in zip(values, topics):
                reason, sid, _ = _classify_one(value, f"{topic}-value", registry, readers)
                reasons.append(reason)
                ids.append(sid)
            cols = [batch.column(c) for c in in_cols]
            cols += [pa.array(ids, pa.int32()), pa.array(reasons, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=in_cols + ["schema_id", "reason"])

    return messages.mapInArrow(run, out_schema)


def decode(
    messages: DataFrame,
    registry: Registry,
    topic: str,
    reader: str = "latest",
    keep_invalid: bool = False,
) -> DataFrame:
    """Decode the messages of one topic into the payload's top-level columns.

    ``reader="latest"`` reads every message with the subject's highest version:
    fields an older writer lacks take their declared defaults and promoted
    types are widened. ``reader="writer"`` reads each message with its own
    writer schema; the output has every field of any version and fields the
    writer lacks are NULL.

    Output: the input columns except ``value``, then ``schema_id``, ``reason``
    and ``raw``, an invalid message's bytes (both only with ``keep_invalid``), and the payload fields. Without
    ``keep_invalid`` only valid messages remain.
    """
    ship_package(messages.sparkSession)
    subject = f"{topic}-value"
    if reader == "latest":
        reader_schema = registry.reader_schema(subject)
        fill_defaults = True
    elif reader == "writer":
        reader_schema = registry.merged_schema(subject)
        fill_defaults = False
    else:
        raise ValueError(f"unknown reader {reader!r}")
    payload = avro.record_struct(reader_schema)
    passthrough = [c for c in messages.columns if c != "value"]
    clash = set(passthrough) & set(payload.fieldNames())
    if clash:
        raise ValueError(f"payload fields clash with message columns: {sorted(clash)}")
    pass_fields = [messages.schema[c] for c in passthrough]
    out_fields = pass_fields + [T.StructField("schema_id", T.IntegerType(), True)]
    if keep_invalid:
        out_fields += [T.StructField("reason", T.StringType(), True), T.StructField("raw", T.BinaryType(), True)]
    out_fields += list(payload.fields)
    out_schema = T.StructType(out_fields)
    arrow_types = [to_arrow_type(f.dataType) for f in payload.fields]
    names = [f.name for f in out_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers: dict = {}

        def factory(subj: str, sid: int):
            _, text = registry.writer(subj, sid)
            return avro.body_reader(avro.parse_schema(text), reader_schema, fill_defaults=fill_defaults)

        readers["__factory__"] = factory
        for batch in batches:
            values = batch.column("value").to_pylist()
            keep, ids, reasons = [], [], []
            columns: list[list] = [[] for _ in payload.fields]
            for i, value in enumerate(values):
                reason, sid, decoded = _classify_one(value, subject, registry, readers)
                if reason is not None and not keep_invalid:
                    continue
                keep.append(i)
                ids.append(sid)
                reasons.append(reason)
                if decoded is None:
                    for col in columns:
                        col.append(None)
                else:
                    for col, v in zip(columns, decoded):
                        col.append(v)
            idx = pa.array(keep, pa.int64())
            arrays = [batch.column(c).take(idx) for c in passthrough]
            arrays.append(pa.array(ids, pa.int32()))
            if keep_invalid:
                arrays.append(pa.array(reasons, pa.string()))
                arrays.append(pa.array([values[i] if why else None for i, why in zip(keep, reasons)], pa.binary()))
            arrays += [pa.array(col, typ) for col, typ in zip(columns, arrow_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return messages.filter(F.col("topic") == F.lit(topic)).mapInArrow(run, out_schema)


def valid_only(decoded: DataFrame) -> DataFrame:
    if "reason" in decoded.columns:
        return decoded.filter(F.col("reason").isNull()).drop("reason", "raw")
    return decoded
