"""Plain-Python versions of the topic jobs, over the same Parquet files, for comparison."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

from changeflow.functions import avro


def topic_rows(folder: str) -> list[dict]:
    """Distinct messages of the landed topic as dicts."""
    rows = pq.read_table(os.path.join(folder, "topic_records.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident not in seen:
            seen.add(ident)
            out.append(r)
    return out


def registry(folder: str) -> dict:
    rows = pq.read_table(os.path.join(folder, "registry_schemas.parquet")).to_pylist()
    by_id, latest = {}, {}
    for r in rows:
        by_id[(r["subject"], r["id"])] = max(by_id.get((r["subject"], r["id"]), (0, "")), (r["version"], r["schema"]))
        latest[r["subject"]] = max(latest.get(r["subject"], (0, 0, "")), (r["version"], r["id"], r["schema"]))
    return {"by_id": by_id, "latest": latest}


def classify(row: dict, reg: dict):
    """(reason, schema id, values with the latest schema or None)."""
    v = row["value"]
    if v is None:
        return "tombstone", None, None
    if len(v) < 5 or v[0] != 0:
        return "bad_magic", (int.from_bytes(v[1:5], "big", signed=True) if len(v) >= 5 else None), None
    sid = int.from_bytes(v[1:5], "big", signed=True)
    subject = row["topic"] + "-value"
    if (subject, sid) not in reg["by_id"]:
        return "unknown_schema", sid, None
    writer = avro.parse_schema(reg["by_id"][(subject, sid)][1])
    reader = avro.parse_schema(reg["latest"][subject][2])
    try:
        values = avro.body_reader(writer, reader)(v[5:])
    except avro.AvroDecodeError:
        return "undecodable", sid, None
    return None, sid, dict(zip(avro.field_names(reader), values))


def valid(folder: str, topic: str) -> list[dict]:
    reg = registry(folder)
    out = []
    for r in topic_rows(folder):
        if r["topic"] != topic:
            continue
        reason, sid, values = classify(r, reg)
        if reason is None:
            out.append({**r, "schema_id": sid, **values})
    return out


def winner_key(r: dict):
    return (r["offset"], r["timestamp"], r["partition"])


def day_of(text: str | None) -> str | None:
    """The day of an event time written as 'yyyy-MM-dd HH:mm:ss' with an optional fraction."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?", text or ""):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S").strftime("%Y-%m-%d")
    except ValueError:
        return None
