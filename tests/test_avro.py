"""The per-message Avro reader: exact decoding, resolution to a newer schema, failures."""

import datetime
import json
import struct

import pytest

from changeflow.functions import avro
from changeflow.operators.decode import decode
from changeflow.sources.registry import Registry

ORDER_V1 = {
    "type": "record", "name": "Order", "namespace": "shop",
    "fields": [
        {"name": "order_id", "type": "int"},
        {"name": "status", "type": "string"},
        {"name": "metadata", "type": "string"},
        {"name": "updated_at", "type": "string"},
    ],
}
ORDER_V3 = {
    "type": "record", "name": "Order", "namespace": "shop",
    "fields": [
        {"name": "order_id", "type": "long"},
        {"name": "status", "type": "string"},
        {"name": "metadata", "type": "string"},
        {"name": "updated_at", "type": "string"},
        {"name": "amount", "type": ["null", "double"], "default": None},
        {"name": "attachment", "type": ["null", "bytes"], "default": None},
        {"name": "opt_in", "type": "boolean", "default": False},
    ],
}


def zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def text(s: str) -> bytes:
    raw = s.encode("utf-8")
    return zigzag(len(raw)) + raw


def blob(b: bytes) -> bytes:
    return zigzag(len(b)) + b


# The first message of the end-to-end example, encoded by hand from the specification.
FIRST_MESSAGE = bytes.fromhex(
    "00" "00000001" "02" "0c706c61636564"
    "3e7b22736f75726365223a22776562222c226974656d5f636f756e74223a317d"
    "26323032362d30332d32372031303a30313a3030"
)


def test_hand_encoded_message_decodes():
    read = avro.body_reader(avro.parse_schema(json.dumps(ORDER_V1)))
    assert FIRST_MESSAGE[0] == 0 and int.from_bytes(FIRST_MESSAGE[1:5], "big") == 1
    assert read(FIRST_MESSAGE[5:]) == [1, "placed", '{"source":"web","item_count":1}', "2026-03-27 10:01:00"]


def test_old_writer_read_with_new_schema_gets_defaults_and_widening():
    body = zigzag(7) + text("placed") + text("{}") + text("2026-11-01 00:00:00")
    read = avro.body_reader(avro.parse_schema(ORDER_V1), avro.parse_schema(ORDER_V3))
    assert read(body) == [7, "placed", "{}", "2026-11-01 00:00:00", None, None, False]


def test_union_branches_and_bytes_round_trip():
    payload = b"\x00\xff" + "🚚".encode("utf-8")
    body = (
        zigzag(2**40) + text("shipped ") + text("") + text("x")
        + zigzag(1) + struct.pack("<d", 12.5) + zigzag(1) + blob(payload) + b"\x01"
    )
    read = avro.body_reader(avro.parse_schema(ORDER_V3))
    assert read(body) == [2**40, "shipped ", "", "x", 12.5, payload, True]


@pytest.mark.parametrize(
    "body",
    [
        FIRST_MESSAGE[5:-3],                 # truncated string
        FIRST_MESSAGE[5:] + b"\x00",         # a byte left over
        b"",                                 # nothing at all
        zigzag(1) + zigzag(50) + b"ab",      # length past the end
    ],
)
def test_bodies_that_do_not_decode_exactly(body):
    read = avro.body_reader(avro.parse_schema(ORDER_V1))
    with pytest.raises(avro.AvroDecodeError):
        read(body)


def test_bad_union_index_and_invalid_utf8():
    read = avro.body_reader(avro.parse_schema(ORDER_V3))
    base = zigzag(1) + text("a") + text("b") + text("c")
    with pytest.raises(avro.AvroDecodeError):
        read(base + zigzag(5) + zigzag(0) + b"\x00")
    read1 = avro.body_reader(avro.parse_schema(ORDER_V1))
    with pytest.raises(avro.AvroDecodeError):
        read1(zigzag(1) + zigzag(2) + b"\xff\xfe" + text("b") + text("c"))


def test_spark_types_follow_the_reader_schema():
    st = avro.record_struct(avro.parse_schema(ORDER_V3))
    assert [f.dataType.simpleString() for f in st.fields] == [
        "bigint", "string", "string", "string", "double", "binary", "boolean",
    ]
    millis = avro.spark_type(avro.parse_schema({"type": "long", "logicalType": "timestamp-millis"}))
    assert millis.simpleString() == "timestamp"


def test_timestamps_are_read_in_their_declared_unit(spark):
    kinds = ["timestamp-millis", "timestamp-micros", "local-timestamp-millis", "local-timestamp-micros"]
    fields = [{"name": f"t{i}", "type": ["null", {"type": "long", "logicalType": kind}]} for i, kind in enumerate(kinds)]
    schema = json.dumps({"type": "record", "name": "Times", "fields": fields})
    registry = Registry({("t-value", 1): (1, schema)}, {"t-value": (1, 1, schema)})
    moment = datetime.datetime(2026, 11, 1, 12, 30, 0, 250_000)
    millis = int(moment.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
    body = b"".join(zigzag(1) + zigzag(millis * (1000 if "micros" in kind else 1)) for kind in kinds)
    messages = spark.createDataFrame([("t", bytearray(b"\x00\x00\x00\x00\x01" + body))], "topic string, value binary")
    row = decode(messages, registry, "t").selectExpr("unix_millis(t0) t0", "unix_millis(t1) t1", "t2", "t3").first()
    assert tuple(row) == (millis, millis, moment, moment)


def test_logical_types_convert_wherever_they_stand(spark):
    cents = {"type": "bytes", "logicalType": "decimal", "precision": 5, "scale": 2}
    fixed = {"type": "fixed", "name": "Share", "size": 2, "logicalType": "decimal", "precision": 4, "scale": 3}
    moment = {"type": "long", "logicalType": "timestamp-millis"}
    line = {"type": "record", "name": "Line", "fields": [{"name": "price", "type": ["null", cents]}, {"name": "at", "type": moment}]}
    fields = [
        {"name": "lines", "type": {"type": "array", "items": line}},
        {"name": "days", "type": {"type": "map", "values": {"type": "int", "logicalType": "date"}}},
        {"name": "share", "type": fixed},
        {"name": "mixed", "type": ["null", "string", moment]},
    ]
    schema = json.dumps({"type": "record", "name": "Nested", "fields": fields})
    newer = json.dumps({"type": "record", "name": "Nested", "fields": [*fields, {"name": "fee", "type": cents, "default": "\u0001\u0000"}]})
    registry = Registry({("t-value", 1): (1, schema), ("t-value", 2): (2, newer)}, {"t-value": (2, 2, newer)})
    items = zigzag(2) + zigzag(1) + blob(b"\xff\x38") + zigzag(1500) + zigzag(0) + zigzag(-1) + zigzag(0)
    rest = zigzag(1) + text("a") + zigzag(-1) + zigzag(0) + (-1250).to_bytes(2, "big", signed=True)
    too_long = zigzag(1) + zigzag(1) + blob((100_000).to_bytes(3, "big")) + zigzag(0) + zigzag(0)
    bodies = [items + rest + zigzag(2) + zigzag(7), zigzag(0) + rest + zigzag(1) + text("x"), zigzag(0) + rest + zigzag(0), too_long + rest + zigzag(0)]
    messages = spark.createDataFrame([("t", i, bytearray(b"\x00\x00\x00\x00\x01" + body)) for i, body in enumerate(bodies)], "topic string, n int, value binary")
    out = decode(messages, registry, "t", keep_invalid=True)
    assert dict(out.dtypes)["mixed"] == "struct<member0:string,member1:timestamp>"
    shown = out.selectExpr(
        "n", "reason", "transform(lines, x -> concat_ws(' ', x.price, unix_micros(x.at))) lines", "cast(days['a'] as string) day",
        "cast(share as string) share", "mixed.member0 word", "unix_micros(mixed.member1) at", "cast(fee as string) fee",
    )
    assert [tuple(row) for row in shown.orderBy("n").collect()] == [
        (0, None, ["-2.00 1500000", "-1000"], "1969-12-31", "-1.250", None, 7000, "2.56"),
        (1, None, [], "1969-12-31", "-1.250", "x", None, "2.56"),
        (2, None, [], "1969-12-31", "-1.250", None, None, "2.56"),
        (3, "undecodable", None, None, None, None, None, None),
    ]
