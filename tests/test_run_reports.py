"""What a run leaves behind, against plain-Python versions: file sizes, set-aside messages, inferred shapes."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeflow.functions.jsontext import infer_shape
from changeflow.jobs import common, ingest, shipments
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_compaction_effect(spark, folder):
    sizes = ingest.compaction_effect(spark, folder).collect()
    want = {(r.dt, r.rows) for r in ingest.orders_upsert_ingest(spark, folder).groupBy("dt").agg(F.count("*").alias("rows")).collect()}
    assert {(r.dt, r.rows_before) for r in sizes} == {(r.dt, r.rows_after) for r in sizes} == want
    assert all(r.files_before >= r.files_after == 1 and r.bytes_before > 0 and r.bytes_after > 0 for r in sizes)


def test_quarantine_by_batch(spark, folder):
    plans, registry = pq.read_table(f"{folder}/checkpoint_offsets.parquet").to_pylist(), brute.registry(folder)
    messages = brute.topic_rows(folder)
    want = collections.defaultdict(list)
    for name, topic in (("orders", common.ORDERS_TOPIC), ("customers", common.CUSTOMERS_TOPIC)):
        plan = [r for r in plans if r["pipeline"] == name]
        final = max(r["batch_id"] for r in plan) + 1
        for m in messages:
            reason = brute.classify(m, registry)[0] if m["topic"] == topic else None
            if reason not in (None, "tombstone"):
                at = [r["batch_id"] for r in plan if r["partition"] == m["partition"] and r["start_offset"] <= m["offset"] < r["end_offset"]]
                want[name, at[0] if at else final, reason].append(len(m["value"]))
    got = {tuple(r[:3]): tuple(r[3:]) for r in ingest.quarantine_by_batch(spark, folder).collect()}
    assert got == {k: (len(v), sum(v), max(v)) for k, v in want.items()}


def test_replayed_quarantine_replaces_its_batch(spark, folder, tmp_path):
    p, root = ingest.planned_run(spark, folder, "orders", "orders")
    source = ingest.topic_source(spark, folder)
    plan, ids, _ = ingest.ingest.planned_batches(spark, p)

    def kept(batches, name):
        ingest.ingest.land_batches(spark, p, source, plan, batches, str(tmp_path / name))
        rows = spark.read.parquet(ingest.ingest.quarantine_path(p)).select("batch_id", "partition", "offset").collect()
        return sorted(map(tuple, rows))

    first = kept(ids, "all")
    assert first and kept(ids[-2:], "again") == first


def test_shipments_struct_infer(spark, folder):
    want, seen = collections.Counter(), set()

    def count(value, path=""):
        for name, member in value.items():
            if isinstance(member, dict):
                count(member, f"{path}{name}.")
            else:
                want[path + name] += member is not None

    for r in pq.read_table(f"{folder}/shipment_changes.parquet").to_pylist():
        place = r["_kafka_partition"], r["_kafka_offset"]
        if place in seen:
            continue
        seen.add(place)
        try:
            value = json.loads(r["metadata"])
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            count(value)
    assert {r.field: r.filled for r in shipments.shipments_struct_infer(spark, folder).collect()} == dict(want)


def test_inferred_shape_keeps_names_and_mixed_values(spark):
    # JSON made up for the test
    texts = ['{"a b": 1, "VOID": null}', '{"a b": 2.5, "mixed": 1}', '{"mixed": "x", "in": {"ok": true}}', '{"cut": 1', None]
    shape = infer_shape(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    kinds = dict(spark.range(0).select(F.from_json(F.lit("{}"), shape).alias("v")).select("v.*").dtypes)
    assert kinds.pop("a b").startswith("decimal")
    assert kinds == {"VOID": "string", "mixed": "string", "in": "struct<ok:boolean>"}


def upserted(folder, starts):
    """Per stage: distinct messages, its keys, and the table's winners after it."""
    messages = [r for r in brute.topic_rows(folder) if r["topic"] == common.ORDERS_TOPIC]
    starts = [dt.datetime.fromisoformat(s) for s in starts]
    last = {}
    for r in messages:
        for number, start in enumerate(starts):
            if r["timestamp"].replace(tzinfo=None) < start:
                last[r["partition"], number] = max(last.get((r["partition"], number), -1), r["offset"])
    stage = lambda r: sum(r["offset"] > last.get((r["partition"], number), -1) for number in range(len(starts)))
    table, out = {}, []
    valid = brute.valid(folder, common.ORDERS_TOPIC)
    for number in range(len(starts) + 1):
        keys = set()
        for r in valid:
            if stage(r) == number:
                whole = re.fullmatch(r"(\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d(\.\d{1,9})?", r["updated_at"] or "")
                key = r["order_id"], whole and whole[1]
                keys.add(key)
                if key not in table or brute.winner_key(r) > brute.winner_key(table[key]):
                    table[key] = r
        out.append((sum(stage(r) == number for r in messages), keys, dict(table)))
    return out


def test_orders_scheduled_runs(spark, folder):
    want, before = [], {}
    stages = upserted(folder, ingest.STAGE_STARTS)
    for run, (messages, keys, table) in zip((1, 2, 4), stages):
        want.append((run, messages, len(keys - set(before)), len(keys & set(before)), len(table)))
        before = table
    want.insert(2, (3, 0, 0, 0, want[1][-1]))
    assert sorted(map(tuple, ingest.orders_scheduled_runs(spark, folder).collect())) == want


def test_orders_change_feed(spark, folder):
    (_, _, old), (_, _, new) = upserted(folder, ingest.STAGE_STARTS[-1:])
    want = {}
    for key, r in new.items():
        was = old.get(key)
        changed = sorted(c for c in ingest.ORDER_COLUMNS if was and was[c] != r[c])
        if not was or changed:
            want[key] = ("update" if was else "insert", changed, was and was["status"], r["status"])
    assert {tuple(r[:2]): tuple(r[2:]) for r in ingest.orders_change_feed(spark, folder).collect()} == want


def test_ingest_all_declared(spark, folder):
    rows = {r.name: r for r in ingest.ingest_all_declared(spark, folder).collect()}
    valid = {r.name for r in ingest.ingest_config_validate(spark, folder).filter("valid").collect()}
    configs = {c["name"]: c for c in pq.read_table(f"{folder}/pipeline_configs.parquet").to_pylist()}
    landed = {r["topic"] for r in brute.topic_rows(folder)}
    assert set(rows) == {name for name in valid if configs[name]["topic"] in landed}
    for name, r in rows.items():
        messages = brute.valid(folder, r.topic)
        keys = configs[name]["primary_keys"]
        assert (r.mode, r.messages) == (configs[name]["mode"] or "append", len(messages))
        assert r.distinct_keys == (len({tuple(m[k] for k in keys) for m in messages}) if keys else None)
        assert (r.distinct_keys or r.messages) <= r.table_rows <= r.messages
