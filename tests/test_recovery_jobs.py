"""Jobs that stop, fail or miss a schema, against plain Python over the same messages."""

import json
from collections import defaultdict

import pytest

from changeflow.jobs import checkpoints, common, shipments
from changeflow.sources import topic as tp

from . import brute
from .brute import day_of
from .conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def orders(folder):
    return brute.valid(folder, common.ORDERS_TOPIC)


def winners(rows):
    best = {}
    for row in rows:
        key = (row["order_id"], day_of(row["updated_at"]))
        if key not in best or brute.winner_key(row) > brute.winner_key(best[key]):
            best[key] = row
    return best


def test_offset_ranges_cover_what_is_left(spark, folder):
    plan = common.checkpoints(spark, folder).collect()
    ends, lows = defaultdict(int), {}
    for row in brute.topic_rows(folder):
        place = (row["topic"], row["partition"])
        ends[place] = max(ends[place], row["offset"] + 1)
        lows[place] = min(lows.get(place, row["offset"]), row["offset"])
    got = {(row.pipeline, row.batch_id): (json.loads(row.starting_offsets), json.loads(row.ending_offsets)) for row in checkpoints.offset_range_plan(spark, folder).collect()}
    wanted = defaultdict(lambda: ({}, {}))
    for name in {row.pipeline for row in plan}:
        own = [row for row in plan if row.pipeline == name]
        topics = {row.topic for row in own}
        for row in own:
            if not row.committed:
                for side, offset in zip(wanted[name, row.batch_id], (row.start_offset, row.end_offset)):
                    side.setdefault(row.topic, {})[str(row.partition)] = offset
        for topic, partition in {place for place in ends if place[0] in topics} | {(row.topic, row.partition) for row in own}:
            planned = [row.end_offset for row in own if (row.topic, row.partition) == (topic, partition)]
            start = max(planned) if planned else lows[topic, partition]
            for side, offset in zip(wanted[name, None], (start, max(start, ends[topic, partition]))):
                side.setdefault(topic, {})[str(partition)] = offset
    assert got == dict(wanted)


def test_a_live_topic_is_read_between_exact_offsets():
    options = tp.kafka_range_options("host:9092", "t", {10: (5, 9), 2: (0, 3)})
    assert options == {
        "kafka.bootstrap.servers": "host:9092", "assign": '{"t":[2,10]}',
        "startingOffsets": '{"t":{"2":0,"10":5}}', "endingOffsets": '{"t":{"2":3,"10":9}}',
    }


def test_later_runs_keep_the_inferred_shape(spark, folder):
    got = {row.field: (row.run1_rows, row.run2_rows) for row in shipments.shipments_struct_reuse(spark, folder).collect()}
    counts, fields = {name: [0, 0] for name in ("scan", "attempt", "remark")}, set()
    for row in {(r._kafka_partition, r._kafka_offset): r for r in common.shipments(spark, folder).collect()}.values():
        try:
            value = json.loads(row.metadata)
        except ValueError:
            continue
        later = "geo" in row.metadata
        fields |= set() if later else set(value)
        for name in counts:
            counts[name][later] += value.get(name) is not None
    assert got == {name: tuple(counts[name]) for name in fields}


def test_orders_meet_their_shipments(spark, folder, orders):
    states = {}
    for row in common.shipments(spark, folder).filter("shipment_id is not null").collect():
        change = (row._kafka_offset, row._kafka_timestamp, row._kafka_partition)
        if row.shipment_id not in states or change > states[row.shipment_id][0]:
            states[row.shipment_id] = (change, row)
    latest = {}
    for row in orders:
        if row["order_id"] not in latest or brute.winner_key(row) > brute.winner_key(latest[row["order_id"]]):
            latest[row["order_id"]] = row
    wanted = {order: [row["status"], 0, 0, None] for order, row in latest.items()}
    for _, row in states.values():
        if row.order_id is not None:
            found = wanted.setdefault(row.order_id, [None, 0, 0, None])
            found[1:] = [found[1] + 1, found[2] + (row.status == "delivered"), max(filter(None, (found[3], row._kafka_timestamp)))]
    assert {row[0]: list(row[1:]) for row in shipments.order_fulfilment(spark, folder).collect()} == wanted
