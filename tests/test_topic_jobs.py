"""Topic jobs against plain-Python versions over the same tables."""

import collections
import json
import math

import pytest

from changeflow.jobs import checkpoints, decoding, ingest, orders
from tests import brute
from tests.conftest import data_dir

ORDERS = "cdcsrc.shop.orders"
FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return data_dir(FOLDER)


@pytest.fixture(scope="module")
def valid_orders(folder):
    return brute.valid(folder, ORDERS)


def latest_by_order(rows):
    best = {}
    for r in rows:
        cur = best.get(r["order_id"])
        if cur is None or brute.winner_key(r) > brute.winner_key(cur):
            best[r["order_id"]] = r
    return best


def test_order_latest_state(spark, folder, valid_orders):
    best = latest_by_order(valid_orders)
    counts = collections.Counter(r["order_id"] for r in valid_orders)
    got = {r.order_id: r for r in orders.order_latest_state(spark, folder).collect()}
    assert set(got) == set(best)
    for oid, r in best.items():
        g = got[oid]
        assert (g.status, g.updated_at, g.amount, g.partition, g.offset, g.changes) == (
            r["status"], r["updated_at"], r["amount"], r["partition"], r["offset"], counts[oid]
        )


def test_order_status_counts(spark, folder, valid_orders):
    want = collections.Counter(r["status"] for r in latest_by_order(valid_orders).values())
    got = {r.status: r.orders for r in orders.order_status_counts(spark, folder).collect()}
    assert got == dict(want)


def test_change_history_links_each_change_to_the_next(spark, folder, valid_orders):
    by_order = collections.defaultdict(list)
    for r in valid_orders:
        by_order[r["order_id"]].append(r)
    want = {}
    for rows in by_order.values():
        rows.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        for a, b in zip(rows, rows[1:] + [None]):
            want[(a["partition"], a["offset"])] = (b["timestamp"] if b else None, b is None)
    got = {(r.partition, r.offset): (r.valid_to, r.is_current) for r in orders.order_change_history_scd2(spark, folder).collect()}
    norm = lambda t: None if t is None else t.replace(tzinfo=None)
    assert {k: (norm(v[0]), v[1]) for k, v in got.items()} == {k: (norm(v[0]), v[1]) for k, v in want.items()}


def test_quarantine_reasons(spark, folder):
    reg = brute.registry(folder)
    want = {}
    for r in brute.topic_rows(folder):
        reason, sid, _ = brute.classify(r, reg)
        if reason is not None:
            want[(r["topic"], r["partition"], r["offset"])] = (reason, sid)
    got = {(r.topic, r.partition, r.offset): (r.reason, r.schema_id) for r in decoding.quarantine_bad_messages(spark, folder).collect()}
    assert got == want


def test_customers_read_with_latest_schema(spark, folder):
    want = {(r["partition"], r["offset"]): (r["tier"], r["marketing_opt_in"], r["email"]) for r in brute.valid(folder, "cdcsrc.shop.customers")}
    got = {(r.partition, r.offset): (r.tier, r.marketing_opt_in, r.email) for r in decoding.avro_version_resolve(spark, folder).collect()}
    assert got == want


def test_binary_passthrough_keeps_bytes(spark, folder, valid_orders):
    import hashlib

    want = {(r["partition"], r["offset"]): (len(r["attachment"]), hashlib.md5(r["attachment"]).hexdigest()) for r in valid_orders if r["attachment"] is not None}
    got = {(r.partition, r.offset): (r.byte_length, r.md5) for r in orders.binary_passthrough(spark, folder).collect()}
    assert got == want


def test_json_members_only_from_complete_objects(spark, folder, valid_orders):
    def member(text, name, kind):
        try:
            obj = json.loads(text)
        except (ValueError, TypeError):
            return None
        if not isinstance(obj, dict):
            return None
        v = obj.get(name)
        if kind == "str":
            return v if isinstance(v, str) else None
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    want = {(r["partition"], r["offset"]): (member(r["metadata"], "channel", "str"), member(r["metadata"], "lines", "int")) for r in valid_orders}
    got = {(r.partition, r.offset): (r.channel, r.lines) for r in orders.json_string(spark, folder).collect()}
    assert got == want


def test_lag_quantiles_within_two_percent(spark, folder, valid_orders):
    import datetime as dt

    by_day = collections.defaultdict(list)
    for r in valid_orders:
        try:
            ev = dt.datetime.strptime(r["updated_at"][:19], "%Y-%m-%d %H:%M:%S")
            frac = r["updated_at"][19:]
            if frac:
                ev = ev + dt.timedelta(seconds=float("0" + frac))
        except (ValueError, TypeError):
            continue
        if len(r["updated_at"]) < 19:
            continue
        ts = r["timestamp"].replace(tzinfo=None)
        by_day[ts.date()].append((ts - ev).total_seconds())
    got = {r.day: (r.p50, r.p90, r.p99) for r in orders.approx_lag_quantiles(spark, folder).collect()}
    for day, delays in by_day.items():
        delays.sort()
        for q, value in zip((0.5, 0.9, 0.99), got[day]):
            exact = delays[max(0, math.ceil(q * len(delays)) - 1)]
            assert abs(value - exact) <= 0.02 * abs(exact) + 1e-6


def test_bounded_batches_laws(spark, folder):
    bound = 500
    plan = [r.asDict() for r in checkpoints.bounded_batches(spark, folder, max_offsets=bound).collect()]
    rows = [r for r in brute.topic_rows(folder) if r["topic"] == ORDERS]
    lo = {p: min(r["offset"] for r in rows if r["partition"] == p) for p in {r["partition"] for r in rows}}
    hi = {p: max(r["offset"] for r in rows if r["partition"] == p) + 1 for p in lo}
    for p in lo:
        ranges = sorted((r["start_offset"], r["end_offset"]) for r in plan if r["partition"] == p)
        assert ranges[0][0] == lo[p] and ranges[-1][1] == hi[p]
        assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    sizes = collections.Counter()
    for r in plan:
        sizes[r["batch_id"]] += r["end_offset"] - r["start_offset"]
    last = max(sizes)
    assert sorted(sizes) == list(range(last + 1))
    assert all(v <= bound for v in sizes.values())
    assert all(sizes[b] >= bound - len(lo) for b in sizes if b != last)


def test_restart_and_crash_recovery_equal_one_clean_run(spark, folder):
    clean = sorted(map(tuple, ingest.orders_upsert_ingest(spark, folder).collect()), key=repr)
    assert sorted(map(tuple, ingest.orders_ingest_restart(spark, folder).collect()), key=repr) == clean
    assert sorted(map(tuple, ingest.crash_recovery_publish(spark, folder).collect()), key=repr) == clean


def test_upsert_ingest_holds_the_winner_per_key(spark, folder, valid_orders):
    rows = ingest.orders_upsert_ingest(spark, folder).collect()
    assert len(rows) == len({(r.order_id, r.dt) for r in rows})
    recon = ingest.ingest_reconcile(spark, folder).collect()
    assert all(r.missing == 0 and r.extra == 0 for r in recon)


def test_replayed_append_equals_clean_append(spark, folder):
    clean = sorted(map(tuple, ingest.customers_append_ingest(spark, folder).collect()), key=repr)
    assert sorted(map(tuple, ingest.replay_safe_append(spark, folder).collect()), key=repr) == clean
