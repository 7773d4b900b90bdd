"""Partition column, metadata drop, deduplication and named transforms on small frames."""

import pytest
from pyspark.errors import AnalysisException

from changeflow.operators import dedup
from changeflow.operators import transforms as tf

DAY = {"source-timestamp-column": "updated_at", "partition-column-name": "dt", "partition-format": "yyyy-MM-dd"}


def dt_of(spark, values, options=DAY):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "order_id int, updated_at string")
    return [r[options["partition-column-name"]] for r in tf.add_partition_column(df, options).orderBy("order_id").collect()]


def test_day_partition_values(spark):
    got = dt_of(spark, ["2026-03-27 14:30:00", "2026-03-28 09:15:00", "2026-03-27 23:59:59"])
    assert got == ["2026-03-27", "2026-03-28", "2026-03-27"]


def test_null_empty_and_malformed_give_null(spark):
    got = dt_of(spark, [None, "", "2026-03-27 10:010:00", "2026-03-27 10:00:00.123", "2026-03-28 00:00:00"])
    assert got == [None, None, None, "2026-03-27", "2026-03-28"]


def test_month_and_hour_patterns(spark):
    month = {"source-timestamp-column": "updated_at", "partition-column-name": "month", "partition-format": "yyyy-MM"}
    hour = {"source-timestamp-column": "updated_at", "partition-column-name": "h", "partition-format": "yyyy-MM-dd-HH"}
    assert dt_of(spark, ["2026-03-27 14:30:00"], month) == ["2026-03"]
    assert dt_of(spark, ["2026-03-27 14:30:00", "2026-03-27 15:45:00"], hour) == ["2026-03-27-14", "2026-03-27-15"]


def test_missing_option_and_missing_column_fail(spark):
    df = spark.createDataFrame([(1, "2026-03-27 14:30:00")], "order_id int, updated_at string")
    with pytest.raises(ValueError):
        tf.add_partition_column(df, {"source-timestamp-column": "updated_at"})
    with pytest.raises(AnalysisException):
        tf.add_partition_column(df, dict(DAY, **{"source-timestamp-column": "created_at"}))


def test_existing_column_is_replaced_and_others_kept(spark):
    df = spark.createDataFrame([(1, "placed", "2026-03-27 14:30:00", "old_value")], "order_id int, status string, updated_at string, dt string")
    out = tf.add_partition_column(df, DAY)
    assert out.columns == ["order_id", "status", "updated_at", "dt"]
    assert out.first().dt == "2026-03-27"


def test_drop_metadata_is_idempotent(spark):
    df = spark.createDataFrame([(0, 1, 2, 9)], "_kafka_partition int, _kafka_offset bigint, _kafka_timestamp bigint, order_id int")
    once = tf.drop_metadata(df)
    assert once.columns == ["order_id"]
    assert tf.drop_metadata(once).columns == ["order_id"]


SCHEMA = "_kafka_partition int, _kafka_offset bigint, _kafka_timestamp bigint, order_id int, item_id int, status string"


def latest(spark, rows, keys):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(((r.order_id, r.item_id, r.status) for r in dedup.latest_per_key(df, keys).collect()), key=repr)


def test_latest_wins_per_key(spark):
    rows = [(0, 100, 0, 1, None, "placed"), (0, 200, 0, 1, None, "shipped"), (0, 300, 0, 2, None, "placed")]
    assert latest(spark, rows, ["order_id"]) == sorted([(1, None, "shipped"), (2, None, "placed")], key=repr)


def test_no_keys_keeps_every_row(spark):
    rows = [(0, 100, 0, 1, None, "placed"), (0, 200, 0, 1, None, "shipped")]
    assert len(latest(spark, rows, [])) == 2


def test_composite_keys_and_null_keys_group(spark):
    rows = [
        (0, 100, 0, 1, 10, "placed"), (0, 200, 0, 1, 10, "shipped"), (0, 300, 0, 1, 20, "placed"),
        (0, 10, 0, None, None, "a"), (0, 20, 0, None, None, "b"),
    ]
    assert latest(spark, rows, ["order_id", "item_id"]) == sorted([(1, 10, "shipped"), (1, 20, "placed"), (None, None, "b")], key=repr)


def test_ties_on_offset_break_by_timestamp_then_partition(spark):
    rows = [(0, 5, 1, 1, None, "p0"), (3, 5, 1, 1, None, "p3"), (2, 5, 9, 1, None, "later")]
    assert latest(spark, rows, ["order_id"]) == [(1, None, "later")]
    rows = [(0, 5, 1, 1, None, "p0"), (3, 5, 1, 1, None, "p3")]
    assert latest(spark, rows, ["order_id"]) == [(1, None, "p3")]


def test_hot_key_keeps_one_winner(spark):
    rows = [(i % 4, i, i, 999, None, f"s{i}") for i in range(5000)] + [(0, 1, 1, 7, None, "x")]
    assert latest(spark, rows, ["order_id"]) == sorted([(7, None, "x"), (999, None, "s4999")], key=repr)


def test_resolve_names_and_unknown_names():
    assert tf.resolve("transforms.add_partition_column") is tf.add_partition_column
    assert tf.resolve("changeflow.operators.transforms.normalize_email") is tf.normalize_email
    with pytest.raises(ValueError):
        tf.resolve("transforms.does_not_exist")


def test_chain_applies_in_order_with_one_option_map(spark):
    # carrier text with stray case and spaces, made up for the test
    df = spark.createDataFrame([(0, 1, "2026-03-27 10:00:00", "  Orrin Express "), (0, 2, "", "  ")], "_kafka_partition int, _kafka_offset bigint, updated_at string, carrier string")
    out = tf.apply_chain(df, [tf.add_partition_column, tf.normalize_carrier], DAY)
    assert [(r.dt, r.carrier) for r in out.orderBy("_kafka_offset").collect()] == [("2026-03-27", "orrin express"), (None, None)]
