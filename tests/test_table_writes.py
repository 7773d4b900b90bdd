"""Append and upsert semantics of the Parquet table, after several batches."""

import pytest
from pyspark.sql import functions as F

from changeflow.operators.evolution import SchemaChangeError
from changeflow.sinks.table import ParquetTable

D1, D2, D3 = "2026-03-27", "2026-03-28", "2026-03-29"
SCHEMA = "order_id int, status string, dt string"


def rows(table, *cols):
    return sorted(tuple(r) for r in table.read().select(*cols).collect())


def frame(spark, data, schema=SCHEMA):
    return spark.createDataFrame(data, schema)


def test_append_two_batches_and_partitions(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.append(frame(spark, [(1, "placed", D1)]))
    t.append(frame(spark, [(2, "shipped", D2), (3, None, D3)]))
    assert rows(t, "order_id", "status", "dt") == [(1, "placed", D1), (2, "shipped", D2), (3, None, D3)]
    assert dict(t.read().dtypes)["dt"] == "string"
    assert t.history().count() == 2


def test_append_empty_creates_empty_table(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.append(frame(spark, []))
    assert t.exists()
    assert t.read().count() == 0
    assert t.read().columns == ["order_id", "status", "dt"]


def test_append_drops_metadata(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    df = spark.createDataFrame(
        [(0, 5, 7, 1, "placed", D1)],
        "_kafka_partition int, _kafka_offset bigint, _kafka_timestamp bigint, order_id int, status string, dt string",
    )
    t.append(df)
    assert t.read().columns == ["order_id", "status", "dt"]


def test_upsert_initial_then_merge(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.upsert(frame(spark, [(1, "placed", D1), (2, "placed", D1)]), ["order_id"])
    m = t.upsert(frame(spark, [(1, "shipped", D1), (3, "placed", D2)]), ["order_id"])
    assert rows(t, "order_id", "status", "dt") == [(1, "shipped", D1), (2, "placed", D1), (3, "placed", D2)]
    assert m["numTargetRowsUpdated"] == 1 and m["numTargetRowsInserted"] == 1
    ops = [r.operation for r in t.history().orderBy("version").collect()]
    assert ops == ["WRITE", "MERGE"]


def test_upsert_replay_changes_nothing(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    batch = frame(spark, [(1, "placed", D1), (2, "shipped", D1)])
    t.upsert(batch, ["order_id"])
    t.upsert(batch, ["order_id"])
    assert rows(t, "order_id", "status") == [(1, "placed"), (2, "shipped")]


def test_upsert_null_overwrites_and_null_partition_matches(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.upsert(frame(spark, [(1, "placed", D1), (2, "placed", None)]), ["order_id"])
    t.upsert(frame(spark, [(1, None, D1), (2, "shipped", None)]), ["order_id"])
    assert rows(t, "order_id", "status", "dt") == [(1, None, D1), (2, "shipped", None)]


def test_upsert_keeps_untouched_partition_files(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.upsert(frame(spark, [(1, "placed", D1), (2, "placed", D2)]), ["order_id"])
    before = {r.path: r.length for r in t.data_files().filter(F.col("dt") == D2).collect()}
    t.upsert(frame(spark, [(1, "shipped", D1)]), ["order_id"])
    after = {r.path: r.length for r in t.data_files().filter(F.col("dt") == D2).collect()}
    assert before == after
    assert rows(t, "order_id", "status") == [(1, "shipped"), (2, "placed")]


def test_upsert_key_moving_partition_keeps_two_rows(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.upsert(frame(spark, [(1, "placed", D1)]), ["order_id"])
    t.upsert(frame(spark, [(1, "shipped", D2)]), ["order_id"])
    assert rows(t, "order_id", "status", "dt") == [(1, "placed", D1), (1, "shipped", D2)]


def test_upsert_collapses_duplicates_by_offset(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    schema = "_kafka_offset bigint, order_id int, status string, dt string"
    t.upsert(spark.createDataFrame([(10, 1, "placed", D1), (20, 1, "shipped", D1)], schema), ["order_id"])
    t.upsert(spark.createDataFrame([(40, 1, "delivered", D1), (30, 1, "confirmed", D1)], schema), ["order_id"])
    assert rows(t, "order_id", "status") == [(1, "delivered")]


def test_upsert_duplicates_without_offsets_fail(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    with pytest.raises(ValueError):
        t.upsert(frame(spark, [(1, "placed", D1), (1, "shipped", D1)]), ["order_id"])


def test_schema_evolution_on_append(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.append(frame(spark, [(1, "placed", D1)]))
    t.append(spark.createDataFrame([(2, "shipped", 42.0, D1)], "order_id int, status string, amount double, dt string"))
    t.append(frame(spark, [(3, "placed", D1)]))
    got = sorted(tuple(r) for r in t.read().select("order_id", "amount").collect())
    assert got == [(1, None), (2, 42.0), (3, None)]


def test_upsert_evolution_keeps_omitted_columns(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.upsert(spark.createDataFrame([(1, "placed", "x", D1)], "order_id int, status string, note string, dt string"), ["order_id"])
    t.upsert(spark.createDataFrame([(1, "shipped", 5.0, D1)], "order_id int, status string, amount double, dt string"), ["order_id"])
    got = t.read().select("order_id", "status", "note", "amount").collect()
    assert [tuple(r) for r in got] == [(1, "shipped", "x", 5.0)]


def test_upsert_fixed_schema_drops_new_columns(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.upsert(frame(spark, [(1, "placed", D1)]), ["order_id"], evolve=False)
    t.upsert(spark.createDataFrame([(2, "placed", 5.0, D1)], "order_id int, status string, amount double, dt string"), ["order_id"], evolve=False)
    assert "amount" not in t.read().columns
    assert t.read().count() == 2


def test_widening_and_rejection(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    t.append(frame(spark, [(1, "placed", D1)]))
    t.append(spark.createDataFrame([(2**40, "placed", D1)], "order_id bigint, status string, dt string"))
    assert dict(t.read().dtypes)["order_id"] == "bigint"
    assert sorted(r.order_id for r in t.read().collect()) == [1, 2**40]
    with pytest.raises(SchemaChangeError):
        t.append(spark.createDataFrame([(3, 7, D1)], "order_id bigint, status int, dt string"))
    assert t.read().count() == 2


def test_replay_tagged_append_leaves_no_duplicates(spark, table_root):
    def crash(step):
        if step == "written":
            raise RuntimeError("crash between write and commit")

    t = ParquetTable(spark, table_root, ["dt"])
    t.append(frame(spark, [(1, "placed", D1)]), batch_tag="q:0")
    with pytest.raises(RuntimeError):
        ParquetTable(spark, table_root, ["dt"], on_step=crash).append(frame(spark, [(2, "placed", D2)]), batch_tag="q:1")
    assert rows(t, "order_id") == [(1,)]
    t.append(frame(spark, [(2, "placed", D2)]), batch_tag="q:1")
    t.append(frame(spark, [(1, "placed", D1)]), batch_tag="q:0")
    assert rows(t, "order_id") == [(1,), (2,)]
    t.compact()
    assert rows(t, "order_id") == [(1,), (2,)]


def test_crash_after_stage_is_republished(spark, table_root):
    def crash(step):
        if step == "staged":
            raise RuntimeError("crash")

    t = ParquetTable(spark, table_root, ["dt"])
    t.upsert(frame(spark, [(1, "placed", D1), (2, "placed", D2)]), ["order_id"])
    with pytest.raises(RuntimeError):
        ParquetTable(spark, table_root, ["dt"], on_step=crash).upsert(frame(spark, [(1, "shipped", D1)]), ["order_id"])
    assert t.recover() == 1
    assert rows(t, "order_id", "status") == [(1, "shipped"), (2, "placed")]
    t.upsert(frame(spark, [(1, "shipped", D1)]), ["order_id"])
    assert rows(t, "order_id", "status") == [(1, "shipped"), (2, "placed")]


def test_compaction_keeps_rows(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    for i in range(4):
        t.append(frame(spark, [(i, "placed", D1), (i + 10, "placed", D2)]))
    assert t.data_files().count() == 8
    t.compact()
    assert t.data_files().count() == 2
    assert t.read().count() == 8
    assert t.history().orderBy(F.col("version").desc()).first().operation == "OPTIMIZE"


def test_offset_ordered_upsert_ignores_batch_order(spark, table_root):
    schema = "_kafka_partition int, _kafka_offset bigint, _kafka_timestamp timestamp, order_id int, status string, dt string"
    import datetime as dt

    ts = dt.datetime(2026, 11, 1)
    late = spark.createDataFrame([(0, 20, ts, 1, "shipped", D1)], schema)
    early = spark.createDataFrame([(0, 10, ts, 1, "placed", D1)], schema)
    t = ParquetTable(spark, table_root, ["dt"])
    t.upsert(late, ["order_id"], order_by_offset=True)
    t.upsert(early, ["order_id"], order_by_offset=True)
    assert rows(t, "order_id", "status") == [(1, "shipped")]
    classic = ParquetTable(spark, table_root + "_classic", ["dt"])
    classic.upsert(late, ["order_id"])
    classic.upsert(early, ["order_id"])
    assert rows(classic, "order_id", "status") == [(1, "placed")]


def test_compaction_leaves_one_file_where_reads_and_writes_would_split(spark, table_root):
    small = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    before = {name: spark.conf.get(name) for name in small}
    t = ParquetTable(spark, table_root, ["dt"])
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        for start in (0, 50_000):
            t.append(spark.range(start, start + 50_000).select(F.md5(F.col("id").cast("string")).alias("text"), F.lit(D1).alias("dt")))
        assert t.data_files().count() > 2
        assert t.compact()["numAddedFiles"] == 1
        assert t.data_files().count() == 1
        assert t.compact() == {"numRemovedFiles": 0, "numAddedFiles": 0}
        assert {name: spark.conf.get(name) for name in small} == small
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert t.read().distinct().count() == t.read().count() == 100_000


def test_deleted_rows_leave_other_partitions_alone(spark, table_root):
    t = ParquetTable(spark, table_root, ["dt"])
    odd = "a+b %c:d"
    t.upsert(frame(spark, [(1, "placed", D1), (2, "placed", D2), (3, "placed", D2), (4, "placed", None), (5, "placed", odd)]), ["order_id"])
    before = {r.path for r in t.data_files().filter(F.col("dt") == D2).collect()}
    gone = frame(spark, [(1, None, D1), (4, None, None), (5, None, odd), (9, None, D2)])
    assert t.delete(gone, ["order_id", "dt"]) == {"numDeletedRows": 3}
    assert rows(t, "order_id", "dt") == [(2, D2), (3, D2)]
    assert {r.path for r in t.data_files().collect()} == before
    versions = t.history().count()
    assert t.delete(gone, ["order_id", "dt"]) == {"numDeletedRows": 0} and t.history().count() == versions


def test_compaction_shares_equal_rows_out_over_files(spark, table_root):
    table = ParquetTable(spark, table_root)
    for _ in range(8):
        table.append(spark.range(100).select(F.lit("x").alias("note")).coalesce(1))
    size = table.data_files().agg(F.sum("length")).first()[0]
    assert table.compact(target_file_bytes=size // 2 + 1) == {"numRemovedFiles": 8, "numAddedFiles": 2}
    assert table.data_files().count() == 2 and table.read().count() == 800
