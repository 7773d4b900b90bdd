"""Properties of the keyed upsert: batching does not matter, replays change nothing, maintenance keeps rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow.sinks.table import ParquetTable

SCHEMA = "_kafka_partition int, _kafka_offset bigint, _kafka_timestamp timestamp, order_id int, status string, dt string"
T0 = dt.datetime(2026, 11, 1)

changes = st.lists(
    st.tuples(st.integers(0, 2), st.integers(1, 4), st.sampled_from(["placed", "shipped", None]), st.sampled_from(["2026-11-01", "2026-11-02", None])),
    min_size=1,
    max_size=12,
)


def frames(spark, log):
    return [
        (p, 100 + i, T0 + dt.timedelta(minutes=i), order_id, status, day)
        for i, (p, order_id, status, day) in enumerate(log)
    ]


def table_rows(t):
    return sorted((tuple(r) for r in t.read().collect()), key=repr)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=changes, cut=st.integers(1, 11))
def test_batching_and_replay_do_not_change_the_table(spark, tmp_path_factory, log, cut):
    rows = frames(spark, log)
    whole = ParquetTable(spark, str(tmp_path_factory.mktemp("whole")), ["dt"])
    whole.upsert(spark.createDataFrame(rows, SCHEMA), ["order_id"], order_by_offset=True)
    split = ParquetTable(spark, str(tmp_path_factory.mktemp("split")), ["dt"])
    later, earlier = rows[cut:], rows[:cut]
    for part in (later, earlier, later):
        if part:
            split.upsert(spark.createDataFrame(part, SCHEMA), ["order_id"], order_by_offset=True)
    assert table_rows(split) == table_rows(whole)
    split.compact()
    assert table_rows(split) == table_rows(whole)
