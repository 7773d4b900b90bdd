"""Offset-range assignment: the broadcast route and the bucketed shuffle route agree."""

from changeflow.plans import ranges


def test_bucketed_route_matches_broadcast_route(spark):
    msgs = spark.createDataFrame(
        [("t", p, o) for p in (0, 1) for o in list(range(0, 40, 3)) + [70000, 131071, 131072, 200000]],
        "topic string, partition int, offset bigint",
    )
    plan = spark.createDataFrame(
        [(0, "t", 0, 0, 10), (1, "t", 0, 10, 10), (2, "t", 0, 10, 131072), (0, "t", 1, 5, 140000), (3, "t", 1, 140000, 140001)],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint",
    )
    small = sorted(tuple(r) for r in ranges.assign(msgs, plan, ["batch_id"]).collect())
    big = sorted(tuple(r) for r in ranges.assign(msgs, plan, ["batch_id"], max_broadcast_rows=0).collect())
    assert small == big
    by_offset = {(r[1], r[2]): r[3] for r in small}
    assert by_offset[(0, 9)] == 0 and by_offset[(0, 131071)] == 2 and (0, 131072) not in by_offset
    assert by_offset[(1, 6)] == 0 and (1, 3) not in by_offset and (1, 200000) not in by_offset


def test_plan_cuts_the_line_of_offsets(spark):
    bounds = spark.createDataFrame([("t", 0, 100, 149), ("t", 1, 7, 7), ("t", 2, 0, 29)], "topic string, partition int, min_offset bigint, max_offset bigint")
    plan = sorted(tuple(r) for r in ranges.bounded_plan(bounds, 40).collect())
    sizes = {}
    for b, _, p, s, e in plan:
        sizes[b] = sizes.get(b, 0) + (e - s)
    assert sizes == {0: 40, 1: 40, 2: 1}
    assert [(p, s, e) for b, _, p, s, e in plan if p == 0] == [(0, 100, 140), (0, 140, 150)]
