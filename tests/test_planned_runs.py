"""Runs that follow a stored offset plan: every message is processed once, whenever it lands."""

import os

from changeflow.jobs import ingest as jobs
from changeflow.sources.registry import load_registry


def test_tables_with_the_same_rows_hold_each_as_often(spark):
    table = lambda *rows: spark.createDataFrame(rows, "id long, note string")
    one = table((1, "a"), (1, "a"), (2, None))
    assert jobs.same_rows(one, table((2, None), (1, "a"), (1, "a")))
    assert not jobs.same_rows(one, table((1, "a"), (2, None), (2, None)))
    assert not jobs.same_rows(one, table((1, "a"), (2, None)))
