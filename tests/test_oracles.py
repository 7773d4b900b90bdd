"""Each query with reference SQL matches DuckDB over the same tables."""

import os

import pytest

from changeflow.jobs import checkpoints, decoding, ingest, lake, shipments, topic_health
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_rows

CASES = {
    "schema_lookup": (decoding.schema_lookup, decoding.SCHEMA_LOOKUP_SQL),
    "schema_version_mix": (decoding.schema_version_mix, decoding.SCHEMA_VERSION_MIX_SQL),
    "write_history": (lake.write_history, lake.WRITE_HISTORY_SQL),
    "storage_usage_by_table": (lake.storage_usage_by_table, lake.STORAGE_USAGE_BY_TABLE_SQL),
    "ingest_config_validate": (ingest.ingest_config_validate, ingest.INGEST_CONFIG_VALIDATE_SQL),
    "live_file_snapshot": (lake.live_file_snapshot, lake.LIVE_FILES_SQL),
    "table_partition_stats": (lake.table_partition_stats, lake.TABLE_PARTITION_STATS_SQL),
    "commit_activity_daily": (lake.commit_activity_daily, lake.COMMIT_ACTIVITY_DAILY_SQL),
    "snapshot_as_of_time": (lake.snapshot_as_of_time, lake.SNAPSHOT_AS_OF_TIME_SQL),
    "orphan_file_report": (lake.orphan_file_report, lake.ORPHAN_FILE_REPORT_SQL),
    "vacuum_files": (lake.vacuum_files, lake.VACUUM_FILES_SQL),
    "offset_gap_report": (topic_health.offset_gap_report, topic_health.OFFSET_GAP_REPORT_SQL),
    "landed_duplicate_detect": (topic_health.landed_duplicate_detect, topic_health.LANDED_DUPLICATE_DETECT_SQL),
    "producer_retry_detect": (topic_health.producer_retry_detect, topic_health.PRODUCER_RETRY_DETECT_SQL),
    "key_partition_spread": (topic_health.key_partition_spread, topic_health.KEY_PARTITION_SPREAD_SQL),
    "hot_key_report": (topic_health.hot_key_report, topic_health.HOT_KEY_REPORT_SQL),
    "message_size_profile": (topic_health.message_size_profile, topic_health.MESSAGE_SIZE_PROFILE_SQL),
    "skip_empty_batches": (checkpoints.skip_empty_batches, checkpoints.SKIP_EMPTY_BATCHES_SQL),
    "checkpoint_resume": (checkpoints.checkpoint_resume, checkpoints.CHECKPOINT_RESUME_SQL),
    "consumer_lag": (checkpoints.consumer_lag, checkpoints.CONSUMER_LAG_SQL),
    "checkpoint_integrity_check": (checkpoints.checkpoint_integrity_check, checkpoints.CHECKPOINT_INTEGRITY_CHECK_SQL),
    "add_partition_column": (shipments.add_partition_column, shipments.ADD_PARTITION_COLUMN_SQL),
    "dedup_latest": (shipments.dedup_latest, shipments.DEDUP_LATEST_SQL),
    "drop_metadata": (shipments.drop_metadata, shipments.DROP_METADATA_SQL),
    "transform_chain": (shipments.transform_chain, shipments.TRANSFORM_CHAIN_SQL),
    "table_scan": (shipments.table_scan, shipments.TABLE_SCAN_SQL),
    "upsert_initial_load": (shipments.upsert_initial_load, shipments.UPSERT_INITIAL_LOAD_SQL),
}

SLOW = {
    "append_write": (shipments.append_write, shipments.APPEND_WRITE_SQL),
    "upsert_merge": (shipments.upsert_merge, shipments.UPSERT_MERGE_SQL),
    "compact_files": (shipments.compact_files, shipments.COMPACT_FILES_SQL),
    "upsert_partition_pruned": (shipments.upsert_partition_pruned, shipments.UPSERT_PARTITION_PRUNED_SQL),
}


@pytest.mark.parametrize("scale", [os.environ.get("ORACLE_SCALE", "sf0.001")])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_replays_match_reference_sql(spark, name):
    job, sql = SLOW[name]
    folder = data_dir("sf0.001")
    assert_same(job(spark, folder), sql, folder)


def test_approx_distinct_keys_within_five_percent(spark):
    folder = data_dir("sf0.001")
    cols, expected = duckdb_rows(topic_health.APPROX_DISTINCT_KEYS_DAILY_SQL, folder)
    want = {(r[0], r[1]): (r[2], r[3]) for r in expected}
    got = {(r.topic, r.day): (r.distinct_keys, r.messages) for r in topic_health.approx_distinct_keys_daily(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (keys, messages) in got.items():
        assert messages == want[k][1]
        assert abs(keys - want[k][0]) <= 0.05 * want[k][0]
