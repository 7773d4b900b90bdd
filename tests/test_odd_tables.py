"""Every job runs over the small copy of the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from changeflow.jobs import checkpoints, decoding, ingest, lake, orders, shipments, topic_health

JOBS = [
    orders.order_latest_state, orders.order_status_counts, orders.order_change_history_scd2,
    orders.key_moved_partition_rows, orders.rates_latest, orders.json_schema_infer, orders.approx_lag_quantiles,
    orders.late_arrival_report, orders.json_string, orders.widen_types, orders.binary_passthrough,
    decoding.schema_lookup, decoding.schema_version_mix, decoding.avro_decode, decoding.avro_version_resolve,
    decoding.flatten_with_metadata, decoding.quarantine_bad_messages, decoding.schema_compatibility_check,
    topic_health.topic_scan, topic_health.approx_distinct_keys_daily, topic_health.landed_duplicate_detect,
    topic_health.producer_retry_detect, topic_health.offset_gap_report, topic_health.key_partition_spread,
    topic_health.hot_key_report, topic_health.message_size_profile,
    checkpoints.bounded_batches, checkpoints.checkpoint_resume, checkpoints.skip_empty_batches,
    checkpoints.checkpoint_integrity_check, checkpoints.consumer_lag, checkpoints.stream_batch_metrics,
    lake.write_history, lake.live_file_snapshot, lake.snapshot_as_of_time, lake.table_partition_stats,
    lake.orphan_file_report, lake.storage_usage_by_table, lake.commit_activity_daily, lake.vacuum_files,
    shipments.add_partition_column, shipments.dedup_latest, shipments.drop_metadata, shipments.transform_chain,
    shipments.json_struct, shipments.table_scan, shipments.upsert_initial_load, shipments.shipments_upsert_ingest,
    ingest.orders_upsert_ingest, ingest.orders_monthly_upsert_ingest,
    ingest.orders_append_raw_ingest, ingest.ingest_config_validate,
    ingest.custom_transform, ingest.ingest_reconcile, ingest.customers_append_ingest, ingest.replay_safe_append,
    ingest.grouped_small_topics_ingest, ingest.compaction_effect, ingest.quarantine_by_batch,
    ingest.orders_scheduled_runs, ingest.orders_change_feed, ingest.ingest_all_declared, shipments.shipments_struct_infer,
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_odd_tables(spark, odd, job):
    df = job(spark, odd)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert isinstance(rows, list)


def test_reconcile_is_clean_on_odd_tables(spark, odd):
    assert all(r.missing == 0 and r.extra == 0 for r in ingest.ingest_reconcile(spark, odd).collect())
