"""Shared inputs of the jobs: the tables of a lake folder, read with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.operators import decode as dec
from changeflow.session import prepare
from changeflow.sources import registry as reg
from changeflow.sources import topic as tp

ORDERS_TOPIC = "cdcsrc.shop.orders"
CUSTOMERS_TOPIC = "cdcsrc.shop.customers"
RATES_TOPIC = "cdcsrc.shop.shipping_rates"

SHIPMENT_SCHEMA = T.StructType(
    [
        T.StructField("_kafka_partition", T.IntegerType(), True),
        T.StructField("_kafka_offset", T.LongType(), True),
        T.StructField("_kafka_timestamp", T.TimestampType(), True),
        T.StructField("shipment_id", T.LongType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("carrier", T.StringType(), True),
        T.StructField("metadata", T.StringType(), True),
        T.StructField("label", T.BinaryType(), True),
        T.StructField("weight_kg", T.DoubleType(), True),
        T.StructField("updated_at", T.StringType(), True),
    ]
)

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("pipeline", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("start_offset", T.LongType(), True),
        T.StructField("end_offset", T.LongType(), True),
        T.StructField("planned_at", T.TimestampType(), True),
        T.StructField("committed", T.BooleanType(), True),
    ]
)

COMMIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_path", T.StringType(), True),
        T.StructField("version", T.LongType(), True),
        T.StructField("commit_ts", T.TimestampType(), True),
        T.StructField("operation", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("file_path", T.StringType(), True),
        T.StructField("partition_value", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("num_records", T.LongType(), True),
        T.StructField("data_change", T.BooleanType(), True),
        T.StructField("operation_metrics", T.StringType(), True),
    ]
)

STORAGE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("listed_at", T.TimestampType(), True),
    ]
)


def path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def topic(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tp.read_topic(spark, path(folder, "topic_records"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed messages."""
    return tp.distinct_messages(topic(spark, folder))


def registry_frame(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reg.read_registry(spark, path(folder, "registry_schemas"))


def registry(spark: SparkSession, folder: str) -> reg.Registry:
    return reg.load_registry(registry_frame(spark, folder))


def decoded(spark: SparkSession, folder: str, topic_name: str, reader: str = "latest") -> DataFrame:
    """Valid messages of one topic, distinct, decoded into payload columns."""
    return dec.decode(messages(spark, folder), registry(spark, folder), topic_name, reader=reader)


def shipments(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(SHIPMENT_SCHEMA).parquet(path(folder, "shipment_changes"))


def checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(CHECKPOINT_SCHEMA).parquet(path(folder, "checkpoint_offsets"))


def commit_log(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(COMMIT_LOG_SCHEMA).parquet(path(folder, "commit_log"))


def storage_files(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(STORAGE_SCHEMA).parquet(path(folder, "storage_files"))


def pipeline_configs(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(path(folder, "pipeline_configs"))
