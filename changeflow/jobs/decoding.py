"""Jobs about framing and schemas: lookup, decoding, version mix, quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions import timefmt
from changeflow.jobs import common
from changeflow.operators import decode as dec
from changeflow.plans.joins import broadcast_if_small
from changeflow.session import work_dir
from changeflow.sources import registry as reg
from changeflow.streaming.ingest import flatten


def framed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages whose value is at least 5 bytes, with the header split off."""
    header = reg.header_columns()
    return (
        common.messages(spark, folder)
        .filter(F.length("value") >= 5)
        .select("*", header["magic"].alias("magic"), header["schema_id"].alias("schema_id"))
        .withColumn("subject", reg.value_subject(F.col("topic")))
    )


def schema_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each framed message with its writer version and its subject's reader version."""
    schemas = common.registry_frame(spark, folder).dropDuplicates(["subject", "version"])
    writers = broadcast_if_small(
        schemas.groupBy("subject", F.col("id").alias("schema_id")).agg(F.max("version").alias("writer_version"))
    )
    readers = broadcast_if_small(reg.latest_versions(schemas))
    msgs = framed_messages(spark, folder)
    return (
        msgs.join(writers, ["subject", "schema_id"], "left")
        .join(readers, ["subject"], "left")
        .select(
            "topic",
            "partition",
            "offset",
            "magic",
            "schema_id",
            "subject",
            "writer_version",
            "reader_version",
            "reader_schema_id",
        )
    )


def schema_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, day and writer schema id, with the version it names."""
    schemas = common.registry_frame(spark, folder).dropDuplicates(["subject", "version"])
    writers = broadcast_if_small(
        schemas.groupBy("subject", F.col("id").alias("schema_id")).agg(F.max("version").alias("version"))
    )
    readers = broadcast_if_small(reg.latest_versions(schemas).select("subject", "reader_version"))
    counts = (
        framed_messages(spark, folder)
        .filter(F.col("magic") == 0)
        .groupBy("topic", "subject", timefmt.utc_date("timestamp").alias("day"), "schema_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return (
        counts.join(writers, ["subject", "schema_id"], "left")
        .join(readers, ["subject"], "left")
        .select(
            "topic",
            "day",
            "schema_id",
            "version",
            F.coalesce(F.col("version") == F.col("reader_version"), F.lit(False)).alias("latest"),
            "messages",
        )
    )


def avro_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid order message decoded with its own writer schema."""
    orders = common.decoded(spark, folder, common.ORDERS_TOPIC, reader="writer")
    return orders.select(
        "partition",
        "offset",
        "schema_id",
        F.col("order_id").cast("bigint").alias("order_id"),
        "status",
        "metadata",
        "updated_at",
        "amount",
        "shipping_type",
        "attachment",
    )


def avro_version_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Customer messages of both versions read with the latest one; defaults fill the gaps."""
    customers = common.decoded(spark, folder, common.CUSTOMERS_TOPIC)
    return customers.select(
        "partition", "offset", "customer_id", "name", "email", "country", "updated_at", "tier", "marketing_opt_in"
    )


def flatten_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Stream metadata columns first, then the payload's top-level fields in schema order."""
    orders = common.decoded(spark, folder, common.ORDERS_TOPIC)
    payload = [f["name"] for f in common.registry(spark, folder).reader_schema(f"{common.ORDERS_TOPIC}-value")["fields"]]
    return flatten(orders, payload)


def quarantine(messages: DataFrame, registry: reg.Registry, target: str) -> DataFrame:
    """Write invalid messages with their raw bytes and reason to a side table; return it."""
    bad = dec.classify(messages, registry).filter(F.col("reason").isNotNull())
    bad.write.mode("append").parquet(target)
    return messages.sparkSession.read.schema(bad.schema).parquet(target)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be decoded, with the first reason that applies."""
    target = os.path.join(work_dir(spark, "quarantine"), "quarantine")
    side = quarantine(common.messages(spark, folder), common.registry(spark, folder), target)
    return side.select("topic", "partition", "offset", "reason", "schema_id")


# Promotions a reader may apply to a writer's type, as Avro schema resolution allows.
_PROMOTE = {"int": ["long", "float", "double"], "long": ["float", "double"], "float": ["double"], "string": ["bytes"], "bytes": ["string"]}


def _members(type_json: F.Column) -> F.Column:
    """Member type texts of a field type: a union's branches, else the type itself."""
    unquoted = F.regexp_replace(type_json, r'^"(.*)"$', "$1")
    return F.when(type_json.startswith("["), F.from_json(type_json, "array<string>")).otherwise(F.array(unquoted))


def _readable(old_member: F.Column, new_members: F.Column) -> F.Column:
    promote = F.create_map(*[x for k, v in _PROMOTE.items() for x in (F.lit(k), F.array(*[F.lit(t) for t in v]))])
    targets = F.coalesce(promote[old_member], F.array().cast("array<string>"))
    return F.exists(new_members, lambda n: (n == old_member) | F.array_contains(targets, n))


def schema_fields(schemas: DataFrame) -> DataFrame:
    """One row per (subject, version, field): the field's type as JSON text and whether it has a default."""
    v = F.try_parse_json("schema")
    exploded = schemas.select("subject", "version", F.explode(F.variant_get(v, "$.fields", "array<variant>")).alias("f"))
    return exploded.select(
        "subject",
        "version",
        F.variant_get("f", "$.name", "string").alias("name"),
        F.to_json(F.variant_get("f", "$.type", "variant")).alias("type"),
        F.variant_get("f", "$.default", "variant").isNotNull().alias("has_default"),
    )


def schema_compatibility_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each schema version against its predecessor: fields added, removed, changed; readable or not."""
    schemas = common.registry_frame(spark, folder).dropDuplicates(["subject", "version"])
    versions = schemas.select("subject", "version").withColumn(
        "prev_version", F.lag("version").over(Window.partitionBy("subject").orderBy("version"))
    )
    pairs = versions.filter(F.col("prev_version").isNotNull())
    fields = schema_fields(schemas)
    new = pairs.join(fields, ["subject", "version"]).select(
        "subject", "version", "prev_version", "name", F.col("type").alias("new_type"), "has_default"
    )
    old = pairs.join(
        fields.withColumnRenamed("version", "prev_version"), ["subject", "prev_version"]
    ).select("subject", "version", "prev_version", "name", F.col("type").alias("old_type"))
    both = new.join(old, ["subject", "version", "prev_version", "name"], "full")
    nm, om = _members(F.col("new_type")), _members(F.col("old_type"))
    status = (
        F.when(F.col("old_type").isNull(), "added")
        .when(F.col("new_type").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "changed")
    )
    ok = (
        F.when(status == "added", F.col("has_default"))
        .when(status == "changed", F.forall(om, lambda m: _readable(m, nm)))
        .otherwise(F.lit(True))
    )
    staged = both.select("subject", "version", "prev_version", "name", status.alias("status"), ok.alias("ok"))
    out = staged.groupBy("subject", "version", "prev_version").agg(
        F.array_sort(F.collect_list(F.when(F.col("status") == "added", F.col("name")))).alias("added"),
        F.array_sort(F.collect_list(F.when(F.col("status") == "removed", F.col("name")))).alias("removed"),
        F.array_sort(F.collect_list(F.when(F.col("status") == "changed", F.col("name")))).alias("changed"),
        F.bool_and("ok").alias("compatible"),
    )
    return pairs.join(out, ["subject", "version", "prev_version"], "left").select(
        "subject",
        "version",
        "prev_version",
        F.coalesce("added", F.array().cast("array<string>")).alias("added"),
        F.coalesce("removed", F.array().cast("array<string>")).alias("removed"),
        F.coalesce("changed", F.array().cast("array<string>")).alias("changed"),
        F.coalesce("compatible", F.lit(True)).alias("compatible"),
    )


# Reference SQL (DuckDB) for the header and registry reports, over topic_records and registry_schemas.

_HEADER_SQL = """
m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
      WHERE value IS NOT NULL AND octet_length(value) >= 5),
h AS (
  SELECT topic, "partition", "offset", "timestamp",
         CAST(('0x' || hex(value[1:1]))::BIGINT AS INTEGER) AS magic,
         CAST(CASE WHEN ('0x' || hex(value[2:5]))::BIGINT >= 2147483648
                   THEN ('0x' || hex(value[2:5]))::BIGINT - 4294967296
                   ELSE ('0x' || hex(value[2:5]))::BIGINT END AS INTEGER) AS schema_id,
         topic || '-value' AS subject
  FROM m
),
r AS (SELECT DISTINCT ON (subject, version) * FROM registry_schemas),
w AS (SELECT subject, id, max(version) AS writer_version FROM r GROUP BY 1, 2),
l AS (SELECT subject, max(version) AS reader_version, arg_max(id, version) AS reader_schema_id FROM r GROUP BY 1)
"""

SCHEMA_LOOKUP_SQL = f"""
WITH {_HEADER_SQL}
SELECT h.topic, h."partition", h."offset", h.magic, h.schema_id, h.subject,
       w.writer_version, l.reader_version, l.reader_schema_id
FROM h LEFT JOIN w ON w.subject = h.subject AND w.id = h.schema_id LEFT JOIN l ON l.subject = h.subject
"""

SCHEMA_VERSION_MIX_SQL = f"""
WITH {_HEADER_SQL}
SELECT h.topic, CAST(timezone('UTC', h."timestamp") AS DATE) AS day, h.schema_id, w.writer_version AS version,
       coalesce(w.writer_version = l.reader_version, false) AS latest, count(*) AS messages
FROM h LEFT JOIN w ON w.subject = h.subject AND w.id = h.schema_id LEFT JOIN l ON l.subject = h.subject
WHERE h.magic = 0
GROUP BY 1, 2, 3, 4, 5
"""
