"""Jobs over the decoded orders topic: current state, history and freshness.

All of them read valid order messages (see ``operators.decode``) with the
latest order schema, each distinct message once; tombstones and invalid
frames are left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.jsontext import complete_object
from changeflow.operators.evolution import SchemaChangeError
from changeflow.sinks.table import ParquetTable
from changeflow.functions import avro, timefmt
from changeflow.jobs import common
from changeflow.operators import decode as dec
from changeflow.operators import dedup
from changeflow.plans import sequence
from changeflow.session import work_dir

# The exact quantile sketch accuracy used for delay percentiles (1 / relative rank error).
QUANTILE_ACCURACY = 100_000


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order messages, each distinct message once."""
    return common.decoded(spark, folder, common.ORDERS_TOPIC)


def valid_orders_with_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order messages, landed copies included, for aggregates that copies cannot change.

    Copies are identical rows, so a winner or a set of values is the same
    with or without them; skipping the dedup avoids shuffling every message.
    """
    return dec.decode(common.topic(spark, folder), common.registry(spark, folder), common.ORDERS_TOPIC)


def order_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every order: its latest valid change, whatever day it falls on."""
    # The distinct count shuffles a row per message, so only the columns of the result go along.
    orders = valid_orders_with_copies(spark, folder).select("order_id", "status", "updated_at", "amount", *dedup.TOPIC_ORDER)
    changes = F.count_distinct("partition", "offset").alias("changes")
    return dedup.latest_per_key(orders, ["order_id"], order=list(dedup.TOPIC_ORDER), extra=[changes]).select(
        "order_id", "status", "updated_at", "amount", "partition", "offset", "changes"
    )


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per current status text, compared exactly."""
    orders = valid_orders_with_copies(spark, folder).select("order_id", "status", *dedup.TOPIC_ORDER)
    latest = dedup.latest_per_key(orders, ["order_id"], order=list(dedup.TOPIC_ORDER))
    return latest.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def order_change_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Each order change valid from its message time until the order's next change."""
    orders = valid_orders(spark, folder).select("order_id", "partition", "offset", "status", "amount", "timestamp")
    with_next = sequence.next_value(
        orders, ["order_id"], "timestamp", ["partition", "offset"], value="timestamp", out="valid_to"
    )
    return with_next.select(
        "order_id",
        "partition",
        "offset",
        "status",
        "amount",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def with_dt(df: DataFrame, name: str = "dt", fmt: str = "yyyy-MM-dd") -> DataFrame:
    return df.withColumn(name, timefmt.format_partition(timefmt.event_time("updated_at"), fmt))


def key_moved_partition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose changes fall on several dt partitions, so the table keeps a row in each."""
    keyed = with_dt(valid_orders_with_copies(spark, folder)).select("order_id", "dt").distinct()
    grouped = keyed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list(F.struct(F.col("dt").isNull().alias("n"), F.col("dt").alias("d")))).alias("_dts"),
    )
    return grouped.filter(F.col("rows") >= 2).select(
        "order_id",
        "rows",
        F.transform("_dts", lambda x: x["d"]).alias("dts"),
    )


def rates_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current shipping rate per (region_code, service) from the rates topic."""
    rates = common.decoded(spark, folder, common.RATES_TOPIC)
    latest = dedup.latest_per_key(rates, ["region_code", "service"], order=list(dedup.TOPIC_ORDER))
    return latest.select("region_code", "service", "rate_cents", "currency", "valid_from")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: changes that reached the topic more than an hour after their event time."""
    orders = valid_orders(spark, folder).withColumn("_event", timefmt.event_time("updated_at"))
    orders = orders.withColumn("dt", timefmt.format_partition(F.col("_event"), "yyyy-MM-dd")).withColumn(
        "_lateness", timefmt.seconds_between(F.col("timestamp"), F.col("_event"))
    )
    return orders.groupBy("dt").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_lateness") > 3600, 1)).alias("late"),
        F.max("_lateness").alias("max_lateness_seconds"),
    )


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of capture delay per UTC day of the message time."""
    orders = valid_orders(spark, folder)
    delay = timefmt.seconds_between(F.col("timestamp"), timefmt.event_time("updated_at"))
    staged = orders.select(timefmt.utc_date("timestamp").alias("day"), delay.alias("delay")).filter(
        F.col("delay").isNotNull()
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = staged.groupBy("day").agg(q.alias("q"))
    return out.select(
        "day",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def _json_kind(v: F.Column) -> F.Column:
    """The JSON kind of a variant value."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .otherwise("number")
    )


def json_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level members of the order metadata JSON: kinds seen, how often present."""
    parsed = valid_orders(spark, folder).select(complete_object(F.col("metadata")).alias("v")).filter(
        F.col("v").isNotNull()
    )
    objects = parsed.agg(F.count(F.lit(1)).alias("objects"))
    members = parsed.select(F.explode(F.expr("variant_get(v, '$', 'map<string,variant>')")).alias("member", "val"))
    per_kind = members.groupBy("member", _json_kind(F.col("val")).alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    out = per_kind.groupBy("member").agg(
        F.array_sort(F.collect_list("kind")).alias("kinds"), F.sum("n").alias("present")
    )
    one = F.lit(1).alias("_one")
    return out.select("*", one).join(F.broadcast(objects.select("*", one)), "_one").select(
        "member", "kinds", F.col("present").cast("bigint").alias("present"), "objects"
    )


def _string_member(v: F.Column, name: str) -> F.Column:
    m = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))


def _integer_member(v: F.Column, name: str) -> F.Column:
    m = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(m).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.variant_get(m, "$", "bigint"))


def json_string(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata kept as text, with members extracted at read time."""
    orders = valid_orders(spark, folder).withColumn("_v", complete_object(F.col("metadata")))
    v = F.col("_v")
    return orders.select(
        "partition",
        "offset",
        "metadata",
        _string_member(v, "channel").alias("channel"),
        _integer_member(v, "lines").alias("lines"),
        _string_member(v, "carrier_speed").alias("carrier_speed"),
    )


def widen_types(spark: SparkSession, folder: str) -> DataFrame:
    """order_id of every valid message landed as bigint, with the type its writer declared.

    Messages are appended per writer type, so the table's int column is widened by
    the newer batch. A last batch that would turn status into a number must be
    refused with the table as it was.
    """
    reg = common.registry(spark, folder)
    subject = f"{common.ORDERS_TOPIC}-value"
    labels = []
    for _, sid, text in reg.versions(subject):
        field = next(f for f in avro.parse_schema(text)["fields"] if f["name"] == "order_id")
        labels += [F.lit(sid), F.lit(avro.type_label(field["type"]))]
    type_of = F.create_map(*labels)
    orders = common.decoded(spark, folder, common.ORDERS_TOPIC, reader="writer")
    rows = orders.select("partition", "offset", "order_id", "status", type_of[F.col("schema_id")].alias("writer_type"))
    table = ParquetTable(spark, os.path.join(work_dir(spark, "widen_types"), "table"), ())
    for writer_type, kind in (("int", "int"), ("long", "bigint")):
        table.append(rows.filter(F.col("writer_type") == writer_type).withColumn("order_id", F.col("order_id").cast(kind)))
    before = table.read().count()
    try:
        table.append(rows.limit(1).withColumn("status", F.lit(1)))
    except SchemaChangeError:
        pass
    else:
        raise AssertionError("a batch with an incompatible type was accepted")
    if table.read().count() != before:
        raise AssertionError("a refused batch changed the table")
    return table.read().select("partition", "offset", F.col("order_id").cast("bigint").alias("order_id"), "writer_type")


def binary_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Attachment bytes written to a table and read back, measured by length and MD5."""
    orders = valid_orders(spark, folder).filter(F.col("attachment").isNotNull())
    target = os.path.join(work_dir(spark, "binary_passthrough"), "attachments")
    orders.select("partition", "offset", "attachment").write.mode("overwrite").parquet(target)
    back = spark.read.schema("partition int, offset bigint, attachment binary").parquet(target)
    return back.select(
        "partition", "offset", F.length("attachment").alias("byte_length"), F.md5("attachment").alias("md5")
    )
