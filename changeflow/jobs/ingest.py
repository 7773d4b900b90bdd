"""The declared ingest pipelines, run end to end on a landed topic."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import spec
from changeflow.functions import timefmt
from changeflow.jobs import common
from changeflow.operators import dedup
from changeflow.operators import decode as dec
from changeflow.operators import transforms as tf
from changeflow.session import work_dir
from changeflow.sinks.table import ParquetTable
from changeflow.sources import topic as tp
from changeflow.spec import DEFAULTS, Pipeline
from changeflow.streaming import drain, ingest

ORDER_COLUMNS = ["order_id", "status", "metadata", "updated_at", "amount", "shipping_type", "attachment"]
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "country", "updated_at", "tier", "marketing_opt_in"]


# The low-volume topics: their jobs state their own settings and need no declaration.
SMALL_TOPICS = {
    "customers": {"topic": common.CUSTOMERS_TOPIC, "primary_keys": ("customer_id",), "partition_columns": ("country",)},
    "shipping_rates": {"topic": "cdcsrc.shop.shipping_rates", "primary_keys": (), "partition_columns": ()},
}


def pipeline(spark: SparkSession, folder: str, name: str, root: str, **changes) -> Pipeline:
    """A pipeline of a small topic, or a declared one, with its table and checkpoint placed under ``root``."""
    if name in SMALL_TOPICS:
        base = Pipeline(name=name, mode="append", target_path=root, checkpoint_path=root, **SMALL_TOPICS[name])
    else:
        base = spec.declared(common.pipeline_configs(spark, folder), name)
    return spec.with_overrides(
        base, target_path=os.path.join(root, "table"), checkpoint_path=os.path.join(root, "checkpoint"), **changes
    )


def topic_source(spark: SparkSession, folder: str) -> ingest.TopicSource:
    return ingest.TopicSource(common.path(folder, "topic_records"), common.registry(spark, folder))


def run_orders(spark: SparkSession, folder: str, name: str = "orders", **changes) -> Pipeline:
    root = work_dir(spark, name)
    p = pipeline(spark, folder, name, root, **changes)
    ingest.run_stream(spark, p, topic_source(spark, folder))
    return p


def orders_upsert_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The 'orders' pipeline: stream the topic, decode, dt from updated_at, keyed upsert, maintain."""
    p = run_orders(spark, folder, "orders")
    return ingest.table_for(spark, p).read().select(*ORDER_COLUMNS, "dt")


def partition_sizes(table: ParquetTable, moment: str, folder: str) -> DataFrame:
    """Rows, data files and their bytes per dt as they are now, kept in ``folder`` since the table goes on changing."""
    rows = table.read().groupBy("dt").agg(F.count("*").alias(f"rows_{moment}"))
    files = table.data_files().groupBy(F.col("dt").alias("file_dt")).agg(
        F.count("*").alias(f"files_{moment}"), F.sum("length").alias(f"bytes_{moment}")
    )
    sizes = rows.join(files, F.col("dt").eqNullSafe(F.col("file_dt"))).drop("file_dt")
    path = os.path.join(folder, f"sizes-{moment}")
    sizes.write.parquet(path)
    return table.spark.read.schema(sizes.schema).parquet(path)


def compaction_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files and bytes of each partition of the orders table before and after the run's compaction."""
    root = work_dir(spark, "compaction_effect")
    p = pipeline(spark, folder, "orders", root)
    ingest.run_stream(spark, p, topic_source(spark, folder), maintenance=False)
    table = ingest.table_for(spark, p)
    before = partition_sizes(table, "before", root)
    table.compact()
    after = partition_sizes(table, "after", root).withColumnRenamed("dt", "after_dt")
    return before.join(after, F.col("dt").eqNullSafe(F.col("after_dt"))).select(
        "dt", "rows_before", "rows_after", "files_before", "files_after", "bytes_before", "bytes_after"
    )


# When the orders topic's later stages begin to land.
STAGE_STARTS = ("2026-11-11 12:00:00", "2026-11-21 12:00:00")


def staged(messages: DataFrame, starts: Sequence[str]) -> DataFrame:
    """Landed messages with their ``stage``: how many of ``starts`` had passed when they landed.

    A topic partition's stage ends with its last offset from before the next start.
    """
    ends = [F.max(F.when(F.col("timestamp") < F.lit(s).cast("timestamp"), F.col("offset"))) for s in starts]
    stage = F.size(F.filter("ends", lambda end: end.isNull() | (F.col("offset") > end)))
    return messages.join(messages.groupBy("topic", "partition").agg(F.array(*ends).alias("ends")), ["topic", "partition"]).select(
        *messages.columns, stage.alias("stage")
    )


def staged_orders(spark: SparkSession, folder: str, starts: Sequence[str]) -> DataFrame:
    return staged(tp.for_topic(common.topic(spark, folder), common.ORDERS_TOPIC), starts)


def orders_scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Four runs over one checkpoint and table, the third without new messages: what each read and changed."""
    root = work_dir(spark, "orders_scheduled_runs")
    landing = os.path.join(root, "topic")
    p = pipeline(spark, folder, "orders", root)
    source = ingest.TopicSource(landing, common.registry(spark, folder))
    staged = staged_orders(spark, folder, STAGE_STARTS)
    rows, runs = 0, []
    for run, stage in enumerate((0, 1, None, 2), 1):
        keys = 0
        if stage is not None:
            new = staged.filter(F.col("stage") == stage).drop("stage")
            new.write.mode("append").parquet(landing)
            changes = dec.decode(new, source.registry, p.topic)
            keys = changes.select("order_id", timefmt.format_partition(timefmt.event_time("updated_at"), "yyyy-MM-dd")).distinct().count()
        report = ingest.run_stream(spark, p, source)
        table = ingest.table_for(spark, p)
        before, rows = rows, table.read().count() if table.exists() else 0
        messages = sum(map(report.total, ("valid", *dec.REASONS)))
        runs.append((run, messages, rows - before, keys - (rows - before), rows))
    return spark.createDataFrame(runs, "run int, messages bigint, rows_inserted bigint, rows_updated bigint, table_rows bigint")


def orders_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the second of two runs inserted or changed, with the columns that differ."""
    root = work_dir(spark, "orders_change_feed")
    landing = os.path.join(root, "topic")
    p = pipeline(spark, folder, "orders", root)
    source = ingest.TopicSource(landing, common.registry(spark, folder))
    staged = staged_orders(spark, folder, STAGE_STARTS[-1:])
    versions = []
    for stage in (0, 1):
        staged.filter(F.col("stage") == stage).drop("stage").write.mode("append").parquet(landing)
        ingest.run_stream(spark, p, source)
        # later runs rewrite the table's files, so each version is kept as a copy
        path = os.path.join(root, f"version-{stage}")
        rows = ingest.table_for(spark, p).read()
        rows.write.parquet(path)
        versions.append(spark.read.schema(rows.schema).parquet(path))
    return changed_rows(*versions, ["order_id", "dt"])


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values; nulls equal nulls."""
    old = old.select(F.struct(*old.columns).alias("old"))
    new = new.select(F.struct(*new.columns).alias("new"))
    same = [F.col("old")[k].eqNullSafe(F.col("new")[k]) for k in keys]
    names = sorted(set(new.schema["new"].dataType.names) - set(keys))
    differing = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in names)))
    is_new = F.col("old").isNull()
    return (
        new.join(old, reduce(and_, same), "left")
        .select(
            *(F.col("new")[k].alias(k) for k in keys),
            F.when(is_new, "insert").otherwise("update").alias("change"),
            F.when(is_new, F.array().cast("array<string>")).otherwise(differing).alias("changed"),
            F.col("old.status").alias("status_before"),
            F.col("new.status").alias("status_after"),
        )
        .filter((F.col("change") == "insert") | (F.size("changed") > 0))
    )


def orders_monthly_upsert_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The 'orders_by_month' pipeline: upsert partitioned by month of updated_at, no compaction."""
    p = run_orders(spark, folder, "orders_by_month")
    return ingest.table_for(spark, p).read().select(*ORDER_COLUMNS, "month")


def planned_run(
    spark: SparkSession,
    folder: str,
    name: str,
    plan_of: str,
    keep_commits: bool = False,
    **run_args,
) -> tuple[Pipeline, str]:
    """Set up a pipeline whose batches follow the stored checkpoint of ``plan_of``."""
    root = work_dir(spark, name)
    p = pipeline(spark, folder, name, root)
    stored = common.checkpoints(spark, folder).filter(F.col("pipeline") == F.lit(plan_of))
    ingest.restore_plan(spark, p, stored, keep_commits=keep_commits)
    return p, root


def orders_append_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The 'orders_raw' append pipeline over the checkpointed batches; latest per order per batch."""
    p, root = planned_run(spark, folder, "orders_raw", "orders")
    ingest.run_planned(spark, p, topic_source(spark, folder), root, batch_column="batch_id")
    return ingest.table_for(spark, p).read().select("batch_id", *ORDER_COLUMNS, "dt")


def customers_append_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The 'customers' append pipeline: latest schema, latest per customer per batch, by country."""
    p, root = planned_run(spark, folder, "customers", "customers")
    ingest.run_planned(spark, p, topic_source(spark, folder), root, batch_column="batch_id")
    return ingest.table_for(spark, p).read().select("batch_id", *CUSTOMER_COLUMNS)


def quarantine_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages set aside by the orders and customers pipelines, per planned batch and reason, with their sizes."""
    found = []
    for name in ("orders", "customers"):
        p, root = planned_run(spark, folder, name, name)
        ingest.run_planned(spark, p, topic_source(spark, folder), root, maintenance=False)
        kept = spark.read.schema("reason string, raw binary, batch_id bigint").parquet(ingest.quarantine_path(p))
        found.append(kept.withColumn("pipeline", F.lit(name)))
    size = F.octet_length("raw").cast("bigint")
    return found[0].unionAll(found[1]).groupBy("pipeline", "batch_id", "reason").agg(
        F.count("*").alias("messages"), F.sum(size).alias("raw_bytes"), F.max(size).alias("max_raw_bytes")
    )


def replay_safe_append(spark: SparkSession, folder: str) -> DataFrame:
    """The customers append stopped between a batch's write and its commit, then restarted."""
    p, root = planned_run(spark, folder, "customers", "customers")
    source = topic_source(spark, folder)
    plan, ids, _ = ingest.planned_batches(spark, p)
    last_planned = max(ids)
    try:
        ingest.run_planned(spark, p, source, root, crash_before_commit=last_planned, batch_column="batch_id", maintenance=False)
    except RuntimeError:
        pass
    ingest.run_planned(spark, p, source, root, batch_column="batch_id")
    return ingest.table_for(spark, p).read().select("batch_id", *CUSTOMER_COLUMNS)


def orders_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The orders upsert resumed from its stored checkpoint after a stop; equals one clean run."""
    stored = common.checkpoints(spark, folder).filter(F.col("pipeline") == "orders")
    committed = [r.batch_id for r in stored.filter(F.col("committed")).select("batch_id").distinct().collect()]
    p, root = planned_run(spark, folder, "orders", "orders")
    source = topic_source(spark, folder)
    if committed:
        ingest.run_planned(spark, p, source, root, stop_after=max(committed), include_final=False, maintenance=False)
    ingest.run_planned(spark, p, source, root)
    return ingest.table_for(spark, p).read().select(*ORDER_COLUMNS, "dt")


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables of one schema hold the same rows, each as often, found in one pass over both."""
    both = one.withColumn("_surplus", F.lit(1)).unionAll(other.withColumn("_surplus", F.lit(-1)))
    return both.groupBy(*one.columns).agg(F.sum("_surplus").alias("_surplus")).filter("_surplus != 0").isEmpty()


def crash_recovery_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The orders upsert crashed at each step of a batch's publish, restarted, and checked.

    Batches follow the stored checkpoint. For each crash point (stage written,
    partitions published, history recorded but checkpoint not committed) a
    fresh run writes the committed batches, crashes while writing the rest
    and restarts; the restarted table must equal a clean run's, else the job
    fails. Returns the table of the last scenario.
    """
    source = topic_source(spark, folder)
    stored = common.checkpoints(spark, folder).filter(F.col("pipeline") == "orders")
    committed = [r.batch_id for r in stored.filter(F.col("committed")).select("batch_id").distinct().collect()]
    clean, clean_root = planned_run(spark, folder, "orders", "orders")
    ingest.run_planned(spark, clean, source, clean_root, maintenance=False)
    expected = ingest.table_for(spark, clean).read()
    result = expected
    for step in ("staged", "published", "committed"):
        p, root = planned_run(spark, folder, "orders", "orders")
        if committed:
            ingest.run_planned(spark, p, source, root, stop_after=max(committed), include_final=False, maintenance=False)

        def crash(s: str, step: str = step) -> None:
            if s == step:
                raise RuntimeError(f"crash at {step}")

        try:
            ingest.run_planned(spark, p, source, root, maintenance=False, table=ingest.table_for(spark, p, on_step=crash))
        except RuntimeError:
            pass
        ingest.run_planned(spark, p, source, root, maintenance=False)
        result = ingest.table_for(spark, p).read()
        if not same_rows(result, expected):
            raise AssertionError(f"table after a crash at {step} differs from a clean run")
    return result.select(*ORDER_COLUMNS, "dt")


def grouped_small_topics_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One job ingests the customers and shipping_rates topics in turn, each to its own table."""
    source = topic_source(spark, folder)
    root = work_dir(spark, "grouped")
    # the whole available topic is one batch here
    whole = {"optimize_after_write": False, "max_offsets_per_trigger": 1 << 62}
    customers = spec.with_overrides(pipeline(spark, folder, "customers", os.path.join(root, "customers")), **whole)
    rates = spec.with_overrides(pipeline(spark, folder, "shipping_rates", os.path.join(root, "shipping_rates")), **whole)
    rows = []
    for p in (customers, rates):
        try:
            ingest.run_stream(spark, p, source)
            failed = None
        except Exception as exc:  # one topic failing leaves the other's table intact
            failed = exc
        rows.append((p, failed))
    out = []
    messages = common.messages(spark, folder)
    for p, failed in rows:
        if failed is not None:
            raise failed
        table = ingest.table_for(spark, p)
        written = table.read().count() if table.exists() else 0
        valid = dec.decode(messages, source.registry, p.topic)
        kept = dedup.latest_per_key(ingest.flatten(valid, source.payload(p.topic)).join(
            valid.select(F.col("partition").alias("_kafka_partition"), F.col("offset").alias("_kafka_offset"), "key"),
            ["_kafka_partition", "_kafka_offset"],
        ), list(p.primary_keys))
        keys = kept.filter(F.col("key").isNotNull()).select("key").distinct().count()
        reasons = dec.decode(messages, source.registry, p.topic, keep_invalid=True).filter("reason is not null")
        tombstones, invalid = reasons.agg(F.count_if(F.col("reason") == "tombstone"), F.count("*")).first()
        out.append((p.topic, written, keys, invalid - tombstones, tombstones))
    return spark.createDataFrame(
        out, "topic string, rows_written bigint, distinct_keys bigint, quarantined bigint, tombstones bigint"
    )


def ingest_all_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid declaration whose topic has landed, each into its own table; what the tables then hold."""
    root = work_dir(spark, "ingest_all_declared")
    configs = common.pipeline_configs(spark, folder)
    valid = spec.validate_declarations(configs).filter("valid")
    landed = common.topic(spark, folder).select("topic").distinct()
    declarations = configs.join(valid, "name", "left_semi").join(landed, "topic", "left_semi").orderBy("name").collect()
    pipelines = []
    for number, declaration in enumerate(declarations):
        own = os.path.join(root, str(number))
        places = {"target_path": os.path.join(own, "table"), "checkpoint_path": os.path.join(own, "checkpoint")}
        pipelines.append(spec.with_overrides(spec.from_row(declaration), **places))
    for p in pipelines:
        p.resolved_transforms()
    source = topic_source(spark, folder)
    out = []
    reports = ingest.run_many(spark, pipelines, source)
    for p in pipelines:
        report = reports[p.name]
        if isinstance(report, Exception):  # the others' tables are complete by now
            raise report
        table = ingest.table_for(spark, p).read()
        keys = table.select(*p.primary_keys).distinct().count() if p.primary_keys else None
        out.append((p.name, p.topic, p.mode, report.total("valid"), keys, table.count()))
    return spark.createDataFrame(out, "name string, topic string, mode string, messages bigint, distinct_keys bigint, table_rows bigint")


def ingest_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted orders table against the topic, per dt: keys expected, present, missing, extra."""
    table = ingest.table_for(spark, run_orders(spark, folder, "orders")).read().select("order_id", "dt")
    valid = common.decoded(spark, folder, common.ORDERS_TOPIC)
    expected = valid.select(
        "order_id", timefmt.format_partition(timefmt.event_time("updated_at"), "yyyy-MM-dd").alias("dt")
    ).distinct()
    e = expected.select(F.col("order_id").alias("e_id"), F.col("dt").alias("e_dt"), F.lit(1).alias("e"))
    t = table.groupBy("order_id", "dt").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("order_id").alias("t_id"), F.col("dt").alias("t_dt"), "n"
    )
    joined = e.join(t, (F.col("e_id") == F.col("t_id")) & F.col("e_dt").eqNullSafe(F.col("t_dt")), "full")
    dt_col = F.when(F.col("e").isNotNull(), F.col("e_dt")).otherwise(F.col("t_dt"))
    return joined.groupBy(dt_col.alias("dt")).agg(
        F.count(F.col("e")).alias("expected"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("e").isNull(), 1)).alias("extra"),
    )


def ingest_config_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared pipeline checked before any stream starts, with defaults resolved."""
    return spec.validate_declarations(common.pipeline_configs(spark, folder))


# The user function resolved by name in the customers declaration of this job.
EMAIL_TRANSFORM = "changeflow.operators.transforms.normalize_email"


def custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """A user's named table function, resolved before the stream starts, applied to each batch."""
    fn = tf.resolve(EMAIL_TRANSFORM)
    source = topic_source(spark, folder)
    root = work_dir(spark, "custom_transform")
    out_path = os.path.join(root, "out")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, _ = source.split(batch, common.CUSTOMERS_TOPIC)
        rows = fn(valid, {})
        rows.select(
            F.col("_kafka_partition").alias("partition"), F.col("_kafka_offset").alias("offset"), "customer_id", "email"
        ).write.mode("append").parquet(out_path)

    drain.run_available_now(source.stream(spark, common.CUSTOMERS_TOPIC, DEFAULTS["max_offsets_per_trigger"]), handle, os.path.join(root, "checkpoint"))
    back = spark.read.schema("partition int, offset bigint, customer_id bigint, email string").parquet(out_path)
    return back.dropDuplicates(["partition", "offset"])


# Reference SQL (DuckDB) for the declaration check, over the pipeline_configs table.
INGEST_CONFIG_VALIDATE_SQL = """
WITH c AS (
  SELECT *, coalesce(mode, 'append') AS m, coalesce(max_offsets_per_trigger, 100000) AS bound,
         count(*) OVER (PARTITION BY name) AS same_name
  FROM pipeline_configs
),
e AS (
  SELECT *, list_sort(list_distinct(list_filter([
      CASE WHEN name IS NULL THEN 'name' END,
      CASE WHEN topic IS NULL THEN 'topic' END,
      CASE WHEN target_path IS NULL THEN 'target_path' END,
      CASE WHEN partition_columns IS NULL THEN 'partition_columns' END,
      CASE WHEN checkpoint_path IS NULL THEN 'checkpoint_path' END,
      CASE WHEN m NOT IN ('append', 'upsert') THEN 'mode' END,
      CASE WHEN m = 'upsert' AND coalesce(len(primary_keys), 0) = 0 THEN 'primary_keys' END,
      CASE WHEN bound <= 0 THEN 'max_offsets_per_trigger' END,
      CASE WHEN len(list_filter(coalesce(json_columns, []), lambda j: coalesce(j.mode NOT IN ('string', 'struct'), true))) > 0
           THEN 'json_columns' END,
      CASE WHEN same_name > 1 THEN 'name' END
    ], lambda x: x IS NOT NULL))) AS errs
  FROM c
)
SELECT name, len(errs) = 0 AS valid, errs AS errors, m AS mode, bound AS max_offsets_per_trigger,
       coalesce(bootstrap_servers, 'localhost:9092') AS bootstrap_servers,
       coalesce(schema_registry_url, 'http://localhost:8081') AS schema_registry_url,
       coalesce(optimize_after_write, true) AS optimize_after_write,
       coalesce(vacuum_enabled, false) AS vacuum_enabled,
       CAST(coalesce(vacuum_retention_hours, 168) AS INTEGER) AS vacuum_retention_hours
FROM e
"""


def orders_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """The write history of the table the 'orders' pipeline builds: one row per version.

    Each micro-batch write, the run's compaction and its vacuum leave a row with
    the operation and its metrics (rows written, matched and inserted, files
    removed and added), the way a table's own log answers what each write did.
    """
    p = run_orders(spark, folder, "orders")
    history = ingest.table_for(spark, p).history()
    return history.select("version", "timestamp", "operation", "metrics", "batch_tag", F.size("partitions").alias("partitions_touched"))
