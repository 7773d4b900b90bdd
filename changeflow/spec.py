"""Declared pipelines: what to read, how to transform, and how to write.

A pipeline is an immutable description with the settings below; it is
declared as a Python object, a dict or a table row (see
``validate_declarations`` for a whole table of them). Required: ``name``,
``topic``, ``target_path``, ``partition_columns`` (may be empty) and
``checkpoint_path``. Everything else has a default.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators import transforms as tf

MODES = ("append", "upsert")
JSON_MODES = ("string", "struct")

# Defaults of the optional settings.
DEFAULTS = {
    "mode": "append",
    "max_offsets_per_trigger": 100_000,
    "bootstrap_servers": "localhost:9092",
    "schema_registry_url": "http://localhost:8081",
    "optimize_after_write": True,
    "vacuum_enabled": False,
    "vacuum_retention_hours": 168,
}

REQUIRED = ("name", "topic", "target_path", "partition_columns", "checkpoint_path")


class PipelineError(ValueError):
    """A declaration that must not start a stream."""


@dataclass(frozen=True)
class Pipeline:
    name: str
    topic: str
    target_path: str
    partition_columns: tuple[str, ...]
    checkpoint_path: str
    mode: str = DEFAULTS["mode"]
    primary_keys: tuple[str, ...] = ()
    max_offsets_per_trigger: int = DEFAULTS["max_offsets_per_trigger"]
    json_columns: Mapping[str, str] = field(default_factory=dict)
    json_schemas: Mapping[str, str] = field(default_factory=dict)
    transformations: tuple = ()
    transform_config: Mapping[str, str] = field(default_factory=dict)
    optimize_after_write: bool = DEFAULTS["optimize_after_write"]
    vacuum_enabled: bool = DEFAULTS["vacuum_enabled"]
    vacuum_retention_hours: float = DEFAULTS["vacuum_retention_hours"]
    bootstrap_servers: str = DEFAULTS["bootstrap_servers"]
    schema_registry_url: str = DEFAULTS["schema_registry_url"]
    evolve_schema: bool = True

    def __post_init__(self):
        errors = check(self)
        if errors:
            raise PipelineError(f"pipeline {self.name!r} is invalid: {', '.join(errors)}")

    def resolved_transforms(self) -> list[tf.Transform]:
        """The transformations as callables; an unknown name fails here, before any stream starts."""
        return [tf.resolve(t) for t in self.transformations]

    @staticmethod
    def from_mapping(d: Mapping) -> Pipeline:
        """A pipeline from a dict of settings; NULL or missing optional settings take defaults."""
        values = {k: d.get(k) for k in d}
        for k in REQUIRED:
            if values.get(k) is None:
                raise PipelineError(f"pipeline setting {k!r} is required")
        for k, v in DEFAULTS.items():
            if values.get(k) is None:
                values[k] = v
        for k in ("json_columns", "transform_config"):
            v = values.get(k)
            if v is None:
                values[k] = {}
            elif not isinstance(v, Mapping):
                values[k] = {item[0]: item[1] for item in v}
        for k in ("primary_keys", "partition_columns", "transformations"):
            values[k] = tuple(values.get(k) or ())
        known = set(Pipeline.__dataclass_fields__)
        return Pipeline(**{k: v for k, v in values.items() if k in known})


def check(p: Pipeline) -> list[str]:
    """Names of the failed rules of one declaration."""
    errors = []
    for k in REQUIRED:
        if getattr(p, k) is None:
            errors.append(k)
    if p.mode not in MODES:
        errors.append("mode")
    if p.mode == "upsert" and not p.primary_keys:
        errors.append("primary_keys")
    if p.max_offsets_per_trigger is None or p.max_offsets_per_trigger <= 0:
        errors.append("max_offsets_per_trigger")
    if any(m not in JSON_MODES for m in dict(p.json_columns).values()):
        errors.append("json_columns")
    return sorted(set(errors))


def validate_declarations(configs: DataFrame) -> DataFrame:
    """One row per declared pipeline: whether it may start, the failed rules, resolved defaults.

    Rules: the five required settings are set; ``mode`` (default append) is
    append or upsert; upsert has a primary key; the offset bound (default
    100000) is positive; JSON column modes are string or struct; no other
    declaration has exactly the same name.
    """
    mode = F.coalesce(F.col("mode"), F.lit(DEFAULTS["mode"]))
    bound = F.coalesce(F.col("max_offsets_per_trigger"), F.lit(DEFAULTS["max_offsets_per_trigger"])).cast("bigint")
    same_name = F.count(F.lit(1)).over(Window.partitionBy("name"))
    json_modes = F.coalesce(F.col("json_columns"), F.array())
    rules = [
        *[F.when(F.col(k).isNull(), F.lit(k)) for k in REQUIRED],
        F.when(~mode.isin(*MODES), F.lit("mode")),
        F.when((mode == "upsert") & (F.coalesce(F.size("primary_keys"), F.lit(0)) <= 0), F.lit("primary_keys")),
        F.when(bound <= 0, F.lit("max_offsets_per_trigger")),
        F.when(F.exists(json_modes, lambda j: ~F.coalesce(j["mode"].isin(*JSON_MODES), F.lit(False))), F.lit("json_columns")),
        F.when(same_name > 1, F.lit("name")),
    ]
    errors = F.array_sort(F.array_distinct(F.filter(F.array(*rules), lambda e: e.isNotNull())))
    return configs.select(
        F.col("name"),
        errors.alias("errors"),
        mode.alias("mode"),
        bound.alias("max_offsets_per_trigger"),
        F.coalesce(F.col("bootstrap_servers"), F.lit(DEFAULTS["bootstrap_servers"])).alias("bootstrap_servers"),
        F.coalesce(F.col("schema_registry_url"), F.lit(DEFAULTS["schema_registry_url"])).alias("schema_registry_url"),
        F.coalesce(F.col("optimize_after_write"), F.lit(DEFAULTS["optimize_after_write"])).alias("optimize_after_write"),
        F.coalesce(F.col("vacuum_enabled"), F.lit(DEFAULTS["vacuum_enabled"])).alias("vacuum_enabled"),
        F.coalesce(F.col("vacuum_retention_hours"), F.lit(DEFAULTS["vacuum_retention_hours"])).cast("int").alias(
            "vacuum_retention_hours"
        ),
    ).select(
        "name",
        (F.size("errors") == 0).alias("valid"),
        "errors",
        "mode",
        "max_offsets_per_trigger",
        "bootstrap_servers",
        "schema_registry_url",
        "optimize_after_write",
        "vacuum_enabled",
        "vacuum_retention_hours",
    )


def from_row(row) -> Pipeline:
    """A pipeline from one row of a declarations table."""
    d = row.asDict(recursive=True)
    if d.get("json_columns") is not None:
        d["json_columns"] = {j["column"]: j["mode"] for j in d["json_columns"]}
    if d.get("transform_config") is not None:
        d["transform_config"] = {kv["key"]: kv["value"] for kv in d["transform_config"]}
    return Pipeline.from_mapping(d)


def declared(configs: DataFrame, name: str) -> Pipeline:
    """The valid declaration named ``name`` (exactly) from a declarations table.

    A row repeated identically is one declaration; two different rows with
    the same name are both rejected.
    """
    rows = configs.filter(F.col("name") == F.lit(name)).dropDuplicates().collect()
    if len(rows) != 1:
        raise PipelineError(f"no single valid declaration named {name!r}")
    return from_row(rows[0])


def with_overrides(p: Pipeline, **changes) -> Pipeline:
    """A copy of ``p`` with some settings changed (checked again)."""
    return replace(p, **changes)
