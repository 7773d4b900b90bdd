"""The schema table: versioned Avro schemas per subject.

Each row is (subject, version, id, schema). A message's value starts with a
zero magic byte and the 4-byte big-endian id of its writer schema; the reader
schema is the highest version of the message's subject, ``<topic>-value``.

The table is a small dimension: one row per registered schema version. It is
read once per job; :func:`load_registry` checks its size before shipping it
to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import avro

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("subject", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("id", T.IntegerType(), True),
        T.StructField("schema", T.StringType(), True),
        T.StructField("registered_at", T.TimestampType(), True),
    ]
)

# The registry is a dimension table; more versions than this means the input
# is not a schema registry and shipping it to every task would be wrong.
MAX_REGISTRY_ROWS = 100_000


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def value_subject(topic_col: F.Column) -> F.Column:
    return F.concat(topic_col, F.lit("-value"))


@dataclass(frozen=True)
class Registry:
    """The registry held on the driver and shipped inside task closures."""

    # (subject, id) -> (version, schema JSON)
    by_subject_id: dict = field(default_factory=dict)
    # subject -> (version, id, schema JSON) of the highest version
    latest: dict = field(default_factory=dict)

    def writer(self, subject: str, schema_id: int) -> tuple[int, str] | None:
        return self.by_subject_id.get((subject, schema_id))

    def versions(self, subject: str) -> list[tuple[int, int, str]]:
        out = [(v, i, s) for (subj, i), (v, s) in self.by_subject_id.items() if subj == subject]
        return sorted(out)

    def reader_schema(self, subject: str):
        if subject not in self.latest:
            raise KeyError(f"subject {subject!r} is not registered")
        return avro.parse_schema(self.latest[subject][2])

    def merged_schema(self, subject: str):
        """All fields any version of ``subject`` declares, newest type first.

        Used to show each message with its own writer's fields: fields the
        writer lacks read NULL.
        """
        fields: dict[str, dict] = {}
        order: list[str] = []
        for _, _, text in sorted(self.versions(subject), reverse=True):
            for f in avro.parse_schema(text)["fields"]:
                if f["name"] not in fields:
                    fields[f["name"]] = f
                    order.append(f["name"])
        latest = avro.parse_schema(self.latest[subject][2])
        ordered = [n for n in avro.field_names(latest)] + [n for n in order if n not in set(avro.field_names(latest))]
        return {"type": "record", "name": latest["name"], "fields": [fields[n] for n in ordered]}


def load_registry(registry: DataFrame) -> Registry:
    """Collect the (bounded) schema table; rows equal in (subject, version) are copies."""
    rows = (
        registry.select("subject", "version", "id", "schema")
        .dropDuplicates(["subject", "version"])
        .limit(MAX_REGISTRY_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError("schema table exceeds the registry size bound")
    by_subject_id: dict = {}
    latest: dict = {}
    for r in rows:
        if r.subject is None or r.version is None or r.id is None:
            continue
        prev = by_subject_id.get((r.subject, r.id))
        if prev is None or r.version > prev[0]:
            by_subject_id[(r.subject, r.id)] = (r.version, r.schema)
        cur = latest.get(r.subject)
        if cur is None or r.version > cur[0]:
            latest[r.subject] = (r.version, r.id, r.schema)
    return Registry(by_subject_id=by_subject_id, latest=latest)


def latest_versions(registry: DataFrame) -> DataFrame:
    """Per subject: its highest version and that version's id."""
    return (
        registry.groupBy("subject")
        .agg(F.max(F.struct("version", "id")).alias("top"))
        .select("subject", F.col("top.version").alias("reader_version"), F.col("top.id").alias("reader_schema_id"))
    )


def header_columns(value_col: str = "value") -> dict[str, F.Column]:
    """Magic byte and big-endian writer id of a framed value, as Spark expressions.

    Both are NULL for a NULL value or one shorter than 5 bytes.
    """
    v = F.col(value_col)
    long_enough = F.length(v) >= 5
    magic = F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int")
    raw_id = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    signed_id = F.when(raw_id >= F.lit(1 << 31), raw_id - F.lit(1 << 32)).otherwise(raw_id).cast("int")
    return {
        "magic": F.when(long_enough, magic),
        "schema_id": F.when(long_enough, signed_id),
    }
