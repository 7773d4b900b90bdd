"""Schema evolution between a table and an incoming batch.

The table schema only grows. A batch column the table lacks is added (older
rows read NULL) unless evolution is off, in which case it is dropped. A
table column the batch lacks stays and reads NULL on the batch's rows.
Types may only widen: integer widths and float -> double. Any other change
is rejected before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Each type and the wider types it may become.
WIDENINGS: dict[type, tuple[type, ...]] = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType),
    T.ShortType: (T.IntegerType, T.LongType),
    T.IntegerType: (T.LongType,),
    T.FloatType: (T.DoubleType,),
}


class SchemaChangeError(ValueError):
    """A batch would change a column's type in a way readers cannot follow."""


def wider(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The wider of two types when one widens to the other, else None."""
    if a == b:
        return a
    if type(b) in WIDENINGS.get(type(a), ()):
        return b
    if type(a) in WIDENINGS.get(type(b), ()):
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        merged = merge_schemas(a, b, evolve=True)
        return merged
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    return None


def merge_schemas(table: T.StructType, batch: T.StructType, evolve: bool = True) -> T.StructType:
    """The table schema after a batch: widened types, new columns appended when evolving."""
    fields = []
    batch_fields = {f.name: f for f in batch.fields}
    for f in table.fields:
        if f.name in batch_fields:
            w = wider(f.dataType, batch_fields[f.name].dataType)
            if w is None:
                raise SchemaChangeError(
                    f"column {f.name!r} cannot change from {f.dataType.simpleString()} "
                    f"to {batch_fields[f.name].dataType.simpleString()}"
                )
            fields.append(T.StructField(f.name, w, True))
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    if evolve:
        known = {f.name for f in table.fields}
        fields += [T.StructField(f.name, f.dataType, True) for f in batch.fields if f.name not in known]
    return T.StructType(fields)


def order_with_partitions(schema: T.StructType, partition_columns: list[str]) -> T.StructType:
    """Data columns first, partition columns last (the order a partitioned read yields)."""
    data = [f for f in schema.fields if f.name not in partition_columns]
    parts = [schema[c] for c in partition_columns if c in schema.fieldNames()]
    return T.StructType(data + parts)


def conform(df: DataFrame, schema: T.StructType, keep_extra: list[str] | None = None) -> DataFrame:
    """``df`` with exactly ``schema``'s columns, by name: missing ones NULL, types cast."""
    cols = []
    have = set(df.columns)
    for f in schema.fields:
        if f.name in have:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    for extra in keep_extra or []:
        if extra in have:
            cols.append(F.col(extra))
    return df.select(*cols)
