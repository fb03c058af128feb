"""Top-1 per key as a partial aggregation.

``first_per_key`` keeps, for each key, the row that sorts first under a
given ordering. It is written as ``min`` over a struct whose leading fields
encode the ordering, so Spark combines rows map-side (hash aggregate, partial
then final) and a hot key never lands in one task as raw rows, unlike a
``row_number`` window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)


def _desc_key(c: Column, dtype) -> Column:
    """A value that sorts ascending in the reverse order of ``c``."""
    if isinstance(dtype, (TimestampType,)):
        return -F.unix_micros(c)
    if isinstance(dtype, TimestampNTZType):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)):
        return -c
    raise TypeError(f"descending order on {dtype} is not supported by first_per_key")


def ordering_struct(df: DataFrame, order: list[tuple[str, str]]) -> list[Column]:
    """Struct fields that sort ascending like ``order``; NULLs always last.

    ``order`` is a list of ``(column, 'asc' | 'desc')``.
    """
    fields: list[Column] = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNull().alias(f"_n{i}"))
        if direction == "asc":
            fields.append(c.alias(f"_k{i}"))
        elif direction == "desc":
            fields.append(_desc_key(c, types[name]).alias(f"_k{i}"))
        else:
            raise ValueError(direction)
    return fields


def first_per_key(df: DataFrame, key: list[str], order) -> DataFrame:
    """For each ``key``, the row first under ``order``, with ``df``'s columns.

    ``order`` is a list of ``(column, 'asc' | 'desc')``; NULLs sort last in
    either direction. Rows equal under the ordering resolve to the smallest
    row as a whole, so the result is deterministic.
    """
    if order and not isinstance(order[0], tuple):
        raise TypeError("order must be a list of (column, direction) tuples")
    payload_cols = [c for c in df.columns if c not in key]
    packed = F.struct(*ordering_struct(df, order), F.struct(*payload_cols).alias("_row"))
    return (
        df.groupBy(*key)
        .agg(F.min(packed).alias("_first"))
        .select(*key, *[F.col("_first._row")[c].alias(c) for c in payload_cols])
        .select(*df.columns)
    )
