"""Exact global ranking without a single-partition window.

``Window.orderBy(...)`` with no partition sorts the whole table in one task.
``global_ntile`` instead ranks rows with the bucketed scan: rows are split
into buckets that follow the sort order (for example magnitude bands of a
value), ranked within their bucket in parallel, and offset by the row counts
of earlier buckets. The bucket summary has one row per bucket, so the only
single-partition step is over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.sequence import scan


def magnitude_bucket_desc(value: Column, per_decade: int = 20) -> Column:
    """A bucket that never decreases as ``value`` decreases, NULLs last.

    Positive values fall into bands of 1/``per_decade`` of a decade; zero and
    negative values follow in one bucket, NULLs in the last.
    """
    v = value.cast("double")
    return (F.when(v.isNull(), F.lit(2_000_000))
            .when(v <= 0, F.lit(1_000_000))
            .otherwise(-F.floor(F.log10(v) * per_decade)).cast("long"))


def global_rank(df: DataFrame, order: list[Column], bucket: Column, out: str = "rank") -> DataFrame:
    """1-based position of each row under ``order`` (ascending sort keys that make rows unique)."""
    return scan(df, [], order, bucket, count={out: F.lit(True)})


def global_ntile(df: DataFrame, n: int, order: list[Column], bucket: Column, out: str) -> DataFrame:
    """``ntile(n)`` over the whole table: consecutive groups 1..n whose sizes differ by at most one,
    larger groups first, computed from an exact distributed rank."""
    ranked = global_rank(df, order, bucket, "_rank")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    r = F.col("_rank")
    q = F.floor(F.col("_n") / n)
    rem = F.col("_n") % n
    big = rem * (q + 1)
    tile = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(rem + F.floor((r - big - 1) / q) + 1)
    return ranked.crossJoin(total).withColumn(out, tile.cast("int")).drop("_rank", "_n")
