"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to a
single task. When one person, seller or zip holds a third of all rows, that
task holds a third of the data. ``scan`` splits each key's sequence into
buckets (for example calendar days of the ordering time) and works in two
levels:

1. per ``(key, bucket)``: a one-row summary (last value, row count), combined
   before it is shuffled, and scanned over the key's buckets — at most one row
   per bucket, so even the hottest key has few rows here;
2. the carried-in summary is joined to the rows on ``(key, bucket)``;
3. within ``(key, bucket)``: running values over the rows of the bucket, which
   the join has left in place.

So the rows are shuffled once. They are checkpointed before, because both the
summary and the join read them.
Results equal the single-window scan (tests compare both); only the
partitioning differs. ``bucket`` must be non-decreasing along ``order``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import materialize


def scan(df: DataFrame, key: list[str], order: list[Column], bucket: Column,
         prev: dict[str, Column] | None = None, next: dict[str, Column] | None = None,
         count: dict[str, Column] | None = None, max_before: dict[str, Column] | None = None,
         total: dict[str, Column] | None = None,
         checkpoint: bool = True) -> DataFrame:
    """Add the columns of ``prev``, ``next``, ``count``, ``total`` and ``max_before`` to ``df``.

    prev: ``{out: value}`` – the last non-NULL ``value`` of an earlier row of the key;
    next: ``{out: value}`` – the first non-NULL ``value`` of a later row;
    count: ``{out: flag}`` – rows up to and including this one where ``flag`` is true;
    total: ``{out: value}`` – the sum of whole numbers up to and including this row, NULL counting as 0;
    max_before: ``{out: value}`` – the largest ``value`` among earlier rows.
    Wrap a value in ``struct`` to make an earlier row's NULL count as a value.

    ``order`` holds ascending sort expressions (Spark's default NULLs first)
    and should make rows unique within a key; ``bucket`` is an orderable
    expression that never decreases along ``order``.
    """
    prev, next, mx = prev or {}, next or {}, max_before or {}
    sums = {out: F.coalesce(flag.cast("boolean"), F.lit(False)).cast("long") for out, flag in (count or {}).items()}
    sums.update({out: F.coalesce(value.cast("long"), F.lit(0).cast("long")) for out, value in (total or {}).items()})
    # A struct is never NULL itself, so that rows with a NULL key meet in plain joins too, without another shuffle.
    staged_cols = {"_part": F.struct(*[F.col(c).alias(f"_k{j}") for j, c in enumerate(key)], bucket.alias("_bkt")),
                   "_ord": F.struct(*[o.alias(f"_o{j}") for j, o in enumerate(order)])}
    staged_cols.update({f"_pv{i}": v for i, v in enumerate(prev.values())})
    staged_cols.update({f"_nv{i}": v for i, v in enumerate(next.values())})
    staged_cols.update({f"_cf{i}": v for i, v in enumerate(sums.values())})
    staged_cols.update({f"_mv{i}": v for i, v in enumerate(mx.values())})
    staged = df.withColumns(staged_cols)

    if checkpoint:
        staged = materialize(staged)
    aggs = [F.max_by(f"_pv{i}", F.when(F.col(f"_pv{i}").isNotNull(), F.col("_ord"))).alias(f"_plast{i}")
            for i in range(len(prev))]
    aggs += [F.min_by(f"_nv{i}", F.when(F.col(f"_nv{i}").isNotNull(), F.col("_ord"))).alias(f"_nfirst{i}")
             for i in range(len(next))]
    aggs += [F.sum(f"_cf{i}").alias(f"_ctot{i}") for i in range(len(sums))]
    aggs += [F.max(f"_mv{i}").alias(f"_mtot{i}") for i in range(len(mx))]
    summary = staged.groupBy("_part").agg(*aggs)

    by_key = Window.partitionBy(*[f"_part._k{j}" for j in range(len(key))]).orderBy("_part._bkt")
    k_before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    k_after = by_key.rowsBetween(1, Window.unboundedFollowing)
    carried = summary.select(
        "_part",
        *[F.last(f"_plast{i}", ignorenulls=True).over(k_before).alias(f"_pcar{i}") for i in range(len(prev))],
        *[F.first(f"_nfirst{i}", ignorenulls=True).over(k_after).alias(f"_ncar{i}") for i in range(len(next))],
        *[F.coalesce(F.sum(f"_ctot{i}").over(k_before), F.lit(0)).alias(f"_ccar{i}") for i in range(len(sums))],
        *[F.max(f"_mtot{i}").over(k_before).alias(f"_mcar{i}") for i in range(len(mx))],
    )

    by_part = Window.partitionBy("_part").orderBy("_ord")
    w_before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    w_after = by_part.rowsBetween(1, Window.unboundedFollowing)
    w_upto = by_part.rowsBetween(Window.unboundedPreceding, 0)
    outs = [F.coalesce(F.last(f"_pv{i}", ignorenulls=True).over(w_before), f"_pcar{i}").alias(n) for i, n in enumerate(prev)]
    outs += [F.coalesce(F.first(f"_nv{i}", ignorenulls=True).over(w_after), f"_ncar{i}").alias(n) for i, n in enumerate(next)]
    outs += [(F.sum(f"_cf{i}").over(w_upto) + F.col(f"_ccar{i}")).cast("long").alias(n) for i, n in enumerate(sums)]
    outs += [F.greatest(F.max(f"_mv{i}").over(w_before), f"_mcar{i}").alias(n) for i, n in enumerate(mx)]
    return staged.join(carried, "_part", "left").select(*df.columns, *outs)
