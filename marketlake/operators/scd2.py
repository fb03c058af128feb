"""Slowly changing dimension (Type 2) and the point-in-time join that reads it.

Both are ordered scans per business key, done with :func:`scan` so that a
key holding a large share of all rows is split by calendar day rather than
sorted in one task. The point-in-time join is an as-of lookup over the
merged timeline of versions and facts; it never pairs a fact with every
version of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.sequence import scan


def scd2(obs: DataFrame, key: str, tracked: Column, ts: str, tiebreak: list[str] | None = None,
         bucket: Column | None = None) -> DataFrame:
    """Versions of ``key`` from time-stamped observations of a tracked value.

    Observations are ordered by ``ts``, then ``tracked`` (NULL last), then
    ``tiebreak``. One observation is kept when ``tracked`` is distinct
    (NULL-safe) from the previous observation's; the first observation's
    previous value is NULL, so a leading NULL creates no version, and A, B, A
    gives three versions. Adds ``_tracked``, ``valid_from``, ``valid_to``
    (next version's start, NULL for the last), ``is_current`` and
    ``version_number``.
    """
    tiebreak = tiebreak or []
    bucket = bucket if bucket is not None else F.to_date(F.col(ts))
    o = obs.withColumn("_tracked", tracked)
    order = [F.col(ts), F.col("_tracked").isNull(), F.col("_tracked"), *[F.col(c) for c in tiebreak]]
    with_prev = scan(o, [key], order, bucket, prev={"_prev": F.struct(F.col("_tracked").alias("v"))})
    kept = with_prev.where(~F.col("_tracked").eqNullSafe(F.col("_prev.v"))).drop("_prev")
    versions = scan(kept, [key], order, bucket,
                    next={"valid_to": F.col(ts)},
                    count={"version_number": F.lit(True)})
    return versions.withColumns({
        "valid_from": F.col(ts),
        "is_current": F.col("valid_to").isNull(),
    })


def as_of_join(facts: DataFrame, key: str, ts: str, versions: DataFrame, valid_from: str, valid_to: str,
               seq: str, carry: list[str], fact_id: list[str], bucket_of=F.to_date) -> DataFrame:
    """Attach to each fact the version of the same key valid at the fact's time.

    A version is valid over ``[valid_from, valid_to)``, a NULL end being open.
    Versions of a key tile time in ``seq`` order, so the valid version is the
    highest ``seq`` with ``valid_from <= ts``, provided ``ts < valid_to``.
    Facts and versions are merged on one timeline per key (versions first at
    equal times) and each fact takes the last version before it. Facts
    without a valid version get NULLs. Returns ``facts`` plus ``carry``.
    """
    fcols = facts.columns
    f = facts.select(
        *[F.col(c) for c in fcols],
        *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in carry],
        F.lit(None).cast(versions.schema[valid_to].dataType).alias("_vto"),
        F.col(ts).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_seq"),
    )
    v = versions.select(
        *[(F.col(key) if c == key else F.lit(None).cast(facts.schema[c].dataType)).alias(c) for c in fcols],
        *[F.col(c) for c in carry],
        F.col(valid_to).alias("_vto"),
        F.col(valid_from).alias("_t"), F.lit(0).alias("_kind"), F.col(seq).cast("long").alias("_seq"),
    )
    timeline = f.unionByName(v)
    version_struct = F.when(
        F.col("_kind") == 0, F.struct(*[F.col(c).alias(c) for c in carry], F.col("_vto").alias("_vto"))
    )
    order = [F.col("_t"), F.col("_kind"), F.col("_seq"), *[F.col(c) for c in fact_id]]
    scanned = scan(timeline, [key], order, bucket_of(F.col("_t")), prev={"_ver": version_struct})
    hit = F.col("_ver").isNotNull() & (F.col("_ver._vto").isNull() | (F.col("_t") < F.col("_ver._vto")))
    return scanned.where(F.col("_kind") == 1).select(
        *[F.col(c) for c in fcols],
        *[F.when(hit, F.col(f"_ver.{c}")).alias(c) for c in carry],
    )
