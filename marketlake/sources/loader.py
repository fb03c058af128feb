"""Repeatable batch loads of the shop sources into the raw layer.

Raw tables live under one root, one folder per source, partitioned by
``_batch_id``; every column keeps its original text and each row carries the
``_loaded_at`` of its load. A batch is the orders purchased in a half-open
interval plus their lines, payments, reviews and customer rows. Loading a
batch replaces its partition, so a rerun never duplicates rows. Every load
appends one audit row per table after the data is written.

A multi-month backfill tags every order with its month window in one pass
over each source and writes all windows with one partitioned write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import SOURCE_TIME_FORMAT, blank_to_null
from marketlake.session import read_parquet_or_empty, shuffled_joins
from marketlake.sources.contracts import LOOKUP_SOURCES, ORDER_SOURCES, PARENT_KEYS, PURCHASE_TIME_COLUMN, SOURCES

AUDIT_SCHEMA = "batch_id string, table_name string, rows_loaded bigint, source_sha256 string, loaded_at timestamp"


@dataclass
class Landed:
    """One landed source: its rows as text and the checksum of its file."""
    df: DataFrame
    sha256: str | None = None


def raw_schema(name: str) -> str:
    cols = ", ".join(f"`{c}` string" for c in SOURCES[name].names)
    return f"{cols}, _loaded_at timestamp, _batch_id string"


def read_raw_table(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """A raw table with an explicit schema, so ``_batch_id`` stays text; empty before its first load."""
    return read_parquet_or_empty(spark, f"{raw_root.rstrip('/')}/{name}", raw_schema(name))


def read_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{raw_root.rstrip('/')}/_audit", AUDIT_SCHEMA)


def month_windows(start: dt.datetime, end: dt.datetime) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """Calendar-month windows covering ``[start, end)``: the first starts on day 1 of start's month.

    Each window ends at the next month start or at ``end``; windows start
    while the start is before ``end``. Returns ``(batch_id, lo, hi)``.
    """
    lo = dt.datetime(start.year, start.month, 1)
    out = []
    while lo < end:
        nxt = dt.datetime(lo.year + (lo.month == 12), lo.month % 12 + 1, 1)
        out.append((lo.strftime("%Y-%m-%d"), lo, min(nxt, end)))
        lo = nxt
    return out


def purchase_time(orders: DataFrame) -> F.Column:
    return F.to_timestamp_ntz(blank_to_null(F.col(PURCHASE_TIME_COLUMN)), F.lit(SOURCE_TIME_FORMAT))


def validate_purchase_times(orders: DataFrame) -> None:
    """Fail before anything is written when a purchase time is not a valid time."""
    orders.select(purchase_time(orders).alias("t")).agg(F.count("t")).collect()


def tag_orders(orders: DataFrame, windows: list[tuple[str, dt.datetime, dt.datetime]]) -> DataFrame:
    """Orders purchased inside one of the windows, with that window's batch id."""
    bounds = F.array(*[F.struct(F.lit(batch_id).alias("id"), F.lit(lo).cast("timestamp_ntz").alias("lo"), F.lit(hi).cast("timestamp_ntz").alias("hi"))
                       for batch_id, lo, hi in windows])
    # As an argument of a function, the time is parsed once for an order and not once for each window.
    found = F.transform(F.array(purchase_time(orders)), lambda t: F.get(F.filter(bounds, lambda w: (t >= w["lo"]) & (t < w["hi"])), F.lit(0))["id"])
    return orders.withColumn("_batch_id", found[0]).where(F.col("_batch_id").isNotNull())


def slice_batches(sources: dict[str, DataFrame], windows) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Rows of every order source belonging to the windows, tagged with ``_batch_id``.

    Children follow their orders by exact ``order_id`` text and customer rows
    by ``customer_id``; orphans never load. The order-side key lists are
    distinct (key, batch) pairs, so a child joins each batch at most once;
    they are persisted because every child table reads them. Returns the
    sliced tables and the persisted key lists (to unpersist after the load).
    """
    orders = tag_orders(sources["market_orders"], windows)
    out = {"market_orders": orders}
    order_keys = orders.select("order_id", "_batch_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    customer_keys = orders.select("customer_id", "_batch_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    for name, key in PARENT_KEYS.items():
        out[name] = sources[name].join(order_keys if key == "order_id" else customer_keys, key, "inner")
    sliced = {name: out[name].select(*SOURCES[name].names, "_batch_id") for name in ORDER_SOURCES}
    return sliced, [order_keys, customer_keys]


def load_batches(spark: SparkSession, landed: dict[str, Landed], raw_root: str,
                 windows: list[tuple[str, dt.datetime, dt.datetime]],
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the windows' batches of all order sources, replacing earlier loads of those batches.

    One partitioned write per table (dynamic partition overwrite, rebalanced
    by batch so each batch lands in few files while a large batch is still
    split across tasks); a window without rows gets its partition explicitly
    emptied. Audit rows, one per
    window and table with 0 for empty windows, are appended after the data.
    Returns the appended audit rows.
    """
    root = raw_root.rstrip("/")
    validate_purchase_times(landed["market_orders"].df)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = F.lit(loaded_at).cast("timestamp")
    sliced, cached = slice_batches({n: landed[n].df for n in ORDER_SOURCES}, windows)
    batch_ids = [w[0] for w in windows]
    window_df = spark.createDataFrame([(b,) for b in batch_ids], "batch_id string")
    audit_parts, persisted = [], []
    with shuffled_joins(spark):
        for name in ORDER_SOURCES:
            path = f"{root}/{name}"
            rows = sliced[name].withColumn("_loaded_at", stamp).select(*SOURCES[name].names, "_loaded_at", "_batch_id")
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(rows)
            rows.hint("rebalance", "_batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("_batch_id").parquet(path, compression="zstd")
            written = rows.groupBy(F.col("_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("rows_loaded"))
            audit_parts.append(window_df.join(written, "batch_id", "left").select(
                "batch_id", F.lit(name).alias("table_name"),
                F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
                F.lit(landed[name].sha256).cast("string").alias("source_sha256"), stamp.alias("loaded_at")))
        audit = audit_parts[0]
        for part in audit_parts[1:]:
            audit = audit.unionByName(part)
        audit = spark.createDataFrame(audit.collect(), AUDIT_SCHEMA)
    for df in persisted + cached:
        df.unpersist()
    # Dynamic overwrite leaves a partition alone when it receives no rows: empty those explicitly.
    for row in audit.where(F.col("rows_loaded") == 0).collect():
        empty = spark.createDataFrame([], raw_schema(row["table_name"])).drop("_batch_id")
        empty.write.mode("overwrite").parquet(f"{root}/{row['table_name']}/_batch_id={row['batch_id']}")
    audit.write.mode("append").parquet(f"{root}/_audit")
    return read_audit(spark, root).where(F.col("loaded_at") == stamp).where(F.col("batch_id").isin(batch_ids))


def split_by_window(spark: SparkSession, landed: dict[str, Landed], root: str,
                    windows: list[tuple[str, dt.datetime, dt.datetime]]) -> dict[str, dict[str, Landed]]:
    """The landed sources of each window by its batch id, from one pass over the order sources, written under ``root``.

    For loads of many windows one after the other: each then reads its own rows instead of all rows of all windows.
    """
    sliced, cached = slice_batches({n: landed[n].df for n in ORDER_SOURCES}, windows)
    split = {}
    with shuffled_joins(spark):
        for name, rows in sliced.items():
            path = f"{root.rstrip('/')}/{name}"
            rows.hint("rebalance", "_batch_id").write.partitionBy("_batch_id").parquet(path)
            columns = [f"`{c}` string" for c in (*SOURCES[name].names, "_batch_id")]
            split[name] = spark.read.schema(", ".join(columns)).parquet(path)
    for df in cached:
        df.unpersist()
    return {batch_id: landed | {name: Landed(rows.where(F.col("_batch_id") == batch_id).drop("_batch_id"), landed[name].sha256)
                                for name, rows in split.items()} for batch_id, _, _ in windows}


def load_interval(spark: SparkSession, landed: dict[str, Landed], raw_root: str, start: dt.datetime,
                  end: dt.datetime, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the orders purchased in ``[start, end)`` as batch ``start`` (``yyyy-MM-dd``)."""
    return load_batches(spark, landed, raw_root, [(start.strftime("%Y-%m-%d"), start, end)], loaded_at)


def backfill_monthly(spark: SparkSession, landed: dict[str, Landed], raw_root: str, start: dt.datetime,
                     end: dt.datetime, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load ``[start, end)`` as calendar-month batches in one pass per source."""
    return load_batches(spark, landed, raw_root, month_windows(start, end), loaded_at)


def refresh_lookups(spark: SparkSession, landed: dict[str, Landed], raw_root: str,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Replace each lookup table whose file checksum differs from its latest audited load.

    A refreshed table is replaced whole (every source row, repeats included)
    under batch ``ref-`` plus the first 12 hex digits of the checksum, and
    one audit row is appended. Returns the refreshed tables' rows
    (``table_name``, ``batch_id``, ``rows_loaded``, ``source_sha256``).
    """
    root = raw_root.rstrip("/")
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = F.lit(loaded_at).cast("timestamp")
    latest = {r["table_name"]: r["sha"] for r in read_audit(spark, root)
              .where(F.col("table_name").isin(*LOOKUP_SOURCES)).groupBy("table_name")
              .agg(F.max_by("source_sha256", "loaded_at").alias("sha")).collect()}
    refreshed = []
    for name in LOOKUP_SOURCES:
        sha = landed[name].sha256
        if sha is not None and latest.get(name) == sha:
            continue
        batch_id = f"ref-{(sha or '')[:12]}"
        rows = landed[name].df.select(*SOURCES[name].names).withColumns(
            {"_loaded_at": stamp, "_batch_id": F.lit(batch_id)})
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_batch_id") \
            .parquet(f"{root}/{name}", compression="zstd")
        n = read_raw_table(spark, root, name).where(F.col("_batch_id") == batch_id).agg(
            F.count(F.lit(1)).alias("rows_loaded"))
        refreshed.append(n.select(
            F.lit(batch_id).alias("batch_id"), F.lit(name).alias("table_name"), "rows_loaded",
            F.lit(sha).cast("string").alias("source_sha256"), stamp.alias("loaded_at")))
    if refreshed:
        audit = refreshed[0]
        for part in refreshed[1:]:
            audit = audit.unionByName(part)
        audit.write.mode("append").parquet(f"{root}/_audit")
    names = [r for r in LOOKUP_SOURCES]
    return read_audit(spark, root).where((F.col("loaded_at") == stamp) & F.col("table_name").isin(*names)).select(
        "table_name", "batch_id", "rows_loaded", "source_sha256")


def load_all(spark: SparkSession, landed: dict[str, Landed], raw_root: str) -> None:
    """Refresh the lookups and load all months with purchases. A second load of the same files changes no raw row."""
    refresh_lookups(spark, landed, raw_root)
    orders = landed["market_orders"].df
    first, last = orders.select(purchase_time(orders).alias("t")).agg(F.min("t"), F.max("t")).first()
    if first:
        backfill_monthly(spark, landed, raw_root, first, last + dt.timedelta(seconds=1))


def profile_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """(table_name, column_name, row_count, non_null, characters) of every source column in the raw tables."""
    def profile(name: str) -> DataFrame:
        columns = SOURCES[name].names
        sums = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count("*").alias("row_count"),
                         F.count(c).alias("non_null"), F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("characters")) for c in columns]
        return read_raw_table(spark, raw_root, name).agg(F.array(*sums).alias("columns")).select(F.inline("columns"))

    return reduce(DataFrame.unionByName, [profile(name) for name in SOURCES])
