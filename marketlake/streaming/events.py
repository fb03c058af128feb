"""Milestone events derived from the order tables, and their JSON-lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import MONEY
from marketlake.streaming.messages import EVENT_RANKS

# Order time column of each milestone event type.
MILESTONE_TIMES = {
    "order_purchased": "purchased_at",
    "order_approved": "approved_at",
    "order_shipped": "delivered_to_carrier_at",
    "order_delivered": "delivered_to_customer_at",
}


def milestone_events(orders: DataFrame, item_totals: DataFrame) -> DataFrame:
    """One event per order and present milestone; purchases carry the order's item count and totals.

    Orders are joined to their line totals first (order grain), then each
    order row is turned into up to four events with ``inline`` — no shuffle
    beyond the one join. Sorted by event time, then event id.
    """
    o = orders.select("order_id", *MILESTONE_TIMES.values()).join(item_totals, "order_id", "left")
    zero = F.lit(0).cast(MONEY)
    events = F.array(*[
        F.struct(F.lit(t).alias("event_type"), F.lit(EVENT_RANKS[t]).alias("event_rank"),
                 F.col(c).alias("_time"))
        for t, c in MILESTONE_TIMES.items()
    ])
    e = o.select("order_id", "item_count", "items_value", "freight_value", F.inline(events)) \
        .where(F.col("_time").isNotNull())
    purchase = F.col("event_type") == "order_purchased"
    return e.select(
        F.md5(F.concat_ws("|", "order_id", "event_type")).alias("event_id"),
        "order_id", "event_type", F.col("event_rank").cast("int").alias("event_rank"),
        F.col("_time").cast("timestamp").alias("event_time"),
        F.when(purchase, F.coalesce(F.col("item_count"), F.lit(0))).cast("int").alias("item_count"),
        F.when(purchase, F.coalesce(F.col("items_value").cast(MONEY), zero)).alias("items_value"),
        F.when(purchase, F.coalesce(F.col("freight_value").cast(MONEY), zero)).alias("freight_value"),
    ).orderBy("event_time", "event_id")


def event_json(events: DataFrame) -> DataFrame:
    """Each event as one JSON object in a ``value`` column; absent amount fields are left out.

    The time is ISO local text with 'T' and seconds precision, as read back
    by the stream parser.
    """
    body = F.struct(
        "event_id", "order_id", "event_type",
        F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss").alias("event_time"),
        "item_count", "items_value", "freight_value",
    )
    return events.select("event_id", F.to_json(body, {"ignoreNullFields": "true"}).alias("value"))


def publish_events(events: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write events as JSON-lines text files, at most ``records_per_file`` lines per file."""
    event_json(events).select("value").write.mode("overwrite") \
        .option("maxRecordsPerFile", records_per_file).text(path)


def read_published(spark, path: str) -> DataFrame:
    """The published lines parsed back: event id, type, time text and whether amounts are present."""
    lines = spark.read.text(path)
    j = F.col("value")
    return lines.select(
        F.get_json_object(j, "$.event_id").alias("event_id"),
        F.get_json_object(j, "$.event_type").alias("event_type"),
        F.get_json_object(j, "$.event_time").alias("event_time"),
        (F.get_json_object(j, "$.item_count").isNotNull()
         & F.get_json_object(j, "$.items_value").isNotNull()
         & F.get_json_object(j, "$.freight_value").isNotNull()).alias("has_amounts"),
    )


def publish_to_topic(events: DataFrame, servers: str, topic: str) -> None:
    """Publish events to a message-broker topic (needs the Kafka connector on the classpath)."""
    event_json(events).select(F.col("event_id").alias("key"), "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save()
