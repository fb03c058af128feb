"""Order-milestone messages: schema, parsing and classification.

The same column expressions serve batch and streaming DataFrames. A message
is one JSON object; fields are first read as text so that one bad field
yields NULL for that field only, then typed with ``try_`` casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Milestone event types and their stage ranks.
EVENT_RANKS = {"order_purchased": 1, "order_approved": 2, "order_shipped": 3, "order_delivered": 4}
PURCHASE = "order_purchased"

# Reasons a message is quarantined, in the order they are tested.
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_required_field"
UNKNOWN_TYPE = "unknown_event_type"
NEGATIVE_AMOUNT = "negative_amount"

MESSAGE_FIELDS = ["event_id", "order_id", "event_type", "event_time", "item_count", "items_value", "freight_value"]
_TEXT_SCHEMA = StructType([StructField(f, StringType(), True) for f in MESSAGE_FIELDS])

EVENT_COLUMNS = ["event_id", "order_id", "event_type", "event_time", "item_count", "items_value", "freight_value"]


def event_rank(type_col: Column) -> Column:
    expr = None
    for name, rank in EVENT_RANKS.items():
        expr = F.when(type_col == name, F.lit(rank)) if expr is None else expr.when(type_col == name, F.lit(rank))
    return expr


def parse_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed message fields and ``reject_reason`` (NULL for a valid message).

    event_time is ISO local time read as UTC (the session zone); an invalid
    time, count or amount becomes NULL.
    """
    parsed = F.from_json(F.col(value), _TEXT_SCHEMA, {"mode": "PERMISSIVE"})
    p = df.withColumn("_m", parsed)
    typed = p.withColumns({
        "event_id": F.col("_m.event_id"),
        "order_id": F.col("_m.order_id"),
        "event_type": F.col("_m.event_type"),
        "event_time": F.expr("try_cast(_m.event_time as timestamp)"),
        "item_count": F.expr("try_cast(_m.item_count as int)"),
        "items_value": F.expr("try_cast(_m.items_value as decimal(12,2))"),
        "freight_value": F.expr("try_cast(_m.freight_value as decimal(12,2))"),
    }).drop("_m")
    reason = (
        F.when(F.col("event_id").isNull() & F.col("order_id").isNull(), F.lit(MALFORMED_JSON))
        .when(F.col("event_id").isNull() | F.col("order_id").isNull() | F.col("event_time").isNull()
              | F.col("event_type").isNull(), F.lit(MISSING_FIELD))
        .when(~F.col("event_type").isin(*EVENT_RANKS), F.lit(UNKNOWN_TYPE))
        .when(F.col("items_value") < 0, F.lit(NEGATIVE_AMOUNT))
    )
    return typed.withColumn("reject_reason", reason)


def classify_messages(messages: DataFrame) -> DataFrame:
    """One row per message: its typed fields and the first reason to quarantine it, or NULL."""
    return parse_messages(messages).select("msg_offset", *MESSAGE_FIELDS, "reject_reason")


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def first_valid_copy(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per valid event id: the copy with the smallest ``msg_offset``."""
    from marketlake.operators.topk import first_per_key
    v = valid_events(parsed).select("event_id", "msg_offset", *[c for c in EVENT_COLUMNS if c != "event_id"],
                                    *(extra or []))
    return first_per_key(v, ["event_id"], [("msg_offset", "asc")])


def daily_purchase_totals(parsed: DataFrame) -> DataFrame:
    """Exact daily totals over all distinct valid purchases (late ones included), by UTC day."""
    p = first_valid_copy(parsed.where(F.col("event_type") == PURCHASE))
    return p.groupBy(F.to_date("event_time").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_value").cast("decimal(22,2)").alias("items_value"),
        F.sum("freight_value").cast("decimal(22,2)").alias("freight_value"),
    )
