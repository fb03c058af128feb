"""Reconciliation of the stored stream tables against the message history and the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.sequence import scan
from marketlake.streaming.messages import PURCHASE, first_valid_copy
from marketlake.streaming.store import order_state

OFFSETS_PER_BUCKET = 100_000


def _check_row(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    return expected.crossJoin(actual).select(
        F.lit(name).alias("check"), F.col("expected").cast("long"), F.col("actual").cast("long"),
        (F.col("expected") == F.col("actual")).alias("ok"))


def event_reconciliation(parsed: DataFrame, events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Stored events and quarantine against the messages: counts, distinct ids, counts by reason."""
    valid = parsed.where(F.col("reject_reason").isNull())
    rejected = parsed.where(F.col("reject_reason").isNotNull())
    rows = [
        _check_row("events_stored", valid.agg(F.count_distinct("event_id").alias("expected")),
                   events.agg(F.count(F.lit(1)).alias("actual"))),
        _check_row("event_ids_distinct", events.agg(F.count(F.lit(1)).alias("expected")),
                   events.agg(F.count_distinct("event_id").alias("actual"))),
        _check_row("quarantined", rejected.agg(F.count_distinct("value").alias("expected")),
                   quarantine.agg(F.count(F.lit(1)).alias("actual"))),
    ]
    by_reason_expected = rejected.groupBy(F.col("reject_reason").alias("reason")).agg(
        F.count_distinct("value").alias("expected"))
    by_reason_actual = quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("actual"))
    by_reason = by_reason_expected.join(by_reason_actual, "reason", "full").select(
        F.concat(F.lit("quarantined:"), F.col("reason")).alias("check"),
        F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    ).withColumn("ok", F.col("expected") == F.col("actual"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.unionByName(by_reason)


def order_state_reconciliation(state: DataFrame, events: DataFrame) -> DataFrame:
    """Orders whose tracked stage differs from the highest stage in their stored history."""
    history = order_state(events).select("order_id", F.col("current_stage").alias("history_stage"))
    s = state.select("order_id", F.col("current_stage").alias("state_stage"))
    return s.join(history, "order_id", "full").where(
        ~F.col("state_stage").eqNullSafe(F.col("history_stage"))).select("order_id", "state_stage", "history_stage")


def purchase_timeliness(parsed: DataFrame, delay_days: int = 3) -> DataFrame:
    """Each distinct valid purchase (first copy by offset) with ``on_time``.

    On time means its event time is no earlier than the latest event time of
    valid purchases with a smaller offset, minus the delay: the purchases no
    watermark of that delay can drop. The running maximum over offsets is a
    scan in buckets of offsets, not a single ordered partition.
    """
    purchases = parsed.where(F.col("reject_reason").isNull() & (F.col("event_type") == PURCHASE))
    scanned = scan(purchases.select("msg_offset", "event_id", "event_time"), [],
                   [F.col("msg_offset")], F.floor(F.col("msg_offset") / OFFSETS_PER_BUCKET),
                   max_before={"_max_before": F.col("event_time")})
    flagged = scanned.select("msg_offset", (F.col("_max_before").isNull()
                                            | (F.col("event_time") >= F.col("_max_before")
                                               - F.expr(f"interval {delay_days} days"))).alias("on_time"))
    first = first_valid_copy(parsed.where(F.col("event_type") == PURCHASE))
    return first.join(flagged, "msg_offset", "inner")


def daily_window_reconciliation(parsed: DataFrame, daily: DataFrame, delay_days: int = 3) -> DataFrame:
    """Stored daily windows against bounds from the history, with late purchases left out.

    Covers UTC days before the final watermark's date minus one day. A day without a stored window counts as 0 orders,
    so it is right only if none of its purchases was on time.
    """
    p = purchase_timeliness(parsed, delay_days)
    per_day = p.groupBy(F.to_date("event_time").alias("purchase_date")).agg(
        F.count_if("on_time").alias("on_time_orders"), F.count(F.lit(1)).alias("all_orders"))
    cutoff = parsed.where(F.col("reject_reason").isNull() & (F.col("event_type") == PURCHASE)).agg(
        F.date_sub(F.to_date(F.max("event_time") - F.expr(f"interval {delay_days} days")), 1).alias("_cutoff"))
    stored = daily.select("purchase_date", F.col("orders").alias("stored_orders"))
    joined = per_day.join(stored, "purchase_date", "full").crossJoin(cutoff).where(
        F.col("purchase_date") < F.col("_cutoff"))
    on_time = F.coalesce("on_time_orders", F.lit(0)).cast("long")
    all_orders = F.coalesce("all_orders", F.lit(0)).cast("long")
    counted = F.coalesce("stored_orders", F.lit(0)).cast("long")
    return joined.select(
        "purchase_date", F.col("stored_orders").cast("long").alias("stored_orders"),
        on_time.alias("on_time_orders"), all_orders.alias("all_orders"),
        (all_orders - counted).alias("late_excluded"), ((on_time <= counted) & (counted <= all_orders)).alias("ok"),
    )


def stream_batch_event_agreement(stored: DataFrame, milestones: DataFrame) -> DataFrame:
    """Event ids present on one side only, or differing in order, type, time or amounts."""
    fields = ["order_id", "event_type", "event_time", "item_count", "items_value", "freight_value"]
    s = stored.select("event_id", F.struct(*fields).alias("_s"))
    m = milestones.select("event_id", F.struct(*fields).alias("_m"))
    j = s.join(m, "event_id", "full")
    side = (F.when(F.col("_m").isNull(), "stream_only").when(F.col("_s").isNull(), "orders_only")
            .when(~F.col("_s").eqNullSafe(F.col("_m")), "different"))
    return j.select("event_id", side.alias("side")).where(F.col("side").isNotNull())


def append_new_events(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Events of a new message batch whose ids are not stored yet, one per id.

    Within the batch the earliest copy by offset wins (then earliest event
    time, then smallest text); ids already stored are skipped, so a replayed
    batch appends nothing.
    """
    from marketlake.operators.topk import first_per_key
    from marketlake.streaming.messages import parse_messages
    valid = parse_messages(batch).where(F.col("reject_reason").isNull())
    first = first_per_key(
        valid.select("event_id", "msg_offset", "event_time", "value", "order_id", "event_type", "item_count",
                     "items_value", "freight_value"),
        ["event_id"], [("msg_offset", "asc"), ("event_time", "asc"), ("value", "asc")])
    return first.join(stored.select("event_id"), "event_id", "left_anti").select(
        "event_id", "order_id", "event_type", "event_time", "item_count", "items_value", "freight_value")
