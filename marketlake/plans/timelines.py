"""What was known or open at a past moment, counted from changes over time.

Both models turn each record into a change when it starts to count and an opposite one when it stops. Running sums of
the changes give the figure at any moment, so no record is repeated for each day or each later order that sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import WIDE_MONEY, ratio, to_int, to_timestamp
from marketlake.operators.sequence import scan

OPEN_STAGES = ("order_purchased", "order_approved", "order_shipped")


def _seconds(moment: Column) -> Column:
    return F.unix_seconds(moment.cast("timestamp"))


def daily_open_orders(orders: DataFrame, item_totals: DataFrame) -> DataFrame:
    """For each day and stage, the orders that stood there when the day ended: number, overdue ones, value and mean age.

    An order stands at its highest milestone so far. Canceled and unavailable orders are left out, and so are delivered
    ones whose delivery time is unknown. Each order adds at most four changes per stage; what remains to be summed up in
    order is one row per day and stage.
    """
    status = F.coalesce("order_status", F.lit(""))
    lost = status.isin("canceled", "unavailable") | ((status == "delivered") & F.col("delivered_to_customer_at").isNull())
    never = F.lit("9999-12-31").cast("date")
    day = lambda name: F.greatest(F.coalesce(F.to_date(name), never), F.to_date("purchased_at"))
    value = F.coalesce(F.col("items_value") + F.col("freight_value"), F.lit(0)).cast(WIDE_MONEY)
    counted = orders.where(F.col("purchased_at").isNotNull() & ~lost).join(item_totals, "order_id", "left").select(
        _seconds(F.col("purchased_at")).alias("bought"), value.alias("value"), F.to_date("purchased_at").alias("d1"),
        day("approved_at").alias("d2"), day("delivered_to_carrier_at").alias("d3"), day("delivered_to_customer_at").alias("d4"),
        day("estimated_delivery_at").alias("due"))
    ends = {"order_purchased": ("d1", F.least("d2", "d3", "d4")), "order_approved": ("d2", F.least("d3", "d4")),
            "order_shipped": ("d3", F.col("d4"))}
    stays = counted.select("bought", "value", "due", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(a).alias("start"), b.alias("end")) for s, (a, b) in ends.items()])).alias("stay")).select(
        "bought", "value", "due", "stay.*").where("start < end")

    def change(date: Column, orders: int, overdue: int) -> Column:
        sign = F.lit(orders)
        return F.struct(date.alias("snapshot_date"), sign.alias("orders"), F.lit(overdue).alias("overdue"),
                        (F.col("value") * sign).cast(WIDE_MONEY).alias("value"), (F.col("bought") * sign).alias("bought"))

    late = F.greatest("start", "due")
    changes = stays.select("stage", F.inline(F.array(
        change(F.col("start"), 1, 0), change(F.col("end"), -1, 0),
        change(F.least(late, "end"), 0, 1), change(F.col("end"), 0, -1))))
    summed = changes.groupBy("snapshot_date", "stage").agg(*[F.sum(c).alias(c) for c in ("orders", "overdue", "value", "bought")])
    span = counted.agg(F.min("d1").alias("first"), F.max("d1").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("snapshot_date")).select(
        "snapshot_date", F.explode(F.array(*map(F.lit, OPEN_STAGES))).alias("stage"))
    so_far = Window.partitionBy("stage").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    standing = days.join(summed, ["snapshot_date", "stage"], "left").select("snapshot_date", "stage", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("orders", "overdue", "value", "bought")])
    midnight = _seconds(F.date_add("snapshot_date", 1))
    age = F.when(F.col("orders") > 0, (F.col("orders") * midnight - F.col("bought")) / F.col("orders") / F.lit(86400.0))
    return standing.select("snapshot_date", "stage", F.col("orders").cast("long").alias("open_orders"),
                           F.col("overdue").cast("long").alias("overdue_orders"), F.col("value").cast(WIDE_MONEY).alias("open_value"),
                           age.cast("double").alias("avg_age_days"))


def seller_history_at_purchase(orders: DataFrame, items: DataFrame, reviews: DataFrame, days: int = 90) -> DataFrame:
    """The record of an order's sellers over the ``days`` before its purchase, as it was known then.

    ``reviews`` are the raw reviews. Only orders placed before the purchase count, with what had happened to them by then:
    placed, delivered, delivered late, reviewed. A seller's events and orders lie on one timeline, which is summed day by
    day first, so a seller with a third of all orders is spread over as many tasks as there are days.
    """
    sold = items.select("order_id", "seller_id").distinct().join(
        orders.where("purchased_at IS NOT NULL").select("order_id", "purchased_at", "delivered_to_customer_at", "estimated_delivery_at"),
        "order_id")
    late = F.to_date("delivered_to_customer_at") > F.to_date("estimated_delivery_at")
    scored = reviews.select("order_id", to_int("review_score").alias("score"), to_timestamp("review_answer_timestamp").alias("at")).where(
        "at IS NOT NULL").join(sold.select("order_id", "seller_id", "purchased_at"), "order_id")
    measures = ("placed", "delivered", "judged", "late", "reviews", "scored", "score")

    def events(rows: DataFrame, at: str, **values: Column) -> DataFrame:
        """Each event counts after both it and the purchase have happened, until it is older than the period."""
        starts, stops = F.greatest(at, "purchased_at"), F.col(at) + F.make_dt_interval(F.lit(days))
        signed = lambda moment, sign: F.struct(moment.alias("t"), *[
            (F.coalesce(values.get(m, F.lit(0)).cast("long"), F.lit(0)) * sign).alias(m) for m in measures])
        return rows.where(F.col(at).isNotNull() & (starts < stops)).select(
            "seller_id", F.lit(None).cast("string").alias("order_id"), F.inline(F.array(signed(starts, 1), signed(stops, -1))))

    one = F.lit(1)
    happened = events(sold, "purchased_at", placed=one).unionByName(
        events(sold, "delivered_to_customer_at", delivered=one, judged=late.isNotNull(), late=late)).unionByName(
        events(scored, "at", reviews=one, scored=F.col("score").isNotNull(), score=F.col("score")))
    # Equal changes of one second are summed before they are shuffled; none of them is told apart later.
    happened = happened.groupBy("seller_id", "order_id", "t").agg(*[F.sum(m).alias(m) for m in measures])
    asked = sold.select("seller_id", "order_id", F.col("purchased_at").alias("t"), *[F.lit(0).cast("long").alias(m) for m in measures])
    # At one moment the orders stand before the events, which they must not see.
    known = scan(asked.unionByName(happened), ["seller_id"], [F.col("t"), F.col("order_id").isNull(), F.col("order_id")], F.to_date("t"),
                 total={f"all_{m}": F.col(m) for m in measures}).where("order_id IS NOT NULL")
    return known.select(
        "order_id", "seller_id", F.col("t").alias("purchased_at"), F.col("all_placed").alias("orders_placed"),
        F.col("all_delivered").alias("orders_delivered"), ratio("all_late", "all_judged", 4).cast("decimal(5,4)").alias("late_rate"),
        F.col("all_reviews").alias("reviews"), ratio("all_score", "all_scored", 2).cast("decimal(3,2)").alias("avg_review_score"))
