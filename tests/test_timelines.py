"""Open orders per day, sellers' records at purchase and late-delivery risk, against brute force and past outcomes."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
import tiny
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import risk, timelines

DAY = dt.timedelta(days=1)


def rounded(part, whole, places):
    return (Decimal(part) / whole).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if whole else None


def open_orders_by_hand(orders, values):
    """Every order at the end of every day, one by one."""
    counted = [o for o in orders if o["purchased_at"] and o["order_status"] not in ("canceled", "unavailable")
               and not (o["order_status"] == "delivered" and not o["delivered_to_customer_at"])]
    day, last = min(o["purchased_at"] for o in counted).date(), max(o["purchased_at"] for o in counted).date()
    milestones = ["purchased_at", "approved_at", "delivered_to_carrier_at", "delivered_to_customer_at"]
    found = {}
    while day <= last:
        standing = defaultdict(list)
        for o in counted:
            if o["purchased_at"].date() <= day:
                standing[max(i for i, m in enumerate(milestones) if o[m] and o[m].date() <= day)].append(o)
        midnight = dt.datetime.combine(day + DAY, dt.time())
        for i, stage in enumerate(timelines.OPEN_STAGES):
            here = standing[i]
            ages = [(midnight - o["purchased_at"]) / DAY for o in here]
            found[day, stage] = (len(here), sum(1 for o in here if o["estimated_delivery_at"] and o["estimated_delivery_at"].date() <= day),
                                 sum(values.get(o["order_id"], 0) for o in here), pytest.approx(sum(ages) / len(ages)) if ages else None)
        day += DAY
    return found


def test_open_orders_equal_brute_force(spark, data_root):
    w = jobs.warehouse(spark, f"{data_root}/sf0.001")
    values = {r["order_id"]: r["items_value"] + r["freight_value"] for r in w.order_item_totals.collect()}
    found = {(r[0], r[1]): tuple(r)[2:] for r in timelines.daily_open_orders(w.staged_orders, w.order_item_totals).collect()}
    assert found == open_orders_by_hand(w.staged_orders.collect(), values) and len(found) > 300


def history_by_hand(orders, items, reviews, days):
    sold = {(r["seller_id"], r["order_id"]) for r in items}
    orders = {o["order_id"]: o for o in orders if o["purchased_at"]}
    of_seller, scores = defaultdict(list), defaultdict(list)
    for seller, order in sold:
        if order in orders:
            of_seller[seller].append(orders[order])
    for r in reviews:
        if r["at"]:
            scores[r["order_id"]].append((r["at"], r["score"]))
    found = {}
    for seller, theirs in of_seller.items():
        for o in theirs:
            now = o["purchased_at"]
            recent = lambda t: t is not None and now - days * DAY <= t < now
            past = [p for p in theirs if p["purchased_at"] < now]
            done = [p for p in past if recent(p["delivered_to_customer_at"])]
            late = [p["delivered_to_customer_at"].date() > p["estimated_delivery_at"].date() for p in done if p["estimated_delivery_at"]]
            given = [score for p in past for at, score in scores[p["order_id"]] if recent(at)]
            found[o["order_id"], seller] = (now, sum(recent(p["purchased_at"]) for p in past), len(done), rounded(sum(late), len(late), 4),
                                            len(given), rounded(sum(given), len(given), 2))
    return found


def test_seller_history_equals_brute_force(spark, data_root):
    data = f"{data_root}/sf0.01"
    w = jobs.warehouse(spark, data)
    reviews = w.raw["order_reviews"].select("order_id", F.trim("review_score").cast("double").cast("int").alias("score"),
                                            F.to_timestamp_ntz(F.expr("nullif(trim(review_answer_timestamp), '')")).alias("at"))
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.seller_history_at_purchase(spark, data).collect()}
    assert found == history_by_hand(w.staged_orders.collect(), w.staged_order_items.collect(), reviews.collect(), 90)
    assert any(v[3] for v in found.values()) and any(v[5] for v in found.values())


def test_late_risk_beats_the_late_share(spark, data_root):
    data = f"{data_root}/sf0.1"
    scored = [r for r in jobs.late_delivery_risk(spark, data).collect()]
    known = [r for r in scored if r["is_late"] is not None]
    fact = jobs.warehouse(spark, data).order_fact
    start = min(r["purchased_at"] for r in scored).replace(day=1, hour=0, minute=0, second=0)
    assert len(scored) == fact.where(F.col("purchased_at") >= F.lit(start)).count() and len(known) > 1000
    share = fact.where((F.col("purchased_at") < F.lit(start)) & (F.col("delivered_to_customer_at") < F.lit(start))).agg(
        F.avg(F.col("is_late").cast("double"))).first()[0]
    error = lambda guess: sum((guess(r) - r["is_late"]) ** 2 for r in known) / len(known)
    assert all(0 <= r["late_risk"] <= 1 for r in scored)
    assert error(lambda r: r["late_risk"]) <= 0.9 * error(lambda r: share)
