"""Approximate marts against exact answers: distinct buyers within 5%, quantile ranks within 1%."""

import math

from pyspark.sql import functions as F

from marketlake import jobs


def test_buyers_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    approx = {r["month_start"]: (r["orders"], r["buyers"]) for r in jobs.approx_monthly_buyers(spark, d).collect()}
    w = jobs.warehouse(spark, d)
    exact = (w.staged_orders.join(w.staged_customers, "customer_id")
             .groupBy(F.trunc(F.col("purchased_at").cast("date"), "month").alias("m"))
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_unique_id").alias("buyers"))
             .collect())
    assert len(exact) == len(approx)
    for r in exact:
        orders, buyers = approx[r["m"]]
        assert orders == r["orders"]
        assert abs(buyers - r["buyers"]) <= 0.05 * r["buyers"]


def test_quantiles_are_values_within_rank_tolerance(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = {r["month_start"]: r for r in jobs.delivery_days_quantiles(spark, d).collect()}
    facts = jobs.order_fact(spark, d).where(F.col("delivery_days").isNotNull()).select(
        F.trunc(F.col("purchased_at").cast("date"), "month").alias("m"), "delivery_days").collect()
    by_month = {}
    for r in facts:
        by_month.setdefault(r["m"], []).append(r["delivery_days"])
    assert set(by_month) == set(got)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[m]["delivered_orders"] == n
        for q, col in [(0.5, "p50_delivery_days"), (0.9, "p90_delivery_days")]:
            v = got[m][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
