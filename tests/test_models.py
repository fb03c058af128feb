"""Edge cases of staging, facts and marts on small hand-made tables."""

import datetime as dt
from decimal import Decimal

import tiny
from marketlake import jobs
from marketlake.plans import facts


def test_calendar_rows(spark):
    from marketlake.plans.dimensions import calendar_between
    rows = {r["date_key"]: r for r in calendar_between(spark, "2021-01-01", "2021-01-04").collect()}
    assert sorted(rows) == [20210101, 20210102, 20210103, 20210104]
    fri, sat, sun, mon = (rows[k] for k in sorted(rows))
    assert (fri["iso_day_of_week"], sat["iso_day_of_week"], sun["iso_day_of_week"], mon["iso_day_of_week"]) == (5, 6, 7, 1)
    assert (fri["is_weekend"], sat["is_weekend"], sun["is_weekend"], mon["is_weekend"]) == (False, True, True, False)
    assert fri["month_name"] == "Jan" and fri["quarter"] == 1 and str(fri["month_start"]) == "2021-01-01"


def test_share_rank_ties_prior_month_and_quartiles(spark):
    from decimal import Decimal as D
    from marketlake.plans import marts
    monthly = spark.createDataFrame([
        (dt.date(2021, 1, 1), "a", D("100.00"), 1, 1), (dt.date(2021, 1, 1), "b", D("100.00"), 1, 1),
        (dt.date(2021, 1, 1), "c", D("50.00"), 1, 1), (dt.date(2021, 3, 1), "a", D("150.00"), 2, 2),
        (dt.date(2021, 3, 1), "c", None, 0, 1),
    ], "month_start date, category_name string, gmv decimal(22,2), units_sold bigint, orders bigint")
    rows = {(r["month_start"].month, r["category_name"]): r for r in marts.category_share_monthly(monthly).collect()}
    assert (3, "c") not in rows
    assert rows[(1, "a")]["gmv_rank"] == 1 and rows[(1, "b")]["gmv_rank"] == 1 and rows[(1, "c")]["gmv_rank"] == 3
    assert rows[(1, "a")]["gmv_share"] == D("0.4000") and rows[(1, "c")]["gmv_share"] == D("0.2000")
    assert rows[(3, "a")]["prior_month_gmv"] == D("100.00") and rows[(3, "a")]["gmv_mom_growth"] == D("0.5000")
    assert rows[(1, "a")]["prior_month_gmv"] is None and rows[(1, "a")]["gmv_mom_growth"] is None

    perf = spark.createDataFrame([(f"s{i}", D("10.00") if i < 5 else None) for i in range(7)],
                                 "seller_id string, gmv decimal(22,2)")
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    q = perf.withColumn("gmv_quartile", F.ntile(4).over(Window.orderBy(F.col("gmv").desc_nulls_last(), "seller_id")))
    got = {r["seller_id"]: r["gmv_quartile"] for r in q.collect()}
    assert got == {"s0": 1, "s1": 1, "s2": 2, "s3": 2, "s4": 3, "s5": 3, "s6": 4}
    conc = {r["gmv_quartile"]: r for r in marts.seller_gmv_concentration(q).collect()}
    assert conc[4]["gmv"] == D("0.00") and conc[1]["gmv_share"] == D("0.4000")


def test_numbers_are_rounded_once(spark):
    from marketlake.functions.columns import to_int, to_money
    row = spark.createDataFrame([("1.00499999999999", "2.49999999999999", "2.5")], "a string, b string, c string").select(
        to_money("a"), to_int("b"), to_int("c")).first()
    assert tuple(row) == (Decimal("1.00"), 2, 3)


def test_reconciliation_sees_lines_repeated_by_the_customer_lookup(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    assert jobs.fact_raw_reconciliation(spark, folder).first()["reconciles"]
    lookup = facts.customer_version_at_purchase
    monkeypatch.setattr(facts, "customer_version_at_purchase", lambda *args: (found := lookup(*args)).union(found))
    row = jobs.fact_raw_reconciliation(spark, folder).first()
    assert row["fact_rows"] == 2 * row["raw_rows"] and not row["reconciles"]
