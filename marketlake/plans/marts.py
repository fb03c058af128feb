"""Merchandising marts over the line fact and the order fact.

A *revenue line* belongs to an order whose status is neither ``canceled``
nor ``unavailable``; GMV is the item price of revenue lines, without
freight. Rates and shares round half up to 4 places and averages to 2, each
computed from the exact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import COUNT_DECIMAL, MONEY, WIDE_MONEY, decimal_ratio, month_start, ratio
from marketlake.operators.rank import global_ntile, magnitude_bucket_desc

NON_REVENUE_STATUSES = ("canceled", "unavailable")
# Price bands: (label, exclusive upper bound); prices at or above the last bound, or NULL, fall in the top band.
PRICE_BANDS = [("1: <25", 25), ("2: 25-49", 50), ("3: 50-99", 100), ("4: 100-249", 250)]
TOP_PRICE_BAND = "5: 250+"
# Delivery buckets by days past the estimate: (label, inclusive upper bound); later or NULL falls in the last.
DELIVERY_BUCKETS = [("1: 7+ days early", -7), ("2: early or on time", 0), ("3: 1-3 days late", 3),
                    ("4: 4-7 days late", 7)]
LAST_DELIVERY_BUCKET = "5: 8+ days late"


def is_revenue(status_col="order_status"):
    return ~F.col(status_col).isin(*NON_REVENUE_STATUSES)


def price_band(price_col="item_price"):
    p = F.col(price_col)
    expr = None
    for label, bound in PRICE_BANDS:
        cond = p < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TOP_PRICE_BAND)


def _mean(sum_col, count_col, scale: int, out_type: str):
    """Exact mean from a decimal sum and a count, rounded half up once."""
    n = F.col(count_col).cast(COUNT_DECIMAL)
    return F.when(n > 0, F.round(F.col(sum_col).cast(WIDE_MONEY) / n, scale)).cast(out_type)


def _rate(num_col, den_col):
    return ratio(num_col, den_col, 4).cast("decimal(5,4)")


def category_monthly(lines: DataFrame, calendar: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month and category: units, GMV, freight, average price and order-level rates.

    Two-level aggregation: lines are first combined per (month, category,
    order) after joining the order fact by ``order_id`` — that join's
    partitioning on ``order_id`` already satisfies the first aggregate — and
    the order-grain rows are then combined per (month, category).
    """
    cal = calendar.select(F.col("date_key").alias("purchase_date_key"), "month_start")
    l = (lines.select("order_id", "purchase_date_key", "product_key", "order_status", "item_price", "freight_value")
         .join(cal, "purchase_date_key", "inner")
         .join(products.select("product_key", "category_name"), "product_key", "inner"))
    o = orders.select("order_id", F.lit(True).alias("_has_order"), F.col("order_status").alias("_o_status"),
                      "is_late", "review_score")
    rev = is_revenue()
    per_order = l.join(o, "order_id", "left").groupBy("month_start", "category_name", "order_id").agg(
        F.count_if(rev).alias("units"),
        F.sum(F.when(rev, F.col("item_price"))).alias("gmv"),
        F.sum(F.when(rev, F.col("freight_value"))).alias("freight"),
        F.sum("item_price").alias("price_sum"),
        F.count("item_price").alias("price_n"),
        F.first("_has_order", ignorenulls=True).alias("_has_order"),
        F.first("_o_status", ignorenulls=True).alias("_o_status"),
        F.first("is_late", ignorenulls=True).alias("is_late"),
        F.first("review_score", ignorenulls=True).alias("review_score"),
    )
    has = F.col("_has_order")
    agg = per_order.groupBy("month_start", "category_name").agg(
        F.count_if(has).alias("orders"),
        F.sum("units").cast("long").alias("units_sold"),
        F.sum("gmv").cast(WIDE_MONEY).alias("gmv"),
        F.sum("freight").cast(WIDE_MONEY).alias("freight_revenue"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.count_if(has & F.col("is_late")).alias("late_n"),
        F.count(F.when(has, F.col("is_late"))).alias("late_den"),
        F.sum(F.when(has, F.col("review_score"))).alias("score_sum"),
        F.count(F.when(has, F.col("review_score"))).alias("score_n"),
        F.count_if(has & (F.col("_o_status") == "canceled")).alias("cancel_n"),
    )
    return agg.select(
        "month_start", "category_name", "orders", "units_sold", "gmv", "freight_revenue",
        _mean("price_sum", "price_n", 2, MONEY).alias("avg_item_price"),
        _rate("late_n", "late_den").alias("late_delivery_rate"),
        _mean("score_sum", "score_n", 2, "decimal(3,2)").alias("avg_review_score"),
        _rate("cancel_n", "orders").alias("cancel_rate"),
    )


def category_share_monthly(monthly: DataFrame) -> DataFrame:
    """Each category's share and rank of its month's GMV, with growth over its previous GMV month.

    The windows run over the mart (one row per month and category), never over lines.
    """
    m = monthly.where(F.col("gmv").isNotNull()).select("month_start", "category_name", "gmv", "units_sold", "orders")
    by_month = Window.partitionBy("month_start")
    by_cat = Window.partitionBy("category_name").orderBy("month_start")
    prior = F.lag("gmv").over(by_cat)
    total = F.sum("gmv").over(by_month)
    return m.select(
        "month_start", "category_name", "gmv", "units_sold", "orders",
        decimal_ratio(F.col("gmv"), total, 4).cast("decimal(5,4)").alias("gmv_share"),
        F.rank().over(by_month.orderBy(F.col("gmv").desc())).alias("gmv_rank"),
        prior.cast(WIDE_MONEY).alias("prior_month_gmv"),
    ).withColumn(
        "gmv_mom_growth",
        decimal_ratio(F.col("gmv") - F.col("prior_month_gmv"), F.col("prior_month_gmv"), 4).cast("decimal(20,4)"),
    )


def category_price_bands(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue lines by category and price band; review score and late rate weighted by line."""
    l = (lines.where(is_revenue()).select("order_id", "product_key", "item_price")
         .join(products.select("product_key", "category_name"), "product_key", "inner")
         .join(orders.select("order_id", "is_late", "review_score"), "order_id", "inner")
         .withColumn("price_band", price_band()))
    agg = l.groupBy("category_name", "price_band").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("item_price").cast(WIDE_MONEY).alias("gmv"),
        F.count("item_price").alias("price_n"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count_if(F.col("is_late")).alias("late_n"),
        F.count("is_late").alias("late_den"),
    )
    return agg.select(
        "category_name", "price_band", "units_sold", "orders", "gmv",
        _mean("gmv", "price_n", 2, MONEY).alias("avg_item_price"),
        _mean("score_sum", "score_n", 2, "decimal(3,2)").alias("avg_review_score"),
        _rate("late_n", "late_den").alias("late_delivery_rate"),
    )


def seller_performance(lines: DataFrame, sellers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: volume, GMV, categories, delivery speed, lateness, reviews, cancellations, GMV quartile.

    The quartile is an exact global ``ntile`` computed from a distributed rank
    over GMV magnitude bands, so no step sorts all sellers in one task.
    """
    ls = lines.select("order_id", "seller_key", "product_key", "order_status", "item_price").join(
        sellers.select("seller_key", "seller_id", F.col("state").alias("seller_state")), "seller_key", "inner")
    rev = is_revenue()
    line_metrics = ls.join(products.select("product_key", "category_name"), "product_key", "inner").groupBy(
        "seller_id").agg(
        F.count_if(rev).alias("units_sold"),
        F.sum(F.when(rev, F.col("item_price"))).cast(WIDE_MONEY).alias("gmv"),
        F.count_distinct("category_name").alias("categories_sold"),
    )
    o = orders.select(
        "order_id", "order_status", "is_late", "review_score",
        (F.unix_micros(F.col("delivered_to_customer_at").cast("timestamp"))
         - F.unix_micros(F.col("purchased_at").cast("timestamp"))).alias("delivery_micros"),
    )
    seller_orders = ls.select("seller_id", "seller_state", "order_id").distinct().join(o, "order_id", "inner")
    order_metrics = seller_orders.groupBy("seller_id", "seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("delivery_micros").cast("decimal(38,0)")).alias("dmicro_sum"),
        F.count("delivery_micros").alias("dmicro_n"),
        F.count_if(F.col("is_late")).alias("late_n"),
        F.count("is_late").alias("late_den"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count_if(F.col("order_status") == "canceled").alias("cancel_n"),
    )
    day_micros = F.col("dmicro_n").cast("decimal(20,0)") * F.lit(86_400_000_000).cast("decimal(20,0)")
    joined = order_metrics.join(line_metrics, "seller_id", "inner")
    order = [F.col("gmv").isNull(), -F.col("gmv"), F.col("seller_id")]
    joined = global_ntile(joined, 4, order, magnitude_bucket_desc(F.col("gmv")), "gmv_quartile")
    return joined.select(
        "seller_id", "seller_state", "orders", "units_sold", "gmv", "categories_sold",
        F.when(F.col("dmicro_n") > 0, F.round(F.col("dmicro_sum").cast("decimal(38,0)") / day_micros, 2))
        .cast("decimal(12,2)").alias("avg_delivery_days"),
        _rate("late_n", "late_den").alias("late_delivery_rate"),
        _mean("score_sum", "score_n", 2, "decimal(3,2)").alias("avg_review_score"),
        _rate("cancel_n", "orders").alias("cancel_rate"),
        "gmv_quartile",
    )


def delivery_review_impact(orders: DataFrame) -> DataFrame:
    """Review score by days between delivery and estimate, in five buckets, sorted by bucket."""
    o = orders.where(F.col("delivered_to_customer_at").isNotNull() & F.col("review_score").isNotNull())
    days = F.datediff(F.col("delivered_to_customer_at").cast("date"), F.col("estimated_delivery_at").cast("date"))
    bucket = None
    for label, bound in DELIVERY_BUCKETS:
        bucket = F.when(days <= bound, label) if bucket is None else bucket.when(days <= bound, label)
    bucket = bucket.otherwise(LAST_DELIVERY_BUCKET)
    agg = o.withColumn("delivery_bucket", bucket).groupBy("delivery_bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("review_score").alias("score_sum"),
        F.count_if(F.col("review_score") <= 2).alias("low_n"),
    )
    return agg.select(
        "delivery_bucket", "orders",
        _mean("score_sum", "orders", 2, "decimal(3,2)").alias("avg_review_score"),
        _rate("low_n", "orders").alias("low_review_rate"),
    ).orderBy("delivery_bucket")


def seller_gmv_concentration(performance: DataFrame) -> DataFrame:
    """Share of GMV held by each seller GMV quartile (four rows)."""
    q = performance.groupBy("gmv_quartile").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(WIDE_MONEY).alias("gmv"),
    )
    total = F.sum("gmv").over(Window.partitionBy())
    return q.select("gmv_quartile", "sellers", "gmv",
                    decimal_ratio(F.col("gmv"), total, 4).cast("decimal(5,4)").alias("gmv_share"))


def price_band_totals(bands: DataFrame) -> DataFrame:
    """Units and GMV per price band across categories, with each band's shares (at most five rows)."""
    b = bands.groupBy("price_band").agg(
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("gmv").cast(WIDE_MONEY).alias("gmv"),
    )
    everything = Window.partitionBy()
    return b.select(
        "price_band", "units_sold", "gmv",
        ratio(F.col("units_sold"), F.sum("units_sold").over(everything), 4).cast("decimal(5,4)").alias("units_share"),
        decimal_ratio(F.col("gmv"), F.sum("gmv").over(everything), 4).cast("decimal(5,4)").alias("gmv_share"),
    )


def approx_monthly_buyers(orders: DataFrame, customers: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Orders and approximate distinct buyers per purchase month (HyperLogLog++ sketch).

    The sketch is a fixed-size partial aggregate, so a month with billions of
    orders costs the same memory as a small one.
    """
    o = orders.select("customer_id", "purchased_at").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    return o.groupBy(month_start("purchased_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd=relative_sd).cast("double").alias("buyers"),
    )


def delivery_days_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per purchase month.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank
    error is at most 1/accuracy of the group's size.
    """
    o = orders.where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return o.groupBy(month_start("purchased_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"),
    ).select("month_start", "delivered_orders",
             F.col("_q")[0].alias("p50_delivery_days"), F.col("_q")[1].alias("p90_delivery_days"))
