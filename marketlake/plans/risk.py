"""How likely an order is to miss its promised date, learned from past deliveries.

The model is a logistic regression on what is known at purchase: the days promised, the way from seller to customer, and
the size and freight of the order. Spark fits it over all past orders in parallel; only its coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.plans.analyses import distance_km
from marketlake.session import materialize

FEATURES = ["days", "days_squared", "short_notice", "no_promise", "km", "no_way", "lines", "weight", "freight"]


def known_at_purchase(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame,
                      centroids: DataFrame) -> DataFrame:
    """One row per order with the features of the model; none of them reads a time after the purchase or a status.

    The distance is the longest among the order's lines. What is missing counts as 0 and is marked where it is common.
    """
    home = customers.join(centroids, "zip_code_prefix", "left").select(
        "customer_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"))
    placed = orders.select("order_id", "customer_id", "purchased_at", "estimated_delivery_at").join(home, "customer_id")
    shops = sellers.select("seller_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    parcels = items.join(products.select("product_id", "product_weight_g"), "product_id", "left").groupBy("order_id", "seller_id").agg(
        F.count("*").alias("lines"), F.sum("product_weight_g").alias("weight"), F.sum("freight_value").alias("freight"))
    ways = parcels.join(shops, "seller_id", "left").join(placed.select("order_id", "c_lat", "c_lng"), "order_id").groupBy("order_id").agg(
        F.max(distance_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))).alias("way"),
        *[F.sum(c).alias(c) for c in ("lines", "weight", "freight")])
    promised = F.datediff("estimated_delivery_at", "purchased_at")
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return placed.join(ways, "order_id", "left").select(
        "order_id", "purchased_at", number(promised).alias("days"), number(promised * promised).alias("days_squared"),
        number(1 / (1 + F.greatest(promised, F.lit(0)))).alias("short_notice"), promised.isNull().cast("double").alias("no_promise"),
        number(F.col("way") / 1000).alias("km"), F.col("way").isNull().cast("double").alias("no_way"),
        *[F.log1p(number(F.col(c))).alias(c) for c in ("lines", "weight", "freight")])


def late_delivery_risk(known: DataFrame, orders: DataFrame, months: int = 3) -> DataFrame:
    """(order_id, purchased_at, late_risk, is_late) for the orders of the last ``months`` calendar months.

    ``known`` comes from :func:`known_at_purchase`; ``orders`` tell what happened. The model learns only from orders bought
    and delivered before those months. Where these are all late, all in time or none at all, their late share (0 for none)
    is the risk.
    """
    late = F.to_date("delivered_to_customer_at") > F.to_date("estimated_delivery_at")
    rows = materialize(known.where("purchased_at IS NOT NULL").join(
        orders.select("order_id", "delivered_to_customer_at", late.alias("is_late")), "order_id"))
    cutoff = F.lit(rows.agg(F.add_months(F.trunc(F.max("purchased_at").cast("date"), "month"), 1 - months)).first()[0]).cast("timestamp_ntz")
    past = rows.where((F.col("purchased_at") < cutoff) & (F.col("delivered_to_customer_at") < cutoff) & F.col("is_late").isNotNull())
    scored = rows.where(F.col("purchased_at") >= cutoff)
    late, every = past.agg(F.count_if("is_late"), F.count("*")).first()
    if late in (0, every):
        risk = F.lit(late / max(every, 1))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(labelCol="label", regParam=1e-4, maxIter=100)]).fit(past.withColumn("label", F.col("is_late").cast("double")))
        scored, risk = model.transform(scored), vector_to_array("probability")[1]
    return scored.select("order_id", "purchased_at", risk.cast("double").alias("late_risk"), "is_late")
