"""Staging and intermediate models: typed, cleaned views of the raw tables.

Each function maps raw DataFrames to a typed DataFrame. Text that is neither
blank nor parseable fails the job (ANSI casts), as a bad file should.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    WIDE_MONEY,
    blank_to_null,
    normalize_city,
    normalize_state,
    pad_zip,
    strip,
    surrogate_key,
    to_decimal,
    to_int,
    to_money,
    to_timestamp,
)
from marketlake.operators.topk import first_per_key

# Service bounding box for location points (latitude, longitude), bounds included.
SERVICE_BOX = {"lat_min": -33.8, "lat_max": 5.3, "lng_min": -73.99, "lng_max": -34.8}

LINEAGE = ["_batch_id", "_loaded_at"]


def _lineage(df: DataFrame, keep: bool) -> list:
    return [c for c in LINEAGE if keep and c in df.columns]


def stage_orders(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Order header: lower-case status, five typed lifecycle times."""
    return raw.select(
        "order_id",
        "customer_id",
        F.lower("order_status").alias("order_status"),
        to_timestamp("order_purchase_timestamp").alias("purchased_at"),
        to_timestamp("order_approved_at").alias("approved_at"),
        to_timestamp("order_delivered_carrier_date").alias("delivered_to_carrier_at"),
        to_timestamp("order_delivered_customer_date").alias("delivered_to_customer_at"),
        to_timestamp("order_estimated_delivery_date").alias("estimated_delivery_at"),
        *_lineage(raw, keep_lineage),
    )


def stage_order_items(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Order lines with a stable key hashed from the raw order id and item id text."""
    return raw.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        to_int("order_item_id").alias("order_item_seq"),
        "product_id",
        "seller_id",
        to_timestamp("shipping_limit_date").alias("shipping_limit_at"),
        to_money("price").alias("item_price"),
        to_money("freight_value").alias("freight_value"),
        *_lineage(raw, keep_lineage),
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        to_int("payment_sequential").alias("payment_seq"),
        F.lower("payment_type").alias("payment_type"),
        to_int("payment_installments").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


def latest_review_per_order(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One review per order: latest answer time (NULLs last), ties to the smallest review id.

    ``keep`` names raw columns, such as the comment, that stay as they are.

    Done as a partial aggregation (``min`` of an ordering struct) so a hot
    order key is combined map-side instead of sorted in one task.
    """
    typed = raw.select(
        "review_id",
        "order_id",
        to_int("review_score").alias("review_score"),
        to_timestamp("review_creation_date").alias("review_created_at"),
        to_timestamp("review_answer_timestamp").alias("review_answered_at"),
        *keep,
    )
    return first_per_key(
        typed,
        key=["order_id"],
        order=[("review_answered_at", "desc"), ("review_id", "asc")],
    ).select("review_id", "order_id", "review_score", "review_created_at", "review_answered_at", *keep)


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id",
        "customer_unique_id",
        pad_zip("customer_zip_code_prefix").alias("zip_code_prefix"),
        normalize_city("customer_city").alias("city"),
        normalize_state("customer_state").alias("state"),
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "seller_id",
        pad_zip("seller_zip_code_prefix").alias("zip_code_prefix"),
        normalize_city("seller_city").alias("city"),
        normalize_state("seller_state").alias("state"),
    )


def stage_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Typed products with the English category name and its fallbacks.

    The translation table is a fixed code list. It is not hinted: the
    planner broadcasts it when its measured size is under the session's
    broadcast thresholds and falls back to a shuffle join otherwise.
    """
    t = translation.select(
        strip("product_category_name").alias("_t_name"),
        F.col("product_category_name_english").alias("_t_english"),
        F.lit(True).alias("_t_hit"),
    )
    p = raw.withColumn("category_name_pt", blank_to_null("product_category_name"))
    joined = p.join(t, p["category_name_pt"] == t["_t_name"], "left")
    return joined.select(
        "product_id",
        "category_name_pt",
        F.coalesce("_t_english", "category_name_pt", F.lit("unknown")).alias("category_name"),
        F.coalesce("_t_hit", F.lit(False)).alias("has_category_translation"),
        to_int("product_name_lenght").alias("product_name_length"),
        to_int("product_description_lenght").alias("product_description_length"),
        to_int("product_photos_qty").alias("product_photos_qty"),
        to_int("product_weight_g").alias("product_weight_g"),
        to_int("product_length_cm").alias("product_length_cm"),
        to_int("product_height_cm").alias("product_height_cm"),
        to_int("product_width_cm").alias("product_width_cm"),
    )


def zip_centroids(raw: DataFrame, box: dict | None = None) -> DataFrame:
    """One centroid per padded zip prefix from points inside the service box.

    Coordinates are exact decimals; repeated points all count. The hot zip is
    harmless here: the mean is a partial aggregation combined map-side.
    """
    b = box or SERVICE_BOX
    pts = raw.select(
        pad_zip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        to_decimal("geolocation_lat", 38, 18).alias("lat"),
        to_decimal("geolocation_lng", 38, 18).alias("lng"),
    ).where(
        F.col("lat").between(F.lit(b["lat_min"]).cast("decimal(38,18)"), F.lit(b["lat_max"]).cast("decimal(38,18)"))
        & F.col("lng").between(F.lit(b["lng_min"]).cast("decimal(38,18)"), F.lit(b["lng_max"]).cast("decimal(38,18)"))
    )
    n = F.count(F.lit(1))
    return pts.groupBy("zip_code_prefix").agg(
        F.round(F.sum("lat") / n.cast("decimal(20,0)"), 6).cast("decimal(9,6)").alias("latitude"),
        F.round(F.sum("lng") / n.cast("decimal(20,0)"), 6).cast("decimal(9,6)").alias("longitude"),
        n.alias("source_points"),
    )


def address_observations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One address observation per order: person, normalised address and purchase time."""
    return orders.select("order_id", "customer_id", "purchased_at").join(customers, "customer_id", "inner").select(
        "order_id", "customer_unique_id", "zip_code_prefix", "city", "state",
        F.col("purchased_at").alias("observed_at"),
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("item_price").cast(WIDE_MONEY).alias("items_value"),
        F.sum("freight_value").cast(WIDE_MONEY).alias("freight_value"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: payment count, total, largest instalments and sorted distinct types.

    ``array_sort(collect_set)`` is bounded by the number of distinct payment
    types (a handful), not by the number of payments.
    """
    types = F.array_sort(F.collect_set("payment_type"))
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").cast(WIDE_MONEY).alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.when(F.size(types) > 0, F.array_join(types, ",")).alias("payment_types"),
    )
