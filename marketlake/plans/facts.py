"""Facts: the order-line transaction fact and the per-order accumulating snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import MONEY, WIDE_MONEY, date_key
from marketlake.operators.scd2 import as_of_join

LINE_FACT_COLUMNS = [
    "order_item_key", "order_id", "order_item_seq", "purchase_date_key", "product_key", "seller_key",
    "customer_sk", "order_status", "item_price", "freight_value", "gross_item_value", "purchased_at", "_loaded_at",
]


def customer_version_at_purchase(orders: DataFrame, customers: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Each order with the customer version valid at its purchase time (as-of lookup).

    Works at order grain, so the line fact reuses it without scanning lines
    against versions.
    """
    o = orders.select("order_id", "customer_id", "purchased_at").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"
    ).drop("customer_id")
    return as_of_join(
        o, key="customer_unique_id", ts="purchased_at",
        versions=customer_dim, valid_from="valid_from", valid_to="valid_to", seq="version_number",
        carry=["customer_sk", "version_number"], fact_id=["order_id"],
    ).select("order_id", "customer_unique_id", "purchased_at", "customer_sk", "version_number")


def priced_lines(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                 sellers: DataFrame) -> DataFrame:
    """The line fact without the customer version, for consumers that do not need the point-in-time lookup."""
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "order_id", "purchased_at", F.lit(None).cast("string").alias("customer_sk"))
    return order_line_fact(items, orders, known, products, sellers).drop("customer_sk")


def order_line_fact(items: DataFrame, orders: DataFrame, versions_at_purchase: DataFrame,
                    products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order line with dimension keys and the point-in-time customer version.

    ``items`` are staged lines carrying ``_loaded_at``. ``versions_at_purchase``
    already restricts orders to those with a customer row, so lines join one
    order-grain table by ``order_id``; product and seller keys come from
    left joins that adaptive execution broadcasts while those dimensions are
    small.
    """
    order_side = orders.select("order_id", "order_status").join(
        versions_at_purchase.select("order_id", "purchased_at", "customer_sk"), "order_id", "inner"
    )
    lines = items.join(order_side, "order_id", "inner")
    lines = lines.join(products.select("product_id", "product_key"), "product_id", "left")
    lines = lines.join(sellers.select("seller_id", "seller_key"), "seller_id", "left")
    return lines.select(
        "order_item_key", "order_id", "order_item_seq",
        date_key("purchased_at").alias("purchase_date_key"),
        "product_key", "seller_key", "customer_sk", "order_status",
        "item_price", "freight_value",
        (F.col("item_price") + F.col("freight_value")).cast(MONEY).alias("gross_item_value"),
        "purchased_at", "_loaded_at",
    )


def order_fact(orders: DataFrame, customers: DataFrame, item_totals: DataFrame, payment_totals: DataFrame,
               reviews: DataFrame) -> DataFrame:
    """One row per order: milestones, totals, review, delivery time, lateness and quality flags.

    Lines and payments are aggregated to order grain before joining, so the
    joins never multiply lines by payments.
    """
    o = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    o = o.join(item_totals, "order_id", "left")
    o = o.join(payment_totals.select("order_id", "payment_value", "payment_types"), "order_id", "left")
    o = o.join(reviews.select("order_id", "review_score"), "order_id", "left")
    zero = F.lit(0).cast(WIDE_MONEY)
    items_value = F.coalesce("items_value", zero)
    freight_value = F.coalesce("freight_value", zero)
    delivered = F.col("delivered_to_customer_at")
    seconds = F.unix_seconds(delivered.cast("timestamp")) - F.unix_seconds(F.col("purchased_at").cast("timestamp"))
    mismatch = F.abs(F.coalesce("payment_value", zero) - items_value - freight_value) > F.lit(1).cast(WIDE_MONEY)
    return o.select(
        "order_id",
        date_key("purchased_at").alias("purchase_date_key"),
        date_key(delivered).alias("delivered_date_key"),
        "customer_unique_id", "order_status",
        "purchased_at", "approved_at", "delivered_to_carrier_at", "delivered_to_customer_at", "estimated_delivery_at",
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        items_value.cast(WIDE_MONEY).alias("items_value"),
        freight_value.cast(WIDE_MONEY).alias("freight_value"),
        F.col("payment_value").cast(WIDE_MONEY).alias("payment_value"),
        "payment_types",
        "review_score",
        (seconds / F.lit(86400.0)).alias("delivery_days"),
        (delivered.cast("date") > F.col("estimated_delivery_at").cast("date")).alias("is_late"),
        F.col("item_count").isNull().alias("dq_no_items"),
        mismatch.alias("dq_payment_mismatch"),
    )
