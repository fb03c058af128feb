"""Dimensions: calendar, product and seller (Type 1), customer history (Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import address_hash, date_key, surrogate_key
from marketlake.operators.scd2 import scd2


def calendar_from_dates(dates: DataFrame, column: str) -> DataFrame:
    """One row per day of the whole calendar years spanned by ``column``.

    The span is derived from the data in a single global aggregate, so the
    calendar always covers every purchase; no date range is hard-wired.
    """
    span = dates.agg(
        F.trunc(F.min(column).cast("date"), "year").alias("lo"),
        F.add_months(F.trunc(F.max(column).cast("date"), "year"), 12).alias("hi"),
    )
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", F.date_sub("hi", 1), F.expr("interval 1 day"))).alias("d")
    )
    return calendar_rows(days, "d")


def calendar_between(spark, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (``yyyy-MM-dd``)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias("d")
    )
    return calendar_rows(days, "d")


def calendar_rows(days: DataFrame, column: str) -> DataFrame:
    d = F.col(column)
    iso_dow = F.weekday(d) + 1
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start"),
        iso_dow.alias("iso_day_of_week"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def product_dim(products: DataFrame) -> DataFrame:
    return products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "category_name",
        "category_name_pt",
        "product_photos_qty",
        "product_weight_g",
        (F.col("product_length_cm").cast("long") * F.col("product_height_cm").cast("long")
         * F.col("product_width_cm").cast("long")).alias("product_volume_cm3"),
    )


def seller_dim(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    c = centroids.select("zip_code_prefix", "latitude", "longitude")
    return sellers.join(c, "zip_code_prefix", "left").select(
        surrogate_key("seller_id").alias("seller_key"),
        "seller_id", "zip_code_prefix", "city", "state", "latitude", "longitude",
    )


def customer_history_dim(observations: DataFrame) -> DataFrame:
    """Type 2 customer versions: a new version whenever a person's order address changes.

    ``customer_sk`` hashes the person, the version start as text and the
    pipe-joined address.
    """
    versions = scd2(
        observations,
        key="customer_unique_id",
        tracked=address_hash("zip_code_prefix", "city", "state"),
        ts="observed_at",
        tiebreak=["zip_code_prefix", "city", "state", "order_id"],
    )
    return versions.select(
        surrogate_key("customer_unique_id", F.col("valid_from").cast("string"), "_tracked").alias("customer_sk"),
        "customer_unique_id", "zip_code_prefix", "city", "state",
        "valid_from", "valid_to", "is_current",
        F.col("version_number").cast("long").alias("version_number"),
    )
