"""The warehouse model graph: every staging, dimension, fact and mart model as a lazy DataFrame.

``Warehouse`` wires the model functions together in dependency order:

    raw -> staging -> address observations -> customer history
    staging + dimensions -> line fact;  staging + totals -> order fact
    facts + dimensions -> marts;  staging + facts -> quality tables

Attributes are built on first use and reused, so one Catalyst plan is made
per model. ``materialize`` writes a model as Parquet and re-reads it, which
cuts lineage where several consumers would otherwise recompute it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import dimensions, facts, marts, quality, staging
from marketlake.sources.tables import RawTables


# Models read by many consumers, written once per build in this order.
MATERIALIZED_MODELS = ("customer_history_dim", "order_fact", "order_line_fact", "category_monthly")


class Warehouse:
    def __init__(self, spark: SparkSession, raw: RawTables, calendar: DataFrame | None = None):
        self.spark = spark
        self.raw = raw
        self._calendar = calendar
        self._materialized: dict[str, DataFrame] = {}
        self.written: dict[str, str] = {}

    @classmethod
    def from_source_dir(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(spark, RawTables.from_source_dir(spark, root))

    # staging
    @cached_property
    def staged_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["market_orders"])

    @cached_property
    def staged_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw["order_items"], keep_lineage=True)

    @cached_property
    def staged_payments(self) -> DataFrame:
        return staging.stage_payments(self.raw["order_payments"])

    @cached_property
    def latest_review_per_order(self) -> DataFrame:
        return staging.latest_review_per_order(self.raw["order_reviews"])

    @cached_property
    def staged_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["order_customers"])

    @cached_property
    def staged_sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw["sellers"])

    @cached_property
    def staged_products(self) -> DataFrame:
        return staging.stage_products(self.raw["products"], self.raw["category_translation"])

    @cached_property
    def zip_centroids(self) -> DataFrame:
        return staging.zip_centroids(self.raw["geolocation"])

    @cached_property
    def address_observations(self) -> DataFrame:
        return staging.address_observations(self.staged_orders, self.staged_customers)

    @cached_property
    def order_item_totals(self) -> DataFrame:
        return staging.order_item_totals(self.staged_order_items)

    @cached_property
    def order_payment_totals(self) -> DataFrame:
        return staging.order_payment_totals(self.staged_payments)

    # dimensions
    @cached_property
    def calendar_dim(self) -> DataFrame:
        if self._calendar is not None:
            return self._calendar
        return dimensions.calendar_from_dates(self.staged_orders, "purchased_at")

    @cached_property
    def product_dim(self) -> DataFrame:
        return dimensions.product_dim(self.staged_products)

    @cached_property
    def seller_dim(self) -> DataFrame:
        return dimensions.seller_dim(self.staged_sellers, self.zip_centroids)

    @cached_property
    def customer_history_dim(self) -> DataFrame:
        return self._get("customer_history_dim", lambda: dimensions.customer_history_dim(self.address_observations))

    # facts
    @cached_property
    def customer_version_at_purchase(self) -> DataFrame:
        return facts.customer_version_at_purchase(self.staged_orders, self.staged_customers,
                                                  self.customer_history_dim)

    @cached_property
    def order_line_fact(self) -> DataFrame:
        return self._get("order_line_fact", lambda: facts.order_line_fact(
            self.staged_order_items, self.staged_orders, self.customer_version_at_purchase,
            self.product_dim, self.seller_dim))

    @property
    def priced_lines(self) -> DataFrame:
        """Lines for the marts: the stored line fact if there is one, else lines without customer versions."""
        return self._materialized.get("order_line_fact") or facts.priced_lines(
            self.staged_order_items, self.staged_orders, self.staged_customers, self.product_dim, self.seller_dim)

    @cached_property
    def order_fact(self) -> DataFrame:
        return self._get("order_fact", lambda: facts.order_fact(
            self.staged_orders, self.staged_customers, self.order_item_totals, self.order_payment_totals,
            self.latest_review_per_order))

    # marts
    @cached_property
    def category_monthly(self) -> DataFrame:
        return self._get("category_monthly", lambda: marts.category_monthly(
            self.priced_lines, self.calendar_dim, self.product_dim, self.order_fact))

    @cached_property
    def category_share_monthly(self) -> DataFrame:
        return marts.category_share_monthly(self.category_monthly)

    @cached_property
    def category_price_bands(self) -> DataFrame:
        return marts.category_price_bands(self.priced_lines, self.product_dim, self.order_fact)

    @cached_property
    def seller_performance(self) -> DataFrame:
        return marts.seller_performance(self.priced_lines, self.seller_dim, self.product_dim, self.order_fact)

    @cached_property
    def delivery_review_impact(self) -> DataFrame:
        return marts.delivery_review_impact(self.order_fact)

    @cached_property
    def seller_gmv_concentration(self) -> DataFrame:
        return marts.seller_gmv_concentration(self.seller_performance)

    @cached_property
    def price_band_totals(self) -> DataFrame:
        return marts.price_band_totals(self.category_price_bands)

    @cached_property
    def approx_monthly_buyers(self) -> DataFrame:
        return marts.approx_monthly_buyers(self.staged_orders, self.staged_customers)

    @cached_property
    def delivery_days_quantiles(self) -> DataFrame:
        return marts.delivery_days_quantiles(self.order_fact)

    # quality
    @cached_property
    def quality_issues(self) -> DataFrame:
        return self._get("quality_issues", lambda: quality.quality_issues(
            self.staged_orders, self.order_fact, self.staged_products, self.seller_dim))

    @cached_property
    def quality_summary(self) -> DataFrame:
        return quality.quality_summary(self.quality_issues)

    @cached_property
    def quality_report(self) -> DataFrame:
        return quality.quality_report(self.quality_summary, self.priced_lines)

    # materialisation
    def _get(self, name: str, build) -> DataFrame:
        return self._materialized.get(name) or build()

    def materialize(self, name: str, path: str) -> DataFrame:
        """Write model ``name`` to ``path`` (overwrite) and use the written table from now on."""
        df = getattr(self, name)
        df.write.mode("overwrite").parquet(path)
        written = self.spark.read.parquet(path)
        self.use(name, written)
        self.written[name] = path
        return written

    def use(self, name: str, written: DataFrame) -> None:
        """Take the written table for model ``name`` from now on, also in the models that read it."""
        self._materialized[name] = written
        self.__dict__[name] = written
        for dependant in _DEPENDANTS.get(name, ()):
            self.__dict__.pop(dependant, None)

    def materialize_all(self, root: str, names=MATERIALIZED_MODELS) -> None:
        """Write the shared upstream models once so that later consumers read tables, not plans."""
        for name in names:
            self.materialize(name, f"{root.rstrip('/')}/{name}")

# Models whose cached plan must be rebuilt after a model they read is materialised.
_DEPENDANTS = {
    "customer_history_dim": ("customer_version_at_purchase", "order_line_fact"),
    "order_line_fact": ("quality_report", "category_monthly", "category_share_monthly", "category_price_bands",
                        "seller_performance", "seller_gmv_concentration", "price_band_totals"),
    "order_fact": ("quality_issues", "quality_summary", "quality_report", "category_monthly", "category_share_monthly", "category_price_bands", "seller_performance",
                   "seller_gmv_concentration", "price_band_totals", "delivery_review_impact",
                   "delivery_days_quantiles"),
    "category_monthly": ("category_share_monthly",),
}
