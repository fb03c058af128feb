"""Data quality: issue flags on records, and the warehouse's declared tests.

Bad records are flagged, not removed, so the facts still reconcile to the
source. ``quality_issues`` scans each table once and emits one row per
broken rule. The declared tests (unique, not-null, accepted values,
relationships, expressions and the singular checks) each return their
violations; ``data_test_suite`` gathers them into one results table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import checks
from marketlake.plans.marts import PRICE_BANDS, TOP_PRICE_BAND

# Accepted order statuses after staging.
ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"]
REVIEW_SCORES = [1, 2, 3, 4, 5]
PRICE_BAND_LABELS = [label for label, _ in PRICE_BANDS] + [TOP_PRICE_BAND]


def _flags(entity: str, id_col: str, rules: dict) -> callable:
    def apply(df: DataFrame) -> DataFrame:
        names = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]))
        return df.select(F.lit(entity).alias("entity"), F.col(id_col).alias("entity_id"),
                         F.explode(names).alias("rule"))
    return apply


def quality_issues(orders: DataFrame, order_fact: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One (entity, entity_id, rule) row per violation; a NULL predicate is no violation.

    Each table is scanned once: all of its rules are evaluated on the same
    row and exploded, instead of one scan per rule.
    """
    flags = order_fact.select("order_id", "dq_no_items", "dq_payment_mismatch")
    o = orders.join(flags, "order_id", "left")
    order_rules = {
        "delivered_before_purchase": F.col("delivered_to_customer_at") < F.col("purchased_at"),
        "delivered_status_without_delivery_date":
            (F.col("order_status") == "delivered") & F.col("delivered_to_customer_at").isNull(),
        "carrier_pickup_before_approval": F.col("delivered_to_carrier_at") < F.col("approved_at"),
        "order_without_items": F.col("dq_no_items"),
        "payment_differs_from_items_plus_freight": F.col("dq_payment_mismatch") & ~F.col("dq_no_items"),
    }
    product_rules = {
        "product_missing_category": F.col("category_name_pt").isNull(),
        "category_missing_translation": F.col("category_name_pt").isNotNull() & ~F.col("has_category_translation"),
    }
    seller_rules = {"seller_zip_not_in_geolocation": F.col("latitude").isNull()}
    return (_flags("order", "order_id", order_rules)(o)
            .unionByName(_flags("product", "product_id", product_rules)(products))
            .unionByName(_flags("seller", "seller_id", seller_rules)(sellers)))


def quality_summary(issues: DataFrame, measured_at: dt.datetime | None = None) -> DataFrame:
    """Failing rows per entity and rule, largest first, stamped with one measurement time."""
    stamp = F.lit(measured_at).cast("timestamp") if measured_at else F.current_timestamp()
    return (issues.groupBy("entity", "rule").agg(F.count(F.lit(1)).alias("failing_rows"))
            .select("entity", "rule", "failing_rows", stamp.alias("measured_at"))
            .orderBy(F.col("failing_rows").desc(), "entity", "rule"))


def quality_report(summary: DataFrame, line_fact: DataFrame) -> DataFrame:
    """Failing rows per rule next to the line fact's row count (a one-row aggregate)."""
    fact_rows = line_fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return summary.select("rule", "failing_rows").crossJoin(fact_rows).orderBy("rule")


# Declared tests over the warehouse's models. The Warehouse supplies the models by name.
UNIQUE_COLUMNS = [
    ("staged_orders", "order_id"), ("staged_order_items", "order_item_key"),
    ("latest_review_per_order", "order_id"), ("staged_customers", "customer_id"),
    ("staged_products", "product_id"), ("staged_sellers", "seller_id"), ("zip_centroids", "zip_code_prefix"),
    ("calendar_dim", "date_key"), ("product_dim", "product_key"), ("product_dim", "product_id"),
    ("seller_dim", "seller_key"), ("customer_history_dim", "customer_sk"), ("order_line_fact", "order_item_key"),
    ("order_fact", "order_id"),
]
NOT_NULL_COLUMNS = {
    "staged_orders": ["order_id", "purchased_at"],
    "staged_order_items": ["order_item_key", "item_price"],
    "latest_review_per_order": ["order_id"],
    "staged_customers": ["customer_id", "customer_unique_id"],
    "staged_products": ["product_id"],
    "staged_sellers": ["seller_id"],
    "zip_centroids": ["zip_code_prefix"],
    "calendar_dim": ["date_key"],
    "product_dim": ["product_key", "product_id"],
    "seller_dim": ["seller_key"],
    "customer_history_dim": ["customer_sk", "customer_unique_id", "valid_from"],
    "order_line_fact": ["order_item_key", "purchase_date_key", "product_key", "seller_key", "customer_sk"],
    "order_fact": ["order_id"],
}
ACCEPTED_VALUES = [
    ("staged_orders", "order_status", ORDER_STATUSES),
    ("latest_review_per_order", "review_score", REVIEW_SCORES),
    ("category_price_bands", "price_band", PRICE_BAND_LABELS),
]
RELATIONSHIPS = [
    ("staged_order_items", "order_id", "staged_orders", "order_id"),
    ("order_line_fact", "purchase_date_key", "calendar_dim", "date_key"),
    ("order_line_fact", "product_key", "product_dim", "product_key"),
    ("order_line_fact", "seller_key", "seller_dim", "seller_key"),
    ("order_line_fact", "customer_sk", "customer_history_dim", "customer_sk"),
    ("order_fact", "purchase_date_key", "calendar_dim", "date_key"),
]
EXPRESSIONS = [
    ("staged_order_items", "item_price > 0"),
    ("category_monthly", "cancel_rate between 0 and 1 and coalesce(late_delivery_rate, 0) between 0 and 1"),
    ("category_share_monthly", "gmv_share between 0 and 1"),
]


def _union(models, names, declared: list[tuple], check) -> DataFrame | None:
    """``check`` of each declared test, or of those of the models ``names``; None if there are none."""
    frames = [check(getattr(models, test[0]), *test) for test in declared if names is None or test[0] in names]
    return reduce(DataFrame.unionByName, frames) if frames else None


def unique_key_violations(models, names=None) -> DataFrame | None:
    return _union(models, names, UNIQUE_COLUMNS, checks.unique_violations)


def not_null_violations(models, names=None) -> DataFrame | None:
    return _union(models, names, list(NOT_NULL_COLUMNS.items()), checks.not_null_violations)


def accepted_value_violations(models, names=None) -> DataFrame | None:
    return _union(models, names, ACCEPTED_VALUES, checks.accepted_value_violations)


def orphan_key_violations(models, names=None) -> DataFrame | None:
    return _union(models, names, RELATIONSHIPS, lambda child, model, column, parent, key: checks.relationship_violations(
        child, model, column, getattr(models, parent), key))


def expression_violations(models, names=None) -> DataFrame | None:
    return _union(models, names, EXPRESSIONS, checks.expression_violations)


def customer_version_overlaps(dim: DataFrame) -> DataFrame:
    pairs = checks.range_overlaps(dim, "customer_unique_id", "valid_from", "valid_to", "customer_sk")
    return pairs.select("customer_unique_id", F.col("earlier_id").alias("earlier_sk"),
                        F.col("later_id").alias("later_sk"), F.col("earlier_start").alias("earlier_valid_from"),
                        F.col("later_start").alias("later_valid_from"))


def current_version_counts(observations: DataFrame, dim: DataFrame) -> DataFrame:
    return checks.current_count_violations(observations, "customer_unique_id", dim, "is_current", "current_versions")


def point_in_time_mismatches(line_fact: DataFrame, orders: DataFrame, customers: DataFrame,
                             dim: DataFrame) -> DataFrame:
    """Lines whose attached customer version has a different address from the order's customer row.

    Joins run at order grain first (order, customer row, version), then the
    failing orders are matched back to their lines.
    """
    f = line_fact.where(F.col("customer_sk").isNotNull()).select("order_item_key", "order_id", "customer_sk")
    addr = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "zip_code_prefix", "city", "state"), "customer_id", "inner")
    v = dim.select("customer_sk", F.col("zip_code_prefix").alias("v_zip"), F.col("city").alias("v_city"),
                   F.col("state").alias("v_state"))
    joined = f.join(addr, "order_id", "inner").join(v, "customer_sk", "inner")
    bad = checks.struct_distinct([F.col("zip_code_prefix"), F.col("city"), F.col("state")],
                                 [F.col("v_zip"), F.col("v_city"), F.col("v_state")])
    return joined.where(bad).select("order_item_key", "order_id", "customer_sk")


def fact_raw_reconciliation(raw_items: DataFrame, line_fact: DataFrame) -> DataFrame:
    """Row count and price total of the raw lines against the line fact; one row."""
    from marketlake.functions.columns import WIDE_MONEY, to_money
    raw = raw_items.agg(F.count(F.lit(1)).alias("raw_rows"),
                        F.sum(to_money("price")).cast(WIDE_MONEY).alias("raw_price_total"))
    fact = line_fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                         F.sum("item_price").cast(WIDE_MONEY).alias("fact_price_total"))
    both = raw.crossJoin(fact)
    return both.select(
        "raw_rows", "fact_rows", "raw_price_total", "fact_price_total",
        ((F.col("raw_rows") == F.col("fact_rows"))
         & F.col("raw_price_total").eqNullSafe(F.col("fact_price_total"))).alias("reconciles"),
    )


def share_sum_check(shares: DataFrame, tolerance: float = 0.01) -> DataFrame:
    s = shares.groupBy("month_start").agg(F.sum("gmv_share").cast("decimal(20,4)").alias("share_sum"))
    return s.where(F.abs(F.col("share_sum") - F.lit(1)) > F.lit(tolerance).cast("decimal(20,4)"))


def payment_mismatch_rate(order_fact: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Share of orders with items whose payments differ from items plus freight; warns above 1%."""
    from marketlake.functions.columns import ratio
    o = order_fact.where(F.col("dq_no_items") == F.lit(False))
    agg = o.agg(F.count(F.lit(1)).alias("orders_with_items"),
                F.count_if(F.col("dq_payment_mismatch")).alias("mismatches"))
    exact = F.col("mismatches").cast("decimal(20,0)") / F.col("orders_with_items").cast("decimal(20,0)")
    return agg.select(
        "orders_with_items", "mismatches",
        ratio(F.col("mismatches"), F.col("orders_with_items"), 4).cast("decimal(5,4)").alias("mismatch_rate"),
        F.coalesce(F.when(F.col("orders_with_items") > 0, exact > F.lit(threshold)), F.lit(False)).alias("warn"),
    )
