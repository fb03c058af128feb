"""The data-test suite, output contracts and gated publishing of models.

``data_test_suite`` runs every declared test into one results table. A
failed error test blocks publishing of its model and everything downstream;
a warning never blocks. ``enforce_contract`` checks a model's declared
columns, types, not-null columns and primary key before it is published.
Published models are versioned folders plus a small catalog table naming the
current version of each model, so a rejected build leaves the previous
version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.plans import quality
from marketlake.session import read_parquet_or_empty

ERROR, WARN = "error", "warn"
CATALOG_SCHEMA = "model string, version string, path string, published_at timestamp"

# Upstream models of each model; a failed error test blocks the model and every model downstream of it.
UPSTREAM = {
    "staged_orders": [], "staged_order_items": [], "staged_payments": [], "latest_review_per_order": [],
    "staged_customers": [], "staged_sellers": [], "staged_products": [], "zip_centroids": [],
    "address_observations": ["staged_orders", "staged_customers"],
    "order_item_totals": ["staged_order_items"], "order_payment_totals": ["staged_payments"],
    "calendar_dim": ["staged_orders"], "product_dim": ["staged_products"],
    "seller_dim": ["staged_sellers", "zip_centroids"], "customer_history_dim": ["address_observations"],
    "order_line_fact": ["staged_order_items", "staged_orders", "staged_customers", "product_dim", "seller_dim",
                        "customer_history_dim"],
    "order_fact": ["staged_orders", "staged_customers", "order_item_totals", "order_payment_totals",
                   "latest_review_per_order"],
    "category_monthly": ["order_line_fact", "calendar_dim", "product_dim", "order_fact"],
    "category_share_monthly": ["category_monthly"],
    "category_price_bands": ["order_line_fact", "product_dim", "order_fact"],
    "seller_performance": ["order_line_fact", "seller_dim", "product_dim", "order_fact"],
    "delivery_review_impact": ["order_fact"],
    "quality_issues": ["staged_orders", "order_fact", "staged_products", "seller_dim"],
    "quality_summary": ["quality_issues"],
}

# Output contracts: ordered columns and types, not-null columns, primary key.
CONTRACTS = {
    "customer_history_dim": {
        "columns": [("customer_sk", "string"), ("customer_unique_id", "string"), ("zip_code_prefix", "string"),
                    ("city", "string"), ("state", "string"), ("valid_from", "timestamp_ntz"),
                    ("valid_to", "timestamp_ntz"), ("is_current", "boolean"), ("version_number", "bigint")],
        "not_null": ["customer_sk", "customer_unique_id", "valid_from"],
        "primary_key": "customer_sk",
    },
    "order_line_fact": {
        "columns": [("order_item_key", "string"), ("order_id", "string"), ("order_item_seq", "int"),
                    ("purchase_date_key", "int"), ("product_key", "string"), ("seller_key", "string"),
                    ("customer_sk", "string"), ("order_status", "string"), ("item_price", "decimal(12,2)"),
                    ("freight_value", "decimal(12,2)"), ("gross_item_value", "decimal(12,2)"),
                    ("purchased_at", "timestamp_ntz"), ("_loaded_at", "timestamp")],
        "not_null": ["order_item_key"],
        "primary_key": "order_item_key",
    },
}

SUITE_SCHEMA = StructType([
    StructField("test", StringType()), StructField("model", StringType()),
    StructField("column_name", StringType()), StructField("severity", StringType()),
])


def downstream_of(models: set[str]) -> set[str]:
    """``models`` plus every model that reads one of them, transitively."""
    blocked = set(models)
    changed = True
    while changed:
        changed = False
        for m, ups in UPSTREAM.items():
            if m not in blocked and blocked.intersection(ups):
                blocked.add(m)
                changed = True
    return blocked


def dependants_of(failed: set[str]) -> set[str]:
    """The models that read a failed one, directly or not."""
    return {m for one in failed for m in downstream_of({one}) - {one}}


def declared_tests() -> list[tuple[str, str, str, str]]:
    """(test, model, column_name, severity) of every declared test."""
    tests = [("unique_key_violations", m, c, ERROR) for m, c in quality.UNIQUE_COLUMNS]
    tests += [("not_null_violations", m, c, ERROR) for m, cols in quality.NOT_NULL_COLUMNS.items() for c in cols]
    tests += [("accepted_value_violations", m, c, ERROR) for m, c, _ in quality.ACCEPTED_VALUES]
    tests += [("orphan_key_violations", m, c, ERROR) for m, c, _, _ in quality.RELATIONSHIPS]
    tests += [("expression_violations", m, a, ERROR) for m, a in quality.EXPRESSIONS]
    tests += [
        ("customer_version_overlaps", "customer_history_dim", "*", ERROR),
        ("current_version_counts", "customer_history_dim", "*", ERROR),
        ("point_in_time_mismatches", "order_line_fact", "*", ERROR),
        ("fact_raw_reconciliation", "order_line_fact", "*", ERROR),
        ("share_sum_check", "category_share_monthly", "*", ERROR),
        ("payment_mismatch_rate", "order_fact", "*", WARN),
    ]
    return tests


def _failing(df: DataFrame, test: str, model: str | None = None) -> DataFrame:
    """Failing rows of a check per model and column: those it has counted itself, or else the rows that it returns."""
    found = F.sum("failing_rows") if "failing_rows" in df.columns else F.count("*")
    name = next((c for c in ("model", "child_model") if c in df.columns), None)
    column = next((c for c in ("column_name", "assertion") if c in df.columns), None)
    return df.groupBy((F.col(name) if name else F.lit(model)).alias("model"),
                      (F.col(column) if column else F.lit("*")).alias("column_name")).agg(
        found.cast("long").alias("failing_rows")).select(F.lit(test).alias("test"), "model", "column_name", "failing_rows")


def suite_failures(models, names=None) -> DataFrame | None:
    """Failing rows per (test, model, column), of all tests or of those of the models ``names``."""
    found = [_failing(df, check.__name__) for check in (
        quality.unique_key_violations, quality.not_null_violations, quality.accepted_value_violations,
        quality.orphan_key_violations, quality.expression_violations) if (df := check(models, names)) is not None]
    whole = {
        "customer_history_dim": lambda: {
            "customer_version_overlaps": quality.customer_version_overlaps(models.customer_history_dim),
            "current_version_counts": quality.current_version_counts(models.address_observations, models.customer_history_dim)},
        "order_line_fact": lambda: {
            "point_in_time_mismatches": quality.point_in_time_mismatches(
                models.order_line_fact, models.staged_orders, models.staged_customers, models.customer_history_dim),
            "fact_raw_reconciliation": quality.fact_raw_reconciliation(
                models.raw["order_items"], models.order_line_fact).where(~F.col("reconciles"))},
        "category_share_monthly": lambda: {"share_sum_check": quality.share_sum_check(models.category_share_monthly)},
        "order_fact": lambda: {"payment_mismatch_rate": quality.payment_mismatch_rate(models.order_fact).where("warn")},
    }
    for model, tests in whole.items():
        if names is None or model in names:
            found += [_failing(df, test, model) for test, df in tests().items()]
    return reduce(DataFrame.unionByName, found) if found else None


def data_test_suite(spark: SparkSession, models, names=None) -> DataFrame:
    """One row per declared test with its failing rows and status (pass, fail or warn).

    With ``names``, only the tests of these models run; all that they read must be built.
    """
    tests = spark.createDataFrame([t for t in declared_tests() if names is None or t[1] in names], SUITE_SCHEMA)
    fails = suite_failures(models, names)
    if fails is None:
        return tests.select("*", F.lit(0).cast("long").alias("failing_rows"), F.lit("pass").alias("status"))
    joined = tests.join(fails, ["test", "model", "column_name"], "left")
    n = F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long")
    status = F.when(n == 0, "pass").when(F.col("severity") == ERROR, "fail").otherwise("warn")
    return joined.select("test", "model", "column_name", "severity", n.alias("failing_rows"), status.alias("status"))


def enforce_contract(df: DataFrame, model: str, contract: dict | None = None) -> DataFrame:
    """Broken constraints of ``model``: rows (model, constraint, column_name, failing_rows)."""
    spark = df.sparkSession
    contract = contract or CONTRACTS[model]
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    schema = StructType([StructField("model", StringType()), StructField("constraint", StringType()),
                         StructField("column_name", StringType()), StructField("failing_rows", LongType())])
    rows = spark.createDataFrame([(model, "columns", "*", 0)] if actual != contract["columns"] else [], schema)
    present = [c for c in contract["not_null"] if c in df.columns]
    pk = contract["primary_key"]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(present)]
    if pk in df.columns:
        dup = (df.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("_c"))
               .where(F.col("_c") > 1).agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("_pk")))
        base = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_rows"))
        base = base.crossJoin(dup)
    else:
        base = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_rows"))
    items = [F.struct(F.lit("not_null").alias("constraint"), F.lit(c).alias("column_name"),
                      F.col(f"_nn{i}").cast("long").alias("failing_rows")) for i, c in enumerate(present)]
    if pk in df.columns:
        items.append(F.struct(F.lit("primary_key").alias("constraint"), F.lit(pk).alias("column_name"),
                              F.col("_pk").alias("failing_rows")))
    checked = base.select(F.inline(F.array(*items))).where(F.col("failing_rows") > 0) \
        .select(F.lit(model).alias("model"), "constraint", "column_name", "failing_rows")
    return rows.unionByName(checked)


class Catalog:
    """Published models: versioned Parquet folders and an append-only table of published versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_path = f"{self.root}/_catalog"

    def write(self, df: DataFrame, model: str, partition: tuple | None) -> tuple[str, str]:
        """Write a new version of ``model``, which readers do not see yet; returns its name and path."""
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{model}/version={version}"
        if partition:
            name, expression = partition
            df.withColumn(name, expression).hint("rebalance", name).write.partitionBy(name).parquet(path)
        else:
            df.write.parquet(path)
        return version, path

    def publish(self, df: DataFrame, model: str, partition: tuple | None = None) -> str:
        """Write ``df`` as the current version of ``model``; ``partition`` as in :meth:`publish_checked`."""
        version, path = self.write(df, model, partition)
        self.register([(model, version, path)])
        return path

    def register(self, versions: list[tuple[str, str, str]]) -> None:
        """Make each (model, version, path) the current version of its model. Only one caller may do so at a time."""
        if versions:
            self.spark.createDataFrame(versions, "model string, version string, path string").withColumn(
                "published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.catalog_path)

    def current_path(self, model: str) -> str | None:
        row = read_parquet_or_empty(self.spark, self.catalog_path, CATALOG_SCHEMA).where(F.col("model") == model).agg(F.max_by("path", F.struct("published_at", "version"))).first()
        return row[0] if row else None

    def read(self, model: str) -> DataFrame | None:
        path = self.current_path(model)
        return self.spark.read.parquet(path) if path else None

    def violations(self, path: str, model: str, columns: list[str]) -> DataFrame:
        """What ``columns`` of the table at ``path`` break of the model's contract."""
        found = enforce_contract(self.spark.read.parquet(path).select(*columns), model)
        return self.spark.createDataFrame(found.collect(), found.schema)  # one row per constraint

    def publish_checked(self, df: DataFrame, model: str, partition: tuple | None = None) -> DataFrame:
        """Write a new version, enforce the model's contract on it, and make it current only if it passes.

        ``partition`` is an optional ``(name, Column)`` by which the table is laid out. Returns the violations; when
        there are any, the previous version stays current.
        """
        version, path = self.write(df, model, partition)
        violations = self.violations(path, model, df.columns)
        if violations.isEmpty():
            self.register([(model, version, path)])
        return violations
