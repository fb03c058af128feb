"""Each generic check passes on good input and reports bad input."""

import datetime as dt
from marketlake.plans import suite


def test_contract_enforcement(spark):
    good = spark.createDataFrame([("k1",), ("k2",)], "order_item_key string")
    contract = {"columns": [("order_item_key", "string")], "not_null": ["order_item_key"],
                "primary_key": "order_item_key"}
    assert suite.enforce_contract(good, "m", contract).count() == 0
    bad = spark.createDataFrame([("k1", 1), ("k1", 2), (None, 3)], "order_item_key string, x int")
    got = {(r["constraint"], r["column_name"]): r["failing_rows"]
           for r in suite.enforce_contract(bad, "m", contract).collect()}
    assert got == {("columns", "*"): 0, ("not_null", "order_item_key"): 1, ("primary_key", "order_item_key"): 2}


def test_catalog_keeps_previous_version_on_failure(spark, scratch):
    cat = suite.Catalog(spark, scratch)
    contract_model = "order_line_fact"
    from marketlake.plans.facts import LINE_FACT_COLUMNS
    cols = suite.CONTRACTS[contract_model]["columns"]
    schema = ", ".join(f"{c} {t}" for c, t in cols)
    row = ("k", "o", 1, 20210101, "p", "s", "c", "delivered", None, None, None,
           dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2))
    first = spark.createDataFrame([row], schema)
    assert cat.publish_checked(first, contract_model).count() == 0
    path = cat.current_path(contract_model)
    dup = spark.createDataFrame([row, row], schema)
    assert cat.publish_checked(dup, contract_model).count() == 1
    assert cat.current_path(contract_model) == path
    assert spark.read.parquet(path).columns == LINE_FACT_COLUMNS


def test_downstream_blocking():
    blocked = suite.downstream_of({"customer_history_dim"})
    assert {"order_line_fact", "category_monthly", "category_share_monthly", "seller_performance"} <= blocked
    assert "order_fact" not in blocked
