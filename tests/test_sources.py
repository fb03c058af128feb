"""Source files and batch loads: headers, CSV text, checksums, windows, idempotent reloads."""

import datetime as dt
import hashlib
import os

import tiny
from marketlake.sources.loader import ( month_windows,
                                       tag_orders)

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


def write(path, text, bom=False):
    with open(path, "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8"))
    return path


def test_month_windows_snap_and_clip():
    w = month_windows(dt.datetime(2017, 11, 15), dt.datetime(2018, 2, 1))
    assert [b for b, _, _ in w] == ["2017-11-01", "2017-12-01", "2018-01-01"]
    assert w[-1][2] == dt.datetime(2018, 2, 1)
    assert month_windows(dt.datetime(2017, 11, 15), dt.datetime(2017, 12, 10))[-1][2] == dt.datetime(2017, 12, 10)


def test_orders_get_their_month_with_one_reading_of_the_time(spark):
    times = ["2021-01-31 23:59:59", " 2021-02-01 00:00:00", "2022-12-31 10:00:00", "2023-01-01 00:00:00", "", None]
    orders = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)], "order_id string, order_purchase_timestamp string")
    few, many = (tag_orders(orders, month_windows(dt.datetime(2021, 1, 1), end)) for end in (dt.datetime(2021, 3, 1), dt.datetime(2023, 1, 1)))
    assert {r["order_id"]: r["_batch_id"] for r in many.collect()} == {"0": "2021-01-01", "1": "2021-02-01", "2": "2022-12-01"}
    parsed = [df._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp") for df in (few, many)]
    assert parsed[0] == parsed[1] > 0
