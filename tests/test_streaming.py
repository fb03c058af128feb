"""Message classification and the two order streams: split independence, replay, late data."""

import datetime as dt
import glob
import hashlib
import json
import os

import pytest

from marketlake.streaming.checks import append_new_events, daily_window_reconciliation, order_state_reconciliation
from marketlake.streaming.messages import classify_messages

T0 = dt.datetime(2021, 3, 1, 8, 0, 0)
SCHEMA = "msg_offset bigint, arrival_ts timestamp, value string"


def msg(order, kind, t, **amounts):
    body = {"event_id": hashlib.md5(f"{order}|{kind}".encode()).hexdigest(), "order_id": order,
            "event_type": kind, "event_time": t.strftime("%Y-%m-%dT%H:%M:%S"), **amounts}
    return json.dumps(body)


def messages():
    """Made-up milestone messages with repeats, bad messages, out-of-order and very late arrivals."""
    out = []
    for n in range(12):
        order = f"o{n:02d}"
        t = T0 + dt.timedelta(days=n)
        out.append((t, msg(order, "order_purchased", t, item_count=1, items_value=10.5 + n, freight_value=2)))
        out.append((t + dt.timedelta(hours=3), msg(order, "order_approved", t + dt.timedelta(hours=2))))
        if n % 3 == 0:
            out.append((t + dt.timedelta(days=2), msg(order, "order_delivered", t + dt.timedelta(days=2))))
            # the approval arrives again after delivery: stage must stay delivered
            out.append((t + dt.timedelta(days=2, hours=1), msg(order, "order_approved", t + dt.timedelta(hours=2))))
    late = T0 + dt.timedelta(days=1, hours=1)
    out.append((T0 + dt.timedelta(days=11, hours=5), msg("late", "order_purchased", late, item_count=2,
                                                         items_value=5, freight_value=1)))
    out += [(T0 + dt.timedelta(hours=1), '{"event_id": "x", "order_id": "o'),
            (T0 + dt.timedelta(hours=1), '{}'),
            (T0 + dt.timedelta(hours=1), json.dumps({"event_id": "e", "event_type": "order_shipped",
                                                    "event_time": "2021-03-01T00:00:00"})),
            (T0 + dt.timedelta(hours=1), json.dumps({"event_id": "e2", "order_id": "o", "event_type": "ORDER_X",
                                                    "event_time": "2021-03-01T00:00:00"})),
            (T0 + dt.timedelta(hours=1), json.dumps({"event_id": "e3", "order_id": "o", "event_type": None,
                                                    "event_time": "2021-03-01T00:00:00"})),
            (T0 + dt.timedelta(hours=1), json.dumps({"event_id": "e4", "order_id": "o",
                                                    "event_type": "order_purchased",
                                                    "event_time": "2021-13-41T00:00:00"})),
            (T0 + dt.timedelta(hours=1), json.dumps({"event_id": "e5", "order_id": "o",
                                                    "event_type": "order_purchased",
                                                    "event_time": "2021-03-01T00:00:00", "items_value": -1}))]
    out.sort(key=lambda x: x[0])
    rows = [(i * 10, a.replace(tzinfo=dt.timezone.utc), v) for i, (a, v) in enumerate(out)]
    repeats = [(r[0] + 1, r[1], r[2]) for r in rows[::5]]
    return sorted(rows + repeats)


def land(spark, rows, folder, pieces):
    """Write messages as ``pieces`` files in offset order, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // pieces)
    for i in range(pieces):
        part = rows[i * size:(i + 1) * size]
        if not part:
            continue
        tmp = f"{folder}/_tmp{i}"
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(tmp)
        src = glob.glob(f"{tmp}/part-*.parquet")[0]
        dst = f"{folder}/m{i:04d}.parquet"
        os.rename(src, dst)
        os.utime(dst, (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


def content(df, drop=("batch_id", "ingested_at", "received_at", "last_batch_id")):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_classification_reasons(spark):
    df = spark.createDataFrame(messages(), SCHEMA)
    reasons = {r["reject_reason"]: r["count"] for r in classify_messages(df).groupBy("reject_reason").count().collect()}
    assert reasons["malformed_json"] >= 2
    assert reasons["missing_required_field"] >= 3
    assert reasons["unknown_event_type"] >= 1 and reasons["negative_amount"] >= 1


def stalled_by_hand(events, hours):
    """Alerted orders from all distinct valid events."""
    present, found = max(e["event_time"] for e in events), {}
    for order in {e["order_id"] for e in events}:
        theirs = [e for e in events if e["order_id"] == order]
        bought = [e for e in theirs if e["event_type"] == "order_purchased"]
        if bought:
            first = min(bought, key=lambda e: (e["event_time"], e["event_id"]))
            due = first["event_time"] + dt.timedelta(hours=hours)
            later = min((e["event_time"] for e in theirs if e["event_type"] != "order_purchased"), default=None)
            if due < present and (later is None or later > due):
                found[order] = (first["event_time"], due, (first["items_value"] or 0) + (first["freight_value"] or 0), later)
    return found
