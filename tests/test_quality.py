"""Product and seller dimensions, and quality checks that fail, each worked out by hand."""

import datetime as dt
import hashlib
from decimal import Decimal

import tiny

from marketlake.plans import quality
from marketlake.streaming.checks import event_reconciliation, order_state_reconciliation

md5 = lambda text: hashlib.md5(text.encode()).hexdigest()


def test_quality_summary_and_report_count_by_rule(spark):
    issues = spark.createDataFrame([("order", "r2", "1"), ("order", "r1", "1"), ("order", "r1", "2"), ("seller", "r0", "s")],
                                   "entity string, rule string, record_id string")
    now = dt.datetime(2024, 1, 1)
    summary = quality.quality_summary(issues, now)
    assert [tuple(r)[:3] for r in summary.collect()] == [("order", "r1", 2), ("order", "r2", 1), ("seller", "r0", 1)]
    assert len({r["measured_at"] for r in summary.collect()}) == 1
    assert [tuple(r) for r in quality.quality_report(summary, spark.range(7)).collect()] == [("r0", 1, 7), ("r1", 2, 7), ("r2", 1, 7)]
    assert quality.quality_report(quality.quality_summary(issues.limit(0), now), spark.range(7)).count() == 0


def test_shares_must_add_up_to_one(spark):
    shares = [("2021-01-01", "0.5000"), ("2021-01-01", "0.4900"), ("2021-02-01", "0.9899"), ("2021-03-01", "1.0101")]
    df = spark.createDataFrame(shares, "m string, s string").selectExpr("date(m) AS month_start", "CAST(s AS decimal(5,4)) AS gmv_share")
    assert {tuple(r) for r in quality.share_sum_check(df).collect()} == {
        (dt.date(2021, 2, 1), Decimal("0.9899")), (dt.date(2021, 3, 1), Decimal("1.0101"))}


def test_payment_mismatches_warn_above_one_percent(spark):
    def rate(wrong, right):
        rows = [(False, True)] * wrong + [(False, False)] * right + [(True, True)] * 5  # orders without items do not count
        return tuple(quality.payment_mismatch_rate(spark.createDataFrame(rows, "dq_no_items boolean, dq_payment_mismatch boolean")).first())
    assert rate(1, 99) == (100, 1, Decimal("0.01"), False)
    assert rate(1, 98) == (99, 1, Decimal("0.0101"), True)
    assert rate(0, 0) == (0, 0, None, False)


def test_lost_and_repeated_events_are_reported(spark):
    parsed = spark.createDataFrame([("e1", "m1", None), ("e1", "m1", None), ("e2", "m2", None), (None, "{}", "malformed_json"), (None, "{}", "malformed_json")],
                                   "event_id string, value string, reject_reason string")
    events = lambda *ids: spark.createDataFrame([(i,) for i in ids], "event_id string")
    kept = spark.createDataFrame([("malformed_json",)], "reason string")
    found = lambda *args: {r["check"]: (r["expected"], r["actual"], r["ok"]) for r in event_reconciliation(parsed, *args).collect()}
    right = found(events("e1", "e2"), kept)
    assert right == {"events_stored": (2, 2, True), "event_ids_distinct": (2, 2, True), "quarantined": (1, 1, True),
                     "quarantined:malformed_json": (1, 1, True)}
    wrong = found(events("e1", "e1", "e2"), kept.limit(0))
    assert wrong == {"events_stored": (2, 3, False), "event_ids_distinct": (3, 2, False), "quarantined": (1, 0, False),
                     "quarantined:malformed_json": (1, 0, False)}


def test_stale_order_states_are_reported(spark):
    now = dt.datetime(2021, 1, 1)
    events = spark.createDataFrame(
        [("a", "order_purchased", now, 0), ("a", "order_shipped", now, 1), ("b", "order_purchased", now, 0), ("c", "order_purchased", now, 0)],
        "order_id string, event_type string, event_time timestamp, batch_id bigint")
    state = spark.createDataFrame([("a", "order_purchased"), ("b", "order_purchased"), ("d", "order_shipped")], "order_id string, current_stage string")
    assert {tuple(r) for r in order_state_reconciliation(state, events).collect()} == {
        ("a", "order_purchased", "order_shipped"), ("c", None, "order_purchased"), ("d", "order_shipped", None)}
