"""Small hand-made source tables for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

LOADED = dt.datetime(2024, 1, 1)


def order(oid, purchased, status="delivered", delivered=None, estimated="2021-02-01 00:00:00", approved=None,
          carrier=None, customer=None):
    return {"order_id": oid, "customer_id": customer or f"c-{oid}", "order_status": status,
            "order_purchase_timestamp": purchased, "order_approved_at": approved,
            "order_delivered_carrier_date": carrier, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated}


def customer(cid, person, zip_code="01310", city="sao paulo", state="SP"):
    return {"customer_id": cid, "customer_unique_id": person, "customer_zip_code_prefix": zip_code,
            "customer_city": city, "customer_state": state}


def item(oid, n, price, product="p1", seller="s1", freight="1.00"):
    return {"order_id": oid, "order_item_id": str(n), "product_id": product, "seller_id": seller,
            "shipping_limit_date": "2021-01-10 00:00:00", "price": price, "freight_value": freight}


def product(pid, category="cat"):
    return {"product_id": pid, "product_category_name": category, "product_length_cm": "10",
            "product_height_cm": "2", "product_width_cm": "3"}


def review(rid, oid, score, answered, created="2021-01-20 00:00:00"):
    return {"review_id": rid, "order_id": oid, "review_score": score, "review_creation_date": created,
            "review_answer_timestamp": answered}


def payment(oid, seq, value, kind="credit_card"):
    return {"order_id": oid, "payment_sequential": str(seq), "payment_type": kind, "payment_installments": "1",
            "payment_value": value}
