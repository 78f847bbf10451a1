"""A plain-Python, row-by-row statement of the retail rules, used as a brute-force reference in tests.

It runs on small tables only and shares no code with the library.
"""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

NA = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A",
      "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
NUM = re.compile(r"[ \t\n\x0b\x0c\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\x0c\r]*")
PROVINCES = {"chonburi": "Chonburi", "chon buri": "Chonburi", "ชลบุรี": "Chonburi", "bangkok": "Bangkok",
             "bkk": "Bangkok", "กรุงเทพฯ": "Bangkok", "rayong": "Rayong", "ระยอง": "Rayong",
             "chanthaburi": "Chanthaburi", "chantaburi": "Chanthaburi", "จันทบุรี": "Chanthaburi"}
DATE_RES = [
    (re.compile(r"\d{4}/\d{1,2}/\d{1,2}"), "%Y/%m/%d"),
    (re.compile(r"\d{4}-\d{1,2}-\d{1,2}"), "%Y-%m-%d"),
    (re.compile(r"\d{1,2}/\d{1,2}/\d{4}"), "%d/%m/%Y"),
    (re.compile(r"\d{1,2}-[A-Za-z]{3}-\d{4}"), "%d-%b-%Y"),
]


def na(v):
    return None if v is None or v in NA else v


def num(v):
    if v is None or not NUM.fullmatch(v):
        return None
    return float(v.strip(" \t\n\x0b\x0c\r"))


def date(v):
    if v is None:
        return None
    s = v.strip()
    for rx, fmt in DATE_RES:
        if rx.fullmatch(s):
            try:
                return datetime.datetime.strptime(s, fmt).date()
            except ValueError:
                continue
    return None


def cents(values) -> float:
    total = sum((Decimal(repr(v)).quantize(Decimal("1e-10"), ROUND_HALF_UP) for v in values if v is not None), Decimal(0))
    return float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))


def clean_customer(r):
    prov = na(r["province"])
    prov = PROVINCES.get(prov.strip().lower(), "Unknown") if prov is not None else "Unknown"
    email = na(r["email"])
    email = (email.strip() if email is not None else "") or "unknown@example.com"
    return (na(r["customer_id"]), na(r["name"]), prov, email)


def clean_product(r):
    cat = r["category"]["name"] if r["category"] is not None else None
    cat = "Unknown" if cat is None or cat in ("", "None") else cat
    price = r["pricing"]["price"] if r["pricing"] is not None else None
    return (r["product_id"], r["product_name"], cat, num(price.replace(",", "")) if price is not None else None)


def route(order, customer_ids, product_ids):
    qty, price, pct = num(na(order["qty"])), num(na(order["unit_price"])), num(na(order["discount_pct"]))
    d = date(na(order["order_date"]))
    status = na(order["status"])
    status = status.strip().lower() if status is not None else None
    valid = qty is not None and qty > 0 and price is not None and price > 0 and pct is not None and 0 <= pct <= 100 and d is not None
    cid, pid = na(order["customer_id"]), na(order["product_id"])
    if not valid:
        reason = "invalid_order_fields"
    elif status not in ("paid", "completed"):
        reason = "status_not_paid_or_completed"
    elif cid not in customer_ids:
        reason = "unknown_customer"
    elif pid not in product_ids:
        reason = "unknown_product"
    else:
        reason = None
    typed = (na(order["order_id"]), cid, pid, d, qty, price, pct, status)
    return typed, reason
