"""The intermediate and mart models worked out row by row in plain Python, to compare Spark results with."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq

SINCE = date(2020, 1, 1)
LOADED_AT = datetime(2025, 8, 1, tzinfo=timezone.utc)
CENT, MICRO, NOTHING = Decimal("0.01"), Decimal("0.000001"), Decimal("0.00")
CUSTOMER = ("customer_id", "first_name", "last_name", "email", "registration_date", "customer_status")
METRICS = {
    "total_orders": pa.int64(), "completed_orders": pa.int64(), "cancelled_orders": pa.int64(),
    "total_spent": pa.decimal128(28, 2), "avg_order_value": pa.decimal128(22, 6),
    "first_order_date": pa.date32(), "last_order_date": pa.date32(),
    "customer_lifetime_days": pa.int32(), "days_to_first_order": pa.int32(),
}
CUSTOMER_TYPES = dict(zip(CUSTOMER, (pa.int64(), pa.string(), pa.string(), pa.string(), pa.date32(), pa.string())))
LABELS = dict.fromkeys(("customer_segment", "order_frequency_segment", "customer_tenure_segment"), pa.string())
MONEY, DAY = pa.decimal128(18, 2), pa.int32()
FACT = {
    "order_id": pa.int64(), "customer_id": pa.int64(), "order_date": pa.date32(), "order_status": pa.string(),
    "total_amount": MONEY, "currency": pa.string(), "payment_method": pa.string(), "first_name": pa.string(),
    "last_name": pa.string(), "email": pa.string(), "customer_registration_date": pa.date32(), "customer_status": pa.string(),
    "order_year": DAY, "order_quarter": DAY, "order_month": DAY, "order_day_of_week": DAY, "revenue": MONEY,
    "cancelled_amount": MONEY, "created_at": pa.timestamp("us"), "updated_at": pa.timestamp("us"), "loaded_at": pa.timestamp("us", "UTC"),
}


def shout(text):
    return None if text is None else text.strip(" ").upper()


def band(value, limits, rest):
    return next((label for least, label in limits if value is not None and value >= least), rest)


def staged_customers(rows):
    for r in rows:
        if r["registration_date"] and r["registration_date"] >= SINCE and re.search(r"(?s)@.*\.", r["email"] or ""):
            yield (r["customer_id"], shout(r["first_name"]), shout(r["last_name"]), r["email"].strip(" ").lower(), r["registration_date"], r["status"])


def staged_orders(rows):
    for r in rows:
        placed, amount = r["order_date"], r["total_amount"]
        if placed and placed.date() >= SINCE and r["customer_id"] is not None and amount is not None and amount >= 0:
            cleaned = {"order_date": placed.date(), "order_status": shout(r["order_status"]), "currency": shout(r["currency"])}
            yield r | cleaned | {"total_amount": amount.quantize(CENT, ROUND_HALF_UP)}


def lifetime(customer, copies, orders):
    """One row of metrics; each copy of the customer row counts every order once."""
    row = dict(zip(CUSTOMER, customer)) | dict.fromkeys(METRICS)
    statuses = [o["order_status"] for o in orders]
    row |= {"total_orders": len({o["order_id"] for o in orders})}
    row |= {f"{s.lower()}_orders": copies * statuses.count(s) for s in ("COMPLETED", "CANCELLED")}
    if orders:
        spent = sum(o["total_amount"] for o in orders)
        first, last = min(o["order_date"] for o in orders), max(o["order_date"] for o in orders)
        row |= {"total_spent": copies * spent, "avg_order_value": (spent / len(orders)).quantize(MICRO, ROUND_HALF_UP)}
        row |= {"first_order_date": first, "last_order_date": last, "customer_lifetime_days": (last - first).days}
        row["days_to_first_order"] = (first - row["registration_date"]).days
    return row


def labelled(row):
    spend = band(row["total_spent"], [(10_000, "VIP"), (5_000, "Premium"), (1_000, "Standard")], "New")
    often = band(row["total_orders"], [(20, "High Frequency"), (10, "Medium Frequency"), (1, "Low Frequency")], "No Orders")
    long = band(row["customer_lifetime_days"], [(365, "Long-term"), (180, "Medium-term"), (30, "Short-term")], "New")
    return row | dict(zip(LABELS, (spend, often, long)))


def fact_row(order, customer):
    day, status, amount = order["order_date"], order["order_status"], order["total_amount"]
    person = dict(zip(("customer_id", "first_name", "last_name", "email", "customer_registration_date", "customer_status"), customer))
    calendar = {"order_year": day.year, "order_quarter": (day.month + 2) // 3, "order_month": day.month, "order_day_of_week": day.isoweekday() % 7}
    money = {"revenue": amount if status == "COMPLETED" else NOTHING, "cancelled_amount": amount if status == "CANCELLED" else NOTHING}
    return order | person | calendar | money | {"loaded_at": LOADED_AT}


def models(customers, orders):
    """``(dimension rows, fact rows)``; the dimension has all columns of the metrics per customer."""
    copies, placed = defaultdict(int), defaultdict(list)
    for c in staged_customers(customers):
        copies[c] += 1
    for o in staged_orders(orders):
        placed[o["customer_id"]].append(o)
    dimension = [labelled(lifetime(c, n, placed[c[0]])) for c, n in copies.items()]
    return dimension, [fact_row(o, c) for c, n in copies.items() for o in placed[c[0]] for _ in range(n)]


def as_table(rows, types):
    return pa.Table.from_pydict({c: [r[c] for r in rows] for c in types}, pa.schema(types.items()))


@lru_cache(maxsize=4)
def model_tables(data_dir: str) -> dict[str, pa.Table]:
    """The models over the raw tables of a folder, and the dimension as it was at the end of 2024."""
    customers, orders = (pq.read_table(f"{data_dir}/raw_{name}.parquet").to_pylist() for name in ("customers", "orders"))
    dimension, fact = models(customers, orders)
    before, _ = models(customers, [o for o in orders if o["order_date"] and o["order_date"].date() <= date(2024, 12, 31)])
    metrics = CUSTOMER_TYPES | METRICS
    return {
        "int_customer_orders": as_table(dimension, metrics),
        "dim_customers": as_table(dimension, metrics | LABELS),
        "before_dim_customers": as_table(before, metrics | LABELS),
        "fct_orders": as_table(fact, FACT),
    }
