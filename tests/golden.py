"""A small hand-worked customer and order history (made up for the tests)."""

from datetime import date, datetime
from decimal import Decimal

from ledgerloom.schemas import RAW_CUSTOMERS, RAW_ORDERS

TS = datetime(2024, 1, 1, 0, 0, 0)


def customers_rows():
    def c(cid, first, email, phone, reg):
        return (cid, first, "Lee", email, phone, reg, "Active", TS, TS)

    return [
        c(1, " ann ", " Ann@Example.COM ", "+1 (202) 555-0101", date(2020, 1, 1)),
        c(2, "Bo", "bo@example.com", "n/a", date(2024, 2, 10)),
        c(3, "Cy", "@.", None, date(2021, 6, 1)),
        c(4, "Di", "di@example.com", None, date(2019, 12, 31)),
        c(5, "Ed", "ed.po@example", None, date(2022, 1, 1)),
        c(6, "Fa", None, None, date(2022, 1, 1)),
    ]


def orders_rows():
    def o(oid, cid, when, status, amount):
        amt = None if amount is None else Decimal(amount)
        return (oid, cid, when, status, amt, "usd", "card", "1 Main St", TS, TS)

    return [
        o(101, 1, datetime(2023, 1, 7, 9, 30), " completed ", "9000"),
        o(102, 1, datetime(2024, 1, 7, 23, 59), "Cancelled", "899.995"),
        o(103, 1, datetime(2024, 1, 7, 10, 0), "COMPLETED", "100"),
        o(104, 2, datetime(2024, 1, 7, 8, 0), "completed", "1000"),
        o(105, 2, datetime(2024, 2, 6, 8, 0), None, "0"),
        o(106, 4, datetime(2024, 1, 8, 8, 0), "COMPLETED", "50"),
        o(107, None, datetime(2024, 1, 8, 8, 0), "COMPLETED", "10"),
        o(108, 1, datetime(2019, 12, 31, 23, 59), "COMPLETED", "10"),
        o(109, 1, datetime(2024, 1, 9, 8, 0), "COMPLETED", "-0.004"),
        o(110, 1, datetime(2024, 1, 9, 8, 0), "COMPLETED", None),
        o(111, 1, None, "COMPLETED", "10"),
    ]


def frames(spark, drop_orders=(), extra_orders=(), extra_customers=()):
    customers = spark.createDataFrame(customers_rows() + list(extra_customers), RAW_CUSTOMERS)
    orders = [r for r in orders_rows() if r[0] not in drop_orders] + list(extra_orders)
    return customers, spark.createDataFrame(orders, RAW_ORDERS)
