"""Small source extracts with the defects a load must handle. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from ledgerloom.plans.star import Sources
from ledgerloom.sources.tables import SCHEMAS

T = dt.datetime
D = dt.date

CUSTOMERS = [
    (1, "  Ann Lee ", "ANN@X.EXAMPLE", "Oslo", "Norland", T(2024, 1, 1)),
    (2, "Bo Chan", "bo@x.example", "Rome", "Tirelia", T(2024, 1, 1)),
    (2, "Bo Chan", "bo@x.example", "Rome", "Tirelia", T(2024, 1, 1)),          # exact repeat
    (2, "Bo Chan", "bo@x.example", "Milan", "Tirelia", T(2024, 6, 1)),         # moves
    (2, "Bo Chan", "bo@x.example", "Milan", "Tirelia", T(2024, 7, 1)),         # no change
    (2, "Bo Chan", "bo@x.example", "Rome", "Tirelia", T(2024, 9, 1)),          # moves back
    (3, "Cy Dee", "", None, None, T(2024, 2, 1)),                               # empty email
    (3, "Cy Dee", "cy@x.example", "Lima", None, T(2024, 2, 1)),                 # same time, other values
    (4, "Di\tEve", None, "Kyiv", "Sarnia", T(2024, 3, 1)),
    (4, "Di\tEve", None, None, "Sarnia", T(2024, 8, 1)),                        # city becomes null
]
PRODUCTS = [
    (10, " Lamp ", "home & kitchen ", "Lux", 30.0, True, T(2023, 1, 1)),
    (10, "Lamp", "Home & Kitchen", "Lux", 35.0, True, T(2024, 5, 1)),          # later price
    (11, "Desk", None, None, None, None, T(2023, 1, 1)),
    (12, "Bag", "grocery", "Veltra", 0.5, True, T(2023, 1, 1)),
]
STORES = [
    (100, " North Hall", "north", "Oslo", T(2023, 1, 1)),
    (100, "North Hall", "West", "Oslo", T(2024, 1, 1)),                        # later region ignored
    (101, "South Mart", None, "Rome", T(2023, 1, 1)),
]
ORDERS = [
    # order_id, customer, product, store, date, qty, amount, status, type, updated_at, batch_date
    (1000, 1, 10, 100, "2024-03-01", "2", "60.00", "Completed", "sale", T(2024, 3, 1, 9), D(2024, 3, 2)),
    (1001, 2, 11, 101, "05/06/2024", "1", "120.50", " COMPLETED ", "SALE", T(2024, 6, 5, 9), D(2024, 6, 6)),
    (1002, 2, 12, 100, "2024/08/10", "3.0", "1.50", "pending", None, T(2024, 8, 10, 9), D(2024, 8, 11)),
    (1002, 2, 12, 100, "2024/08/10", "3.0", "1.50", "Completed", None, T(2024, 8, 20, 9), D(2024, 8, 21)),  # later status
    (1003, 3, 10, 101, "not-a-date", "1", "10.00", "Completed", "sale", T(2024, 4, 1), D(2024, 4, 2)),
    (1003, 3, 10, 101, "not-a-date", "1", "10.00", "Completed", "sale", T(2024, 4, 1), D(2024, 4, 2)),  # repeat
    (1004, 4, 10, 100, "2024-04-02", None, "15.00", "Completed", "sale", T(2024, 4, 2), D(2024, 4, 3)),
    (1005, 99, 10, 100, "2024-04-03", "1", "15.00", "Completed", "sale", T(2024, 4, 3), D(2024, 4, 4)),
    (1006, 1, 77, 100, "2024-04-04", "1", "15.00", "Completed", "sale", T(2024, 4, 4), D(2024, 4, 5)),
    (1007, 1, 10, 555, "2024-04-05", "1", "15.00", "Completed", "sale", T(2024, 4, 5), D(2024, 4, 6)),
    (1008, 1, 10, 100, "2024-04-06", "1", "-15.00", "Returned", "refund", T(2024, 4, 6), D(2024, 4, 7)),
    (1009, 1, 10, 100, "2024-04-07", "1", "1,234.50", "Completed", "sale", T(2024, 4, 7), D(2024, 4, 8)),
    (1010, None, 10, 100, "2031-02-31", "two", None, None, None, T(2024, 4, 8), D(2024, 4, 9)),     # two defects
    (1011, 4, 12, 101, "2024-02-29", "1", "0.00", "Cancelled", "sale", T(2024, 2, 29), D(2024, 5, 1)),  # late delivery
    (1012, 2, 10, 100, "2024-02-10", "1", "40.00", "Completed", "sale", T(2024, 2, 10), D(2024, 2, 11)),  # old version time
]
LINES = [
    (1000, 1, 10, 2, 30.00), (1000, 2, 12, 1, 0.50), (1000, 2, 12, 1, 0.50),   # repeat line
    (1001, 1, 11, 1, 120.50), (1001, 2, 10, 0, 35.00), (1001, 3, 10, None, 35.00),
    (1002, 1, 12, 3, 0.50), (1012, 1, 10, 1, None), (1012, 2, 10, 1, 40.00), (4242, 1, 10, 1, 1.00),
]


def sources(spark) -> Sources:
    return Sources(
        orders=spark.createDataFrame(ORDERS, SCHEMAS["src_orders"]),
        customers=spark.createDataFrame(CUSTOMERS, SCHEMAS["src_customers"]),
        products=spark.createDataFrame([r[:4] + (None if r[4] is None else Decimal(str(r[4])),) + r[5:]
                                         for r in PRODUCTS], SCHEMAS["src_products"]),
        stores=spark.createDataFrame(STORES, SCHEMAS["src_stores"]),
    )


def order_lines(spark):
    from decimal import Decimal

    rows = [r[:4] + (None if r[4] is None else Decimal(f"{r[4]:.2f}"),) for r in LINES]
    return spark.createDataFrame(rows, SCHEMAS["order_lines"])
