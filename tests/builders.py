"""Small hand-built sales tables for unit tests.

All names, mail addresses and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillspark.sources.schemas import SCHEMAS
from tillspark.sources.tables import SalesData

D = Decimal
T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def ts(days: float = 0, hours: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=days, hours=hours)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def dataset(spark: SparkSession, **tables: list[tuple]) -> SalesData:
    """A SalesData whose tables are the given rows (missing tables are empty)."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return SalesData(spark, "/nonexistent", frames)


def write_dataset(data: SalesData, folder: str) -> None:
    """Write every table of ``data`` as ``folder/<table>.parquet``."""
    for name in SCHEMAS:
        data.table(name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def sample_tables() -> dict[str, list[tuple]]:
    """A tiny but complete sales model with the tricky cases of the rules.

    Covers: products on both sides of the 50 / 100 price bounds, a price change,
    same-named products and provinces, an unknown product, a line without
    header, an anonymous receipt, a web shopper without card, a shopper with
    null card, re-sent copies, a correction, zero and null quantities.
    """
    return {
        "provinces": [(1, "Alfa", "North"), (2, "Beta", "North"), (3, "Alfa", "South"),
                      (4, "Gamma", "South")],
        "categories": [(1001, "Shirts", "uomo", "tops"), (1002, "Shoes", "donna", "footwear"),
                       (1003, "Empty", "unisex", "misc")],
        "products": [(2001, "Tee", "B1", D("49.99"), 1001),
                     (2002, "Tee", "B1", D("50.00"), 1001),
                     (2003, "Boot", "B2", D("99.99"), 1002),
                     (2004, "Coat", "B2", D("100.00"), 1002),
                     (2005, "Cheap", "B3", D("19.99"), 1001),
                     (2006, "Lost", "B3", D("70.00"), 1999)],
        "stores": [(3001, 1, "Main street 1"), (3002, 3, "Side road 2"), (3003, 9, "Nowhere 3")],
        "price_changes": [(2001, D("60.00"), ts(-1)), (2001, D("60.00"), ts(-1)),
                          (2003, D("120.00"), ts(5))],
        "shoppers": [(4001, "Name1", "Last1", "c1@example.com", "000 1", True, 2),
                     (4002, "Name2", "Last2", "c2@example.com", None, False, 4),
                     (4002, "Name2", "Last2", "c2@example.com", None, False, 4),
                     (4003, "Name3", None, None, "000 3", None, 1)],
        "receipts": [(5001, dt.date(2025, 3, 1), False, 4001, 3001, ts(0)),
                     (5002, dt.date(2025, 3, 2), True, None, 3002, ts(1)),
                     (5003, dt.date(2025, 3, 3), False, None, 3001, ts(2)),
                     (5004, dt.date(2025, 3, 3), None, 4001, 3003, ts(2))],
        "web_orders": [(6001, dt.date(2025, 3, 1), False, 4001, ts(0)),
                       (6002, dt.date(2025, 3, 9), False, 4002, ts(8)),
                       (6003, dt.date(2025, 4, 1), True, 4003, ts(31)),
                       (6004, None, False, 4999, ts(3))],
        "store_lines": [(5001, 2001, 2, ts(0, 1)), (5001, 2002, 1, ts(0, 1)),
                        (5001, 2003, 1, ts(0, 1)), (5001, 2004, 3, ts(0, 1)),
                        (5001, 2004, 3, ts(0, 1)),
                        (5002, 2005, 4, ts(1, 1)), (5002, 2099, 1, ts(1, 1)),
                        (5003, 2003, 1, ts(2, 1)), (5003, 2003, 5, ts(6)),
                        (5003, 2005, 0, ts(2, 1)), (5003, 2002, None, ts(2, 1)),
                        (5004, 2002, 2, ts(2, 1)), (5999, 2001, 1, ts(2, 1))],
        "web_lines": [(6001, 2002, 1, ts(0, 2)), (6001, 2004, 1, ts(0, 2)),
                      (6002, 2004, 2, ts(8, 1)), (6003, 2001, 1, ts(31, 1)),
                      (6003, 2006, 1, ts(31, 1)), (6004, 2002, 1, ts(3, 1)),
                      (6002, 2003, -1, ts(8, 1))],
    }
