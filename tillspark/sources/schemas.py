"""Declared schemas of the raw sales extracts.

Every table is read with its schema spelled out here, never inferred: ids are
BIGINT, money DECIMAL(10,2), sale dates DATE and feed load times TIMESTAMP.
``MAX_LENGTH`` holds the declared maximum text lengths of the sales model and
``MANDATORY`` its NOT NULL columns.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "provinces": _schema(("province_id", LongType()), ("province_name", StringType()),
                         ("region_name", StringType())),
    "categories": _schema(("category_id", LongType()), ("category_name", StringType()),
                          ("gender", StringType()), ("merchandise", StringType())),
    "products": _schema(("product_id", LongType()), ("product_name", StringType()),
                        ("brand", StringType()), ("base_price", MONEY),
                        ("category_id", LongType())),
    "stores": _schema(("store_id", LongType()), ("province_id", LongType()),
                      ("address", StringType())),
    "price_changes": _schema(("product_id", LongType()), ("base_price", MONEY),
                             ("valid_from", TimestampType())),
    "shoppers": _schema(("customer_id", LongType()), ("first_name", StringType()),
                        ("last_name", StringType()), ("mail", StringType()),
                        ("phone", StringType()), ("has_card", BooleanType()),
                        ("province_id", LongType())),
    "receipts": _schema(("receipt_id", LongType()), ("sale_date", DateType()),
                        ("promo", BooleanType()), ("customer_id", LongType()),
                        ("store_id", LongType()), ("loaded_at", TimestampType())),
    "web_orders": _schema(("order_id", LongType()), ("sale_date", DateType()),
                          ("promo", BooleanType()), ("customer_id", LongType()),
                          ("loaded_at", TimestampType())),
    "store_lines": _schema(("receipt_id", LongType()), ("product_id", LongType()),
                           ("quantity", IntegerType()), ("loaded_at", TimestampType())),
    "web_lines": _schema(("order_id", LongType()), ("product_id", LongType()),
                         ("quantity", IntegerType()), ("loaded_at", TimestampType())),
}

TABLE_NAMES = tuple(SCHEMAS)

# Primary key (first column) of each table whose rows are unique by it.
ROW_ID = {
    "provinces": "province_id", "categories": "category_id", "products": "product_id",
    "stores": "store_id", "shoppers": "customer_id", "receipts": "receipt_id",
    "web_orders": "order_id",
}

# Declared maximum text lengths of the sales model, in characters.
MAX_LENGTH = {
    "provinces": {"province_name": 50, "region_name": 50},
    "categories": {"category_name": 50, "gender": 6, "merchandise": 50},
    "products": {"product_name": 100, "brand": 50},
    "stores": {"address": 100},
    "shoppers": {"first_name": 100, "last_name": 100, "mail": 50, "phone": 30},
}

# NOT NULL columns of the sales model (feed load times are not part of it).
MANDATORY = {
    "provinces": ["province_id", "province_name", "region_name"],
    "categories": ["category_id", "category_name", "gender", "merchandise"],
    "products": ["product_id", "product_name", "brand", "base_price", "category_id"],
    "stores": ["store_id", "province_id", "address"],
    "shoppers": ["customer_id", "first_name", "last_name", "mail", "phone", "has_card",
                 "province_id"],
    "receipts": ["receipt_id", "sale_date", "promo", "store_id"],
    "web_orders": ["order_id", "sale_date", "promo", "customer_id"],
    "store_lines": ["receipt_id", "product_id", "quantity"],
    "web_lines": ["order_id", "product_id", "quantity"],
}
