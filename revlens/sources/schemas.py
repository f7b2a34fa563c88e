"""Declared schemas of the sales tables and of the flat sales fact.

Tables are always read with these schemas, never with inferred types, so that
money stays an exact decimal and ids stay 64-bit on every source format.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TARGET_MONEY = T.DecimalType(12, 2)
DISCOUNT = T.DecimalType(4, 2)
# Every summed amount and every rounded ratio is returned at this type.
AMOUNT = T.DecimalType(38, 2)
# Unrounded measure totals (four places: quantity x price x (1 - discount)).
MEASURE = T.DecimalType(38, 4)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


SALES_REGIONS = _fields(
    ("region_id", T.LongType()),
    ("region_name", T.StringType()),
    ("country", T.StringType()),
)

PRODUCTS = _fields(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("unit_cost", MONEY),
    ("unit_price", MONEY),
)

SALES_REPS = _fields(
    ("rep_id", T.LongType()),
    ("rep_name", T.StringType()),
    ("region_id", T.LongType()),
    ("hire_date", T.DateType()),
    ("target_amount", TARGET_MONEY),
)

MONTHLY_TARGETS = _fields(
    ("target_id", T.LongType()),
    ("region_id", T.LongType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("target_revenue", TARGET_MONEY),
)

CUSTOMERS = _fields(
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("region_id", T.LongType()),
    ("city", T.StringType()),
    ("email", T.StringType()),
    ("joined_date", T.DateType()),
)

SALES_ORDERS = _fields(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("rep_id", T.LongType()),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("status", T.StringType()),
)

ORDER_ITEMS = _fields(
    ("item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount", DISCOUNT),
)

ORDER_REQUESTS = _fields(
    ("request_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("rep_id", T.LongType()),
    ("order_date", T.DateType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("discount", DISCOUNT),
    ("received_at", T.TimestampType()),
)

ORDER_STATUS_CHANGES = _fields(
    ("change_id", T.LongType()),
    ("order_id", T.LongType()),
    ("status", T.StringType()),
    ("ship_date", T.DateType()),
    ("changed_at", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "sales_regions": SALES_REGIONS,
    "products": PRODUCTS,
    "sales_reps": SALES_REPS,
    "monthly_targets": MONTHLY_TARGETS,
    "customers": CUSTOMERS,
    "sales_orders": SALES_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_requests": ORDER_REQUESTS,
    "order_status_changes": ORDER_STATUS_CHANGES,
}

# The seven tables of the normalised model (the two feeds are not part of it).
MODEL_TABLES = (
    "sales_regions",
    "products",
    "customers",
    "sales_reps",
    "sales_orders",
    "order_items",
    "monthly_targets",
)

SALES_FACT = _fields(
    ("item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("order_date", T.DateType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("month_name", T.StringType()),
    ("quarter", T.IntegerType()),
    ("status", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("city", T.StringType()),
    ("region_name", T.StringType()),
    ("rep_id", T.LongType()),
    ("rep_name", T.StringType()),
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount", DISCOUNT),
    ("unit_cost", MONEY),
    ("revenue", AMOUNT),
    ("cost", AMOUNT),
    ("profit", AMOUNT),
    ("margin_pct", AMOUNT),
)
