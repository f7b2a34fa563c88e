"""Small hand-built sales models for unit tests.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from revlens.sources import schemas
from revlens.sources.model import SalesModel

D = Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = schemas.TABLES[table]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def build_model(spark: SparkSession, **tables: list[dict]) -> SalesModel:
    """A model with the given rows; tables not given are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in schemas.TABLES}
    return SalesModel(spark, frames)


def base_tables() -> dict[str, list[dict]]:
    """One region with customers, a rep and a few products (made-up values)."""
    return {
        "sales_regions": [
            {"region_id": 1, "region_name": "North", "country": "India"},
            {"region_id": 2, "region_name": "South", "country": "India"},
        ],
        "products": [
            {"product_id": 10, "product_name": "Laptop", "category": "Electronics", "sub_category": "Computers",
             "unit_cost": D("45000.00"), "unit_price": D("72000.00")},
            {"product_id": 11, "product_name": "Desk", "category": "Furniture", "sub_category": None,
             "unit_cost": D("350.00"), "unit_price": D("799.00")},
            {"product_id": 12, "product_name": "Desk", "category": "Furniture", "sub_category": None,
             "unit_cost": D("300.00"), "unit_price": D("700.00")},
        ],
        "customers": [
            {"customer_id": 1, "customer_name": "Acme", "segment": "Corporate", "region_id": 1},
            {"customer_id": 2, "customer_name": "Bolt", "segment": "Consumer", "region_id": 2},
            {"customer_id": 3, "customer_name": "Nowhere", "segment": "Consumer", "region_id": None},
        ],
        "sales_reps": [
            {"rep_id": 100, "rep_name": "Asha", "region_id": 1, "target_amount": D("1000000.00")},
            {"rep_id": 101, "rep_name": "Ravi", "region_id": 2, "target_amount": None},
        ],
    }
