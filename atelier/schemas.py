"""Declared schemas of the feeds, the warehouse, the report and the load log.

Every table is read with its declared ``StructType`` so that a feed whose column
types drift is caught before it is loaded, and so that Spark never infers types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
PRICE = T.DecimalType(15, 2)


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


# The four record groups shared by all feeds, in canonical order.
ORDER_GROUP = _fields(
    ("order_id", LONG),
    ("order_created_date", DATE),
    ("order_completion_date", DATE),
    ("order_status", STRING),
)
CRAFTSMAN_GROUP = _fields(
    ("craftsman_id", LONG),
    ("craftsman_name", STRING),
    ("craftsman_address", STRING),
    ("craftsman_birthday", DATE),
    ("craftsman_email", STRING),
)
PRODUCT_GROUP = _fields(
    ("product_id", LONG),
    ("product_name", STRING),
    ("product_description", STRING),
    ("product_type", STRING),
    ("product_price", PRICE),
)
CUSTOMER_GROUP = _fields(
    ("customer_id", LONG),
    ("customer_name", STRING),
    ("customer_address", STRING),
    ("customer_birthday", DATE),
    ("customer_email", STRING),
)

CANONICAL = T.StructType(ORDER_GROUP + CRAFTSMAN_GROUP + PRODUCT_GROUP + CUSTOMER_GROUP)
CANONICAL_COLUMNS = [f.name for f in CANONICAL.fields]


def _pick(group: list[T.StructField], *names: str) -> list[T.StructField]:
    by_name = {f.name: f for f in group}
    return [by_name[n] for n in names]


# Raw feed tables, by table name.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "craft_market_wide": CANONICAL,
    "craft_market_masters_products": T.StructType(CRAFTSMAN_GROUP + PRODUCT_GROUP),
    "craft_market_orders_customers": T.StructType(
        ORDER_GROUP + _pick(CRAFTSMAN_GROUP, "craftsman_id") + _pick(PRODUCT_GROUP, "product_id") + CUSTOMER_GROUP
    ),
    "craft_market_orders": T.StructType(
        ORDER_GROUP + PRODUCT_GROUP + _pick(CRAFTSMAN_GROUP, "craftsman_id") + _pick(CUSTOMER_GROUP, "customer_id")
    ),
    "craft_market_craftsmans": T.StructType(CRAFTSMAN_GROUP),
    "craft_market_customers": T.StructType(CUSTOMER_GROUP),
    "craft_products_orders": T.StructType(
        ORDER_GROUP + CRAFTSMAN_GROUP + PRODUCT_GROUP + _pick(CUSTOMER_GROUP, "customer_id")
    ),
    "external_customers": T.StructType(CUSTOMER_GROUP),
}
FEED_TABLES = list(FEED_SCHEMAS)

_STAMP = [T.StructField("load_dttm", TIMESTAMP, True)]

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "d_craftsman": T.StructType(CRAFTSMAN_GROUP + _STAMP),
    "d_product": T.StructType(PRODUCT_GROUP + _STAMP),
    "d_customer": T.StructType(CUSTOMER_GROUP + _STAMP),
    "f_order": T.StructType(
        _pick(ORDER_GROUP, "order_id")
        + [
            T.StructField("product_id", LONG, True),
            T.StructField("craftsman_id", LONG, True),
            T.StructField("customer_id", LONG, True),
        ]
        + _pick(ORDER_GROUP, "order_created_date", "order_completion_date", "order_status")
        + _STAMP
    ),
}
WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)

REPORT = T.StructType(
    [
        T.StructField("id", LONG, False),
        T.StructField("customer_id", LONG, False),
        T.StructField("customer_name", STRING, False),
        T.StructField("customer_address", STRING, False),
        T.StructField("customer_birthday", DATE, False),
        T.StructField("customer_email", STRING, False),
        T.StructField("customer_ltv", T.DecimalType(15, 2), False),
        T.StructField("platform_income_month", T.DecimalType(15, 2), False),
        T.StructField("count_month_orders", LONG, False),
        T.StructField("avg_month_price_order", T.DecimalType(10, 2), False),
        T.StructField("median_month_order_lead_time_days", T.ShortType(), True),
        T.StructField("top_month_product_category", STRING, True),
        T.StructField("top_craftsman_id", LONG, True),
        T.StructField("count_month_order_created", LONG, False),
        T.StructField("count_month_order_in_progress", LONG, False),
        T.StructField("count_month_order_delivery", LONG, False),
        T.StructField("count_month_order_done", LONG, False),
        T.StructField("count_month_order_not_done", LONG, False),
        T.StructField("report_period", DATE, False),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]
REPORT_VALUE_COLUMNS = [c for c in REPORT_COLUMNS if c != "id"]
REPORT_KEY = ["customer_id", "report_period"]

LOAD_LOG = T.StructType(
    [
        T.StructField("id", LONG, False),
        T.StructField("load_dttm", TIMESTAMP, False),
    ]
)

# Natural keys and the attributes a type-1 upsert overwrites, per dimension.
DIMENSIONS = {
    "d_craftsman": {
        "id": "craftsman_id",
        "keys": ["craftsman_name", "craftsman_email"],
        "updates": ["craftsman_address", "craftsman_birthday"],
    },
    "d_product": {
        "id": "product_id",
        "keys": ["product_name", "product_description", "product_price"],
        "updates": ["product_type"],
    },
    "d_customer": {
        "id": "customer_id",
        "keys": ["customer_name", "customer_email"],
        "updates": ["customer_address", "customer_birthday"],
    },
}

FACT_KEYS = ["product_id", "craftsman_id", "customer_id", "order_created_date"]
FACT_UPDATES = ["order_completion_date", "order_status"]

# Order statuses the report counts, each matched exactly.
KNOWN_STATUSES = ["created", "in progress", "delivery", "done"]
