"""Table names and column layouts of the raw and star layers.

Raw tables mirror the six CSV files of a shop upload. Every column is nullable
and keys are documented but not enforced, so all checks in ``operators.quality``
treat repeats and nulls as data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw tables in CSV column order.  The first column is the (unenforced) key.
RAW_SCHEMAS: dict[str, str] = {
    "orders": (
        "order_id BIGINT, created_at TIMESTAMP_NTZ, website_session_id BIGINT, "
        "user_id BIGINT, primary_product_id BIGINT, items_purchased BIGINT, "
        "price_usd DECIMAL(10,2), cogs_usd DECIMAL(10,2)"
    ),
    "order_items": (
        "order_item_id BIGINT, created_at TIMESTAMP_NTZ, order_id BIGINT, "
        "product_id BIGINT, is_primary_item BIGINT, price_usd DECIMAL(10,2), "
        "cogs_usd DECIMAL(10,2)"
    ),
    "order_item_refunds": (
        "order_item_refund_id BIGINT, created_at TIMESTAMP_NTZ, order_item_id BIGINT, "
        "order_id BIGINT, refund_amount_usd DECIMAL(10,2)"
    ),
    "products": "product_id BIGINT, created_at TIMESTAMP_NTZ, product_name STRING",
    "website_sessions": (
        "website_session_id BIGINT, created_at TIMESTAMP_NTZ, user_id BIGINT, "
        "is_repeat_session BIGINT, utm_source STRING, utm_campaign STRING, "
        "utm_content STRING, device_type STRING, http_referer STRING"
    ),
    "website_pageviews": (
        "website_pageview_id BIGINT, created_at TIMESTAMP_NTZ, "
        "website_session_id BIGINT, pageview_url STRING"
    ),
}

# The six raw tables in the order the loader processes them.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Where a raw table is stored as Parquet under a different file name.  The
# orders table of the shop sits beside other datasets that already use the
# name ``orders``, so it is kept as ``web_orders``.
DEFAULT_STORAGE_NAMES: dict[str, str] = {
    "orders": "web_orders",
    "order_items": "order_items",
    "order_item_refunds": "order_item_refunds",
    "products": "products",
    "website_sessions": "website_sessions",
    "website_pageviews": "website_pageviews",
}

# CSV dialect per source file: "plain" is CRLF without a quote character,
# "quoted" is LF with optional double quotes and "" as an escaped quote.
CSV_DIALECTS: dict[str, str] = {
    "orders": "plain",
    "order_items": "plain",
    "order_item_refunds": "plain",
    "products": "plain",
    "website_sessions": "plain",
    "website_pageviews": "quoted",
}

# Star tables, in the order they are reported.
STAR_TABLES: tuple[str, ...] = (
    "dim_date",
    "dim_product",
    "fact_orders",
    "fact_order_items",
    "fact_pageviews",
    "fact_refunds",
    "fact_website_sessions",
)


def raw_struct(table: str) -> T.StructType:
    """The typed schema of a raw table."""
    return T.StructType.fromDDL(RAW_SCHEMAS[table])


def raw_string_struct(table: str) -> T.StructType:
    """The same columns, all as strings: the shape a CSV file is parsed into."""
    return T.StructType(
        [T.StructField(f.name, T.StringType(), True) for f in raw_struct(table).fields]
    )


def raw_columns(table: str) -> list[str]:
    return [f.name for f in raw_struct(table).fields]
