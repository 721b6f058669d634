"""Fact tables of the star schema.

Each fact has exactly one row per raw row: nothing is filtered, joined or
deduplicated, so repeats and null keys pass through for the checks to see.
All but the pageview fact are narrow projections (no shuffle).  The pageview
fact numbers the hits of each session with ``number_within_groups``, which
keeps a crawler session with millions of hits from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import classify, dates
from funnelkit.functions.ranking import ROW_LIMIT, number_within_groups


def fact_website_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with date key, date, hour, lower-cased device and channel class."""
    ts = F.col("created_at")
    return sessions.select(
        "website_session_id",
        "user_id",
        dates.date_key(ts).alias("session_date_key"),
        "created_at",
        ts.cast("date").alias("session_date"),
        F.hour(ts).cast("int").alias("session_hour"),
        "is_repeat_session",
        F.lower("device_type").alias("device_type"),
        "utm_source",
        "utm_campaign",
        "utm_content",
        "http_referer",
        classify.traffic_source_type().alias("traffic_source_type"),
    )


def pageview_order() -> list:
    """Order of hits within a session: time ascending (nulls last), then id
    (nulls first), then URL (nulls last) so that hits equal in time and id
    still have a fixed order; only identical rows remain interchangeable."""
    return [
        F.asc_nulls_last("created_at"),
        F.asc_nulls_first("website_pageview_id"),
        F.asc_nulls_last("pageview_url"),
    ]


def pageview_attributes(pageviews: DataFrame, *more: str) -> DataFrame:
    """Pageviews with date key and page type, and any ``more`` columns as they are."""
    return pageviews.select(
        "website_pageview_id",
        "website_session_id",
        dates.date_key("created_at").alias("pageview_date_key"),
        F.col("created_at").alias("pageview_created_at"),
        "pageview_url",
        classify.page_type("pageview_url").alias("page_type"),
        *more,
    )


def fact_pageviews(pageviews: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Pageviews with date key, page type, position in the session and first-page flag."""
    numbered = number_within_groups(
        pageviews.select(
            "website_pageview_id", "created_at", "website_session_id", "pageview_url"
        ),
        key="website_session_id",
        order=pageview_order(),
        name="page_order",
        step=dates.second_number("created_at"),
        row_limit=row_limit,
    )
    return pageview_attributes(numbered, "page_order").withColumn(
        "is_first_pageview", (F.col("page_order") == 1).cast("int")
    )


def profit(price: str, cogs: str):
    """Exact difference of two DECIMAL(10,2) amounts: DECIMAL(11,2), null if either is."""
    return (F.col(price) - F.col(cogs)).cast("decimal(11,2)")


def fact_orders(orders: DataFrame) -> DataFrame:
    """Orders with date key, revenue and cost renamed, and exact profit."""
    return orders.select(
        "order_id",
        "website_session_id",
        "user_id",
        dates.date_key("created_at").alias("order_date_key"),
        F.col("created_at").alias("order_created_at"),
        "primary_product_id",
        "items_purchased",
        F.col("price_usd").alias("order_revenue_usd"),
        F.col("cogs_usd").alias("order_cogs_usd"),
        profit("price_usd", "cogs_usd").alias("order_profit_usd"),
    )


def fact_order_items(items: DataFrame) -> DataFrame:
    """Order lines with date key, revenue, cost and exact profit."""
    return items.select(
        "order_item_id",
        "order_id",
        "product_id",
        dates.date_key("created_at").alias("order_item_date_key"),
        F.col("created_at").alias("order_item_created_at"),
        "is_primary_item",
        F.col("price_usd").alias("item_revenue_usd"),
        F.col("cogs_usd").alias("item_cogs_usd"),
        profit("price_usd", "cogs_usd").alias("item_profit_usd"),
    )


def fact_refunds(refunds: DataFrame) -> DataFrame:
    """Refunds with date key and renamed time column; late refunds are kept."""
    return refunds.select(
        "order_item_refund_id",
        "order_item_id",
        "order_id",
        dates.date_key("created_at").alias("refund_date_key"),
        F.col("created_at").alias("refund_created_at"),
        "refund_amount_usd",
    )
