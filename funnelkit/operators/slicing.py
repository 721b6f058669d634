"""Slicers and the joins that carry a session selection to the other tables.

A dashboard slicer filters sessions; orders, items and pageviews follow their
session, not their own dates (an order placed after midnight belongs to its
session's day).  Children are filtered with semi joins on the session ids, so
each child row appears once however many rows its session has, and the
calendar and hour lookups (fixed, small sizes) are broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.dimensions import dim_hour
from funnelkit.operators.facts import profit
from funnelkit.operators.hub import SESSION_ID
from funnelkit.operators.revenue import distinct_products


def filter_sessions(
    rollup: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    devices: Iterable[str] | None = None,
    sources: Iterable[str] | None = None,
) -> DataFrame:
    """Sessions in a date range (both ends included), for devices and channels.

    Each argument left as None does not filter.  Devices compare lower-cased.
    Rows with a null value in a filtered column are out.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("session_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("session_date") <= F.lit(end).cast("date"))
    if devices is not None:
        cond = cond & F.lower("device_type").isin([d.lower() for d in devices])
    if sources is not None:
        cond = cond & F.col("traffic_source_type").isin(list(sources))
    return rollup.where(cond)


def slice_orders(orders: DataFrame, sliced_sessions: DataFrame) -> DataFrame:
    """Raw order rows of the sliced sessions (repeats kept), for drill-through."""
    ids = sliced_sessions.select(SESSION_ID)
    return orders.join(ids, SESSION_ID, "left_semi").select(
        "order_id",
        SESSION_ID,
        F.col("created_at").alias("order_created_at"),
        F.col("price_usd").alias("order_revenue_usd"),
        profit("price_usd", "cogs_usd").alias("order_profit_usd"),
    )


def slice_order_items(
    items: DataFrame, orders: DataFrame, sliced_sessions: DataFrame
) -> DataFrame:
    """Raw order lines of the sliced sessions' orders (repeats kept), for drill-through."""
    known = orders.join(sliced_sessions.select(SESSION_ID), SESSION_ID, "left_semi")
    return items.join(known.select("order_id"), "order_id", "left_semi").select(
        "order_item_id",
        "order_id",
        "product_id",
        "is_primary_item",
        F.col("created_at").alias("order_item_created_at"),
        F.col("price_usd").alias("item_revenue_usd"),
        profit("price_usd", "cogs_usd").alias("item_profit_usd"),
    )


def session_pageviews(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Pageviews of the given sessions, each pageview row once."""
    return pageviews.join(sessions.select(SESSION_ID), SESSION_ID, "left_semi")


def slice_star(
    sliced_sessions: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    pageviews: DataFrame,
) -> dict[str, DataFrame]:
    """Carry a session slice down to pageviews, orders and order items."""
    ids = sliced_sessions.select(SESSION_ID)
    sliced_orders = orders.join(ids, SESSION_ID, "left_semi")
    order_ids = sliced_orders.where(F.col("order_id").isNotNull()).select("order_id")
    return {
        "sessions": sliced_sessions,
        "pageviews": session_pageviews(sliced_sessions, pageviews),
        "orders": sliced_orders,
        "order_items": items.join(order_ids, "order_id", "left_semi"),
    }


def session_orders(rollup: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows of known sessions with the session's date and channel."""
    sessions = rollup.select(SESSION_ID, "session_date", "traffic_source_type")
    return orders.join(sessions, SESSION_ID, "inner").select(
        "order_id",
        SESSION_ID,
        "session_date",
        "traffic_source_type",
        F.col("created_at").alias("order_created_at"),
        F.col("price_usd").alias("order_revenue_usd"),
    )


def order_lines_with_product(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows of known orders with product name, revenue, cost and profit."""
    known = orders.where(F.col("order_id").isNotNull()).select("order_id")
    lines = items.join(known, "order_id", "left_semi")
    return lines.join(distinct_products(products), "product_id", "left").select(
        "order_item_id",
        "order_id",
        "product_id",
        "product_name",
        "is_primary_item",
        F.col("price_usd").alias("item_revenue_usd"),
        F.col("cogs_usd").alias("item_cogs_usd"),
        profit("price_usd", "cogs_usd").alias("item_profit_usd"),
    )


def with_calendar_hour(
    rollup: DataFrame, calendar: DataFrame, hours: DataFrame | None = None
) -> DataFrame:
    """Sessions with their calendar attributes and period of the day.

    The calendar (five years of days) and the 24-hour lookup have fixed sizes,
    so both are broadcast and the sessions are never shuffled.
    """
    spark = rollup.sparkSession
    hours = hours if hours is not None else dim_hour(spark)
    cal = calendar.select(
        F.col("full_date").alias("session_date"),
        "date_key",
        "day_name",
        "day_sort_order",
        "is_weekend",
    )
    hr = hours.select(F.col("hour").alias("session_hour"), "hour_period")
    return (
        rollup.select(SESSION_ID, "session_date", "session_hour")
        .join(F.broadcast(cal), "session_date", "left")
        .join(F.broadcast(hr), "session_hour", "left")
        .select(
            SESSION_ID,
            "session_date",
            "date_key",
            "day_name",
            "day_sort_order",
            "is_weekend",
            "session_hour",
            "hour_period",
        )
    )
