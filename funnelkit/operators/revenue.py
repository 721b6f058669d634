"""Revenue, profit and refund reports.

Money stays in exact decimals end to end: sums of DECIMAL(10,2) are
DECIMAL(20,2) and differences one digit wider.  Identical raw rows are counted
once (an upload can repeat a row), while two differing rows that share an
order id both count, as the source system recorded them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import classify, dates
from funnelkit.functions.numeric import as_cents, pct, round_ratio
from funnelkit.operators.hub import SESSION_ID

MONEY = "decimal(20,2)"
WIDE_MONEY = "decimal(21,2)"


def _zero(dtype: str) -> Column:
    return F.lit(0).cast(dtype)


def _money_sum(c: str | Column, dtype: str = MONEY) -> Column:
    return F.coalesce(F.sum(c).cast(dtype), _zero(dtype))


def revenue_per_session(revenue: Column, sessions: Column) -> Column:
    """Revenue / sessions with two decimals, halves away from zero, exactly."""
    return round_ratio(as_cents(revenue), sessions.cast("decimal(38,0)") * 100)


def monthly_revenue_profit(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Order revenue, cost, profit and refunds per month of when each happened."""
    o = orders.distinct().where(F.col("created_at").isNotNull())
    both_set = F.col("price_usd").isNotNull() & F.col("cogs_usd").isNotNull()
    order_months = o.groupBy(dates.month_start("created_at").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        _money_sum("price_usd").alias("revenue_usd"),
        _money_sum("cogs_usd").alias("cogs_usd"),
        _money_sum(
            F.when(both_set, (F.col("price_usd") - F.col("cogs_usd")).cast("decimal(11,2)")),
            WIDE_MONEY,
        ).alias("profit_usd"),
    )
    r = refunds.distinct().where(F.col("created_at").isNotNull())
    refund_months = r.groupBy(dates.month_start("created_at").alias("month")).agg(
        F.count_distinct("order_item_refund_id").alias("refunds"),
        _money_sum("refund_amount_usd").alias("refund_usd"),
    )
    joined = order_months.join(refund_months, "month", "full_outer")
    revenue = F.coalesce("revenue_usd", _zero(MONEY))
    refund = F.coalesce("refund_usd", _zero(MONEY))
    return joined.select(
        "month",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        revenue.alias("revenue_usd"),
        F.coalesce("cogs_usd", _zero(MONEY)).alias("cogs_usd"),
        F.coalesce("profit_usd", _zero(WIDE_MONEY)).alias("profit_usd"),
        F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
        refund.alias("refund_usd"),
        (revenue - refund).cast(WIDE_MONEY).alias("net_revenue_usd"),
    ).orderBy("month")


def distinct_products(products: DataFrame) -> DataFrame:
    """One row per product id; of several names, the first by code point."""
    known = products.where(F.col("product_id").isNotNull())
    return known.groupBy("product_id").agg(F.min("product_name").alias("product_name"))


def product_refund_rates(items: DataFrame, refunds: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold, items refunded, refund rate and refunded amount per product."""
    product_ids = items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    sold = (
        items.where(F.col("product_id").isNotNull() & F.col("order_item_id").isNotNull())
        .select("product_id", "order_item_id")
        .distinct()
    )
    refunded = (
        refunds.distinct()
        .where(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id")
        .agg(F.sum("refund_amount_usd").alias("__refund"), F.count(F.lit(1)).alias("__refund_rows"))
    )
    per_item = sold.join(refunded, "order_item_id", "left")
    per_product = per_item.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.count("__refund_rows").alias("items_refunded"),
        _money_sum("__refund").alias("refund_usd"),
    )
    names = distinct_products(products)
    return (
        product_ids.join(per_product, "product_id", "left")
        .join(names, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
            F.coalesce("items_refunded", F.lit(0)).cast("bigint").alias("items_refunded"),
            pct("items_refunded", "items_sold").alias("refund_rate"),
            F.coalesce("refund_usd", _zero(MONEY)).alias("refund_usd"),
        )
    )


def _orders_by_session(orders: DataFrame) -> DataFrame:
    return (
        orders.distinct()
        .where(F.col(SESSION_ID).isNotNull())
        .select(SESSION_ID, "order_id", "price_usd")
    )


def revenue_by_source(rollup: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders, revenue and revenue per session per channel.

    Revenue is first summed per session (distinct order rows), joined to the
    hub on the session key and then grouped once, so the hub is read once.
    """
    per_session = (
        _orders_by_session(orders)
        .groupBy(SESSION_ID)
        .agg(F.sum("price_usd").alias("__revenue"))
    )
    joined = rollup.select(SESSION_ID, "traffic_source_type", "orders").join(
        per_session, SESSION_ID, "left"
    )
    grouped = joined.groupBy("traffic_source_type").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("orders").alias("orders"),
        F.sum("__revenue").cast(MONEY).alias("revenue_usd"),
    )
    rev = F.coalesce("revenue_usd", _zero(MONEY))
    return grouped.select(
        "traffic_source_type",
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        F.col("orders").cast("bigint").alias("orders"),
        rev.alias("revenue_usd"),
        revenue_per_session(rev, F.col("total_sessions")).alias("revenue_per_session"),
    )


def first_touch_sources(rollup: DataFrame) -> DataFrame:
    """Each user's channel of first contact: earliest session (nulls last), then lowest id."""
    key = F.struct(
        F.col("created_at").isNull().alias("t_null"),
        F.col("created_at").alias("t"),
        F.col(SESSION_ID).alias("id"),
        F.col("traffic_source_type").alias("source"),
    )
    return (
        rollup.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(key).alias("__first"))
        .select("user_id", F.col("__first.source").alias("first_touch_source"))
    )


def first_touch_revenue_by_source(rollup: DataFrame, orders: DataFrame) -> DataFrame:
    """Users, orders and revenue credited to each user's first-touch channel."""
    firsts = first_touch_sources(rollup)
    users = firsts.groupBy("first_touch_source").agg(F.count(F.lit(1)).alias("users"))
    session_user = rollup.where(F.col("user_id").isNotNull()).select(SESSION_ID, "user_id")
    credited = (
        _orders_by_session(orders)
        .join(session_user, SESSION_ID, "inner")
        .join(firsts, "user_id", "inner")
        .groupBy("first_touch_source")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("price_usd").cast(MONEY).alias("revenue_usd"),
        )
    )
    return users.join(credited, "first_touch_source", "left").select(
        "first_touch_source",
        F.col("users").cast("bigint").alias("users"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue_usd", _zero(MONEY)).alias("revenue_usd"),
    )


def product_cross_sell(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per primary product and other product: the share of its orders that hold the other too."""
    lines = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    primary = (
        lines.where(F.col("is_primary_item") == 1)
        .select("order_id", F.col("product_id").alias("primary_product_id"))
        .distinct()
    )
    others = lines.select("order_id", F.col("product_id").alias("other_product_id")).distinct()
    totals = primary.groupBy("primary_product_id").agg(F.count(F.lit(1)).alias("primary_orders"))
    pairs = (
        primary.join(others, "order_id")
        .where(F.col("primary_product_id") != F.col("other_product_id"))
        .groupBy("primary_product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("orders_with_other"))
    )
    names = distinct_products(products)
    result = pairs.join(totals, "primary_product_id")
    for side in ("primary", "other"):
        result = result.join(names.toDF(f"{side}_product_id", f"{side}_product_name"), f"{side}_product_id", "left")
    return result.select(
        "primary_product_id",
        "primary_product_name",
        "other_product_id",
        "other_product_name",
        "primary_orders",
        "orders_with_other",
        pct("orders_with_other", "primary_orders").alias("share_pct"),
    )


def channel_profitability(rollup: DataFrame, orders: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Advertising cost against sessions, orders and profit per month and channel.

    Orders count in the month and channel of their session.  Ad cost goes by
    the day of the clicks; a cost line without a source is ``other``, since it was paid for.
    """
    both_set = F.col("price_usd").isNotNull() & F.col("cogs_usd").isNotNull()
    earned = (
        orders.distinct()
        .where(F.col(SESSION_ID).isNotNull())
        .groupBy(SESSION_ID)
        .agg(
            F.sum("price_usd").alias("revenue"),
            F.sum(F.when(both_set, F.col("price_usd") - F.col("cogs_usd"))).alias("profit"),
        )
    )
    keys = ["month", "traffic_source_type"]
    visits = (
        rollup.where(F.col("session_date").isNotNull())
        .withColumnRenamed("session_month", "month")
        .join(earned, SESSION_ID, "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_sessions"), F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        )
    )
    paid = classify.traffic_source_type(referer=F.lit(None).cast("string"))
    spent = (
        ad_spend.distinct()
        .where(F.col("spend_date").isNotNull())
        .select(
            dates.month_start("spend_date").alias("month"),
            F.when(F.col("utm_source").isNull(), "other").otherwise(paid).alias("traffic_source_type"),
            "cost_usd",
        )
        .groupBy(*keys)
        .agg(F.sum("cost_usd").alias("cost"))
    )
    sessions, n_orders = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("total_sessions", "orders"))
    profit = F.coalesce("profit", F.lit(0)).cast(WIDE_MONEY)
    cost = F.coalesce("cost", F.lit(0)).cast(MONEY)
    return visits.join(spent, keys, "full_outer").select(
        *keys,
        sessions.alias("total_sessions"),
        n_orders.alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue_usd"),
        profit.alias("profit_usd"),
        cost.alias("ad_cost_usd"),
        (profit - cost).cast("decimal(22,2)").alias("profit_after_ads_usd"),
        revenue_per_session(cost, sessions).alias("cost_per_session"),
        revenue_per_session(cost, n_orders).alias("cost_per_order"),
    )
