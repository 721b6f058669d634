"""Visitors over time: cohorts, profiles, and distinct counts from stored summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import dates
from funnelkit.functions.numeric import as_cents, pct, round_ratio
from funnelkit.operators.hub import SESSION_ID

MONEY = "decimal(20,2)"
#: Logarithm of the number of registers of a distinct-count sketch; 14 keeps the standard error under 1%.
SKETCH_SIZE = 14
EVERY_SOURCE = "all"
TRAILING_DAYS = (1, 7, 30)


def _money(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast(MONEY)


def session_revenue(orders: DataFrame) -> DataFrame:
    """Revenue of each session, identical order rows counted once."""
    rows = orders.distinct().where(F.col(SESSION_ID).isNotNull())
    return rows.groupBy(SESSION_ID).agg(F.sum("price_usd").alias("revenue"))


def visitor_cohorts(rollup: DataFrame, orders: DataFrame) -> DataFrame:
    """For visitors first seen in each month, who returned and what they had spent in every later month.

    Sessions are first reduced to one row per visitor and month, so that a
    visitor with very many sessions has at most one row a month to order.
    """
    visits = rollup.where(F.col("user_id").isNotNull() & F.col("session_date").isNotNull())
    active = (
        visits.join(session_revenue(orders), SESSION_ID, "left")
        .groupBy("user_id", F.col("session_month").alias("month"))
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months = active.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_visitors"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # One row for each pair of months at most, so one task can hold them all.
    last = F.max("month").over(Window.partitionBy(F.lit(0)))
    cohorts = months.withColumn("last_month", last).where("month = cohort_month")
    grid = cohorts.select(
        "cohort_month",
        F.col("active_visitors").alias("cohort_visitors"),
        F.explode(F.sequence("cohort_month", "last_month", F.expr("interval 1 month"))).alias("month"),
    )
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    filled = grid.join(months, ["cohort_month", "month"], "left").withColumn("revenue", _money("revenue"))
    filled = filled.withColumn("spent", F.sum("revenue").over(so_far))
    active_visitors = F.coalesce("active_visitors", F.lit(0)).cast("bigint")
    return filled.select(
        "cohort_month",
        dates.month_boundaries("cohort_month", "month").alias("months_since"),
        "cohort_visitors",
        active_visitors.alias("active_visitors"),
        pct(active_visitors, "cohort_visitors").alias("retention_pct"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.col("revenue").alias("revenue_usd"),
        round_ratio(as_cents("spent"), F.col("cohort_visitors").cast("decimal(38,0)") * 100).alias("revenue_per_visitor"),
    )


def visitor_profiles(rollup: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per visitor with visits, channels, orders, revenue and refunds."""
    visits = rollup.where(F.col("user_id").isNotNull())
    timed = F.col("created_at").isNotNull()
    first = F.struct((~timed).alias("untimed"), "created_at", SESSION_ID)
    last = F.struct(timed.alias("timed"), "created_at", SESSION_ID)
    seen = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.min_by("traffic_source_type", first).alias("first_source"),
        F.max_by("traffic_source_type", last).alias("last_source"),
    )
    bought = orders.distinct().drop("user_id").join(visits.select(SESSION_ID, "user_id"), SESSION_ID)
    spent = bought.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.sum("price_usd").alias("revenue"),
    )
    refunded = refunds.distinct().groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refund"))
    owners = bought.where(F.col("order_id").isNotNull()).select("user_id", "order_id").distinct()
    returned = owners.join(refunded, "order_id").groupBy("user_id").agg(F.sum("refund").alias("refund"))
    return seen.join(spent, "user_id", "left").join(returned, "user_id", "left").select(
        "user_id", "sessions", "first_seen", "last_seen", "first_source", "last_source",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_order_at",
        _money("revenue").alias("revenue_usd"),
        _money("refund").alias("refund_usd"),
        (_money("revenue") - _money("refund")).cast("decimal(21,2)").alias("net_revenue_usd"),
    )


# --- distinct visitors from stored summaries ----------------------------------------


def visitor_summaries(rollup: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct visitors of each day, device and channel."""
    visits = rollup.where(F.col("user_id").isNotNull() & F.col("session_date").isNotNull())
    return visits.groupBy("session_date", "device_type", "traffic_source_type").agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("visitors")
    )


def add_visitor_summaries(rollup: DataFrame, path: str) -> None:
    """Store the summaries of further sessions beside those in ``path``, which stay as they are.

    Sketches of one day add up to the distinct visitors of all of them, so late
    sessions of an earlier day need no rewrite, and adding sessions twice changes nothing.
    """
    visitor_summaries(rollup).write.mode("append").parquet(path)


def distinct_visitors(
    summaries: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    devices: tuple[str, ...] | None = None,
    sources: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row with the estimated distinct visitors of a slice, from the summaries alone."""
    keep = F.lit(True)
    if start is not None:
        keep &= F.col("session_date") >= F.lit(start)
    if end is not None:
        keep &= F.col("session_date") <= F.lit(end)
    if devices is not None:
        keep &= F.col("device_type").isin(list(devices))
    if sources is not None:
        keep &= F.col("traffic_source_type").isin(list(sources))
    merged = summaries.where(keep).agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("visitors"), F.lit(0)).cast("double").alias("visitors"))


def active_visitors(summaries: DataFrame) -> DataFrame:
    """Distinct visitors over the trailing 1, 7 and 30 days per day and channel, and for all channels.

    Each day's sketch is sent to the days whose window holds it, so the work
    grows with the number of days and not with the sessions.
    """
    by_source = summaries.select("session_date", "traffic_source_type", "visitors")
    both = by_source.union(by_source.select("session_date", F.lit(EVERY_SOURCE), "visitors"))
    daily = both.groupBy("session_date", "traffic_source_type").agg(F.hll_union_agg("visitors").alias("visitors"))
    ages = daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS) - 1))))
    windows = ages.groupBy(F.date_add("session_date", F.col("age")).alias("day"), "traffic_source_type").agg(
        F.max(F.col("age") == 0).alias("has_sessions"),
        *(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("visitors"))).alias(f"visitors_{days}d")
            for days in TRAILING_DAYS
        ),
    )
    return windows.where("has_sessions").select(
        F.col("day").alias("session_date"),
        "traffic_source_type",
        *(F.hll_sketch_estimate(f"visitors_{d}d").cast("double").alias(f"visitors_{d}d") for d in TRAILING_DAYS),
    )
