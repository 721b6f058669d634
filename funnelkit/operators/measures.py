"""Session measures over the hub, by any dimensions and per month.

A measure is either a count or a ratio of two counts.  Aggregations keep the
counts (the "components") and round ratios only at the end, so period
comparisons are computed from exact, unrounded values: a relative change of
two ratios a/b and c/d is (a*d - b*c) / (b*c), an integer ratio.

Rates are in percent, rates and averages have two decimals (halves away from
zero), and a zero denominator gives null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.classify import PAID_SEARCH_TYPES
from funnelkit.functions.numeric import pct_change, round_ratio
from funnelkit.operators.hub import REACHED_FLAGS

ENGAGED_MIN_PAGEVIEWS = 2
BOUNCE_PAGEVIEWS = 1


def component_aggregates(
    engaged_min_pageviews: int = ENGAGED_MIN_PAGEVIEWS,
) -> dict[str, Column]:
    """Aggregate expressions of every count a measure is built from."""
    device = F.col("device_type")
    orders = F.col("orders")
    return {
        "total_sessions": F.count(F.lit(1)),
        "new_sessions": F.count_if(F.col("is_repeat_session") == 0),
        "repeat_sessions": F.count_if(F.col("is_repeat_session") == 1),
        "mobile_sessions": F.count_if(F.lower(device) == "mobile"),
        "desktop_sessions": F.count_if(F.lower(device) == "desktop"),
        "paid_search_sessions": F.count_if(F.col("traffic_source_type").isin(*PAID_SEARCH_TYPES)),
        "total_users": F.count_distinct("user_id"),
        "engaged_sessions": F.count_if(F.col("pageviews") >= engaged_min_pageviews),
        "bounced_sessions": F.count_if(F.col("pageviews") == BOUNCE_PAGEVIEWS),
        "total_duration_seconds": F.sum("duration_seconds"),
        "total_pageviews": F.sum("pageviews"),
        "total_orders": F.sum(orders),
        "desktop_orders": F.sum(F.when(F.lower(device) == "desktop", orders).otherwise(0)),
        "mobile_orders": F.sum(F.when(F.lower(device) == "mobile", orders).otherwise(0)),
        **{f"{flag}_sessions": F.count_if(F.col(flag)) for flag, _ in REACHED_FLAGS},
    }


# Count measures are components shown as they are.
COUNT_MEASURES = (
    "total_sessions",
    "new_sessions",
    "repeat_sessions",
    "mobile_sessions",
    "total_users",
    "engaged_sessions",
)

# Ratio measures: name -> (numerator, denominator, scale).
RATIO_MEASURES: dict[str, tuple[str, str, int]] = {
    "paid_search_pct": ("paid_search_sessions", "total_sessions", 100),
    "new_session_pct": ("new_sessions", "total_sessions", 100),
    "engagement_rate": ("engaged_sessions", "total_sessions", 100),
    "avg_time_per_session": ("total_duration_seconds", "total_sessions", 1),
    "events_per_session": ("total_pageviews", "total_sessions", 1),
    "conversion_rate": ("total_orders", "total_sessions", 100),
    "bounce_rate": ("bounced_sessions", "total_sessions", 100),
    "desktop_cvr": ("desktop_orders", "desktop_sessions", 100),
    "mobile_cvr": ("mobile_orders", "mobile_sessions", 100),
}

# All measures of the overall and monthly KPI tables, in output order.
ALL_MEASURES = (
    "total_sessions",
    "new_sessions",
    "repeat_sessions",
    "mobile_sessions",
    "paid_search_pct",
    "total_users",
    "new_session_pct",
    "engaged_sessions",
    "engagement_rate",
    "avg_time_per_session",
    "events_per_session",
    "conversion_rate",
    "bounce_rate",
    "desktop_cvr",
    "mobile_cvr",
)


def components_of(measures: Iterable[str]) -> list[str]:
    needed: list[str] = []
    for m in measures:
        parts = list(RATIO_MEASURES[m][:2]) if m in RATIO_MEASURES else [m]
        for p in parts:
            if p not in needed:
                needed.append(p)
    return needed


def measure_column(name: str) -> Column:
    """The value of a measure from a row of components."""
    if name in RATIO_MEASURES:
        num, den, scale = RATIO_MEASURES[name]
        return round_ratio(num, den, scale).alias(name)
    if name not in COUNT_MEASURES:
        raise ValueError(f"unknown measure {name!r}")
    return F.col(name).cast("bigint").alias(name)


def component_table(
    rollup: DataFrame, by: list[str | Column], measures: Iterable[str]
) -> DataFrame:
    """Group the hub, or a summary of it, and aggregate the components the measures need."""
    needed = components_of(measures)
    if "total_sessions" in rollup.columns:
        aggs = {c: F.coalesce(F.sum(c), F.lit(0)) for c in needed}
    else:
        aggs = component_aggregates()
    return rollup.groupBy(*by).agg(*[aggs[c].alias(c) for c in needed])


def summarize(rollup: DataFrame, by: list[str], measures: Iterable[str]) -> DataFrame:
    """Any measures by any session dimensions (no dimensions: one row overall)."""
    measures = list(measures)
    comps = component_table(rollup, by, measures)
    return comps.select(*by, *[measure_column(m) for m in measures])


def fill_periods(
    per_period: DataFrame,
    period: str,
    step: str,
    needed: list[str],
    lags: dict[str, int] | None = None,
) -> DataFrame:
    """Every period from the first to the last, with components and lagged components.

    ``per_period`` has one row per period that has data; an empty period gets 0
    in every component.  Without ``lags`` each row also gives the empty periods
    up to the next row.  ``lags`` adds, for each suffix, the components of the
    period that many steps earlier (null before the first period).  For these
    the rows are packed into one map keyed by period, so use lags with months,
    of which a calendar has few.  Neither way reads ``per_period`` twice.
    """
    if not lags:
        # One row per period at most, so the window over all of them is small.
        following = F.lead(period).over(Window.orderBy(period))
        last = F.add_months(following, -1) if step == "MONTH" else F.date_sub(following, 1)
        spans = per_period.where(F.col(period).isNotNull()).withColumns({"__start": F.col(period), "__last": last})
        every = F.sequence("__start", F.coalesce("__last", "__start"), F.expr(f"INTERVAL 1 {step}"))
        filled = spans.drop(period).withColumn(period, F.explode(every))
        has_data = F.col(period) == F.col("__start")
        return filled.select(
            period, *[F.coalesce(F.when(has_data, F.col(c)), F.lit(0)).cast("bigint").alias(c) for c in needed]
        )
    packed = per_period.agg(
        F.min(period).alias("__lo"),
        F.max(period).alias("__hi"),
        F.map_from_entries(F.collect_list(F.struct(period, F.struct(*needed)))).alias("__by"),
    )
    unit = F.expr(f"INTERVAL 1 {step}")
    rows = packed.where(F.col("__lo").isNotNull()).select(
        "__lo", "__by", F.explode(F.sequence("__lo", "__hi", unit)).alias(period)
    )

    def value_at(when: Column, comp: str) -> Column:
        found = F.try_element_at(F.col("__by"), when).getField(comp)
        return F.coalesce(found, F.lit(0)).cast("bigint")

    cols: list[Column] = [F.col(period)]
    cols += [value_at(F.col(period), c).alias(c) for c in needed]
    for suffix, back in lags.items():
        if step == "MONTH":
            earlier = F.add_months(F.col(period), -back)
        else:
            earlier = F.date_sub(F.col(period), back)
        cols += [
            F.when(earlier >= F.col("__lo"), value_at(earlier, c)).alias(f"{c}{suffix}")
            for c in needed
        ]
    return rows.select(*cols)


def monthly_components(
    rollup: DataFrame, measures: Iterable[str], lags: dict[str, int] | None = None
) -> DataFrame:
    """Components per month from the first session month to the last, gaps filled."""
    needed = components_of(measures)
    dated = rollup.where(F.col("session_month").isNotNull())
    per_month = component_table(dated, [F.col("session_month").alias("month")], needed)
    return fill_periods(per_month, "month", "MONTH", needed, lags)


def monthly(rollup: DataFrame, measures: Iterable[str] = ALL_MEASURES) -> DataFrame:
    """Measures per calendar month, every month from the first session to the last."""
    measures = list(measures)
    comps = monthly_components(rollup, measures)
    return comps.select("month", *[measure_column(m) for m in measures]).orderBy("month")


def with_period_changes(rollup: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Monthly measures, each with its prior-year value and yoy and mom changes.

    The earlier months are looked up by calendar month in the gap-free monthly
    table, never by row position, so a gap in the data cannot pick the wrong
    month.  Months before the first session month have no prior values.
    """
    measures = list(measures)
    comps = monthly_components(rollup, measures, lags={"__py": 12, "__pm": 1})
    cols: list[Column] = [F.col("month")]
    for m in measures:
        cols.append(measure_column(m))
        if m in RATIO_MEASURES:
            num, den, scale = RATIO_MEASURES[m]
            prior = round_ratio(f"{num}__py", f"{den}__py", scale)
            yoy = pct_change(F.col(num), F.col(den), F.col(f"{num}__py"), F.col(f"{den}__py"))
            mom = pct_change(F.col(num), F.col(den), F.col(f"{num}__pm"), F.col(f"{den}__pm"))
        else:
            one = F.lit(1)
            prior = F.col(f"{m}__py").cast("bigint")
            yoy = pct_change(F.col(m), one, F.col(f"{m}__py"), one)
            mom = pct_change(F.col(m), one, F.col(f"{m}__pm"), one)
        cols += [
            prior.alias(f"{m}_prior_year"),
            yoy.alias(f"{m}_yoy_pct"),
            mom.alias(f"{m}_mom_pct"),
        ]
    return comps.select(*cols).orderBy("month")


def _lookup_months(monthly_table: DataFrame, measure: str, back: int, name: str) -> DataFrame:
    """Each month with the measure ``back`` months earlier, looked up by calendar month.

    The monthly table is packed into one map keyed by month (bounded by the
    calendar span), so no self-join is needed; a month outside the table
    gives null.
    """
    packed = monthly_table.agg(
        F.map_from_entries(F.collect_list(F.struct("month", measure))).alias("__by")
    )
    rows = packed.select("__by", F.explode(F.map_keys("__by")).alias("month"))
    return rows.select(
        "month",
        F.col("__by")[F.col("month")].alias(measure),
        F.try_element_at(F.col("__by"), F.add_months("month", -back)).alias(name),
    ).orderBy("month")


def prior_year(monthly_table: DataFrame, measure: str) -> DataFrame:
    """A monthly measure with its value twelve months earlier (null outside the table)."""
    return _lookup_months(monthly_table, measure, 12, f"{measure}_prior_year")


def month_over_month(monthly_table: DataFrame, measure: str) -> DataFrame:
    """A monthly count with last month's value and the relative change in percent."""
    prev = _lookup_months(monthly_table, measure, 1, f"{measure}_prev")
    one = F.lit(1)
    return prev.withColumn(
        f"{measure}_mom_pct", pct_change(F.col(measure), one, F.col(f"{measure}_prev"), one)
    )
