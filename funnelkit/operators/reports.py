"""The dashboard's report tables, each as the DataFrame behind one visual.

Every report reads the session hub (``hub.session_rollup``) or, if it only adds
up counts, a summary of it (``summary.session_summary``).  Grouped reports
aggregate the hub with a partial (map-side) step, so the shuffled data is one
row per group and task.  Shares of a total use a window only after the
aggregation, where the rows are already few.  Funnels are computed in one
aggregation per group and turned into stage rows with ``explode``, without a
window over stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import classify, dates
from funnelkit.functions.numeric import pct
from funnelkit.operators import measures as M
from funnelkit.operators.dimensions import FUNNEL_STAGES
from funnelkit.operators.hub import REACHED_FLAGS

SOURCE = "traffic_source_type"


# Dimensions derived from the hub's columns; a summary of the hub holds them already.
LABELS = {
    "session_type": lambda: classify.session_type("is_repeat_session"),
    "entry_label": lambda: classify.entry_label("entry_url"),
    "hour_period": lambda: classify.hour_period("session_hour"),
    "period_sort_order": lambda: classify.hour_period_order("session_hour"),
    "day_name": lambda: dates.day_name("session_date"),
    "day_sort_order": lambda: dates.weekday_number("session_date"),
    "has_order": lambda: F.col("orders") > 0,
}


def labelled(rollup: DataFrame, *names: str) -> DataFrame:
    """The hub with the named derived dimensions added where it lacks them."""
    return rollup.withColumns({n: LABELS[n]() for n in names if n not in rollup.columns})


def _dated(rollup: DataFrame) -> DataFrame:
    return rollup.where(F.col("session_month").isNotNull())


def _counts(rollup: DataFrame, *by: str | Column) -> DataFrame:
    return M.component_table(rollup, list(by), ["total_sessions"])


def share_of_total(count_col: str, within: list[str] | None = None) -> Column:
    """A group's count in percent of all groups (or of the groups sharing ``within``).

    The window runs over already aggregated rows, a handful per partition
    key, so an unpartitioned window is cheap here; never use it on raw rows.
    """
    return pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy(*(within or []))))


TRAFFIC_KPI_MEASURES = (
    "total_sessions",
    "new_sessions",
    "repeat_sessions",
    "mobile_sessions",
    "paid_search_pct",
    "total_users",
)
FUNNEL_KPI_MEASURES = ("conversion_rate", "bounce_rate", "desktop_cvr", "mobile_cvr")


def traffic_kpis(rollup: DataFrame) -> DataFrame:
    """Monthly traffic cards with prior-year, year-over-year and month-over-month values."""
    return M.with_period_changes(rollup, TRAFFIC_KPI_MEASURES)


def funnel_kpis(rollup: DataFrame) -> DataFrame:
    """Monthly funnel cards (conversion, bounce, device conversion) with changes."""
    return M.with_period_changes(rollup, FUNNEL_KPI_MEASURES)


def sessions_by_device(rollup: DataFrame) -> DataFrame:
    """Sessions per device type and each device's share of all sessions."""
    counts = _counts(rollup, "device_type")
    return counts.select(
        "device_type", "total_sessions", share_of_total("total_sessions").alias("pct_of_total")
    )


def sessions_by_month_source(rollup: DataFrame) -> DataFrame:
    """Sessions per calendar month and channel."""
    return _counts(_dated(rollup), F.col("session_month").alias("month"), SOURCE)


def sessions_by_month_type(rollup: DataFrame) -> DataFrame:
    """Sessions per calendar month, split into new and repeat sessions."""
    typed = labelled(_dated(rollup), "session_type")
    return _counts(typed, F.col("session_month").alias("month"), "session_type")


def sessions_by_source(rollup: DataFrame) -> DataFrame:
    """Sessions per channel, largest first."""
    return _counts(rollup, SOURCE).orderBy(F.desc("total_sessions"), SOURCE)


def engagement_by_source(rollup: DataFrame) -> DataFrame:
    """Sessions, engaged sessions, engagement rate, time and pageviews per session."""
    return M.summarize(
        rollup,
        [SOURCE],
        [
            "total_sessions",
            "engaged_sessions",
            "engagement_rate",
            "avg_time_per_session",
            "events_per_session",
        ],
    )


def new_session_pct_by_source(rollup: DataFrame) -> DataFrame:
    """Share of new sessions within each channel."""
    return M.summarize(rollup, [SOURCE], ["new_session_pct"])


def source_seasonality(rollup: DataFrame) -> DataFrame:
    """Each channel's sessions by month of the year, as a share of the channel."""
    month_number = F.month("session_month").cast("int").alias("month_number")
    counts = _counts(_dated(rollup), SOURCE, month_number)
    return counts.select(
        SOURCE,
        "month_number",
        "total_sessions",
        share_of_total("total_sessions", [SOURCE]).alias("pct_of_source"),
    )


def source_seasonality_wide(rollup: DataFrame) -> DataFrame:
    """The heat map in wide form: one row per channel, one share column per month."""
    long = source_seasonality(rollup)
    return long.groupBy(SOURCE).pivot("month_number", list(range(1, 13))).agg(
        F.first("pct_of_source")
    )


# Sessions that entered and that reached each later stage.
FUNNEL_COUNTS = ("total_sessions", *[f"{flag}_sessions" for flag, _ in REACHED_FLAGS])


def _funnel_rows(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Stage rows from one row of stage counts per group."""
    stages = []
    for i, (order, name, _) in enumerate(FUNNEL_STAGES):
        prev = F.col(FUNNEL_COUNTS[i - 1]) if i > 0 else F.lit(None).cast("bigint")
        stages.append(
            F.struct(
                F.lit(order).cast("int").alias("stage_order"),
                F.lit(name).alias("stage_name"),
                F.col(FUNNEL_COUNTS[i]).alias("stage_sessions"),
                prev.alias("previous"),
            )
        )
    exploded = agg.select(*keys, FUNNEL_COUNTS[0], F.explode(F.array(*stages)).alias("s"))
    prev = F.col("s.previous")
    cur = F.col("s.stage_sessions")
    return exploded.select(
        *keys,
        "s.stage_order",
        "s.stage_name",
        cur.alias("stage_sessions"),
        pct(cur, F.col(FUNNEL_COUNTS[0])).alias("pct_of_entry"),
        pct(cur, prev).alias("step_rate"),
        pct(prev - cur, prev).alias("drop_off_rate"),
    )


def funnel(rollup: DataFrame) -> DataFrame:
    """Six-stage funnel: sessions per stage, share of entry, step rate, drop-off."""
    return _funnel_rows(M.component_table(rollup, [], FUNNEL_COUNTS), []).orderBy("stage_order")


def funnel_by_source(rollup: DataFrame) -> DataFrame:
    """The six-stage funnel within each channel."""
    return _funnel_rows(M.component_table(rollup, [SOURCE], FUNNEL_COUNTS), [SOURCE])


def conversion_by_month_device(rollup: DataFrame) -> DataFrame:
    """Conversion rate per calendar month and device type."""
    return M.summarize(
        _dated(rollup).withColumn("month", F.col("session_month")),
        ["month", "device_type"],
        ["total_sessions", "conversion_rate"],
    )


def conversion_bounce_by_source(rollup: DataFrame) -> DataFrame:
    """Sessions, orders, conversion and bounce rate per channel."""
    comps = M.component_table(rollup, [SOURCE], ["conversion_rate", "bounce_rate"])
    return comps.select(
        SOURCE,
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        F.col("total_orders").cast("bigint").alias("orders"),
        M.measure_column("conversion_rate"),
        M.measure_column("bounce_rate"),
    )


def conversion_by_entry_page(rollup: DataFrame) -> DataFrame:
    """Sessions, conversion and bounce rate per landing page label."""
    return M.summarize(
        labelled(rollup, "entry_label"),
        ["entry_label"],
        ["total_sessions", "conversion_rate", "bounce_rate"],
    )


def conversion_by_hour_period(rollup: DataFrame) -> DataFrame:
    """Sessions and conversion rate per period of the day."""
    keys = ["hour_period", "period_sort_order"]
    return M.summarize(labelled(rollup, *keys), keys, ["total_sessions", "conversion_rate"])


def weekday_performance(rollup: DataFrame) -> DataFrame:
    """New-session share, sessions and conversion per weekday, Monday first."""
    keys = ["day_name", "day_sort_order"]
    return M.summarize(
        labelled(rollup, *keys).where(F.col("day_name").isNotNull()),
        keys,
        ["new_session_pct", "total_sessions", "conversion_rate"],
    ).orderBy("day_sort_order")


def pageviews_by_outcome(rollup: DataFrame) -> DataFrame:
    """Pageviews per session for sessions with and without an order."""
    return M.summarize(
        labelled(rollup, "has_order"),
        ["has_order"],
        ["total_sessions", "events_per_session"],
    )


def conversion_source_device(rollup: DataFrame) -> DataFrame:
    """Conversion per channel with desktop and mobile side by side."""
    return M.summarize(rollup, [SOURCE], ["desktop_cvr", "mobile_cvr"])


def overall_kpis(rollup: DataFrame) -> DataFrame:
    """Every session measure over all sessions, in one row."""
    return M.summarize(rollup, [], M.ALL_MEASURES)


def monthly_kpis(rollup: DataFrame) -> DataFrame:
    """Every session measure per calendar month, empty months included."""
    return M.monthly(rollup, M.ALL_MEASURES)


def kpis_by_source_device(rollup: DataFrame) -> DataFrame:
    """Key measures by channel and device: the general slice-and-measure table."""
    return M.summarize(
        rollup,
        [SOURCE, "device_type"],
        ["total_sessions", "total_users", "conversion_rate", "bounce_rate"],
    )


def daily_kpis(rollup: DataFrame) -> DataFrame:
    """Sessions, orders, conversion and bounce for every day from the first session to the last."""
    needed = ["total_sessions", "total_orders", "bounced_sessions"]
    per_day = M.component_table(
        _dated(rollup), [F.col("session_date").alias("day")], ["conversion_rate", "bounce_rate"]
    )
    filled = M.fill_periods(per_day, "day", "DAY", needed)
    return filled.select(
        "day",
        "total_sessions",
        F.col("total_orders").alias("orders"),
        pct("total_orders", "total_sessions").alias("conversion_rate"),
        pct("bounced_sessions", "total_sessions").alias("bounce_rate"),
    ).orderBy("day")


def lander_conversion_by_month(rollup: DataFrame) -> DataFrame:
    """Sessions, bounce and conversion per month and listed landing page."""
    landed = _dated(rollup).where(classify.is_listed_lander("entry_url"))
    return M.summarize(
        landed.withColumn("month", F.col("session_month")).withColumn(
            "entry_label", classify.entry_label("entry_url")
        ),
        ["month", "entry_label"],
        ["total_sessions", "bounce_rate", "conversion_rate"],
    )


# The eighteen dashboard tables, by report name.
DASHBOARD_REPORTS = {
    "traffic_kpis": traffic_kpis,
    "sessions_by_device": sessions_by_device,
    "sessions_by_month_source": sessions_by_month_source,
    "sessions_by_month_type": sessions_by_month_type,
    "sessions_by_source": sessions_by_source,
    "engagement_by_source": engagement_by_source,
    "new_session_pct_by_source": new_session_pct_by_source,
    "source_seasonality": source_seasonality,
    "funnel_kpis": funnel_kpis,
    "funnel": funnel,
    "conversion_by_month_device": conversion_by_month_device,
    "conversion_bounce_by_source": conversion_bounce_by_source,
    "conversion_by_entry_page": conversion_by_entry_page,
    "conversion_by_hour_period": conversion_by_hour_period,
    "funnel_by_source": funnel_by_source,
    "weekday_performance": weekday_performance,
    "pageviews_by_outcome": pageviews_by_outcome,
    "conversion_source_device": conversion_source_device,
}


def funnel_by_entry_page(rollup: DataFrame) -> DataFrame:
    """The six-stage funnel within each landing page label, for lander tests."""
    agg = M.component_table(labelled(rollup, "entry_label"), ["entry_label"], FUNNEL_COUNTS)
    return _funnel_rows(agg, ["entry_label"])


def conversion_by_hour(rollup: DataFrame) -> DataFrame:
    """Sessions, conversion and bounce rate per hour of the session start."""
    return M.summarize(
        rollup, ["session_hour"], ["total_sessions", "conversion_rate", "bounce_rate"]
    )


def weekly_source_device_sessions(rollup: DataFrame) -> DataFrame:
    """Sessions per ISO week, channel and device, for bid decisions."""
    week = F.trunc("session_date", "week")
    counts = (
        _dated(rollup)
        .groupBy(week.alias("week_start"), SOURCE, F.lower("device_type").alias("device_type"))
        .agg(F.count(F.lit(1)).alias("total_sessions"))
    )
    return counts.select(
        "week_start",
        # A week belongs to the year of its Thursday.
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        SOURCE,
        "device_type",
        "total_sessions",
    )


def repeat_visit_gap(rollup: DataFrame) -> DataFrame:
    """Days between a visitor's consecutive sessions, per channel of the later session.

    Sessions are first counted per visitor, day and channel, so the window
    holds a few rows a day for a visitor, however many sessions there are.
    Only the earliest session of such a row can follow one of another day.
    """
    known = rollup.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    days = known.groupBy("user_id", "session_date", SOURCE).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("created_at", "website_session_id")).alias("first")
    )
    before = F.lag("session_date").over(Window.partitionBy("user_id").orderBy("session_date", "first"))
    visits = F.array(
        F.struct(F.col("gap_days"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit(0).alias("gap_days"), (F.col("n") - 1).alias("n")),
    )
    gaps = (
        days.withColumn("gap_days", F.date_diff("session_date", before))
        .select(SOURCE, F.explode(visits).alias("v"))
        .where("v.gap_days is not null and v.n > 0")
        .groupBy(SOURCE, F.col("v.gap_days").alias("gap_days"))
        .agg(F.sum("v.n").alias("returning_sessions"))
    )
    source = Window.partitionBy(SOURCE)
    total = F.sum("returning_sessions").over(source)
    return gaps.select(
        SOURCE,
        "gap_days",
        "returning_sessions",
        pct(F.col("returning_sessions"), total).alias("pct_of_source"),
        pct(F.sum("returning_sessions").over(source.orderBy("gap_days")), total).alias("cumulative_pct"),
    )


def lander_test_window(rollup: DataFrame) -> DataFrame:
    """Landing pages in pairs, compared only over the days on which both had sessions."""
    landed = _dated(rollup).where(classify.is_listed_lander("entry_url"))
    per_day = M.component_table(
        landed.withColumn("page", classify.entry_label("entry_url")),
        ["session_date", "page"],
        ["total_sessions", "conversion_rate", "bounce_rate"],
    )
    page = F.struct("page", "total_sessions", "total_orders", "bounced_sessions")
    # At most one row per landing page and day.
    days = per_day.groupBy("session_date").agg(F.collect_list(page).alias("pages"))
    pairs = (
        days.select("session_date", "pages", F.explode("pages").alias("a"))
        .select("session_date", "a", F.explode("pages").alias("b"))
        .where("a.page < b.page")
        .groupBy(F.col("a.page").alias("page_a"), F.col("b.page").alias("page_b"))
        .agg(
            F.count(F.lit(1)).alias("shared_days"),
            F.min("session_date").alias("first_day"),
            F.max("session_date").alias("last_day"),
            *[
                F.sum(f"{side}.{part}").cast("bigint").alias(f"{part}_{side}")
                for side in "ab"
                for part in ("total_sessions", "total_orders", "bounced_sessions")
            ],
        )
    )
    rates = {"conversion_rate": "total_orders", "bounce_rate": "bounced_sessions"}
    return pairs.select(
        "page_a",
        "page_b",
        "shared_days",
        "first_day",
        "last_day",
        *[F.col(f"total_sessions_{side}").alias(f"sessions_{side}") for side in "ab"],
        *[
            pct(f"{part}_{side}", f"total_sessions_{side}").alias(f"{rate}_{side}")
            for rate, part in rates.items()
            for side in "ab"
        ],
    )
