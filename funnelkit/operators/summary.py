"""Session counts by the dimensions of the dashboard, from one pass over the hub.

A report that only adds up counts does not need the sessions themselves.  The
summary holds every additive count for a few groupings, computed together with
grouping sets: each task adds up its sessions for all groupings at once, and
only the sums are shuffled.  Its size depends on the number of months, channels,
devices and labels, not on the number of sessions, so reports read it in no time.

Distinct visitors do not add up; reports that show them read the hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.measures import component_aggregates
from funnelkit.operators.reports import LABELS, SOURCE, labelled

GROUPINGS = {
    "month_source": ("session_month", SOURCE),
    "month_device": ("session_month", "device_type"),
    "month_type": ("session_month", "session_type"),
    "entry_page": ("entry_label",),
    "hour_period": ("hour_period", "period_sort_order"),
    "weekday": ("day_name", "day_sort_order"),
    "outcome": ("has_order",),
}

# The grouping that holds each report's dimensions.
REPORT_GROUPINGS = {
    "sessions_by_device": "month_device",
    "sessions_by_month_source": "month_source",
    "sessions_by_month_type": "month_type",
    "sessions_by_source": "month_source",
    "engagement_by_source": "month_source",
    "new_session_pct_by_source": "month_source",
    "source_seasonality": "month_source",
    "funnel_kpis": "month_source",
    "funnel": "month_source",
    "conversion_by_month_device": "month_device",
    "conversion_bounce_by_source": "month_source",
    "conversion_by_entry_page": "entry_page",
    "conversion_by_hour_period": "hour_period",
    "funnel_by_source": "month_source",
    "weekday_performance": "weekday",
    "pageviews_by_outcome": "outcome",
    "conversion_source_device": "month_source",
}


def session_summary(rollup: DataFrame) -> DataFrame:
    """One row per grouping and group: ``grouping``, its dimensions, and every additive count.

    Dimensions outside a row's grouping are null.  A null in a dimension of the
    grouping is a group of its own, as in the reports.
    """
    dims = list(dict.fromkeys(d for by in GROUPINGS.values() for d in by))
    counts = {c: agg for c, agg in component_aggregates().items() if c != "total_users"}
    # The id of a grouping has a bit for each dimension left out, the first one highest.
    ids = {
        name: sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in by)
        for name, by in GROUPINGS.items()
    }
    names = F.create_map(*[F.lit(v) for name, i in ids.items() for v in (i, name)])
    grouped = labelled(rollup, *LABELS).groupingSets([list(by) for by in GROUPINGS.values()], *dims)
    sums = grouped.agg(F.grouping_id().cast("int").alias("id"), *[agg.alias(c) for c, agg in counts.items()])
    return sums.select(names[F.col("id")].alias("grouping"), *dims, *counts)


def for_report(summary: DataFrame, report: str) -> DataFrame:
    """The rows of a summary from which a report is computed, to be used in place of the hub."""
    return summary.where(F.col("grouping") == REPORT_GROUPINGS[report])
