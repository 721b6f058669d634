"""Column-level building blocks: classifiers, date parts, exact ratios, ranking."""

from funnelkit.functions.classify import (
    entry_label,
    hour_period,
    hour_period_order,
    page_type,
    session_type,
    traffic_source_type,
)
from funnelkit.functions.dates import date_key, month_boundaries, month_start
from funnelkit.functions.numeric import pct, pct_change, round_ratio
from funnelkit.functions.ranking import number_within_groups

__all__ = [
    "date_key",
    "entry_label",
    "hour_period",
    "hour_period_order",
    "month_boundaries",
    "month_start",
    "number_within_groups",
    "page_type",
    "pct",
    "pct_change",
    "round_ratio",
    "session_type",
    "traffic_source_type",
]
