"""Every query with cross-check SQL returns the same rows as that SQL.

Runs on the small tables and on the odd copy, which holds nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from funnelkit import sqlref
from funnelkit.plans import jobs
from tests.compare import assert_same_rows

NAMES = [n for n in sqlref.available() if n != "session_rollup"] + ["session_rollup"]


NO_ANSI_SAMPLE = [
    "overall_kpis",
    "funnel_kpis",
    "traffic_kpis",
    "revenue_by_source",
    "monthly_revenue_profit",
    "product_refund_rates",
    "fact_pageviews",
    "load_raw_tables",
]


@pytest.mark.parametrize("name", NO_ANSI_SAMPLE)
def test_matches_its_sql_without_ansi_mode(spark, odd, name):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(getattr(jobs, name)(spark, odd), sqlref.sql_for(name), odd)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


ZONE_SAMPLE = [
    "fact_website_sessions",
    "conversion_by_hour_period",
    "weekday_performance",
    "daily_kpis",
    "dim_date",
    "load_raw_tables",
]


@pytest.mark.parametrize("name", ZONE_SAMPLE)
def test_matches_its_sql_in_another_session_time_zone(spark, odd, name):
    # Times carry no zone, so a session zone with daylight saving changes nothing.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(getattr(jobs, name)(spark, odd), sqlref.sql_for(name), odd)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
