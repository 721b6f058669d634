"""Hand-written shop rows with known answers.

The rows are made up for the tests: eight sessions covering every channel
rule, pageviews with a tie, ids out of time order, a session without hits and
a month boundary, and three orders (two in one session, one orphan).
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Row

from funnelkit.plans import jobs
from funnelkit.schemas import raw_struct

T = dt.datetime

SESSIONS = [
    (1, T(2012, 3, 19, 8, 0, 0), 1, 0, "gsearch", "nonbrand", None, "Desktop", "x"),
    (2, T(2012, 3, 31, 23, 59, 59), 2, 0, "bsearch", "brand", None, "MOBILE", "x"),
    (3, T(2012, 4, 1, 0, 0, 0), 1, 1, "socialbook", None, None, "mobile", "x"),
    (4, T(2012, 4, 2, 12, 0, 0), 3, 0, None, None, None, "desktop", "x"),
    (5, T(2012, 4, 7, 18, 0, 0), 2, 1, None, None, None, "desktop", None),
    (6, T(2012, 6, 1, 6, 0, 0), 4, 0, "gsearch", None, None, "desktop", "x"),
    (7, T(2013, 3, 19, 17, 59, 59), 5, 0, "GSearch", "brand", None, None, "x"),
    (8, T(2013, 3, 20, 5, 0, 0), 1, 1, None, "brand", None, "mobile", None),
]
START = {s[0]: s[1] for s in SESSIONS}

# (pageview id, session, seconds after the session start, url)
HITS = [
    (1, 1, 0, "/home"), (2, 1, 60, "/products"), (3, 1, 120, "/cart"), (4, 1, 180, "/shipping"),
    (5, 1, 240, "/billing-2"), (6, 1, 300, "/thank-you"), (7, 2, 0, "/lander-1"),
    (8, 2, 2, "/products/cart"), (9, 3, 0, "/lander-2"), (11, 4, 0, "/home"), (10, 4, 0, "/lander-3"),
    (12, 4, 30, "/cart"), (14, 5, 0, "/home"), (13, 5, 10, "/products"), (15, 5, 20, "/home/"),
    (16, 7, 0, "/Home"), (17, 8, 0, None),
]
PAGEVIEWS = [(pid, START[sid] + dt.timedelta(seconds=off), sid, url) for pid, sid, off, url in HITS]

ORDERS = [
    (1, T(2012, 3, 19, 8, 5, 0), 1, 1, 1, 1, Decimal("49.99"), Decimal("19.49")),
    (2, T(2012, 4, 1, 0, 10, 0), 1, 1, 1, 1, Decimal("10.00"), Decimal("12.50")),
    (3, T(2013, 3, 1, 0, 0, 0), 999, 9, 1, 1, Decimal("20.00"), None),
]
ITEMS = [(o[0], o[1], o[0], 1, 1, o[6], o[7]) for o in ORDERS]
REFUNDS = [(1, T(2012, 3, 25, 0, 0, 0), 1, 1, Decimal("49.99"))]
PRODUCTS = [(1, T(2012, 1, 1, 0, 0, 0), "Made-up Plush ")]


def _write(spark, folder, storage_name, table, rows):
    spark.createDataFrame(rows, raw_struct(table)).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{storage_name}.parquet")
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    _write(spark, folder, "website_sessions", "website_sessions", SESSIONS)
    _write(spark, folder, "website_pageviews", "website_pageviews", PAGEVIEWS)
    _write(spark, folder, "web_orders", "orders", ORDERS)
    _write(spark, folder, "order_items", "order_items", ITEMS)
    _write(spark, folder, "order_item_refunds", "order_item_refunds", REFUNDS)
    _write(spark, folder, "products", "products", PRODUCTS)
    return folder


def one(df) -> Row:
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_channel_per_session(spark, shop):
    got = {r.website_session_id: r.traffic_source_type for r in jobs.session_rollup(spark, shop).collect()}
    assert got == {1: "paid_gsearch", 2: "paid_bsearch", 3: "paid_social", 4: "organic_search",
                   5: "direct", 6: "other", 7: "other", 8: "direct"}


def test_page_order_and_types(spark, shop):
    got = {r.website_pageview_id: (r.page_type, r.page_order) for r in jobs.fact_pageviews(spark, shop).collect()}
    assert got[11] == ("home", 2) and got[10] == ("lander", 1)
    assert got[14] == ("home", 1) and got[13] == ("product", 2) and got[15] == ("other", 3)
    assert got[8] == ("product", 2) and got[16] == ("other", 1) and got[17] == ("other", 1)


def test_campaign_share_and_order_coverage(spark, shop):
    c = one(jobs.campaign_null_share(spark, shop))
    assert (c.total_sessions, c.sessions_with_campaign, c.sessions_without_campaign, c.pct_no_campaign) == (8, 4, 4, 50.0)
    assert one(jobs.order_date_coverage(spark, shop)).months_covered == 12


def test_calendar_and_conversion_summary(spark, shop):
    cal = one(jobs.calendar_coverage(spark, shop))
    assert (cal.date_from, cal.date_to, cal.total_days) == (dt.date(2012, 1, 1), dt.date(2016, 12, 31), 1827)
    s = one(jobs.conversion_summary(spark, shop))
    assert (s.total_sessions, s.total_orders, s.conversion_rate_pct) == (8, 2, 25.0)


def test_overall_measures(spark, shop):
    k = one(jobs.overall_kpis(spark, shop))
    assert (k.total_sessions, k.new_sessions, k.repeat_sessions, k.mobile_sessions) == (8, 5, 3, 3)
    assert (k.paid_search_pct, k.total_users) == (25.0, 5)
    assert (k.new_session_pct, k.engaged_sessions, k.engagement_rate) == (62.5, 4, 50.0)
    # 17 hits over 8 sessions is 2.125: the half rounds away from zero.
    assert (k.avg_time_per_session, k.events_per_session) == (44.0, 2.13)
    assert (k.conversion_rate, k.bounce_rate, k.desktop_cvr, k.mobile_cvr) == (25.0, 37.5, 50.0, 0.0)


def test_funnel_stage_counts(spark, shop):
    got = [(r.stage_name, r.stage_sessions) for r in jobs.funnel(spark, shop).collect()]
    assert got == [("Entry", 8), ("Product Page", 3), ("Cart", 2), ("Shipping", 1),
                   ("Billing", 1), ("Converted", 1)]


def test_month_over_month_and_prior_year(spark, shop):
    rows = {r.month: r for r in jobs.traffic_kpis(spark, shop).collect()}
    assert len(rows) == 13  # 2012-03 .. 2013-03, empty months included
    mom = [rows[dt.date(2012, m, 1)].total_sessions_mom_pct for m in (3, 4, 5, 6)]
    assert mom == [None, 50.0, -100.0, None]
    march = rows[dt.date(2013, 3, 1)]
    assert (march.total_sessions_prior_year, march.total_sessions_yoy_pct) == (2, 0.0)
    empty = one(jobs.monthly_kpis(spark, shop).where("month = DATE'2012-05-01'"))
    assert (empty.total_sessions, empty.conversion_rate, empty.bounce_rate) == (0, None, None)


def test_orders_follow_their_session(spark, shop):
    orders = {r.order_id: r for r in jobs.session_orders(spark, shop).collect()}
    assert set(orders) == {1, 2}
    assert orders[2].session_date == dt.date(2012, 3, 19)
    profits = {r.order_id: r.order_profit_usd for r in jobs.fact_orders(spark, shop).collect()}
    assert profits == {1: Decimal("30.50"), 2: Decimal("-2.50"), 3: None}
    keys = {r.order_id: r.order_date_key for r in jobs.fact_orders(spark, shop).collect()}
    assert keys == {1: 20120319, 2: 20120401, 3: 20130301}


def test_injected_duplicates_and_null_keys(spark, tmp_path):
    # Made-up rows: three copies of session 1, two sessions without an id.
    folder = str(tmp_path)
    rows = [SESSIONS[0]] * 3 + [(None,) + SESSIONS[1][1:]] * 2 + SESSIONS[2:4]
    _write(spark, folder, "website_sessions", "website_sessions", rows)
    _write(spark, folder, "website_pageviews", "website_pageviews", PAGEVIEWS)
    _write(spark, folder, "web_orders", "orders", ORDERS)
    _write(spark, folder, "order_items", "order_items", ITEMS)
    _write(spark, folder, "order_item_refunds", "order_item_refunds", REFUNDS)
    _write(spark, folder, "products", "products", PRODUCTS)
    dups = {r.check_name: r.duplicates for r in jobs.duplicate_key_counts(spark, folder).collect()}
    assert dups["WEBSITE_SESSIONS — duplicate session_id"] == 2  # id 1 and the null id
    nulls = {r.check_name: r.null_count for r in jobs.null_key_counts(spark, folder).collect()}
    assert nulls["WEBSITE_SESSIONS — null session_id"] == 2
    orphans = {r.check_name: r.orphans for r in jobs.orphan_key_counts(spark, folder).collect()}
    assert orphans["ORDERS — unknown session"] == 1
    assert orphans["PAGEVIEWS — unknown session"] == sum(1 for h in HITS if h[1] not in (1, 3, 4))
    rollup = jobs.session_rollup(spark, folder)
    assert rollup.count() == 3


def test_prior_year_and_month_over_month_helpers(spark, shop):
    from funnelkit.operators import measures

    monthly = measures.monthly(jobs.session_rollup(spark, shop), ["total_sessions"])
    mom = {r.month: r.total_sessions_mom_pct for r in measures.month_over_month(monthly, "total_sessions").collect()}
    assert [mom[dt.date(2012, m, 1)] for m in (3, 4, 5, 6)] == [None, 50.0, -100.0, None]
    py = {r.month: r.total_sessions_prior_year for r in measures.prior_year(monthly, "total_sessions").collect()}
    assert py[dt.date(2013, 3, 1)] == 2 and py[dt.date(2012, 3, 1)] is None


def test_generic_csv_readers(spark, tmp_path):
    from funnelkit.sources.csv import read_csv_plain, read_csv_quoted

    # Made-up files in both dialects.
    plain = tmp_path / "plain.csv"
    plain.write_bytes(b'id,name\r\n1, "a" \r\n2,NULL\r\n')
    quoted = tmp_path / "quoted.csv"
    quoted.write_bytes(b'id,name\n1,"x, ""y"""\n2,""\n')
    got_plain = [tuple(r) for r in read_csv_plain(spark, str(plain), "id BIGINT, name STRING").orderBy("id").collect()]
    got_quoted = [tuple(r) for r in read_csv_quoted(spark, str(quoted), "id BIGINT, name STRING").orderBy("id").collect()]
    assert got_plain == [(1, '"a"'), (2, None)]
    assert got_quoted == [(1, 'x, "y"'), (2, None)]


def test_hub_columns_and_channel_names(spark, shop):
    from funnelkit.functions.classify import TRAFFIC_SOURCE_TYPES
    from funnelkit.operators.hub import ROLLUP_COLUMNS

    rollup = jobs.session_rollup(spark, shop)
    assert tuple(rollup.columns) == ROLLUP_COLUMNS
    assert {r.traffic_source_type for r in rollup.collect()} <= set(TRAFFIC_SOURCE_TYPES)


def test_slice_carries_to_children(spark, shop):
    from funnelkit.operators import slicing
    from funnelkit.plans.jobs import _raw

    rollup = jobs.session_rollup(spark, shop)
    sliced = slicing.filter_sessions(rollup, "2012-03-01", "2012-03-31", devices=["desktop"])
    parts = slicing.slice_star(
        sliced,
        _raw(spark, shop, "orders"),
        _raw(spark, shop, "order_items"),
        _raw(spark, shop, "website_pageviews"),
    )
    assert [r.website_session_id for r in parts["sessions"].collect()] == [1]
    assert sorted(r.order_id for r in parts["orders"].collect()) == [1, 2]  # order 2 is dated April
    assert sorted(r.order_item_id for r in parts["order_items"].collect()) == [1, 2]
    assert parts["pageviews"].count() == 6


def test_seasonality_wide_form(spark, shop):
    from funnelkit.operators import reports

    rollup = jobs.session_rollup(spark, shop)
    wide = {r.traffic_source_type: r for r in reports.source_seasonality_wide(rollup).collect()}
    assert wide["direct"]["4"] == 50.0 and wide["direct"]["3"] == 50.0 and wide["direct"]["1"] is None
