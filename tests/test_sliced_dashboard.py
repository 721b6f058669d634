"""All dashboard reports under one filter, against the reports of hand-filtered sessions."""

from __future__ import annotations

import datetime as dt

from funnelkit.operators.reports import DASHBOARD_REPORTS
from funnelkit.plans import jobs, refresh


def test_reports_follow_the_slice_and_cards_keep_their_history(spark, sf_small, tmp_path):
    hub = jobs.session_rollup(spark, sf_small).cache()
    start, end = dt.date(2013, 3, 1), dt.date(2013, 12, 31)
    rows = refresh.sliced_dashboard(spark, hub, str(tmp_path), start, end, ["MOBILE"], ["paid_gsearch"]).collect()
    found = {(r["report_name"], r["row_key"], r["measure"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    assert {r["report_name"].lower() for r in rows} == set(DASHBOARD_REPORTS)

    mobile = hub.where("device_type = 'mobile' and traffic_source_type = 'paid_gsearch'")
    count = mobile.where("session_date between '2013-03-01' and '2013-12-31'").count()
    assert found["SESSIONS_BY_DEVICE", "mobile", "total_sessions"] == count
    assert found["FUNNEL", "1", "stage_sessions"] == count
    assert found["SESSIONS_BY_SOURCE", "paid_gsearch", "total_sessions"] == count

    months = {key for name, key, _ in found if name == "TRAFFIC_KPIS"}
    assert min(months) == "2013-03-01" and max(months) <= "2013-12-01"
    year_before = mobile.where("session_month = '2012-06-01'").count()
    assert year_before > 0
    assert found["TRAFFIC_KPIS", "2013-06-01", "total_sessions_prior_year"] == year_before
