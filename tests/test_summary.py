"""Reports from the summary equal the same reports from the hub, odd rows included."""

from __future__ import annotations

import pytest

from funnelkit.operators.reports import DASHBOARD_REPORTS
from funnelkit.operators.summary import REPORT_GROUPINGS, for_report, session_summary
from funnelkit.plans import jobs, refresh


@pytest.fixture(scope="module", params=["sf_small", "odd", "empty"])
def tables(spark, request):
    name = "odd" if request.param == "empty" else request.param
    hub = jobs.session_rollup(spark, request.getfixturevalue(name))
    hub = hub.limit(0) if request.param == "empty" else hub
    hub = hub.coalesce(1).cache()
    return hub, session_summary(hub).coalesce(1).cache()


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", sorted(REPORT_GROUPINGS))
def test_summary_gives_the_report_of_the_hub(tables, name):
    hub, summary = tables
    report = DASHBOARD_REPORTS[name]
    from_summary = report(for_report(summary, name))
    assert rows(from_summary) == rows(report(hub))
    assert from_summary.dtypes == report(hub).dtypes


def test_only_distinct_visitors_need_the_hub_again(spark, sf_small, tmp_path):
    path = str(tmp_path / "stored_hub")
    jobs.session_rollup(spark, sf_small).write.parquet(path)
    reports = refresh.dashboard_reports(spark, spark.read.parquet(path), str(tmp_path))
    assert [n for n, r in reports.items() if "stored_hub" in r.inputFiles()[0]] == ["traffic_kpis"]
    scans = session_summary(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert scans.count("FileScan") == 1
