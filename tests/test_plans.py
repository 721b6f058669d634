"""Plan checks and row counts of the jobs that store tables."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import reports
from funnelkit.plans import jobs

# Jobs that run eagerly because they store tables or run streams.
STORING = {
    "load_raw_tables",
    "end_to_end_refresh",
    "build_star_schema",
    "star_row_counts",
    "refresh_dashboard_tables",
    "streaming_raw_ingest",
    "streaming_session_rollup",
    "streaming_daily_sessions_by_source",
    "conversion_propensity",
}

LAZY_JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn)
    and not name.startswith("_")
    and name not in STORING
    and getattr(fn, "__module__", "") == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_stays_in_the_jvm_and_has_no_cartesian_product(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not [word for word in FORBIDDEN if word in plan]


def test_pageview_scan_reads_only_needed_columns(spark, sf_small):
    plan = jobs.sessions_by_source(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "website_pageviews" not in plan  # the report needs no pageviews
    plan = jobs.conversion_bounce_by_source(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,website_session_id:bigint>" in plan


def test_dashboard_refresh_counts_match_the_reports(spark, sf_small):
    stored = {r.report_name: r.row_count for r in jobs.refresh_dashboard_tables(spark, sf_small).collect()}
    assert set(stored) == {name.upper() for name in reports.DASHBOARD_REPORTS}
    for name in reports.DASHBOARD_REPORTS:
        assert stored[name.upper()] == getattr(jobs, name)(spark, sf_small).count(), name


def test_end_to_end_counts(spark, sf_small):
    rows = jobs.end_to_end_refresh(spark, sf_small).collect()
    counts = {(r.layer, r.table_name): r.row_count for r in rows}
    lines = spark.read.parquet(f"{sf_small}/raw_file_lines.parquet")
    data_lines = {
        r.file_name.removesuffix(".csv").upper(): r.n
        for r in lines.where("line_number > 1").groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert {t: c for (layer, t), c in counts.items() if layer == "raw"} == data_lines
    star = {t: c for (layer, t), c in counts.items() if layer == "star"}
    assert star["DIM_DATE"] == 1827 and star["DIM_PRODUCT"] == data_lines["PRODUCTS"]
    assert star["FACT_PAGEVIEWS"] == data_lines["WEBSITE_PAGEVIEWS"]
    assert star["FACT_ORDERS"] == data_lines["ORDERS"]
    assert len([k for k in counts if k[0] == "report"]) == 18


def test_rerun_after_a_stop_leaves_identical_tables(spark, sf_small, tmp_path):
    import os

    from funnelkit.plans import refresh, star
    from funnelkit.schemas import RAW_TABLES
    from funnelkit.sources.load import load_raw_lines

    lines = spark.read.parquet(os.path.join(sf_small, "raw_file_lines.parquet"))
    clean, resumed = str(tmp_path / "clean"), str(tmp_path / "resumed")
    refresh.end_to_end_refresh(spark, lines, clean).collect()
    # A first attempt that stops after the star build, then a full rerun.
    load_raw_lines(spark, lines, os.path.join(resumed, "raw"))
    raw = star.read_raw_tables(spark, os.path.join(resumed, "raw"), {t: t for t in RAW_TABLES})
    star.build_star(spark, raw, os.path.join(resumed, "star")).collect()
    refresh.end_to_end_refresh(spark, lines, resumed).collect()
    for layer in ("raw", "star", "report", "hub"):
        for name in sorted(os.listdir(os.path.join(clean, layer))):
            a = spark.read.parquet(os.path.join(clean, layer, name))
            b = spark.read.parquet(os.path.join(resumed, layer, name))
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (layer, name)


def test_hub_joins_reuse_the_aggregation_partitioning(spark, sf_small):
    """Without broadcasts (large tables), the hub's joins add no exchange."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.conversion_bounce_by_source(spark, sf_small)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # sessions 1, pageviews 2 (distinct rows, then per session), orders 2, report 1
    assert plan.count("Exchange hashpartitioning") == 6
    assert plan.count("SortMergeJoin") == 2
