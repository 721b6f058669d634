"""Dashboard refresh and the end-to-end run from an upload to report tables.

The session hub is written once, and one pass over it gives a small summary
from which all reports but the distinct visitors are computed.  The writes also
cut the lineage, so a lost executor re-reads a table instead of recomputing it.  Every table is written with overwrite: a rerun after a stop
at any stage ends with identical tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import quality
from funnelkit.operators.hub import session_rollup
from funnelkit.operators.reports import DASHBOARD_REPORTS
from funnelkit.operators.slicing import filter_sessions
from funnelkit.operators.summary import REPORT_GROUPINGS, for_report, session_summary
from funnelkit.plans.star import build_star, log_checks, read_raw_tables, star_checks
from funnelkit.runtime import join
from funnelkit.schemas import RAW_TABLES
from funnelkit.sources.load import load_raw_files, load_raw_lines
from funnelkit.sources.tables import write_table, write_tables

HUB_TABLE = "session_rollup"
SUMMARY_TABLE = "session_summary"

# Key columns of the reports; a report not named here has one row per channel.
REPORT_KEYS = {
    "traffic_kpis": ["month"],
    "sessions_by_device": ["device_type"],
    "sessions_by_month_source": ["month", "traffic_source_type"],
    "sessions_by_month_type": ["month", "session_type"],
    "source_seasonality": ["traffic_source_type", "month_number"],
    "funnel_kpis": ["month"],
    "funnel": ["stage_order"],
    "conversion_by_month_device": ["month", "device_type"],
    "conversion_by_entry_page": ["entry_label"],
    "conversion_by_hour_period": ["hour_period"],
    "funnel_by_source": ["traffic_source_type", "stage_order"],
    "weekday_performance": ["day_name"],
    "pageviews_by_outcome": ["has_order"],
}
# Reports that compare a month with earlier ones, which a date filter must not hide.
PERIOD_REPORTS = ("traffic_kpis", "funnel_kpis")


def store_session_rollup(spark: SparkSession, raw: dict[str, DataFrame], path: str) -> DataFrame:
    """Compute the session hub from raw tables, store it, and return the stored table."""
    hub = session_rollup(raw["website_sessions"], raw["website_pageviews"], raw["orders"])
    write_table(hub, path)
    return spark.read.parquet(path)


def dashboard_reports(spark: SparkSession, hub: DataFrame, dest: str) -> dict[str, DataFrame]:
    """The eighteen reports of a stored hub, by name; its summary is stored under ``dest``."""
    path = join(dest, SUMMARY_TABLE)
    write_table(session_summary(hub).coalesce(1), path)
    summary = spark.read.parquet(path)
    return {
        name: report(for_report(summary, name) if name in REPORT_GROUPINGS else hub)
        for name, report in DASHBOARD_REPORTS.items()
    }


def refresh_dashboard_tables(spark: SparkSession, hub: DataFrame, dest: str) -> DataFrame:
    """Write the eighteen report tables under ``dest``; returns their stored row counts."""
    write_tables(dashboard_reports(spark, hub, dest), dest)
    stored = {name: spark.read.parquet(join(dest, name)) for name in DASHBOARD_REPORTS}
    return quality.row_counts(stored).withColumnRenamed("table_name", "report_name")


def _measures(name: str, report: DataFrame) -> DataFrame:
    """A report in long form: one row per report row and numeric column."""
    keys = REPORT_KEYS.get(name, ["traffic_source_type"])
    texts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    numbers = [c for c, kind in report.dtypes if c not in keys and kind in ("int", "bigint", "double")]
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]
    long = report.select(F.concat_ws("|", *texts).alias("row_key"), F.explode(F.array(*values)).alias("m"))
    return long.select(F.lit(name.upper()).alias("report_name"), "row_key", "m.measure", "m.value")


def sliced_dashboard(
    spark: SparkSession,
    hub: DataFrame,
    dest: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    devices: Iterable[str] | None = None,
    sources: Iterable[str] | None = None,
) -> DataFrame:
    """All dashboard reports under one slicer, as (report_name, row_key, measure, value).

    The sessions of the chosen devices and channels are stored under ``dest``
    once for all reports.  Monthly cards see their whole history, and only
    then the months outside the date range go, so prior-year and
    previous-month values survive the filter.
    """
    path = join(dest, HUB_TABLE)
    write_table(filter_sessions(hub, devices=devices, sources=sources), path)
    history = spark.read.parquet(path)
    dated = filter_sessions(history, start, end)
    out = None
    for name, table in dashboard_reports(spark, dated, dest).items():
        if name in PERIOD_REPORTS:
            table = DASHBOARD_REPORTS[name](history)
            if start is not None:
                table = table.where(F.col("month") >= F.lit(start.replace(day=1)))
            if end is not None:
                table = table.where(F.col("month") <= F.lit(end))
        rows = _measures(name, table)
        out = rows if out is None else out.unionByName(rows)
    return out


def raw_checks(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "raw_row_counts": quality.row_counts(raw),
        "duplicate_key_counts": quality.duplicate_key_counts(raw),
        "null_key_counts": quality.null_key_counts(raw),
        "campaign_null_share": quality.campaign_null_share(raw["website_sessions"]),
        "order_date_coverage": quality.order_date_coverage(raw["orders"]),
    }


def end_to_end_refresh(spark: SparkSession, lines: DataFrame, dest: str) -> DataFrame:
    """Load an upload held as a lines table, check it, build the star schema and reports.

    Layout under ``dest``: ``raw/<table>``, ``star/<table>``, ``report/<name>``
    and the stored hub in ``hub/``.  Returns ``layer, table_name, row_count``.
    """
    load_raw_lines(spark, lines, join(dest, "raw"))
    return _refresh_after_load(spark, dest)


def end_to_end_refresh_from_files(spark: SparkSession, src_dir: str, dest: str) -> DataFrame:
    """The same run for an upload of ``<table>.csv`` files in ``src_dir``."""
    load_raw_files(spark, src_dir, join(dest, "raw"))
    return _refresh_after_load(spark, dest)


def _refresh_after_load(spark: SparkSession, dest: str) -> DataFrame:
    raw_dir, star_dir, report_dir = join(dest, "raw"), join(dest, "star"), join(dest, "report")
    names = {t: t for t in RAW_TABLES}
    raw = read_raw_tables(spark, raw_dir, storage_names=names)
    log_checks(raw_checks(raw))
    star_counts = build_star(spark, raw, star_dir)
    log_checks(star_checks(spark, star_dir))
    hub = store_session_rollup(spark, raw, join(dest, "hub", HUB_TABLE))
    report_counts = refresh_dashboard_tables(spark, hub, report_dir)
    stored_raw = {t: spark.read.parquet(join(raw_dir, t)) for t in RAW_TABLES}
    layers = [
        quality.row_counts(stored_raw).select(
            F.lit("raw").alias("layer"), "table_name", "row_count"
        ),
        star_counts.select(F.lit("star").alias("layer"), "table_name", "row_count"),
        report_counts.select(
            F.lit("report").alias("layer"), F.col("report_name").alias("table_name"), "row_count"
        ),
    ]
    out = layers[0]
    for part in layers[1:]:
        out = out.unionByName(part)
    return out
