"""Named jobs over a folder of raw shop tables.

Each job takes a ``SparkSession`` and the folder holding the raw tables
(``website_sessions``, ``website_pageviews``, ``web_orders``,
``order_items``, ``order_item_refunds``, ``products`` and, for loads,
``raw_file_lines``) and returns a DataFrame.  Jobs that store tables return
what they stored.  By default each run writes to a new folder below the
session's shared checkpoint folder, so earlier results stay readable and a
stream reads all of its source.  With ``dest`` a run replaces the tables there,
and a stream resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.classify import page_type
from funnelkit.operators import (
    approx,
    dimensions,
    facts,
    hub,
    journeys,
    propensity,
    quality,
    reports,
    revenue,
    slicing,
    visitors,
)
from funnelkit.plans import incremental, quarantine, refresh, star
from funnelkit.plans.session_store import SessionStore
from funnelkit.runtime import fresh_dir, join
from funnelkit.schemas import DEFAULT_STORAGE_NAMES, RAW_TABLES, raw_columns, raw_struct
from funnelkit.sources.load import load_raw_lines, raw_lines_table
from funnelkit.sources.tables import is_folder, read_raw, read_table, table_path
from funnelkit.streaming import ingest, rollups

LINES_TABLE = "raw_file_lines"

# Default dashboard slicer of the slice jobs.
SLICE_START = dt.date(2013, 1, 1)
SLICE_END = dt.date(2013, 12, 31)
SLICE_DEVICES = ("mobile",)
SLICE_SOURCES = ("paid_gsearch", "paid_bsearch")


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_raw(spark, data_dir, table, raw_columns(table))


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: _raw(spark, data_dir, t) for t in RAW_TABLES}


def _hub(
    spark: SparkSession, data_dir: str, pageviews: bool = True, orders: bool = True
) -> DataFrame:
    """The session hub, built only from the children a job needs."""
    return hub.session_rollup(
        _raw(spark, data_dir, "website_sessions"),
        _raw(spark, data_dir, "website_pageviews") if pageviews else None,
        _raw(spark, data_dir, "orders") if orders else None,
    )


# --- loading and raw checks -------------------------------------------------


def load_raw_tables(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Load the upload held in raw_file_lines into fresh typed raw tables; row count per table."""
    lines = read_table(spark, data_dir, LINES_TABLE)
    return load_raw_lines(spark, lines, dest or fresh_dir(spark, "raw"))


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of each raw table, repeats and null keys included."""
    return quality.row_counts(_raw_tables(spark, data_dir))


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by two or more rows, for the four keyed raw tables."""
    return quality.duplicate_key_counts(_raw_tables(spark, data_dir))


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a null key, for five key columns of the raw tables."""
    return quality.null_key_counts(_raw_tables(spark, data_dir))


def orphan_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key has no parent, per declared relationship."""
    return quality.orphan_key_counts(_raw_tables(spark, data_dir))


def campaign_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows with and without a campaign tag (unpaid traffic has none)."""
    return quality.campaign_null_share(_raw(spark, data_dir, "website_sessions"))


def order_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order time and the month boundaries between them."""
    return quality.order_date_coverage(_raw(spark, data_dir, "orders"))


def raw_preview_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw session rows in key order, for a person to inspect."""
    sessions = _raw(spark, data_dir, "website_sessions")
    return quality.preview(sessions, 5, order_by=raw_columns("website_sessions"))


def raw_table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of each raw table other than the sessions, value by value, for a person to inspect."""
    tables = {t: _raw(spark, data_dir, t) for t in RAW_TABLES if t != "website_sessions"}
    return quality.table_previews(tables)


def quarantine_bad_rows(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Store the raw rows as clean ones with valid keys and quarantined ones with a reason; their counts."""
    return quarantine.quarantine_bad_rows(spark, _raw_tables(spark, data_dir), dest or fresh_dir(spark, "quarantine"))


def incremental_refresh(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Merge the upload in raw_file_lines into tables stored by month; row counts per star table and month.

    The first run on a ``dest`` stores the raw tables of ``data_dir`` there.
    """
    store = incremental.MonthlyStore(spark, dest or fresh_dir(spark, "monthly"))
    store.create(_raw_tables(spark, data_dir))
    lines = read_table(spark, data_dir, LINES_TABLE)
    return store.merge({t: raw_lines_table(lines, t) for t in RAW_TABLES})


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Load, check, build the star schema and reports; row count of every stored table."""
    lines = read_table(spark, data_dir, LINES_TABLE)
    return refresh.end_to_end_refresh(spark, lines, dest or fresh_dir(spark, "refresh"))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose date, hour, flag, page type or landing path a lookup does not hold."""
    tables = _raw_tables(spark, data_dir)
    star_facts = {
        "fact_website_sessions": facts.fact_website_sessions(tables["website_sessions"]),
        "fact_pageviews": facts.pageview_attributes(tables["website_pageviews"]),
        "fact_orders": facts.fact_orders(tables["orders"]),
        "fact_order_items": facts.fact_order_items(tables["order_items"]),
        "fact_refunds": facts.fact_refunds(tables["order_item_refunds"]),
    }
    return quality.lookup_coverage(spark, star_facts, _hub(spark, data_dir, orders=False))


# --- star schema --------------------------------------------------------------


def build_star_schema(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Build and store the seven star tables; their row counts."""
    return star.build_star(spark, _raw_tables(spark, data_dir), dest or fresh_dir(spark, "star"))


def star_row_counts(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Build the star tables and count what was stored, to compare with the raw counts."""
    dest = dest or fresh_dir(spark, "star")
    star.build_star(spark, _raw_tables(spark, data_dir), dest)
    return star.star_row_counts(spark, dest)


def _fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        _raw(spark, data_dir, t).select(F.col("created_at").cast("date").alias("full_date"))
        for t in (
            "website_sessions",
            "website_pageviews",
            "orders",
            "order_items",
            "order_item_refunds",
        )
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar 2012-2016, confirmed to cover every fact date in that window."""
    return dimensions.dim_date_covering(spark, _fact_dates(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day, last day and number of days of the calendar."""
    return quality.calendar_coverage(dim_date(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with the launch time renamed."""
    return dimensions.dim_product(_raw(spark, data_dir, "products"))


def dim_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour lookup with period of the day, confirmed to cover every session hour."""
    hours = _raw(spark, data_dir, "website_sessions").select(
        F.hour("created_at").cast("int").alias("hour")
    )
    return dimensions.conform_lookup(dimensions.dim_hour(spark), hours, "hour")


def session_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the repeat-session flag values."""
    flags = _raw(spark, data_dir, "website_sessions").select("is_repeat_session")
    return dimensions.conform_lookup(dimensions.session_legend(spark), flags, "is_repeat_session")


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered funnel stages and the page type that marks each."""
    types = _raw(spark, data_dir, "website_pageviews").select(
        page_type("pageview_url").alias("page_type")
    )
    stages = dimensions.funnel_stages(spark)
    entry = stages.where(F.col("page_type").isNull())
    marked = dimensions.conform_lookup(
        stages.where(F.col("page_type").isNotNull()), types, "page_type"
    )
    return entry.unionByName(marked).orderBy("stage_order")


def lander_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing paths and their labels for entry-page reports."""
    urls = _raw(spark, data_dir, "website_pageviews").select("pageview_url")
    return dimensions.conform_lookup(dimensions.lander_stages(spark), urls, "pageview_url")


def fact_website_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session fact: date key, date, hour, lower-cased device, channel."""
    return facts.fact_website_sessions(_raw(spark, data_dir, "website_sessions"))


def fact_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageview fact: date key, page type, position in the session, first-page flag."""
    return facts.fact_pageviews(_raw(spark, data_dir, "website_pageviews"))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact: date key, revenue, cost and exact profit."""
    return facts.fact_orders(_raw(spark, data_dir, "orders"))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order line fact: date key, revenue, cost and exact profit."""
    return facts.fact_order_items(_raw(spark, data_dir, "order_items"))


def fact_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund fact: date key and renamed time column."""
    return facts.fact_refunds(_raw(spark, data_dir, "order_item_refunds"))


def traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows per channel with their share, largest first."""
    return quality.traffic_mix(fact_website_sessions(spark, data_dir))


def sample_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered page paths of the three lowest session ids."""
    return quality.sample_session_paths(_raw(spark, data_dir, "website_pageviews"))


def conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders of known sessions per hundred distinct sessions."""
    return quality.conversion_summary(
        _raw(spark, data_dir, "website_sessions"), _raw(spark, data_dir, "orders")
    )


# --- session hub, slicers and joins --------------------------------------------


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session hub: one row per session with everything the reports measure."""
    return _hub(spark, data_dir)


def bucketed_session_rollup(
    spark: SparkSession, data_dir: str, dest: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Store the raw tables in buckets by session; the session hub, joined from them without a shuffle.

    By default there are as many buckets as the session has shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = SessionStore(spark, f"shop_{uuid.uuid4().hex[:12]}", dest or fresh_dir(spark, "session-store"))
    store.create(_raw_tables(spark, data_dir), buckets)
    return store.by_session(
        lambda t: hub.session_rollup(t["website_sessions"], t["website_pageviews"], t["orders"])
    )


def sessions_in_slice(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = SLICE_START,
    end: dt.date = SLICE_END,
    devices: tuple[str, ...] = SLICE_DEVICES,
    sources: tuple[str, ...] = SLICE_SOURCES,
) -> DataFrame:
    """Sessions of 2013 on mobile from paid search (the default dashboard slicer)."""
    sessions = _hub(spark, data_dir, pageviews=False, orders=False)
    return slicing.filter_sessions(sessions, start, end, devices, sources).select(
        "website_session_id", "session_date", "device_type", "traffic_source_type"
    )


def slice_drillthrough_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the sliced sessions, following their session's date."""
    sliced = sessions_in_slice(spark, data_dir)
    return slicing.slice_orders(_raw(spark, data_dir, "orders"), sliced)


def slice_drillthrough_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews of the sliced sessions, following their session's date."""
    # Page order depends on the session alone, so only the sliced sessions' hits are numbered.
    hits = slicing.session_pageviews(
        sessions_in_slice(spark, data_dir), _raw(spark, data_dir, "website_pageviews")
    )
    return facts.fact_pageviews(hits).select(
        "website_pageview_id",
        "website_session_id",
        "pageview_created_at",
        "pageview_url",
        "page_type",
        "page_order",
    )


def slice_drillthrough_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the sliced sessions' orders, following their session's date."""
    return slicing.slice_order_items(
        _raw(spark, data_dir, "order_items"),
        _raw(spark, data_dir, "orders"),
        sessions_in_slice(spark, data_dir),
    )


def session_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of known sessions with the session's date and channel."""
    sessions = _hub(spark, data_dir, pageviews=False, orders=False)
    return slicing.session_orders(sessions, _raw(spark, data_dir, "orders"))


def order_lines_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of known orders with product name, revenue, cost, profit."""
    return slicing.order_lines_with_product(
        _raw(spark, data_dir, "orders"),
        _raw(spark, data_dir, "order_items"),
        _raw(spark, data_dir, "products"),
    )


def sessions_with_calendar_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with calendar attributes and period of the day."""
    sessions = _hub(spark, data_dir, pageviews=False, orders=False)
    return slicing.with_calendar_hour(sessions, dimensions.dim_date(spark))


# --- measures and reports ---------------------------------------------------------


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traffic, engagement and conversion measure over all sessions."""
    return reports.overall_kpis(_hub(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session measure per month, empty months included."""
    return reports.monthly_kpis(_hub(spark, data_dir))


def kpis_by_source_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, users, conversion and bounce per channel and device."""
    return reports.kpis_by_source_device(_hub(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, orders, conversion and bounce per day, empty days included."""
    return reports.daily_kpis(_hub(spark, data_dir))


def lander_conversion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounce and conversion per month and listed landing page."""
    return reports.lander_conversion_by_month(_hub(spark, data_dir))


def funnel_by_entry_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-stage funnel per landing page label, for lander tests."""
    return reports.funnel_by_entry_page(_hub(spark, data_dir))


def conversion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, conversion and bounce per hour of the day."""
    return reports.conversion_by_hour(_hub(spark, data_dir))


def weekly_source_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per ISO week, channel and device, for bid decisions."""
    return reports.weekly_source_device_sessions(_hub(spark, data_dir, pageviews=False, orders=False))


def repeat_visit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a visitor's consecutive sessions, per channel of the later one."""
    return reports.repeat_visit_gap(_hub(spark, data_dir, pageviews=False, orders=False))


def lander_test_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing pages in pairs over the days on which both had sessions."""
    return reports.lander_test_window(_hub(spark, data_dir))


def sliced_dashboard(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """All eighteen dashboard reports under the default slicer."""
    return refresh.sliced_dashboard(
        spark,
        _hub(spark, data_dir),
        dest or fresh_dir(spark, "sliced_dashboard"),
        SLICE_START,
        SLICE_END,
        SLICE_DEVICES,
        SLICE_SOURCES,
    )


# Reports that need no pageviews, or neither pageviews nor orders, skip those scans.
_SESSION_ONLY_REPORTS = {
    "traffic_kpis",
    "sessions_by_device",
    "sessions_by_month_source",
    "sessions_by_month_type",
    "sessions_by_source",
    "new_session_pct_by_source",
    "source_seasonality",
}
_NO_PAGEVIEW_REPORTS = _SESSION_ONLY_REPORTS | {
    "conversion_by_month_device",
    "conversion_by_hour_period",
    "weekday_performance",
    "conversion_source_device",
}


def _report(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        rollup = _hub(
            spark,
            data_dir,
            pageviews=name not in _NO_PAGEVIEW_REPORTS,
            orders=name not in _SESSION_ONLY_REPORTS,
        )
        return reports.DASHBOARD_REPORTS[name](rollup)

    job.__name__ = name
    job.__doc__ = reports.DASHBOARD_REPORTS[name].__doc__
    return job


traffic_kpis = _report("traffic_kpis")
sessions_by_device = _report("sessions_by_device")
sessions_by_month_source = _report("sessions_by_month_source")
sessions_by_month_type = _report("sessions_by_month_type")
sessions_by_source = _report("sessions_by_source")
engagement_by_source = _report("engagement_by_source")
new_session_pct_by_source = _report("new_session_pct_by_source")
source_seasonality = _report("source_seasonality")
funnel_kpis = _report("funnel_kpis")
funnel = _report("funnel")
conversion_by_month_device = _report("conversion_by_month_device")
conversion_bounce_by_source = _report("conversion_bounce_by_source")
conversion_by_entry_page = _report("conversion_by_entry_page")
conversion_by_hour_period = _report("conversion_by_hour_period")
funnel_by_source = _report("funnel_by_source")
weekday_performance = _report("weekday_performance")
pageviews_by_outcome = _report("pageviews_by_outcome")
conversion_source_device = _report("conversion_source_device")


def refresh_dashboard_tables(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Store the hub and the eighteen dashboard tables; rows per report."""
    dest = dest or fresh_dir(spark, "dashboard")
    hub_table = refresh.store_session_rollup(spark, _raw_tables(spark, data_dir), join(dest, "hub"))
    return refresh.refresh_dashboard_tables(spark, hub_table, join(dest, "report"))


# --- money ------------------------------------------------------------------------


def monthly_revenue_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost, profit and refunds per month of when they happened."""
    return revenue.monthly_revenue_profit(
        _raw(spark, data_dir, "orders"), _raw(spark, data_dir, "order_item_refunds")
    )


def product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold and refunded, refund rate and refunded amount per product."""
    return revenue.product_refund_rates(
        _raw(spark, data_dir, "order_items"),
        _raw(spark, data_dir, "order_item_refunds"),
        _raw(spark, data_dir, "products"),
    )


def product_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each primary product, the share of its orders that hold each other product."""
    return revenue.product_cross_sell(
        _raw(spark, data_dir, "order_items"), _raw(spark, data_dir, "products")
    )


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, orders, revenue and revenue per session per channel."""
    return revenue.revenue_by_source(
        _hub(spark, data_dir, pageviews=False), _raw(spark, data_dir, "orders")
    )


def first_touch_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, orders and revenue credited to each user's first channel."""
    sessions = _hub(spark, data_dir, pageviews=False, orders=False)
    return revenue.first_touch_revenue_by_source(sessions, _raw(spark, data_dir, "orders"))


# --- approximate and learned ------------------------------------------------------


def channel_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad cost, sessions, orders and profit after advertising per month and channel."""
    return revenue.channel_profitability(
        _hub(spark, data_dir, pageviews=False), _raw(spark, data_dir, "orders"), read_table(spark, data_dir, "ad_spend")
    )


# --- journeys and visitors ----------------------------------------------------------


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where sessions go next from each page type, and how often they end there."""
    return journeys.page_transitions(_raw(spark, data_dir, "website_pageviews"))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that pass the funnel's stages in order, and the mean time of each step."""
    sessions = _hub(spark, data_dir, pageviews=False, orders=False)
    return journeys.ordered_funnel(sessions, _raw(spark, data_dir, "website_pageviews"))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders credited to every channel on the way to them."""
    return journeys.multi_touch_attribution(_hub(spark, data_dir, pageviews=False))


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and spending of the visitors first seen in each month."""
    return visitors.visitor_cohorts(_hub(spark, data_dir, pageviews=False), _raw(spark, data_dir, "orders"))


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, channels, orders, revenue and refunds of every visitor."""
    return visitors.visitor_profiles(
        _hub(spark, data_dir, pageviews=False, orders=False),
        _raw(spark, data_dir, "orders"),
        _raw(spark, data_dir, "order_item_refunds"),
    )


def active_visitors(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Store daily visitor summaries; distinct visitors over trailing days, from the summaries."""
    path = dest or fresh_dir(spark, "visitor-summaries")
    visitors.add_visitor_summaries(_hub(spark, data_dir, pageviews=False, orders=False), path)
    return visitors.active_visitors(spark.read.parquet(path))


def approx_distinct_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per month (HyperLogLog++, about 1% error)."""
    return approx.approx_distinct_users_by_month(_raw(spark, data_dir, "website_sessions"))


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per channel."""
    return approx.session_duration_quantiles(_hub(spark, data_dir))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of an order for each session, from start-of-session features."""
    return propensity.conversion_propensity(_hub(spark, data_dir))


# --- streaming --------------------------------------------------------------------


def _table_glob(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """(folder, file glob) under which a table's Parquet files are streamed."""
    path = table_path(spark, data_dir, table)
    # A stream's path is a folder: that of the table, or the one in which its only file lies.
    return (path, "*") if is_folder(spark, path) else (data_dir, path.rsplit("/", 1)[-1])


def streaming_raw_ingest(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Stream pageview CSV lines into the typed raw pageview table."""
    folder, glob = _table_glob(spark, data_dir, LINES_TABLE)
    lines = ingest.line_file_stream(spark, folder, glob)
    work = dest or fresh_dir(spark, "pageview-ingest")
    query = ingest.start_pageview_ingest(lines, join(work, "table"), join(work, "checkpoint"))
    query.awaitTermination()
    return spark.read.schema(raw_struct("website_pageviews")).parquet(join(work, "table"))


def _stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    folder, glob = _table_glob(spark, data_dir, DEFAULT_STORAGE_NAMES[table])
    return (
        spark.readStream.schema(raw_struct(table))
        .option("pathGlobFilter", glob)
        .option("maxBytesPerTrigger", ingest.BATCH_BYTES)
        .parquet(folder)
    )


def streaming_session_rollup(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Per-session hits, first and last hit and thank-you flag, from a stream."""
    stream = _stream_table(spark, data_dir, "website_pageviews")
    work = dest or fresh_dir(spark, "session-rollup-stream")
    query = rollups.start_changelog(
        rollups.session_hit_rollup(stream), join(work, "changelog"), join(work, "checkpoint")
    )
    query.awaitTermination()
    return rollups.read_current(
        spark,
        join(work, "changelog"),
        ["website_session_id"],
        "website_session_id bigint, pageviews bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz, reached_thank_you boolean",
    )


def streaming_daily_sessions_by_source(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Distinct sessions per day and channel, from a stream."""
    stream = _stream_table(spark, data_dir, "website_sessions")
    work = dest or fresh_dir(spark, "daily-sessions-stream")
    query = rollups.start_changelog(
        rollups.daily_sessions_by_source(stream), join(work, "changelog"), join(work, "checkpoint")
    )
    query.awaitTermination()
    return rollups.read_current(
        spark,
        join(work, "changelog"),
        ["session_date", "traffic_source_type"],
        "session_date date, traffic_source_type string, sessions bigint",
    )
