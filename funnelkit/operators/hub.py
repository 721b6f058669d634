"""The session hub: one row per session with everything the reports measure.

The dashboard's model hangs pageviews and orders off sessions.  Joining both
children to sessions row by row would multiply rows, so each child is first
reduced to one row per session and the three results are joined:

* sessions: one row per non-null id; when an id repeats, its attributes come
  from the first row in a fixed order (``min`` over a null-aware struct);
* pageviews: identical rows counted once, then per session the hit count,
  first and last hit time, entry URL and one flag per funnel page type;
* orders: distinct non-null order ids per session.

All three are aggregations keyed by ``website_session_id`` with a map-side
partial step, so a crawler session with a tenth of all hits is reduced to one
row per input partition before anything is shuffled.  The three outputs are
hash-partitioned on the same key, so the two joins need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import classify, dates

SESSION_ID = "website_session_id"

# Attribute order that picks the row of a repeated session id (each ascending,
# nulls last).
SESSION_ATTRIBUTES = (
    "created_at",
    "user_id",
    "is_repeat_session",
    "utm_source",
    "utm_campaign",
    "utm_content",
    "device_type",
    "http_referer",
)

# Funnel flags of the hub and the page type that sets each.
REACHED_FLAGS = (
    ("reached_product", "product"),
    ("reached_cart", "cart"),
    ("reached_shipping", "shipping"),
    ("reached_billing", "billing"),
    ("reached_thank_you", "thank_you"),
)

ROLLUP_COLUMNS = (
    "website_session_id",
    "user_id",
    "created_at",
    "session_date",
    "session_month",
    "session_hour",
    "is_repeat_session",
    "device_type",
    "traffic_source_type",
    "pageviews",
    "duration_seconds",
    "entry_url",
    *[flag for flag, _ in REACHED_FLAGS],
    "orders",
)


def nulls_last_key(columns: tuple[str, ...] | list[str]) -> Column:
    """A struct whose ordering is the columns ascending with nulls last."""
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull().alias(f"{c}__null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def first_session_rows(sessions: DataFrame) -> DataFrame:
    """One row per non-null session id with the attributes of its first row."""
    picked = (
        sessions.where(F.col(SESSION_ID).isNotNull())
        .groupBy(SESSION_ID)
        .agg(F.min(nulls_last_key(SESSION_ATTRIBUTES)).alias("__first"))
    )
    return picked.select(SESSION_ID, *[F.col(f"__first.{c}").alias(c) for c in SESSION_ATTRIBUTES])


def session_attributes(first_rows: DataFrame) -> DataFrame:
    """Date, month, hour, lower-cased device and channel of each session."""
    ts = F.col("created_at")
    return first_rows.select(
        SESSION_ID,
        "user_id",
        "created_at",
        ts.cast("date").alias("session_date"),
        dates.month_start(ts).alias("session_month"),
        F.hour(ts).cast("int").alias("session_hour"),
        "is_repeat_session",
        F.lower("device_type").alias("device_type"),
        classify.traffic_source_type().alias("traffic_source_type"),
    )


def entry_order_key() -> Column:
    """Order of hits within a session, as in the pageview fact.

    Time ascending with nulls last, then id ascending with nulls first, then
    URL ascending with nulls last so that two hits equal in time and id still
    have a fixed order.
    """
    return F.struct(
        F.col("created_at").isNull().alias("t_null"),
        F.col("created_at").alias("t"),
        F.col("website_pageview_id").isNotNull().alias("id_set"),
        F.col("website_pageview_id").alias("id"),
        F.col("pageview_url").isNull().alias("url_null"),
        F.col("pageview_url").alias("url"),
    )


def session_pageview_stats(pageviews: DataFrame) -> DataFrame:
    """Per session: hits (identical rows once), duration, entry URL, funnel flags."""
    distinct_hits = (
        pageviews.where(F.col(SESSION_ID).isNotNull())
        .select("website_pageview_id", "created_at", SESSION_ID, "pageview_url")
        .distinct()
    )
    ptype = classify.page_type("pageview_url")
    return distinct_hits.groupBy(SESSION_ID).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.min("created_at").alias("__first_hit"),
        F.max("created_at").alias("__last_hit"),
        F.min_by("pageview_url", entry_order_key()).alias("entry_url"),
        *[F.bool_or(ptype == page).alias(flag) for flag, page in REACHED_FLAGS],
    )


def session_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct non-null order ids per session."""
    return (
        orders.where(F.col(SESSION_ID).isNotNull() & F.col("order_id").isNotNull())
        .select(SESSION_ID, "order_id")
        .distinct()
        .groupBy(SESSION_ID)
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def session_rollup(
    sessions: DataFrame,
    pageviews: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """The session hub; see the module docstring for how it is built.

    Leaving out ``pageviews`` or ``orders`` builds a narrower hub without the
    columns that child provides, for reports that do not need them; using a
    missing column then fails at analysis time rather than giving zeros.
    """
    joined = session_attributes(first_session_rows(sessions))
    if pageviews is not None:
        joined = joined.join(session_pageview_stats(pageviews), SESSION_ID, "left")
    if orders is not None:
        joined = joined.join(session_order_counts(orders), SESSION_ID, "left")
    cols = [
        SESSION_ID,
        "user_id",
        "created_at",
        "session_date",
        "session_month",
        "session_hour",
        "is_repeat_session",
        "device_type",
        "traffic_source_type",
    ]
    out = [F.col(c) for c in cols]
    if pageviews is not None:
        duration = F.coalesce(dates.seconds_between("__first_hit", "__last_hit"), F.lit(0))
        out += [
            F.coalesce("pageviews", F.lit(0)).cast("bigint").alias("pageviews"),
            duration.cast("bigint").alias("duration_seconds"),
            F.col("entry_url"),
            *[F.coalesce(flag, F.lit(False)).alias(flag) for flag, _ in REACHED_FLAGS],
        ]
    if orders is not None:
        out.append(F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    return joined.select(*out)
