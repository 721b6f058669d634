"""Column classifiers: traffic channel, page type, landing label, day period.

All are built-in ``CASE WHEN`` expressions, so they stay inside whole-stage
code generation and never leave the JVM.  Matching is case-sensitive on
purpose: ``GSearch`` is not ``gsearch`` and ``/Home`` is not ``/home``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel labels, in the order the rules try them.
TRAFFIC_SOURCE_TYPES = (
    "paid_gsearch",
    "paid_bsearch",
    "paid_social",
    "organic_search",
    "direct",
    "other",
)
PAID_SEARCH_TYPES = ("paid_gsearch", "paid_bsearch")

# Page types: (label, substring) tried in order after the exact '/home' rule.
PAGE_TYPE_RULES = (
    ("lander", "lander"),
    ("product", "products"),
    ("cart", "cart"),
    ("shipping", "shipping"),
    ("billing", "billing"),
    ("thank_you", "thank-you"),
)

# Landing paths and their labels for entry-page reports; exact paths only.
LANDER_LABELS = (
    ("/home", "Home"),
    ("/lander-1", "Lander 1"),
    ("/lander-2", "Lander 2"),
    ("/lander-3", "Lander 3"),
    ("/lander-4", "Lander 4"),
    ("/lander-5", "Lander 5"),
)
OTHER_LANDER_LABEL = "Other"

# Periods of the day: (label, first hour, last hour, sort order).
HOUR_PERIODS = (
    ("Night", 0, 5, 1),
    ("Morning", 6, 11, 2),
    ("Afternoon", 12, 17, 3),
    ("Evening", 18, 23, 4),
)

# Names of the repeat-session flag values.
SESSION_TYPES = ((0, "New Session"), (1, "Repeat Session"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def traffic_source_type(
    source: str | Column = "utm_source",
    campaign: str | Column = "utm_campaign",
    referer: str | Column = "http_referer",
) -> Column:
    """Six-way channel class of a session; first matching rule wins, never null."""
    s, c, r = _col(source), _col(campaign), _col(referer)
    return (
        F.when((s == "gsearch") & c.isNotNull(), "paid_gsearch")
        .when((s == "bsearch") & c.isNotNull(), "paid_bsearch")
        .when(s == "socialbook", "paid_social")
        .when(s.isNull() & r.isNotNull(), "organic_search")
        .when(s.isNull() & r.isNull(), "direct")
        .otherwise("other")
    )


def page_type(url: str | Column = "pageview_url") -> Column:
    """Eight-way page class of a URL path; a null URL is ``other``."""
    u = _col(url)
    expr = F.when(u == "/home", "home")
    for label, fragment in PAGE_TYPE_RULES:
        expr = expr.when(u.contains(fragment), label)
    return expr.otherwise("other")


def entry_label(url: str | Column = "entry_url") -> Column:
    """Label of a landing path; anything not listed (nulls too) is ``Other``."""
    u = _col(url)
    expr = None
    for path, label in LANDER_LABELS:
        expr = F.when(u == path, label) if expr is None else expr.when(u == path, label)
    return expr.otherwise(OTHER_LANDER_LABEL)


def is_listed_lander(url: str | Column = "entry_url") -> Column:
    return _col(url).isin([p for p, _ in LANDER_LABELS])


def hour_period(hour: str | Column = "session_hour") -> Column:
    """Period label of an hour 0-23; null for a null hour."""
    h = _col(hour)
    expr = None
    for label, lo, hi, _ in HOUR_PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def hour_period_order(hour: str | Column = "session_hour") -> Column:
    h = _col(hour)
    expr = None
    for _, lo, hi, order in HOUR_PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.cast("int")


def session_type(flag: str | Column = "is_repeat_session") -> Column:
    """'New Session' for 0, 'Repeat Session' for 1, null otherwise."""
    f = _col(flag)
    expr = None
    for value, label in SESSION_TYPES:
        expr = F.when(f == value, label) if expr is None else expr.when(f == value, label)
    return expr
