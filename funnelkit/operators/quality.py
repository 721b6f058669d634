"""Data-quality checks of the raw and star layers.

Checks report; they never stop a run.  Each check is one small aggregation
over a table (a count, a ``HAVING`` count, an anti join), and the checks of a
family are stacked with ``unionByName`` into one result with a ``check_name``
or ``table_name`` column.  Duplicate counts count key *values* held by two or
more rows, not surplus rows, and nulls form one key value.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions import dates
from funnelkit.functions.numeric import pct
from funnelkit.operators import dimensions
from funnelkit.operators.facts import fact_pageviews

# check name -> (table, key column); names use an em dash.
DUPLICATE_KEY_CHECKS = {
    "ORDERS — duplicate order_id": ("orders", "order_id"),
    "ORDER_ITEMS — duplicate order_item_id": ("order_items", "order_item_id"),
    "WEBSITE_SESSIONS — duplicate session_id": ("website_sessions", "website_session_id"),
    "WEBSITE_PAGEVIEWS — duplicate pageview_id": ("website_pageviews", "website_pageview_id"),
}

NULL_KEY_CHECKS = {
    "ORDERS — null order_id": ("orders", "order_id"),
    "ORDER_ITEMS — null order_id": ("order_items", "order_id"),
    "ORDER_ITEM_REFUNDS — null order_item_id": ("order_item_refunds", "order_item_id"),
    "WEBSITE_SESSIONS — null session_id": ("website_sessions", "website_session_id"),
    "WEBSITE_PAGEVIEWS — null pageview_id": ("website_pageviews", "website_pageview_id"),
}

# check name -> (child table, child key, parent table, parent key).
ORPHAN_KEY_CHECKS = {
    "PAGEVIEWS — unknown session": (
        "website_pageviews", "website_session_id", "website_sessions", "website_session_id"
    ),
    "ORDERS — unknown session": (
        "orders", "website_session_id", "website_sessions", "website_session_id"
    ),
    "ORDERS — unknown product": ("orders", "primary_product_id", "products", "product_id"),
    "ORDER_ITEMS — unknown order": ("order_items", "order_id", "orders", "order_id"),
    "ORDER_ITEMS — unknown product": ("order_items", "product_id", "products", "product_id"),
    "REFUNDS — unknown item": (
        "order_item_refunds", "order_item_id", "order_items", "order_item_id"
    ),
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table (names upper-cased), sorted by name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.upper()).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return _stack(parts).orderBy("table_name")


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_counts(
    tables: Mapping[str, DataFrame], checks: Mapping[str, tuple[str, str]] = DUPLICATE_KEY_CHECKS
) -> DataFrame:
    """Number of key values held by two or more rows, per check."""
    parts = []
    for name, (table, key) in checks.items():
        repeated = tables[table].groupBy(key).count().where(F.col("count") > 1)
        parts.append(
            repeated.agg(F.count(F.lit(1)).alias("duplicates")).select(
                F.lit(name).alias("check_name"), "duplicates"
            )
        )
    return _stack(parts)


def null_key_counts(
    tables: Mapping[str, DataFrame], checks: Mapping[str, tuple[str, str]] = NULL_KEY_CHECKS
) -> DataFrame:
    """Number of rows whose key is null, per check."""
    parts = [
        tables[table]
        .agg(F.count_if(F.col(key).isNull()).alias("null_count"))
        .select(F.lit(name).alias("check_name"), "null_count")
        for name, (table, key) in checks.items()
    ]
    return _stack(parts)


def orphan_key_counts(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, tuple[str, str, str, str]] = ORPHAN_KEY_CHECKS,
) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row, per relationship."""
    parts = []
    for name, (child, ckey, parent, pkey) in checks.items():
        parent_keys = (
            tables[parent]
            .where(F.col(pkey).isNotNull())
            .select(F.col(pkey).alias("__k"))
            .distinct()
        )
        # Children are reduced to (key, rows) on the map side first, so a key
        # held by a tenth of all rows (a crawler's session) is one row per task.
        children = (
            tables[child]
            .where(F.col(ckey).isNotNull())
            .groupBy(F.col(ckey).alias("__k"))
            .agg(F.count(F.lit(1)).alias("__rows"))
        )
        orphans = children.join(parent_keys, "__k", "left_anti")
        total = F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint")
        parts.append(
            orphans.agg(total.alias("orphans")).select(F.lit(name).alias("check_name"), "orphans")
        )
    return _stack(parts)


def campaign_null_share(sessions: DataFrame) -> DataFrame:
    """Session rows with and without a campaign tag, and the share without."""
    counts = sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count("utm_campaign").alias("sessions_with_campaign"),
    )
    without = F.col("total_sessions") - F.col("sessions_with_campaign")
    return counts.select(
        "total_sessions",
        "sessions_with_campaign",
        without.alias("sessions_without_campaign"),
        pct(without, F.col("total_sessions")).alias("pct_no_campaign"),
    )


def order_date_coverage(orders: DataFrame) -> DataFrame:
    """First and last order time and the month boundaries between them."""
    span = orders.agg(
        F.min("created_at").alias("earliest_date"), F.max("created_at").alias("latest_date")
    )
    return span.select(
        "earliest_date",
        "latest_date",
        dates.month_boundaries("earliest_date", "latest_date").alias("months_covered"),
    )


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in key order (ascending, nulls last); a top-k, not a sort."""
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def table_previews(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` rows of several tables in the order of all their columns, one row per value.

    Each table gives a top-k of its own; values are shown as text, times to the second.
    """
    parts = []
    for name, table in tables.items():
        first = preview(table, n, order_by=table.columns)
        # At most n rows are numbered here, so one task can hold them.
        order = Window.partitionBy(F.lit(0)).orderBy(*(F.asc_nulls_last(c) for c in table.columns))
        shown = [
            F.struct(
                F.lit(c).alias("column_name"),
                (F.date_format(c, "yyyy-MM-dd HH:mm:ss") if kind.startswith("timestamp") else F.col(c).cast("string")).alias("value"),
            )
            for c, kind in table.dtypes
        ]
        numbered = first.withColumn("row_number", F.row_number().over(order))
        parts.append(
            numbered.select(F.lit(name.upper()).alias("table_name"), "row_number", F.inline(F.array(*shown)))
        )
    return reduce(DataFrame.unionByName, parts)


def calendar_coverage(dim_date: DataFrame) -> DataFrame:
    """First day, last day and number of days of the calendar."""
    return dim_date.agg(
        F.min("full_date").alias("date_from"),
        F.max("full_date").alias("date_to"),
        F.count(F.lit(1)).alias("total_days"),
    )


def traffic_mix(fact_sessions: DataFrame) -> DataFrame:
    """Session rows per channel, share of all rows, largest first."""
    counts = fact_sessions.groupBy("traffic_source_type").agg(
        F.count(F.lit(1)).alias("session_count")
    )
    total = F.sum("session_count").over(Window.partitionBy())
    return counts.select(
        "traffic_source_type",
        "session_count",
        pct(F.col("session_count"), total).alias("pct_of_total"),
    ).orderBy(F.desc("session_count"), "traffic_source_type")


def conversion_summary(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders of known sessions over distinct sessions, in percent."""
    session_ids = (
        sessions.where(F.col("website_session_id").isNotNull())
        .select("website_session_id")
        .distinct()
    )
    n_sessions = session_ids.agg(F.count(F.lit(1)).alias("total_sessions"))
    matched = (
        orders.where(F.col("order_id").isNotNull())
        .select("website_session_id", "order_id")
        .join(session_ids, "website_session_id", "left_semi")
    )
    n_orders = matched.agg(F.count_distinct("order_id").alias("total_orders"))
    # Two one-row results side by side: stack them and take each column's value.
    both = n_sessions.select("total_sessions", F.lit(None).cast("bigint").alias("total_orders"))
    both = both.unionByName(
        n_orders.select(F.lit(None).cast("bigint").alias("total_sessions"), "total_orders")
    ).agg(
        F.max("total_sessions").alias("total_sessions"),
        F.max("total_orders").alias("total_orders"),
    )
    return both.select(
        "total_sessions",
        "total_orders",
        pct("total_orders", "total_sessions").alias("conversion_rate_pct"),
    )


def lowest_values(df: DataFrame, column: str, n: int) -> list:
    """The ``n`` smallest distinct non-null values of a column, as scalar subqueries.

    Each value is the minimum above the previous one: one column scan reduced
    to a single row on the map side, instead of shuffling every distinct
    value to keep ``n`` of them.  Returns Columns usable in ``isin``.
    """
    values = []
    remaining = df.select(column).where(F.col(column).isNotNull())
    for _ in range(n):
        current = remaining.agg(F.min(column)).scalar()
        values.append(current)
        remaining = remaining.where(F.col(column) > current)
    return values


def sample_session_paths(pageviews: DataFrame, n: int = 3) -> DataFrame:
    """Every pageview of the ``n`` lowest session ids, in page order.

    Only those sessions are numbered; a crawler among them is numbered with
    the balanced row numbering of the pageview fact, so it is returned in full
    without one task holding all its hits.
    """
    ids = pageviews.sparkSession.range(1).select(
        F.explode(F.array(*lowest_values(pageviews, "website_session_id", n))).alias(
            "website_session_id"
        )
    )
    # At most n ids: a broadcast with a fixed size bound.
    chosen = pageviews.join(F.broadcast(ids), "website_session_id", "left_semi")
    return (
        fact_pageviews(chosen)
        .select("website_session_id", "pageview_url", "page_order", "is_first_pageview")
        .orderBy("website_session_id", "page_order")
    )


def lookup_coverage(
    spark: SparkSession, facts: dict[str, DataFrame], rollup: DataFrame
) -> DataFrame:
    """Per lookup key: rows looked at, null keys, and rows whose value the lookup lacks.

    Each fact is reduced to one row per value before it meets the lookup.
    """
    calendar = dimensions.dim_date(spark).select("date_key")
    pages = facts["fact_pageviews"]
    checks = [
        ("DIM_DATE", key, facts[fact].select(key), calendar)
        for key, fact in (
            ("session_date_key", "fact_website_sessions"),
            ("pageview_date_key", "fact_pageviews"),
            ("order_date_key", "fact_orders"),
            ("order_item_date_key", "fact_order_items"),
            ("refund_date_key", "fact_refunds"),
        )
    ]
    sessions = facts["fact_website_sessions"]
    checks += [
        ("DIM_HOUR", "session_hour", sessions.select("session_hour"), dimensions.dim_hour(spark).select("hour")),
        (
            "SESSION_LEGEND",
            "is_repeat_session",
            sessions.select("is_repeat_session"),
            dimensions.session_legend(spark).select("is_repeat_session"),
        ),
        ("FUNNEL_STAGES", "page_type", pages.select("page_type"), dimensions.funnel_stages(spark).select("page_type")),
        ("LANDER_STAGES", "entry_url", rollup.select("entry_url"), dimensions.lander_stages(spark).select("pageview_url")),
    ]
    parts = []
    for lookup, key, values, known in checks:
        counted = values.toDF("value").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        held = F.broadcast(known.toDF("held").distinct())
        missing = F.col("value").isNotNull() & F.col("held").isNull()
        parts.append(
            counted.join(held, F.col("value") == F.col("held"), "left").agg(
                F.lit(lookup).alias("lookup_name"),
                F.lit(key).alias("key_name"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("missing_rows"),
                F.count_if(missing).alias("missing_values"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
